"""Provider (doctor) search.

Single-point search (:func:`nearest_providers`) filters on specialty and
plan, cuts with a latitude-longitude box, measures the survivors and keeps a
top-k next to its sort. Many-point search (:func:`nearest_providers_batch`)
goes by an octree (``octree``). Where only the presence of a doctor counts
(:func:`covered_points`), a grid serves: each doctor sits in one cell, each search
visits the cells its circle touches, and the join key also carries specialty
and plan, so no pair is formed that could not match.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.coding import parse_string_array
from tessera.functions.geo import EARTH_RADIUS_KM, haversine_km, longitude_gap, search_box, search_box_cols
from tessera.operators.octree import POINT_KEY, in_space, nearest_points, straight_km
from tessera.sources.schemas import DOCTOR_COLUMNS

KM_PER_DEGREE_BOX = 111.0
DEFAULT_KM = 20.0
DEFAULT_K = 10


def parse_doctors(raw: DataFrame) -> DataFrame:
    """The registry with ``accepted_plans`` JSON text parsed to an array."""
    return raw.withColumn("accepted_plans", parse_string_array("accepted_plans")).select(*DOCTOR_COLUMNS)


def specialty_matches(col: Column, specialty: str | None) -> Column:
    """Case-insensitive, accent- and space-sensitive specialty equality;
    ``None`` matches every doctor."""
    if specialty is None:
        return F.lit(True)
    return F.upper(col) == F.upper(F.lit(specialty))


def filter_specialty(doctors: DataFrame, specialty: str | None) -> DataFrame:
    return doctors.where(specialty_matches(F.col("specialty"), specialty))


def filter_plan(doctors: DataFrame, plan: str | None) -> DataFrame:
    """Doctors whose plan array holds ``plan`` exactly; a null plan keeps none."""
    if plan is None:
        return doctors.limit(0)
    return doctors.where(F.array_contains("accepted_plans", F.lit(plan)))


def _lat_range(lat: float, dlat: float) -> Column:
    """A pushable latitude range, widened by a hair so it never cuts tighter
    than the exact test it accompanies."""
    slack = 1e-9 * max(1.0, abs(dlat))
    return F.col("latitude").between(F.lit(lat - dlat - slack), F.lit(lat + dlat + slack))


def _lon_range(lon: float, dlon: float) -> Column:
    """A pushable longitude range of half-width ``dlon`` that wraps at ±180."""
    slack = 1e-9 * max(1.0, abs(dlon))
    lo, hi = lon - dlon - slack, lon + dlon + slack
    inside = F.col("longitude").between(F.lit(max(lo, -180.0)), F.lit(min(hi, 180.0)))
    if lo < -180.0:
        inside = inside | (F.col("longitude") >= F.lit(lo + 360.0))
    if hi > 180.0:
        inside = inside | (F.col("longitude") <= F.lit(hi - 360.0))
    return inside


def filter_bounding_box(doctors: DataFrame, lat: float, lon: float, km: float = DEFAULT_KM) -> DataFrame:
    """Doctors inside the box lat ± km/111 and, measured the short way round,
    lon ± km/(111·cos lat); longitude is unlimited when the cosine is not
    positive or the bound passes 180. Bounds are inclusive.

    The exact tests are preceded by plain ranges, which Parquet can use to
    skip row groups."""
    dlat = km / KM_PER_DEGREE_BOX
    cos_lat = math.cos(math.radians(lat))
    dlon = km / (KM_PER_DEGREE_BOX * cos_lat) if cos_lat > 0 else math.inf
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    cond = known & _lat_range(lat, dlat) & (F.abs(F.col("latitude") - F.lit(lat)) <= F.lit(dlat))
    if dlon <= 180:
        cond = cond & _lon_range(lon, dlon) & (longitude_gap("longitude", F.lit(lon)) <= F.lit(dlon))
    return doctors.where(cond)


def _exact_box(lat: float, lon: float, km: float) -> Column:
    """A box that never drops a point within ``km`` (derived from the sphere)."""
    dlat, dlon = search_box(lat, km)
    cond = _lat_range(lat, dlat)
    if dlon is not None:
        cond = cond & _lon_range(lon, dlon)
    return cond


def great_circle_distance(doctors: DataFrame, lat: float, lon: float) -> DataFrame:
    return doctors.select(
        "doctor_id", "latitude", "longitude",
        haversine_km("latitude", "longitude", F.lit(float(lat)), F.lit(float(lon))).alias("distance_km"),
    )


def within_radius(doctors: DataFrame, lat: float, lon: float, km: float = DEFAULT_KM) -> DataFrame:
    """Doctors within ``km`` (inclusive), with their distance. The box is a
    cheap predicate evaluated before the trigonometry."""
    measured = doctors.where(_exact_box(lat, lon, km)).withColumn(
        "distance_km", haversine_km("latitude", "longitude", F.lit(float(lat)), F.lit(float(lon)))
    )
    return measured.where(F.col("distance_km") <= F.lit(float(km)))


def nearest_providers(
    doctors: DataFrame,
    lat: float,
    lon: float,
    specialty: str | None,
    plan: str | None,
    km: float = DEFAULT_KM,
    k: int = DEFAULT_K,
) -> DataFrame:
    """The ``k`` nearest eligible doctors, ranked by distance then id."""
    eligible = within_radius(filter_plan(filter_specialty(doctors, specialty), plan), lat, lon, km)
    order = [F.asc("distance_km"), F.asc("doctor_id")]
    top = eligible.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *DOCTOR_COLUMNS, "distance_km")


def supply_by_district(doctors: DataFrame) -> DataFrame:
    """Doctors per district, specialty (upper-cased) and accepted plan, to
    plan network coverage; a doctor counts once per distinct plan it
    accepts, and doctors with no parsable plans are left out."""
    return (
        doctors.select("doctor_id", "district", F.upper("specialty").alias("specialty"),
                       F.explode(F.array_distinct("accepted_plans")).alias("plan"))
        .groupBy("district", "specialty", "plan")
        .agg(F.count_distinct("doctor_id").alias("doctors"))
    )


# ---------------------------------------------------------------- grid join


def _cell_size(km: float) -> float:
    """Grid cell side in degrees: the angular radius of the search circle."""
    return math.degrees(km / EARTH_RADIUS_KM)


def _lon_grid(cell: float) -> tuple[int, float]:
    """Longitude columns and their width: a whole number of columns tiles
    the 360 degrees exactly, so the cell east of the last one is the first."""
    columns = max(1, int(360.0 // cell))
    return columns, 360.0 / columns


def _doctor_cells(doctors: DataFrame, cell: float) -> DataFrame:
    columns, width = _lon_grid(cell)
    return doctors.withColumns(
        {
            "d_cell_lat": F.floor(F.col("latitude") / F.lit(cell)),
            "d_cell_lon": F.pmod(F.floor((F.col("longitude") + 180.0) / F.lit(width)), F.lit(columns)),
        }
    )


def _search_cells(searches: DataFrame, km: float, cell: float) -> DataFrame:
    """Each search exploded to the cells its circle can reach."""
    columns, width = _lon_grid(cell)
    dlat, dlon = search_box_cols(F.col("s_lat"), km)
    lat_cells = F.sequence(F.floor((F.col("s_lat") - dlat) / cell), F.floor((F.col("s_lat") + dlat) / cell))
    lo = F.floor((F.col("s_lon") - dlon + 180.0) / width)
    hi = F.floor((F.col("s_lon") + dlon + 180.0) / width)
    every = F.sequence(F.lit(0).cast("bigint"), F.lit(columns - 1).cast("bigint"))
    lon_cells = F.when((dlon >= 180.0) | (hi - lo + 1 >= columns), every).otherwise(
        F.array_distinct(F.transform(F.sequence(lo, hi), lambda c: F.pmod(c, F.lit(columns))))
    )
    return searches.withColumn("cell_lat", F.explode(lat_cells)).withColumn("cell_lon", F.explode(lon_cells))


def _doctor_keys(doctors: DataFrame, by_specialty: bool) -> DataFrame:
    """Doctors with coordinates, one row per distinct accepted plan."""
    keyed = doctors.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumn(
        "d_plan", F.explode(F.array_distinct("accepted_plans"))
    )
    if by_specialty:
        keyed = keyed.where(F.col("specialty").isNotNull()).withColumn("d_spec", F.upper("specialty"))
    return keyed


def _thin_shared_coordinates(keyed: DataFrame, keys: list[str], k: int) -> DataFrame:
    same_spot = Window.partitionBy(*keys, "latitude", "longitude").orderBy("doctor_id")
    return keyed.withColumn("_n", F.row_number().over(same_spot)).where(F.col("_n") <= k).drop("_n")


def _joinable(
    searches: DataFrame, doctors: DataFrame, km: float, thin_to: int | None
) -> list[tuple[DataFrame, DataFrame, list[Column]]]:
    """The probe side, the doctor side and the equi-join condition for the
    two branches: searches with a specialty (joined on cell, plan and
    specialty) and searches for any specialty (joined on cell and plan)."""
    cell = _cell_size(km)
    located = searches.where(
        F.col("s_lat").isNotNull() & F.col("s_lon").isNotNull() & F.col("s_plan").isNotNull()
    )
    probes = _search_cells(located, km, cell)
    branches = []
    for by_specialty in (True, False):
        side = probes.where(F.col("s_spec").isNotNull() if by_specialty else F.col("s_spec").isNull())
        keyed = _doctor_keys(doctors, by_specialty)
        keys = ["d_plan"] + (["d_spec"] if by_specialty else [])
        if thin_to is not None:
            keyed = _thin_shared_coordinates(keyed, keys, thin_to)
        keyed = _doctor_cells(keyed, cell).select(
            "doctor_id", "latitude", "longitude", "d_cell_lat", "d_cell_lon", *keys
        )
        cond = [side.cell_lat == keyed.d_cell_lat, side.cell_lon == keyed.d_cell_lon, side.s_plan == keyed.d_plan]
        if by_specialty:
            cond.append(side.s_spec == keyed.d_spec)
        branches.append((side, keyed, cond))
    return branches


def nearest_providers_batch(
    searches: DataFrame,
    doctors: DataFrame,
    km: float = DEFAULT_KM,
    k: int = DEFAULT_K,
) -> DataFrame:
    """For every search row, its ``k`` nearest eligible doctors ranked 1..k by
    distance then id; searches without doctors give no rows.

    ``searches`` carries ``s_lat``, ``s_lon``, ``s_plan`` and ``s_spec`` (an
    upper-cased specialty, or null for any) plus whatever identifies it. The
    search is run once per distinct point (coordinates, plan, specialty) and
    joined back, so many searches from one building, or one member asking
    many times, cost one search."""
    points = searches.select(*POINT_KEY).distinct()
    ranked = nearest_points(points, doctors, km, k).select(
        *[F.col(c).alias(f"_p_{c}") for c in POINT_KEY], "rank", "doctor_id", "distance_km"
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in POINT_KEY]
    return searches.join(ranked, cond, "inner").drop(*[f"_p_{c}" for c in POINT_KEY])


def covered_points(points: DataFrame, doctors: DataFrame, km: float = DEFAULT_KM) -> DataFrame:
    """The distinct search points with at least one eligible doctor within
    ``km``. A semi-join with the distance test in its condition: a probe
    stops at its first doctor in range, and no pair is ever materialised.
    Co-located doctors are thinned to one per coordinate and key first."""
    distinct_points = points.select(*POINT_KEY).distinct()
    parts = []
    for side, keyed, cond in _joinable(distinct_points, doctors, km, 1):
        near = haversine_km(side.s_lat, side.s_lon, keyed.latitude, keyed.longitude) <= F.lit(float(km))
        parts.append(side.join(keyed, cond + [near], "left_semi").select(*POINT_KEY))
    return parts[0].unionByName(parts[1]).distinct()


# ------------------------------------------------------------ SQL functions


def register_doctors_view(doctors: DataFrame, view: str = "tessera_doctors") -> str:
    doctors.createOrReplaceTempView(view)
    return view


def register_sql_nearest_providers(
    spark: SparkSession, doctors_view: str, name: str = "nearest_providers_sql", k: int = DEFAULT_K
) -> str:
    """Register ``name(lat, lon, specialty, plan, km DEFAULT 20)`` as a SQL
    table function over ``doctors_view``; arguments go by position or name.

    The arguments may be columns of another table in the same ``FROM``:
    ``SELECT ... FROM points, LATERAL name(lat, lon, specialty, plan)``. Each of its
    rows gets its own ``k`` doctors, because ranks come from a window, which
    Spark keeps apart by row where it would share out one ``LIMIT``. Doctors are
    found by the cubes around a point, so the search is an equality join."""
    side = straight_km(DEFAULT_KM)
    cubes = {f"c{a}": F.floor(value / side) for a, value in in_space("latitude", "longitude").items()}
    spark.table(doctors_view).where("latitude is not null and longitude is not null").withColumns(cubes).createOrReplaceTempView(f"{name}_doctors")
    flat = f"cos(radians({name}.lat)) * {EARTH_RADIUS_KM}D"
    point = {"x": f"{flat} * cos(radians({name}.lon))", "y": f"{flat} * sin(radians({name}.lon))", "z": f"sin(radians({name}.lat)) * {EARTH_RADIUS_KM}D"}
    reach = f"2 * {EARTH_RADIUS_KM}D * sin(least({name}.km / {EARTH_RADIUS_KM}D, pi()) / 2) * (1 + 1e-9D)"
    near = {a: f"sequence(floor(({v} - {reach}) / {side}D), floor(({v} + {reach}) / {side}D))" for a, v in point.items()}
    around = f"""explode(flatten(transform({near["x"]}, x ->
                flatten(transform({near["y"]}, y -> transform({near["z"]}, z -> struct(x, y, z)))))))"""
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(
            lat DOUBLE, lon DOUBLE, specialty STRING, plan STRING, km DOUBLE DEFAULT 20.0)
        RETURNS TABLE (rank INT, doctor_id BIGINT, name STRING, specialty STRING, address STRING,
                       district STRING, accepted_plans ARRAY<STRING>, latitude DOUBLE, longitude DOUBLE,
                       distance_km DOUBLE)
        RETURN
        SELECT CAST(rank AS INT) AS rank,
               doctor_id, name, specialty, address, district, accepted_plans, latitude, longitude, distance_km
        FROM (
            SELECT *, row_number() OVER (ORDER BY distance_km, doctor_id) AS rank
            FROM (
                SELECT d.doctor_id, d.name, d.specialty, d.address, d.district, d.accepted_plans, d.latitude, d.longitude,
                       2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0D,
                           pow(sin(radians(d.latitude - {name}.lat) / 2), 2)
                           + cos(radians({name}.lat)) * cos(radians(d.latitude))
                             * pow(sin(radians(d.longitude - {name}.lon) / 2), 2)))) AS distance_km
                FROM (SELECT {around} AS cube) AS c
                JOIN {name}_doctors AS d ON d.cx = c.cube.x AND d.cy = c.cube.y AND d.cz = c.cube.z
                WHERE ({name}.specialty IS NULL OR upper(d.specialty) = upper({name}.specialty))
                  AND array_contains(d.accepted_plans, {name}.plan)
            )
            WHERE distance_km <= {name}.km
        )
        WHERE rank <= {int(k)}
        """
    )
    return name
