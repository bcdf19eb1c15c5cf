"""Provider-search jobs: the doctor registry, the member file, the gazetteer
and the assistant's requests.

Single-point searches use a fixed test point in São Paulo, and lookups by tax
id the least id of the member table.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the input tables; the test suite compares the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.coding import JSON_STRING_ARRAY_PATTERN
from tessera.operators import answers, catchment
from tessera.operators import members as mb
from tessera.operators import providers as pv
from tessera.operators import requests as rq
from tessera.sources.readers import load_table

TEST_LAT = -23.55
TEST_LON = -46.63
TEST_SPECIALTY = "Cardiologia"
TEST_PLAN = "Diamante"
TEST_KM = 20.0


def doctors(spark: SparkSession, folder: str) -> DataFrame:
    """The registry with accepted plans parsed to an array."""
    return pv.parse_doctors(load_table(spark, folder, "doctors"))


def _patients(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "patients")


def _places(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "geo_places")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "search_requests")


def filter_specialty(spark: SparkSession, folder: str) -> DataFrame:
    return pv.filter_specialty(doctors(spark, folder), "cardiologia")


def filter_plan(spark: SparkSession, folder: str) -> DataFrame:
    return pv.filter_plan(doctors(spark, folder), TEST_PLAN)


def filter_bounding_box(spark: SparkSession, folder: str) -> DataFrame:
    return pv.filter_bounding_box(doctors(spark, folder), TEST_LAT, TEST_LON, TEST_KM)


def great_circle_distance(spark: SparkSession, folder: str) -> DataFrame:
    return pv.great_circle_distance(doctors(spark, folder), TEST_LAT, TEST_LON)


def within_radius(spark: SparkSession, folder: str) -> DataFrame:
    return pv.within_radius(doctors(spark, folder), TEST_LAT, TEST_LON, TEST_KM).select("doctor_id", "distance_km")


def nearest_providers(spark: SparkSession, folder: str) -> DataFrame:
    return pv.nearest_providers(doctors(spark, folder), TEST_LAT, TEST_LON, TEST_SPECIALTY, TEST_PLAN, TEST_KM)


def sql_nearest_providers(spark: SparkSession, folder: str) -> DataFrame:
    """The search through the registered SQL table function, radius left to
    its default."""
    suffix = uuid.uuid4().hex[:12]
    view = pv.register_doctors_view(doctors(spark, folder), f"doctors_{suffix}")
    name = pv.register_sql_nearest_providers(spark, view, f"nearest_providers_{suffix}")
    return spark.sql(f"SELECT * FROM {name}({TEST_LAT}D, {TEST_LON}D, '{TEST_SPECIALTY}', '{TEST_PLAN}')")


def _example_id(members: DataFrame) -> str | None:
    """The least tax id of the member table, looked up as an example."""
    return members.agg(F.min("tax_id")).first()[0]


def member_lookup(spark: SparkSession, folder: str) -> DataFrame:
    members = mb.normalise_members(_patients(spark, folder))
    return mb.member_lookup(members, _example_id(members))


def sql_member_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup through the registered SQL table function."""
    suffix = uuid.uuid4().hex[:12]
    view = f"members_{suffix}"
    members = mb.normalise_members(_patients(spark, folder))
    members.createOrReplaceTempView(view)
    name = mb.register_sql_member_lookup(spark, view, f"member_lookup_{suffix}")
    wanted = _example_id(members)
    argument = "NULL" if wanted is None else f"'{wanted}'"
    return spark.sql(f"SELECT * FROM {name}({argument})")


def geocode_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return mb.geocode_addresses(_patients(spark, folder), _places(spark, folder))


def sql_geocode_address(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct member address through the registered SQL function."""
    suffix = uuid.uuid4().hex[:12]
    _patients(spark, folder).createOrReplaceTempView(f"patients_{suffix}")
    name = mb.register_sql_geocode_address(spark, _places(spark, folder), f"geocode_{suffix}")
    addresses = f"SELECT DISTINCT address FROM patients_{suffix} WHERE address IS NOT NULL"
    return spark.sql(f"SELECT address, {name}(address) AS location FROM ({addresses})")


def sql_doctor_search_join(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL doctor search applied to every request ready for search."""
    suffix = uuid.uuid4().hex[:12]
    triage_requests(spark, folder).where("status = 'ready'").createOrReplaceTempView(f"ready_{suffix}")
    view = pv.register_doctors_view(doctors(spark, folder), f"doctors_{suffix}")
    name = pv.register_sql_nearest_providers(spark, view, f"nearest_providers_{suffix}")
    return spark.sql(
        f"""SELECT r.request_id, d.rank, d.doctor_id, d.distance_km
        FROM ready_{suffix} AS r, LATERAL {name}(r.latitude, r.longitude, r.specialty, r.plan) AS d"""
    )


def unmet_search_demand(spark: SparkSession, folder: str) -> DataFrame:
    return rq.unmet_search_demand(
        _requests(spark, folder), _patients(spark, folder), _places(spark, folder),
        load_table(spark, folder, "place_districts"), doctors(spark, folder),
    )


def extract_specialty(spark: SparkSession, folder: str) -> DataFrame:
    return rq.extract_specialty(_requests(spark, folder))


def extract_specialty_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    return rq.extract_specialty_fuzzy(_requests(spark, folder))


def triage_requests(spark: SparkSession, folder: str) -> DataFrame:
    return rq.triage_requests(_requests(spark, folder), _patients(spark, folder), _places(spark, folder))


def nearest_providers_batch(spark: SparkSession, folder: str) -> DataFrame:
    return rq.nearest_for_members(_patients(spark, folder), _places(spark, folder), doctors(spark, folder), TEST_SPECIALTY)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return rq.coverage_gaps(_patients(spark, folder), _places(spark, folder), doctors(spark, folder))


def member_request_history(spark: SparkSession, folder: str) -> DataFrame:
    return rq.member_request_history(_requests(spark, folder), _patients(spark, folder), load_table(spark, folder, "geo_places"))


def members_by_district(spark: SparkSession, folder: str) -> DataFrame:
    places = load_table(spark, folder, "geo_places")
    return rq.members_by_district(_patients(spark, folder), places, load_table(spark, folder, "place_districts"))


def provider_referrals(spark: SparkSession, folder: str) -> DataFrame:
    return rq.provider_referrals(
        _requests(spark, folder), _patients(spark, folder), _places(spark, folder), doctors(spark, folder)
    )


def assistant_answers(spark: SparkSession, folder: str) -> DataFrame:
    return answers.assistant_answers(_requests(spark, folder), _patients(spark, folder), _places(spark, folder), doctors(spark, folder))


def doctor_catchment(spark: SparkSession, folder: str) -> DataFrame:
    return catchment.doctor_catchment(_patients(spark, folder), _places(spark, folder), doctors(spark, folder))


def provider_supply_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return pv.supply_by_district(doctors(spark, folder))


# ----------------------------------------------------------------- DuckDB SQL


def norm_tax_id_sql(col: str) -> str:
    digits = f"regexp_replace({col}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({digits}) BETWEEN 1 AND 11 THEN lpad({digits}, 11, '0') END"


def addr_key_sql(col: str) -> str:
    return f"trim(regexp_replace(upper(strip_accents({col})), '[^A-Z0-9]+', ' ', 'g'))"


def haversine_sql(la1: str, lo1: str, la2: str, lo2: str) -> str:
    known = " AND ".join(f"{c} IS NOT NULL" for c in (la1, lo1, la2, lo2))
    return (
        f"CASE WHEN {known} THEN 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({la2} - {la1}) / 2), 2)"
        f" + cos(radians({la1})) * cos(radians({la2})) * pow(sin(radians({lo2} - {lo1}) / 2), 2)))) END"
    )


# DuckDB's patterns have no possessive loops and need none
_PLANS_PATTERN_SQL = JSON_STRING_ARRAY_PATTERN.replace("*+", "*").replace("'", "''")

# The registry with accepted plans parsed; anything but a JSON array of strings is null.
DOCTORS_SQL = f"""
WITH doc AS (
  SELECT doctor_id, name, specialty, address, district,
         CASE WHEN regexp_matches(accepted_plans, '{_PLANS_PATTERN_SQL}')
              THEN from_json(accepted_plans, '["VARCHAR"]') END AS accepted_plans,
         latitude, longitude
  FROM doctors)
"""

# One gazetteer entry per normalised address (lowest place id), and the
# distinct members with usable coordinates.
PLACES_SQL = f"""
, places AS (
  SELECT addr_key, place_id, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY addr_key ORDER BY place_id) AS rn
    FROM (SELECT place_id, {addr_key_sql('address')} AS addr_key, latitude, longitude
          FROM geo_places WHERE address IS NOT NULL))
  WHERE rn = 1)
, loc AS (
  SELECT m.tax_id, m.address, m.plan, p.latitude, p.longitude
  FROM (SELECT DISTINCT {norm_tax_id_sql('tax_id')} AS tax_id, address, plan FROM patients) m
  JOIN places p ON p.addr_key = {addr_key_sql('m.address')}
  WHERE m.tax_id IS NOT NULL AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
    AND p.latitude <> 0 AND p.longitude <> 0)
"""

_DOC_COLS = "doctor_id, name, specialty, address, district, accepted_plans, latitude, longitude"
_TEST_HAV = haversine_sql("latitude", "longitude", str(TEST_LAT), str(TEST_LON))

FILTER_SPECIALTY_SQL = DOCTORS_SQL + f"SELECT {_DOC_COLS} FROM doc WHERE upper(specialty) = upper('cardiologia')"

FILTER_PLAN_SQL = DOCTORS_SQL + f"SELECT {_DOC_COLS} FROM doc WHERE list_contains(accepted_plans, '{TEST_PLAN}')"

FILTER_BOUNDING_BOX_SQL = DOCTORS_SQL + f"""
SELECT {_DOC_COLS} FROM doc
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND abs(latitude - ({TEST_LAT})) <= {TEST_KM} / 111.0
  AND least(abs(longitude - ({TEST_LON})) % 360, 360 - abs(longitude - ({TEST_LON})) % 360)
      <= {TEST_KM} / (111.0 * cos(radians({TEST_LAT})))
"""

GREAT_CIRCLE_DISTANCE_SQL = f"SELECT doctor_id, latitude, longitude, {_TEST_HAV} AS distance_km FROM doctors"

WITHIN_RADIUS_SQL = f"""
SELECT doctor_id, distance_km FROM (SELECT doctor_id, {_TEST_HAV} AS distance_km FROM doctors)
WHERE distance_km <= {TEST_KM}
"""

NEAREST_PROVIDERS_SQL = DOCTORS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY distance_km, doctor_id) AS INTEGER) AS rank, {_DOC_COLS}, distance_km
FROM (SELECT *, {_TEST_HAV} AS distance_km FROM doc
      WHERE upper(specialty) = upper('{TEST_SPECIALTY}') AND list_contains(accepted_plans, '{TEST_PLAN}'))
WHERE distance_km <= {TEST_KM}
ORDER BY distance_km, doctor_id LIMIT 10
"""

SQL_NEAREST_PROVIDERS_SQL = NEAREST_PROVIDERS_SQL

MEMBER_LOOKUP_SQL = f"""
SELECT name, tax_id, address, plan
FROM (SELECT name, {norm_tax_id_sql('tax_id')} AS tax_id, address, plan FROM patients)
WHERE tax_id = (SELECT min({norm_tax_id_sql('tax_id')}) FROM patients)
"""

SQL_MEMBER_LOOKUP_SQL = MEMBER_LOOKUP_SQL

GEOCODE_ADDRESSES_SQL = "WITH x AS (SELECT 1)" + PLACES_SQL + f"""
SELECT pt.tax_id, pt.address, p.place_id,
       struct_pack(latitude := p.latitude, longitude := p.longitude) AS location
FROM patients pt LEFT JOIN places p ON p.addr_key = {addr_key_sql('pt.address')}
"""

_SPECIALTY_NAMES = (("cardiologia", "Cardiologia"), ("pediatria", "Pediatria"), ("ortopedia", "Ortopedia"),
                    ("dermatologia", "Dermatologia"), ("clinico geral", "Clínico Geral"))


def _specialty_sql(message: str) -> str:
    folded = f"lower(strip_accents({message}))"
    hits = [
        (f"coalesce(regexp_matches({folded}, '(^|[^\\p{{L}}\\p{{Nd}}]){f}([^\\p{{L}}\\p{{Nd}}]|$)'), false)", c)
        for f, c in _SPECIALTY_NAMES
    ]
    total = " + ".join(f"CAST({h} AS INTEGER)" for h, _ in hits)
    pick = " ".join(f"WHEN {h} THEN '{c}'" for h, c in hits)
    return f"CASE WHEN {total} = 1 THEN CASE {pick} END END"


def _specialty_fuzzy_sql(message: str) -> str:
    words = f"list_filter(regexp_split_to_array(lower(strip_accents({message})), '[^a-z0-9]+'), lambda w: w <> '')"
    hits = []
    for folded, canonical in _SPECIALTY_NAMES:
        if " " in folded:
            pool = f"list_transform(range(1, len({words})), lambda i: {words}[i] || ' ' || {words}[i + 1])"
        else:
            pool = words
        hits.append((f"coalesce(len(list_filter({pool}, lambda w: levenshtein(w, '{folded}') <= 2)) > 0, false)", canonical))
    total = " + ".join(f"CAST({h} AS INTEGER)" for h, _ in hits)
    pick = " ".join(f"WHEN {h} THEN '{c}'" for h, c in hits)
    return f"CASE WHEN {total} = 1 THEN CASE {pick} END END"


EXTRACT_SPECIALTY_SQL = f"SELECT request_id, {_specialty_sql('message')} AS specialty FROM search_requests"

EXTRACT_SPECIALTY_FUZZY_SQL = f"SELECT request_id, {_specialty_fuzzy_sql('message')} AS specialty FROM search_requests"

_TRIAGE_CTE_SQL = "WITH x AS (SELECT 1)" + PLACES_SQL + f"""
, mor AS (
  SELECT tax_id, address, plan FROM (
    SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY address NULLS LAST, plan NULLS LAST, name NULLS LAST) AS rn
    FROM (SELECT {norm_tax_id_sql('tax_id')} AS tax_id, name, address, plan FROM patients) WHERE tax_id IS NOT NULL)
  WHERE rn = 1)
, tri AS (
  SELECT r.request_id, r.tax_id AS raw, m.tax_id AS m_tax_id, m.plan AS m_plan, p.latitude, p.longitude,
         {_specialty_sql('r.message')} AS spec
  FROM search_requests r
  LEFT JOIN mor m ON m.tax_id = {norm_tax_id_sql('r.tax_id')}
  LEFT JOIN places p ON p.addr_key = {addr_key_sql('m.address')})
, triage AS (
  SELECT request_id,
         CASE WHEN raw IS NULL OR trim(raw) IN ('', '0') THEN 'invalid_id'
              WHEN m_tax_id IS NULL THEN 'unknown_member'
              WHEN latitude IS NULL OR longitude IS NULL OR latitude = 0 OR longitude = 0 THEN 'no_location'
              WHEN spec IS NULL THEN 'ask_specialty'
              ELSE 'ready' END AS status,
         spec, m_plan, latitude, longitude
  FROM tri)
"""

TRIAGE_REQUESTS_SQL = _TRIAGE_CTE_SQL + """
SELECT request_id, status,
       CASE WHEN status = 'ready' THEN spec END AS specialty,
       CASE WHEN status = 'ready' THEN m_plan END AS plan,
       CASE WHEN status = 'ready' THEN latitude END AS latitude,
       CASE WHEN status = 'ready' THEN longitude END AS longitude
FROM triage
"""

NEAREST_PROVIDERS_BATCH_SQL = DOCTORS_SQL + PLACES_SQL + f"""
SELECT tax_id, address, plan, rank, doctor_id, distance_km FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tax_id, address, plan ORDER BY distance_km, doctor_id) AS INTEGER) AS rank
  FROM (SELECT l.tax_id, l.address, l.plan, d.doctor_id,
               {haversine_sql('l.latitude', 'l.longitude', 'd.latitude', 'd.longitude')} AS distance_km
        FROM loc l JOIN doc d
          ON upper(d.specialty) = upper('{TEST_SPECIALTY}') AND list_contains(d.accepted_plans, l.plan)
         AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL)
  WHERE distance_km <= {TEST_KM})
WHERE rank <= 10
"""

COVERAGE_GAPS_SQL = DOCTORS_SQL + PLACES_SQL + f"""
, wanted AS (SELECT l.*, s.specialty FROM loc l,
             (VALUES ('Cardiologia'), ('Pediatria'), ('Ortopedia'), ('Dermatologia'), ('Clínico Geral')) s(specialty))
SELECT w.tax_id, w.address, w.plan, w.specialty FROM wanted w
WHERE NOT EXISTS (
  SELECT 1 FROM doc d
  WHERE upper(d.specialty) = upper(w.specialty) AND list_contains(d.accepted_plans, w.plan)
    AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL
    AND {haversine_sql('w.latitude', 'w.longitude', 'd.latitude', 'd.longitude')} <= {TEST_KM})
"""

PROVIDER_REFERRALS_SQL = _TRIAGE_CTE_SQL.replace("WITH x AS (SELECT 1)", DOCTORS_SQL.rstrip() + "\n, x AS (SELECT 1)") + f"""
SELECT request_id, rank, {_DOC_COLS}, distance_km FROM (
  SELECT t.request_id, d.*, {haversine_sql('t.latitude', 't.longitude', 'd.latitude', 'd.longitude')} AS distance_km,
         CAST(row_number() OVER (PARTITION BY t.request_id
              ORDER BY {haversine_sql('t.latitude', 't.longitude', 'd.latitude', 'd.longitude')}, d.doctor_id) AS INTEGER) AS rank
  FROM triage t JOIN doc d
    ON t.status = 'ready' AND upper(d.specialty) = upper(t.spec) AND list_contains(d.accepted_plans, t.m_plan)
   AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL
   AND {haversine_sql('t.latitude', 't.longitude', 'd.latitude', 'd.longitude')} <= {TEST_KM})
WHERE rank <= 10
"""

SQL_DOCTOR_SEARCH_JOIN_SQL = f"SELECT request_id, rank, doctor_id, distance_km FROM ({PROVIDER_REFERRALS_SQL})"

SQL_GEOCODE_ADDRESS_SQL = f"SELECT DISTINCT address, location FROM ({GEOCODE_ADDRESSES_SQL}) WHERE address IS NOT NULL"

UNMET_SEARCH_DEMAND_SQL = _TRIAGE_CTE_SQL.replace("WITH x AS (SELECT 1)", DOCTORS_SQL.rstrip() + "\n, x AS (SELECT 1)") + f"""
, home AS (
  SELECT r.request_id, nullif({addr_key_sql('d.district')}, '') AS district
  FROM search_requests r LEFT JOIN mor m ON m.tax_id = {norm_tax_id_sql('r.tax_id')}
  LEFT JOIN places p ON p.addr_key = {addr_key_sql('m.address')} LEFT JOIN place_districts d USING (place_id))
SELECT h.district, t.spec AS specialty, t.m_plan AS plan, count(*) AS requests,
       count(*) FILTER (NOT EXISTS (
         SELECT 1 FROM doc d WHERE upper(d.specialty) = upper(t.spec) AND list_contains(d.accepted_plans, t.m_plan)
           AND {haversine_sql('t.latitude', 't.longitude', 'd.latitude', 'd.longitude')} <= {TEST_KM})) AS unmet_requests
FROM triage t JOIN home h USING (request_id) WHERE t.status = 'ready' GROUP BY ALL
"""

PROVIDER_SUPPLY_BY_DISTRICT_SQL = DOCTORS_SQL + """
SELECT district, upper(specialty) AS specialty, plan, count(DISTINCT doctor_id) AS doctors
FROM (SELECT doctor_id, district, specialty, unnest(list_distinct(accepted_plans)) AS plan FROM doc)
GROUP BY 1, 2, 3
"""

MEMBER_REQUEST_HISTORY_SQL = _TRIAGE_CTE_SQL + f"""
, monthly AS (
  SELECT CASE WHEN t.status <> 'invalid_id' THEN {norm_tax_id_sql('r.tax_id')} END AS tax_id,
         CAST(date_trunc('month', r.received_at) AS DATE) AS month_start, t.status, count(*) AS requests
  FROM triage t JOIN search_requests r USING (request_id) GROUP BY ALL)
SELECT *, CAST(coalesce((SELECT sum(requests) FROM monthly o WHERE o.tax_id IS NOT DISTINCT FROM m.tax_id
          AND o.month_start <= m.month_start AND o.status <> 'ready'), 0) AS BIGINT) AS failures_to_date
FROM monthly m
"""

MEMBERS_BY_DISTRICT_SQL = "WITH x AS (SELECT 1)" + PLACES_SQL + f"""
, member AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY address NULLS LAST, plan NULLS LAST, name NULLS LAST) AS rn
    FROM (SELECT {norm_tax_id_sql('tax_id')} AS id, address, plan, name FROM patients))
  WHERE rn = 1 AND id IS NOT NULL)
SELECT nullif({addr_key_sql('d.district')}, '') AS district, m.plan, count(*) AS members
FROM member m LEFT JOIN places p ON p.addr_key = {addr_key_sql('m.address')}
LEFT JOIN place_districts d ON d.place_id = p.place_id
GROUP BY ALL
"""

# Without the wording of the replies.
ASSISTANT_ANSWERS_SQL = PROVIDER_REFERRALS_SQL.replace("SELECT request_id, rank,", ", referral AS (SELECT request_id, rank,", 1) + f""")
, known AS (
  SELECT r.request_id, m.name FROM search_requests r JOIN (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY address NULLS LAST, plan NULLS LAST, name NULLS LAST) AS rn
    FROM (SELECT {norm_tax_id_sql('tax_id')} AS id, address, plan, name FROM patients)) m
  ON m.id = {norm_tax_id_sql('r.tax_id')} AND m.rn = 1)
, offered AS (
  SELECT request_id, list(struct_pack(rank, doctor_id, name, specialty, address, district, distance_km) ORDER BY rank) AS doctors
  FROM referral GROUP BY 1)
SELECT t.request_id, t.status, CASE WHEN t.status NOT IN ('invalid_id', 'unknown_member') THEN k.name END AS member_name,
       CASE WHEN t.status = 'ready' THEN coalesce(o.doctors, []) END AS doctors
FROM triage t LEFT JOIN known k USING (request_id) LEFT JOIN offered o USING (request_id)
"""

DOCTOR_CATCHMENT_SQL = DOCTORS_SQL + PLACES_SQL + f"""
, member AS (
  SELECT m.id, m.plan, p.latitude, p.longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY address NULLS LAST, plan NULLS LAST, name NULLS LAST) AS rn
    FROM (SELECT {norm_tax_id_sql('tax_id')} AS id, address, plan, name FROM patients)) m
  JOIN places p ON p.addr_key = {addr_key_sql('m.address')}
  WHERE rn = 1 AND id IS NOT NULL AND p.latitude <> 0 AND p.longitude <> 0)
, serves AS (
  SELECT d.doctor_id, m.id, upper(d.specialty) AS specialty FROM doc d JOIN member m ON list_contains(d.accepted_plans, m.plan)
   AND {haversine_sql('m.latitude', 'm.longitude', 'd.latitude', 'd.longitude')} <= {TEST_KM})
, choice AS (SELECT *, count(*) OVER (PARTITION BY id, specialty) AS doctors FROM serves)
SELECT d.doctor_id, d.specialty, count(c.id) AS members_in_reach,
       count(*) FILTER (c.doctors = 1 AND c.specialty IS NOT NULL) AS dependent_members
FROM doc d LEFT JOIN choice c USING (doctor_id) GROUP BY ALL
"""
