"""The grid joins against a brute-force search over small, made-up point
sets: dense clusters, points on both sides
of longitude 180, near the poles, co-located doctors and searches for any
specialty."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T
from tessera.operators import providers as pv
from tessera.sources.schemas import DOCTORS

PLANS = ["Ouro", "Prata"]
SPECS = ["Cardiologia", "Pediatria"]
SEARCHES = T.StructType(
    [T.StructField("s_lat", T.DoubleType()), T.StructField("s_lon", T.DoubleType()),
     T.StructField("s_plan", T.StringType()), T.StructField("s_spec", T.StringType())]
)


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _world(seed):
    rng = np.random.default_rng(seed)
    centres = [(-23.55, -46.63), (0.0, 179.99), (0.0, -179.99), (89.95, 10.0), (-89.9, -120.0), (40.0, 0.0)]
    doctors, searches = [], []
    for ci, (la, lo) in enumerate(centres):
        spread = 0.02 if ci == 0 else 0.2
        for _ in range(40 if ci == 0 else 12):
            lat = float(np.clip(la + rng.normal(0, spread), -90, 90))
            lon = float(((lo + rng.normal(0, spread) + 180) % 360) - 180)
            if rng.random() < 0.2 and doctors:
                lat, lon = doctors[-1][6], doctors[-1][7]
            plans = [p for p in PLANS if rng.random() < 0.7]
            doctors.append((len(doctors) + 1, "d", str(rng.choice(SPECS)), "a", "x", plans, lat, lon))
        for _ in range(4):
            lat = float(np.clip(la + rng.normal(0, spread), -90, 90))
            lon = float(((lo + rng.normal(0, spread) + 180) % 360) - 180)
            spec = None if rng.random() < 0.3 else str(rng.choice(SPECS)).upper()
            searches.append((lat, lon, str(rng.choice(PLANS)), spec))
    return doctors, searches


def _brute(doctors, searches, km, k):
    out = {}
    for s in searches:
        hits = sorted(
            (_haversine(s[0], s[1], d[6], d[7]), d[0])
            for d in doctors
            if s[2] in d[5] and (s[3] is None or d[2].upper() == s[3]) and _haversine(s[0], s[1], d[6], d[7]) <= km
        )
        out[s] = [doc for _, doc in hits[:k]]
    return out


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000), km=st.sampled_from([5.0, 20.0]))
def test_covered_points_equal_brute_force(spark, seed, km):
    doctors, searches = _world(seed)
    covered = {
        tuple(r) for r in pv.covered_points(spark.createDataFrame(searches, SEARCHES), spark.createDataFrame(doctors, DOCTORS), km).collect()
    }
    expected = {s for s, ids in _brute(doctors, searches, km, 1).items() if ids}
    assert covered == expected


@pytest.mark.parametrize("lat,lon", [(-23.55, -46.63), (0.0, 179.999), (89.99, 0.0), (-60.0, -179.5)])
def test_bounding_box_never_drops_a_point_within_the_radius(spark, lat, lon):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        la = float(np.clip(lat + rng.normal(0, 0.3), -90, 90))
        lo = float(((lon + rng.normal(0, 0.3) + 180) % 360) - 180)
        rows.append((i, "d", "s", "a", "x", ["Ouro"], la, lo))
    df = spark.createDataFrame(rows, DOCTORS)
    kept = {r.doctor_id for r in pv.filter_bounding_box(df, lat, lon, 20.0).collect()}
    near = {r[0] for r in rows if _haversine(lat, lon, r[6], r[7]) <= 20.0}
    assert near <= kept


def test_sql_search_gives_each_row_of_a_table_its_own_doctors(spark):
    doctors, searches = _world(11)
    searches += searches[:2] + [(None, 1.0, "Ouro", None), (1.0, 1.0, None, None)]
    view = pv.register_doctors_view(spark.createDataFrame(doctors, DOCTORS), "lateral_doctors")
    name = pv.register_sql_nearest_providers(spark, view, "lateral_search", k=3)
    rows = [(i, *s, float(km)) for i, s in enumerate(searches) for km in (5, 60)]
    spark.createDataFrame(rows, "id int, lat double, lon double, plan string, spec string, km double").createOrReplaceTempView("lateral_points")
    found = spark.sql(f"SELECT p.id, p.km, d.rank, d.doctor_id FROM lateral_points p, LATERAL {name}(lat, lon, spec, plan, km) d").collect()
    got = {}
    for r in sorted(found):
        got.setdefault((r.id, r.km), []).append(r.doctor_id)
    for i, *s, km in rows:
        expected = _brute(doctors, [tuple(s)], km, 3)[tuple(s)] if None not in s[:3] else []
        assert got.get((i, km), []) == expected
