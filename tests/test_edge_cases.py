"""Hand-built edge cases; every row here is made up for the test."""

import datetime as dt
import os
import tempfile


from tessera.operators import members as mb
from tessera.operators import providers as pv
from tessera.operators import transactions as tx
from tessera.sources.schemas import DOCTORS, GEO_PLACES, LANDING, PATIENTS

LANDED = dt.datetime(2025, 12, 31, 23, 0, 0)


def _landing(spark, rows):
    base = {f: None for f in LANDING.fieldNames()}
    defaults = dict(amount=1.0, installments=1, card_brand="Visa", card_bin=4, merchant_name="m",
                    cardholder="x", txn_type="gasto", file_name="f1", landed_at=LANDED)
    names = LANDING.fieldNames()
    full = [{**base, **defaults, "transaction_id": f"t{i}", **r} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(row[n] for n in names) for row in full], LANDING)


def _txns(spark, rows):
    return tx.canonical_transactions(_landing(spark, rows))


def test_month_total_keeps_the_whole_calendar_month_only(spark):
    txns = _txns(spark, [
        dict(ts="2024-12-10 10:00:00.", amount=5.0),
        dict(ts="2025-12-30 10:00:00.12", amount=7.0),
        dict(ts="2025-12-01 00:00:00.", amount=1.0),
    ])
    row = tx.month_total(txns, dt.datetime(2025, 12, 15)).first()
    assert row.month_start == dt.date(2025, 12, 1) and row.total == 8.0


def test_alert_threshold_is_strict_and_empty_month_is_not_triggered(spark):
    at = dt.datetime(2025, 12, 15)
    for amount, triggered in ((20000.0, False), (20000.01, True)):
        row = tx.threshold_alert(_txns(spark, [dict(ts="2025-12-02 10:00:00.", amount=amount)]), at).first()
        assert row.triggered is triggered
    empty = tx.threshold_alert(_txns(spark, [dict(ts="2024-01-02 10:00:00.")]), at).first()
    assert empty.total is None and empty.triggered is False


def test_last_month_of_january_is_december_before(spark):
    txns = _txns(spark, [dict(ts="2024-12-31 23:59:59.9"), dict(ts="2025-01-01 00:00:00.")])
    row = tx.count_last_month(txns, dt.datetime(2025, 1, 10)).first()
    assert row.month_start == dt.date(2024, 12, 1) and row.txn_count == 1


def test_one_row_gives_ninety_windows_and_null_time_gives_none(spark):
    rows = tx.sliding_count(_txns(spark, [dict(ts="2024-01-01 00:00:00."), dict(ts=None), dict(ts="x")])).collect()
    ends = [r.window_end for r in rows]
    assert len(ends) == 90 and ends[0] == dt.datetime(2024, 1, 2) and ends[-1] == dt.datetime(2024, 3, 31)
    assert all(r.txn_count == 1 for r in rows)


def test_event_time_text(spark):
    df = spark.createDataFrame([("2024-01-01 01:02:03.",), ("x",), ("2024-02-30 00:00:00.",), ("2024-01-01 01:02:03.5",)], "ts string")
    from tessera.functions.timefmt import parse_event_time

    got = [r[0] for r in df.select(parse_event_time("ts")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 1, 2, 3), None, None, dt.datetime(2024, 1, 1, 1, 2, 3, 500000)]


def test_tax_id_lookup_ignores_punctuation_and_rejects_blank(spark):
    members = mb.normalise_members(spark.createDataFrame([("1234567890", "Ana", "Rua 1", "Ouro")], PATIENTS))
    assert mb.member_lookup(members, "012.345.678-90").count() == 1
    assert mb.member_lookup(members, "").count() == 0
    assert mb.member_lookup(members, "0").count() == 0
    assert mb.member_lookup(members, None).count() == 0


def _doctors(spark, rows):
    base = dict(name="d", specialty="Cardiologia", address="a", district="x", accepted_plans=["Diamante"])
    names = DOCTORS.fieldNames()
    return spark.createDataFrame([tuple({**base, **r}[n] for n in names) for r in rows], DOCTORS)


def test_search_arguments_and_distances(spark):
    docs = _doctors(spark, [
        dict(doctor_id=1, latitude=-23.55, longitude=-46.63),
        dict(doctor_id=2, latitude=-22.55, longitude=-46.63),
        dict(doctor_id=3, latitude=None, longitude=-46.63),
        dict(doctor_id=4, specialty="Pediatria", latitude=-23.56, longitude=-46.63),
    ])
    dist = {r.doctor_id: r.distance_km for r in pv.great_circle_distance(docs, -23.55, -46.63).collect()}
    assert dist[1] == 0.0 and abs(dist[2] - 111.195) < 0.001 and dist[3] is None
    anyone = pv.nearest_providers(docs, -23.55, -46.63, None, "Diamante").collect()
    assert [r.doctor_id for r in anyone] == [1, 4]
    assert pv.nearest_providers(docs, -23.55, -46.63, "Cardiologia", None).count() == 0
    assert pv.nearest_providers(docs, -23.55, -46.63, "Cardiologia", "diamante").count() == 0


def test_search_across_the_antimeridian(spark):
    docs = _doctors(spark, [dict(doctor_id=1, latitude=0.0, longitude=-179.99)])
    assert pv.filter_bounding_box(docs, 0.0, 179.99, 20.0).count() == 1
    row = pv.nearest_providers(docs, 0.0, 179.99, "Cardiologia", "Diamante").first()
    assert abs(row.distance_km - 2.224) < 0.01


def test_top_ten_at_one_spot_are_the_lowest_ids(spark):
    docs = _doctors(spark, [dict(doctor_id=i, latitude=1.0, longitude=1.0) for i in range(12, 0, -1)])
    got = [r.doctor_id for r in pv.nearest_providers(docs, 1.0, 1.0, "Cardiologia", "Diamante").orderBy("rank").collect()]
    assert got == list(range(1, 11))
    searches = spark.createDataFrame([(1.0, 1.0, "Diamante", "CARDIOLOGIA", 7)], "s_lat double, s_lon double, s_plan string, s_spec string, key int")
    batch = pv.nearest_providers_batch(searches, docs).orderBy("rank").collect()
    assert [r.doctor_id for r in batch] == list(range(1, 11))


def test_geocoding_no_match_and_two_matches(spark):
    patients = spark.createDataFrame([("1", "n", "Rua Ágata, 10", "Ouro"), ("2", "n", "Nowhere", "Ouro")], PATIENTS)
    places = spark.createDataFrame([(9, "RUA AGATA 10", 1.0, 2.0), (5, "rua agata - 10", 3.0, 4.0)], GEO_PLACES)
    out = {r.tax_id: r for r in mb.geocode_addresses(patients, places).collect()}
    assert out["1"].place_id == 5 and out["1"].location.latitude == 3.0
    assert out["2"].place_id is None and out["2"].location.latitude is None and out["2"].location.longitude is None
