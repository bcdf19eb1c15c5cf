import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.synthetic import BREAKABLE_FIELDS, CHANGES, CHARGEBACK, FAULT_KINDS, HOUR_WEIGHTS, inject_changes, synthesize_transactions
from tessera.plans.cards import transactions
from tessera.plans.synthetic import fault_audit_recall, transaction_generation
from tessera.sources.readers import load_table
from tests.compare import rows_of_spark

AS_OF = dt.datetime(2025, 12, 31, 12, 0, 0)


def _tables(spark, folder):
    return (load_table(spark, folder, "bank_customers"), load_table(spark, folder, "merchants"),
            load_table(spark, folder, "card_bins"))


def test_same_seed_same_rows_for_any_partitioning(spark, small_dir):
    a = rows_of_spark(synthesize_transactions(*_tables(spark, small_dir), 3000, 7, AS_OF, partitions=1))
    b = rows_of_spark(synthesize_transactions(*_tables(spark, small_dir), 3000, 7, AS_OF, partitions=13))
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    c = rows_of_spark(synthesize_transactions(*_tables(spark, small_dir), 3000, 8, AS_OF, partitions=13))
    assert sorted(map(repr, a)) != sorted(map(repr, c))


@pytest.fixture(scope="module")
def big(spark, mid_dir):
    df = synthesize_transactions(*_tables(spark, mid_dir), 120_000, 11, AS_OF)
    return df.cache()


def test_exactly_n_rows_with_unique_ids_and_valid_keys(spark, big, mid_dir):
    assert big.count() == 120_000
    assert big.select("transaction_id").distinct().count() == 120_000
    customers, merchants, bins = _tables(spark, mid_dir)
    assert big.join(customers, "customer_id", "left_anti").count() == 0
    ordinary = big.where(F.col("fault_kind").isNull())
    assert ordinary.join(merchants, ["merchant_name", "merchant_category"], "left_anti").count() == 0
    assert ordinary.join(bins, ["card_brand", "card_bin"], "left_anti").count() == 0
    assert ordinary.where(~F.col("installments").isin(1, 2, 3)).count() == 0


def test_shares_are_within_one_point(big):
    n = big.count()
    share = lambda cond: big.where(cond).count() / n
    assert abs(share(F.col("txn_type") == "estorno") - 2 / 7) < 0.01
    assert abs(share(F.col("fault_kind").isNotNull()) - 1 / 7) < 0.01
    for kind in FAULT_KINDS:
        assert abs(share(F.col("fault_kind") == kind) - 1 / 49) < 0.01
    ordinary = big.where(F.col("fault_kind").isNull())
    m = ordinary.count()
    assert abs(ordinary.where(F.col("installments") == 1).count() / m - 7 / 9) < 0.01
    hours = dict(ordinary.groupBy(F.hour("ts").alias("h")).count().collect())
    for h, w in enumerate(HOUR_WEIGHTS):
        assert abs(hours.get(h, 0) / m - w / 146) < 0.01
    brands = dict(ordinary.groupBy("card_brand").count().collect())
    assert all(abs(v / m - 1 / len(brands)) < 0.01 for v in brands.values())


def test_each_fault_breaks_its_field(big):
    rows = {k: big.where(F.col("fault_kind") == k) for k in FAULT_KINDS}
    assert rows["future_time"].where(F.col("ts") <= F.lit(AS_OF)).count() == 0
    assert rows["missing_merchant"].where(F.col("merchant_name").isNotNull()).count() == 0
    assert rows["zero_installments"].where(F.col("installments") != 0).count() == 0
    assert rows["unknown_brand"].where(F.col("card_brand") != "UCB").count() == 0
    assert rows["missing_cardholder"].where(F.col("cardholder").isNotNull()).count() == 0
    ordinary = big.where(F.col("fault_kind").isNull())
    assert ordinary.where(F.col("ts") >= F.lit(dt.datetime(2026, 1, 1))).count() == 0
    assert ordinary.where(F.to_date("ts") < F.lit(dt.date(2023, 12, 31))).count() == 0


def test_generation_job_writes_landing_files(spark, small_dir):
    out = transaction_generation(spark, small_dir)
    assert out.count() == load_table(spark, small_dir, "txn_landing").count()
    assert out.where(F.col("ts").isNull()).count() == 0


def test_planted_changes_depend_on_the_transaction_alone(spark, mid_dir):
    bins = load_table(spark, mid_dir, "card_bins")
    landed = transactions(spark, mid_dir).drop("event_time")
    changed = inject_changes(landed, bins, 0.2, 0.35, seed=3)
    some = inject_changes(landed.where("amount > 50").repartition(7), bins, 0.2, 0.35, seed=3)
    every = set(rows_of_spark(changed))
    assert every > set(rows_of_spark(some))
    n = changed.count()
    counts = dict(changed.groupBy("change").count().collect())
    assert set(counts) == set(CHANGES)
    assert abs(counts[CHARGEBACK] / n - 0.2) < 0.02 and all(abs(counts[f] / n - 0.05) < 0.01 for f in BREAKABLE_FIELDS)
    assert set(rows_of_spark(inject_changes(landed, bins, 0.0, 0.0).drop("change"))) == set(rows_of_spark(landed))


def test_audit_finds_every_planted_fault_but_valid_numbers(spark, mid_dir):
    found = {r.change: (r.transactions, r.detected) for r in fault_audit_recall(spark, mid_dir).collect()}
    assert set(found) == set(CHANGES)
    assert found["none"][1] == found[CHARGEBACK][1] == 0 < found["none"][0]
    assert all(found[f][0] == found[f][1] > 0 for f in BREAKABLE_FIELDS if f != "card_bin")
    assert 0 < found["card_bin"][1] <= found["card_bin"][0]
