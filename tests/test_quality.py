import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from tessera.plans import quality as jobs
from tessera.sources.schemas import LANDING
from tests.compare import assert_matches_sql, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = [
    (jobs.fault_audit, jobs.FAULT_AUDIT_SQL),
    (jobs.describe_dataset, jobs.DESCRIBE_DATASET_SQL),
    (jobs.alert_on_landing_lag, jobs.ALERT_ON_LANDING_LAG_SQL),
    (jobs.landing_file_audit, jobs.LANDING_FILE_AUDIT_SQL),
    (jobs.constraint_audit, jobs.CONSTRAINT_AUDIT_SQL),
    (jobs.transaction_quality_split, jobs.TRANSACTION_QUALITY_SPLIT_SQL),
    (jobs.transaction_table_refresh, jobs.TRANSACTION_TABLE_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quality_jobs_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_approximate_profile_is_within_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    approx = {r[0]: r for r in rows_of_spark(jobs.describe_dataset_approx(spark, folder))}
    exact = {r[0]: r for r in rows_of_duck(duck(folder), jobs.DESCRIBE_DATASET_SQL)}
    assert approx.keys() == exact.keys() and len(exact) == 15
    for name, (_, rows, nulls, distinct) in exact.items():
        assert approx[name][1] == rows and approx[name][2] == nulls
        if distinct <= 1000:
            assert approx[name][3] == distinct, name
        else:
            assert abs(approx[name][3] - distinct) <= 0.05 * distinct, name


def test_split_puts_every_row_in_exactly_one_table(spark, odd_dir):
    clean, suspect = jobs.split_transactions(spark, odd_dir)
    landed = spark.read.parquet(f"{odd_dir}/txn_landing.parquet").count()
    assert clean.count() + suspect.count() == landed
    assert suspect.where(F.size("reasons") == 0).count() == 0
    assert "reasons" not in clean.columns


def _landing(spark, rows):
    base = {f: None for f in LANDING.fieldNames()}
    return spark.createDataFrame([Row(**dict(base, **r)) for r in rows], LANDING)


def test_file_audit_finds_re_sent_ids_without_joining_them_back(spark, small_dir):
    plan = jobs.landing_file_audit(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) == 2 and not any("transaction_id" in line for line in joins)


def test_refreshed_table_keeps_its_keys_and_takes_late_files(spark, odd_dir, tmp_path):
    from tessera.sources.readers import load_table
    from tessera.sources.storage import path_exists

    folder, target = str(tmp_path / "tables"), str(tmp_path / "transactions")
    landing = load_table(spark, odd_dir, "txn_landing")
    for name in ("bank_customers", "card_bins"):
        load_table(spark, odd_dir, name).write.parquet(f"{folder}/{name}.parquet")
    early = landing.where("landed_at >= '2025-08-01'")  # the files of July come last
    early.write.parquet(f"{folder}/txn_landing.parquet")
    account = lambda: sorted(rows_of_spark(jobs.transaction_table_refresh(spark, folder, target)))
    first = account()
    assert account() == first
    early_loaded = spark.read.parquet(target).where("status = 'loaded'").count()
    landing.where("landed_at < '2025-08-01'").write.mode("append").parquet(f"{folder}/txn_landing.parquet")
    late = account()
    assert path_exists(spark, target) and sum(r[1] for r in late) == landing.count()
    assert all(r[1] == r[2] + r[3] + r[4] for r in late)
    table = spark.read.parquet(target)
    loaded = table.where("status = 'loaded'")
    assert loaded.count() == sum(r[4] for r in late) > early_loaded
    assert loaded.select("transaction_id").distinct().count() == loaded.count()
    assert table.where("status = 'quarantined' and size(reasons) = 0").count() == 0
