import pytest
from pyspark.sql import Row

from tessera.operators import customers as cu
from tessera.plans import customers as jobs
from tessera.sources.schemas import CUSTOMERS
from tests.compare import assert_matches_sql, rows_of_spark
from tests.conftest import duck

CASES = [
    (jobs.income_tier, jobs.INCOME_TIER_SQL),
    (jobs.customers_in_tier, jobs.CUSTOMERS_IN_TIER_SQL),
    (jobs.churn_cohort, jobs.CHURN_COHORT_SQL),
    (jobs.churn_cohort_count, jobs.CHURN_COHORT_COUNT_SQL),
    (jobs.cohort_channels, jobs.COHORT_CHANNELS_SQL),
    (jobs.cohort_by_income, jobs.COHORT_BY_INCOME_SQL),
    (jobs.churn_cohort_by_city, jobs.CHURN_COHORT_BY_CITY_SQL),
    (jobs.customer_profile, jobs.CUSTOMER_PROFILE_SQL),
    (jobs.tier_by_state, jobs.TIER_BY_STATE_SQL),
    (jobs.table_preview, jobs.TABLE_PREVIEW_SQL),
    (jobs.distinct_customer_keys, jobs.DISTINCT_CUSTOMER_KEYS_SQL),
    (jobs.customer_activity_summary, jobs.CUSTOMER_ACTIVITY_SUMMARY_SQL),
    (jobs.dashboard_by_state, jobs.DASHBOARD_BY_STATE_SQL),
    (jobs.retention_call_list, jobs.RETENTION_CALL_LIST_SQL),
    (jobs.amount_by_category_branch, jobs.AMOUNT_BY_CATEGORY_BRANCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_customer_jobs_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), sql)


def _customers(spark, rows):
    full = [dict({f: None for f in CUSTOMERS.fieldNames()}, **r) for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], CUSTOMERS)


def test_income_tier_boundaries(spark):
    incomes = [5000.0, 5000.01, 10000.0, 10000.01, None]
    df = _customers(spark, [{"customer_id": i, "name": "x", "monthly_income": v} for i, v in enumerate(incomes)])
    tiers = dict((r.customer_id, r.tier) for r in cu.with_income_tier(df).collect())
    assert [tiers[i] for i in range(5)] == ["REGULAR", "PRIVATE", "PRIVATE", "ESTILO", None]


def test_state_recode_is_exact(spark):
    states = ["Bahia", "bahia", "Minas Gerais", None, "São Paulo", "Sao Paulo", " Bahia"]
    df = _customers(spark, [{"customer_id": i, "state": s} for i, s in enumerate(states)])
    out = dict((r.customer_id, r.state) for r in cu.recode_states(df).collect())
    assert [out[i] for i in range(len(states))] == ["BA", "bahia", "Minas Gerais", None, "SP", "Sao Paulo", " Bahia"]


def test_churn_cohort_tenure_is_strict_and_city_trimmed(spark):
    rows = [
        {"customer_id": 1, "city": "Campinas", "tenure_years": 5, "churn_prone": True},
        {"customer_id": 2, "city": " CAMPINAS ", "tenure_years": 6, "churn_prone": True},
        {"customer_id": 3, "city": None, "tenure_years": 9, "churn_prone": True},
        {"customer_id": 4, "city": "campinas", "tenure_years": 9, "churn_prone": False},
        {"customer_id": 5, "city": "Campinás", "tenure_years": 9, "churn_prone": True},
    ]
    ids = sorted(r.customer_id for r in cu.churn_cohort(_customers(spark, rows)).collect())
    assert ids == [2]
    assert cu.churn_cohort_count(_customers(spark, rows), city="Nowhere").first().customers == 0


def test_cohort_by_income_puts_nulls_last(spark):
    rows = [
        {"customer_id": 1, "name": "a", "city": "Campinas", "tenure_years": 8, "churn_prone": True, "monthly_income": None},
        {"customer_id": 2, "name": "b", "city": "Campinas", "tenure_years": 8, "churn_prone": True, "monthly_income": 10.0},
        {"customer_id": 3, "name": "c", "city": "Campinas", "tenure_years": 8, "churn_prone": True, "monthly_income": 99.0},
    ]
    out = rows_of_spark(cu.cohort_by_income(_customers(spark, rows)).orderBy("position"))
    assert [r[1] for r in out] == [3, 2, 1]
