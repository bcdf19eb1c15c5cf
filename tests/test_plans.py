"""Plan checks: every job stays JVM-side (no Python evaluation), no job
forms a cartesian product or a nested-loop join, and filters reach the
Parquet scan where the data allows it."""

import datetime as dt
import os
import tempfile

import pytest

from tessera.operators import providers as pv
from tessera.plans import cards, customers, providers, quality

JOBS = [
    getattr(module, name)
    for module, names in (
        (cards, ["month_total", "sliding_count", "active_customers_sliding", "top_customers", "top_customer_merchants",
                 "top_customer_each_month", "monthly_totals", "merchant_affinity"]),
        (customers, ["cohort_by_income", "customer_activity_summary", "dashboard_by_state", "amount_by_category_branch",
                     "tier_by_state", "retention_call_list"]),
        (providers, ["nearest_providers", "nearest_providers_batch", "coverage_gaps", "provider_referrals",
                     "triage_requests", "extract_specialty_fuzzy", "geocode_addresses", "assistant_answers", "doctor_catchment"]),
        (quality, ["fault_audit", "describe_dataset", "landing_file_audit"]),
    )
    for name in names
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__module__.rsplit(".", 1)[-1] + "." + j.__name__ for j in JOBS])
def test_jobs_stay_in_the_jvm_and_avoid_pairwise_joins(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_box_bounds_reach_the_scan(spark, small_dir):
    plan = _plan(pv.filter_bounding_box(providers.doctors(spark, small_dir), -23.55, -46.63, 20.0))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude" in plan


def test_large_run_settings_scale_partitions_with_input():
    from tessera import session

    small = session.large_run_settings(10 * 2**30, 64)
    huge = session.large_run_settings(100 * 2**40, 8000)
    assert small["spark.sql.adaptive.enabled"] == "true" and small["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(huge["spark.sql.shuffle.partitions"]) == session.MAX_SHUFFLE_PARTITIONS
