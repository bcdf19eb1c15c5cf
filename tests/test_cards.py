import pytest

from tessera.plans import cards
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    (cards.month_total, cards.MONTH_TOTAL_SQL),
    (cards.threshold_alert, cards.THRESHOLD_ALERT_SQL),
    (cards.count_yesterday, cards.COUNT_YESTERDAY_SQL),
    (cards.count_last_month, cards.COUNT_LAST_MONTH_SQL),
    (cards.monthly_totals, cards.MONTHLY_TOTALS_SQL),
    (cards.sliding_count, cards.SLIDING_COUNT_SQL),
    (cards.active_customers_sliding, cards.ACTIVE_CUSTOMERS_SLIDING_SQL),
    (cards.top_customers, cards.TOP_CUSTOMERS_SQL),
    (cards.top_customer_last_month, cards.TOP_CUSTOMER_LAST_MONTH_SQL),
    (cards.top_customer_merchants, cards.TOP_CUSTOMER_MERCHANTS_SQL),
    (cards.top_customer_each_month, cards.TOP_CUSTOMER_EACH_MONTH_SQL),
    (cards.monthly_alert_history, cards.MONTHLY_ALERT_HISTORY_SQL),
    (cards.chargeback_rate_by_merchant, cards.CHARGEBACK_RATE_BY_MERCHANT_SQL),
    (cards.customer_monthly_bills, cards.CUSTOMER_MONTHLY_BILLS_SQL),
    (cards.activity_retention, cards.ACTIVITY_RETENTION_SQL),
    (cards.merchant_affinity, cards.MERCHANT_AFFINITY_SQL),
    (cards.currency_mix_by_month, cards.CURRENCY_MIX_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_card_jobs_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), sql)


def test_sliding_count_is_ordered_and_sums_to_ninety_per_transaction(spark, small_dir):
    from pyspark.sql import functions as F

    result = cards.sliding_count(spark, small_dir)
    ends = [r.window_end for r in result.collect()]
    assert ends == sorted(ends)
    timed = cards.transactions(spark, small_dir).where(F.col("event_time").isNotNull()).count()
    assert result.agg(F.sum("txn_count")).first()[0] == 90 * timed
