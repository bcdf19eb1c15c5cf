"""Card-transaction jobs: each reads the landed transactions (and, where
needed, the customer export) from a folder of tables and returns a DataFrame.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the input tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import campaigns
from tessera.operators import spending as sp
from tessera.operators import transactions as tx
from tessera.sources.readers import load_table


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated, time-parsed transactions of ``folder``."""
    return tx.canonical_transactions(load_table(spark, folder, "txn_landing"))


def month_total(spark: SparkSession, folder: str) -> DataFrame:
    return tx.month_total(transactions(spark, folder))


def threshold_alert(spark: SparkSession, folder: str) -> DataFrame:
    return tx.threshold_alert(transactions(spark, folder))


def count_yesterday(spark: SparkSession, folder: str) -> DataFrame:
    return tx.count_yesterday(transactions(spark, folder))


def count_last_month(spark: SparkSession, folder: str) -> DataFrame:
    return tx.count_last_month(transactions(spark, folder))


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return tx.monthly_totals(transactions(spark, folder))


def sliding_count(spark: SparkSession, folder: str) -> DataFrame:
    return tx.sliding_count(transactions(spark, folder))


def active_customers_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return tx.active_customers_sliding(transactions(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return tx.top_customers(transactions(spark, folder))


def top_customer_last_month(spark: SparkSession, folder: str) -> DataFrame:
    return tx.top_customer_last_month(transactions(spark, folder), load_table(spark, folder, "bank_customers"))


def top_customer_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return tx.top_customer_merchants(transactions(spark, folder))


def top_customer_each_month(spark: SparkSession, folder: str) -> DataFrame:
    return tx.top_customer_each_month(transactions(spark, folder))


def monthly_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    return tx.monthly_alert_history(transactions(spark, folder))


def chargeback_rate_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return tx.chargeback_rate_by_merchant(transactions(spark, folder))


def currency_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return tx.currency_mix_by_month(transactions(spark, folder))


def customer_monthly_bills(spark: SparkSession, folder: str) -> DataFrame:
    return sp.monthly_bills(transactions(spark, folder))


def activity_retention(spark: SparkSession, folder: str) -> DataFrame:
    return sp.activity_retention(transactions(spark, folder))


def merchant_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.merchant_affinity(transactions(spark, folder))


# The first-landed copy of every transaction, with its parsed event time.
CANONICAL_TRANSACTIONS_SQL = r"""
WITH txn AS (
  SELECT * EXCLUDE (copy_no),
         CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{0,6})?')
              THEN try_cast(regexp_replace(ts, '[.]$', '') AS TIMESTAMP) END AS event_time
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, file_name) AS copy_no
        FROM txn_landing)
  WHERE copy_no = 1
)
"""

MONTH_TOTAL_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT DATE '2025-12-01' AS month_start, sum(amount) AS total
FROM txn WHERE event_time >= TIMESTAMP '2025-12-01' AND event_time < TIMESTAMP '2026-01-01'
"""

THRESHOLD_ALERT_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT DATE '2025-12-01' AS month_start, sum(amount) AS total, CAST(20000 AS DOUBLE) AS threshold,
       coalesce(sum(amount) > 20000, false) AS triggered
FROM txn WHERE event_time >= TIMESTAMP '2025-12-01' AND event_time < TIMESTAMP '2026-01-01'
"""

COUNT_YESTERDAY_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT DATE '2025-12-30' AS day, count(*) AS txn_count
FROM txn WHERE event_time >= TIMESTAMP '2025-12-30' AND event_time < TIMESTAMP '2025-12-31'
"""

COUNT_LAST_MONTH_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT DATE '2025-11-01' AS month_start, count(*) AS txn_count
FROM txn WHERE event_time >= TIMESTAMP '2025-11-01' AND event_time < TIMESTAMP '2025-12-01'
"""

MONTHLY_TOTALS_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, count(*) AS txn_count,
       sum(amount) AS total_amount,
       count(*) FILTER (WHERE txn_type = 'estorno') AS chargeback_count,
       sum(amount) FILTER (WHERE txn_type = 'estorno') AS chargeback_amount
FROM txn WHERE event_time IS NOT NULL GROUP BY 1
"""

SLIDING_COUNT_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT CAST(CAST(event_time AS DATE) + CAST(r.o AS INTEGER) AS TIMESTAMP) AS window_end, count(*) AS txn_count
FROM txn, range(1, 91) AS r(o) WHERE event_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""

ACTIVE_CUSTOMERS_SLIDING_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT CAST(CAST(event_time AS DATE) + CAST(r.o AS INTEGER) AS TIMESTAMP) AS window_end,
       count(DISTINCT customer_id) AS active_customers
FROM txn, range(1, 91) AS r(o) WHERE event_time IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1
"""

TOP_CUSTOMERS_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, customer_id) AS INTEGER) AS rank, customer_id, txn_count
FROM (SELECT customer_id, count(*) AS txn_count FROM txn WHERE customer_id IS NOT NULL GROUP BY 1)
ORDER BY txn_count DESC, customer_id LIMIT 10
"""

_LAST_MONTH_LEADER_SQL = """
, leader AS (
  SELECT customer_id, count(*) AS txn_count FROM txn
  WHERE customer_id IS NOT NULL AND event_time >= TIMESTAMP '2025-11-01' AND event_time < TIMESTAMP '2025-12-01'
  GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
)
"""

TOP_CUSTOMER_LAST_MONTH_SQL = CANONICAL_TRANSACTIONS_SQL + _LAST_MONTH_LEADER_SQL + """
SELECT DISTINCT l.customer_id, c.name, c.churn_prone, l.txn_count
FROM leader l JOIN bank_customers c ON c.customer_id = l.customer_id
"""

TOP_CUSTOMER_MERCHANTS_SQL = CANONICAL_TRANSACTIONS_SQL + _LAST_MONTH_LEADER_SQL + """
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, merchant_name) AS INTEGER) AS rank,
       customer_id, merchant_name, txn_count
FROM (SELECT t.customer_id, t.merchant_name, count(*) AS txn_count
      FROM txn t JOIN leader l ON t.customer_id = l.customer_id
      WHERE t.merchant_name IS NOT NULL GROUP BY 1, 2)
ORDER BY txn_count DESC, merchant_name LIMIT 10
"""

TOP_CUSTOMER_EACH_MONTH_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT month_start, customer_id, txn_count FROM (
  SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY txn_count DESC, customer_id) AS rn
  FROM (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, customer_id, count(*) AS txn_count
        FROM txn WHERE event_time IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1
"""

MONTHLY_ALERT_HISTORY_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, sum(amount) AS total,
       sum(amount) > 20000 AS triggered
FROM txn WHERE event_time IS NOT NULL GROUP BY 1
"""

CHARGEBACK_RATE_BY_MERCHANT_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT merchant_name, merchant_category, count(*) AS txn_count,
       count(*) FILTER (WHERE txn_type = 'estorno') AS chargeback_count,
       sum(amount) FILTER (WHERE txn_type = 'estorno') AS chargeback_amount,
       (count(*) FILTER (WHERE txn_type = 'estorno')) / count(*) AS chargeback_share
FROM txn WHERE merchant_name IS NOT NULL GROUP BY 1, 2
"""

CURRENCY_MIX_BY_MONTH_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, currency, count(*) AS txn_count,
       sum(amount) AS total_amount
FROM txn WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_MONTHLY_BILLS_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT customer_id, CAST(date_trunc('month', event_time) + to_months(CAST(part AS INTEGER)) AS DATE) AS bill_month, currency,
       count(*) AS parts_due, sum(amount / installments) AS bill_amount
FROM txn, unnest(range(installments)) AS parts(part)
WHERE customer_id IS NOT NULL AND event_time IS NOT NULL AND installments IN (1, 2, 3)
GROUP BY ALL
"""

ACTIVITY_RETENTION_SQL = CANONICAL_TRANSACTIONS_SQL + """
, active AS (SELECT DISTINCT customer_id, date_trunc('month', event_time) AS month FROM txn
             WHERE customer_id IS NOT NULL AND event_time IS NOT NULL)
, cohort AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1)
, size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
, later AS (SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM active)) + 1)) AS months_after FROM size)
SELECT CAST(l.cohort_month AS DATE) AS cohort_month, CAST(months_after AS INTEGER) AS months_after, cohort_size,
       count(a.customer_id) AS active_customers, count(a.customer_id) / cohort_size AS retention
FROM later l LEFT JOIN (SELECT * FROM active JOIN cohort USING (customer_id)) a
  ON a.cohort_month = l.cohort_month AND a.month = l.cohort_month + to_months(CAST(months_after AS INTEGER))
GROUP BY l.cohort_month, months_after, cohort_size
"""

MERCHANT_AFFINITY_SQL = CANONICAL_TRANSACTIONS_SQL + """
, used AS (SELECT DISTINCT customer_id, merchant_name AS m FROM txn
           WHERE txn_type = 'gasto' AND customer_id IS NOT NULL AND merchant_name IS NOT NULL)
, size AS (SELECT m, count(*) AS n FROM used GROUP BY 1)
, pair AS (SELECT a.m AS merchant_a, b.m AS merchant_b, count(*) AS shared_customers
           FROM used a JOIN used b ON a.customer_id = b.customer_id AND a.m < b.m GROUP BY ALL)
SELECT merchant_a, merchant_b, sa.n AS customers_a, sb.n AS customers_b, shared_customers,
       shared_customers * (SELECT count(DISTINCT customer_id) FROM used) / (sa.n * sb.n) AS lift
FROM pair JOIN size sa ON sa.m = merchant_a JOIN size sb ON sb.m = merchant_b
"""
