"""Customer jobs over the customer export, alone or joined with the
deduplicated transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import campaigns
from tessera.operators import customers as cu
from tessera.plans.cards import CANONICAL_TRANSACTIONS_SQL, transactions
from tessera.sources.readers import load_table

EXAMPLE_CUSTOMER_ID = 100003


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "bank_customers")


def income_tier(spark: SparkSession, folder: str) -> DataFrame:
    return cu.with_income_tier(_customers(spark, folder))


def customers_in_tier(spark: SparkSession, folder: str) -> DataFrame:
    return cu.customers_in_tier(_customers(spark, folder), "ESTILO")


def churn_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return cu.churn_cohort(_customers(spark, folder))


def churn_cohort_count(spark: SparkSession, folder: str) -> DataFrame:
    return cu.churn_cohort_count(_customers(spark, folder))


def cohort_channels(spark: SparkSession, folder: str) -> DataFrame:
    return cu.cohort_channels(_customers(spark, folder))


def cohort_by_income(spark: SparkSession, folder: str) -> DataFrame:
    return cu.cohort_by_income(_customers(spark, folder))


def churn_cohort_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return cu.churn_cohort_by_city(_customers(spark, folder))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cu.customer_profile(_customers(spark, folder), EXAMPLE_CUSTOMER_ID)


def tier_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return cu.tier_by_state(_customers(spark, folder))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    return cu.table_preview(_customers(spark, folder))


def distinct_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    return cu.distinct_customer_keys(_customers(spark, folder))


def customer_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cu.customer_activity_summary(transactions(spark, folder), _customers(spark, folder))


def dashboard_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return cu.dashboard_by_state(transactions(spark, folder), _customers(spark, folder))


def amount_by_category_branch(spark: SparkSession, folder: str) -> DataFrame:
    return cu.amount_by_category_branch(transactions(spark, folder), _customers(spark, folder))


def retention_call_list(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.retention_call_list(_customers(spark, folder), transactions(spark, folder))


_TIER_SQL = """CASE WHEN monthly_income > 10000 THEN 'ESTILO' WHEN monthly_income > 5000 THEN 'PRIVATE'
     WHEN monthly_income <= 5000 THEN 'REGULAR' END"""
_STATE_SQL = "CASE state WHEN 'Bahia' THEN 'BA' WHEN 'São Paulo' THEN 'SP' WHEN 'Rio de Janeiro' THEN 'RJ' ELSE state END"
_COHORT_WHERE_SQL = "churn_prone AND tenure_years > 5 AND upper(trim(city)) = upper(trim('Campinas'))"

INCOME_TIER_SQL = f"SELECT DISTINCT customer_id, name, monthly_income, {_TIER_SQL} AS tier FROM bank_customers"

CUSTOMERS_IN_TIER_SQL = f"SELECT * FROM ({INCOME_TIER_SQL}) WHERE tier = 'ESTILO'"

CHURN_COHORT_SQL = f"""
SELECT DISTINCT customer_id, name, email, city, tenure_years, monthly_income, preferred_channel
FROM bank_customers WHERE {_COHORT_WHERE_SQL}
"""

CHURN_COHORT_COUNT_SQL = f"SELECT count(DISTINCT customer_id) AS customers FROM bank_customers WHERE {_COHORT_WHERE_SQL}"

COHORT_CHANNELS_SQL = f"""
SELECT preferred_channel, count(DISTINCT customer_id) AS customers
FROM bank_customers WHERE {_COHORT_WHERE_SQL} GROUP BY 1
"""

COHORT_BY_INCOME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY monthly_income DESC NULLS LAST, customer_id, name) AS INTEGER) AS position,
       customer_id, name, monthly_income
FROM (SELECT DISTINCT customer_id, name, monthly_income FROM bank_customers WHERE {_COHORT_WHERE_SQL})
"""

CHURN_COHORT_BY_CITY_SQL = """
SELECT upper(trim(city)) AS city_key, count(DISTINCT customer_id) AS customers
FROM bank_customers WHERE churn_prone AND tenure_years > 5 AND city IS NOT NULL GROUP BY 1
"""

CUSTOMER_PROFILE_SQL = f"""
SELECT DISTINCT customer_id, satisfaction_index, service_contacts, preferred_channel, email
FROM bank_customers WHERE customer_id = {EXAMPLE_CUSTOMER_ID}
"""

TIER_BY_STATE_SQL = f"""
SELECT {_STATE_SQL} AS state, {_TIER_SQL} AS tier, count(DISTINCT customer_id) AS customers
FROM bank_customers GROUP BY 1, 2
"""

_PREVIEW_ORDER_SQL = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in (
        "customer_id", "name", "email", "state", "city", "branch", "monthly_income", "tenure_years",
        "churn_prone", "preferred_channel", "satisfaction_index", "service_contacts",
    )
)
TABLE_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_PREVIEW_ORDER_SQL}) AS INTEGER) AS position, *
FROM bank_customers ORDER BY {_PREVIEW_ORDER_SQL} LIMIT 10
"""

DISTINCT_CUSTOMER_KEYS_SQL = """
SELECT DISTINCT customer_id FROM bank_customers WHERE customer_id IS NOT NULL ORDER BY 1 LIMIT 9944
"""

CUSTOMER_ACTIVITY_SUMMARY_SQL = CANONICAL_TRANSACTIONS_SQL + f"""
, people AS (SELECT customer_id, max(monthly_income) AS monthly_income FROM bank_customers
             WHERE customer_id IS NOT NULL GROUP BY 1)
, act AS (SELECT customer_id, count(*) AS n,
                 sum(amount) FILTER (WHERE txn_type = 'gasto') AS s,
                 sum(amount) FILTER (WHERE txn_type = 'estorno') AS c,
                 min(event_time) AS f, max(event_time) AS l
          FROM txn WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT p.customer_id, coalesce(a.n, 0) AS txn_count, a.s AS spend_total, a.c AS chargeback_total,
       a.f AS first_ts, a.l AS last_ts, {_TIER_SQL} AS tier
FROM people p LEFT JOIN act a ON a.customer_id = p.customer_id
"""

DASHBOARD_BY_STATE_SQL = CANONICAL_TRANSACTIONS_SQL + f"""
, m AS (SELECT {_STATE_SQL} AS state, customer_id, bool_or(coalesce(churn_prone, false)) AS churn
        FROM bank_customers WHERE customer_id IS NOT NULL GROUP BY 1, 2)
, n AS (SELECT customer_id, count(*) AS n FROM txn WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT m.state, count(*) AS customers, count(*) FILTER (WHERE m.churn) AS churn_customers,
       CAST(coalesce(sum(n.n), 0) AS BIGINT) AS transactions
FROM m LEFT JOIN n ON n.customer_id = m.customer_id GROUP BY m.state
"""

AMOUNT_BY_CATEGORY_BRANCH_SQL = CANONICAL_TRANSACTIONS_SQL + """
SELECT t.merchant_category, b.branch, sum(t.amount) AS total_amount, count(*) AS txn_count
FROM txn t JOIN (SELECT DISTINCT customer_id, branch FROM bank_customers) b ON t.customer_id = b.customer_id
GROUP BY 1, 2
"""

RETENTION_CALL_LIST_SQL = CANONICAL_TRANSACTIONS_SQL + """
, person AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY service_contacts DESC,
      name NULLS LAST, email NULLS LAST, state NULLS LAST, city NULLS LAST, branch NULLS LAST, monthly_income NULLS LAST,
      tenure_years NULLS LAST, churn_prone NULLS LAST, preferred_channel NULLS LAST, satisfaction_index NULLS LAST) AS rn
    FROM bank_customers)
  WHERE rn = 1 AND churn_prone)
, used AS (
  SELECT customer_id, count(*) FILTER (event_time >= TIMESTAMP '2025-10-02 12:00:00') AS recent_txns,
         count(*) FILTER (event_time < TIMESTAMP '2025-10-02 12:00:00') AS previous_txns
  FROM txn WHERE event_time >= TIMESTAMP '2025-07-04 12:00:00' AND event_time < TIMESTAMP '2025-12-31 12:00:00' GROUP BY 1)
SELECT branch, CAST(row_number() OVER (PARTITION BY branch ORDER BY monthly_income DESC NULLS LAST, customer_id) AS INTEGER) AS position,
       customer_id, name, preferred_channel, email, monthly_income, recent_txns, previous_txns
FROM person JOIN used USING (customer_id) WHERE recent_txns < previous_txns
"""
