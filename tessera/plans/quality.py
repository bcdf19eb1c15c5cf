"""Data-quality jobs over the landed transactions.

Jobs that must leave a table behind (the violation report, the clean and
quarantined transactions) write it under the session's shared folder and
return the table as stored.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the input tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timefmt import EVENT_TIME_PATTERN
from tessera.operators import quality as qa
from tessera.plans.cards import CANONICAL_TRANSACTIONS_SQL, transactions
from tessera.sources.readers import load_table
from tessera.sources.schemas import TRANSACTION_TABLE
from tessera.sources.sinks import replace_table
from tessera.sources.storage import run_path, table_path


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "txn_landing")


def fault_audit(spark: SparkSession, folder: str) -> DataFrame:
    return qa.fault_audit(transactions(spark, folder), load_table(spark, folder, "card_bins"))


def describe_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return qa.column_profile(_landing(spark, folder))


def describe_dataset_approx(spark: SparkSession, folder: str) -> DataFrame:
    return qa.column_profile_approx(_landing(spark, folder))


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return qa.landing_file_audit(_landing(spark, folder))


def alert_on_landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    return qa.late_landing_files(_landing(spark, folder))


def constraint_audit(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Checks every rule in one job and writes the violation report."""
    report = qa.constraint_audit(load_table(spark, folder, "bank_customers"), _landing(spark, folder))
    return replace_table(report, target or table_path(spark, "constraint_violations"))


def split_transactions(
    spark: SparkSession, folder: str, target: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Valid landed rows, and suspect rows with their reasons.

    All rows are written once, divided by ``valid`` into two folders of ``target``
    (by default a new one for each run), which are the transaction table and
    its quarantine."""
    labelled = qa.quality_reasons(
        _landing(spark, folder), load_table(spark, folder, "bank_customers"), load_table(spark, folder, "card_bins")
    )
    typed = labelled.select(
        *[F.col("event_time").alias("ts") if c == "ts" else F.col(c) for c in TRANSACTION_TABLE.fieldNames()],
        "reasons",
        "valid",
    )
    path = target or run_path(spark, "transactions_checked")
    typed.write.mode("overwrite").partitionBy("valid").parquet(path)
    stored = spark.read.schema(typed.schema).parquet(path)
    clean = stored.where("valid").drop("reasons", "valid")
    suspect = stored.where("not valid").drop("valid")
    return clean, suspect


def transaction_quality_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row once, from whichever table it landed in."""
    clean, suspect = split_transactions(spark, folder)
    empty = F.array().cast("array<string>")
    return clean.select("transaction_id", "file_name", empty.alias("reasons"), F.lit(True).alias("valid")).unionByName(
        suspect.select("transaction_id", "file_name", "reasons", F.lit(False).alias("valid"))
    )


def transaction_table_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the transaction table from all landed rows so that it keeps its keys,
    and accounts for every landed row on the day it landed.

    Of each transaction the first row is loaded or, with its reasons, quarantined;
    its other rows are repeats. All rows are written once, divided by ``status``.
    The keys of what was loaded are checked before anything is returned."""
    customers, target = load_table(spark, folder, "bank_customers"), target or table_path(spark, "transactions_by_status")
    landed = qa.arrivals(_landing(spark, folder), customers, load_table(spark, folder, "card_bins"))
    table = replace_table(landed, target, "status")
    broken = qa.key_violations(customers, table.where(F.col("status") == qa.LOADED)).take(1)
    if broken:
        raise ValueError(f"the refreshed table breaks a declared rule: {broken[0]}")
    return qa.landing_account(table)


# ----------------------------------------------------------------- DuckDB SQL


def event_time_sql(col: str) -> str:
    pattern = EVENT_TIME_PATTERN.strip("^$")
    return (
        f"CASE WHEN regexp_full_match({col}, '{pattern}') "
        f"THEN try_cast(regexp_replace({col}, '[.]$', '') AS TIMESTAMP) END"
    )


ALERT_ON_LANDING_LAG_SQL = f"""
WITH t AS (SELECT DISTINCT file_name, transaction_id, landed_at, {event_time_sql('ts')} AS event FROM txn_landing)
SELECT file_name, min(landed_at) AS landed_at, count(*) AS transactions,
       count(*) FILTER (landed_at - event > INTERVAL 24 HOUR) AS late_transactions, min(event) AS oldest_event,
       median(date_diff('microsecond', event, landed_at) / 3.6e9) AS median_lag_hours
FROM t GROUP BY file_name HAVING late_transactions > 0
"""

_BINS_SQL = ", bins AS (SELECT card_brand, list(DISTINCT card_bin) AS bins FROM card_bins GROUP BY card_brand)\n"


def _fault_cases_sql(event_time: str) -> list[tuple[str, str]]:
    return [
        ("bad_time", f"{event_time} IS NULL"),
        ("future_time", f"{event_time} > t.landed_at"),
        ("missing_customer", "t.customer_id IS NULL"),
        ("missing_merchant", "t.merchant_name IS NULL"),
        ("negative_spend", "t.txn_type = 'gasto' AND t.amount < 0"),
        ("bad_installments", "NOT coalesce(t.installments IN (1, 2, 3), false)"),
        ("unknown_brand", "b.bins IS NULL"),
        ("bin_mismatch", "b.bins IS NOT NULL AND NOT coalesce(list_contains(b.bins, t.card_bin), false)"),
        ("missing_cardholder", "t.cardholder IS NULL"),
    ]


def _codes_sql(cases: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({test}, false) THEN '{code}' END" for code, test in cases)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


FAULT_AUDIT_SQL = CANONICAL_TRANSACTIONS_SQL + _BINS_SQL + f"""
SELECT transaction_id, fault FROM (
  SELECT t.transaction_id, unnest({_codes_sql(_fault_cases_sql('t.event_time'))}) AS fault
  FROM txn t LEFT JOIN bins b ON b.card_brand = t.card_brand)
"""

_LANDING_COLUMNS = (
    "transaction_id", "customer_id", "ts", "merchant_name", "merchant_category", "amount", "installments",
    "card_brand", "card_bin", "cardholder", "card_expiry", "currency", "txn_type", "file_name", "landed_at",
)


def _profile_sql(col: str) -> str:
    value = f"({col} + 0.0)" if col == "amount" else col
    return (
        f"SELECT '{col}' AS column_name, count(*) AS rows, count(*) - count({col}) AS nulls, "
        f"count(DISTINCT {value}) AS distinct_values FROM txn_landing"
    )


DESCRIBE_DATASET_SQL = "\nUNION ALL\n".join(_profile_sql(c) for c in _LANDING_COLUMNS)

LANDING_FILE_AUDIT_SQL = f"""
WITH w AS (SELECT *, count(*) AS c FROM txn_landing GROUP BY ALL)
, pf AS (
  SELECT file_name, min(landed_at) AS landed_at, sum(c) AS rows, count(DISTINCT transaction_id) AS distinct_ids,
         sum(c) - count(*) AS repeated_rows,
         sum(CASE WHEN {event_time_sql('ts')} IS NULL THEN c ELSE 0 END) AS bad_time
  FROM w GROUP BY file_name)
, pairs AS (
  SELECT DISTINCT w.file_name, w.transaction_id, pf.landed_at AS fl
  FROM w JOIN pf USING (file_name) WHERE w.transaction_id IS NOT NULL)
, resent AS (
  SELECT file_name, count(*) FILTER (WHERE rn > 1) AS resent_ids FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY fl, file_name) AS rn FROM pairs)
  GROUP BY file_name)
SELECT pf.file_name, pf.landed_at, CAST(pf.rows AS BIGINT) AS rows, pf.distinct_ids,
       CAST(pf.repeated_rows AS BIGINT) AS repeated_rows, coalesce(r.resent_ids, 0) AS resent_ids,
       CAST(pf.bad_time AS BIGINT) AS bad_time
FROM pf LEFT JOIN resent r USING (file_name)
"""

CONSTRAINT_AUDIT_SQL = """
SELECT 'not_null' AS rule, 'bank_customers' AS table_name, 'customer_id' AS column_name,
       CAST(NULL AS VARCHAR) AS key_value, count(*) AS violations
FROM bank_customers WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null', 'txn_landing', 'transaction_id', NULL, count(*)
FROM txn_landing WHERE transaction_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'primary_key', 'bank_customers', 'customer_id', CAST(customer_id AS VARCHAR), count(*)
FROM bank_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'primary_key', 'txn_landing', 'transaction_id', transaction_id, count(*)
FROM txn_landing WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'foreign_key', 'txn_landing', 'customer_id', CAST(customer_id AS VARCHAR), count(*)
FROM txn_landing t WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_customers c WHERE c.customer_id = t.customer_id)
GROUP BY customer_id
"""

_SPLIT_CASES_SQL = _fault_cases_sql("t.event_time") + [
    ("orphan_customer", "t.customer_id IS NOT NULL AND k.customer_id IS NULL"),
    ("bad_type", "NOT coalesce(t.txn_type IN ('gasto', 'estorno'), false)"),
]

TRANSACTION_QUALITY_SPLIT_SQL = "WITH x AS (SELECT 1)" + _BINS_SQL + f"""
, known AS (SELECT DISTINCT customer_id FROM bank_customers WHERE customer_id IS NOT NULL)
, r AS (
  SELECT t.transaction_id, t.file_name, list_sort({_codes_sql(_SPLIT_CASES_SQL)}) AS reasons
  FROM (SELECT *, {event_time_sql('ts')} AS event_time FROM txn_landing) t
  LEFT JOIN bins b ON b.card_brand = t.card_brand
  LEFT JOIN known k ON k.customer_id = t.customer_id)
SELECT transaction_id, file_name, reasons, len(reasons) = 0 AS valid FROM r
"""

TRANSACTION_TABLE_REFRESH_SQL = f"""
WITH reasons AS ({TRANSACTION_QUALITY_SPLIT_SQL})
, landed AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, file_name) AS copy_no FROM txn_landing)
, judged AS (
  SELECT l.*, copy_no > 1 AS repeated, (SELECT bool_and(valid) FROM reasons r
         WHERE r.transaction_id = l.transaction_id AND r.file_name = l.file_name) AS valid
  FROM landed l)
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS landed_rows, count(*) FILTER (repeated) AS repeated_rows,
       count(*) FILTER (NOT repeated AND NOT valid) AS quarantined_rows, count(*) FILTER (NOT repeated AND valid) AS loaded_rows,
       sum(amount) FILTER (NOT repeated AND valid) AS loaded_amount
FROM judged GROUP BY 1
"""
