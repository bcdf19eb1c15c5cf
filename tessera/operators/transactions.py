"""Operators over card transactions.

Landed rows repeat: a file can hold the same transaction twice and a later
file can re-send it. :func:`canonical_transactions` keeps one copy per
``transaction_id`` (earliest ``landed_at``, then least ``file_name``) and
parses the event time; every analytic operator below takes its output.

Scale notes. The dedupe is a ``row_number() = 1`` filter, which Spark plans
with a partial ``WindowGroupLimit`` before the shuffle, so a transaction
re-sent many times costs one row per map task, not one per copy. Calendar
operators take their instant as a parameter (never the wall clock) and test
half-open ranges. Rankings aggregate first, with map-side partial
aggregation, so a customer holding a large share of all rows never lands in
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.timefmt import (
    add_months,
    as_timestamp,
    date_literal,
    midnight,
    month_start,
    ntz_literal,
    parse_event_time,
)
from tessera.operators.spending import window_totals
from tessera.sources.schemas import TRANSACTION_TABLE
from tessera.sources.storage import cut_lineage

DEFAULT_AS_OF = dt.datetime(2025, 12, 31, 12, 0, 0)
WINDOW_DAYS = 90


def canonical_transactions(landing: DataFrame) -> DataFrame:
    """One row per transaction id, the first-landed copy, with ``event_time``
    (the parsed ``ts``; null when unparseable)."""
    first = Window.partitionBy("transaction_id").orderBy("landed_at", "file_name")
    return (
        landing.withColumn("_copy", F.row_number().over(first))
        .where(F.col("_copy") == 1)
        .drop("_copy")
        .withColumn("event_time", parse_event_time("ts"))
    )


def typed_transactions(landing: DataFrame, *more: str) -> DataFrame:
    """Landed rows as table rows, one per input row (no dedupe): ``ts``
    parsed to ``timestamp_ntz`` (null for bad text, never an error), the
    other payload columns, ``file_name`` and ``more`` unchanged."""
    columns = [*TRANSACTION_TABLE.fieldNames(), *more]
    return landing.select(*[parse_event_time("ts").alias("ts") if c == "ts" else F.col(c) for c in columns])


def _in_range(col: Column, start: dt.datetime, end: dt.datetime) -> Column:
    return (col >= ntz_literal(start)) & (col < ntz_literal(end))


def month_total(txns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sum of amounts in the calendar month of ``as_of``, including rows dated
    after ``as_of``, chargebacks and every currency; null when the month is
    empty."""
    first = month_start(as_timestamp(as_of))
    nxt = add_months(first, 1)
    return txns.where(_in_range(F.col("event_time"), midnight(first), midnight(nxt))).agg(
        date_literal(first).alias("month_start"), F.sum("amount").alias("total")
    )


def threshold_alert(txns: DataFrame, as_of=DEFAULT_AS_OF, threshold: float = 20000.0) -> DataFrame:
    """One row: the month's total, the threshold and whether the total is
    strictly above it (an empty month is not triggered)."""
    return month_total(txns, as_of).select(
        "month_start",
        "total",
        F.lit(float(threshold)).alias("threshold"),
        F.coalesce(F.col("total") > F.lit(float(threshold)), F.lit(False)).alias("triggered"),
    )


def count_yesterday(txns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transactions on the calendar day before ``as_of``'s date."""
    today = as_timestamp(as_of).date()
    day = today - dt.timedelta(days=1)
    return txns.where(_in_range(F.col("event_time"), midnight(day), midnight(today))).agg(
        date_literal(day).alias("day"), F.count(F.lit(1)).alias("txn_count")
    )


def count_last_month(txns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transactions in the calendar month before ``as_of``'s month."""
    this_month = month_start(as_timestamp(as_of))
    previous = add_months(this_month, -1)
    return txns.where(
        _in_range(F.col("event_time"), midnight(previous), midnight(this_month))
    ).agg(date_literal(previous).alias("month_start"), F.count(F.lit(1)).alias("txn_count"))


def monthly_totals(txns: DataFrame) -> DataFrame:
    """Per calendar month with data: count, total, chargeback count and amount."""
    chargeback = F.col("txn_type") == "estorno"
    return (
        txns.where(F.col("event_time").isNotNull())
        .groupBy(F.trunc("event_time", "MM").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            F.count_if(chargeback).alias("chargeback_count"),
            F.sum(F.when(chargeback, F.col("amount"))).alias("chargeback_amount"),
        )
    )


def monthly_alert_history(txns: DataFrame, threshold: float = 20000.0) -> DataFrame:
    """Every calendar month with data: its total and whether the monthly
    alert (total strictly above ``threshold``) fires for it."""
    return (
        txns.where(F.col("event_time").isNotNull())
        .groupBy(F.trunc("event_time", "MM").alias("month_start"))
        .agg(F.sum("amount").alias("total"))
        .withColumn("triggered", F.col("total") > F.lit(float(threshold)))
    )


def chargeback_rate_by_merchant(txns: DataFrame) -> DataFrame:
    """Per named merchant and category: transactions, chargebacks, their
    share and chargeback amount, to spot merchants with unusual dispute
    rates. One hash aggregate."""
    chargeback = F.col("txn_type") == "estorno"
    return (
        txns.where(F.col("merchant_name").isNotNull())
        .groupBy("merchant_name", "merchant_category")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(chargeback).alias("chargeback_count"),
            F.sum(F.when(chargeback, F.col("amount"))).alias("chargeback_amount"),
        )
        .withColumn("chargeback_share", F.col("chargeback_count") / F.col("txn_count"))
    )


def currency_mix_by_month(txns: DataFrame) -> DataFrame:
    """Per calendar month and currency: transactions and amount, since every
    monthly total mixes currencies. Null event times are left out."""
    return (
        txns.where(F.col("event_time").isNotNull())
        .groupBy(F.trunc("event_time", "MM").alias("month_start"), "currency")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
    )


def daily_counts(txns: DataFrame) -> DataFrame:
    """Transactions per event day (``day`` date, ``txn_count``)."""
    return (
        txns.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )


def sliding_from_daily(daily: DataFrame, days: int = WINDOW_DAYS, slide_days: int = 1) -> DataFrame:
    """Turn per-day counts into windows of ``days`` days that start at the midnight
    of every ``slide_days``-th day. The fan-out comes *after* aggregation: it is
    bounded by the calendar, not by the number of transactions."""
    windows = window_totals(daily, days, slide_days)
    return windows.select(F.date_add("window_start", days).cast("timestamp_ntz").alias("window_end"), "txn_count")


def sliding_count(txns: DataFrame, days: int = WINDOW_DAYS, slide_days: int = 1) -> DataFrame:
    """Transaction counts per ``days``-day window sliding by ``slide_days``, labelled
    by window end (a midnight), ordered by window end. Null event times count
    nowhere; windows without transactions are absent."""
    return sliding_from_daily(daily_counts(txns), days, slide_days).orderBy("window_end")


def active_customers_sliding(txns: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Distinct active customers per sliding window, exactly.

    A customer active on day d is active in the windows ending d+1 .. d+days.
    With the customer's previous active day p, the run of windows this day
    adds starts at max(d+1, p+days+1), so each (customer, day) contributes one
    +1 and one -1 to a per-day delta table and a running sum over the calendar
    gives the distinct count. Work is one aggregate to (customer, day), one
    lag per customer over at most one row per calendar day, and a running sum
    over the calendar."""
    active = (
        txns.where(F.col("event_time").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", F.to_date("event_time").alias("day"))
        .distinct()
    )
    per_customer = Window.partitionBy("customer_id").orderBy("day")
    previous = F.lag("day").over(per_customer)
    runs = active.select(
        F.when(previous.isNull() | (F.date_add(previous, days + 1) <= F.date_add("day", 1)), F.date_add("day", 1))
        .otherwise(F.date_add(previous, days + 1))
        .alias("start"),
        F.date_add("day", days + 1).alias("stop"),
    )
    deltas = (
        runs.select(F.explode(F.array(F.struct(F.col("start").alias("d"), F.lit(1).alias("v")),
                                      F.struct(F.col("stop").alias("d"), F.lit(-1).alias("v")))).alias("e"))
        .groupBy(F.col("e.d").alias("end_day"))
        .agg(F.sum("e.v").alias("delta"))
    )
    calendar = deltas.agg(F.min("end_day").alias("lo"), F.max("end_day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("end_day")
    )
    running = Window.orderBy("end_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(deltas, "end_day", "left")
        .select("end_day", F.sum(F.coalesce("delta", F.lit(0))).over(running).alias("active_customers"))
        .where(F.col("active_customers") > 0)
        .select(F.col("end_day").cast("timestamp_ntz").alias("window_end"),
                F.col("active_customers").cast("bigint"))
    )


def _ranked(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based rank. The limit sits next
    to the sort, so Spark plans a top-k (TakeOrderedAndProject), not a full
    sort; the rank is then numbered over at most ``k`` rows."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), "*")


def customer_counts(txns: DataFrame) -> DataFrame:
    return txns.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count")
    )


def top_customers(txns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most transactions; ties to the lower id."""
    return _ranked(customer_counts(txns), [F.desc("txn_count"), F.asc("customer_id")], k)


def last_month_leader(txns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """At most one row: the customer with most transactions in the month
    before ``as_of``'s month (ties to the lower id) and that count."""
    this_month = month_start(as_timestamp(as_of))
    previous = add_months(this_month, -1)
    in_month = txns.where(_in_range(F.col("event_time"), midnight(previous), midnight(this_month)))
    return customer_counts(in_month).orderBy(F.desc("txn_count"), F.asc("customer_id")).limit(1)


def top_customer_last_month(txns: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Name and churn flag of last month's most active customer, one row per
    distinct (name, churn_prone) version found for that id."""
    leader = last_month_leader(txns, as_of)
    versions = customers.select("customer_id", "name", "churn_prone").distinct()
    # the leader is a single row by construction, so broadcasting it is bounded
    return versions.join(F.broadcast(leader), "customer_id", "inner").select(
        "customer_id", "name", "churn_prone", "txn_count"
    )


def top_customer_merchants(txns: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Most used merchants, over all history, of last month's leader."""
    this_month = month_start(as_timestamp(as_of))
    last_month = _in_range(F.col("event_time"), midnight(add_months(this_month, -1)), midnight(this_month))
    # one pass over the transactions; both the leader and the merchants come from these counts
    per_merchant = cut_lineage(
        txns.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "merchant_name")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.count_if(last_month).alias("_recent"))
    )
    recent = per_merchant.groupBy("customer_id").agg(F.sum("_recent").alias("_recent")).where(F.col("_recent") > 0)
    leader = recent.orderBy(F.desc("_recent"), F.asc("customer_id")).limit(1).select("customer_id")
    theirs = per_merchant.join(F.broadcast(leader), "customer_id", "left_semi")
    counts = theirs.where(F.col("merchant_name").isNotNull()).drop("_recent")
    return _ranked(counts, [F.desc("txn_count"), F.asc("merchant_name")], k).select(
        "rank", "customer_id", "merchant_name", "txn_count"
    )


def top_customer_each_month(txns: DataFrame) -> DataFrame:
    """The most active customer of every calendar month (ties to the lower
    id). Both steps are hash aggregates with partial aggregation; the second
    picks the maximum of (count, -id) per month."""
    per_month = (
        txns.where(F.col("event_time").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.trunc("event_time", "MM").alias("month_start"), "customer_id")
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )
    best = per_month.groupBy("month_start").agg(
        F.max(F.struct("txn_count", (-F.col("customer_id")).alias("neg_id"))).alias("best")
    )
    return best.select(
        "month_start",
        (-F.col("best.neg_id")).alias("customer_id"),
        F.col("best.txn_count").alias("txn_count"),
    )
