"""Hourly monthly-total alert.

The alert is evaluated at minute 0 of every hour, Brasília time: the
current calendar month's transaction total (in Brasília wall-clock time) is
compared with the threshold, every evaluation is appended to an alert log
table, and the ``notify`` callback receives the result row whenever the
alert fires. The Spark work is :func:`tessera.operators.transactions.threshold_alert`;
this module only schedules it. The clock and the sleep are parameters, so
a run can be replayed or tested without waiting.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.operators import transactions as tx
from tessera.sources.storage import path_exists, table_path

ALERT_ZONE = ZoneInfo("America/Sao_Paulo")
DEFAULT_THRESHOLD = 20000.0


def next_evaluation(now: dt.datetime) -> dt.datetime:
    """The next minute 0 of an hour in Brasília time strictly after ``now``
    (an aware datetime), returned in Brasília time."""
    local = now.astimezone(ALERT_ZONE)
    top = local.replace(minute=0, second=0, microsecond=0)
    return top + dt.timedelta(hours=1)


def evaluate(
    txns: DataFrame,
    at: dt.datetime,
    log: str,
    notify: Callable[[Row], None],
    threshold: float = DEFAULT_THRESHOLD,
) -> Row:
    """One evaluation at ``at`` (aware): append the result to the log table
    at ``log`` and notify when triggered. Returns the result row."""
    local = at.astimezone(ALERT_ZONE).replace(tzinfo=None)
    result = tx.threshold_alert(txns, local, threshold).withColumn(
        "evaluated_at", F.lit(local.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    )
    row = result.first()
    result.write.mode("append").parquet(log)
    if row.triggered:
        notify(row)
    return row


def run_hourly(
    spark: SparkSession,
    load_transactions: Callable[[], DataFrame],
    notify: Callable[[Row], None],
    *,
    threshold: float = DEFAULT_THRESHOLD,
    log: str | None = None,
    evaluations: int | None = None,
    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
    sleep: Callable[[float], None] = time.sleep,
) -> list[Row]:
    """Evaluate at every hour's minute 0, Brasília time, ``evaluations``
    times (forever when None). ``load_transactions`` is called at each
    evaluation, so each one sees the transactions landed so far."""
    log = log or table_path(spark, "threshold_alert_log")
    results = []
    count = 0
    while evaluations is None or count < evaluations:
        due = next_evaluation(clock())
        wait = (due - clock()).total_seconds()
        if wait > 0:
            sleep(wait)
        results.append(evaluate(load_transactions(), due, log, notify, threshold))
        count += 1
    return results


def read_log(spark: SparkSession, log: str) -> DataFrame | None:
    return spark.read.parquet(log) if path_exists(spark, log) else None
