import datetime as dt
import os
import tempfile

from tessera.plans import alerting
from tessera.plans.cards import transactions

UTC = dt.timezone.utc


def test_next_evaluation_is_the_next_brasilia_hour():
    now = dt.datetime(2025, 12, 31, 14, 59, 30, tzinfo=UTC)  # 11:59:30 in Brasília
    due = alerting.next_evaluation(now)
    assert (due.hour, due.minute, due.second) == (12, 0, 0)
    assert due.astimezone(UTC) == dt.datetime(2025, 12, 31, 15, 0, tzinfo=UTC)
    exact = dt.datetime(2025, 12, 31, 15, 0, 0, tzinfo=UTC)
    assert alerting.next_evaluation(exact).astimezone(UTC) == dt.datetime(2025, 12, 31, 16, 0, tzinfo=UTC)


def test_hourly_run_logs_every_evaluation_and_notifies_when_triggered(spark, small_dir):
    # a made-up clock that starts 10 minutes before an hour and advances by
    # whatever the loop sleeps
    state = {"now": dt.datetime(2025, 12, 20, 12, 50, tzinfo=UTC)}
    slept = []

    def sleep(seconds):
        slept.append(seconds)
        state["now"] += dt.timedelta(seconds=seconds)

    notices = []
    log = os.path.join(tempfile.mkdtemp(prefix="alerts-"), "log")
    rows = alerting.run_hourly(
        spark, lambda: transactions(spark, small_dir), notices.append, threshold=0.0, log=log,
        evaluations=2, clock=lambda: state["now"], sleep=sleep,
    )
    assert slept[0] == 600.0 and slept[1] == 3600.0
    assert [r.evaluated_at for r in rows] == [dt.datetime(2025, 12, 20, 10, 0), dt.datetime(2025, 12, 20, 11, 0)]
    assert spark.read.parquet(log).count() == 2
    assert len(notices) == sum(1 for r in rows if r.triggered)
