"""Overdue alerts of a stream that is stopped and started again, its files in any order."""

import datetime as dt

from sparkdq.streaming.overdue import overdue_alerts, run_overdue_alerts


def at(hour: float) -> dt.datetime:
    return dt.datetime(2025, 3, 1) + dt.timedelta(hours=hour)


def test_reports_survive_a_restart_and_are_withdrawn_when_files_come_late(spark, tmp_path):
    """All rows are made up for the test."""
    txns, alerts, state = (str(tmp_path / name) for name in ("txns", "alerts", "state"))

    def run(landed, fired):
        rows = spark.createDataFrame(landed, "transaction_id long, ingest_ts timestamp, amount int")
        rows.coalesce(1).write.mode("append").parquet(txns)
        rows = spark.createDataFrame(fired, "alert_id long, transaction_id long, alert_ts timestamp")
        rows.coalesce(1).write.mode("append").parquet(alerts)
        run_overdue_alerts(spark, alerts, txns, state).awaitTermination()
        return {r["alert_id"]: (r["due_ts"], r["reported_in"]) for r in overdue_alerts(spark, state).collect()}

    fired = [
        (1, 10, at(0)), (1, 10, at(0)),  # landed long before
        (2, 20, at(0)),  # lands too late
        (3, 30, at(10)),  # never lands, due later
        (4, None, at(0)), (5, 50, None),
        (6, 60, at(0)),  # in time, but its file comes late
        (7, 70, at(0)),  # lands at the last moment
    ]
    first = run([(10, at(-999), 1), (70, at(24), 1), (None, at(25), 1)], fired)
    assert first == {2: (at(24), 0), 6: (at(24), 0)}
    second = run([(20, at(34), 1), (60, at(3), 1), (60, at(30), 1)], [(2, 20, at(0)), (8, 10, at(9))])
    assert second == {2: (at(24), 0)}
    third = run([(20, at(34.5), 1)], [(2, 20, at(0))])
    assert third == {2: (at(24), 0), 3: (at(34), 2)}
