"""Alerts whose transaction does not land in time, reported while both tables arrive.

Alerts and transactions are read as one stream of landing files. Its clock is the latest landing time
of any transaction. Each batch stores the first landing of every transaction id in it, and the *open*
alerts: those whose transaction has not landed by their due time. An open alert is overdue once the
clock has passed its due time. ``reported_in`` is the batch that found it so, which lets a consumer
take each report once.

A batch compares earlier open alerts with what landed in it, and only its own new alerts with all
landings so far. Files may come in any order: when one shows that a transaction had landed in time
after all, the report is withdrawn. A batch that is run again after a failure starts from the state
before it and writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.operators.checks import small_key_set
from sparkdq.session import use_utc
from sparkdq.streaming.incremental import landing_stream

OPEN = "alert_id long, transaction_id long, alert_ts timestamp, due_ts timestamp, reported_in long"
LANDED = "transaction_id long, landed_ts timestamp"
CLOCK = "batch_id long, latest_ts timestamp"


class OverdueState:
    """The tables of one stream under ``folder``, and the ``foreachBatch`` body that extends them."""

    def __init__(self, spark: SparkSession, folder: str, wait_hours: int = 24):
        self.spark = spark
        self.folder = folder
        self.wait = F.expr(f"INTERVAL {int(wait_hours)} HOURS")
        for table, schema in (("landed", LANDED), ("clock", CLOCK)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{table}/batch=none")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{self.folder}/{table}")

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{table}/batch={batch_id}")

    def open_alerts(self, before: int | None = None) -> tuple[DataFrame, object]:
        """The open alerts after the newest batch, or the newest one ``before`` a batch, and the clock then."""
        clock = self._read("clock", CLOCK)
        last = clock.where(F.col("batch_id") < before) if before is not None else clock
        last = last.orderBy(F.desc("batch_id")).first()
        if last is None:
            return self.spark.createDataFrame([], OPEN), None
        path = f"{self.folder}/open/batch={last['batch_id']}"
        return self.spark.read.schema(OPEN).parquet(path), last["latest_ts"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        use_utc(self.spark)
        landed = batch.where("alert_id is null").groupBy("transaction_id").agg(F.min("ingest_ts").alias("landed_ts"))
        self._write(landed.where("transaction_id is not null and landed_ts is not null"), "landed", batch_id)
        landed = self.spark.read.schema(LANDED).parquet(f"{self.folder}/landed/batch={batch_id}")

        earlier, latest = self.open_alerts(before=batch_id)
        newest = batch.agg(F.max("ingest_ts")).first()[0]
        latest = max((t for t in (latest, newest) if t is not None), default=None)

        new = batch.where("alert_id is not null and transaction_id is not null and alert_ts is not null")
        new = new.select("alert_id", "transaction_id", "alert_ts", (F.col("alert_ts") + self.wait).alias("due_ts"))
        new = new.distinct().withColumn("reported_in", F.lit(None).cast("long"))
        found = _not_landed(earlier, landed).unionByName(_not_landed(new, self._read("landed", LANDED)))
        # An alert that is sent again keeps its report.
        found = found.groupBy("alert_id", "transaction_id", "alert_ts", "due_ts").agg(
            F.min("reported_in").alias("reported_in")
        )
        overdue = F.col("due_ts") < F.lit(latest).cast("timestamp")
        reported = F.coalesce("reported_in", F.when(overdue, F.lit(batch_id).cast("long")))
        self._write(found.withColumn("reported_in", reported), "open", batch_id)
        # Written last: it makes the batch's open alerts the current ones.
        self._write(self.spark.createDataFrame([(batch_id, latest)], CLOCK), "clock", batch_id)


def _not_landed(alerts: DataFrame, landed: DataFrame) -> DataFrame:
    """The alerts without a landing of their transaction at or before their due time."""
    few = small_key_set(alerts, "transaction_id")
    if few is not None:
        landed = landed.join(few, "transaction_id", "left_semi")
    first = landed.groupBy("transaction_id").agg(F.min("landed_ts").alias("landed_ts"))
    rows = alerts.join(first, "transaction_id", "left").where("landed_ts is null or landed_ts > due_ts")
    return rows.select(alerts.columns)


def run_overdue_alerts(
    spark: SparkSession,
    alerts_path: str,
    txns_path: str,
    checkpoint: str,
    wait_hours: int = 24,
    processing_time: str | None = None,
    files_per_batch: int | None = None,
):
    """Start the stream; without ``processing_time`` it takes what has landed and stops.

    ``checkpoint`` keeps its progress and state, so that a stream started again goes on from there.
    Returns the ``StreamingQuery``; :func:`overdue_alerts` reads the reports.
    """
    use_utc(spark)
    alerts = landing_stream(spark, "alerts", alerts_path, ("alert_id", "transaction_id", "alert_ts"), files_per_batch)
    txns = landing_stream(spark, "txns", txns_path, ("transaction_id", "ingest_ts"), files_per_batch)
    rows = alerts.where("alert_id is not null").unionByName(txns, allowMissingColumns=True)
    state = OverdueState(spark, f"{checkpoint.rstrip('/')}/state", wait_hours)
    writer = rows.writeStream.foreachBatch(state).option("checkpointLocation", f"{checkpoint.rstrip('/')}/offsets")
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def overdue_alerts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per alert that is overdue as far as the stream has come."""
    alerts, _ = OverdueState(spark, f"{checkpoint.rstrip('/')}/state").open_alerts()
    return alerts.where("reported_in is not null")
