"""The suite as a stream: re-evaluate run dates as transaction and alert files land.

Transactions and alerts are read as one stream of arriving Parquet files with
their declared schemas; the other four tables are read whole at each
micro-batch. The *affected* dates are those of arrived rows plus the seven
days after each, whose trailing mean they feed, but none after the newest.

What has arrived is kept under the checkpoint folder in a form that merges
(:class:`Arrived`), so a batch does not read old files again:

* Checks of a date's own rows are evaluated for the dates that got rows. The
  rows are stored by date, so only theirs are read.
* The volume checks and the newest transaction date come from daily counts.
* Accounts may change between batches, so their links are judged anew for
  all affected dates, from the distinct accounts of each date.
* Alerts without a transaction are kept. Old ones are compared with new
  transactions only. New ones are looked up among the ids of all transactions.

The other rows of a date are kept. Late rows and replayed files therefore leave
no stale row behind, and a batch that is run again after a failure rewrites the
same rows. The final state, once all files have arrived, is the daily suite
of every affected date on the complete tables. A total outage lands no file
and triggers nothing, so the stream does not replace the daily job.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparkdq.functions import day_of
from sparkdq.operators.base import Check
from sparkdq.operators.checks import VolumeAnomaly, daily_key, orphan_key_counts, orphans_key
from sparkdq.plans.aml import aml_suite
from sparkdq.plans.engine import isolated
from sparkdq.plans.sink import read_results, write_results
from sparkdq.session import use_utc
from sparkdq.sources import FULL, REQUIRED, TABLES, load

LOOKAHEAD_DAYS = 7
#: The tables that arrive as files, and the time that gives a row its date.
STREAMED = {"txns": "transaction_ts", "alerts": "alert_ts"}


def declared_schema(table: str, columns: Collection[str] | None = None) -> StructType:
    """What the checks need of a table, or those of all its declared columns that are named."""
    layout = REQUIRED[table] if columns is None else [c for c in FULL[table] if c.name in columns]
    return StructType([StructField(c.name, c.dtype) for c in layout])


def landing_stream(
    spark: SparkSession,
    table: str,
    path: str,
    columns: Collection[str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing at ``path`` with the schema of :func:`declared_schema`.

    ``path`` is a folder the files land in; a single local file is streamed
    through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(declared_schema(table, columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def affected_dates(seen: Iterable[_dt.date], newest: _dt.date, lookahead: int = LOOKAHEAD_DAYS) -> set[_dt.date]:
    """Every seen date and the ``lookahead`` days after it, none after ``newest``."""
    return {
        d + _dt.timedelta(days=i) for d in seen for i in range(min(lookahead, (newest - d).days) + 1)
    }


class Arrived:
    """What a stream has seen so far: each batch adds a folder to every table under ``folder``."""

    PARTS = "table string, dt date, batch_id long"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _write(self, rows: DataFrame, name: str, batch_id: int, *by: str) -> None:
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{self.folder}/{name}/batch_id={batch_id}")

    def rows(self, table: str, dates: Collection[_dt.date] | None = None) -> DataFrame:
        """The arrived rows of ``table``, or only those of some dates."""
        columns = {field.name: field for name in STREAMED for field in declared_schema(name)}
        schema = StructType(list(columns.values())).simpleString()[len("struct<"):-1]
        rows = self._read("rows", f"{schema.replace(':', ' ')}, {self.PARTS}").where(F.col("table") == table)
        return rows if dates is None else rows.where(F.col("dt").isin(list(dates)))

    def days(self) -> DataFrame:
        """Row counts by table, date and batch."""
        return self._read("days", f"cnt long, {self.PARTS}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch.hint("rebalance", F.col("table"), F.col("dt")), "rows", batch_id, "table", "dt")
        count, own = F.count(F.lit(1)).alias("cnt"), F.col("batch_id") == batch_id
        txns, alerts = (self.rows(table).where(own) for table in STREAMED)
        dated = txns.unionByName(alerts).where("dt is not null")
        self._write(dated.groupBy("table", "dt").agg(count), "days", batch_id)
        accounts = txns.where("dt is not null").groupBy(F.col("dt").alias("run_date"), "account_id").agg(count)
        self._write(accounts, "accounts", batch_id)

        fired = alerts.where("dt is not null").withColumnRenamed("dt", "run_date")
        key = "transaction_id"
        unlinked = orphan_key_counts(fired, key, self.rows("txns"), key, "ignore", ["run_date"], narrow_parent=True)
        if batch_id > 0:
            earlier = self.unlinked_alerts(batch_id - 1).join(txns.select(key), key, "left_anti")
            unlinked = unlinked.unionByName(earlier)
        self._write(unlinked.groupBy("run_date", key).agg(F.sum("cnt").alias("cnt")), "unlinked", batch_id)

    def unlinked_alerts(self, batch_id: int) -> DataFrame:
        """``run_date, transaction_id, cnt`` of the alerts that had no transaction after a batch."""
        return self._read(f"unlinked/batch_id={batch_id}", "run_date date, transaction_id long, cnt long")

    def frames(self, accounts: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        """What the checks would else derive from all rows, by the keys of their frames."""
        daily = self.days().groupBy("table", "dt").agg(F.sum("cnt").alias("cnt"))
        booked = self._read("accounts", "run_date date, account_id long, cnt long")
        booked = booked.groupBy("run_date", "account_id").agg(F.sum("cnt").alias("cnt"))
        link = ("transaction_id", "txns", "transaction_id", "ignore", "alert_ts")
        return {
            **{daily_key(t, day): daily.where(F.col("table") == t).drop("table") for t, day in STREAMED.items()},
            orphans_key("txns", "account_id", "accounts", "account_id", "violate", "transaction_ts"): booked.join(
                accounts.select("account_id"), "account_id", "left_anti"
            ),
            orphans_key("alerts", *link): self.unlinked_alerts(batch_id),
        }


class SuiteBatch:
    """The ``foreachBatch`` body: keep what arrived, re-evaluate affected dates, replace partitions."""

    def __init__(
        self,
        spark: SparkSession,
        static_source: str,
        target: str,
        state_dir: str,
        checks: Sequence[Check] | None = None,
    ):
        self.spark = spark
        self.static_source = static_source
        self.target = target
        self.arrived = Arrived(spark, state_dir)
        self.checks = list(checks or aml_suite())

    def tables(self, dates: Collection[_dt.date] | None = None) -> dict[str, DataFrame]:
        """All tables, those that are streamed as far as they have arrived or only for some dates."""
        tables = {name: load(self.spark, self.static_source, name) for name in TABLES if name not in STREAMED}
        for name in STREAMED:
            tables[name] = self.arrived.rows(name, dates).select(declared_schema(name).names)
        return tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        use_utc(self.spark)
        self.arrived.add(batch, batch_id)
        # at most one row per calendar date
        days = self.arrived.days().groupBy("dt").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
        seen = days.collect()
        if not seen:
            return
        newest = max(r["dt"] for r in seen)
        earlier = {r["dt"] for r in seen if r["first"] < batch_id}
        landed = {r["dt"] for r in seen if r["last"] == batch_id}
        due = affected_dates({r["dt"] for r in seen}, newest)
        added = due - (affected_dates(earlier, max(earlier)) if earlier else set())
        self.record(batch_id, due, landed | added, affected_dates(landed, newest) | added)

    def record(
        self, batch_id: int, due: set[_dt.date], landed: set[_dt.date], changed: set[_dt.date]
    ) -> None:
        """Replace the results of the dates ``due``.

        Checks of a date's own rows are evaluated where some ``landed``, those that look back where
        a baseline ``changed``, and all others, which may read any table, for every date.
        """
        spark, tables = self.spark, self.tables()
        frames = self.arrived.frames(tables["accounts"], batch_id)
        local = [c for c in self.checks if c.local_to_date(TABLES)]
        looking_back = [c for c in local if isinstance(c, VolumeAnomaly)]
        parts = [
            ([c for c in self.checks if c not in local], due, tables),
            (looking_back, changed, tables),
            ([c for c in local if c not in looking_back], landed, self.tables(landed)),
        ]

        def write(evaluate) -> None:
            rows = []
            for checks, dates, given in parts:
                if checks and dates:
                    rows.append(evaluate(spark, given, checks, min(dates), only=dates, frames=frames))
                if checks and due - dates:
                    kept = F.col("run_date").isin(due - dates) & F.col("check_name").isin([c.name for c in checks])
                    rows.append(read_results(spark, self.target).where(kept))
            write_results(reduce(DataFrame.unionByName, rows), self.target)

        isolated(write)


def run_incremental(
    spark: SparkSession,
    txns_path: str,
    alerts_path: str,
    static_source: str,
    target: str,
    checkpoint: str,
    checks: Sequence[Check] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the stream; with ``available_now`` process what has landed and stop.

    ``txns_path`` and ``alerts_path`` are the folders (or files) the
    transaction and alert files land in; ``static_source`` holds the other
    four tables. ``checkpoint`` keeps the stream's offsets and what has
    arrived, so a restarted stream neither loses nor redoes batches. Returns
    the ``StreamingQuery``.
    """
    use_utc(spark)
    paths = {"txns": txns_path, "alerts": alerts_path}
    txns, alerts = (
        landing_stream(spark, table, paths[table]).withColumns({"table": F.lit(table), "dt": day_of(time)})
        for table, time in STREAMED.items()
    )
    rows = txns.unionByName(alerts, allowMissingColumns=True)
    body = SuiteBatch(spark, static_source, target, f"{checkpoint.rstrip('/')}/suite", checks)
    writer = (
        rows.writeStream.foreachBatch(body)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/offsets")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
