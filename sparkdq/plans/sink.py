"""The results table: suite rows partitioned by run date.

A target is the path of a Parquet table, or ``"catalog:db.table"`` for a
named table, which is made when it does not exist yet.

``mode="replace_day"`` (the default) replaces every partition present in
the written rows and keeps the others, so rerunning a date is idempotent.
Pass a full suite's rows for a date: a partial rerun replaces the whole
date and the gate then reports the checks left out as missing.
``mode="append"`` adds rows and removes none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkdq.operators.base import RESULTS_COLUMNS, RESULTS_SCHEMA

CATALOG = "catalog:"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def write_results(results: DataFrame, target: str, mode: str = "replace_day") -> None:
    if mode not in ("replace_day", "append"):
        raise ValueError("mode must be 'replace_day' or 'append'")
    if target.startswith(CATALOG):
        _write_table(results, target[len(CATALOG):], replace=mode == "replace_day")
        return
    writer = results.select(*RESULTS_COLUMNS).write.partitionBy("run_date")
    if mode == "replace_day":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
    else:
        writer.mode("append").parquet(target)


def _write_table(results: DataFrame, table: str, replace: bool) -> None:
    spark = results.sparkSession
    if not spark.catalog.tableExists(table):
        empty = spark.createDataFrame([], RESULTS_SCHEMA)
        empty.write.format("parquet").partitionBy("run_date").saveAsTable(table)
    # Rows go in by position, in the table's own column order. Only the session can ask a
    # named table to replace single partitions.
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        results.select(spark.table(table).columns).write.insertInto(table, overwrite=replace)
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def read_results(spark: SparkSession, target: str) -> DataFrame:
    """The results table with its declared column types and order."""
    if target.startswith(CATALOG):
        return spark.table(target[len(CATALOG):]).select(*RESULTS_COLUMNS)
    return spark.read.schema(RESULTS_SCHEMA).parquet(target).select(*RESULTS_COLUMNS)
