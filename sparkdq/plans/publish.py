"""Sets of tables that are published together, and only after they have been verified.

A set is a folder. Each publication writes its tables into a new folder inside and, once they are
verified, adds a line to the set's log. Readers take the version that the log names last, so they
keep the one before while a new one is written, or if its verification fails. Older versions stay
until the owner of the folder removes them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "version string, published_ts timestamp"


def publish(
    spark: SparkSession,
    target: str,
    tables: Mapping[str, DataFrame],
    verify: Callable[[dict[str, DataFrame]], None],
) -> dict[str, DataFrame]:
    """Write ``tables``, call ``verify`` with them as written, and make them the current version.

    Nothing becomes visible when ``verify`` raises.
    """
    version = uuid.uuid4().hex
    for name, rows in tables.items():
        rows.write.parquet(f"{target}/{version}/{name}")
    written = {name: _table(spark, target, version, name) for name in tables}
    verify(written)
    line = spark.createDataFrame([(version, _dt.datetime.now())], LOG)
    line.coalesce(1).write.mode("append").parquet(f"{target}/log")
    return written


def published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the version that was published last."""
    last = spark.read.schema(LOG).parquet(f"{target}/log").orderBy(F.desc("published_ts")).first()
    return _table(spark, target, last["version"], name)


def _table(spark: SparkSession, target: str, version: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{target}/{version}/{name}")


def require_count(table: str, expected: int, found: int) -> None:
    if found != expected:
        raise RuntimeError(f"{table}: {expected} rows read, but {found} published or quarantined")
