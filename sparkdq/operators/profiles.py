"""Table-wide profiles: volumes, freshness, missing values, key uniqueness, links.

These answer "how healthy is each table?" across the whole estate rather
than for one check. Each profile reduces every table in one aggregation
and unpivots the few result values with ``inline``, so a table is scanned
once however many columns are profiled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparkdq.functions import as_date, day_of, safe_ratio


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_volume_series(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, dt, row_cnt`` for txns by transaction_ts and alerts by alert_ts."""
    parts = []
    for table, col in (("txns", "transaction_ts"), ("alerts", "alert_ts")):
        parts.append(
            tables[table]
            .select(day_of(col).alias("dt"))
            .where(F.col("dt").isNotNull())
            .groupBy("dt")
            .agg(F.count(F.lit(1)).alias("row_cnt"))
            .select(F.lit(table).alias("table_name"), "dt", "row_cnt")
        )
    return _union(parts)


# Dated columns and their allowed lag in days.
DATED_COLUMNS = (
    ("txns", "transaction_ts", 0),
    ("alerts", "alert_ts", 0),
    ("cases", "opened_ts", 0),
    ("accounts", "updated_ts", 0),
    ("sanctions_list", "load_date", 2),
)


def freshness_by_table(tables: Mapping[str, DataFrame], run_date) -> DataFrame:
    """One row per dated column: newest date, lag against the run date, verdict."""
    d = F.lit(as_date(run_date))
    parts = []
    for table, col, lag in DATED_COLUMNS:
        max_dt = tables[table].agg(F.max(day_of(col)).alias("max_dt"))
        parts.append(
            max_dt.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                "max_dt",
                F.datediff(d, F.col("max_dt")).alias("lag_days"),
                F.lit(lag).alias("allowed_lag_days"),
                (F.col("max_dt") >= F.date_sub(d, lag)).alias("check_pass"),
            )
        )
    return _union(parts)


def column_missing_rates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, row_cnt, blank_cnt, blank_rate`` for every column.

    Blank is NULL, or ``''`` for string columns; ``' '``, NaN and empty
    lists are present.
    """
    parts = []
    for table, df in tables.items():
        cols = []
        aggs = [F.count(F.lit(1)).alias("row_cnt")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            blank = c.isNull() | (c == F.lit("")) if isinstance(field.dataType, StringType) else c.isNull()
            aggs.append(F.count_if(blank).alias(f"b{i}"))
            cols.append(field.name)
        one = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(F.lit(name).alias("column_name"), F.col(f"b{i}").alias("blank_cnt"))
                for i, name in enumerate(cols)
            ]
        )
        parts.append(
            one.select("row_cnt", F.inline(entries)).select(
                F.lit(table).alias("table_name"),
                "column_name",
                "row_cnt",
                "blank_cnt",
                safe_ratio(F.col("blank_cnt"), F.col("row_cnt")).alias("blank_rate"),
            )
        )
    return _union(parts)


ID_COLUMNS = (
    ("txns", "transaction_id"),
    ("accounts", "account_id"),
    ("customers", "customer_id"),
    ("alerts", "alert_id"),
    ("cases", "case_id"),
    ("sanctions_list", "entry_id"),
)


def key_uniqueness_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Whole-table ``total_cnt, null_cnt, distinct_cnt, dup_cnt`` of each id column."""
    parts = []
    for table, col in ID_COLUMNS:
        one = tables[table].agg(
            F.count(F.lit(1)).alias("total_cnt"),
            F.count_if(F.col(col).isNull()).alias("null_cnt"),
            F.count_distinct(col).alias("distinct_cnt"),
        )
        dup = F.col("total_cnt") - F.col("distinct_cnt")
        parts.append(
            one.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                "total_cnt",
                "null_cnt",
                "distinct_cnt",
                dup.alias("dup_cnt"),
                (dup == 0).alias("check_pass"),
            )
        )
    return _union(parts)


LINKS = (
    ("txns", "account_id", "accounts", "account_id"),
    ("txns", "customer_id", "customers", "customer_id"),
    ("accounts", "customer_id", "customers", "customer_id"),
    ("alerts", "transaction_id", "txns", "transaction_id"),
    ("cases", "alert_id", "alerts", "alert_id"),
    ("cases", "customer_id", "customers", "customer_id"),
)


def referential_integrity_matrix(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per link: child rows, NULL-key child rows, orphan child rows, verdict.

    The child is reduced to one row per key value before it meets the
    parent's distinct keys, so repeated keys cost one row each in the join.
    """
    parts = []
    for child, key, parent, pkey in LINKS:
        keyed = tables[child].groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
        known = tables[parent].select(F.col(pkey).alias(key)).distinct().withColumn("__known", F.lit(True))
        matched = keyed.where(F.col(key).isNotNull()).join(known, key, "left").unionByName(
            keyed.where(F.col(key).isNull()).withColumn("__known", F.lit(None).cast("boolean"))
        )
        one = matched.agg(
            F.coalesce(F.sum("cnt"), F.lit(0)).alias("child_cnt"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("cnt"))), F.lit(0)).alias("null_cnt"),
            F.coalesce(
                F.sum(F.when(F.col(key).isNotNull() & F.col("__known").isNull(), F.col("cnt"))), F.lit(0)
            ).alias("orphan_cnt"),
        )
        parts.append(
            one.select(
                F.lit(child).alias("child_table"),
                F.lit(key).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.lit(pkey).alias("parent_column"),
                F.col("child_cnt").cast("bigint").alias("child_cnt"),
                F.col("null_cnt").cast("bigint").alias("null_cnt"),
                F.col("orphan_cnt").cast("bigint").alias("orphan_cnt"),
                ((F.col("null_cnt") + F.col("orphan_cnt")) == 0).alias("check_pass"),
            )
        )
    return _union(parts)
