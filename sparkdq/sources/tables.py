"""Input tables: declared columns, loading and schema validation.

A *source* is where the six logical tables live. It may be

* a directory path: table ``t`` is read from ``{path}/{t}.parquet``
  (a file or a folder of part files);
* a string ``"catalog:db"``: table ``t`` is ``spark.table("db.t")``;
* a ``dict`` from logical table names to DataFrames or to where each table is
  stored: a path, or ``"catalog:db.name"``.

Only declared columns are kept, cast to their declared types (amounts keep
any numeric type they have, so no check judges a rounded amount), in declared
order; extra columns are ignored. A missing declared column is an error
raised before any check runs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    ByteType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from sparkdq.functions import as_date, day_of

Source = str | Mapping[str, DataFrame | str]


@dataclass(frozen=True)
class Column_:
    name: str
    dtype: DataType
    # Text of the accepted type family in validation reports.
    expected: str


def _c(name: str, dtype: DataType, expected: str | None = None) -> Column_:
    return Column_(name, dtype, expected or dtype.simpleString())


# Columns the checks need, per logical table, in declared order.
REQUIRED: dict[str, tuple[Column_, ...]] = {
    "txns": (
        _c("transaction_id", LongType()),
        _c("account_id", LongType()),
        _c("customer_id", LongType()),
        _c("amount", DecimalType(18, 2), "any numeric"),
        _c("currency", StringType()),
        _c("transaction_ts", TimestampType(), "timestamp"),
    ),
    "accounts": (
        _c("account_id", LongType()),
        _c("customer_id", LongType()),
    ),
    "customers": (
        _c("customer_id", LongType()),
        _c("kyc_status", StringType()),
    ),
    "alerts": (
        _c("transaction_id", LongType()),
        _c("alert_ts", TimestampType(), "timestamp"),
    ),
    "cases": (
        _c("status", StringType()),
        _c("closing_reason", StringType()),
    ),
    "sanctions_list": (
        _c("load_date", DateType(), "date or timestamp"),
        _c("entity_name", StringType()),
        _c("country", StringType()),
    ),
}

# Full declared layout of each table, used by the listings and profiles.
FULL: dict[str, tuple[Column_, ...]] = {
    "txns": REQUIRED["txns"]
    + (
        _c("direction", StringType()),
        _c("channel", StringType()),
        _c("counterparty_name", StringType()),
        _c("counterparty_country", StringType()),
        _c("ingest_ts", TimestampType(), "timestamp"),
        _c("source_file", StringType()),
    ),
    "accounts": (
        _c("account_id", LongType()),
        _c("customer_id", LongType()),
        _c("account_type", StringType()),
        _c("status", StringType()),
        _c("opened_date", DateType()),
        _c("updated_ts", TimestampType(), "timestamp"),
    ),
    "customers": (
        _c("customer_id", LongType()),
        _c("full_name", StringType()),
        _c("kyc_status", StringType()),
        _c("country", StringType()),
        _c("date_of_birth", DateType()),
        _c("risk_rating", StringType()),
        _c("created_ts", TimestampType(), "timestamp"),
    ),
    "alerts": (
        _c("alert_id", LongType()),
        _c("transaction_id", LongType()),
        _c("alert_ts", TimestampType(), "timestamp"),
        _c("rule_code", StringType()),
        _c("score", DoubleType()),
        _c("alert_status", StringType()),
    ),
    "cases": (
        _c("case_id", LongType()),
        _c("alert_id", LongType()),
        _c("customer_id", LongType()),
        _c("status", StringType()),
        _c("closing_reason", StringType()),
        _c("opened_ts", TimestampType(), "timestamp"),
        _c("closed_ts", TimestampType(), "timestamp"),
        _c("notes", StringType()),
    ),
    "sanctions_list": (
        _c("entry_id", LongType()),
        _c("entity_name", StringType()),
        _c("entity_type", StringType()),
        _c("country", StringType()),
        _c("list_source", StringType()),
        _c("aliases", ArrayType(StringType())),
        _c("load_date", DateType(), "date or timestamp"),
    ),
}

TABLES = tuple(REQUIRED)
CATALOG = "catalog:"

_NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


class SchemaError(ValueError):
    """An input table lacks a declared column or carries an incompatible type."""


def type_matches(expected: str, found: DataType) -> bool:
    """Does a found column type satisfy the expected type family?"""
    if expected == "any numeric":
        return isinstance(found, _NUMERIC)
    if expected == "timestamp":
        return isinstance(found, (TimestampType, TimestampNTZType))
    if expected == "date or timestamp":
        return isinstance(found, (DateType, TimestampType, TimestampNTZType))
    if expected == "bigint":
        return isinstance(found, LongType)
    if expected == "string":
        return isinstance(found, StringType)
    if expected == "boolean":
        return isinstance(found, BooleanType)
    return found.simpleString() == expected


def raw_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """The table as stored, every column kept."""
    if isinstance(source, Mapping):
        if table not in source:
            raise SchemaError(f"table {table!r} is not in the source")
        stored = source[table]
        if isinstance(stored, DataFrame):
            return stored
        if stored.startswith(CATALOG):
            return spark.table(stored[len(CATALOG):])
        return spark.read.parquet(stored)
    text = str(source)
    if text.startswith(CATALOG):
        namespace = text[len(CATALOG):]
        return spark.table(f"{namespace}.{table}" if namespace else table)
    return spark.read.parquet(f"{text.rstrip('/')}/{table}.parquet")


def conform(df: DataFrame, table: str, columns: tuple[Column_, ...]) -> DataFrame:
    """Keep the declared columns in declared order and types; fail on a missing one."""
    present = {f.name.lower(): f for f in df.schema.fields}
    missing = [c.name for c in columns if c.name.lower() not in present]
    if missing:
        raise SchemaError(f"table {table!r} lacks declared column(s): {', '.join(missing)}")
    cols = []
    for c in columns:
        found = present[c.name.lower()].dataType
        if found == c.dtype or (c.expected == "any numeric" and isinstance(found, _NUMERIC)):
            cols.append(F.col(f"`{present[c.name.lower()].name}`").alias(c.name))
        else:
            cols.append(F.col(f"`{present[c.name.lower()].name}`").cast(c.dtype).alias(c.name))
    return df.select(*cols)


def load(
    spark: SparkSession,
    source: Source,
    table: str,
    day_col: str | None = None,
    run_date: _dt.date | str | None = None,
    columns: str = "required",
) -> DataFrame:
    """Resolve a logical table, keep its declared columns, optionally limit it to one date.

    With ``day_col`` and ``run_date`` the result holds the rows whose
    ``day_col`` falls on ``run_date`` (UTC); rows with a NULL time belong to
    no date. ``columns`` is ``"required"`` (what the checks need), ``"full"``
    (the whole declared layout) or ``"present"`` (what the checks need and
    whatever else of the layout the table has).
    """
    df = raw_table(spark, source, table)
    layout = (REQUIRED if columns == "required" else FULL)[table]
    if columns == "present":
        wanted = {c.name for c in REQUIRED[table]} | {name.lower() for name in df.columns}
        layout = tuple(c for c in layout if c.name in wanted)
    df = conform(df, table, layout)
    if run_date is not None:
        if day_col is None:
            raise ValueError("run_date needs day_col")
        df = df.where(day_of(day_col) == F.lit(as_date(run_date)))
    return df


def validate(spark: SparkSession, source: Source, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """One row per needed column: table_name, column_name, expected_type, found_type, ok.

    ``found_type`` is the stored type in lower-case SQL form, NULL when the
    column is absent. Only table metadata is read, no data.
    """
    rows = []
    for table in tables:
        try:
            fields = {f.name.lower(): f.dataType for f in raw_table(spark, source, table).schema.fields}
        except Exception:  # an unreadable table reports every column as absent
            fields = {}
        for c in REQUIRED[table]:
            found = fields.get(c.name.lower())
            rows.append(
                (
                    table,
                    c.name,
                    c.expected,
                    None if found is None else found.simpleString().lower(),
                    found is not None and type_matches(c.expected, found),
                )
            )
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, expected_type string, found_type string, ok boolean",
    )


def require_valid(spark: SparkSession, source: Source, tables: tuple[str, ...] = TABLES) -> None:
    """Raise :class:`SchemaError` when a needed column is absent or mistyped."""
    bad = []
    for table in tables:
        fields = {f.name.lower(): f.dataType for f in raw_table(spark, source, table).schema.fields}
        for c in REQUIRED[table]:
            found = fields.get(c.name.lower())
            if found is None:
                bad.append(f"{table}.{c.name} is missing")
            elif not type_matches(c.expected, found):
                bad.append(f"{table}.{c.name} is {found.simpleString()}, expected {c.expected}")
    if bad:
        raise SchemaError("; ".join(bad))


class Tables(Mapping):
    """The six tables, each loaded and conformed when it is first asked for."""

    def __init__(self, spark: SparkSession, source: Source, columns: str = "required"):
        self._load = lambda table: load(spark, source, table, columns=columns)
        self._loaded: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in REQUIRED:
            raise KeyError(table)
        if table not in self._loaded:
            self._loaded[table] = self._load(table)
        return self._loaded[table]

    def __iter__(self):
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def load_all(spark: SparkSession, source: Source, columns: str = "required") -> Tables:
    """All six tables; a job reads, and fails on, only those that it uses."""
    return Tables(spark, source, columns)
