"""User SQL as a suite check.

The SQL text names the input tables plainly (``FROM alerts``) or as
``{alerts}``, and the run date as the bound parameter ``:run_date``. It must
return at most one row with ``check_pass`` (boolean), ``metric_value``
(numeric) and ``details`` (string). Zero rows yield no row. A query that
fails, has the wrong columns or returns more than one row yields a row with
NULL ``check_pass`` and ``metric_value`` and the problem in ``details``.

The query is opaque to the engine, so it runs once per run date while the
suite is put together, and only its one result row joins the suite: whatever
goes wrong in it stays with it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from sparkdq.operators.discovery import KEY, TOLERANCE
from sparkdq.operators.base import RESULTS_COLUMNS, RESULTS_SCHEMA, Check, Context, error_text

EXPECTED = {
    "check_pass": (BooleanType, "boolean"),
    "metric_value": (NumericType, "numeric"),
    "details": (StringType, "string"),
}


@dataclass(frozen=True)
class SqlCheck(Check):
    sql: str = ""

    def query(self, ctx: Context, day) -> DataFrame:
        """The user's query over the tables that its text names."""
        named = {t: ctx.table(t) for t in ctx.tables if re.search(rf"\b{t}\b", self.sql, re.IGNORECASE)}
        views = ", ".join(f"{t} AS (SELECT * FROM {{{t}}})" for t in named)
        text = self.sql.strip().rstrip(";")
        if views:
            text = f"WITH {views} SELECT * FROM (\n{text}\n)"
        return ctx.spark.sql(text, args={"run_date": day}, **named)

    def result(self, ctx: Context, day) -> tuple | None:
        """``check_pass, metric_value, details`` for one date; None when the query returns no row."""
        try:
            df = self.query(ctx, day)
            found = {f.name: f.dataType for f in df.schema.fields}
            problems = [
                f"missing column {c}" if c not in found else f"{c} is {found[c].simpleString()}, expected {label}"
                for c, (kind, label) in EXPECTED.items()
                if not isinstance(found.get(c), kind)
            ]
            if problems:
                raise TypeError("; ".join(problems))
            rows = df.select("check_pass", F.col("metric_value").cast("double"), "details").take(2)
            if len(rows) > 1:
                raise ValueError("the query returned more than one row")
            return tuple(rows[0]) if rows else None
        except Exception as exc:
            return None, None, error_text(exc)

    def build(self, ctx: Context) -> DataFrame:
        results = {day: self.result(ctx, day) for day in ctx.dates}
        labels = (self.name, self.severity, self.metric_name)
        rows = [(day, *labels, *found) for day, found in results.items() if found is not None]
        return ctx.spark.createDataFrame(rows, RESULTS_SCHEMA).select(*RESULTS_COLUMNS)


def sql_check(name: str, severity: str, metric_name: str, sql: str) -> Check:
    return SqlCheck(name, severity, metric_name, sql=sql)


def rule_check(table: str, determinant: str, dependent: str, severity: str = "WARN") -> Check:
    """A discovered rule as a check of the suite: it passes while at most 2 % of the rows are exceptions."""
    columns = [c for c in determinant.split(",") if c]
    group = f"struct({', '.join(f'`{c}`' for c in columns)})" if columns else "0"
    value, kept = ("0", "1") if dependent == KEY else (f"`{dependent}`", "MAX(n)")
    sql = f"""
SELECT bad * {TOLERANCE} <= row_cnt AS check_pass, CAST(bad AS DOUBLE) AS metric_value,
       CONCAT('exception_cnt=', bad, ', row_cnt=', row_cnt) AS details
FROM (SELECT COALESCE(SUM(n - kept), 0) AS bad, COALESCE(SUM(n), 0) AS row_cnt
      FROM (SELECT SUM(n) AS n, {kept} AS kept
            FROM (SELECT g, v, COUNT(*) AS n FROM (SELECT {group} AS g, {value} AS v FROM {table}) GROUP BY g, v)
            GROUP BY g))
"""
    what = "key" if dependent == KEY else f"gives_{dependent}"
    return sql_check(f"rule__{table}__{'_'.join(columns) or 'constant'}__{what}", severity, "exception_cnt", sql)


# Example check: alerts whose firing time is missing.
ALERTS_MISSING_TS_SQL = """
SELECT n = 0 AS check_pass,
       CAST(n AS DOUBLE) AS metric_value,
       CONCAT('alerts_missing_ts_cnt=', CAST(n AS STRING)) AS details
FROM (SELECT COUNT_IF(alert_ts IS NULL) AS n FROM alerts)
"""


def alerts_missing_ts_check() -> Check:
    return sql_check("custom__alerts_missing_ts", "WARN", "alerts_missing_ts_cnt", ALERTS_MISSING_TS_SQL)
