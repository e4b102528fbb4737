"""Check model: what a check is and how its rows are shaped.

A check turns input tables into one labelled result row per run date; see
:data:`RESULTS_COLUMNS`.

Most checks are *aggregate checks*: a set of named aggregate expressions
over a shared *frame* (a table, a day slice of it, or a pre-aggregated
derivation of it), plus a verdict that maps the aggregated values to the
three result columns. Aggregate checks over the same frame are evaluated
together in one ``groupBy(run_date).agg(...)``, and the one aggregated row of a
date is then turned into the rows of all its checks, so the frame is scanned once.

Checks that need more than one aggregate level (the trailing-mean volume
check, the exact quantile, user SQL) implement :meth:`Check.build` directly.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FAIL = "FAIL"
WARN = "WARN"

RESULTS_SCHEMA = (
    "run_date date, check_name string, severity string, metric_name string, "
    "check_pass boolean, metric_value double, details string"
)
RESULTS_COLUMNS = [
    "run_date",
    "check_name",
    "severity",
    "metric_name",
    "check_pass",
    "metric_value",
    "details",
]


def date_runs(dates: Collection[_dt.date]) -> list[tuple[_dt.date, _dt.date]]:
    """The dates as unbroken stretches ``(first, last)``, in order."""
    runs: list[tuple[_dt.date, _dt.date]] = []
    for d in sorted(set(dates)):
        if runs and (d - runs[-1][1]).days == 1:
            runs[-1] = (runs[-1][0], d)
        else:
            runs.append((d, d))
    return runs


class Context:
    """Inputs of one evaluation: the tables and the run dates, as inclusive stretches.

    Frames are memoised by key, so checks that ask for the same frame get
    the same DataFrame. ``frames`` are those that the caller has already.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        runs: Sequence[tuple[_dt.date, _dt.date]],
        frames: Mapping[str, DataFrame] | None = None,
    ):
        for start, end in runs:
            if end < start:
                raise ValueError(f"empty date range {start}..{end}")
        self.spark = spark
        self.tables = tables
        self.runs = list(runs)
        self._given = frames or {}
        self._frames: dict[str, DataFrame] = dict(self._given)

    @property
    def dates(self) -> list[_dt.date]:
        return [a + _dt.timedelta(days=i) for a, b in self.runs for i in range((b - a).days + 1)]

    def limited(self, dates: Collection[_dt.date]) -> Context:
        """The same inputs for these dates only."""
        return Context(self.spark, self.tables, date_runs(dates), self._given)

    def table(self, name: str) -> DataFrame:
        return self.tables[name]

    def frame(self, key: str, build: Callable[["Context"], DataFrame]) -> DataFrame:
        if key not in self._frames:
            self._frames[key] = build(self)
        return self._frames[key]

    def covers(self, day: Column, before: int = 0) -> Column:
        """Is ``day`` a run date or one of the ``before`` days before one? Reaches the scan as a filter."""
        inside = F.lit(False)
        for start, end in self.runs:
            inside = inside | day.between(F.lit(start - _dt.timedelta(days=before)), F.lit(end))
        return inside

    def _each_date(self) -> Column:
        stretches = [F.sequence(F.lit(start), F.lit(end)) for start, end in self.runs]
        return F.explode(F.concat(*stretches)).alias("run_date")

    def spine(self) -> DataFrame:
        """One row per run date, column ``run_date``."""
        return self.spark.range(1).select(self._each_date())

    def explode_dates(self, one_row: DataFrame) -> DataFrame:
        """Repeat a one-row aggregate on every run date."""
        return one_row.select(self._each_date(), "*")


@dataclass(frozen=True)
class Frame:
    """A relation that aggregate checks reduce.

    ``build`` returns the relation; when ``dated`` it carries a ``run_date``
    column and is already limited to the context's range, otherwise it is
    the whole table and its aggregates hold on every run date. ``whole``
    names the tables of which a dated frame reads rows of any date.
    """

    key: str
    build: Callable[[Context], DataFrame]
    dated: bool
    whole: tuple[str, ...] = ()


Verdict = Callable[[Callable[[str], Column], Column], tuple[Column, Column, Column]]


@dataclass(frozen=True)
class Check:
    name: str
    severity: str
    metric_name: str

    def build(self, ctx: Context) -> DataFrame:
        """Labelled result rows for the run dates of ``ctx``."""
        raise NotImplementedError

    @property
    def by_date(self) -> bool:
        """Does each run date have rows of its own to look at?"""
        return True

    def local_to_date(self, growing: Collection[str]) -> bool:
        """Can new rows in the ``growing`` tables change only the dates at or soon after their own?"""
        return False

    def labels(self) -> list[Column]:
        return [
            F.lit(self.name).alias("check_name"),
            F.lit(self.severity).alias("severity"),
            F.lit(self.metric_name).alias("metric_name"),
        ]

    def labelled(self, rows: DataFrame) -> DataFrame:
        """``run_date, check_pass, metric_value, details`` with this check's labels."""
        return rows.select("run_date", *self.labels(), "check_pass", "metric_value", "details")

    def failed(self, ctx: Context, exc: Exception) -> DataFrame:
        """The rows of a check that could not be evaluated: no verdict, the whole error text."""
        return self.labelled(
            ctx.spine().select(
                "run_date",
                F.lit(None).cast("boolean").alias("check_pass"),
                F.lit(None).cast("double").alias("metric_value"),
                F.lit(error_text(exc)).alias("details"),
            )
        )


def error_text(exc: Exception) -> str:
    return f"error: {type(exc).__name__}: {str(exc).strip()}"


@dataclass(frozen=True)
class AggregateCheck(Check):
    """A check expressed as aggregates over a shared frame.

    ``counts`` are aggregates that are 0 on a date without rows; ``values``
    stay NULL there. ``verdict(get, run_date)`` receives an accessor for the
    aggregated columns by name.
    """

    frame: Frame | None = None
    counts: Mapping[str, Column] = field(default_factory=dict)
    values: Mapping[str, Column] = field(default_factory=dict)
    verdict: Verdict | None = None

    def agg_columns(self) -> list[Column]:
        return [c.alias(self.qualified(n)) for n, c in {**self.counts, **self.values}.items()]

    def qualified(self, name: str) -> str:
        return f"{self.name}__{name}"

    def result(self) -> Column:
        """This check's labelled result, from a row that holds its aggregates."""

        def get(name: str) -> Column:
            col = F.col(self.qualified(name))
            return F.coalesce(col, F.lit(0)) if name in self.counts else col

        check_pass, metric, details = self.verdict(get, F.col("run_date"))
        return F.struct(
            *self.labels(),
            check_pass.cast("boolean").alias("check_pass"),
            metric.cast("double").alias("metric_value"),
            details.cast("string").alias("details"),
        )

    @property
    def by_date(self) -> bool:
        return self.frame.dated

    def local_to_date(self, growing: Collection[str]) -> bool:
        return self.frame.dated and not set(growing) & set(self.frame.whole)

    def build(self, ctx: Context) -> DataFrame:
        return evaluate_group([self], ctx)


def evaluate_group(checks: Sequence[AggregateCheck], ctx: Context) -> DataFrame:
    """Labelled rows of aggregate checks that share one frame, from a single aggregation."""
    frame = checks[0].frame
    rel = ctx.frame(frame.key, frame.build)
    aggs = [c for check in checks for c in check.agg_columns()]
    if frame.dated:
        aggregated = ctx.spine().join(rel.groupBy("run_date").agg(*aggs), "run_date", "left")
    else:
        aggregated = ctx.explode_dates(rel.agg(*aggs))
    return aggregated.select("run_date", F.inline(F.array(*[check.result() for check in checks])))


_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def render(template: str, texts: Mapping[str, Column]) -> Column:
    """Fill ``{name}`` placeholders with text columns.

    Like SQL ``CONCAT``, the result is NULL when any filled value is NULL.
    """
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        parts.append(texts[m.group(1)])
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")
