"""The reusable check operators.

Each constructor returns a :class:`~sparkdq.operators.base.Check`. With a
``day_col`` a check looks at the rows whose ``day_col`` falls on the run
date (UTC); without one it looks at the whole table and gives the same
values on every run date.

``details`` templates name placeholders in braces: ``{metric}`` is the
metric as text, and each operator documents the others it offers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdq.functions import date_text, day_of, int_text, is_blank, safe_ratio, six_decimals
from sparkdq.operators.base import AggregateCheck, Check, Context, Frame, render
from sparkdq.operators.quantile import nearest_rank


# ---------------------------------------------------------------- frames


def day_frame(table: str, day_col: str) -> Frame:
    """Rows of ``table`` whose ``day_col`` falls in the range, tagged with ``run_date``."""

    def build(ctx: Context) -> DataFrame:
        df = ctx.table(table)
        day = day_of(day_col)
        return df.where(ctx.covers(day)).withColumn("run_date", day)

    return Frame(f"day:{table}:{day_col}", build, dated=True)


def whole_frame(table: str) -> Frame:
    return Frame(f"whole:{table}", lambda ctx: ctx.table(table), dated=False)


def scoped_frame(table: str, day_col: str | None) -> Frame:
    return day_frame(table, day_col) if day_col else whole_frame(table)


def daily_counts(ctx: Context, table: str, day_col: str) -> DataFrame:
    """``dt, cnt``: rows per date of ``day_col`` over the whole table, NULL times left out."""

    def build(c: Context) -> DataFrame:
        return (
            c.table(table)
            .select(day_of(day_col).alias("dt"))
            .where(F.col("dt").isNotNull())
            .groupBy("dt")
            .agg(F.count(F.lit(1)).alias("cnt"))
        )

    return ctx.frame(daily_key(table, day_col), build)


def daily_key(table: str, day_col: str) -> str:
    """The key of the frame of :func:`daily_counts`."""
    return f"daily:{table}:{day_col}"


def orphans_key(child: str, key: str, parent: str, parent_key: str, nulls: str, day_col: str | None) -> str:
    """The key of the frame of a :func:`foreign_key` check: its orphans with their number ``cnt``."""
    return f"orphans:{child}.{key}:{parent}.{parent_key}:{nulls}:{day_col}"


# ---------------------------------------------------------------- operators


def freshness(
    name: str,
    severity: str,
    metric_name: str,
    table: str,
    col: str,
    max_lag_days: int = 0,
    details: str = "max_dt={max_dt}, run_date={run_date}, lag_days={metric}",
) -> Check:
    """Newest date of ``col`` over the whole table against the run date.

    metric = run date minus newest date, in days (negative for future
    rows); passes when the newest date is at most ``max_lag_days`` old.
    An empty table or an all-NULL column gives three NULLs.
    Placeholders: ``max_dt``, ``run_date``, ``metric``.
    """
    frame = Frame(daily_key(table, col), lambda ctx: daily_counts(ctx, table, col), dated=False)

    def verdict(get, d):
        max_dt = get("max_dt")
        lag = F.datediff(d, max_dt)
        texts = {"max_dt": date_text(max_dt), "run_date": date_text(d), "metric": int_text(lag)}
        return max_dt >= F.date_sub(d, max_lag_days), lag, render(details, texts)

    return AggregateCheck(
        name, severity, metric_name, frame=frame, values={"max_dt": F.max("dt")}, verdict=verdict
    )


def row_count(
    name: str,
    severity: str,
    metric_name: str,
    table: str,
    day_col: str | None = None,
    min_rows: int = 1,
    details: str = "today_cnt={metric}, run_date={run_date}",
) -> Check:
    """Number of rows in scope; passes with at least ``min_rows``. Placeholders: ``metric``, ``run_date``."""

    def verdict(get, d):
        n = get("cnt")
        return n >= min_rows, n, render(details, {"metric": int_text(n), "run_date": date_text(d)})

    return AggregateCheck(
        name,
        severity,
        metric_name,
        frame=scoped_frame(table, day_col),
        counts={"cnt": F.count(F.lit(1))},
        verdict=verdict,
    )


def not_null(
    name: str,
    severity: str,
    metric_name: str,
    table: str,
    cols: Sequence[str],
    blank_cols: Sequence[str] = (),
    day_col: str | None = None,
    details: str | None = None,
) -> Check:
    """Sum over ``cols`` of the rows where the column is NULL (or blank for ``blank_cols``).

    A row missing two columns adds 2. Passes at 0. Placeholders: ``metric``
    and ``null_<col>`` for each column.
    """
    blank = set(blank_cols)
    counts = {
        f"null_{c}": F.count_if(is_blank(c) if c in blank else F.col(c).isNull()) for c in cols
    }
    template = details or ", ".join(["bad_cnt={metric}"] + [f"null_{c}={{null_{c}}}" for c in cols])

    def verdict(get, d):
        total = sum((get(k) for k in counts), F.lit(0))
        texts = {"metric": int_text(total), **{k: int_text(get(k)) for k in counts}}
        return total == 0, total, render(template, texts)

    return AggregateCheck(
        name, severity, metric_name, frame=scoped_frame(table, day_col), counts=counts, verdict=verdict
    )


def unique(
    name: str,
    severity: str,
    metric_name: str,
    table: str,
    col: str,
    day_col: str | None = None,
    details: str = "dup_cnt={metric}, total_cnt={total_cnt}, distinct_cnt={distinct_cnt}",
) -> Check:
    """Rows in scope minus distinct non-NULL values of ``col``; passes at 0.

    An id held by k rows adds k-1 and every NULL id adds 1. Placeholders:
    ``metric``, ``total_cnt``, ``distinct_cnt``.
    """
    counts = {"total_cnt": F.count(F.lit(1)), "distinct_cnt": F.count_distinct(col)}
    scope = scoped_frame(table, day_col)

    # A distinct count shuffles its aggregation once per value, so it shares it with no other check.
    def ids(ctx: Context) -> DataFrame:
        return ctx.frame(scope.key, scope.build).select(*(["run_date"] if scope.dated else []), col)

    frame = Frame(f"ids:{scope.key}:{col}", ids, scope.dated)

    def verdict(get, d):
        dup = get("total_cnt") - get("distinct_cnt")
        texts = {
            "metric": int_text(dup),
            "total_cnt": int_text(get("total_cnt")),
            "distinct_cnt": int_text(get("distinct_cnt")),
        }
        return dup == 0, dup, render(details, texts)

    return AggregateCheck(name, severity, metric_name, frame=frame, counts=counts, verdict=verdict)


def orphan_key_counts(
    child: DataFrame,
    key: str,
    parent: DataFrame,
    parent_key: str,
    nulls: str,
    by: Sequence[str] = (),
    narrow_parent: bool = False,
) -> DataFrame:
    """``by..., key, cnt``: child rows per key value that matches no parent key.

    The child is first reduced to one row per (``by``, key) with its row
    count, so a key held by a large share of the rows is combined on the
    map side before any shuffle. ``nulls="violate"`` keeps NULL keys as
    orphans, ``"ignore"`` drops them. ``narrow_parent`` is for a parent much
    larger than the child (all history against a day): when the child's keys
    are few enough to broadcast, only the parent rows that match them are
    shuffled.
    """
    if nulls not in ("violate", "ignore"):
        raise ValueError("nulls must be 'violate' or 'ignore'")
    rows = child if nulls == "violate" else child.where(F.col(key).isNotNull())
    keyed = rows.groupBy(*by, key).agg(F.count(F.lit(1)).alias("cnt"))
    parent_keys = parent.select(F.col(parent_key).alias(key))
    if narrow_parent:
        few = small_key_set(keyed, key)
        if few is not None:
            parent_keys = parent_keys.join(few, key, "left_semi")
    # left_anti keeps NULL child keys: NULL equals nothing
    return keyed.join(parent_keys, key, "left_anti")


# Largest key set broadcast to every task: 4 million 8-byte keys, about 32 MB
# before the hash table's overhead.
BROADCAST_KEY_LIMIT = 4_000_000


def small_key_set(rows: DataFrame, key: str, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame | None:
    """The distinct non-NULL ``key`` values of ``rows``, to broadcast; None if over ``limit``.

    The keys are counted first (one small job over ``rows``), so only a set
    of proven size is broadcast and a large table joined to it is read
    without a shuffle.
    """
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct()
    return F.broadcast(keys) if keys.count() <= limit else None


def foreign_key(
    name: str,
    severity: str,
    metric_name: str,
    child: str,
    key: str,
    parent: str,
    parent_key: str,
    nulls: str = "violate",
    day_col: str | None = None,
    narrow_parent: bool = False,
    details: str = "orphan_cnt={metric}",
) -> Check:
    """Child rows in scope whose ``key`` matches no ``parent_key`` of the whole parent.

    Counted per child row; repeated parents change nothing. ``nulls``
    decides whether a NULL key is an orphan; for ``narrow_parent`` see
    :func:`orphan_key_counts`. Passes at 0. Placeholder: ``metric``.
    """

    def build(ctx: Context) -> DataFrame:
        scope = scoped_frame(child, day_col)
        rows = ctx.frame(scope.key, scope.build)
        by = ["run_date"] if scope.dated else []
        return orphan_key_counts(rows, key, ctx.table(parent), parent_key, nulls, by, narrow_parent)

    frame = Frame(orphans_key(child, key, parent, parent_key, nulls, day_col), build, bool(day_col), (parent,))

    def verdict(get, d):
        n = get("orphans")
        return n == 0, n, render(details, {"metric": int_text(n)})

    return AggregateCheck(
        name,
        severity,
        metric_name,
        frame=frame,
        counts={"orphans": F.sum("cnt")},
        verdict=verdict,
    )


def rules(
    name: str,
    severity: str,
    metric_name: str,
    table: str,
    predicates: Mapping[str, Column],
    day_col: str | None = None,
    details: str | None = None,
) -> Check:
    """Sum over named violation predicates of the rows where each holds.

    A row breaking two rules adds 2; a NULL predicate is no violation.
    Passes at 0. Placeholders: ``metric`` and each rule name.
    """
    counts = {n: F.count_if(p) for n, p in predicates.items()}
    template = details or ", ".join(["bad_cnt={metric}"] + [f"{n}={{{n}}}" for n in predicates])

    def verdict(get, d):
        total = sum((get(k) for k in counts), F.lit(0))
        texts = {"metric": int_text(total), **{k: int_text(get(k)) for k in counts}}
        return total == 0, total, render(template, texts)

    return AggregateCheck(
        name, severity, metric_name, frame=scoped_frame(table, day_col), counts=counts, verdict=verdict
    )


def missing_rate(
    name: str,
    severity: str,
    metric_name: str,
    table: str,
    cols: Sequence[str],
    max_rate: float,
    day_col: str | None = None,
    details: str = "missing_rate={metric}, bad_cnt={bad_cnt}, total_cnt={total_cnt}, threshold={threshold}",
) -> Check:
    """Share of rows with any of ``cols`` blank (each row once); 0 for no rows.

    Passes when the share is at most ``max_rate``. Placeholders: ``metric``
    (six decimals), ``bad_cnt``, ``total_cnt``, ``threshold``.
    """
    any_blank = F.lit(False)
    for c in cols:
        any_blank = any_blank | is_blank(c)
    counts = {"bad_cnt": F.count_if(any_blank), "total_cnt": F.count(F.lit(1))}

    def verdict(get, d):
        rate = safe_ratio(get("bad_cnt"), get("total_cnt"))
        texts = {
            "metric": six_decimals(rate),
            "bad_cnt": int_text(get("bad_cnt")),
            "total_cnt": int_text(get("total_cnt")),
            "threshold": F.lit(f"{max_rate:.2f}"),
        }
        return rate <= F.lit(float(max_rate)), rate, render(details, texts)

    return AggregateCheck(
        name, severity, metric_name, frame=scoped_frame(table, day_col), counts=counts, verdict=verdict
    )


@dataclass(frozen=True)
class VolumeAnomaly(Check):
    """Run date's row count against the mean count of the preceding days.

    Only dates that have rows count: the mean is over the non-empty dates
    of the ``lookback_days`` before the run date, 0 when there are none.
    ratio = |today - mean| / mean, 0 when the mean is 0; passes when
    ratio <= threshold (inclusive, unrounded). With no rows on the run date
    ``on_missing_day="skip"`` gives no row; ``"zero"`` scores the day as 0.
    Placeholders: ``metric`` and ``avg`` (six decimals), ``today_cnt``,
    ``threshold``.
    """

    table: str = ""
    day_col: str = ""
    lookback_days: int = 7
    threshold: float = 0.30
    on_missing_day: str = "skip"
    details: str = "deviation_ratio={metric}, today_cnt={today_cnt}, avg_7d={avg}, threshold={threshold}"

    def local_to_date(self, growing) -> bool:
        return True

    def baselines(self, ctx: Context) -> DataFrame:
        """``run_date, today_cnt, avg_7d`` for the range."""
        daily = daily_counts(ctx, self.table, self.day_col)
        window = daily.where(ctx.covers(F.col("dt"), before=self.lookback_days))
        if self.on_missing_day == "zero":
            window = ctx.spine().withColumnRenamed("run_date", "dt").join(window, "dt", "full")
        elif self.on_missing_day != "skip":
            raise ValueError("on_missing_day must be 'skip' or 'zero'")
        # one row per date: the unpartitioned window sees at most range + lookback rows
        w = Window.orderBy(F.unix_date("dt")).rangeBetween(-self.lookback_days, -1)
        return (
            window.withColumn("avg_7d", F.coalesce(F.avg("cnt").over(w), F.lit(0.0)))
            .where(ctx.covers(F.col("dt")))
            .select(
                F.col("dt").alias("run_date"),
                F.coalesce(F.col("cnt"), F.lit(0)).alias("today_cnt"),
                "avg_7d",
            )
        )

    def series(self, ctx: Context) -> DataFrame:
        """``run_date, today_cnt, avg_7d, ratio`` for the range."""
        ratio = F.when(F.col("avg_7d") == 0, F.lit(0.0)).otherwise(
            F.abs(F.col("today_cnt") - F.col("avg_7d")) / F.col("avg_7d")
        )
        return self.baselines(ctx).withColumn("ratio", ratio)

    def build(self, ctx: Context) -> DataFrame:
        s = self.series(ctx)
        texts = {
            "metric": six_decimals(F.col("ratio")),
            "today_cnt": int_text(F.col("today_cnt")),
            "avg": six_decimals(F.col("avg_7d")),
            "threshold": F.lit(f"{self.threshold:.2f}"),
        }
        return self.labelled(
            s.select(
                "run_date",
                (F.col("ratio") <= F.lit(float(self.threshold))).alias("check_pass"),
                F.col("ratio").cast("double").alias("metric_value"),
                render(self.details, texts).alias("details"),
            )
        )


def volume_anomaly(
    name: str,
    severity: str,
    metric_name: str,
    table: str,
    day_col: str,
    lookback_days: int = 7,
    threshold: float = 0.30,
    on_missing_day: str = "skip",
    details: str | None = None,
) -> Check:
    """See :class:`VolumeAnomaly`."""
    kwargs = {} if details is None else {"details": details}
    return VolumeAnomaly(
        name,
        severity,
        metric_name,
        table=table,
        day_col=day_col,
        lookback_days=lookback_days,
        threshold=threshold,
        on_missing_day=on_missing_day,
        **kwargs,
    )


@dataclass(frozen=True)
class QuantileBound(Check):
    """Nearest-rank ``q`` quantile of the non-NULL values in scope, against ``max_value``.

    With no values the check passes with NULL metric and details.
    :meth:`approximate` uses ``percentile_approx`` (rank error at most
    n / ``accuracy``), evaluated inside the shared aggregation of the frame.
    Placeholders: ``metric`` (six decimals), ``threshold``.
    """

    table: str = ""
    col: str = ""
    q: float = 0.99
    max_value: float = 10000.0
    day_col: str | None = None
    accuracy: int = 10_000
    details: str = "quantile={metric}, threshold={threshold}"

    @property
    def by_date(self) -> bool:
        return self.day_col is not None

    def local_to_date(self, growing) -> bool:
        return self.day_col is not None

    def verdict(self, v: Column) -> tuple[Column, Column, Column]:
        texts = {"metric": six_decimals(v), "threshold": F.lit(f"{self.max_value:.2f}")}
        return (
            F.coalesce(v <= F.lit(self.max_value), F.lit(True)),
            v.cast("double"),
            render(self.details, texts),
        )

    def approximate(self) -> AggregateCheck:
        return AggregateCheck(
            self.name,
            self.severity,
            self.metric_name,
            frame=scoped_frame(self.table, self.day_col),
            values={"q": F.percentile_approx(self.col, self.q, self.accuracy)},
            verdict=lambda get, d: self.verdict(get("q")),
        )

    def build(self, ctx: Context) -> DataFrame:
        frame = scoped_frame(self.table, self.day_col)
        rows = ctx.frame(frame.key, frame.build)
        if frame.dated:
            ranked = nearest_rank(rows, self.col, Fraction(self.q).limit_denominator(10**6), ["run_date"])
            joined = ctx.spine().join(ranked, "run_date", "left")
        else:
            ranked = nearest_rank(rows, self.col, Fraction(self.q).limit_denominator(10**6))
            # at most one row; max() turns "no values" into one NULL row
            joined = ctx.explode_dates(ranked.agg(F.max(self.col).alias(self.col)))
        p, m, d = self.verdict(F.col(self.col))
        return self.labelled(
            joined.select("run_date", p.alias("check_pass"), m.alias("metric_value"), d.alias("details"))
        )


def quantile_bound(
    name: str,
    severity: str,
    metric_name: str,
    table: str,
    col: str,
    q: float,
    max_value: float,
    exact: bool = True,
    day_col: str | None = None,
    details: str | None = None,
) -> Check:
    """See :class:`QuantileBound`."""
    kwargs = {} if details is None else {"details": details}
    bound = QuantileBound(
        name,
        severity,
        metric_name,
        table=table,
        col=col,
        q=q,
        max_value=max_value,
        day_col=day_col,
        **kwargs,
    )
    return bound if exact else bound.approximate()
