"""Which recorded results rows that landed late have overturned.

The run of a date starts when the date ends, so it sees only the transactions that have landed by
then. The checks that read transactions are evaluated twice over a range of dates: on what each run
saw, and on what is there now.

No run is repeated for this. A check of a date's own rows gets those that landed on that date or
before. The others need to know when something became known: the newest transaction date by the end
of each landing date, the first landing of each transaction id, and the daily counts by landing date.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import fields, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkdq.functions import as_date, day_of
from sparkdq.operators.base import Check, Context, Frame
from sparkdq.operators.checks import VolumeAnomaly, day_frame, small_key_set
from sparkdq.plans.aml import check_named
from sparkdq.plans.engine import settled

#: The checks of the suite that read transactions.
CHECKS = (
    "general__freshness_transactions",
    "general__rowcount_today_transactions",
    "general__not_null_transactions_keys",
    "general__unique_transaction_id",
    "general__fk_transactions_to_accounts",
    "aml__transaction_amount_currency_hard_rules",
    "aml__alert_must_link_transaction",
    "general__rowcount_anomaly_7d",
    "aml__transaction_p99_sanity",
)
#: Transactions of any landing date, beside ``txns``, which holds those that landed in time.
EVER = "txns_ever"


def _landed() -> Column:
    return day_of("ingest_ts")


def results_then_and_now(spark: SparkSession, tables: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Each date's verdicts and metrics as its run saw them (``_then``) and as they are now (``_now``).

    One row for each date of ``start..end`` and each of :data:`CHECKS`. The columns of a check that
    gives no row are NULL. ``verdict_changed`` is true where the two verdicts differ, also if one is
    NULL. Transactions without a landing time were seen by no run.
    """
    txns = tables["txns"]
    seen = ChainMap({"txns": txns.where(_landed() <= day_of("transaction_ts")), EVER: txns}, tables)
    checks = [check_named(name) for name in CHECKS]
    then = settled(spark, seen, [_as_landed(check) for check in checks], start, end)
    now = settled(spark, tables, checks, start, end)

    rows = Context(spark, tables, [(as_date(start), as_date(end))]).spine()
    rows = rows.select("run_date", F.explode(F.array(*map(F.lit, CHECKS))).alias("check_name"))
    for results, label in ((then, "then"), (now, "now")):
        found = results.select(
            "run_date",
            "check_name",
            F.col("check_pass").alias(f"pass_{label}"),
            F.col("metric_value").alias(f"value_{label}"),
        )
        rows = rows.join(found, ["run_date", "check_name"], "left")
    return rows.withColumn("verdict_changed", ~F.col("pass_then").eqNullSafe(F.col("pass_now")))


def _as_landed(check: Check) -> Check:
    """``check`` on what had landed by the end of each run date."""
    if isinstance(check, VolumeAnomaly):
        return _VolumeAsLanded(**{field.name: getattr(check, field.name) for field in fields(check)})
    other_rows = {
        "general__freshness_transactions": _newest_dates,
        "aml__alert_must_link_transaction": _alerts_ahead,
    }
    if check.name not in other_rows:
        return check
    return replace(check, frame=Frame(f"landed:{check.name}", other_rows[check.name], dated=True))


def _newest_dates(ctx: Context) -> DataFrame:
    """``run_date, dt``: the newest transaction date that had landed by the end of each run date."""
    newest = ctx.table(EVER).where(_landed().isNotNull()).groupBy(_landed().alias("run_date"))
    newest = newest.agg(F.max(day_of("transaction_ts")).alias("dt"), F.lit(False).alias("wanted"))
    wanted = ctx.spine().select("run_date", F.lit(None).cast("date").alias("dt"), F.lit(True).alias("wanted"))
    # one row per landing date and run date
    so_far = F.max("dt").over(Window.orderBy("run_date").rangeBetween(Window.unboundedPreceding, 0))
    return newest.unionByName(wanted).withColumn("dt", so_far).where("wanted")


def _alerts_ahead(ctx: Context) -> DataFrame:
    """``run_date, transaction_id, cnt``: alerts whose transaction had not landed when their date ended."""
    alerts = day_frame("alerts", "alert_ts").build(ctx).where(F.col("transaction_id").isNotNull())
    alerts = alerts.groupBy("run_date", "transaction_id").agg(F.count(F.lit(1)).alias("cnt"))
    txns = ctx.table(EVER).select("transaction_id", _landed().alias("landed"))
    few = small_key_set(alerts, "transaction_id")
    if few is not None:
        txns = txns.join(few, "transaction_id", "left_semi")
    first = txns.groupBy("transaction_id").agg(F.min("landed").alias("landed"))
    return alerts.join(first, "transaction_id", "left").where("landed is null or landed > run_date")


class _VolumeAsLanded(VolumeAnomaly):
    """The volume check with each day's count, today's and earlier ones, as known on the run date."""

    def baselines(self, ctx: Context) -> DataFrame:
        day = day_of(self.day_col)
        rows = ctx.table(EVER).where(ctx.covers(day, before=self.lookback_days) & _landed().isNotNull())
        counts = rows.groupBy(day.alias("dt"), F.greatest(day, _landed()).alias("known")).agg(F.count("*").alias("cnt"))
        # Rows count from the date they are known until they leave the baseline of later dates.
        last = F.date_add("dt", self.lookback_days)
        counts = counts.where(F.col("known") <= last)
        counts = counts.select("dt", "cnt", F.explode(F.sequence("known", last)).alias("run_date"))
        counts = counts.where(ctx.covers(F.col("run_date"))).groupBy("run_date", "dt").agg(F.sum("cnt").alias("cnt"))
        today = F.col("dt") == F.col("run_date")
        found = counts.groupBy("run_date").agg(
            F.sum(F.when(today, F.col("cnt"))).alias("today_cnt"),
            F.coalesce(F.avg(F.when(~today, F.col("cnt"))), F.lit(0.0)).alias("avg_7d"),
        )
        return found.where("today_cnt is not null")
