"""Ready-to-run jobs over a source of the six tables.

Every job takes ``(spark, source)`` first, where ``source`` is a folder
holding ``txns.parquet``, ``accounts.parquet``, ... (or any source
:mod:`sparkdq.sources` accepts), and returns a DataFrame.

Parameters that a scheduler would pass are keyword arguments. A run date that
is not given is read from the session setting ``sparkdq.run_date``, a range
from ``sparkdq.start`` and ``sparkdq.end``; there is no other default. Jobs
that write (results, quarantine, stream checkpoints) use a fresh folder under
``spark.checkpoint.dir`` unless a target is given. Jobs that gate raise
``GateFailed`` when a date is blocked, after recording it, unless they are
called with ``on_block="return"``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.functions import as_date, day_of
from sparkdq.operators import amount_history, consistency, estate, listings, profiles, tracing
from sparkdq.operators.discovery import discovered_rules as find_rules
from sparkdq.operators.hotspots import failure_hotspots as find_hotspots
from sparkdq.operators.levels import volume_levels
from sparkdq.operators.owners import owners_at_the_time
from sparkdq.operators.parties import entity_groups
from sparkdq.operators.resent import resent_transactions as find_resent
from sparkdq.operators.base import Check, Context
from sparkdq.plans import publish as publishing
from sparkdq.plans.aml import aml_suite, check_named
from sparkdq.plans.custom import alerts_missing_ts_check
from sparkdq.plans.engine import evaluate, settled
from sparkdq.plans.gate import gate, settle
from sparkdq.plans.incidents import incidents
from sparkdq.plans.late_data import results_then_and_now
from sparkdq.plans.runs import daily_run, record_range
from sparkdq.plans.sink import read_results, write_results
from sparkdq.session import fresh_path, stored, use_utc
from sparkdq.sources import Source, load, load_all, validate
from sparkdq.streaming import overdue
from sparkdq.streaming.incremental import run_incremental


def _date(spark: SparkSession, name: str, given) -> _dt.date:
    value = given if given is not None else spark.conf.get(f"sparkdq.{name}", None)
    if value is None:
        raise ValueError(f"give {name}= or set sparkdq.{name}")
    return as_date(value)


def _run_date(spark, run_date) -> _dt.date:
    return _date(spark, "run_date", run_date)


def _range(spark, start, end) -> tuple[_dt.date, _dt.date]:
    return _date(spark, "start", start), _date(spark, "end", end)


def _tables(spark: SparkSession, source: Source, columns: str = "required") -> dict[str, DataFrame]:
    use_utc(spark)
    return load_all(spark, source, columns=columns)


# ---------------------------------------------------------------- single checks


def run_check(spark: SparkSession, source: Source, name: str, run_date=None) -> DataFrame:
    """One suite check run alone: ``check_pass, metric_value, details``."""
    tables = _tables(spark, source)
    d = _run_date(spark, run_date)
    rows = evaluate(spark, tables, [check_named(name)], d)
    return rows.select("check_pass", "metric_value", "details")


def freshness_transactions(spark, source, run_date=None):
    """Blocking: the newest transaction is dated on or after the run date."""
    return run_check(spark, source, "general__freshness_transactions", run_date)


def rowcount_today_transactions(spark, source, run_date=None):
    """Blocking: at least one transaction is dated on the run date."""
    return run_check(spark, source, "general__rowcount_today_transactions", run_date)


def not_null_transactions_keys(spark, source, run_date=None):
    """Blocking: missing key fields among the run date's transactions."""
    return run_check(spark, source, "general__not_null_transactions_keys", run_date)


def unique_transaction_id(spark, source, run_date=None):
    """Blocking: transaction ids do not repeat within the run date."""
    return run_check(spark, source, "general__unique_transaction_id", run_date)


def fk_transactions_to_accounts(spark, source, run_date=None):
    """Blocking: the run date's transactions book to known accounts."""
    return run_check(spark, source, "general__fk_transactions_to_accounts", run_date)


def not_null_accounts_customer_id(spark, source, run_date=None):
    """Blocking: every account row names an owning customer."""
    return run_check(spark, source, "general__not_null_accounts_customer_id", run_date)


def fk_accounts_to_customers(spark, source, run_date=None):
    """Blocking: every account row's owner exists among customers."""
    return run_check(spark, source, "general__fk_accounts_to_customers", run_date)


def sanctions_freshness(spark, source, run_date=None):
    """Blocking: the sanctions list was loaded within two days of the run date."""
    return run_check(spark, source, "aml__sanctions_freshness", run_date)


def transaction_amount_currency_hard_rules(spark, source, run_date=None):
    """Blocking: non-positive amounts and missing currencies on the run date."""
    return run_check(spark, source, "aml__transaction_amount_currency_hard_rules", run_date)


def alert_must_link_transaction(spark, source, run_date=None):
    """Blocking: the run date's alerts point at existing transactions."""
    return run_check(spark, source, "aml__alert_must_link_transaction", run_date)


def case_closed_must_have_reason(spark, source, run_date=None):
    """Blocking: every closed case records a closing reason."""
    return run_check(spark, source, "aml__case_closed_must_have_reason", run_date)


def rowcount_anomaly_7d(spark, source, run_date=None):
    """Advisory: the run date's transaction count is within 30% of its trailing mean."""
    return run_check(spark, source, "general__rowcount_anomaly_7d", run_date)


def alert_volume_anomaly_7d(spark, source, run_date=None):
    """Advisory: the run date's alert count is within 30% of its trailing mean."""
    return run_check(spark, source, "general__alert_volume_anomaly_7d", run_date)


def kyc_missing_rate(spark, source, run_date=None):
    """Advisory: at most 5% of customers lack a know-your-customer status."""
    return run_check(spark, source, "aml__kyc_missing_rate", run_date)


def sanctions_fields_coverage(spark, source, run_date=None):
    """Advisory: at most 1% of sanctions rows lack a name or country."""
    return run_check(spark, source, "aml__sanctions_fields_coverage", run_date)


def transaction_p99_sanity(spark, source, run_date=None):
    """Advisory: the run date's exact 99th-percentile amount is at most 10000."""
    return run_check(spark, source, "aml__transaction_p99_sanity", run_date)


def transaction_p99_sanity_approx(spark, source, run_date=None):
    """Advisory: approximate 99th-percentile amount (rank error at most n/10000)."""
    return run_check(spark, source, "aml__transaction_p99_sanity_approx", run_date)


# ---------------------------------------------------------------- suite and runs


def suite_results(spark: SparkSession, source: Source, run_date=None, checks: Sequence[Check] = ()) -> DataFrame:
    """Every suite check for one run date, and your own ``checks``, labelled; one combined plan.

    It runs at once. A check that fails on the data gives an error row, and the others their results.
    """
    d = _run_date(spark, run_date)
    tables = _tables(spark, source, columns="present" if checks else "required")
    return settled(spark, tables, [*aml_suite(), *checks], d)


def gatekeeper(
    spark: SparkSession,
    source: Source,
    run_date=None,
    results: DataFrame | None = None,
    checks: Sequence[Check] = (),
    on_block: str = "raise",
):
    """Pass-or-block verdict for the run date over the suite's rows (or given ``results``)."""
    d = _run_date(spark, run_date)
    rows = results if results is not None else suite_results(spark, source, d, checks)
    return settle(gate(rows, [*aml_suite(), *checks], d), on_block)


def daily_dq_run(
    spark, source, run_date=None, target: str | None = None, checks: Sequence[Check] = (), on_block: str = "raise"
):
    """The daily job: validate inputs, run the suite, replace the date's results, gate."""
    d = _run_date(spark, run_date)
    target = target or fresh_path(spark, "dq_results")
    return daily_run(spark, source, d, target, [*aml_suite(), *checks], on_block)


def recorded_daily_run(
    spark, source, target: str, run_date=None, checks: Sequence[Check] = (), on_block: str = "raise"
) -> DataFrame:
    """As :func:`daily_dq_run`, returning the rows that the results table now holds for the date."""
    d = _run_date(spark, run_date)
    daily_run(spark, source, d, target, [*aml_suite(), *checks], on_block)
    return read_results(spark, target).where(F.col("run_date") == F.lit(d))


def dq_backfill_range(
    spark,
    source,
    start=None,
    end=None,
    target: str | None = None,
    checks: Sequence[Check] = (),
    on_block: str = "raise",
):
    """Record suite results and verdicts for every date of a range in one job."""
    s, e = _range(spark, start, end)
    target = target or fresh_path(spark, "dq_results")
    return record_range(spark, source, s, e, target, [*aml_suite(), *checks], on_block)


def suite_history(spark, source, start=None, end=None) -> DataFrame:
    """Suite rows for every run date of a range, equal to the daily suite on each date."""
    s, e = _range(spark, start, end)
    return settled(spark, _tables(spark, source), aml_suite(), s, e)


def results_changed_by_late_data(spark, source, start=None, end=None) -> DataFrame:
    """Results of a range of dates as their runs saw them and as they are now, to find dates to run again."""
    s, e = _range(spark, start, end)
    return results_then_and_now(spark, _tables(spark, source, columns="full"), s, e)


def check_incidents(spark, source, start=None, end=None, results: DataFrame | None = None) -> DataFrame:
    """Since when, how long and how badly each check has been failing, over a range of dates.

    Reads recorded ``results`` when given, else evaluates the suite over the range.
    """
    s, e = _range(spark, start, end)
    return incidents(results if results is not None else suite_history(spark, source, s, e), aml_suite(), s, e)


def suite_incremental(spark, source, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the transaction and alert files of ``source`` through the suite; return the results table."""
    use_utc(spark)
    base = str(source).rstrip("/")
    target = target or fresh_path(spark, "dq_results_stream")
    checkpoint = checkpoint or fresh_path(spark, "dq_stream_checkpoint")
    query = run_incremental(spark, f"{base}/txns.parquet", f"{base}/alerts.parquet", base, target, checkpoint)
    query.awaitTermination()
    return read_results(spark, target)


def overdue_alerts(spark, source, wait_hours: int = 24, checkpoint: str | None = None) -> DataFrame:
    """Stream both tables of ``source``; return the alerts whose transaction did not land in time."""
    base = str(source).rstrip("/")
    checkpoint = checkpoint or fresh_path(spark, "overdue_alerts")
    overdue.run_overdue_alerts(
        spark, f"{base}/alerts.parquet", f"{base}/txns.parquet", checkpoint, wait_hours
    ).awaitTermination()
    return overdue.overdue_alerts(spark, checkpoint).drop("reported_in")


def results_sink(spark, source, dates, target: str | None = None, mode: str = "replace_day") -> DataFrame:
    """Write the suite for each of ``dates`` in turn; a date that comes again replaces its rows."""
    target = target or fresh_path(spark, "dq_results")
    for d in dates:
        write_results(suite_results(spark, source, d), target, mode)
    return read_results(spark, target)


def results_sink_append(spark, source, dates, target: str | None = None) -> DataFrame:
    """As :func:`results_sink` in append mode: a date that comes again has its rows twice."""
    return results_sink(spark, source, dates, target, mode="append")


def source_day_slice(spark, source, table: str = "txns", day_col: str | None = "transaction_ts", run_date=None):
    """One table with its declared columns, limited to the run date when ``day_col`` is given."""
    use_utc(spark)
    d = _run_date(spark, run_date) if day_col else None
    return load(spark, source, table, day_col=day_col, run_date=d)


def input_schema_check(spark, source) -> DataFrame:
    """One row per needed column: expected and found type, and whether they match."""
    return validate(spark, source)


def custom_sql_check(spark, source, run_date=None, check: Check | None = None) -> DataFrame:
    """A user SQL check (by default: alerts without a firing time) as a labelled row of the suite."""
    d = _run_date(spark, run_date)
    return evaluate(spark, _tables(spark, source, columns="present"), [check or alerts_missing_ts_check()], d)


# ---------------------------------------------------------------- listings


def transaction_violation_rows(spark, source, run_date=None, target: str | None = None) -> DataFrame:
    """Quarantine: the run date's transactions with each blocking row rule they break.

    The rows replace those of the date in the quarantine table (partitioned
    by run date), also when there are none, and are read back.
    """
    d = _run_date(spark, run_date)
    tables = _tables(spark, source, columns="full")
    rows = listings.transaction_violation_rows(tables["txns"], tables["accounts"], d)
    day = f"{target or fresh_path(spark, 'quarantine')}/run_date={d}"
    rows.write.mode("overwrite").parquet(day)
    return spark.read.schema(rows.schema).parquet(day)


def trusted_transactions(spark, source, target: str | None = None) -> DataFrame:
    """Publish the transactions without any reason to distrust them; quarantine the others.

    The set at ``target`` (see :mod:`sparkdq.plans.publish`) gets two tables: ``trusted``, in which
    exact copies are one row with their number in ``row_cnt``, and ``quarantine``, with the reasons
    of each row. Raises, and leaves the published version in place, when the two do not add up to
    the input. Returns the trusted rows.
    """
    tables = _tables(spark, source, columns="full")
    judged = stored(listings.judged_transactions(tables["txns"], tables["accounts"]), "judged")
    columns = listings.TXN_COLUMNS
    good = judged.where(F.size("reasons") == 0)
    single = good.where("not repeated").select(*columns, F.lit(1).cast("bigint").alias("row_cnt"))
    copies = good.where("repeated").groupBy(*columns).agg(F.count(F.lit(1)).alias("row_cnt"))
    rejected = judged.where(F.size("reasons") > 0).select(*columns, "reasons")

    def verify(written: dict[str, DataFrame]) -> None:
        kept = written["trusted"].agg(F.coalesce(F.sum("row_cnt"), F.lit(0))).first()[0]
        publishing.require_count("txns", tables["txns"].count(), kept + written["quarantine"].count())

    target = target or fresh_path(spark, "transactions")
    parts = {"trusted": single.unionByName(copies), "quarantine": rejected}
    return publishing.publish(spark, target, parts, verify)["trusted"].select(*columns)


def trusted_estate(spark, source, target: str | None = None) -> DataFrame:
    """Publish all six tables without errors and broken links; return what each of them loses, and why.

    The set at ``target`` gets every table under its name, and the rows held back with their reasons
    as ``<name>_quarantine``. It replaces the published version only if no input row is lost.
    """
    tables = _tables(spark, source, columns="full")
    judged = estate.judged_estate(tables)
    good = {name: estate.accepted(rows).drop("reasons", "row_cnt") for name, rows in judged.items()}
    held = {f"{name}_quarantine": rows.where(F.size("reasons") > 0) for name, rows in judged.items()}
    losses = [estate.estate_losses(rows).select(F.lit(name).alias("table_name"), "*") for name, rows in judged.items()]
    losses = stored(reduce(DataFrame.unionByName, losses), "losses")

    def verify(written: dict[str, DataFrame]) -> None:
        for name, total, copies, *_ in losses.collect():
            publishing.require_count(name, tables[name].count(), total)
            kept = written[name].count() + written[f"{name}_quarantine"].count()
            publishing.require_count(name, total - copies, kept)

    publishing.publish(spark, target or fresh_path(spark, "estate"), good | held, verify)
    return losses


def duplicate_transaction_ids(spark, source, run_date=None):
    """Transaction ids repeated within the run date."""
    tables = _tables(spark, source, columns="full")
    return listings.duplicate_transaction_ids(tables["txns"], _run_date(spark, run_date))


def orphan_transactions(spark, source, run_date=None):
    """The run date's transactions whose account is NULL or unknown."""
    tables = _tables(spark, source)
    return listings.orphan_transactions(tables["txns"], tables["accounts"], _run_date(spark, run_date))


def orphan_accounts(spark, source):
    """Account rows whose owner is NULL or not a known customer."""
    tables = _tables(spark, source, columns="full")
    return listings.orphan_accounts(tables["accounts"], tables["customers"])


def orphan_alerts(spark, source, run_date=None):
    """The run date's alerts whose transaction id matches no transaction."""
    tables = _tables(spark, source, columns="full")
    return listings.orphan_alerts(tables["alerts"], tables["txns"], _run_date(spark, run_date))


def closed_cases_missing_reason(spark, source):
    """Closed cases with no closing reason."""
    return listings.closed_cases_missing_reason(_tables(spark, source, columns="full")["cases"])


def kyc_missing_customers(spark, source):
    """Customers whose know-your-customer status is missing."""
    return listings.kyc_missing_customers(_tables(spark, source, columns="full")["customers"])


def sanctions_incomplete_entries(spark, source):
    """Sanctions rows that lack a name or a country."""
    return listings.sanctions_incomplete_entries(_tables(spark, source, columns="full")["sanctions_list"])


def alert_subject_trace(spark, source):
    """Every alert followed to its customers, with the link that is broken if none is reached."""
    t = _tables(spark, source, columns="full")
    return tracing.alert_subjects(t["alerts"], t["txns"], t["accounts"], t["customers"])


def transaction_owner_asof(spark, source):
    """Every transaction with the customer who owned its account at that time."""
    t = _tables(spark, source, columns="full")
    return owners_at_the_time(t["txns"], t["accounts"], t["customers"])


def resent_transactions(spark, source, minutes: int = 5):
    """Movements sent again under a new id at most so many minutes after the one before."""
    return find_resent(_tables(spark, source, columns="full")["txns"], minutes)


def failure_hotspots(spark, source):
    """What the transactions that break a row rule have in common, per rule."""
    return find_hotspots(_tables(spark, source, columns="full")["txns"])


def sanctions_load_changes(spark, source):
    """What each sanctions load added, lost and changed against the one before, per list."""
    return tracing.sanctions_load_changes(_tables(spark, source, columns="full")["sanctions_list"])


def discovered_rules(spark, source) -> DataFrame:
    """Keys and dependencies that each table already follows, with their exceptions counted.

    ``sparkdq.plans.custom.rule_check`` turns a row into a check for ``suite_results(checks=[...])``.
    """
    tables = _tables(spark, source, columns="full")
    found = [find_rules(tables[name]).select(F.lit(name).alias("table_name"), "*") for name in tables]
    return reduce(DataFrame.unionByName, found)


def sanctions_entity_groups(spark, source):
    """Sanctions entries that name the same party in slightly different spelling, within and across lists."""
    return entity_groups(_tables(spark, source, columns="full")["sanctions_list"])


# ---------------------------------------------------------------- profiles


def daily_volume_series(spark, source):
    """Daily row counts of transactions and alerts."""
    return profiles.daily_volume_series(_tables(spark, source))


def volume_anomaly_series(spark, source, start=None, end=None) -> DataFrame:
    """Both volume checks for every run date of a range, with counts and baselines."""
    s, e = _range(spark, start, end)
    ctx = Context(spark, _tables(spark, source), [(s, e)])
    parts = []
    for name in ("general__rowcount_anomaly_7d", "general__alert_volume_anomaly_7d"):
        check = check_named(name)
        series = check.series(ctx)
        parts.append(
            series.select(
                "run_date",
                F.lit(name).alias("check_name"),
                (F.col("ratio") <= F.lit(check.threshold)).alias("check_pass"),
                F.col("ratio").alias("metric_value"),
                F.col("today_cnt").cast("bigint").alias("today_cnt"),
                F.col("avg_7d").cast("double").alias("avg_7d"),
            )
        )
    return parts[0].unionByName(parts[1])


def volume_level_shifts(spark, source, start=None, end=None) -> DataFrame:
    """Levels of daily volume per channel and landing source, to report a lasting change once."""
    s, e = _range(spark, start, end)
    return volume_levels(_tables(spark, source, columns="full")["txns"], s, e)


def record_amounts(spark, source, target: str, start=None, end=None) -> None:
    """Store the amount summaries of the dates of a range at ``target``, reading only these dates."""
    s, e = _range(spark, start, end)
    day = day_of("transaction_ts")
    amount_history.write_summaries(_tables(spark, source)["txns"].where(day.between(F.lit(s), F.lit(e))), target)


def amount_percentile_history(
    spark, source, start=None, end=None, days: int = 30, percentiles: Sequence[int] = (50, 90, 99), summaries: str | None = None
) -> DataFrame:
    """Amount percentiles of the ``days`` dates up to each date of a range.

    Answers come from the stored ``summaries`` (see :func:`record_amounts`) alone. Without them, those
    of all transactions are stored first. Ranks are off by about 0.1 %.
    """
    s, e = _range(spark, start, end)
    if summaries is None:
        summaries = fresh_path(spark, "amount_summaries")
        amount_history.write_summaries(_tables(spark, source)["txns"], summaries)
    ends = [s + _dt.timedelta(days=i) for i in range((e - s).days + 1)]
    ranges = [(d - _dt.timedelta(days=days - 1), d) for d in ends]
    found = amount_history.amount_percentiles(amount_history.read_summaries(spark, summaries), ranges, percentiles)
    return found.drop("first_date").withColumnRenamed("last_date", "end_date")


def freshness_by_table(spark, source, run_date=None):
    """Freshness of every dated table against the run date."""
    return profiles.freshness_by_table(_tables(spark, source, columns="full"), _run_date(spark, run_date))


def column_missing_rates(spark, source):
    """Missing-value counts and rates for every column of the six tables."""
    return profiles.column_missing_rates(_tables(spark, source, columns="full"))


def key_uniqueness_by_table(spark, source):
    """Whole-table uniqueness of each table's id column."""
    return profiles.key_uniqueness_by_table(_tables(spark, source, columns="full"))


def referential_integrity_matrix(spark, source):
    """Whole-table foreign-key coverage of every link between the tables."""
    return profiles.referential_integrity_matrix(_tables(spark, source, columns="full"))


# ---------------------------------------------------------------- consistency and arrival


def account_snapshot_latest(spark, source):
    """One row per account: its newest version, with the number of rows it came in."""
    return consistency.latest_accounts(_tables(spark, source, columns="full")["accounts"])


def customer_mismatch_pairs(spark, source, run_date=None):
    """The run date's movements booked for a customer other than the account's owner, per pair."""
    tables = _tables(spark, source, columns="full")
    return consistency.customer_mismatch_pairs(tables["txns"], tables["accounts"], _run_date(spark, run_date))


def late_arrival_profile(spark, source):
    """Per transaction date: rows landing later or earlier than the date they happened."""
    return consistency.late_arrival_profile(_tables(spark, source, columns="full")["txns"])


def clock_skew_transactions(spark, source):
    """Transactions dated after the moment they landed."""
    return consistency.clock_skew_transactions(_tables(spark, source, columns="full")["txns"])


def landing_batch_profile(spark, source):
    """Per landing batch: rows, rows breaking a blocking row rule, landing and event time spans."""
    return consistency.landing_batch_profile(_tables(spark, source, columns="full")["txns"])


def large_wire_daily_profile(spark, source):
    """Per date and currency: wires, large wires (at least 10000), their total and the largest."""
    return consistency.large_wire_daily_profile(_tables(spark, source, columns="full")["txns"])
