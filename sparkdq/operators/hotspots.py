"""What the transactions that break a rule have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdq.functions import day_of
from sparkdq.operators.listings import broken_rules
from sparkdq.session import stored

COLUMNS = ("channel", "direction", "counterparty_country", "source_file", "transaction_date")
RULES = (
    "null_transaction_id",
    "null_account_id",
    "null_customer_id",
    "null_amount",
    "blank_currency",
    "non_positive_amount",
)
#: A combination holds at least so many failing rows, and one in so many of all that break the rule.
LEAST_ROWS, LEAST_SHARE = 10, 100
#: Standard deviations by which its failures exceed what its size lets expect.
DEVIATIONS = 3


def failure_hotspots(txns: DataFrame) -> DataFrame:
    """Values of one or more of ``COLUMNS`` under which a rule is broken more often than elsewhere.

    A combination is listed when its failure rate is above the average, by more than chance explains,
    and above the rate of every combination of some of its values. NULL is a value like others.

    At most a hundred values of a column hold a hundredth of a rule's failures each, and only these
    can be part of a listed combination. So they are found first, among the failing rows; all others
    are masked before the rows of every combination are counted.
    """
    rows = txns.withColumn("transaction_date", day_of("transaction_ts")).select(
        *COLUMNS, broken_rules().alias("broken")
    )
    totals = rows.agg(F.count(F.lit(1)), *[F.count_if(F.array_contains("broken", rule)) for rule in RULES]).first()
    row_cnt, fail_cnts = totals[0], dict(zip(RULES, totals[1:]))
    combinations = stored(_combinations(_masked(rows, fail_cnts), fail_cnts), "combinations")

    n, k, fails = F.col("row_cnt"), F.col("fail_cnt"), F.col("rule_fail_cnt")
    excess = _wide(k) * F.lit(row_cnt) - _wide(n) * fails
    chance = F.sqrt(n.cast("double") * fails * (F.lit(row_cnt) - fails))
    likely = combinations.where((excess > 0) & (excess.cast("double") >= DEVIATIONS * chance))

    parts = F.transform(_subsets(F.col("key.fixed"), proper=True), _part_of("key"))
    rates = combinations.select("rule", F.col("key").alias("part"), n.alias("part_rows"), k.alias("part_fails"))
    matched = (
        likely.select("rule", "key", n, k, F.explode(parts).alias("part"))
        .join(rates, ["rule", "part"])
        .where(_wide(F.col("part_fails")) * n >= _wide(k) * F.col("part_rows"))
    )
    names = [F.when(_has(F.col("key.fixed"), i), F.lit(name)) for i, name in enumerate(COLUMNS)]
    return likely.join(matched.select("rule", "key").distinct(), ["rule", "key"], "left_anti").select(
        "rule",
        F.concat_ws(",", *names).alias("fixed_columns"),
        *[F.col(f"key.{name}").alias(name) for name in COLUMNS],
        "row_cnt",
        "fail_cnt",
        ((k / n) / (fails / F.lit(row_cnt))).alias("lift"),
    )


def _enough(fails: Column, of_rule: Column) -> Column:
    return (fails >= LEAST_ROWS) & (fails * LEAST_SHARE >= of_rule)


def _masked(rows: DataFrame, fail_cnts: dict[str, int]) -> DataFrame:
    """``rows`` with ``fixed``, a bit for each column whose value may be listed; other values are NULL."""
    of_rule = F.create_map(*[F.lit(x) for pair in fail_cnts.items() for x in pair])
    values = [F.struct(F.lit(i).alias("i"), F.col(name).cast("string").alias("value")) for i, name in enumerate(COLUMNS)]
    frequent = (
        rows.select(F.explode("broken").alias("rule"), F.array(*values).alias("values"))
        .select("rule", F.inline("values"))
        .groupBy("rule", "i", "value")
        .agg(F.count(F.lit(1)).alias("fails"))
        .where(_enough(F.col("fails"), of_rule[F.col("rule")]))
        .select("i", "value")
        .distinct()
    )
    frequent = stored(frequent, "frequent")
    fixed = F.lit(0)
    for i, name in enumerate(COLUMNS):
        # At most a hundred values for each rule.
        known = F.broadcast(frequent.where(F.col("i") == i).select(F.col("value").alias(f"v{i}"), F.lit(1 << i).alias(f"bit{i}")))
        rows = rows.join(known, F.col(name).cast("string").eqNullSafe(F.col(f"v{i}")), "left")
        fixed = fixed + F.coalesce(f"bit{i}", F.lit(0))
    kept = [F.when(F.col(f"bit{i}").isNotNull(), F.col(name)).alias(name) for i, name in enumerate(COLUMNS)]
    return rows.select(fixed.alias("fixed"), *kept, "broken")


def _combinations(masked: DataFrame, fail_cnts: dict[str, int]) -> DataFrame:
    """Rows and failures of every combination with enough failures, per rule."""
    fails = [F.count_if(F.array_contains("broken", rule)).alias(rule) for rule in RULES]
    cells = masked.groupBy(F.struct("fixed", *COLUMNS).alias("cell")).agg(F.count(F.lit(1)).alias("row_cnt"), *fails)
    parts = F.transform(_subsets(F.col("cell.fixed")), _part_of("cell"))
    counts = (
        cells.select(F.explode(parts).alias("key"), "row_cnt", *RULES)
        .groupBy("key")
        .agg(*[F.sum(name).alias(name) for name in ("row_cnt", *RULES)])
    )
    by_rule = [
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("fail_cnt"), F.lit(fail_cnts[r]).cast("bigint").alias("rule_fail_cnt"))
        for r in RULES
    ]
    return counts.select("key", "row_cnt", F.inline(F.array(*by_rule))).where(
        _enough(F.col("fail_cnt"), F.col("rule_fail_cnt"))
    )


def _has(fixed: Column, i: int) -> Column:
    return fixed.bitwiseAND(F.lit(1 << i)) != 0


def _subsets(fixed: Column, proper: bool = False) -> Column:
    """The non-empty subsets of a set of columns, given and returned as bits."""
    every = F.array(*[F.lit(bits) for bits in range(1, 1 << len(COLUMNS))])
    return F.filter(every, lambda s: (s.bitwiseAND(fixed) == s) & ((s != fixed) if proper else F.lit(True)))


def _part_of(whole: str):
    """From a set of columns to the part of the combination ``whole`` that fixes only these."""
    return lambda fixed: F.struct(
        fixed.alias("fixed"),
        *[F.when(_has(fixed, i), F.col(f"{whole}.{name}")).alias(name) for i, name in enumerate(COLUMNS)],
    )


def _wide(count: Column) -> Column:
    return count.cast("decimal(19,0)")
