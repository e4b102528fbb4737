"""Exact nearest-rank quantiles that never gather a large group in one task.

``percentile_disc`` keeps every distinct value of a group in one buffer,
which does not hold for a day of a very large table. This module finds the
same answer by narrowing: per group it brackets the target rank between two
approximate quantiles (``percentile_approx`` keeps a bounded sketch), counts
exactly how many values fall below the bracket, and repeats inside the
bracket until it holds few enough rows to rank them exactly with a window.

Each round reads only the rows still inside a bracket. The per-group state
(one row per group) is small when groups are dates, and is kept on the
driver between rounds.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_GRID = 64


def _rank(q: Fraction, n: int) -> int:
    """Nearest rank: the smallest k with k >= q * n, at least 1."""
    k = -((-q.numerator * n) // q.denominator)
    return max(1, min(n, k))


def nearest_rank(
    df: DataFrame,
    value: str,
    q: float | Fraction,
    keys: list[str] | tuple[str, ...] = (),
    max_exact_rows: int = 1 << 20,
    accuracy: int = 100_000,
) -> DataFrame:
    """Per group of ``keys``, the smallest value v with at least ``q`` of the values <= v.

    NULL values are ignored; groups with no value are absent from the
    result. Returns ``keys..., value`` with the value in its input type.
    """
    qf = Fraction(q).limit_denominator(10**12) if not isinstance(q, Fraction) else q
    if not 0 <= qf <= 1:
        raise ValueError("q must lie in [0, 1]")
    out_keys = list(keys)
    # a constant key stands in for "no grouping", so every step is an equi-join
    keys = out_keys or ["__k"]
    spark = df.sparkSession
    src = df if out_keys else df.withColumn("__k", F.lit(0))
    base = src.select(*keys, F.col(value).alias("__v")).where(F.col("__v").isNotNull())
    vtype = base.schema["__v"].dataType

    sizes = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("__m")).collect()
    # state per group: rank wanted, open bounds (None = unbounded), rows inside
    state = {
        tuple(r[k] for k in keys): {"r": _rank(qf, r["__m"]), "lo": None, "hi": None, "m": r["__m"]}
        for r in sizes
    }
    answers: dict[tuple, object] = {}

    def inside(states: dict[tuple, dict]) -> DataFrame:
        """Rows of the given groups strictly inside their current bounds."""
        rows = [(*g, s["lo"], s["hi"], s["r"]) for g, s in states.items()]
        schema_fields = [base.schema[k] for k in keys]
        schema = StructType(
            schema_fields
            + [StructField("__lo", vtype), StructField("__hi", vtype), StructField("__r", LongType())]
        )
        bounds = spark.createDataFrame(rows, schema)
        return base.join(F.broadcast(bounds), keys, "inner").where(
            (F.col("__lo").isNull() | (F.col("__v") > F.col("__lo")))
            & (F.col("__hi").isNull() | (F.col("__v") < F.col("__hi")))
        )

    while True:
        active = {g: s for g, s in state.items() if g not in answers and s["m"] > max_exact_rows}
        if not active:
            break
        fractions = [i / _GRID for i in range(_GRID + 1)]
        sub = inside(active)
        grid = sub.groupBy(*keys).agg(F.percentile_approx("__v", fractions, accuracy).alias("__g"))
        counted = sub.join(F.broadcast(grid), keys, "inner")
        le = [F.count_if(F.col("__v") <= F.col("__g")[j]).alias(f"le{j}") for j in range(_GRID + 1)]
        lt = [F.count_if(F.col("__v") < F.col("__g")[j]).alias(f"lt{j}") for j in range(_GRID + 1)]
        stats = counted.groupBy(*keys, "__g").agg(*le, *lt).collect()
        for row in stats:
            g = tuple(row[k] for k in keys)
            s = state[g]
            r = s["r"]
            values = row["__g"]
            # The sketch works in doubles, so its largest value may fall short of a long decimal.
            j = next((i for i in range(_GRID + 1) if row[f"le{i}"] >= r), None)
            if j is None:
                below = row[f"le{_GRID}"]
                if not below:
                    raise RuntimeError(f"no value of group {g} can be told apart as a double")
                state[g] = {**s, "r": r - below, "lo": values[_GRID], "m": s["m"] - below}
                continue
            if row[f"lt{j}"] < r:
                answers[g] = values[j]
                continue
            below = row[f"le{j - 1}"] if j > 0 else 0
            if row[f"lt{j}"] - below >= s["m"]:
                raise RuntimeError(f"the values of group {g} cannot be narrowed further")
            state[g] = {
                "r": r - below,
                "lo": values[j - 1] if j > 0 else s["lo"],
                "hi": values[j],
                "m": row[f"lt{j}"] - below,
            }

    keyed = [g for g in state if g not in answers]
    parts: list[DataFrame] = []
    if keyed:
        sub = inside({g: state[g] for g in keyed})
        w = Window.partitionBy(*keys).orderBy("__v")
        ranked = (
            sub.groupBy(*keys, "__v", "__r")
            .agg(F.count(F.lit(1)).alias("__c"))
            .withColumn("__cum", F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("__cum") >= F.col("__r"))
            .groupBy(*keys)
            .agg(F.min("__v").alias(value))
        )
        parts.append(ranked)
    if answers:
        schema = StructType([base.schema[k] for k in keys] + [StructField(value, vtype)])
        parts.append(spark.createDataFrame([(*g, v) for g, v in answers.items()], schema))
    if not parts:
        schema = StructType([base.schema[k] for k in keys] + [StructField(value, vtype)])
        return spark.createDataFrame([], schema).select(*out_keys, value)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*out_keys, value)
