"""Discovered rules against counting every candidate in Python, on tables made up for the tests."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from sparkdq import jobs
from sparkdq.operators import discovery
from sparkdq.operators.discovery import discovered_rules
from sparkdq.plans.custom import rule_check
from sparkdq.sources import load


def expected(names, rows):
    """Every rule within 2 % that no smaller one implies."""
    found = {}
    for size in (0, 1, 2):
        for columns in combinations(sorted(names), size):
            parts = [p for k in range(size + 1) for p in combinations(columns, k)]
            groups = Counter(tuple(row[c] for c in columns) for row in rows)
            if size and not any((p, "*") in found for p in parts) and 50 * (len(rows) - len(groups)) <= len(rows):
                found[columns, "*"] = len(rows) - len(groups)
            for name in set(names) - set(columns):
                if any((p, "*") in found or (p, name) in found for p in parts):
                    continue
                most = {}
                for (group, _), n in Counter((tuple(row[c] for c in columns), row[name]) for row in rows).items():
                    most[group] = max(n, most.get(group, 0))
                if 50 * (len(rows) - sum(most.values())) <= len(rows):
                    found[columns, name] = len(rows) - sum(most.values())
    return {(",".join(columns), name, len(rows), n) for (columns, name), n in found.items()}


def made_up_rows():
    draw = random.Random(5)
    rows = []
    for k in range(600):
        a, b = draw.choice((None, 1, 2, 3, 4)), draw.choice(("", None, "null", "x", "y"))
        rows.append(
            {
                "id": k if k % 100 else None,
                "a": a,
                "b": b,
                "of_a": (a or 0) % 3 if k % 90 else 7,
                "of_both": f"{a}{b}",
                "same": float("nan") if k % 70 else None,
                "at": dt.datetime(2025, 1, 1, microsecond=k // 2),
                "free": draw.randrange(40),
            }
        )
    return rows + rows[:3]


def made_up_table(spark, rows):
    schema = "id int, a int, b string, of_a int, of_both string, same double, at timestamp, free int"
    return spark.createDataFrame([tuple(row.values()) for row in rows], schema)


def as_text(rows):
    return [{name: str(value) if value is not None else None for name, value in row.items()} for row in rows]


def test_rules_equal_a_full_count(spark):
    rows = made_up_rows()
    table, names, plain = made_up_table(spark, rows), list(rows[0]), as_text(rows)
    want = expected(names, plain)
    assert {("id", "*"), ("a", "of_a"), ("a,b", "of_both"), ("", "same")} <= {row[:2] for row in want}
    assert {tuple(row) for row in discovered_rules(table).collect()} == want
    assert discovered_rules(table.where("false")).count() == 0
    one = [plain[0]]
    assert {tuple(row) for row in discovered_rules(table.limit(1)).collect()} == expected(names, one)


def test_each_rule_runs_as_a_check_of_the_suite(spark, data_dir):
    folder = str(data_dir / "odd")
    for name in ("accounts", "alerts"):
        table = load(spark, folder, name, columns="full")
        rules = discovered_rules(table).collect()
        assert rules
        for row in rules:
            check = rule_check(name, row["determinant"], row["dependent"])
            result = jobs.custom_sql_check(spark, {name: table}, "2025-03-18", check).first()
            assert (result["check_pass"], result["metric_value"]) == (True, row["exception_cnt"]), result["details"]


def test_few_rules_of_a_large_table_are_counted_with_the_whole_table(spark, monkeypatch):
    """The limits are set so low that the small table counts as a large one."""
    rows = made_up_rows()
    want, counted = expected(list(rows[0]), as_text(rows)), []
    for name, value in {"COPIES": 1000, "CHUNK": 100, "FEW_VALUES": 3}.items():
        monkeypatch.setattr(discovery, name, value)
    count = discovery._exceptions
    monkeypatch.setattr(discovery, "_exceptions", lambda table, rules: counted.extend(rules) or count(table, rules))
    assert {tuple(row) for row in discovered_rules(made_up_table(spark, rows)).collect()} == want
    assert len(want) <= len(counted) <= 2 * len(want)


def test_parts_of_a_table_never_have_more_exceptions():
    draw = np.random.default_rng(3)
    table = pa.table({name: draw.integers(0, size, 500) for name, size in (("a", 9), ("b", 20), ("c", 4))})
    rules = [([], 2), ([0], None), ([0], 2), ([0, 1], None), ([0, 1], 2)]
    whole = discovery._exceptions_within(table, rules)
    parts = [discovery._exceptions_within(table.slice(begin, 100), rules) for begin in range(0, 500, 100)]
    assert (sum(parts) <= whole).all() and whole[1] == 491
