"""Groups of sanctions entries with like names, against a comparison of all pairs. All names are made up."""

import random
from itertools import combinations, permutations

from sparkdq.operators.parties import entity_groups, name_words

SCHEMA = "entry_id long, entity_type string, entity_name string, list_source string"


def one_apart(a: str, b: str) -> bool:
    if min(len(a), len(b)) < 5:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def matches(a: list[str], b: list[str]) -> bool:
    if not a or len(a) != len(b):
        return False
    pairs = ([(x, y) for x, y in zip(a, order) if x != y] for order in permutations(b))
    return any(not off or (len(off) == 1 and one_apart(*off[0])) for off in pairs)


def expected(rows):
    group = {row[0]: row[0] for row in rows}
    for a, b in combinations(rows, 2):
        if a[1] == b[1] and a[1] is not None and matches(name_words(a[2]), name_words(b[2])):
            low, high = sorted((group[a[0]], group[b[0]]))
            group = {entry: low if g == high else g for entry, g in group.items()}
    found = set()
    for entry, g in group.items():
        held = [e for e, other in group.items() if other == g]
        if len(held) > 1:
            lists = {row[3] for row in rows if row[0] in held and row[3] is not None}
            found.add((entry, g, len(held), len(lists)))
    return found


def test_words_ignore_case_accents_and_punctuation():
    assert name_words("  ÉLAN-Korvin, & Co. № 7 ") == ["7", "co", "elan", "korvin", "no"]
    assert name_words("élan") == name_words("Élan")
    assert name_words(None) == name_words(" -& ") == []


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(3)

    def spelt(word):
        at = draw.randrange(len(word) + 1)
        return draw.choice((word, word[:at] + draw.choice("abé") + word[at:], word[:at] + word[at + 1 :], word[:at] + "x" + word[at + 1 :]))

    words = ["korvin", "elan", "tamsel", "orbex", "orbix", "ab", "korvni", "aaaaa", "aaaaaa"]
    rows = []
    for _ in range(260):
        name = [spelt(draw.choice(words)) for _ in range(draw.choice((1, 2, 2, 3)))]
        kind = draw.choice(("vessel", "entity", None))
        rows.append((draw.randrange(180), kind, draw.choice((" ", "-")).join(name).title(), draw.choice("abc")))
    rows += [(900, "entity", None, "a"), (901, "entity", None, "b"), (902, "entity", " & ", "a"), (903, "entity", "&", "a")]
    rows += rows[:20]
    got = entity_groups(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(row) for row in got.collect()} == expected(rows)
    assert got.count() == len(expected(rows))


def test_one_character_decides(spark):
    rows = [
        (1, "entity", "Korvin Tamsel", "a"), (2, "entity", "TAMSEL korvim", "b"),  # one replaced
        (3, "entity", "Korvin Tamse", "a"),  # one missing
        (4, "entity", "Korvin Tmasel", "a"),  # two exchanged are two replaced
        (5, "vessel", "Korvin Tamsel", "a"),  # another type
        (6, "entity", "elan", "a"), (7, "entity", "elans", "a"),  # too short
        (8, "entity", "orbexa", "a"), (9, "entity", "orbexb", "a"), (10, "entity", "xorbex", "a"),  # the first two differ from the last by more
    ]
    got = {tuple(row) for row in entity_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (8, 8, 2, 1), (9, 8, 2, 1)} == expected(rows)


def test_a_long_chain_is_one_group(spark):
    order = list(range(40))
    random.Random(1).shuffle(order)
    rows = [(order[i], "entity", "b" * i + "a" * (40 - i), "a") for i in range(40)]
    got = entity_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(row) for row in got} == {(i, 0, 40, 1) for i in range(40)}
    assert entity_groups(spark.createDataFrame([], SCHEMA)).count() == 0
