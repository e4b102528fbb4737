"""Sanctions entries that name the same party in slightly different spelling."""

from __future__ import annotations

import unicodedata
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdq.session import stored

#: Code points that both of two words need, to count as one word spelt differently.
LONG_WORD = 5


def name_words(name: str | None) -> list[str]:
    """The words of a name without case, accents and punctuation, in ascending order."""
    plain = (c for c in unicodedata.normalize("NFKD", name or "") if unicodedata.category(c)[0] != "M")
    text = "".join(plain).lower()
    return sorted("".join(c if unicodedata.category(c)[0] == "L" or c.isdecimal() else " " for c in text).split())


def name_keys(name: str | None) -> list[tuple[bytes, bool]]:
    """Keys of which two names share one exactly if they match, and whether the key joins by itself.

    Names match when their words are equal in any order, but for one pair of long words that may
    differ by one character. A replaced character leaves the same word around the same gap. A missing
    one leaves the other word itself: such a key joins names only if one of them has that whole word.
    """
    words = name_words(name)
    keys = {_digest("same", words): True} if words else {}
    for at, word in enumerate(words):
        if len(word) < LONG_WORD:
            continue
        others = words[:at] + words[at + 1 :]
        keys[_digest("longer", others, word)] = True
        for gap in range(len(word)):
            rest = word[:gap] + word[gap + 1 :]
            keys[_digest(f"gap {gap}", others, rest)] = True
            if len(rest) >= LONG_WORD:
                keys.setdefault(_digest("longer", others, rest), False)
    return list(keys.items())


def _digest(kind: str, words: list[str], word: str = "") -> bytes:
    return blake2b("\n".join((kind, word, *words)).encode(), digest_size=16).digest()


def entity_groups(sanctions: DataFrame) -> DataFrame:
    """``entry_id, group_id, entry_cnt, list_cnt`` of the entries that share a party with another.

    Two entries match when a row of each has the same type and matching names; a group holds all that
    are connected by matches, and is named by its smallest id. Names without a word and rows without
    a type match nothing.

    Entries meet at the keys of their names, never in pairs, so a name that many entries bear costs
    one row for each.
    """
    keys = F.udf(name_keys, "array<struct<key: binary, joins: boolean>>", useArrow=True)
    named = sanctions.where("entry_id is not null and entity_type is not null and entity_name is not null")
    found = (
        named.select("entry_id", "entity_type", "entity_name")
        .distinct()
        .select("entry_id", "entity_type", F.inline(keys("entity_name")))
        .groupBy("entity_type", "key", "entry_id")
        .agg(F.bool_or("joins").alias("joins"))
    )
    found = stored(found, "name_keys")
    shared = (
        found.groupBy("entity_type", "key")
        .agg(F.min("entry_id").alias("first"), F.max("entry_id").alias("last"), F.bool_or("joins").alias("joins"))
        .where("joins and first < last")
    )
    members = found.join(shared.select("entity_type", "key"), ["entity_type", "key"])
    members = stored(members.select("entry_id", F.struct("entity_type", "key").alias("key")), "shared_keys")
    groups = _smallest_connected(members)

    lists = sanctions.select("entry_id", "list_source").distinct().join(groups, "entry_id")
    sizes = lists.groupBy("group_id").agg(
        F.count_distinct("entry_id").alias("entry_cnt"), F.count_distinct("list_source").alias("list_cnt")
    )
    return groups.join(sizes, "group_id").select("entry_id", "group_id", "entry_cnt", "list_cnt")


def _smallest_connected(members: DataFrame) -> DataFrame:
    """``entry_id`` and ``group_id``, the smallest entry connected to it through shared keys.

    Each round an entry takes the smallest id known at its keys, and then what that entry itself has
    taken. Ids only fall, so the sum of all of them tells when nothing changes any more.
    """
    groups = members.select("entry_id", F.col("entry_id").alias("group_id")).distinct()
    before, total = None, _total(groups)
    while total != before:
        at_key = members.join(groups, "entry_id").groupBy("key").agg(F.min("group_id").alias("group_id"))
        near = members.join(at_key, "key").groupBy("entry_id").agg(F.min("group_id").alias("near"))
        near = stored(near, "near_entries")
        onward = near.select(F.col("entry_id").alias("near"), F.col("near").alias("group_id"))
        groups = stored(near.join(onward, "near").select("entry_id", "group_id"), "entry_groups")
        before, total = total, _total(groups)
    return groups


def _total(groups: DataFrame):
    return groups.agg(F.sum(F.col("group_id").cast("decimal(38,0)"))).first()[0]
