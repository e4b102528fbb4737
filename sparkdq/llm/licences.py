"""Texts that are entirely a known licence.

Copies of a licence differ in line breaks, capitals, quotation marks, spelling and the names of
the copyright holders. The canonical form drops all of that, so whole texts can be compared by a
digest: a hash join with the digests of the known licences.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What follows "copyright" in running text, where a line may begin with it, and not in a holder's line.
RUNNING_TEXT = (
    r"(notice|holder|owner|ownership|law|license|statement|interest|disclaimer|permission|treaty|doctrine|line)s?\b"
    r"|(and|or|of|on|in|if|is|are|also|resulting|the (software|library|program))\b"
)
#: What follows "(c)" where it numbers an item of a known licence.
LIST_ITEM = r"\s*(you\s+must|the\s+licenses|representations|under)\b"
#: A line that names copyright holders or reserves their rights.
COPYRIGHT_LINE = (
    r"(?m)^\W*(copyright\W*(\(c\)|©|<|\[|\d|by\b)|copyright[ \t]+(?!" + RUNNING_TEXT + r")\p{L}"
    r"|\(c\)(?!" + LIST_ITEM + r")|©|all rights reserved).*$"
)
#: Where the Free Software Foundation was when a copy of its licences was made.
ADDRESS = r"(51\s+franklin\s+st|59\s+temple\s+pl|675\s+mass\s+ave)[^<]{0,80}?\busa\b"
#: Some licences go on with advice on how to apply them, which copies often leave out.
END = "END OF TERMS AND CONDITIONS"
#: First lines that only title the licence, with its version and date.
TITLE = (
    r"^\s*[\w .()\-]{0,60}\blicense( \(\w+\))?"
    r"(,?\s+version\s+\d[\d.]*(,\s+(\d+\s+)?\w+\s+\d{4})?)?\s*(\n|(?=http))"
)
#: British spellings and their American equivalents.
SPELLINGS = [
    (r"licence", "license"),
    (r"sub-license", "sublicense"),
    (r"is(e|ed|es|ing|ation|ations)\b", "iz$1"),
    (r"([bv])our(s|able)?\b", "$1or$2"),
    (r"acknowledgement", "acknowledgment"),
]


def canonical(text: str | Column) -> Column:
    """Lower-case words one blank apart, without title, copyright lines and spelling variants."""
    text = F.lower(text)
    for pattern, equivalent in SPELLINGS:
        text = F.regexp_replace(text, pattern, equivalent)
    for pattern in (COPYRIGHT_LINE, TITLE, ADDRESS):
        text = F.regexp_replace(text, pattern, "")
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` (SPDX identifier) and ``licence_text`` of the licences that come with the library.

    A licence with an appendix has a second row without it. GNU licences have identifiers without
    "only" or "or later", as their texts do not say which of the two a work chose.
    """
    files = sorted(Path(__file__).with_name("licenses").glob("*.txt"))
    texts = [(f.stem, f.read_text(encoding="utf-8")) for f in files]
    texts += [(name, text[: text.index(END)] + END) for name, text in texts if END in text]
    rows = [F.struct(F.lit(name).alias("licence"), F.lit(text).alias("licence_text")) for name, text in texts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def find_licences(
    docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column, ``digest`` of each canonical text, and the ``licence`` it is, or null.

    ``known`` has the columns ``licence`` and ``licence_text``; of several names for one text the
    first in order counts. A null text has a null digest. A text without a letter or digit is no
    licence.
    """
    digest = lambda text: F.sha2(canonical(text), 256)
    names = known.where(canonical("licence_text") != "").groupBy(digest("licence_text").alias("known_digest"))
    names = names.agg(F.min("licence").alias("licence"))
    texts = docs.select(F.col(id_col), digest(text_col).alias("digest"))
    return texts.join(names, F.col("digest") == F.col("known_digest"), "left").drop("known_digest")
