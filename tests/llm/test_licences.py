import re
import textwrap

from pyspark.sql import functions as F

from sparkdq.llm.licences import canonical, find_licences, known_licences

SHORT = {"0BSD", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "Unlicense", "Zlib"}


def test_variants_are_found_and_other_texts_are_not(spark):
    known = [r for r in known_licences(spark).collect() if r.licence in SHORT]
    assert len({r.licence for r in known}) == 7
    rows = []
    for number, (name, text) in enumerate(known):
        body = text.split("\n\n", 1)[1] if name != "Unlicense" else text
        rows += [
            (f"{name} as is", name, text),
            (f"{name} capitals", name, text.upper()),
            (f"{name} one line each", name, text.replace("\n", "\r\n   * ")),
            # The holders are made up for the test.
            (f"{name} holders", name, text.replace("<year>", "1999-2004").replace("<copyright holders>", "A. Nobody")),
            (f"{name} holder without a year", name, f"Copyright OpenJS Foundation and other contributors\n\n{body}"),
            (f"{name} two lines", name, f"© 2020 Somebody\nCopyright 2021 by Nobody\nAll rights reserved.\n\n{body}"),
            (f"{name} spelling", name, text.replace("icense", "icence").replace("“", '"').replace('"', "''")),
            (f"{name} changed", None, text.replace("this software", "this hardware").replace("Software", "Hardware").replace("SOFTWARE", "HARDWARE")),
            (f"{name} and more", None, f"{text}\nFurther terms apply."),
        ]
    rows += [("null", None, None), ("empty", None, ""), ("dots", None, "...\n"), ("prose", None, "Released under the MIT License.")]
    docs = spark.createDataFrame(rows, "licence_id string, licence string, text string")
    got = {r.licence_id: r.licence for r in find_licences(docs, known_licences(spark), "licence_id").collect()}
    assert got == {key: name for key, name, _ in rows}
    assert find_licences(docs.limit(0), known_licences(spark), "licence_id").count() == 0


def test_canonical_form(spark):
    text = "The Foo License\nCopyright (c) 2001 X\n\nThe above copyright notice, AUTHORISED in  colour…\ncopyright holders be"
    form = spark.range(1).select(canonical(F.lit(text)).alias("c")).first().c
    assert form == "the above copyright notice authorized in colour copyright holders be"


def wrapped(text, width):
    """``text`` with other line breaks, but for the title and paragraphs with a line that names a holder."""
    title, *parts = re.split(r"\n[ \t]*\n", text.strip())
    fill = lambda part: textwrap.fill(part, width, break_long_words=False, break_on_hyphens=False)
    return "\n\n".join([title] + [p if re.search(r"(?i)copyright (\(c\)|\[)", p) else fill(p) for p in parts])


def test_long_licences_are_found(spark):
    known = [r for r in known_licences(spark).collect() if r.licence not in SHORT]
    names = {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"}
    assert names <= {r.licence for r in known}
    rows = []
    for number, (name, text) in enumerate(known):
        rows += [(f"{name} {number} {width}", name, wrapped(text, width)) for width in (30, 47, 66, 100)]
        rows += [
            (f"{name} {number} as is", name, text),
            (f"{name} {number} capitals", name, text.upper()),
            (f"{name} {number} holder", name, text.replace("[yyyy] [name of copyright owner]", "2020 A. Nobody")),
            (f"{name} {number} moved", name, re.sub(r"51 Franklin St\w*, Fifth Floor, Boston, MA\s+02110-1301,? USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA", text)),
            (f"{name} {number} and more", None, f"{text}\nFurther terms apply."),
        ]
    docs = spark.createDataFrame(rows, "licence_id string, licence string, text string")
    got = {r.licence_id: r.licence for r in find_licences(docs, known_licences(spark), "licence_id").collect()}
    assert got == {key: name for key, name, _ in rows}
