"""Language and toxicity models on texts made up of syllables for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkdq.llm import language as module
from sparkdq.llm import words
from sparkdq.llm.frames import keep_texts
from sparkdq.llm.language import LanguageModel, identify_languages, learn_languages, text_languages
from sparkdq.llm.toxicity import TextClassifier, learn_toxicity, score_toxicity

SYLLABLES = {"aa": "the ing and ly or", "bb": "der sch und ö ei", "cc": "но при ва ст ед"}


def make_text(pick, language, size):
    parts = SYLLABLES[language].split()
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 3))) for _ in range(size))


@pytest.fixture(scope="module")
def labelled():
    pick = random.Random(1)
    rows = []
    for key in range(900):
        language = pick.choice(list(SYLLABLES))
        words = make_text(pick, language, pick.randint(5, 60)).split()
        toxic = key % 3 == 0
        if toxic:  # "vile" words are invented, with endings of their own
            words.insert(pick.randrange(len(words)), f"{language}vile" + pick.choice(["", "s", "er", "x"]))
        rows.append((key, " ".join(words), language, int(toxic)))
    return rows


@pytest.fixture(scope="module")
def languages(labelled):
    return LanguageModel([r[1] for r in labelled], [r[2] for r in labelled])


def test_mixed_texts_are_cut_into_spans(spark, languages):
    pick = random.Random(2)
    mixed = " ".join([make_text(pick, "aa", 30), make_text(pick, "cc", 20), make_text(pick, "bb", 40)])
    rows = [(1, mixed), (2, None), (3, ""), (4, "12 %& ..."), (6, "\u00bd \u00b2 \u2460 \u2167"), (5, make_text(pick, "cc", 1)), (None, "the and")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("language", F.lit("x"))
    got = {r.doc_id: r for r in identify_languages(docs, languages).collect()}
    assert [tuple(s) for s in got[1].spans] == [(0, 30, "aa"), (30, 50, "cc"), (50, 90, "bb")]
    assert got[1].language == "bb" and got[1].score == pytest.approx(40 / 90)
    assert {k: r.language for k, r in got.items() if k != 1} == {2: "und", 3: "und", 4: "und", 6: "und", 5: "cc", None: "aa"}
    assert got[2].spans == [] and got[2].score == 0
    names = text_languages(pa.array([text for _, text in rows], pa.string()), languages)
    assert names.to_pylist() == [got[key].language for key, _ in rows]


def test_viterbi_finds_the_best_labels(languages):
    """Against all labellings of short texts."""
    from itertools import product

    from sparkdq.llm.language import SWITCH

    pick = random.Random(3)
    texts = [" ".join(make_text(pick, pick.choice(list(SYLLABLES)), 2) for _ in range(n)) for n in (1, 3, 2, 0, 3)]
    found = words.find_words(pa.array(texts))
    scores, labels = languages.word_scores(found), languages.label(found)
    value = lambda own, path: sum(own[range(len(path)), path]) - SWITCH * sum(a != b for a, b in zip(path, path[1:]))
    for a, b in zip(found.first, found.first[1:]):
        if a < b:
            best = max(value(scores[a:b], list(p)) for p in product(range(3), repeat=int(b - a)))
            assert value(scores[a:b], labels[a:b].tolist()) == pytest.approx(best, abs=1e-3)


def test_held_out_accuracy(spark, labelled, languages):
    docs = spark.createDataFrame(labelled, "doc_id int, text string, lang string, toxic int").repartition(3)
    assert learn_languages(docs).languages == ["aa", "bb", "cc"]
    model = learn_toxicity(docs.where("doc_id % 5 <> 0"), languages)
    held = docs.where("doc_id % 5 = 0")
    scores = {r.doc_id: r.score for r in score_toxicity(held, model).collect()}
    right = [(scores[key] >= 0.5) == bool(toxic) for key, _, _, toxic in labelled if key % 5 == 0]
    assert np.mean(right) > 0.93
    harmless = keep_texts(held, lambda texts: pa.array(model.score(texts) < 0.5)).collect()
    assert {r.doc_id for r in harmless} == {key for key, score in scores.items() if score < 0.5}
    assert len(harmless[0]) == 4


def test_every_labelled_text_counts(spark, labelled, languages):
    """The first model sees 20 texts of each label; the others are learnt from as well."""
    docs = spark.createDataFrame(labelled, "doc_id int, text string, lang string, toxic int").repartition(3, "doc_id")
    model = learn_toxicity(docs.where("doc_id % 5 <> 0"), languages, most=20)
    scores = {r.doc_id: r.score for r in score_toxicity(docs.where("doc_id % 5 = 0"), model).collect()}
    right = [(scores[key] >= 0.5) == bool(toxic) for key, _, _, toxic in labelled if key % 5 == 0]
    assert np.mean(right) > 0.9


def test_scripts_narrow_the_languages():
    languages = LanguageModel(["the ing", "der sch", "но при"], ["aa", "bb", "cc"])
    found = words.find_words(pa.array(["the ing", "но при", "the но", "日本", ""]))
    groups = {tuple(texts): [languages.languages[k] for k in own] for texts, own in languages.candidates(found)}
    assert groups[1,] == ["cc"] and "cc" not in groups[0,]
    assert groups[2, 3, 4] == ["aa", "bb", "cc"]


def test_stray_language_values_are_not_learnt(spark, monkeypatch):
    monkeypatch.setattr(module, "LANGUAGES", 2)
    rows = [(k, "the ing and", "aa" if k % 2 else "bb") for k in range(40)] + [(k, "x", f"stray {k}") for k in range(40, 80)]
    assert learn_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string")).languages == ["aa", "bb"]


def test_rare_languages_are_learnt(spark):
    docs = spark.range(20000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 3, "но при ва").otherwise("the ing and").alias("text"),
        F.when(F.col("id") < 3, "cc").otherwise("aa").alias("lang"),
    )
    assert learn_languages(docs, most=400).languages == ["aa", "cc"]


def test_odd_input(spark, languages):
    nothing = spark.createDataFrame([], "doc_id int, text string, lang string, toxic int")
    model = learn_toxicity(nothing, learn_languages(nothing))
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "some text")], "doc_id int, text string")
    assert all(0 <= r.score < 0.5 for r in score_toxicity(rows, model).collect())
    assert {r.language for r in identify_languages(rows, learn_languages(nothing)).collect()} == {"und"}
    one_sided = TextClassifier(pa.array(["a b"]), np.array([1]), languages)
    assert one_sided.score(pa.array(["a b", None])).min() > 0.5
    assert score_toxicity(rows.limit(0), model).count() == 0
