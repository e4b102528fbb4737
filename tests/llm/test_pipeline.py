import os
from collections import defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_others(spark, tmp_path):
    """Documents and labels are made up: numbered words, so that nothing repeats by chance."""
    text = lambda key, size=80: " ".join(f"word{key}x{i}" for i in range(size))
    shared = text("shared", 60)
    rows = [(k, text(k), "en", "s", 0) for k in range(40)]
    rows += [(k, f"{text(k)} vile", "en", "s", 0) for k in range(40, 80)]
    rows += [
        (80, text(3).upper(), "en", None, 0), (81, None, None, None, None), (82, "", "en", "s", 0), (83, "1 2 !", None, "s", 5),
        (84, f"{text(84)} {shared}", "en", "s", 0), (85, f"{text(85)}\n{shared}\n{text('tail')}", "en", "s", 0), (86, shared, "en", "s", 0),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(k, 1, int(k >= 40)) for k in range(80)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = spark.createDataFrame(docs.collect(), schema)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["language"]) == {*range(81), 84, 85, 86}
    assert set(kept["toxicity"]) == {*range(40), 80, 84, 85, 86}
    assert set(kept["near_duplicates"]) == {*range(40), 84, 85, 86}
    last = kept["repeated_passages"]
    assert set(last) == {*range(40), 84, 85}
    assert last[85] == f"{text(85)}\n{text('tail')}" and last[84] == f"{text(84)} {shared}"
    result = corpus_pipeline.run(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    ids = defaultdict(list)
    for row in result.orderBy("doc_id", "piece").collect():
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert {key: tokenizer.decode(own[:-1]) for key, own in ids.items()} == last


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "some text", None), (2, None, None), (3, "12 %", None), (4, "", None), (5, "3 я", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.with_language(spark, docs, "unused").collect()} == {1, 5}
