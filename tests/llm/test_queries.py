"""Each query over a folder of tables against a plain Python version of what it returns."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from sparkdq.llm import queries
from sparkdq.llm.frames import likely_in

FILES = Path(os.environ["TOKENIZER_DIR"])
WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_texts():
    """Texts made up for the tests: repeats, near copies, a shared passage, odd signs and long ones."""
    pick = random.Random(11)
    words = [f"{a}{b}" for a in ("ka", "lo", "Mi", "nü", "ре", "日") for b in ("", "ra", "s", "7", "-x", "#")]
    texts = [None, "", " \n\t", "One", "a b c", "É É É\nÉ É É\n", "½ ²", "x y <|endoftext|>", None, "One", "ONE"]
    shared = " ".join(pick.choices(words, k=40))
    for size in [pick.randrange(1, 300) for _ in range(60)] + [1500, 4000]:
        lines = [" ".join(pick.choices(words, k=pick.randrange(1, 30))) for _ in range(size // 15 + 1)]
        texts.append("\n".join(lines))
    for text in texts[20:40]:
        texts += [f"{text} end", f"{shared}  {text}", text]
    return texts


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    texts = made_up_texts()
    keys = random.Random(2).sample(range(3000), len(texts))
    docs = dict(zip(keys, texts))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(key, text, "xx", None, 0) for key, text in docs.items()]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(key, key % 2, None) for key in keys if key % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), docs


def by_document(df):
    rows = df.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


def found_words(text):
    return WORD.findall(text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicate_groups(spark, tables):
    folder, docs = tables
    prints = {}
    for key, text in docs.items():
        small = found_words("".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(small[i : i + 4]) for i in range(max(len(small) - 3, 1))] if small else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {}
    for key in sorted(docs):
        reached = [] if key in component else [key]
        for at in reached:
            if at not in component:
                component[at] = key
                reached += [k for k in docs if k not in component and (prints[k] ^ prints[at]).bit_count() <= 4]
    got = by_document(queries.near_duplicate_groups(spark, folder))
    assert {k: (r["fingerprint"], r["component_id"]) for k, r in got.items()} == {
        k: (f"{prints[k]:016x}", component[k]) for k in docs
    }
    assert len(set(component.values())) < len(docs)


def test_texts_without_repeats(spark, tables):
    folder, docs = tables
    own = {key: found_words(text) for key, text in docs.items()}
    first = {}
    for key in sorted(own, reverse=True):
        first |= {tuple(own[key][i : i + 13]): key for i in range(len(own[key]) - 12)}
    want = {}
    for key, found in own.items():
        gone = {i + k for i in range(len(found) - 12) if first[tuple(found[i : i + 13])] < key for k in range(13)}
        kept = " ".join(word for i, word in enumerate(found) if i not in gone)
        want[key] = (len(found), len(gone), sha256(kept))
    got = by_document(queries.texts_without_repeats(spark, folder))
    assert {k: (r["n_words"], r["n_removed"], r["kept_sha256"]) for k, r in got.items()} == want
    assert sum(gone > 0 for _, gone, _ in want.values()) > 20


def test_packed_documents(spark, tables):
    folder, docs = tables
    tokenizer = Tokenizer.from_file(str(FILES / "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_documents(spark, folder).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert pieces.keys() == docs.keys()
    lengths = []
    for key, rows in pieces.items():
        ids = np.array(tokenizer.encode(docs[key] or "", add_special_tokens=False).ids + [2], "<u4")
        rows.sort(key=lambda r: r["piece"])
        at = 0
        for number, row in enumerate(rows):
            part = ids[at : at + row["length"]]
            assert (row["piece"], row["start"], row["ids_crc32"]) == (number, at, zlib.crc32(part.tobytes()))
            assert number == 0 or row["length"] == 1024
            at += row["length"]
        assert at == len(ids) and len(rows) == -(-len(ids) // 1024)
        lengths += [row["length"] for row in rows]
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    room = []  # what is left in each sequence when the longest go first, each where it fits first
    for length in sorted(lengths, reverse=True):
        place = next((k for k, left in enumerate(room) if left >= length), None)
        if place is None:
            room.append(1024 - length)
        else:
            room[place] -= length
    assert len(sequences) <= len(room)


def test_encoded_documents(spark, tables):
    folder, docs = tables
    model = sentencepiece.SentencePieceProcessor(model_file=str(FILES / "piece_bpe_32k.model"))
    got = by_document(queries.encoded_documents(spark, folder))
    want = {}
    for key, text in docs.items():
        ids = model.encode(text or "")
        want[key] = (len(ids), sha256(",".join(map(str, ids))), sha256(model.decode(ids)))
    assert {k: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for k, r in got.items()} == want


def test_document_quality(spark, tables):
    folder, docs = tables
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    want = {}
    for key, text in docs.items():
        found = found_words(text)
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        often = Counter(windows)
        repeated = len({i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)})
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        failed = len(found) < 50 or 100 * repeated > 50 * len(found)
        want[key] = (len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), repeated, failed)
    got = by_document(queries.document_quality(spark, folder))
    assert {k: tuple(r[name] for name in names) for k, r in got.items()} == want
    assert all(r["kept"] in (True, False) and not (r["kept"] and r["base_failed"]) for r in got.values())


def test_nearest_embeddings(spark, tmp_path):
    draw = np.random.default_rng(6)
    vectors = {key: draw.integers(-3, 4, 8) / 3 for key in range(250)}
    odd = {300: None, 301: [None] * 8, 302: [float("nan")] * 8, 400: [float("inf")] + [0.0] * 7}
    rows = [(key, x.tolist(), 1) for key, x in vectors.items()] + [(key, x, 1) for key, x in odd.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    table.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {key: np.floor(x.astype("f4").astype("f8") * 1024).astype(int) for key, x in vectors.items()}
    want = set()
    for query in (0, 100, 200):
        order = sorted((-int(whole[query] @ x), key) for key, x in whole.items() if key != query)
        want |= {(query, rank, key, -below) for rank, (below, key) in enumerate(order[:10], 1)}
    got = queries.nearest_embeddings(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == 30 and set(map(tuple, got)) == want


def fold(key, count):
    return zlib.crc32(str(key).encode()) % count


def test_document_languages(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.01")
    truth = by_document(spark.read.parquet(f"{source}/documents.parquet"))
    got = by_document(queries.document_languages(spark, source))
    assert got.keys() == truth.keys()
    assert all(r["held_out"] == (fold(k, 4) == 2) and 0 <= r["score"] <= 1 for k, r in got.items())
    unseen = [k for k, r in got.items() if r["held_out"]]
    assert sum(got[k]["lang_pred"] == truth[k]["lang"] for k in unseen) >= 0.97 * len(unseen)
    # What held-out documents are labelled as must not matter.
    hidden = "if(crc32(cast(cast(doc_id as string) as binary)) % 4 = 2, 'made-up', lang) as lang"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    docs.selectExpr("doc_id", "text", hidden).write.parquet(f"{tmp_path}/documents.parquet")
    again = by_document(queries.document_languages(spark, str(tmp_path)))
    assert {k: r["lang_pred"] for k, r in again.items()} == {k: r["lang_pred"] for k, r in got.items()}


def test_document_toxicity(spark, data_dir):
    source = str(data_dir / "sf0.01")
    truth = by_document(spark.read.parquet(f"{source}/labels.parquet").where("toxic is not null"))
    got = by_document(queries.document_toxicity(spark, source))
    assert len(got) == spark.read.parquet(f"{source}/documents.parquet").count()
    for key, row in got.items():
        assert row["held_out"] == (fold(key, 5) == 0) and 0 <= row["score"] <= 1
        assert row["predicted"] == int(row["score"] >= 0.5)
    unseen = [k for k, r in got.items() if r["held_out"] and k in truth]
    assert sum(got[k]["predicted"] == truth[k]["toxic"] for k in unseen) >= 0.9 * len(unseen)


def rows_moved(plan):
    """Rows that each exchange of an executed plan has written."""
    own = plan.metrics().get("shuffleRecordsWritten")
    found = [own.get().value()] if own.isDefined() and "Exchange" in plan.nodeName() else []
    children = plan.children()
    return found + [n for k in range(children.size()) for n in rows_moved(children.apply(k))]


def test_texts_without_a_label_are_not_moved(spark, tmp_path):
    own = spark.newSession()
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    own.conf.set("spark.sql.adaptive.enabled", "false")  # the plan that runs is then the one looked at
    labels = own.range(0, 4000, 10).selectExpr("id as doc_id", "cast(if(id < 1000, null, id % 20 = 0) as int) as toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = own.range(3000).selectExpr("id as doc_id", "concat('text ', id) as text")
    found = queries._labelled(own, docs, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {(k, f"text {k}", int(k % 20 == 0)) for k in range(1000, 3000, 10)}
    run = found._jdf.queryExecution()
    run.toRdd().count()
    assert 200 <= max(rows_moved(run.executedPlan())) <= 310  # 200 of the 3000 texts and 300 labels


def test_likely_rows_include_all_matches(spark):
    rows = spark.createDataFrame([(None,), *((f"k{k % 700}",) for k in range(1000))], "key string")
    keys = spark.createDataFrame([(None,), *((f"k{k}",) for k in range(0, 900, 3))] * 2, "key string")
    wanted = sorted(f"k{k % 700}" for k in range(1000) if k % 700 % 3 == 0)
    found = [r.key for r in likely_in(rows, keys, "key").collect() if r.key]
    assert [key for key in sorted(found) if int(key[1:]) % 3 == 0] == wanted
    assert len(found) <= len(wanted) + 5
    numbers = spark.range(9).withColumnRenamed("id", "key")
    assert likely_in(numbers, numbers.selectExpr("cast(key as int) as key").limit(3), "key").count() >= 3
    assert likely_in(rows, keys.limit(0), "key").count() == 0
