import os
from math import inf
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from sparkdq.llm.token_counts import UNKNOWN, UnigramCounter, count_tokens, ranked_scores

SCORES = {"a": -2.0, "b": -2.5, "ab": -3.0, "aba": -4.0, "ba": -5.0, "c": -9.0, "bab": -4.5}


def fewest(text):
    """Brute force over all splits: the best score, then the fewest tokens."""
    if not text:
        return 0.0, 0
    best = (-inf, 0)
    for size in range(1, len(text) + 1):
        own, count = SCORES.get(text[:size]), 1
        if own is None and size == 1:
            own, count = min(SCORES.values()) - UNKNOWN, len(text[0].encode())
        if own is not None:
            score, tokens = fewest(text[size:])
            best = max(best, (round(own + score, 6), -(tokens + count)))
    return best[0], -best[1]


def test_equals_brute_force():
    import itertools

    texts = ["".join(t) for n in range(6) for t in itertools.product("abcé", repeat=n)]
    assert UnigramCounter(SCORES)(texts) == [fewest(text)[1] for text in texts]


def test_equals_the_library_on_the_same_scores(spark, invented_texts):
    content = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    scores = ranked_scores(content)
    model = ModelProto.FromString(content)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        if piece.piece in scores:
            piece.score = scores[piece.piece]
    content = model.SerializeToString()
    library = SentencePieceProcessor(model_proto=content)
    english = "The counts of the tokens are summed over all the words. "
    texts = [None, "", " ", "a  b", "日本 語 x😀 a", english * 3, *invented_texts(40, 6, words="thesinga")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, n_tokens string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, content).collect()}
    assert got == {k: len(library.encode(t or "")) for k, t in enumerate(texts)}
    assert count_tokens(docs.limit(0), content).count() == 0
