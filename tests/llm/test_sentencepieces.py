import os
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from sparkdq.llm.sentencepieces import PieceEncoder, encode_pieces

ODD = [
    None, "", " ", "   ", "a  b", " x y ", "▁a ▁ b▁", "日本 語 x😀😀 a", "\n\n a\tb", "é  è",
    "ｱﾊﾟ ① ﬁ  x​ é ", "\x00 a\x01", "한국어 test ́a", "  ﷺ  ",
]


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def with_rules(model, rule):
    """The model with one of the library's own character maps."""
    changed = ModelProto.FromString(model)
    own = ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    changed.normalizer_spec.precompiled_charsmap = own.normalizer_spec.precompiled_charsmap
    changed.normalizer_spec.remove_extra_whitespaces = True
    return changed.SerializeToString()


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
def test_ids_and_spans_equal_the_library(model, invented_texts, rule):
    content = with_rules(model, rule) if rule else model
    texts = ODD + invented_texts(80, 9, words="aeé日ﬁ. ")
    library = SentencePieceProcessor(model_proto=content)
    ids, offsets, starts, ends = PieceEncoder(content)(pa.array(texts))
    for text, a, b in zip(texts, offsets, offsets[1:]):
        text = text or ""
        assert ids[a:b].tolist() == library.encode(text)
        proto = library.encode(text, return_type="proto")
        expected = [(p.begin, p.end) for p in proto.pieces]
        assert list(zip(starts[a:b].tolist(), ends[a:b].tolist())) == expected, text


def test_round_trip(spark, model, invented_texts):
    texts = ODD[:9] + invented_texts(50, 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "ids long, text string").repartition(3)
    library = SentencePieceProcessor(model_proto=model)
    got = {r[0]: r for r in encode_pieces(docs, model, "ids").collect()}
    for key, text in enumerate(texts):
        assert got[key][1] == library.encode(text or "")
        assert got[key].decoded == library.decode(got[key][1])
        assert got[key].ends[-1:] == ([len(text.encode())] if text else [])
    assert encode_pieces(docs.limit(0), model, "ids").count() == 0
