import os
import random
from pathlib import Path

from tokenizers import Tokenizer

from sparkdq.llm.word_encoder import PLAIN, string_encoder

FILES = Path(os.environ["TOKENIZER_DIR"])


def test_equals_the_tokenizers_library():
    content = (FILES / "word_bpe_49k.json").read_text()
    tokenizer, encode = Tokenizer.from_str(content), string_encoder(content)
    pick = random.Random(2)
    latin = [chr(k) for k in range(0xC0, 0x250)]
    alphabet = list("aeinorstAEINORST'''__  ..,,!?1290-\"&") + latin
    texts = ["", " ", "it's WE'LL 'S", "a_b__c", "×÷", "İI", "é", "<|endoftext|>", "1234", "a\nb", "日本"]
    texts += ["".join(pick.choices(alphabet, k=pick.randint(1, 25))) for _ in range(3000)]
    texts += [a + b for a in latin for b in "a 1."]
    assert sum(PLAIN(text) is not None for text in texts) > 3000
    assert encode(texts, False) == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode([], False) == []


def test_other_vocabularies_go_through_the_library():
    content = (FILES / "byte_bpe_50k.json").read_text()
    tokenizer, encode = Tokenizer.from_str(content), string_encoder(content)
    texts = [" Hello", "World's", ""]
    assert encode(texts, True) == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
