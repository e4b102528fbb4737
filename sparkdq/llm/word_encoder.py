"""Ids of tokenizers that know lower-case words by their ends, for many short strings at once.

Such a vocabulary has every token twice, inside a word and at its end (``</w>``). The same
vocabulary works in the ``tiktoken`` library when a line feed marks the end, as no word contains one.
All words then go through it in one call, and the marks tell afterwards which ids belong together.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Blanks, ASCII without "<" (which may open a special token) and Latin letters whose small forms are
#: single letters: text on which the libraries agree what a letter is.
PLAIN = re.compile("[ -;=-~À-įı-ɏ]*").fullmatch
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+").findall
#: How a file says that it splits lower-case text into such words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
END = "</w>"


def string_encoder(content: str) -> Callable[[list[str], bool], list]:
    """A function of strings that gives the ids of each; ``content`` is a file of ``tokenizers``."""
    tokenizer = Tokenizer.from_str(content)
    quick = _marked_words(json.loads(content))

    def slow(texts: list[str]) -> list:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(texts: list[str], opening: bool) -> list:
        if quick is None:
            return slow(texts)
        plain = [PLAIN(text) is not None for text in texts]
        found = iter(quick([text for text, own in zip(texts, plain) if own]))
        rest = iter(slow([text for text, own in zip(texts, plain) if not own]))
        return [next(found if own else rest) for own in plain]

    return encode


def _marked_words(content: dict) -> Callable[[list[str]], list] | None:
    """The ids of plain strings by way of ``tiktoken``, if the file describes such a vocabulary."""
    steps = (content["normalizer"] or {}).get("normalizers", [])
    splits = (content["pre_tokenizer"] or {}).get("pretokenizers", [])
    usual = [step["type"] for step in steps] == ["NFC", "Replace", "Lowercase"]
    usual = usual and [step["type"] for step in splits] == ["Split", "ByteLevel"]
    if not usual or splits[0]["pattern"] != {"Regex": SPLIT} or content["model"].get("end_of_word_suffix") != END:
        return None
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {token["content"] for token in content["added_tokens"]}
    vocabulary = {token: k for token, k in content["model"]["vocab"].items() if token not in special}
    ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    ranks = {}
    for token, k in vocabulary.items():
        ends[k] = token.endswith(END)
        ranks[bytes(map(byte.get, token.removesuffix(END))) + b"\n" * bool(ends[k])] = k
    encoding = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def encode(texts: list[str]) -> list:
        words = [WORD(text.lower()) for text in texts]
        ids = encoding.encode_ordinary("".join([f"{word}\n" for own in words for word in own]))
        closes = np.append(0, np.flatnonzero(ends[ids]) + 1) if ids else np.zeros(1, dtype=np.int64)
        bounds = closes[np.append(0, np.cumsum([len(own) for own in words], dtype=np.int64))].tolist()
        return [ids[begin:end] for begin, end in zip(bounds, bounds[1:])]

    return encode
