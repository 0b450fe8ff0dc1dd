"""Token ids of text units, remembered per Python worker.

Words recur, so each distinct unit of text is encoded once and looked up afterwards. A
store is bounded: it is emptied when full, which costs time and never changes a result.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import tiktoken

#: Sizes are characters, plus `ENTRY_SIZE` for each unit. One takes 25 bytes at most, with
#: the unit's ids, so a full store stays under 400 MB.
STORE_SIZE = 16_000_000
ENTRY_SIZE = 12
#: Longer units, as of scripts without spaces, hardly recur and are not remembered.
LONGEST_UNIT = 256
ADJACENT_SPACE = re.compile(r"\s\s")
SINGLE_SPACE = re.compile(r"(?<!\s) (?!\s)")
#: A word, punctuation behind it that may end a line, and a next word: three parts that
#: never share a piece.
SENTENCE_END = re.compile(r"( ?[^\W_]+)([.,]\n?)([^\W_]*)")
#: How byte-level BPE tokenizers of this family cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class UnitStore(dict):
    """Remembered results of `encode` by text unit, up to a total size."""

    def __init__(self, encode: Callable[[str], object], limit: int = STORE_SIZE, longest: int = LONGEST_UNIT):
        super().__init__()
        self.encode, self.limit, self.longest, self.room = encode, limit, longest, limit

    def __missing__(self, unit: str) -> object:
        result = self.encode(unit)
        size = len(unit)
        if size <= self.longest:
            self.room -= size + ENTRY_SIZE
            if self.room < 0:
                self.clear()
                self.room = self.limit - size - ENTRY_SIZE
            self[unit] = result
        return result


def symbol_bytes() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and all others
    as the characters from U+0100 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a `tokenizers` JSON file as merge ranks.

    The file must number its merges in the order of their ids, as such files do.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = symbol_bytes()
    vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or merged != sorted(merged):
        raise ValueError(f"{path} is not a plain byte-level BPE with merges in id order")
    ranks = {bytes(symbols[c] for c in token): i for token, i in vocab.items()}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def space_led_units(text: str) -> list[str]:
    """Cut a text before every single space between two words.

    Byte-level tokenizers attach one space to the word after it, so such a place always
    starts a new piece. Runs of white space stay whole.
    """
    parts = SINGLE_SPACE.split(text) if ADJACENT_SPACE.search(text) else text.split(" ")
    return [parts[0], *[" " + p for p in parts[1:]]]


@lru_cache(maxsize=2)
def byte_level_store(path: str) -> UnitStore:
    """Little-endian unsigned 32-bit ids by unit, for the tokenizer at `path`."""
    encoding = byte_level_encoding(path)
    special = re.compile("|".join(map(re.escape, encoding.special_tokens_set)) or r"(?!)")

    def encode(unit: str) -> bytes:
        if parts := SENTENCE_END.fullmatch(unit):
            return b"".join([store[p] for p in parts.groups()])
        ids = encoding.encode(unit, allowed_special="all") if special.search(unit) else encoding.encode_ordinary(unit)
        return array("I", ids).tobytes()

    store = UnitStore(encode)
    return store


def byte_level_ids(text: str, path: str) -> bytes:
    """Ids of a whole text, four bytes each, equal to those that `tokenizers` gives for the
    file at `path` without added special tokens."""
    return b"".join(map(byte_level_store(path).__getitem__, space_led_units(text)))
