"""Encoding texts by reuse of content-defined chunks.

A rolling hash over the last 16 characters cuts texts where its value has a given form,
so equal passages are cut alike wherever they stand. Each distinct chunk is encoded once
per Python worker and looked up in later documents. A cut may fall inside a word, so the
ids on both sides of a join are only kept where they cannot change: the text between the
last white space before a join and the first one behind it is encoded again, and grows
over whole chunks until white space is found. Tokenizers that treat white space as a word
break give exactly the ids of the whole text this way.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakestrata.llm.wordpieces import STORE_SIZE, UnitStore, symbol_bytes

WINDOW_DOUBLINGS = 4
MEAN_CHUNK_BYTES = 512
LONGEST_CHUNK = 32 * MEAN_CHUNK_BYTES
SPACES = b" \t\n\x0b\x0c\r"


def chunk_cuts(text: bytes, mean: int = MEAN_CHUNK_BYTES) -> list[int]:
    """Ends of the content-defined chunks of a text; the last is its length."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    factor, width = 0x01000193, 1
    for _ in range(WINDOW_DOUBLINGS):
        if len(codes) <= width:
            return [len(text)]
        codes = codes[:-width] * np.uint32(factor) + codes[width:]
        factor, width = factor * factor & 0xFFFFFFFF, 2 * width
    mixed = codes * np.uint32(0x9E3779B1)
    cuts = np.flatnonzero(mixed < np.uint32(0xFFFFFFFF // mean)) + width
    return [*cuts[cuts < len(text)].tolist(), len(text)]


class ChunkEncoder:
    """Ids and decoded text of whole texts, for a tokenizer that breaks words at white
    space and punctuation, ignores case, and has no decoder of its own (tokens are joined by spaces)."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def of(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        if tokenizer.decoder is not None or of("The, end.") != of("the") + of(",") + of("END") + of("."):
            raise ValueError("the tokenizer must break words at white space and marks, ignore case and have no decoder")
        self.tokenizer = tokenizer
        self.symbols = {byte: symbol for symbol, byte in symbol_bytes().items()}
        self.plain = all(self._same(w) for w in ("the", "élève", "straße", "слово"))
        self.words = UnitStore(self._word)
        self.chunks = UnitStore(self._chunk, STORE_SIZE, LONGEST_CHUNK)

    def _same(self, word: str) -> bool:
        """Whether a lower-case word reaches the model as its UTF-8 bytes, unchanged."""
        tokens = self.tokenizer.model.tokenize("".join(self.symbols[b] for b in word.encode()))
        return [t.id for t in tokens] == self.tokenizer.encode(word, add_special_tokens=False).ids

    def _word(self, word: bytes) -> tuple[bytes, bytes]:
        """A word with capitals or with a mark behind it is looked up again in its simple
        form, and a plain word skips the steps that would not change it."""
        lower = word.lower()
        if lower != word and b"<" not in word:
            return self.words[lower]
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            (ids, decoded), (last, mark) = self.words[word[:-1]], self.words[word[-1:]]
            return ids + last, decoded + mark
        text = word.decode("utf-8")
        if self.plain and text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            tokens = self.tokenizer.model.tokenize("".join(map(self.symbols.__getitem__, word)))
            return array("I", [t.id for t in tokens]).tobytes(), "".join([" " + t.value for t in tokens]).encode()
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        return array("I", encoded.ids).tobytes(), "".join([" " + t for t in encoded.tokens]).encode()

    def _join(self, words: list[bytes]) -> tuple[bytes, bytes]:
        found = list(map(self.words.__getitem__, words))
        return b"".join([f[0] for f in found]), b"".join([f[1] for f in found])

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes, bytes] | None:
        """Text before the first white space, ids and decoded text of the words up to the
        last white space, and the text after it; None for a chunk without white space."""
        words = chunk.split()
        head = b"" if chunk[0] in SPACES else words.pop(0)
        if len(head) == len(chunk):
            return None
        tail = b"" if chunk[-1] in SPACES else words.pop()
        return head, *self._join(words), tail

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Little-endian unsigned 32-bit ids, and the decoded text in UTF-8."""
        raw, start = text.encode("utf-8"), 0
        ids, decoded, open_word = [], [], b""
        for end in chunk_cuts(raw) if raw else []:
            chunk = raw[start:end]
            start = end
            known = self.chunks[chunk]
            if known is None:
                open_word += chunk
                continue
            head, chunk_ids, chunk_decoded, tail = known
            if open_word or head:
                across = self.words[open_word + head]
                ids.append(across[0])
                decoded.append(across[1])
            ids.append(chunk_ids)
            decoded.append(chunk_decoded)
            open_word = tail
        if open_word:
            ids.append(self.words[open_word][0])
            decoded.append(self.words[open_word][1])
        return b"".join(ids), b"".join(decoded)[1:]


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(Tokenizer.from_file(path))


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """(id, ids, n_tokens, ids_sha256, decoded_sha256) of every document.

    `ids` are the token ids (NULL if not `keep_ids`), the digests are those of the ids as
    little-endian unsigned 32-bit integers and of the decoded text. NULL counts as the
    empty text, which has no ids. Rows stay as they are, repeated ones too; only the two
    named columns are read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_path)
        for batch in batches:
            kept, counts, of_ids, of_text = [], [], [], []
            for text in batch.column("text").to_pylist():
                ids, decoded = encoder.encode(text or "")
                kept.append(np.frombuffer(ids, "<u4").astype(np.int64) if keep_ids else None)
                counts.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_text.append(hashlib.sha256(decoded).hexdigest())
            columns = [pa.array(kept, pa.list_(pa.int64())), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = read.schema["id"].dataType.simpleString()
    out = read.mapInArrow(encode, f"id {kind}, ids array<long>, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("id", id_col)
