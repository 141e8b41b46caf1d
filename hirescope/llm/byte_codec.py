"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

A text is first cut by the split pattern that belongs to the ranks, and each match is
encoded alone. Long texts go to the library in parts. Parts begin where white space
follows another character: no match of the pattern reaches across such a place or looks
back over it, so the ids stay the same. Very long runs of white space would exhaust the
pattern's stack, so they are cut out by the pattern's own rule: all but the last character
of a run that another character follows is one match.

Decoding joins the bytes of the ids. It gives back every text, also where an id holds only
a part of a character.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.columns import id_and_text, map_texts

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What the pattern takes for white space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PART_CHARS = 100_000
LONG_RUN = re.compile(f"[{WHITE}]{{5000,}}")
WORD_END = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")


class ByteCodec:
    """Encodes and decodes by the bytes of a rank file."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.coding = functools.partial(tiktoken.Encoding, mergeable_ranks=table, special_tokens={})
        self.words = self.coding("words", pat_str=PATTERN)

    @functools.cached_property
    def runs(self) -> tiktoken.Encoding:
        """Encodes a run of white space in one piece."""
        return self.coding("runs", pat_str=r"\s+")

    def _parts(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        """The text in order, each part with the encoding that cuts it right."""
        at = 0
        for run in LONG_RUN.finditer(text):
            yield from self._word_parts(text, at, run.start())
            at = run.end() - (run.end() < len(text))
            yield self.runs, text[run.start() : at]
        yield from self._word_parts(text, at, len(text))

    def _word_parts(self, text: str, at: int, end: int) -> Iterator[tuple[tiktoken.Encoding, str]]:
        while at < end:
            cut = WORD_END.search(text, at + PART_CHARS, end) if end - at > PART_CHARS else None
            to = cut.start() if cut else end
            yield self.words, text[at:to]
            at = to

    def encode(self, text: str) -> np.ndarray:
        ids = [np.array(coding.encode_ordinary(part), np.int32) for coding, part in self._parts(text)]
        return np.concatenate([np.zeros(0, np.int32), *ids])

    def decode(self, ids: list[int]) -> bytes:
        return self.words.decode_bytes(ids)


@functools.lru_cache(maxsize=2)
def _codec(ranks: bytes) -> ByteCodec:
    return ByteCodec(ranks)


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text.

    ``ranks`` holds the bytes of a tiktoken rank file. There are no special tokens: their
    names in a text are ordinary text. A null or empty text has no ids. Each row is encoded
    alone, also where an id repeats or is null.
    """

    def encode(batch: pa.RecordBatch) -> dict:
        # One text at a time leaves the Arrow batch: Python objects take several times its room.
        found = [_codec(ranks).encode(t.as_py()) for t in batch.column("text")]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))
        return {"doc_id": batch.column("doc_id"), "ids": ids}

    return map_texts(id_and_text(docs), encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``, the bytes that the ids stand for.

    Null ids stay null. An id that the rank file lacks raises an error.
    """

    def decode(batch: pa.RecordBatch) -> dict:
        rows = (ids.values.to_numpy().tolist() if ids.is_valid else None for ids in batch.column("ids"))
        texts = [None if ids is None else _codec(ranks).decode(ids) for ids in rows]
        return {"doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "decoded": texts}

    return map_texts(encoded.select("doc_id", "ids"), decode, "doc_id long, ids array<int>, decoded binary")


def byte_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """One row per document with its encoding and what that decodes to, as digests.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one
    space) and ``decoded_sha256`` (of the decoded bytes).
    """
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
