"""Token counts that follow edits without encoding whole texts again.

A text is cut into pre-tokens, which are encoded one by one. Runs of pre-tokens are
the leaves of a tree whose nodes hold the characters and tokens below them. An edit
descends by characters to the leaves it touches, encodes those anew with the
context that their borders depend on, and updates the sums on the paths above.
"""

from __future__ import annotations

import base64
import functools
import hashlib

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.columns import map_texts

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_PIECES = 32
MAX_REMEMBERED = 200_000


class PieceCounter:
    """Cuts text into pre-tokens and counts the tokens of each."""

    def __init__(self, ranks: bytes):
        pairs = map(bytes.split, ranks.splitlines())
        table = {base64.b64decode(piece): int(rank) for piece, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.cut = regex.compile(PATTERN).findall
        self.known: dict[str, int] = {}

    def counts(self, pieces: list[str]) -> list[int]:
        known = self.known.get
        return [known(p) or self._count(p) for p in pieces]

    def _count(self, piece: str) -> int:
        n = len(self.encoding.encode_ordinary(piece))
        if len(piece) <= 64:
            if len(self.known) >= MAX_REMEMBERED:
                self.known.clear()
            self.known[piece] = n
        return n


class TokenTree:
    """Characters and tokens of a text, summed over a binary tree of its leaves."""

    def __init__(self, text: str, counter: PieceCounter):
        self.counter = counter
        self.encoded = 0
        self._build(*self._leaves(text))

    def _leaves(self, text: str) -> tuple[list[str], list[int]]:
        pieces = self.counter.cut(text)
        counts = self.counter.counts(pieces)
        self.encoded += len(text)
        starts = range(0, len(pieces), LEAF_PIECES)
        return (
            ["".join(pieces[a : a + LEAF_PIECES]) for a in starts],
            [sum(counts[a : a + LEAF_PIECES]) for a in starts],
        )

    def _build(self, texts: list[str], tokens: list[int]) -> None:
        self.texts = texts or [""]
        self.width = 1 << (len(self.texts) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width : self.width + len(self.texts), 0] = [len(t) for t in self.texts]
        self.sums[self.width : self.width + len(tokens), 1] = tokens
        level = self.width
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level : 2] + self.sums[level + 1 : 2 * level : 2]
            level //= 2

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def n_chars(self) -> int:
        return int(self.sums[1, 0])

    @property
    def text(self) -> str:
        return "".join(self.texts)

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if at >= before + self.sums[node, 0] and self.sums[node + 1, 0]:
                before, node = before + int(self.sums[node, 0]), node + 1
        return node - self.width, before

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.texts[leaf] = text
        node = leaf + self.width
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, start: int, length: int, new: str) -> None:
        """Replace ``length`` characters from ``start`` by ``new``; places beyond the text are cut to it."""
        start = min(max(start, 0), self.n_chars)
        length = min(max(length, 0), self.n_chars - start)
        low, before = self._find(start)
        high, _ = self._find(max(start, start + length - 1))
        # A cut depends on the two characters after it, so text up to the border
        # stays as it is when two old characters follow the border.
        while low and start - before < 2:
            low -= 1
            before -= len(self.texts[low])
        region = "".join(self.texts[low : high + 1])
        region = region[: start - before] + new + region[start - before + length :]
        pieces, size = self._cut_before(region, high + 1)
        while size != len(region):
            # The old border is no cut of the new text, so the next leaf changes too.
            high += 1
            region += self.texts[high]
            pieces, size = self._cut_before(region, high + 1)
        self._replace(low, high, pieces)

    def _cut_before(self, region: str, leaf: int) -> tuple[list[str], int]:
        """Pre-tokens that end within ``region`` when ``leaf`` follows it, and their length."""
        after = ""
        while len(after) < 4 and leaf < len(self.texts):
            after, leaf = after + self.texts[leaf], leaf + 1
        pieces, size = [], 0
        for piece in self.counter.cut(region + after):
            if size + len(piece) > len(region):
                break
            pieces.append(piece)
            size += len(piece)
        return pieces, size

    def _replace(self, low: int, high: int, pieces: list[str]) -> None:
        counts = self.counter.counts(pieces)
        self.encoded += sum(map(len, pieces))
        leaves = high - low + 1
        size = -(-len(pieces) // leaves)
        if size <= 2 * LEAF_PIECES:
            for k in range(leaves):
                part = slice(k * size, (k + 1) * size)
                self._set(low + k, "".join(pieces[part]), sum(counts[part]))
            return
        # So much new text needs leaves of its own. Old leaves keep their counts.
        old = self.sums[self.width : self.width + len(self.texts), 1].tolist()
        starts = range(0, len(pieces), LEAF_PIECES)
        texts = ["".join(pieces[a : a + LEAF_PIECES]) for a in starts]
        tokens = [sum(counts[a : a + LEAF_PIECES]) for a in starts]
        self._build(self.texts[:low] + texts + self.texts[high + 1 :], old[:low] + tokens + old[high + 1 :])


@functools.lru_cache(maxsize=2)
def _counter(ranks: bytes) -> PieceCounter:
    return PieceCounter(ranks)


def count_after_edits(docs: DataFrame, ranks: bytes) -> DataFrame:
    """One row per document with its token counts before and after its edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of ``(start, length,
    new)``: replace ``length`` characters from ``start`` by ``new``, one after the
    other, each on the text that the ones before it left. Places outside the text are
    cut to it; a null edit or null edits change nothing, a null text is empty and a
    null ``new`` deletes. ``ranks`` holds the bytes of a rank file. Repeated rows
    are edited one by one.

    Columns: ``doc_id``, ``n_before``, ``n_tokens`` and ``n_chars`` (after the edits),
    ``n_encoded`` (characters encoded again for them) and ``text_sha256`` (new text).
    """

    def count(batch: pa.RecordBatch) -> dict:
        counter, rows = _counter(ranks), []
        for text, edits in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist()):
            tree = TokenTree(text, counter)
            before, whole = tree.n_tokens, tree.encoded
            for edit in edits or ():
                if edit:
                    tree.edit(edit["start"] or 0, edit["length"] or 0, edit["new"] or "")
            digest = hashlib.sha256(tree.text.encode()).hexdigest()
            rows.append((before, tree.n_tokens, tree.n_chars, tree.encoded - whole, digest))
        names = ("n_before", "n_tokens", "n_chars", "n_encoded", "text_sha256")
        return {"doc_id": batch.column("doc_id"), **{c: [r[k] for r in rows] for k, c in enumerate(names)}}

    source = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), "edits"
    )
    schema = "doc_id long, n_before long, n_tokens long, n_chars long, n_encoded long, text_sha256 string"
    return map_texts(source, count, schema)
