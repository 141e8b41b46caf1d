"""Groups of spelling variants: words that are one edit apart.

Two words are one insertion, deletion or replacement apart exactly when their common prefix
and common suffix together reach the longer length minus one. Words stand as rows of
code-point matrices, padded on the right for prefixes and on the left for suffixes, and
whole columns of pairs are compared at once.

Only words that share a bucket are compared. The edit lies in one third of the longer word,
so the pair agrees in the other two thirds, which are the bucket's key. Large buckets are cut
into blocks, and each pair of blocks is a row of its own that any task may take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.columns import checkpointed, id_and_text, map_texts
from hirescope.session import ensure_checkpoint_dir

# Bytes of text that are cut into words at once, and words of a block.
TEXT_BYTES = 4_000_000
BLOCK_WORDS = 1000
PAIR_CELLS = 4_000_000


def _words(texts: list[bytes], min_length: int) -> pa.Array:
    """The words of ``texts``, A-Z in lower case."""
    data = b" ".join(texts).lower()
    raw = np.frombuffer(data, np.uint8)
    # U+00C0 to U+00FF are this byte and one more.
    lead = raw == 0xC3
    letter = ((raw >= ord("a")) & (raw <= ord("z"))) | lead
    letter[1:] |= lead[:-1]
    turns = np.flatnonzero(np.diff(letter, prepend=False, append=False)).astype(np.int32)
    if not len(turns):
        return pa.array([], pa.string())
    pieces = pa.Array.from_buffers(pa.binary(), len(turns) - 1, [None, pa.py_buffer(turns), pa.py_buffer(data)])
    # Every other piece is a word; no word has more code points than bytes.
    long = 2 * np.flatnonzero(turns[1::2] - turns[::2] >= min_length)
    words = pieces.take(pa.array(long)).cast(pa.string())
    return words.filter(pc.greater_equal(pc.utf8_length(words), min_length))


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of
    ``min_length`` or more code points. Rarer words than ``min_count`` are left out. A null
    text has no words; repeated rows count each time.
    """

    def blocks(texts: pa.Array) -> Iterator[list[bytes]]:
        held, size = [], 0
        for text in texts:
            held.append(text.as_py().encode())
            size += len(held[-1])
            if size > TEXT_BYTES:
                yield held
                held, size = [], 0
        yield held

    def count(batch: pa.RecordBatch) -> dict:
        counted = [pc.value_counts(_words(texts, min_length)) for texts in blocks(batch.column("text"))]
        return {k: pa.concat_arrays([c.field(f) for c in counted]) for k, f in (("word", "values"), ("n", "counts"))}

    counts = map_texts(id_and_text(docs), count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _bucketed(words: DataFrame) -> DataFrame:
    """Each word under the keys that its near words share, for both roles: longer or shorter.

    ``size`` is the length of the longer word of a pair and ``third`` where the edit lies.
    """
    roles = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size"))
    first, second = "div(size, 3)", "div(2 * size, 3)"
    keys = [
        F.expr(f"right(word, size - {first})"),
        F.expr(f"concat(left(word, {first}), right(word, size - {second}))"),
        F.expr(f"left(word, {second})"),
    ]
    return roles.select("word", "n", "size", F.posexplode(F.array(*keys)).alias("third", "key"))


def _near_pairs(size: int, third: np.ndarray, block: np.ndarray, apart: np.ndarray, group: np.ndarray, words: list[str]):
    """Places of the near words among ``words``, of which the longest has ``size`` code points.

    Words of a ``group`` stand together. With ``apart``, only words of different blocks meet.
    """
    left = np.array(words, f"U{size}").view(np.uint32).reshape(-1, size)
    short = left[:, -1] == 0
    right = np.where(short[:, None], np.roll(left, 1, axis=1), left)
    at, step = np.arange(len(words)), 0
    while len(at):
        # All words against the one that stands ``step`` places on.
        step += 1
        at = at[at + step < len(words)]
        at = at[group[at] == group[at + step]]
        open_ = at[~(short[at] & short[at + step]) & ~(apart[at] & (block[at] == block[at + step]))]
        for part in np.array_split(open_, 1 + len(open_) * size // PAIR_CELLS):
            differs = left[part] != left[part + step]
            prefix = np.where(differs.any(1), differs.argmax(1), size)
            differs = (right[part] != right[part + step])[:, ::-1]
            suffix = np.where(differs.any(1), differs.argmax(1), size)
            # A pair shares several buckets if the edit could lie elsewhere; the prefix picks one.
            own = (prefix >= size // 3).astype(int) + (prefix >= 2 * size // 3) == third[part]
            near = part[own & (prefix + suffix >= size - 1)]
            yield near, near + step


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that are one edit apart, both ways.

    ``words`` has ``word``, without repeats, and ``n``.
    """
    keyed, key = _bucketed(words), ["size", "third", "key"]
    shared = keyed.groupBy(key).count().filter("count > 1")
    shared = shared.select(*key, F.ceil(F.col("count") / BLOCK_WORDS).alias("blocks"))
    placed = keyed.join(shared, key).withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("a"), F.greatest("block", other).alias("b")
    ))
    tiles = placed.withColumn("tile", F.explode(others)).groupBy(*key, "tile")
    tiles = tiles.agg(F.collect_list(F.struct("word", "n", "block")).alias("words"))

    def compare(batch: pa.RecordBatch) -> dict:
        lists, tile = batch.column("words"), batch.column("tile")
        group = np.repeat(np.arange(len(lists)), np.diff(lists.offsets))
        flat = lists.flatten()
        words, n, block = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("word", "n", "block"))
        size, third = (batch.column(c).to_numpy()[group] for c in ("size", "third"))
        apart = (tile.field("a").to_numpy() != tile.field("b").to_numpy())[group]
        left, right = [np.zeros(0, int)], [np.zeros(0, int)]
        for length in np.unique(size):
            rows = np.flatnonzero(size == length)
            columns = (x[rows] for x in (third, block, apart, group))
            for a, b in _near_pairs(int(length), *columns, words[rows].tolist()):
                left += [rows[a], rows[b]]
                right += [rows[b], rows[a]]
        word, near = np.concatenate(left), np.concatenate(right)
        return {"word": words[word], "near": words[near], "near_n": n[near]}

    return map_texts(tiles.select("size", "third", "tile", "words"), compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each pass doubles the steps taken."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = checkpointed(roots.join(further, "root", "left").select("word", "root", "further"))
        if moved.filter("further is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """One row per word with the word that it is probably a misspelling of.

    ``words`` has ``word``, without repeats, and ``n``, as ``count_words`` gives them. The form
    of a word is the commonest of its near words, or of equally common ones the first in
    code-point order, if it occurs at least ``ratio`` (above 1) times as often.

    Columns: ``word``, ``form`` (or null), ``root`` (where following the forms ends; the word
    itself if it has none), ``n``, ``n_near`` (near words) and ``form_n`` (or null).
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = checkpointed(words.select("word", "n"))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    best = words.join(near, "word", "left").select("word", "n", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))
    wins = F.col("near_n") >= ratio * F.col("n")
    found = checkpointed(
        best.select(
            "word",
            F.when(wins, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(wins, F.col("near_n")).alias("form_n"),
        )
    )
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
