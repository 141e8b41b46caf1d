"""Reposts whose description was reworded, found by comparing each text with earlier ones in order.

Only the earliest match of a text counts, so the texts of a large employer are compared
with its first ones, then those still without a match with the next, and so on. Blocks of
texts meet in one task at a time and give at most one match a text, so no table of pairs is
ever written. Postings of one employer with the same words are one text.

Within a block, each text carries the parity of its word count in ``PARITY_BITS`` classes. A
word that only one of two texts has turns one bit, so pairs with too many different bits
can't be similar enough. The others are compared by their full sets of words.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import new_work_dir

# The comparison travels to the Python workers with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = r"([\p{L}\p{Nd}]+)"
PARITY_BITS = 512
# Texts of one employer on each side of a block.
BLOCK_TEXTS = 5000
# Pairs looked at together within a block.
CHUNK_PAIRS = 1_000_000
# Shares of a large employer's texts, earliest first, at which the next round of comparisons starts.
ROUND_STARTS = (1 / 256, 1 / 64, 1 / 16, 1 / 4)


class WordSets:
    """The word sets of a block's texts, given as 64-bit hashes."""

    def __init__(self, words: pa.ChunkedArray):
        words = words.combine_chunks()
        self.n = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.start = np.cumsum(self.n) - self.n
        self.words = words.flatten().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(self.n)), self.n)
        odd = np.bincount(owner * PARITY_BITS + self.words % PARITY_BITS, minlength=len(self.n) * PARITY_BITS) & 1
        self.parity = np.packbits(odd.astype(np.uint8).reshape(-1, PARITY_BITS), axis=1).view(np.uint64)


def _shared(a: WordSets, b: WordSets, i: np.ndarray, j: np.ndarray, vocabulary: np.ndarray, held: np.ndarray) -> np.ndarray:
    """How many words text ``i`` of ``a`` has in common with text ``j`` of ``b``, pair by pair."""
    pair = np.repeat(np.arange(len(i)), a.n[i])
    at = np.arange(len(pair)) - np.repeat(np.cumsum(a.n[i]) - a.n[i], a.n[i]) + a.start[i][pair]
    word = a.words[at]
    code = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
    key = j[pair] * len(vocabulary) + code
    found = (vocabulary[code] == word) & (held[np.minimum(np.searchsorted(held, key), len(held) - 1)] == key)
    return np.bincount(pair[found], minlength=len(i))


def earliest_matches(later: pa.Table, earlier: pa.Table, percent: int) -> pa.Table:
    """For each text of ``later`` its match in ``earlier`` with the smallest ``first_seq``, if any."""
    earlier = earlier.sort_by("first_seq")
    a, b = WordSets(later["words"]), WordSets(earlier["words"])
    seq = earlier["first_seq"].to_numpy()
    before = np.searchsorted(seq, later["first_seq"].to_numpy())
    vocabulary, code = np.unique(b.words, return_inverse=True)
    held = np.sort(np.repeat(np.arange(len(b.n)), b.n) * len(vocabulary) + code)
    # Texts of n and m words match if at most (100 - p) / (100 + p) * (n + m) words are in one only.
    room_a, room_b = (((100 - percent) * s.n).astype(np.int32) for s in (a, b))
    texts, matches, similarity = [], [], []
    step = max(1, CHUNK_PAIRS // max(1, len(seq)))
    for at in range(0, len(a.n), step):
        rows = slice(at, at + step)
        turned = np.bitwise_count(a.parity[rows, None, 0] ^ b.parity[None, :, 0]).astype(np.int32)
        turned += np.bitwise_count(a.parity[rows, None, 1] ^ b.parity[None, :, 1])
        near = (100 + percent) * turned <= room_a[rows, None] + room_b
        near &= np.arange(len(seq)) < before[rows, None]
        i, j = np.nonzero(near)
        i += at
        turned = np.bitwise_count(a.parity[i] ^ b.parity[j]).sum(axis=1, dtype=np.int32)
        near = (100 + percent) * turned <= room_a[i] + room_b[j]
        i, j = i[near], j[near]
        # Candidates are in order, so the first that holds is the earliest match.
        take = 1
        while len(i):
            place = np.arange(len(i)) - np.searchsorted(i, i)
            now = place < take
            x, y = i[now], j[now]
            shared = _shared(a, b, x, y, vocabulary, held)
            either = a.n[x] + b.n[y] - shared
            good = 100 * shared >= percent * either
            done, first = np.unique(x[good], return_index=True)
            texts.append(done)
            matches.append(seq[y[good][first]])
            similarity.append((shared / either)[good][first])
            left = ~now & ~np.isin(i, done)
            i, j, take = i[left], j[left], 2 * take
    found = np.concatenate(texts) if texts else np.zeros(0, np.int64)
    return pa.table(
        {
            "text_id": later["text_id"].take(pa.array(found)),
            "original_seq": pa.array(np.concatenate(matches) if texts else [], pa.int64()),
            "similarity": pa.array(np.concatenate(similarity) if texts else [], pa.float64()),
        }
    )


def _matches(later: DataFrame, earlier: DataFrame, percent: int) -> DataFrame:
    """The earliest match in ``earlier`` of each text of ``later``, block by block."""
    spark = later.sparkSession
    blocks = [
        df.groupBy("company").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias(side))
        for df, side in ((later, "n_later"), (earlier, "n_earlier"))
    ]
    blocks = blocks[0].join(blocks[1], "company")
    place = F.xxhash64("text_id")
    # A fixed number of partitions, since the blocks are small in bytes and long in time.
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    keys, sides = ["company", "x", "y"], []
    for df, own, other, n_own, n_other in ((later, "x", "y", "n_later", "n_earlier"), (earlier, "y", "x", "n_earlier", "n_later")):
        dealt = df.join(blocks, "company").withColumn(own, F.pmod(place, n_own))
        dealt = dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_other) - 1)))
        sides.append(dealt.select(*keys, "text_id", "first_seq", "words", F.lit(df is later).alias("later")))

    def compare(block: pa.Table) -> pa.Table:
        return earliest_matches(block.filter(block["later"]), block.filter(pc.invert(block["later"])), percent)

    met = sides[0].union(sides[1]).repartition(n, *keys).groupBy(*keys)
    found = met.applyInArrow(compare, "text_id string, original_seq long, similarity double")
    return found.groupBy("text_id").agg(F.min(F.struct("original_seq", "similarity")).alias("o")).select("text_id", "o.*")


def reworded_reposts(clean: DataFrame, percent: int = 80) -> DataFrame:
    """Postings whose description is at least ``percent`` % similar to an earlier one of the same employer.

    ``clean`` holds deduplicated postings. Similarity is the share of words in both
    descriptions among the words in either; case, order and repeats don't matter. A posting
    without words matches nothing.

    Columns: ``seq``, ``original_seq`` (the smallest matching ``seq``) and ``similarity`` of the two.
    """
    spark = clean.sparkSession
    folder = new_work_dir(spark, "reworded")
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("description"), F.lit(WORD))))
    postings = clean.select("seq", "company", words.alias("words")).filter(F.size("words") > 0)
    text_id = F.sha2(F.to_json(F.struct("company", "words")), 256)
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    postings.select("seq", "company", text_id.alias("text_id"), hashes.alias("words")).write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")

    texts = postings.groupBy("text_id").agg(
        F.min("seq").alias("first_seq"), F.first("company").alias("company"), F.first("words").alias("words")
    )
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    starts = F.percentile_approx("first_seq", F.array(*map(F.lit, ROUND_STARTS)), F.lit(1000))
    employers = texts.groupBy("company").agg(F.count(F.lit(1)).alias("n"), starts.alias("starts")).filter("n > 1")
    employers.write.parquet(f"{folder}/employers")
    # Small employers take one round.
    turn = F.when(F.col("n") > BLOCK_TEXTS, F.size(F.filter("starts", lambda s: s < F.col("first_seq")))).otherwise(0)
    turns = texts.join(spark.read.parquet(f"{folder}/employers"), "company").withColumn("turn", turn)

    same = texts.select("text_id", F.col("first_seq").alias("original_seq"), F.lit(1.0).alias("similarity"))
    originals, open_ = same, turns
    for k in range((turns.agg(F.max("turn")).first()[0] or 0) + 1):
        _matches(open_.filter(F.col("turn") >= k), turns.filter(F.col("turn") == k), percent).write.parquet(f"{folder}/matches-{k}")
        found = spark.read.parquet(f"{folder}/matches-{k}")
        originals, open_ = originals.union(found), open_.join(found, "text_id", "left_anti")
    originals = originals.groupBy("text_id").agg(F.min(F.struct("original_seq", "similarity")).alias("o"))
    return postings.select("seq", "text_id").join(originals, "text_id").filter("o.original_seq < seq").select("seq", "o.original_seq", "o.similarity")
