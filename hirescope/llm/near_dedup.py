"""Near duplicates by one-permutation MinHash.

A text becomes its set of word shingles. One hash of every shingle fills a row of
bins with the smallest value each; empty bins borrow from bins chosen by a fixed
hash, which keeps the chance that two texts agree in a bin equal to their
similarity. Texts that agree in a whole band of bins meet in a bucket.

A bucket first offers a star: its first text against each other one. Only texts
that are still in different components afterwards are compared further, so a
bucket of near copies costs one comparison a text rather than one a pair.

Each text also carries the parity of its shingle count in ``PARITY_BITS`` classes. A
shingle that only one of two texts has turns one bit, so the bits that differ never
outnumber those shingles. Pairs with too many such bits can't be similar enough and
are left out; all others are compared by their full shingle sets.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.columns import checkpointed, id_and_text, map_texts, raw_sha256, without_rows
from hirescope.llm.components import connected_components
from hirescope.session import ensure_checkpoint_dir

BANDS, ROWS = 25, 4
BINS = BANDS * ROWS
BLOCK_BYTES = 500_000
BASE = 0x9E3779B97F4A7C15
PARITY_BITS = 512
# Larger buckets are joined in parts of about this many texts.
PART_TEXTS = 2000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word between white space."""
    size = 1 << max(len(data), 1 << 16).bit_length()
    raw = np.frombuffer(data, np.uint8)
    word = np.concatenate([[False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]])
    turns = np.flatnonzero(word[1:] != word[:-1])
    start, end = turns[::2], turns[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * _powers(BASE, size)[: len(raw)], out=sums[1:])
    # Multiplying by the inverse power makes the hash independent of the place.
    inverse = _powers(pow(BASE, -1, 1 << 64), size)
    return start, mix((sums[end] - sums[start]) * inverse[start])


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words.

    A text of fewer words, but not none, is one shingle.
    """
    found: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and (to == at or size + len(texts[to]) < BLOCK_BYTES):
            size, to = size + len(texts[to]) + 1, to + 1
        block = texts[at:to]
        start, hashes = word_hashes(b" ".join(block).lower())
        edges = np.searchsorted(start, np.cumsum([0] + [len(t) + 1 for t in block])).tolist()
        # Order within a shingle counts, so each place has a factor of its own.
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs += hashes[k : k + len(runs)] * np.uint64(2 * k + 3)
        runs = mix(runs)
        for a, b in zip(edges, edges[1:]):
            if b - a >= words:
                found.append(np.unique(runs[a : b - words + 1]))
            elif b > a:
                places = np.arange(b - a, dtype=np.uint64) * np.uint64(2) + np.uint64(3)
                found.append(mix(np.sum(hashes[a:b] * places, keepdims=True, dtype=np.uint64) + np.uint64(b - a)))
            else:
                found.append(np.zeros(0, np.uint64))
        at = to
    return found


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each non-empty set."""
    rows = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    for k, values in enumerate(sets):
        bins = ((values >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        rows[k, bins[first]] = values[first]
        filled[k, bins[first]] = True
    row, column = np.nonzero(~filled)
    attempt = 0
    while len(row):
        attempt += 1
        donor = (mix(column.astype(np.uint64) * np.uint64(BASE) + np.uint64(attempt)) % np.uint64(BINS)).astype(np.int64)
        ready = filled[row, donor]
        rows[row[ready], column[ready]] = rows[row[ready], donor[ready]]
        row, column = row[~ready], column[~ready]
    return rows


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``PARITY_BITS`` bits for each set, as 64-bit integers."""
    odd = np.zeros((len(sets), PARITY_BITS), np.uint8)
    for k, values in enumerate(sets):
        odd[k] = np.bincount((values % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd, axis=1).view(np.int64)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(batch: pa.RecordBatch) -> dict:
        texts = _texts(batch)
        sets = shingle_sets(texts, words)
        values = signatures([s for s in sets if len(s)]).reshape(-1, BANDS, ROWS)
        keys = np.zeros(values.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            keys = mix(keys * np.uint64(BASE) + values[:, :, k])
        bands = iter(keys.view(np.int64).tolist())
        return {
            "doc_id": batch.column("doc_id"),
            "raw_sha256": [hashlib.sha256(t).digest() for t in texts],
            "n_shingles": [len(s) for s in sets],
            "set_key": [hashlib.sha256(s.tobytes()).hexdigest()[:32] if len(s) else None for s in sets],
            "bands": [next(bands) if len(s) else [] for s in sets],
            "parity": parities(sets).tolist(),
        }

    schema = "doc_id long, raw_sha256 binary, n_shingles long, set_key string, bands array<long>, parity array<long>"
    return map_texts(docs, sketch, schema)


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def full(batch: pa.RecordBatch) -> dict:
        return {"node": batch.column("node"), "shingles": [s.tobytes() for s in shingle_sets(_texts(batch), words)]}

    return map_texts(docs, full, "node long, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are at least ``percent`` similar."""

    def judge(batch: pa.RecordBatch) -> dict:
        links = []
        for a, b, x, y in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "left", "right"))):
            shared = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
            if 100 * shared >= percent * ((len(x) + len(y)) // 8 - shared):
                links.append((a, b))
        return {"a": [a for a, _ in links], "b": [b for _, b in links]}

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return map_texts(pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right"), judge, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its component of near duplicates.

    Two documents are linked when their sets of ``words``-word shingles, lower-cased
    A-Z and split at white space, have at least ``percent`` % of their union in
    common. A text with fewer words is a single shingle; a null, empty or blank text
    has none and is linked with nothing. Equal sets are compared as one. Rows that
    repeat an id are placed by their own texts; a row without an id belongs to none.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that the
    document reaches over links) and ``kept`` (whether that is its own).
    """
    return _placed(docs, words, percent).drop("raw_sha256")


def _placed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``near_duplicates`` and the hash of each text as it is."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs)
    sketches = checkpointed(_sketches(texts, words))
    # Each distinct set is a node with a number of its own, since ids may repeat. Numbers
    # follow the ids, so buckets that share texts tend to share their first one too.
    heads = sketches.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    heads = heads.filter("doc_id is not null").orderBy("doc_id", "set_key")
    heads = checkpointed(heads.withColumn("node", F.monotonically_increasing_id()))
    rows = checkpointed(heads.join(sketches, ["set_key", "doc_id"]).drop("set_key").dropDuplicates(["node"]))
    members = rows.select("node", F.posexplode("bands").alias("place", "band"))
    sizes = members.groupBy("band").count().filter("count > 1")
    shared = sizes.select("band", F.ceil(F.col("count") / PART_TEXTS).alias("parts"))
    members = checkpointed(members.join(shared, "band").join(rows.select("node", "n_shingles", "parity", "bands"), "node"))
    involved = rows.join(members.select("node").distinct(), "node").select("node", "doc_id", "raw_sha256")
    involved = texts.withColumn("raw_sha256", raw_sha256(F.col("text"))).join(involved, ["doc_id", "raw_sha256"])
    sets = checkpointed(_full_sets(involved.select("node", "text"), words).dropDuplicates(["node"]))

    components = connected_components(_links(members, sets, percent))
    smallest = heads.select(F.col("node").alias("component"), F.col("doc_id").alias("component_id"))
    linked = components.join(smallest, "component").select("node", "component_id")
    placed = heads.join(linked, "node", "left").select(
        "set_key", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(placed, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
        "raw_sha256",
    )


def _candidates(first: DataFrame, members: DataFrame, percent: int, also: Column | None = None) -> DataFrame:
    """Pairs of a text in ``first`` and one of another group in the same bucket.

    Leaves out pairs whose sizes or parities show that they are less than ``percent``
    % similar, and those that don't meet ``also``. Each part of a large bucket meets a
    copy of the bucket's ``first`` rows.
    """
    first = first.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    other = members.select(
        "band",
        F.pmod(F.xxhash64("node"), "parts").alias("part"),
        *(F.col(c).alias(f"{c}_b") for c in ("node", "group", "n_shingles", "parity", "bands")),
    )
    turned = [F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(PARITY_BITS // 64)]
    return (
        first.join(other, ["band", "part"])
        .filter("group <> group_b")
        .filter(f"100 * least(n_shingles, n_shingles_b) >= {percent} * greatest(n_shingles, n_shingles_b)")
        .filter((100 + percent) * sum(turned) <= (100 - percent) * (F.col("n_shingles") + F.col("n_shingles_b")))
        .filter(F.lit(True) if also is None else also)
        .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))
        .distinct()
    )


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect every component: stars first, then what they left apart."""
    leads = members.groupBy("band").agg(F.min("node").alias("node"))
    alone = members.withColumn("group", F.col("node"))
    stars = _candidates(alone.join(leads, ["band", "node"], "left_semi"), alone, percent)
    links = checkpointed(_confirmed(stars, sets, percent))

    group = F.coalesce("component", "node").alias("group")
    placed = members.join(connected_components(links), "node", "left").select(*members.columns, group)
    # Of two texts in different groups, one at least is outside the bucket's largest group.
    groups = placed.groupBy("band", "group").count().groupBy("band")
    largest = groups.agg(F.max_by("group", "count").alias("largest"), F.count("*").alias("groups"))
    placed = checkpointed(placed.join(largest.filter("groups > 1").drop("groups"), "band"))
    # Near copies share many buckets: each pair is made in the first of them only.
    shared = F.array_position(F.zip_with("bands", "bands_b", lambda x, y: x == y), True)
    apart = _candidates(placed.filter("group <> largest"), placed, percent, shared == F.col("place") + 1)
    return links.union(checkpointed(_confirmed(apart, sets, percent)))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component; rows without an id stay."""
    return without_rows(docs, _placed(docs, words, percent).filter("not kept and doc_id is not null"))
