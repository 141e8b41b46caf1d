"""Repeated passages, found at any byte and removed from all but their first place.

Every window of ``LENGTH`` bytes has an anchor: the run of 32 bytes in it with the
smallest hash. Equal windows have equal anchors, so only windows with the same anchor
are compared. Neighbouring windows mostly share one anchor; together they are a
segment. Segments whose anchor occurs once hold nothing that repeats and go first.
Equal segments are then counted as one.

What is left are different segments around one anchor, as where a copied passage
ends. They are dealt into blocks. Each block gets a Burrows-Wheeler transform, whose
intervals are extended backwards, breadth first. That gives the common prefixes of
neighbouring suffixes by increasing length and stops at the length of a window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.columns import checkpointed, id_and_text, map_texts, ship_package
from hirescope.llm.near_dedup import BASE, mix
from hirescope.session import ensure_checkpoint_dir

LENGTH = 100
ANCHOR = 32
# Windows are hashed in pieces of this many bytes; positions in a piece take 20 bits.
PIECE = 1 << 19
PLACE = np.uint64((1 << 20) - 1)
# Bytes of segments that share one Burrows-Wheeler transform, on average.
BLOCK_BYTES = 250_000
# An anchor with more different segments than this has its windows grouped one by one.
MANY_SEGMENTS = 1000
BYTE_HASHES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(BASE))


def _run_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32 and of the 64 bytes from each place on."""
    hashes, size, factor = BYTE_HASHES[raw], 1, BASE
    while size < 64:
        if size == ANCHOR:
            short = hashes
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    return mix(short), mix(hashes)


def _anchored(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor place, anchor hash, first window and last window of each segment of ``raw``."""
    short, _ = hashes = _run_hashes(raw)
    least = (short & ~PLACE) | np.arange(len(short), dtype=np.uint64)
    spread, size = LENGTH - ANCHOR + 1, 1
    while 2 * size <= spread:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(least) - (spread - size)], least[spread - size :])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], len(least)) - 1
    place = (least[first] & PLACE).astype(np.int64)
    return place, short[place], first, last, hashes[1]


def segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, anchor hash, digest, first window and window count of all segments.

    Texts shorter than a window have none. Long texts are hashed piece by piece.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    for at in range(0, len(data) - LENGTH + 1, PIECE):
        place, anchor, first, last, long = _anchored(data[at : at + PIECE + LENGTH - 1])
        text = np.searchsorted(ends, place + at, side="right")
        # Windows that run over the end of a text don't count.
        start = np.where(text > 0, ends[text - 1], 0)
        low, high = np.maximum(first, start - at), np.minimum(last, ends[text] - LENGTH - at)
        inside = low <= high
        text, anchor, low, high, start = (x[inside] for x in (text, anchor, low, high, start))
        # Three runs of 64 bytes cover a segment.
        tail = high + (LENGTH - 64)
        digest = high.astype(np.uint64) - low.astype(np.uint64)
        for part in (low, np.minimum(low + 52, tail), tail):
            digest = mix(digest * np.uint64(BASE) + long[part])
        yield text, anchor.view(np.int64), digest.view(np.int64), low + at - start, high - low + 1


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    found = list(segments(batch.column("text").cast(pa.binary()).to_pylist()))
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 5


def _anchor_hashes(batch: pa.RecordBatch) -> dict:
    anchors, copies = np.unique(_columns(batch)[1], return_counts=True)
    return {"anchor": anchors, "copies": copies}


def _segment_rows(batch: pa.RecordBatch) -> dict:
    text, anchor, digest, at, windows = _columns(batch)
    ids = batch.column("doc_id").to_numpy()
    return {"anchor": anchor, "digest": digest, "doc_id": ids[text], "at": at, "windows": windows}


def common_prefixes(data: np.ndarray, limit: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Rotations of ``data`` in order, and what each has in common with the one before.

    Common prefixes are cut at ``limit``, of at most 128 bytes. Rotations that agree
    in 128 bytes are in any order.
    """
    size = len(data)
    # The first sort takes eight bytes as one number, the later ones pairs of ranks.
    keys = data.astype(np.uint64)
    for known in (1, 2, 4):
        keys = (keys << np.uint64(8 * known)) | np.roll(keys, -(known % size))
    for known in (8, 16, 32, 64, 128):
        order = np.argsort(keys)
        if known < 128:
            ordered = keys[order]
            ranks = np.empty(size, np.int64)
            ranks[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
            keys = ranks * size + np.roll(ranks, -(known % size))
    transform = data[order - 1]
    # The rotation in row i continues in row after[i] once its first byte is gone.
    after = np.argsort(transform, kind="stable").astype(np.int32)
    before = np.empty(size, np.int32)
    before[after] = np.arange(size, dtype=np.int32)
    byte = transform[after]
    same = np.concatenate([[False], byte[1:] == byte[:-1]])
    common = np.where(same, limit, 0).astype(np.uint8)
    # Most neighbours continue in neighbouring rows. Others continue in two rows of
    # an interval with more between them.
    near = same & (np.diff(after, prepend=-2) == 1)
    far = np.flatnonzero(same & ~near)
    low, high = after[far - 1], after[far]
    new = np.flatnonzero(~same)
    for length in range(1, limit):
        # Where an interval of the last step ends, the intervals that extend it
        # backwards by one byte end too.
        new = before[new]
        new = new[near[new]]
        if len(far):
            interval = np.cumsum(common < length, dtype=np.int32)
            apart = interval[low] != interval[high]
            new = np.concatenate([new, far[apart]])
            far, low, high = far[~apart], low[~apart], high[~apart]
        if not len(new):
            break
        common[new] = length
    return order, common


def later_windows(ids: np.ndarray, at: np.ndarray, parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Id, first window and window count of windows that another part holds earlier.

    Part ``k`` is what text ``ids[k]`` holds from byte ``at[k]`` on.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    order, common = common_prefixes(data)
    part = np.repeat(np.arange(len(parts)), sizes)
    offset = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    group = np.cumsum(common < LENGTH)
    whole = offset[order] + LENGTH <= sizes[part[order]]
    order, group = order[whole], group[whole]
    ids, at = ids[part[order]], at[part[order]] + offset[order]
    rows = np.lexsort((at, ids, group))
    ids, at, group = ids[rows], at[rows], group[rows]
    # The first of a group stays, wherever else it is listed.
    lead = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    lead = np.repeat(lead, np.diff(np.append(lead, len(group))))
    later = (ids != ids[lead]) | (at != at[lead])
    ids, at = ids[later], at[later]
    rows = np.lexsort((at, ids))
    ids, at = ids[rows], at[rows]
    first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (at[1:] > at[:-1] + 1)])[: len(ids)])
    last = np.append(first[1:], len(ids))[: len(first)] - 1
    return ids[first], at[first], at[last] - at[first] + 1


def _later_in_block(block: pa.Table) -> pa.Table:
    ids, at = (block.column(c).to_numpy() for c in ("doc_id", "at"))
    found = later_windows(ids, at, block.column("part").to_pylist())
    return pa.table(dict(zip(("doc_id", "at", "windows"), found)))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` and ``windows``: runs of windows that also start earlier."""
    anchors = map_texts(texts.select("text"), _anchor_hashes, "anchor long, copies long")
    repeated = anchors.groupBy("anchor").agg(F.sum("copies").alias("copies")).filter("copies > 1")
    rows = map_texts(texts, _segment_rows, "anchor long, digest long, doc_id long, at long, windows long")
    rows = checkpointed(rows.join(repeated.select("anchor"), "anchor", "left_semi"))

    # Copies of a segment are all later but the first.
    heads = rows.groupBy("anchor", "digest").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.max("windows").alias("windows"), F.count("*").alias("copies")
    )
    heads = checkpointed(heads)
    copied = heads.filter("copies > 1").select("anchor", "digest", "first")
    copies = rows.join(copied, ["anchor", "digest"]).filter(F.struct("doc_id", "at") != F.col("first"))

    # Different segments around one anchor can still share windows.
    mixed = heads.groupBy("anchor").count().filter("count > 1")
    wanted = heads.join(mixed, "anchor").select("anchor", "count", "windows", "first.*")
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "count", "at", "windows")).alias("parts"))
    parts = checkpointed(
        texts.join(wanted, "doc_id")
        .select("doc_id", F.col("text").cast("binary").alias("text"), F.explode("parts").alias("p"))
        .select("doc_id", "p.*", F.expr(f"substring(text, int(p.at) + 1, int(p.windows) + {LENGTH - 1})").alias("part"))
    )
    few = parts.filter(F.col("count") <= MANY_SEGMENTS)
    size = few.agg(F.coalesce(F.sum(F.length("part")), F.lit(0))).first()[0]
    block = F.pmod(F.xxhash64("anchor"), F.lit(size // BLOCK_BYTES + 1))
    # The work here is long for its bytes, so small partitions aren't merged.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = (
        few.select(block.alias("block"), "doc_id", "at", "part")
        .repartition(tasks, "block")
        .groupBy("block")
        .applyInArrow(_later_in_block, "doc_id long, at long, windows long")
    )

    # Around a very frequent anchor, each window is a group of its own.
    single = (
        parts.filter(F.col("count") > MANY_SEGMENTS)
        .select("doc_id", "at", "part", F.explode(F.expr("sequence(0, int(windows) - 1)")).alias("k"))
        .select("doc_id", (F.col("at") + F.col("k")).alias("at"), F.expr(f"substring(part, k + 1, {LENGTH})").alias("w"))
        .select("doc_id", "at", F.sha2("w", 256).alias("w"))
    )
    leads = single.groupBy("w").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
    frequent = single.join(leads.filter("n > 1"), "w").filter(F.struct("doc_id", "at") != F.col("first"))
    return (
        copies.select("doc_id", "at", "windows")
        .union(compared)
        .union(frequent.select("doc_id", "at", F.lit(1).cast("long")))
    )


def _without(text: bytes, runs: list[dict]) -> tuple[bytes, int]:
    """``text`` without the bytes that ``runs`` of windows cover, and how many spans went."""
    kept, done, spans = [], 0, 0
    for at, windows in sorted((r["at"], r["windows"]) for r in runs):
        end = min(len(text), at + windows + LENGTH - 1)
        if end <= done:
            continue
        if at > done or not spans:
            kept.append(text[done:at])
            spans += 1
        done = end
    return b"".join([*kept, text[done:]]), spans


def _cleaned(batch: pa.RecordBatch) -> dict:
    texts = batch.column("text").cast(pa.binary()).to_pylist()
    found = [_without(t, runs or []) for t, runs in zip(texts, batch.column("runs").to_pylist())]
    return {
        "doc_id": batch.column("doc_id"),
        "n_bytes": [len(t) for t in texts],
        "n_removed": [len(t) - len(kept) for t, (kept, _) in zip(texts, found)],
        "n_spans": [spans for _, spans in found],
        "kept": [kept for kept, _ in found],
        "kept_sha256": [hashlib.sha256(kept).hexdigest() for kept, _ in found],
    }


def drop_repeated_passages(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """One row per document without the passages that also start earlier.

    A byte goes when a string of ``LENGTH`` bytes over it also starts in a document
    with a smaller id, or earlier in the same one. Strings are judged on the input and
    may overlap; matches never cross documents. A null text is empty. A row without an
    id stays whole and is compared with nothing. Rows that repeat an id count as one
    text, so such ids should be made unique first.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and, unless ``with_text`` is false, ``kept``: the remaining bytes.
    They can end within a character.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession.sparkContext)
    texts = id_and_text(docs)
    runs = repeated_windows(texts.filter("doc_id is not null"))
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("at", "windows")).alias("runs"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    if with_text:
        return map_texts(texts.join(runs, "doc_id", "left"), _cleaned, f"{schema}, kept binary")

    def digests(batch: pa.RecordBatch) -> dict:
        return {name: values for name, values in _cleaned(batch).items() if name != "kept"}

    return map_texts(texts.join(runs, "doc_id", "left"), digests, schema)
