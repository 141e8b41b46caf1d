"""Repeated runs of lines, found with DataFrame operations only.

Lines that occur more than once get ids in sorted order. Prefix doubling then ranks
all places by the lines that follow them: the ranks of ``k`` lines at a place and
``k`` lines later give the rank of ``2k`` lines. That is a suffix array over line ids,
cut at the least run length. Places of equal rank share at least that many lines, so
together they cover every maximal repeated run. All copies but the first are deleted.
A long line can be a passage by itself; on request one is enough, whatever stands around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.columns import id_and_text
from hirescope.session import ensure_checkpoint_dir

# Thai, Japanese and Chinese characters: scripts without spaces, where each character counts as a word.
UNSPACED = r"\u0e00-\u0e7f\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\x{20000}-\x{323af}"


# Lines whose removal is looked up together.
BLOCK_LINES = 512
# Where a line stands: texts that share an id are told apart by a hash.
DOC = ["doc_id", "text_hash"]


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _texts(docs: DataFrame) -> DataFrame:
    return id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))


def _rank(places: DataFrame, keys: list[str]) -> DataFrame:
    """``places`` whose ``keys`` occur more than once, with their rank in the order of ``keys``."""
    # Copies are counted within each task first, so a common line is one row a task.
    shared = places.groupBy(*keys).count().filter("count > 1").select(*keys)
    ranks = shared.orderBy(*keys).withColumn("rank", F.monotonically_increasing_id()).checkpoint()
    return places.join(ranks, keys).drop(*keys)


def _has_words(line: Column, words: int) -> Column:
    """Whether ``line`` has at least ``words`` words."""
    # Possessive, so a word is never split and a failed match isn't tried again.
    return line.rlike(rf"^(?:\s*+(?:[{UNSPACED}]|[^\s{UNSPACED}]++)){{{words}}}")


def _later(lines: int) -> Column:
    """The rank ``lines`` lines further on, null when that place has none."""
    return F.max("rank").over(Window.partitionBy(*DOC).orderBy("at").rangeBetween(lines, lines))


def _later_copies(ranked: DataFrame, lines: int) -> DataFrame:
    """Document and ``at`` of each line in the runs of ``lines`` lines that aren't the first of their rank."""
    first = ranked.groupBy("rank").agg(F.min(F.struct(*DOC, "at")).alias("first"))
    later = ranked.join(first, "rank").filter(F.struct(*DOC, "at") != F.col("first"))
    return later.select(*DOC, F.explode(F.sequence(F.col("at"), F.col("at") + (lines - 1))).alias("at"))


def repeated_lines(docs: DataFrame, min_lines: int = 2, long_line: int | None = None) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``at`` of each line in a later copy of a run.

    A run is at least ``min_lines`` lines or, when ``long_line`` is given, one line of
    at least so many words.
    ``at`` counts a document's lines that aren't blank, from 0. Copies are later when
    their document has a larger id, or when they start later in the same one. Rows of equal
    id and text are one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = F.filter(F.split("text", "\n"), lambda line: ~_is_blank(line))
    places = _texts(docs).filter("doc_id is not null").select(*DOC, F.posexplode(lines).alias("at", "line"))
    # Two hashes with different seeds make an id of 128 bits.
    keys = [F.xxhash64("line").alias("x"), F.xxhash64(F.lit(1), "line").alias("y")]
    is_long = F.lit(False) if long_line is None else _has_words(F.col("line"), long_line)
    ranked = _rank(places.select(*DOC, "at", is_long.alias("is_long"), *keys), ["x", "y"]).checkpoint()
    long_lines = _later_copies(ranked.filter("is_long"), 1)
    known = 1
    while known < min_lines:
        step = min(known, min_lines - known)
        pairs = ranked.select(*DOC, "at", F.col("rank").alias("x"), _later(step).alias("y")).dropna()
        ranked = _rank(pairs, ["x", "y"]).checkpoint()
        known += step
    return _later_copies(ranked, min_lines).union(long_lines).distinct()


def drop_repeated_lines(docs: DataFrame, min_lines: int = 2, long_line: int | None = None) -> DataFrame:
    """One row per document with its text without later copies of line runs.

    A run is at least ``min_lines`` lines or, when ``long_line`` is given, one line of
    at least so many words.
    Lines are compared as they are. Blank lines don't count as lines of a run and stay.
    A null text is empty. A row without an id is left alone. Texts that share an id are told
    apart; rows of equal id and text lose the same lines.

    Columns: ``doc_id``, ``n_lines`` (not blank), ``n_removed`` and ``text``.
    """
    block = F.floor(F.col("at") / BLOCK_LINES).cast("int").alias("block")
    removed = repeated_lines(docs, min_lines, long_line).groupBy(*DOC, block).agg(F.collect_list("at").alias("ats"))
    removed = removed.groupBy(*DOC).agg(
        F.sum(F.size("ats")).alias("n_removed"),
        F.map_from_entries(F.collect_list(F.struct("block", "ats"))).alias("removed"),
    )
    numbered = F.filter(F.transform("lines", lambda line, i: F.when(~_is_blank(line), i)), lambda i: i.isNotNull())
    texts = _texts(docs).join(removed, DOC, "left").withColumn("lines", F.split("text", "\n")).withColumn("numbered", numbered)

    def bounds(block: Column) -> Column:
        # A block starts with its first line that isn't blank; the first one takes all before it too.
        start = F.when(block == 0, 0).otherwise(F.get("numbered", block * BLOCK_LINES))
        end = F.coalesce(F.get("numbered", (block + 1) * BLOCK_LINES), F.size("lines"))
        gone = F.transform(F.try_element_at("removed", block), lambda at: F.get("numbered", at.cast("int")))
        return F.struct(start.alias("start"), (end - start).alias("size"), gone.alias("gone"))

    def kept(b: Column) -> Column:
        lines = F.slice("lines", b.start + 1, b.size)
        return F.filter(lines, lambda line, i: b.gone.isNull() | ~F.array_contains(b.gone, i + b.start))

    last = F.greatest(F.floor((F.size("numbered") - 1) / BLOCK_LINES), F.lit(0)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), bounds)
    return texts.select(
        "doc_id",
        F.size("numbered").cast("long").alias("n_lines"),
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(F.array_join(F.flatten(F.transform(blocks, kept)), "\n"))
        .alias("text"),
    )
