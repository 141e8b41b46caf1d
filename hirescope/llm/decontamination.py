"""Benchmark decontamination with DataFrame operations only.

The n-grams of the benchmark texts form a hash set that is broadcast when it is
small enough. Each document is cut into words once. Windows that start like a
benchmark n-gram are looked up in the set, which compares the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.columns import id_and_text, lower_ascii, raw_sha256
from hirescope.session import MAX_DRIVER_ROWS, bounded_broadcast, ensure_checkpoint_dir

# Runs of digits, letters and everything beyond ASCII.
WORD = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"


def words_of(text: Column) -> Column:
    """The words of a text as written; compare them lower-cased."""
    return F.regexp_extract_all(text, F.lit(WORD), 1)


def benchmark_grams(benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Distinct n-grams of the benchmark: ``gram``, ``length`` and the ``items`` that hold it.

    An item of fewer than ``n`` words, but not none, is one n-gram of its own length.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), words_of(lower_ascii(F.col("text"))).alias("words")
    ).filter("size(words) > 0")
    grams = items.select(
        "item_id",
        F.explode(F.expr(f"transform(sequence(1, greatest(1, size(words) - {n - 1})), i -> slice(words, i, {n}))")).alias("g"),
    )
    return grams.groupBy(F.array_join("g", " ").alias("gram"), F.size("g").alias("length")).agg(
        F.collect_set("item_id").alias("items")
    )


def _words_at(grams: DataFrame, place: int) -> list[str] | None:
    """The distinct words at one place of the n-grams.

    None when any word may stand there: an n-gram is shorter, or the words are too
    many for an expression.
    """
    word = F.element_at(F.split(F.lower("gram"), " "), place + 1)
    found = grams.select(F.when(F.col("length") > place, word).alias("word")).distinct()
    words = [r.word for r in found.limit(MAX_DRIVER_ROWS + 1).collect()]
    return None if len(words) > MAX_DRIVER_ROWS or None in words else words


def _windows(size: int) -> Column:
    """Place and lower-cased words of each window of ``size`` words that may match."""

    def window(at: Column) -> Column:
        words = F.array_join(F.slice("words", at + 1, size), " ")
        return F.struct(at.alias("at"), lower_ascii(words).alias("gram"))

    return F.transform(F.filter("places", lambda at: at + size <= F.col("n_words")), window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """One row per document with what it shares with the benchmark.

    Texts are lower-cased A-Z and cut into runs of digits, letters and characters
    beyond ASCII. A document word is hit when it lies in any occurrence of an n-gram
    of the benchmark. A null or empty text has no words; each row is judged alone,
    also where ids repeat or are null; an empty benchmark hits nothing.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items`` (items with an n-gram in
    the text), ``items_sha256`` (their ids, sorted as strings, joined by commas),
    ``contaminated`` and ``spans`` (maximal hit runs as word positions, end exclusive).
    """
    return _contamination(id_and_text(docs), benchmark, n)


def _contamination(docs: DataFrame, benchmark: DataFrame, n: int) -> DataFrame:
    """``find_contamination`` for rows whose ``doc_id`` may be of any type."""
    ensure_checkpoint_dir(docs.sparkSession)
    grams = benchmark_grams(benchmark, n).checkpoint()
    lengths = sorted(r.length for r in grams.select("length").distinct().collect())
    firsts, seconds = _words_at(grams, 0), _words_at(grams, 1)

    def may_start(word: Column, at: Column) -> Column:
        # A cheap test that spares most places the building of a window.
        first = F.lit(True) if firsts is None else F.lower(word).isin(firsts)
        return first if seconds is None else first & F.lower(F.get("words", at + 1)).isin(seconds)

    texts = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words")
    )
    places = F.filter(
        F.transform("words", lambda word, at: F.when(may_start(word, at), at)), lambda at: at.isNotNull()
    )
    cut = texts.select("doc_id", "row", "words", F.size("words").alias("n_words"), places.alias("places"))
    windows = [_windows(size) for size in lengths]
    # The first entry stands for the document itself and matches nothing.
    none = F.array(F.struct(F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("gram")))
    looked_up = cut.select("doc_id", "row", "n_words", F.explode(F.concat(none, *windows)).alias("w"))
    found = (
        looked_up.select("doc_id", "row", "n_words", "w.at", "w.gram")
        .join(bounded_broadcast(grams.select("gram", "length"), 10 * MAX_DRIVER_ROWS), "gram", "left")
        .filter("length is not null or at is null")
        .checkpoint()
    )
    return _summary(found, grams)


def _summary(found: DataFrame, grams: DataFrame) -> DataFrame:
    hits = found.filter("at is not null").withColumn("end", F.col("at") + F.col("length"))
    so_far = Window.partitionBy("row").orderBy("at", "end")
    before = F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        hits.withColumn("opens", F.coalesce(F.col("at") > before, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(so_far))
        .groupBy("row", "run")
        .agg(F.min("at").alias("start"), F.max("end").alias("end"))
    )
    spans = runs.groupBy("row").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
    items = (
        hits.select("row", "gram")
        .distinct()
        .join(grams, "gram")
        .select("row", F.explode("items").alias("item"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    nothing = F.array().cast("array<string>")
    return (
        found.filter("at is null")
        .join(spans, "row", "left")
        .join(items, "row", "left")
        .select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.when(F.col("items").isNotNull(), F.size("items")), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.coalesce("items", nothing), ","), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
            "spans",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """``docs`` without the rows that hold an n-gram of the benchmark, whatever their ids.

    Contaminated texts are told by their SHA-256. Only when they are many do the documents
    themselves move in a shuffle.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    found = _contamination(docs.select(raw_sha256(text).alias("doc_id"), text.alias("text")), benchmark, n)
    hit = found.filter("contaminated").select(F.col("doc_id").alias("hit_sha256")).distinct().checkpoint()
    return docs.join(bounded_broadcast(hit, 10 * MAX_DRIVER_ROWS), raw_sha256(text) == hit["hit_sha256"], "left_anti")
