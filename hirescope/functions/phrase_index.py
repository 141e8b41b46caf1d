"""Dictionary tagging by an index of phrases, for dictionaries of any size.

Each term is filed under its first word. A text offers every one of its words with the
characters around it, and an equi-join finds the terms that are filed there. So the work
grows with the words of the texts and the terms that share their first word, never with
texts times terms, and no dictionary passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import UNICODE

# A whole word, or one character outside words.
_PIECE = UNICODE + r"\w+|\W"
_WORD = UNICODE + r"^\w"


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_PIECE), 0)


def _is_word(piece: Column) -> Column:
    return piece.rlike(_WORD)


def text_key(text: Column) -> Column:
    """What stands for a text when its terms are joined back to it."""
    return F.unhex(F.sha2(text, 256))


def phrase_index(terms: DataFrame) -> DataFrame:
    """The distinct terms under their first word.

    Columns: ``term``, ``word``, ``before`` and ``rest`` (what the term has before its first
    word, and from there on), ``n_before`` and ``n_rest`` (their pieces) and ``open_end`` (the
    term ends outside a word). Terms without any word are left out.
    """
    cut = terms.select("term").dropna().distinct().withColumn("pieces", _pieces(F.col("term")))
    first = F.array_position(F.transform("pieces", _is_word), True)
    cut = cut.withColumn("first", first).filter("first > 0")
    before = F.slice("pieces", F.lit(1), F.col("first").cast("int") - 1)
    rest = F.slice("pieces", F.col("first").cast("int"), F.size("pieces"))
    return cut.select(
        "term",
        F.get("pieces", F.col("first").cast("int") - 1).alias("word"),
        F.array_join(before, "").alias("before"),
        F.array_join(rest, "").alias("rest"),
        F.size(before).alias("n_before"),
        F.size(rest).alias("n_rest"),
        (~_is_word(F.element_at("pieces", -1))).alias("open_end"),
    )


def indexed_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``key``, the SHA-256 of a text, and ``found``, the sorted dictionary terms in it.

    ``texts`` has lower-case ``text``, which may repeat; texts without terms are left out. A
    term counts where a word boundary stands before its first and after its last character.
    """
    index = phrase_index(terms)
    longest = index.agg(F.coalesce(F.max("n_before"), F.lit(0)), F.coalesce(F.max("n_rest"), F.lit(1))).first()
    n_before, n_rest = longest[0], longest[1]

    def place(piece: Column, at: Column) -> Column:
        # One more piece on either side shows what borders on the term.
        start = F.greatest(at - n_before, F.lit(1))
        behind = F.slice("pieces", start, at - start + 1) if n_before else F.array().cast("array<string>")
        ahead = F.slice("pieces", at + 1, n_rest)
        return F.struct(
            piece.alias("word"),
            F.array_join(behind, "").alias("behind"),
            F.array_join(ahead, "").alias("ahead"),
            F.get("pieces", at + n_rest).alias("beyond"),
        )

    cut = texts.select("text", _pieces(F.col("text")).alias("pieces"))
    places = F.filter(F.transform("pieces", place), lambda p: _is_word(p.word))
    words = cut.select(text_key(F.col("text")).alias("key"), F.explode(places).alias("p")).select("key", "p.*")
    after = F.substr(F.concat("ahead", F.coalesce("beyond", F.lit(""))), F.length("rest") + 1, F.lit(1))
    bordering = F.substr("behind", F.length("behind") - F.length("before"), F.lit(1))
    matches = (
        F.startswith("ahead", "rest")
        & F.endswith("behind", "before")
        # A boundary is where a word meets something else.
        & (_is_word(after) == F.col("open_end"))
        & ((F.col("before") == "") | ((F.length("behind") > F.length("before")) & _is_word(bordering)))
    )
    found = words.join(index, "word").filter(matches).groupBy("key")
    return found.agg(F.array_sort(F.collect_set("term")).alias("found"))
