"""Skill expressions: decoding stored skill text, tagging text, naming features."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.phrase_index import indexed_terms, text_key
from hirescope.functions.text import UNICODE, strip_space
from hirescope.session import bounded_rows

# One quoted element of a stored list literal.
_QUOTED = r"""'[^']*'|"[^"]*\""""
# A whole list literal of quoted strings: '[]', "['a', 'b']", '["a",]'. The repeated
# group is possessive, so a list of any length needs no stack to go back.
_LIST_LITERAL = rf"""^\[\s*(?:(?:{_QUOTED})\s*(?:,\s*(?:{_QUOTED})\s*)*+,?\s*)?\]$"""

# A token of posting text: a word, possibly joined to more words by single '-',
# '.' or '/', with trailing '+' or '#'; or else one punctuation character. The
# repeated group is possessive, so a token of any length needs no stack.
CONTEXT_TOKEN = r"\w+(?:[-./]\w+)*+[+#]*|[^\s\w]"

_WORD = re.compile(r"^\w+$")


def decode_skills(skills: Column) -> Column:
    """Lower-cased skill array from stored skill text.

    Null gives []. Text starting with '[' must be a list literal of quoted
    strings and gives those strings, anything else bracketed gives []. Other text
    is split on commas, parts stripped, empty parts dropped. Order and repeats
    are kept.
    """
    quoted = F.regexp_extract_all(skills, F.lit(_QUOTED), 0)
    from_literal = F.transform(quoted, lambda q: F.substring(q, 2, F.length(q) - 2))
    parts = F.transform(F.split(skills, ","), strip_space)
    from_commas = F.filter(parts, lambda p: p != "")
    empty = F.array().cast("array<string>")
    decoded = (
        F.when(skills.isNull(), empty)
        .when(skills.startswith("["), F.when(skills.rlike(_LIST_LITERAL), from_literal).otherwise(empty))
        .otherwise(from_commas)
    )
    return F.transform(decoded, F.lower)


def skill_feature(skill: Column) -> Column:
    """Feature name of a skill: 'skill_' plus the skill with spaces as '_'."""
    return F.concat(F.lit("skill_"), F.replace(skill, F.lit(" "), F.lit("_")))


def feature_label(feature: Column) -> Column:
    """Display label: drop 'skill_', '_' to space, capitalise each letter run."""
    text = F.replace(F.regexp_replace(feature, "^skill_", ""), F.lit("_"), F.lit(" "))
    runs = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def tagging_text(*parts: Column) -> Column:
    """Lower-cased text to tag; null when empty or exactly 'N/A'."""
    joined = F.concat_ws(" ", *parts)
    return F.when((joined == "") | (joined == "N/A"), F.lit(None).cast("string")).otherwise(F.lower(joined))


def word_tokens(text: Column) -> Column:
    """Maximal runs of Unicode word characters of ``text``."""
    return F.regexp_extract_all(text, F.lit(UNICODE + r"\w+"), 0)


def context_tokens(text: Column) -> Column:
    """Tokens of ``text`` as the cue rule sees them (see ``CONTEXT_TOKEN``)."""
    return F.regexp_extract_all(text, F.lit(UNICODE + CONTEXT_TOKEN), 0)


def dictionary_skills(text: Column, terms: Sequence[str], words: Column | None = None) -> Column:
    """Sorted distinct dictionary terms occurring whole-word in lower-cased ``text``.

    Each term is tested on its own, with a Unicode word boundary before its first
    and after its last character. Terms made only of word characters are found
    by intersecting the text's word tokens (``words``, computed from ``text``
    when not given) with them; the other terms (phrases, 'c++', 'node.js') are
    tested with a cheap substring check followed by a boundary regex. Pass
    ``text`` and ``words`` as columns of a previous projection so each is
    computed once per row (``tag_skills`` does this).
    """
    single = sorted({t for t in terms if _WORD.match(t)})
    compound = sorted({t for t in terms if not _WORD.match(t)})
    empty = F.array().cast("array<string>")
    if words is None:
        words = word_tokens(text)
    found = F.array_intersect(words, F.array(*[F.lit(t) for t in single])) if single else empty
    if compound:
        hits = [
            F.when(text.contains(t) & text.rlike(UNICODE + r"\b" + re.escape(t) + r"\b"), F.lit(t))
            for t in compound
        ]
        found = F.concat(found, F.filter(F.array(*hits), lambda h: h.isNotNull()))
    return F.coalesce(F.array_sort(F.array_distinct(found)), empty)


def context_terms(tokens: Column, cues: Sequence[str] = rules.CONTEXT_CUES) -> Column:
    """Sorted distinct tokens that directly follow a cue token.

    ``tokens`` should be a column holding ``context_tokens`` of the text, so that
    the look-back inside the lambda reads an array rather than re-tokenizing.
    """
    cue_array = F.array(*[F.lit(c) for c in cues])
    after_cue = F.filter(
        tokens, lambda t, i: (i > 0) & F.coalesce(F.array_contains(cue_array, F.get(tokens, i - 1)), F.lit(False))
    )
    return F.coalesce(F.array_sort(F.array_distinct(after_cue)), F.array().cast("array<string>"))


TAG_KINDS = ("dictionary", "context")


def tag_skills(
    df: DataFrame,
    parts: Sequence[Column],
    terms: Sequence[str] | DataFrame,
    out: str = "skills",
    kinds: Sequence[str] = TAG_KINDS,
    cues: Sequence[str] = rules.CONTEXT_CUES,
) -> DataFrame:
    """Add ``out``: dictionary skills and/or cue-following terms of the joined ``parts``.

    The lower-cased text and its token arrays are projected first, so every rule
    reads them as plain columns and the regexes run once per row. ``terms`` is a list
    that becomes part of the expression, or a table with the column ``term`` of any
    size, which is joined to the words of the texts. Both give the same skills.
    """
    staged = df.withColumn("_tag_text", tagging_text(*parts))
    text = F.col("_tag_text")
    indexed = None
    if "dictionary" in kinds and isinstance(terms, DataFrame):
        indexed = indexed_terms(staged.select(text.alias("text")).dropna(), terms)
        # Few terms hold no word character at all; they can't be filed under a word.
        wordless = terms.select("term").filter(~F.col("term").rlike(UNICODE + r"\w")).distinct()
        terms = [r.term for r in bounded_rows(wordless, what="list of terms without a word")]
        staged = staged.join(indexed, text_key(text) == indexed["key"], "left")
    if "dictionary" in kinds:
        staged = staged.withColumn("_tag_words", word_tokens(text))
    if "context" in kinds:
        staged = staged.withColumn("_tag_tokens", context_tokens(text))
    found = []
    if "dictionary" in kinds:
        tagged = dictionary_skills(text, terms, F.col("_tag_words"))
        if indexed is not None:
            tagged = F.array_sort(F.array_union(tagged, F.coalesce(indexed["found"], F.array().cast("array<string>"))))
        found.append(tagged)
    if "context" in kinds:
        found.append(context_terms(F.col("_tag_tokens"), cues))
    result = found[0] if len(found) == 1 else F.array_sort(F.array_union(found[0], found[1]))
    tagged = staged.withColumn(out, result).drop("_tag_text", "_tag_words", "_tag_tokens")
    return tagged if indexed is None else tagged.drop(indexed["key"], indexed["found"])
