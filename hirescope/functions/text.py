"""Text expressions shared by the jobs: null tokens, white space and stable hashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import rules

# Java regex flag that makes \s, \w and \b Unicode-aware, as in Python's re.
UNICODE = "(?U)"


def null_if_token(c: Column, tokens: Iterable[str] = rules.NULL_TOKENS) -> Column:
    """Null when the cell equals one of ``tokens`` exactly, else the cell."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only drops spaces)."""
    return F.regexp_replace(c, F.lit(UNICODE + r"^\s+|\s+$"), F.lit(""))


def normalize_space(c: Column) -> Column:
    """Collapse white-space runs to one space and strip; null and '' give null."""
    collapsed = strip_space(F.regexp_replace(c, F.lit(UNICODE + r"\s+"), F.lit(" ")))
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(collapsed)


def stable_hash(salt: str, value: Column) -> Column:
    """First 32 bits of MD5(salt + value) as a non-negative long.

    A pure function of its input, so it gives the same answer in every run,
    partitioning and engine; different salts give independent values.
    """
    digest = F.md5(F.concat(F.lit(salt), value.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")

