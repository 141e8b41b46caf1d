"""Required years of experience from a description, by ordered rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.text import UNICODE


def experience_years(description: Column) -> Column:
    """Years of experience asked for; null or '' gives 0, no clue gives 3.

    An explicit count ('5+ years of experience', 'Experience: 7 years') wins,
    using the leftmost match of the first pattern that matches; a count too large
    for an int makes that pattern not match. Otherwise level words decide.
    """
    text = F.lower(description)
    result = None
    for pattern in rules.EXPERIENCE_YEAR_PATTERNS:
        number = F.regexp_extract(text, UNICODE + pattern, 1).try_cast("int")
        result = F.when(number.isNotNull(), number) if result is None else result.when(number.isNotNull(), number)
    for words, years in rules.EXPERIENCE_LEVELS:
        cond = text.rlike(UNICODE + "|".join(rf"\b(?:{w})\b" for w in words))
        result = result.when(cond, F.lit(years))
    result = result.otherwise(F.lit(rules.DEFAULT_EXPERIENCE_YEARS))
    missing = description.isNull() | (description == "")
    return F.when(missing, F.lit(rules.MISSING_EXPERIENCE_YEARS)).otherwise(result).cast("int")
