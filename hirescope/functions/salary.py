"""Annual salary figures read out of free salary text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import rules

# A run of ASCII digits, commas and dots; the first two runs are the range.
_RUN = r"[0-9,.]+"
# After commas are removed: digits with at most one dot and at least one digit.
_NUMBER = r"^(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"


def salary_bounds(salary: Column) -> tuple[Column, Column]:
    """(salary_low, salary_avg) of a salary text, both null when unreadable.

    The first two numeric runs (or the only one) are the range; hourly rates are
    scaled to a working year; the low end is the smaller number and the average
    the mean of both. Nothing else is converted, so '$80K' reads as 80.
    """
    runs = F.regexp_extract_all(salary, F.lit(_RUN), 0)
    first = F.regexp_replace(F.get(runs, 0), ",", "")
    second = F.coalesce(F.regexp_replace(F.get(runs, 1), ",", ""), first)
    valid = first.rlike(_NUMBER) & second.rlike(_NUMBER)
    lowered = F.lower(salary)
    hourly = F.lit(False)
    for marker in rules.HOURLY_MARKERS:
        hourly = hourly | lowered.contains(marker)
    factor = F.when(hourly, F.lit(float(rules.HOURS_PER_YEAR))).otherwise(F.lit(1.0))
    a = first.try_cast("double") * factor
    b = second.try_cast("double") * factor
    low = F.when(valid, F.least(a, b))
    avg = F.when(valid, (a + b) / F.lit(2.0))
    return low, avg
