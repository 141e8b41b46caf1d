"""Location expressions: the counting key and the ordered metro rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.text import UNICODE, strip_space


def location_count_key(location: Column) -> Column:
    """The text under which a location is counted: remote markers removed, stripped.

    Null counts as 'Unknown'. Markers are case-sensitive; a location made only of
    markers counts as ''.
    """
    filled = F.coalesce(location, F.lit(rules.LOCATION_UNKNOWN))
    return strip_space(F.regexp_replace(filled, F.lit(UNICODE + rules.REMOTE_MARKERS), F.lit("")))


def metro_label(location: Column, metros=rules.METRO_AREAS) -> Column:
    """'Unknown', 'Remote' or a metro area label; null when no rule applies."""
    low = F.lower(location)
    out = F.when(location.isNull(), F.lit(rules.LOCATION_UNKNOWN)).when(
        low.rlike(UNICODE + rules.REMOTE_PATTERN), F.lit(rules.REMOTE_LABEL)
    )
    for pattern, label in metros:
        out = out.when(low.rlike(UNICODE + pattern), F.lit(label))
    return out
