"""Standard job titles from free-text titles, by ordered rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.text import UNICODE


def _any_regex(text: Column, patterns) -> Column:
    return text.rlike(UNICODE + "|".join(f"(?:{p})" for p in patterns))


def _any_substring(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def _has_token(text: Column, tokens) -> Column:
    if not tokens:
        return F.lit(False)
    alts = "|".join(tokens)
    return text.rlike(UNICODE + rf"(?:^|\s)(?:{alts})(?:\s|$)")


def standardize_title(
    title: Column,
    families=rules.TITLE_FAMILIES,
    prefixes=rules.SENIORITY_PREFIXES,
    specialisations=rules.TITLE_SPECIALISATIONS,
) -> Column:
    """One of the standard labels for a title; null or '' gives 'Unknown'.

    The first family whose patterns match the lower-cased title wins. Families
    with specialisations (software, data, ML) first try seniority prefixes, then
    their specialised labels, then the base label.
    """
    t = F.lower(title)
    out = None
    for family, base, patterns in families:
        label = F.lit(base)
        if family in specialisations:
            inner = None
            for prefix, words, tokens in prefixes:
                cond = _any_substring(t, words) | _has_token(t, tokens)
                inner = F.when(cond, F.lit(f"{prefix} {base}")) if inner is None else inner.when(cond, F.lit(f"{prefix} {base}"))
            for spec_label, must, either in specialisations[family]:
                cond = t.contains(must) & _any_substring(t, either)
                inner = inner.when(cond, F.lit(spec_label))
            label = inner.otherwise(F.lit(base))
        match = _any_regex(t, patterns)
        out = F.when(match, label) if out is None else out.when(match, label)
    out = out.otherwise(F.lit(rules.TITLE_OTHER))
    return F.when(title.isNull() | (title == ""), F.lit(rules.TITLE_UNKNOWN)).otherwise(out)
