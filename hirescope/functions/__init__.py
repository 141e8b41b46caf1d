"""Column expressions: each rule of the jobs as a native Spark expression."""

from hirescope.functions.experience import experience_years
from hirescope.functions.locations import location_count_key, metro_label
from hirescope.functions.salary import salary_bounds
from hirescope.functions.skills import (
    context_terms,
    context_tokens,
    decode_skills,
    dictionary_skills,
    feature_label,
    skill_feature,
    tag_skills,
    tagging_text,
    word_tokens,
)
from hirescope.functions.text import normalize_space, null_if_token, stable_hash, strip_space
from hirescope.functions.titles import standardize_title

__all__ = [
    "context_terms",
    "context_tokens",
    "decode_skills",
    "dictionary_skills",
    "experience_years",
    "feature_label",
    "location_count_key",
    "metro_label",
    "normalize_space",
    "null_if_token",
    "salary_bounds",
    "skill_feature",
    "stable_hash",
    "standardize_title",
    "strip_space",
    "tag_skills",
    "tagging_text",
    "word_tokens",
]
