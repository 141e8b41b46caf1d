"""Rule tables of the cleaning and tagging jobs, kept as data.

Every table here is a parameter default: the operators accept replacements, so a
team can tighten a rule without touching code. The values themselves decide the
results (a title label, a metro name, a cue word), so they are written out plainly
and in the order in which they are tried.
"""

from __future__ import annotations

# Cell values that mean "missing" when postings are loaded; a cell equal to one of
# these, exactly, becomes null.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "N/A",
    "NA",
    "n/a",
    "null",
    "NULL",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "1.#IND",
    "1.#QNAN",
    "-1.#IND",
    "-1.#QNAN",
)

# Title families, tried in order on the lower-cased title: (family, base label,
# regex alternatives). The first family with any match wins.
TITLE_FAMILIES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    (
        "software",
        "Software Engineer",
        (r"software\s+engineer", "developer", "programmer", r"swe\b",
         r"front\s*end", r"back\s*end", r"full\s*stack"),
    ),
    ("data", "Data Scientist", (r"data\s+scien", "analyst")),
    (
        "ml",
        "ML Engineer",
        (r"machine\s+learning", r"ml\s+engineer", r"ai\s+engineer", r"deep\s+learning"),
    ),
    ("devops", "DevOps/Cloud Engineer", ("devops", "sre", r"site\s+reliability", "infra", "cloud")),
    ("management", "Product/Project Manager", (r"(product|project|program)\s+manager",)),
    ("other_tech", "Other Tech Role", ("tech", "engineer", "architect", "administrator", r"it\b")),
)

# Label when no family matches, and when the title is missing.
TITLE_OTHER = "Other"
TITLE_UNKNOWN = "Unknown"

# Seniority prefixes of the first three families, tried in order:
# (prefix, substrings, whitespace-separated tokens).
SENIORITY_PREFIXES: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("Senior", ("senior", "lead"), ("sr",)),
    ("Junior", ("junior",), ("jr",)),
    ("Principal", ("principal", "staff"), ()),
)

# Specialisations tried after the seniority prefixes, per family:
# (label, substring that must occur, substrings of which one must also occur).
TITLE_SPECIALISATIONS: dict[str, tuple[tuple[str, str, tuple[str, ...]], ...]] = {
    "software": (
        ("Frontend Engineer", "front", ("end", "developer")),
        ("Backend Engineer", "back", ("end", "developer")),
        ("Full Stack Engineer", "full", ("stack", "developer")),
    ),
    "data": (("Data Analyst", "analyst", ("analyst",)),),
    "ml": (("ML Research Scientist", "research", ("research",)),),
}

# Experience rules on the lower-cased description. Explicit year counts come
# first (the number is captured); then level words, each worth a fixed number of
# years; anything else is worth DEFAULT_EXPERIENCE_YEARS.
EXPERIENCE_YEAR_PATTERNS: tuple[str, ...] = (
    r"([0-9]+)\+?\s+years?\s+(?:of\s+)?experience",
    r"experience\s*:?\s*([0-9]+)\+?\s+years?",
)
EXPERIENCE_LEVELS: tuple[tuple[tuple[str, ...], int], ...] = (
    (("senior", "sr"), 5),
    (("junior", "jr", "entry[- ]level"), 1),
    (("intermediate", "mid[- ]level"), 3),
    (("principal", "staff", "architect"), 8),
    (("director", "vp", "head"), 10),
)
DEFAULT_EXPERIENCE_YEARS = 3
MISSING_EXPERIENCE_YEARS = 0

# Metro areas, tried in order on the lower-cased location after the remote check.
METRO_AREAS: tuple[tuple[str, str], ...] = (
    ("new york|nyc|brooklyn|manhattan|queens|bronx", "New York, NY"),
    ("san francisco|sf|bay area|oakland|berkeley", "San Francisco Bay Area, CA"),
    (r"los angeles|la\b|hollywood|santa monica|pasadena", "Los Angeles, CA"),
    ("seattle|bellevue|redmond|tacoma", "Seattle, WA"),
    ("boston|cambridge|somerville", "Boston, MA"),
    ("chicago", "Chicago, IL"),
    ("austin|texas", "Austin, TX"),
    (r"washington,?\s*d\.?c\.?|dc\b", "Washington, DC"),
)
REMOTE_PATTERN = "remote"
REMOTE_LABEL = "Remote"
LOCATION_UNKNOWN = "Unknown"
LOCATION_OTHER = "Other"
# Remote markers removed before locations are counted (case-sensitive).
REMOTE_MARKERS = r"\(Remote\)|\bRemote\b"
# A cleaned location is frequent when it occurs at least this many times.
FREQUENT_LOCATION_MIN_COUNT = 5

# Words after which the next token is taken as a technology name.
CONTEXT_CUES: tuple[str, ...] = (
    "code",
    "develop",
    "framework",
    "language",
    "library",
    "platform",
    "programming",
    "software",
    "system",
    "tech",
    "technology",
    "tools",
)

# Salary text marking an hourly rate, and the hours in a working year.
HOURLY_MARKERS: tuple[str, ...] = ("hour", "/hr")
HOURS_PER_YEAR = 2080

# Placeholder company sizes.
COMPANY_SIZES: tuple[str, ...] = ("Small", "Medium", "Large")

# Suffix appended to employer names of the listings API.
API_EMPLOYER_SUFFIX = " (U.S. Federal Government)"
# Characters of the qualification summary kept as the posting description.
API_SUMMARY_CHARS = 200
