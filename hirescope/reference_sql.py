"""Reference SQL for DuckDB that states what each query returns.

Each constant is one query, written directly from the query's definition over
the tables registered as views under their own names (``raw_postings``,
``scraped_postings``, ``title_field``, ``skill_terms``). The tests run these
next to the Spark jobs and compare the results; they share no code with the
jobs, only the definitions.

DuckDB's regular expressions are RE2, whose ``\\s``, ``\\w`` and ``\\b`` are ASCII;
the jobs' rules are Unicode-aware, so the classes below spell out Unicode white
space and word characters, and word boundaries are written as explicit
neighbour tests.
"""

from __future__ import annotations

# Unicode white space, a word character and a non-word character.
WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
WC = r"[\p{L}\p{M}\p{Nd}\p{Pc}]"
NW = r"[^\p{L}\p{M}\p{Nd}\p{Pc}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _nt(col: str) -> str:
    tokens = ", ".join(
        "'" + t.replace("'", "''") + "'"
        for t in [
            "", "N/A", "NA", "n/a", "null", "NULL", "None", "NaN", "nan", "-NaN", "-nan",
            "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
        ]
    )
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END AS {col}"


def _word(pattern: str) -> str:
    """Regex for ``\\b(?:pattern)\\b`` as a search."""
    return f"(^|{NW})(?:{pattern})({NW}|$)"


LOADED = f"""
loaded AS (
  SELECT seq, {_nt('source')}, {_nt('job_title')}, {_nt('company')}, {_nt('location')}, {_nt('salary')},
         {_nt('description')}, {_nt('skills')}, {_nt('posted_date')}, {_nt('url')}, {_nt('job_id')}
  FROM raw_postings
)"""

DEDUPED = """
deduped AS (
  SELECT * FROM loaded
  QUALIFY row_number() OVER (PARTITION BY job_title, company, description ORDER BY seq) = 1
)"""

COMPLETE = """
complete AS (SELECT * FROM deduped WHERE job_title IS NOT NULL AND company IS NOT NULL)"""

_SR = f"regexp_matches(t, '(^|{WS})sr({WS}|$)')"
_JR = f"regexp_matches(t, '(^|{WS})jr({WS}|$)')"
TITLE_EXPR = f"""CASE
  WHEN job_title IS NULL OR job_title = '' THEN 'Unknown'
  WHEN regexp_matches(t, 'software{WS}+engineer|developer|programmer|swe({NW}|$)|front{WS}*end|back{WS}*end|full{WS}*stack') THEN CASE
    WHEN contains(t, 'senior') OR contains(t, 'lead') OR {_SR} THEN 'Senior Software Engineer'
    WHEN contains(t, 'junior') OR {_JR} THEN 'Junior Software Engineer'
    WHEN contains(t, 'principal') OR contains(t, 'staff') THEN 'Principal Software Engineer'
    WHEN contains(t, 'front') AND (contains(t, 'end') OR contains(t, 'developer')) THEN 'Frontend Engineer'
    WHEN contains(t, 'back') AND (contains(t, 'end') OR contains(t, 'developer')) THEN 'Backend Engineer'
    WHEN contains(t, 'full') AND (contains(t, 'stack') OR contains(t, 'developer')) THEN 'Full Stack Engineer'
    ELSE 'Software Engineer' END
  WHEN regexp_matches(t, 'data{WS}+scien|analyst') THEN CASE
    WHEN contains(t, 'senior') OR contains(t, 'lead') OR {_SR} THEN 'Senior Data Scientist'
    WHEN contains(t, 'junior') OR {_JR} THEN 'Junior Data Scientist'
    WHEN contains(t, 'principal') OR contains(t, 'staff') THEN 'Principal Data Scientist'
    WHEN contains(t, 'analyst') THEN 'Data Analyst'
    ELSE 'Data Scientist' END
  WHEN regexp_matches(t, 'machine{WS}+learning|ml{WS}+engineer|ai{WS}+engineer|deep{WS}+learning') THEN CASE
    WHEN contains(t, 'senior') OR contains(t, 'lead') OR {_SR} THEN 'Senior ML Engineer'
    WHEN contains(t, 'junior') OR {_JR} THEN 'Junior ML Engineer'
    WHEN contains(t, 'principal') OR contains(t, 'staff') THEN 'Principal ML Engineer'
    WHEN contains(t, 'research') THEN 'ML Research Scientist'
    ELSE 'ML Engineer' END
  WHEN regexp_matches(t, 'devops|sre|site{WS}+reliability|infra|cloud') THEN 'DevOps/Cloud Engineer'
  WHEN regexp_matches(t, '(product|project|program){WS}+manager') THEN 'Product/Project Manager'
  WHEN regexp_matches(t, 'tech|engineer|architect|administrator|it({NW}|$)') THEN 'Other Tech Role'
  ELSE 'Other' END"""

_Y1 = f"TRY_CAST(regexp_extract(d, '([0-9]+)\\+?{WS}+years?{WS}+(?:of{WS}+)?experience', 1) AS INTEGER)"
_Y2 = f"TRY_CAST(regexp_extract(d, 'experience{WS}*:?{WS}*([0-9]+)\\+?{WS}+years?', 1) AS INTEGER)"
EXPERIENCE_EXPR = f"""CASE
  WHEN description IS NULL OR description = '' THEN 0
  WHEN {_Y1} IS NOT NULL THEN {_Y1}
  WHEN {_Y2} IS NOT NULL THEN {_Y2}
  WHEN regexp_matches(d, '{_word("senior|sr")}') THEN 5
  WHEN regexp_matches(d, '{_word("junior|jr|entry[- ]level")}') THEN 1
  WHEN regexp_matches(d, '{_word("intermediate|mid[- ]level")}') THEN 3
  WHEN regexp_matches(d, '{_word("principal|staff|architect")}') THEN 8
  WHEN regexp_matches(d, '{_word("director|vp|head")}') THEN 10
  ELSE 3 END"""

_WHOLE_REMOTE = f"'(^|{NW})Remote({NW}|$)'"
# Whole-word removal consumes the neighbours it checks, so it runs twice to
# catch adjacent markers.
COUNT_KEY_EXPR = _strip(
    "regexp_replace(regexp_replace(regexp_replace(coalesce(location, 'Unknown'), '\\(Remote\\)', '', 'g'), "
    + _WHOLE_REMOTE + ", '\\1\\2', 'g'), " + _WHOLE_REMOTE + ", '\\1\\2', 'g')"
)

METRO_EXPR = f"""CASE
  WHEN v.location IS NULL THEN 'Unknown'
  WHEN regexp_matches(l, 'remote') THEN 'Remote'
  WHEN regexp_matches(l, 'new york|nyc|brooklyn|manhattan|queens|bronx') THEN 'New York, NY'
  WHEN regexp_matches(l, 'san francisco|sf|bay area|oakland|berkeley') THEN 'San Francisco Bay Area, CA'
  WHEN regexp_matches(l, 'los angeles|la({NW}|$)|hollywood|santa monica|pasadena') THEN 'Los Angeles, CA'
  WHEN regexp_matches(l, 'seattle|bellevue|redmond|tacoma') THEN 'Seattle, WA'
  WHEN regexp_matches(l, 'boston|cambridge|somerville') THEN 'Boston, MA'
  WHEN regexp_matches(l, 'chicago') THEN 'Chicago, IL'
  WHEN regexp_matches(l, 'austin|texas') THEN 'Austin, TX'
  WHEN regexp_matches(l, 'washington,?{WS}*d\\.?c\\.?|dc({NW}|$)') THEN 'Washington, DC'
  END"""



def _lit(text: str) -> str:
    """A SQL string literal holding ``text``."""
    return "'" + text.replace("'", "''") + "'"


_QUOTED = "'[^']*'|" + '"[^"]*"'
_LIST = rf"""^\[\s*(?:(?:{_QUOTED})\s*(?:,\s*(?:{_QUOTED})\s*)*,?\s*)?\]$"""
SKILLS_EXPR = f"""list_transform(CASE
  WHEN skills IS NULL THEN []::VARCHAR[]
  WHEN starts_with(skills, '[') THEN CASE
    WHEN regexp_matches(skills, {_lit(_LIST)})
    THEN list_transform(regexp_extract_all(skills, {_lit(_QUOTED)}), lambda q: substr(q, 2, length(q) - 2))
    ELSE []::VARCHAR[] END
  ELSE list_filter(list_transform(string_split(skills, ','), lambda p: {_strip('p')}), lambda p: p <> '')
  END, lambda s: lower(s))"""

SALARY_STAGE = """
salary_runs AS (
  SELECT *, replace(runs[1], ',', '') AS run_a, coalesce(replace(runs[2], ',', ''), replace(runs[1], ',', '')) AS run_b,
         contains(lower(salary), 'hour') OR contains(lower(salary), '/hr') AS hourly
  FROM (SELECT *, regexp_extract_all(salary, '[0-9,.]+') AS runs FROM complete)
),
salary_values AS (
  SELECT *,
    CASE WHEN regexp_full_match(run_a, '[0-9]+\\.?[0-9]*|\\.[0-9]+') AND regexp_full_match(run_b, '[0-9]+\\.?[0-9]*|\\.[0-9]+')
         THEN TRY_CAST(run_a AS DOUBLE) * CASE WHEN hourly THEN 2080.0 ELSE 1.0 END END AS sal_a,
    CASE WHEN regexp_full_match(run_a, '[0-9]+\\.?[0-9]*|\\.[0-9]+') AND regexp_full_match(run_b, '[0-9]+\\.?[0-9]*|\\.[0-9]+')
         THEN TRY_CAST(run_b AS DOUBLE) * CASE WHEN hourly THEN 2080.0 ELSE 1.0 END END AS sal_b
  FROM salary_runs
)"""

FREQUENT = f"""
frequent AS (
  SELECT location, count(*) AS n
  FROM (SELECT {COUNT_KEY_EXPR} AS location FROM complete)
  GROUP BY location HAVING count(*) >= 5
)"""

COMPANY_SIZE_EXPR = (
    "(['Small', 'Medium', 'Large'])[(('0x' || substr(md5('company_size:' || CAST(seq AS VARCHAR)), 1, 8))::BIGINT % 3) + 1]"
)

LOWERED = """
lowered AS (SELECT *, lower(job_title) AS t, lower(location) AS l, lower(description) AS d FROM salary_values)"""

PROCESSED = f"""
processed AS (
  SELECT v.seq, v.source, v.job_title, v.company, v.location, v.salary, v.description,
         {SKILLS_EXPR} AS skills, v.posted_date, v.url, v.job_id,
         {TITLE_EXPR} AS standardized_title,
         least(v.sal_a, v.sal_b) AS salary_low, (v.sal_a + v.sal_b) / 2.0 AS salary_avg,
         coalesce({METRO_EXPR}, CASE WHEN f.freq_location IS NOT NULL THEN v.location END, 'Other') AS standardized_location,
         {EXPERIENCE_EXPR} AS experience_years,
         CAST(len({SKILLS_EXPR}) AS INTEGER) AS skills_count,
         {COMPANY_SIZE_EXPR} AS company_size
  FROM lowered v LEFT JOIN (SELECT location AS freq_location FROM frequent) f ON v.location = f.freq_location
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_BASE = (LOADED, DEDUPED, COMPLETE)
_PROCESSED = (*_BASE, SALARY_STAGE, FREQUENT, LOWERED, PROCESSED)

READ_POSTINGS = _with(LOADED) + "SELECT * FROM loaded"
DEDUPE_POSTINGS = _with(LOADED, DEDUPED) + "SELECT * FROM deduped"
DROP_INCOMPLETE = _with(*_BASE) + "SELECT * FROM complete"
REWORDED_REPOSTS = _with(*_BASE) + r"""
SELECT seq, min(other) AS original_seq, arg_min(shared / (total - shared), other) AS similarity
FROM (
  SELECT a.seq, b.seq AS other, len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS total
  FROM (SELECT *, list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS words FROM complete) a
  JOIN (SELECT *, list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS words FROM complete) b
    ON a.company = b.company AND b.seq < a.seq
)
WHERE total > 0 AND 100 * shared >= 80 * (total - shared)
GROUP BY seq"""
FREQUENT_LOCATIONS = _with(*_BASE, FREQUENT) + "SELECT location, n FROM frequent"
PARSE_SALARIES = _with(*_BASE, SALARY_STAGE) + (
    "SELECT seq, salary, least(sal_a, sal_b) AS salary_low, (sal_a + sal_b) / 2.0 AS salary_avg FROM salary_values"
)
STANDARDIZE_TITLES = _with(*_BASE) + (
    f"SELECT seq, job_title, {TITLE_EXPR} AS standardized_title FROM (SELECT *, lower(job_title) AS t FROM complete)"
)
EXTRACT_EXPERIENCE = _with(*_BASE) + (
    f"SELECT seq, description, {EXPERIENCE_EXPR} AS experience_years FROM (SELECT *, lower(description) AS d FROM complete)"
)
STANDARDIZE_LOCATIONS = _with(*_PROCESSED) + "SELECT seq, location, standardized_location FROM processed"
DECODE_SKILLS = _with(*_BASE) + f"SELECT seq, {SKILLS_EXPR} AS skills FROM complete"
COUNT_SKILLS = _with(*_BASE) + f"SELECT seq, CAST(len({SKILLS_EXPR}) AS INTEGER) AS skills_count FROM complete"
ASSIGN_COMPANY_SIZE = _with(*_BASE) + f"SELECT seq, {COMPANY_SIZE_EXPR} AS company_size FROM complete"
PREPROCESS_POSTINGS = _with(*_PROCESSED) + "SELECT * FROM processed"
SALARIED = _with(*_PROCESSED) + (
    "SELECT seq, standardized_title, standardized_location, company_size, experience_years, skills_count, "
    "salary_low, salary_avg FROM processed WHERE salary_avg IS NOT NULL"
)
CLEANING_FUNNEL = _with(*_PROCESSED) + """
SELECT (SELECT count(*) FROM raw_postings) AS n_loaded, (SELECT count(*) FROM deduped) AS n_deduplicated,
       (SELECT count(*) FROM complete) AS n_complete,
       (SELECT count(*) FROM processed WHERE salary_avg IS NOT NULL) AS n_salaried"""



def _normalized(c: str) -> str:
    collapsed = _strip(f"regexp_replace({c}, '{WS}+', ' ', 'g')")
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE {collapsed} END AS {c}"


NORMALIZE_TEXT = (
    "SELECT seq, "
    + ", ".join(_normalized(c) for c in ("job_title", "company", "location", "description"))
    + " FROM raw_postings"
)

# ---------------------------------------------------------------- skills

_EXPLODED = """
exploded AS (SELECT seq, salary_avg, unnest(skills) AS skill FROM processed),
vocabulary AS (SELECT DISTINCT skill FROM exploded)"""

SKILL_VOCABULARY = _with(*_PROCESSED, _EXPLODED) + "SELECT skill FROM vocabulary"
SKILL_COUNTS = _with(*_PROCESSED, _EXPLODED) + "SELECT skill, count(*) AS n FROM exploded GROUP BY skill"
TOP_SKILLS = _with(*_PROCESSED, _EXPLODED) + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, skill) AS INTEGER) AS rank, skill, n
FROM (SELECT skill, count(*) AS n FROM exploded GROUP BY skill)
QUALIFY rank <= 20"""

_SHARE = """
share AS (
  SELECT skill, count(DISTINCT seq) AS n_postings,
         count(DISTINCT seq) / (SELECT count(*) FROM processed) AS share
  FROM exploded GROUP BY skill
)"""
SKILL_SHARE = _with(*_PROCESSED, _EXPLODED, _SHARE) + "SELECT * FROM share"

_FEATURE = "'skill_' || replace(skill, ' ', '_')"
_LABEL = (
    "array_to_string(list_transform(regexp_extract_all(replace(regexp_replace(feature, '^skill_', ''), '_', ' '), "
    "'\\p{L}+|\\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) "
    "ELSE r END), '')"
)
TOP_SKILL_SHARE = _with(*_PROCESSED, _EXPLODED, _SHARE) + f"""
SELECT rank, skill, share, {_LABEL} AS label FROM (
  SELECT CAST(row_number() OVER (ORDER BY share DESC, skill) AS INTEGER) AS rank, skill, share, {_FEATURE} AS feature
  FROM share
) WHERE rank <= 20"""

_FEATURES = f"""
features AS (SELECT {_FEATURE} AS feature, min(skill) AS skill FROM vocabulary GROUP BY 1)"""
SKILL_FLAGS = _with(*_PROCESSED, _EXPLODED, _FEATURES) + f"""
SELECT p.seq, f.skill, f.feature,
       CASE WHEN list_contains(list_transform(p.skills, lambda s: 'skill_' || replace(s, ' ', '_')), f.feature)
            THEN 1 ELSE 0 END AS flag
FROM processed p CROSS JOIN features f"""
LABEL_FEATURES = _with(*_PROCESSED, _EXPLODED, _FEATURES) + f"SELECT feature, {_LABEL} AS label FROM features"

SKILL_SALARY_PREMIUM = _with(*_PROCESSED, _EXPLODED) + """
, sal AS (SELECT seq, salary_avg, skills FROM processed WHERE salary_avg IS NOT NULL),
pairs AS (
  SELECT v.skill, s.salary_avg, list_contains(s.skills, v.skill) AS has
  FROM vocabulary v CROSS JOIN sal s
),
agg AS (
  SELECT skill, count(*) FILTER (WHERE has) AS n_with, avg(salary_avg) FILTER (WHERE has) AS mean_with,
         count(*) FILTER (WHERE NOT has) AS n_without, avg(salary_avg) FILTER (WHERE NOT has) AS mean_without
  FROM pairs GROUP BY skill
)
SELECT v.skill, coalesce(a.n_with, 0) AS n_with, a.mean_with, coalesce(a.n_without, (SELECT count(*) FROM sal)) AS n_without,
       coalesce(a.mean_without, (SELECT avg(salary_avg) FROM sal)) AS mean_without,
       a.mean_with - coalesce(a.mean_without, (SELECT avg(salary_avg) FROM sal)) AS premium
FROM vocabulary v LEFT JOIN agg a USING (skill)"""

# ---------------------------------------------------------------- fields

_ASSIGNED = """
assigned AS (SELECT p.*, tf.field FROM processed p JOIN title_field tf USING (standardized_title)),
sizes AS (SELECT field, count(*) AS n FROM assigned GROUP BY field),
field_share AS (
  SELECT s.field, v.skill,
         (SELECT count(*) FROM assigned a WHERE a.field = s.field AND list_contains(a.skills, v.skill)) AS n_postings,
         (SELECT count(*) FROM assigned a WHERE a.field = s.field AND list_contains(a.skills, v.skill)) / s.n AS share
  FROM sizes s CROSS JOIN vocabulary v
),
top_field AS (
  SELECT field, CAST(row_number() OVER (PARTITION BY field ORDER BY share DESC, skill) AS INTEGER) AS rank, skill, share
  FROM field_share QUALIFY rank <= 20
)"""
_FIELDS = (*_PROCESSED, _EXPLODED, _ASSIGNED)

ASSIGN_FIELDS = _with(*_FIELDS) + "SELECT seq, standardized_title, field FROM assigned"
FIELD_SIZES = _with(*_FIELDS) + "SELECT field, n FROM sizes"
FIELD_SKILL_SHARE = _with(*_FIELDS) + "SELECT field, skill, n_postings, share FROM field_share"
TOP_SKILLS_PER_FIELD = _with(*_FIELDS) + "SELECT field, rank, skill, share FROM top_field"
FIELD_SKILL_MATRIX = _with(*_FIELDS) + """
SELECT skill,
  max(CASE WHEN field = 'Software Engineering' THEN share END) AS software_engineering,
  max(CASE WHEN field = 'Data Science' THEN share END) AS data_science,
  max(CASE WHEN field = 'Machine Learning' THEN share END) AS machine_learning
FROM top_field WHERE rank <= 10 GROUP BY skill"""

# ---------------------------------------------------------------- salary statistics


def _box(source: str, group: str) -> str:
    """Box statistics of salary_avg per ``group`` over the rows of CTE ``source``."""
    return f"""
ranked AS (
  SELECT {group} AS g, salary_avg AS v,
         row_number() OVER (PARTITION BY {group} ORDER BY salary_avg) - 1 AS k,
         count(*) OVER (PARTITION BY {group}) AS n
  FROM {source} WHERE salary_avg IS NOT NULL
),
pos AS (SELECT DISTINCT g, n, 0.25 * (n - 1) AS p1, 0.5 * (n - 1) AS p2, 0.75 * (n - 1) AS p3 FROM ranked),
quart AS (
  SELECT pos.g, pos.n,
    max(CASE WHEN k = floor(p1) THEN v END) + (p1 - floor(p1)) * (max(CASE WHEN k = ceil(p1) THEN v END) - max(CASE WHEN k = floor(p1) THEN v END)) AS q1,
    max(CASE WHEN k = floor(p2) THEN v END) + (p2 - floor(p2)) * (max(CASE WHEN k = ceil(p2) THEN v END) - max(CASE WHEN k = floor(p2) THEN v END)) AS median,
    max(CASE WHEN k = floor(p3) THEN v END) + (p3 - floor(p3)) * (max(CASE WHEN k = ceil(p3) THEN v END) - max(CASE WHEN k = floor(p3) THEN v END)) AS q3
  FROM pos JOIN ranked r ON pos.g IS NOT DISTINCT FROM r.g GROUP BY pos.g, pos.n, p1, p2, p3
),
whisk AS (
  SELECT q.g, q.n, q.q1, q.median, q.q3,
    least(min(r.v) FILTER (WHERE r.v >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS whisker_low,
    greatest(max(r.v) FILTER (WHERE r.v <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS whisker_high
  FROM quart q JOIN ranked r ON q.g IS NOT DISTINCT FROM r.g GROUP BY q.g, q.n, q.q1, q.median, q.q3
),
box AS (
  SELECT w.g, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
         count(*) FILTER (WHERE r.v < w.whisker_low OR r.v > w.whisker_high) AS n_outliers
  FROM whisk w JOIN ranked r ON w.g IS NOT DISTINCT FROM r.g
  GROUP BY w.g, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high
)"""


_SALARIED_ROWS = """
salaried_rows AS (SELECT * FROM processed WHERE salary_avg IS NOT NULL)"""


def _box_query(group: str, out_name: str, source: str = "salaried_rows", extra=()) -> str:
    return _with(*_PROCESSED, _SALARIED_ROWS, *extra, _box(source, group)) + (
        f"SELECT g AS {out_name}, n, q1, median, q3, whisker_low, whisker_high, n_outliers FROM box"
    )


SALARY_BOX_BY_TITLE = _box_query("standardized_title", "standardized_title")
SALARY_BOX_BY_LOCATION = _box_query("standardized_location", "standardized_location")
SALARY_BOX_BY_COMPANY_SIZE = _box_query("company_size", "company_size")
FIELD_SALARY_BOX = _box_query(
    "field", "field", "assigned_salaried",
    ("""
assigned_salaried AS (SELECT s.*, tf.field FROM salaried_rows s JOIN title_field tf USING (standardized_title))""",),
)

SALARY_OUTLIERS = _with(*_PROCESSED, _SALARIED_ROWS) + f"""
, title_box AS ({'WITH' + _box('salaried_rows', 'standardized_title')} SELECT g, whisker_low, whisker_high FROM box),
location_box AS ({'WITH' + _box('salaried_rows', 'standardized_location')} SELECT g, whisker_low, whisker_high FROM box)
SELECT 'title' AS dimension, s.standardized_title AS grp, s.seq, s.salary_avg, b.whisker_low, b.whisker_high
FROM salaried_rows s JOIN title_box b ON s.standardized_title = b.g
WHERE s.salary_avg < b.whisker_low OR s.salary_avg > b.whisker_high
UNION ALL
SELECT 'location', s.standardized_location, s.seq, s.salary_avg, b.whisker_low, b.whisker_high
FROM salaried_rows s JOIN location_box b ON s.standardized_location = b.g
WHERE s.salary_avg < b.whisker_low OR s.salary_avg > b.whisker_high"""


def _trend(x: str) -> str:
    return _with(*_PROCESSED, _SALARIED_ROWS) + f"""
SELECT count(*) AS n, regr_slope(salary_avg, CAST({x} AS DOUBLE)) AS slope,
       regr_intercept(salary_avg, CAST({x} AS DOUBLE)) AS intercept
FROM salaried_rows WHERE {x} IS NOT NULL"""


SALARY_TREND_EXPERIENCE = _trend("experience_years")
SALARY_TREND_SKILLS = _trend("skills_count")


def _band(x: str) -> str:
    return f"""
SELECT '{x}' AS variable, x, fit,
  CASE WHEN n >= 3 AND sxx > 0 THEN fit - 1.96 * sqrt(sse / (n - 2)) * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) END AS low,
  CASE WHEN n >= 3 AND sxx > 0 THEN fit + 1.96 * sqrt(sse / (n - 2)) * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) END AS high
FROM (
  SELECT d.x, st.n, st.mx, st.sxx, st.sse,
         CASE WHEN st.sxx > 0 THEN (st.my - st.sxy / st.sxx * st.mx) + st.sxy / st.sxx * d.x END AS fit
  FROM (SELECT DISTINCT CAST({x} AS INTEGER) AS x FROM salaried_rows WHERE {x} IS NOT NULL) d,
  (SELECT n, mx, my, sxx, sxy,
          (SELECT sum(power(salary_avg - ((my - sxy / sxx * mx) + sxy / sxx * {x}), 2))
           FROM salaried_rows WHERE {x} IS NOT NULL) AS sse
   FROM (SELECT count(*) AS n, avg({x}) AS mx, avg(salary_avg) AS my,
                sum(({x} - m.ax) * ({x} - m.ax)) AS sxx, sum(({x} - m.ax) * (salary_avg - m.ay)) AS sxy
         FROM salaried_rows, (SELECT avg({x}) AS ax, avg(salary_avg) AS ay FROM salaried_rows WHERE {x} IS NOT NULL) m
         WHERE {x} IS NOT NULL)) st
)"""


SALARY_TREND_BAND = _with(*_PROCESSED, _SALARIED_ROWS) + _band("experience_years") + "\nUNION ALL\n" + _band("skills_count")

# ---------------------------------------------------------------- summaries

DATASET_SUMMARY = _with(*_PROCESSED) + """
SELECT count(*) AS n_postings, count(DISTINCT standardized_title) AS n_titles,
       CASE WHEN count(*) > 0 THEN 100.0 * count(salary_avg) / count(*) END AS pct_salaried,
       avg(skills_count) AS mean_skills_count
FROM processed"""


def _top(col: str, k: int) -> str:
    return _with(*_PROCESSED) + f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, {col}) AS INTEGER) AS rank, {col}, n
FROM (SELECT {col}, count(*) AS n FROM processed GROUP BY {col})
QUALIFY rank <= {k}"""


TOP_TITLES = _top("standardized_title", 5)
TOP_LOCATIONS = _top("standardized_location", 5)

SALARY_SAMPLE = _with(LOADED) + """
SELECT CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS rank, seq, job_title, company, salary
FROM loaded WHERE salary IS NOT NULL QUALIFY rank <= 10"""

COUNT_BY_SOURCE = "SELECT source, count(*) AS n FROM scraped_postings GROUP BY source"
_STATED = "salary IS NOT NULL AND salary <> '' AND salary <> 'N/A'"
SALARY_COVERAGE = f"""
SELECT count(*) AS n_total, count(*) FILTER (WHERE {_STATED}) AS n_with_salary,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {_STATED}) / count(*) END AS pct_with_salary
FROM scraped_postings"""
WITH_SALARY_TEXT = f"SELECT * FROM scraped_postings WHERE {_STATED}"

# ---------------------------------------------------------------- skill tagging

_TEXT = f"""
texts AS (
  SELECT seq, CASE WHEN concat_ws(' ', job_title, description) IN ('', 'N/A') THEN NULL
                   ELSE lower(concat_ws(' ', job_title, description)) END AS text
  FROM raw_postings
)"""
_TOKEN = f"{WC}+(?:[-./]{WC}+)*[+#]*|[^\\t\\n\\x{{0B}}\\f\\r\\x{{85}}\\p{{Z}}\\p{{L}}\\p{{M}}\\p{{Nd}}\\p{{Pc}}]"
_CUES = "['code', 'develop', 'framework', 'language', 'library', 'platform', 'programming', 'software', 'system', 'tech', 'technology', 'tools']"
_DICT = f"""
dict AS (
  SELECT t.seq, list_sort(list_distinct(list(st.term) FILTER (WHERE st.term IS NOT NULL))) AS skills
  FROM texts t LEFT JOIN skill_terms st
    ON t.text IS NOT NULL AND contains(t.text, st.term)
   AND regexp_matches(t.text, '(^|' || CASE WHEN regexp_matches(left(st.term, 1), '^{WC}') THEN '{NW}' ELSE '{WC}' END || ')'
       || regexp_escape(st.term) || '(' || CASE WHEN regexp_matches(right(st.term, 1), '^{WC}') THEN '{NW}|$' ELSE '{WC}' END || ')')
  GROUP BY t.seq
)"""
_CONTEXT = f"""
ctx AS (
  SELECT seq, list_sort(list_distinct(list_filter(
           list_transform(range(1, len(tok)), lambda i: CASE WHEN list_contains({_CUES}, tok[i]) THEN tok[i + 1] END),
           lambda x: x IS NOT NULL))) AS terms
  FROM (SELECT seq, coalesce(regexp_extract_all(text, '{_TOKEN}'), []::VARCHAR[]) AS tok FROM texts)
)"""
TAG_DICTIONARY_SKILLS = _with(_TEXT, _DICT) + "SELECT seq, coalesce(skills, []::VARCHAR[]) AS skills FROM dict"
TAG_CONTEXT_TERMS = _with(_TEXT, _CONTEXT) + "SELECT seq, coalesce(terms, []::VARCHAR[]) AS terms FROM ctx"
EXTRACT_SKILLS = _with(_TEXT, _DICT, _CONTEXT) + """
SELECT seq, list_sort(list_distinct(list_concat(coalesce(d.skills, []::VARCHAR[]), coalesce(c.terms, []::VARCHAR[])))) AS skills
FROM dict d JOIN ctx c USING (seq)"""

COMPANY_REPOST_RATE = _with(LOADED) + """
SELECT company, count(*) AS n_rows, count(*) - count(DISTINCT (job_title, company, description)) AS n_reposts,
       (count(*) - count(DISTINCT (job_title, company, description))) / count(*) AS repost_share
FROM (SELECT job_title, company, description FROM loaded)
GROUP BY company"""

# ---------------------------------------------------------------- model input

_MODEL_ROWS = """
features AS (
  SELECT seq, salary_avg, standardized_title, standardized_location, company_size, experience_years, skills_count, skills
  FROM processed WHERE salary_avg IS NOT NULL
),
split AS (
  SELECT *, ('0x' || substr(md5('split:' || CAST(seq AS VARCHAR)), 1, 8))::BIGINT % 10000 < 2000 AS is_test FROM features
),
imputed AS (
  SELECT seq, is_test, coalesce(standardized_title, 'missing') AS standardized_title,
         coalesce(standardized_location, 'missing') AS standardized_location, coalesce(company_size, 'missing') AS company_size,
         experience_years, skills_count
  FROM split
),
medians AS (
  SELECT CAST(median(experience_years) AS DOUBLE) AS m_exp, CAST(median(skills_count) AS DOUBLE) AS m_sk
  FROM split WHERE NOT is_test
),
filled AS (
  SELECT s.seq, s.is_test, coalesce(CAST(s.experience_years AS DOUBLE), m.m_exp) AS experience_years,
         coalesce(CAST(s.skills_count AS DOUBLE), m.m_sk) AS skills_count
  FROM split s, medians m
),
moments AS (
  SELECT avg(experience_years) AS mu_exp, stddev_pop(experience_years) AS sd_exp,
         avg(skills_count) AS mu_sk, stddev_pop(skills_count) AS sd_sk
  FROM filled WHERE NOT is_test
)"""
_MODEL = (*_PROCESSED, _MODEL_ROWS)

SELECT_FEATURES = _with(*_MODEL) + "SELECT * FROM features"
SPLIT_TRAIN_TEST = _with(*_MODEL) + "SELECT seq, is_test FROM split"
IMPUTE_CATEGORIES = _with(*_MODEL) + "SELECT seq, standardized_title, standardized_location, company_size FROM imputed"
IMPUTE_MEDIANS = _with(*_MODEL) + "SELECT seq, experience_years, skills_count FROM filled"
STANDARDIZE_NUMERIC = _with(*_MODEL) + """
SELECT f.seq,
       CASE WHEN m.sd_exp > 0 THEN (f.experience_years - m.mu_exp) / m.sd_exp ELSE f.experience_years - m.mu_exp END AS experience_years_z,
       CASE WHEN m.sd_sk > 0 THEN (f.skills_count - m.mu_sk) / m.sd_sk ELSE f.skills_count - m.mu_sk END AS skills_count_z
FROM filled f, moments m"""
ONE_HOT = _with(*_MODEL) + " UNION ALL ".join(
    f"""
SELECT i.seq, '{c}' AS "column", CASE WHEN t.v IS NOT NULL THEN '{c}_' || i.{c} END AS feature
FROM imputed i LEFT JOIN (SELECT DISTINCT {c} AS v FROM imputed WHERE NOT is_test) t ON i.{c} = t.v"""
    for c in ("standardized_title", "standardized_location", "company_size")
)

ASSEMBLE_FEATURES = _with(*_PROCESSED, _EXPLODED, _MODEL_ROWS) + """
, layout AS (
  SELECT feature, CAST(row_number() OVER (ORDER BY grp, name) - 1 AS INTEGER) AS position FROM (
    SELECT 0 AS grp, '' AS name, 'experience_years_z' AS feature
    UNION ALL SELECT 1, '', 'skills_count_z'
    UNION ALL SELECT DISTINCT 2, standardized_title, 'standardized_title_' || standardized_title FROM imputed WHERE NOT is_test
    UNION ALL SELECT DISTINCT 3, standardized_location, 'standardized_location_' || standardized_location FROM imputed WHERE NOT is_test
    UNION ALL SELECT DISTINCT 4, company_size, 'company_size_' || company_size FROM imputed WHERE NOT is_test
    UNION ALL SELECT DISTINCT 5, 'skill_' || replace(skill, ' ', '_'), 'skill_' || replace(skill, ' ', '_') FROM vocabulary
  )
),
z AS (
  SELECT f.seq,
         CASE WHEN m.sd_exp > 0 THEN (f.experience_years - m.mu_exp) / m.sd_exp ELSE f.experience_years - m.mu_exp END AS ez,
         CASE WHEN m.sd_sk > 0 THEN (f.skills_count - m.mu_sk) / m.sd_sk ELSE f.skills_count - m.mu_sk END AS sz
  FROM filled f, moments m
),
entries AS (
  SELECT seq, 'experience_years_z' AS feature, ez AS value FROM z WHERE ez <> 0
  UNION ALL SELECT seq, 'skills_count_z', sz FROM z WHERE sz <> 0
  UNION ALL SELECT seq, 'standardized_title_' || standardized_title, 1.0 FROM imputed
  UNION ALL SELECT seq, 'standardized_location_' || standardized_location, 1.0 FROM imputed
  UNION ALL SELECT seq, 'company_size_' || company_size, 1.0 FROM imputed
  UNION ALL SELECT DISTINCT seq, 'skill_' || replace(s, ' ', '_'), 1.0 FROM (SELECT seq, unnest(skills) AS s FROM features)
)
SELECT e.seq, l.position, e.feature, e.value FROM entries e JOIN layout l USING (feature)"""

_API_ITEMS = f"""
api_items AS (
  SELECT page_id, CAST(pos AS INTEGER) AS position, json_extract(items, '$[' || pos || '].MatchedObjectDescriptor') AS d
  FROM (
    SELECT page_id, items, unnest(generate_series(0, CAST(json_array_length(items) AS BIGINT) - 1)) AS pos
    FROM (
      SELECT page_id, json_extract(body, '$.SearchResult.SearchResultItems') AS items
      FROM api_responses WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    ) WHERE items IS NOT NULL AND json_type(items) = 'ARRAY'
  )
),
api_fields AS (
  SELECT page_id, position, page_id * 1000000 + position AS key,
         json_extract_string(d, '$.PositionTitle') AS title, json_extract_string(d, '$.OrganizationName') AS org,
         json_extract_string(d, '$.PositionID') AS pid, json_extract_string(d, '$.PublicationStartDate') AS published,
         json_extract_string(d, '$.QualificationSummary') AS qual, json_extract_string(d, '$.ApplyURI[0]') AS uri,
         json_extract_string(d, '$.PositionLocation[0].LocationCity') AS city,
         json_extract_string(d, '$.PositionLocation[0].LocationState') AS state,
         json_extract_string(d, '$.PositionRemuneration[0].MinimumRange') AS lo,
         json_extract_string(d, '$.PositionRemuneration[0].MaximumRange') AS hi,
         json_extract_string(d, '$.PositionRemuneration[0].RateIntervalCode') AS rate,
         json_extract_string(d, '$.UserArea.Details.JobSummary') AS job_summary
  FROM api_items
),
texts AS (
  SELECT key AS seq, CASE WHEN concat_ws(' ', title, qual, job_summary) IN ('', 'N/A') THEN NULL
                          ELSE lower(concat_ws(' ', title, qual, job_summary)) END AS text
  FROM api_fields
)"""
FLATTEN_API_POSTINGS = _with(_API_ITEMS, _DICT, _CONTEXT) + """
SELECT f.page_id, f.position, f.title AS job_title,
       CASE WHEN f.org IS NOT NULL THEN f.org || ' (U.S. Federal Government)' END AS company,
       CASE WHEN coalesce(f.city, '') <> '' AND coalesce(f.state, '') <> '' THEN f.city || ', ' || f.state END AS location,
       CASE WHEN coalesce(f.lo, '') <> '' AND coalesce(f.hi, '') <> '' THEN concat_ws(' ', '$' || f.lo || ' - $' || f.hi, f.rate) END AS salary,
       f.uri AS url, f.published AS posted_date, f.pid AS job_id,
       CASE WHEN coalesce(f.qual, '') <> '' THEN substr(f.qual, 1, 200) || '...' END AS description,
       list_sort(list_distinct(list_concat(coalesce(d.skills, []::VARCHAR[]), coalesce(c.terms, []::VARCHAR[])))) AS skills
FROM api_fields f JOIN dict d ON d.seq = f.key JOIN ctx c ON c.seq = f.key"""

TITLE_EXPERIENCE_PROFILE = _with(*_PROCESSED) + """
SELECT standardized_title, count(*) AS n, CAST(median(experience_years) AS DOUBLE) AS median_experience,
       count(*) FILTER (WHERE experience_years > 5) / count(*) AS share_over_five
FROM processed GROUP BY standardized_title"""
SALARY_BY_SOURCE = _box_query("source", "source")

LOCATION_SALARY_PREMIUM = _with(*_PROCESSED, _SALARIED_ROWS) + """
SELECT standardized_location, count(*) AS n, avg(salary_avg) AS mean_salary,
       (SELECT avg(salary_avg) FROM salaried_rows) AS overall_mean,
       avg(salary_avg) - (SELECT avg(salary_avg) FROM salaried_rows) AS premium
FROM salaried_rows GROUP BY standardized_location"""

# Query name to its reference SQL.
BY_QUERY = {
    "read_postings": READ_POSTINGS,
    "dedupe_postings": DEDUPE_POSTINGS,
    "drop_incomplete": DROP_INCOMPLETE,
    "reworded_reposts": REWORDED_REPOSTS,
    "cleaning_funnel": CLEANING_FUNNEL,
    "parse_salaries": PARSE_SALARIES,
    "standardize_titles": STANDARDIZE_TITLES,
    "extract_experience": EXTRACT_EXPERIENCE,
    "frequent_locations": FREQUENT_LOCATIONS,
    "standardize_locations": STANDARDIZE_LOCATIONS,
    "normalize_text": NORMALIZE_TEXT,
    "decode_skills": DECODE_SKILLS,
    "count_skills": COUNT_SKILLS,
    "assign_company_size": ASSIGN_COMPANY_SIZE,
    "preprocess_postings": PREPROCESS_POSTINGS,
    "salaried": SALARIED,
    "skill_vocabulary": SKILL_VOCABULARY,
    "skill_flags": SKILL_FLAGS,
    "label_features": LABEL_FEATURES,
    "skill_counts": SKILL_COUNTS,
    "top_skills": TOP_SKILLS,
    "skill_share": SKILL_SHARE,
    "top_skill_share": TOP_SKILL_SHARE,
    "skill_salary_premium": SKILL_SALARY_PREMIUM,
    "assign_fields": ASSIGN_FIELDS,
    "field_sizes": FIELD_SIZES,
    "field_skill_share": FIELD_SKILL_SHARE,
    "top_skills_per_field": TOP_SKILLS_PER_FIELD,
    "field_skill_matrix": FIELD_SKILL_MATRIX,
    "field_salary_box": FIELD_SALARY_BOX,
    "salary_box_by_title": SALARY_BOX_BY_TITLE,
    "salary_box_by_location": SALARY_BOX_BY_LOCATION,
    "salary_outliers": SALARY_OUTLIERS,
    "salary_trend_experience": SALARY_TREND_EXPERIENCE,
    "salary_trend_skills": SALARY_TREND_SKILLS,
    "salary_trend_band": SALARY_TREND_BAND,
    "dataset_summary": DATASET_SUMMARY,
    "top_titles": TOP_TITLES,
    "top_locations": TOP_LOCATIONS,
    "salary_sample": SALARY_SAMPLE,
    "count_by_source": COUNT_BY_SOURCE,
    "salary_coverage": SALARY_COVERAGE,
    "with_salary_text": WITH_SALARY_TEXT,
    "tag_dictionary_skills": TAG_DICTIONARY_SKILLS,
    "tag_context_terms": TAG_CONTEXT_TERMS,
    "extract_skills": EXTRACT_SKILLS,
    "company_repost_rate": COMPANY_REPOST_RATE,
    "select_features": SELECT_FEATURES,
    "split_train_test": SPLIT_TRAIN_TEST,
    "impute_categories": IMPUTE_CATEGORIES,
    "impute_medians": IMPUTE_MEDIANS,
    "standardize_numeric": STANDARDIZE_NUMERIC,
    "one_hot": ONE_HOT,
    "salary_box_by_company_size": SALARY_BOX_BY_COMPANY_SIZE,
    "assemble_features": ASSEMBLE_FEATURES,
    "flatten_api_postings": FLATTEN_API_POSTINGS,
    "title_experience_profile": TITLE_EXPERIENCE_PROFILE,
    "salary_by_source": SALARY_BY_SOURCE,
    "location_salary_premium": LOCATION_SALARY_PREMIUM,
}
