"""Posting dates and monthly skill demand on made-up postings, in any session time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from hirescope.operators.trends import posting_dates, skill_demand_by_month

FETCHED = dt.datetime(2025, 3, 1, 0, 30, tzinfo=dt.timezone.utc)
DATES = [
    ("Today", "2025-03-01", False),
    ("  just POSTED \n", "2025-03-01", False),
    ("Posted 3 days ago", "2025-02-26", False),
    ("1 day ago", "2025-02-28", False),
    ("30+ days ago", "2025-01-30", True),
    ("0 days ago", "2025-03-01", False),
    ("2024-02-29T10:00", "2024-02-29", False),
    ("posted 2024-12-31", "2024-12-31", False),
    ("2025-02-30", None, None),
    ("0000-12-31", None, None),
    ("999999 days ago", None, None),
    ("99999999999999999999+ days ago", None, None),
    ("٣ days ago", None, None),
    ("3 days", None, None),
    ("yesterday", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.fixture(params=["UTC", "Pacific/Auckland", "America/Los_Angeles"])
def any_zone(spark, request):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_posting_dates(spark, any_zone):
    rows = [(k, text, FETCHED) for k, (text, *_) in enumerate(DATES)]
    found = posting_dates(spark.createDataFrame(rows, "i int, posted_date string, fetched_at timestamp")).collect()
    for r in found:
        assert (r.posted_date, r.posted_on and str(r.posted_on), r.or_earlier) == DATES[r.i]


def test_months_without_postings_break_the_look_back(spark, any_zone):
    day = lambda month, day=1, hour=0: dt.datetime(2025, month, day, hour, 15, tzinfo=dt.timezone.utc)
    rows = [
        (day(1), ["sql", "sql", "go"]),
        (day(1, 31, 23), []),
        (day(2), ["sql"]),
        (day(4), ["rust"]),
        (day(4), None),
    ]
    found = skill_demand_by_month(spark.createDataFrame(rows, "fetched_at timestamp, skills array<string>")).collect()
    got = {(r.month.month, r.skill): (r.n_postings, r.share, r.previous_share) for r in found}
    assert all(r.month.day == 1 for r in found)
    assert got == {
        (1, "sql"): (1, 0.5, None), (1, "go"): (1, 0.5, None), (1, "rust"): (0, 0.0, None),
        (2, "sql"): (1, 1.0, 0.5), (2, "go"): (0, 0.0, 0.5), (2, "rust"): (0, 0.0, 0.0),
        (4, "sql"): (0, 0.0, None), (4, "go"): (0, 0.0, None), (4, "rust"): (1, 0.5, None),
    }
