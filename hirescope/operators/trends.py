"""Postings over time: calendar dates of relative texts, and skill demand by month.

Days and months are those of UTC, whatever the session's time zone: they are worked out from
the seconds since 1970, which have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.text import strip_space
from hirescope.operators.common import scalar


def utc_date(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def posting_dates(fetched: DataFrame) -> DataFrame:
    """Add ``posted_on`` and ``or_earlier`` to postings with ``posted_date`` and ``fetched_at``.

    'Today', 'Just posted' and 'N days ago' count from the day of the fetch; 'N+ days ago' gives
    the latest day that it can mean and sets ``or_earlier``. A text that begins with a date gives
    that date. Case, outer white space and a leading 'Posted ' don't matter. Anything else, and
    a day before year 1, gives null.
    """
    text = F.regexp_replace(F.lower(strip_space(F.col("posted_date"))), "^posted ", "")
    back = F.regexp_extract(text, r"^(?:([0-9]+) days? ago|([0-9]+)\+ days ago)$", 0)
    days = F.regexp_extract(back, "^0*([0-9]{1,7})[ +]", 1).try_cast("int")
    day = utc_date(F.col("fetched_at"))
    stated = F.regexp_extract(text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")
    posted = F.when(text.isin("today", "just posted"), day).when(back != "", F.date_sub(day, days)).otherwise(stated)
    dated = fetched.withColumn("posted_on", F.when(posted >= F.lit("0001-01-01").cast("date"), posted))
    return dated.withColumn("or_earlier", F.when(F.col("posted_on").isNotNull(), F.contains(back, F.lit("+"))))


def skill_demand_by_month(fetched: DataFrame) -> DataFrame:
    """Share of each month's postings that list each skill, for every month with postings.

    ``fetched`` has ``skills`` and ``fetched_at``. A skill that a month lacks has share 0 there.
    ``previous_share`` is the share in the calendar month before, or null when that month has no
    postings.
    """
    postings = fetched.select(F.trunc(utc_date(F.col("fetched_at")), "month").alias("month"), "skills")
    totals = postings.groupBy("month").agg(F.count(F.lit(1)).alias("total"))
    # One short array holds all months, so each skill meets them without a join.
    months = scalar(totals.select(F.collect_list(F.struct("month", "total"))))
    listed = postings.select("month", F.explode(F.array_distinct("skills")).alias("skill"))
    listed = listed.groupBy("month", "skill").agg(F.count(F.lit(1)).alias("n"))
    grid = listed.select("skill").distinct().select("skill", F.explode(months).alias("m")).select("skill", "m.*")
    n = F.coalesce("n", F.lit(0)).cast("long")
    shares = grid.join(listed, ["month", "skill"], "left").select(
        "month", "skill", n.alias("n_postings"), (n / F.col("total")).alias("share")
    )
    before = Window.partitionBy("skill").orderBy("month")
    follows = F.add_months(F.lag("month").over(before), 1) == F.col("month")
    return shares.withColumn("previous_share", F.when(follows, F.lag("share").over(before)))
