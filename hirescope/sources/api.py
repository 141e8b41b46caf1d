"""Postings from stored responses of the listings API.

Bodies are decoded against the declared nested schema with ``from_json``;
failed, malformed and empty responses simply produce no items. Everything is a
native expression, so this runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from hirescope import rules, schema
from hirescope.functions import tag_skills

OK_STATUS = 200


def _nonempty(c):
    return c.isNotNull() & (c != "")


def decoded_items(responses: DataFrame) -> DataFrame:
    """One row per listed item of every successful response: (page_id, position, d)."""
    # Whatever follows the object in a body spoils the list, or the field behind the body.
    wrapped = F.concat(F.lit('[{"body":'), F.col("body"), F.lit(',"end":1}]'))
    fields = StructType([StructField("body", schema.API_BODY), StructField("end", IntegerType())])
    parsed = F.from_json(wrapped, ArrayType(fields), {"mode": "PERMISSIVE"})
    body = F.when((F.size(parsed) == 1) & (F.get(parsed, 0).end == 1), F.get(parsed, 0).body)
    ok = responses.filter((F.col("status") == OK_STATUS) & F.col("body").isNotNull()).select(
        "page_id", body.alias("_b")
    )
    items = ok.select("page_id", F.posexplode(F.col("_b.SearchResult.SearchResultItems")).alias("position", "_item"))
    return items.select("page_id", F.col("position").cast("int"), F.col("_item.MatchedObjectDescriptor").alias("d"))


def flatten_api_postings(responses: DataFrame, terms: Sequence[str]) -> DataFrame:
    """One conformed posting per item of each successful response.

    Skills are tagged on the title, the whole qualification summary and the job
    summary before the description is cut to its first 200 characters.
    """
    d = F.col("d")
    place = F.get(d.PositionLocation, 0)
    pay = F.get(d.PositionRemuneration, 0)
    city, state = place.LocationCity, place.LocationState
    low, high = pay.MinimumRange, pay.MaximumRange
    qualification = d.QualificationSummary
    location = F.when(_nonempty(city) & _nonempty(state), F.concat(city, F.lit(", "), state))
    salary = F.when(
        _nonempty(low) & _nonempty(high),
        F.concat_ws(" ", F.concat(F.lit("$"), low, F.lit(" - $"), high), pay.RateIntervalCode),
    )
    description = F.when(
        _nonempty(qualification),
        F.concat(F.substring(qualification, 1, rules.API_SUMMARY_CHARS), F.lit("...")),
    )
    company = F.when(d.OrganizationName.isNotNull(), F.concat(d.OrganizationName, F.lit(rules.API_EMPLOYER_SUFFIX)))
    items = tag_skills(decoded_items(responses), [d.PositionTitle, qualification, d.UserArea.Details.JobSummary], terms)
    return items.select(
        "page_id",
        "position",
        d.PositionTitle.alias("job_title"),
        company.alias("company"),
        location.alias("location"),
        salary.alias("salary"),
        F.get(d.ApplyURI, 0).alias("url"),
        d.PublicationStartDate.alias("posted_date"),
        d.PositionID.alias("job_id"),
        description.alias("description"),
        "skills",
    )
