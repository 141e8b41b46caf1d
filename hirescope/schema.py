"""Declared schemas of the posting tables.

Types are never inferred: every reader passes one of these, so a file with an
unexpected column layout fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_S = StringType()

# Postings as the collect job writes them and the clean job reads them.
RAW_POSTINGS = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("source", _S),
        StructField("job_title", _S),
        StructField("company", _S),
        StructField("location", _S),
        StructField("salary", _S),
        StructField("description", _S),
        StructField("skills", _S),
        StructField("posted_date", _S),
        StructField("url", _S),
        StructField("job_id", _S),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_POSTINGS.fields]

# Saved scraper output, one row per posting, before conforming.
SCRAPED_POSTINGS = StructType(
    [
        StructField("source", _S),
        StructField("title", _S),
        StructField("company", _S),
        StructField("location", _S),
        StructField("skills", ArrayType(_S)),
        StructField("salary", _S),
        StructField("url", _S),
        StructField("posted_date", _S),
        StructField("job_id", _S),
        StructField("summary", _S),
    ]
)

# Conformed postings: the raw layout with skills as an array.
CONFORMED_POSTINGS = StructType(
    [f if f.name != "skills" else StructField("skills", ArrayType(_S)) for f in RAW_POSTINGS.fields]
)
CONFORMED_COLUMNS = [f.name for f in CONFORMED_POSTINGS.fields]

# Columns the clean job adds to each posting.
DERIVED_COLUMNS = StructType(
    [
        StructField("standardized_title", _S),
        StructField("salary_low", DoubleType()),
        StructField("salary_avg", DoubleType()),
        StructField("standardized_location", _S),
        StructField("experience_years", IntegerType()),
        StructField("skills_count", IntegerType()),
        StructField("company_size", _S),
    ]
)
PROCESSED_COLUMNS = CONFORMED_COLUMNS + [f.name for f in DERIVED_COLUMNS.fields]

BOARD_PAGES = StructType(
    [
        StructField("page_id", LongType(), False),
        StructField("url", _S),
        StructField("fetched_at", TimestampType()),
        StructField("html", _S),
    ]
)

API_RESPONSES = StructType(
    [
        StructField("page_id", LongType(), False),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", _S),
    ]
)

# The part of a listings API response body that the collect job reads.
API_BODY = StructType(
    [
        StructField(
            "SearchResult",
            StructType(
                [
                    StructField(
                        "SearchResultItems",
                        ArrayType(
                            StructType(
                                [
                                    StructField(
                                        "MatchedObjectDescriptor",
                                        StructType(
                                            [
                                                StructField("PositionID", _S),
                                                StructField("PositionTitle", _S),
                                                StructField("OrganizationName", _S),
                                                StructField("PublicationStartDate", _S),
                                                StructField("QualificationSummary", _S),
                                                StructField("ApplyURI", ArrayType(_S)),
                                                StructField(
                                                    "PositionLocation",
                                                    ArrayType(
                                                        StructType(
                                                            [
                                                                StructField("LocationCity", _S),
                                                                StructField("LocationState", _S),
                                                            ]
                                                        )
                                                    ),
                                                ),
                                                StructField(
                                                    "PositionRemuneration",
                                                    ArrayType(
                                                        StructType(
                                                            [
                                                                StructField("MinimumRange", _S),
                                                                StructField("MaximumRange", _S),
                                                                StructField("RateIntervalCode", _S),
                                                            ]
                                                        )
                                                    ),
                                                ),
                                                StructField(
                                                    "UserArea",
                                                    StructType(
                                                        [
                                                            StructField(
                                                                "Details",
                                                                StructType([StructField("JobSummary", _S)]),
                                                            )
                                                        ]
                                                    ),
                                                ),
                                            ]
                                        ),
                                    )
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)

# Fields of one extracted posting, shared by board cards and API items.
EXTRACTED_FIELDS = [
    "job_title",
    "company",
    "location",
    "salary",
    "description",
    "skills",
    "posted_date",
    "url",
    "job_id",
]

# Columns of the collect job's output, in order.
INGESTED_COLUMNS = ["seq", "source", "page_id", "position"] + EXTRACTED_FIELDS

IMPORTANCES = StructType(
    [
        StructField("model", _S),
        StructField("feature", _S),
        StructField("importance", DoubleType()),
    ]
)
