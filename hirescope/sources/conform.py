"""Conform saved scraper output to the posting schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import schema

# Text that the scraper writes for a missing field.
MISSING_MARK = "N/A"


def conform_postings(scraped: DataFrame) -> DataFrame:
    """Rename scraper fields, turn exact 'N/A' into null and number the rows.

    ``title`` becomes ``job_title`` and ``summary`` becomes ``description``. The
    ``seq`` values are unique per output row, repeated rows included; they come
    from the row's position in its input split, so no shuffle is needed.
    """
    renamed = scraped.withColumnsRenamed({"title": "job_title", "summary": "description"})
    text_cols = [f.name for f in renamed.schema.fields if f.dataType.simpleString() == "string"]
    cleaned = renamed.withColumns({c: F.nullif(F.col(c), F.lit(MISSING_MARK)) for c in text_cols})
    with_seq = cleaned.withColumn("seq", F.monotonically_increasing_id())
    return with_seq.select(*schema.CONFORMED_COLUMNS)
