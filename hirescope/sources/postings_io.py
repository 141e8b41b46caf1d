"""Reading and writing posting files: CSV with header, JSON Lines and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hirescope import schema
from hirescope.operators.cleaning import null_tokens

# CSV options that keep quoted newlines and doubled quotes inside one field.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
SKILL_SEPARATOR = ", "


def read_postings(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema_: StructType = schema.RAW_POSTINGS,
) -> DataFrame:
    """Load a posting file with a declared schema; null tokens become null.

    ``fmt`` is 'parquet', 'csv' or 'json'. CSV is read with header, multi-line
    quoted fields and doubled quotes. Matching of null tokens is exact, so ' N/A'
    stays as it is.
    """
    reader = spark.read.schema(schema_)
    if fmt == "csv":
        df = reader.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        df = reader.json(path)
    else:
        df = reader.parquet(path)
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema_.fields])
    return null_tokens(df)


def _csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, ArrayType):
            cols.append(F.array_join(F.col(f.name), SKILL_SEPARATOR).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_postings_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write postings as CSV with header; array columns are joined by ', '.

    Fields holding separators, quotes or newlines are quoted, quotes doubled;
    leading and trailing white space is kept.
    Null is written as an empty unquoted field and '' as '""', so both survive a
    round trip. An empty input still writes a header.
    """
    (
        _csv_ready(df)
        .write.mode(mode)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


# Reader setting for unquoted empty fields: a value no cell holds, so that only
# those fields (written for null) read as null while a quoted "" reads as ''.
_UNQUOTED_EMPTY = "\u0000"


def read_postings_csv(spark: SparkSession, path: str, schema_: StructType) -> DataFrame:
    """Read a CSV written by ``write_postings_csv`` exactly as it was written."""
    return (
        spark.read.schema(schema_)
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .csv(path)
    )


def write_postings_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write postings as JSON Lines: one object per posting, nulls written as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_postings_json(spark: SparkSession, path: str, schema_: StructType) -> DataFrame:
    """Read JSON Lines written by ``write_postings_json`` with a declared schema."""
    return spark.read.schema(schema_).json(path)
