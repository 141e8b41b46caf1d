"""Sources: board-page cards, API items, posting files and conforming."""

from __future__ import annotations

import gc
import json
import os

from hirescope import schema
from hirescope.sources.api import flatten_api_postings
from hirescope.sources.conform import conform_postings
from hirescope.sources.postings_io import (
    read_postings,
    read_postings_csv,
    read_postings_json,
    write_postings_csv,
    write_postings_json,
)

TERMS = ["python", "sql", "sql server", "c++", "node.js"]


def _card(key="k1", title="Data Analyst", href="/job/k1", extra=""):
    # Made-up card markup in the layout of the job board's result pages.
    return (
        f'<div data-testid="searchSerpJob"><div data-jobkey="{key}">'
        f'<h2 data-testid="searchSerpJobTitle"><a href="{href}">{title}</a></h2>'
        f'<span data-testid="companyName">\n  Acme &amp; Co \n</span>'
        f'<span data-testid="searchSerpJobLocation">Austin, TX</span>'
        f'<p data-testid="searchSerpJobSnippet">Python and SQL Server daily.</p>{extra}'
        "</div></div>"
    )


def _response(items, status=200):
    return json.dumps({"SearchResult": {"SearchResultItems": [{"MatchedObjectDescriptor": d} for d in items]}}), status


def test_api_items(spark):
    # Made-up listing items; page 4 holds deliberately truncated JSON.
    long_summary = "x" * 210 + " python"
    good = {
        "PositionID": "P1", "PositionTitle": "Analyst", "OrganizationName": "Agency",
        "PublicationStartDate": "2025-01-01", "QualificationSummary": long_summary,
        "ApplyURI": ["https://apply/1", "https://apply/2"],
        "PositionLocation": [{"LocationCity": "Austin", "LocationState": "TX"}],
        "PositionRemuneration": [{"MinimumRange": "50000", "MaximumRange": "60000", "RateIntervalCode": "Per Year"}],
        "UserArea": {"Details": {"JobSummary": "Uses SQL"}},
    }
    partial = {
        "PositionID": "P2", "PositionTitle": "Clerk", "OrganizationName": None, "QualificationSummary": "",
        "PositionLocation": [{"LocationCity": "Austin", "LocationState": ""}],
        "PositionRemuneration": [{"MinimumRange": "1", "MaximumRange": ""}], "UserArea": None,
    }
    body, status = _response([good, partial])
    rows = [
        (1, status, body),
        (2, 500, body),
        (3, 200, '{"Other": 1}'),
        (4, 200, '{"SearchResult": {"SearchResultItems": [tru'),
        (5, 200, None),
        (6, 200, json.dumps({"SearchResult": {"SearchResultItems": []}})),
    ]
    responses = spark.createDataFrame(rows, "page_id long, status int, body string")
    out = {(r.page_id, r.position): r for r in flatten_api_postings(responses, TERMS).collect()}
    assert set(out) == {(1, 0), (1, 1)}
    a, b = out[(1, 0)], out[(1, 1)]
    assert a.company == "Agency (U.S. Federal Government)" and a.location == "Austin, TX"
    assert a.salary == "$50000 - $60000 Per Year" and a.url == "https://apply/1"
    assert a.description == "x" * 200 + "..." and a.skills == ["python", "sql"]
    assert b.company is None and b.location is None and b.salary is None and b.description is None and b.url is None


def test_csv_round_trip_keeps_quotes_newlines_and_nulls(spark, tmp_path):
    rows = [
        (1, "board", 'Say "hi"', "A, B", None, "", "line1\nline2", ["python", "sql"], "Today", "/job/1", "k1"),
        (2, "api", "T", "C", "Austin", "$1", "é ü", [], None, None, None),
    ]
    df = spark.createDataFrame(rows, schema.CONFORMED_POSTINGS)
    path = str(tmp_path / "csv")
    write_postings_csv(df, path)
    back = {r.seq: r for r in read_postings_csv(spark, path, schema.RAW_POSTINGS).collect()}
    assert back[1].job_title == 'Say "hi"' and back[1].company == "A, B" and back[1].description == "line1\nline2"
    assert back[1].location is None and back[1].salary == "" and back[1].skills == "python, sql"
    assert back[2].skills == "" and back[2].description == "é ü" and back[2].url is None


def test_empty_csv_has_a_header(spark, tmp_path):
    path = str(tmp_path / "empty")
    write_postings_csv(spark.createDataFrame([], schema.CONFORMED_POSTINGS), path)
    lines = [ln for f in os.listdir(path) if f.endswith(".csv") for ln in open(os.path.join(path, f))]
    assert lines and lines[0].startswith("seq,source,job_title")


def test_json_round_trip_keeps_nulls_and_arrays(spark, tmp_path):
    rows = [(1, "board", "T", None, None, None, "a\nb", ["x", "y"], None, None, "k")]
    df = spark.createDataFrame(rows, schema.CONFORMED_POSTINGS)
    path = str(tmp_path / "json")
    write_postings_json(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"company":null' in text
    assert [tuple(r) for r in read_postings_json(spark, path, schema.CONFORMED_POSTINGS).collect()] == [tuple(r) for r in df.collect()]


def test_read_postings_csv_null_tokens_are_exact(spark, tmp_path):
    # A made-up collected file with quoted newlines, doubled quotes and null tokens.
    path = tmp_path / "raw.csv"
    path.write_text(
        "seq,source,job_title,company,location,salary,description,skills,posted_date,url,job_id\n"
        '1,board,"Multi\nline ""quoted""",N/A, N/A,None ,NaN,"[\'a\']",,,\n'
    )
    row = read_postings(spark, str(path), fmt="csv").first()
    assert row.job_title == 'Multi\nline "quoted"'
    assert row.company is None and row.location == " N/A" and row.salary == "None " and row.description is None
    assert row.posted_date is None


def test_conform_renames_and_nulls_exact_na(spark):
    rows = [("board", "T", "N/A", "n/a", [], "N/A", None, "Today", "k", "S"), ("board", "T", "N/A", "n/a", [], "N/A", None, "Today", "k", "S")]
    out = conform_postings(spark.createDataFrame(rows, schema.SCRAPED_POSTINGS)).collect()
    assert len(out) == 2 and len({r.seq for r in out}) == 2
    assert out[0].company is None and out[0].location == "n/a" and out[0].job_title == "T" and out[0].description == "S"
    assert [f.name for f in conform_postings(spark.createDataFrame(rows, schema.SCRAPED_POSTINGS)).schema.fields] == schema.CONFORMED_COLUMNS


def test_whole_table_round_trips_equal_conformed_rows(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    conformed = conform_postings(spark.read.parquet(os.path.join(folder, "scraped_postings.parquet"))).persist()
    write_postings_csv(conformed, str(tmp_path / "csv"))
    write_postings_json(conformed, str(tmp_path / "json"))
    as_text = conformed.withColumn("skills", F.array_join("skills", ", "))
    csv_back = read_postings_csv(spark, str(tmp_path / "csv"), schema.RAW_POSTINGS)
    json_back = read_postings_json(spark, str(tmp_path / "json"), schema.CONFORMED_POSTINGS)
    assert csv_back.exceptAll(as_text).count() == 0 and as_text.exceptAll(csv_back).count() == 0
    assert json_back.exceptAll(conformed).count() == 0 and conformed.exceptAll(json_back).count() == 0
    raw = spark.read.parquet(os.path.join(folder, "raw_postings.parquet"))
    write_postings_csv(raw, str(tmp_path / "raw"))
    loaded = read_postings(spark, str(tmp_path / "raw"), fmt="csv")
    direct = read_postings(spark, os.path.join(folder, "raw_postings.parquet"))
    assert loaded.exceptAll(direct).count() == 0 and direct.exceptAll(loaded).count() == 0
    conformed.unpersist()


def test_page_yield_counts_every_page_and_response(spark, medium_dir):
    from pyspark.sql import functions as F

    from hirescope import catalog

    pages = spark.read.parquet(os.path.join(medium_dir, "board_pages.parquet"))
    responses = spark.read.parquet(os.path.join(medium_dir, "api_responses.parquet"))
    yields = catalog.page_yield(spark, medium_dir).persist()
    assert yields.count() == pages.count() + responses.count()
    total = yields.agg(F.sum("n_postings")).first()[0]
    assert total == catalog.union_sources(spark, medium_dir).count()
    failed = yields.filter((F.col("source") == "api") & (F.col("status") != 200))
    assert failed.filter(F.col("n_postings") != 0).count() == 0
    short = pages.filter(F.length("html") < 1000).select("page_id")
    assert yields.filter(F.col("source") == "board").join(short, "page_id").filter(F.col("n_postings") != 0).count() == 0
    yields.unpersist()


def test_ingested_seq_orders_board_then_api_by_page_and_position(spark, medium_dir):
    from hirescope import catalog
    from hirescope.plans.ingest import ingest_postings

    pages = spark.read.parquet(os.path.join(medium_dir, "board_pages.parquet"))
    responses = spark.read.parquet(os.path.join(medium_dir, "api_responses.parquet"))
    rows = ingest_postings(pages, responses, catalog.dictionary_terms(spark, medium_dir)).select(
        "seq", "source", "page_id", "position"
    ).collect()
    by_seq = [(r.source, r.page_id, r.position) for r in sorted(rows, key=lambda r: r.seq)]
    by_key = sorted(by_seq, key=lambda k: (k[0] != "board", k[1], k[2]))
    assert by_seq == by_key and len({r.seq for r in rows}) == len(rows)
