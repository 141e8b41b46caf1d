"""Each query with reference SQL returns exactly what DuckDB returns for that SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from hirescope import catalog, reference_sql

TABLES = ["raw_postings", "scraped_postings", "board_pages", "api_responses", "title_field", "skill_terms"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_query_matches_reference_sql(spark, folder, name):
    df = getattr(catalog, name)(spark, folder)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    rel = _duck(folder).sql(reference_sql.BY_QUERY[name])
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert df.columns == rel.columns
    assert got == want
