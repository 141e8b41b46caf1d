"""Line removal against brute force over all runs of made-up lines."""

from __future__ import annotations

import random
import re
import time

import pytest

from hirescope.llm import line_dedup


def brute_force(texts: list[str], min_lines: int) -> list[str]:
    """Texts in id order, each without lines of runs that started earlier."""
    seen: set[tuple] = set()
    found = []
    for text in texts:
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if re.search(r"[^ \t\n\x0b\f\r]", line)]
        gone: set[int] = set()
        for a in range(len(full) - min_lines + 1):
            run = tuple(lines[i] for i in full[a : a + min_lines])
            if run in seen:
                gone.update(full[a : a + min_lines])
            seen.add(run)
        found.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return found


@pytest.mark.parametrize(("min_lines", "block"), [(2, 512), (3, 4), (5, 1)])
def test_lines_equal_brute_force(spark, monkeypatch, min_lines, block):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block)
    pick = random.Random(min_lines)
    lines = ["a", "b", "c d", "", " ", "\t", "\r", "a\r", "e", "é"]
    texts = ["\n".join(pick.choices(lines, k=pick.randrange(30))) for _ in range(40)]
    texts += ["Hello\r\n\r\nworld\r", "Hello\r\n\r\nnew\r", "", "\n\n"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, at int")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, min_lines).collect()}
    assert [found[k] for k in range(len(texts))] == brute_force(texts, min_lines)


def test_texts_that_share_an_id_are_told_apart(spark):
    copy, other = "x\ny\nz", "only\nhere\nonce\nand\nnever\nagain"
    rows = [(1, copy), (2, copy), (2, other), (None, copy), (2, copy)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r) for r in line_dedup.drop_repeated_lines(docs).collect()), key=repr)
    gone = (2, 3, 3, "")
    assert found == sorted([(1, 3, 0, copy), gone, gone, (2, 6, 0, other), (None, 3, 0, copy)], key=repr)


def test_very_long_texts(spark):
    """Two equal texts and one with every other line repeated take seconds, not minutes."""
    text = "\n".join(f"line {k}" for k in range(200_000))
    mixed = "\n".join(f"line {k}" if k % 4 < 2 else f"new {k}" for k in range(200_000))
    docs = spark.createDataFrame([(1, text), (2, text), (3, mixed)], "doc_id long, text string")
    start = time.monotonic()
    found = {r.doc_id: (r.n_removed, len(r.text)) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[1] == (0, len(text)) and found[2] == (200_000, 0) and found[3][0] == 100_000
    assert time.monotonic() - start < 90
