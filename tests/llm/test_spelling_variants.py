"""Spelling variants against brute force over all pairs of made-up words."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from hirescope.llm import spelling_variants as variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_force(counts: dict[str, int], ratio: int) -> set[tuple]:
    form, rows = {}, set()
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def made_up_words(seed: int, size: int) -> dict[str, int]:
    """Words of few letters, so that many are near each other, with very uneven counts."""
    pick = random.Random(seed)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 9))) for _ in range(size)}
    words |= {"z" * 3000, "z" * 3001, "z" * 1500 + "y" + "z" * 1499}
    return {w: 5 ** pick.randint(1, 8) for w in words}


@pytest.mark.parametrize("block", [1000, 3])
def test_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(variants, "BLOCK_WORDS", block)
    counts = made_up_words(block, 400)
    words = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, size int")
    expected = brute_force(counts, 5)
    assert sum(row[1] != row[2] and row[1] is not None for row in expected) > 5
    found = variants.spelling_variants(words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert variants.spelling_variants(none).count() == 0
    assert variants.count_words(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).count() == 0


def test_word_counts(spark, monkeypatch):
    texts = [None, "", "Straße STRASSE straße", "naïveté’s NAÏVETÉ naïveté", "ÀÿÀÿÀÿ×÷ a", "日本語letters", "letters", "x" * 70_000]
    texts += ["short words do not count here", "letters" + "\U0001f642" + "Letters", "ends in é", "é starts"] * 3
    expected = Counter(
        w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= 6
    )
    docs = spark.createDataFrame([(k % 4, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n int")
    for size, least in itertools.product((4_000_000, 10), (1, 3)):
        monkeypatch.setattr(variants, "TEXT_BYTES", size)
        found = {r.word: r.n for r in variants.count_words(docs, min_count=least).collect()}
        assert found == {w: n for w, n in expected.items() if n >= least}
