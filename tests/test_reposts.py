"""Reworded reposts against a comparison of all pairs, on descriptions made up for the test."""

from __future__ import annotations

import random
import re

from hirescope.operators import reposts
from hirescope.operators.reposts import reworded_reposts


def _brute_force(rows):
    words = {seq: set(re.findall(r"[^\W_]+", (text or "").lower())) for seq, _, text in rows}
    found = {}
    for seq, company, _ in rows:
        for other, employer, _ in sorted(rows):
            a, b = words[seq], words[other]
            if other < seq and company == employer and a and 5 * len(a & b) >= 4 * len(a | b):
                found[seq] = (other, len(a & b) / len(a | b))
                break
    return found


def _found(spark, rows):
    found = reworded_reposts(spark.createDataFrame(rows, "seq long, company string, description string")).collect()
    assert len(found) == len({r.seq for r in found})
    return {r.seq: (r.original_seq, r.similarity) for r in found}


def test_every_match_is_found(spark):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(60)]
    templates = [rng.sample(vocabulary, rng.randint(1, 30)) for _ in range(12)]
    rows = []
    for seq in rng.sample(range(1000), 300):
        text = list(rng.choice(templates))
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        rng.shuffle(text)
        rows.append((seq, rng.choice(["Acme", "Acme", "acme", "Bolt"]), " ".join(text)))
    expected = _brute_force(rows)
    assert 100 < len(expected) < 300
    assert _found(spark, rows) == expected


def test_large_employers_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(reposts, "BLOCK_TEXTS", 40)
    monkeypatch.setattr(reposts, "ROUND_STARTS", (0.1, 0.5))
    rng = random.Random(6)
    words = [f"word{i}" for i in range(14)]
    rows = [(seq, "Acme", " ".join(rng.sample(words, rng.randint(4, 11)))) for seq in range(250)]
    expected = _brute_force(rows)
    assert 50 < len(expected) < 240
    assert _found(spark, rows) == expected


def test_threshold_case_and_texts_without_words(spark):
    rows = [
        (1, "A", "one two three four five"),
        (2, "A", "FOUR, three; two... one one"),
        (3, "A", "one two three six"),
        (4, "B", "one two three four five"),
        (5, "A", None), (6, "A", ""), (7, "A", "--"), (8, "A", "?!"),
        (9, "A", "Größe 7"), (10, "A", "größe\n7"),
    ]
    assert _found(spark, rows) == {2: (1, 0.8), 10: (9, 1.0)}
    assert _found(spark, rows[:0]) == {}
