"""Posting histories against a plain pass over made-up sightings, in one run or in several."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest

from hirescope.plans.history import HISTORY_COLUMNS, merge_history
from hirescope.session import new_work_dir

SCHEMA = (
    "source string, job_id string, page_id long, position int, fetched_at timestamp, job_title string, "
    "company string, location string, salary string, description string"
)


def at(hours: float) -> dt.datetime:
    return dt.datetime(2025, 3, 1) + dt.timedelta(hours=hours)


def row(hours, title, salary=None, job="a", page=1, position=0, source="board"):
    return (source, job, page, position, at(hours), title, "Firm", None, salary, "text")


def by_hand(rows: list[tuple]) -> list[tuple]:
    seen: dict[tuple, tuple] = {}
    for r in rows:
        key = (r[0], r[1], r[4])
        if r[1] is not None and (key not in seen or (r[2], -r[3]) > (seen[key][2], -seen[key][3])):
            seen[key] = r
    found = []
    for (source, job), group in itertools.groupby(sorted(seen), key=lambda k: k[:2]):
        runs = [(v, [k[2] for k in ks]) for v, ks in itertools.groupby(group, key=lambda k: seen[k][5:])]
        ends = [times[0] for _, times in runs[1:]] + [None]
        found += [(source, job, n, *v, times[0], end) for n, ((v, times), end) in enumerate(zip(runs, ends), 1)]
    return found


def stored(spark, runs: list[list[tuple]]) -> list[tuple]:
    root = new_work_dir(spark, "history-test")
    for rows in runs:
        table = merge_history(spark, root, spark.createDataFrame(rows, SCHEMA), buckets=4)
    assert table.columns == HISTORY_COLUMNS
    return sorted(map(tuple, table.collect()), key=repr)


def test_a_late_page_splits_a_version(spark):
    early = [row(0, "Clerk"), row(48, "Clerk"), row(72, "Clerk", "$9")]
    late = [row(24, "Chief clerk"), row(24, "Lost to the later position", position=3), row(5, "No id", job=None)]
    expected = [
        ("board", "a", 1, "Clerk", "Firm", None, None, "text", at(0), at(24)),
        ("board", "a", 2, "Chief clerk", "Firm", None, None, "text", at(24), at(48)),
        ("board", "a", 3, "Clerk", "Firm", None, None, "text", at(48), at(72)),
        ("board", "a", 4, "Clerk", "Firm", None, "$9", "text", at(72), None),
    ]
    assert stored(spark, [early, late]) == stored(spark, [early + late]) == expected == by_hand(early + late)


@pytest.mark.parametrize("seed", range(3))
def test_split_late_and_repeated_runs_give_one_history(spark, seed):
    pick = random.Random(seed)
    rows = [
        row(pick.choice([0, 1, 2, 23, 24, 25, 60, 100, 400]), pick.choice("AB"), pick.choice([None, "$1"]),
            pick.choice(["a", "a", "a", "b", "c", None]), pick.randrange(5), pick.randrange(3), pick.choice(["board", "api"]))
        for _ in range(120)
    ]
    # One row per page and position, as pages give them.
    rows = list({(r[0], r[1], r[2], r[3], r[4]): r for r in rows}.values())
    pick.shuffle(rows)
    expected = sorted(by_hand(rows), key=repr)
    assert max(r[2] for r in expected) > 3
    assert stored(spark, [rows]) == expected
    assert stored(spark, [rows[:40], rows[40:50], rows[50:], rows[:40]]) == expected


def test_a_small_run_leaves_most_buckets_alone(spark):
    root = new_work_dir(spark, "history-test")
    merge_history(spark, root, spark.createDataFrame([row(0, "A", job=str(k)) for k in range(200)], SCHEMA), buckets=16)
    merge_history(spark, root, spark.createDataFrame([row(1, "B", job="7")], SCHEMA), buckets=16)
    written = [len([f for f in os.listdir(f"{root}/v-{v:06d}/history") if "bucket=" in f]) for v in (1, 2)]
    assert written == [16, 1]


def test_no_postings(spark):
    assert stored(spark, [[row(0, "No id", job=None)]]) == []
