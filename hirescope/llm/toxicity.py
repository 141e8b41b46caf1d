"""Toxicity grades by cumulative-link ordinal regression.

One weight vector over words serves all thresholds: the chance of at least grade k
is ``sigmoid(w.x - threshold_k)`` with rising thresholds. ``x`` says which words of
a bounded vocabulary a text holds.

Labels only say whether a text is toxic. Toxic training texts are graded by how many
different words that mark toxic texts they hold, in thirds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.columns import id_and_text, keep_rows, map_texts
from hirescope.session import ensure_checkpoint_dir

WORD = re.compile(r"[^\W\d_]+")
GRADES = 3
#: A word marks toxic texts when it is this many times as common there as elsewhere,
#: and the difference exceeds this many standard errors.
MARKER_RATIO, MARKER_Z = 10, 3.0


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: list[float]

    def severity(self, words: set[str]) -> tuple[float, int]:
        """Expected severity, and the highest grade that is more likely reached than not."""
        score = sum(self.weights[w] for w in words & self.weights.keys())
        reached = [1 / (1 + np.exp(min(500.0, t - score))) for t in self.thresholds]
        return float(sum(reached)), sum(p > 0.5 for p in reached)


def _words(batch: pa.RecordBatch) -> Iterator[set[str]]:
    """The words of one text after the other, as those of a whole batch take much memory."""
    return (set(WORD.findall(t.as_py().lower())) for t in batch.column("text"))


def fit_severity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 15_000, vocabulary: int = 1024, min_texts: int = 5
) -> SeverityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels are left out. The
    ``vocabulary`` words whose share differs most between toxic and other texts are
    features, if at least ``min_texts`` texts hold them. With labels of one kind only,
    every text gets severity 0 or the highest grade alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .dropna()
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    def cut(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch.column("doc_id"),
            "toxic": batch.column("toxic"),
            "words": [sorted(w) for w in _words(batch)],
        }

    # The sample is bounded by max_rows.
    texts = id_and_text(docs).join(F.broadcast(sample), "doc_id")
    texts = map_texts(texts, cut, "doc_id long, toxic int, words array<string>").checkpoint()
    n_toxic, n_other = texts.agg(
        F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))
    ).first()
    if not n_toxic or not n_other:
        return SeverityModel({}, [np.inf if not n_toxic else -np.inf] * GRADES)
    held = texts.select("toxic", F.explode("words").alias("word"))
    held = held.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    share_t, share_o = F.col("t") / n_toxic, F.col("o") / n_other
    share = (F.col("t") + F.col("o")) / (n_toxic + n_other)
    error = F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other))
    # A word that every text holds tells nothing.
    z = F.when(error > 0, (share_t - share_o) / error).otherwise(0.0)
    marks_toxic = (z > MARKER_Z) & (share_t > MARKER_RATIO * share_o)
    top = held.filter(F.col("t") + F.col("o") >= min_texts).select("word", z.alias("z"), marks_toxic.alias("marks"))
    top = top.orderBy(F.abs("z").desc(), "word").limit(vocabulary).collect()
    place = {r.word: k for k, r in enumerate(top)}
    marks = np.array([r.marks for r in top], bool)
    features = F.array_intersect("words", F.lit(list(place)))
    rows = texts.select("toxic", features.alias("words")).collect()
    toxic = np.array([r.toxic for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r.words) for r in rows])
    column = np.array([place[w] for r in rows for w in r.words], np.int64)
    marked = np.bincount(row, marks[column], len(rows))
    cuts = np.quantile(marked[toxic == 1], np.arange(1, GRADES) / GRADES)
    grade = toxic * (1 + (marked[:, None] > cuts).sum(1))
    weights, thresholds = fit_ordinal(row, column, grade, len(place))
    return SeverityModel({w: float(weights[k]) for w, k in place.items()}, thresholds.tolist())


def fit_ordinal(
    row: np.ndarray, column: np.ndarray, grade: np.ndarray, width: int, steps: int = 400, penalty: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds that maximise the likelihood of ``grade``.

    ``row`` and ``column`` list the features that are present. Adam steps over all rows.
    """
    n = len(grade)
    reached = np.array([(grade >= k).mean() for k in range(1, GRADES + 1)]).clip(1e-4, 1 - 1e-4)
    start = np.log(1 / reached - 1)
    # The first threshold and the logarithms of the gaps between neighbours.
    point = np.concatenate([np.zeros(width), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, spread = np.zeros_like(point), np.zeros_like(point)
    sigmoid = lambda x: 1 / (1 + np.exp(-x.clip(-500, 500)))
    for step in range(1, steps + 1):
        weights, gaps = point[:width], np.exp(point[width + 1 :])
        limits = np.concatenate([[-np.inf], point[width] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(row, weights[column], n)
        low, high = sigmoid(limits[grade] - score), sigmoid(limits[grade + 1] - score)
        chance = np.maximum(high - low, 1e-12)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_row = (slope_high - slope_low) / n
        by_limit = np.bincount(grade, slope_low, GRADES + 1)[1:] - np.bincount(grade, slope_high, GRADES + 1)[:-1]
        tail = np.cumsum(by_limit[::-1])[::-1] / n
        slope = np.concatenate(
            [np.bincount(column, by_row[row], width) + penalty * weights, tail[:1], tail[1:] * gaps]
        )
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        point = point - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return point[:width], point[width] + np.concatenate([[0], np.cumsum(np.exp(point[width + 1 :]))])


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``expected_severity`` (0 to 3), ``grade`` and ``toxic``.

    ``grade`` is the highest grade that the text more likely reaches than not, and
    ``toxic`` says that it is above 0. A null or empty text has no words, and each
    row is graded alone.
    """

    def grade(batch: pa.RecordBatch) -> dict:
        found = [model.severity(w) for w in _words(batch)]
        return {
            "doc_id": batch.column("doc_id"),
            "expected_severity": [s for s, _ in found],
            "grade": [g for _, g in found],
            "toxic": [g > 0 for _, g in found],
        }

    return map_texts(id_and_text(docs), grade, "doc_id long, expected_severity double, grade int, toxic boolean")


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` without the rows graded toxic. Each row is judged by its own text, whatever its id."""
    return keep_rows(docs, lambda batch: [model.severity(w)[1] == 0 for w in _words(batch)])
