"""Language of web pages by Bayesian fusion of independent evidence.

Four kinds of evidence add up as log probabilities for each language: the visible
text (character trigrams), the language that the markup declares, the suffix of the
address, and what other pages of the same host turned out to be. How far a
declaration or suffix can be trusted is itself counted on the pages, from their
texts. A host's counts are smoothed towards its domain, and the domain's towards all
pages, so small hosts borrow from larger groups.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.columns import map_texts
from hirescope.session import ensure_checkpoint_dir

TABLE = 1 << 15
HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->", re.S | re.I)
TAG = re.compile(r"<[^>]*>")
#: Weight of one trigram: neighbours overlap, so they are not independent.
TRIGRAM_WEIGHT = 0.3
#: Language code for text of an unknown language.
UNDETERMINED = "und"
#: Pages' worth of weight that a group's own counts get from the group above.
SMOOTHING = 10.0


@dataclass
class TrigramModel:
    languages: list[str]
    log_share: np.ndarray

    def scores(self, text: str) -> np.ndarray:
        """Log likelihood of ``text`` in each language; all equal without trigrams."""
        return TRIGRAM_WEIGHT * self.log_share[:, trigrams(text)].sum(axis=1)


def trigrams(text: str) -> np.ndarray:
    """Table places of the trigrams of the lower-cased text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    return (codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]) * np.uint32(2654435761) >> np.uint32(17)


def visible_text(page: str) -> str:
    """Text outside tags, scripts, styles and comments."""
    return " ".join(html.unescape(TAG.sub(" ", HIDDEN.sub(" ", page))).split())


def fit_trigrams(docs: DataFrame, max_rows: int = 1000) -> TrigramModel:
    """Count trigrams on at most ``max_rows`` texts of each value of ``lang``.

    The texts are those whose id hashes lowest. Rows without language or text are left out.
    Without any such text, the model knows one language only: 'und', for undetermined.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text").dropna()
    counts = known.groupBy("lang").count().collect()
    languages = sorted(r.lang for r in counts)
    if not languages:
        return TrigramModel([UNDETERMINED], np.full((1, TABLE), -np.log(TABLE)))
    # The share of hashes that gives about max_rows texts of each language.
    share = F.create_map(*[F.lit(x) for r in counts for x in (r.lang, min(1.0, max_rows / r["count"]))])
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batch: pa.RecordBatch) -> dict:
        table = np.zeros((len(languages), TABLE), np.int64)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            table[languages.index(lang)] += np.bincount(trigrams(text), minlength=TABLE)
        row, place = np.nonzero(table)
        return {"language": row, "place": place, "n": table[row, place]}

    found = map_texts(sample, count, "language int, place int, n long").groupBy("language", "place").agg(F.sum("n"))
    table = np.full((len(languages), TABLE), 0.5)
    for language, place, n in found.collect():
        table[language, place] += n
    return TrigramModel(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def identify_languages(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """One row per page with the language that fits all evidence best.

    ``pages`` has ``page_id``, ``url`` and ``html``; each may be null and then adds no
    evidence of its kind. A page without any gets the language of the most pages.
    Repeated rows are judged one by one and count each.

    Columns: ``page_id``, ``lang``, ``confidence`` (posterior probability),
    ``text_lang`` (by text alone), ``declared_lang`` and ``host``.
    """
    ensure_checkpoint_dir(pages.sparkSession)

    def read(batch: pa.RecordBatch) -> dict:
        scores = [model.scores(visible_text(p or "")) for p in batch.column("html").to_pylist()]
        scores = [s - s.max() for s in scores]
        shares = [np.exp(s) / np.exp(s).sum() for s in scores]
        return {**{c: batch.column(c) for c in ("row", "page_id", "url", "declared")}, "scores": scores, "shares": shares}

    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([A-Za-z]+)", 1))
    source = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce(declared, F.lit("")).alias("declared"),
        "html",
    )
    host = _host(F.col("url"))
    schema = "row long, page_id long, url string, declared string, scores array<double>, shares array<double>"
    read_pages = (
        map_texts(source, read, schema)
        .withColumn("host", host)
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
        .withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1))
        .checkpoint()
    )
    size = len(model.languages)
    everywhere = read_pages.agg(*_sums(size)).first()
    total = [(x or 0.0) + 1.0 for x in everywhere]
    base = F.array(*[F.lit(x / sum(total)) for x in total])
    domains = _smoothed(read_pages, ["domain"], base, size, "domain_share")
    hosts = read_pages.groupBy("domain", "host").agg(*_sums(size)).join(domains, "domain")
    hosts = hosts.select("host", _blend(size, F.col("domain_share")).alias("host_share"))
    declared_share = _smoothed(read_pages, ["declared"], base, size, "declared_share")
    suffix_share = _smoothed(read_pages, ["suffix"], base, size, "suffix_share")
    joined = (
        read_pages.join(hosts, "host", "left").join(declared_share, "declared", "left").join(suffix_share, "suffix", "left")
    )

    # The host's share is the prior. By Bayes' rule the other two add what they
    # change against all pages.
    def posterior(k: int) -> Column:
        change = F.log(F.col("declared_share")[k]) + F.log(F.col("suffix_share")[k]) - 2 * F.log(base[k])
        return F.col("scores")[k] + F.log(F.col("host_share")[k]) + change

    names = F.array(*[F.lit(x) for x in model.languages])
    best = F.array_max("posterior")
    return joined.withColumn("posterior", F.array(*[posterior(k) for k in range(size)])).select(
        "page_id",
        names[F.array_position("posterior", best).cast("int") - 1].alias("lang"),
        (1 / F.aggregate("posterior", F.lit(0.0), lambda total, x: total + F.exp(x - best))).alias("confidence"),
        names[F.array_position("scores", F.array_max("scores")).cast("int") - 1].alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared_lang"),
        F.nullif("host", F.lit("")).alias("host"),
    )


def _sums(size: int) -> list[Column]:
    return [F.sum(F.col("shares")[k]).alias(f"n{k}") for k in range(size)]


def _blend(size: int, above: Column) -> Column:
    """A group's shares of languages, drawn towards those of the group above."""
    n = sum((F.col(f"n{k}") for k in range(size)), F.lit(0.0))
    return F.array(*[(F.col(f"n{k}") + SMOOTHING * above[k]) / (n + SMOOTHING) for k in range(size)])


def _smoothed(pages: DataFrame, keys: list[str], above: Column, size: int, name: str) -> DataFrame:
    return pages.groupBy(*keys).agg(*_sums(size)).select(*keys, _blend(size, above).alias(name))
