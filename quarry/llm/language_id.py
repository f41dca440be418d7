"""Language of web pages by Bayesian fusion of three kinds of evidence.

* Text: likelihoods of hashed three-byte sequences, counted over labelled texts.
* The language that the page's markup declares: how often each declaration goes
  with each language, judged by text, over all pages.
* The address: a prior for the page's host, smoothed towards its address suffix
  (such as ``fr``), which is smoothed towards all pages. A page doesn't count
  towards its own prior.

Null or empty pages have no text and no declaration, so only their address
speaks. Pages without an address share one host. Without labelled texts, every
page has the language ``und``. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.workspace import checkpointed

BUCKETS = 1 << 13
#: Each byte stands in three sequences, so each sequence counts a third.
SEQUENCE_WEIGHT = 1 / 3


def _buckets(text: str) -> np.ndarray:
    """A hash of every three bytes in a row of the lower-cased text."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return ((data[:-2] * 65_599 + data[1:-1]) * 65_599 + data[2:]) * np.uint32(2_654_435_761) >> np.uint32(19)


@dataclass(frozen=True)
class TextModel:
    """``log_likelihoods[i, b]``: how likely bucket ``b`` is in ``languages[i]``."""

    languages: list[str]
    log_likelihoods: np.ndarray

    def scores(self, text: Column) -> Column:
        """``array<double>``: each text's log-likelihood in every language; zeros for a null or empty text."""
        table = self.log_likelihoods

        @F.arrow_udf("array<double>")
        def score(texts: pa.Array) -> pa.Array:
            rows = []
            for text in (t.as_py() for t in texts):
                counts = np.bincount(_buckets(text), minlength=BUCKETS) if text else np.zeros(BUCKETS)
                rows.append(SEQUENCE_WEIGHT * (table @ counts))
            return pa.array(rows, pa.list_(pa.float64()))

        return score(text)


def learn_text_model(texts: DataFrame, text_column: str = "text", language_column: str = "lang") -> TextModel:
    """Counts sequences over all texts that have a language. The model has one row per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch["text"], batch["language"]):
                found = np.bincount(_buckets(text.as_py()), minlength=BUCKETS)
                totals[language.as_py()] = totals.get(language.as_py(), 0) + found
        for language, total in totals.items():
            kept = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(kept), pa.string()), pa.array(kept), pa.array(total[kept])], ["language", "bucket", "n"])

    labelled = texts.select(F.col(text_column).alias("text"), F.lower(language_column).alias("language")).dropna()
    counted = labelled.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    languages = sorted(rows.language.unique()) or ["und"]
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[[languages.index(x) for x in rows.language], rows.bucket.astype(int)] += rows.n.astype(float)
    return TextModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments, tags and character references."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
    return F.trim(F.regexp_replace(html, hidden, " "))


def declared_language(html: Column) -> Column:
    """The main part of the ``lang`` attribute of a page's ``html`` tag, in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1)), F.lit(""))


def host(url: Column) -> Column:
    """The host of an address in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _softmax(scores: Column) -> Column:
    """Log scores as probabilities."""
    powers = F.transform(F.array(scores), lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
    return F.transform(powers, lambda p: F.transform(p, lambda x: x / F.aggregate(p, F.lit(0.0), lambda a, b: a + b)))[0]


def identified_pages(
    pages: DataFrame,
    model: TextModel,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    strength: float = 10.0,
) -> DataFrame:
    """One row per page: its id, ``host``, ``declared`` language, ``text_language``
    (by text alone, null without text), ``language`` and its ``probability``.
    Ties go to the language that comes first in the alphabet.

    ``strength`` is how many pages the wider prior counts for in the narrower one.
    """
    languages, n = model.languages, len(model.languages)
    names = F.array(*map(F.lit, languages))
    text = visible_text(F.col(html_column))
    read = pages.select(
        F.col(id_column).alias("id"),
        host(F.col(url_column)).alias("host"),
        declared_language(F.col(html_column)).alias("declared"),
        model.scores(text).alias("scores"),
    )
    seen = checkpointed(read.withColumn("by_text", _softmax(F.col("scores"))))

    def sums(column: str) -> Column:
        return F.array(*(F.sum(F.col(column)[i]) for i in range(n)))

    def smoothed(counts: Column, wider: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, wider, lambda c, w: (F.greatest(c, F.lit(0.0)) + strength * w) / (total + strength))

    # Declarations outside the known languages count as one kind.
    kind = F.when(F.array_contains(names, F.col("declared")), F.col("declared")).otherwise("")
    declared = {r.kind: np.array(r.counts) for r in seen.groupBy(kind.alias("kind")).agg(sums("by_text").alias("counts")).collect()}
    everywhere = sum(declared.values(), np.zeros(n)) + 1
    likelihoods = {k: np.log((c + 1) / (everywhere + len(declared))) for k, c in declared.items()}
    declared_scores = F.array(*[F.lit(0.0)] * n)
    for k, scores in likelihoods.items():
        declared_scores = F.when(kind == k, F.array(*map(F.lit, scores.tolist()))).otherwise(declared_scores)

    hosts = checkpointed(seen.groupBy("host").agg(sums("by_text").alias("host_counts")))
    hosts = hosts.withColumn("suffix", F.substring_index("host", ".", -1))
    suffixes = checkpointed(hosts.groupBy("suffix").agg(sums("host_counts").alias("suffix_counts")))
    overall = F.array(*map(F.lit, (everywhere / everywhere.sum()).tolist()))
    joined = seen.join(hosts.join(suffixes, "suffix"), "host")

    def others(counts: str) -> Column:
        return F.zip_with(counts, "by_text", lambda all_pages, own: all_pages - own)

    prior = smoothed(others("host_counts"), smoothed(others("suffix_counts"), overall))
    fused = F.zip_with(F.zip_with("scores", declared_scores, lambda a, b: a + b), prior, lambda a, p: a + F.log(p))
    judged = joined.withColumn("p", _softmax(fused))

    def best(p: str) -> Column:
        return F.get(names, (F.array_position(p, F.array_max(p)) - 1).cast("int"))

    return judged.select(
        F.col("id").alias(id_column),
        "host",
        "declared",
        F.when(F.exists("scores", lambda s: s != 0), best("by_text")).alias("text_language"),
        best("p").alias("language"),
        F.array_max("p").alias("probability"),
    )
