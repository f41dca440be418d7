"""Toxicity by a chain of linear classifiers.

The categories (0/1 label columns) are predicted one after another. Each
classifier sees which words a text holds and the probabilities of the earlier
categories. While training, those are predicted out of fold, so that a later
classifier learns from predictions as good as it gets later on. Words are chosen
by how strongly they go with a label, not by how common they are: the telling
words of a language with few documents are rare. L1 regularisation leaves weight
only on words that tell, so a long text isn't judged by its length, and scoring
is a short Spark expression.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import words
from quarry.sources.workspace import checkpointed


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 300) -> np.ndarray:
    """Weights, the intercept last, of an L1-regularised logistic regression by accelerated proximal gradient steps."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    w = ahead = np.zeros(x.shape[1], np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(10):  # the largest eigenvalue bounds the step
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    step = 3.5 * len(x) / np.linalg.norm(x @ v) ** 2
    threshold = np.full(len(w), step * penalty, np.float32)
    threshold[-1] = 0
    t = 1.0
    for _ in range(steps):
        moved = ahead - step * (x.T @ (_sigmoid(x @ ahead) - y)) / len(x)
        new = np.sign(moved) * np.maximum(np.abs(moved) - threshold, 0)
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead = (new + (before - 1) / t * (new - w)).astype(np.float32)
        w = new
    return w


def fit_relaxed(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Like ``fit_logistic``, with the columns that keep a weight fitted again under a twentieth of the penalty."""
    w = fit_logistic(x, y, penalty)
    kept = np.flatnonzero(w[:-1])
    w[np.append(kept, len(w) - 1)] = fit_logistic(x[:, kept], y, penalty / 20, 1000)
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _strength(both: Column, held: Column, labelled: int, total: int) -> Column:
    """The likelihood-ratio statistic (G) of a word and a label: ``held`` of
    ``total`` rows hold the word, ``labelled`` have the label, ``both`` do both."""

    def term(seen: Column, word_rows: Column, label_rows: int) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (word_rows * label_rows))).otherwise(0.0)

    rest, unlabelled = total - held, total - labelled
    return 2 * (
        term(both, held, labelled)
        + term(held - both, held, unlabelled)
        + term(labelled - both, rest, labelled)
        + term(rest - labelled + both, rest, unlabelled)
    )


def _constant(listed: Sequence[str]) -> Column:
    """An array of words (which hold no blanks) that Spark plans as one constant, however many they are."""
    return F.split(F.lit(" ".join(listed)), " ")


class ToxicityChain:
    """Fits on the documents that have a row in ``labels``, with 0/1 columns named in ``categories``.

    At most ``max_rows`` labelled documents are used, chosen by a hash of their
    id. Rows with a null id or label are left out. Without any, every
    probability is 0.

    A word counts for a category when their G statistic is at least
    ``strength``; 15 is reached by chance about once in 10,000 words. ``penalty``
    is the L1 penalty on the log-likelihood summed over all rows, so a word needs
    the same number of rows to get a weight, however many rows there are.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str] = ("toxic",),
        id_column: str = "doc_id",
        text_column: str = "text",
        max_rows: int = 4_000,
        folds: int = 3,
        strength: float = 15.0,
        penalty: float = 1.0,
    ):
        chosen = (
            labels.select(F.col(id_column).alias("id"), F.array(*(F.col(c).cast("int") for c in categories)).alias("labels"))
            .where(F.col("id").isNotNull() & F.forall("labels", lambda x: x.isNotNull()))
            .orderBy(F.xxhash64("id"), "id", "labels")
            .limit(max_rows)
        )
        texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        sample = checkpointed(texts.join(F.broadcast(chosen), "id").limit(max_rows).select("labels", F.array_distinct(words(F.col("text"))).alias("words")))
        counts = [F.count(F.lit(1)).alias("held"), *(F.sum(F.col("labels")[c]).alias(f"both_{c}") for c in range(len(categories)))]
        total, *labelled = (n or 0 for n in sample.agg(*counts).first())
        held = sample.select("labels", F.explode("words").alias("word")).groupBy("word").agg(*counts)
        tells = F.array(*(_strength(F.col(f"both_{c}"), F.col("held"), n, total) >= strength for c, n in enumerate(labelled)))
        telling = sorted(held.select("word", tells.alias("tells")).where(F.array_contains("tells", True)).collect())
        self.words = [r.word for r in telling]
        place = {word: i for i, word in enumerate(self.words)}
        known = _constant(self.words)
        rows = sample.select("labels", F.array_intersect("words", known).alias("words")).collect()

        x = np.zeros((len(rows), len(place) + len(categories)), np.float32)
        for i, row in enumerate(rows):
            x[i, [place[w] for w in row.words]] = 1
        y = np.array([r.labels for r in rows], np.float32).reshape(-1, len(categories))
        fold = np.arange(len(rows)) % folds
        self.weights: list[np.ndarray] = []
        for c in range(len(categories)):
            seen = len(place) + c
            if not len(rows):
                self.weights.append(np.append(np.zeros(seen), -30.0))
                continue
            used = np.array([i for i, r in enumerate(telling) if r.tells[c]] + [*range(len(place), seen)], int)

            def fitted(part: np.ndarray) -> np.ndarray:
                w = np.zeros(seen + 1, np.float32)
                if part.any():
                    w[np.append(used, seen)] = fit_relaxed(x[part][:, used], y[part, c], penalty / part.sum())
                return w

            if c < len(categories) - 1:
                for k in range(folds):
                    w = fitted(fold != k)
                    x[fold == k, seen] = _sigmoid(x[fold == k, :seen] @ w[:-1] + w[-1])
            self.weights.append(fitted(fold >= 0))

    def probabilities(self, text: Column) -> Column:
        """``array<double>``: the probability of each category in order. A null text has no words."""
        telling = [i for i in range(len(self.words)) if any(w[i] for w in self.weights)]
        known = _constant([self.words[i] for i in telling])
        zeros = F.array(*[F.lit(0.0)] * len(self.weights))
        weights = F.array(*(F.array(*(F.lit(float(w[i])) for w in self.weights)) for i in telling)).cast("array<array<double>>")
        sums = F.aggregate(
            F.array_intersect(words(text), known),
            zeros,
            lambda total, word: F.zip_with(total, F.get(weights, F.array_position(known, word).cast("int") - 1), lambda a, b: a + b),
        )

        def chained(total: Column) -> Column:
            found: list[Column] = []
            for c, w in enumerate(self.weights):
                earlier = sum((p * float(w[len(self.words) + k]) for k, p in enumerate(found)), F.lit(float(w[-1])))
                found.append(1 / (1 + F.exp(-(total[c] + earlier))))
            return F.array(*found)

        return F.transform(F.array(sums), chained)[0]
