"""Toxicity grading by ordinal regression on sparse text features.

Severity grades are ordered: 0 is harmless, each further grade is worse. A cumulative-link
model has one weight per feature, shared by all grades, and one threshold per step:
P(grade > k) = logistic(weights . features - threshold[k]). The expected severity is the
sum of these probabilities. Features are the words of a text and the first letters of its
longer words, present or absent; those that tell grades apart best are kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import in_parts, in_small_batches

PREFIX = 5
MAX_FEATURES = 1024
MIN_DOCUMENTS = 5
# Standard deviations by which a feature's share must differ between grades. With hundreds
# of thousands of features, smaller differences are mostly chance.
MIN_DIFFERENCE = 4.5
# Labelled documents per grade that a model is fitted on, at most.
SAMPLE_PER_GRADE = 4000
# Expected severity from which a document counts as toxic.
REJECTED = 0.5
_EDGES = " .,;:!?\"'()[]{}<>*_-%$&#|/\\"


def features_of(text: str) -> set[str]:
    """Lower-case words without punctuation at their ends, and ``^`` with the first
    letters of those that are longer."""
    words = {word.strip(_EDGES) for word in set(text.lower().split())}
    return words | {"^" + word[:PREFIX] for word in words if len(word) >= PREFIX}


@dataclass(frozen=True)
class SeverityModel:
    """``weights`` by feature; ``thresholds`` ascending, one fewer than there are grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, text: str | None) -> float:
        """Expected grade, from 0 to the number of thresholds; 0 for a text without words."""
        if not text or text.isspace() or not self.thresholds:
            return 0.0
        total = sum(map(self.weights.get, features_of(text) & self.weights.keys()))
        return float(sum(1 / (1 + np.exp(np.clip(t - total, -60, 60))) for t in self.thresholds))


def fit_cumulative_link(
    x: np.ndarray, grades: np.ndarray, importance: np.ndarray, steps: int = 600, rate: float = 0.05, decay: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds by gradient descent with adaptive steps.

    ``x`` is rows by features, ``grades`` runs from 0 to K-1, ``importance`` weighs rows.
    Thresholds are the first one plus positive gaps, which keeps them in order."""
    n_steps = int(grades.max())
    above = (grades[:, None] > np.arange(n_steps)).astype(np.float32)
    params = np.zeros(x.shape[1] + n_steps, np.float32)
    params[x.shape[1]] = 1.0
    first, second = np.zeros_like(params), np.zeros_like(params)
    share = (importance / importance.sum()).astype(np.float32)[:, None]
    for step in range(1, steps + 1):
        weights, raw = params[: x.shape[1]], params[x.shape[1] :]
        gaps = np.concatenate([raw[:1], np.exp(raw[1:])])
        error = (1 / (1 + np.exp(np.cumsum(gaps) - (x @ weights)[:, None])) - above) * share
        by_threshold = -error.sum(0)
        by_gap = np.cumsum(by_threshold[::-1])[::-1]
        by_gap[1:] *= gaps[1:]
        slope = np.concatenate([x.T @ error.sum(1) + decay * weights, by_gap])
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        params = params - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    raw = params[x.shape[1] :]
    return params[: x.shape[1]], np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))


def _feature_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in in_parts(frames, "text"):
        counts: Counter[tuple[str, int]] = Counter()
        for text, grade in zip(frame["text"], frame["grade"]):
            counts.update((feature, grade) for feature in features_of(text))
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["feature", "grade", "n"])


def learn_severity(
    docs: DataFrame, grades: DataFrame, per_grade: int = SAMPLE_PER_GRADE, max_features: int = MAX_FEATURES
) -> SeverityModel:
    """Fit a model on ``docs`` (doc_id, text) with ``grades`` (doc_id, grade from 0 up).

    At most ``per_grade`` labelled documents of each grade are used, chosen by a hash of
    the id, and weighed so that each grade counts as often as it occurs. Of the features that
    tell grades apart, the best ``max_features`` get a weight. Null grades, ids and texts are
    left out, and other columns are ignored. With fewer than two grades the model finds
    everything harmless."""
    known = grades.select(F.col("doc_id").alias("labelled_id"), F.col("grade").cast("int").alias("grade")).where(
        "labelled_id IS NOT NULL AND grade >= 0"
    )
    totals = {row["grade"]: row["count"] for row in known.groupBy("grade").count().collect()}
    if len(totals) < 2:
        return SeverityModel({}, ())
    levels = {grade: level for level, grade in enumerate(sorted(totals))}
    # A share of each grade that holds twice the rows wanted; only these are ordered.
    place = F.expr("pmod(xxhash64(labelled_id), 1000000000)") / 1e9
    near = F.lit(False)
    for grade, count in totals.items():
        near = near | ((F.col("grade") == grade) & (place < 2 * per_grade / count))
    known = known.where(near)
    by_hash = Window.partitionBy("grade").orderBy(F.xxhash64("labelled_id"), "labelled_id")
    chosen = known.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= per_grade).drop("place")
    sample = (
        in_small_batches(docs).select("doc_id", "text").where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
        .select(F.col("text").cast("string"), "grade")
    )
    counts = sample.mapInPandas(_feature_counts, "feature string, grade int, n long")
    size = {row["grade"]: row["count"] for row in sample.groupBy("grade").count().collect()}
    if len(size) < 2:
        return SeverityModel({}, ())
    # How far the share of worse grades with a feature differs from that of harmless ones,
    # in units of its spread.
    lowest = min(size)
    worse, harmless = sum(n for g, n in size.items() if g != lowest), size[lowest]
    seen = counts.groupBy("feature").agg(
        F.sum(F.when(F.col("grade") != lowest, F.col("n")).otherwise(0)).alias("worse"),
        F.sum(F.when(F.col("grade") == lowest, F.col("n")).otherwise(0)).alias("harmless"),
    )
    pooled = (F.col("worse") + F.col("harmless")) / (worse + harmless)
    score = F.abs(F.col("worse") / worse - F.col("harmless") / harmless) / F.sqrt(
        pooled * (1 - pooled) * (1 / worse + 1 / harmless) + 1e-9
    )
    vocabulary = [
        row["feature"]
        for row in seen.where((F.col("worse") + F.col("harmless") >= MIN_DOCUMENTS) & (score >= MIN_DIFFERENCE))
        .orderBy(score.desc(), "feature")
        .limit(max_features)
        .collect()
    ]
    places = {feature: place for place, feature in enumerate(vocabulary)}

    def present(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [[places[f] for f in features_of(text) & places.keys()] for text in frame["text"]]
            yield pd.DataFrame({"grade": frame["grade"], "found": found})

    rows = sample.mapInPandas(present, "grade int, found array<int>").collect()
    x = np.zeros((len(rows), len(vocabulary)), np.float32)
    for at, row in enumerate(rows):
        x[at, row["found"]] = 1
    y = np.array([levels[row["grade"]] for row in rows])
    importance = np.array([totals[row["grade"]] / size[row["grade"]] for row in rows])
    weights, thresholds = fit_cumulative_link(x, y, importance)
    return SeverityModel(dict(zip(vocabulary, weights.tolist())), tuple(thresholds.tolist()))


def grade_documents(docs: DataFrame, model: SeverityModel, limit: float = REJECTED, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, severity and toxic (severity of at least ``limit``) for every row of
    ``docs``, and the columns named in ``keep``. A null or blank text has severity 0."""

    score = F.pandas_udf(lambda texts: texts.map(model.severity, na_action=None).astype("float64"), "double")
    return in_small_batches(docs).withColumn("graded_severity", score(F.col("text").cast("string"))).select(
        "doc_id",
        F.col("graded_severity").alias("severity"),
        (F.col("graded_severity") >= limit).alias("toxic"),
        *keep,
    )
