"""Toxicity scores from a cumulative-link ordinal regression.

A document has a severity grade from 0 (harmless) upwards.  The model gives the
chance that the grade exceeds ``k`` as ``sigmoid(w . x - t_k)``: one weight
vector ``w`` for all grades and one threshold per grade, in rising order.  The
sum of these chances is the expected severity.

``x`` marks which selected features occur in the text: lower-case words, and
their first four and five letters followed by ``*`` as crude stems, so that
inflected forms count too.

The model is fitted on at most ``FIT_ROWS`` labelled documents, drawn by a hash
of their key; every document is then scored over its whole text.  Where labels
only say toxic or not, ``grade_labels`` splits the toxic documents into a milder
and a severer half by how many different words typical of toxic documents occur.

Null texts count as empty and score like a text without any feature.  Null
labels are left out of the fit.  Without labels of two grades the expected
severity is 0 everywhere.  Result columns replace input columns of the same
name; all other columns pass through.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.sources.tables import read_table

FIT_ROWS = 20_000
MAX_FEATURES = 1024
# Texts whose features a worker counts before it passes the counts on.
COUNTED_TOGETHER = 500
# Expected severity from which a document counts as toxic.
TOXIC_FROM = 0.3

_WORD = re.compile(r"\w+")


def features(text: str | None) -> set[str]:
    found = set(_WORD.findall((text or "").lower()))
    stems = {w[:n] + "*" for w in found for n in (4, 5) if len(w) > n}
    return found | stems


@dataclass
class OrdinalModel:
    """Weights of the features, and the rising thresholds between grades."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: list[float] = field(default_factory=list)

    def expected_severity(self, text: str | None) -> float:
        if not self.thresholds:
            return 0.0
        known = self.weights
        found = set(_WORD.findall((text or "").lower()))
        score = 0.0
        stems = set()
        for word in found:
            score += known.get(word, 0.0)
            stems.add(word[:4] if len(word) > 4 else "")
            stems.add(word[:5] if len(word) > 5 else "")
        for stem in stems:
            score += known.get(stem + "*", 0.0)
        return float(sum(1 / (1 + np.exp(-np.clip(score - t, -50, 50))) for t in self.thresholds))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, n_features: int, steps: int = 400,
                penalty: float = 1e-4, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and thresholds for sparse 0/1 rows (lists of
    feature numbers) and grades 0..K, by Adam with an L2 penalty."""
    top, n = int(grades.max()), len(rows)
    at = np.repeat(np.arange(n), [len(r) for r in rows])
    cols = np.concatenate(rows) if len(at) else np.zeros(0, dtype=int)
    # thresholds are a first value plus positive gaps, which keeps them in order
    params = np.zeros(n_features + top)
    first, second = np.zeros_like(params), np.zeros_like(params)
    sigmoid = lambda v: 1 / (1 + np.exp(-np.clip(v, -50, 50)))
    spread = lambda p: np.cumsum(np.concatenate([p[:1], np.exp(p[1:])]))
    for step in range(1, steps + 1):
        weights, free = params[:n_features], params[n_features:]
        limits = spread(free)
        score = np.bincount(at, weights[cols], n)
        above = np.column_stack([np.ones(n), *[sigmoid(score - t) for t in limits], np.zeros(n)])
        here, beyond = above[np.arange(n), grades], above[np.arange(n), grades + 1]
        chance = np.maximum(here - beyond, 1e-12)
        by_score = 1 - here - beyond  # derivative of log(here - beyond) by the score
        by_limit = np.zeros(top)
        np.add.at(by_limit, grades[grades > 0] - 1, -(here * (1 - here) / chance)[grades > 0])
        np.add.at(by_limit, grades[grades < top], (beyond * (1 - beyond) / chance)[grades < top])
        by_free = np.cumsum(by_limit[::-1])[::-1] * np.concatenate([[1.0], np.exp(free[1:])])
        slope = -np.concatenate([np.bincount(cols, by_score[at], n_features), by_free]) / n
        slope[:n_features] += penalty * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        params -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return params[:n_features], spread(params[n_features:])


def grade_labels(typical: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from yes/no labels: toxic documents with more different
    typical words than the median toxic document get 2."""
    if not toxic.any():
        return np.zeros(len(toxic), dtype=int)
    severe = typical > np.median(typical[toxic])
    return np.where(toxic, 1 + severe, 0).astype(int)


def select_features(sample: DataFrame, text: str, positive: str, most: int = MAX_FEATURES) -> list[tuple[str, float]]:
    """The ``most`` features that tell positive from other documents best, each
    with its log odds.  Features are counted over some hundred texts
    first, which bounds a worker's memory and the rows shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (whole.slice(i, COUNTED_TOGETHER) for whole in batches for i in range(0, len(whole), COUNTED_TOGETHER))
        for batch in parts:
            yes, no = Counter(), Counter()
            for content, flag in zip(*batch.columns):
                (yes if flag.as_py() else no).update(features(content.as_py()))
            names = list(yes.keys() | no.keys())
            yield pa.RecordBatch.from_pydict(
                {"feature": names, "yes": [yes[f] for f in names], "no": [no[f] for f in names]})

    counts = sample.select(text, positive).mapInArrow(count, "feature string, yes long, no long")
    totals = sample.agg(F.count_if(positive), F.count_if(~F.col(positive))).head()
    p, q = (F.col("yes") + 0.5) / (totals[0] + 1.0), (F.col("no") + 0.5) / (totals[1] + 1.0)
    # Bernoulli log-likelihood ratio of the two rates, roughly a chi-squared statistic
    gain = (p - q) * F.ln(p / q)
    best = (counts.groupBy("feature").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
            .filter(F.col("yes") + F.col("no") >= 3)
            .select("feature", F.ln(p / q).alias("odds"), gain.alias("gain"))
            .orderBy(F.desc("gain"), "feature").limit(most))
    return [(r.feature, r.odds) for r in best.collect()]


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
        grade: str | None = None, rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on ``rows`` labelled documents at most.

    ``grade`` names a column of grades 0..K; without it grades come from the
    yes/no column ``toxic``.  What reaches the driver is bounded by ``rows`` and
    ``MAX_FEATURES``."""
    label = grade or toxic
    sample = (labelled.filter(F.col(label).isNotNull())
              .select(text, F.col(label).cast("int").alias("label"), (F.col(label) > 0).alias("positive"),
                      F.xxhash64(key, F.lit(11)).alias("draw"))
              .orderBy("draw", text).limit(rows))
    sample = sample.repartition(max(2, sample.sparkSession.sparkContext.defaultParallelism))
    chosen = select_features(sample, text, "positive")
    number = {f: i for i, (f, _) in enumerate(chosen)}
    typical = {f for f, odds in chosen if odds > 1 and not f.endswith("*")}

    encoded = pa.schema({"label": pa.int32(), "known": pa.list_(pa.int32()), "typical": pa.int32()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            # one text at a time: only the numbers of its features stay in memory
            for content, label in zip(*batch.columns):
                found = features(content.as_py())
                rows.append({"label": label.as_py(), "known": sorted(number[f] for f in found if f in number),
                             "typical": len(found & typical)})
            yield pa.RecordBatch.from_pylist(rows, encoded)

    data = sample.select(text, "label").mapInArrow(encode, "label int, known array<int>, typical int").collect()
    labels = np.array([r.label for r in data], dtype=int)
    if len(set(labels)) < 2:
        return OrdinalModel()
    if not grade:
        labels = grade_labels(np.array([r.typical for r in data]), labels > 0)
    # grades without examples have no threshold
    labels = np.unique(labels, return_inverse=True)[1]
    weights, limits = fit_ordinal([np.array(r.known, dtype=int) for r in data], labels, len(chosen))
    return OrdinalModel({f: float(w) for (f, _), w in zip(chosen, weights)}, [float(t) for t in limits])


def score(df: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Add ``expected_severity`` and ``toxic``."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # MAX_FEATURES weights at most

    @F.arrow_udf("double")
    def severity(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.expected_severity(t.as_py()) for t in texts), pa.float64())

    return (df.withColumn("expected_severity", severity(F.col(text)))
            .withColumn("toxic", F.col("expected_severity") >= TOXIC_FROM))


def fit_on_tables(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on a draw of ``rows`` labels joined with their documents."""
    drawn = (labels.filter(F.col("toxic").isNotNull()).select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id", F.lit(11)), "doc_id", "toxic").limit(rows))
    # the draw has `rows` rows at most, so texts stay where they are
    return fit(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), rows=rows)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxic severity of every document, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_tables(docs, read_table(spark, folder, "labels"))
    return score(docs, model).select("doc_id", "expected_severity", "toxic", (~F.col("toxic")).alias("kept"))
