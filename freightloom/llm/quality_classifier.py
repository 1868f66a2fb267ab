"""Document quality classifier using regularised quadratic discriminant analysis over text statistics.

High- and low-quality documents are each modelled by a Gaussian with its own covariance, because prose forms one tight
cluster while low-quality text deviates from it in many directions. Each covariance is shrunk towards the pooled
covariance and towards a diagonal (Friedman, "Regularized discriminant analysis", 1989), which keeps the model stable
with few labels or constant features. Spark aggregates the moments over all labelled rows, and only those aggregates
are collected to the driver.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, struct

from freightloom.llm.batches import with_text_columns
from freightloom.llm.corpus import select_texts
from freightloom.llm.ragged import Ragged, run_start_mask
from freightloom.llm.saving import load_arrays, save_arrays
from freightloom.llm.tables import store
from freightloom.llm.words import Words, byte_lookup_table
from freightloom.operators.joins import prefilter_by_batch_keys

ACCEPT_THRESHOLD = 0.7
STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "symbols",
    "short_words",
    "distinct_words",
    "words_in_repeated_runs",
    "words_like_the_one_before",
)

_IS_CAPITAL = byte_lookup_table(string.ascii_uppercase.encode())
_IS_SYMBOL = byte_lookup_table(string.punctuation.encode()) & ~byte_lookup_table(
    b".,'\"-"
)
_SHORT_WORD_BYTES = 3
# Smoothing terms added to each ratio's denominator, so that very short texts cannot reach extreme values by chance.
_PRIOR_WORDS, _PRIOR_CHARACTERS = 2, 10
_MIN_VARIANCE = 1e-6


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` features per text.

    To stabilise variance, sizes are log-transformed and ratios use the arcsine square root transform.
    """
    words = Words.of(texts)
    text_bytes, codes = words.texts, words.codes
    n_words = codes.sizes + _PRIOR_WORDS
    n_characters = words.characters() + _PRIOR_CHARACTERS
    ratios = [
        text_bytes.sums(_IS_CAPITAL[text_bytes.values]) / n_characters,
        text_bytes.sums(_IS_SYMBOL[text_bytes.values]) / n_characters,
        codes.sums(words.ends - words.starts <= _SHORT_WORD_BYTES) / n_words,
        codes.distinct().sizes / n_words,
        words.in_repeated_windows(3) / n_words,
        codes.sums(~run_start_mask(codes.values) & ~run_start_mask(codes.rows))
        / n_words,
    ]
    return np.column_stack(
        [np.log(n_words), np.log(n_characters / n_words), *np.arcsin(np.sqrt(ratios))]
    )


class Gaussian(NamedTuple):
    """One class's Gaussian. The Cholesky factor is pre-inverted, so a Mahalanobis distance is one matrix product."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float
    """The class's log prior minus half the log determinant of its covariance."""

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = (features - self.mean) @ self.inverse_factor.T
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    classes: dict[int, Gaussian]
    """The Gaussian for each label present in the training data."""

    def save(self, spark: SparkSession, path: str) -> None:
        fields = {
            name: [getattr(gaussian, name) for gaussian in self.classes.values()]
            for name in Gaussian._fields
        }
        save_arrays(spark, path, labels=list(self.classes), **fields)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        arrays = load_arrays(spark, path)
        return cls(
            dict(
                zip(
                    arrays["labels"].tolist(),
                    map(Gaussian, *(arrays[name] for name in Gaussian._fields)),
                )
            )
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. This is 1 if training saw no label 0, and 0 if it saw only label 0."""
        if len(self.classes) < 2:
            return np.full(len(features), float(0 not in self.classes))
        log_odds = self.classes[1].log_density(features) - self.classes[0].log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold``.

        Every row is scored on its text alone, regardless of id, and null text is treated as empty. Existing columns
        with these names are overwritten, and empty input gives empty output. No shuffle is needed.
        """

        def score_batch(texts: pa.Array) -> dict:
            return {"score": self.probabilities(document_statistics(texts))}

        scored = with_text_columns(docs, score_batch, score="double")
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_accepted(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Filter to the rows that ``score`` predicts as high quality, preserving their original columns and values."""
        scored = self.score(docs.select("text", struct("*").alias("row")), threshold)
        return scored.filter("predicted = 1").select("row.*")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.3, shrinkage: float = 0.3
) -> QualityModel:
    """Train on all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage`` is the weight of the
    overall variances. Null or invalid labels and ids with conflicting labels are ignored. Duplicate labels count once.
    """
    valid = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    mean_labels = valid.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        avg("quality").alias("quality")
    )
    clean_labels = store(mean_labels.filter("quality IN (0, 1)"))
    candidates = prefilter_by_batch_keys(
        select_texts(docs), clean_labels.rows, ["doc_id"], clean_labels.count
    )
    features = with_text_columns(candidates, _extract_features, x="array<double>").drop(
        "text"
    )

    feature_indices = range(len(STATISTICS))
    means = ", ".join(f"avg(x[{i}])" for i in feature_indices)
    products = ", ".join(
        f"avg(x[{min(i, j)}] * x[{max(i, j)}])"
        for i in feature_indices
        for j in feature_indices
    )
    aggregates = [count("*"), expr(f"array({means})"), expr(f"array({products})")]
    moments = (
        features.join(clean_labels.rows, "doc_id")
        .groupBy("quality")
        .agg(*aggregates)
        .collect()
    )
    if not moments:
        return QualityModel({})
    return _fit(*map(np.array, zip(*moments)), pooling, shrinkage)


def _extract_features(texts: pa.Array) -> dict:
    features = document_statistics(texts)
    return {
        "x": Ragged.of_sizes(
            features.ravel(), np.full(len(texts), len(STATISTICS))
        ).to_lists()
    }


def _fit(
    labels: np.ndarray,
    counts: np.ndarray,
    means: np.ndarray,
    products: np.ndarray,
    pooling: float,
    shrinkage: float,
) -> QualityModel:
    priors = counts / counts.sum()
    class_covs = (
        products.reshape(-1, len(STATISTICS), len(STATISTICS))
        - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.tensordot(priors, class_covs, 1)
    variances = np.diag(pooled_cov) + priors @ np.square(means - priors @ means)
    diagonal = np.diag(shrinkage * variances + _MIN_VARIANCE)
    covariances = (1 - shrinkage) * (
        (1 - pooling) * class_covs + pooling * pooled_cov
    ) + diagonal
    return QualityModel(
        {
            int(label): Gaussian.of(*params)
            for label, *params in zip(labels, priors, means, covariances)
        }
    )
