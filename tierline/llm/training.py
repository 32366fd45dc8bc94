"""Bounded training samples, sparse logistic regression and probability calibration."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.llm.arrays import to_list_array
from tierline.llm.frames import hash_sample, map_texts
from tierline.operators.aggregate import summarize

# Samples are small, and six or more partitions add a shuffle to every Spark ML iteration.
SAMPLE_PARTITIONS = 5

# Features use far more memory than their source text, so compute them in smaller slices.
FEATURE_SLICE_BYTES = 2**18

# The type tag of a sparse vector in Spark ML.
SPARSE_VECTOR_TYPE = 0


class SparseRows(NamedTuple):
    """CSR feature matrix: ``columns`` (sorted per row), ``values`` and row offsets in ``bounds``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Hash-sample at most ``max_rows`` documents and return each distinct ``text`` and its ``label``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicts
    resolve to 1. Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    valid_labels = labels.selectExpr("doc_id", "try_cast(label AS int) AS label").where(
        "label IN (0, 1)"
    )
    matched_labels = summarize(valid_labels, ["doc_id"], label="max(label)").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(hash_sample(matched_labels, "doc_id", max_rows))
    texts = (
        documents.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(sampled_labels, "doc_id")
    )
    return summarize(texts, ["text"], label="max(label)").repartition(SAMPLE_PARTITIONS)


def fit_sparse_logistic(
    train_df: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    num_features: int,
    *,
    ridge: float,
    steps: int,
    family: str = "binomial",
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression of ``label`` on ``text`` features; return weights and intercepts.

    The weight matrix has one row per feature. A binomial model has a single column, for class 1;
    a multinomial model has one column per class.
    """
    schema = StructType().add("features", VectorUDT()).add("label", "integer")
    vector_type = to_arrow_schema(schema).field("features").type

    def to_vectors(batch: pa.RecordBatch) -> dict:
        features = featurize(batch["text"])
        fields = [
            np.full(len(batch), SPARSE_VECTOR_TYPE, np.int8),
            np.full(len(batch), num_features, np.int32),
            to_list_array(features.columns.astype(np.int32), features.bounds),
            to_list_array(features.values.astype(np.float64), features.bounds),
        ]
        vectors = pa.StructArray.from_arrays(fields, vector_type.names).cast(
            vector_type
        )
        return {"features": vectors, "label": batch["label"]}

    labelled = train_df.selectExpr("text", "int(label) AS label")
    vectors = map_texts(labelled, to_vectors, schema, FEATURE_SLICE_BYTES)
    estimator = LogisticRegression(
        regParam=ridge, maxIter=steps, family=family, standardization=False
    )
    try:
        model = estimator.fit(vectors.persist())
    finally:
        vectors.unpersist()
    return (
        model.coefficientMatrix.toArray().T.astype(np.float32),
        model.interceptVector.toArray(),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(np.asarray(logits, np.float64) / 2)


class Calibration(NamedTuple):
    """Logistic calibration that maps each row's raw scores to a probability."""

    slopes: np.ndarray
    intercept: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of scores."""
        return sigmoid(scores @ self.slopes + self.intercept)


def calibrate(
    scores: np.ndarray, labels: np.ndarray, ridge: float = 0.1
) -> Calibration:
    """Fit Platt scaling on held-out scores.

    Targets are smoothed using the class counts, which keeps the coefficients finite when the
    classes are perfectly separable.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels, 1 - 1 / (num_positives + 2), 1 / (len(labels) - num_positives + 2)
    )
    design = np.column_stack([scores, np.ones(len(labels))])
    penalty = np.append(np.full(scores.shape[1], ridge), 1e-6)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(30):
        fitted = sigmoid(design @ weights)
        gradient = design.T @ (fitted - targets) + penalty * weights
        hessian = (design.T * (fitted * (1 - fitted))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return Calibration(weights[:-1], float(weights[-1]))
