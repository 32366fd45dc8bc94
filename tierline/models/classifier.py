"""Logistic regression with a fallback for training data with fewer than two classes."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.aggregate import summarize


def with_probabilities(
    df: DataFrame, train_df: DataFrame, features: Sequence[str], prior: Sequence[float]
) -> DataFrame:
    """Add a per-class ``probabilities`` array to ``df`` using a model fitted only on ``train_df``.

    ``train_df`` has a zero-based ``label``. ``features`` are SQL expressions that must evaluate to
    finite numbers. If the training data has a single class, that class gets probability 1; if it
    is empty, ``prior`` is used.
    """
    classes = range(len(prior))
    train_labels = (
        summarize(train_df, [], labels="collect_set(int(label))").first().labels
    )
    if len(train_labels) < 2:
        fallback = (
            [float(label in train_labels) for label in classes]
            if train_labels
            else list(prior)
        )
        return df.withColumn("probabilities", F.lit(fallback))

    vector = array_to_vector(
        F.expr(f"array({', '.join(f'double({f})' for f in features)})")
    )
    estimator = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
    model = estimator.fit(train_df.select(vector.alias("features"), "label"))
    probabilities = vector_to_array(F.col("probability"))
    padded = F.array(
        *(F.coalesce(F.get(probabilities, label), F.lit(0.0)) for label in classes)
    )
    scored = model.transform(df.withColumn("features", vector))
    return scored.select(*df.columns, padded.alias("probabilities"))
