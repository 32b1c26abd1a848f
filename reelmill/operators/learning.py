"""Small models that are fitted on the cluster and applied as ordinary DataFrame code."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    log1p,
    transform,
    when,
)

from reelmill.scratch import materialize


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return an expression for the positive-class probability.

    Features should be on a logarithmic or similar scale. Rows whose features match to one decimal
    place are merged into a weighted example, so each optimiser pass reads a small table. If the
    training data has fewer than two classes, the result is the smoothed positive rate.
    """
    quantized = array(*(floor(feature * 10 + 0.5) for feature in features)).alias(
        "point"
    )
    examples = materialize(
        train_df.groupBy(quantized, col(label_col).cast("int").alias("label")).count()
    )
    num_rows, num_positives = (
        examples.selectExpr("sum(count)", "sum(count * label)").fillna(0).first()
    )
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    vectors = examples.withColumn(
        "features", array_to_vector(transform("point", lambda x: x / 10))
    )
    model = LogisticRegression(
        regParam=1e-3, tol=1e-4, maxIter=50, weightCol="count"
    ).fit(vectors)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def classify_naive_bayes(
    words: DataFrame, labels: DataFrame, smoothing: float = 0.5
) -> DataFrame:
    """Classify documents from their distinct ``(id, word)`` rows and ``(id, label)`` examples.

    Returns the most likely ``label`` and its ``confidence`` for each ``id`` in ``words``. The model
    is a table joined on word, so the vocabulary can be any size, but the number of classes must be
    small. A document without words needs one row with a null word.
    """
    word_counts = materialize(
        words.dropna().join(labels, "id").groupBy("word", "label").count()
    )
    classes = (
        labels.groupBy("label")
        .agg(count("*").alias("documents"))
        .join(
            word_counts.groupBy("label").agg(F.sum("count").alias("words")),
            "label",
            "left",
        )
        .fillna(0)
        .orderBy("label")
        .collect()
    )
    if not classes:
        null_prediction = {"label": lit(None).cast("string"), "confidence": lit(0.0)}
        return words.select("id").distinct().withColumns(null_prediction)

    # log P(word | label) is this weight (0 for an unseen pair) minus a per-class normalizer.
    log_weight = log1p(col("count") / smoothing)
    model = materialize(
        word_counts.groupBy("word").agg(
            *(
                F.max(when(col("label") == row.label, log_weight).otherwise(0)).alias(
                    f"for{i}"
                )
                for i, row in enumerate(classes)
            )
        )
    )
    vocab_size = max(model.count(), 1)
    scores = (
        coalesce(F.sum(f"for{i}"), lit(0.0))
        - count("for0") * math.log(row.words / smoothing + vocab_size)
        + math.log(row.documents)
        for i, row in enumerate(classes)
    )
    return (
        words.join(model, "word", "left")
        .groupBy("id")
        .agg(array(*scores).alias("scores"))
        .withColumns(
            {"best": array_max("scores"), "names": lit([row.label for row in classes])}
        )
        .selectExpr(
            "id",
            "element_at(names, int(array_position(scores, best))) AS label",
            "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - best)) AS confidence",
        )
    )
