"""Logistic regression on rows with an array of ``features`` and a boolean ``label``."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.timeline import Timeline, total

# The GLM's Newton solver needs only a few passes over the data; LogisticRegression needs dozens.
Model = GeneralizedLinearRegressionModel

# Round scores for reproducibility: floating-point sums over partitions vary slightly between runs.
_SCORE_DECIMALS = 6


def fit(examples: DataFrame, feature_count: int, regularization: float) -> Model:
    """Fit a model, adding two low-weight dummy rows in case either or both classes are missing."""
    dummy_rows = examples.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), feature_count).alias("features"),
        (F.col("id") == 1).alias("label"),
        F.lit(0.01).alias("weight"),
    )
    weighted = examples.select("features", "label", F.lit(1.0).alias("weight")).union(
        dummy_rows
    )
    training = weighted.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("label").cast("double"),
        }
    )
    return GeneralizedLinearRegression(
        family="binomial", regParam=regularization, weightCol="weight", tol=1e-4
    ).fit(training)


def with_score(df: DataFrame, model: Model) -> DataFrame:
    """Replace ``features`` with ``score``, the predicted probability of the positive class."""
    predictions = model.transform(
        df.withColumn("features", array_to_vector(F.col("features")))
    )
    score = F.round("prediction", _SCORE_DECIMALS)
    return predictions.select(*df.columns, score.alias("score")).drop("features")


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the ``positives``, ``negatives`` and the exact area under the ROC curve.

    ``auc`` is the fraction of positive-negative pairs that ``score`` ranks correctly, with ties
    counting as half. It is null if either class is missing.
    """
    score_bin = (
        F.round(F.col("score") * 10**_SCORE_DECIMALS).cast("bigint").alias("level")
    )
    bin_counts = scored.groupBy(score_bin).agg(
        F.count_if("label").alias("positives"),
        F.count_if(~F.col("label")).alias("negatives"),
    )
    ranked = (
        Timeline.of(bin_counts, [], [F.col("level")])
        .before(lower=total(F.col("negatives")))
        .rows
    )
    positives, negatives = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("positives", "negatives")
    )
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("lower") + F.col("negatives") / 2)
    )
    return ranked.agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "auc"
        ),
    )
