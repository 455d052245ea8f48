"""Calibration: turning a classifier's scores into probabilities that hold true.

Isotonic regression keeps the scores' order and moves them to the share of positives actually seen.
It should be fitted on rows that the classifier has not learnt from.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.schemas import LABEL


def fit_calibration(scored: DataFrame, label: str = LABEL, score: str = "prob_positive", out: str = "prob_calibrated") -> IsotonicRegressionModel:
    """The never-falling function of ``score`` with the least squared error to ``label``.

    Its ``transform`` adds ``out``. Scores between two of the fitted rows get a value on the line between
    theirs, scores outside their range that of the nearest. Each partition pools its own rows first;
    only what is left of them reaches Spark's driver.
    """
    return IsotonicRegression(featuresCol=score, labelCol=label, predictionCol=out).fit(scored.select(label, score))


def calibration_error(rows: DataFrame, probability: str, label: str = LABEL, bins: int = 10) -> DataFrame:
    """One row: how far probabilities are from the observed share of positives, on average over equal-width bins."""
    number = F.least(F.floor(F.col(probability) * bins), F.lit(bins - 1))
    apart = rows.groupBy(number.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.abs(F.sum(F.col(probability) - F.col(label))).alias("apart"))
    return apart.agg((F.sum("apart") / F.sum("n")).alias("calibration_error"))
