"""Named queries over scored rows: thresholds, confusion counts and metrics.

They use stand-in scores that need no fitted model (each test rating scored by its movie's
training high-rating rate, see :func:`cinerate.plans.inputs.stand_in_scores`), so the
evaluation operators can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerate.operators import evaluate
from cinerate.plans.inputs import stand_in_test_scores


def _predicted(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    return evaluate.apply_threshold(stand_in_test_scores(spark, root), t, "score", "prediction")


def apply_threshold(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    """Test rows with an inclusive 0/1 prediction at threshold ``t``."""
    return _predicted(spark, root, t).select("user_id", "movie_id", "label", "score", "prediction")


def confusion_counts(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    """Test rows per observed (label, prediction)."""
    return evaluate.confusion_counts(_predicted(spark, root, t), "label", "prediction")


def confusion_matrix(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    """TN, FP, FN and TP of the thresholded test rows."""
    return evaluate.confusion_matrix(_predicted(spark, root, t), "label", "prediction")


def binary_metrics(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    """Accuracy and positive-class precision, recall and F1."""
    return evaluate.binary_metrics(_predicted(spark, root, t), "label", "prediction")


def weighted_metrics(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1."""
    return evaluate.weighted_metrics(_predicted(spark, root, t), "label", "prediction")


def auc_pr(spark: SparkSession, root: str) -> DataFrame:
    """Area under the precision-recall curve of the test scores."""
    return evaluate.auc_pr_frame(stand_in_test_scores(spark, root), "label", "score")


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted metrics at thresholds 0.3 to 0.7, rounded to four places."""
    return evaluate.threshold_sweep(stand_in_test_scores(spark, root), evaluate.THRESHOLDS,
                                    "label", "score")


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The sweep threshold with the best rounded class-weighted F1."""
    return evaluate.best_threshold(threshold_sweep(spark, root), "f1")
