"""Evaluation of binary predictions: confusion counts, metrics, thresholds and AUC-PR.

These accept any table with a 0/1 label and a prediction or score; they do not need a model.
Each metric family is one aggregate over the scored rows (all confusion cells, or all cells at
every threshold, counted in the same pass) followed by arithmetic on a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.functions.columns import round_half_away

THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)


def apply_threshold(scored: DataFrame, t: float = 0.5, score: str = "score",
                    out: str = "prediction") -> DataFrame:
    """1.0 where ``score >= t`` (a score exactly at ``t`` is positive), else 0.0.

    MLlib's own ``prediction`` is strict (``probability > threshold``); this rule is inclusive.
    """
    return scored.withColumn(out, (F.col(score) >= F.lit(t)).cast("double"))


def confusion_counts(pred: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Row count per observed (label, prediction) pair."""
    return pred.groupBy(label, prediction).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def _cells(label: Column, positive: Column) -> dict[str, Column]:
    """Conditional counts of the four confusion cells."""
    y = label == 1
    p = positive
    return {"tn": F.count_if(~y & ~p), "fp": F.count_if(~y & p),
            "fn": F.count_if(y & ~p), "tp": F.count_if(y & p)}


def confusion_matrix(pred: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """TN, FP, FN and TP in one row; absent cells are 0."""
    cells = _cells(F.col(label), F.col(prediction) == 1)
    return pred.agg(*[c.cast("long").alias(n) for n, c in cells.items()])


def _ratio(a: Column, b: Column) -> Column:
    """``a / b`` as a double, 0 on a zero denominator."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(2.0 * p * r, p + r)


def binary_columns(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Accuracy (NULL on no rows) and positive-class precision, recall and F1."""
    n = tn + fp + fn + tp
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return {"accuracy": F.when(n > 0, (tp + tn).cast("double") / n),
            "precision": precision, "recall": recall, "f1": _f1(precision, recall)}


def weighted_columns(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Accuracy and per-class precision, recall and F1 averaged by true-class share.

    Weighted recall equals accuracy. Zero denominators give 0; accuracy on no rows is NULL.
    """
    n = tn + fp + fn + tp
    pos, neg = tp + fn, tn + fp
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    w1, w0 = _ratio(pos, n), _ratio(neg, n)
    accuracy = F.when(n > 0, (tp + tn).cast("double") / n)
    return {"accuracy": accuracy,
            "weighted_precision": w0 * p0 + w1 * p1,
            "weighted_recall": w0 * r0 + w1 * r1,
            "weighted_f1": w0 * _f1(p0, r0) + w1 * _f1(p1, r1)}


def binary_metrics(pred: DataFrame, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """Accuracy and positive-class precision, recall and F1 in one row."""
    cm = confusion_matrix(pred, label, prediction)
    cols = binary_columns(*[F.col(c) for c in ("tn", "fp", "fn", "tp")])
    return cm.select(*[c.alias(n) for n, c in cols.items()])


def weighted_metrics(pred: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 in one row."""
    cm = confusion_matrix(pred, label, prediction)
    cols = weighted_columns(*[F.col(c) for c in ("tn", "fp", "fn", "tp")])
    return cm.select(*[c.alias(n) for n, c in cols.items()])


def all_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Both families, positive-class and class-weighted, from one confusion aggregate."""
    cm = confusion_matrix(pred, label, prediction)
    cells = [F.col(c) for c in ("tn", "fp", "fn", "tp")]
    cols = {**binary_columns(*cells), **weighted_columns(*cells)}
    return cm.select(*[cols[n].alias(n) for n in (
        "accuracy", "precision", "recall", "f1",
        "weighted_precision", "weighted_recall", "weighted_f1")])


def compare_models(predictions: dict[str, DataFrame], label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """Both metric families for several models side by side, one row per model.

    Each model's metrics come from one confusion aggregate over its prediction table.
    """
    out = None
    for name, pred in predictions.items():
        row = all_metrics(pred, label, prediction).select(F.lit(name).alias("model"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
                    label: str = "label", score: str = "score", digits: int = 4) -> DataFrame:
    """Class-weighted metrics at each threshold (``score >= t`` is positive), one pass.

    All cells of all thresholds are counted by a single aggregate, then the per-threshold rows
    are unpacked from that one row. Values are rounded half away from zero to ``digits``.
    """
    y = F.col(label)
    s = F.col(score)
    structs = []
    for t in thresholds:
        cells = _cells(y, s >= F.lit(t))
        structs.append(F.struct(F.lit(float(t)).alias("threshold"),
                                *[c.cast("long").alias(n) for n, c in cells.items()]))
    counts = scored.agg(F.array(*structs).alias("_c")).select(F.inline("_c"))
    m = weighted_columns(*[F.col(c) for c in ("tn", "fp", "fn", "tp")])
    return counts.select(
        "threshold",
        round_half_away(m["weighted_precision"], digits).alias("precision"),
        round_half_away(m["weighted_recall"], digits).alias("recall"),
        round_half_away(m["weighted_f1"], digits).alias("f1"),
        round_half_away(m["accuracy"], digits).alias("accuracy"),
    ).orderBy("threshold")


def best_threshold(sweep: DataFrame, metric: str = "f1") -> DataFrame:
    """The threshold with the highest (already rounded) metric, lowest threshold on ties."""
    return (sweep.orderBy(F.col(metric).desc_nulls_last(), F.asc("threshold"))
            .limit(1).select("threshold", metric))


def auc_pr(scored: DataFrame, label: str = "label", score: str = "score",
           num_bins: int = 0) -> float:
    """Area under the precision-recall curve of raw scores.

    One point per distinct score (``num_bins=0``; a positive value down-samples the curve for
    speed), joined by straight lines and starting at recall 0 with the first point's precision.
    This is not average precision. MLlib computes it with a distributed sort of the distinct
    scores and per-partition cumulative counts, so no partition holds more than its share.
    """
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                       metricName="areaUnderPR", numBins=num_bins)
    data = scored.select(F.col(score).cast("double").alias(score),
                         F.col(label).cast("double").alias(label))
    return float(ev.evaluate(data))


def auc_pr_frame(scored: DataFrame, label: str = "label", score: str = "score",
                 num_bins: int = 0, name: str = "auc_pr") -> DataFrame:
    """:func:`auc_pr` as a one-row DataFrame."""
    value = auc_pr(scored, label, score, num_bins)
    return scored.sparkSession.createDataFrame([(value,)], f"{name} double")
