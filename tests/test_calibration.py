"""Calibrated probabilities, backtests by year, and saved models."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from cinerate.operators import model
from cinerate.operators.calibrate import calibration_error, fit_calibration
from cinerate.plans import modeling
from cinerate.plans.inputs import features_with_split, sources
from cinerate.schemas import LABEL

FIRST_OF_2023 = 1_672_531_200


def plain_isotonic(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct scores and their values: neighbouring groups are joined while they fall."""
    distinct, own = np.unique(score, return_inverse=True)
    groups = []
    for n, total in zip(np.bincount(own), np.bincount(own, label)):
        groups.append([total, n, 1])
        while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last)]
    return distinct, np.concatenate([np.full(size, total / n) for total, n, size in groups])


def test_calibration_is_isotonic_regression(spark):
    pick = np.random.default_rng(1)
    score = pick.integers(0, 60, 500) / 60
    label = (pick.random(500) < score ** 2).astype(int)
    rows = spark.createDataFrame(list(zip(score.tolist(), label.tolist())), "prob_positive double, high_rating int").repartition(4)
    fitted = fit_calibration(rows)
    asked = spark.createDataFrame([(x,) for x in np.linspace(-0.5, 1.5, 333).tolist()], "prob_positive double")
    got = np.array(fitted.transform(asked).orderBy("prob_positive").select("prob_calibrated").collect())[:, 0]
    assert np.allclose(got, np.interp(np.linspace(-0.5, 1.5, 333), *plain_isotonic(score, label)))
    before, after = (calibration_error(fitted.transform(rows), c).first()[0] for c in ("prob_positive", "prob_calibrated"))
    assert after < before / 2


def test_calibrated_classifier(spark, small, tmp_path):
    rows = modeling.calibrate_high_rating_classifier(spark, small, f"{tmp_path}/out").toPandas()
    split = model.model_rows(features_with_split(spark, small)).groupBy("split", "fold").count().collect()
    sizes = {(r.split, r.fold): r["count"] for r in split}
    assert (rows.side == "calibration").sum() == sizes["train", 0] and (rows.side == "test").sum() == sizes["test", None]
    held_back = rows[rows.side == "calibration"]
    assert abs(held_back.prob_calibrated.mean() - held_back.high_rating.mean()) < 1e-9
    x, y = plain_isotonic(held_back.prob_positive.to_numpy(), held_back.high_rating.to_numpy())
    assert np.allclose(rows.prob_calibrated, np.interp(rows.prob_positive, x, y))
    again = IsotonicRegressionModel.load(f"{tmp_path}/out/calibration").transform(spark.createDataFrame(rows[["prob_positive"]]))
    assert np.allclose(sorted(again.toPandas().prob_calibrated), sorted(rows.prob_calibrated))
    assert spark.read.parquet(f"{tmp_path}/out/calibration_error").count() == 2


def test_backtest_ignores_what_came_later(spark, small, tmp_path):
    whole = modeling.backtest_high_rating_classifier(spark, small, range(2022, 2023), f"{tmp_path}/whole").first()
    for name, rows in zip(("ratings", "raters", "movies"), sources(spark, small)):
        rows = rows.where(F.col("ts") < FIRST_OF_2023) if name == "ratings" else rows
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    past = modeling.backtest_high_rating_classifier(spark, str(tmp_path), range(2022, 2025), f"{tmp_path}/past").collect()
    assert [r.test_year for r in past] == [2022]
    assert np.allclose(whole, past[0], atol=1e-3) and whole[:3] == past[0][:3]
    scored = spark.read.parquet(f"{tmp_path}/whole/scored")
    assert scored.count() == whole.n_test and scored.where(F.year(F.timestamp_seconds("ts")) != 2022).isEmpty()


def test_tuned_model_is_saved_and_gives_the_same_predictions(spark, small, tmp_path):
    best = modeling.tune_high_rating_classifier(spark, small, f"{tmp_path}/tuned").where("is_best").first()
    rows = model.model_rows(features_with_split(spark, small))
    saved = PipelineModel.load(f"{tmp_path}/tuned/model")
    refitted = model.fit_classifier(rows.where("split = 'train'"), reg_param=best.reg_param, elastic_net_param=best.elastic_net_param)
    one, other = (model.score(m, rows.where("split = 'test'")).orderBy("user_id", "movie_id").select("prob_positive", LABEL).toPandas() for m in (saved, refitted))
    assert np.allclose(one.prob_positive, other.prob_positive, atol=1e-3)
