"""Models and sketches: fitted probabilities against a NumPy Newton fit, the classifier against
the majority baseline, tuning and cross-validation invariants, and the sketches' error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerate.operators import approx, evaluate, model
from cinerate.plans import analysis, inputs, modeling
from cinerate.schemas import LABEL, MODEL_INPUTS, MOVIES, RATERS, RATINGS


def newton_logistic(x: np.ndarray, y: np.ndarray, iters: int = 50) -> np.ndarray:
    """Unpenalised logistic regression with intercept by Newton's method."""
    a = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(a.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (y - p)
        hess = a.T @ (a * (p * (1 - p))[:, None])
        w += np.linalg.solve(hess, grad)
    return w


def test_probabilities_match_newton_fit(spark, small):
    table = model.model_rows(inputs.features_with_split(spark, small))
    train = table.filter(F.col("split") == "train")
    test = table.filter(F.col("split") == "test")
    fitted = model.fit_classifier(train)
    scored = model.score(fitted, test).select("user_id", "movie_id", "prob_positive").toPandas()
    tr = train.select(*MODEL_INPUTS, LABEL).toPandas().astype(float)
    te = test.select("user_id", "movie_id", *MODEL_INPUTS).toPandas()
    # movie_age is an exact linear function of release_year, so it adds nothing to the span
    # with an intercept; the probabilities are the same without it.
    cols = [c for c in MODEL_INPUTS if c != "movie_age"]
    sd = tr[cols].std(ddof=1).replace(0, 1.0)
    w = newton_logistic((tr[cols] / sd).to_numpy(), tr[LABEL].to_numpy())
    xt = (te[cols].astype(float) / sd).to_numpy()
    p = 1 / (1 + np.exp(-(w[0] + xt @ w[1:])))
    merged = te[["user_id", "movie_id"]].assign(expected=p).merge(scored, on=["user_id", "movie_id"])
    assert len(merged) == len(te)
    assert np.max(np.abs(merged["expected"] - merged["prob_positive"])) < 2e-3


def test_classifier_beats_majority_baseline(spark, small):
    quality = modeling.train_high_rating_classifier(spark, small).first()
    baseline = modeling.majority_baseline(spark, small)
    base_acc = baseline.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).first()[0]
    assert quality.accuracy > base_acc
    assert 0.0 < quality.auc_pr <= 1.0
    assert quality.n_train > quality.n_test > 0


def test_tuning_grid(spark, small):
    grid = modeling.tune_high_rating_classifier(spark, small).collect()
    assert len(grid) == 9 and sum(r.is_best for r in grid) == 1
    unpenalised = {r.mean_auc_pr for r in grid if r.reg_param == 0}
    assert len(unpenalised) == 1
    best = next(r for r in grid if r.is_best)
    assert best.mean_auc_pr == max(r.mean_auc_pr for r in grid)


def test_tuning_passes_over_the_rows_for_all_grid_points_at_once(spark, small):
    """A grid of three folds needs about as many jobs as one fit, not one fit's jobs for each point and fold."""
    rows = model.persist(model.model_rows(inputs.features_with_split(spark, small)).where("split = 'train'").select(*MODEL_INPUTS, LABEL, "fold"))
    rows.count()
    spark.sparkContext.setJobGroup("tuning", "tuning")
    model.tune_classifier(rows)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("tuning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    rows.unpersist()
    assert 0 < len(jobs) < 120


def test_leak_free_cross_validation_covers_training_rows(spark, small):
    folds = modeling.leak_free_cross_validation(spark, small).orderBy("fold").collect()
    n_train = inputs.features_with_split(spark, small).filter(F.col("split") == "train")
    n_train = model.model_rows(n_train).count()
    assert [r.fold for r in folds] == [0, 1, 2]
    # The validation folds partition the complete training rows; each fit uses the rest.
    assert sum(r.n_valid for r in folds) == n_train
    for r in folds:
        assert r.n_fit + r.n_valid == n_train
        assert 0.0 < r.accuracy <= 1.0 and 0.0 < r.auc_pr <= 1.0


def test_approx_distinct_raters_within_bounds(spark, odd):
    est = {r.genre: r.n_users_est
           for r in analysis.approx_distinct_raters_per_genre(spark, odd).collect()}
    genre_rows = analysis.explode_rating_genres(spark, odd)
    exact = {r.genre: r.n for r in genre_rows.groupBy("genre").agg(
        F.countDistinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for g, n in exact.items():
        if n < 100:
            assert abs(est[g] - n) <= 1
        else:
            assert abs(est[g] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bounds(spark, odd):
    got = {r.q: r.value for r in analysis.approx_ratings_per_user_quantiles(spark, odd).collect()}
    counts = sorted(r.c for r in inputs.joined(spark, odd).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("c")).collect())
    n = len(counts)

    def exact(p: float) -> int:
        p = min(max(p, 0.0), 1.0)
        k = max(int(np.ceil(p * n)), 1)
        return counts[k - 1]

    for q, v in got.items():
        assert exact(q - 0.01) <= v <= exact(q + 0.01)


def test_heavy_hitters_include_blockbuster(spark, odd):
    events = inputs.table(spark, odd, "rating_events")
    got = {r.movie_id: r.n_est for r in approx.heavy_hitters(events, "movie_id").collect()}
    total = events.count()
    exact = {r.movie_id: r.n for r in events.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert 17 in got
    for m, n in exact.items():
        if n >= 0.01 * total:
            assert m in got and abs(got[m] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert m not in got


def test_group_statistics_stage_and_leak_free_pipeline(spark, small):
    from cinerate.operators.features import build_row_features

    rows = build_row_features(inputs.joined(spark, small))
    fit_rows = rows.filter(F.col("user_id") % 2 == 0)
    held_out = rows.filter(F.col("user_id") % 2 == 1)
    stage = model.GroupStatistics().fit(fit_rows)
    mean = fit_rows.agg(F.avg("rating")).first()[0]
    attached = stage.transform(held_out).select("user_avg_rating", "user_rating_count").distinct()
    # Every held-out user is unseen by the fitting rows.
    assert [tuple(r) for r in attached.collect()] == [(mean, 0)]
    stage.release()
    pipeline = model.leak_free_classifier().fit(fit_rows)
    scored = pipeline.transform(held_out)
    complete = model.model_rows(held_out, [c for c in MODEL_INPUTS
                                           if c not in model.STAT_COLUMNS]).count()
    assert scored.count() == complete
    pipeline.stages[0].release()


def test_chosen_threshold_is_the_best_of_the_sweep(spark, small, tmp_path):
    row = modeling.choose_fitted_threshold(spark, small, out=str(tmp_path)).first()
    scored = spark.read.parquet(f"{tmp_path}/scored").collect()
    assert row.n_test == len(scored) > 0

    def weighted_f1(t):
        total = 0.0
        for side in (0, 1):
            hits = sum(r.high_rating == side and (r.prob_positive >= t) == side for r in scored)
            observed = sum(r.high_rating == side for r in scored)
            predicted = sum((r.prob_positive >= t) == side for r in scored)
            total += observed / len(scored) * (2 * hits / (observed + predicted) if observed + predicted else 0)
        return total

    best = max((0.3, 0.4, 0.5, 0.6, 0.7), key=lambda t: (round(weighted_f1(t), 4), -t))
    assert row.threshold == best and abs(row.weighted_f1 - weighted_f1(best)) < 1e-9


def test_feature_sets_share_their_rows(spark, small):
    rows = {r.feature_set: r for r in modeling.compare_feature_sets(spark, small).collect()}
    assert list(rows) == ["all", "strong", "age_categories", "genres", "interaction"]
    assert len({r.n_test for r in rows.values()}) == 1
    plain = modeling.train_high_rating_classifier(spark, small).first()
    assert abs(rows["all"].accuracy - plain.accuracy) < 1e-9 and abs(rows["all"].auc_pr - plain.auc_pr) < 1e-6


@pytest.fixture
def few_ratings(spark, tmp_path):
    """A folder of tables in which 30 users rate 12 movies."""
    ratings = [(u, m, 1 + (u * m + u) % 5, 1_600_000_000 + 60 * u + m) for u in range(30) for m in range(12) if (u + m) % 3]
    tables = {"ratings": (ratings, RATINGS), "movies": ([(m, f"Film {m} ({1950 + 3 * m})", "Drama|War" if m % 2 else "Comedy") for m in range(12)], MOVIES),
              "raters": ([(u, "FM"[u % 2], (18, 25, 35)[u % 3], u % 7, "12345") for u in range(30)], RATERS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("query", [modeling.scaled_model_inputs, modeling.score_test_ratings])
def test_feature_rows_are_derived_once_for_fitting_and_result(spark, few_ratings, query):
    result = query(spark, few_ratings)
    assert result.count() > 0
    assert not any("/ratings.parquet/" in file for file in result.inputFiles())  # the source tables are not read again
