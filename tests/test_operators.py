"""Operators on small hand-built rows, checked by hand arithmetic, NumPy or brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerate.functions import columns as C
from cinerate.operators import cleaning, evaluate, explore, quality
from cinerate.operators.joins import drop_orphans, find_orphans


def test_deduplicate_prefers_latest_then_highest_nulls_lowest(spark):
    rows = [(1, 1, 3, 10), (1, 1, 5, 10), (1, 1, 4, None), (1, 1, None, 10),
            (2, 2, None, None), (2, 2, 1, None),
            (3, 3, 2, 7), (3, 3, 2, 7)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, ts bigint")
    out = {(r.user_id, r.movie_id): (r.rating, r.ts)
           for r in cleaning.deduplicate_ratings(df).collect()}
    assert out == {(1, 1): (5, 10), (2, 2): (1, None), (3, 3): (2, 7)}
    again = cleaning.deduplicate_ratings(cleaning.deduplicate_ratings(df))
    assert sorted(again.collect()) == sorted(cleaning.deduplicate_ratings(df).collect())


def test_clean_join_is_idempotent_and_orphans_partition(spark, odd):
    from cinerate.plans.inputs import sources
    ratings, raters, movies = sources(spark, odd)
    joined = cleaning.clean_and_join(ratings, raters, movies)
    again = cleaning.clean_and_join(joined.select("user_id", "movie_id", "rating", "ts"),
                                    raters, movies)
    assert sorted(again.collect()) == sorted(joined.collect())
    assert joined.filter(~F.col("rating").between(1, 5)).count() == 0
    kept = drop_orphans(ratings, raters, "user_id").count()
    lost = find_orphans(ratings, raters, "user_id").count()
    assert kept + lost == ratings.count()


@pytest.mark.parametrize("title,year", [
    ("Heat (1995)", 1995), ("X (1931) (1998)", 1931), ("Y (1999 remaster)", None),
    ("Z 1999", None), (None, None), ("Café (١٩٩٩) (2001)", 2001),
])
def test_release_year(spark, title, year):
    df = spark.createDataFrame([(title,)], "title string")
    assert df.select(C.release_year("title")).first()[0] == year


@pytest.mark.parametrize("genres,n,first", [
    ("Action|Drama", 2, "Action"), ("", 1, ""), (None, None, None), ("A||B|", 4, "A"),
    ("drama ", 1, "drama "),
])
def test_genre_pieces(spark, genres, n, first):
    df = spark.createDataFrame([(genres,)], "genres string")
    row = df.select(C.num_genres("genres"), C.primary_genre("genres")).first()
    assert tuple(row) == (n, first)


def test_utc_time_parts(spark):
    rows = [(0,), (1735689599,), (-1,), (None,)]
    df = spark.createDataFrame(rows, "ts bigint")
    parts = C.utc_time_parts("ts")
    got = [tuple(r) for r in df.select(parts["weekday"], parts["month"], parts["hour"]).collect()]
    # 1970-01-01 was a Thursday; 2024-12-31 23:59:59 a Tuesday; one second before 1970 is
    # Wednesday 31 December, 23h.
    assert got == [(4, 1, 0), (2, 12, 23), (3, 12, 23), (None, None, None)]


def test_split_bucket_matches_python(spark):
    keys = [(u, m) for u in (1, 17, 123456, 2 ** 33) for m in (1, 17, 99999)]
    df = spark.createDataFrame(keys, "user_id bigint, movie_id bigint")
    got = [r[0] for r in df.select(C.split_bucket()).collect()]
    m = 2147483647
    want = [((((u * 1000003 + mv * 7919 + 42) % m) ** 2) % m) % 100 for u, mv in keys]
    assert got == want


def test_repair_range_keeps_null(spark):
    df = spark.createDataFrame([(0,), (3,), (9,), (None,)], "rating int")
    got = [tuple(r) for r in quality.repair_range(df).collect()]
    assert got == [(1, True), (3, False), (5, True), (None, False)]


def test_impute_median_interpolates(spark):
    df = spark.createDataFrame([(1990,), (2000,), (None,), (1995,), (2010,)], "y int")
    got = [tuple(r) for r in quality.impute(df, ["y"], "median", flag="filled").collect()]
    assert got == [(1990.0, False), (2000.0, False), (1997.5, True), (1995.0, False),
                   (2010.0, False)]


@pytest.mark.parametrize("values,bins", [
    ([random.Random(7).uniform(1, 5) for _ in range(500)] + [1.0, 5.0, 3.0], 30),
    ([3.0] * 10, 5),
    ([1, 2, 2, 3, 10, 10, 10], 50),
])
def test_histogram_matches_numpy(spark, values, bins):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = explore.histogram(df, "v", bins).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins=bins)
    assert [r.n for r in got] == counts.tolist()
    assert [r.bin for r in got] == list(range(1, bins + 1))
    assert sum(r.n for r in got) == len(values)
    assert got[0].lower == pytest.approx(edges[0]) and got[-1].upper == pytest.approx(edges[-1])


SCORED = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.5, 0), (0.4, 1), (0.3, 0), (0.1, 0)]


def test_metrics_on_hand_computed_example(spark):
    df = spark.createDataFrame(SCORED, "score double, label int")
    pred = evaluate.apply_threshold(df, 0.5)
    cm = evaluate.confusion_matrix(pred).first()
    assert (cm.tp, cm.fp, cm.fn, cm.tn) == (3, 2, 1, 2)
    b = evaluate.binary_metrics(pred).first()
    assert (b.accuracy, b.precision, b.recall) == (0.625, 0.6, 0.75)
    assert b.f1 == pytest.approx(2 / 3)
    w = evaluate.weighted_metrics(pred).first()
    assert w.weighted_precision == pytest.approx(0.63333, abs=1e-4)
    assert w.weighted_recall == pytest.approx(0.625)
    assert w.weighted_f1 == pytest.approx(0.6190, abs=1e-4)
    always = evaluate.weighted_metrics(df.withColumn("prediction", F.lit(1.0))).first()
    assert (always.weighted_precision, always.weighted_recall) == (0.25, 0.5)
    assert always.weighted_f1 == pytest.approx(1 / 3)
    assert evaluate.auc_pr(df) == pytest.approx(0.79375)


def test_sweep_matches_mllib_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    rng = random.Random(3)
    rows = [(rng.random(), int(rng.random() < 0.6)) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, label int")
    sweep = {r.threshold: r for r in evaluate.threshold_sweep(df).collect()}
    for t, row in sweep.items():
        pred = evaluate.apply_threshold(df, t).withColumn("label", F.col("label").cast("double"))
        for metric, name in (("weightedPrecision", "precision"), ("weightedRecall", "recall"),
                             ("weightedFMeasure", "f1"), ("accuracy", "accuracy")):
            ev = MulticlassClassificationEvaluator(metricName=metric, labelCol="label")
            assert row[name] == pytest.approx(round(ev.evaluate(pred), 4), abs=1e-4)
    best = evaluate.best_threshold(evaluate.threshold_sweep(df)).first()
    assert best.f1 == max(r.f1 for r in sweep.values())


def test_empty_predictions_give_null_accuracy(spark):
    df = spark.createDataFrame([], "label int, prediction double")
    row = evaluate.binary_metrics(df).first()
    assert row.accuracy is None and row.precision == 0.0 and row.f1 == 0.0


def test_top_k_per_group_and_share(spark):
    rows = [(g, m) for g, m, n in [("A", 1, 5), ("A", 2, 5), ("A", 3, 2), ("A", 4, 9), ("B", 7, 1)]
            for _ in range(n)]
    df = spark.createDataFrame(rows, "genres string, movie_id bigint").withColumn(
        "title", F.concat(F.lit("t"), F.col("movie_id").cast("string")))
    top = [tuple(r) for r in explore.top_movies_per_genre(df, 3).orderBy("genre", "rank").collect()]
    assert top == [("A", 1, 4, "t4", 9), ("A", 2, 1, "t1", 5), ("A", 3, 2, "t2", 5),
                   ("B", 1, 7, "t7", 1)]


def test_hot_keys_give_whole_results(spark):
    # Made-up history where one (user, movie) pair holds a third of all rows and one movie
    # draws most of the rest.
    rng = random.Random(11)
    rows = [(1, 17, rng.randint(1, 5), rng.randint(0, 50)) for _ in range(3000)]
    rows += [(u, 17 if u % 2 else rng.randint(1, 40), rng.randint(0, 7), rng.randint(0, 50))
             for u in range(2, 6002)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, ts bigint")
    raters = spark.createDataFrame([(u, "F", 25, 1, "00000") for u in range(1, 6002)],
                                   "user_id bigint, gender string, age int, occupation int, "
                                   "zip_code string").repartition(4)
    movies = spark.createDataFrame([(m, f"M{m} (1999)", "Drama") for m in range(1, 41)],
                                   "movie_id bigint, title string, genres string")
    best = {}
    for u, m, r, t in rows:
        cur = best.get((u, m))
        if cur is None or (t, r) > cur:
            best[(u, m)] = (t, r)
    want = sorted((u, m, r, t) for (u, m), (t, r) in best.items() if 1 <= r <= 5)
    joined = cleaning.clean_and_join(ratings.repartition(8), raters, movies)
    got = sorted(tuple(r) for r in joined.select("user_id", "movie_id", "rating", "ts").collect())
    assert got == want
    pop = {r.movie_id: r.popularity for r in explore.movie_profiles(joined).collect()}
    assert pop[17] == sum(1 for (u, m, *_) in want if m == 17)


def test_repair_range_rescales_from_ten_points(spark):
    df = spark.createDataFrame([(1,), (6,), (10,), (None,)], "rating int")
    got = [tuple(r) for r in quality.repair_range(df, from_scale=(1, 10)).collect()]
    # 1 + (v - 1) * 4 / 9, rounded: 6 -> 3.22 -> 3.
    assert got == [(1, False), (3, True), (5, True), (None, False)]


def test_split_sides_are_disjoint_and_complete(spark):
    from cinerate.operators import model
    df = spark.range(2000).selectExpr("id AS user_id", "id % 37 AS movie_id")
    for keys in (True, False):
        train, test = model.split_train_test(df, 0.8, seed=42, keys=keys)
        a = {(r.user_id, r.movie_id) for r in train.select("user_id", "movie_id").collect()}
        b = {(r.user_id, r.movie_id) for r in test.select("user_id", "movie_id").collect()}
        assert not a & b and len(a | b) == 2000
        assert 0.7 < len(a) / 2000 < 0.9
