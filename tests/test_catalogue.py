"""Predictions, recommendations and the refreshed analysis table against plain recomputation."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cinerate.operators import recommend
from cinerate.plans.inputs import joined, table
from cinerate.operators import tastes


def test_recommendations_match_scoring_every_pair(spark):
    rows = [(u, m, 1 + (u * m + m) % 5) for u in range(9) for m in range(30) if (u * 7 + m * m) % (u + 2) == 0 or m == u]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int")
    model = recommend.fit_stars(ratings)
    users, movies = (dict(map(tuple, side.collect())) for side in (model.users, model.movies))
    seen = defaultdict(set)
    for u, m, _ in rows:
        seen[u].add(m)
    expected = {(u, n, m) for u in users for n, m in enumerate(
        sorted(movies.keys() - seen[u], key=lambda m: (-movies[m], m))[:10], start=1)}
    got = recommend.recommend(model, ratings).collect()
    assert {(r.user_id, r["rank"], r.movie_id) for r in got} == expected and len(got) == len(expected)
    assert all(abs(r.predicted_rating - model.mean - users[r.user_id] - movies[r.movie_id]) < 1e-9 for r in got)


def test_rules_match_counting_every_set(spark):
    rows = [(u, m, 5 if (u * m + u) % 3 else 2, ["A|B", "B", "C|A|A", "", "D|B"][m % 5]) for u in range(40) for m in range(8) if (u + m * m) % 4]
    joined_rows = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, genres string")
    baskets = {"movie": defaultdict(set), "genre": defaultdict(set)}
    for u, m, stars, genres in rows:
        if stars >= 4:
            baskets["movie"][u].add(str(m))
            baskets["genre"][u].update(genres.split("|"))
    wanted = {}
    for kind, users in baskets.items():
        items = sorted(set().union(*users.values()))
        share = {s: sum(s <= b for b in users.values()) / len(users)
                 for n in range(1, len(items) + 1) for s in map(frozenset, itertools.combinations(items, n))}
        for s, support in share.items():
            for last in s if len(s) > 1 and support >= 0.1 else ():
                if support / share[s - {last}] >= 0.5:
                    confidence = support / share[s - {last}]
                    wanted[kind, "|".join(sorted(s - {last})), last] = pytest.approx((support, confidence, confidence / share[frozenset([last])]))
    got = {tuple(r[:3]): tuple(r[3:]) for r in tastes.liked_together(joined_rows, support=0.1).collect()}
    assert got == wanted and len(got) > 20


def test_planted_taste_groups_are_found(spark):
    pick = random.Random(6)
    usual = {0: ["Action", "Action|War", "War"], 1: ["Comedy", "Comedy|Romance", "Romance"], 2: ["Horror", "Thriller", "unlisted"]}
    planted = {u: 0 if u >= 90 else u % 3 for u in range(110)}
    rows = [(u, n, 1 + n % 5, pick.choice(usual[g])) for u, g in planted.items() for n in range(20)]
    found = tastes.taste_groups(spark.createDataFrame([*rows, (999, 1, 5, "unlisted")], "user_id long, movie_id long, rating int, genres string"))
    groups = defaultdict(set)
    for r in found.users.collect():
        groups[r.group_id].add(r.user_id)
    wanted = [{u for u, g in planted.items() if g == kind} for kind in range(3)]
    assert groups[1] == wanted[0] and set(map(frozenset, groups.values())) == set(map(frozenset, wanted)) and set(groups) == {1, 2, 3}
    assert found.fits.orderBy(F.desc("mean_silhouette")).first().n_groups == 3 and found.groups.agg(F.sum("n_users")).first()[0] == 110


def test_groups_of_all_numbers_are_fitted_in_the_same_passes(spark, small):
    rows = tastes.user_tastes(joined(spark, small)).withColumn("features", array_to_vector("taste")).repartition(4, "user_id").sortWithinPartitions("user_id").persist()
    found = tastes.group_centres(rows, (2, 5), seed=7)
    fits = tastes.silhouettes(rows, found)
    for k in (2, 5):
        alone = KMeans(k=k, seed=7, maxIter=100, tol=1e-9).fit(rows)
        assert np.allclose(found[k], alone.clusterCenters(), atol=1e-9)
        assert fits[k] == pytest.approx(ClusteringEvaluator().evaluate(alone.transform(rows)), abs=1e-9)
    rows.unpersist()
