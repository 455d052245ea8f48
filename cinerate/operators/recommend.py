"""Predicted stars, recommendations and similar movies from the clean ratings.

The model is additive: the overall mean, plus how far a movie lies above it, plus how far a user
rates above what their movies explain. Both effects are pulled towards 0 where there are few
ratings. Each is one aggregate, so the model grows with users and movies, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerate.functions.columns import primary_genre
from cinerate.operators.joins import join_spread
from cinerate.session import ship_package

MOVIE_PRIOR, USER_PRIOR, TASTE_PRIOR = 10.0, 5.0, 5.0
SHELVES = 32
#: Users whose lists are compared in one step.
USERS_AT_ONCE = 1000


class StarModel(NamedTuple):
    """The mean rating, ``(user_id, user_effect)`` and ``(movie_id, movie_effect)``."""

    mean: float
    users: DataFrame
    movies: DataFrame


def fit_stars(ratings: DataFrame) -> StarModel:
    """Fit the model to ``ratings`` (``user_id``, ``movie_id`` and ``rating`` are read).

    Effects are rounded, so movies with equal effects keep equal predictions for every user.
    """
    mean = ratings.agg(F.avg("rating")).first()[0]
    mean = 3.0 if mean is None else float(mean)

    def effect(rest: Column, prior: float) -> Column:
        return F.round(F.sum(rest) / (F.count(rest) + prior), 6)

    movies = ratings.groupBy("movie_id").agg(effect(F.col("rating") - mean, MOVIE_PRIOR).alias("movie_effect"))
    explained = join_spread(ratings.select("user_id", "movie_id", "rating"), movies, "movie_id")
    users = explained.groupBy("user_id").agg(
        effect(F.col("rating") - mean - F.col("movie_effect"), USER_PRIOR).alias("user_effect"))
    return StarModel(mean, users, movies)


def predict_stars(model: StarModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_rating`` from 1 to 5; unknown users and movies have no effect."""
    known = join_spread(rows, model.movies, "movie_id", "left").join(model.users, "user_id", "left")
    stars = model.mean + F.coalesce("movie_effect", F.lit(0.0)) + F.coalesce("user_effect", F.lit(0.0))
    return known.select(*rows.columns, F.greatest(F.lit(1.0), F.least(F.lit(5.0), stars)).alias("predicted_rating"))


def number_rows(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``place``, counted from 1 in the given order, without gathering it in one task.

    Rows are sorted into ranges, numbered within each, and moved up by the sizes of the ranges before.
    """
    parts = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = parts.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))  # one row per range
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (parts.withColumn("_within", within).join(before, "_range")
            .withColumn("place", F.col("_before") + F.col("_within")).drop("_range", "_before", "_within"))


def first_places(ranked: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """The top of every shelf with each movie's ``depth`` from 0, deep enough for ``k`` unseen movies of any user.

    ``ranked`` holds every movie once, with its ``shelf`` (a number below ``SHELVES``) and its ``place``, counted on
    from shelf to shelf. Nobody has to look deeper than the most active user's number of ratings and ``k`` more, so
    the result stays small however many movies there are.
    """
    most = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    first = ranked.groupBy("shelf").agg(F.min("place").alias("_first"))
    return (ranked.join(F.broadcast(first), "shelf").withColumn("depth", F.col("place") - F.col("_first"))
            .where(F.col("depth") < most + k).drop("place", "_first").checkpoint())


def first_unseen(users: DataFrame, ranked: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` movies of ``ranked``, all on one shelf, that each of ``users`` has not seen.

    A user's n-th unseen movie stands n places into the shelf, plus the number of seen ones before it; no
    user is ever paired with all movies. Returns the columns of both and ``rank``.
    """
    top = first_places(ranked, seen, k)
    places = seen.select("user_id", "movie_id").join(F.broadcast(top.select("movie_id", "depth")), "movie_id")
    unseen_before = F.transform(F.array_sort(F.collect_set("depth")), lambda depth, i: depth - i)
    skipped = places.groupBy("user_id").agg(unseen_before.alias("_before"))
    ranks = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank")
    depth = F.col("rank") - 1 + F.coalesce(F.size(F.filter("_before", lambda n: n < F.col("rank"))), F.lit(0))
    found = users.join(skipped, "user_id", "left").select(*users.columns, "_before", ranks).withColumn("depth", depth.cast("long"))
    return found.drop("_before").join(F.broadcast(top.drop("shelf")), "depth").drop("depth")


def recommend(model: StarModel, seen: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, movie_id, predicted_rating)``: each user's ``k`` best movies not in ``seen``.

    All users order the movies alike, since their own effect moves every prediction by the same
    amount. So all movies share one shelf. Equal predictions rank by the lower movie id.
    """
    ranked = number_rows(model.movies.withColumn("shelf", F.lit(0)), F.desc("movie_effect"), F.asc("movie_id")).checkpoint()
    return first_unseen(model.users, ranked, seen, k).select(
        "user_id", "rank", "movie_id", (model.mean + F.col("movie_effect") + F.col("user_effect")).alias("predicted_rating"))


def genre_shelves(movies: DataFrame) -> DataFrame:
    """``(movie_id, shelf)``: a number for each of the most common primary genres, and one for all others."""
    named = movies.select("movie_id", primary_genre().alias("genre"))
    common = named.groupBy("genre").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "genre").limit(SHELVES - 1)
    numbered = common.select("genre", (F.row_number().over(Window.orderBy(F.desc("n"), "genre")) - 1).alias("shelf"))
    return named.join(F.broadcast(numbered), "genre", "left").select("movie_id", F.coalesce("shelf", F.lit(SHELVES - 1)).alias("shelf"))


def recommend_by_taste(ratings: DataFrame, movies: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, movie_id, predicted_rating)``: the ``k`` best movies for each of ``users`` not in ``ratings``.

    To the additive model comes a taste: how far a user rates a genre above what the model explains.
    Within a genre all users order the movies alike, so each user's best of every genre are
    found by place. Only these few are compared, within the user's own row.
    """
    model = fit_stars(ratings)
    shelved = model.movies.join(genre_shelves(movies), "movie_id").checkpoint()
    ranked = number_rows(shelved, F.asc("shelf"), F.desc("movie_effect"), F.asc("movie_id")).checkpoint()
    top = first_places(ranked, ratings, k)
    placed = shelved.join(top.select("movie_id", "depth"), "movie_id", "left")
    wanted = users.select("user_id").join(model.users, "user_id")
    rated = join_spread(ratings.select("user_id", "movie_id", "rating"), placed, "movie_id").join(wanted, "user_id")
    rest = F.col("rating") - model.mean - F.col("movie_effect") - F.col("user_effect")
    tastes = rated.groupBy("user_id", "user_effect", "shelf").agg(
        F.round(F.sum(rest) / (F.count(rest) + TASTE_PRIOR), 6).alias("taste"), F.collect_set("depth").alias("seen"))
    rows = tastes.groupBy("user_id", "user_effect").agg(F.collect_list(F.struct("shelf", "taste", "seen")).alias("shelves"))
    return best_of_shelves(rows, top, model.mean, k)


def best_of_shelves(rows: DataFrame, top: DataFrame, mean: float, k: int) -> DataFrame:
    """The ``k`` unseen movies with the highest predictions for each user's ``shelves``: tastes and depths of seen movies."""
    ship_package(rows.sparkSession)
    shelf, depth, ids, effects = (c.to_numpy() for c in top.select(
        F.col("shelf").cast("long"), "depth", "movie_id", "movie_effect").toArrow().columns)
    size = np.bincount(shelf, minlength=SHELVES)
    deepest = int(size.max(initial=0)) + k
    movie, effect = np.zeros((SHELVES, deepest), np.int64), np.full((SHELVES, deepest), -np.inf)
    movie[shelf, depth], effect[shelf, depth] = ids, effects
    on_shelf = np.arange(SHELVES)[None, :, None]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, USERS_AT_ONCE) for b in batches for at in range(0, b.num_rows, USERS_AT_ONCE)):
            entries, user = batch.column("shelves").flatten(), pc.list_parent_indices(batch.column("shelves")).to_numpy()
            own, liking, seen = entries.flatten()
            own = own.to_numpy()
            taste = np.zeros((batch.num_rows, SHELVES))
            taste[user, own] = liking.to_numpy()
            entry, at = pc.list_parent_indices(seen).to_numpy(), seen.flatten().to_numpy()
            order = np.lexsort((at, entry))
            entry, at = entry[order], at[order]
            before = at - np.arange(len(at)) + np.searchsorted(entry, entry)  # unseen movies before each seen one
            near = before < k
            skipped = np.zeros((batch.num_rows, SHELVES, k), np.int64)
            np.add.at(skipped, (user[entry[near]], own[entry[near]], before[near]), 1)
            place = np.minimum(np.arange(k) + skipped.cumsum(2), deepest - 1)
            stars = np.round(mean + effect[on_shelf, place] + batch.column("user_effect").to_numpy()[:, None, None] + taste[:, :, None], 6)
            stars, found = stars.reshape(batch.num_rows, -1), movie[on_shelf, place].reshape(batch.num_rows, -1)
            best = np.lexsort((found, -stars))[:, :k]
            stars, found = np.take_along_axis(stars, best, 1), np.take_along_axis(found, best, 1)
            row, rank = np.nonzero(np.isfinite(stars))
            yield pa.RecordBatch.from_arrays([batch.column("user_id").take(pa.array(row)), pa.array((rank + 1).astype(np.int32)),
                                              pa.array(found[row, rank]), pa.array(stars[row, rank])],
                                             ["user_id", "rank", "movie_id", "predicted_rating"])

    return rows.mapInArrow(choose, "user_id long, rank int, movie_id long, predicted_rating double")


def recommend_popular(ratings: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, movie_id)``: the ``k`` most rated movies that each of ``users`` has not rated."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).withColumn("shelf", F.lit(0))
    ranked = number_rows(counts, F.desc("n"), F.asc("movie_id")).checkpoint()
    return first_unseen(users.select("user_id"), ranked, ratings, k).select("user_id", "rank", "movie_id")


def judged_users(train: DataFrame, test: DataFrame, liked: int = 4) -> DataFrame:
    """``(user_id, n_liked)``: users with a rating in ``train`` and a liked movie in ``test``."""
    return (test.where(F.col("rating") >= liked).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_liked"))
            .join(train.select("user_id").distinct(), "user_id", "left_semi"))


def recommendation_lists(train: DataFrame, test: DataFrame, movies: DataFrame, users: DataFrame, k: int = 10, liked: int = 4) -> DataFrame:
    """Both methods' lists for ``users``, learnt from ``train``; a ``hit`` is a movie that the user turned out to like in ``test``."""
    hits = test.where(F.col("rating") >= liked).select("user_id", "movie_id", F.lit(True).alias("hit"))
    columns = ["method", "user_id", "rank", "movie_id"]
    lists = (recommend_by_taste(train, movies, users, k).withColumn("method", F.lit("model")).select(*columns)
             .unionByName(recommend_popular(train, users, k).withColumn("method", F.lit("popular")).select(*columns)))
    return lists.join(hits, ["user_id", "movie_id"], "left").select(*columns, F.coalesce("hit", F.lit(False)).alias("hit"))


def judge_lists(lists: DataFrame, users: DataFrame) -> DataFrame:
    """One row of measures per method over :func:`judged_users`. An empty list counts as no hit."""
    per_list = lists.groupBy("method", "user_id").agg(F.count(F.lit(1)).alias("n_listed"), F.count_if("hit").alias("n_hits"))
    every = users.withColumn("method", F.explode(F.array(F.lit("model"), F.lit("popular")))).join(per_list, ["method", "user_id"], "left")
    n_hits = F.coalesce("n_hits", F.lit(0))
    return every.groupBy("method").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg((n_hits > 0).cast("int")).alias("hit_rate"),
        F.avg(n_hits / F.coalesce("n_listed", F.lit(1))).alias("precision"), F.avg(n_hits / F.col("n_liked")).alias("recall"))


def similar_movies(ratings: DataFrame, k: int = 10, liked: int = 4) -> DataFrame:
    """For each movie the ``k`` others whose fans overlap most with its own.

    Fans rate a movie ``liked`` or higher. Similarity is the share of common fans among those of
    either movie. Each two movies of a user are counted once, combined before the shuffle.
    """
    fans = ratings.where(F.col("rating") >= liked).select("user_id", "movie_id")
    totals = fans.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans"))
    common = (fans.withColumnRenamed("movie_id", "a").join(fans.withColumnRenamed("movie_id", "b"), "user_id")
              .where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common")))
    scored = (common.join(totals.select(F.col("movie_id").alias("a"), F.col("fans").alias("fans_a")), "a")
              .join(totals.select(F.col("movie_id").alias("b"), F.col("fans").alias("fans_b")), "b")
              .withColumn("similarity", F.col("n_common") / (F.col("fans_a") + F.col("fans_b") - F.col("n_common"))))
    both = scored.select("n_common", "similarity", F.inline(F.array(
        F.struct(F.col("a").alias("movie_id"), F.col("b").alias("similar_movie_id")), F.struct(F.col("b").alias("movie_id"), F.col("a").alias("similar_movie_id")))))
    rank = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_movie_id"))
    return (both.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("movie_id", "rank", "similar_movie_id", "n_common", "similarity"))
