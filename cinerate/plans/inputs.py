"""The shared inputs of the named queries, built from a folder of platform tables.

Every query function takes ``(spark, root)`` where ``root`` is the folder holding the tables
(``ratings.parquet``, ``raters.parquet`` and so on). These helpers build the intermediate
tables most queries start from, so every query derives them the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions import columns as C
from cinerate.operators.cleaning import clean_and_join, clean_ratings
from cinerate.operators.features import feature_table
from cinerate.operators.joins import join_spread
from cinerate.operators.model import add_split
from cinerate.sources.tables import read_sources, read_table


def sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(ratings, raters, movies)`` as stored."""
    return read_sources(spark, root)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def joined(spark: SparkSession, root: str) -> DataFrame:
    """The joined analysis table: clean ratings with rater and movie columns."""
    return clean_and_join(*sources(spark, root))


def features(spark: SparkSession, root: str) -> DataFrame:
    """The model table: joined rows plus the label and nine predictors."""
    return feature_table(*sources(spark, root))


def features_with_split(spark: SparkSession, root: str) -> DataFrame:
    """The model table with the key-derived ``bucket``, ``split`` and ``fold``."""
    return add_split(features(spark, root))


def stand_in_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores that need no fitted model, for exercising the evaluation operators.

    Clean ratings (deduplicated, no orphans, stars in 1..5) get ``label`` (stars >= 4) and the
    key-derived split. A row's ``score`` is its movie's mean label over training rows, or the
    overall training mean for a movie with none. One row per clean rating with ``split``.
    """
    rated = clean_ratings(*sources(spark, root))
    rated = rated.select("user_id", "movie_id", C.high_rating("rating").alias("label"),
                         C.split_bucket().alias("bucket"))
    rated = rated.withColumn("split", F.when(F.col("bucket") < 80, "train").otherwise("test"))
    train = rated.filter(F.col("split") == "train")
    per_movie = train.groupBy("movie_id").agg(F.sum("label").alias("_pos"),
                                              F.count(F.lit(1)).alias("_n"))
    # The overall rate comes from the per-movie sums, so it needs no second pass over rows.
    overall = per_movie.agg((F.sum("_pos") / F.sum("_n")).alias("rate")).scalar()
    per_movie = per_movie.select("movie_id", (F.col("_pos") / F.col("_n")).alias("_m"))
    out = join_spread(rated, per_movie, "movie_id", "left")
    return out.select("user_id", "movie_id", "label", "split",
                      F.coalesce(F.col("_m"), overall).alias("score"))


def stand_in_test_scores(spark: SparkSession, root: str) -> DataFrame:
    """The test rows of :func:`stand_in_scores`."""
    return (stand_in_scores(spark, root).filter(F.col("split") == "test")
            .select("user_id", "movie_id", "label", "score"))
