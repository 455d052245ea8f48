"""Films that the catalogue lists under several ids, and how users changed their ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerate.operators.cleaning import deduplicate_ratings
from cinerate.operators.joins import drop_orphans, join_spread
from cinerate.operators.quality import keep_in_range


def film_ids(movies: DataFrame) -> DataFrame:
    """``(movie_id, film_id, n_entries)`` for every catalogue entry.

    Entries are one film if their titles agree in lower case with white space evened out; the
    film's id is the lowest of theirs. A NULL or blank title matches no other.
    """
    title = F.nullif(F.trim(F.regexp_replace(F.lower("title"), r"[ \t\r\n]+", " ")), F.lit(""))
    entries = movies.select("movie_id", title.alias("_title"))
    films = (entries.where(F.col("_title").isNotNull()).groupBy("_title")
             .agg(F.min("movie_id").alias("film_id"), F.count(F.lit(1)).alias("n_entries")))
    return entries.join(films, "_title", "left").select(
        "movie_id", F.coalesce("film_id", "movie_id").alias("film_id"), F.coalesce("n_entries", F.lit(1)).cast("long").alias("n_entries"))


def film_ratings(ratings: DataFrame, users: DataFrame, films: DataFrame) -> DataFrame:
    """Each known user's current rating of each film, its ``movie_id`` being the film's id.

    The latest rating of any of the film's entries counts, and only if it lies in 1..5.
    """
    moved = join_spread(ratings, films.select("movie_id", "film_id"), "movie_id").withColumn("movie_id", F.col("film_id")).drop("film_id")
    return drop_orphans(keep_in_range(deduplicate_ratings(moved)), users, "user_id")


def merged_films(movies: DataFrame, films: DataFrame, rated: DataFrame) -> DataFrame:
    """One row per film: id, title, number of entries, and number and mean of its ratings."""
    stats = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    own = films.where(F.col("movie_id") == F.col("film_id")).select("movie_id", "n_entries")
    return (movies.select("movie_id", "title").join(own, "movie_id").join(stats, "movie_id", "left")
            .select("movie_id", "title", "n_entries", F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"), "avg_rating"))


def rerating_changes(ratings: DataFrame) -> DataFrame:
    """First and latest stars of each (user, movie) with several rows, and how often they rose or fell.

    Rows with equal ``ts`` (NULL first) are one rating, the highest; ratings without stars are
    passed over. So exact repeats never add a change.
    """
    keys = ["user_id", "movie_id"]
    once = ratings.groupBy(*keys, "ts").agg(F.max("rating").alias("rating"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*keys).orderBy(F.col("ts").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    stars = F.when(F.col("rating").isNotNull(), F.struct("ts", "rating"))  # a NULL ts is the lowest here too
    return (once.withColumn("before", F.last("rating", ignorenulls=True).over(earlier)).groupBy(*keys)
            .agg(F.sum("n").alias("n"), F.min(stars)["rating"].alias("first_rating"), F.max(stars)["rating"].alias("last_rating"),
                 F.count_if(F.col("rating") > F.col("before")).alias("n_up"), F.count_if(F.col("rating") < F.col("before")).alias("n_down"))
            .where("n > 1").drop("n"))
