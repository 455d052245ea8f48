"""The cleaning pipeline that turns raw ratings into the joined analysis table.

Order of fixes: deduplicate (latest ``ts``, then highest rating), drop ratings of unknown
users, drop ratings of unknown movies, drop ratings outside 1..5 or NULL, join the rater and
movie columns, and fill NULL title or genres with ``'Unknown'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.operators.joins import drop_orphans, join_star
from cinerate.operators.quality import deduplicate, fill_unknown, in_range, keep_in_range
from cinerate.schemas import JOINED_COLUMNS, UNKNOWN_TEXT


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user_id, movie_id): latest ``ts``, then highest rating, NULLs lowest."""
    return deduplicate(ratings, ("user_id", "movie_id"), ("ts", "rating"))


def clean_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Deduplicated ratings of known users and movies with a rating in 1..5.

    Movies are checked first: rows then lie by user, and an aggregate per movie combines those of a
    blockbuster before they meet in one task.
    """
    out = deduplicate_ratings(ratings)
    out = drop_orphans(out, movies, "movie_id")
    out = drop_orphans(out, users, "user_id")
    return keep_in_range(out)


def clean_and_join(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                   broadcast_dims: bool = False) -> DataFrame:
    """The joined analysis table, one row per clean rating.

    Dimension keys are unique, so the inner join of the star both drops orphans and attaches
    their columns: two joins instead of two semi joins plus two joins. The range filter sits on
    the deduplicated rows, below the joins, so no rejected rating is ever shuffled for a join.
    """
    rated = keep_in_range(deduplicate_ratings(ratings))
    joined = join_star(rated, users, movies, broadcast_dims=broadcast_dims)
    return fill_unknown(joined).select(*JOINED_COLUMNS)


def _duplicate_key_count(df: DataFrame) -> DataFrame:
    return (df.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).cast("long").alias("n_dup")))


def cleaning_report(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Violations before and after each fix, in cleaning order.

    Seven checks: ``duplicate_keys`` (keys held by more than one row), ``user_orphans``,
    ``movie_orphans``, ``out_of_range`` (non-NULL rating outside 1..5), ``null_rating``,
    ``null_title`` and ``null_genres`` (joined rows). ``n_before`` is measured on the input of
    the check's fix and ``n_after`` on its output; each fix sees the previous fix's output.

    The deduplicating aggregate also counts the rows of each key, which gives the "before"
    duplicate count without another pass. The deduplicated ratings are annotated once with
    "user known" and "movie known" markers (left joins on the dimension keys), and a single
    aggregate then counts every later check on the row subset that each stage would keep. The
    "after" duplicate count regroups the deduplicated rows, which are already partitioned by
    their key. No check runs a job of its own.
    """
    keys = ["user_id", "movie_id"]
    counted = ratings.groupBy(*keys).agg(F.max(F.struct("ts", "rating")).alias("_w"),
                                         F.count(F.lit(1)).alias("_copies"))
    deduped = counted.select(*keys, F.col("_w.rating").alias("rating"),
                             F.col("_w.ts").alias("ts"), "_copies")
    user_keys = users.select("user_id").withColumn("_user_known", F.lit(True))
    movie_cols = movies.select("movie_id", "title", "genres").withColumn("_movie_known", F.lit(True))
    annotated = (deduped.join(user_keys, "user_id", "left")
                 .join(movie_cols, "movie_id", "left"))

    user_missing = F.col("_user_known").isNull()
    movie_missing = F.col("_movie_known").isNull()
    rating = F.col("rating")
    bad_range = rating.isNotNull() & ~in_range()
    no_rating = rating.isNull()
    after_user = ~user_missing
    after_movie = after_user & ~movie_missing
    after_range = after_movie & in_range()
    null_title = F.col("title").isNull()
    null_genres = F.col("genres").isNull()
    filled_title = F.coalesce(F.col("title"), F.lit(UNKNOWN_TEXT)).isNull()
    filled_genres = F.coalesce(F.col("genres"), F.lit(UNKNOWN_TEXT)).isNull()

    def count(cond):
        return F.count_if(cond).cast("long")

    def check(name, before, after):
        return F.struct(F.lit(name).alias("check_name"), before.alias("n_before"),
                        after.alias("n_after"))

    checks = [
        check("duplicate_keys", count(F.col("_copies") > 1),
              _duplicate_key_count(deduped.select(*keys)).scalar()),
        check("user_orphans", count(user_missing), count(after_user & user_missing)),
        check("movie_orphans", count(after_user & movie_missing),
              count(after_movie & movie_missing)),
        check("out_of_range", count(after_movie & bad_range), count(after_range & bad_range)),
        check("null_rating", count(after_movie & no_rating), count(after_range & no_rating)),
        check("null_title", count(after_range & null_title), count(after_range & filled_title)),
        check("null_genres", count(after_range & null_genres),
              count(after_range & filled_genres)),
    ]
    return annotated.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
