"""Confidence intervals for mean ratings, with users as the random unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.functions.columns import genre_pieces
from cinerate.operators.joins import join_spread

#: Standard errors on either side that cover 95% of a normal distribution.
NORMAL_95 = 1.96


def by_segment(joined: DataFrame) -> DataFrame:
    """``(segment_by, segment_value, user_id, rating)``: each row once for each segment it belongs to."""
    def segment(by: str, value: Column) -> Column:
        return F.struct(F.lit(by).alias("segment_by"), value.cast("string").alias("segment_value"))
    own = F.array(*[segment(c, F.col(c)) for c in ("gender", "age", "occupation")])
    genres = F.transform(genre_pieces("genres"), lambda piece: segment("genre", piece))
    return joined.select("user_id", "rating", F.inline(F.concat(own, genres)))


def mean_intervals(rows: DataFrame, errors: float = NORMAL_95) -> DataFrame:
    """Number of users and ratings, mean rating and its interval for every segment of :func:`by_segment`.

    One user's ratings hang together, so a user's deviations from the mean are added up before they are
    squared: a segment with few busy users gets a wide interval. The segments' rows are combined per
    user first; a segment that holds all users is then spread over tasks.
    """
    users = (rows.groupBy("segment_by", "segment_value", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
             .withColumn("segment", F.concat_ws("=", "segment_by", "segment_value")))  # a NULL value has no sign after its name
    means = users.groupBy("segment").agg((F.sum("stars") / F.sum("n")).alias("mean"))
    apart = join_spread(users, means, "segment").withColumn("apart", F.col("stars") - F.col("n") * F.col("mean"))
    mean, error = F.sum("stars") / F.sum("n"), F.sqrt(F.sum(F.col("apart") * F.col("apart"))) / F.sum("n")
    return apart.groupBy("segment_by", "segment_value").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_ratings"), mean.alias("avg_rating"),
        (mean - errors * error).alias("lower"), (mean + errors * error).alias("upper"))
