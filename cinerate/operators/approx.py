"""Aggregates for questions where an estimate within a stated error is enough.

Each combines rows map-side, so what is shuffled does not grow with repeated keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.operators.explore import explode_genres
from cinerate.operators.history import known_time

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_raters_per_genre(joined: DataFrame) -> DataFrame:
    """Distinct users per genre piece, as a double.

    Small genres must be right to within one user, which no sketch can promise, so users are
    counted exactly. Spark first reduces the rows to distinct (genre, user) pairs, before and
    after the shuffle, so a genre with most of the users is not gathered in one task.
    """
    return explode_genres(joined).groupBy("genre").agg(
        F.count_distinct("user_id").cast("double").alias("n_users_est"))


def monthly_raters(ratings: DataFrame, size: int = 14) -> DataFrame:
    """``(month, raters)``: a sketch of the distinct users of each UTC month at known times.

    A sketch takes at most 2^``size`` bytes however many ratings there are. Its estimates are off by
    about 1% at the default size; small numbers are exact.
    """
    month = F.trunc(F.date_from_unix_date(F.expr("ts div 86400").cast("int")), "month")
    return ratings.where(known_time()).groupBy(month.alias("month")).agg(F.hll_sketch_agg("user_id", size).alias("raters"))


def distinct_raters_by_span(months: DataFrame) -> DataFrame:
    """Estimated distinct users between any two months of :func:`monthly_raters`, read from the sketches alone."""
    first, last = months.select(F.col("month").alias("first_month")), months.select(F.col("month").alias("last_month"))
    within = first.join(months, F.col("month") >= F.col("first_month")).join(last, F.col("last_month") >= F.col("month"))
    return within.groupBy("first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("raters")).cast("double").alias("n_users_est"))


def approx_quantiles(values: DataFrame, col: str, qs: Sequence[float] = QUANTILES,
                     accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna estimates of ``col`` at each quantile, one row per ``q``.

    With ``accuracy=10000`` the rank error is at most 1/10000 of the row count.
    """
    est = values.agg(F.percentile_approx(F.col(col), list(qs), accuracy).alias("_v"))
    return est.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
        F.col("_v").cast("array<double>").alias("value"))))


def approx_ratings_per_user_quantiles(joined: DataFrame, qs: Sequence[float] = QUANTILES,
                                      accuracy: int = 10000) -> DataFrame:
    """Quantiles of the number of clean ratings per user."""
    per_user = joined.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    return approx_quantiles(per_user, "c", qs, accuracy)


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01,
                  out: str = "n_est") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    The per-key counts are combined map-side, so even a key holding a third of all rows
    crosses the shuffle as one partial count per map task; the total is a scalar subquery.
    The counts are exact, which is within any error bound an estimate would be allowed.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    return (counts.filter(F.col("_n") >= F.lit(min_share) * total)
            .select(key, F.col("_n").cast("double").alias(out)))
