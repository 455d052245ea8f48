"""Exploratory aggregates over the joined analysis table.

Everything here is a grouped aggregate (combined map-side before its shuffle), a distributed
top-k (``orderBy().limit()`` plans as ``TakeOrderedAndProject``), or a per-group top-k written
as ``row_number() <= k``, which Spark turns into a group limit applied before the shuffle as
well as after it, so a large group never reaches a single task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerate.functions import columns as C


def explode_genres(df: DataFrame, genres: str = "genres", out: str = "genre") -> DataFrame:
    """One row per '|' piece of ``genres`` (pieces exact; NULL genres give no row)."""
    return df.withColumn(out, F.explode(C.genre_pieces(genres)))


def distinct_genre_count(movies: DataFrame) -> DataFrame:
    """Number of distinct individual genre pieces across the catalogue."""
    return (explode_genres(movies.select("genres")).select("genre").distinct()
            .agg(F.count(F.lit(1)).cast("long").alias("n_genres")))


def segment_avg_rating(df: DataFrame, col: str = "age", value=25, digits: int = 2) -> DataFrame:
    """Mean rating of one segment, rounded half away from zero; NULL if the segment is empty."""
    seg = df.filter(F.col(col) == F.lit(value))
    return seg.agg(C.round_half_away(F.avg("rating"), digits).alias("avg_rating")).select(
        F.lit(value).cast(df.schema[col].dataType).alias(col), "avg_rating")


def count_by(df: DataFrame, by: str, count_name: str = "n_ratings") -> DataFrame:
    return df.groupBy(by).agg(F.count(F.lit(1)).cast("long").alias(count_name))


def most_rated(df: DataFrame, by: str = "title", k: int = 1,
               count_name: str = "n_ratings") -> DataFrame:
    """The ``k`` values of ``by`` with most rows; ties go to the smaller value."""
    return count_by(df, by, count_name).orderBy(F.desc(count_name), F.asc(by)).limit(k)


def primary_genre_counts(df: DataFrame, k: int = 10) -> DataFrame:
    """Primary genres with the most rating rows."""
    return most_rated(df.withColumn("primary_genre", C.primary_genre("genres")),
                      "primary_genre", k)


def class_balance(df: DataFrame, label: str = "high_rating") -> DataFrame:
    """Rows and percentage (0-100) per label value."""
    counts = count_by(df, label, "n_rows")
    total = F.sum("n_rows").over(Window.partitionBy())  # over the handful of aggregated rows
    return counts.select(label, "n_rows", (F.lit(100.0) * F.col("n_rows") / total).alias("pct"))


def user_profiles(df: DataFrame) -> DataFrame:
    """One row per user: mean rating and number of ratings."""
    return df.groupBy("user_id").agg(F.avg("rating").alias("avg_rating"),
                                     F.count(F.lit(1)).cast("long").alias("n_ratings"))


def movie_profiles(df: DataFrame) -> DataFrame:
    """One row per rated movie: mean rating and popularity (rating rows)."""
    return df.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"),
                                      F.count(F.lit(1)).cast("long").alias("popularity"))


def histograms(values: DataFrame, bins: dict[str, int], name: str = "histogram",
               value: str = "value") -> DataFrame:
    """Equal-width bin counts for several histograms at once.

    ``values`` holds one row per observation: the histogram's name in ``name`` and the observed
    number in ``value``; ``bins`` gives each histogram's bin count. For a histogram with minimum
    ``lo`` and maximum ``hi``, bin ``k`` (1..n) covers ``[lo + (k-1)w, lo + kw)`` with
    ``w = (hi - lo) / n``; the last bin also holds ``hi``. If ``lo == hi`` the range is widened
    by 0.5 each way. NULL values are skipped and empty bins are reported with 0.

    The bin of a value is computed from the division and then checked against the edge values
    themselves, so a value on an edge lands in the bin whose reported range contains it.
    Plan: one aggregate gives the range of every histogram (one row each, so broadcasting it
    is bounded by the number of histograms), one aggregate counts (histogram, bin) pairs, and
    the empty bins come from exploding each range row's bin numbers.
    """
    vals = (values.select(F.col(name).alias("histogram"), F.col(value).cast("double").alias("v"))
            .filter(F.col("v").isNotNull()))
    n_bins = F.create_map(*[x for k, n in bins.items() for x in (F.lit(k), F.lit(int(n)))])
    lo, hi = F.col("lo"), F.col("hi")
    ranges = (vals.groupBy("histogram").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
              .select("histogram",
                      F.when(lo == hi, lo - 0.5).otherwise(lo).alias("lo"),
                      F.when(lo == hi, hi + 0.5).otherwise(hi).alias("hi"),
                      n_bins[F.col("histogram")].alias("n")))
    ranges = ranges.withColumn("w", (F.col("hi") - F.col("lo")) / F.col("n"))

    def edge(k: Column) -> Column:
        return F.col("lo") + k.cast("double") * F.col("w")

    n = F.col("n")
    b = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int")
    b = F.least(F.greatest(b, F.lit(0)), n - 1)
    b = F.when((F.col("v") < edge(b)) & (b > 0), b - 1).otherwise(b)
    b = F.when((F.col("v") >= edge(b + 1)) & (b < n - 1), b + 1).otherwise(b)
    counts = (vals.join(F.broadcast(ranges), "histogram")
              .select("histogram", (b + 1).alias("bin"))
              .groupBy("histogram", "bin").agg(F.count(F.lit(1)).cast("long").alias("n_values")))
    frame = ranges.select("histogram", "lo", "w", F.explode(F.sequence(F.lit(1), n)).alias("bin"))
    return frame.join(counts, ["histogram", "bin"], "left").select(
        "histogram", F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
        F.coalesce(F.col("n_values"), F.lit(0).cast("long")).alias("n"))


def histogram(values: DataFrame, col: str, bins: int, name: str = "histogram") -> DataFrame:
    """:func:`histograms` for a single column of ``values``."""
    return histograms(values.select(F.lit(name).alias("histogram"), F.col(col).alias("value")),
                      {name: bins})


def rating_histograms(df: DataFrame, user_bins: int = 30, movie_bins: int = 30,
                      popularity_bins: int = 50) -> DataFrame:
    """Histograms of user mean rating, movie mean rating and movie popularity.

    One value per user or per movie. Both profiles come from a single grouping-sets aggregate
    over the rating rows (one read, one shuffle), and the three value sets are stacked so the
    ranges and the counts of all three histograms are one aggregate each.
    """
    profiles = (df.groupingSets([["user_id"], ["movie_id"]], "user_id", "movie_id")
                .agg(F.avg("rating").alias("avg_rating"),
                     F.count(F.lit(1)).cast("double").alias("n_ratings"),
                     F.grouping_id().alias("_level")))
    # grouping_id is 1 for the per-user rows (movie_id rolled up) and 2 for the per-movie rows.
    values = profiles.select(F.inline(
        F.when(F.col("_level") == 1,
               F.array(F.struct(F.lit("user_avg").alias("histogram"),
                                F.col("avg_rating").alias("value"))))
        .otherwise(F.array(F.struct(F.lit("movie_avg").alias("histogram"),
                                    F.col("avg_rating").alias("value")),
                           F.struct(F.lit("popularity").alias("histogram"),
                                    F.col("n_ratings").alias("value"))))))
    return histograms(values, {"user_avg": user_bins, "movie_avg": movie_bins,
                               "popularity": popularity_bins})


def high_rate_by(df: DataFrame, by: str | Sequence[str], label: str = "high_rating") -> DataFrame:
    """Percentage of high ratings and rating count per value of ``by`` (NULL is a group)."""
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg((F.avg(F.col(label).cast("double")) * 100.0).alias("pct_high"),
                               F.count(F.lit(1)).cast("long").alias("n_ratings"))


def high_rate_by_gender(df: DataFrame) -> DataFrame:
    return high_rate_by(df, "gender")


def high_rate_by_age(df: DataFrame) -> DataFrame:
    return high_rate_by(df, "age").orderBy(F.col("age").asc_nulls_first())


def top_by_mean(df: DataFrame, by: str, k: int = 10, nulls_last: bool = True) -> DataFrame:
    """The ``k`` groups with the highest mean rating, with their counts; ties by ``by``."""
    key = F.col(by).asc_nulls_last() if nulls_last else F.col(by).asc_nulls_first()
    return (df.groupBy(by).agg(F.avg("rating").alias("avg_rating"),
                               F.count(F.lit(1)).cast("long").alias("n_ratings"))
            .orderBy(F.desc("avg_rating"), key).limit(k))


def top_occupations(df: DataFrame, k: int = 10) -> DataFrame:
    return top_by_mean(df, "occupation", k)


def top_genres(df: DataFrame, k: int = 10) -> DataFrame:
    return top_by_mean(explode_genres(df), "genre", k)


def genre_gender_avg(df: DataFrame) -> DataFrame:
    """Mean rating and count per (genre, gender), ordered by genre then gender."""
    return (explode_genres(df).groupBy("genre", "gender")
            .agg(F.avg("rating").alias("avg_rating"),
                 F.count(F.lit(1)).cast("long").alias("n_ratings"))
            .orderBy(F.asc("genre"), F.col("gender").asc_nulls_first()))


def genre_gender_pivot(df: DataFrame, values: Sequence[str] = ("F", "M")) -> DataFrame:
    """Per genre, the mean rating of each listed gender value side by side.

    Gender values outside ``values`` keep their genre in the result but count in no column.
    The pivot values are given, so Spark does not run a job to discover them.
    """
    g = explode_genres(df)
    aggs = [F.avg(F.when(F.col("gender") == v, F.col("rating"))).alias(f"avg_{v.lower()}")
            for v in values]
    return g.groupBy("genre").agg(*aggs)


def top_k_per_group(counts: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_name: str = "rank") -> DataFrame:
    """Keep ranks 1..k per group by ``order`` (``row_number() <= k``).

    Spark plans the rank filter as a group limit applied before the shuffle too, so only ``k``
    rows per group and map task cross the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (counts.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_name) <= k))


def genre_share(df: DataFrame, by: str | Sequence[str], k: int = 5) -> DataFrame:
    """Each group's ``k`` most-rated genres with their share of the group's genre rows.

    ``by`` names one or more grouping columns; each genre row is counted once under each of
    them (``group_by`` holds the column name, ``group_value`` its value as text, NULL being its
    own group). The genre rows are exploded once and all groupings are counted by a single
    aggregate. The group total and the ranks are windows over those aggregated rows, sharing
    one partitioning.
    """
    by = [by] if isinstance(by, str) else list(by)
    groups = F.array(*[F.struct(F.lit(b).alias("group_by"),
                                F.col(b).cast("string").alias("group_value")) for b in by])
    g = explode_genres(df).select("genre", F.inline(groups))
    counts = (g.groupBy("group_by", "group_value", "genre")
              .agg(F.count(F.lit(1)).cast("long").alias("n_rows")))
    counts = counts.withColumn(
        "_total", F.sum("n_rows").over(Window.partitionBy("group_by", "group_value")))
    top = top_k_per_group(counts, ["group_by", "group_value"],
                          [F.desc("n_rows"), F.asc("genre")], k)
    return top.select("group_by", "group_value", "rank", "genre", "n_rows",
                      (F.lit(100.0) * F.col("n_rows") / F.col("_total")).alias("share_pct"))


def genre_share_by_group(df: DataFrame, k: int = 5) -> DataFrame:
    """:func:`genre_share` for gender and for age bracket, in one pass."""
    return genre_share(df, ["gender", "age"], k)


def popularity_skew_summary(df: DataFrame) -> DataFrame:
    """How ratings concentrate on movies: min, mean and max per movie and the top share."""
    pop = count_by(df, "movie_id", "popularity")
    return pop.agg(
        F.count(F.lit(1)).cast("long").alias("n_movies"),
        F.min("popularity").alias("min_popularity"),
        F.avg("popularity").alias("mean_popularity"),
        F.max("popularity").alias("max_popularity"),
        F.max_by("movie_id", F.struct(F.col("popularity"), -F.col("movie_id"))).alias("top_movie_id"),
        (F.max("popularity") / F.sum("popularity")).alias("top_share"))


def top_movies_per_genre(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-rated movies of each genre, ties to the smaller movie id."""
    counts = (explode_genres(df).groupBy("genre", "movie_id")
              .agg(F.count(F.lit(1)).cast("long").alias("n_ratings"),
                   F.first("title").alias("title")))
    top = top_k_per_group(counts, ["genre"], [F.desc("n_ratings"), F.asc("movie_id")], k)
    return top.select("genre", "rank", "movie_id", "title", "n_ratings")


def segment_profile(df: DataFrame) -> DataFrame:
    """Rating volume, mean and high-rating share per (gender, age)."""
    return df.groupBy("gender", "age").agg(
        F.count(F.lit(1)).cast("long").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        (F.avg(C.high_rating("rating").cast("double")) * 100.0).alias("pct_high"))


def activity_by_month(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Ratings, mean stars and high-rating share per calendar month (UTC) of epoch ``ts``.

    The month is derived from whole days since 1970-01-01, so the session time zone cannot
    move a rating across a month boundary. NULL ``ts`` forms its own group.
    """
    day = F.floor(F.col(ts) / F.lit(86400)).cast("int")
    month = F.trunc(F.date_from_unix_date(day), "month")
    return (df.withColumn("month", month).groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        (F.avg(C.high_rating("rating").cast("double")) * 100.0).alias("pct_high"))
        .orderBy(F.col("month").asc_nulls_first()))


def lateness_profile(events: DataFrame, by: str = "client") -> DataFrame:
    """Per value of ``by``: events, and the share arriving over 1 hour and over 3 days late.

    Lateness is ``ingest_ts - event_ts``. One aggregate, combined map-side.
    """
    late = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")).cast("double") / 1e6
    return events.groupBy(by).agg(
        F.count(F.lit(1)).cast("long").alias("n_events"),
        (F.avg((late > 3600).cast("double")) * 100.0).alias("pct_over_1h"),
        (F.avg((late > 3 * 86400).cast("double")) * 100.0).alias("pct_over_3d"),
        F.max(late).alias("max_lateness_sec"))


def user_genre_affinity(df: DataFrame) -> DataFrame:
    """Each user's share of genre rows per genre, against that genre's overall share.

    ``lift = user_share / global_share``: above 1 the user leans towards the genre. Genre rows
    are counted per (user, genre) first, combined map-side; the user totals are a window over
    those aggregated rows (one per genre the user rated), and the overall shares are one row
    per genre joined by genre.
    """
    counts = (explode_genres(df).groupBy("user_id", "genre")
              .agg(F.count(F.lit(1)).cast("long").alias("n_rows")))
    per_user = F.sum("n_rows").over(Window.partitionBy("user_id"))
    counts = counts.withColumn("user_share", F.col("n_rows") / per_user)
    overall = counts.groupBy("genre").agg(F.sum("n_rows").alias("_genre_rows"))
    overall = overall.withColumn(
        "global_share", F.col("_genre_rows") / F.sum("_genre_rows").over(Window.partitionBy()))
    return (counts.join(overall.select("genre", "global_share"), "genre")
            .select("user_id", "genre", "n_rows", "user_share", "global_share",
                    (F.col("user_share") / F.col("global_share")).alias("lift")))
