"""Derived features of the joined analysis table: the label and nine predictors.

Group statistics (user and movie mean rating and count) are one aggregate per key, combined
map-side, whose result is one small row per user or movie. :func:`feature_table` attaches them
to the rater and movie tables before the star join; :func:`build_features` joins them onto an
existing joined table. A window partitioned by movie would instead gather every rating of a
blockbuster into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.functions import columns as C
from cinerate.operators.cleaning import deduplicate_ratings
from cinerate.operators.joins import attach_group_stats, drop_orphans, join_spread
from cinerate.operators.quality import fill_unknown, keep_in_range
from cinerate.schemas import DERIVED_COLUMNS, GENRES, JOINED_COLUMNS, REFERENCE_YEAR


def add_high_rating(df: DataFrame, cutoff: int = 4) -> DataFrame:
    return df.withColumn("high_rating", C.high_rating("rating", cutoff))


def add_gender_encoded(df: DataFrame) -> DataFrame:
    return df.withColumn("gender_encoded", C.gender_encoded("gender"))


def add_num_genres(df: DataFrame) -> DataFrame:
    return df.withColumn("num_genres", C.num_genres("genres"))


def add_release_year(df: DataFrame) -> DataFrame:
    return df.withColumn("release_year", C.release_year("title"))


def add_movie_age(df: DataFrame, reference_year: int = REFERENCE_YEAR) -> DataFrame:
    return df.withColumn("movie_age", C.movie_age("release_year", reference_year))


def add_primary_genre(df: DataFrame) -> DataFrame:
    return df.withColumn("primary_genre", C.primary_genre("genres"))


def _user_aggs(prefix: str = "user") -> list[Column]:
    return [F.avg("rating").alias(f"{prefix}_avg_rating"),
            F.count(F.lit(1)).cast("long").alias(f"{prefix}_rating_count")]


def _movie_aggs() -> list[Column]:
    return [F.avg("rating").alias("movie_avg_rating"),
            F.count(F.lit(1)).cast("long").alias("movie_popularity")]


def add_user_stats(df: DataFrame, stats_from: DataFrame | None = None,
                   defaults: dict[str, Column] | None = None) -> DataFrame:
    """``user_avg_rating`` and ``user_rating_count`` over ``stats_from`` (default: ``df``)."""
    return attach_group_stats(df, "user_id", _user_aggs(), stats_from, defaults)


def add_movie_stats(df: DataFrame, stats_from: DataFrame | None = None,
                    defaults: dict[str, Column] | None = None) -> DataFrame:
    """``movie_avg_rating`` and ``movie_popularity`` over ``stats_from`` (default: ``df``)."""
    return attach_group_stats(df, "movie_id", _movie_aggs(), stats_from, defaults)


def group_stat_defaults(stats_from: DataFrame) -> dict[str, Column]:
    """Values for keys unseen in ``stats_from``: its overall mean rating and a count of 0."""
    mean = stats_from.agg(F.avg("rating")).scalar()
    zero = F.lit(0).cast("long")
    return {"user_avg_rating": mean, "user_rating_count": zero,
            "movie_avg_rating": mean, "movie_popularity": zero}


def build_features(joined: DataFrame, stats_from: DataFrame | None = None,
                   cutoff: int = 4, reference_year: int = REFERENCE_YEAR) -> DataFrame:
    """The model table: ``joined`` plus the label and nine predictors.

    By default the group statistics include every row of ``joined``, the row itself and any
    rows later held out for testing, which is the default model table. Pass ``stats_from`` (for
    example the training rows) for the leak-free form; unseen users and movies then get the
    overall mean rating of ``stats_from`` and a count of 0.
    """
    defaults = group_stat_defaults(stats_from) if stats_from is not None else None
    user_defaults = {k: v for k, v in (defaults or {}).items() if k.startswith("user_")}
    movie_defaults = {k: v for k, v in (defaults or {}).items() if k.startswith("movie_")}
    out = add_user_stats(joined, stats_from, user_defaults or None)
    out = add_movie_stats(out, stats_from, movie_defaults or None)
    out = build_row_features(out, cutoff, reference_year)
    return out.select(*joined.columns, *DERIVED_COLUMNS)


def build_row_features(df: DataFrame, cutoff: int = 4,
                       reference_year: int = REFERENCE_YEAR) -> DataFrame:
    """The five predictors that need only the row itself: label, gender flag, genre count,
    release year and movie age."""
    return df.withColumns({
        "high_rating": C.high_rating("rating", cutoff),
        "gender_encoded": C.gender_encoded("gender"),
        "num_genres": C.num_genres("genres"),
        "release_year": C.release_year("title"),
    }).withColumn("movie_age", C.movie_age("release_year", reference_year))


def feature_table(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                  cutoff: int = 4, reference_year: int = REFERENCE_YEAR) -> DataFrame:
    """The model table straight from the three sources, without re-shuffling the fact rows.

    Equal to ``build_features(clean_and_join(ratings, users, movies))``. The user and movie
    statistics are aggregated from the narrow clean ratings (key and stars only, after the
    same orphan and range checks) and attached to the rater and movie tables, which are
    dimension-sized joins. The fact rows then pass through the usual two star joins once; they
    are never shuffled again to receive their group statistics. What follows from the movie or the
    user alone is worked out once for each, not for every rating.
    """
    rated = keep_in_range(deduplicate_ratings(ratings))
    # Movies are checked first: rows then lie by user, so those of a blockbuster are combined before they meet.
    valid = drop_orphans(drop_orphans(rated.select("user_id", "movie_id", "rating"),
                                      movies, "movie_id"), users, "user_id")
    user_stats = valid.groupBy("user_id").agg(
        F.avg("rating").alias("user_avg_rating"), F.count(F.lit(1)).cast("long").alias("user_rating_count"))
    movie_stats = valid.groupBy("movie_id").agg(
        F.avg("rating").alias("movie_avg_rating"), F.count(F.lit(1)).cast("long").alias("movie_popularity"))
    users_x = users.join(user_stats, "user_id", "inner")
    movies_x = movies.join(movie_stats, "movie_id", "inner")
    # A blockbuster's ratings are a tenth of all rows, so the movies are joined in parts.
    described = add_movie_age(add_release_year(add_num_genres(fill_unknown(movies_x))), reference_year)
    joined = join_spread(rated, described, "movie_id").join(add_gender_encoded(users_x), "user_id")
    return add_high_rating(joined, cutoff).select(*JOINED_COLUMNS, *DERIVED_COLUMNS)


def drop_features(df: DataFrame) -> DataFrame:
    """Remove the nine derived columns, where present, so features can be rebuilt."""
    return df.drop(*[c for c in DERIVED_COLUMNS if c in df.columns])


def movie_attributes(movies: DataFrame, reference_year: int = REFERENCE_YEAR) -> DataFrame:
    """Per catalogue movie: release year, age, genre count and primary genre."""
    return movies.select(
        "movie_id", "title",
        C.release_year("title").alias("release_year"),
        C.movie_age(C.release_year("title"), reference_year).alias("movie_age"),
        C.num_genres("genres").alias("num_genres"),
        C.primary_genre("genres").alias("primary_genre"))


def genre_flag_name(genre: str) -> str:
    """``genre_`` plus the name in lower case, apostrophes dropped, other non-letters as '_'."""
    out = []
    for ch in genre.lower().replace("'", ""):
        out.append(ch if ch.isalpha() else "_")
    return "genre_" + "".join(out)


def genre_flag_columns(genres: list[str] | None = None) -> dict[str, Column]:
    """For each genre name a 0/1 column: 1 when some '|' piece of ``genres`` equals it exactly."""
    pieces = C.genre_pieces("genres")
    return {genre_flag_name(g): F.coalesce(F.array_contains(pieces, g).cast("int"), F.lit(0)) for g in (genres or GENRES)}


def genre_flags(movies: DataFrame, genres: list[str] | None = None) -> DataFrame:
    """One 0/1 column per genre name for every movie."""
    return movies.select("movie_id", *[flag.alias(name) for name, flag in genre_flag_columns(genres).items()])


def time_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Weekday (1 = Monday), month and hour of the epoch-second ``ts``, in UTC."""
    return df.withColumns(C.utc_time_parts(ts))
