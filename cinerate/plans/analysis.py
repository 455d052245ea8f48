"""Named exploratory queries over the joined analysis table and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerate.operators import approx, explore, features, intervals
from cinerate.plans.inputs import joined, table


def distinct_genre_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct individual genres across the whole catalogue, rated or not."""
    return explore.distinct_genre_count(table(spark, root, "movies"))


def segment_avg_rating(spark: SparkSession, root: str, age: int = 25) -> DataFrame:
    """Mean rating of one age bracket, rounded to two decimals."""
    return explore.segment_avg_rating(joined(spark, root), "age", age, 2)


def most_rated_title(spark: SparkSession, root: str) -> DataFrame:
    """The title with the most ratings (movies sharing a title merged)."""
    return explore.most_rated(joined(spark, root), "title", 1, "n_ratings")


def primary_genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Top ten primary genres by number of ratings."""
    return explore.primary_genre_counts(joined(spark, root), 10)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and percentage of high (>= 4 stars) and low ratings."""
    j = features.add_high_rating(joined(spark, root))
    return explore.class_balance(j, "high_rating")


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and rating count of every user with a clean rating."""
    return explore.user_profiles(joined(spark, root))


def movie_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and popularity of every rated movie."""
    return explore.movie_profiles(joined(spark, root))


def rating_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histograms of user means, movie means and movie popularity."""
    return explore.rating_histograms(joined(spark, root))


def high_rate_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Share of high ratings and rating count per stored gender value."""
    return explore.high_rate_by_gender(features.add_high_rating(joined(spark, root)))


def high_rate_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Share of high ratings and rating count per age code, youngest first."""
    return explore.high_rate_by_age(features.add_high_rating(joined(spark, root)))


def top_occupations(spark: SparkSession, root: str) -> DataFrame:
    """Ten occupation codes with the highest mean rating."""
    return explore.top_occupations(joined(spark, root), 10)


def top_genres(spark: SparkSession, root: str) -> DataFrame:
    """Ten genres with the highest mean rating, each rating counted under each genre."""
    return explore.top_genres(joined(spark, root), 10)


def genre_gender_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and count per genre and stored gender value."""
    return explore.genre_gender_avg(joined(spark, root))


def genre_gender_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, the mean rating of 'F' and of 'M' side by side."""
    return explore.genre_gender_pivot(joined(spark, root), ("F", "M"))


def genre_share_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Each gender's and age bracket's five most-rated genres with their share."""
    return explore.genre_share_by_group(joined(spark, root), 5)


def popularity_skew_summary(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, mean and maximum ratings per movie, and the top movie's share."""
    return explore.popularity_skew_summary(joined(spark, root))


def top_movies_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """The three most-rated movies within each genre."""
    return explore.top_movies_per_genre(joined(spark, root), 3)


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volume, mean rating and high-rating share per (gender, age)."""
    return explore.segment_profile(joined(spark, root))


def explode_rating_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per (joined rating, listed genre piece)."""
    return explore.explode_genres(joined(spark, root)).select(
        "user_id", "movie_id", "rating", "gender", "age", "occupation", "genre")


def approx_distinct_raters_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per genre (HyperLogLog++, about 1% error)."""
    return approx.approx_distinct_raters_per_genre(joined(spark, root))


def approx_ratings_per_user_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated quantiles 0.5, 0.9, 0.99 and 0.999 of clean ratings per user."""
    return approx.approx_ratings_per_user_quantiles(joined(spark, root))


def approx_heavy_hitter_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies drawing at least 1% of all rating events, with their counts."""
    return approx.heavy_hitters(table(spark, root, "rating_events"), "movie_id", 0.01, "n_est")


def movie_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Release year, age, genre count and primary genre of every catalogue movie."""
    return features.movie_attributes(table(spark, root, "movies")).select(
        "movie_id", "title", "release_year", "movie_age", "num_genres", "primary_genre")


def genre_flag_features(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 flag per catalogue genre name for every movie."""
    return features.genre_flags(table(spark, root, "movies"))


def rating_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekday, month and hour (UTC) of every clean rating."""
    return features.time_features(joined(spark, root)).select(
        "user_id", "movie_id", "ts", "weekday", "month", "hour")


def rating_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings, mean stars and high-rating share per UTC calendar month."""
    return explore.activity_by_month(joined(spark, root))


def client_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per app client, events and the share that arrived over an hour or three days late."""
    return explore.lateness_profile(table(spark, root, "rating_events"), "client")


def user_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Per user and genre, the user's share of genre rows against the genre's overall share."""
    return explore.user_genre_affinity(joined(spark, root))


def segment_rating_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating of each gender, age bracket, occupation and genre with its 95% confidence interval."""
    return intervals.mean_intervals(intervals.by_segment(joined(spark, root)))
