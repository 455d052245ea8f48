"""Declared schemas of the platform's tables and the fixed names the jobs use."""

from __future__ import annotations

from pyspark.sql import types as T

RATERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation", T.IntegerType()),
    T.StructField("zip_code", T.StringType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("ts", T.LongType()),
])

RATING_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("client", T.StringType()),
])

INCOMING_LINES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
])

OCCUPATION_CODES = T.StructType([
    T.StructField("occupation", T.IntegerType()),
    T.StructField("occupation_name", T.StringType()),
])

AGE_BRACKETS = T.StructType([
    T.StructField("age", T.IntegerType()),
    T.StructField("age_label", T.StringType()),
    T.StructField("min_years", T.IntegerType()),
    T.StructField("max_years", T.IntegerType()),
])

TABLES = {
    "raters": RATERS,
    "movies": MOVIES,
    "ratings": RATINGS,
    "rating_events": RATING_EVENTS,
    "incoming_lines": INCOMING_LINES,
    "occupation_codes": OCCUPATION_CODES,
    "age_brackets": AGE_BRACKETS,
}

# The joined analysis table: one clean rating with its rater's and movie's columns.
JOINED_COLUMNS = ["user_id", "movie_id", "rating", "ts", "gender", "age", "occupation",
                  "zip_code", "title", "genres"]

# The nine columns derived for the model table, in the order they are added.
DERIVED_COLUMNS = ["high_rating", "user_avg_rating", "movie_avg_rating", "movie_popularity",
                   "user_rating_count", "gender_encoded", "num_genres", "release_year",
                   "movie_age"]

# The ten model inputs, in vector order. Age and occupation codes enter as plain numbers.
MODEL_INPUTS = ["age", "occupation", "user_avg_rating", "movie_avg_rating", "movie_popularity",
                "user_rating_count", "gender_encoded", "num_genres", "release_year", "movie_age"]

LABEL = "high_rating"

# The eighteen genre names of the catalogue's genre vocabulary.
GENRES = ["Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary",
          "Drama", "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi",
          "Thriller", "War", "Western"]

# Defaults: the high-rating cutoff, the year ages are measured from, the valid star range and
# the text that stands in for a missing title or genre list.
HIGH_RATING_CUTOFF = 4
REFERENCE_YEAR = 2000
RATING_MIN, RATING_MAX = 1, 5
UNKNOWN_TEXT = "Unknown"

# Earlier rating times, in epoch seconds, are placeholders: the first year after 1970-01-01.
KNOWN_TIME_FROM = 31_536_000
