"""Named queries that audit and clean the rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.operators import cleaning, joins, profiling, quality, stats
from cinerate.plans.inputs import joined, sources, table
from cinerate.schemas import JOINED_COLUMNS


def preview_ratings(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` rating rows in key order (user, movie, ts, rating; NULL first)."""
    return profiling.preview(table(spark, root, "ratings"), n=n,
                             order_by=["user_id", "movie_id", "ts", "rating"])


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the three sources and the joined analysis table."""
    ratings, raters, movies = sources(spark, root)
    parts = [("ratings", ratings), ("raters", raters), ("movies", movies),
             ("joined", joined(spark, root))]
    out = None
    for name, df in parts:
        row = profiling.table_shape(df, name)
        out = row if out is None else out.unionByName(row)
    return out


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the joined numeric columns."""
    return stats.describe_columns(joined(spark, root),
                                  ["user_id", "movie_id", "rating", "ts", "age", "occupation"])


def null_counts_wide(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every raters column, as one row."""
    return quality.null_counts(table(spark, root, "raters"))


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts per column of ratings, raters, movies and the joined table."""
    ratings, raters, movies = sources(spark, root)
    out = quality.null_audit(ratings, "ratings")
    for name, df in (("raters", raters), ("movies", movies), ("joined", joined(spark, root))):
        out = out.unionByName(quality.null_audit(df, name))
    return out


def empty_zip_count(spark: SparkSession, root: str) -> DataFrame:
    """Raters whose ZIP code is exactly the empty string."""
    return quality.empty_string_count(table(spark, root, "raters"), "zip_code", "n_empty")


def out_of_range_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Stored rating rows with non-NULL stars outside 1..5."""
    return quality.out_of_range(table(spark, root, "ratings"))


def duplicate_rating_keys(spark: SparkSession, root: str) -> DataFrame:
    """(user, movie) pairs held by more than one rating row, with their row counts."""
    return quality.duplicate_keys(table(spark, root, "ratings"), ("user_id", "movie_id"), "n_rows")


def code_domain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Distinct age and occupation codes of raters, their counts, and whether they are known."""
    raters = table(spark, root, "raters")
    out = None
    for code, codes in (("age", "age_brackets"), ("occupation", "occupation_codes")):
        part = quality.domain_values(raters, code, table(spark, root, codes))
        part = part.select(F.lit(code).alias("code_name"), F.col(code).cast("int").alias("code"),
                           F.col("n_rows").cast("long").alias("n_raters"), "is_valid")
        out = part if out is None else out.unionByName(part)
    return out


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Stored ratings citing an unknown user or movie, flagged by which."""
    ratings, raters, movies = sources(spark, root)
    flagged = joins.flag_orphans(ratings, {"user": raters, "movie": movies})
    return (flagged.filter(F.col("missing_user") | F.col("missing_movie"))
            .select("user_id", "movie_id", "rating", "ts", "missing_user", "missing_movie"))


def deduplicate_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One rating per (user, movie): latest ts, then highest stars (NULL lowest)."""
    return cleaning.deduplicate_ratings(table(spark, root, "ratings"))


def drop_incomplete_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Stored ratings with no NULL in any column."""
    return quality.drop_missing(table(spark, root, "ratings"))


def repair_rating_range(spark: SparkSession, root: str) -> DataFrame:
    """Every stored rating with stars clamped into 1..5 and a ``repaired`` flag."""
    return quality.repair_range(table(spark, root, "ratings"), "rating", 1, 5, flag="repaired")


def clean_join_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The joined analysis table."""
    return joined(spark, root).select(*JOINED_COLUMNS)


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Each data-quality violation before and after the fix that removes it."""
    return cleaning.cleaning_report(*sources(spark, root))


def decode_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Raters with readable age-bracket and occupation names (NULL for unknown codes)."""
    raters = table(spark, root, "raters")
    ages = table(spark, root, "age_brackets").select("age", "age_label")
    jobs = table(spark, root, "occupation_codes").select("occupation", "occupation_name")
    # The code tables are fixed (7 and 21 rows), so broadcasting them is bounded.
    return (raters.join(F.broadcast(ages), "age", "left")
            .join(F.broadcast(jobs), "occupation", "left")
            .select("user_id", "gender", "age", "occupation", "zip_code", "age_label",
                    "occupation_name"))


def ten_point_raters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose history holds 6..10 stars, as if imported from a ten-point scale."""
    return quality.scale_suspects(table(spark, root, "ratings"))
