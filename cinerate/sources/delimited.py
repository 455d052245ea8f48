"""Readers for the platform's headerless ``::``-separated text files.

``users.dat``, ``ratings.dat`` and ``movies.dat`` hold one record per line, ``::`` between
fields and ``"`` as both quote and escape. Each reader applies the declared schema; nothing is
inferred. Under Spark's default permissive mode an empty field, a bad integer or a missing
trailing field reads as NULL and surplus fields are dropped; use
:mod:`cinerate.sources.deliveries` where malformed lines must be rejected instead.

``multiLine`` stays off by default: a multi-line CSV scan cannot be split, so one large file
would be read by one task. Pass ``encoding="ISO-8859-1"`` for Latin-1 files; otherwise bytes
that are not UTF-8 become U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerate.schemas import MOVIES, RATERS, RATINGS

# Text is kept exactly: surrounding spaces are data (" M", padded ZIP codes), so neither
# reading nor writing trims them.
TEXT_OPTIONS = {"sep": "::", "quote": '"', "escape": '"', "header": "false",
                "multiLine": "false", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def _read(spark: SparkSession, path, schema, options) -> DataFrame:
    opts = {**TEXT_OPTIONS, **options}
    return spark.read.options(**opts).schema(schema).csv(path)


def read_users(spark: SparkSession, path, **options) -> DataFrame:
    """Typed five-column rater scan; the ZIP code stays a string."""
    return _read(spark, path, RATERS, options)


def read_ratings(spark: SparkSession, path, **options) -> DataFrame:
    """Typed four-column scan of the rating history."""
    return _read(spark, path, RATINGS, options)


def read_movies(spark: SparkSession, path, **options) -> DataFrame:
    """Typed three-column catalogue scan; commas and single colons inside titles survive."""
    return _read(spark, path, MOVIES, options)


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` in the same ``::`` format, quoting fields that need it.

    NULL is written as an empty field, so it reads back as NULL.
    """
    (df.write.mode(mode).options(**{k: v for k, v in TEXT_OPTIONS.items() if k != "multiLine"})
     .option("quoteAll", "false").csv(path))
