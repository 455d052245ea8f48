"""Audits and fixes for the rating tables.

Audits return small DataFrames (counts, offending rows, offending keys); fixes return the
repaired table. Every audit is a single pass: all per-column counts of one table are computed
by one aggregate, not one job per column.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.schemas import RATING_MAX, RATING_MIN, UNKNOWN_TEXT


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row holding, per column, the number of rows where it is NULL."""
    cols = list(cols or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])


def null_audit(df: DataFrame, table_name: str | None = None,
               cols: Sequence[str] | None = None) -> DataFrame:
    """The same counts as :func:`null_counts`, one row per column.

    With ``table_name``, a leading ``table_name`` column names the audited table.
    """
    cols = list(cols or df.columns)
    wide = null_counts(df, cols)
    long = wide.unpivot([], cols, "column_name", "null_count")
    if table_name is not None:
        long = long.select(F.lit(table_name).alias("table_name"), "column_name", "null_count")
    return long


def empty_string_count(df: DataFrame, col: str = "zip_code", alias: str = "n_empty") -> DataFrame:
    """Rows whose value equals ``''`` exactly: no trimming, NULL not counted."""
    return df.agg(F.count_if(F.col(col) == "").cast("long").alias(alias))


def in_range(col: str = "rating", lo: int = RATING_MIN, hi: int = RATING_MAX) -> Column:
    return F.col(col).between(lo, hi)


def out_of_range(df: DataFrame, col: str = "rating", lo: int = RATING_MIN,
                 hi: int = RATING_MAX) -> DataFrame:
    """Rows below ``lo`` or above ``hi``. NULL is not reported (see :func:`keep_in_range`)."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~c.between(lo, hi))


def keep_in_range(df: DataFrame, col: str = "rating", lo: int = RATING_MIN,
                  hi: int = RATING_MAX) -> DataFrame:
    """Inclusive range filter; it also drops NULL."""
    return df.filter(in_range(col, lo, hi))


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("user_id", "movie_id"),
                   count_name: str = "n_rows") -> DataFrame:
    """Keys held by more than one row, with their row counts (one row per key)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def domain_values(df: DataFrame, col: str, allowed: DataFrame | Iterable | None = None,
                  allowed_col: str | None = None) -> DataFrame:
    """Distinct values of ``col`` with their row counts and, given ``allowed``, validity.

    ``allowed`` is a code table (with the code in ``allowed_col``, default ``col``) or a list of
    values. NULL is its own value and is never valid.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    if allowed is None:
        return counts.orderBy(F.col(col).asc_nulls_first())
    if isinstance(allowed, DataFrame):
        codes = (allowed.select(F.col(allowed_col or col).alias(col)).distinct()
                 .withColumn("_valid", F.lit(True)))
        out = counts.join(codes, col, "left")
        valid = F.coalesce(F.col("_valid"), F.lit(False))
    else:
        out = counts
        valid = F.coalesce(F.col(col).isin(list(allowed)), F.lit(False))
    return out.select(col, "n_rows", valid.alias("is_valid")).orderBy(F.col(col).asc_nulls_first())


def deduplicate(df: DataFrame, keys: Sequence[str] = ("user_id", "movie_id"),
                order_by: Sequence[str] = ("ts", "rating")) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (compared left to right, NULL lowest).

    Implemented as a grouped ``max`` over a struct led by the ordering columns, so Spark can
    combine rows map-side before the shuffle: a key repeated millions of times reaches its
    reducer as one row per map task instead of being gathered into one window partition.
    Rows that tie on every ordering column tie on the whole struct only when they are equal, so
    the result does not depend on partitioning.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order_by) + [c for c in rest if c not in order_by]
    winner = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_winner")
    out = df.groupBy(*keys).agg(winner)
    return out.select(*[F.col(c) if c in keys else F.col(f"_winner.{c}").alias(c)
                        for c in df.columns])


def fill_unknown(df: DataFrame, cols: Sequence[str] = ("title", "genres"),
                 value: str = UNKNOWN_TEXT) -> DataFrame:
    """Replace NULL strings in ``cols`` by ``value``."""
    return df.fillna({c: value for c in cols if c in df.columns})


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL in any of ``cols`` (default: all columns)."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def impute(df: DataFrame, cols: Sequence[str], strategy: str = "median",
           flag: str | None = None) -> DataFrame:
    """Fill NULLs of numeric ``cols`` with their median or mean, as doubles.

    The statistics are one global aggregate, planned as an uncorrelated scalar subquery: it is
    computed once and never joined row by row. The median is exact and interpolates between the
    two middle values; Spark keeps one counter per distinct value, which suits low-cardinality
    columns such as years. A column with no values stays NULL. With ``flag``, a boolean column
    of that name is true on rows where some column was filled.
    """
    agg = {"median": F.median, "mean": F.avg}[strategy]
    stats = df.agg(F.struct(*[agg(F.col(c).cast("double")).alias(c) for c in cols])).scalar()
    exprs = {}
    if flag:
        filled = [F.col(c).isNull() & stats[c].isNotNull() for c in cols]
        exprs[flag] = functools.reduce(lambda a, b: a | b, filled)
    for c in cols:
        exprs[c] = F.coalesce(F.col(c).cast("double"), stats[c])
    return df.withColumns(exprs)


def repair_range(df: DataFrame, col: str = "rating", lo: int = RATING_MIN, hi: int = RATING_MAX,
                 from_scale: tuple[float, float] | None = None,
                 flag: str | None = "repaired") -> DataFrame:
    """Clamp stray values into ``[lo, hi]`` instead of dropping rows; NULL stays NULL.

    With ``from_scale=(a, b)`` values are first mapped linearly from ``[a, b]`` onto
    ``[lo, hi]`` and rounded, for rows imported from another rating scale. ``flag`` names a
    boolean column that is true where the value changed.
    """
    c = F.col(col)
    source = c
    if from_scale is not None:
        a, b = from_scale
        source = F.round(F.lit(lo) + (c - F.lit(a)) * F.lit((hi - lo) / (b - a)))
    fixed = (F.when(source.isNull(), F.lit(None))
             .when(source < lo, F.lit(lo)).when(source > hi, F.lit(hi))
             .otherwise(source)).cast(df.schema[col].dataType)
    out = df.withColumn("_fixed", fixed)
    if flag:
        out = out.withColumn(flag, F.coalesce(F.col("_fixed") != c, F.lit(False)))
    return out.withColumn(col, F.col("_fixed")).drop("_fixed")


def scale_suspects(ratings: DataFrame, lo: int = RATING_MIN, hi: int = RATING_MAX,
                   other_hi: int = 10) -> DataFrame:
    """Users whose stored stars include values in ``hi+1 .. other_hi``.

    Such accounts were likely imported from a rating scale topping at ``other_hi``; their rows
    are candidates for :func:`repair_range` with ``from_scale`` rather than clamping. One row
    per such user with their row count, the rows above ``hi`` and their highest value.
    """
    r = F.col("rating")
    above = r.between(hi + 1, other_hi)
    per_user = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_ratings"),
        F.count_if(above).cast("long").alias("n_above_scale"),
        F.count_if(r.between(lo, hi)).cast("long").alias("n_in_scale"),
        F.max(r).alias("max_rating"))
    return per_user.filter(F.col("n_above_scale") > 0)
