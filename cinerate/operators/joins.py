"""Joins of the rating fact table to its dimensions.

No join here carries an unconditional broadcast hint for a table that grows with the data.
Spark's planner broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise it plans a sort-merge join, and adaptive
execution re-plans at run time (broadcasting a side that turned out small, and splitting the
partition of a skewed key such as a blockbuster movie). ``broadcast_dims=True`` is for callers
who know their dimensions are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _maybe_broadcast(df: DataFrame, hint: bool) -> DataFrame:
    return F.broadcast(df) if hint else df


def join_star(ratings: DataFrame, users: DataFrame, movies: DataFrame,
              broadcast_dims: bool = False, how: str = "inner") -> DataFrame:
    """Attach rater and movie columns to each rating (one copy of each key).

    With unique dimension keys an inner join keeps each matched rating exactly once and drops
    ratings whose user or movie is unknown. The smaller dimension (movies) is joined first.
    """
    out = ratings.join(_maybe_broadcast(movies, broadcast_dims), "movie_id", how)
    return out.join(_maybe_broadcast(users, broadcast_dims), "user_id", how)


def join_spread(fact: DataFrame, per_key: DataFrame, key: str, how: str = "inner",
                parts: int = 16) -> DataFrame:
    """Join a table with one row per ``key`` so that no key's facts all land in one task.

    Spark splits a skewed join only if both sides come straight from a shuffle, which a derived
    ``per_key`` table does not. Here each row of ``per_key`` is repeated for ``parts`` parts, and
    the facts of a key are dealt to its parts by the hash of the row. A stored table needs no such
    help: :func:`join_star` joins it without repeating it.
    """
    part = F.pmod(F.hash(*fact.columns), F.lit(parts))
    repeated = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return fact.withColumn("_part", part).join(repeated, [key, "_part"], how).drop("_part")


def find_orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` is absent from ``dim`` (a NULL key is an orphan)."""
    return fact.join(dim.select(key), key, "left_anti")


def drop_orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` exists in ``dim``; never multiplies rows."""
    return fact.join(dim.select(key), key, "left_semi")


def flag_orphans(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Add ``missing_<name>`` flags, one per dimension keyed by ``<name>_id``.

    Each dimension contributes its key column with a marker, joined with a left outer join;
    dimension keys are unique, so every fact row survives exactly once with its flags.
    """
    out = fact
    for name, dim in dims.items():
        key = f"{name}_id"
        marker = f"_has_{name}"
        keys = dim.select(key).withColumn(marker, F.lit(True))
        out = out.join(keys, key, "left").withColumn(
            f"missing_{name}", F.col(marker).isNull()).drop(marker)
    return out


def attach_group_stats(df: DataFrame, key: str, aggs: Sequence[Column],
                       stats_from: DataFrame | None = None,
                       defaults: dict[str, Column] | None = None) -> DataFrame:
    """Aggregate ``stats_from`` (default ``df``) per ``key`` and left-join onto every row.

    One aggregate per key, combined map-side before the shuffle; the per-key result is one row
    per key, so the join back cannot multiply rows. A key with no statistics gets NULL, or the
    value given in ``defaults`` (for example the overall training mean).
    """
    src = stats_from if stats_from is not None else df
    stats = src.groupBy(key).agg(*aggs)
    out = join_spread(df, stats, key, "left")
    if defaults:
        out = out.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})
    return out
