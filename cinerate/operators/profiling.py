"""Quick looks at a table: a deterministic preview and its shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, cols: Sequence[str] | None = None, n: int = 5,
            order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``cols`` in ``order_by`` order (ascending, NULL first).

    Ordering makes the preview repeatable; Spark plans ``orderBy().limit()`` as a distributed
    top-k, so no task sorts the whole table.
    """
    cols = list(cols or df.columns)
    order = list(order_by or cols)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).select(*cols).limit(n)


def table_shape(df: DataFrame, name: str | None = None) -> DataFrame:
    """One row: the table's row count and column count (with its ``table_name`` if given)."""
    row = df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    cols = [F.lit(name).alias("table_name")] if name is not None else []
    return row.select(*cols, "n_rows", F.lit(len(df.columns)).alias("n_columns"))
