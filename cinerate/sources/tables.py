"""Parquet tables of the platform, read with their declared schemas.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of part files). It is read with
its declared schema, and Catalyst prunes each scan down to the columns a query uses (the
parquet ``ReadSchema``) and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerate.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    The schema is given to the reader, so no file footer is opened to infer it and the scan
    reads exactly the declared columns.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three analysis sources: ``(ratings, raters, movies)``."""
    return (read_table(spark, root, "ratings"), read_table(spark, root, "raters"),
            read_table(spark, root, "movies"))


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The numbers of a table's versions and whether each was written to the end."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []
    return {int(n.split("-")[1]): files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS"))
            for n in names if n.startswith("version-")}


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the next version of the table at ``path``."""
    df.write.parquet(f"{path}/version-{max(_versions(df.sparkSession, path), default=0) + 1}")


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of the table at ``path``, if there is one."""
    whole = [n for n, complete in _versions(spark, path).items() if complete]
    return spark.read.parquet(f"{path}/version-{max(whole)}") if whole else None
