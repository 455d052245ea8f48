"""The clean data as ``users.dat``, ``movies.dat`` and ``ratings.dat`` for others to load.

Users get new numbers, so that a release can't be linked to accounts. The lines have the format that
:mod:`cinerate.sources.deliveries` accepts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.operators.joins import join_spread
from cinerate.operators.recommend import number_rows
from cinerate.schemas import MOVIES, RATERS
from cinerate.sources.deliveries import LAYOUTS, parse_lines

MIN_RATINGS = 20
DEMOGRAPHICS = ("gender", "age", "occupation", "zip_code")


def one_line(df: DataFrame) -> DataFrame:
    """``df`` with line breaks in text turned into spaces, and empty text into NULL."""
    return df.select(*[F.nullif(F.translate(name, "\r\n", "  "), F.lit("")).alias(name) if kind == "string" else F.col(name)
                       for name, kind in df.dtypes])


def release_tables(ratings: DataFrame, users: DataFrame, movies: DataFrame, at_least: int = MIN_RATINGS) -> dict[str, DataFrame]:
    """The rows of each file, from the clean ``ratings``, the raters and the movies.

    Users are released with ``at_least`` ratings that have a time and at least one demographic field
    filled in. They are numbered from 1 in the order of their ids. All movies are released.
    """
    timed = ratings.where("ts is not null").select("user_id", "movie_id", "rating", "ts").checkpoint()
    active = timed.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= at_least)
    described = F.coalesce(*[F.nullif(F.col(c).cast("string"), F.lit("")) for c in DEMOGRAPHICS]).isNotNull()
    released = number_rows(users.where(described).join(active, "user_id", "left_semi"), F.asc("user_id")).checkpoint()
    numbers = released.select("user_id", F.col("place").cast("long").alias("number"))
    return {
        "users.dat": one_line(released.withColumn("user_id", F.col("place").cast("long")).select(*RATERS.names)),
        "movies.dat": one_line(movies.select(*MOVIES.names)),
        "ratings.dat": join_spread(timed, numbers, "user_id").select(F.col("number").alias("user_id"), "movie_id", "rating", "ts"),
    }


def to_line(df: DataFrame) -> Column:
    """All columns of ``df`` as one line; text is quoted only where it could be misread."""
    def field(name: str, kind: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        if kind != "string":
            return text
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.contains("::") | text.contains('"') | text.endswith(":"), quoted).otherwise(text)
    return F.concat_ws("::", *[field(*column) for column in df.dtypes])


def read_lines(spark: SparkSession, out: str, file_name: str) -> DataFrame:
    return spark.read.text(f"{out}/{file_name}").select(F.lit(file_name).alias("file_name"), F.col("value").alias("line"))


def fingerprint(df: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes: equal for the same rows in any order."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def publish(tables: dict[str, DataFrame], out: str) -> None:
    """Write each table as text under ``out``, a new folder, and check that it reads back to the same rows."""
    for file_name, rows in tables.items():
        rows.select(to_line(rows).alias("value")).write.text(f"{out}/{file_name}")
        lines = read_lines(rows.sparkSession, out, file_name).withColumns(
            {"batch_id": F.lit(0), "line_no": F.monotonically_increasing_id(), "received_ts": F.lit(None).cast("timestamp")})
        accepted, _ = parse_lines(lines, file_name)
        if fingerprint(accepted.select(*[name for name, _ in LAYOUTS[file_name]])) != fingerprint(rows):
            raise RuntimeError(f"{out}/{file_name} doesn't read back to the rows it was written from")
