"""Catalogue titles that differ by no more than a typo or a moved article."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerate.operators.joins import join_spread

GRAM = 3


def comparable(title: str = "title") -> Column:
    """A title in lower case with white space evened out and a trailing article moved to the front."""
    text = F.trim(F.regexp_replace(F.lower(title), r"[ \t\r\n]+", " "))
    name = F.substring_index(text, " (", 1)
    article = F.regexp_extract(name, r", (the|an|a)\z", 1)
    moved = F.concat(article, F.lit(" "), F.left(name, F.length(name) - F.length(article) - 2), F.substr(text, F.length(name) + 1))
    return F.when(article != "", moved).otherwise(text)


def shortened(text: Column, distance: int) -> Column:
    """All texts left after taking out up to ``distance`` characters."""
    def one_less(texts: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(texts, lambda t: F.transform(
            F.sequence(F.lit(0), F.length(t)), lambda p: F.concat(F.left(t, p - 1), F.substr(t, p + 1))))))
    return reduce(lambda texts, _: one_less(texts), range(distance), F.array(text))


def near_texts(texts: DataFrame, distance: int) -> DataFrame:
    """``(a, b, distance)`` for all different ``text`` values within an edit distance, ``a`` before ``b``.

    An edit changes at most three of a text's three-letter pieces. So of two texts of nine letters or
    more within distance 2, each has one of its seven rarest pieces in common with the other's seven
    rarest. Only such texts are compared. Shorter ones are equal after taking out two letters of each.
    """
    changed = distance * GRAM
    sized = texts.withColumn("size", F.length("text"))
    pieces = F.transform(F.sequence(F.lit(1), F.col("size") - GRAM + 1), lambda p: F.substr("text", p, F.lit(GRAM)))
    spelled = sized.where(F.col("size") >= changed + GRAM - distance).select("text", "size", F.posexplode(pieces).alias("place", "piece"))
    repeats = F.row_number().over(Window.partitionBy("text", "piece").orderBy("place"))  # a repeated piece counts anew
    spelled = spelled.select("text", "size", F.concat("piece", repeats.cast("string")).alias("piece"))
    usual = spelled.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    rarest = (join_spread(spelled, usual, "piece").groupBy("text", "size")
              .agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "piece"))), 1, changed + 1).alias("pieces"))
              .select("text", "size", F.explode("pieces.piece").alias("key")))
    short = sized.where(F.col("size") < changed + GRAM).select("text", "size", F.explode(shortened(F.col("text"), distance)).alias("key"))

    def compared(keys: DataFrame) -> DataFrame:
        a, b = (keys.select(F.col("text").alias(side), F.col("size").alias(f"size_{side}"), "key") for side in "ab")
        found = a.join(b, "key").where((F.col("a") < F.col("b")) & (F.abs(F.col("size_a") - F.col("size_b")) <= distance))
        return found.select("a", "b", F.levenshtein("a", "b", distance).alias("distance")).where("distance >= 0")

    return compared(rarest).unionByName(compared(short)).distinct()


def near_equal_titles(movies: DataFrame, distance: int = 2) -> DataFrame:
    """All pairs of different titles whose comparable texts lie within ``distance`` edits.

    An edit inserts, deletes or replaces one character. Null and blank titles match nothing.
    """
    titles = movies.select("title", comparable().alias("text")).where("text <> ''").distinct()
    near = near_texts(titles.select("text").distinct(), distance)
    same = titles.select("text").distinct().select(F.col("text").alias("a"), F.col("text").alias("b"), F.lit(0).alias("distance"))
    a, b = (titles.select(F.col("text").alias(side), F.col("title").alias(f"title_{side}")) for side in "ab")
    different = near.join(a, "a").join(b, "b")
    equal = same.join(a, "a").join(b, "b").where("title_a < title_b")
    return different.unionByName(equal).select(
        F.least("title_a", "title_b").alias("title_a"), F.greatest("title_a", "title_b").alias("title_b"), "distance")
