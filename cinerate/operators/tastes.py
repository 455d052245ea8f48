"""What users like together, and groups of users with similar taste."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.functions.columns import genre_pieces
from cinerate.operators.features import genre_flag_columns
from cinerate.operators.model import persist
from cinerate.session import ship_package


def liked_together(joined: DataFrame, support: float = 0.01, confidence: float = 0.5, liked: int = 4) -> DataFrame:
    """``(kind, antecedent, consequent, support, confidence, lift)`` for movies and for genres.

    A rule says that users who like all of ``antecedent`` (joined by ``|``) tend to like ``consequent``.
    Users like what they rate ``liked`` or higher, and the genres of these movies. Frequent sets come
    from frequent-pattern trees, which Spark grows for groups of items apart from each other. Sets at
    exactly the least support are in.
    """
    likes = joined.where(F.col("rating") >= liked)
    items = {"movie": likes.select("user_id", F.col("movie_id").cast("string").alias("item")),
             "genre": likes.select("user_id", F.explode(genre_pieces("genres")).alias("item"))}

    def rules(kind: str) -> DataFrame:
        baskets = persist(items[kind].groupBy("user_id").agg(F.collect_set("item").alias("items")))
        # The trees round the least number of users up, hence the allowance; the share itself is compared below.
        model = FPGrowth(itemsCol="items", minSupport=support * (1 - 1e-9), minConfidence=confidence).fit(baskets)
        found = model.associationRules.where(F.col("support") >= support).select(
            F.lit(kind).alias("kind"), F.array_join(F.sort_array("antecedent"), "|").alias("antecedent"),
            F.col("consequent")[0].alias("consequent"), "support", "confidence", "lift").checkpoint()
        baskets.unpersist()
        return found

    return rules("movie").unionByName(rules("genre"))


class TasteGroups(NamedTuple):
    """Each user's group, each group's size and centre, and how well every number of groups fits."""

    users: DataFrame
    groups: DataFrame
    fits: DataFrame


def user_tastes(joined: DataFrame) -> DataFrame:
    """``(user_id, taste)``: how a user's ratings divide among the known genres, whatever the stars."""
    flags = genre_flag_columns()
    counts = joined.groupBy("user_id").agg(*[F.sum(flag).alias(name) for name, flag in flags.items()])
    total = sum(F.col(name) for name in flags)
    return counts.where(total > 0).select("user_id", F.array(*[F.col(name) / total for name in flags]).alias("taste"))


def shares(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("taste").flatten().to_numpy().reshape(batch.num_rows, -1)


def nearest(tastes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * tastes @ centres.T).argmin(1)


def group_sums(tastes: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """A row for each centre: the number of users nearest to it, and their squared lengths and tastes added up."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros((len(c), 2 + c.shape[1])) for k, c in centres.items()}
        for batch in batches:
            x = shares(batch)
            rows = np.column_stack([np.ones(len(x)), (x ** 2).sum(1), x])
            for k, c in centres.items():
                totals[k] += (nearest(x, c) == np.arange(len(c))[:, None]).astype(float) @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(list(totals), [t.size for t in totals.values()])),
                                          pa.array(np.concatenate([np.arange(t.size) for t in totals.values()])),
                                          pa.array(np.concatenate([t.ravel() for t in totals.values()]))], ["k", "place", "value"])

    added = (tastes.select("taste").mapInArrow(add_up, "k long, place long, value double")
             .groupBy("k", "place").agg(F.sum("value").alias("value")).toPandas().sort_values(["k", "place"]))
    return {k: part.to_numpy().reshape(len(centres[k]), -1) for k, part in added.groupby("k")["value"]}


def silhouettes(tastes: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, float]:
    """The mean silhouette of each division, -1 if all users are in one group.

    The mean squared distance to a group's users follows from their number and sums.
    """
    sums = group_sums(tastes, centres)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(centres, 0.0)
        for batch in batches:
            x = shares(batch)
            every = np.arange(len(x))
            for k, c in centres.items():
                n, squares, added = sums[k][:, 0], sums[k][:, 1], sums[k][:, 2:]
                size, own = np.maximum(n, 1), nearest(x, c)
                apart = (x ** 2).sum(1)[:, None] + squares / size - 2 * x @ (added / size[:, None]).T
                inside = apart[every, own] * n[own] / np.maximum(n[own] - 1, 1)
                apart[:, n == 0] = apart[every, own] = np.inf
                outside = apart.min(1)
                most = np.maximum(inside, outside)
                known = (n[own] > 1) & (most > 0) & np.isfinite(most)
                totals[k] += ((outside - inside)[known] / most[known]).sum()
        yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array(list(totals.values()))], ["k", "value"])

    added = dict(tastes.select("taste").mapInArrow(add_up, "k long, value double").groupBy("k").agg(F.sum("value")).collect())
    return {k: float(added[k] / s[:, 0].sum()) if (s[:, 0] > 0).sum() > 1 else -1.0 for k, s in sums.items()}


def group_centres(tastes: DataFrame, numbers: Iterable[int], seed: int, max_iter: int = 100, tol: float = 1e-9) -> dict[int, np.ndarray]:
    """The centres that k-means finds for each number of groups.

    MLlib chooses where to start and takes the first step. All further steps are taken for every
    number of groups in the same pass over the users.
    """
    centres = {k: np.array(KMeans(k=k, seed=seed, maxIter=1).fit(tastes).clusterCenters()) for k in numbers}
    waiting = dict(centres)
    for _ in range(max_iter - 1):
        for k, sums in group_sums(tastes, waiting).items():
            n = sums[:, :1]
            centres[k] = np.where(n > 0, sums[:, 2:] / np.maximum(n, 1), waiting[k])
            if (((centres[k] - waiting[k]) ** 2).sum(1) <= tol ** 2).all():
                del waiting[k]
            else:
                waiting[k] = centres[k]
        if not waiting:
            break
    return centres


def taste_groups(joined: DataFrame, numbers: range = range(2, 11), seed: int = 7) -> TasteGroups:
    """Divide users by k-means; the number of groups is that with the highest mean silhouette.

    Silhouettes compare a user's squared distance to the own group with that to the next. Group 1 is
    the largest. Users lie in a fixed order, so that a rerun starts from the same centres.
    """
    spark = joined.sparkSession
    ship_package(spark)
    tastes = user_tastes(joined).withColumn("features", array_to_vector("taste"))
    tastes = persist(tastes.repartition(spark.sparkContext.defaultParallelism, "user_id").sortWithinPartitions("user_id"))
    try:
        found = group_centres(tastes, numbers, seed)
        fits, best = sorted(silhouettes(tastes, found).items()), None
        for k, silhouette in fits:
            if best is None or silhouette > best[0] + 1e-12:
                best = silhouette, found[k]

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Added up share by share, so that equal tastes have equal distances.
                apart = sum((share[:, None] - centre) ** 2 for share, centre in zip(shares(batch).T, best[1].T))
                yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array(apart.argmin(1))], ["user_id", "prediction"])

        kind = tastes.schema["user_id"].dataType.simpleString()
        assigned = tastes.select("user_id", "taste").mapInArrow(assign, f"user_id {kind}, prediction long").checkpoint()
        sizes = {r.prediction: r["count"] for r in assigned.groupBy("prediction").count().collect()}
        centres = best[1].tolist()
        order = sorted(sizes, key=lambda n: (-sizes[n], centres[n]))
        number = F.create_map(*[F.lit(x) for pair in zip(order, range(1, len(order) + 1)) for x in pair])
        users = assigned.select("user_id", number[F.col("prediction")].alias("group_id"))
    finally:
        tastes.unpersist()
    return TasteGroups(users, spark.createDataFrame([(n, sizes[p], centres[p]) for n, p in enumerate(order, start=1)], "group_id int, n_users long, centre array<double>"),
                       spark.createDataFrame([(int(k), fit) for k, fit in fits], "n_groups int, mean_silhouette double"))
