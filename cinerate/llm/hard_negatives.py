"""Hard negatives: for an anchor and a similar row of its label, rows of other labels that score almost as high.

All anchors are compared with all rows, but few scores are computed in full. The anchors of a block
form a spanning tree of short edges. A row's scores at two neighbouring anchors differ by no more
than the length of the edge times the row's own, so the score at the parent bounds that at the child.
Only rows whose bounds overlap a window that can still change the result are scored there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerate.session import ship_package

#: Anchors that all tasks know at once.
ANCHORS_AT_ONCE = 4096
#: Rows that a task compares with them at once.
ROWS_AT_ONCE = 1024


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of one width: missing components are 0, further ones left out."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows, kept = np.zeros((len(lengths), width)), column < width
    rows[np.repeat(np.arange(len(lengths)), lengths)[kept], column[kept]] = values[kept]
    return rows


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, length of the edge to it and depth of each vector in the shortest spanning tree; the first is the root."""
    squares = (vectors ** 2).sum(axis=1)
    parent, depth = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    distance, new = np.full(len(vectors), np.inf), 0
    edge, waiting = np.zeros(len(vectors)), np.ones(len(vectors), bool)
    for _ in range(len(vectors) - 1):
        waiting[new] = False
        to_new = np.maximum(squares + squares[new] - 2 * (vectors @ vectors[new]), 0)
        parent[waiting & (to_new < distance)] = new
        distance = np.minimum(distance, to_new)
        new = int(np.where(waiting, distance, np.inf).argmin())
        edge[new], depth[new] = np.sqrt(distance[new]), depth[parent[new]] + 1
    return parent, edge, depth


def all_finite(vector: str) -> Column:
    """Whether no component is null, infinite or not a number; null for a null vector."""
    return ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


class Anchors:
    """A block of anchors in their spanning tree."""

    def __init__(self, table: pd.DataFrame):
        vectors = pa.array(table["vector"].tolist(), pa.list_(pa.float64()))
        self.vectors = matrix(vectors, max(map(len, table["vector"]), default=0))
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.parent, self.edge, depth = spanning_tree(self.vectors)
        self.levels = [np.flatnonzero(depth == d) for d in range(depth.max(initial=-1) + 1)]

    def scores(self, rows: np.ndarray, overlapping: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor the rows that ``overlapping(anchor, low, high)`` picks by their bounds, and their scores."""
        lengths = np.sqrt((rows ** 2).sum(axis=1))
        low = high = (rows @ self.vectors[0])[None]
        place = np.zeros(len(self.ids), np.int64)  # of each anchor within its level
        for level in self.levels:
            reach = self.edge[level][:, None] * lengths + 0.5 * (self.edge[level] > 0)[:, None]  # more than any rounding of whole scores
            low, high = low[place[self.parent[level]]] - reach, high[place[self.parent[level]]] + reach
            place[level] = np.arange(len(level))
            for n, anchor in enumerate(level.tolist()):
                near = np.flatnonzero(overlapping(anchor, low[n], high[n]))
                score = rows[near] @ self.vectors[anchor]
                low[n, near] = high[n, near] = score
                yield anchor, near, score


class Best:
    """The first ``k`` of the scored rows for each slot: high scores first, then small ids."""

    def __init__(self, slots: int, k: int):
        self.score, self.id, self.k = np.full((slots, k), -np.inf), np.zeros((slots, k), np.int64), k

    def add(self, slot: int, score: np.ndarray, ids: np.ndarray) -> None:
        if len(score) > self.k:  # ties with the last one stay for now
            kept = score >= np.partition(score, -self.k)[-self.k]
            score, ids = score[kept], ids[kept]
        if len(score):
            score, ids = np.append(self.score[slot], score), np.append(self.id[slot], ids)
            first = np.lexsort((ids, -score))[:self.k]
            self.score[slot], self.id[slot] = score[first], ids[first]

    def batch(self) -> pa.RecordBatch:
        slot, place = np.nonzero(self.score > -np.inf)
        return pa.RecordBatch.from_arrays([pa.array(slot), pa.array(self.score[slot, place].astype(np.int64)), pa.array(self.id[slot, place])],
                                          ["slot", "score", "id"])


def first_rows(found: DataFrame, k: int) -> DataFrame:
    """What the tasks found, reduced to the first ``k`` of each slot, with their ``rank``."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part.column("vec_id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("vector"), width)


def mine_block(vectors: DataFrame, block: pd.DataFrame, positives: int, negatives: int, percent: int) -> DataFrame:
    context, slots = vectors.sparkSession.sparkContext, "slot long, score long, id long"
    known = context.broadcast(Anchors(block))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = known.value
        best = Best(len(anchors.ids), positives)
        for ids, labels, rows in parts(batches, anchors.vectors.shape[1]):
            def overlapping(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                return (labels == anchors.labels[anchor]) & (ids != anchors.ids[anchor]) & (high >= best.score[anchor, -1])
            for anchor, near, score in anchors.scores(rows, overlapping):
                best.add(anchor, score, ids[near])
        yield best.batch()

    found = first_rows(vectors.mapInArrow(similar, slots), positives).toPandas().sort_values(["slot", "rank"])
    pairs = context.broadcast({n: g.index.to_numpy() for n, g in found.reset_index(drop=True).groupby("slot")})
    limit = context.broadcast(found["score"].to_numpy())

    def slightly_lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, top = known.value, limit.value
        least = np.ceil(percent * top / 100)
        best = Best(len(top), negatives)
        for ids, labels, rows in parts(batches, anchors.vectors.shape[1]):
            def overlapping(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                inside = np.zeros(len(ids), bool)
                for pair in pairs.value.get(anchor, ()):
                    inside |= (low <= top[pair]) & (high >= max(least[pair], best.score[pair, -1]))
                return inside & (labels != anchors.labels[anchor])
            for anchor, near, score in anchors.scores(rows, overlapping):
                for pair in pairs.value.get(anchor, ()):
                    inside = (score <= top[pair]) & (score >= max(least[pair], best.score[pair, -1]))
                    best.add(pair, score[inside], ids[near[inside]])
        yield best.batch()

    named = pd.DataFrame({"slot": np.arange(len(found)), "anchor_id": block["vec_id"].to_numpy()[found["slot"]],
                          "positive_id": found["id"].to_numpy(), "positive_score": found["score"].to_numpy()})
    named = vectors.sparkSession.createDataFrame(named, "slot long, anchor_id long, positive_id long, positive_score long")
    return first_rows(vectors.mapInArrow(slightly_lower, slots), negatives).join(named, "slot").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).checkpoint()


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both tables have ``vec_id``, ``label`` and ``vector``, whose components are whole numbers; a score
    is the inner product with the anchor, exact up to 2^53. Higher scores come first, then smaller ids.
    An anchor's positives are its first rows with the same label and another id. Negatives have another
    label and a score from ``percent`` percent of the positive's up to the positive's own; a pair
    without any has no row. Rows with a null in any of the three columns, or with a component that
    isn't a finite number, take no part. Shorter vectors count as ending in zeros. Repeated rows count
    as often as they occur. Anchors are handled in blocks of bounded size.
    """
    ship_package(vectors.sparkSession)
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")]
    vectors, anchors = (table.select(columns).dropna().where(all_finite("vector")).checkpoint() for table in (vectors, anchors))
    anchors = anchors.withColumn("row", F.monotonically_increasing_id())
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    numbered = anchors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(max(blocks, 1))))
    mined = [mine_block(vectors, numbered.where(F.col("block") == n).toPandas().sort_values("vec_id"), positives, negatives, percent) for n in range(blocks)]
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.unionByName, mined) if mined else vectors.sparkSession.createDataFrame([], empty)
