"""Document quality: gradient-boosted trees over statistics of the whole text.

Trees are grown on histograms of each statistic and kept as flat arrays, level by level, so a
batch of documents goes down all trees with a few array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cinerate.llm.text import byte_texts, id_field, map_texts, sums_by_text

LOWER, UPPER, DIGITS = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
CLASSES = [LOWER, UPPER, DIGITS, b" ", b"\n", b".", b",;:", b"!?", b"|", b"#$%&*@^~_=+<>/\\", b"\"'()[]{}-", bytes(range(128, 256))]
BINS = 64


class Trees(NamedTuple):
    """Complete trees of one depth: feature and threshold of each inner node, value of each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: length, shares of kinds of characters, word lengths and repetition."""
    texts = texts.fill_null("")
    kind = np.zeros((len(CLASSES), 256), np.float32)
    for k, members in enumerate(CLASSES):
        kind[k, list(members)] = 1
    counts = sums_by_text(texts, lambda data: kind[:, data])
    rows = np.zeros((len(texts), 5))
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    for i, text in enumerate(byte_texts(batch)):
        words = text.split()
        n = len(words)
        if n:
            distinct = len(set(words))
            again = sum(map(eq, words, words[1:]))
            lines = text.count(b"\n") + 1
            rows[i] = n, len(text) / n, distinct / n, again / n, n / lines
    size = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.column_stack([np.log1p(rows[:, :1]), rows[:, 1:], counts / size])


def boosted_trees(rows: np.ndarray, labels: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.2,
                  smooth: float = 1.0) -> Trees:
    """Fit trees to the logistic loss; each split is the best of all bins of all features."""
    count, width = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(width)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, inner = np.full(count, start), 2 ** depth - 1
    features, thresholds, leaves = np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1))
    for tree in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            sums = [np.bincount(cell.ravel(), np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                    for v in (slope, curve)]
            gain = sum((g ** 2) / (h + smooth) for g, h in ((sums[0], sums[1]), (sums[0][..., -1:] - sums[0], sums[1][..., -1:] - sums[1])))
            gain -= sums[0][..., -1:] ** 2 / (sums[1][..., -1:] + smooth)
            best = gain[..., :-1].reshape(nodes, -1).argmax(axis=1)
            chosen, at = best // (BINS - 1), best % (BINS - 1)
            useful = gain[np.arange(nodes), chosen, at] > 1e-6
            features[tree, first:first + nodes] = chosen
            thresholds[tree, first:first + nodes] = np.where(useful, edges[chosen, at], np.inf)
            node = 2 * node + 1 + (rows[np.arange(count), features[tree, node]] > thresholds[tree, node])
        leaf = node - inner
        leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smooth)
        score += leaves[tree, leaf]
    return Trees(features, thresholds, leaves, start)


def probability(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each row of statistics."""
    total, row = np.full(len(rows), trees.start), np.arange(len(rows))
    for features, thresholds, leaves in zip(trees.features, trees.thresholds, trees.leaves):
        node = np.zeros(len(rows), np.int64)
        while len(rows) and node[0] < len(features):
            node = 2 * node + 1 + (rows[row, features[node]] > thresholds[node])
        total += leaves[node - len(features)]
    return 1 / (1 + np.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 10_000, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: the chance from 0 to 1 that its label is 1.

    The trees are fitted on at most ``sample`` rows of ``labels``, those with the lowest hash of
    their id; their statistics are computed by Spark and only those reach the driver. Null labels
    are left out; of several labels for one id the highest counts, and of several texts one. Null and empty texts are scored
    like any other. Without labels every score is one half.
    """
    chosen = (labels.where(labels[label_col].isNotNull()).groupBy(labels[id_col].alias("label_id"))
              .agg(F.max(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64(F.col("label_id").cast("string")), "label_id").limit(sample))
    marked = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).select(F.struct("doc_id", "label").alias("key"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(statistics(batch.column("text")).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows], ["doc_id", "rows"])

    known = map_texts(marked, "key", "text", StructType([id_field(marked, "key"), StructField("rows", ArrayType(DoubleType()))]), describe)
    known = known.groupBy("doc_id").agg(F.min("rows").alias("rows"))  # an id may be repeated any number of times
    found = sorted((r["doc_id"]["doc_id"], r["doc_id"]["label"], r["rows"]) for r in known.collect())
    trees = (boosted_trees(np.array([r[2] for r in found]), np.array([r[1] for r in found])) if found
             else Trees(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)), 0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = probability(trees, statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return map_texts(docs, id_col, text_col, StructType([id_field(docs, id_col), StructField("score", DoubleType())]), run)
