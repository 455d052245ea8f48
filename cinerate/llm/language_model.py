"""Scoring texts with a bigram model whose counts sit in a log-frequency Bloom filter.

The model counts every word and every word pair. Counts are split into parts by the hash of what
they count, so a part stays small however large the corpus is. Within a part a pair is put into a
Bloom filter once for each step of its count on a logarithmic scale; probing one step after
another until one is missing gives the count back. To score texts, a batch of them sends each of
its distinct words and pairs to the part that holds it, and gets their counts back in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from cinerate.llm.text import byte_texts, id_field, map_texts, words

END = b" "  # ends every text; no word contains a space
ROWS_AT_ONCE = 4_000
PART_BYTES = 1 << 25
HASHES, BITS_PER_ENTRY = 4, 12
STEP = 1.25
PRIOR = 500.0


class CountFilter:
    """A Bloom filter that holds counts of 64-bit keys, rounded down to powers of ``STEP`` times ``unit``."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, unit: float):
        self.unit = unit
        levels = 1 + np.floor(np.log(np.maximum(counts / unit, 1)) / np.log(STEP) + 1e-9).astype(np.int64)
        self.size = np.uint64(max(10, int(np.ceil(np.log2(BITS_PER_ENTRY * levels.sum() + 1)))))
        self.bits = np.zeros(1 << (int(self.size) - 3), np.uint8)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for k in range(HASHES):
                place = self.places(keys[levels >= level], level, k)
                np.bitwise_or.at(self.bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))

    @classmethod
    def of(cls, bits: np.ndarray) -> CountFilter:
        """A filter of whole counts from the bits of an earlier one."""
        held = cls.__new__(cls)
        held.unit, held.bits, held.size = 1.0, bits, np.uint64(len(bits).bit_length() + 2)
        return held

    def places(self, keys: np.ndarray, level: int, k: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64((level * HASHES + k) * 0x9E3779B97F4A7C15 % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return mixed >> (np.uint64(64) - self.size)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The step on the logarithmic scale of each key's count; 0 for one that was never put in."""
        levels, present = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        level = 1
        while len(present):
            for k in range(HASHES):
                place = self.places(keys[present], level, k)
                present = present[(self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            levels[present] = level
            level += 1
        return levels

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The rounded count of each key; 0 for one that was never put in."""
        return self.unit * least_counts(self.levels(keys))


def least_counts(levels: np.ndarray) -> np.ndarray:
    """The smallest whole count on each step, which is the count itself up to 6."""
    return np.where(levels > 0, np.ceil(STEP ** (levels - 1.0) - 1e-6), 0.0)


def token_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens, each text's end included, and the number of each text."""
    tokens: list[bytes] = []
    sizes = []
    for text in texts:
        found = words(text)
        tokens += found
        tokens.append(END)
        sizes.append(len(found) + 1)
    return np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens)), np.array(sizes, np.int64)


def pair_keys(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; before a text stands the end of another."""
    mixed = (np.roll(tokens, 1) * np.uint64(0x9E3779B97F4A7C15)) ^ tokens
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def part_edges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the ``2 ** bits`` parts begins and ends in sorted keys."""
    inner = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    return np.concatenate([[0], inner, [len(keys)]])


def by_part(values: np.ndarray, edges: np.ndarray) -> list[bytes]:
    return [values[a:b].tobytes() for a, b in zip(edges, edges[1:])]


def short(keys: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits of each key that follow those naming its part."""
    return (keys >> np.uint64(32 - bits)).astype(np.uint32)


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: first the lowest byte of each, then the next."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size // width).T).reshape(-1).view(kind)


def packed_keys(keys: np.ndarray, bits: int) -> list[bytes]:
    """The short keys of each part as steps from one to the next."""
    edges, keys = part_edges(keys, bits), short(keys, bits)
    return [packed(np.diff(keys[a:b], prepend=np.uint32(0))) for a, b in zip(edges, edges[1:])]


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint32), dtype=np.uint32)


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def train(docs: DataFrame, bits: int, id_col: str, text_col: str) -> DataFrame:
    """One row per part: its words with their counts, and its pairs' filter."""
    blobs = [StructField(n, BinaryType()) for n in ("words", "word_counts", "pairs", "pair_counts")]
    counted = StructType([StructField("part", IntegerType()), *blobs])
    held = StructType([*counted.fields[:3], StructField("filter", BinaryType()), StructField("tokens", LongType()), StructField("kinds", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = byte_texts(batch)
                tokens = [token_hashes(texts[i:i + ROWS_AT_ONCE])[0] for i in range(0, len(texts), ROWS_AT_ONCE)]
                single, times = np.unique(np.concatenate(tokens), return_counts=True)
                pairs, together = np.unique(np.concatenate([pair_keys(t) for t in tokens]), return_counts=True)
                at, pairs_at = part_edges(single, bits), part_edges(pairs, bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(1 << bits), pa.int32()), *[pa.array(x, pa.binary()) for x in (
                        by_part(single, at), by_part(times.astype(np.int32), at),
                        packed_keys(pairs, bits), [packed(together[a:b].astype(np.int32)) for a, b in zip(pairs_at, pairs_at[1:])])]], counted.names)

    def hold(rows: pa.Table) -> pa.Table:
        single, times = added(joined(rows["words"], np.uint64), joined(rows["word_counts"], np.int32))
        pairs = CountFilter(*added(np.concatenate([unpacked_keys(x) for x in rows["pairs"].to_pylist()]),
                                   np.concatenate([unpacked(x, np.int32) for x in rows["pair_counts"].to_pylist()])), 1.0)
        return pa.table([rows["part"][:1], *[pa.array([x.tobytes()], pa.binary()) for x in (single, times, pairs.bits)],
                         pa.array([int(times.sum())]), pa.array([len(single)])], held.names)

    return map_texts(docs, id_col, text_col, counted, count).groupBy("part").applyInArrow(hold, held).checkpoint()


def score_texts(docs: DataFrame, training: DataFrame, part_bytes: float = PART_BYTES, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    Tokens are the words in lower case and one end for each text, which is all that null and
    empty texts have. ``score`` is the text's log10 probability by the pair model, ``base_score``
    by single words with one added to every count. In the pair model a word's followers have their
    counts, and ``PRIOR`` more are shared by all words as single words are. ``n_known`` counts
    tokens seen in ``training``. Repeated rows are scored, and counted in training, as often as
    they occur. A part of the model holds the counts of about ``part_bytes`` of text.
    """
    size = sum(d.agg(F.coalesce(F.sum(F.octet_length(d[text_col].cast("string"))), F.lit(0))).first()[0] for d in (docs, training))
    bits = min(max(1, math.ceil(math.log2(max(size / part_bytes, 1)))), 16)
    parts = train(training, bits, id_col, text_col)
    total, kinds = parts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    space = total + kinds + 1
    own = id_field(docs, id_col)
    blobs = [StructField(n, BinaryType()) for n in ("sizes", "tokens", "words", "pairs")]
    asked = StructType([StructField("part", IntegerType()), StructField("batch", LongType()), StructField("ids", ArrayType(own.dataType)), *blobs])
    result = StructType([own, *[StructField(n, LongType()) for n in ("n_tokens", "n_known", "train_tokens")],
                         *[StructField(n, DoubleType()) for n in ("base_score", "score")]])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each batch of texts a row with its tokens, and a row for each part with what is asked of it."""
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for row in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(row, ROWS_AT_ONCE)
                tokens, sizes = token_hashes(byte_texts(batch))
                single, at = np.unique(tokens, return_inverse=True)
                pairs = np.unique(pair_keys(tokens))
                rows, empty = (1 << bits) + 1, [None] * (1 << bits)
                ids = pa.ListArray.from_arrays(pa.array([0] + [len(sizes)] * rows, pa.int32()), batch.column("doc_id"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xxhash.xxh32_intdigest(str(number)) % (1 << bits), *range(1 << bits)], pa.int32()), pa.array([number] * rows), ids,
                     *[pa.array(x, pa.binary()) for x in (
                         [sizes.tobytes(), *empty], [packed(at.astype(np.int32)), *empty],
                         [None, *by_part(single, part_edges(single, bits))],
                         [None, *packed_keys(pairs, bits)])]], asked.names)
                number += 1

    def answer(rows: pa.Table, part: pa.Table) -> pa.Table:
        """Add the counts of the words, and put those of the pairs in their place."""
        known, times = joined(part["words"], np.uint64), joined(part["word_counts"], np.int64)
        pairs = CountFilter.of(joined(part["filter"], np.uint8)) if part.num_rows else None
        counts, together = [], []
        for own_tokens, single, pair in zip(rows["tokens"].to_pylist(), rows["words"].to_pylist(), rows["pairs"].to_pylist()):
            if own_tokens is None:
                single, pair = np.frombuffer(single, np.uint64), unpacked_keys(pair)
                at = np.minimum(np.searchsorted(known, single), max(len(known) - 1, 0))
                own_tokens = packed(np.where(known[at] == single, times[at], 0) if len(known) else np.zeros(len(single), np.int64))
                pair = packed(pairs.levels(pair) if pairs else np.zeros(len(pair), np.uint8))
            counts.append(own_tokens)
            together.append(pair)
        return pa.table([*rows.columns[:4], pa.array(counts, pa.binary()), rows["words"], pa.array(together, pa.binary())], asked.names)

    def score(rows: pa.Table) -> pa.Table:
        own_row = rows.filter(rows["sizes"].is_valid())
        counts = rows.filter(rows["sizes"].is_null()).sort_by("part")
        sizes = joined(own_row["sizes"], np.int64)
        at = unpacked(own_row["tokens"][0].as_py(), np.int32)
        seen = np.concatenate([unpacked(x, np.int64) for x in counts["tokens"].to_pylist()])[at]
        _, pair = np.unique(pair_keys(joined(counts["words"], np.uint64)[at]), return_inverse=True)
        together = least_counts(np.concatenate([unpacked(x, np.uint8) for x in counts["pairs"].to_pylist()]))[pair]
        alone, before = (seen + 1.0) / space, np.roll(seen, 1)
        chance = (np.minimum(together, before) + PRIOR * alone) / (before + PRIOR)
        starts = np.cumsum(sizes) - sizes
        return pa.table([own_row["ids"].combine_chunks().flatten(), pa.array(sizes), pa.array(np.add.reduceat(seen > 0, starts, dtype=np.int64)),
                         pa.array(np.full(len(sizes), total)), pa.array(np.add.reduceat(np.log10(alone), starts)),
                         pa.array(np.add.reduceat(np.log10(chance), starts))], result.names)

    return (map_texts(docs, id_col, text_col, asked, ask).groupBy("part").cogroup(parts.groupBy("part")).applyInArrow(answer, asked)
            .groupBy("batch").applyInArrow(score, result))
