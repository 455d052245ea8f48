"""Near duplicates: SimHash fingerprints linked within a small Hamming distance.

Documents whose 64-bit fingerprints differ in few bits are found with the generalised
pigeonhole principle. The bits are dealt into partitions, correlated bits together. If the
partitions' thresholds add up to ``distance - partitions + 1``, two fingerprints within the
distance must agree up to its threshold in at least one partition. Thresholds are unequal:
dynamic programming picks those with the fewest estimated candidates and probes. Every
fingerprint then probes each partition's index, and candidates are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb, inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinerate.llm.components import connected_components
from cinerate.llm.text import byte_texts, id_field, map_texts, words

SHINGLES_AT_ONCE = 100_000
CROWD = 1_000


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set."""
    spread = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    # Eight one-byte counters share a word; sums of up to 255 rows cannot carry over.
    sums = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Bit j is set if over half of the word shingles' hashes have it set; 0 without words."""
    tokens = words(text)
    if not tokens:
        return 0
    size, counts = min(shingle, len(tokens)), np.zeros(64, np.int64)
    total = len(tokens) - size + 1
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = tokens[start:start + SHINGLES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
        counts += bit_counts(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64))
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` per row of ``docs``; null and wordless texts have fingerprint 0."""
    schema = StructType([id_field(docs, id_col), StructField("fingerprint", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(t, shingle) for t in byte_texts(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", "fingerprint"])

    return map_texts(docs, id_col, text_col, schema, run)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each two bits, how many fingerprints have both set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((64, 64), np.int64)
        total = 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64).astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
            total += len(values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(4097)), pa.array(np.append(both.ravel(), total))], ["cell", "n"])

    cells = (prints.select("fingerprint").mapInArrow(run, "cell long, n long")
             .groupBy("cell").agg(F.sum("n")).collect())  # always 4,097 rows
    flat = np.zeros(4097, np.int64)
    for cell, n in cells:
        flat[cell] = n
    return int(flat[4096]), flat[:4096].reshape(64, 64)


def correlated_groups(total: int, together: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the 64 bits into groups of nearly equal size, each bit next to those it follows most."""
    share = together / max(total, 1)
    one = np.diag(share)
    spread = np.sqrt(np.maximum(np.outer(one * (1 - one), one * (1 - one)), 1e-12))
    likeness = np.abs(share - np.outer(one, one)) / spread
    np.fill_diagonal(likeness, 0)
    free, result = set(range(64)), []
    for k in range(groups):
        group = [max(sorted(free), key=lambda b: likeness[b].sum())]
        free.discard(group[0])
        while len(group) < (64 * (k + 1)) // groups - (64 * k) // groups:
            group.append(max(sorted(free), key=lambda b: likeness[b, group].sum()))
            free.discard(group[-1])
        result.append(sorted(group))
    return result


def partition_plan(total: int, together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Partitions ``(bits, threshold)`` with the least estimated work; threshold -1 is left out.

    The work of a partition is its probes (one for each way to change up to ``threshold`` bits)
    and its candidates, estimated from how often two fingerprints agree in each bit.
    """
    one = np.diag(together) / max(total, 1)
    agree = one ** 2 + (1 - one) ** 2
    rows = max(total, 1)
    best: tuple[float, list[tuple[list[int], int]]] = (inf, [])
    for count in range(1, distance + 2):
        groups = correlated_groups(total, together, count)
        plans = {0: (0.0, [])}  # sum of thresholds so far -> least work and the thresholds
        for bits in groups:
            differing = np.zeros(distance + 1)
            differing[0] = 1
            for b in bits:
                differing = differing * agree[b] + np.append(0, differing[:-1]) * (1 - agree[b])
            longer: dict[int, tuple[float, list]] = {}
            for threshold in range(-1, distance + 1):
                work = 0.0 if threshold < 0 else (
                    rows * sum(comb(len(bits), d) for d in range(threshold + 1))
                    + rows ** 2 / 2 * differing[:threshold + 1].sum())
                for so_far, (cost, chosen) in plans.items():
                    if cost + work < longer.get(so_far + threshold, (inf,))[0]:
                        longer[so_far + threshold] = (cost + work, [*chosen, (bits, threshold)])
            plans = longer
        best = min(best, plans.get(distance - count + 1, (inf, [])), key=lambda p: p[0])
    return [(bits, threshold) for bits, threshold in best[1] if threshold >= 0]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def flips(bits: list[int], most: int) -> list[int]:
    """Masks that change up to ``most`` of ``bits``."""
    return [signed(sum(1 << b for b in chosen)) for d in range(most + 1) for chosen in combinations(bits, d)]


def near_links(prints: DataFrame, distance: int = 2, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits.

    Index entries that more than ``crowd`` fingerprints share would give a number of candidates
    that grows with its square. For an even distance their fingerprints meet half-way instead:
    each names every value within half the distance, and all that name the same value are linked
    in a star. That links no two fingerprints beyond the distance and loses none within it.
    """
    prints = prints.select("fingerprint")
    plan = partition_plan(*bit_statistics(prints), distance)
    entry = [F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(signed(sum(1 << b for b in bits))).alias("key"))
             for k, (bits, _) in enumerate(plan)]
    probe = [F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseXOR(F.lit(f))
                      .bitwiseAND(signed(sum(1 << b for b in bits))).alias("key"))
             for k, (bits, threshold) in enumerate(plan) for f in flips(bits, threshold)]
    index = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*entry)))
    probes = prints.select(F.col("fingerprint").alias("a"), F.inline(F.array(*probe)))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    if distance % 2:
        return probes.join(index, ["part", "key"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()
    crowded = index.groupBy("part", "key").count().where(F.col("count") > crowd).select("part", "key").checkpoint()
    links = (probes.join(index.join(crowded, ["part", "key"], "left_anti"), ["part", "key"])
             .where((F.col("a") < F.col("b")) & near).select("a", "b"))
    if not crowded.isEmpty():
        halfway = F.explode(F.array(*[F.col("a").bitwiseXOR(F.lit(f)) for f in flips(list(range(64)), distance // 2)]))
        stars = (probes.join(crowded, ["part", "key"], "left_semi").select("a").distinct()
                 .select("a", halfway.alias("middle"))
                 .groupBy("middle").agg(F.collect_list("a").alias("all"))  # at most the values around the middle
                 .where(F.size("all") > 1)
                 .select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b"))
        links = links.unionByName(stars)
    return links.distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Two documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id reachable over such links, a document's own included.
    Null, empty and wordless texts share fingerprint 0 and are linked like any other. Repeated
    rows stay repeated. A null id never names a component, unless the whole component has none.
    Copies are joined as one fingerprint, so a large group of them adds no links.
    """
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(distinct, distance)).withColumnRenamed("node", "fingerprint").checkpoint()
    smallest = (distinct.join(roots, "fingerprint").groupBy("root").agg(F.min("first_id").alias("smallest_id")))
    linked = roots.join(smallest, "root").select("fingerprint", "smallest_id")
    named = (distinct.join(linked, "fingerprint", "left")
             .select("fingerprint", F.coalesce("smallest_id", "first_id").alias("component_id")).checkpoint())
    # Both sides come straight from a shuffle, so Spark can split a fingerprint that many documents share.
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
