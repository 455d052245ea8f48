"""Alignment of two tokenizers: which tokens of one cover the same text as which tokens of the other.

Both tokenizers spell out the same bytes, so their tokens meet at byte offsets. For each token's
start an as-of merge finds the other side's token that covers it. Both directions together give all
overlapping tokens, and where two tokens start together a new group begins. Within a group every
token is linked with every token of the other side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from cinerate.llm.text import id_field, map_texts
from cinerate.llm.tokens import SpacedTokenizer, remembered, slices

#: Bits of a token id within the number of an id pair.
ID_BITS = 20
#: Links spelled out at once.
LINKS_AT_ONCE = 1 << 22
#: Id pairs that all tasks know are those with at least this share of all documents' pairs, so no more than its inverse.
COMMON_SHARE = 2.0 ** -20


class Groups(NamedTuple):
    """The group of each token on either side, and the covering token on the other side of each token's start."""

    a: np.ndarray
    b: np.ndarray
    covers_a: np.ndarray
    covers_b: np.ndarray


def group_tokens(starts_a: np.ndarray, starts_b: np.ndarray) -> Groups:
    """Groups of tokens that start at these offsets; both sides start and end together.

    Texts can follow each other: an offset then tells the text, too, as all tokens end with their text.
    """
    a = pd.DataFrame({"start": starts_a, "start_a": starts_a, "a": np.arange(len(starts_a))})
    b = pd.DataFrame({"start": starts_b, "start_b": starts_b, "b": np.arange(len(starts_b))})
    over_a = pd.merge_asof(a[["start"]], b, on="start")
    over_b = pd.merge_asof(b[["start"]], a, on="start")
    group_a = np.cumsum((over_a["start_b"] == over_a["start"]).to_numpy()) - 1
    covers_b = over_b["a"].to_numpy()
    return Groups(group_a, group_a[covers_b], over_a["b"].to_numpy(), covers_b)


def overlaps(groups: Groups) -> set[tuple[int, int]]:
    """All pairs of tokens that share a byte: each token with the one that covers its start, from both sides."""
    return {*zip(range(len(groups.covers_a)), groups.covers_a.tolist()), *zip(groups.covers_b.tolist(), range(len(groups.covers_b)))}


def linked_pairs(ids_a: np.ndarray, ids_b: np.ndarray, groups: Groups, doc_a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct linked id pairs of each document with how often each is linked.

    Links are spelled out in parts of bounded size. Also returns the number of links of each token of the first side.
    """
    in_b = np.bincount(groups.b, minlength=int(groups.a[-1]) + 1 if len(groups.a) else 0)
    first_b = np.cumsum(in_b) - in_b
    links = in_b[groups.a]
    keys, times = [], []
    ends = np.cumsum(links)
    cuts = np.searchsorted(ends, np.arange(LINKS_AT_ONCE, int(ends[-1]) if len(ends) else 0, LINKS_AT_ONCE))
    for low, high in zip([0, *cuts], [*cuts, len(links)]):
        own = np.repeat(np.arange(low, high), links[low:high])
        nth = np.arange(len(own)) - np.repeat(ends[low:high] - links[low:high], links[low:high]) + (ends[low] - links[low] if high > low else 0)
        pair = ids_a[own] << ID_BITS | ids_b[first_b[groups.a[own]] + nth]
        key, count = np.unique(doc_a[own] << 2 * ID_BITS | pair, return_counts=True)
        keys.append(key)
        times.append(count)
    if len(keys) == 1:
        return keys[0], times[0], links
    key, own = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(own, np.concatenate(times)).astype(np.int64), links


@lru_cache(maxsize=2)
def numbers(vocabulary: int) -> pa.Array:
    """All ids as text, with each sign that can follow: more of the same side, the other side, another group, nothing."""
    return pa.array([f"{n}{sign}" for sign in (",", "|", ";", "") for n in range(vocabulary)])


def written_groups(ids_a: np.ndarray, ids_b: np.ndarray, groups: Groups, ends: np.ndarray) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``ends`` counts the tokens of both sides up to each text's end."""
    last_a = np.diff(groups.a, append=-1) != 0
    last_b = np.diff(groups.b, append=-1) != 0
    before_b = np.searchsorted(groups.b, groups.a)  # tokens of the other side in earlier groups
    through_a = np.searchsorted(groups.a, groups.b, side="right")
    vocabulary = 1 << int(max(ids_a.max(initial=0), ids_b.max(initial=0))).bit_length()
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    codes[np.arange(len(ids_a)) + before_b] = ids_a + last_a * vocabulary
    codes[np.arange(len(ids_b)) + through_a] = ids_b + last_b * 2 * vocabulary
    codes[ends[np.diff(ends, prepend=0) > 0] - 1] += vocabulary  # nothing follows a text's last token
    written = numbers(vocabulary).take(pa.array(codes))
    offsets = np.frombuffer(written.buffers()[1], np.int32)[:len(written) + 1][np.append(0, ends)]
    return pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets.tobytes()), written.buffers()[2] or pa.py_buffer(b""))


def spell(encoder: SpacedTokenizer, encoded: list[bytes]) -> Iterator[bytes]:
    """The bytes that each text's tokens stand for."""
    ids = pa.array(np.frombuffer(b"".join(encoded), "<u4"))
    spelled = pa.array(encoder.token_bytes, pa.binary()).take(ids)
    ends = np.append(0, np.cumsum([len(e) // 4 for e in encoded]))
    bounds = np.frombuffer(spelled.buffers()[1], np.int32)[:len(spelled) + 1][ends].tolist()
    data = memoryview(spelled.buffers()[2] or b"")
    return (bytes(data[low:high]) for low, high in zip(bounds, bounds[1:]))


def align(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, groups, links)`` for each text, with a space before it.

    ``first`` and ``second`` are the tokenizers' files. ``groups`` holds the token ids of both sides,
    written as ``a1,a2|b1;a3|b2,b3``; ``n_links`` counts the pairs of tokens that share a group.
    ``links`` is for :func:`rate_links`. Null and empty texts, and those that one of the tokenizers
    can't spell out exactly, have no tokens. Repeated rows are aligned as often as they occur.
    """
    schema = StructType([id_field(docs, id_col)] + [StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")]
                        + [StructField("groups", StringType()), StructField("links", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides, press = [remembered(SpacedTokenizer, path, True) for path in (first, second)], zstandard.ZstdCompressor(level=1)
        lengths = [np.array([len(t) for t in side.token_bytes]) for side in sides]
        assert max(map(len, lengths)) <= 1 << ID_BITS, "a vocabulary is too large"
        for batch in batches:
            for part in slices(batch, size=1 << 21):
                encoded = [side.encode(part.column("text")) for side in sides]
                wanted = [b" " + t.encode() if t else b"" for t in part.column("text").to_pylist()]
                for n, texts in enumerate(zip(wanted, *map(spell, sides, encoded))):
                    if len(set(texts)) > 1:
                        encoded[0][n] = encoded[1][n] = b""
                ids = [np.frombuffer(b"".join(e), "<u4").astype(np.int64) for e in encoded]
                count = [np.fromiter(map(len, e), np.int64, len(e)) // 4 for e in encoded]
                groups = group_tokens(*[np.cumsum(size[i]) - size[i] for size, i in zip(lengths, ids)])
                doc = np.repeat(np.arange(part.num_rows), count[0])
                keys, times, links = linked_pairs(*ids, groups, doc)
                bounds = np.searchsorted(keys >> 2 * ID_BITS, np.arange(part.num_rows + 1)).tolist()
                pairs, times = keys & (1 << 2 * ID_BITS) - 1, times.astype("<u4")
                step = np.where(np.diff(keys >> 2 * ID_BITS, prepend=-1) > 0, pairs, np.diff(pairs, prepend=0))  # from each document's first
                data = [press.compress(step[low:high].tobytes() + times[low:high].tobytes()) for low, high in zip(bounds, bounds[1:])]
                opened = doc[np.diff(groups.a, prepend=-1) != 0]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count[0]), pa.array(count[1]), pa.array(np.bincount(opened, minlength=part.num_rows)),
                     pa.array(np.bincount(doc, links, part.num_rows).astype(np.int64)),
                     written_groups(*ids, groups, np.cumsum(count[0] + count[1])), pa.array(data, pa.binary())], [f.name for f in schema])

    return map_texts(docs, id_col, text_col, schema, run)


def unpacked(links: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The id pairs of all documents of a batch, how often each is linked, and where each document's begin and end."""
    unpress = zstandard.ZstdDecompressor()
    data = [unpress.decompress(d) for d in links.to_pylist()]
    sizes = [len(d) // 12 for d in data]
    pairs = np.concatenate([np.cumsum(np.frombuffer(d, "<i8", n)) for d, n in zip(data, sizes)] or [np.zeros(0, np.int64)])
    times = np.concatenate([np.frombuffer(d, "<u4", n, 8 * n) for d, n in zip(data, sizes)] or [np.zeros(0, np.int64)]).astype(np.int64)
    return pairs, times, np.append(0, np.cumsum(sizes, dtype=np.int64))


def rate_links(aligned: DataFrame, common: float = COMMON_SHARE) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``, from how many rows hold each id pair linked.

    ``n_best`` counts a row's links whose pair is held by as many rows as any pair with the same first
    id, and ``count_sum`` adds up these numbers over its links. Pairs that make up at least the share
    ``common`` of all are looked up in each task; the rest, none of them frequent, are joined.
    """
    rows = aligned.checkpoint().withColumn("row", F.monotonically_increasing_id())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(unpacked(batch.column("links"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = rows.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("a", F.shiftright("pair", ID_BITS)).checkpoint()
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))  # one row for each id
    rated = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")).checkpoint()
    total = rated.agg(F.sum("n")).first()[0] or 0
    known = rated.where(F.col("n") >= total * common).toPandas().sort_values("pair")
    shared = rows.sparkSession.sparkContext.broadcast([known[c].to_numpy() for c in ("pair", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row with the sums of each document's common pairs, told by a negative pair, and one for each other pair."""
        common_pairs, n, best = shared.value
        for batch in batches:
            row = batch.column("row").to_numpy()
            pairs, times, bounds = unpacked(batch.column("links"))
            place = np.minimum(np.searchsorted(common_pairs, pairs), max(len(common_pairs) - 1, 0))
            found = common_pairs[place] == pairs if len(common_pairs) else np.zeros(len(pairs), bool)
            place = place[found]
            sums = []
            for value in (best, n):
                each = np.zeros(len(pairs), np.int64)
                each[found] = times[found] * value[place]
                sums.append(np.diff(np.append(0, np.cumsum(each))[bounds]))
            rest, none = ~found, np.zeros(int((~found).sum()), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (
                (row, np.repeat(row, np.diff(bounds))[rest]), (-1 - row, pairs[rest]), (np.zeros(len(row), np.int64), times[rest]),
                (sums[0], none), (sums[1], none))], ["row", "pair", "times", "n_best", "count_sum"])

    found = rows.select("row", "links").mapInArrow(look_up, "row long, pair long, times long, n_best long, count_sum long")
    rare = rated.where(F.col("n") < total * common)
    sums = found.join(rare, "pair", "left").groupBy("row").agg(
        F.sum(F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + F.col("times") * F.coalesce("n", F.lit(0))).alias("count_sum"))
    return rows.drop("links").join(sums, "row").drop("row")
