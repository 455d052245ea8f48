"""Best-fit packing: documents fill sequences of fixed length with hardly any padding, uncut where they fit.

Each partition packs its own documents, largest first, each into the fullest sequence that still
has room. Nearly full sequences are finished there and never move again. What is left is a few
underfull sequences for each partition. These are dealt out evenly and packed into each other as if
they were documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from cinerate.llm.text import id_field, map_texts
from cinerate.llm.tokens import SpacedTokenizer, remembered, slices

#: Tokens of unfinished sequences that a task keeps for its next documents, at most.
KEPT_TOKENS = 1 << 23
#: Underfull sequences that are packed together at once, about.
MERGED_AT_ONCE = 20_000


def best_fit(sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and how much of the bin lies before it.

    Items are taken from large to small, equal ones in their order. Each goes into the bin with the
    least room that suffices, or into a new one.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(window + 1)]
    rooms, count = 0, 0  # bit r of rooms: some bin has exactly r left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if enough := rooms >> size:
            room = size + (enough & -enough).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, own, count = window, count, count + 1
        bins[item], offsets[item] = own, window - room
        if room > size:
            with_room[room - size].append(own)
            rooms |= 1 << (room - size)
    return bins, offsets


def cut_long(tokens: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, number, start and length of each piece; only a document's first piece may be shorter than the window."""
    count = -(-tokens // window)
    doc = np.repeat(np.arange(len(tokens)), count)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    first = (tokens - 1) % window + 1
    start = np.where(piece == 0, 0, first[doc] + (piece - 1) * window)
    return doc, piece, start, np.where(piece == 0, first[doc], window)


def packed_locally(docs: DataFrame, tokenizer: str, window: int, end_id: int, slack: int, id_col: str, text_col: str) -> DataFrame:
    """All pieces with the ``bin`` that their partition gave them; ``full`` marks bins with at most ``slack`` free."""
    schema = StructType([id_field(docs, id_col)] + [StructField(n, LongType()) for n in ("piece", "start", "length")] + [
        StructField("ids", BinaryType()), StructField("bin", LongType()), StructField("offset", LongType()), StructField("full", BooleanType())])
    end = np.array([end_id], "<u4").tobytes()
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, press = remembered(SpacedTokenizer, tokenizer, False, True), zstandard.ZstdCompressor(level=1)
        number = TaskContext.get().partitionId() << 32  # bins are numbered from here
        open_rows: pa.Table | None = None

        def pieces(part: pa.RecordBatch) -> pa.Table:
            ids = [b + end for b in encoder.encode(part.column("text"))]
            doc, piece, start, length = cut_long(np.fromiter(map(len, ids), np.int64, len(ids)) // 4, window)
            data = [press.compress(ids[d][4 * s:4 * (s + n)]) for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            return pa.table([part.column("doc_id").take(pa.array(doc)), pa.array(piece), pa.array(start), pa.array(length), pa.array(data, pa.binary())], names[:5])

        for batch in batches:
            for part in slices(batch):
                rows = pieces(part)
                if open_rows is not None:
                    rows = pa.concat_tables([open_rows.select(names[:5]), rows])
                length = rows.column("length").to_numpy()
                bins, offset = best_fit(length, window)
                fill = np.bincount(bins, length).astype(np.int64)
                full = fill[bins] >= window - slack
                rows = (rows.append_column("bin", pa.array(number + bins)).append_column("offset", pa.array(offset))
                        .append_column("full", pa.array(full)))
                number += len(fill)
                open_rows = rows.filter(pa.array(~full))
                yield from rows.filter(pa.array(full)).combine_chunks().to_batches()
                if length[~full].sum() > KEPT_TOKENS:
                    yield from open_rows.combine_chunks().to_batches()
                    open_rows = None
        if open_rows is not None:
            yield from open_rows.combine_chunks().to_batches()

    return map_texts(docs, id_col, text_col, schema, run)


def merged_bins(bins: DataFrame, window: int) -> DataFrame:
    """``(bin, sequence_id, before)`` for underfull ``bins(bin, fill)``: where each one's content goes.

    A sequence bears the number of its first bin. Bins are dealt at random into groups of about
    ``MERGED_AT_ONCE``, each of which is packed on its own: so many leave hardly any room unused.
    """
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("bin", ignore_index=True)
        own, before = best_fit(group["fill"].to_numpy(), window)
        first = group["bin"].groupby(own).transform("min")
        return pd.DataFrame({"bin": group["bin"], "sequence_id": first, "before": before})

    waiting = bins.select("bin", "fill").checkpoint()
    groups = F.lit(-(-waiting.count() // MERGED_AT_ONCE) or 1)
    return (waiting.groupBy(F.pmod(F.xxhash64("bin"), groups).alias("part"))
            .applyInPandas(merge, "bin long, sequence_id long, before long"))


def pack_whole(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 0, slack: int = 8, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids, sequence_id, offset)`` for every piece of a document.

    Documents of up to ``window`` tokens stay whole. Longer ones are cut into pieces of ``window``
    tokens; what is over comes first. ``ids`` are the piece's token ids as little-endian unsigned
    32-bit integers, ``start`` counts the document's tokens before it and ``offset`` those before it
    in its sequence, where pieces follow each other without a gap. Every document ends with
    ``end_id``, so null and empty texts have one token. Repeated rows are packed as often as they
    occur. Sequences with at most ``slack`` tokens free count as full.
    """
    pieces = packed_locally(docs, tokenizer, window, end_id, slack, id_col, text_col).checkpoint()
    underfull = pieces.where("not full")
    target = merged_bins(underfull.groupBy("bin").agg(F.sum("length").alias("fill")), window)
    moved = underfull.join(target, "bin").withColumn("offset", F.col("offset") + F.col("before"))
    columns = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    placed = pieces.where("full").withColumn("sequence_id", F.col("bin")).select(columns).unionByName(moved.select(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress, at = zstandard.ZstdDecompressor(), columns.index("ids")
        for batch in batches:
            for row in range(0, batch.num_rows, 1024):
                part = batch.slice(row, 1024)
                yield part.set_column(at, "ids", pa.array([unpress.decompress(b) for b in part.column("ids").to_pylist()], pa.binary()))

    return placed.mapInArrow(run, placed.schema)
