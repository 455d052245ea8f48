"""Packing: documents concatenated in table order and cut into fixed windows of tokens.

The first pass tokenizes every document once and notes where it starts within its partition.
A prefix sum over the partitions' totals, one row each, turns that into a global offset. The
second pass cuts each document at the multiples of the window size, so a window is filled
completely before the next begins, across documents and partitions; only the last is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cinerate.llm.text import id_field, map_texts
from cinerate.llm.tokens import WordTokenizer, remembered, slices


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(partition, position, doc_id, doc_tokens, ids)``: compressed ids, the end id last.

    ``position`` counts the tokens before the document within its partition.
    """
    schema = StructType([StructField("partition", LongType()), StructField("position", LongType()), id_field(docs, id_col),
                         StructField("doc_tokens", LongType()), StructField("ids", BinaryType())])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, press = remembered(WordTokenizer, tokenizer), zstandard.ZstdCompressor(level=1)
        partition, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch):
                ids = [b + end for b in encoder.encode(part.column("text"))]
                counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                starts = position + np.cumsum(counts) - counts
                position += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), partition)), pa.array(starts), part.column("doc_id"), pa.array(counts),
                     pa.array([press.compress(b) for b in ids], pa.binary())], [f.name for f in schema])

    return map_texts(docs, id_col, text_col, schema, run)


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)`` for every piece of a document.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit integers. ``start`` counts
    the document's tokens before the piece, ``offset`` those before it in its sequence. Every
    document ends with ``end_id``, so null and empty texts have one token. Repeated rows are
    packed as often as they occur. Pieces of one sequence follow each other without a gap.
    """
    tokens = tokenized(docs, tokenizer, end_id, id_col, text_col).checkpoint()
    totals = tokens.groupBy("partition").agg(F.sum("doc_tokens").alias("total"))  # one row per partition
    before = F.sum("total").over(Window.orderBy("partition")) - F.col("total")
    placed = tokens.join(F.broadcast(totals.select("partition", before.alias("before"))), "partition")
    schema = StructType([tokens.schema["doc_id"]] + [
        StructField(n, BinaryType() if n == "ids" else LongType())
        for n in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                first, size = part.column("first").to_numpy(), part.column("doc_tokens").to_numpy()
                pieces = (first + size - 1) // window - first // window + 1
                doc = np.repeat(np.arange(len(first)), pieces)
                nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = np.maximum((first[doc] // window + nth) * window, first[doc])
                finish = np.minimum((first[doc] // window + nth + 1) * window, (first + size)[doc])
                ids = [unpress.decompress(b) for b in part.column("ids").to_pylist()]
                cut = [ids[d][4 * a:4 * b] for d, a, b in zip(doc, begin - first[doc], finish - first[doc])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(begin - first[doc]), pa.array(finish - begin),
                     pa.array(cut, pa.binary()), pa.array(size[doc]), pa.array(begin // window), pa.array(begin % window)],
                    [f.name for f in schema])

    return placed.select("doc_id", "doc_tokens", "ids", (F.col("before") + F.col("position")).alias("first")).mapInArrow(run, schema)
