"""Exact duplicates: texts that are equal once runs of white space become one space.

Texts are dealt out by length and content hash and inserted, whole, into compressed radix
tries. The end of each text stores the row with the smallest id. A trie first collapses the
copies within each scanned batch, so a text that fills a third of the table crosses the shuffle
once per batch. Behind the shuffle Spark sorts the rows by length and hash, which are the first
bytes of every key: when the next row has others, that subtree is complete and is passed on, so
a task holds one batch and one subtree, and Spark's own sort spills the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cinerate.llm.text import byte_texts, id_field, map_texts
from cinerate.session import ship_package

SPACE = b" \t\n\r\x0b\x0c"


def normalised(text: bytes | None) -> bytes:
    """The text with each run of white space as one space; null counts as empty."""
    if not text:
        return b""
    inner = b" ".join(text.split())
    if not inner:
        return b" "
    return b" " * (text[0] in SPACE) + inner + b" " * (text[-1] in SPACE)


def shared_prefix(a: bytes, b: bytes, start: int) -> int:
    """How many bytes of ``a`` agree with ``b`` from ``start`` on."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[start + low:start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner = label, {}, None


class PatriciaTrie:
    """A compressed radix trie; ``find`` returns the node at which a key ends."""

    def __init__(self):
        self.root = Node(b"")

    def find(self, key: bytes) -> Node:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                return child
            if key.startswith(child.label, at):
                node, at = child, at + len(child.label)
                continue
            shared = shared_prefix(child.label, key, at)
            fork = node.children[key[at]] = Node(child.label[:shared])
            child.label = child.label[shared:]
            fork.children[child.label[0]] = child
            node, at = fork, at + shared
        return node


def collapse(rows: pa.Table, order: str) -> pa.Table:
    """One row per distinct text: the one with the smallest id (null last), copies added up."""
    trie, owners, copies = PatriciaTrie(), [], rows.column("_copies").to_numpy()
    ids, totals = rows.column(order).to_pylist(), []
    prefix = np.stack([rows.column("_length").to_numpy(), rows.column("_hash").to_numpy()], axis=1).astype(">i8").tobytes()
    for i, text in enumerate(byte_texts(rows, "_text")):
        end = trie.find(prefix[16 * i:16 * i + 16] + normalised(text))
        if end.owner is None:
            end.owner = len(owners)
            owners.append(i)
            totals.append(0)
        elif ids[i] is not None and (ids[owners[end.owner]] is None or ids[i] < ids[owners[end.owner]]):
            owners[end.owner] = i
        totals[end.owner] += int(copies[i])
    kept = rows.take(pa.array(owners, pa.int64()))
    return kept.set_column(kept.schema.get_field_index("_copies"), "_copies", pa.array(totals, pa.int64()))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, copies, text_sha256)``: for each distinct text the row of ``docs`` that stays.

    ``row`` has all columns of ``docs``. Of equal texts the row with the smallest id stays; a null
    id stays only if no copy has one, and of rows that share the id too any one stays. Null
    and empty texts are equal to each other.
    """
    ship_package(docs.sparkSession)
    wide = docs.select(docs[id_col].alias("_id"), docs[text_col].cast("string").alias("_text"), F.struct("*").alias("row"))
    schema = StructType([StructField(n, LongType()) for n in ("_length", "_hash", "_copies")] + wide.schema.fields)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [normalised(t) for t in byte_texts(batch, "_text")]
            columns = [np.fromiter(map(len, texts), np.int64, len(texts)),
                       np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts)).view(np.int64),
                       np.ones(len(texts), np.int64)]
            rows = pa.Table.from_arrays([*map(pa.array, columns), *batch.columns], [f.name for f in schema])
            yield from collapse(rows, "_id").combine_chunks().to_batches()

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            hashes = [hashlib.sha256(normalised(t)).hexdigest() for t in byte_texts(rows, "_text")]
            out = pa.Table.from_arrays([rows.column("row"), rows.column("_copies"), pa.array(hashes, pa.string())],
                                       ["row", "copies", "text_sha256"])
            yield from out.combine_chunks().to_batches()

        open_rows = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = collapse(rows if open_rows is None else pa.concat_tables([open_rows, rows]), "_id")
            last = [rows.column(n)[-1].as_py() for n in ("_length", "_hash")]
            still_open = (rows.column("_length").to_numpy() == last[0]) & (rows.column("_hash").to_numpy() == last[1])
            yield from result(rows.filter(pa.array(~still_open)))
            open_rows = rows.filter(pa.array(still_open))
        if open_rows is not None:
            yield from result(open_rows)

    out = StructType([wide.schema["row"], StructField("copies", LongType()), StructField("text_sha256", StringType())])
    return (wide.mapInArrow(gather, schema).repartition("_length", "_hash").sortWithinPartitions("_length", "_hash")
            .mapInArrow(own, out))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    ``keep_id`` is the smallest id among equal texts, ``group_size`` their number, and ``kept``
    says whether this is the document that stays. Repeated rows stay repeated here, and all of
    them say they are kept if one is; :func:`distinct_documents` returns only one of them.
    """
    narrow = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    owners = distinct_documents(narrow).select("text_sha256", F.col("row.doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    schema = StructType([id_field(docs, id_col), StructField("text_sha256", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = pa.array([hashlib.sha256(normalised(t)).hexdigest() for t in byte_texts(batch)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), hashes], ["doc_id", "text_sha256"])

    return (map_texts(docs, id_col, text_col, schema, run).join(owners, "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
