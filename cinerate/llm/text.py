"""Helpers the text operators share: words, Arrow columns and deterministic document splits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cinerate.session import ship_package

# ``bytes.split()`` cuts at exactly the space and the characters 9 to 13, and ``bytes.lower()``
# changes A-Z only, so words of UTF-8 bytes need no regular expression.


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case; none for a null text."""
    return text.lower().split() if text else []


def byte_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """A text column of an Arrow batch as UTF-8 bytes."""
    values = batch.column(column)
    return values.cast(pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()).to_pylist()


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: StructType,
              function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Run ``function`` over Arrow batches with the columns ``doc_id`` and ``text`` only."""
    ship_package(docs.sparkSession)
    narrow = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    return narrow.mapInArrow(function, schema)


def id_field(docs: DataFrame, id_col: str) -> StructField:
    return StructField("doc_id", docs.schema[id_col].dataType)


def in_bucket(id_column: Column, modulus: int, remainder: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves ``remainder`` (null id: false)."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def sums_by_text(texts: pa.Array, values: Callable[[np.ndarray], np.ndarray], ahead: int = 0,
                 at_once: int = 1 << 16) -> np.ndarray:
    """Add up a value of every byte position over each text: one row per text.

    ``values`` gets the bytes of a stretch, ``ahead`` more at its end, and returns one row per
    kind of value. A text's last ``ahead`` positions, which reach into the next text, are left out;
    every text must have as many. Stretches have a fixed length, so one very long text needs no
    more memory, and they are short enough for a processor's cache.
    """
    offset_type = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], offset_type)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    total = 0
    for low in range(int(bounds[0]), int(bounds[-1]), at_once):
        high = min(low + at_once, int(bounds[-1]))
        window = data[low:high + ahead]
        rows = values(np.pad(window, (0, high - low + ahead - len(window))))
        running = np.concatenate([np.zeros((len(rows), 1)), np.cumsum(rows, axis=1, dtype=np.float64)], axis=1)
        first, last = (np.clip(edge, low, high) - low for edge in (bounds[:-1], bounds[1:] - ahead))
        total = total + running[:, last] - running[:, first]
    return total.T if isinstance(total, np.ndarray) else np.zeros((len(texts), len(values(np.zeros(1 + ahead, np.uint8)))))
