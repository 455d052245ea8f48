"""Secrets in texts, found with an inverted index of trigrams.

From every rule's regular expression follow the trigrams that each match must contain: all of
a literal's, and any alternative's. Each batch of documents is indexed by those trigrams,
their lists are intersected and united as the rule says, and only the documents left are
searched with the expression itself. A rule without mandatory trigrams searches them all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from re import _constants as ops
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cinerate.llm.text import id_field, map_texts


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of credentials: private key blocks, code host, chat and map service tokens, web tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_service", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BYTES_AT_ONCE = 1 << 22


def all_of(parts: list) -> tuple | None:
    parts = [p for p in parts if p is not None]
    return ("all", parts) if parts else None


def required_trigrams(pattern: str) -> tuple | None:
    """A query ``("all" | "any", parts)`` over lower-case trigrams; null if nothing is required."""
    def of(tokens) -> tuple | None:
        parts, literal = [], ""
        for op, value in [*tokens, (None, None)]:
            if op is ops.LITERAL and value < 128:
                literal += chr(value).lower()
                continue
            parts += [literal[i:i + 3] for i in range(len(literal) - 2)]
            literal = ""
            if op is ops.SUBPATTERN:
                parts.append(of(value[3]))
            elif op is ops.BRANCH:
                either = [of(option) for option in value[1]]
                parts.append(None if None in either else ("any", either))
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT) and value[0]:
                parts.append(of(value[2]))
        return all_of(parts)
    return of(parser.parse(pattern))


def trigrams_in(query: tuple | str | None) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(trigrams_in, query[1])) if query else set()


def candidates(query: tuple | str, postings: dict[str, np.ndarray]) -> np.ndarray:
    """The documents that satisfy a query, from the sorted lists of those with each trigram."""
    if isinstance(query, str):
        return postings[query]
    lists = [candidates(part, postings) for part in query[1]]
    return reduce(np.intersect1d if query[0] == "all" else np.union1d, lists)


def index_trigrams(texts: pa.Array, trigrams: list[str]) -> dict[str, np.ndarray]:
    """For each trigram the positions of the texts that have it, whatever their letters' case."""
    number = np.zeros(1 << 24, np.uint8 if len(trigrams) < 255 else np.uint16)
    for k, t in enumerate(trigrams, start=1):
        number[int.from_bytes(t.encode(), "big")] = k
    fold = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    found: list[list[np.ndarray]] = [[] for _ in range(len(trigrams) + 1)]
    raw = texts.cast(pa.large_binary())
    bounds = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
    for low in range(int(bounds[0]), int(bounds[-1]) - 2, BYTES_AT_ONCE):
        part = fold[data[low:low + BYTES_AT_ONCE + 2]].astype(np.uint32)
        hits = number[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
        at = np.flatnonzero(hits)
        doc = np.searchsorted(bounds, at + low, side="right") - 1
        for k in np.unique(hits[at]):
            found[k].append(np.unique(doc[hits[at] == k]))
    return {t: np.unique(np.concatenate(found[k])) if found[k] else np.zeros(0, np.int64) for k, t in enumerate(trigrams, start=1)}


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``, those without secrets included.

    Spans have ``kind``, ``begin`` and ``finish`` in code points, the end exclusive, ordered by
    begin and then by the order of ``rules``. Matches of one kind never overlap; those of different
    kinds may. Null and empty texts have none.
    """
    queries = [required_trigrams(rule.pattern) for rule in rules]
    trigrams = sorted(set().union(*map(trigrams_in, queries)))
    span = StructType([StructField("kind", StringType()), StructField("begin", LongType()), StructField("finish", LongType())])
    schema = StructType([id_field(docs, id_col), StructField("spans", ArrayType(span))])
    arrow_span = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("finish", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0)) for rule in rules]
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            postings, everything = index_trigrams(texts, trigrams), range(len(texts))
            words: list[list[tuple[int, int, int]]] = [[] for _ in everything]
            strings = texts.to_pylist()
            for k, (rule, search, query) in enumerate(zip(rules, searches, queries)):
                for i in everything if query is None else candidates(query, postings).tolist():
                    words[i] += [(m.start(), k, m.end()) for m in search.finditer(strings[i])
                                 if m.end(rule.group) - m.start(rule.group) >= rule.shortest]
            spans = [[{"kind": rules[k].kind, "begin": a, "finish": b} for a, k, b in sorted(w)] for w in words]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, arrow_span)], ["doc_id", "spans"])

    return map_texts(docs, id_col, text_col, schema, run)
