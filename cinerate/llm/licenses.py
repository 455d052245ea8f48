"""Licence notices in texts, found by patience alignment with templates.

Words that occur once in a passage and once in the template are anchors. The longest run of
anchors in the same order in both is kept, and the gaps between them are aligned in the same way.
The share of the template's words that find a partner is its coverage. Only passages that hold
enough of the template's words to reach the asked coverage at all are aligned. The words that tell
a licence from others, such as its name and version, must be among those that find a partner.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cinerate.llm.license_texts import KEY_WORDS, TEMPLATES
from cinerate.llm.text import byte_texts, id_field, map_texts, words

SLACK = 1.25
#: Notices of at least so many words are also found with long passages in between.
WHOLE_NOTICE = 20


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs``, sorted by the first, whose second values increase."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, (_, value) in enumerate(pairs):
        at = bisect_left(ends, value)
        ends[at:at + 1], last[at:at + 1] = [value], [i]
        before.append(last[at - 1] if at else -1)
    chain, i = [], last[-1] if last else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def align(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """Positions of words of ``a`` and ``b`` that correspond to each other, in order."""
    result, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            result.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            result.append((a1, b1))
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {w: j for j, w in enumerate(b[b0:b1], b0) if once_b[w] == 1}
        anchors = increasing([(i, where[w]) for i, w in enumerate(a[a0:a1], a0) if once_a[w] == 1 and w in where])
        if anchors:
            result += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
    return sorted(result)


def passages(tokens: list[bytes], template: list[bytes], kinds: set[bytes], coverage: float,
             keys: frozenset[bytes] = frozenset()) -> Iterator[tuple[int, int, float]]:
    """``(begin, finish, coverage)`` of the template's places in a text, left to right."""
    width, least = int(len(template) * SLACK) + 1, coverage * len(template)
    hits = np.fromiter(map(kinds.__contains__, tokens), np.int64, len(tokens))
    running = np.concatenate([[0], np.cumsum(hits)])
    starts = np.flatnonzero(hits)
    enough = starts[running[np.minimum(starts + width, len(tokens))] - running[starts] >= least]
    at = 0
    while at < len(enough):
        begin = int(enough[at])
        pairs = align(tokens[begin:begin + width], template)
        if len(pairs) >= least and keys <= {template[j] for _, j in pairs}:
            # A later start may fit better while it lies within the first words of this one.
            rivals = [(len(p), -s, s, p) for s in enough[at + 1:np.searchsorted(enough, begin + pairs[0][0] + 1 + width - len(template))].tolist()
                      if len(p := align(tokens[s:s + width], template)) > len(pairs) and keys <= {template[j] for _, j in p}]
            if rivals:
                _, _, begin, pairs = max(rivals)
            finish = begin + pairs[-1][0] + 1
            yield begin + pairs[0][0], finish, len(pairs) / len(template)
            at = int(np.searchsorted(enough, finish))
        else:
            at += 1


def interrupted(tokens: list[bytes], template: list[bytes], coverage: float, keys: frozenset[bytes]) -> Iterator[tuple[int, int, float]]:
    """The one place of a template that other text of any length interrupts, from an alignment with the whole text.

    Stray words far from the rest, which any long text has, don't count: a notice is made of runs of
    three or more neighbouring words.
    """
    aligned = np.array(align(tokens, template), np.int64).reshape(-1, 2)
    runs = np.split(aligned, np.flatnonzero(np.any(np.diff(aligned, axis=0) != 1, axis=1)) + 1)
    pairs = [tuple(pair) for run in runs if len(run) >= 3 for pair in run.tolist()]
    if len(pairs) >= coverage * len(template) and keys <= {template[j] for _, j in pairs}:
        yield pairs[0][0], pairs[-1][0] + 1, len(pairs) / len(template)


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a text without the punctuation around them."""
    return [word.strip(b".,;:()\"'") for word in words(text)]


def best_places(found: list[tuple[int, str, int, int, float]], sizes: Mapping[str, int]) -> list[tuple[int, str, int, int, float]]:
    """Of notices that overlap in one text, the one with the most words aligned, then the most complete."""
    kept: list[tuple[int, str, int, int, float]] = []
    for place in sorted(found, key=lambda x: (-round(x[4] * sizes[x[1]]), -x[4])):
        if all(place[3] <= other[2] or other[3] <= place[2] for other in kept):
            kept.append(place)
    return sorted(kept, key=lambda x: x[2])


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, coverage: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, license, begin, finish, coverage)`` for every notice found in ``docs``.

    ``begin`` and ``finish`` count words, the end exclusive; letters' case does not matter. A
    notice is reported if at least ``coverage`` of its template's words align, its ``KEY_WORDS``
    among them, once for each time a text has it; where several fit one place, the best. A long notice
    that a text has only with other text in between is found once. Null and empty texts have none, and
    repeated rows each report their own.
    """
    known = [(name, plain_words(text.encode())) for name, text in templates.items()]
    schema = StructType([id_field(docs, id_col), StructField("license", StringType()), StructField("begin", LongType()),
                         StructField("finish", LongType()), StructField("coverage", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = [(name, template, set(template), coverage * len(template), Counter(template),
                   frozenset(words(KEY_WORDS.get(name, "").encode()))) for name, template in known]
        sizes = {name: len(template) for name, template in known}
        for batch in batches:
            found = []
            for row, text in enumerate(byte_texts(batch)):
                tokens = plain_words(text)
                present = set(tokens)
                places = []
                for name, template, kinds, least, times, keys in wanted:
                    if keys <= present and sum(times[w] for w in kinds & present) >= least:
                        own = list(passages(tokens, template, kinds, coverage, keys))
                        if not own and len(template) >= WHOLE_NOTICE:
                            own = interrupted(tokens, template, coverage, keys)
                        places += [(row, name, *place) for place in own]
                found += best_places(places, sizes)
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.float64())],
                [f.name for f in schema])

    return map_texts(docs, id_col, text_col, schema, run)
