"""Language identification in two steps: first the language's family, then the language.

Linear support vector machines over hashed character trigrams tell the families apart, one
against the rest. Within a family, where languages share much of their spelling, a machine of
its own compares each two languages, and the one that wins most comparisons is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from cinerate.llm.text import byte_texts, id_field, map_texts, sums_by_text
from cinerate.llm.tokens import slices

# Families of languages by their codes. A language not named here is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
TRIGRAMS = 4096
BYTES_AT_ONCE = 1 << 20
UNKNOWN = "und"


class Machine(NamedTuple):
    """A linear decision: positive for ``yes``, negative for ``no`` (null: all others)."""

    yes: str
    no: str | None
    weights: np.ndarray
    bias: float


class LanguageModel(NamedTuple):
    family_of: dict[str, str]
    families: list[Machine]
    languages: list[Machine]


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def trigram_codes(data: np.ndarray) -> np.ndarray:
    a, b, c = (data[k:len(data) - 2 + k].astype(np.uint32) for k in range(3))
    return ((a * 0x9E3779B1 ^ b * 0x85EBCA6B ^ c * 0xC2B2AE35) * np.uint32(0x27D4EB2F)) >> np.uint32(20)


def prepared(texts: pa.Array) -> pa.Array:
    """Lower case, with two spaces at the end to mark where the last word ends."""
    return pc.binary_join_element_wise(pc.utf8_lower(texts.fill_null("")), pa.scalar("  ", texts.type), pa.scalar("", texts.type))


def support_vector_machine(rows: np.ndarray, positive: np.ndarray, steps: int = 150, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias with the least squared hinge loss, both classes weighing the same."""
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    x = np.column_stack([rows, np.ones(len(rows))])
    rate = 1 / (2 * (share[:, None] * x ** 2).sum() + decay)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        loss = np.maximum(0, 1 - sign * (x @ ahead))
        moved = ahead + rate * (2 * x.T @ (share * sign * loss) - decay * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights[:-1], float(weights[-1])


def trigram_counts(text: bytes) -> np.ndarray:
    """How often each trigram code occurs in a prepared text, counted stretch by stretch."""
    data, counts = np.frombuffer(text, np.uint8), np.zeros(TRIGRAMS, np.int64)
    for low in range(0, len(data) - 2, BYTES_AT_ONCE):
        counts += np.bincount(trigram_codes(data[low:low + BYTES_AT_ONCE + 2]), minlength=TRIGRAMS)
    return counts


def train(counts: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit all machines on the trigram counts of labelled texts, one row per text."""
    rows, known = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), np.array(languages, dtype=object)
    scale = 1 / (np.sqrt(rows.mean(axis=0)) + 1e-3)
    family_of = {language: family(language) for language in sorted(set(languages))}
    of_family = np.array([family_of[x] for x in languages], dtype=object)

    def machine(yes: str, no: str | None, names: np.ndarray) -> Machine:
        among = (names == yes) | (names == no) if no is not None else np.ones(len(names), bool)
        weights, bias = support_vector_machine(rows[among] * scale, names[among] == yes)
        return Machine(yes, no, weights * scale, bias)

    names = sorted(set(family_of.values()))
    groups = [[x for x in family_of if family_of[x] == name] for name in names]
    return LanguageModel(family_of, [machine(name, None, of_family) for name in names] if len(names) > 1 else [],
                         [machine(a, b, known) for group in groups for a, b in combinations(group, 2)])


def predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language of each text and, from 0 to 1, how clear the narrowest decision was."""
    machines = model.families + model.languages
    lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
    if not model.family_of:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    ready = prepared(texts)
    table = np.stack([m.weights for m in machines]) if machines else np.zeros((1, TRIGRAMS))
    sums = sums_by_text(ready, lambda data: table[:, trigram_codes(data)], ahead=2)
    margins = sums / np.maximum(pc.binary_length(ready).to_numpy() - 2, 1)[:, None] + np.array([m.bias for m in machines] or [0.0])
    names = sorted(set(model.family_of.values()))
    if model.families:
        by_family = margins[:, :len(names)]
        best = by_family.argmax(axis=1)
        two = np.sort(by_family, axis=1)[:, -2:]
        clear = (two[:, 1] - two[:, 0]) / 2
    else:
        best, clear = np.zeros(len(texts), int), np.full(len(texts), np.inf)
    result = np.full(len(texts), UNKNOWN, dtype=object)
    for k, name in enumerate(names):
        members = [x for x in model.family_of if model.family_of[x] == name]
        wins, least = np.zeros((len(texts), len(members))), np.full((len(texts), len(members)), np.inf)
        for j, m in enumerate(model.languages, start=len(model.families)):
            if m.yes in members:
                for language, margin in ((m.yes, margins[:, j]), (m.no, -margins[:, j])):
                    at = members.index(language)
                    wins[:, at] += (margin > 0) + np.tanh(margin) / (4 * len(members))
                    least[:, at] = np.minimum(least[:, at], margin)
        winner, here = wins.argmax(axis=1), best == k
        result[here] = np.array(members, dtype=object)[winner[here]]
        clear[here] = np.minimum(clear, least[np.arange(len(texts)), winner])[here]
    result[~lettered] = UNKNOWN
    return result.tolist(), np.where(lettered, 1 / (1 + np.exp(-4 * np.clip(clear, -50, 50))), 0.0)


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 400, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``.

    The model is fitted on at most ``per_language`` rows of each language in ``labelled``, those
    with the lowest hash of their id; of rows that share id and language one counts. Whole texts
    are read. A null text and one without any letter is ``und`` with score 0, as is every text if
    ``labelled`` has no language at all.
    """
    key = F.xxhash64(labelled[id_col].cast("string"))
    part = F.pmod(F.hash("doc_id"), F.lit(16))  # ranks each language in parts first, so none is sorted whole
    in_part = F.row_number().over(Window.partitionBy("lang", part).orderBy("key", "doc_id"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key", "doc_id"))
    chosen = (labelled.where(labelled[lang_col].isNotNull())
              .select(labelled[id_col].alias("doc_id"), labelled[lang_col].alias("lang"), key.alias("key"))
              .withColumn("rank", in_part).where(F.col("rank") <= per_language)
              .withColumn("rank", rank).where(F.col("rank") <= per_language).select(F.col("doc_id").alias("chosen_id")))
    sample = (labelled.join(F.broadcast(chosen), labelled[id_col] == F.col("chosen_id"), "left_semi")
              .where(labelled[text_col].isNotNull() & labelled[lang_col].isNotNull())
              .select(F.struct(labelled[lang_col].alias("lang"), labelled[id_col].alias("id")).alias("key"), labelled[text_col].alias("text")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [trigram_counts(t) for t in byte_texts(pa.RecordBatch.from_arrays([prepared(batch.column("text"))], ["text"]))]
            codes = [np.flatnonzero(c) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(codes, pa.list_(pa.int64())),
                 pa.array([c[k] for c, k in zip(counts, codes)], pa.list_(pa.int64()))], ["doc_id", "codes", "times"])

    # Texts may be long and ids repeated, so only counts, at most TRIGRAMS for each id, come to the driver.
    lists = [StructField(name, ArrayType(LongType())) for name in ("codes", "times")]
    described = (map_texts(sample, "key", "text", StructType([id_field(sample, "key"), *lists]), describe)
                 .groupBy("doc_id").agg(F.min(F.struct("codes", "times")).alias("counts")))
    found = sorted((r["doc_id"]["lang"], r["doc_id"]["id"], r["counts"]["codes"], r["counts"]["times"]) for r in described.collect())
    counts = np.zeros((len(found), TRIGRAMS))
    for row, (_, _, codes, times) in enumerate(found):
        counts[row, codes] = times
    model = train(counts, [r[0] for r in found]) if found else LanguageModel({}, [], [])
    schema = StructType([id_field(docs, id_col), StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                names, scores = predict(model, part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                                 [f.name for f in schema])

    return map_texts(docs, id_col, text_col, schema, run)

