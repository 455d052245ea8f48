"""Tokenizers, alignment, best-fit packing and hard negatives against plain Python statements of the same results.

All texts and vectors are made up here.
"""

from __future__ import annotations

import functools
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from test_corpus_operators import made_up_texts

from cinerate.llm import alignment, best_fit, hard_negatives, queries
from cinerate.llm.tokens import SpacedTokenizer, WordTokenizer, byte_letters, slices

BYTES, WORDS, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))


def library(path: str, special: bool = False):
    """Encodes one text with the tokenizer's own library."""
    if path == PIECES:
        import sentencepiece
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def odd_texts(count: int = 3000) -> list[str]:
    pick = random.Random(1)
    signs = [*"ab1.'s\n \t    é漢▁\x00\x85x İǅßª½&_", " ", " ", "<|endoftext|>", "the", "<0x0A>", "</s>", "I'll"]
    return ["".join(pick.choice(signs) for _ in range(pick.randrange(14))) for _ in range(count)]


@pytest.mark.parametrize("encoder, plain", [
    (lambda: WordTokenizer(WORDS), lambda: library(WORDS, special=True)),
    (lambda: SpacedTokenizer(BYTES), lambda: library(BYTES)),
    (lambda: SpacedTokenizer(BYTES, special=True), lambda: library(BYTES, special=True)),
    (lambda: SpacedTokenizer(PIECES), lambda: library(PIECES)),
    (lambda: SpacedTokenizer(BYTES, lead=True), lambda: (lambda text, encode=library(BYTES): encode(" " + text) if text else []))])
def test_word_by_word_ids_are_those_of_the_library(encoder, plain):
    encoder, plain = encoder(), plain()
    texts = odd_texts() + [t or "" for t in made_up_texts()]
    for _ in range(2):  # the second time most words are remembered
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))] == [list(plain(t)) for t in texts]
    assert encoder.encode(pa.array([None], pa.string())) == [b""]


def test_slices_hold_all_rows_in_order():
    batch = pa.record_batch({"text": pa.array(["a" * n for n in (0, 5, 90, 1, 0, 300, 2)] + [None])})
    assert [t for part in slices(batch, size=100) for t in part.column("text").to_pylist()] == batch.column("text").to_pylist()
    assert [part.num_rows for part in slices(batch, size=50)] == [2, 3, 3]


@pytest.fixture(scope="module")
def documents():
    texts = [*made_up_texts(), *odd_texts(60), "a" * 5000, "漢字 " * 400]
    return [*enumerate(texts), (3, texts[3]), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, documents):
    return spark.createDataFrame([(*d, "x", 1, 1) for d in documents], "doc_id long, text string, ids string, bin int, row int").repartition(5).checkpoint()


@functools.cache
def spelled_by():
    """Both sides' tokens of a text as ids with their bytes."""
    import sentencepiece
    from tokenizers import Tokenizer
    a, b, letters = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES), byte_letters()
    a.encode_special_tokens = True
    return (lambda text: [(i, bytes(map(letters.get, a.id_to_token(i)))) for i in a.encode(" " + text, add_special_tokens=False).ids],
            lambda text: [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                          for i in b.encode(text)])


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Token ids of both sides between common ends; none where a side doesn't spell out the text."""
    left, right = (side(text) for side in spelled_by()) if text else ([], [])
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (left, right)):
        return []
    groups, own, ends = [], ([], []), [0, 0]
    left, right = left[::-1], right[::-1]
    while left or right:
        side = 0 if ends[0] <= ends[1] and left else 1
        i, token = (left, right)[side].pop()
        own[side].append(i)
        ends[side] += len(token)
        if ends[0] == ends[1]:
            groups.append(own)
            own = ([], [])
    return groups


@pytest.mark.parametrize("common, at_once", [(alignment.COMMON_SHARE, alignment.LINKS_AT_ONCE), (0.001, 50), (2.0, 7)])
def test_alignment(docs, documents, monkeypatch, common, at_once):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", at_once)
    expected, held = [], Counter()
    for name, text in documents:
        groups = plain_groups(text)
        links = [(a, b) for left, right in groups for a in left for b in right]
        held.update(set(links))
        expected.append((name, groups, links))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    wanted = Counter((name, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                      ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups),
                      sum(held[link] == highest[link[0]] for link in links), sum(held[link] for link in links))
                     for name, groups, links in expected)
    assert Counter(map(tuple, alignment.rate_links(alignment.align(docs, BYTES, PIECES), common).collect())) == wanted


def test_overlaps_are_tokens_that_share_bytes():
    a, b = np.array([0, 2, 3, 7]), np.array([0, 1, 3, 5, 8])  # both sides end at 10
    groups = alignment.group_tokens(a, b)
    spans = [list(zip(side, [*side[1:], 10])) for side in (a.tolist(), b.tolist())]
    assert alignment.overlaps(groups) == {(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if max(s, t) < min(e, f)}
    assert groups.a.tolist() == [0, 0, 1, 1] and groups.b.tolist() == [0, 0, 1, 1, 1]


@pytest.mark.parametrize("merged_at_once, kept", [(best_fit.MERGED_AT_ONCE, best_fit.KEPT_TOKENS), (2, 100)])
def test_best_fit_packing_round_trip(docs, documents, monkeypatch, merged_at_once, kept):
    monkeypatch.setattr(best_fit, "MERGED_AT_ONCE", merged_at_once)
    monkeypatch.setattr(best_fit, "KEPT_TOKENS", kept)
    window, encode = 512, library(BYTES, special=True)
    pieces = best_fit.pack_whole(docs, BYTES, window=window, end_id=0).collect()
    sequences, cut = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and 0 < p.length <= window
        sequences[p.sequence_id].append((p.offset, p.length))
        cut[p.doc_id, p.piece].append(p)
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= window
    wanted = Counter()
    for name, text in documents:
        ids = [*encode(text or ""), 0]
        first = (len(ids) - 1) % window + 1
        for n, start in enumerate([0, *range(first, len(ids), window)]):
            own = ids[start:start + (window if n else first)]
            wanted[name, n, start, np.array(own, "<u4").tobytes()] += 1
    assert Counter((p.doc_id, p.piece, p.start, bytes(p.ids)) for p in pieces) == wanted
    least = -(-sum(p.length for p in pieces) // window)
    assert len(sequences) <= 1.1 * least + 1 or merged_at_once == 2


def test_leftover_sequences_are_packed_together_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(best_fit, "MERGED_AT_ONCE", 16)
    quarters = spark.range(64).selectExpr("id as bin", "25L as fill")
    moved = best_fit.merged_bins(quarters, window=100).collect()
    assert sorted(r.bin for r in moved) == list(range(64))
    assert len({(r.sequence_id, r.before) for r in moved}) == 64 and {r.before for r in moved} <= {0, 25, 50, 75}
    assert len({r.sequence_id for r in moved}) <= 16 + 4  # at most one for each group is not full


def test_best_fit_takes_the_fullest_bin():
    bins, offsets = best_fit.best_fit(np.array([3, 7, 6, 3, 10, 1]), 10)
    assert bins.tolist() == [1, 1, 2, 2, 0, 2] and offsets.tolist() == [7, 0, 0, 6, 0, 9]


@pytest.fixture(scope="module")
def vectors():
    pick = np.random.default_rng(3)
    centres = pick.integers(-40, 40, (6, 8))
    rows = [(n, int(pick.integers(4)), (centres[n % 6] + pick.integers(-9, 9, 8)).tolist()) for n in range(400)]
    rows += [(400 + n, n % 4, rows[7][2]) for n in range(30)]  # ties
    rows += [(500, None, [1]), (501, 1, None), (502, 1, [1, None]), (503, 2, [float("nan")]), (504, 2, []), (505, 1, [3, 4]), (None, 1, [1])]
    return [(i, label, None if v is None else [None if x is None else float(x) for x in v]) for i, label, v in rows]


@pytest.mark.parametrize("at_once", [4096, 10])
def test_hard_negatives(spark, vectors, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 50)
    table = spark.createDataFrame([(*v, 1, 1) for v in vectors], "vec_id long, label int, vector array<double>, score int, slot int").repartition(3)
    valid = [(i, label, np.pad(np.array(v, float), (0, 8 - len(v)))) for i, label, v in vectors
             if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    wanted = []
    for anchor, label, own in valid:
        if anchor % 9 == 0:
            ranked = sorted((-int(v @ own), i, other) for i, other, v in valid)
            for positive, name, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
                lower = [r for r in ranked if r[2] != label and -80 * positive <= -100 * r[0] <= -100 * positive][:5]
                wanted += [(anchor, name, n, r[1], -positive, -r[0]) for n, r in enumerate(lower, start=1)]
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(table, table.where("vec_id % 9 = 0")).collect())) == sorted(wanted)


def test_bounds_leave_out_most_rows_of_distant_clusters():
    pick = np.random.default_rng(5)
    rows = np.repeat(np.eye(4) * 1000, 50, axis=0).round() + pick.integers(-5, 5, (200, 4))
    import pandas as pd
    anchors = hard_negatives.Anchors(pd.DataFrame({"vec_id": range(40), "label": 0, "vector": rows[::5].tolist()}))
    scored = sum(len(near) for _, near, _ in anchors.scores(rows, lambda anchor, low, high: high > 900_000))
    exact = int((rows @ rows[::5].T > 900_000).sum())
    assert exact <= scored < 1.5 * exact


def test_empty_tables(spark, docs):
    nothing = docs.limit(0)
    assert alignment.rate_links(alignment.align(nothing, BYTES, PIECES)).collect() == []
    assert best_fit.pack_whole(nothing, BYTES).collect() == []
    none = spark.createDataFrame([], "vec_id long, label int, vector array<double>")
    assert hard_negatives.mine_hard_negatives(none, none).collect() == []


def test_query_columns(spark, docs, documents, tmp_path):
    docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{tmp_path}/documents.parquet")
    texts, encode = {name: text for name, text in documents if name is not None}, library(BYTES, special=True)
    for row in queries.aligned_tokens(spark, str(tmp_path)).collect():
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in plain_groups(texts[row.doc_id]))
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if written else "")
    import zlib
    for row in queries.tightly_packed_documents(spark, str(tmp_path)).collect():
        ids = np.array([*encode(texts[row.doc_id] or ""), 0], "<u4")[row.start:row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(ids.tobytes())
