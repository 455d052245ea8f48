"""Each corpus operator against a plain Python statement of the same result, on rows made up here.

The rows include null ids and texts, repeated rows, ties, a very long text and columns whose
names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cinerate.llm import exact_duplicates, language_id, language_model, licenses, mixing, near_duplicates, packing, quality, secrets
from cinerate.llm.text import sums_by_text

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
COLUMNS = ("doc_id long, text string, lang string, source string, quality int, row long, copies long, size long, "
           "key long, score double, fingerprint string, plan_source string, partition long")


def made_up_texts() -> list[str | None]:
    pick = random.Random(5)
    kinds = {"en": ["the", "and", "with", "thing", "which", "other"], "fr": ["le", "une", "est", "où", "très", "école"]}
    texts: list[str | None] = [None, "", " \n ", "42", "a", "one two", "É, ok?", "One  two", "one\ttwo "]
    for k in range(60):
        vocabulary = kinds["en" if k % 2 else "fr"] + [f"w{pick.randrange(40)}" for _ in range(9)]
        texts.append(" ".join(pick.choice(vocabulary) for _ in range(pick.randrange(5, 120))))
    long = " ".join(f"long{pick.randrange(3000)}" for _ in range(30_000))
    near = texts[20] + " " + " ".join(texts[k] for k in range(21, 40))
    return texts + texts[10:30] + [long, long + " end", near, near + " changed", near.replace("w1", "w2", 1)]


def language(text: str | None) -> str:
    return "en" if re.search(r"\b(the|and|with|thing|which|other)\b", text or "") else "fr"


@pytest.fixture(scope="module")
def rows():
    result = [(i, t, language(t), f"s{i % 4}" if i % 9 else None, i % 2) for i, t in enumerate(made_up_texts())]
    result += [result[15], result[15], (None, "no id", None, None, None), (None, None, None, None, None)]
    return result


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, 1, 1, 1, 0.5, "x", "y", 1) for r in rows], COLUMNS).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def words(text: str | None) -> list[bytes]:
    return WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def plain_fingerprint(text: str | None) -> int:
    tokens = words(text)
    shingles = [b" ".join(tokens[i:i + 3]) for i in range(max(len(tokens) - 2, 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("crowd", [1000, 0])
def test_near_duplicate_groups(docs, rows, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates.near_links, "__defaults__", (2, crowd))
    prints = [plain_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert Counter((r[0], r[1] % 2 ** 64, r[2]) for r in got) == Counter((r[0], p, smallest[g]) for r, p, g in zip(rows, prints, group))


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_links_connect_all_close_fingerprints(spark, distance):
    pick = random.Random(distance)
    values = {0, -1}
    for _ in range(30):
        start = pick.getrandbits(64)
        values |= {near_duplicates.signed(start ^ sum({1 << pick.randrange(64) for _ in range(pick.randrange(6))})) for _ in range(6)}
    values = sorted(values)
    links = near_duplicates.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance, 3).collect()
    assert all(((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance for a, b in links)

    def classes(pairs):
        root = {v: v for v in values}
        for _ in values:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root
    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance]
    assert classes(links) == classes(close)


def test_thresholds_satisfy_the_pigeonhole_principle():
    pick = np.random.default_rng(1)
    bits = pick.random((500, 64)) < 0.5
    together = bits.T.astype(int) @ bits.astype(int)
    for total in (10, 10_000, 10 ** 8, 10 ** 10):
        plan = near_duplicates.partition_plan(total, together * total // 500, 2)
        assert sum(t + 1 for _, t in plan) == 3  # an unused partition adds nothing
        assert len({b for bits, _ in plan for b in bits}) == sum(len(bits) for bits, _ in plan)


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    owner = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = Counter()
    for t, ids in groups.items():
        expected.update((i, owner[t], len(ids), i == owner[t], hashlib.sha256(t.encode()).hexdigest()) for i in ids)
    assert Counter(map(tuple, exact_duplicates.duplicate_groups(docs).collect())) == expected
    kept = exact_duplicates.distinct_documents(docs).select("row.*")
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(owner.values())


def test_trie_ends_equal_keys_at_the_same_node():
    pick = random.Random(2)
    trie, ends = exact_duplicates.PatriciaTrie(), {}
    for _ in range(3000):
        key = bytes(pick.choice(b"ab") for _ in range(pick.randrange(9)))
        assert ends.setdefault(key, trie.find(key)) is trie.find(key)
    assert len({id(node) for node in ends.values()}) == len(ends)


def test_mix_meets_targets_and_repeats(docs, rows):
    got = mixing.mix(docs).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((r[0], len(words(r[1]))) for r in rows)
    sizes, taken, target = Counter(), Counter(), {}
    by_id = {r[0]: r[3] for r in rows}
    for r in got:
        source = by_id[r.doc_id]
        sizes[source] += r["size"]
        taken[source] += r.taken
        target[source] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"])
    assert all(r.source_size == sizes[by_id[r.doc_id]] for r in got)
    assert math.isclose(sum(target.values()), 1.5 * sum(sizes.values()))
    assert all(target[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    repeated = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    chosen = Counter()
    for r in got:
        chosen[r.doc_id] += r.copies
    assert repeated == +chosen


def test_mix_fills_the_target_beside_a_very_long_document(spark):
    texts = [(i, "word " * (20_000 if i == 0 else 200), "a") for i in range(81)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string").checkpoint()
    for seed in range(4):
        got = mixing.mix(docs, share=1 / 3, seed=seed).collect()
        assert abs(sum(r.taken for r in got) - got[0].target) <= 200


def test_longer_documents_are_taken_more_often(spark):
    docs = spark.createDataFrame([(i, "word " * (400 if i % 5 == 0 else 25), "a") for i in range(3000)], "doc_id long, text string, source string").checkpoint()
    for share, most, bias in ((0.5, 1.0, 0.25), (1.5, 2.0, 0.25), (1.5, 2.0, 1.0), (0.5, 1.0, 0.0)):
        got = mixing.mix(docs, share=share, most=most, bias=bias).collect()
        long, short = ([r.copies for r in got if r["size"] == size] for size in (400, 25))
        # Sizes of 400 and 25 words lie four doublings apart.
        plain = min(((abs(400 * 600 * min(most, c / 1000 * 2 ** (4 * bias)) + 25 * 2400 * min(most, c / 1000) - share * 300_000), c / 1000)
                     for c in range(2001)))[1]
        assert abs(sum(short) / len(short) - min(most, plain)) < 0.06
        assert abs(sum(long) / len(long) - min(most, plain * 2 ** (4 * bias))) < 0.06
        assert abs(sum(r.taken for r in got) - got[0].target) <= 25 and max(long + short) <= most


def test_targets_are_reshared_until_none_exceeds_its_limit(spark):
    sizes = {"a": 10, "b": 900, "c": 400, "d": 5, "é": 700, None: 300}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table, (5, 2, 1), 1.5, 2.0).collect()}
    weight = dict(zip(sizes, (5, 2, 1, 5, 2, 1)))
    level = next(x / 1000 for x in range(10 ** 7) if sum(min(2 * s, x / 1000 * weight[k]) for k, s in sizes.items()) >= 1.5 * sum(sizes.values()))
    assert all(abs(got[k] - min(2 * s, level * weight[k])) < 0.1 for k, s in sizes.items())


def test_secrets(spark):
    # Made-up credentials in every format, and strings that only look like one.
    texts = [None, "", 'x Password = "abc123" and API_KEY:zz/9==', "token=token:abcdefg", "ſecret=abcdefgh", "AKIA" + "Z" * 16 + " AKIAshort",
             "é" * 5 + "0123456789abcdef" * 2, "a" * 23, "-----BEGIN RSA PRIVATE KEY-----", "secret=" + "ab" * 20_000, "passwd:secret=abcdef"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = [(0, r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
             (1, "AKIA[A-Z0-9]+", 0, 20), (2, "[0-9a-f]+", 0, 24)]
    for row in secrets.find_secrets(docs).collect():
        expected = sorted((m.start(), k, m.end()) for k, p, g, n in plain for m in re.finditer(p, texts[row.doc_id] or "", re.A) if len(m[g]) >= n)
        kinds = [rule.kind for rule in secrets.BASE_RULES]
        assert [(s.begin, kinds.index(s.kind), s.finish) for s in row.spans if s.kind in kinds] == expected
        assert any(s.kind == "private_key" for s in row.spans) == (row.doc_id == 8)


def test_required_trigrams():
    assert secrets.required_trigrams("[0-9a-f]+") is None
    assert secrets.required_trigrams("ab(cde)?x*") is None
    assert secrets.required_trigrams("(abcd|xyz)+q") == ("all", [("all", [
        ("all", [("any", [("all", ["abc", "bcd"]), ("all", ["xyz"])])])])])


def test_packing_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, window=64).collect()
    sequences = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append(p)
    stream, starts = [], []
    for number in range(len(sequences)):
        at = 0
        for p in sorted(sequences[number], key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
            starts.append((p.start, p.doc_tokens, p.doc_id))
            stream.append(bytes(p.ids))
        assert at == 64 or number == len(sequences) - 1
    texts = Counter((r[0], np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in rows)
    found, open_text = Counter(), b""
    for (start, total, name), ids in zip(starts, stream):
        assert start * 4 == len(open_text)
        open_text += ids
        if len(open_text) == 4 * total:
            found[(name, open_text)] += 1
            open_text = b""
    assert found == texts


def test_licenses(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    changed = licenses.TEMPLATES["MIT"].replace("free of charge,", "at no cost").replace("merge,", "")
    texts = [None, "", f"Some words. {notice} More. {notice}", "x " * 5000 + changed + " tail", "licensed the under version apache 2.0. license,"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.begin, r.finish) for r in found if r.doc_id != 3) == [
        (2, "Apache-2.0 reference", 2, 9), (2, "Apache-2.0 reference", 10, 17)]
    (long,) = [r for r in found if r.doc_id == 3]
    assert (long.license, long.begin) == ("MIT", 5000) and 0.9 < long.coverage < 1


def found_licenses(spark, texts: list[str]) -> list[tuple[int, str]]:
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return sorted((r.doc_id, r.license) for r in found)


def test_a_similar_licence_is_not_taken_for_another(spark):
    texts = {"Released under the BSD License.": None, "Licensed under CC BY 4.0.": "CC-BY-4.0 reference",
             "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0 reference",
             "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0 reference",
             "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0 reference", "Mozilla Public License Version 2.0": "MPL-2.0 reference",
             "Released under the MIT License, as is": "MIT reference"}
    texts |= {text: name for name, text in licenses.TEMPLATES.items()}
    wanted = [(n, name) for n, name in enumerate(texts.values()) if name]
    assert found_licenses(spark, list(texts)) == wanted


def test_a_notice_is_found_however_much_text_interrupts_it(spark):
    notice = licenses.TEMPLATES["MIT"].split()
    texts = [" ".join(["the software is here", *notice[:at], *["and so on to the end of the line"] * n, *notice[at:], "of the end"]) for at, n in ((60, 8), (60, 30), (20, 900))]
    texts += [" ".join(sorted(notice)), " ".join(notice[:70] + notice[::-1])]
    assert found_licenses(spark, texts) == [(0, "MIT"), (1, "MIT"), (2, "MIT")]


def test_alignment_is_almost_as_long_as_the_longest_common_subsequence():
    pick = random.Random(8)
    for name in ("MIT", "Apache-2.0", "BSD-3-Clause"):
        template = licenses.plain_words(licenses.TEMPLATES[name].encode())
        text = [w for word in template for w in ([word] if pick.random() > 0.1 else [b"other", word][:pick.randrange(3)])]
        row = [0] * (len(template) + 1)
        for word in text:
            old, row = row, [0]
            for j, other in enumerate(template):
                row.append(old[j] + 1 if word == other else max(row[j], old[j + 1]))
        assert 0.97 * row[-1] <= len(licenses.align(text, template)) <= row[-1]


@pytest.mark.parametrize("part_bytes", [2 ** 25, 20_000])
def test_likelihood(docs, rows, part_bytes):
    training = docs.where("doc_id % 3 > 0")
    counts = Counter()
    for r in rows:
        if r[0] is not None and r[0] % 3:
            counts.update([*words(r[1]), b" "])
    space = math.log10(counts.total() + len(counts) + 1)
    expected = Counter()
    for r in rows:
        tokens = [*words(r[1]), b" "]
        expected[r[0], len(tokens), sum(t in counts for t in tokens), round(sum(math.log10(counts[t] + 1) - space for t in tokens), 4)] += 1
    got = language_model.score_texts(docs, training, part_bytes).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == expected
    assert all(r.train_tokens == counts.total() and r.score < 0 for r in got)


def test_rare_pairs_count_however_many_tokens_there_are(spark):
    common = [(i, "the same " * 5000) for i in range(300)]
    training = spark.createDataFrame([*common, (300, "seldom met"), (301, "hardly known")], "doc_id long, text string")
    asked = spark.createDataFrame([(0, "seldom met"), (1, "seldom known")], "doc_id long, text string")
    together, apart = sorted(language_model.score_texts(asked, training).collect())
    assert together.base_score == pytest.approx(apart.base_score)
    assert together.score > apart.score + 1


def test_count_filter_returns_rounded_counts():
    keys, counts = np.arange(5000) * 7, np.random.default_rng(0).integers(1, 10 ** 6, 5000)
    held = language_model.CountFilter(keys, counts, 1.0)
    assert np.mean(np.abs(np.log(held.counts(keys) / counts)) < math.log(1.25)) > 0.98
    assert np.mean(held.counts(keys + 1) > 0) < 0.02


def test_language_id(docs, rows):
    got = language_id.identify_languages(docs, docs.where("doc_id % 4 > 0")).collect()
    by_id = {r[0]: r for r in rows}
    long = [(r.lang_pred, by_id[r.doc_id][1]) for r in got if r.doc_id is not None and 9 <= r.doc_id < 69 and r.doc_id % 4 == 0]
    assert np.mean([p == language(t) for p, t in long]) > 0.85
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {0, 1, 2, 3, None}
    assert all(0 <= r.score <= 1 for r in got) and len(got) == len(rows)


def test_a_repeated_labelled_row_counts_once(spark, docs, rows):
    again = spark.createDataFrame([rows[20][:5]] * 90, "doc_id long, text string, lang string, source string, quality int")
    more = docs.select(*again.columns).unionByName(again)
    assert sorted(language_id.identify_languages(docs, docs).where("doc_id < 60").collect()) == \
        sorted(language_id.identify_languages(docs, more).where("doc_id < 60").collect())
    labels = docs.select("doc_id", "quality")
    once, repeated = (quality.score_quality(d, labels).where("doc_id < 60").distinct().collect() for d in (docs, more))
    assert sorted(once) == sorted(repeated)


def test_sums_by_text_need_little_memory_however_much_text_there_is():
    texts = pa.array(["abcd" * 250_000, "ab" * 500_000, "dd"])
    weights = np.zeros((4, 256))
    weights[:, list(b"abcd")] = [[1, 0, 0, 0], [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1]]
    tracemalloc.start()
    try:
        sums = sums_by_text(texts, lambda data: weights[:, data])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sums.tolist() == [[250_000] * 4, [500_000, 500_000, 0, 0], [0, 0, 0, 2]]
    assert peak < 16_000_000


def test_quality_separates_held_out_texts(spark):
    pick = random.Random(1)
    texts = [" ".join(pick.choice(["tree", "river", "stone", "cloud"]) + ("###" if i % 3 == 0 else "") for _ in range(40)) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (300, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, quality int")
    got = quality.score_quality(docs, labels).collect()
    assert len(got) == 302 and all(0 <= r.score <= 1 for r in got)
    assert all((r.score > 0.5) == (r.doc_id % 3 > 0) for r in got if r.doc_id is not None and 200 <= r.doc_id < 300)


def test_unlabelled_documents_are_scored_neutrally(docs, nothing):
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
    assert {r.score for r in quality.score_quality(docs, nothing).collect()} == {0.5}


def test_patience_alignment_keeps_order():
    a, b = b"x one two three y four".split(), b"one three two four".split()
    pairs = licenses.align(a, b)
    assert pairs == sorted(pairs) and [j for _, j in pairs] == sorted(j for _, j in pairs) and len(pairs) == 3


def test_pipeline_leaves_out_unwanted_languages(spark):
    import corpus_pipeline
    pick = random.Random(3)
    words_of = {"en": ["the", "and", "with", "which"], "fr": ["le", "une", "est", "très"], "fi": ["että", "myös", "kuin", "hyvää"]}
    texts = [(i, " ".join(pick.choice(words_of[lang]) for _ in range(30)), lang) for i, lang in enumerate(sorted(words_of) * 20)]
    # One Finnish text has no label; its words decide.
    docs = spark.createDataFrame([(i, t, None if i == 1 else lang) for i, t, lang in texts],
                                 "doc_id long, text string, lang string").checkpoint()
    kept = {r.doc_id for r in corpus_pipeline.keep_wanted_languages(spark, docs, "").collect()}
    assert kept == {i for i, _, lang in texts if lang != "fi"}
    assert {r.doc_id for r in corpus_pipeline.keep_wanted_languages(spark, docs, "", languages=("fr",)).collect()} == {
        i for i, _, lang in texts if lang == "fr"}
    assert corpus_pipeline.keep_wanted_languages(spark, docs, "", least_score=1.1).isEmpty()


def test_pipeline_stages(spark, docs, nothing, rows):
    import corpus_pipeline
    left = docs
    for name, stage in corpus_pipeline.STAGES:
        packed = (name, stage) == corpus_pipeline.STAGES[-1]
        assert stage(spark, nothing, "").collect() == []
        before, left = left, stage(spark, left, "").checkpoint()
        if not packed:
            assert left.columns == docs.columns
            assert {r.doc_id for r in left.collect()} <= {r.doc_id for r in before.collect()}
        if name == "language":
            assert Counter(r.doc_id for r in left.collect()) == Counter(r[0] for r in rows if re.search("[a-zé]", r[1] or "", re.I))
        if name == "near duplicates":
            prints = [plain_fingerprint(r.text) for r in left.collect()]
            assert all((a ^ b).bit_count() > 2 for i, a in enumerate(prints) for b in prints[:i])
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in before.collect()}


def test_one_near_copy_stays_when_ids_repeat_or_are_missing(spark):
    import corpus_pipeline
    table = spark.createDataFrame([(7, "Same words here"), (7, "same words here"), (None, "same WORDS here"),
                                   (None, "another text of its own"), (None, "Another text of its own")], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert sorted(r.text.lower() for r in left) == ["another text of its own", "same words here"]
    assert [r.doc_id for r in left if "same" in r.text.lower()] == [7]
