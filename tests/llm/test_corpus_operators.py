"""The corpus operators against brute-force versions, on small tables with odd rows."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quillcast.llm import code_search, decontamination, hilbert_shards, jaccard_join, language_crf, line_runs

SCHEMA = "doc_id long, text string, lang string, source string, trend string, _row string"


@pytest.fixture(scope="module")
def words():
    rng = np.random.default_rng(3)
    return ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, words):
    """Random texts with edited copies, nulls, blanks, repeated rows and ids, and clashing column names."""
    rng, rows = np.random.default_rng(5), []
    for i in range(60):
        text = list(rng.choice(words, int(rng.integers(1, 90))))
        rows.append((i, " ".join(text), "en", f"s{i % 4}"))
        for c in range(i % 4):
            edited = [w if rng.random() > 0.02 * c else "edit" for w in text]
            rows.append((1000 + 10 * i + c, "\n".join(edited).upper(), None, None))
    rows += [(5000, None, "en", "s1"), (5001, "", None, "s1"), (5002, " \t\n", "de", None), (None, "one two", "en", "s0"),
             (5003, "Éa ß " * 3000, "de", "s2"), (7, "another text under a used id", "en", "s0"), rows[0], rows[0]]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def shingles(text, k):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def components(rows, k, percent):
    sets, root = [shingles(text, k) for _, text in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return Counter((doc, len(sets[i]), least.get(find(i))) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize(("k", "percent"), [(4, 85), (5, 80)])
def test_jaccard_components_equal_brute_force(docs, k, percent):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = jaccard_join.jaccard_components(docs, shingle=k, threshold=percent / 100).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == components(rows, k, percent)


def test_linked_sets_share_a_region():
    rng, t = np.random.default_rng(1), jaccard_join.Fraction("0.85")
    for n in [*range(1, 40), 100, 700, 5000]:
        own = np.sort(rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2))
        gone = int(n * 0.15)
        other = np.sort(rng.permutation(own)[gone:])
        assert set(jaccard_join.region_keys(own, t)) & set(jaccard_join.region_keys(other, t))


def test_drop_near_copies_keeps_one_row_of_each_group(docs):
    kept = jaccard_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    linked = components([(i, text) for i, (_, text) in enumerate(rows)], 5, 80)
    assert all(i == c for i, _, c in linked)
    assert {5000, 5001, 5002} <= {d for d, _ in rows}


def test_leaks_are_found_exactly_edited_and_in_capitals(spark, words):
    rng = np.random.default_rng(8)
    items = [" ".join(rng.choice(words, 30)) for _ in range(12)]
    rows, planted = [], set()
    for i in range(80):
        text = list(rng.choice(words, int(rng.integers(0, 200))))
        if i % 4 == 0:
            item = i % 12
            passage = items[item].split()
            if i % 8:
                passage[7], passage[20] = "changed", "edited"
                del passage[13]
            text[len(text) // 2:len(text) // 2] = [w.upper() for w in passage]
            planted.add((i, item))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, " ")], "item_id long, text string")
    got = decontamination.find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == planted
    for r in got:
        assert 25 <= r.end_word - r.first_word <= 31


def test_edited_copies_are_found_beside_exact_ones(spark, words):
    rng = np.random.default_rng(9)
    items = [list(rng.choice(words, n)) for n in (4, 15, 30, 31, 45, 60)]
    # made-up edits: every fifth word replaced, the last one in the shortest item
    edited = [[f"new{i}" if i % 5 == 4 or i == len(item) - 1 == 3 else w for i, w in enumerate(item)] for item in items]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(items * 2 + edited)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = decontamination.find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i % 6) for i in range(18)}


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = sorted(product(range(8), repeat=3), key=lambda c: hilbert_shards.curve_position(c, 3))
    assert [hilbert_shards.curve_position(c, 3) for c in cells] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(x, y, strict=True)) == 1 for x, y in zip(cells, cells[1:], strict=False))


def test_shards_hold_equally_many_rows_without_gaps(docs):
    got = hilbert_shards.assign_shards(docs, 7).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in docs.collect())
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        data = (r.text or "").encode()
        assert r["size"] == len(data) + 16 and r.text_crc32 == (None if r.text is None else zlib.crc32(data))
    counts = [len(s) for s in slots.values()]
    assert set(slots) == set(range(7)) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_part_sources_with_a_common_prefix(spark):
    rows = [(i, "same text", "en", f"https://example.org/{'abcdefghijklmnop'[i % 16]}") for i in range(320)]
    held = defaultdict(set)
    for r in hilbert_shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 8).collect():
        held[r.shard].add(r.source)
    assert len(held) == 8 and all(len(s) == 2 for s in held.values())


def water_filled(sizes, weights, most):
    """Targets by sharing the excess of full sources again and again."""
    total, full = sum(sizes), set()
    while True:
        left = total - sum(most * sizes[i] for i in full)
        free = [i for i in range(len(sizes)) if i not in full]
        share = {i: left * weights[i] / sum(weights[j] for j in free) for i in free}
        over = {i for i in free if share[i] > most * sizes[i]}
        if not over:
            return [most * sizes[i] if i in full else share[i] for i in range(len(sizes))]
        full |= over


def test_repeated_runs_go_and_first_copies_stay(spark):
    rng = np.random.default_rng(4)
    lines = [" ".join(f"w{rng.integers(900)}" for _ in range(rng.integers(0, 9))) for _ in range(60)]
    texts = ["\n".join((lines * 2)[a:a + n]) for a, n in zip(rng.integers(0, 60, 40), rng.integers(2, 25, 40), strict=True)]
    texts += [None, "", "\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    runs, first = [], {}
    split = [[x.strip() for x in t.split("\n")] if t else [] for t in texts]
    for d, own in enumerate(split):
        spans = {(i, next((j for j in range(i + 1, len(own) + 1) if sum(len(x.split()) for x in own[i:j]) >= 20), None)) for i in range(len(own))}
        spans |= {(next((i for i in range(j - 1, -1, -1) if sum(len(x.split()) for x in own[i:j]) >= 20), None), j) for j in range(1, len(own) + 1)}
        for i, j in sorted(s for s in spans if None not in s):
            first.setdefault(tuple(own[i:j]), (d, i))
            runs.append((d, i, j))
    gone = [set() for _ in texts]
    for d, i, j in runs:
        if first[tuple(split[d][i:j])] < (d, i):
            gone[d].update(range(i, j))
    got = {r.doc_id: r for r in line_runs.drop_repeated_runs(docs, min_words=20).collect()}
    for d, text in enumerate(texts):
        kept = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone[d])
        assert (got[d].text, got[d].n_removed) == (kept, len(gone[d]))


def test_languages_on_held_out_texts_and_code_switching(spark):
    rng = np.random.default_rng(2)
    parts = {"aa": ["the", "ing", "wh", "er"], "bb": ["sch", "ung", "ein", "ch"], "cc": ["eau", "tion", "que", "oi"]}
    write = lambda lang, n: " ".join("".join(rng.choice(parts[lang], rng.integers(1, 4))) for _ in range(n))
    rows = [(i, write(lang := list(parts)[i % 3], 40), lang) for i in range(300)]
    model = language_crf.train(spark.createDataFrame([*rows, (1, None, "aa"), (2, "ein", None)], "doc_id long, text string, lang string"))
    fresh = [(i, write(lang := list(parts)[i % 3], 600 if i < 6 else 12), lang) for i in range(90)]
    odd = [(900, None, None), (901, "", None), (902, "12 + 3 !", None)]
    got = language_crf.identify_languages(spark.createDataFrame(fresh + odd, "doc_id long, text string, score string"), model).collect()
    right = {i: lang for i, _, lang in fresh}
    assert np.mean([r.lang_pred == right[r.doc_id] for r in got if r.doc_id < 900]) > 0.97
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r.doc_id >= 900) and all(0 <= r.score <= 1 for r in got)
    mixed = language_crf.read_words(*language_crf.text_buffer(language_crf.pa.array([write("aa", 30) + " " + write("cc", 30)])))
    found = language_crf.word_probabilities(mixed, model).argmax(axis=1)
    assert np.mean(found == np.repeat([0, 2], 30)) > 0.95


def test_rare_languages_are_learned(spark):
    common = spark.range(60000).select(F.concat(F.lit("the winger where "), "id").alias("text"), F.lit("aa").alias("lang"))
    rare = spark.createDataFrame([(f"eau tion quelque {w}", "cc") for w in ("oiseau", "question", "voir")], common.schema)
    model = language_crf.train(common.union(rare))
    assert model.labels == ["aa", "cc"]
    got = language_crf.identify_languages(rare.union(common.limit(3)), model).collect()
    assert all(r.lang_pred == r.lang for r in got)


def test_wrong_and_missing_languages_are_replaced(spark):
    parts = {"aa": "the winger where ", "bb": "schein einung chein "}
    # made-up labels: two in 40 documents have the wrong language, every 21st none
    rows = [(i, parts[own := "ab"[i % 2] * 2] * 5 + f"w{i}", None if i % 21 == 0 else {"aa": "bb", "bb": "aa"}[own] if i % 20 < 2 and i % 40 < 20 else own)
            for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 + 3", "bb")], "doc_id long, text string, lang string")
    got = corpus_pipeline.identify_language(spark, docs, "")
    assert {r.doc_id: r.lang for r in got.collect()} == {i: "ab"[i % 2] * 2 for i in range(400)}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    x[100:160] = x[99]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [None] * 16), (3080, []), (None, x[0].tolist())]
    got = defaultdict(list)
    for r in code_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 20):
        scores = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != q][:10]
        found = sorted(got[q])
        assert [r for r, _, _ in found] == list(range(1, 11)) and all(abs(scores[v] - s) < 1e-9 for _, v, s in found)
        hits += len({v for _, v, _ in found} & set(best))
    assert set(got) == set(range(0, 1500, 20)) and hits >= 0.9 * 750
    few = spark.createDataFrame(rows[:5], "vec_id long, embedding array<double>")
    assert code_search.nearest_vectors(few, F.col("vec_id") == 0).count() == 4
