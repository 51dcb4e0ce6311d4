"""Suffix sorting, repeated passages, near-duplicate groups and benchmark overlap."""

import io
import random
import re
from contextlib import redirect_stdout

import numpy as np

from dealscope.llm import components, contamination, near_duplicates, repeats
from dealscope.llm.components import connected_components
from dealscope.llm.storage import stored
from dealscope.llm.suffix_sort import suffix_array

from .samples import corpus, documents, prose


def test_suffix_array_equals_sorting():
    rng = random.Random(4)
    for _ in range(3000):
        text = [rng.randint(0, rng.choice([0, 1, 4])) for _ in range(rng.randint(0, 30))]
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_bytes_equal_a_search_for_every_string(spark, monkeypatch):
    texts = [*corpus(), "é" * 120 + "q" + "é" * 90, *(f"{i} " * 9 + prose(77, 25) + f" {i}" * 9 for i in range(30))]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            gone.update(range(at, at + 100) if string in seen else ())
            seen.add(string)
        want[i] = (bytes(c for k, c in enumerate(data) if k not in gone), len(gone), sum(k - 1 not in gone for k in gone))
    docs = documents(spark, texts).selectExpr("*", "'old' as kept")
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.without_repeats(docs).collect()}
    assert got == want


def test_no_repeats_in_an_empty_table(spark):
    assert repeats.without_repeats(documents(spark, [])).collect() == []


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 40), (60, 50), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40, 60: 40}


def test_components_of_random_graphs(spark):
    rng = random.Random(12)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(999, i) for i in range(500, 540)]
    least = {x: x for edge in edges if edge[0] != edge[1] for x in edge}
    for _ in least:
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    assert dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect()) == least


def test_settled_components_take_no_further_turn(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or stored(df, name))
    stars = [(i, i % 3) for i in range(3, 60)]
    got = dict(connected_components(spark.createDataFrame(stars, "a long, b long")).collect())
    assert got == {i: i % 3 for i in range(60)} and len(written) == 1


def _groups(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = random.Random(8), corpus()
    for base in range(3):  # chains of small edits, so that ends of a group aren't linked themselves
        words = [f"t{base}w{k}" for k in range(60)]
        for _ in range(12):
            words[rng.randrange(60)] = f"e{rng.random()}"
            texts.append(" ".join(words))
    got = near_duplicates.near_duplicate_groups(documents(spark, texts), near_duplicates.Similarity(4, 85))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == _groups(texts, 4, 85)


def test_near_duplicates_of_large_families_meet_in_cells(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL", 3)
    rng, texts = random.Random(9), []
    for _ in range(4):  # groups that share their first 20 words with each other
        words = [f"w{k}" for k in range(20)] + [f"e{rng.random()}" for _ in range(40)]
        for _ in range(9):
            words[rng.randrange(20, 60)] = f"e{rng.random()}"
            texts.append(" ".join(words))
    got = near_duplicates.near_duplicate_groups(documents(spark, texts), near_duplicates.Similarity(4, 85))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == _groups(texts, 4, 85)


def test_whole_sets_are_stored_for_similar_texts_only(spark, monkeypatch):
    tables, store = [], near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda df, name: tables.append(store(df, name)) or tables[-1])
    shared = " ".join(f"w{k}" for k in range(30))
    texts = [shared + "".join(f" {i}x{k}" for k in range(60)) for i in range(20)]
    near_duplicates.near_duplicate_groups(documents(spark, [*texts, texts[0] + " more"])).collect()
    assert {t.count() for t in tables if "shingles" in t.columns} == {0, 2}


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for size in (1, 60, 700, 3000):
        a = rng.integers(0, 2**63, size, dtype=np.uint64)
        b = np.concatenate([a[size // 5:], rng.integers(0, 2**63, size // 3, dtype=np.uint64)])
        apart = near_duplicates.bits_apart(near_duplicates.bit_sketch(a), near_duplicates.bit_sketch(b))
        assert 0.5 * len(np.setxor1d(a, b)) <= apart <= len(np.setxor1d(a, b))


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).collect() == []


def test_benchmark_phrases_equal_a_plain_search(spark):
    items = [(1, prose(21, 40)), (2, prose(22, 13)), (3, "Only, three words"), (4, ""), (5, None), (6, prose(21, 40)), (None, prose(23, 20))]
    texts = [*corpus(), items[0][1], "x " + items[1][1].upper().replace("É", "é").replace("Ü", "ü"), "some only three words. more",
             "only three", prose(30, 50) + items[0][1][60:] + prose(31, 400), prose(21, 12)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = {}
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            phrases.setdefault(tuple(words[k:k + 13]), set()).add(item)
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for phrase, its in phrases.items():
            for k in range(len(words) - len(phrase) + 1):
                if tuple(words[k:k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found |= its
        want[i] = (len(words), len(hit), sorted(str(x) for x in found - {None}), bool(hit) and 20 * len(hit) >= len(words))
    got = contamination.contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want


def test_phrases_with_words_between(spark):
    index = contamination.build_index(documents(spark, ["zero one two extra three four", "four three two one"]))
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    assert contamination.find_items(index, items, slack=0).count() == 0
    assert {r.doc_id for r in contamination.find_items(index, items, slack=1).collect()} == {0}


def test_sketch_keys_are_made_and_shuffled_once(spark, monkeypatch):
    plans, store = [], near_duplicates.stored

    def explained(df, name):
        with redirect_stdout(io.StringIO()) as plan:
            df.explain()
        plans.append(plan.getvalue())
        return store(df, name)

    monkeypatch.setattr(near_duplicates, "stored", explained)
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f g")], "doc_id long, text string")
    near_duplicates._shared_keys(docs, near_duplicates.Similarity())
    assert plans[0].count("MapInArrow") == 1 and plans[0].count("Exchange hashpartitioning") == 1


def test_only_repeated_parts_are_sorted_and_equal_ones_once(monkeypatch):
    """Made-up texts of random letters around shared passages."""
    rng, sizes, sort = random.Random(5), [], repeats.repeated_strings

    def letters(n):
        return bytes(rng.choices(b"abcd", k=n))

    shared = letters(150)
    texts = [letters(200) + shared + letters(90), shared + letters(300), letters(40) + shared, letters(50) + shared[20:], b"ab" * 80, letters(9)]
    monkeypatch.setattr(repeats, "repeated_strings", lambda parts: sizes.append(sum(map(len, parts))) or sort(parts))
    got = [set() for _ in texts]
    for text, start, end in zip(*repeats.repeated_parts(texts)):
        got[text].update(range(start, end))
    want, known = [set() for _ in texts], set()
    for i, text in enumerate(texts):
        for at in range(len(text) - repeats.LENGTH + 1):
            string = text[at:at + repeats.LENGTH]
            if string in known:
                want[i].update(range(at, at + repeats.LENGTH))
            known.add(string)
    assert got == want
    assert sizes == [150 + 130 + 160]
    assert not len(repeats.repeated_parts([letters(120)])[0])
