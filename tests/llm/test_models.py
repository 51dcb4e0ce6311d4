"""Toxicity scores, language model and corpus mixing."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np

from dealscope.llm import language_model, mixing, toxicity

from .samples import corpus, documents, prose


def _labelled(n, seed):
    """Made-up texts; toxic ones hold invented abuse with a common stem."""
    rng, texts, toxic = random.Random(seed), [], []
    for i in range(n):
        words = prose(seed * 1000 + i, rng.randint(20, 200)).split(" ")
        if i % 3 == 0:
            for _ in range(max(1, len(words) // 40)):
                words.insert(rng.randrange(len(words)), "grumbo" + rng.choice(["zik", "la", "tern", "ost", "ix", str(rng.random())[2:6]]))
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    return texts, np.array(toxic)


def test_unseen_spellings_of_abuse_are_found():
    model = toxicity.train([t.encode() for t in _labelled(300, 1)[0]], _labelled(300, 1)[1])
    texts, toxic = _labelled(150, 2)
    assert ((model.score([t.encode() for t in texts]) >= 0.5) == toxic).mean() > 0.95


def test_toxicity_scores_of_odd_texts(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(spark, corpus()).selectExpr("*", "'old' as score")
    scored = toxicity.score_texts(docs, toxicity.fit(docs, labels)).collect()
    assert len(scored) == len(corpus()) and all(0 <= r.score < 0.5 for r in scored)


def test_training_takes_no_memory_of_the_calling_program(spark):
    texts, toxic = _labelled(300, 1)
    labels = spark.createDataFrame(list(enumerate(toxic.tolist())), "doc_id long, toxic int")
    docs = documents(spark, texts)
    tracemalloc.start()
    try:
        model = toxicity.fit(docs, labels)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 6 * model.weights.nbytes
    rows = sorted(zip(texts, toxic))
    here = toxicity.train([text.encode() for text, _ in rows], np.array([toxic for _, toxic in rows]))
    assert model.base == here.base and (model.weights == here.weights).all()


def test_language_model(spark):
    texts = [*corpus(), *(prose(i, 80) for i in range(100, 130))]
    model = language_model.train(documents(spark, texts))
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    count = Counter(w for t in texts for w in split(t))
    total = sum(count.values())
    assert (model.tokens, model.types) == (total, len(count))
    new = [*texts[:12], "unseen words only", prose(200, 50)]
    for r in language_model.score_texts(documents(spark, new), model).collect():
        words = split(new[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(words), sum(count[w] > 0 for w in words))
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words))
    # After any word, the probabilities of all known words and of one unknown word add up to one.
    vocabulary = [w for w in count if w is not None]
    for before in ("alpha", "unseen"):
        alone = 10 ** model.score([before.encode()])["score"][0]
        both = model.score([f"{before} {w}".encode() for w in vocabulary] + [f"{before} nowhere".encode()])["score"]
        ends = 10 ** np.array(model.score([w.encode() for w in [*vocabulary, "nowhere"]])["score"])
        assert np.isfinite(both).all() and (both < 0).all() and 0 < alone < 1 and (ends < 1).all()
    unseen = sum(10 ** _step(model, "alpha", w) for w in [*vocabulary, "nowhere", None])
    assert abs(unseen - 1) < 1e-6


def _step(model, before, word):
    """Log10 probability of one word (None: the end) after another."""
    end = lambda w: 10 ** model.score([w.encode()])["score"][0]
    texts = [before.encode()] if word is None else [f"{before} {word}".encode()]
    tokens, previous = language_model._tokens(language_model.words_of(texts, language_model.BLANK_SEPARATED, True))
    return model.token_scores(tokens, previous)[1]


def _discounts(counts):
    n = [sum(c == i for c in counts) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [0, *(min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.05), i - 0.05) for i in (1, 2, 3))]


def test_language_model_against_plain_counts(spark):
    """Interpolated modified Kneser-Ney, worked out from dictionaries."""
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(60)) for _ in range(60)]
    around = lambda t: ["<s>", *t.split(), "</s>"]
    pairs = Counter(p for t in texts for p in zip(around(t), around(t)[1:]))
    follows, total = Counter(w for _, w in pairs), Counter()
    for (before, _), n in pairs.items():
        total[before] += n
    d, low = _discounts(pairs.values()), _discounts(follows.values())
    alike = sum(low[min(n, 3)] for n in follows.values()) / len(pairs) / (len(follows) + 1)

    def chance(before, word):
        lower = (follows[word] - low[min(follows[word], 3)]) / len(pairs) + alike
        if not total[before]:
            return lower
        rest = sum(d[min(n, 3)] for (b, _), n in pairs.items() if b == before) / total[before]
        return (pairs[before, word] - d[min(pairs[before, word], 3)]) / total[before] + rest * lower

    model = language_model.train(documents(spark, texts))
    new = [texts[0], "w1 w2 unseen w1 w1 w399", "w3", ""]
    for text, score in zip(new, model.score([t.encode() for t in new])["score"]):
        assert math.isclose(score, sum(math.log10(chance(*p)) for p in zip(around(text), around(text)[1:])))


def test_packed_numbers_come_back():
    rng = np.random.default_rng(3)
    for n in (1, 2, 1000):
        columns = [np.sort(rng.integers(0, 2**64, n, dtype=np.uint64)), rng.integers(0, 2**40, n, dtype=np.uint64)]
        assert (language_model._unpack(language_model._pack(columns), n, 2) == np.stack(columns)).all()


def test_words_with_half_a_hash_in_common_are_told_apart(spark):
    names = [f"w{i}" for i in range(300_000)]
    hashes = language_model.words_of([" ".join(names).encode()], language_model.BLANK_SEPARATED, True).hash
    half = hashes >> np.uint64(32)
    order = np.argsort(half, kind="stable")
    at = np.flatnonzero(half[order][1:] == half[order][:-1])[0]
    seen, unseen = names[order[at]], names[order[at + 1]]
    model = language_model.train(documents(spark, [f"a {seen} b {seen} c {seen} d"] * 3))
    scores = {r.doc_id: r.score for r in language_model.score_texts(documents(spark, [f"a {unseen} b", "a unknown b"]), model).collect()}
    assert math.isclose(scores[0], scores[1])


def test_language_model_without_training_texts(spark):
    model = language_model.train(documents(spark, []))
    assert [r.score <= 0 for r in language_model.score_texts(documents(spark, ["a b", None]), model).collect()] == [True, True]


def test_shortages_go_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 500, ("b", "z"): 500}
    got = mixing.share_budget(supply, 400, {}, epochs=1)
    assert got == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    got = mixing.share_budget({("a", "x"): 10, ("b", "z"): 500}, 400, {("a",): 3.0}, epochs=2)
    assert got == {("a", "x"): 20, ("b", "z"): 380}
    assert mixing.share_budget({}, 100, {}) == {}


def test_text_of_weight_0_leaves_its_share_to_others():
    supply = {("a", "x"): 500, ("a", "y"): 10, ("b", "z"): 500, ("c", "v"): 900}
    got = mixing.share_budget(supply, 200, {("a", "x"): 0.0, ("c",): 0.0}, epochs=1)
    assert got == {("a", "x"): 0, ("a", "y"): 10, ("b", "z"): 190, ("c", "v"): 0}


def test_mix_keeps_to_the_budget(spark):
    rows = [(i, prose(i, 50), "en" if i % 4 else None, f"s{i % 3}") for i in range(400)] + [(900, None, "en", "s0"), (901, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "7 as epoch")
    got = mixing.mix(docs, ["lang", "source"], {("en",): 1.0, (None,): 1.0}, tokens=9_000, epochs=4).collect()
    for lang in ("en", None):
        assert abs(sum(r.n_tokens for r in got if r.lang == lang) - 4_500) < 3 * 60
    once = Counter((r.doc_id, r.epoch) for r in got)
    assert max(once.values()) == 1 and {r.epoch for r in got if r.lang == "en"} == {0}
    assert mixing.mix(docs.limit(0), ["lang"], {}).collect() == []
