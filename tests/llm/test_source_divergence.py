"""Divergence of sources, against counting every term of every source."""

import random
import re
from collections import Counter, defaultdict

from dealscope.llm.source_divergence import source_divergence

from .samples import ODD, prose


def _expected(rows, least_docs, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang, found in docs.items():
        kept = [t for t, n in found.items() if n >= least_docs]
        sources = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}

        q, p = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out.update((lang, s, part, item, -value, k) for k, (value, item) in enumerate(ranked, 1))
    return out


def test_divergence_equals_counting_every_term(spark):
    rng = random.Random(8)
    words = [f"{a}{b}é" for a in "bcdfghjklm" for b in "aeiou"] + ["Über", "THE"]
    rows = [(i, " ".join(words[int(rng.random() ** 3 * len(words))] for _ in range(rng.randint(1, 60))),
             rng.choice(["en", "fr", None]), rng.choice(["a", "b", "ä", "z", None])) for i in range(300)]
    rows += [(1000 + i, text, "en", "odd") for i, text in enumerate([*ODD, prose(1, 4000)])]
    rows += [(2000, None, "xx", "silent"), (2001, "only here", "xx", "one"), (2002, "", "en", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "'own' as n", "1 as word")
    found = source_divergence(docs, least_docs=5, top_terms=7).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _expected(rows, 5, 7)


def test_no_sources_in_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
