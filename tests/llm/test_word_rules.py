"""Quality votes, licence digests, host reputation and token counts."""

import os
import re
import textwrap
from collections import Counter

import numpy as np
import pytest

from dealscope.llm import licenses, quality, tokens, urls

from .samples import corpus, documents, prose


def test_measures_equal_plain_counts(spark):
    texts = corpus()
    got = {r.doc_id: r for r in quality.measure_texts(documents(spark, texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if seen[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[1:6] == want, text[:50]


def test_votes_drop_texts_with_one_clear_fault(spark):
    good = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(60)]
    bad = [" ".join(f"w{i}%%% $$$" for i in range(k, k + 30)) for k in range(4)]
    judged = quality.judge(quality.measure_texts(documents(spark, good + bad))).collect()
    assert {r.doc_id for r in judged if r.p_good < 0.5} == set(range(60, 64))


def test_votes_keep_sound_texts_with_one_weak_fault(spark):
    good = [" ".join(f"Word{i}x{k} and{k} more{i}." for k in range(20)) for i in range(60)]
    table = " ".join(f"cell{k} of{k} row{k} no{k} {k}" + " |" * (k % 4 != 0) for k in range(40))
    capitals = " ".join(f"HEADING{k} then some{k} words{k} below" for k in range(20))
    junk = [" ".join(f"w{i}%%% $$$" for i in range(k, k + 30)) for k in range(4)]
    judged = quality.judge(quality.measure_texts(documents(spark, [*good, table, capitals, *junk]))).collect()
    assert {r.doc_id for r in judged if r.p_good < 0.5} == set(range(62, 66))


def test_quality_of_an_empty_table(spark):
    assert quality.judge(quality.measure_texts(documents(spark, []))).collect() == []


def test_licences_in_spite_of_case_punctuation_and_spelling(spark):
    mit = dict((text, name) for name, text in licenses.KNOWN_LICENSES)
    body = next(t for t in mit if t.startswith("Permission is hereby"))
    texts = ["Copyright (c) 2020 Someone\n\n" + body.upper().replace(",", " ;"), "Intro.\nreleased under the MIT licence!\nMore.",
             "Nothing of the kind, not even a license.", None, ""]
    known = spark.createDataFrame(licenses.KNOWN_LICENSES, "license string, text string")
    got = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.scan_licenses(documents(spark, texts), known).collect()}
    assert got == {0: (["MIT"], True), 1: (["MIT"], False), 2: ([], False), 3: ([], False), 4: ([], False)}


def test_full_texts_of_common_licences(spark):
    texts = dict(reversed([x for x in licenses.KNOWN_LICENSES if len(x[1]) > 1000]))
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    docs = documents(spark, ["Copyright 2020 Someone\nAll rights reserved.\n\n" + texts[n].upper() for n in names])
    known = spark.createDataFrame(licenses.KNOWN_LICENSES, "license string, text string")
    got = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.scan_licenses(docs, known).collect()}
    assert got == {i: ([n], True) for i, n in enumerate(names)}


def test_licences_inside_longer_texts(spark):
    body = {name: text for name, text in reversed(licenses.KNOWN_LICENSES) if len(text) > 500}
    comment = "\n".join(" * " + line for line in textwrap.wrap(body["MIT"], 60))
    bsd = body["BSD-3-Clause"].replace("the copyright holder nor", "Some Company Ltd. nor")
    texts = [f"/* Copyright (c) 2020 Someone\n *\n{comment}\n */\nint main() {{ return 0; }}\n", f"Parts:\n\n{bsd}\n\nand\n\n{body['ISC']}\nEnd.",
             "Intro.\n" + body["MIT"][:400] + "\nCut off."]
    known = spark.createDataFrame(licenses.KNOWN_LICENSES, "license string, text string")
    got = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.scan_licenses(documents(spark, texts), known).collect()}
    assert got == {0: (["MIT"], False), 1: (["BSD-3-Clause", "ISC"], False), 2: ([], False)}


def test_url_rules_and_parts(spark):
    rows = [(1, "https://www.Example.com/en/a?x"), (2, "http://example.com/en/"), (3, "http://a.example.com/de"), (4, "http://b.net/fr/x#y"),
            (5, None), (6, "no scheme/en/"), (7, "http://xexample.net/en/1"), (8, "http://a.com"), (9, "http://a.com?/x://y")]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'old' as host", "1 as high")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.filter_pages(pages, urls.PAGE_RULES).collect()}
    assert got[1] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert got[2] == ("example.com", "/en/", "example.com/en/", "block")
    assert got[3] == ("a.example.com", "/de", "com/", "allow")
    assert got[4] == ("b.net", "/fr/x", "net/fr/", "block")
    assert got[5][:3] == got[6][:3] == ("", "", None)
    assert got[8][:3] == ("a.com", "", None) and got[9][:3] == ("a.com", "", None)


def test_reputation_is_borrowed_from_the_domain(spark):
    known = [("a.bad.org", 0)] * 40 + [("b.bad.org", 0)] * 40 + [("new.bad.org", None)] + [(f"h{i}.good{i % 5}.org", 1) for i in range(60)]
    rates = {r.host: r for r in urls.host_reputation(spark.createDataFrame(known, "host string, good int")).collect()}
    assert rates["new.bad.org"]["mean"] < 0.3 < 0.7 < rates["h1.good1.org"]["mean"]
    assert rates["new.bad.org"].high > rates["a.bad.org"].high


def test_pages_without_a_rule_are_blocked_on_bad_hosts(spark):
    # Made-up hosts and pages.
    text = "<script>if (a < b && c) { $x$ }</script><p>" + " ".join(f"word{k}" for k in range(60)) + "</p>"
    junk = "<p>" + "BUY NOW!! $$$ " * 30 + "</p>"
    hosts = [(f"h{i}.site{i % 5}.org", text, 12) for i in range(20)] + [("www.junk.org", junk, 15), ("big-casino.org", text, 15), ("unknown.site1.org", None, 15)]
    rows = [(f"https://{host}/de/{k}", html) for host, html, n in hosts for k in range(n)]
    rows += [("https://www.junk.org/fr/", junk), ("https://h1.site1.org/fr/", text)]
    pages = spark.createDataFrame(rows, "url string, html string")
    got = urls.filter_pages(pages, [urls.UrlRule("block", "org", "/fr/")]).where("rule is null").select("host", "verdict").distinct().collect()
    assert len(got) == len(hosts)
    assert {r.host for r in got if r.verdict == "block"} == {"www.junk.org", "big-casino.org"}


@pytest.fixture(scope="module")
def encoder():
    return tokens.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL_FILE))


def test_long_texts_count_as_in_one_piece(encoder):
    rng = np.random.default_rng(3)
    parts = ["the", " the", "  ", " ", "\n", "é€x", "aaaa", " in er", "\t", "😀", "<s>", "ation"]
    for _ in range(300):
        text = "".join(rng.choice(parts, 200))
        for chunk, overlap in ((32, 8), (64, 4)):
            assert tokens.count_long(encoder, text, chunk, overlap) == len(encoder.model.encode(text))
    assert tokens.count_long(encoder, "b" * 3000, 64, 8) == len(encoder.model.encode("b" * 3000))


def test_token_counts_of_odd_texts(spark, encoder):
    texts = [*corpus(), prose(5, 40_000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL_FILE)
    for r in tokens.count_texts(documents(spark, texts), path).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(encoder.model.encode(text)))
