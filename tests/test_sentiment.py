"""Text analysers against a plain-Python scorer written from their rules."""

import math
import os
import re

import pandas as pd
import pytest

from dealscope.operators import sentiment as S
from dealscope.plans import text as T

CONTRACTIONS = [(r"\bcan't\b", "can not"), (r"\bwon't\b", "will not"), (r"n't\b", " not"), (r"'m\b", " am"),
                (r"'re\b", " are"), (r"'ve\b", " have"), (r"'ll\b", " will"), (r"'d\b", " would")]


def latest(lex, kind, value, require=True):
    rows = lex[lex.kind == kind].copy()
    if require:
        rows = rows[rows[value].notna()] if isinstance(value, str) else rows
    rows["t"] = rows.term.str.strip().str.lower()
    rows = rows.sort_values("entry_id")
    out = {}
    for _, r in rows.iterrows():
        out[r.t] = r[value] if isinstance(value, str) else tuple(r[v] for v in value)
    return out


class Scorer:
    def __init__(self, lex):
        self.lemmas = latest(lex, "lemma", "lemma")
        self.words = latest(lex, "word", "weight")
        self.phrases = latest(lex, "phrase", "weight")
        self.max_n = max((len(p.split(" ")) for p in self.phrases), default=0)
        self.tags = latest(lex, "tag", "pos")
        self.concepts = latest(lex, "concept", ["polarity"], require=False)
        senses = lex[lex.kind == "sense"].copy()
        senses["t"] = senses.term.str.strip().str.lower()
        cls = {"n": "noun", "a": "adjective", "r": "adverb", "v": "verb", "s": "verb"}
        self.senses = {}
        for (t, p), grp in senses.assign(c=senses.pos.map(cls)).dropna(subset=["c"]).groupby(["t", "c"]):
            n = int((grp.pos_score > 0).sum() + (grp.neg_score > 0).sum())
            if n:
                self.senses[(t, p)] = (grp.pos_score.fillna(0).sum() - grp.neg_score.fillna(0).sum()) / n

    def sentences(self, text):
        if text is None:
            return []
        t = text.lower()
        for pat, rep in CONTRACTIONS:
            t = re.sub(pat, rep, t, flags=re.ASCII)
        out = []
        for s in re.split(r"[.!?]+", t):
            toks = [re.sub(r"[^a-z/-]", "", w) for w in re.split(r"\s+", s, flags=re.ASCII)]
            toks = [w for w in toks if w]
            if toks:
                out.append([self.lemmas.get(w, w) for w in toks])
        return out

    def simple(self, lemmas):
        best = None
        for n in range(1, self.max_n + 1):
            grams = [" ".join(lemmas[i:i + n]) for i in range(len(lemmas) - n + 1)]
            if grams:
                b = max(self.phrases.get(g, 0.0) for g in grams)
                best = b if best is None else max(best, b)
        if best is not None and best > 0:
            return best
        total = 0.0
        for lem in lemmas:
            cut = re.sub(r"[^a-z]", "", lem)
            total += self.words.get(self.lemmas.get(cut, cut), 0.0)
        return total / math.sqrt(len(lemmas))

    def senti(self, lemmas):
        scores = []
        for lem in lemmas:
            tag = self.tags.get(lem, "NN")
            c = "adjective" if tag.startswith("JJ") else "adverb" if tag.startswith("RB") else \
                "verb" if tag.startswith("VB") else "noun"
            if (lem, c) in self.senses:
                scores.append(self.senses[(lem, c)])
        return 5 * sum(scores) / math.sqrt(len(scores)) if scores else 0.0

    def sentic(self, lemmas):
        best = None
        for n in range(1, 4):
            pols = [self.concepts[g][0] for g in (" ".join(lemmas[i:i + n]) for i in range(len(lemmas) - n + 1))
                    if g in self.concepts and not pd.isna(self.concepts[g][0])]
            if pols:
                s = 5 * sum(pols) / len(pols)
                if best is None or abs(s) > abs(best):
                    best = s
        return best if best is not None else 0.0

    def score(self, text, fn):
        sents = self.sentences(text)
        return sum(fn(s) for s in sents) / math.sqrt(len(sents)) if sents else 0.0


@pytest.fixture(scope="module")
def scorer(sf001):
    return Scorer(pd.read_parquet(os.path.join(sf001, "lexicon_entries.parquet")))


def test_analysers_match_plain_python(spark, sf001, scorer):
    texts = pd.read_parquet(os.path.join(sf001, "opinion_texts.parquet"))
    got = {r.text_id: r for r in T._scores(spark, sf001, ["Simple", "SentiWordNet", "SenticNet", "TwoStep",
                                                          "Weighted"]).collect()}
    assert set(got) == set(texts.text_id)
    for _, row in texts.iterrows():
        text = None if pd.isna(row.text) else row.text
        a, b, c = (scorer.score(text, scorer.simple), scorer.score(text, scorer.senti),
                   scorer.score(text, scorer.sentic))
        g = got[row.text_id]
        assert g.Simple == pytest.approx(a, abs=1e-9), row.text_id
        assert g.SentiWordNet == pytest.approx(b, abs=1e-9), row.text_id
        assert g.SenticNet == pytest.approx(c, abs=1e-9), row.text_id
        two = (a + b) / 2 if math.copysign(1, a) * (a != 0) == math.copysign(1, b) * (b != 0) else a
        assert g.TwoStep == pytest.approx(two, abs=1e-9)
        assert g.Weighted == pytest.approx(0.7 * a + 0.3 * b, abs=1e-9)


def test_worked_examples(spark):
    # Made-up lexicon and texts for the test.
    lex = spark.createDataFrame(
        [(1, "word", "love", 3.0), (2, "word", "hate", -3.0), (3, "word", "spam", -2.0), (4, "word", "agree", 1.0),
         (5, "phrase", "nothing is impossible", 5.0), (6, "phrase", "couldn't agree more", 3.0),
         (7, "word", " Love ", 3.0)],
        "entry_id long, kind string, term string, weight double")
    lex = lex.selectExpr("*", "CAST(NULL AS STRING) AS lemma", "CAST(NULL AS STRING) AS pos",
                         "CAST(NULL AS INT) AS sense_no", "CAST(NULL AS DOUBLE) AS pos_score",
                         "CAST(NULL AS DOUBLE) AS neg_score", "CAST(NULL AS DOUBLE) AS pleasantness",
                         "CAST(NULL AS DOUBLE) AS attention", "CAST(NULL AS DOUBLE) AS sensitivity",
                         "CAST(NULL AS DOUBLE) AS aptitude", "CAST(NULL AS DOUBLE) AS polarity")
    texts = spark.createDataFrame([(1, "I love ham"), (2, "I hate spam"), (3, "Nothing is impossible"),
                                   (4, "I couldn't agree more with you"), (5, None), (6, "  ... !! "),
                                   (7, "I can't. Won't!")], "text_id long, text string")
    out = {r.text_id: r for r in S.text_scores(texts, S.Lexicons(lex), ["Simple"]).select(
        "text_id", "Simple", S.label("Simple").alias("label")).collect()}
    assert out[1].Simple == pytest.approx(1.7320508, abs=1e-6) and out[1].label == "SomewhatPositive"
    assert out[2].Simple == pytest.approx(-2.8867513, abs=1e-6) and out[2].label == "Negative"
    assert out[3].Simple == 5.0 and out[3].label == "VeryPositive"
    assert out[4].Simple == pytest.approx(0.3779645, abs=1e-6) and out[4].label == "Neutral"
    assert out[5].Simple == 0.0 and out[6].Simple == 0.0
    assert out[7].Simple == 0.0


def test_labels(spark):
    df = spark.createDataFrame([(0.5,), (2.5,), (-1.5,), (9.0,), (-4.5,)], "s double")
    assert [r[0] for r in df.select(S.label("s")).collect()] == [
        "Neutral", "SomewhatPositive", "Negative", "VeryPositive", "VeryNegative"]
