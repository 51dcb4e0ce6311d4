"""Keep or drop texts by rules that vote, weighted by estimated accuracies.

Each rule looks at one measure of a text and votes good, bad or abstains.
Expectation-maximisation over the whole corpus estimates how often each rule
votes either way on good and on bad texts; the posterior probability that a text
is good then decides.  No labels are needed, and no single rule is fatal.

The corpus enters the estimation as counts of vote patterns (at most 3^rules
rows), so its cost does not depend on the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import stored
from .words import BLANK_SEPARATED, run_hashes, byte_codes, mix, text_pieces, window_hashes, words_of

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper", "n_marks", "n_echo_words")

# Where the estimation starts: the share of good texts, and how often a vote of a rule
# is bad on good and on bad texts.  This guess weighs as much as PRIOR_WEIGHT of the corpus.
GOOD_SHARE = 0.9
BAD_VOTES = (0.02, 0.3)
PRIOR_WEIGHT = 0.3


@dataclass(frozen=True)
class Rule:
    """Votes by SQL conditions over the measures; abstains where neither holds, as
    between the two bounds or where a text is too short to tell."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


# Symbols have two rules, so that a text of little else counts as worse than a table or code.
RULES = (
    Rule("repeated windows", "n_repeat_words > 0.2 * n_words", "n_words >= 50 and n_repeat_words < 0.05 * n_words"),
    Rule("repeated lines", "n_dup_lines > 2 and n_dup_lines > 0.3 * n_lines", "n_lines > 2 and n_dup_lines < 0.1 * n_lines"),
    Rule("echoed words", "n_echo_words > 0.1 * n_words", "n_words >= 50 and n_echo_words < 0.03 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("mostly symbols", "n_symbols > 0.3 * n_words", "n_symbols < 0.2 * n_words"),
    Rule("capitals", "n_upper > 0.3 * word_chars", "n_upper > 0 and n_upper < 0.1 * word_chars"),
    Rule("exclamations", "n_marks > 0.2 * n_words", "n_marks < 0.05 * n_words"),
    Rule("word length", "word_chars > 15 * n_words or word_chars < 2 * n_words",
         "word_chars > 3 * n_words and word_chars < 10 * n_words"),
    Rule("length", "n_words < 10", "n_words >= 50"),
)


def _sums(flags: np.ndarray, words) -> np.ndarray:
    """Number of set flags in each text's bytes."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[words.text_start[1:] - 1] - total[words.text_start[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """For each key whether it occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The measures of each text, whole."""
    words = words_of(texts, BLANK_SEPARATED, lower=False)
    data, n = words.data, len(texts)
    in_text = mix(words.text.astype(np.uint64) + np.uint64(1))

    window, of_text, first = window_hashes(words, 5)
    first = first[_repeated(window ^ mix(of_text.astype(np.uint64) + np.uint64(1)))]
    cover = np.zeros(len(words.hash) + 6, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + 5, -1)
    repeat = np.cumsum(cover)[: len(words.hash)] > 0

    breaks = np.flatnonzero(data == 10)
    start, end = breaks[:-1] + 1, breaks[1:]
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    line_text = np.searchsorted(words.text_start, start, "right") - 1
    line = run_hashes(byte_codes(data), start, end) ^ mix(line_text.astype(np.uint64) + np.uint64(1))
    distinct = np.bincount(line_text[np.unique(line, return_index=True)[1]], minlength=n)
    lines = np.bincount(line_text, minlength=n)

    echo = np.zeros(len(words.hash), bool)
    echo[1:] = (words.hash[1:] ^ in_text[1:]) == (words.hash[:-1] ^ in_text[:-1])
    symbols = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
    return {
        "n_words": words.counts(),
        "word_chars": _sums(BLANK_SEPARATED[data] & ((data & 0xC0) != 0x80), words),
        "n_symbols": _sums(symbols[data], words),
        "n_dup_lines": lines - distinct,
        "n_repeat_words": np.bincount(words.text[repeat], minlength=n),
        "n_lines": lines,
        "n_upper": _sums((data >= 65) & (data <= 90), words),
        "n_marks": _sums(data == 33, words),
        "n_echo_words": np.bincount(words.text[echo], minlength=n),
    }


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_pieces(batches):
        values = measure(texts)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), *(pa.array(values[m].astype(np.int64)) for m in MEASURES)], ["doc_id", *MEASURES])


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of every text of docs (doc_id, text, ...)."""
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_measured, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))


def estimate_votes(patterns: Sequence[Sequence[int]], counts: Sequence[int],
                   share: float = GOOD_SHARE, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the share of good texts and, for [good, bad] x rule, how often the rule
    votes bad on such texts when it votes.  Whether it abstains tells nothing.  The
    first guess stays in as a prior: it tells the two classes apart, and keeps rules
    that fire together from passing for the only sign of a bad text.
    """
    votes, weight = np.asarray(patterns, int), np.asarray(counts, float)
    bad, good = (votes == -1).astype(float), (votes == 1).astype(float)
    prior = PRIOR_WEIGHT * max(weight.sum(), 10.0)
    start = np.repeat(np.array(BAD_VOTES)[:, None], votes.shape[1], 1)
    chance, found = start, share
    for _ in range(rounds):
        for_bad, for_good = _vote_odds(chance)
        p = 1 / (1 + np.exp(-np.clip(bad @ for_bad + good @ for_good + _log_odds(found), -700, 700)))
        soft = np.stack([p, 1 - p]) * weight
        chance = (soft @ bad + prior * start) / (soft @ (bad + good) + prior)
        found = (soft[0].sum() + prior * share) / (weight.sum() + prior)
    return float(found), chance


def _log_odds(share: float) -> float:
    return float(np.log(share) - np.log(1 - share))


def _vote_odds(chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds for good that a bad and a good vote of each rule add."""
    return np.log(chance[0]) - np.log(chance[1]), np.log(1 - chance[0]) - np.log(1 - chance[1])


def judge(measured: DataFrame, rules: Sequence[Rule] = RULES, share: float = GOOD_SHARE) -> DataFrame:
    """measured with p_good, the posterior probability that a text is good.

    An empty table stays empty; a text without words gets the votes its measures
    allow (ratios to zero words abstain)."""
    names = [f"_vote{i}" for i in range(len(rules))]
    voted = measured.select("*", *(r.vote().alias(n) for r, n in zip(rules, names)))
    seen = voted.groupBy(*names).count().collect()  # at most 3^rules rows
    found, chance = estimate_votes([r[:-1] for r in seen] or [[0] * len(rules)], [r[-1] for r in seen] or [1], share)
    score = F.lit(_log_odds(found))
    for name, bad, good in zip(names, *(x.tolist() for x in _vote_odds(chance))):
        score = score + F.when(F.col(name) == 1, good).when(F.col(name) == -1, bad).otherwise(0.0)
    return voted.withColumn("p_good", 1 / (1 + F.exp(-score))).drop(*names)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document.

    A text fails outright with fewer than ten words or with more than a fifth of
    its words in repeated five-word windows; of the others, those stay that are
    more likely good than bad by the vote of all rules.  NULL texts have no words.
    """
    measured = stored(measure_texts(read_table(spark, folder, "documents")), "quality-measures")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (judge(measured).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("p_good") >= 0.5))
            .select("doc_id", *MEASURES[:5], "base_failed", "kept", "p_good"))
