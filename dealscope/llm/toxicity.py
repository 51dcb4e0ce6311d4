"""Score texts for toxicity by the character n-grams of their words.

A text is read as passages of a few words.  The vectors of all character n-grams
of a passage are averaged and fed to a linear softmax; vectors and softmax are
trained together.  Words never seen in training still score by the n-grams they
share with known ones.  A text is as toxic as its worst passage, so a long text
can't hide a few abusive words.

Training runs in a task, on a bounded sample of labelled texts; scoring reads every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .words import ALPHANUMERIC, byte_codes, text_pieces, words_of

SIZES = (3, 4, 5)  # bytes in an n-gram; a word's ends count as one each
TABLE_BITS = 18
PASSAGE_WORDS = 16
PADDING = 50  # neutral n-grams added to each passage, so that a single odd word is no passage
SAMPLE_TEXTS = (2_100, 700)  # clean and toxic texts in the training sample, at most
SAMPLE_TEXT_BYTES = 1 << 17  # longer texts are not sampled for training


@dataclass(frozen=True)
class Passages:
    """N-gram ids of a list of texts: ids[start[i]:start[i + 1]] are those of
    passage i, which lies in text text[i].  No passage is without n-grams."""

    ids: np.ndarray
    start: np.ndarray
    text: np.ndarray


def passages_of(texts: list[bytes]) -> Passages:
    words = words_of(texts, ALPHANUMERIC, lower=True)
    if not len(words.start):
        return Passages(np.empty(0, np.int32), np.zeros(1, np.int64), np.empty(0, np.int64))
    inside = ALPHANUMERIC[words.data]
    codes = byte_codes(np.where(inside, words.data, 32))
    outside = np.concatenate([[0], np.cumsum(~inside)])

    within = np.arange(len(words.text)) - np.searchsorted(words.text, words.text)
    opens = np.flatnonzero(within % PASSAGE_WORDS == 0)
    bounds = np.append(words.start[opens] - 1, len(words.data))

    found, places = [], []
    rolled = codes
    for n in range(2, max(SIZES) + 1):
        rolled = rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:]
        if n in SIZES:  # all bytes between the first and the last are in one word
            at = np.flatnonzero(outside[n - 1:-1] == outside[1:len(outside) - n + 1])
            spread = (rolled[at] ^ (rolled[at] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            found.append((spread >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
            places.append(at)
    at = np.concatenate(places)
    order = np.argsort(at, kind="stable")
    start = np.searchsorted(at[order], bounds)
    kept = np.diff(start) > 0
    return Passages(np.concatenate(found)[order], np.append(start[:-1][kept], start[-1]), words.text[opens][kept])


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram adds to the log odds of a passage, and their base."""

    weights: np.ndarray
    base: float

    def odds(self, passages: Passages) -> np.ndarray:
        if not len(passages.text):
            return np.empty(0)
        total = np.add.reduceat(self.weights[passages.ids], passages.start[:-1], dtype=np.float64)
        return total / (np.diff(passages.start) + PADDING) + self.base

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic; a text without words has the base rate."""
        return _sigmoid(self.worst(texts))

    def worst(self, texts: list[bytes]) -> np.ndarray:
        passages = passages_of(texts)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, passages.text, self.odds(passages))
        return np.where(np.isfinite(worst), worst, self.base)

    def moved(self, odds: float) -> ToxicityModel:
        return ToxicityModel(self.weights, self.base - odds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train(texts: list[bytes], toxic: np.ndarray, width: int = 8, rounds: int = 3, epochs: int = 2,
          rate: float = 0.5, seed: int = 7) -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0.

    Labels are for texts, not passages.  At first all passages of a toxic text
    count as toxic; after each round only those still do that score above nearly
    all passages of clean texts.  Every fifth text is kept aside to place the
    boundary where it separates texts not trained on best.
    """
    toxic = np.asarray(toxic, bool)
    aside = np.arange(len(texts)) % 5 == 4
    if aside.any() and not (toxic[aside].all() or not toxic[aside].any()):
        model = _train([t for t, a in zip(texts, aside) if not a], toxic[~aside], width, rounds, epochs, rate, seed)
        return model.moved(_boundary(model.worst([t for t, a in zip(texts, aside) if a]), toxic[aside]))
    return _train(texts, toxic, width, rounds, epochs, rate, seed)


def _boundary(odds: np.ndarray, toxic: np.ndarray) -> float:
    """The log odds that split toxic from clean with the fewest errors, in the
    part of the range where that is so which lies next to the toxic texts."""
    order = np.argsort(odds)
    below = np.append(0, np.cumsum(toxic[order]))  # toxic texts wrongly below the cut
    above = np.append(0, np.cumsum(~toxic[order]))
    errors = below + above[-1] - above
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[odds[order[0]] - 1], odds[order], [odds[order[-1]] + 1]])
    return float(0.2 * edges[best[0]] + 0.8 * edges[best[-1] + 1])


def _all_passages(texts: list[bytes]) -> Passages:
    """As passages_of, with the memory for working on 100 texts at a time."""
    parts, ids, known = [passages_of(texts[i:i + 100]) for i in range(0, len(texts), 100)], 0, []
    for part in parts:
        known.append(part.start[:-1] + ids)
        ids += len(part.ids)
    return Passages(np.concatenate([p.ids for p in parts]), np.concatenate([*known, [ids]]),
                    np.concatenate([p.text + 100 * i for i, p in enumerate(parts)])) if parts else passages_of([])


def _train(texts: list[bytes], toxic: np.ndarray, width: int, rounds: int, epochs: int, rate: float,
           seed: int) -> ToxicityModel:
    passages = _all_passages(texts)
    if not len(passages.text) or toxic.all() or not toxic.any():
        rate = (toxic.sum() + 0.5) / (len(toxic) + 2)  # without labels, texts pass for clean
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), float(np.log(rate / (1 - rate))))
    rng = np.random.default_rng(seed)
    vectors = np.zeros((1 << TABLE_BITS, width), np.float32)  # unknown n-grams stay neutral
    softmax = rng.normal(0, 1, (width, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares = [np.full((1 << TABLE_BITS, 1), 1e-8, np.float32), np.full_like(softmax, 1e-8), np.full_like(bias, 1e-8)]
    labels = toxic[passages.text]
    counts = np.diff(passages.start)
    model = None
    for turn in range(rounds):
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for batch in np.array_split(order, max(1, len(order) // 256)):
                size = counts[batch]
                first = np.cumsum(size) - size
                ids = passages.ids[np.repeat(passages.start[batch] - first, size) + np.arange(size.sum())]
                mean = np.add.reduceat(vectors[ids], first) / (size[:, None] + PADDING)
                logits = mean @ softmax + bias
                chance = np.exp(logits - logits.max(1, keepdims=True))
                chance /= chance.sum(1, keepdims=True)
                wrong = (chance - np.stack([~labels[batch], labels[batch]], 1)).astype(np.float32) / len(batch)
                # Each step is scaled by the root of past squared gradients (Adagrad).
                back = np.repeat(wrong @ softmax.T / (size[:, None] + PADDING), size, 0)
                seen, place = np.unique(ids, return_inverse=True)
                pull = np.stack([np.bincount(place, back[:, k], len(seen)) for k in range(width)], 1).astype(np.float32)
                squares[0][seen] += (pull ** 2).mean(1, keepdims=True)
                vectors[seen] -= rate * pull / np.sqrt(squares[0][seen])
                for value, slope, past in ((softmax, mean.T @ wrong, squares[1]), (bias, wrong.sum(0), squares[2])):
                    past += slope ** 2
                    value -= 0.1 * rate * slope / np.sqrt(past)
        side = softmax[:, 1] - softmax[:, 0]
        model = ToxicityModel((vectors @ side).astype(np.float32), float(bias[1] - bias[0]))
        odds, clean = model.odds(passages), ~toxic[passages.text]
        labels = ~clean & (odds > np.quantile(odds[clean], 0.999)) if clean.any() else ~clean
    return model


def training_sample(docs: DataFrame, labels: DataFrame, sizes: tuple[int, int] = SAMPLE_TEXTS) -> DataFrame:
    """text and toxic of up to sizes[c] labelled texts of each class c, chosen by a hash
    of their ids.  Rows without a label, an id or a text are left out."""
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    classes = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sizes[c]) for c in (0, 1)]
    chosen = F.broadcast(classes[0].unionByName(classes[1]))  # at most sum(sizes) rows
    return (docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
            .join(chosen, "doc_id").select("text", "toxic"))


def fit(docs: DataFrame, labels: DataFrame, sizes: tuple[int, int] = SAMPLE_TEXTS) -> ToxicityModel:
    """Train on a bounded sample of the labelled texts.  One task does it, so that the
    program that calls this holds neither the texts nor what training needs."""
    def trained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for b in batches for row in zip(b.column(0).cast(pa.binary()).to_pylist(), b.column(1).to_pylist()))
        model = train([text for text, _ in rows], np.array([toxic for _, toxic in rows], int))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.base])], ["weights", "base"])

    models = training_sample(docs, labels, sizes).repartition(1).mapInArrow(trained, "weights binary, base double").collect()
    if not models:  # Spark may leave out a task without rows
        return train([], np.empty(0, int))
    return ToxicityModel(np.frombuffer(models[0].weights, np.float32), models[0].base)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs with score, the probability that the text is toxic.  A name `score`
    that docs has already is replaced."""
    columns = [c for c in docs.columns if c != "score"]
    rows = docs.select(*columns)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in text_pieces(batches):
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(model.score(texts))], [*columns, "score"])

    return rows.mapInArrow(scored, T.StructType([*rows.schema, T.StructField("score", T.DoubleType())]))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of the training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, read_table(spark, folder, "labels").where(~held_out))
    # Only the text reaches the model; the id is carried along.
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
