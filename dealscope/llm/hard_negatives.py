"""Hard negatives for contrastive training: rows of another label that score nearly as
high against an anchor as its positives do.

Anchors meet all rows in blocks: both sides are packed into matrices, and each pair of
blocks is one matrix product.  Of such a pair only the rows that can still matter go
on: the best of the anchor's own label, then the best few inside each positive's score
window.  What remains is shuffled by anchor and sorted by falling score, and an
iterator reads it as a stream: a positive opens its window, and negatives that pass
while it is open are given out.  No anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .vectors import finite_vectors

BLOCK_BYTES = 4 << 20  # of vectors in a block of rows
BLOCK_ROWS = 8192
ANCHOR_BLOCK = 4096
SPREAD = 64  # blocks of rows that meet the same copy of a block of anchors
AT_ONCE = 256  # anchors in one matrix product
LARGEST = 1 << 24  # of a component as a whole number; sums of products then fit 64 bits
NOTHING = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Mining:
    """An anchor has its `positives` best rows of the same label.  For each of them the
    `negatives` best rows of other labels count that score low/100 to high/100 of it.
    Vectors are compared as whole numbers: each component times `scale`, rounded down."""

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95
    scale: int = 256


_BLOCK = "ids binary, labels binary, vectors binary, positives binary"


def _blocks(rows: DataFrame, like: Mining) -> DataFrame:
    """Rows (id, label, vector and, for anchors, the scores of their positives) packed in
    blocks, sorted by id within each."""
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            there, vectors = finite_vectors(batch.column(2))
            whole = np.clip(np.floor(vectors * like.scale), -LARGEST, LARGEST).astype(np.int32)
            ids, labels = (batch.column(i).to_numpy()[there] for i in (0, 1))
            positives = np.full((len(ids), like.positives), -1)  # no score lies in the window of -1
            if batch.num_columns > 3:
                for row, scores in enumerate(batch.column(3).take(pa.array(there)).to_pylist()):
                    positives[row, :len(scores)] = scores
            step = max(1, min(BLOCK_ROWS, BLOCK_BYTES // max(1, 4 * whole.shape[1])))
            order = np.argsort(ids, kind="stable")
            for at in range(0, len(order), step):
                some = order[at:at + step]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[some].tobytes()], pa.binary()) for x in (ids, labels, whole, positives)],
                    ["ids", "labels", "vectors", "positives"])

    return rows.mapInArrow(packed, _BLOCK)


def _meetings(rows: DataFrame, anchors: DataFrame, like: Mining) -> DataFrame:
    """Every block of rows beside every block of anchors.

    An equi-join: Spark broadcasts the anchors if they are few.  Else each block of rows
    is sent once for every place of anchors, and tasks share the anchors of a place."""
    places, parts = max(1, -(-anchors.count() // ANCHOR_BLOCK)), max(1, -(-rows.count() // SPREAD))
    packed = stored(_blocks(anchors.repartition(places, "id"), like), "hard-negatives")
    left = rows.select(F.explode(F.sequence(F.lit(0), F.lit(places - 1))).alias("place"),
                       F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias("part"), "ids", "labels", "vectors")
    right = packed.select(F.pmod(F.xxhash64("ids"), F.lit(places)).cast("int").alias("place"),
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                          *(F.col(c).alias(f"anchor_{c}") for c in packed.columns))
    return left.join(right, ["place", "part"]).drop("place", "part")


def _products(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """For some anchors at a time: their ids and positives, the ids of a block of rows, the
    scores of all pairs and whether labels are equal."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, labels, a_ids, a_labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "anchor_ids", "anchor_labels"))
            vectors = np.frombuffer(row["vectors"], np.int32).reshape(len(ids), -1)
            others = np.frombuffer(row["anchor_vectors"], np.int32).reshape(len(a_ids), -1)
            width = min(vectors.shape[1], others.shape[1])
            vectors, others = vectors[:, :width], others[:, :width]
            largest = max(1, width) * float(np.abs(vectors).max(initial=0)) * float(np.abs(others).max(initial=0))
            # Products of doubles are exact below 2^53; larger ones need whole numbers.
            kind = np.float64 if largest < 2**53 else np.int64
            vectors, others = vectors.astype(kind), others.astype(kind)
            positives = np.frombuffer(row["anchor_positives"], np.int64).reshape(len(a_ids), -1)
            for at in range(0, len(a_ids), AT_ONCE):
                some = slice(at, at + AT_ONCE)
                yield (a_ids[some], positives[some], ids, (others[some] @ vectors.T).astype(np.int64),
                       a_labels[some, None] == labels)


def _best(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the n best scores of each row, the earlier of equal ones first."""
    n = min(n, scores.shape[1])
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    least = np.partition(scores, -n, axis=1)[:, -n, None]
    above, ties = scores > least, (scores == least) & (least > NOTHING)
    ties &= np.cumsum(ties, axis=1) <= n - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | ties)


_SCORED = "anchor_id long, score long, id long"


def _scored(anchor: np.ndarray, score: np.ndarray, row: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(score), pa.array(row)], ["anchor_id", "score", "id"])


def _positives(meetings: DataFrame, like: Mining) -> DataFrame:
    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, _, ids, scores, alike in _products(batches):
            alike &= anchors[:, None] != ids
            a, r = _best(np.where(alike, scores, NOTHING), like.positives)
            yield _scored(anchors[a], scores[a, r], ids[r])

    ranked = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    return (meetings.mapInArrow(best, _SCORED).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= like.positives).drop("rank"))


def _candidates(meetings: DataFrame, like: Mining) -> DataFrame:
    """The best rows of other labels in each window, of every block."""
    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, positives, ids, scores, alike in _products(batches):
            scores[alike] = NOTHING
            taken = np.zeros(scores.shape, bool)
            for score in positives.T:
                low, high = -(-score * like.low // 100), score * like.high // 100
                inside = (scores >= low[:, None]) & (scores <= high[:, None])
                some = np.flatnonzero(inside.any(axis=1))
                a, r = _best(np.where(inside[some], scores[some], NOTHING), like.negatives)
                taken[some[a], r] = True
            a, r = np.nonzero(taken)
            yield _scored(anchors[a], scores[a, r], ids[r])

    return meetings.mapInArrow(best, _SCORED)


_MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def _streamed(rows: DataFrame, like: Mining) -> DataFrame:
    """Read positives and candidates sorted by anchor and falling score, as one stream."""
    def mined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, open_ = None, []
        for batch in batches:
            out = []
            for this, score, negative, row in zip(*(c.to_pylist() for c in batch.columns)):
                if this != anchor:
                    anchor, open_ = this, []
                if not negative:
                    open_.append([row, score, 0])
                    continue
                open_ = [w for w in open_ if w[2] < like.negatives and 100 * score >= like.low * w[1]]
                for window in open_:
                    if 100 * score <= like.high * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], row, window[1], score))
            columns = zip(*out) if out else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = [c.split()[0] for c in _MINED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    dealt = rows.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return dealt.mapInArrow(mined, _MINED)


def hard_negatives(vectors: DataFrame, is_anchor: Column, like: Mining = Mining()) -> DataFrame:
    """Negatives of every anchor and positive, ranked by falling score, ties by id.

    vectors has id and label (whole numbers) and vector; is_anchor says which of its rows
    are anchors.  Rows without id, label or vector, or with a component that is NULL or
    not finite, take no part.  Vectors of different lengths are compared as if the shorter
    one ended in zeros; components beyond LARGEST, once scaled, stay at that limit.  Of anchors that share an id, one counts; other rows that share
    one count each.
    """
    rows = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector",
                          F.coalesce(is_anchor, F.lit(False)).alias("anchor")).dropna(subset=["id", "label", "vector"])
    blocks = stored(_blocks(rows.select("id", "label", "vector"), like), "hard-negatives")
    anchors = stored(rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_"))
                     .select("id", "_.label", "_.vector"), "hard-negatives")
    positives = stored(_positives(_meetings(blocks, anchors, like), like), "hard-negatives")
    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("positives"))
    candidates = _candidates(_meetings(blocks, anchors.join(scores, "id"), like), like)
    return _streamed(positives.withColumn("negative", F.lit(False)).union(candidates.withColumn("negative", F.lit(True)))
                     .select("anchor_id", "score", "negative", "id"), like)
