"""Near-duplicate vectors: found by short binary codes, settled by their cosine.

Unit vectors are turned so that the signs of their coordinates keep as much of them as
possible (iterative quantisation).  The signs, cut into short pieces, are the keys of several
hash tables.  Vectors that share a key and a label are compared themselves, as matrices.
Equal vectors count as one with a weight, and a crowded key is cut into blocks
that meet pairwise in separate rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components
from .storage import stored
from .vectors import finite_vectors
from .words import mix

SAMPLE = 20_000  # vectors that the codes are learned from
AXES = 64  # most coordinates of a vector that one rotation keeps
TURNS = 30
MISSED = 0.01  # chance that no table finds a pair just above the threshold
BLOCK = 256  # vectors of one key in a row
SPREAD = 64  # blocks of a crowded key that one task compares with the others


def learn_rotation(vectors: np.ndarray, axes: int, seed: int) -> np.ndarray:
    """The projection of centred vectors whose signs lose least: principal axes, turned
    until the coordinates of all vectors lie as close to -1 and 1 as they can."""
    _, spread, principal = np.linalg.svd(vectors.T @ vectors)
    principal = principal[:axes][spread[:axes] > 1e-10 * spread[0]].T  # elsewhere signs are chance
    if not principal.shape[1]:
        return np.zeros((vectors.shape[1], 1))
    flat = vectors @ principal
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(flat.shape[1],) * 2))
    for _ in range(TURNS):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return principal @ turn


@dataclass(frozen=True)
class Codes:
    """Keys of vectors in several tables; each key is made of `bits` signs."""

    centre: np.ndarray
    axes: np.ndarray
    bits: int

    @classmethod
    def learn(cls, sample: np.ndarray, rows: int, cosine: float) -> Codes:
        """Keys get longer with the number of rows, so that a key of unrelated vectors
        holds about one, and tables more numerous, so that as few pairs are missed."""
        centre = sample.mean(axis=0)
        far = np.median(np.linalg.norm(sample - centre, axis=1))
        angle = 2 * math.asin(min(1.0, math.sqrt((1 - cosine) / 2) / max(far, 1e-9)))  # seen from the centre
        bits = max(4, math.ceil(math.log2(max(2, rows))))
        kept = (1 - min(angle, math.pi / 4) / math.pi) ** bits  # chance that a pair shares a key
        tables = math.ceil(math.log(MISSED) / math.log1p(-kept)) if kept < 1 else 1
        axes, width = [], 0
        while width < bits * tables:
            axes.append(learn_rotation(sample - centre, AXES, len(axes)))
            width += axes[-1].shape[1]
        return cls(centre, np.concatenate(axes, axis=1)[:, :bits * tables], bits)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One row for each vector, one column for each table."""
        signs = (vectors - self.centre) @ self.axes >= 0
        return signs.reshape(len(vectors), -1, self.bits) @ (1 << np.arange(self.bits))


def _unit(vectors: np.ndarray) -> np.ndarray:
    # The largest component becomes 1 first, so that no square is too large or small.
    vectors = vectors / np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows with a finite vector other than zero, and the unit vectors."""
    rows, vectors = finite_vectors(column, width)
    some = vectors.any(axis=1)
    return rows[some], _unit(vectors[some])


def _linked(a: tuple, b: tuple, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of two blocks are close enough, and found in no earlier table."""
    (table, codes_a, vectors_a), (_, codes_b, vectors_b) = a, b
    close = vectors_a @ vectors_b.T >= cosine
    rows, columns = np.nonzero(close)
    first = (codes_a[rows, :table] != codes_b[columns, :table]).all(axis=1)
    return rows[first], columns[first]


def _stars(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep rows connected that the links (a, b) among n rows connect."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            rows = np.flatnonzero(least != np.arange(n))
            return rows, least[rows]


def _keys(rows: DataFrame, codes: Codes) -> DataFrame:
    """key, table and class of every usable vector in every table; weight: its copies."""
    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            there, vectors = _usable(batch.column(2), len(codes.centre))
            found = codes.keys(vectors).astype(np.uint64)
            label, class_ = (batch.column(i).to_numpy()[there] for i in (0, 1))
            table = np.tile(np.arange(found.shape[1]), len(there))
            place = mix(label.view(np.uint64)).repeat(found.shape[1]) + table.astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(mix(found.ravel() ^ mix(place)).view(np.int64)), pa.array(table),
                                              pa.array(class_.repeat(found.shape[1]))], ["key", "table", "class"])

    rows = rows.select(F.xxhash64("label"), "class", "vector")
    return rows.mapInArrow(keyed, "key long, table long, class long").groupBy("key", "table", "class").agg(F.count("*").alias("weight"))


_BLOCKS = "key long, part long, parts long, classes binary, weights binary, codes binary, vectors binary"
_FOUND = "class long, other long, links long"  # a link to follow, or a number of links


def _packed(entries: DataFrame, codes: Codes) -> DataFrame:
    """Entries (key, part, parts, table, class, weight, vector) in order of key and part,
    as blocks: one row for each part."""
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(pieces: list[tuple]) -> tuple:
            key, part, parts = pieces[0][0]
            return key, part, parts, *(b"".join(p[i] for p in pieces) for i in range(1, 5))

        held = []
        for batch in batches:
            key, part, parts, table, class_, weight = (batch.column(i).to_numpy() for i in range(6))
            vectors = _usable(batch.column(6), len(codes.centre))[1]
            own = np.concatenate([table[:, None], codes.keys(vectors)], axis=1)
            bounds = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (part[1:] != part[:-1])))
            out = []
            for at, end in zip(bounds, np.append(bounds[1:], len(key))):
                piece = ((key[at], part[at], parts[at]), *(x[at:end].tobytes() for x in (class_, weight, own, vectors)))
                if held and held[0][0] != piece[0]:
                    out.append(block(held))
                    held = []
                held.append(piece)
            yield _batch(out, _BLOCKS)
        if held:
            yield _batch([block(held)], _BLOCKS)

    return entries.mapInArrow(packed, _BLOCKS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), {"long": pa.int64(), "binary": pa.binary()}[k])
                                       for c, k in zip(columns, kinds)], list(names))


def _compared(blocks: DataFrame, cosine: float) -> DataFrame:
    """Links within each block, or between two of them if a row has a second one."""
    two = "classes_b" in blocks.columns

    def read(row: dict, end: str) -> tuple:
        classes, weights = (np.frombuffer(row[c + end], np.int64) for c in ("classes", "weights"))
        codes = np.frombuffer(row["codes" + end], np.int64).reshape(len(classes), -1)
        vectors = np.frombuffer(row["vectors" + end]).reshape(len(classes), -1)
        return classes, weights, (int(codes[0, 0]), codes[:, 1:], vectors)

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                classes, weights, a = read(row, "")
                if two:
                    others, other_weights, b = read(row, "_b")
                    x, y = _linked(a, b, cosine)
                    classes, weights, y = np.append(classes, others), np.append(weights, other_weights), y + len(classes)
                else:
                    x, y = _linked(a, a, cosine)
                    x, y = x[x < y], y[x < y]
                if len(x):
                    links = np.bincount(x, weights[y], len(classes)) + np.bincount(y, weights[x], len(classes))
                    to = np.arange(len(classes))
                    rows, least = _stars(x, y, len(classes))
                    to[rows] = least
                    some = links > 0
                    out.append((classes[some], classes[to[some]], links[some].astype(np.int64)))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["class", "other", "links"])

    return blocks.mapInArrow(compared, _FOUND)


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """id, n_links and component_id (the least id that links reach) of every vector.

    vectors has id, label and vector.  Two of them are linked if their labels are equal and
    their cosine is at least `cosine`; every link found is a true one, and a link just
    at the threshold is missed with a chance of MISSED.  Rows without a label, and
    vectors that are NULL, zero or have a component that is NULL or not finite are linked
    with nothing.  Rows that share an id are told apart by their vectors only.
    """
    rows = vectors.select("id", "label", "vector", F.xxhash64("label", "vector").alias("class"))
    there = rows.where("label IS NOT NULL AND vector IS NOT NULL")
    codes = _learned(there, cosine)
    entries = stored(_keys(there, codes), "near-vectors")

    crowds = entries.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("parts"), F.count("*").alias("crowd")).where("crowd > 1")
    crowded = (entries.join(crowds, "key").withColumn("part", F.pmod("class", "parts"))
               .join(there.select("class", "vector").dropDuplicates(["class"]), "class")
               .select("key", "part", "parts", "table", "class", "weight", "vector"))
    blocks = stored(_packed(crowded.repartition("key", "part").sortWithinPartitions("key", "part"), codes), "near-vectors")
    of = F.floor(F.col("part") / SPREAD)
    several = blocks.where("parts > 1")
    left = several.withColumn("of", F.explode(F.sequence(of, F.floor((F.col("parts") - 1) / SPREAD))))
    right = several.select("key", of.alias("of"), *(F.col(c).alias(f"{c}_b") for c in ("part", "classes", "weights", "codes", "vectors")))
    found = stored(_compared(blocks, cosine).union(_compared(left.join(right, ["key", "of"]).where("part < part_b"), cosine)), "near-vectors")

    groups = connected_components(found.where("class <> other").select(F.col("class").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    first = rows.groupBy("class").agg(F.min("id").alias("first"))
    classes = (entries.where("table = 0").select("class", "weight").join(first, "class").join(links, "class", "left")
               .join(groups.toDF("class", "component"), "class", "left").withColumn("component", F.coalesce("component", "class")))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(least, "component").select(
        "class", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("id", "class").join(classes, "class", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _learned(rows: DataFrame, cosine: float) -> Codes:
    """Codes learned from about SAMPLE of the rows."""
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(1, width or 0)

    def unit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in _usable(batch.column(0), width)[1]], pa.binary())], ["vector"])

    some = rows.where(F.pmod("class", F.lit(-(-n // SAMPLE) or 1)) == 0).select("vector").limit(2 * SAMPLE)
    sample = np.frombuffer(b"".join(r.vector for r in some.mapInArrow(unit, "vector binary").collect())).reshape(-1, width)
    return Codes.learn(sample if len(sample) else np.ones((1, width)), n, cosine)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors; one of each group is kept."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return near_vectors(rows).select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
