"""Groups of near-duplicate texts: an exact join on the Jaccard similarity of word n-grams.

A text is its set of word n-grams (shingles).  Texts with equal sets form a class
and count once.  Candidate pairs come from parity sketches: the shingles of a set
are dealt to P parts by their hash, and each part is the XOR of its shingles'
codes.  One differing shingle changes one part, so the number of differing parts
never exceeds the symmetric difference.  Similar sets differ in at most D shingles,
where D follows from the threshold and the size band, so with more than D parts at
least one is equal: joining on (band, part, value) loses no pair.  Candidates are
verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components
from .storage import stored
from .words import BLANK_SEPARATED, mix, text_pieces, window_hashes, words_of

CELL = 16_384  # members of a family that one task compares with as many others
KEY_BITS = np.uint64(2**64 - 2**24)  # 40 bits tell keys apart; the others are 0, which shrinks a shuffle
BANDS = np.unique(np.ceil(1.5 ** np.arange(0, 90)).astype(np.float64))  # least size of each band


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within it, and their texts.  A
    text of fewer than `width` words is one shingle, one without words has none."""
    hashes, text, _ = window_hashes(words_of(texts, BLANK_SEPARATED, lower=True), width)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[first], text[first]


def set_classes(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and class (a hash of the whole set) of each of n texts."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0x5BD1E995)), dtype=np.uint64)])
    size = np.bincount(text, minlength=n)
    end = np.cumsum(size)
    return size, mix(total[end] - total[end - size] + size.astype(np.uint64)).view(np.int64)


@dataclass(frozen=True)
class Similarity:
    """Sets are linked if at least percent/100 of their union is shared."""

    width: int = 5
    percent: int = 80

    def parts(self, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each band how many parts a sketch has, and how many of them may be
        empty in both sets of a pair without their link being lost."""
        largest = BANDS[band + 1] - 1
        differ = np.floor((100 - self.percent) / (100 + self.percent) * 2 * largest + 1e-9)
        empty = (differ + 1) * np.exp(-BANDS[band] / (differ + 1))
        spare = np.where(differ > 0, np.ceil(empty + 3 * np.sqrt(empty)), 0)
        return (differ + 1 + spare).astype(np.int64), spare.astype(np.int64)

    def linked(self, shared: int, size_a: int, size_b: int) -> bool:
        return 100 * shared >= self.percent * (size_a + size_b - shared)

    def keys(self, hashes: np.ndarray, text: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The join keys of each set, and the text of each key.

        A set is entered in its own band and in those above that a linked set may
        be in.  Empty parts are no keys, unless a set has more than the spare ones."""
        own = np.searchsorted(BANDS, size, "right") - 1
        keys, of = [], []
        reach, above = size * (100 / self.percent) + 1e-9, 0
        while True:
            band = own + above
            here = (size > 0) & (BANDS[band] <= np.where(above, reach, np.inf))
            if not here.any():
                return np.concatenate(keys or [np.empty(0, np.uint64)]), np.concatenate(of or [np.empty(0, np.int64)])
            parts, spare = self.parts(band)
            parts = np.where(here, parts, 0)
            first = np.cumsum(parts) - parts
            kept = here[text]
            shingle, its = hashes[kept], text[kept]
            slot = first[its] + ((shingle >> np.uint64(32)) * parts[its].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            sketch, filled = np.zeros(int(parts.sum()), np.uint64), np.zeros(int(parts.sum()), bool)
            np.bitwise_xor.at(sketch, slot, mix(shingle))
            filled[slot] = True
            owner = np.repeat(np.arange(len(size)), parts)
            empty = np.bincount(owner[~filled], minlength=len(size))
            used = filled | (empty > spare)[owner]
            place = (band[owner] << 40) + np.arange(len(owner)) - first[owner]
            keys.append(mix(sketch ^ mix(place.astype(np.uint64) + np.uint64(1)))[used])
            of.append(owner[used])
            above += 1


def _text_classes(docs: DataFrame, like: Similarity) -> DataFrame:
    """doc_id, n_shingles, class and sketch (parity bits) of every text."""
    def classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_pieces(batches):
            hashes, text = shingle_sets(texts, like.width)
            size, of = set_classes(hashes, text, len(texts))
            sketch = [bit_sketch(s) for s in np.split(hashes, np.cumsum(size)[:-1])]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(size), pa.array(of), pa.array(sketch, pa.binary())],
                                             ["doc_id", "n_shingles", "class", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(classes, f"doc_id {kind}, n_shingles long, class long, sketch binary")


def _sketch_keys(docs: DataFrame, like: Similarity) -> DataFrame:
    """key and class of every sketch part of every text."""
    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_pieces(batches):
            hashes, text = shingle_sets(texts, like.width)
            size, of = set_classes(hashes, text, len(texts))
            once = np.zeros(len(size), bool)  # equal sets of a piece give their keys once
            once[np.unique(of, return_index=True)[1]] = True
            key, owner = like.keys(hashes, text, np.where(once, size, 0))
            yield pa.RecordBatch.from_arrays([pa.array((key & KEY_BITS).view(np.int64)), pa.array(of[owner])], ["key", "class"])

    return docs.select("text").mapInArrow(keys, "key long, class long")


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Parities of a set: each shingle flips the bit of its hash.  There is at least
    one bit for a shingle, and always a power of two of them."""
    bits = 64
    while bits < len(shingles):
        bits *= 2
    flipped = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flipped.astype(bool), bitorder="little").tobytes()


def bits_apart(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ; the longer one is folded to the length of
    the other.  The sets differ in at least as many shingles."""
    short, long = (np.frombuffer(x, np.uint64) for x in sorted((a, b), key=len))
    while len(long) > len(short):
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(short ^ long).sum())


def _near(pairs: DataFrame, sketches: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) that their sketches don't rule out: two sketches differ in no
    more bits than the sets in shingles."""
    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.fromiter(map(bits_apart, batch.column(2).to_pylist(), batch.column(3).to_pylist()), np.int64, batch.num_rows)
            both = batch.column(4).to_numpy()
            keep = (100 + like.percent) * apart <= (100 - like.percent) * both
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))

    a, b = (sketches.select(F.col("class").alias(x), F.col("size").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "sketch_a", "sketch_b", F.col("size_a") + F.col("size_b"))
    return both.mapInArrow(near, "a long, b long")


def _sets(texts: DataFrame, like: Similarity) -> DataFrame:
    """class and shingles (sorted 64-bit hashes) of every text that is of its class."""
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_pieces(batches):
            hashes, text = shingle_sets(texts, like.width)
            size, of = set_classes(hashes, text, len(texts))
            packed = [s.tobytes() for s in np.split(hashes, np.cumsum(size)[:-1])]
            own = pa.array(rows.column(0).to_numpy() == of)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(packed, pa.binary())], ["class", "shingles"]).filter(own)

    return texts.select("class", "text").mapInArrow(sets, "class long, shingles binary")


def _linked(pairs: DataFrame, docs: DataFrame, first: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    first has the doc_id of a text of each class.  Sets are large, so only those of
    these pairs are made."""
    def verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(i) for i in (2, 3))
            keep = []
            for x, y in zip(left, right):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(like.linked(shared, len(x), len(y)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs, "near-duplicates")
    wanted = first.join(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "class", "left_semi")
    sets = stored(_sets(docs.join(wanted, "doc_id"), like).dropDuplicates(["class"]), "near-duplicates")
    a, b = (sets.select(F.col("class").alias(x), F.col("shingles").alias(f"shingles_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "shingles_a", "shingles_b").mapInArrow(verified, "a long, b long")


def _across(placed: DataFrame, sketches: DataFrame, like: Similarity) -> DataFrame:
    """Pairs (a, b) from different components of a family whose sketches are near enough.

    placed has class, family and component.  Members outside the largest component meet
    all members.  A large family is dealt to a grid of cells, rows of the former by columns
    of the latter; most families are one cell, to which each sketch is sent once."""
    def shares(n: Column) -> Column:
        return F.ceil(n / CELL)

    sizes = placed.groupBy("family", "component").agg(F.count("*").alias("n"))
    sizes = (sizes.groupBy("family").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main")).where("n > main.n")
             .select("family", shares(F.col("n") - F.col("main.n")).alias("rows"), shares(F.col("n")).alias("columns"),
                     F.col("main.component").alias("main")))
    members = (placed.join(sizes, "family").withColumn("outside", F.col("component") != F.col("main"))
               .withColumn("own_row", F.pmod("class", "rows")).withColumn("own_column", F.pmod("class", "columns")))
    cells = F.explode(F.expr("""array_union(
        transform(sequence(0, rows - 1), r -> struct(r AS row, own_column AS column)),
        IF(outside, transform(sequence(0, columns - 1), c -> struct(own_row AS row, c AS column)), array()))"""))
    dealt = members.join(sketches, "class").withColumn("cell", cells).select(
        "family", "cell.row", "cell.column", "class", "component", "size", "sketch",
        (F.col("outside") & (F.col("own_row") == F.col("cell.row"))).alias("left"),
        (F.col("own_column") == F.col("cell.column")).alias("right"))

    cell = ["family", "row", "column"]

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _runs(batches, cell):
            a, b = near_sketches(members, like)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return dealt.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(near, "a long, b long").distinct()


def _runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal keys (whole numbers) in sorted batches."""
    rest = []
    for batch in batches:
        table = pa.Table.from_batches([*rest, batch])
        differ = np.any([np.diff(table.column(k).to_numpy()) != 0 for k in keys], axis=0)
        bounds = [0, *(np.flatnonzero(differ) + 1).tolist()]
        for a, b in zip(bounds, bounds[1:]):
            yield table.slice(a, b - a)
        rest = table.slice(bounds[-1]).to_batches()
    if rest:
        yield pa.Table.from_batches(rest)


def near_sketches(members: pa.Table, like: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a class marked left and one marked right, of different components, that
    their sketches don't rule out."""
    names, component, size, left, right = (members.column(c).to_numpy() for c in ("class", "component", "size", "left", "right"))
    sketches = members.column("sketch").to_pylist()
    length = np.fromiter(map(len, sketches), np.int64, len(sketches))

    def marked(mark: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        alike = [np.flatnonzero(mark & (length == n)) for n in np.unique(length[mark])]
        return [(at, np.frombuffer(b"".join([sketches[i] for i in at]), np.uint64).reshape(len(at), -1)) for at in alike]

    def folded(bits: np.ndarray, width: int) -> np.ndarray:
        while bits.shape[1] > width:
            bits = bits[:, :bits.shape[1] // 2] ^ bits[:, bits.shape[1] // 2:]
        return bits

    # Linked sets differ in size by no more than this power of two, and so do their sketches.
    reach = 2 ** int(np.ceil(np.log2(100 / like.percent)))
    a, b = [names[:0]], [names[:0]]
    others = marked(right)
    for x, bits_x in marked(left):
        for y, bits_y in others:
            short, long = sorted((bits_x.shape[1], bits_y.shape[1]))
            if long > reach * short:
                continue
            against = folded(bits_y, short)
            for i, sketch in zip(x, folded(bits_x, short)):
                apart = np.bitwise_count(against ^ sketch).sum(axis=1, dtype=np.int64)
                may = (100 + like.percent) * apart <= (100 - like.percent) * (size[i] + size[y])
                found = y[may & (component[y] != component[i])]
                a.append(np.repeat(names[i], len(found)))
                b.append(names[found])
    return np.concatenate(a), np.concatenate(b)


def _shared_keys(docs: DataFrame, like: Similarity) -> DataFrame:
    """key, class and pivot of all keys of two or more classes.

    The pivot of a key is its class with the most neighbours in all keys.  Copies that
    were each edited elsewhere may be linked only by way of their original, and the
    original shares more keys with them than they do with each other.
    """
    same_key = Window.partitionBy("key")  # most keys have one class, so they are shuffled only once
    keys = _sketch_keys(docs, like).select("key", "class", F.min("class").over(same_key).alias("first"),
                                           F.max("class").over(same_key).alias("last"))
    entries = stored(keys.where("first < last").select("key", "class").distinct(), "near-duplicates")
    crowds = entries.groupBy("key").agg(F.count("*").alias("crowd"))
    central = entries.join(crowds, "key").groupBy("class").agg(F.sum("crowd").alias("neighbours"))
    pivots = entries.join(central, "class").groupBy("key").agg(F.max(F.struct("neighbours", "class")).alias("top"))
    return entries.join(pivots.select("key", F.col("top.class").alias("pivot")), "key")


def near_duplicate_groups(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles and component_id (the least doc_id that links reach).

    First every class is compared with the most central class of each key, which settles
    large groups in as many comparisons as they have members.  Classes that were compared
    with the same one are a family, and linked classes always have one in common.  So where
    a family is still in several components, members outside the largest one are compared
    with all others by their sketches, and no link is missed.
    Texts without words (or NULL) are linked with nothing.
    """
    docs = docs.select("doc_id", "text")
    members = stored(_text_classes(docs, like), "near-duplicates")
    entries = stored(_shared_keys(docs, like), "near-duplicates")
    first = members.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    sketches = stored(members.join(entries.select("class").distinct(), "class", "left_semi").dropDuplicates(["class"])
                      .select("class", F.col("n_shingles").alias("size"), "sketch"), "near-duplicates")

    stars = entries.where("class <> pivot").select(F.col("pivot").alias("a"), F.col("class").alias("b")).distinct()
    links = stored(_linked(_near(stars, sketches, like), docs, first, like), "near-duplicates")
    groups = connected_components(links)

    families = entries.select(F.col("pivot").alias("family"), "class").distinct()  # with the pivots, which have the key too
    placed = families.join(groups.toDF("class", "component"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    placed = stored(placed, "near-duplicates")
    more = stored(_linked(_across(placed, sketches, like), docs, first, like), "near-duplicates")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(more))

    of_class = first.join(groups.toDF("class", "component"), "class")
    least = of_class.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = of_class.join(least, "component").select("class", "component_id")
    alone = first.join(named, "class", "left").select("class", F.coalesce("component_id", "doc_id").alias("component_id"))
    return members.join(alone, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, 85 % shared."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), Similarity(width=4, percent=85))
