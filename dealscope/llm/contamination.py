"""Find passages of benchmark items in training texts with a positional inverted index.

Texts are indexed in blocks of a bounded size.  A block lists, for each of its
terms, the positions where it occurs, so a phrase is found without reading texts
again: take the positions of its rarest term, shift them to where the phrase would
begin, and keep those that the other terms confirm, rarest first.  With a slack, each
term may stand a few words off its place (proximity matches).

The index is spread over the cluster and stored once; the test phrases, a stated
query set, pass over it in blocks of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import stored
from .words import ALPHANUMERIC, text_pieces, words_of

BLOCK_BYTES = 2 << 20  # of text in a block of the index; a longer text is a block of its own
QUERY_BYTES = 16 << 20  # of benchmark text per pass over the index
PHRASE_WORDS = 13


def build_index(docs: DataFrame) -> DataFrame:
    """The index of docs (doc_id, text), one row per block.

    texts holds doc_id, first position and number of words of each text.  Positions
    count on from text to text with a gap of one, so no phrase spans two texts.
    terms (sorted 64-bit hashes), ends and positions are packed integers."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_pieces(batches, max_bytes=BLOCK_BYTES):
            words = words_of(texts, ALPHANUMERIC, lower=True)
            counts = words.counts()
            order = np.argsort(words.hash, kind="stable")
            hashes = words.hash[order]
            last = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], len(hashes) > 0)) if len(hashes) else order
            position = np.arange(len(order)) + words.text
            listed = pa.StructArray.from_arrays(
                [rows.column(0), pa.array(np.cumsum(counts) - counts + np.arange(len(texts))), pa.array(counts)],
                ["doc_id", "first", "n_words"])
            packed = (hashes[last], (last + 1).astype(np.uint32), position[order].astype(np.uint32))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), listed),
                 *(pa.array([x.tobytes()], pa.binary()) for x in packed)], ["texts", "terms", "ends", "positions"])

    index = docs.select("doc_id", "text").mapInArrow(
        indexed, f"texts array<struct<doc_id:{kind},first:long,n_words:long>>, terms binary, ends binary, positions binary")
    return stored(index.withColumn("block", F.monotonically_increasing_id()), "position-index")


@dataclass(frozen=True)
class Phrases:
    """Test phrases: terms[i, :] are the places in vocabulary of the words of phrase
    i, -1 past its end; item[i] is the place of its benchmark item."""

    vocabulary: np.ndarray
    terms: np.ndarray
    item: np.ndarray

    @staticmethod
    def of(texts: list[bytes], width: int = PHRASE_WORDS) -> Phrases:
        """All runs of `width` words of each text; a shorter text is one phrase."""
        words = words_of(texts, ALPHANUMERIC, lower=True)
        vocabulary, place = np.unique(words.hash, return_inverse=True)
        counts = words.counts()
        item = np.repeat(np.arange(len(texts)), np.where(counts > 0, np.maximum(counts - width + 1, 1), 0))
        within = np.arange(len(item)) - np.searchsorted(item, item)
        size = np.minimum(counts[item], width)
        at = ((np.cumsum(counts) - counts)[item] + within)[:, None] + np.arange(width)
        filled = np.arange(width) < size[:, None]
        terms = np.where(filled, place[np.where(filled, at, 0)] if len(place) else -1, -1)
        return Phrases(vocabulary, terms, item)


def find_phrases(phrases: Phrases, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray,
                 slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that occur in a block, and the positions where they begin."""
    nothing = np.empty(0, np.int64)
    if not len(terms) or not len(phrases.item):
        return nothing, nothing
    rank = np.minimum(np.searchsorted(terms, phrases.vocabulary), len(terms) - 1)
    known = terms[rank] == phrases.vocabulary
    present = phrases.terms >= 0
    alive = np.flatnonzero((known[phrases.terms] | ~present).all(1))
    if not len(alive):
        return nothing, nothing
    ends = ends.astype(np.int64)
    begins = np.append(0, ends[:-1])
    used = present[alive]
    ranks = np.where(used, rank[phrases.terms[alive]], 0)
    often = np.where(used, (ends - begins)[ranks], np.iinfo(np.int64).max)
    by_rarity = np.argsort(often, 1, kind="stable")

    postings = (np.repeat(np.arange(len(ends)), ends - begins) << 32) + positions
    rarest = by_rarity[:, 0]
    row = np.arange(len(alive))
    size = often[row, rarest]
    found = np.repeat(row, size)
    at = np.repeat(begins[ranks[row, rarest]] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    start = positions[at].astype(np.int64) - rarest[found]
    for k in range(1, by_rarity.shape[1]):
        offset = by_rarity[found, k]
        base = (ranks[found, offset] << 32) + np.maximum(start + offset - slack, 0)
        near = np.minimum(np.searchsorted(postings, base), len(postings) - 1)
        here = (postings[near] >= base) & (postings[near] <= base + 2 * slack)
        keep = (here | ~used[found, offset]) & (start >= 0)
        found, start = found[keep], start[keep]
    return alive[found], start


def find_items(index: DataFrame, items: DataFrame, width: int = PHRASE_WORDS, slack: int = 0) -> DataFrame:
    """Passages of texts that hold phrases of items (item_id, text).

    Returns block, text (its number in the block), doc_id, item_id, first_word and
    end_word of each passage; phrases of an item that touch are one passage.  Items
    without words match nothing.
    """
    items = items.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // QUERY_BYTES) or 1
    doc_kind, item_kind = (df.schema[name].dataType for df, name in ((index, "texts"), (items, "item_id")))
    schema = (f"block long, text long, doc_id {doc_kind.elementType['doc_id'].dataType.simpleString()}, "
              f"item_id {item_kind.simpleString()}, first_word long, end_word long")
    found = None
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()  # about QUERY_BYTES
        matches = index.select("block", "texts", "terms", "ends", "positions").mapInArrow(
            _matcher(Phrases.of([r.text.encode() for r in rows], width), [r.item_id for r in rows], width, slack), schema)
        found = matches if found is None else found.union(matches)
    return found


def _matcher(phrases: Phrases, item_ids: list, width: int, slack: int):
    lengths = (phrases.terms >= 0).sum(1)

    def matched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, texts = batch.column(0)[i].as_py(), batch.column(1)[i].values
                packed = [np.frombuffer(batch.column(k)[i].as_buffer(), kind) for k, kind in
                          ((2, np.uint64), (3, np.uint32), (4, np.uint32))]
                phrase, start = find_phrases(phrases, *packed, slack)
                if not len(phrase):
                    continue
                item, end = phrases.item[phrase], start + lengths[phrase]
                first = texts.field("first").to_numpy()
                text = np.searchsorted(first, start, "right") - 1
                order = np.lexsort((start, text, item))
                item, text, start, end = item[order], text[order], start[order], end[order]
                # Phrases of an item are equally long, so ends are in order as well.
                opens = np.ones(len(item), bool)
                opens[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (start[1:] > end[:-1])
                opens = np.flatnonzero(opens)
                closes = np.append(opens[1:], len(item)) - 1
                text = text[opens]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(opens), block)), pa.array(text), texts.field("doc_id").take(pa.array(text)),
                     pa.array([item_ids[k] for k in item[opens]], None if item_ids else pa.null()),
                     pa.array(start[opens] - first[text]), pa.array(end[closes] - first[text])],
                    ["block", "text", "doc_id", "item_id", "first_word", "end_word"])
    return matched


def contamination(docs: DataFrame, items: DataFrame, width: int = PHRASE_WORDS) -> DataFrame:
    """How much of each text of docs (doc_id, text) is made of benchmark phrases.

    Returns one row per row of docs: doc_id, n_words, n_hit (words inside any
    occurring phrase), items (sorted ids, as text) and contaminated: at least one
    word in twenty is hit.  Texts without words, or NULL, are clean.
    """
    index = build_index(docs)
    passages = stored(find_items(index, items, width), "benchmark-passages")
    before = Window.partitionBy("block", "text").orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("first_word", F.coalesce(F.max("end_word").over(before), F.lit(0)))
    hits = (passages.withColumn("new", F.greatest(F.lit(0), F.col("end_word") - reached)).groupBy("block", "text")
            .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    texts = index.select("block", F.posexplode("texts").alias("text", "its")).select(
        "block", F.col("text").cast("long").alias("text"), "its.doc_id", "its.n_words")
    hit = F.coalesce("n_hit", F.lit(0))
    return texts.join(hits, ["block", "text"], "left").select(
        "doc_id", "n_words", hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document with the benchmark items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
