"""Remove long passages that occur earlier in a corpus, byte by byte.

A byte goes if it lies in a string of LENGTH bytes that also starts earlier: in a text
with a smaller id, or further up in the same text.  The first occurrence stays.

Comparing all strings of a corpus would need one giant suffix array.  Instead, every
string is assigned to the least hash of its KEY-byte substrings.  Neighbouring strings
mostly share it and form a region; equal strings always do.  So regions need comparing
only with others of the same key, and where a region as a whole occurred before, it is
settled.  The rest, mostly ends of repeated passages, is cut down to what comes twice
and suffix-sorted in bins of a bounded size.  Keys with more regions than fit a bin take another exact way: the
earliest start of each string is found by a grouped minimum.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .storage import stored
from .suffix_sort import suffix_array
from .words import byte_codes, inverse_powers, mix, powers, text_pieces

LENGTH = 100
KEY = 48
LONGEST = 256  # strings in a region; longer runs, in periodic text, are cut
BIN_BYTES = 1 << 18
SORTED_REGIONS = 16  # a key with more distinct regions isn't suffix-sorted


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([[np.uint64(0)], np.cumsum(byte_codes(data) * powers(len(data)), dtype=np.uint64)])


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end] from its prefix sums."""
    return mix((sums[end] - sums[start]) * inverse_powers(len(sums))[start] + (end - start).astype(np.uint64))


def regions_of(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The regions of each text: text, start and size in bytes, key, content (a hash
    of all its bytes) and loops: whether a string may occur twice within it."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(sizes + 1) - sizes - 1
    strings = np.maximum(sizes - LENGTH + 1, 0)
    if not strings.any():
        return {k: np.empty(0, np.int64) for k in ("text", "start", "size", "key", "content", "loops")}
    sums = _prefix_sums(data)
    short = mix((sums[KEY:] - sums[:-KEY]) * inverse_powers(len(sums) - KEY) + np.uint64(KEY))
    least, width = short, 1
    while 2 * width <= LENGTH - KEY + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = LENGTH - KEY + 1 - width
    least = np.minimum(least[:-rest], least[rest:]) if rest else least

    # Regions open where the least hash changes and where the strings of a text begin;
    # they close before the next one or with the last string of the text.
    its = np.flatnonzero(strings)
    opens = np.union1d(np.flatnonzero(least[1:] != least[:-1]) + 1, begin[its])
    text = np.searchsorted(begin, opens, "right") - 1
    last = np.minimum(np.append(opens[1:], len(least)), begin[text] + strings[text]) - 1
    inside = last >= opens
    opens, last, text = opens[inside], last[inside], text[inside]
    cuts = (last - opens) // LONGEST  # more regions that a long run is cut into
    row = np.repeat(np.arange(len(opens)), cuts + 1)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts + 1) - cuts - 1, cuts + 1)
    first, text = opens[row] + piece * LONGEST, text[row]
    last = np.minimum(last[row], first + LONGEST - 1)
    # A string comes twice in a region only if the least hash, at the very beginning of
    # a string, is still the least of the next one.
    again = np.append(0, np.cumsum(short[:len(least)] == least))
    loops = (again[last] > again[first]) | (cuts[row] > 0)
    end = last + LENGTH
    return {"text": text, "start": first - begin[text], "size": end - first, "key": least[first].view(np.int64),
            "content": _hashes(sums, first, end).view(np.int64), "loops": loops}


def _regions(docs: DataFrame) -> DataFrame:
    names = ["doc_id", "start", "size", "key", "content", "loops"]

    def regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_pieces(batches):
            found = regions_of(texts)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(found["text"])), pa.array(found["start"].astype(np.int64)),
                 pa.array(found["size"].astype(np.int32)), pa.array(found["key"]), pa.array(found["content"]),
                 pa.array(found["loops"].astype(bool))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        regions, f"doc_id {kind}, start long, size int, key long, content long, loops boolean")


def _region_texts(docs: DataFrame, regions: DataFrame) -> DataFrame:
    """regions (doc_id, start, size, key, crowd) with their bytes."""
    wanted = regions.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "key", "crowd")).alias("regions"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, its = batch.column(1)[i].as_py().encode(), batch.column(2)[i].values
                start, size = its.field("start").to_pylist(), its.field("size").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([i] * len(its))), its.field("start"), its.field("key"), its.field("crowd"),
                     pa.array([text[a:a + n] for a, n in zip(start, size)], pa.binary())],
                    ["doc_id", "start", "key", "crowd", "bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        cut, f"doc_id {kind}, start long, key long, crowd long, bytes binary")


def repeated_strings(texts: list[bytes]) -> np.ndarray:
    """Places in b"".join(texts) where a string of LENGTH bytes begins that lies in one
    text and also begins at an earlier place, by sorting all suffixes."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    joined = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    symbols = np.insert(joined, np.cumsum(sizes), 0)  # texts end in a symbol of their own
    order = suffix_array(symbols.tolist())
    text = np.repeat(np.arange(len(texts)), sizes + 1)
    inside = np.arange(len(symbols)) + LENGTH <= np.cumsum(sizes + 1)[text] - 1
    order = order[inside[order]]
    if not len(order):
        return order
    # Suffixes that share their first LENGTH bytes are neighbours now.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(symbols.astype(np.uint64) * powers(len(symbols)), dtype=np.uint64)])
    string = _hashes(sums, order, order + LENGTH)
    opens = np.flatnonzero(np.append(True, string[1:] != string[:-1]))
    first = np.repeat(np.minimum.reduceat(order, opens), np.diff(np.append(opens, len(order))))
    later = np.sort(order[order > first])
    return later - text[later]


def _runs(at: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive places of one text."""
    if not len(at):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    opens = np.append(True, (at[1:] != at[:-1] + 1) | (breaks[1:] != breaks[:-1]))
    opens = np.flatnonzero(opens)
    return opens, np.append(opens[1:], len(at)) - 1


def string_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and offset of every string of LENGTH bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    count, begin = np.maximum(sizes - LENGTH + 1, 0), np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), count)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = begin[text] + offset
    return _hashes(_prefix_sums(data), at, at + LENGTH), text, offset


def repeated_parts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of the parts of texts that occur earlier as well.

    Only strings that come twice can be in such a part, so the texts are cut down to
    those, and what is equal then is sorted once: all but the first go as a whole."""
    string, text, offset = string_hashes(texts)
    _, which, times = np.unique(string, return_inverse=True, return_counts=True)
    twice = times[which] > 1
    text, offset = text[twice], offset[twice]
    opens, closes = _runs(offset, text)
    text, start, end = text[opens], offset[opens], offset[closes] + LENGTH
    parts = [texts[t][a:b] for t, a, b in zip(text, start, end)]
    first: dict[bytes, int] = {}
    new = np.fromiter((first.setdefault(part, i) == i for i, part in enumerate(parts)), bool, len(parts))

    later = repeated_strings(list(first))
    ends = np.cumsum(np.fromiter(map(len, first), np.int64, len(first)))
    row = np.searchsorted(ends, later, "right")
    opens, closes = _runs(later, row)
    row = row[opens]
    its = np.flatnonzero(new)[row]
    shift = start[its] - (ends[row] - (end - start)[its])
    return (np.append(text[~new], text[its]), np.append(start[~new], later[opens] + shift),
            np.append(end[~new], later[closes] + shift + LENGTH))


def earlier_passages(docs: DataFrame) -> DataFrame:
    """doc_id, start and end of passages, which may overlap, whose bytes are to go."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = f"doc_id {kind}, start long, end long"
    regions = _regions(docs)
    keys = regions.groupBy("key").agg(F.count("*").alias("n"), F.max("loops").alias("loop")).where("n > 1 or loop")
    shared = stored(regions.join(keys.select("key"), "key"), "repeats")

    place = F.struct("doc_id", "start")
    firsts = shared.groupBy("key", "content").agg(F.min(F.struct("doc_id", "start", "size", "loops")).alias("first"))
    whole = (shared.join(firsts, ["key", "content"]).where(place > F.struct("first.doc_id", "first.start"))
             .select("doc_id", "start", (F.col("start") + F.col("size")).alias("end")))

    crowds = firsts.groupBy("key").agg(F.count("*").alias("crowd"), F.max("first.loops").alias("loop")).where("crowd > 1 or loop")
    partly = firsts.join(crowds, "key").select("first.doc_id", "first.start", "first.size", "key", "crowd")
    texts = stored(_region_texts(docs, partly), "repeats")

    few = texts.where(F.col("crowd") <= SORTED_REGIONS)
    bins = (few.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // BIN_BYTES + 1

    def sort_bin(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
        row, start, end = repeated_parts(table["bytes"].to_pylist())
        at = table["start"].to_numpy()[row]
        return pa.table({"doc_id": table["doc_id"].take(pa.array(row)), "start": at + start, "end": at + end})

    by_sorting = (few.select("doc_id", "start", "bytes", F.pmod(F.xxhash64("key"), F.lit(bins)).alias("bin"))
                  .repartition(bins // 4 + 1, "bin").groupBy("bin").applyInArrow(sort_bin, spans))

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, parts in text_pieces(batches, "bytes"):
            string, row, offset = string_hashes(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(string.view(np.int64)), rows.column(0).take(pa.array(row)),
                 pa.array(rows.column(1).to_numpy()[row] + offset)], ["string", "doc_id", "start"])

    many = (texts.where(F.col("crowd") > SORTED_REGIONS).select("doc_id", "start", "bytes")
            .mapInArrow(strings, f"string long, doc_id {kind}, start long"))
    earliest = many.groupBy("string").agg(F.min(place).alias("first"))
    by_minimum = many.join(earliest, "string").where(place > F.col("first")).select(
        "doc_id", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.union(by_sorting).union(by_minimum)


def without_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """docs with kept (the bytes that stay), n_removed and n_spans (runs removed).
    With as_text, kept is a string, without characters that lost some of their bytes.

    A NULL text counts as empty.  Texts shorter than LENGTH stay as they are.
    doc_id must tell rows apart; a row without one is left as it is."""
    passages = stored(earlier_passages(docs.where("doc_id is not null")), "repeats")
    by_text = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("_gone"))
    columns = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_pieces(batches):
            kept, removed, spans = [], [], []
            for text, its in zip(texts, rows.column(len(columns))):
                gone = np.zeros(len(text) + 1, np.int64)
                if its.is_valid:
                    np.add.at(gone, its.values.field("start").to_numpy(), 1)
                    np.add.at(gone, its.values.field("end").to_numpy(), -1)
                gone = np.cumsum(gone)[:-1] > 0
                left = np.frombuffer(text, np.uint8)[~gone].tobytes() if its.is_valid else text
                kept.append(left.decode("utf-8", "ignore") if as_text else left)
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.append(False, gone[:-1])).sum()) if its.is_valid else 0)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                [*columns, "kept", "n_removed", "n_spans"])

    joined = docs.select(*columns).join(by_text, "doc_id", "left").select(*columns, "_gone")
    schema = T.StructType([*docs.select(*columns).schema, T.StructField("kept", T.StringType() if as_text else T.BinaryType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])
    return joined.mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages of 100 bytes or more seen earlier."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
