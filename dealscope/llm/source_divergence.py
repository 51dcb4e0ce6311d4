"""How far the sources of a language differ in their wording, and by which terms.

A term's share in a source depends only on how often it occurs there.  So two sources
are compared by counts, not term by term: the terms that a source has n times are a set
of bits, and ANDing such sets of two sources gives how many terms have each pair of
counts.  Terms that one or both sources lack follow by subtraction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import stored
from .words import LETTERS, text_pieces, words_of

LEAST_DOCS = 30  # documents of a language that a term must be in
SMOOTHING = 5  # added to every count
UNITS = 1_000_000_000  # shares are whole numbers of billionths
TOP_TERMS = 50  # reported for each source
FLUSH_BYTES = 32 << 20  # of text counted together in a task before it is sent


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """data[start:end] of each run as a string."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    inside = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - start, end - start)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[inside])).cast(pa.string())


def _counted(group: np.ndarray, texts: list[bytes]) -> pa.Table:
    """How often each term occurs in each group of texts, and in how many of them."""
    words = words_of(texts, LETTERS, lower=True)
    order = np.lexsort((words.text, words.hash, group[words.text]))
    term, text, its = words.hash[order], words.text[order], group[words.text[order]]
    new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (its[1:] != its[:-1]))[:len(order)])
    new_text = np.append(True, (term[1:] != term[:-1]) | (text[1:] != text[:-1]))[:len(order)]
    return pa.table({
        "group": its[new], "term": _strings(words.data, words.start[order[new]], words.end[order[new]]),
        "n": np.diff(np.append(new, len(order))), "docs": np.add.reduceat(new_text.astype(np.int64), new) if len(new) else new})


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (texts with it) of every term."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            sums = pa.concat_tables(held).group_by(["group", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
            names = pa.array(list(groups), pa.struct([("lang", pa.string()), ("source", pa.string())]))
            its = names.take(sums["group"].combine_chunks())
            yield from pa.table({"lang": its.field("lang"), "source": its.field("source"), "term": sums["term"],
                                 "n": sums["n_sum"], "docs": sums["docs_sum"]}).to_batches(10_000)

        held, size, groups = [], 0, {}
        for rows, texts in text_pieces(batches):
            pairs = zip(rows.column(0).to_pylist(), rows.column(1).to_pylist())
            group = np.array([groups.setdefault(pair, len(groups)) for pair in pairs])
            held.append(_counted(group, texts))
            size += sum(map(len, texts))
            if size >= FLUSH_BYTES:
                yield from flush()
                held, size = [], 0
        if held:
            yield from flush()

    return (docs.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(n: Column | int, total: str) -> Column:
    """Smoothed share of a term with n occurrences among total ones, in billionths.
    Decimals keep the product exact; `div` rounds down."""
    return F.call_function("div", F.lit(UNITS).cast("decimal(10,0)") * (F.lit(n) + SMOOTHING).cast("decimal(20,0)"),
                           F.col(total).cast("decimal(20,0)")) + 1


def _numbered(terms: DataFrame) -> DataFrame:
    """terms with word and bit, the place of each in 64-bit sets.

    Terms of similar frequency share a word, as they share counts.  The more frequent
    they are, the fewer counts coincide, and the fewer terms a word gets."""
    band = F.floor(F.log2(F.col("docs"))).cast("int")
    terms = terms.withColumn("band", band).withColumn("width", F.greatest(F.lit(1), F.floor(F.lit(64) / F.pow(F.lit(2), F.greatest(F.lit(0), F.col("band") - 7)))).cast("int"))
    words = terms.groupBy("lang", "band", "width").agg(F.count("*").alias("size")).select(
        "lang", "band", F.ceil(F.col("size") / F.col("width")).alias("words"))
    placed = terms.join(words, ["lang", "band"]).withColumn(
        "place", F.xxhash64("lang", "band", F.pmod(F.xxhash64("term"), F.col("words"))))
    at = F.row_number().over(Window.partitionBy("place").orderBy("lang", "band", "term")) - 1
    return (placed.withColumn("at", at)
            .withColumn("word", F.struct("place", F.floor(F.col("at") / F.col("width")).alias("part")))
            .withColumn("bit", F.expr("shiftleft(1L, at % width)"))
            .drop("band", "width", "words", "place", "at"))


def _pairs(levels: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value: the summed differences of all shares.

    levels: lang, source, word, share and bits, for every count a source has in a word;
    sources: lang, source, rest (the share of a term it lacks) and terms (of the language).
    With x and y the shares in both sources and x0, y0 those of missing terms, the sum
    of |x-y| over all terms is |x0-y0| for each, corrected for terms that one source has,
    and again for terms that both have."""
    def apart(a: str, b: str) -> Column:
        return F.abs(F.col(a) - F.col(b))

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("lang", *(F.col(c).alias(f"{c}_{name}") for c in df.columns if c not in ("lang", "word")),
                         *(["word"] if "word" in df.columns else []))

    pairs = side(sources, "x").join(side(sources, "y"), "lang").where("source_x <> source_y")
    own = levels.groupBy("lang", "source", "share").agg(F.sum(F.bit_count("bits")).alias("size"))
    one = (side(own, "x").join(pairs, ["lang", "source_x"]).groupBy("lang", "source_x", "source_y")
           .agg(F.sum(F.col("size_x") * (apart("share_x", "rest_y") - apart("rest_x", "rest_y"))).alias("one")))
    levels = levels.join(sources.select("lang", "source", "rest"), ["lang", "source"])
    both = (side(levels, "x").join(side(levels, "y"), ["lang", "word"])
            .where("source_x < source_y AND (bits_x & bits_y) <> 0")
            .groupBy("lang", "source_x", "source_y")
            .agg(F.sum(F.bit_count(F.col("bits_x").bitwiseAND(F.col("bits_y"))) * (
                apart("share_x", "share_y") - apart("share_x", "rest_y") - apart("rest_x", "share_y")
                + apart("rest_x", "rest_y"))).alias("both")))
    swapped = F.col("source_x").alias("source_y"), F.col("source_y").alias("source_x")
    keys = ["lang", "source_x", "source_y"]
    other = one.select("lang", *swapped, F.col("one").alias("other"))
    both = both.union(both.select("lang", swapped[1], swapped[0], "both"))
    value = F.col("terms_x") * apart("rest_x", "rest_y")
    for part in ("one", "other", "both"):
        value = value + F.coalesce(F.col(part), F.lit(0))
    return (pairs.join(one, keys, "left").join(other, keys, "left").join(both, keys, "left")
            .select("lang", F.col("source_x").alias("source"), F.col("source_y").alias("item"), value.alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For every source of a language: how far each other source is from it (part 'pair'),
    and the terms it uses most above the language's average (part 'term').

    docs has text, lang and source; NULLs in them count as ''.  A term counts in a language
    if at least `least_docs` of its documents have it.  Sources without any such term are
    compared as well.  Equal values are ranked by item."""
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(term_counts(docs), "source-terms")
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang")).where(F.col("docs") >= least_docs)
    terms = stored(_numbered(terms), "source-terms")
    found = stored(counts.select("lang", "source", "term", "n").join(terms, ["lang", "term"]), "source-terms")

    totals = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("n"))
    totals = totals.select("lang", "terms", (F.col("n") + SMOOTHING * F.col("terms")).alias("total_lang"))
    sums = found.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = (docs.select("lang", "source").distinct().join(totals, "lang", "left").join(sums, ["lang", "source"], "left")
               .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), "total_lang",
                       (F.coalesce("n", F.lit(0)) + SMOOTHING * F.col("terms")).alias("total")))
    sources = stored(sources.withColumn("rest", F.coalesce(_share(0, "total"), F.lit(0))), "source-terms")

    shares = found.join(sources.select("lang", "source", "total", "total_lang"), ["lang", "source"])
    levels = stored(shares.groupBy("lang", "source", "word", "n").agg(F.bit_or("bit").alias("bits"), F.first("total").alias("total"))
                    .select("lang", "source", "word", _share(F.col("n"), "total").alias("share"), "bits"), "source-levels")
    own = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                        (_share(F.col("n"), "total") - _share(F.col("n_lang"), "total_lang")).alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    pairs = _pairs(levels, sources.select("lang", "source", "rest", "terms"))
    return (own.withColumn("rank", rank).where(F.col("rank") <= top_terms)
            .unionByName(pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank)))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(read_table(spark, folder, "documents"))
