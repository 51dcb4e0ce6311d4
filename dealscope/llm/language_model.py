"""Score texts with an interpolated modified Kneser-Ney bigram model.

Spark first counts the words of the training texts by their 64-bit hashes and numbers
them by their place in the sorted arrays; then it counts pairs of neighbouring words
as pairs of numbers.  Tasks send packed, compressed arrays, dealt by hash to shards of
a bounded size, so a very common word is no heavier than others.  Each shard becomes
files of sorted arrays in the shared folder; scoring tasks map those files into
memory and look pairs up by binary search, without moving any text.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import read_table
from .storage import stored
from .words import BLANK_SEPARATED, Words, mix, text_pieces, words_of

SHARD_BYTES = 16 << 20  # of training text per shard
FEWEST_SHARDS = 32
FLUSH_TOKENS = 2_000_000  # counted together in a task before they are sent
START, END = np.uint64(0x53746172742E2E2E), np.uint64(0x456E642E2E2E2E2E)  # around every text
WORD_BITS = np.uint64(40)  # of a word's number; the rest of a pair's key is for the word before
WORD_COLUMNS = ("follows", "total", "ones", "twos", "more")


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each token and the one before it: the words of every text, then an end."""
    counts = words.counts()
    last = np.cumsum(counts)
    tokens = np.insert(words.hash, last, END)
    before = np.insert(words.hash, last - counts, START)
    return tokens, before


def _shard(keys: np.ndarray, n: int) -> np.ndarray:
    """The shard of each key, dealt evenly."""
    return ((mix(keys) >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _pair_shard(before: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
    return _shard(mix(before.astype(np.uint64)) ^ word.astype(np.uint64), n)


def _pack(columns: list[np.ndarray]) -> bytes:
    """Columns of whole numbers, the first one sorted, in few bytes: the first is kept
    as steps, and bytes of the same weight lie together, so that zeros vanish."""
    table = np.stack([c.astype(np.uint64) for c in columns])
    table[0, 1:] -= table[0, :-1].copy()
    planes = table.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int, width: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size * width, codec="zstd", asbytes=True), np.uint8)
    table = planes.reshape(width, 8, size).transpose(0, 2, 1).copy().view(np.uint64)[..., 0]
    table[0] = np.cumsum(table[0], dtype=np.uint64)
    return table


_PACKED = "shard long, size long, data binary"


def _packed(shard: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each shard that has entries; they keep their order within it."""
    order = np.argsort(_narrow(shard), kind="stable")
    columns = [c[order] for c in columns]
    shards, first = np.unique(shard[order], return_index=True)
    size = np.diff(np.append(first, len(order)))
    data = [_pack([c[a:a + n] for c in columns]) for a, n in zip(first, size)]
    return pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), pa.array(size, pa.int64()), pa.array(data, pa.binary())],
                                      ["shard", "size", "data"])


def _unpacked(table: pa.Table, width: int) -> np.ndarray:
    """The columns of all rows of a shard, end to end."""
    return np.concatenate([_unpack(data, size, width) for size, data in zip(
        table["size"].to_pylist(), table["data"].to_pylist())], axis=1)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their values (one row per column)."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(values[..., order].astype(np.int64), first, axis=-1)


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def write_arrays(uri: str, columns: dict[str, np.ndarray]) -> None:
    """Write arrays to one file, which appears whole or not at all."""
    files, path = pyarrow.fs.FileSystem.from_uri(uri)
    files.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    table = pa.table(columns)
    with files.open_output_stream(part) as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)
    files.move(part, path)


def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """Arrays of a file: mapped into memory where the shared folder is mounted, else
    read from the store."""
    files, path = pyarrow.fs.FileSystem.from_uri(uri)
    local = isinstance(files, pyarrow.fs.LocalFileSystem)
    source = pa.memory_map(path) if local else pa.BufferReader(files.open_input_file(path).read_buffer())
    table = pa.ipc.open_file(source).read_all()
    return {name: table[name].chunk(0).to_numpy() for name in table.column_names}


def _discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 1, 2 and 3 or more, from how many counts are 1, 2, 3, 4."""
    if min(n[:3]) == 0:
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    found = np.array([i + 1 - (i + 2) * y * n[i + 1] / n[i] for i in range(3)])
    return np.append(0.0, np.clip(found, 0.05, np.arange(1, 4) - 0.05))


class WordNumbers:
    """The distinct words of the training texts, numbered shard by shard in the order
    of their hashes; what is known of each word lies at its place in the shard."""

    def __init__(self, folder: str, sizes: np.ndarray):
        self.folder, self.first = folder, np.append(0, np.cumsum(sizes))  # number of each shard's first word
        self._open: dict = {}

    def _arrays(self, table: str, shard: int) -> dict[str, np.ndarray]:
        if (table, shard) not in self._open:
            self._open[table, shard] = read_arrays(f"{self.folder}/{table}/{shard}.arrow")
        return self._open[table, shard]

    def shard(self, numbers: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, numbers, "right") - 1

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words, -1 for unknown ones."""
        numbers = np.full(len(hashes), -1, np.int64)
        for shard, at in _by_shard(_shard(hashes, len(self.first) - 1)):
            if self.first[shard + 1] > self.first[shard]:
                place, known = _places(self._arrays("words", shard)["key"], hashes[at])
                numbers[at[known]] = self.first[shard] + place[known]
        return numbers

    def ranked(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct words' numbers in ascending order, and the places there of the
        words before and of the tokens.  Pairs in this order are found fast."""
        both, at = np.unique(np.concatenate([before, tokens]), return_inverse=True)
        numbers = self.of(both)
        order = np.argsort(numbers)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        at = rank[at]
        return numbers[order], at[:len(before)], at[len(before):]

    def known(self, numbers: np.ndarray, table: str, columns: Iterable[str]) -> list[np.ndarray]:
        """Columns of `table` for numbered words, 0 for unknown ones."""
        found = [np.zeros(len(numbers), np.int64) for _ in columns]
        there = np.flatnonzero(numbers >= 0)
        for shard, at in _by_shard(self.shard(numbers[there])):
            arrays, at = self._arrays(table, shard), there[at]
            for out, name in zip(found, columns):
                out[at] = arrays[name][numbers[at] - self.first[shard]]
        return found


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of its entries."""
    order = np.argsort(_narrow(shard), kind="stable")
    shards, first = np.unique(shard[order], return_index=True)
    yield from zip(shards.tolist(), np.split(order, first[1:]))


def _places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is in sorted keys (not empty), and whether it is there."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


@dataclass
class BigramModel:
    """A trained model; its arrays stay in files under `folder`."""

    folder: str
    words: WordNumbers
    pair_sizes: np.ndarray  # distinct pairs of each shard
    tokens: int = 0  # training tokens
    types: int = 0  # distinct ones
    pair_types: int = 0
    pair_discount: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discount: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_rest: float = 1.0  # share of the lowest order that goes to all words alike
    _open: dict = field(default_factory=dict, repr=False, compare=False)

    def _pair_counts(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """How often each pair of numbered words was seen."""
        found = np.zeros(len(word), np.int64)
        there = np.flatnonzero((before >= 0) & (word >= 0))
        for shard, at in _by_shard(_pair_shard(before[there], word[there], len(self.pair_sizes))):
            if not self.pair_sizes[shard]:
                continue
            if shard not in self._open:
                self._open[shard] = [read_arrays(f"{self.folder}/{t}/{shard}.arrow") for t in ("before", "pairs")]
            (first, pairs), at = self._open[shard], there[at]
            place, known = _places(first["word"], before[at])
            at, place = at[known], place[known]
            place, known = _places(pairs["key"], place.astype(np.uint64) << WORD_BITS | word[at].astype(np.uint64))
            found[at[known]] = pairs["count"][place[known]]
        return found

    def token_scores(self, tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Log10 probability of each token after the one before it."""
        numbers, context, own = self.words.ranked(before, tokens)
        # Lowest order: how many different words a word follows.
        follows, total, ones, twos, more = self.words.known(numbers, "contexts", WORD_COLUMNS)
        lower = (((follows - self.word_discount[np.minimum(follows, 3)]) / max(self.pair_types, 1))
                 + self.word_rest / (self.types + 1))[own]
        pair, at_pair = np.unique(context * len(numbers) + own, return_inverse=True)
        seen = self._pair_counts(numbers[pair // len(numbers)], numbers[pair % len(numbers)])[at_pair]
        d = self.pair_discount
        rest = np.where(total > 0, (d[1] * ones + d[2] * twos + d[3] * more) / np.maximum(total, 1), 1.0)
        chance = (seen - d[np.minimum(seen, 3)]) / np.maximum(total, 1)[context] + rest[context] * lower
        return np.log10(chance)

    def score(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """n_tokens, n_known, base_score and score (log10 probabilities) of each text."""
        words = words_of(texts, BLANK_SEPARATED, lower=True)
        tokens, before = _tokens(words)
        size = words.counts() + 1
        first = np.cumsum(size) - size
        word, at_word = np.unique(tokens, return_inverse=True)
        count = self.words.known(self.words.of(word), "words", ["count"])[0][at_word]
        base = np.log10((count + 1) / (self.tokens + self.types + 1))
        return {"n_tokens": size, "n_known": np.add.reduceat((count > 0).astype(np.int64), first),
                "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(self.token_scores(tokens, before), first)}


_FIGURES = "shard long, size long, total long, types long, n1 long, n2 long, n3 long, n4 long"


def _figures(shard: int, counts: np.ndarray) -> pa.Table:
    """Entries of a shard, the sum of their counts, how many are not 0, and how many are 1, 2, 3 and 4."""
    some = np.bincount(np.minimum(counts, 5), minlength=6)
    return pa.table({"shard": [shard], "size": [len(counts)], "total": [int(counts.sum())], "types": [int(some[1:].sum())],
                     **{f"n{i}": [int(some[i])] for i in range(1, 5)}})


def _count_tokens(docs: DataFrame, packed: Callable[[np.ndarray, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """Rows that `packed` makes of the tokens of many texts and the ones before them."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, texts in text_pieces(batches):
            held.append(_tokens(words_of(texts, BLANK_SEPARATED, lower=True)))
            size += len(held[-1][0])
            if size >= FLUSH_TOKENS:
                yield packed(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if held:
            yield packed(*map(np.concatenate, zip(*held)))

    return docs.select("text").mapInArrow(counted, _PACKED)


def _sizes(figures: DataFrame, shards: int) -> np.ndarray:
    """Entries of each shard: one number per SHARD_BYTES of text."""
    sizes = np.zeros(shards, np.int64)
    for r in figures.select("shard", "size").collect():
        sizes[r.shard] = r["size"]
    return sizes


def train(docs: DataFrame) -> BigramModel:
    """Count the texts of docs (text) and store the model in the shared folder.
    NULL texts count as empty: just an end."""
    folder = run_folder(docs.sparkSession, "bigram-model")
    if "://" not in folder:
        folder = folder.replace("file:", "", 1) if folder.startswith("file:") else folder
        folder = f"file://{folder}"
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(FEWEST_SHARDS, -(-total // SHARD_BYTES))

    def packed_words(tokens: np.ndarray, before: np.ndarray) -> pa.RecordBatch:
        # The start of a text gets a number as well, but is never counted.
        words, counts = np.unique(np.append(tokens, START), return_counts=True)
        return _packed(_shard(words, shards), [words, np.where(words == START, 0, counts)])

    def kept_words(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        words, counts = _unpacked(table, 2)
        words, counts = _summed(words, counts)
        write_arrays(f"{folder}/words/{shard}.arrow", {"key": words, "count": _narrow(counts)})
        return _figures(shard, counts)

    word_figures = stored(_count_tokens(docs, packed_words).groupBy("shard").applyInArrow(kept_words, _FIGURES), "bigram-shards")
    words = WordNumbers(folder, _sizes(word_figures, shards))

    def packed_pairs(tokens: np.ndarray, before: np.ndarray) -> pa.RecordBatch:
        numbers, context, own = words.ranked(before, tokens)
        pairs, counts = np.unique(context * len(numbers) + own, return_counts=True)
        first, second = numbers[pairs // len(numbers)], numbers[pairs % len(numbers)]
        return _packed(_pair_shard(first, second, shards), [first, second, counts])

    def kept_pairs(table: pa.Table) -> pa.Table:
        """Write the pairs of a shard, each word before others only once."""
        shard = table["shard"][0].as_py()
        first, second, counts = _unpacked(table, 3)
        first, place = np.unique(first, return_inverse=True)
        keys, counts = _summed(place.astype(np.uint64) << WORD_BITS | second, counts)
        write_arrays(f"{folder}/before/{shard}.arrow", {"word": first.astype(np.int64)})
        write_arrays(f"{folder}/pairs/{shard}.arrow", {"key": keys, "count": _narrow(counts)})
        return _figures(shard, counts)

    pair_figures = stored(_count_tokens(docs, packed_pairs).groupBy("shard").applyInArrow(kept_pairs, _FIGURES), "bigram-shards")

    def around(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each word of a shard's pairs: how many words it follows; as the word
        before, its occurrences and how many pairs were seen once, twice, more often."""
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                pairs = read_arrays(f"{folder}/pairs/{shard}.arrow")
                first = read_arrays(f"{folder}/before/{shard}.arrow")["word"]
                place, count = (pairs["key"] >> WORD_BITS).astype(np.int64), pairs["count"]
                second, follows = np.unique(pairs["key"] & ((np.uint64(1) << WORD_BITS) - np.uint64(1)), return_counts=True)
                known = np.union1d(first, second.astype(np.int64))
                columns = np.zeros((len(WORD_COLUMNS), len(known)), np.int64)
                columns[0, np.searchsorted(known, second.astype(np.int64))] = follows
                for column, values in zip(columns[1:], (count, count == 1, count == 2, count > 2)):
                    column[np.searchsorted(known, first)] = np.bincount(place, values, len(first))
                yield _packed(words.shard(known), [known, *columns])

    def kept_contexts(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        numbers, *columns = _unpacked(table, 1 + len(WORD_COLUMNS))
        numbers, columns = _summed(numbers, np.stack(columns))
        # Every word of the shard is in some pair, so the arrays are in step with its words.
        write_arrays(f"{folder}/contexts/{shard}.arrow", {n: _narrow(c) for n, c in zip(WORD_COLUMNS, columns)})
        return _figures(shard, columns[0])

    pairs = pair_figures.select("shard").repartition("shard")
    contexts = stored(pairs.mapInArrow(around, _PACKED).groupBy("shard").applyInArrow(kept_contexts, _FIGURES), "bigram-shards")
    model = BigramModel(folder, words, _sizes(pair_figures, shards))
    if not model.pair_sizes.any():
        return model
    word, pair, low = (t.agg(*(F.sum(c).alias(c) for c in ("total", "types", "n1", "n2", "n3", "n4"))).first()
                       for t in (word_figures, pair_figures, contexts))
    model.tokens, model.types, model.pair_types = word.total, word.types, pair.types
    model.pair_discount = _discounts([pair.n1, pair.n2, pair.n3, pair.n4])
    model.word_discount = off = _discounts([low.n1, low.n2, low.n3, low.n4])
    # Every distinct word is discounted once.
    model.word_rest = float(off[1] * low.n1 + off[2] * low.n2 + off[3] * (low.types - low.n1 - low.n2)) / pair.types
    return model


def score_texts(docs: DataFrame, model: BigramModel) -> DataFrame:
    """doc_id with n_tokens, n_known, base_score and score of every text of docs."""
    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_pieces(batches):
            found = model.score(texts)
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, found.values())], ["doc_id", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
