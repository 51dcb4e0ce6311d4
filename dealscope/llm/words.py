"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Tasks read Arrow batches of texts, cut them into pieces of a bounded number of
bytes (never inside a text) and work on all words of a piece together.  Every
separator is an ASCII byte, so working on bytes never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20


def _byte_table(separators: Iterable[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


# Words are runs of anything but blanks: space and the controls 9 to 13.
BLANK_SEPARATED = _byte_table([0x20, *range(0x09, 0x0E)])
# Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = _byte_table([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
# Words are runs of ASCII letters and of all non-ASCII characters.
LETTERS = _byte_table([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20_240).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Words:
    """The words of a list of texts, in order: the text each one is in, its first
    byte and the byte after its last one, and a 64-bit hash of its bytes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray  # all bytes, texts framed by line feeds
    text_start: np.ndarray  # first byte of each text in data, and one entry for the end
    n_texts: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the finishing step of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: int, n: int, known: dict = {}) -> np.ndarray:
    if len(known.get(base, ())) < n:
        out = np.full(1 << max(n, 1 << 20).bit_length(), base, np.uint64)
        out[0] = 1
        known[base] = np.cumprod(out, dtype=np.uint64)
    return known[base][:n]


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash multiplier, modulo 2^64."""
    return _powers(int(_MULTIPLIER), n)


def inverse_powers(n: int) -> np.ndarray:
    """What cancels powers(n): the multiplier is odd, so it has an inverse."""
    return _powers(pow(int(_MULTIPLIER), -1, 1 << 64), n)


def run_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of codes[start:end] for each of the given runs, which must
    be in order, not empty and not overlapping."""
    if not len(start):
        return np.empty(0, np.uint64)
    # A prefix sum weighted by position turns each run into one difference; dividing
    # by the power at its start (a product with the inverse) makes runs comparable.
    low, high = int(start[0]), int(end[-1])
    total = np.zeros(high - low + 1, np.uint64)
    np.cumsum(codes[low:high] * powers(high - low), out=total[1:])
    return mix((total[end - low] - total[start - low]) * inverse_powers(high - low)[start - low]
               + (end - start).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def words_of(texts: list[bytes], table: np.ndarray, lower: bool) -> Words:
    """The words of the given texts; lower turns A-Z (only) into a-z first."""
    joined = b"\n" + b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text_start = np.concatenate([[1], 1 + np.cumsum(sizes + 1)])
    edges = np.flatnonzero(np.diff(table[data].view(np.int8))) + 1
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(text_start, start, "right") - 1
    return Words(text, start, end, run_hashes(byte_codes(data), start, end), data, text_start, len(texts))


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` consecutive words inside one text; a text of
    fewer words, but not none, is one run.  Returns the hash, the text and the
    number of the first word of each run."""
    n = len(words.hash)
    counts = words.counts()
    first = np.cumsum(counts) - counts
    full = np.arange(max(0, n - width + 1))
    full = full[words.text[full] == words.text[full + width - 1]] if len(full) else full
    mixed = words.hash
    rolled = np.zeros(len(full), np.uint64)
    for i in range(width):
        rolled = rolled * _MULTIPLIER + mixed[full + i]
    short = np.flatnonzero((counts > 0) & (counts < width))
    short_hash = run_hashes(mixed, first[short], first[short] + counts[short]) if len(short) else np.empty(0, np.uint64)
    hashes, starts = np.concatenate([mix(rolled), short_hash]), np.concatenate([full, first[short]])
    order = np.argsort(starts, kind="stable")
    return hashes[order], words.text[starts[order]], starts[order]


def text_pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into runs of rows whose texts hold about max_bytes together
    (a longer text is a piece of its own).  NULL texts read as empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        if pa.types.is_null(texts.type):
            texts = texts.cast(pa.string())
        sizes = np.array([x or 0 for x in pc.binary_length(texts).to_pylist()], np.int64)
        piece = np.cumsum(sizes) // max_bytes if len(sizes) else sizes
        bounds = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(bounds, bounds[1:]):
            if b > a:
                rows = batch.slice(a, b - a)
                yield rows, [x or b"" for x in texts.slice(a, b - a).cast(pa.binary()).to_pylist()]
