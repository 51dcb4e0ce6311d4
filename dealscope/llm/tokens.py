"""Token counts of texts of any length, exactly as a tokenizer library gives them.

A huge text is encoded in overlapping chunks.  The encodings of two neighbours
are spliced at a word start where both have a token boundary and agree on the
tokens after it.  No vocabulary piece reaches across such a place (this is
checked when the model is loaded), so what follows it does not depend on what
came before.  Where an overlap holds no such place, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import text_pieces

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 8
MODEL_FILE = "piece_bpe_32k.model"


class PieceEncoder:
    """A SentencePiece model with token offsets, and where its texts may be cut."""

    SPACE = "▁"

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # True if no piece holds a space after another character.
        self.cuts_at_spaces = all(self.SPACE not in p.lstrip(self.SPACE) for p in pieces)

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and the first character of each token."""
        found = self.model.encode(text, return_type="proto")
        at_byte = np.array([p.begin for p in found.pieces], np.int64)
        data = np.frombuffer(text.encode() + b" ", np.uint8)
        characters = np.cumsum((data & 0xC0) != 0x80) - 1
        return np.array([p.id for p in found.pieces], np.int64), characters[at_byte]

    def is_boundary(self, text: str, at: int) -> bool:
        """Whether tokens can't reach across text[at], a space after a non-space."""
        return self.cuts_at_spaces and text[at] == " " and text[at - 1] != " "


@lru_cache(maxsize=2)
def load_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _splice(encoder, text: str, left: tuple, right: tuple, start: int, end: int, agree: int = 3) -> int | None:
    """The first place in text[start:end] from which on both encodings (ids and
    absolute offsets) agree for `agree` tokens and no token reaches across."""
    (left_ids, left_at), (right_ids, right_at) = left, right
    common = np.intersect1d(left_at, right_at)
    for at in common[(common > start) & (common < end)].tolist():
        a, b = np.searchsorted(left_at, at), np.searchsorted(right_at, at)
        same = np.array_equal(left_ids[a:a + agree], right_ids[b:b + agree])
        if same and b + agree <= len(right_ids) and a + agree <= len(left_ids) and encoder.is_boundary(text, at):
            return at
    return None


def count_long(encoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of one long text, encoded in overlapping chunks."""
    total, counted = 0, 0  # tokens before text[counted] are in the total
    begin, end = 0, min(len(text), chunk)
    left = _absolute(encoder, text, begin, end)
    while end < len(text):
        width, at = overlap, None
        while at is None and end - width > counted:
            start, stop = end - width, min(len(text), end + chunk)
            right = _absolute(encoder, text, start, stop)
            at = _splice(encoder, text, left, right, start, end)
            width *= 4
        if at is None:  # nowhere to cut in all of it: go on with a longer chunk
            end = min(len(text), begin + 2 * (end - begin))
            left = _absolute(encoder, text, begin, end)
            continue
        total += int(((left[1] >= counted) & (left[1] < at)).sum())
        counted, begin, end, left = at, start, stop, right
    return total + int((left[1] >= counted).sum())


def _absolute(encoder, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    ids, begin = encoder.encode(text[start:end])
    return ids, begin + start


def count_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every text of docs (doc_id, text).

    NULL and empty texts have no tokens.  model_path must be readable on every
    executor, as for any tokenizer installed with the workers.
    """
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(model_path)
        for rows, texts in text_pieces(batches):
            sizes = [len(t) for t in texts]
            words = [t.decode("utf-8", "replace") for t in texts]
            short = [i for i, w in enumerate(words) if len(w) <= 2 * CHUNK_CHARS]
            found = dict(zip(short, encoder.count([words[i] for i in short])))
            tokens = [found[i] if i in found else count_long(encoder, w) for i, w in enumerate(words)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    counts = count_texts(read_table(spark, folder, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
