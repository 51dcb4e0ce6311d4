"""Text normalization expressions: contractions, sentences, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contractions expanded as whole words, in the order they are applied
# (the two irregular negations first).
CONTRACTIONS = (
    (r"\bcan't\b", "can not"),
    (r"\bwon't\b", "will not"),
    (r"n't\b", " not"),
    (r"'m\b", " am"),
    (r"'re\b", " are"),
    (r"'ve\b", " have"),
    (r"'ll\b", " will"),
    (r"'d\b", " would"),
)
SENTENCE_BREAK = r"[.!?]+"
TOKEN_BREAK = r"\s+"
TOKEN_DROP = r"[^a-z/-]"
LETTERS_DROP = r"[^a-z]"


def expand_contractions(text: Column) -> Column:
    out = text
    for pattern, replacement in CONTRACTIONS:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def sentence_tokens(text: Column) -> Column:
    """array<array<string>>: the non-empty sentences of a text, each the list
    of its kept tokens (lower-cased, contractions expanded, only a-z, '-' and
    '/' kept, empty tokens dropped)."""
    norm = expand_contractions(F.lower(text))
    sentences = F.split(norm, SENTENCE_BREAK)
    tokens = F.transform(sentences, lambda s: F.filter(
        F.transform(F.split(s, TOKEN_BREAK), lambda t: F.regexp_replace(t, TOKEN_DROP, "")),
        lambda t: t != ""))
    return F.filter(tokens, lambda a: F.size(a) > 0)
