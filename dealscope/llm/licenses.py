"""Find known licence texts in documents by the digest of their canonical form.

A text and a known licence are the same if they differ only in case, punctuation,
blanks, copyright lines and spelling variants.  Both are brought into one
canonical form whose digest is looked up in a hash join.  The units looked up are
each whole document and, from each place where the first words of a known text stand,
runs of as many words as those texts have.  So licences and notices inside a text are
found as well, however their lines are wrapped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from importlib import resources
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Spellings that are taken as equal, the variant first.
EQUIVALENT_WORDS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense",
    "authorise": "authorize", "authorised": "authorized", "favour": "favor",
    "noninfringement": "non infringement", "organisation": "organization", "recognised": "recognized",
    "utilisation": "utilization", "whilst": "while", "copyright owner": "copyright holder",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
OR PERFORMANCE OF THIS SOFTWARE."""

# Most licences speak of a license or of a permission.  Texts that have neither these nor
# a telling word of the other known texts are passed over before the costly steps.
SUBJECTS = ("licen", "permission")


def _full_texts() -> Iterator[tuple[str, str]]:
    """(licence, text) of the files in license_texts, named licence[_variant].txt; also
    without what follows the terms, and lists also without numbers."""
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text("utf-8")
        yield name, text
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end:
            yield name, terms + end
            yield name, terms
        if name.startswith("BSD"):
            plain = re.sub(r"(?m)^\s*\d\. ", "* ", text)
            title = name.replace("-", " ", 1) + " License\n"
            yield from ((name, plain), (name, title + text), (name, title + plain))


# Licence texts and the one-line notices that refer to a licence: (licence, text).
KNOWN_LICENSES = (
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *_full_texts(),
)


def canonical_text(text: Column) -> Column:
    """The words of a text in canonical form, joined by single spaces.

    Copyright lines are left out, and the names in a clause against endorsement are
    taken as the copyright holder's."""
    plain = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}\n]*"
                             r"(copyright\b(?! (?:holder|owner|notice|law|license|and|or|in)\b)|\(c\)|©|all rights reserved)[^\n]*$", "")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for variant, usual in EQUIVALENT_WORDS.items():
        plain = F.regexp_replace(plain, rf"\b{variant}\b", usual)
    return F.regexp_replace(plain, r"\bneither the name of (?:\S+ ){1,15}?nor the names of its contributors\b",
                            "neither the name of the copyright holder nor the names of its contributors")


def _first_words(known: Sequence[str]) -> tuple[int, dict[str, list[int]]]:
    """How many words tell where a known canonical text may start (three, or fewer if
    one is shorter), and for each such start the lengths in words of its texts."""
    words = [text.split(" ") for text in known]
    n = min([3, *map(len, words)])
    lengths: dict[str, set[int]] = {}
    for w in words:
        lengths.setdefault(" ".join(w[:n]), set()).add(len(w))
    return n, {start: sorted(found) for start, found in lengths.items()}


def _digests(text: Column, known: Sequence[str]) -> Column:
    """Digests of a canonical text, first of the whole and then of each run of words
    that starts like a known canonical text and is as long."""
    n, lengths = _first_words(known)
    by_start = F.create_map(*(x for start, found in lengths.items() for x in (F.lit(start), F.array(*map(F.lit, found)))))
    firsts = sorted({start.split(" ")[0] for start in lengths})

    def runs(words: Column) -> Column:
        start = lambda i: F.concat_ws(" ", *(F.get(words, i + k) for k in range(n)))
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1),
                          lambda i: F.get(words, i).isin(firsts) & start(i).isin(list(lengths)))
        return F.flatten(F.transform(places, lambda i: F.transform(
            F.element_at(by_start, start(i)), lambda size: F.sha2(F.array_join(F.slice(words, i + 1, size), " "), 256))))

    # Bound to a variable, so that the canonical form is made once for all its uses.
    units = F.transform(F.array(text), lambda x: F.concat(
        F.array(F.sha2(x, 256)), F.flatten(F.transform(F.array(F.split(x, " ")), runs))))
    return F.array_distinct(F.get(units, F.lit(0)))


def subjects(texts: Sequence[str]) -> list[str]:
    """Strings of which every document with one of the known texts has at least one:
    SUBJECTS, and the longest word of each text that has none of them."""
    found = list(SUBJECTS)
    spelled = {w for pair in EQUIVALENT_WORDS.items() for x in pair for w in x.split()}
    for text in map(str.lower, texts):
        if not any(x in text for x in found):
            words = set(re.findall(r"[^\W_]+", text))
            found.append(max(sorted(words - spelled or words), key=len))
    return found


def _on_subject(text: Column, words: Sequence[str]) -> Column:
    """Whether text has one of the words; it is brought to lower case once."""
    return F.exists(F.array(F.lower(text)), lambda x: reduce(or_, (F.contains(x, F.lit(w)) for w in words)))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, licenses (sorted, each once) and whole_text: whether the document
    as a whole is a known text.  Documents without a match get an empty list."""
    texts = known.select("license", "text", canonical_text(F.col("text")).alias("plain")).collect()  # a small reference table
    if not texts:
        return docs.select("doc_id", F.array().cast("array<string>").alias("licenses"), F.lit(False).alias("whole_text"))
    spoken = docs.where(_on_subject(F.col("text"), subjects([r.text for r in texts])))
    units = spoken.select("doc_id", F.posexplode(_digests(canonical_text(F.col("text")), [r.plain for r in texts])).alias("_at", "digest"))
    digests = known.select("license", F.sha2(canonical_text(F.col("text")), 256).alias("digest")).distinct()
    found = units.join(F.broadcast(digests), "digest")
    found = found.groupBy("doc_id").agg(F.array_sort(F.collect_set("license")).alias("licenses"),
                                        F.max(F.col("_at") == 0).alias("whole_text"))
    return (docs.select("doc_id").join(found.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
                    F.coalesce("whole_text", F.lit(False)).alias("whole_text")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    known = spark.createDataFrame(KNOWN_LICENSES, "license string, text string")
    return scan_licenses(read_table(spark, folder, "documents"), known)
