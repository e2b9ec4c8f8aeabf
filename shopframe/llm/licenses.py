"""Find licence texts in documents, also when they are changed or broken off.

Hashes of three successive words are taken from each known text and winnowed:
of every few neighbours, the least is kept. These fingerprints form an inverted
index. Documents are looked up in it, and where fingerprints of a text lie close
together, a sequence alignment in a band around them tells how much of the text
is there and where.

One-line statements are too short for that: one changed word can touch every run
of three. They are looked up by all pairs of words that hold a name, such as
"the MIT", and count only with all their names, so that "Licensed under the BSD
License." is not taken for another licence with one word changed.

Some licences have nearly the same words, such as the GNU family. Their texts
count only with the names and versions that tell them from each other.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.license_texts import LICENSE_TEXTS
from shopframe.llm.shingles import Known, characters, row_slices, runs, text_buffer, words

GRAM = 3          # words in a fingerprint
NEIGHBOURS = 4    # a shared stretch of 6 words has a shared fingerprint
BAND = 8          # words that may be missing or added between fingerprints
STATEMENT = 15    # a text of so many words at most is a one-line statement
COVERAGE = 0.75   # least share of a text's words that counts
REMEMBERED = 10_000


def winnowed(grams: np.ndarray) -> np.ndarray:
    """Places of the least hash in each window of neighbours."""
    if len(grams) <= NEIGHBOURS:
        return np.array([np.argmin(grams)])
    windows = np.lib.stride_tricks.sliding_window_view(grams, NEIGHBOURS)
    return np.unique(windows.argmin(1) + np.arange(len(windows)))


def plain(word: str) -> str:
    """A word in lower case, without the punctuation around it; v3, 3.0 and 3 are one version."""
    return re.sub(r"^\W+|\W+$|^\W*v(?=\d)|\.0\W*$", "", word.lower())


def named(text: str) -> list[bool]:
    """Which words of a text are names: those with a capital or a digit, the first only if all its letters are capitals."""
    return [bool(re.search(r"[A-Z0-9]", word)) if i else word.isupper() for i, word in enumerate(text.split())]


def telling(text: str, other: str) -> set[str]:
    """Names, or pairs of them, that tell a text from one of another licence with nearly the same words.

    There are none if ``other`` lacks more of the text's words than a match may.
    """
    own, theirs, names = [plain(x) for x in text.split()], [plain(x) for x in other.split()], named(text)
    if sum((Counter(own) & Counter(theirs)).values()) < COVERAGE * len(own):
        return set()
    words = {word for word, name in zip(own, names) if name} - set(theirs)
    # A text that only lacks a word of the other, such as "GNU General" beside "GNU Affero General", is told by its pair.
    return words or {f"{a} {b}" for (a, b), both in zip(pairwise(own), pairwise(names)) if all(both)} - {f"{a} {b}" for a, b in pairwise(theirs)}


def align(template: list[int], text: list[int], low: int, high: int) -> tuple[int, int, int]:
    """The best local alignment of two word lists: matched words, and its start and end in ``text``.

    Word ``i`` of the template may meet words ``i + low`` to ``i + high`` of the
    text. A match counts 2, a changed, missing or added word -1.
    """
    none, best, above = (0, 0, 0), (0, 0, 0, 0), {}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(0, i + low), min(len(text), i + high + 1)):
            score, matched, start = above.get(j - 1, none)
            if score <= 0:
                matched, start = 0, j
            same = word == text[j]
            cell = max((score + (2 if same else -1), matched + same, start),
                       *((s - 1, m, at) for s, m, at in (above.get(j, none), row.get(j - 1, none))))
            if cell[0] > 0:
                row[j] = cell
                if cell[0] > best[0]:
                    best = (*cell, j + 1)
        above = row
    return best[1:]


class Licenses:
    """Known texts by licence, ready to be looked for."""

    def __init__(self, texts: dict[str, list[str]]):
        self.names = [name for name, versions in texts.items() for _ in versions]
        versions = [x for versions in texts.values() for x in versions]
        _, _, hashes, bounds = words(pa.array(versions, pa.string()))
        self.texts = [hashes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        self.required, prints = [], {2: [], GRAM: []}
        for number, (text, a, b) in enumerate(zip(versions, bounds[:-1], bounds[1:])):
            names = named(text) if b - a <= STATEMENT else []
            relatives = (telling(text, other) for name, other in zip(self.names, versions) if name != self.names[number])
            self.required.append({plain(word) for word, name in zip(text.split(), names) if name}.union(*relatives))
            width = 2 if any(names) or b - a < GRAM else GRAM
            grams = runs(hashes[a:b], width)
            if any(names):
                places = [at for at in range(len(grams)) if any(names[at:at + width])]
            else:
                places = range(len(grams)) if b - a <= STATEMENT else winnowed(grams)
            prints[width] += [(int(grams[at]), number, int(at)) for at in places]
        self.indexes = []
        for width, found in prints.items():
            if found:
                known = Known(np.array([key for key, _, _ in found], np.uint64))
                index = [[] for _ in known.keys]
                for key, number, at in found:
                    index[np.searchsorted(known.keys, np.uint64(key))].append((number, at))
                self.indexes.append((width, known, index))
        self.aligned = {}

    def _align(self, number: int, text: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
        key = number, low, high, text.tobytes()
        if key not in self.aligned:
            if len(self.aligned) >= REMEMBERED:
                self.aligned.clear()
            self.aligned[key] = align(self.texts[number], text.tolist(), low, high)
        return self.aligned[key]

    def _names_stand(self, number: int, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray,
                     a: int, b: int, missing: int, first: int, last: int) -> bool:
        """Whether words ``a`` to ``b`` hold all names that a text needs; its outer words may stand there with other punctuation."""
        if not self.required[number]:
            return True
        text = self.texts[number]
        a = a if hashes[a] == text[0] else max(first, a - missing)
        b = b if hashes[b - 1] == text[-1] else min(last, b + missing)
        found = data[starts[a]:ends[b - 1]].tobytes().decode("utf-8", "replace")
        found = f" {' '.join(map(plain, found.split()))} "
        return all(f" {phrase} " in found for phrase in self.required[number])

    def _matches(self, hits: dict[int, list[tuple[int, int]]], data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 hashes: np.ndarray, first: int, last: int) -> Iterator[tuple]:
        """(matched, coverage, start, end, licence) of each place in a document where a text begins."""
        for number, found in hits.items():
            size, found = len(self.texts[number]), sorted(found)
            groups = [[found[0]]]
            for begin, at in found[1:]:  # fingerprints of one copy agree on where it begins
                if begin - groups[-1][-1][0] <= BAND:
                    groups[-1].append((begin, at))
                else:
                    groups.append([(begin, at)])
            for group in groups:
                low, high = group[0][0] - BAND, group[-1][0] + BAND
                a, b = max(first, low), min(last, high + size)
                matched, start, end = self._align(number, hashes[a:b], low - a, high - a)
                if matched >= COVERAGE * size and self._names_stand(
                        number, data, starts, ends, hashes, a + start, a + end, size - matched, first, last):
                    yield matched, matched / size, a + start, a + end, self.names[number]

    def find(self, column: pa.Array) -> Iterator[tuple[int, str, float, int, int, int]]:
        """(row, licence, coverage, matched words, start, end) for a text column; places count characters."""
        for first_row, part in row_slices(column):
            starts, ends, hashes, bounds = words(part)
            hits = defaultdict(lambda: defaultdict(list))
            for width, known, index in self.indexes:
                at, key = known.find(runs(hashes, width))
                rows = np.searchsorted(bounds, at, "right") - 1
                for row, place, k in zip(rows.tolist(), at.tolist(), key.tolist()):
                    for number, offset in index[k]:
                        hits[row][number].append((place - offset, offset))
            data, offsets = text_buffer(part) if hits else (None, None)
            for row, found in sorted(hits.items()):
                taken = []
                for matched, coverage, a, b, name in sorted(
                        self._matches(found, data, starts, ends, hashes, int(bounds[row]), int(bounds[row + 1])),
                        key=lambda x: (-x[0], -x[1], x[3] - x[2], x[2:])):
                    if all(b <= c or a >= d for c, d in taken):  # the text with most words wins a place
                        taken.append((a, b))
                        yield first_row + row, name, coverage, matched, *characters(data, offsets[row], starts[a], ends[b - 1])


def licensed_passages(docs: DataFrame, texts: dict[str, list[str]] = LICENSE_TEXTS) -> DataFrame:
    """Licence texts in documents: doc_id, license, coverage, matched_words, start, end.

    ``docs`` has doc_id and text; other columns are ignored. ``texts`` has known
    texts for each licence, of two words or more. ``coverage`` is the share of
    the text's words that match, 0.75 at least; ``start`` and ``end`` count
    characters. Where several texts fit, the one with most matching words and
    then fewest added ones is reported. A text whose licence cannot be told from
    a related one, because its name or version is changed, is left out. Null and empty texts hold none; repeated rows are reported each;
    an empty table gives an empty result.
    """
    known = Licenses(texts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := list(known.find(batch.column(1))):
                rows, *columns = zip(*found)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, columns)],
                                                 names=["doc_id", "license", "coverage", "matched_words", "start", "end"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, license string, coverage double, matched_words long, start long, end long")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence texts in the whole documents table."""
    return licensed_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
