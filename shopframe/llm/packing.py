"""Pack tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces; every other piece
stays whole. Sequences are filled by minimum bin slack: the longest piece left
opens one, and a subset-sum over the lengths still available, held as a bitset,
finds the combination that fills it best. Only the number of pieces of each
length matters for that, so the plan is made from a histogram with at most one
row per length, and a combination is used as often as its lengths allow.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.graph import saved
from shopframe.llm.shingles import row_slices

CAPACITY = 4096
END_ID = 1
CACHED_WORDS = 400_000
SIGNS = ".,!$&%*#|;:?"
SALTS = 64  # pieces of one length are numbered in so many parts


class WordIds(dict):
    """Token ids of words as little-endian bytes, each word encoded once.

    Exact for tokenizers that lower the case, drop white space, cut between
    letters and other signs, and mark the last token of a word. New words are
    encoded many at a time and told apart by that mark.
    """

    def __init__(self, path: str, word_end: str = "</w>"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.path, self.tokenizer = path, Tokenizer.from_file(path)
        names = self.tokenizer.get_vocab()
        self.last = np.zeros(max(names.values()) + 1, bool)
        self.last[[i for name, i in names.items() if name.endswith(word_end)]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        stems, words, joined, rests = [], [], [], []  # no tuples, which Python would keep checking for cycles
        for word in new:  # a word of plain letters may end in other signs, which are words of their own
            stem = word.rstrip(SIGNS)
            small = stem.lower()
            if not stem.isalpha() or not (stem.isascii() or small.isalpha() and "\u03a3" not in stem):
                stem = small = word
            if word is not small:
                words.append(word)
                joined.append(small)
                rests.append(word[len(stem):])
            stems.append(small)
        fresh = {*stems, *rests} - self.keys()
        letters = [x for x in fresh if x.isalpha()]
        groups = [letters[s:s + 100] for s in range(0, len(letters), 100)]
        for group, ids in zip(groups, self._ids([" ".join(group) for group in groups])):
            ends, data = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist(), ids.tobytes()
            if len(ends) == len(group):
                self.update(zip(group, [data[a:b] for a, b in zip([0, *ends], ends)]))
        others = [x for x in fresh if x not in self]
        self.update(zip(others, (ids.tobytes() for ids in self._ids(others))))
        self.update(zip(words, [self[a] + self[b] for a, b in zip(joined, rests)]))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        # str.split also cuts at the separators 28 to 31, which are no white space to the tokenizer.
        cut = [re.split("[ \t\n\r]+", x) if re.search("[\x1c-\x1f]", x) else x.split() for x in texts]
        if len(self) > CACHED_WORDS:
            self.clear()
        self._learn(set().union(*cut).difference(self))
        for words in cut:
            yield b"".join(map(self.__getitem__, words))


_loaded: list[WordIds] = []


def word_ids(path: str) -> WordIds:
    """The word table of a tokenizer file, kept while the Python worker lives."""
    if not _loaded or _loaded[0].path != path:
        _loaded[:] = [WordIds(path)]
    return _loaded[0]


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32 and the token ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer)
        for batch in batches:
            rows, pieces = [], []
            texts = (ids for _, part in row_slices(batch.column(1)) for ids in ids_of.encode([x or "" for x in part.to_pylist()]))
            for doc, ids in zip(batch.column(0).to_pylist(), texts):
                ids += END_ID.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc, piece, start, len(part) // 4, zlib.crc32(part)))
                    pieces.append(part)
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                ends = np.append(0, np.cumsum(columns[3].to_numpy())).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(pieces), "<i4")))
                yield pa.RecordBatch.from_arrays([*columns, ids], names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")


def fullest(room: int, counts: dict[int, int]) -> dict[int, int]:
    """The available lengths, with repeats, whose sum comes closest to ``room`` without passing it."""
    reach, layers, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        copies, group = min(counts[length], room // length), 1
        while copies and not reach >> room & 1:
            group = min(group, copies)
            layers.append((length, group, reach))
            reach |= reach << (length * group) & mask
            copies, group = copies - group, 2 * group
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, group, before in reversed(layers):
        if not before >> total & 1:
            total -= length * group
            chosen[length] = chosen.get(length, 0) + group
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go.

    Rows (length, first, sequence, each, offset): from number ``first`` on, the
    pieces of ``length`` fill sequences from ``sequence`` on, ``each`` in every
    one, side by side from ``offset``.
    """
    left, used, sequence, rows = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(capacity - longest, {k: v for k, v in left.items() if v})
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in chosen.items()), 0
        for length, each in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], sequence, each, offset))
            offset += length * each
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces that have doc_id, piece and length.

    Lengths lie between 1 and ``capacity``. Pieces of one length are
    interchangeable; they are numbered in salted parts, so a length that a
    third of all pieces have is spread over many tasks.
    """
    pieces = saved(pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int")))
    parts = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")
    numbered = (pieces.withColumn("seat", F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1)
                .join(parts.select("length", "salt", before.alias("before")), ["length", "salt"])
                .withColumn("seat", F.col("seat") + F.col("before")).drop("salt", "before"))
    histogram = parts.groupBy("length").agg(F.sum("n").alias("n")).toPandas()  # one row per length
    runs = plan({int(k): int(n) for k, n in zip(histogram["length"], histogram["n"])}, capacity)
    names = [f.name for f in numbered.schema if f.name != "seat"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length, seat = (batch.column(c).to_numpy() for c in ("length", "seat"))
            run = runs[np.searchsorted(first, length << 48 | seat, "right") - 1]
            turn, spot = np.divmod(seat - run[:, 1], run[:, 3])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(run[:, 2] + turn), pa.array(run[:, 4] + spot * length)],
                names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "seat")
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Documents as pieces in sequences of at most ``capacity`` tokens.

    ``docs`` has doc_id and text; other columns are ignored. Each document is
    its token ids and a closing id 1, so a null or empty text is one token.
    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset and ids,
    the tokens that stand there; an empty table gives an empty result, repeated
    rows are packed each.
    """
    pieces = saved(tokenized_pieces(docs, tokenizer, capacity).withColumn("row", F.monotonically_increasing_id()))
    return pack(pieces.drop("ids"), capacity).join(pieces.select("row", "ids"), "row").drop("row")  # tokens travel once


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the tokens of the whole documents table stand in sequences of 4096, with their checksums."""
    pieces = tokenized_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(pieces.drop("ids"))
