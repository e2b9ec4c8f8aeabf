"""Find benchmark items inside documents, also with some words changed.

An item may differ from its copy in a budget of word edits. It is split into one
piece more than that, so at least one piece must appear unchanged. The first
words of all pieces are looked up in every document; around each hit, Myers'
bit-parallel algorithm gives the exact edit distance in words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.shingles import Known, characters, row_slices, runs, text_buffer, words

PIECE = 4                 # words; an item of n words has n // PIECE pieces
BLOCK_BYTES = 16 << 20    # items looked for in one pass over the documents


def nearest(letters: dict[int, int], size: int, words: list[int], anchored: bool = False) -> tuple[int, int]:
    """Least edit distance between a pattern and a stretch of ``words``, and where that stretch ends.

    ``letters`` has, for each word of the pattern, a bit for each of its places.
    An ``anchored`` stretch begins at the first word, others anywhere.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance, best = full, 0, size, (size, 0)
    for at, word in enumerate(words, 1):
        equal = letters.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | (full & ~(across | up)), up & across
        distance += bool(more & top) - bool(less & top)
        more, less = (more << 1 | anchored) & full, less << 1 & full
        equal |= down
        up, down = less | (full & ~(equal | more)), more & equal
        best = min(best, (distance, at), key=lambda x: x[0])
    return best


def places(pattern: list[int]) -> dict[int, int]:
    """For each word, a bit for each of its places."""
    found = defaultdict(int)
    for at, word in enumerate(pattern):
        found[word] |= 1 << at
    return dict(found)


class Items:
    """Benchmark items, ready to be looked for."""

    def __init__(self, ids: list, texts: list[str | None]):
        _, _, hashes, bounds = words(pa.array(texts, pa.string()))
        self.items, keys = [], []
        for name, a, b in zip(ids, bounds[:-1], bounds[1:]):
            item, pieces = hashes[a:b], int(b - a) // PIECE
            if pieces:
                starts = np.arange(pieces) * len(item) // pieces
                keys += [(int(key), len(self.items), int(at)) for key, at in zip(runs(item, PIECE)[starts], starts)]
                pattern = item.tolist()
                self.items.append((name, len(item), pieces - 1, places(pattern), places(pattern[::-1])))
        self.known = Known(np.array([key for key, _, _ in keys], np.uint64))
        self.at = [[] for _ in self.known.keys]
        for key, item, place in keys:
            self.at[np.searchsorted(self.known.keys, np.uint64(key))].append((item, place))

    def find(self, column: pa.Array) -> Iterator[tuple[int, object, int, int, int]]:
        """(row, item id, start, end, edits) of each copy in a text column; places count characters."""
        for first, part in row_slices(column):
            starts, ends, hashes, bounds = words(part)
            if len(hashes) < PIECE or not self.items:
                continue
            at, key = self.known.find(runs(hashes, PIECE))
            rows, found = np.searchsorted(bounds, at, "right") - 1, defaultdict(set)
            for row, place, k in zip(rows.tolist(), at.tolist(), key.tolist()):
                for item, offset in self.at[k]:
                    found[row, item].add(place - offset)
            data, offsets = text_buffer(part) if found else (None, None)
            for (row, item), begins in sorted(found.items()):
                name, size, budget, letters, backward = self.items[item]
                past = int(bounds[row])
                for begin in sorted(begins):
                    if begin + size // 2 < past:  # inside the copy found last
                        continue
                    low, high = max(past, begin - budget), min(int(bounds[row + 1]), begin + size + budget)
                    window = hashes[low:high].tolist()
                    edits, end = nearest(letters, size, window)
                    if edits <= budget:
                        _, back = nearest(backward, size, window[:end][::-1], anchored=True)
                        span = starts[low + end - back], ends[low + end - 1]
                        yield first + row, name, *characters(data, offsets[row], *span), edits
                        past = low + end


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items in blocks of a bounded size; usually one."""
    benchmark = benchmark.select("item_id", F.col("text").cast("string"))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield Items([x[0] for x in rows], [x[1] for x in rows])


def benchmark_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Copies of benchmark items in documents: doc_id, item_id, start, end, edits.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. ``start`` and ``end`` count characters, ``edits`` words. Null
    and empty texts hold no copy; items of fewer than four words are too common
    to tell anything and match nothing. Repeated rows are reported each; an
    empty table on either side gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    item_type = benchmark.schema["item_id"].dataType.simpleString()

    def of(items: Items) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if found := list(items.find(batch.column(1))):
                    rows, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, columns)],
                                                     names=["doc_id", "item_id", "start", "end", "edits"])

        return docs.mapInArrow(search, f"doc_id long, item_id {item_type}, start long, end long, edits long")

    first, *others = map(of, item_blocks(benchmark))
    for other in others:
        first = first.union(other)
    return first


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that hold no copy of a benchmark item; null texts stay."""
    def holds_none(items: Items) -> Column:
        def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in texts:
                kept = np.ones(len(column), bool)
                kept[[row for row, *_ in items.find(column)]] = False
                yield pa.array(kept)

        return F.arrow_udf(clean, "boolean")(F.col("text").cast("string"))

    for items in item_blocks(benchmark):
        docs = docs.where(holds_none(items))
    return docs


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies of all benchmark items in the whole documents table."""
    return benchmark_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
