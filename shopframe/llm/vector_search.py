"""Exact nearest vectors by integer inner product, through a bit-sliced index.

The index holds, for blocks of vectors, one bitmap for each of the upper bits of
each component. For a query, the bitmaps are added up as the binary digits of
all scores at once, weighted by the query's components. The best rows are then
read off from the most significant bitmap downward. What the lower bits of the
components can change is bounded, so rows within that bound of the k-th best are
scored exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.graph import saved

SCALE = 256
UPPER = 6                # bits of each component that have bitmaps
QUERIES = 20_000         # queries answered in one pass over the index
INDEX = "ids binary, least binary, shift int, slices binary, numbers binary"


def build_index(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors (vec_id long, numbers array<long>) with the bitmaps of their upper bits."""
    def slice_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), np.array([len(x) for x in batch.column(1)], np.int64)
            values, ends = batch.column(1).flatten().to_numpy(), np.cumsum(sizes)
            for size in np.unique(sizes):  # only vectors of one length can be compared
                rows = np.flatnonzero(sizes == size)
                numbers = values[(ends[rows] - size)[:, None] + np.arange(size)]
                least = numbers.min(0)
                above = numbers - least
                shift = max(0, int(above.max()).bit_length() - UPPER)
                bits = (above.T[:, None] >> (shift + np.arange(UPPER))[:, None]) & 1
                packed = np.zeros((size, UPPER, -(-len(rows) // 64) * 8), np.uint8)
                packed[:, :, :-(-len(rows) // 8)] = np.packbits(bits.astype(bool), axis=2, bitorder="little")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[rows].tobytes()]), pa.array([least.tobytes()]), pa.array([shift], pa.int32()),
                     pa.array([packed.tobytes()]), pa.array([numbers.tobytes()])],
                    names=["ids", "least", "shift", "slices", "numbers"])

    return vectors.mapInArrow(slice_up, INDEX)


def added(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Bitmaps, least significant first, of the sum of components times ``weights`` for all rows.

    Bitmaps of equal value are added three at a time: their parity stays, their
    majority is carried to the next value.
    """
    waiting = defaultdict(list)
    for j in range(int(weights.max()).bit_length()):
        chosen = slices[weights >> j & 1 == 1]
        for i in range(slices.shape[1]):
            waiting[i + j].append(chosen[:, i])
    result, empty = [], np.zeros((0, slices.shape[2]), np.uint64)
    while waiting:
        rows = np.concatenate([empty, *waiting.pop(len(result), [])])
        while len(rows) > 1:
            if len(rows) == 2:
                rows = np.concatenate([rows, np.zeros_like(rows[:1])])
            third = len(rows) // 3
            a, b, c = rows[:third], rows[third:2 * third], rows[2 * third:3 * third]
            differ = a ^ b
            waiting[len(result) + 1].append(a & b | differ & c)
            rows = np.concatenate([differ ^ c, rows[3 * third:]])
        result.append(rows[0] if len(rows) else np.zeros(slices.shape[2], np.uint64))
    return result


def best_rows(digits: list[np.ndarray], count: int, k: int, slack: int) -> np.ndarray:
    """Rows of ``count`` whose number is at most ``slack`` less than the k-th largest."""
    rows = np.zeros(len(digits[0]) * 8, np.uint8) if digits else np.zeros(0, np.uint8)
    packed = np.packbits(np.ones(count, bool), bitorder="little")
    rows[:len(packed)] = packed
    everyone = rows.view(np.uint64)
    equal, left, kth = everyone, min(k, count), 0
    for place in range(len(digits) - 1, -1, -1):
        has = equal & digits[place]
        found = int(np.bitwise_count(has).sum())
        if found >= left:
            equal, kth = has, kth | 1 << place
        else:
            equal, left = equal & ~digits[place], left - found
    bound, above, equal = max(0, kth - slack), np.zeros_like(everyone), everyone
    for place in range(len(digits) - 1, -1, -1):
        if bound >> place & 1:
            equal = equal & digits[place]
        else:
            above |= equal & digits[place]
            equal = equal & ~digits[place]
    return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), count=count, bitorder="little"))


def search_block(query: np.ndarray, block: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of all rows of a block that may be among the k best."""
    ids, shift, slices, numbers = block
    rows = np.arange(len(ids))
    if len(ids) > k and query.any():
        # A negative component counts from the other end, so all weights are positive.
        flipped = np.where(query[:, None, None] < 0, ~slices, slices)
        weights = np.abs(query)
        unseen = int(weights.sum()) * ((1 << shift) - 1)
        rows = best_rows(added(flipped, weights), len(ids), k, -(-unseen >> shift))
    return ids[rows], numbers[rows] @ query


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest integer inner product for each query.

    Both have vec_id (long) and embedding (array of numbers); other columns are
    ignored. Components count as floor(256 * x). Returns query_id, rank (from
    1), vec_id and score; equal scores rank by vec_id; a row is no match for
    itself. Vectors that are null, empty, or have a null or non-finite component
    take no part, and only vectors of the query's length are compared. Fewer
    than k vectors give fewer rows, empty tables an empty result.
    """
    def whole(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        return (df.select(F.col("vec_id").cast("long"), x.alias("x")).where(F.size("x") > 0)
                .where(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
                .select("vec_id", F.transform("x", lambda v: F.floor(v * SCALE)).alias("numbers")))

    index, queries = saved(build_index(whole(vectors))), whole(queries)
    passes = -(-queries.count() // QUERIES)

    def answers(part: int) -> DataFrame:
        asked = [(x.vec_id, np.array(x.numbers, np.int64))
                 for x in queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).toLocalIterator()]

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = {}
            for batch in batches:
                for ids, least, shift, slices, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                    ids, size = np.frombuffer(ids, np.int64), len(least) // 8
                    block = ids, shift, np.frombuffer(slices, np.uint64).reshape(size, UPPER, -1), np.frombuffer(numbers, np.int64).reshape(-1, size)
                    for at, (name, query) in enumerate(asked):
                        if len(query) == size:
                            found, scores = search_block(query, block, k + 1)
                            if at in best:
                                found, scores = np.append(best[at][0], found), np.append(best[at][1], scores)
                            other = found != name
                            found, scores = found[other], scores[other]
                            order = np.lexsort((found, -scores))[:k]
                            best[at] = found[order], scores[order]
            for at, (found, scores) in best.items():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), asked[at][0])), pa.array(found), pa.array(scores)],
                                                 names=["query_id", "vec_id", "score"])

        return index.mapInArrow(search, "query_id long, vec_id long, score long")

    found = index.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    for part in range(passes):
        found = found.union(answers(part))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest of all embeddings for every fiftieth vec_id."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
