"""Candidate links from shared keys, and connected components, as Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.session import shared_dir

_EMPTY = np.zeros(0, np.int64)


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read back, so lost executors cost no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def narrow(tokens: np.ndarray) -> bytes:
    """40 bits of each hash: enough to tell the elements of a few thousand sets apart, in little space."""
    return np.ascontiguousarray(tokens).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def widen(data: bytes) -> np.ndarray:
    """The hashes that ``narrow`` packed."""
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view(np.uint64).ravel()


def stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tie ids with the same key to the smallest of them.

    Returns the distinct keys with their smallest id, and the distinct links
    (id, smallest id): one fewer than members for each key, never all pairs.
    """
    if not len(keys):
        return keys, ids, _EMPTY, _EMPTY
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    least = np.minimum.reduceat(ids, heads)
    hub = np.repeat(least, np.diff(np.append(heads, len(keys))))
    tied = ids != hub
    links = np.unique(np.stack([ids[tied], hub[tied]], 1), axis=0) if tied.any() else np.zeros((0, 2), np.int64)
    return keys[heads], least, links[:, 0], links[:, 1]


def links_by_key(docs: DataFrame, keyed: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Links (a, b) that connect all ids sharing a 64-bit key, over the whole table.

    ``keyed`` yields, for a batch of rows, arrays of uint64 keys and int64 ids.
    Ids that share a key inside a batch are tied there, and only one of them
    travels on for that key; so a key held by a third of all rows reaches the
    next task once per batch. Keys travel packed, dealt out by their high bits.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = [int(i * 2**64 // buckets) for i in range(1, buckets)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = np.array(edges, np.uint64)
        for batch in batches:
            found = list(keyed(batch))
            if not found:
                continue
            keys, ids, a, b = stars(*(np.concatenate(x) for x in zip(*found)))
            at = [0, *np.searchsorted(keys, cuts), len(keys)]
            rows = [(i, keys[s:e], ids[s:e]) for i, (s, e) in enumerate(zip(at, at[1:])) if e > s]
            packed = []
            for i, k, v in rows:
                table, place = np.unique(v, return_inverse=True)
                small = np.uint16 if len(table) <= 1 << 16 else np.uint32
                packed.append((i, narrow(k),
                               table.tobytes(), place.astype(small).tobytes(), None, None))
            for s in range(0, len(a), 100_000):
                packed.append((int(a[s] % buckets), b"", b"", b"", a[s:s + 100_000].tobytes(), b[s:s + 100_000].tobytes()))
            if packed:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*packed), (pa.int32(), *[pa.binary()] * 5))],
                    names=["bucket", "keys", "ids", "place", "a", "b"])

    def tie(table: pa.Table) -> pa.Table:
        keys, ids, pairs = [], [], [np.zeros((0, 2), np.int64)]
        for k, v, p, a, b in zip(*(table[c].to_pylist() for c in ("keys", "ids", "place", "a", "b"))):
            if a is not None:
                pairs.append(np.stack([np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)], 1))
                continue
            n = len(k) // 5
            keys.append(widen(k))
            ids.append(np.frombuffer(v, np.int64)[np.frombuffer(p, np.uint16 if len(p) == 2 * n else np.uint32)])
        if keys:
            _, _, a, b = stars(np.concatenate(keys), np.concatenate(ids))
            pairs.append(np.stack([a, b], 1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    packed = docs.mapInArrow(pack, "bucket int, keys binary, ids binary, place binary, a binary, b binary")
    return packed.groupBy("bucket").applyInArrow(tie, "a long, b long").distinct()


def nodes(links: DataFrame) -> DataFrame:
    """Each node with a link, once: column node."""
    return links.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns node, root.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest neighbour, then its smaller ones. Each step is a
    minimum per node, combined before the shuffle, joined back to the links.
    """
    def step(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = both.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        return moved.where("a != b").distinct()

    pairs = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        pairs = saved(step(step(pairs, True), False))
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now


def membership(df: DataFrame, column: str, bits: int = 1 << 22) -> bytes:
    """A bitmap of ``bits`` bits with the hashed values of a long column set.

    Its size is fixed, so it can go to every task. A value that is in the
    column always tests true; others seldom do while few bits are set, so it
    only saves work ahead of an exact join.
    """
    at = F.pmod(F.col(column), F.lit(bits))
    words = (df.groupBy(F.shiftright(at, 5).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(pmod({column}, {bits}), 32)))")).alias("bits")).toPandas())
    full = np.zeros(bits // 32, np.uint32)
    full[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return full.tobytes()


def holds(bitmap: bytes, values: np.ndarray) -> np.ndarray:
    """Which values may be in the column that ``membership`` read."""
    table = np.frombuffer(bitmap, np.uint32)
    at = values.astype(np.int64) % (32 * len(table))
    return (table[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1
