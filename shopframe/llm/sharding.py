"""Deal documents into shards of even size, with copies of a text side by side.

Equal texts form groups. Large groups come first, the largest ahead: each goes
whole to the fullest shard that has room for it, and only one that fits nowhere is
cut, into as few parts as the room allows. Small groups follow, whole as well, and
then the documents without copies, which level the shards.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.graph import saved

SHARDS = 24
LARGE = 0.01      # share of an even shard from which a group is placed by itself
CELLS = 1 << 16   # small groups, and then single documents, are dealt out in so many parts
PARTS = 64        # a shard's documents are numbered in so many parts
HEAD = 8          # bytes that each document takes besides its text


def deal(rows: DataFrame, by: str, load: list[int]) -> DataFrame:
    """Add shard: rows with the same ``by`` stay together and go where ``load`` is least; it is brought up to date."""
    rows = rows.withColumn("cell", F.pmod(F.xxhash64(by, F.lit("cell")), F.lit(CELLS)).cast("int"))
    room, dealt = [(n, shard) for shard, n in enumerate(load)], []
    heapq.heapify(room)
    for size, cell in sorted(((int(n), cell) for cell, n in rows.groupBy("cell").agg(F.sum("size")).collect()), reverse=True):
        least, shard = room[0]
        heapq.heapreplace(room, (least + size, shard))
        load[shard] = least + size
        dealt.append((cell, shard))
    cells = rows.sparkSession.createDataFrame(dealt, "cell int, shard int")
    return rows.join(F.broadcast(cells), "cell").drop("cell")  # at most CELLS rows


def plan(groups: list[tuple[int, int, int]], load: list[int], even: float) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
    """Places for groups (bytes, key, documents), the largest first; ``load`` is brought up to date.

    Returns (key, shard) of each group, with a negative number in place of the
    shard if the group is cut, and the parts (number, first document, end, shard).
    """
    places, cut, parts = [], [], []

    def spread(size: int, key: int, count: int) -> None:
        number, first, each = -1 - len(cut), 0, size / count
        cut.append(key)
        places.append((key, number))
        while first < count:
            shard = min(range(len(load)), key=load.__getitem__)
            end = min(count, first + max(1, int((even - load[shard]) / each)))
            load[shard] += round((end - first) * each)
            parts.append((number, first, end, shard))
            first = end

    late = []
    for size, key, count in sorted(groups, reverse=True):
        fits = [shard for shard, n in enumerate(load) if n + size <= even]
        if fits:
            shard = max(fits, key=load.__getitem__)
            load[shard] += size
            places.append((key, shard))
        elif size > even:
            spread(size, key, count)
        else:
            late.append((size, key, count))
    for group in late:
        spread(*group)
    return places, parts


def together(copied: DataFrame, load: list[int], even: float) -> DataFrame:
    """Add shard to documents (doc_id, size, crc, key) that have copies; ``load`` is brought up to date."""
    large = copied.groupBy("key").agg(F.sum("size").alias("total"), F.count("*").alias("n")).where(F.col("total") >= LARGE * even)
    places, parts = plan([(int(x.total), x.key, x.n) for x in large.collect()], load, even)  # at most shards / LARGE groups
    spark = copied.sparkSession
    rows = copied.join(F.broadcast(spark.createDataFrame(places, "key long, shard int")), "key", "left")
    placed = rows.where("shard >= 0").unionByName(deal(rows.where("shard is null").drop("shard"), "key", load))
    if not parts:
        return placed
    pieces = F.broadcast(spark.createDataFrame(parts, "shard int, first long, end long, to int"))
    pieced = numbered(rows.where("shard < 0")).join(pieces, "shard").where("slot >= first and slot < end")
    return placed.unionByName(pieced.drop("shard", "slot", "first", "end").withColumnRenamed("to", "shard"))


def numbered(placed: DataFrame) -> DataFrame:
    """Add slot, a gapless number from 0 in each shard."""
    placed = saved(placed.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int")))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = counts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    return (placed.withColumn("at", F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1)
            .join(F.broadcast(before), ["shard", "part"])  # a row for each shard and part
            .withColumn("slot", (F.col("at") + F.col("before")).cast("long")).drop("part", "at", "before"))


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's shard and its place there: doc_id, size, text_crc32, shard, slot.

    ``docs`` has doc_id and text; other columns are ignored. ``size`` is the
    text's UTF-8 length and 8 bytes more; shards have nearly the same total.
    Equal texts share a shard unless they are too many for one, or for the room
    that larger groups leave in every shard. A null text counts as an empty one. Repeated rows are placed each; an empty table gives
    an empty result.
    """
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = saved(docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + HEAD).cast("long").alias("size"),
                             F.crc32(text).alias("crc"), F.xxhash64(text).alias("key")))
    even = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    often = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.lit(True).alias("copied"))
    rows = saved(rows.join(often, "key", "left"))
    load = [0] * shards
    placed = together(rows.where("copied").drop("copied"), load, even)
    placed = placed.unionByName(deal(rows.where("copied is null").drop("copied"), "doc_id", load))
    return numbered(placed).select("doc_id", "size", F.col("crc").alias("text_crc32"), "shard", "slot")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole documents table in 24 shards of nearly equal bytes."""
    return balanced_shards(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
