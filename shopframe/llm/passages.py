"""Find passages that repeat across documents, exactly or nearly.

Texts are cut into paragraphs by their own words: one starts where the hash of a
word pair is the least of all within a few words on both sides. So a passage is
cut alike wherever it stands, also in the middle of a line. Then:

1. Each paragraph is the set of its five-word shingles, put in order of their
   hashes. Two sets with a similarity of 0.75 always share one of the first
   quarter, and one more, of each; paragraphs that do are candidates.
2. Candidates are compared exactly, and links form components.
3. Paragraphs of a component that spans documents are repeats. Neighbouring
   repeats make up a passage, and passages of at least 20 words are reported.
4. A changed word can part a passage into shorter ones. Those are extended into
   the words around them, as far as most of the shingles there stand in other
   documents too, and are reported from 30 words on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.graph import components, holds, links_by_key, membership, narrow, nodes, saved, widen
from shopframe.llm.jaccard_join import exact_links
from shopframe.llm.shingles import WIDTH, characters_before, mix, row_slices, runs, text_buffer, words

REACH = 6             # words on both sides; paragraphs have 7 words or more, 13 on average
PASSAGE = 20          # words
EXTENDED = 30         # words of a passage that is only found by extension
AGREE = 6             # least number of ten shingles in the extension that others have too

_LOW = np.uint64(2**40 - 1)


def paragraph_starts(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First words of the paragraphs of all texts whose words lie between ``bounds``."""
    first = np.unique(bounds[:-1][np.diff(bounds) > 0])
    if len(hashes) <= 2 * REACH:
        return first
    pair = mix(hashes[:-1] + hashes[1:] * np.uint64(0x9E3779B97F4A7C15))
    at = np.flatnonzero((pair[REACH:-REACH] < pair[REACH - 1:-REACH - 1]) & (pair[REACH:-REACH] <= pair[REACH + 1:len(pair) - REACH + 1])) + REACH
    for k in range(2, REACH + 1):
        at = at[(pair[at] < pair[at - k]) & (pair[at] <= pair[at + k])]
    text = np.searchsorted(bounds, at, "right") - 1
    return np.union1d(first, at[(at - bounds[text] > REACH) & (bounds[text + 1] - at > REACH + 1)])


class Paragraphs:
    """The paragraphs of a text column that have at least one shingle."""

    def __init__(self, column: pa.Array):
        self.column = column
        self.word_starts, self.word_ends, hashes, bounds = words(column)
        self.hashes, self.bounds = hashes, bounds
        starts = paragraph_starts(hashes, bounds)
        ends = np.append(starts[1:], len(hashes))
        number = np.arange(len(starts)) - np.searchsorted(starts, bounds)[np.searchsorted(bounds, starts, "right") - 1]
        long = ends - starts >= WIDTH
        self.starts, self.ends, self.number = starts[long], ends[long], number[long]
        self.rows = np.searchsorted(bounds, self.starts, "right") - 1
        count = self.ends - self.starts - WIDTH + 1
        self.heads = np.cumsum(count) - count
        within = np.arange(count.sum()) - np.repeat(self.heads - self.starts, count)
        self.runs = runs(hashes, WIDTH)
        self.shingles = self.runs[within] if len(count) else hashes[:0]
        mixed = mix(self.shingles)
        self.names = mix(np.add.reduceat(mixed, self.heads) + count.astype(np.uint64)).view(np.int64) if len(count) else self.heads

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles of each paragraph, as rising numbers of 40 bits, and how many each has."""
        ends, shingles, sizes = np.append(self.heads, len(self.shingles)), [self.shingles[:0]], [self.heads[:0]]
        for first in range(0, len(self.heads), 1 << 24):  # the paragraph's number takes the other 24 bits
            bounds = ends[first:first + (1 << 24) + 1]
            owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64) << np.uint64(40), np.diff(bounds))
            found = np.sort(owner | self.shingles[bounds[0]:bounds[-1]] & _LOW)
            found = found[np.append(True, found[1:] != found[:-1])]
            shingles.append(found & _LOW)
            sizes.append(np.bincount((found >> np.uint64(40)).astype(np.int64)))
        return np.concatenate(shingles), np.concatenate(sizes)

    def leading(self) -> tuple[np.ndarray, np.ndarray]:
        """The first quarter, and one more, of each paragraph's distinct shingles by hash, as keys, with the paragraph's name."""
        shingles, size = self.sets()
        most = size // 4 + 1
        heads = np.cumsum(most) - most
        first = np.arange(most.sum()) + np.repeat(np.cumsum(size) - size - heads, most)
        return mix(shingles[first]), np.repeat(self.names, most)


def _seen(docs: DataFrame) -> DataFrame:
    """Each paragraph text (name) with the smallest and largest document that has it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, part in row_slices(batch.column(1)):
                found = Paragraphs(part)
                order = np.argsort(found.names)
                names, doc = found.names[order], ids[first + found.rows[order]]
                if len(names):
                    heads = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[heads]), pa.array(np.minimum.reduceat(doc, heads)), pa.array(np.maximum.reduceat(doc, heads))],
                        names=["name", "low", "high"])

    return docs.mapInArrow(read, "name long, low long, high long").groupBy("name").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def _near(docs: DataFrame) -> DataFrame:
    """Paragraph texts (node) that are near another one, with their component (root)."""
    def keyed(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, part in row_slices(batch.column(0), 1 << 20):
            found = Paragraphs(part)
            if len(found.names):
                yield found.leading()

    texts = docs.select("text")
    near = saved(nodes(links_by_key(texts, keyed)))
    wanted = membership(near, "node")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in row_slices(batch.column(0)):
                found = Paragraphs(part)
                shingles, size = found.sets()
                once = np.zeros(len(size), bool)
                once[np.unique(found.names, return_index=True)[1]] = True
                once &= holds(wanted, found.names)
                ends = np.append(0, np.cumsum(5 * size[once])).astype(np.int32)
                tokens = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
                    None, pa.py_buffer(ends), pa.py_buffer(narrow(shingles[np.repeat(once, size)]))])
                yield pa.RecordBatch.from_arrays([pa.array(found.names[once]), tokens], names=["set_id", "tokens"])

    sets = (texts.mapInArrow(read, "set_id long, tokens binary").dropDuplicates(["set_id"])
            .join(near.withColumnRenamed("node", "set_id"), "set_id")
            .withColumn("copies", F.lit(1).cast("long")).withColumn("n", (F.length("tokens") / 5).cast("long")))
    return components(exact_links(sets, near.count()).select("a", "b"))


def _pack(values: np.ndarray) -> bytes:
    """Numbers of 32 bits that rise slowly or repeat, in little space: the steps between them, compressed by byte."""
    steps = np.diff(values, prepend=np.uint32(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``_pack`` packed."""
    steps = np.frombuffer(pa.decompress(data, 4 * count, "zstd"), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view(np.uint32).ravel(), dtype=np.uint32)


def _reach(shared: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words of each repeat in one text once it is extended on both sides.

    ``shared`` tells for each shingle of the text whether other documents have it.
    Each side is extended to where agreement outweighs the rest by most.
    """
    total = np.append(0, np.cumsum(np.where(shared, 10 - AGREE, -AGREE)))
    highest = np.flatnonzero(total == np.maximum.accumulate(total[::-1])[::-1])
    lowest = np.flatnonzero(total == np.minimum.accumulate(total))
    until = highest[np.searchsorted(highest, ends - WIDTH + 1)] + WIDTH - 1
    return until - lowest[np.searchsorted(lowest, starts, "right") - 1]


def _extended(docs: DataFrame, copies: DataFrame, wanted: bytes) -> DataFrame:
    """Repeats in short passages (doc_id, paragraph) that go on around them, with the extended passage's words.

    All shingles of all documents are dealt out by hash, and those that several
    documents have go back, as places, to the slice of texts that they came from.
    """
    places = membership(copies.where(F.col("passage_words") < PASSAGE).select(
        F.col("doc_id").bitwiseXOR(F.shiftleft("paragraph", 12)).alias("place")), "place")
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.count() // 8192)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, part in row_slices(batch.column(1)):
                found, chunk = Paragraphs(part), chunk + 1
                at = np.flatnonzero(holds(wanted, found.names))
                at = at[holds(places, ids[first + found.rows[at]] ^ (found.number[at] << 12))]
                length = np.diff(found.bounds)
                row = np.repeat(np.arange(len(length)), length)
                word = np.flatnonzero(np.arange(len(row)) + WIDTH <= found.bounds[row + 1])
                if not len(word):
                    continue
                keys, doc = found.runs[word], mix(ids.view(np.uint64)[first + row[word]]).astype(np.uint32)
                bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                keys, doc, word = keys[order], doc[order], word[order].astype(np.uint32)
                rows = [(i, chunk, narrow(keys[a:b]), _pack(doc[a:b]), _pack(word[a:b]), None, None)
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                repeats = np.stack([ids[first + found.rows[at]], found.number[at], found.starts[at], found.ends[at]])
                rows[0] = (*rows[0][:5], found.bounds.astype(np.int64).tobytes(), repeats.astype(np.int64).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), *[pa.binary()] * 5))],
                    names=["bucket", "chunk", "keys", "docs", "words", "bounds", "repeats"])

    def share(table: pa.Table) -> pa.Table:
        packed = table["keys"].to_pylist()
        parts, doc = ([_unpack(x, len(k) // 5) for x, k in zip(table[c].to_pylist(), packed)] for c in ("words", "docs"))
        keys, doc = widen(b"".join(packed)), np.concatenate(doc)
        order = np.argsort(keys)
        keys, doc = keys[order], doc[order]
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        several = np.minimum.reduceat(doc, heads) < np.maximum.reduceat(doc, heads)
        shared = np.zeros(len(keys), bool)
        shared[order] = np.repeat(several, np.diff(np.append(heads, len(keys))))
        marks = np.split(shared, np.cumsum([len(x) for x in parts])[:-1])
        return pa.table({"chunk": table["chunk"], "words": pa.array([x[m].tobytes() for x, m in zip(parts, marks)], pa.binary()),
                         "bounds": table["bounds"], "repeats": table["repeats"]})

    def extend(table: pa.Table) -> pa.Table:
        bounds, repeats = (np.frombuffer(next(x for x in table[c].to_pylist() if x is not None), np.int64) for c in ("bounds", "repeats"))
        shared = np.zeros(bounds[-1], bool)
        shared[np.frombuffer(b"".join(table["words"].to_pylist()), np.uint32)] = True
        ids, number, starts, ends = repeats.reshape(4, -1)
        words, rows = np.zeros(len(ids), np.int64), np.searchsorted(bounds, starts, "right") - 1
        heads = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else rows
        for a, b in zip(heads, np.append(heads[1:], len(rows))):
            low, high = bounds[rows[a]], bounds[rows[a] + 1]
            words[a:b] = _reach(shared[low:high - WIDTH + 1], starts[a:b] - low, ends[a:b] - low)
        far = words >= EXTENDED
        return pa.table({"doc_id": ids[far], "paragraph": number[far], "extended": words[far]})

    dealt = docs.mapInArrow(deal, "bucket int, chunk long, keys binary, docs binary, words binary, bounds binary, repeats binary")
    marked = dealt.groupBy("bucket").applyInArrow(share, "chunk long, words binary, bounds binary, repeats binary")
    return marked.groupBy("chunk").applyInArrow(extend, "doc_id long, paragraph long, extended long").distinct()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Paragraphs within passages that also stand in other documents.

    ``docs`` has doc_id (long) and text; other columns are ignored. Returns
    doc_id, paragraph (its number in the text), start and end (in characters),
    words, passage_words (of all neighbouring repeats together, or of the passage
    as extended past changed words), component_id,
    first_doc (the smallest doc_id with that paragraph) and removed: whether a
    document with a smaller id has it, so that this copy can go. Null, empty and
    short texts have no passages; text repeated within one document alone is no
    repeat. Repeated rows count as one document. An empty table gives an empty
    result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    near = _near(docs).select(F.col("node").alias("name"), "root")
    seen = saved(_seen(docs).join(near, "name", "left").where("low < high or root is not null")
                 .withColumn("component_id", F.coalesce("root", "name")).drop("root"))
    spread = seen.groupBy("component_id").agg(F.min("low").alias("first_doc"), F.max("high").alias("last")).where("first_doc < last")
    repeats = saved(seen.select("name", "component_id").join(spread.drop("last"), "component_id"))
    wanted = membership(repeats, "name")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in row_slices(batch.column(1)):
                found = Paragraphs(part)
                at = np.flatnonzero(holds(wanted, found.names))
                rows, (data, offsets) = found.rows[at], text_buffer(part)
                before = characters_before(data)
                start, end = ((before[x] - before[offsets[rows]]).astype(np.int64) for x in (found.word_starts[found.starts[at]], found.word_ends[found.ends[at] - 1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + rows)), pa.array(found.number[at]), pa.array(start),
                     pa.array(end), pa.array(found.ends[at] - found.starts[at]), pa.array(found.names[at])],
                    names=["doc_id", "paragraph", "start", "end", "words", "name"])

    copies = docs.mapInArrow(read, "doc_id long, paragraph long, start long, end long, words long, name long").join(repeats, "name").drop("name")
    in_order = F.col("paragraph") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("paragraph"))
    copies = saved(copies.withColumn("run", in_order).withColumn("passage_words", F.sum("words").over(Window.partitionBy("doc_id", "run"))).drop("run"))
    long = F.col("passage_words") >= PASSAGE
    extended = copies.where(~long).join(_extended(docs, copies, wanted), ["doc_id", "paragraph"])
    return (copies.where(long).unionByName(extended.withColumn("passage_words", F.col("extended")).drop("extended"))
            .select("doc_id", "paragraph", "start", "end", "words", "passage_words", "component_id", "first_doc",
                    (F.col("doc_id") > F.col("first_doc")).alias("removed")))


def repeated_document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages of the whole documents table."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
