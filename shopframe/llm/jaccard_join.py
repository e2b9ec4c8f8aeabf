"""Which documents share at least three quarters of their word shingles.

The join splits the universe of shingles by hash into segments. Two sets that
differ in few elements must agree on whole segments, so documents only meet
where a segment's subset is equal. The steps:

1. Every document becomes its set of shingle hashes; equal sets count once.
2. Sizes fall into bands. A band has more segments than two of its sets can
   differ in; each set enters as many subsets as its own largest possible
   difference needs, plus one. It may choose which: the subsets with the most
   elements that are not common across the corpus come first, so a passage in
   very many documents does not draw them together. For the smallest sets a
   single segment with its one-deletion neighbourhood is cheaper, and is used.
3. Documents that share a subset with another are candidates. Those that also
   share one of their rarest elements form groups. Linked sets always do, while
   a passage in many documents ties no groups together, so groups stay small
   however large the table is.
4. The sets of each group are compared exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.graph import components, holds, links_by_key, membership, narrow, nodes, saved, widen
from shopframe.llm.shingles import mix, shingle_sets

BAND = 1.5         # each size band ends at this multiple of its start
SPARE = 0.3        # share of further segments to choose from
COMMON_SHARE = 300  # a shingle is common if one in so many documents of a batch has it
COMMON_MOST = 50_000
BLOCK = 1024       # sets compared with each other in one task
FEW = 8            # sets of a task that are compared by their sorted elements, without a matrix
CHUNK = 4096       # sets whose elements are dealt out together


def bands(most: int = 1 << 40) -> np.ndarray:
    """First size of each band; the first holds sets that differ in one element at most."""
    starts = [1, 7]
    while starts[-1] < most:
        starts.append(int(np.ceil(starts[-1] * BAND)))
    return np.array(starts)


_STARTS = bands()


def set_id(tokens: np.ndarray) -> int:
    """A 64-bit name of a set, as a signed integer."""
    return int(mix(np.array([mix(tokens).sum() + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def subsets(tokens: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Keys of the segment subsets that a set enters, in its band and, if it can have partners there, the next."""
    size, keys = len(tokens), []
    own = int(np.searchsorted(_STARTS, size, "right")) - 1
    mixed = mix(tokens ^ np.uint64(0x5851F42D4C957F2D))
    for band in (own, own + 1):
        largest = min(int(_STARTS[band + 1]) - 1, size * 4 // 3)
        if largest < _STARTS[band]:
            break
        salt = np.uint64(band << 40)
        if band == 0:  # the whole set, and the set without each element
            total = mixed.sum()
            keys.append(mix(np.append(total, total - mixed) + salt))
            continue
        differ = (size + largest) // 7
        segments = int((2 * (_STARTS[band + 1] - 1) // 7 + 1) * (1 + SPARE)) + 1
        # Tokens are sorted hashes, so a segment is a stretch of them.
        segment = ((tokens >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        heads = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        key = mix(np.add.reduceat(mixed, heads) + segment[heads] + salt)
        if len(heads) > differ + 1:
            count = np.diff(np.append(heads, size))
            rare = count - np.add.reduceat(common.astype(np.int64), heads)
            # The order depends on a subset's content alone: both sets of a pair rank a shared one alike.
            key = key[np.lexsort((key, -count, -rare))[:differ + 1]]
        elif len(heads) < segments:  # empty segments may be all that agrees
            left = np.setdiff1d(np.arange(segments, dtype=np.uint64), segment[heads])
            key = np.append(key, mix(left + salt)[:differ + 1 - len(heads)])
        keys.append(key)
    return np.concatenate(keys)


def _described(docs: DataFrame) -> DataFrame:
    """Rows of documents (doc_id, n, set_id) and of shingles common in a batch (token, seen)."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1)))
            sizes = np.array([len(x) for x in sets], np.int64)
            names = pa.array([set_id(x) if len(x) else None for x in sets], pa.int64())
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), names, none],
                                             names=["doc_id", "n", "set_id", "token"])
            tokens, seen = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            often = seen >= max(4, len(sets) // COMMON_SHARE)
            none = pa.nulls(int(often.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([none, pa.array(seen[often].astype(np.int64)), none, pa.array(tokens[often].view(np.int64))],
                                             names=["doc_id", "n", "set_id", "token"])

    return docs.mapInArrow(describe, "doc_id long, n long, set_id long, token long")


def _candidates(docs: DataFrame, common: np.ndarray) -> DataFrame:
    common = np.sort(np.append(common, np.uint64(2**64 - 1)))

    def keyed(batch: pa.RecordBatch):
        seen = set()
        for tokens in shingle_sets(batch.column(0)):
            if len(tokens) and (name := set_id(tokens)) not in seen:
                seen.add(name)
                keys = subsets(tokens, common[np.searchsorted(common, tokens)] == tokens)
                yield keys, np.full(len(keys), name, np.int64)

    return links_by_key(docs.select("text"), keyed)


def _sets(docs: DataFrame, wanted: bytes) -> DataFrame:
    """Distinct sets (set_id, tokens) of the documents that the bitmap holds."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for tokens in shingle_sets(batch.column(0)):
                if len(tokens) and (name := set_id(tokens)) not in found and holds(wanted, np.array([name]))[0]:
                    found[name] = narrow(tokens)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())],
                                             names=["set_id", "tokens"])

    return docs.select("text").mapInArrow(read, "set_id long, tokens binary").dropDuplicates(["set_id"])


def _common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as one matrix product per stretch of the shared elements."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    tokens, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    column = np.cumsum(shared) - 1
    keep = shared[place]
    owner, column = owner[keep], column[place[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, (1 << 22) // len(sets))
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(sets), min(width, int(shared.sum()) - start)), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        counts += has @ has.T
    return counts


def _few_counts(task: np.ndarray, sizes: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of sets that share elements within tasks of at most FEW sets each, and how many they share.

    ``task`` rises from set to set. In the order of task, element and set, two
    sets with an element in common stand less than FEW places apart.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(task[owner].astype(np.uint64) << np.uint64(40) | tokens, kind="stable")
    owner, tokens = owner[order], tokens[order]
    common = np.zeros(len(sizes) * FEW, np.int64)
    for k in range(1, FEW):
        same = np.flatnonzero((tokens[k:] == tokens[:-k]) & (task[owner[k:]] == task[owner[:-k]]))
        common += np.bincount(owner[same] * FEW + owner[same + k] - owner[same], minlength=len(common))
    pair = np.flatnonzero(common)
    return pair // FEW, pair // FEW + pair % FEW, common[pair]


def _compare(table: pa.Table) -> pa.Table:
    """Exact links within blocks, or between two: each linked set's smallest reachable set and its linked documents.

    Rows with the same root, left and right are a task of their own.
    """
    keys = [table[c].to_numpy() for c in ("right", "left", "root")]
    order = np.lexsort(keys)
    new = np.append(True, np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0))
    names, copies, left, right, part = (table[c].to_numpy()[order] for c in ("set_id", "copies", "left", "right", "part"))
    packed = table["tokens"].to_pylist()
    sets = [widen(packed[i]) for i in order]
    sizes = np.array([len(x) for x in sets])
    heads = np.flatnonzero(new)
    count = np.diff(np.append(heads, len(names)))
    few = np.flatnonzero(np.repeat((count > 1) & (count <= FEW), count))
    pairs = []
    if len(few):
        a, b, common = _few_counts((np.cumsum(new) - 1)[few], sizes[few], np.concatenate([sets[i] for i in few]))
        pairs.append((few[a], few[b], common))
    for first, n in zip(heads[count > FEW], count[count > FEW]):
        common = np.triu(_common_counts(sets[first:first + n]), 1)
        a, b = np.nonzero(common)
        pairs.append((first + a, first + b, common[a, b].astype(np.int64)))
    a, b, common = (np.concatenate(x) for x in zip(*pairs)) if pairs else (heads[:0],) * 3
    # Pairs inside a block belong to the task of that block.
    linked = (7 * common >= 3 * (sizes[a] + sizes[b])) & (a != b) & ((left[a] == right[a]) | (part[a] != part[b]))
    a, b = np.append(a[linked], b[linked]), np.append(b[linked], a[linked])
    root = names.copy()
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, before[b])
        if (root == before).all():
            break
    links = np.zeros(len(names), np.int64)
    np.add.at(links, a, copies[b])
    found = np.unique(a)
    return pa.table({"a": names[found], "b": root[found], "links": links[found]})


def _rarest(sets: DataFrame, buckets: int) -> DataFrame:
    """The rarest elements (rare) of each set that can have a link, by set_id.

    Linked sets share three quarters of their elements. So if all elements are
    put in one order, two linked sets also share one among the first quarter, and
    one more, of each. Rare elements come first, as few unlinked sets share them.
    Sets that have more than a quarter of their elements to themselves are left
    out. Elements are dealt out by hash and counted there; then they go back to
    the chunk of sets that they came from, those seen once as two bytes each.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), CHUNK):
                names, packed = (batch.column(i).slice(first, CHUNK) for i in (0, 1))
                tokens = [widen(x) for x in packed.to_pylist()]
                sizes = np.array([len(x) for x in tokens], np.int64)
                owner, tokens = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes), np.concatenate(tokens)
                bucket = (tokens % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = [(i, names[0].as_py(), narrow(tokens[order[a:b]]), owner[order[a:b]].tobytes(), None, None)
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                rows[0] = (*rows[0][:4], names.to_numpy(zero_copy_only=False).tobytes(), sizes.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), *[pa.binary()] * 4))],
                    names=["bucket", "chunk", "tokens", "owner", "names", "sizes"])

    def count(table: pa.Table) -> pa.Table:
        parts = [widen(x) for x in table["tokens"].to_pylist()]
        _, place, seen = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        seen = np.split(np.minimum(seen, 65535).astype(np.uint16)[place], np.cumsum([len(x) for x in parts])[:-1])
        rows = []
        for tokens, owner, n in zip(parts, table["owner"].to_pylist(), seen):
            owner, shared = np.frombuffer(owner, np.uint16), n > 1
            rows.append((owner[~shared].tobytes(), owner[shared].tobytes(), narrow(tokens[shared]), n[shared].tobytes()))
        columns = dict(zip(("alone", "owner", "tokens", "seen"), (pa.array(x, pa.binary()) for x in zip(*rows))))
        return pa.table({"chunk": table["chunk"], **columns, "names": table["names"], "sizes": table["sizes"]})

    def choose(table: pa.Table) -> pa.Table:
        names, sizes = (np.frombuffer(next(x for x in table[c].to_pylist() if x), np.int64) for c in ("names", "sizes"))
        alone, owner, seen = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint16) for c in ("alone", "owner", "seen"))
        tokens = widen(b"".join(table["tokens"].to_pylist()))
        left = sizes // 4 + 1 - np.bincount(alone, minlength=len(names))
        order = np.lexsort((tokens, seen, owner))
        owner, tokens = owner[order], tokens[order]
        heads = np.searchsorted(owner, np.arange(len(names)))
        can = np.flatnonzero(left > 0)
        return pa.table({"set_id": names[can], "rare": pa.array([narrow(tokens[a:a + n]) for a, n in zip(heads[can], left[can])], pa.binary())})

    dealt = sets.select("set_id", "tokens").mapInArrow(deal, "bucket int, chunk long, tokens binary, owner binary, names binary, sizes binary")
    counted = dealt.groupBy("bucket").applyInArrow(
        count, "chunk long, alone binary, owner binary, tokens binary, seen binary, names binary, sizes binary")
    return counted.groupBy("chunk").applyInArrow(choose, "set_id long, rare binary")


def _by_rare_element(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rare = [widen(x) for x in batch.column(1).to_pylist()]
    if rare:
        yield mix(np.concatenate(rare)), np.repeat(batch.column(0).to_numpy(), [len(x) for x in rare])


def exact_links(sets: DataFrame, count: int) -> DataFrame:
    """Exact links between the sets that share a rare element, directly or through others.

    ``sets`` has about ``count`` rows of set_id (once each), n (elements), copies
    (documents with that set) and tokens. It is best dealt out by set_id and not
    saved: then one shuffle of it serves both sides of the first join. Sets that
    share rare elements form groups. Linked sets differ by a third
    in size at most, so a group is cut into steps of that ratio, and sets meet
    only those of their own step and the next. Large steps are cut into blocks,
    and each task compares two. Most groups are tiny, so the tasks of single-block
    steps are handed over many at a time. Returns a, b and links: for each linked
    set and task, a set it can reach there, and the documents linked with it.
    """
    buckets = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // CHUNK)
    sets = saved(sets.join(_rarest(sets, buckets), "set_id"))
    groups = components(links_by_key(sets.select("set_id", "rare"), _by_rare_element))
    sets = sets.drop("rare").join(groups.withColumnRenamed("node", "set_id"), "set_id")

    def step(n: str) -> Column:
        return F.floor(F.log(F.col(n).cast("double")) / np.log(4 / 3) - 1e-9).cast("int")

    blocks = sets.groupBy("root", step("n").alias("step")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # For each step, the blocks of it and of its neighbours.
    around = blocks.select("root", "step", "blocks", *(F.lit(None).cast("int").alias(c) for c in ("below", "above"))).unionByName(
        blocks.select("root", (F.col("step") + 1).alias("step"), F.lit(None).cast("int").alias("blocks"), F.col("blocks").alias("below"),
                      F.lit(None).cast("int").alias("above"))).unionByName(
        blocks.select("root", (F.col("step") - 1).alias("step"), F.lit(None).cast("int").alias("blocks"), F.lit(None).cast("int").alias("below"),
                      F.col("blocks").alias("above"))).groupBy("root", "step").agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("blocks", "below", "above"))).where("blocks > 0")
    # A block is named step * 2^32 + number; the name also tells which block a set is from.
    name = lambda shift, number: (F.col("step") + shift).cast("long") * (1 << 32) + number

    def named(count: str, shift: int) -> Column:
        numbers = F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(numbers, lambda i: name(shift, i))

    others = F.concat(named("below", -1), named("blocks", 0), named("above", 1))
    dealt = (sets.withColumn("step", step("n")).join(around, ["root", "step"])
             .withColumn("part", name(0, F.pmod(F.xxhash64("set_id"), "blocks"))).withColumn("other", F.explode(others))
             .withColumn("beside", F.shiftright("other", 32) - F.col("step"))
             .withColumn("single", (F.col("blocks") == 1) & (F.when(F.col("beside") < 0, F.col("below")).when(F.col("beside") > 0, F.col("above")).otherwise(1) == 1))
             .select("root", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"),
                     "part", "set_id", "copies", "tokens", "single"))
    task = F.xxhash64("root", "left", "right")
    dealt = dealt.withColumn("batch", F.when(F.col("single"), F.pmod(task, F.lit(4 * buckets))).otherwise(task)).drop("single")
    return saved(dealt.groupBy("batch").applyInArrow(_compare, "a long, b long, links long"))


def jaccard_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a shingle-set similarity of 0.75 or more.

    ``docs`` has doc_id (long) and text; other columns are ignored. Returns one
    row per input row: doc_id, n_shingles (size of its set), component_id (the
    smallest doc_id reachable by links, itself included) and n_links (linked
    documents). Null, empty and all-space texts have no set and no links, so
    they stand alone; repeated rows are linked like other equal texts. An empty
    table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = saved(_described(docs))
    common = (described.where("token is not null").groupBy("token").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "token").limit(COMMON_MOST).toPandas()["token"].to_numpy(np.int64))
    rows = described.where("token is null").select("doc_id", "n", "set_id")
    distinct = rows.where("set_id is not null").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first"), F.min("n").alias("n"))

    near = saved(nodes(_candidates(docs, common.view(np.uint64))).withColumnRenamed("node", "set_id")
                 .join(distinct, "set_id").select("set_id", "n", "copies"))
    compared = exact_links(_sets(docs, membership(near, "set_id")).join(near, "set_id"), near.count())
    group = components(compared.select("a", "b"))
    links = compared.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    known = (distinct.drop("n").join(group.withColumnRenamed("node", "set_id"), "set_id", "left").join(links, "set_id", "left")
             .withColumn("root", F.coalesce("root", "set_id")))
    firsts = known.groupBy("root").agg(F.min("first").alias("component_id"))
    known = known.join(firsts, "root").select("set_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(known, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return jaccard_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
