"""How far the vocabulary of each source is from its language and from the other sources.

Every group of documents (language and source) becomes a sparse array of term
ids and counts, in blocks of terms. A task takes the arrays of two groups for one
block, finds the terms that both have by a search of the shorter array in the
longer, and prices in both directions the terms of both, of one side only, and,
all at once, those that neither has. All amounts are whole numbers, so results do
not depend on how the work is divided.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.graph import saved

UNIT = 1_000_000_000     # probabilities are in billionths
LEAST_DOCUMENTS = 3      # a language keeps terms that occur in so many of its documents
TERM_RANKS = 200
BLOCK = 1 << 15          # term ids whose counts travel together
HELD = 1_000_000         # distinct terms a task counts before it hands them on
TERM = re.compile(rb"[a-z\x80-\xff]+")  # in UTF-8: letters, and all characters beyond ASCII


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with the term), in parts to be added up.

    Each group also has a row with a null term, so groups without terms are known.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, within = defaultdict(Counter), defaultdict(Counter)

        def rows() -> pa.RecordBatch:
            found = [(*group, term, n, within[group][term]) for group, terms in seen.items() for term, n in terms.items()]
            found += [(*group, None, 0, 0) for group in seen]
            columns = zip(*found) if found else [[]] * 5
            seen.clear(), within.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary()).cast(pa.string()) if i == 2 else pa.array(c, t)
                 for i, (c, t) in enumerate(zip(columns, (pa.string(), pa.string(), None, pa.int64(), pa.int64())))],
                names=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = TERM.findall(text.lower())  # of bytes, this lowers A-Z only
                seen[lang, source].update(terms)
                within[lang, source].update(set(terms))
            if sum(map(len, seen.values())) > HELD:
                yield rows()
        yield rows()

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    return docs.select(*names, text).mapInArrow(count, "lang string, source string, term string, n long, docs long")


def probability(n: np.ndarray | int, total: int, terms: int) -> np.ndarray | int:
    """Smoothed share of a term in billionths, at least 1."""
    return 1 + UNIT * (n + 1) // (total + terms)


def price(p: np.ndarray | int, q: np.ndarray | int) -> int:
    """Sum of the squared differences over the expected shares ``q``."""
    return int(((p - q) * (p - q) // q).sum())


def divergence(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], block: int, terms: int) -> tuple[int, int]:
    """What a block of terms adds to the divergence of group a from b, and of b from a.

    A group is its sorted term ids, their counts, and its count of all terms.
    ``block`` terms are in the block and ``terms`` in the whole vocabulary.
    """
    if len(a[0]) > len(b[0]):
        return divergence(b, a, block, terms)[::-1]
    place = np.searchsorted(b[0], a[0])
    both = place < len(b[0])
    both[both] = b[0][place[both]] == a[0][both]
    alone = np.ones(len(b[0]), bool)
    alone[place[both]] = False
    of_a, of_b, none_a, none_b = (np.asarray(probability(n, total, terms)) for n, total in (
        (a[1], a[2]), (b[1], b[2]), (0, a[2]), (0, b[2])))
    shares = [(of_a[both], of_b[place[both]]), (of_a[~both], none_b), (none_a, of_b[alone])]
    neither = block - len(a[0]) - int(alone.sum())
    return (sum(price(p, q) for p, q in shares) + neither * price(none_a, none_b),
            sum(price(q, p) for p, q in shares) + neither * price(none_b, none_a))


def source_divergence(docs: DataFrame) -> DataFrame:
    """Divergence of each source from the others of its language, and its most typical terms.

    ``docs`` has text, lang and source, of which null counts as ''; other columns
    are ignored. A term is a run of letters A-Z (counted as a-z) and characters
    beyond ASCII. A language keeps the terms that occur in at least 3 of its
    documents; repeated rows are documents of their own. Returns lang, source,
    part, item, value and rank: part ``pair`` has each other source of the
    language with the divergence over all kept terms (0 if there are none), part
    ``term`` the 200 terms whose share in the source exceeds that in the
    language most. Equal values rank by item. An empty table gives an empty result.
    """
    # All counts of a term meet in one task, so nothing is dealt out again until its id is known.
    counts = (term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).withColumn("row", F.monotonically_increasing_id()))
    same_term = Window.partitionBy("lang", "term")
    counts = saved(counts.select("lang", "source", "term", "n", "row", F.sum("docs").over(same_term).alias("docs"),
                                 F.sum("n").over(same_term).alias("lang_n"), F.min("row").over(same_term).alias("id"))
                   .where(F.col("term").isNull() | (F.col("docs") >= LEAST_DOCUMENTS)).drop("docs"))
    used = counts.where("term is not null").withColumn("block", F.floor(F.col("id") / BLOCK))
    terms = F.count_if(F.col("id") == F.col("row"))  # one row of each term gave it its id
    blocks = saved(used.groupBy("lang", "block").agg(terms.alias("size"), F.sum("n").alias("n")))
    langs = blocks.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("size").alias("terms"))
    groups = saved(counts.where("term is null").select("lang", "source")
                   .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                   .join(langs, "lang", "left").na.fill(0))

    arrays = used.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("counts"))
    sparse = saved(groups.join(blocks.drop("n"), "lang").join(arrays, ["lang", "source", "block"], "left")
                   .select("lang", "block", "size", "terms", "source", "total", "counts"))
    other = sparse.select("lang", "block", *(F.col(c).alias(f"other_{c}") for c in ("source", "total", "counts")))

    def price_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            def side(name: str) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
                for pairs, total in zip(batch.column(f"{name}counts"), batch.column(f"{name}total").to_pylist()):
                    ids, n = pairs.values.flatten() if pairs.is_valid else [pa.array([], pa.int64())] * 2
                    yield ids.to_numpy(), n.to_numpy(), total

            values = [divergence(a, b, size, terms) for a, b, size, terms in zip(
                side(""), side("other_"), batch.column("size").to_pylist(), batch.column("terms").to_pylist())]
            for (x, y), value in zip((("source", "other_source"), ("other_source", "source")), zip(*values)):
                yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column(x), batch.column(y), pa.array(value, pa.int64())],
                                                 names=["lang", "source", "item", "value"])

    priced = (sparse.join(other, ["lang", "block"]).where("source < other_source")
              .mapInArrow(price_pairs, "lang string, source string, item string, value long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    names = groups.select("lang", "source")
    pairs = (names.join(names.select("lang", F.col("source").alias("item")), "lang").where("source != item")
             .join(priced, ["lang", "source", "item"], "left").na.fill(0, ["value"]))

    def share(n: str, total: str) -> str:
        return f"1 + {UNIT}L * ({n} + 1) div ({total} + terms)"

    typical = (used.join(groups, ["lang", "source"])
               .select("lang", "source", F.col("term").alias("item"), F.expr(share("n", "total")).alias("p"), F.expr(share("lang_n", "lang_total")).alias("q"))
               .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.select("lang", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
              for name, part in (("pair", pairs), ("term", typical))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= TERM_RANKS))


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vocabularies of all sources of the documents table."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
