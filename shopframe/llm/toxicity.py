"""Score the toxicity of texts by weak supervision.

Many weak voters look at a text: each is a word or a word beginning from a
lexicon that is gathered where toxic texts use it far more than others. A
generative label model estimates how often each voter is right and which voters
only repeat each other, and turns the votes into posterior labels. A linear
classifier learns from those and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.labelled import held_out, labelled_sample
from shopframe.llm.shingles import Known, mix, row_slices, text_buffer

SAMPLE = 4000          # texts for each label to learn from
SAMPLE_BYTES = 100_000
BEGINNINGS = (4, 5, 6, 7, 8, 9)  # bytes
VOTERS = 400
SUPPORT = 4            # toxic texts that a voter must occur in, and
SHARE = 0.02           # share of them
RATIO = 8              # times as common in toxic texts as in others

# Letters in lower case; signs, digits and white space part words.
_LETTER = np.zeros(256, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings in a text column, and their rows."""
    data, offsets = text_buffer(column)
    letters = np.append(_LETTER[data], np.zeros(64, np.uint8)).astype(np.uint64)
    inside = letters > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    begins[cuts] |= inside[cuts]
    starts = np.flatnonzero(begins)
    rows, hashes, at = np.searchsorted(offsets, starts, "right") - 1, np.zeros(len(starts), np.uint64), starts.copy()
    found, words, of = [], np.arange(len(starts)), []
    for length in range(1, 33):  # a longer word counts by its first 32 bytes
        hashes[words] = hashes[words] * np.uint64(0x100000001B3) + letters[at[words]]
        at[words] += 1
        going = (letters[at[words]] > 0) & ~begins[at[words]]
        ended = words if length == 32 else words[~going]
        found.append(mix(hashes[ended]))
        of.append(ended)
        if length in BEGINNINGS:
            found.append(mix(hashes[words] + np.uint64(length)))
            of.append(words)
        words = words[going]
    return np.concatenate(found), rows[np.concatenate(of)]


def lexicon(sample: DataFrame) -> np.ndarray:
    """The terms that speak most for a toxic text, from texts with a label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy()
            for first, part in row_slices(batch.column(0)):
                hashes, rows = terms(part)
                order = np.lexsort((rows, hashes))
                hashes, rows = hashes[order], rows[order]
                once = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)]
                toxic = label[first + rows[once]] == 1
                found, at = np.unique(hashes[once], return_inverse=True)
                hits = np.bincount(at, toxic, len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(hits), pa.array(np.bincount(at, minlength=len(found)) - hits)],
                    names=["term", "toxic", "other"])

    sizes = dict(sample.groupBy("label").count().collect())
    scale = sizes.get(1, 0) / max(1, sizes.get(0, 0))
    odds = (F.col("toxic") + 0.5) / (F.col("other") * scale + 0.5)
    chosen = (sample.mapInArrow(count, "term long, toxic long, other long").groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .where((F.col("toxic") >= max(SUPPORT, SHARE * sizes.get(1, 0))) & (odds >= RATIO)).orderBy(F.desc(F.col("toxic") * F.log(odds)), "term").limit(VOTERS))
    return np.array([x.term for x in chosen.select("term").collect()], np.int64).view(np.uint64)


class Voters:
    """Counts of each lexicon entry in texts, and of all terms in a last column."""

    def __init__(self, entries: np.ndarray):
        self.known = Known(entries) if len(entries) else None
        self.size = len(entries)

    def counts(self, column: pa.Array) -> np.ndarray:
        result = np.zeros((len(column), self.size + 1))
        for first, part in row_slices(column) if self.size else ():
            found, rows = terms(part)
            at, entry = self.known.find(found)
            np.add.at(result, (first + rows[at], entry), 1)
            result[first:first + len(part), -1] = np.bincount(rows, minlength=len(part))
        return result


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior probability of a toxic text from binary votes; a voter that is silent abstains.

    The last voter speaks where all others are silent. How often each speaks in
    either class is estimated from the posteriors, anchored by the given labels,
    and both are updated in turn. Voters that still agree with each other within
    the classes share their weight.
    """
    posterior, prior = labels.astype(float), np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    for _ in range(rounds):
        toxic = (posterior + labels) / 2
        speaks = [(np.clip((part @ votes + 0.1) / (part.sum() + 1), 1e-4, 1)) for part in (1 - toxic, toxic)]
        left = votes - np.outer(toxic, speaks[1]) - np.outer(1 - toxic, speaks[0])
        length = np.sqrt((left ** 2).sum(0)) + 1e-9
        together = left.T @ left / np.outer(length, length)
        share = 1 / np.maximum(1, np.where(together > 0.3, together, 0).sum(0))
        posterior = 1 / (1 + np.exp(-np.clip(votes @ (share * np.log(speaks[1] / speaks[0])) + np.log(prior / (1 - prior)), -30, 30)))
    return posterior


class Classifier:
    """A linear classifier over the voters' counts."""

    def __init__(self, voters: Voters):
        self.voters, self.weights = voters, np.zeros(2 * voters.size + 3)

    def _inputs(self, counts: np.ndarray) -> np.ndarray:
        counts, terms = counts[:, :-1], counts[:, -1:]
        total, often = counts.sum(1, keepdims=True), 1000 / (terms + 1000)
        return np.hstack([np.log1p(counts), np.log1p(counts * often), np.log1p(total * often), total > 0, np.ones((len(counts), 1))])

    def learn(self, counts: np.ndarray, target: np.ndarray, turns: int = 400) -> Classifier:
        """Fit to posterior labels by gradient descent with momentum; both classes weigh the same."""
        x, speed = self._inputs(counts), np.zeros(len(self.weights))
        share = np.clip(target.mean(), 0.01, 0.99) if len(target) else 0.5
        weight = (target / share + (1 - target) / (1 - share)) / 2
        for _ in range(turns):
            slope = x.T @ ((self._score(x) - target) * weight) / max(1, len(target)) + 1e-4 * self.weights
            speed = 0.9 * speed - 0.2 * slope
            self.weights = self.weights + speed
        return self

    def _score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; null counts as empty."""
        return self._score(self._inputs(self.voters.counts(column)))


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier that has learned from a bounded sample of the labelled documents."""
    sample = labelled_sample(docs, labels, "toxic", SAMPLE, SAMPLE_BYTES)
    voters = Voters(lexicon(sample))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = voters.counts(batch.column(0)).astype("<f4")
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in counts], pa.binary()), batch.column(1)], names=["counts", "label"])

    rows = sorted(sample.mapInArrow(vote, "counts binary, label int").collect())
    counts = np.array([np.frombuffer(x.counts, "<f4") for x in rows], float).reshape(len(rows), voters.size + 1)
    there = counts[:, :-1] > 0
    often = counts[:, :-1] * 1000 > 2 * (counts[:, -1:] + 1000)
    votes = np.hstack([there, often, ~there.any(1, keepdims=True)]).astype(float)  # the last voter speaks for clean texts
    return Classifier(voters).learn(counts, label_model(votes, np.array([x.label for x in rows], float)))


def with_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The documents with a column ``score``; an existing one is replaced.

    Null and empty texts have the score of a text without any lexicon entry;
    repeated rows are scored alike.
    """
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(classifier.scores(column))

    return docs.withColumn("score", F.arrow_udf(score, "double")(F.col("text").cast("string")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity scores of the whole documents table, learned from the labels table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    classifier = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_toxicity(docs.select("doc_id", "text"), classifier).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
