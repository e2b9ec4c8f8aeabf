"""Score the quality of texts with a small convolutional network over their bytes.

Learned filters of eight bytes run over the whole text. Their strongest response
is taken in each of many overlapping chunks; the highest and the lowest chunk of
each filter then describe the text, and a small dense layer turns that into one
probability. A text that is good but for one bad chunk can so be told from a
good one, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.labelled import held_out, labelled_sample
from shopframe.llm.shingles import row_slices, text_buffer

WIDTH, CODE, FILTERS, HIDDEN = 8, 4, 24, 16
HALF = 128            # bytes; a chunk is two halves, and each half is in two chunks
SAMPLE = 900          # texts for each label to learn from
SAMPLE_BYTES = 12_000
EPOCHS, RATE = 24, 0.01
ACCEPT = 0.3          # texts with this score or more are good


def halves(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text padded to two or more whole halves, and the first half of each."""
    data, offsets = text_buffer(column)
    count = np.maximum(2, -(-(np.diff(offsets) + WIDTH) // HALF))
    first = np.concatenate([[0], np.cumsum(count)])
    padded = np.zeros(first[-1] * HALF + WIDTH, np.uint8)
    for a, b, at in zip(offsets[:-1], offsets[1:], first):
        padded[at * HALF:at * HALF + b - a] = data[a:b]
    return padded, first


class Network:
    """The network's weights, with scoring and learning."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"code": (256, CODE), "filters": (WIDTH * CODE, FILTERS), "bias": (FILTERS,), "dense": (2 * FILTERS + 1, HIDDEN),
                  "dense_bias": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
        self.weights = {k: (rng.normal(size=s) / np.sqrt(s[0] if len(s) > 1 and k != "code" else 4)).astype(np.float32) * ("bias" not in k)
                        for k, s in shapes.items()}
        self.weights["code"][0] = 0  # padding

    def _responses(self, padded: np.ndarray, places: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """The strongest response of each filter in each half, and where it is."""
        w, total, best, where = self.weights, len(padded) // HALF, [], []
        for start in range(0, total, 64):
            end = min(total, start + 64)
            codes = w["code"][padded[start * HALF:end * HALF + WIDTH]].ravel()
            patches = np.lib.stride_tricks.as_strided(codes, ((end - start) * HALF, WIDTH * CODE), (4 * CODE, 4))
            found = (patches @ w["filters"]).reshape(end - start, HALF, FILTERS)
            if places:
                at = found.argmax(1)
                where.append(at + (np.arange(start, end) * HALF)[:, None])
                best.append(np.take_along_axis(found, at[:, None], 1)[:, 0])
            else:
                best.append(found.max(1))
        return np.maximum(np.concatenate(best) + w["bias"], 0), np.concatenate(where) if places else None

    def _described(self, padded: np.ndarray, half: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Highest and lowest chunk of each filter for each text, and how much of two halves it fills."""
        chunk = np.maximum(half[:-1], half[1:])
        inside = np.ones(len(chunk), bool)
        inside[first[1:-1] - 1] = False  # half in one text, half in the next
        heads = first[:-1] - np.arange(len(first) - 1)
        filled = [np.count_nonzero(padded[at * HALF:(at + 2) * HALF]) / (2 * HALF) for at in first[:-1]]
        return np.hstack([np.maximum.reduceat(chunk[inside], heads), np.minimum.reduceat(chunk[inside], heads),
                          np.array(filled, np.float32)[:, None]])

    def _output(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        hidden = np.maximum(x @ w["dense"] + w["dense_bias"], 0)
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ w["out"] + w["out_bias"], -30, 30)))

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is good; null counts as empty."""
        parts = [np.zeros(0)]
        for _, part in row_slices(column, 1 << 20):
            padded, first = halves(part)
            half, _ = self._responses(padded, False)
            parts.append(self._output(self._described(padded, half, first))[1])
        return np.concatenate(parts).astype(float)

    def _gradients(self, column: pa.Array, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        w, (padded, first) = self.weights, halves(column)
        half, where = self._responses(padded, True)
        x = self._described(padded, half, first)
        hidden, score = self._output(x)
        d_out = ((score - label) * weight / len(label)).astype(np.float32)
        d_hidden = np.outer(d_out, w["out"]) * (hidden > 0)
        d_x = d_hidden @ w["dense"].T * (x > 0)
        # Each described value comes from one place in the text, so only those patches matter.
        text = np.repeat(np.arange(len(label)), np.diff(first))
        d_filters, d_code = np.zeros_like(w["filters"]), np.zeros_like(w["code"])
        for f in range(FILTERS):
            for side in (f, f + FILTERS):
                hit = np.flatnonzero(half[:, f] == x[text, side])
                rows, at = np.unique(text[hit], return_index=True)
                data = padded[where[hit[at], f][:, None] + np.arange(WIDTH)]
                d = d_x[rows, side]
                d_filters[:, f] += d @ w["code"][data].reshape(len(rows), -1)
                np.add.at(d_code, data, d[:, None, None] * w["filters"][:, f].reshape(WIDTH, CODE))
        d_code[0] = 0
        return {"code": d_code, "filters": d_filters, "bias": d_x[:, :FILTERS].sum(0) + d_x[:, FILTERS:-1].sum(0), "dense": x.T @ d_hidden,
                "dense_bias": d_hidden.sum(0), "out": hidden.T @ d_out, "out_bias": d_out.sum(keepdims=True)}

    def learn(self, texts: list[str], labels: np.ndarray, seed: int = 11) -> Network:
        """Fit the weights with Adam; both labels weigh the same."""
        rng, column, labels = np.random.default_rng(seed), pa.array(texts, pa.string()), np.asarray(labels, np.float32)
        share = labels.mean() if len(labels) else 0.5
        weight = np.where(labels == 1, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3))
        mean, spread, step = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(3))
        turns = 0
        for epoch in range(EPOCHS):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), 32):
                rows, turns = order[start:start + 32], turns + 1
                rate = RATE * (1 - epoch / EPOCHS)
                for k, g in self._gradients(column.take(pa.array(rows)), labels[rows], weight[rows]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    spread[k] = 0.99 * spread[k] + 0.01 * g * g
                    step[k] = mean[k] / (1 - 0.9 ** turns) / (np.sqrt(spread[k] / (1 - 0.99 ** turns)) + 1e-6)
                    self.weights[k] = (self.weights[k] - rate * step[k]).astype(np.float32)
        return self


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """A network that has learned from a bounded sample of the labelled documents."""
    rows = labelled_sample(docs, labels, "quality", SAMPLE, SAMPLE_BYTES).collect()
    rows.sort(key=lambda x: x.text)
    return Network().learn([x.text for x in rows], np.array([x.label for x in rows]))


def with_quality(docs: DataFrame, network: Network) -> DataFrame:
    """The documents with a column ``score``; an existing one is replaced.

    Null and empty texts have the score of an empty text; repeated rows are
    scored alike.
    """
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(network.scores(column))

    return docs.withColumn("score", F.arrow_udf(score, "double")(F.col("text").cast("string")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of the whole documents table, learned from the labels table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    network = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_quality(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
