"""Text quality: a byte-level convolutional network in numpy.

A document is cut into overlapping chunks of bytes that cover all of it. Learned
filters slide over each chunk, the strongest response of each filter is kept,
and a small layer turns these maxima into one logit per chunk. The mean of the
logits gives the document's probability. Keeping maxima lets the network see
both odd characters and monotony: repeated words excite few filters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.sampling import fold
from tickforge.sources.tables import read_table

CHUNK = 512                 # bytes per chunk
STEP = 448                  # from one chunk's start to the next
WIDTH, STRIDE = 8, 2        # bytes a filter sees, and from one position to the next
EMBED, FILTERS, HIDDEN = 8, 32, 16
ROWS_AT_ONCE = 128          # chunks scored together
SAMPLE_PER_CLASS = 1_500    # labelled documents of each class used to fit, with their whole texts
STEPS, BATCH, RATE = 600, 128, 0.01
ACCEPT = 0.7                # documents scored below this are rejected


def chunk_matrix(text: str | None) -> np.ndarray:
    """All overlapping chunks of a text as rows of bytes; the last one is padded with zeros."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    rows = max(1, -(-(len(data) - CHUNK) // STEP) + 1)
    padded = np.zeros((rows - 1) * STEP + CHUNK, np.uint8)
    padded[:len(data)] = data
    return sliding_window_view(padded, CHUNK)[::STEP]


class QualityNetwork:
    """The network's weights, its forward pass and its training step."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            "embed": draw(256, EMBED) * 16, "filters": draw(WIDTH * EMBED, FILTERS), "bias": np.full(FILTERS, -2.5, np.float32),
            "hidden": draw(FILTERS, HIDDEN), "hidden_bias": np.zeros(HIDDEN, np.float32),
            "out": draw(HIDDEN, 1), "out_bias": np.zeros(1, np.float32),
        }

    def _maxima(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        embedded = w["embed"][chunks].reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, WIDTH * EMBED, axis=1)[:, ::STRIDE * EMBED]
        responses = np.ascontiguousarray(windows).reshape(-1, WIDTH * EMBED) @ w["filters"]
        responses = responses.reshape(len(chunks), -1, FILTERS)
        return responses, responses.max(axis=1) + w["bias"]

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        w = self.weights
        _, peaks = self._maxima(chunks)
        return (np.maximum(peaks @ w["hidden"] + w["hidden_bias"], 0) @ w["out"] + w["out_bias"])[:, 0]

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over a batch of chunks."""
        w = self.weights
        responses, peaks = self._maxima(chunks)
        hidden = np.maximum(peaks @ w["hidden"] + w["hidden_bias"], 0)
        logits = (hidden @ w["out"] + w["out_bias"])[:, 0]
        error = ((1 / (1 + np.exp(-logits)) - labels) / len(labels))[:, None].astype(np.float32)
        back_hidden = error @ w["out"].T * (hidden > 0)
        back_peaks = back_hidden @ w["hidden"].T
        at = responses.argmax(axis=1)[..., None] * STRIDE + np.arange(WIDTH)
        seen = chunks[np.arange(len(chunks))[:, None, None], at]
        vectors = w["embed"][seen].reshape(len(chunks), FILTERS, -1)
        embed = np.zeros_like(w["embed"])
        per_byte = back_peaks[..., None] * w["filters"].T
        np.add.at(embed, seen.ravel(), per_byte.reshape(-1, EMBED))
        return {
            "embed": embed, "filters": np.einsum("nf,nfk->kf", back_peaks, vectors), "bias": back_peaks.sum(0),
            "hidden": peaks.T @ back_hidden, "hidden_bias": back_hidden.sum(0), "out": hidden.T @ error, "out_bias": error.sum(0),
        }

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> "QualityNetwork":
        """Train with Adam on batches that hold as many documents of either label, as far as both occur.

        Each time a document is drawn, so is a chunk from anywhere in it.
        A third of the good chunks are cut to a random length, from one byte on:
        being short is no fault, though a short text excites few filters.
        """
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        classes = [rows for rows in (np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)) if len(rows)]
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(rows, BATCH // len(classes)) for rows in classes])
            batch = np.stack([documents[row][rng.integers(len(documents[row]))] for row in rows])
            length = np.where((labels[rows] == 1) & (rng.random(len(rows)) < 1 / 3), CHUNK ** rng.random(len(rows)), CHUNK)
            batch[np.arange(CHUNK) >= np.ceil(length)[:, None]] = 0
            for k, g in self.gradients(batch, labels[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                slope, size = mean[k] / (1 - 0.9**step), square[k] / (1 - 0.99**step)
                self.weights[k] -= (RATE * (1 - step / (steps + 1)) * slope / (np.sqrt(size) + 1e-7)).astype(np.float32)
        return self

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        """One probability per text: the mean logit of its chunks, squashed."""
        found, waiting, rows = [], [], 0
        total, count = [], []

        def flush():
            if waiting:
                stacked = np.concatenate([part for _, part in waiting])
                found.append((np.repeat([k for k, _ in waiting], [len(part) for _, part in waiting]), self.logits(stacked)))
                waiting.clear()

        for k, text in enumerate(texts):
            chunks = chunk_matrix(text)
            total.append(0.0)
            count.append(len(chunks))
            for at in range(0, len(chunks), ROWS_AT_ONCE):
                waiting.append((k, chunks[at:at + ROWS_AT_ONCE]))
                rows += len(waiting[-1][1])
                if rows >= ROWS_AT_ONCE:
                    flush()
                    rows = 0
        flush()
        if not total:
            return np.zeros(0)
        sums = np.bincount(np.concatenate([k for k, _ in found]), np.concatenate([x for _, x in found]), len(total))
        return 1 / (1 + np.exp(-sums / np.array(count)))


def labelled_texts(docs: DataFrame, labels: DataFrame, held_out: int = 2, folds: int = 4) -> pd.DataFrame:
    """(doc_id, quality, text) of a bounded sample of labelled documents outside the held-out fold.

    At most SAMPLE_PER_CLASS labels of each kind, chosen by a hash of their document's id. Of
    documents with the same id and text one is used.
    """
    usable = labels.where(fold("doc_id", folds) != held_out).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = None
    for label in (0, 1):
        some = usable.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        chosen = some if chosen is None else chosen.unionByName(some)
    # 2 * SAMPLE_PER_CLASS ids at most.
    joined = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return joined.select("doc_id", "quality", "text").distinct().toPandas()


def train(docs: DataFrame, labels: DataFrame) -> QualityNetwork:
    """Fit a network; with no usable labels it stays as initialised, scoring near 0.5."""
    sample = labelled_texts(docs, labels).sort_values(["doc_id", "quality", "text"])
    network = QualityNetwork()
    if len(sample):
        # Every run of CHUNK bytes in each text, without copying it.
        data = [np.frombuffer(text.encode().ljust(CHUNK, b"\0"), np.uint8) for text in sample["text"]]
        network.fit([sliding_window_view(one, CHUNK) for one in data], sample["quality"].to_numpy(np.float32))
    return network


def quality_score(network: QualityNetwork, text: str | Column = "text") -> Column:
    """The probability that a text is of good quality; null texts score as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.scores(texts))

    return score(text)


def keep_good(docs: DataFrame, network: QualityNetwork, accept: float = ACCEPT) -> DataFrame:
    """The documents that score at least ``accept``, with the columns they came with."""
    return docs.where(quality_score(network) >= accept)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document: (doc_id, held_out, score, predicted)."""
    docs = read_table(spark, base, "documents")
    network = train(docs, read_table(spark, base, "labels"))
    scored = docs.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), quality_score(network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
