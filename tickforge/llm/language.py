"""Language identification by nearest centroid.

A text is a vector of letter trigrams, hashed into a fixed number of buckets,
weighted by TF-IDF and normalised. Each language has several centroids, found by
clustering its documents, so that different registers or spellings do not blur
into one. A text takes the language of the centroid with the largest cosine, and
is rejected if even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.sampling import fold
from tickforge.sources.tables import read_table

BUCKETS = 1 << 13
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)  # odd 32-bit constants that mix the three characters
SAMPLE_PER_LANGUAGE = 400   # documents clustered for each language
CENTROIDS = 3
ROUNDS = 8
UNKNOWN = "und"
BLOCK_CHARS = 1 << 20
ROWS_AT_ONCE = 256


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed trigrams centred on a letter; other characters count as blanks."""
    counts = np.zeros(BUCKETS, np.int64)
    text = text or ""
    for at in range(0, len(text), BLOCK_CHARS):
        block = f" {text[at:at + BLOCK_CHARS].lower()} "
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_letters()[codes], codes, np.uint32(0))
        mixed = codes[:-2] * np.uint32(MULTIPLIERS[0]) + codes[1:-1] * np.uint32(MULTIPLIERS[1]) + codes[2:] * np.uint32(MULTIPLIERS[2])
        mixed ^= mixed >> np.uint32(15)
        counts += np.bincount(mixed[codes[1:-1] > 0] % BUCKETS, minlength=BUCKETS)
    return counts


def vectors(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors, one row per text; a text without letters is all zeros."""
    counts = np.array([trigram_counts(t) for t in texts], np.float32).reshape(-1, BUCKETS)
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int = CENTROIDS, rounds: int = ROUNDS) -> np.ndarray:
    """Spherical k-means; starts from rows far from each other, so it needs no random numbers."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.array([rows[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


@dataclass
class LanguageModel:
    idf: np.ndarray
    languages: list[str]        # one entry per centroid
    centroids: np.ndarray


def inverse_document_frequency(texts: DataFrame) -> np.ndarray:
    """Smoothed IDF of each bucket over all rows of ``texts`` (text string)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found += trigram_counts(text) > 0
            rows += len(batch)
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.concatenate(([rows], found))})

    totals = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS + 1)
    for row in totals.collect():  # BUCKETS + 1 rows
        counts[row["bucket"] + 1] = row["n"]
    return np.log((1 + counts[0]) / (1 + counts[1:])).astype(np.float32) + np.float32(0.1)


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), rows without a language left out.

    Document frequencies come from all rows. Centroids come from about
    SAMPLE_PER_LANGUAGE documents of each language, drawn by a hash of their id,
    and are clustered in one task per language.
    """
    usable = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    idf = inverse_document_frequency(usable)
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.join(F.broadcast(sizes), "lang").where(draw * F.col("size") < SAMPLE_PER_LANGUAGE)

    def centres(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("text")
        points = vectors(rows["text"].tolist(), idf)
        points = points[points.any(axis=1)]
        found = cluster(points) if len(points) else points
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.tolist() for c in found]})

    learned = sample.select("lang", "text").groupBy("lang").applyInPandas(centres, "lang string, centroid array<float>").toPandas()
    learned = learned.sort_values("lang", kind="stable")
    return LanguageModel(idf, learned["lang"].tolist(), np.array(learned["centroid"].tolist(), np.float32).reshape(-1, BUCKETS))


def identify(model: LanguageModel, text: str | Column = "text", reject_below: float = 0.0) -> Column:
    """A struct (lang, score): the nearest centroid's language and its cosine, from 0 to 1.

    ``und`` with score 0 stands for null texts, texts without a letter and a
    model that has learned nothing; also for texts whose best cosine is under
    ``reject_below``, which then keep their score.
    """

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for at in range(0, len(texts), ROWS_AT_ONCE):
            points = vectors(texts.iloc[at:at + ROWS_AT_ONCE].tolist(), model.idf)
            known = points.any(axis=1) & (len(model.languages) > 0)
            if not known.any():
                parts.append(pd.DataFrame({"lang": UNKNOWN, "score": np.zeros(len(points))}))
                continue
            cosines = points @ model.centroids.T
            best = np.clip(cosines.max(axis=1), 0, 1) * known
            names = np.array(model.languages, object)[cosines.argmax(axis=1)]
            parts.append(pd.DataFrame({"lang": np.where(known & (best >= reject_below), names, UNKNOWN), "score": best.astype(float)}))
        return pd.concat(parts) if parts else pd.DataFrame({"lang": [], "score": []})

    return nearest(text)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document: (doc_id, held_out, lang_pred, score)."""
    docs = read_table(spark, base, "documents")
    model = train(docs.where(fold("doc_id", 5) != 0).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), identify(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
