"""Benchmark decontamination: documents that contain a benchmark item.

Windows as long as an item are laid over the text, and their SimHash fingerprints
are looked up among those of the items. What the lookup finds is compared by the
weighted similarity of word shingles, which decides. Besides the whole window, its
halves have fingerprints: a change at one end leaves the other half as it was.

The lookup is complete: with radius r the 64 bits are cut into r + 1 blocks, and
two fingerprints within r bits agree on at least one whole block.

Most places need no window. An item can only be similar enough to a stretch of text
that shares many of its shingles with the benchmark, so windows start where a shared
shingle would put an item's first word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.sources.sinks import materialize
from tickforge.sources.tables import read_table
from tickforge.workdir import new_run_dir

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 11                     # bits in which the fingerprints of a window and an item, or of their halves, may differ
INDEX_CHARS = 4_000_000         # benchmark text per index; larger benchmarks take several, one after the other
WORDS = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def shingles(words: list[str]) -> Counter:
    """Word shingles with their counts; a shorter text is one shingle."""
    if not words:
        return Counter()
    return Counter(tuple(words[k:k + SHINGLE]) for k in range(max(1, len(words) - SHINGLE + 1)))


def fingerprint(words: list[str]) -> int:
    """64-bit SimHash of the words, weighted by how often they occur."""
    hashes = np.array([xxhash.xxh64_intdigest(w.encode()) for w in words], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(words)).tobytes(), "big")


def fingerprints(words: list[str], half: int) -> list[int | None]:
    """The fingerprints of the words and of those before and from ``half``; null where there are none."""
    return [fingerprint(part) if part else None for part in (words, words[:half], words[half:])]


class BenchmarkIndex:
    """Benchmark items by the blocks of their fingerprints."""

    def __init__(self, items: Iterable[tuple[int, str]], radius: int = RADIUS, similarity: float = SIMILARITY):
        self.radius, self.similarity = radius, similarity
        self.items = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        self.prints = [fingerprints(words, len(words) // 2) for _, words in self.items]
        edges = [round(k * 64 / (radius + 1)) for k in range(radius + 2)]
        self.blocks = [(a, (1 << b - a) - 1) for a, b in zip(edges, edges[1:])]
        self.by_block = defaultdict(list)
        self.vocabulary: dict[str, int] = {}
        places = defaultdict(set)
        for n, (_, words) in enumerate(self.items):
            for key in self._keys(len(words), self.prints[n]):
                self.by_block[key].append(n)
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            for offset, code in enumerate(self._codes(np.array(numbers, np.uint64)).tolist()):
                places[code].add((len(words), offset))
        self.places = dict(places)
        self.codes = np.array(sorted(places), np.uint64)
        # Items shorter than a shingle: where their words stand, there is a window.
        self.short = {tuple(words) for _, words in self.items if len(words) < SHINGLE}

    def _keys(self, size: int, prints: list[int | None]) -> Iterator[tuple[int, int, int, int]]:
        """One key per fingerprint and block: (words, which part, which block, its bits)."""
        for part, print_ in enumerate(prints):
            if print_ is None:
                continue
            for block, (shift, mask) in enumerate(self.blocks):
                yield size, part, block, print_ >> shift & mask

    @staticmethod
    def _codes(numbers: np.ndarray) -> np.ndarray:
        """One code per shingle of word numbers; 0 where a word is not in any item."""
        n = len(numbers) - SHINGLE + 1
        if n < 1:
            return np.zeros(0, np.uint64)
        codes, known = np.zeros(n, np.uint64), np.ones(n, bool)
        for k in range(SHINGLE):
            codes = (codes ^ numbers[k:k + n]) * MIX
            codes ^= codes >> np.uint64(29)
            known &= numbers[k:k + n] > 0
        return np.where(known, codes, np.uint64(0))

    def near(self, size: int, prints: list[int | None]) -> list[int]:
        """Every item of ``size`` words with a fingerprint at most ``radius`` bits from the one of the same part."""
        found = {(n, key[1]) for key in self._keys(size, prints) for n in self.by_block.get(key, ())}
        return sorted({n for n, part in found if (self.prints[n][part] ^ prints[part]).bit_count() <= self.radius})

    def leaks(self, text: str | None) -> list[tuple[int, float, int]]:
        """(item_id, similarity, first word) for each item the text contains, at its best place."""
        words, best = words_of(text), {}
        number = self.vocabulary.get
        numbers = np.fromiter((number(w, 0) for w in words), np.uint64, len(words))
        codes = self._codes(numbers)
        at = np.searchsorted(self.codes, codes)
        known = (codes > 0) & (self.codes[np.minimum(at, len(self.codes) - 1)] == codes) if len(self.codes) else np.zeros(len(codes), bool)
        before = [0, *np.cumsum(known).tolist()]
        windows = set()
        for p in np.flatnonzero(known).tolist():
            for size, offset in self.places[int(codes[p])]:
                # A window may begin before the text or end after it, where an item is cut off.
                start, full = p - offset, size - SHINGLE + 1
                if before[min(start + full, len(codes))] - before[max(0, start)] >= self.similarity * full - 1e-9:
                    windows.add((start, size))
        for size in {len(key) for key in self.short}:
            windows.update((p, size) for p in range(len(words) - size + 1) if tuple(words[p:p + size]) in self.short)
        for start, size in sorted(windows):
            first = max(0, start)
            window = words[first:start + size]
            seen = shingles(window)
            for n in self.near(size, fingerprints(window, max(0, start + size // 2 - first))):
                item = shingles(self.items[n][1])
                shared = (seen & item).total()
                alike = shared / (seen.total() + item.total() - shared)
                if alike >= self.similarity and alike > best.get(n, (0, 0))[0]:
                    best[n] = (alike, first)
        return [(self.items[n][0], alike, first) for n, (alike, first) in sorted(best.items())]


def index_count(benchmark: DataFrame, index_chars: int = INDEX_CHARS) -> int:
    """How many indexes of about ``index_chars`` characters ``benchmark`` takes."""
    return 1 + (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // index_chars


def benchmark_index(benchmark: DataFrame, number: int = 0, count: int = 1) -> BenchmarkIndex:
    """Index the given one of ``count`` parts of ``benchmark`` (item_id, text)."""
    part = benchmark.where("text is not null").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number)
    return BenchmarkIndex(map(tuple, part.select("item_id", "text").orderBy("item_id", "text").collect()))


def leaks(index: BenchmarkIndex, text: str | Column = "text") -> Column:
    """The indexed items that a text contains, as an array of (item_id, similarity, first_word).

    Null, empty and unrelated texts give an empty array. Letter case, punctuation
    and white space do not matter. Items without words are never found.
    """

    @F.pandas_udf("array<struct<item_id: long, similarity: double, first_word: int>>")
    def found(texts: pd.Series) -> pd.Series:
        rows = [index.leaks(t) for t in texts]
        return pd.Series([[{"item_id": i, "similarity": s, "first_word": w} for i, s, w in row] for row in rows], dtype=object)

    return found(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, index_chars: int = INDEX_CHARS) -> DataFrame:
    """Benchmark items found in ``docs`` (doc_id, text): (doc_id, item_id, similarity, first_word).

    Each index takes one pass over the texts. Its findings are written before the next
    one is built, so driver and tasks hold one index however large the benchmark is.
    Repeated documents and items have repeated findings; null ids stay null.
    """
    count, parts = index_count(benchmark, index_chars), []
    for number in range(count):
        leak = F.explode(leaks(benchmark_index(benchmark, number, count))).alias("leak")
        found = docs.select("doc_id", leak).select("doc_id", "leak.*")
        parts.append(materialize(found, new_run_dir(docs.sparkSession, "leaks")) if number < count - 1 else found)
    return reduce(DataFrame.unionByName, parts)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, index_chars: int = INDEX_CHARS) -> DataFrame:
    """The documents that contain no benchmark item, with the columns they came with.

    As in ``find_leaks``, each index takes one pass, over the documents that the last one left.
    """
    count = index_count(benchmark, index_chars)
    for number in range(count):
        docs = docs.where(F.size(leaks(benchmark_index(benchmark, number, count))) == 0)
        if number < count - 1:
            docs = materialize(docs, new_run_dir(docs.sparkSession, "leaks"))
    return docs


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in the documents table: (doc_id, item_id, similarity, first_word)."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
