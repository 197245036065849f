"""Line deduplication over overlapping windows of three lines.

A single line repeats by chance or by design (headings, licence notes). Three
consecutive lines that occur twice were copied. Every window of three lines is
hashed, windows that occur again anywhere in the corpus are found, and all lines
that a later occurrence covers are removed; overlapping windows merge.

Many texts keep a whole paragraph, or everything, on one line. So lines also end
inside it, at places that only the words around them choose, and after a sentence
rather than elsewhere. A copied passage thus falls into the same lines wherever it
was pasted, and one of 50 words nearly always holds three whole ones. These lines
have several words each, so that a name or a greeting that many texts share is no
window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tickforge.sources.tables import read_table

WINDOW = 3
APART = 3                   # words between the end of a line inside a paragraph and any other end, at least
TAIL = 8                    # characters before a gap between words that say how well a line may end there
SPACE, STOP = 1, 2
INSIDE = np.uint64(1 << 63)  # set in the rank of gaps that follow no sentence
# Kinds of characters by code; no white space has a higher code than the last.
KINDS = np.array([SPACE if chr(c).isspace() else STOP if chr(c) in ".!?" else 0 for c in range(0x3002)], np.uint8)
MIX = np.uint64(0x9E3779B97F4A7C15)
BETWEEN = "\n" * TAIL       # keeps texts that are read together apart
CHARS_AT_ONCE = 1_000_000
EMPTY = np.uint64(xxhash.xxh3_64_intdigest(""))
# Odd 64-bit constants that weight the lines of a window, for its code and for its check value.
CODE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
CHECK = np.array([0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)


def line_ends(text: str) -> np.ndarray:
    """Places of the white space characters that end lines, in a text that begins and ends with BETWEEN.

    Lines end at line breaks and at each gap between words that ranks lowest among
    its ``APART`` neighbours on both sides. Line breaks rank lowest, then gaps after
    a sentence, then others; among equals a hash of the characters before decides.
    """
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = KINDS.take(chars, mode="clip")
    spaces = np.flatnonzero(kinds[1:] == SPACE) + 1
    before = kinds[spaces - 1]
    breaks = chars[spaces] == ord("\n")
    # Of several spaces in a row the first is the gap.
    gap = np.flatnonzero(breaks | (before != SPACE))
    places, breaks, stops = spaces[gap], breaks[gap], before[gap] == STOP
    pairs = np.ndarray(len(chars) - 1, np.uint64, chars, strides=(4,))
    rank = np.zeros(len(places), np.uint64)
    for k in range(2, TAIL + 1, 2):
        rank = (rank ^ rank >> np.uint64(29)) * MIX + pairs[np.maximum(places - k, 0)]
    rank *= MIX
    rank ^= rank >> np.uint64(32)
    rank = np.where(stops, rank & ~INSIDE, rank | INSIDE)
    rank[breaks] = 0
    least = np.ones(len(places), bool)
    for k in range(1, APART + 1):
        lower = rank[k:] < rank[:-k]
        least[k:] &= lower
        least[:-k] &= ~lower
    return places[breaks | least]


class Windows:
    """The lines of some texts and their windows, each window with its text, code and check value."""

    def __init__(self, texts: list[str]):
        self.whole = BETWEEN + "".join(text + BETWEEN for text in texts)
        self.ends = line_ends(self.whole)
        places = self.ends.tolist()
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(self.whole[a + 1:b].strip()) for a, b in zip(places, places[1:])), np.uint64, len(places) - 1)
        self.filled = np.flatnonzero(hashes != EMPTY)
        hashes = hashes[self.filled]
        sizes = np.fromiter(map(len, texts), int, len(texts)) + len(BETWEEN)
        starts = len(BETWEEN) + np.cumsum(sizes) - sizes
        # Line k stands between ends k and k + 1; a text's lines are those from first to last, without the last.
        self.first = np.searchsorted(self.ends, starts - 1)
        self.last = np.searchsorted(self.ends, starts + sizes - len(BETWEEN))
        owner = np.searchsorted(self.first, self.filled, "right") - 1
        size = max(0, len(owner) - WINDOW + 1)
        self.at = np.flatnonzero(owner[:size] == owner[WINDOW - 1:])
        self.owner = owner[self.at]
        code, check = (sum(hashes[self.at + k] * weights[k] for k in range(WINDOW)) for weights in (CODE, CHECK))
        self.code, self.check = code.view(np.int64), (check >> np.uint64(32)).astype(np.uint32).view(np.int32)
        order = np.lexsort((self.code, self.owner))
        again = (np.diff(self.code[order]) == 0) & (np.diff(self.owner[order]) == 0)
        self.again = np.zeros(len(order), bool)         # whether the text has the window before
        self.again[order[1:][again]] = True


def _in_pieces(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about CHARS_AT_ONCE characters each."""
    start, size = 0, 0
    for n, text in enumerate(texts, 1):
        size += len(text)
        if size >= CHARS_AT_ONCE or n == len(texts):
            yield start, n
            start, size = n, 0


def corpus_windows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per document and distinct window: (doc, code, check)."""
    rows = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in _in_pieces(texts):
                windows = Windows(texts[start:stop])
                new = ~windows.again
                columns = [batch.column(0).take(pa.array(start + windows.owner[new])), pa.array(windows.code[new]), pa.array(windows.check[new])]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "code", "check"])

    return rows.mapInArrow(found, StructType([rows.schema["doc"], StructField("code", LongType()), StructField("check", IntegerType())]))


def cut_windows(texts: list[str], gone: list[np.ndarray | None]) -> list[tuple[str, int]]:
    """Each text without its windows in ``gone`` and without its own repetitions, and the number of lines removed."""
    windows = Windows(texts)
    covered = windows.again.copy()
    edges = np.searchsorted(windows.owner, np.arange(len(texts) + 1)).tolist()
    for n, codes in enumerate(gone):
        if codes is not None:
            own = slice(edges[n], edges[n + 1])
            covered[own] |= np.isin(windows.code[own], codes)
    results = [(text, 0) for text in texts]
    for n in np.unique(windows.owner[covered]).tolist():
        own = slice(edges[n], edges[n + 1])
        lines = np.unique(windows.at[own][covered[own]][:, None] + np.arange(WINDOW))
        first, last = windows.first[n], windows.last[n]
        places = windows.ends[first:last + 1].tolist()
        pieces = [windows.whole[a + 1:b] for a, b in zip(places, places[1:])]
        results[n] = _without_lines(pieces, [windows.whole[b] for b in places[1:]], set((windows.filled[lines] - first).tolist()))
    return results


def _without_lines(pieces: list[str], ends: list[str], removed: set[int]) -> tuple[str, int]:
    """The text of the lines that are not removed, and the number of those that are."""
    if not any(piece.strip() for k, piece in enumerate(pieces) if k not in removed):
        return "", len(removed)
    rows, row, touched = [], "", False
    for k, (piece, end) in enumerate(zip(pieces, ends)):
        if k in removed:
            touched = True
        else:
            row += piece if not row else ends[k - 1] + piece
        if end == "\n":
            # A row whose lines all went goes with its line break; others keep theirs.
            if row or not touched:
                rows.append(row)
            row, touched = "", False
    return "\n".join(rows), len(removed)


def without_windows(text: str, gone: str) -> Column:
    """A struct (text, removed): ``cut_windows`` over columns; null texts stay null, null codes are none."""

    @F.pandas_udf("text string, removed long")
    def cut(texts: pd.Series, codes: pd.Series) -> pd.DataFrame:
        filled, codes = ["" if t is None else t for t in texts], list(codes)
        rows = [row for a, b in _in_pieces(filled) for row in cut_windows(filled[a:b], codes[a:b])]
        found = pd.DataFrame(rows, columns=["text", "removed"]).astype({"text": object})
        return found.assign(text=found["text"].where(texts.notna().to_numpy(), None))

    return cut(text, gone)


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove lines covered by a repeated window, except at its first occurrence.

    First means the smallest id (null first), then the earliest line. All rows
    and columns of ``docs`` stay; ``text`` changes, and ``removed_lines`` (long)
    is added or replaced. Null texts stay null. Texts of fewer than three filled
    lines have no window and stay as they are. Rows with the same id count as one
    document: what they share with each other stays. A text whose filled lines
    all go becomes empty.
    """
    windows = corpus_windows(docs, doc_id, text)
    held = windows.groupBy("code", "check").agg(
        F.min("doc").alias("first"), F.max(F.col("doc").isNull()).alias("unnamed"), F.count(F.lit(1)).alias("n"))
    # Rebalanced, so that adaptive execution can split the join where a window is very common.
    repeated = held.where("n > 1").select("code", "check", F.when(~F.col("unnamed"), F.col("first")).alias("first")).hint("rebalance")
    later = windows.join(repeated, ["code", "check"]).where(~F.col("doc").eqNullSafe(F.col("first")))
    gone = later.groupBy("doc").agg(F.collect_set("code").alias("__gone")).withColumnRenamed("doc", "__doc")
    joined = docs.join(gone, F.col(doc_id).eqNullSafe(F.col("__doc")), "left").withColumn("__cut", without_windows(text, "__gone"))
    names = [F.col("__cut.text").alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"]
    return joined.select(*names, F.col("__cut.removed").alias("removed_lines"))


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """The documents table without repeated passages: (doc_id, text, removed_lines)."""
    return remove_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))
