"""Near-duplicate detection: SimHash fingerprints linked by a binary trie self-join.

Texts that differ in a few words get fingerprints that differ in a few bits.
All fingerprints within a bit distance of each other are found by walking a
binary trie against itself: a pair of trie nodes carries the number of bits in
which their prefixes differ, and the pair is dropped as soon as that number
exceeds the allowed distance.

The trie is spread over the cluster by rotation. With distance r, the 64 bits
are cut into r + 1 blocks; two fingerprints within r bits agree on at least one
whole block, so each fingerprint enters one trie per block, rotated to bring
that block to the root, and the walk allows no difference inside it. Subtries
below the first few root bits are independent tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.components import connected_components
from tickforge.sources.sinks import materialize
from tickforge.sources.tables import read_table
from tickforge.workdir import new_run_dir

BITS = 64
HASH_SEED = 42
SUBTRIE_TARGET = 4_096      # fingerprints per subtrie task, on average
SUBTRIE_LIMIT = 262_144     # larger subtries are cut into slices that meet pairwise
FRONTIER = 1 << 19          # node pairs walked at once
LEAF_PAIRS = 64             # node pairs this small are compared directly
SHINGLE_BLOCK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of one text, unsigned; 0 for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A bit is set if it is set in over half the XXH64 hashes of the
    word shingles, repeats included; a text shorter than one shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLE_BLOCK):
        spans = zip(starts[at:min(n, at + SHINGLE_BLOCK)].tolist(), last[at:at + SHINGLE_BLOCK].tolist())
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def simhash_column(text: str | Column, shingle: int = 4) -> Column:
    """The fingerprint of a text column as a signed long (same 64 bits)."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def _cross(lo, hi, other_lo, other_hi):
    """All index pairs between each range [lo, hi) and its partner range."""
    wide = other_hi - other_lo
    size = (hi - lo) * wide
    pair = np.repeat(np.arange(len(lo)), size)
    k = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return lo[pair] + k // wide[pair], other_lo[pair] + k % wide[pair]


def trie_pairs(codes: np.ndarray, fixed: int, radius: int):
    """Walk the trie over sorted distinct 64-bit ``codes`` against itself.

    Yields arrays (i, j) of positions whose codes agree in the first ``fixed``
    bits and differ in at most ``radius`` others. A trie node is the range of
    codes that share a prefix. The frontier of node pairs is cut into pieces
    that are finished one after the other, which bounds memory.
    """
    if len(codes) < 2:
        return
    zero = np.zeros(1, np.int64)
    stack = [(0, zero, zero + len(codes), zero, zero + len(codes), zero)]
    while stack:
        level, lo, hi, lo2, hi2, errors = stack.pop()
        small = (hi - lo) * (hi2 - lo2) <= LEAF_PAIRS
        if small.any():
            i, j = _cross(lo[small], hi[small], lo2[small], hi2[small])
            differ = codes[i] ^ codes[j]
            near = (i < j) & (np.bitwise_count(differ) <= radius)
            if fixed:
                near &= differ >> np.uint64(BITS - fixed) == 0
            if near.any():
                yield i[near], j[near]
        lo, hi, lo2, hi2, errors = (x[~small] for x in (lo, hi, lo2, hi2, errors))
        if not len(lo):
            continue
        if len(lo) > FRONTIER:
            half = len(lo) // 2
            stack.append((level, lo[half:], hi[half:], lo2[half:], hi2[half:], errors[half:]))
            lo, hi, lo2, hi2, errors = (x[:half] for x in (lo, hi, lo2, hi2, errors))
        bit = np.uint64(1 << (BITS - 1 - level))
        keep = ~np.uint64((int(bit) << 1) - 1 & (1 << BITS) - 1)
        mid, mid2 = (np.clip(np.searchsorted(codes, codes[a] & keep | bit), a, b) for a, b in ((lo, hi), (lo2, hi2)))
        same = lo == lo2
        apart = errors + 1
        children = [(lo, mid, lo2, mid2, errors), (mid, hi, mid2, hi2, errors), (lo, mid, mid2, hi2, apart)]
        crossed = (mid, hi, lo2, mid2, apart)
        children.append(tuple(x[~same] for x in crossed))
        budget = radius if level >= fixed else 0
        merged = [np.concatenate(parts) for parts in zip(*children)]
        alive = (merged[1] > merged[0]) & (merged[3] > merged[2]) & (merged[4] <= budget)
        stack.append((level + 1, *(x[alive] for x in merged)))


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union the sets of each pair; ``labels`` holds the smallest position of each set."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return labels
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := labels[labels], labels):
            labels = up


def _blocks(radius: int) -> list[tuple[int, int]]:
    """(first bit, width) of each of the radius + 1 blocks, from the highest bit."""
    edges = [round(k * BITS / (radius + 1)) for k in range(radius + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def link_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (node, other) that connect all distinct ``simhash`` values within ``radius`` bits.

    Each subtrie task returns a spanning forest of the pairs it finds rather
    than the pairs, so a dense group of near copies yields one link per member.
    """
    blocks = _blocks(radius)
    total = fingerprints.count()
    root_bits = min(min(w for _, w in blocks), max(0, math.ceil(math.log2(max(1, total / SUBTRIE_TARGET)))))
    block = F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(F.shiftleft("simhash", at), BITS - root_bits).alias("subtrie") if root_bits else F.lit(0).cast("long").alias("subtrie"))
        for k, (at, _) in enumerate(blocks)
    ]))
    placed = fingerprints.select("simhash", block.alias("place")).select("simhash", "place.*")
    # At most (radius + 1) * 2^width rows: one per block and subtrie.
    slices = placed.groupBy("block", "subtrie").agg(F.ceil(F.count(F.lit(1)) / SUBTRIE_LIMIT).cast("int").alias("slices"))
    cut = placed.join(F.broadcast(slices), ["block", "subtrie"]).withColumn("slice", F.pmod(F.hash("simhash"), "slices"))
    met = cut.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    cells = met.select("simhash", "block", "subtrie", F.least("slice", "partner").alias("low"), F.greatest("slice", "partner").alias("high"))

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        at, width = blocks[int(cell["block"].iloc[0])]
        plain = cell["simhash"].to_numpy(np.int64).view(np.uint64)
        turned = plain << np.uint64(at) | plain >> np.uint64(BITS - at) if at else plain
        order = np.argsort(turned)
        plain, turned = plain[order].view(np.int64), turned[order]
        labels = np.arange(len(turned))
        for i, j in trie_pairs(turned, width, radius):
            labels = _merge(labels, i, j)
        linked = labels != np.arange(len(turned))
        return pd.DataFrame({"node": plain[linked], "other": plain[labels[linked]]})

    return cells.groupBy("block", "subtrie", "low", "high").applyInPandas(link, "node long, other long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per input row: (doc_id, text_hash, simhash, group, component_id).

    ``group`` names the component, whatever the ids are. ``component_id`` is the
    smallest id reachable over fingerprints that differ in at most ``radius`` bits,
    the document itself included. Null and empty texts have fingerprint 0 and are
    linked like any other. Null ids are ignored in the minimum, so a component of
    null ids only has a null id. Repeated rows each give a row; ``text_hash`` tells
    rows with the same id apart. Other columns are not read.
    """
    work = new_run_dir(docs.sparkSession, "near-duplicates")
    marks = F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), simhash_column(text, shingle).alias("simhash")
    marked = materialize(docs.select(*marks), f"{work}/simhash")
    classes = materialize(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), f"{work}/classes")
    roots = connected_components(link_fingerprints(classes.select("simhash"), radius))
    rooted = classes.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn("group", F.coalesce("root", "simhash"))
    smallest = rooted.groupBy("group").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(smallest, "group").select("simhash", "group", "component_id")
    return marked.join(members, "simhash").select("doc_id", "text_hash", "simhash", "group", "component_id")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate components of the documents table: (doc_id, fingerprint, component_id)."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
