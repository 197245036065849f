"""SimHash fingerprints and links against brute force; components of chains."""

import numpy as np
import pytest
import xxhash

from tickforge.llm.components import connected_components
from tickforge.llm.simhash import near_duplicates, simhash, trie_pairs


def _slow_simhash(text, shingle=4):
    words = [w for w in (text or "").encode().lower().split() if w]
    parts = [b" ".join(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", None, " \n\t", "One", "a b c d", "A b c D e F g", "é È x y z É", "a b c\x1cd e f g h", "w " * 3000])
def test_fingerprint_follows_its_definition(text):
    assert simhash(text, 4) == _slow_simhash(text)


@pytest.mark.parametrize("fixed, radius", [(0, 4), (13, 4), (5, 2), (0, 0)])
def test_trie_finds_every_pair_within_the_radius(fixed, radius):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 800), dtype=np.uint64)
    codes = np.unique(rng.choice(seeds, 800) ^ flips[0] ^ flips[1] ^ flips[2])
    found = {(int(a), int(b)) for i, j in trie_pairs(codes, fixed, radius) for a, b in zip(i, j)}
    differ = codes[:, None] ^ codes[None, :]
    near = (np.bitwise_count(differ) <= radius) & ((differ >> np.uint64(64 - fixed) == 0) if fixed else True)
    assert found == {(a, b) for a, b in np.argwhere(near).tolist() if a < b}


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (101, 100)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "node long, other long")).collect()}
    assert roots == {**{k: 1 for k in range(2, 41)}, **{k: 100 for k in range(101, 130)}}
    assert connected_components(spark.createDataFrame([], "node long, other long")).count() == 0


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [(5, text), (3, text + " more"), (9, text), (9, text), (7, None), (4, ""), (None, text), (8, "something else entirely here now"), (None, "only this text has no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS simhash", "2 AS component_id")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect())
    assert found == [(0, 0), (0, 3), (3, 3), (4, 4), (5, 3), (7, 4), (8, 8), (9, 3), (9, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0
