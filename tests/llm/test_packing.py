"""Token pieces against the tokenizer itself; packing against its rules and the least possible number."""

import itertools
import os
import zlib

import numpy as np
import pytest

from tickforge.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def _slow_ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


TEXTS = [
    "", None, " \n", "Hello, World. It's we'll, 'S.", "a b\x1cc d\x85e", "J̌ ́abc É. x., y ... ,.", "ΟΔΟΣ ΣΑΣ. İstanbul, ǅ",
    "<|endoftext|> 12 345. ٣٤", "mixed漢字かな。text, 🙂🙂. end", "word " * 5000, "x" * 5000,
]


@pytest.mark.parametrize("text", TEXTS)
def test_pieces_hold_the_ids_of_the_whole_text(text, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 7)
    ids = _slow_ids(text)
    pieces = packing.cut((text or "").encode(), packing._encoder(VOCABULARY), 16)
    expected = [ids[at:at + 16] for at in range(0, len(ids), 16)]
    assert pieces == [(k, 16 * k, len(part), zlib.crc32(np.array(part, "<u4").tobytes())) for k, part in enumerate(expected)]


def _fewest(sizes, capacity):
    """The least number of sequences, by trying every way to place each size."""
    best = len(sizes)

    def place(left, rooms):
        nonlocal best
        if len(rooms) >= best and left:
            return
        if not left:
            best = min(best, len(rooms))
            return
        for k in range(len(rooms)):
            if rooms[k] >= left[0]:
                place(left[1:], rooms[:k] + [rooms[k] - left[0]] + rooms[k + 1:])
        place(left[1:], rooms + [capacity - left[0]])

    place(sorted(sizes, reverse=True), [])
    return best


def test_bound_never_exceeds_the_least_number():
    rng = np.random.default_rng(2)
    for _ in range(150):
        sizes = rng.integers(1, 13, rng.integers(1, 8))
        least = _fewest(sizes.tolist(), 12)
        bound = packing.fewest_sequences(sizes, 12)
        used = packing.best_fit_decreasing(sizes, 12).max() + 1
        assert bound <= least <= used
    assert packing.fewest_sequences(np.array([7] * 9), 12) == 9
    assert packing.fewest_sequences(np.array([5] * 9), 12) == 5


def test_every_piece_gets_a_place_of_its_own(spark):
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 65, 3000).tolist()
    pieces = [(k if k % 7 else None, 0, 0, size, k) for k, size in enumerate(lengths)]
    table = spark.createDataFrame(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")
    rows = packing.pack(table, 64, group_pieces=400).collect()
    assert sorted((row.doc_id or 0, row.length, row.ids_crc32) for row in rows) == sorted((p[0] or 0, p[3], p[4]) for p in pieces)
    sequences = sorted((row.sequence_id, row.offset, row.length) for row in rows)
    for _, members in itertools.groupby(sequences, key=lambda row: row[0]):
        at = 0
        for _, offset, length in members:
            assert offset == at
            at += length
        assert at <= 64
    used = len({row[0] for row in sequences})
    assert used <= packing.fewest_sequences(np.array(lengths), 64) + 1


def test_odd_documents(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2**60 + 1, "one two"), (None, "three")], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 AS length", "'x' AS item", "2 AS piece")
    rows = packing.pack_documents(docs, VOCABULARY).collect()
    assert sorted((row.doc_id or 0, row.piece, row.start, row.length) for row in rows) == [(0, 0, 0, 1), (0, 0, 0, 2), (1, 0, 0, 1), (1, 0, 0, 1), (2**60 + 1, 0, 0, 3)]
    assert len({row.sequence_id for row in rows}) == 1 and sorted(row.offset for row in rows)[0] == 0
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0
