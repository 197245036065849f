"""Packing documents into as few training sequences as possible.

Documents become token ids, and pieces of them share sequences of a fixed
capacity. Groups of pieces are packed in parallel by best-fit decreasing. A lower
bound from dual-feasible functions tells which groups need no more than their
number of sequences; groups with a gap exchange the pieces of their unfilled
sequences and are packed again.
"""

from __future__ import annotations

import itertools
import math
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from tickforge.sources.sinks import materialize
from tickforge.sources.tables import read_table
from tickforge.workdir import new_run_dir

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 100_000

BLOCK_BYTES = 1 << 20
CACHED_WORDS = 1_000_000
KEPT_BYTES = 64
_SPACE = re.compile(rb"[ \t\n\r\v\f]")
# A full stop or comma that ends an ASCII word is a token of its own.
_WORD_END = re.compile(rb"(?<=[a-z])(?=[.,][ \t\n\r\v\f])")
# Letters, then punctuation other than apostrophes: two tokenizer words at most, which need no normalising but lower case.
_ACCENTED = "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
_PLAIN_WORD = re.compile(rf"([A-Za-z{_ACCENTED}]*)([!-&(-/:-@\[-`{{-~]*)")


@cache
def _encoder(path: str) -> Callable[[bytes], bytes]:
    """Token ids (little-endian, 32 bits each) of a text, for vocabularies that drop white space.

    No token spans white space, so each word is encoded by itself, and frequent
    words once per worker.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    model, spelling = tokenizer.model, {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _ACCENTED.lower()}
    known: dict[bytes, bytes] = {}

    def ids_of(word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain is None:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
        else:
            parts = plain[1].lower().translate(spelling), plain[2]
            ids = [token.id for part in parts if part for token in model.tokenize(part)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(text: bytes) -> bytes:
        # Lower case comes first unless an accent may still join the letter before it (U+0300 to U+036F).
        words = _WORD_END.sub(b" ", text if b"\xcc" in text or b"\xcd" in text else text.lower()).split()
        if len(known) > CACHED_WORDS:
            known.clear()
        fresh = {word for word in words if word not in known}
        for word in fresh:
            known[word] = ids_of(word.decode("utf-8", "replace"))
        ids = b"".join(map(known.__getitem__, words))
        for word in fresh:
            if len(word) > KEPT_BYTES:
                del known[word]
        return ids

    return encode


def _blocks(text: bytes) -> Iterator[bytes]:
    """Cut a long text at white space, so that its words never lie in memory all at once."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + BLOCK_BYTES)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def cut(text: bytes, encode: Callable[[bytes], bytes], capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, CRC-32 of the ids) of each piece of a text, which ends with ``END_ID``."""
    pieces, waiting, width = [], b"", 4 * capacity
    for block in itertools.chain(map(encode, _blocks(text)), [END_ID.to_bytes(4, "little")]):
        waiting += block
        full = len(waiting) // width * width
        for at in range(0, full, width):
            pieces.append((len(pieces), len(pieces) * capacity, capacity, zlib.crc32(waiting[at:at + width])))
        waiting = waiting[full:]
    if waiting:
        pieces.append((len(pieces), len(pieces) * capacity, len(waiting) // 4, zlib.crc32(waiting)))
    return pieces


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's pieces: (doc_id, piece, start, length, ids_crc32)."""

    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    names = ("piece", "start", "length", "ids_crc32")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        for batch in batches:
            found = [cut(text.as_buffer().to_pybytes() if text.is_valid else b"", encode, capacity) for text in batch["text"]]
            owner = np.repeat(np.arange(len(found)), [len(parts) for parts in found])
            facts = zip(*itertools.chain.from_iterable(found))
            columns = [pa.array(fact, kind) for fact, kind in zip(facts, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if columns:
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owner)), *columns], ["doc_id", *names])

    return source.mapInArrow(pieces, StructType([source.schema["doc_id"], StructField("piece", IntegerType()), *[StructField(name, LongType()) for name in names[1:]]]))


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence number of each size: the longest first, each into the fullest sequence that has room."""
    place = np.empty(len(sizes), np.int64)
    having: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # Bit r of ``rooms`` is set if some sequence has exactly r places free.
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = having[room].pop()
            if not having[room]:
                rooms ^= 1 << room
        else:
            room, sequence, used = capacity, used, used + 1
        place[k] = sequence
        left = room - size
        if left:
            having[left].append(sequence)
            rooms |= 1 << left
    return place


def fewest_sequences(sizes: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``sizes`` can go below.

    A dual-feasible function maps sizes so that no full sequence exceeds 1; the sum
    over all sizes is then a bound. Two families are tried: one counts a size near the
    capacity as 1 and drops the small sizes that could lie beside it, the other
    rounds down to k-ths.
    """
    count = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    number, volume = np.cumsum(count), np.cumsum(count * size)
    small = np.arange(1, capacity // 2 + 1)
    large = number[-1] - number[capacity - small]
    middle = volume[capacity - small] - volume[small - 1]
    best = max(-(-int(volume[-1]) // capacity), int((large + -(-middle // capacity)).max(initial=0)))
    for k in range(1, 50):
        whole, rest = np.divmod((k + 1) * size, capacity)
        scaled = np.where(rest == 0, size * k, whole * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -(-int((count * scaled).sum()) // (k * capacity)))
    return best


def _packed(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Pack each of ``groups`` groups; ``loose`` marks the pieces that may find a better place elsewhere."""

    def fill(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("item")
        sizes = group["length"].to_numpy()
        place = best_fit_decreasing(sizes, capacity)
        free = capacity - np.bincount(place, sizes).astype(np.int64)
        by_place = np.argsort(place, kind="stable")
        before = np.cumsum(sizes[by_place]) - sizes[by_place]
        first = np.searchsorted(place[by_place], np.arange(len(free)))
        offset = np.empty(len(sizes), np.int64)
        offset[by_place] = before - before[first][place[by_place]]
        certified = len(free) == fewest_sequences(sizes, capacity)
        # A certified group can only gain by sharing its emptiest sequence with another group.
        loose = (free[place] > 0) & ((place == free.argmax()) | (not certified))
        number = (((turn << 20) + key[0].as_py()) << 32) + place
        for name, values in (("sequence_id", number), ("offset", offset), ("loose", loose)):
            group = group.append_column(name, pa.array(values))
        return group.drop_columns("group")

    items = pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "item")
    added = [StructField("sequence_id", LongType()), StructField("offset", LongType()), StructField("loose", BooleanType())]
    # Dealt in order of length, every group gets its share of long and of short pieces.
    ordered = items.repartitionByRange("length", "item").sortWithinPartitions("length", "item")
    place = F.monotonically_increasing_id()
    dealt = ordered.withColumn("group", F.pmod(place.bitwiseAND(F.lit((1 << 33) - 1)) + F.shiftright(place, 33), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(fill, StructType(items.schema.fields + added))


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has the columns of ``token_pieces``, with lengths from 1 to ``capacity``.
    A group holds about ``group_pieces`` pieces, which bounds a task's memory. After
    each turn the loose pieces are dealt to fewer groups, until one group holds them
    all or an exchange saves no sequence. Every row is packed, repeated ones too; an
    empty table stays empty.
    """
    work = new_run_dir(pieces.sparkSession, "packing")
    items = materialize(pieces.withColumn("item", F.monotonically_increasing_id()), f"{work}/pieces")
    alone = items.where(F.col("length") == capacity).withColumns({"sequence_id": -1 - F.col("item"), "offset": F.lit(0).cast("long")})
    done, loose, sequences, turn = [alone], items.where(F.col("length") < capacity), math.inf, 0
    waiting = loose.count()
    while waiting:
        groups = math.ceil(waiting / group_pieces)
        packed = materialize(_packed(loose, groups, turn, capacity), f"{work}/turn={turn}")
        used, left, unfilled = packed.selectExpr("count_if(offset = 0)", "count_if(loose)", "count_if(loose AND offset = 0)").first()
        if used >= sequences:
            break
        if groups == 1:
            loose = packed
            break
        done.append(packed.where("not loose"))
        loose, waiting, sequences, turn = packed.where("loose"), left, unfilled, turn + 1
    if waiting:
        done.append(loose)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return reduce(DataFrame.unionByName, [part.select(*columns) for part in done])


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts and pack them: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    Only documents longer than a sequence are cut. A null or empty text is its end
    id alone. Null ids are kept. Columns other than doc_id and text are not read.
    """
    return pack(token_pieces(docs, vocabulary, capacity), capacity)


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The documents table packed into sequences of 2,048 tokens; ``TOKENIZER_DIR`` names the vocabulary's folder."""
    return pack_documents(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
