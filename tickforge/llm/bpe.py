"""Byte-level BPE: texts to token ids by a published rank file, and back to bytes.

Short texts are encoded whole. Long ones are cut into overlapping chunks that
are worked on in parallel. A chunk that starts in the middle of a word splits
its first words wrongly, but falls into step soon: the first pre-token boundary
that the chunk before it also has is a true one, because splitting goes on from
a boundary without looking back. Each chunk is encoded up to that point, and the
next one drops the tokens it made before it.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024


@functools.lru_cache(maxsize=2)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def boundaries(text: str, start: int, end: int) -> list[int]:
    """Ends of the pre-tokens of ``text[start:end]``, as positions in ``text``."""
    return [m.end() for m in regex.finditer(SPLIT_PATTERN, text, pos=start, endpos=end)]


def encode_chunk(encoding: tiktoken.Encoding, text: str, step: int, overlap: int, last: bool) -> tuple:
    """Encode one chunk: ids, where it hands over, and how to join it to the chunk before.

    ``text`` runs from the chunk's start to ``overlap`` characters into the next
    chunk, which starts at ``step``. Returns the ids up to the handover, the
    handover as an offset into the next chunk (-1 if the two splits never agree),
    and for each boundary in the chunk's own overlap the number of ids before it.
    """
    own = boundaries(text, 0, len(text))
    head = [p for p in own if p <= overlap and p < len(text)]
    counts, before = [0], 0
    for a, b in zip([0, *head], head):
        before += len(encoding.encode_ordinary(text[a:b]))
        counts.append(before)
    handover, end = 0, len(text)
    if not last:
        theirs = set(boundaries(text, step, len(text))) | {step}
        end = next((p for p in own if step <= p < len(text) and p in theirs), -1)
        handover = end - step if end >= 0 else -1
    ids = encoding.encode_ordinary(text[:end]) if end >= 0 else []
    return np.array(ids, np.int32), handover, [0, *head], counts


def _encode_long(docs: DataFrame, text: str, rank_file: str, chunk: int, overlap: int) -> DataFrame:
    """(digest, ids) for every distinct text of ``docs``."""
    whole = docs.select(F.sha2(text, 256).alias("digest"), F.col(text).alias("text"))
    starts = F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk)))
    chunks = whole.select("digest", "text", starts.alias("start")).select(
        "digest", "start", F.expr(f"substring(text, start + 1, {chunk + overlap})").alias("chunk"),
        (F.length("text") <= F.col("start") + chunk).alias("last"),
    )

    @F.pandas_udf("ids array<int>, handover int, ends array<int>, counts array<int>")
    def encoded(texts: pd.Series, last: pd.Series) -> pd.DataFrame:
        encoding = _encoding(rank_file)
        rows = [encode_chunk(encoding, t, chunk, overlap, end) for t, end in zip(texts, last)]
        return pd.DataFrame(rows, columns=["ids", "handover", "ends", "counts"])

    spread = chunks.repartition("digest", "start")
    parts = spread.select("digest", "start", encoded("chunk", "last").alias("part"))
    # Copies of a text give equal parts, which the set keeps once.
    joined = parts.groupBy("digest").agg(F.sort_array(F.collect_set(F.struct("start", "part"))).alias("parts"))
    ids = F.expr("""flatten(transform(parts, (p, i) -> if(i = 0, p.part.ids, slice(p.part.ids,
        1 + element_at(p.part.counts, cast(array_position(p.part.ends, parts[i - 1].part.handover) as int)), size(p.part.ids)))))""")
    in_step = F.expr("""forall(transform(parts, (p, i) -> p.part.handover >= 0
        and (i = 0 or array_contains(p.part.ends, parts[i - 1].part.handover))), agree -> agree)""")
    return joined.select("digest", F.when(in_step, ids).alias("ids"))


def encode(docs: DataFrame, rank_file: str, text: str = "text", output: str = "ids", chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Add ``output`` (array<int>): the token ids of ``text``, as the tiktoken library gives them.

    Special tokens are ordinary text. A null or empty text has no ids. All
    rows and columns stay; an existing ``output`` column is replaced. A long
    text whose chunks never fall into step (one word longer than the overlap
    across a cut) is encoded whole. ``rank_file`` must be readable on every worker.
    """
    @F.arrow_udf("array<int>")
    def whole(texts: pa.Array) -> pa.Array:
        encoding = _encoding(rank_file)
        rows = [np.array(encoding.encode_ordinary(t.as_py() or ""), np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))

    long = F.coalesce(F.length(text) > chunk, F.lit(False))
    short_rows = docs.where(~long).withColumn(output, whole(text))
    long_docs = docs.where(long)
    parts = _encode_long(long_docs, text, rank_file, chunk, overlap).toDF("__digest", "__ids")
    joined = long_docs.withColumn("__digest", F.sha2(text, 256)).join(parts, "__digest")
    in_step = joined.where("__ids is not null").withColumn(output, F.col("__ids"))
    apart = joined.where("__ids is null").withColumn(output, whole(text))
    return short_rows.unionByName(in_step.drop("__digest", "__ids")).unionByName(apart.drop("__digest", "__ids"))


def _id_rows(rows: pa.Array) -> Iterator[np.ndarray]:
    """Each row's ids as a view of the column's buffer; a batch as Python numbers would take ten times the memory."""
    values, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends, ends[1:]))


def decode(ids: str | Column, rank_file: str) -> Column:
    """The bytes that an array of token ids stands for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        encoding = _encoding(rank_file)
        return pa.array([encoding.decode_bytes(r.tolist()) for r in _id_rows(rows)], pa.binary())

    return decoded(ids)


def ids_digest(ids: str | Column) -> Column:
    """SHA-256 of token ids as little-endian unsigned 32-bit integers, in lowercase hex."""

    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(r.astype("<u4").tobytes()).hexdigest() for r in _id_rows(rows)], pa.string())

    return digest(ids)


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Digests of the ids of each document and of the bytes they decode to."""
    encoded = encode(docs.select("doc_id", "text"), rank_file).select("doc_id", "ids")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
        F.sha2(decode("ids", rank_file), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the documents table: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    ``tokenizer_dir`` holds the rank file and defaults to the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(read_table(spark, base, "documents"), os.path.join(folder, RANK_FILE))
