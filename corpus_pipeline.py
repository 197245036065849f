"""A training corpus from the documents table, in five stages.

Poor texts go first, so that they cost nothing later. Repeated passages are cut
before near-duplicates are sought, benchmark items are removed from what is left,
and the remaining texts become token ids.

Each stage takes (spark, docs, base folder) and returns a table. All but the last
return the columns of ``docs``. Null and empty texts pass through the stages as
empty ones, and an empty table gives an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import bpe, decontaminate, line_dedup, quality, simhash
from tickforge.sources.sinks import materialize
from tickforge.sources.tables import read_table
from tickforge.workdir import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that the quality network accepts; it learns from the labels table."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, base, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages of three or more lines that an earlier document has; every document stays."""
    cut = line_dedup.remove_repeated_lines(docs).drop("removed_lines")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else cut


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows with an id come before rows without one. Different texts may share an
    id: each counts as a document. Of rows equal in id and text one stays.
    """
    groups = simhash.near_duplicates(docs, shingle=4, radius=4).where("component_id is null or doc_id = component_id")
    kept = groups.groupBy("group").agg(F.min("doc_id").alias("__kept_id"), F.min("text_hash").alias("__kept_text"))
    same = F.col("doc_id").eqNullSafe(F.col("__kept_id")) & (F.col("__text_hash") == F.col("__kept_text"))
    hashed = docs.withColumn("__text_hash", F.xxhash64("text"))
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__text_hash"]).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark table."""
    return decontaminate.remove_leaks(docs, read_table(spark, base, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document, with the text they decode to: (doc_id, n_tokens, ids, text)."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    encoded = bpe.encode(docs.select("doc_id", "text"), rank_file)
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", bpe.decode("ids", rank_file).cast("string").alias("text"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply the stages to the documents table; each stage's result is written to the work folder."""
    work, docs = new_run_dir(spark, "corpus"), read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, base), f"{work}/stage={number}")
    return docs
