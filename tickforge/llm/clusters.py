"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

Each vector keeps its dot product with every centroid. When centroids move, only
their components that changed enter the update, and the nearest centroid follows
from the dot products. All sums are integers, so the result depends neither on
the order of rows nor on the number of partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tickforge.sources.sinks import materialize
from tickforge.sources.tables import read_table
from tickforge.workdir import new_run_dir

SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
# Components up to this size keep every squared distance of 64 of them within a long.
LARGEST = 1 << 27
NEAREST_TYPE = "dots array<long>, cluster int, distance long"
RESULT_TYPE = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _rows(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def integer_vectors(vectors: DataFrame, width: int = 64) -> DataFrame:
    """(vec_id, vector) of the embeddings with ``width`` finite components, each floor(1024 * x)."""
    source = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), width), False))
            finite = np.isfinite(_rows(batch["vector"], width)).all(axis=1)
            batch = batch.filter(pa.array(finite))
            whole = np.floor(SCALE * _rows(batch["vector"], width))
            if np.abs(whole).max(initial=0) > LARGEST:
                raise ValueError(f"a component is over {LARGEST // SCALE}: squared distances would not fit a long")
            ends = pa.array(np.arange(0, whole.size + 1, width, dtype=np.int32))
            whole_lists = pa.ListArray.from_arrays(ends, pa.array(whole.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], whole_lists], ["vec_id", "vector"])

    return source.mapInArrow(scaled, StructType([source.schema["vec_id"], StructField("vector", ArrayType(IntegerType()))]))


def _nearest(dots: Column | None, moved: np.ndarray, lengths: np.ndarray) -> Column:
    """Add each vector's products with the centroids' moves to ``dots`` and choose the nearest centroid again."""
    changed = np.flatnonzero(moved.any(axis=0))
    moves, clusters, width = moved[:, changed].T.copy(), len(moved), moved.shape[1]

    def update(vectors: pa.Array, products: np.ndarray | int) -> pa.Array:
        whole = _rows(vectors, width)
        products = products + whole[:, changed].astype(np.int64) @ moves
        # The vector's own length is the same for every centroid; argmin takes the first of equals.
        gaps = lengths - 2 * products
        cluster = gaps.argmin(axis=1)
        distance = np.einsum("ij,ij->i", whole, whole, dtype=np.int64) + gaps[np.arange(len(gaps)), cluster]
        ends = pa.array(np.arange(0, products.size + 1, clusters, dtype=np.int32))
        lists = pa.ListArray.from_arrays(ends, pa.array(products.ravel()))
        return pa.StructArray.from_arrays([lists, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["dots", "cluster", "distance"])

    @F.arrow_udf(NEAREST_TYPE)
    def start(vectors: pa.Array) -> pa.Array:
        return update(vectors, 0)

    @F.arrow_udf(NEAREST_TYPE)
    def go_on(vectors: pa.Array, before: pa.Array) -> pa.Array:
        return update(vectors, _rows(before, clusters))

    return start("vector") if dots is None else go_on("vector", dots)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = 64, seed: int = SEED) -> DataFrame:
    """Assign each vector to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for
    each embedding of ``width`` finite components; others have no row. The first
    centroids are the vectors whose hashed ids are smallest. Repeated rows count
    each time; rows without an id take part, but start a cluster only if there are
    too few others. With fewer vectors than clusters there are fewer centroids, and
    an empty table gives an empty result. Only the centroids and the sums of each
    cluster reach the driver.

    The products are kept in Spark's cache. A lost executor's share is computed again
    from the embeddings, in at most ``rounds`` steps.
    """
    whole = integer_vectors(vectors, width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], RESULT_TYPE)
    centroids = np.array([row["vector"] for row in first], np.int64)
    moved, state = centroids, None
    for turn in range(rounds + 1):
        dots = None if state is None else F.col("near.dots")
        near = _nearest(dots, moved, (centroids * centroids).sum(axis=1))
        before, state = state, (whole if state is None else state).select("vec_id", "vector", near.alias("near")).persist()
        sums = [] if turn == rounds else [F.sum(F.get("vector", F.lit(k))).alias(f"s{k}") for k in range(width)]
        totals = state.groupBy("near.cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("near.distance").alias("inertia"), *sums).collect()
        if before is not None:
            before.unpersist()
        if turn < rounds:
            target = centroids.copy()
            for row in totals:
                target[row["cluster"]] = np.array(row[3:], np.int64) // row["n"]
            moved, centroids = target - centroids, target
    inertia = {row["cluster"]: row["inertia"] for row in totals}
    digests = [hashlib.sha256(",".join(map(str, one)).encode()).hexdigest() for one in centroids.tolist()]
    facts = F.array(*[F.struct(F.lit(inertia.get(k, 0)).cast("long").alias("inertia"), F.lit(digest).alias("digest")) for k, digest in enumerate(digests)])
    own = facts[F.col("near.cluster")]
    result = state.select(
        "vec_id", "near.cluster", "near.distance", own["inertia"].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), own["digest"].alias("centroid_sha256"),
    )
    result = materialize(result, f"{new_run_dir(vectors.sparkSession, 'clusters')}/assigned")
    state.unpersist()
    return result


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The embeddings table in eight clusters."""
    return cluster_vectors(read_table(spark, base, "embeddings"))
