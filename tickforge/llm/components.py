"""Connected components of a link graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.sources.sinks import materialize
from tickforge.workdir import new_run_dir


def _signature(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "other").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (node long, other long) to the smallest node it reaches.

    Returns (node, root) for the nodes that are not their own root. Alternates
    large-star and small-star steps: each node's neighbours are linked to the
    smallest one, first the larger neighbours, then the smaller ones, until
    every component is a star. The number of steps grows with the logarithm of
    the longest chain. Every step is written to the shared work folder, so a
    lost executor repeats one step only. Self links and repeated links are
    ignored; an empty graph gives an empty result.
    """
    work = new_run_dir(edges.sparkSession, "components")
    ordered = edges.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    current = materialize(ordered.distinct(), f"{work}/step=0")
    before, step = _signature(current), 0
    while before[0]:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        nearest = both.groupBy("node").agg(F.min("other").alias("least"))
        nearest = nearest.select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(nearest, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = large.distinct()
        smallest = large.groupBy("node").agg(F.min("other").alias("least"))
        moved = large.join(smallest, "node").where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        stars = moved.unionByName(smallest.withColumnRenamed("least", "other")).distinct()
        step += 1
        current = materialize(stars, f"{work}/step={step}")
        after = _signature(current)
        if after == before:
            break
        before = after
    return current.withColumnRenamed("other", "root")
