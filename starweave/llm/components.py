"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.stage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for edges ``a``, ``b``.

    In every round the ends of an edge, and the roots they have so far, learn
    of the smaller root; labels then jump to the root of their root.  Rounds
    grow with the logarithm of a component's width.  Each is stored, so a lost
    executor repeats one round at most.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    ends = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    roots = materialize(ends.withColumn("root", F.col("node")), "roots")
    while True:
        root_of = lambda end: roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        known = edges.join(root_of("a"), "a").join(root_of("b"), "b").where("root_a <> root_b")
        told = known.select(F.explode(F.array("a", "b", "root_a", "root_b")).alias("node"),
                            F.least("root_a", "root_b").alias("told")).groupBy("node").agg(F.min("told").alias("told"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        after = roots.join(above, "root").join(told, "node", "left").select(
            "node", F.least("above", F.coalesce("told", "above")).alias("next"), "root")
        after = materialize(after.select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("changed")), "roots")
        roots = after.select("node", "root")
        if after.where("changed").isEmpty():
            return roots
