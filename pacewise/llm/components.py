"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewise.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``(node, root)``.

    ``links`` has the columns ``a`` and ``b`` of one orderable type, without
    nulls. Each round points every node at the smallest node it or its
    neighbours know, and then follows these pointers one step further, so the
    rounds grow with the logarithm of a component's diameter. Only minima are
    gathered, never a component's members; each round is a checkpoint in the
    shared folder, so a lost executor costs no more than one round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        near = (
            both.join(roots.select(F.col("node").alias("b"), F.col("root").alias("r")), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("r").alias("near"))
        )
        hooked = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        # A root that one of its nodes has left for a smaller one is hooked there too.
        moved = hooked.where("next < root").groupBy(F.col("root").alias("node")).agg(F.min("next").alias("moved"))
        hooked = hooked.join(moved, "node", "left").select("node", "root", F.least("next", "moved").alias("next"))
        far = hooked.select(F.col("node").alias("next"), F.col("next").alias("far"))
        step = hooked.join(far, "next").select("node", F.least("far", "next").alias("root"), (F.least("far", "next") < F.col("root")).alias("changed")).checkpoint()
        roots = step.select("node", "root")
        if step.where("changed").isEmpty():
            return roots
