"""Connected components of a graph that is too large for one machine.

The graph is contracted: every node joins the node within two steps that a hash of this round
ranks lowest, edges move along, and those within a joined node vanish. The order is new in
each round, so chains shrink by a constant factor, and stars at once. Each round is a few joins
and aggregates; nothing is gathered per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root, work_folder


def stored(frame: DataFrame) -> DataFrame:
    """The table, written and read again, with its true size.

    A checkpoint keeps the planner's estimate, which is the product of all joined tables. In
    a loop its digits multiply with each round, until planning takes longer than the work.
    """
    path = work_folder(frame.sparkSession, "links")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has columns a and b of one type. Returns node and component, where equal
    components mean connected nodes. Null ends are ignored, and so are loops.
    """
    shared_root(links.sparkSession)
    edges = links.where("a != b").select("a", "b").distinct()
    edges = stored(edges)
    joined: DataFrame | None = None
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        own = F.struct(F.xxhash64(F.lit(turn), "node").alias("rank"), F.col("node").alias("to"))
        near = both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct(F.xxhash64(F.lit(turn), "b").alias("rank"), F.col("b").alias("to"))).alias("low")
        ).select("node", F.least("low", own).alias("low")).checkpoint()
        # What the neighbours found counts too: the points of a star all see the same node then.
        step = (
            both.join(near.toDF("b", "low"), "b").groupBy(F.col("a").alias("node")).agg(F.min("low").alias("further"))
            .join(near, "node").select("node", F.least("low", "further")["to"].alias("to")).checkpoint()
        )
        of_a, of_b = step.toDF("a", "to_a"), step.toDF("b", "to_b")
        edges = stored(
            edges.join(of_a, "a").join(of_b, "b").where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
        if joined is None:
            joined = step.toDF("node", "component")
        else:
            onward = step.toDF("component", "to")
            joined = joined.join(onward, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            ).checkpoint()
    if joined is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return joined
