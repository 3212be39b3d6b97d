"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.session import checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of the links (``a``, ``b``), the smallest node it is connected with.

    Nodes are moved in turns next to the smallest neighbour from above and from below,
    until every component is a star around its smallest node.  The number of turns grows
    with the logarithm of the longest chain.  Each turn is written to the shared
    checkpoint folder.  Returns ``node`` and ``component``, without unlinked nodes.
    """
    checkpoint_dir(links.sparkSession)
    ordered = lambda a, b: [F.greatest(a, b).alias("node"), F.least(a, b).alias("to")]
    links = links.where("a <> b").select(*ordered("a", "b")).distinct().checkpoint()
    digest = lambda rows: rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
    before = digest(links)
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        # Larger neighbours go to the least one, then all smaller ones do.
        above = (both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
                 .unionByName(least.select("node", F.col("least").alias("to"))).where("node <> to").distinct())
        lowest = above.groupBy("node").agg(F.min("to").alias("least"))
        moved = (above.join(lowest, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
                 .unionByName(lowest.select("node", F.col("least").alias("to"))).where("node <> to").distinct().checkpoint())
        if (after := digest(moved)) == before:
            ends = moved.select("to").distinct().select(F.col("to").alias("node"), F.col("to").alias("component"))
            return moved.select("node", F.col("to").alias("component")).unionByName(ends)
        links, before = moved, after
