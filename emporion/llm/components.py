"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.llm.storage import written


def components(links: DataFrame, folder: str, name: str) -> DataFrame:
    """Map every node of ``links`` (a, b) to a label that its component shares.

    Each round joins every node to its lowest neighbour, or itself, and contracts
    the graph. The first round orders nodes by themselves, which ends at once
    where links lead to the smallest node of a group; later rounds order them by
    a new hash each, so their number grows with the logarithm of the nodes.
    Rounds are written, so a lost executor costs one round at most. Returns
    ``node`` and ``label``; labels are nodes. The result is not yet written.
    """
    links = written(links.where("a <> b").distinct(), folder, f"{name}-links-0")
    labels = links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        rank = lambda c: F.struct((F.lit(0) if turn == 1 else F.xxhash64(F.lit(turn), c)).alias("rank"), F.col(c).alias("node"))
        both = links.union(links.select("b", "a"))
        chosen = written(
            both.groupBy("a").agg(F.min(rank("b")).alias("best"))
            .select(F.col("a").alias("old"), F.least("best", rank("a"))["node"].alias("new")),
            folder, f"{name}-chosen-{turn}")
        if turn == 1:
            labels = chosen.select(F.col("old").alias("node"), F.col("new").alias("label"))
        else:
            labels = labels.join(chosen, F.col("label") == F.col("old"), "left").select("node", F.coalesce("new", "label").alias("label"))
        left = chosen.select(F.col("old").alias("a"), F.col("new").alias("c"))
        right = chosen.select(F.col("old").alias("b"), F.col("new").alias("d"))
        links = written(
            links.join(left, "a").join(right, "b").where("c <> d")
            .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), folder, f"{name}-links-{turn}")
    return labels
