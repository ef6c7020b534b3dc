"""Connected components of a table of links, without collecting links or components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.batches import stored


def components(links: DataFrame, job: str) -> DataFrame:
    """``node`` and ``component`` for every node of the links (``a``, ``b``).

    Each round every node moves to its smallest neighbour and the links are
    drawn anew between the places; nodes are hashes, so the number of rounds
    grows with the logarithm of the longest chain. Each round's table is
    written, which keeps the plans short and survives lost executors.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), job)
    moved: DataFrame | None = None
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("to")).union(links.select("b", "a"))
        place = stored(both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("to")), job)
        if moved is None:
            moved = place.select("node", F.col("to").alias("component"))
        else:
            step = place.select(F.col("node").alias("component"), "to")
            moved = stored(moved.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component")), job)
        a, b = place.select(F.col("node").alias("a"), F.col("to").alias("a_to")), place.select(F.col("node").alias("b"), F.col("to").alias("b_to"))
        links = stored(links.join(a, "a").join(b, "b").where("a_to != b_to").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), job)
    return moved if moved is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
