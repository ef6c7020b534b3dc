"""Connected components of a table of links, found by Spark joins in a few rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.sources.tables import stored


MIXED_DIGITS = 16


def mixed_key(column: str) -> Column:
    """A unique text key of a string column whose order has nothing to do with the column's: a hash, then the text."""
    return F.concat(F.lpad(F.hex(F.xxhash64(column)), MIXED_DIGITS, "0"), column)


def unmixed(key: str) -> Column:
    """The text that a mixed key was made of."""
    return F.expr(f"substring({key}, {MIXED_DIGITS + 1})")


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """``node`` and its ``component`` for every node of the links (``a``, ``b``), over any number of steps.

    In each round every node moves to its least neighbour, and the links are
    drawn anew between the nodes moved to, until none is left. With keys in
    random order (see ``mixed_key``) the number of nodes at least halves a round
    on average, also along chains. A node with very many links only takes part
    in partial aggregates and in joins that Spark can split. Each round's tables
    are written to the shared work root. A component is named by one of its nodes.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), job)
    found: DataFrame | None = None
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("to")).union(links.select("b", "a"))
        moves = stored(both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("to")), job)
        if found is None:
            found = moves.withColumnRenamed("to", "component")
        else:
            step = moves.withColumnRenamed("node", "component")
            found = stored(found.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component")), job)
        moved_a, moved_b = (moves.select(F.col("node").alias(x), F.col("to").alias(f"to_{x}")) for x in "ab")
        drawn = links.join(moved_a, "a").join(moved_b, "b").where("to_a != to_b")
        links = stored(drawn.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), job)
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
