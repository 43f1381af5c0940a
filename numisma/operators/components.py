"""Connected components of a table of links, by alternating large-star and small-star steps.

Each step is one aggregate and one join over the links; nothing but a change
flag reaches the driver, and the links are written to the shared work folder
after every round, so a lost executor costs at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numisma.sources.tables import WorkTables, saved


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of the long pairs (a, b): root is the smallest node it reaches.

    Self links and rows with a NULL are ignored; no links give no rows.
    """
    work = WorkTables(links.sparkSession)
    links = work.save(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links-0",
    )
    state = None
    for step in count():
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = work.save(_small_star(_large_star(links)), f"links-{step + 1}")
        work.drop(f"links-{step}")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root"))
    )


def related_groups(related_types: DataFrame, coins: DataFrame) -> DataFrame:
    """(type_id, group_id, group_size) for each type id that a related-type edge names.

    A chain of edges of any length joins types into a group, named after its
    lowest type id.  Edges whose coin is missing are ignored.
    """
    types = coins.select(F.col("id").alias("coin_id"), F.col("api_id").alias("a"))
    edges = saved(
        related_types.join(types, "coin_id").select("a", F.col("related_api_id").alias("b")).distinct(), "related_edges"
    )
    named = edges.select(F.col("a").alias("node")).union(edges.select("b")).where("node is not null").distinct()
    grouped = saved(
        named.join(components(edges), "node", "left").select(
            F.col("node").alias("type_id"), F.coalesce("root", "node").alias("group_id")
        ),
        "related_groups",
    )
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("type_id", "group_id", "group_size")
