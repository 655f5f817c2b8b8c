"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.llm.tables import checkpointed


def _link_to_smallest(pairs: DataFrame) -> DataFrame:
    """For each ``u``, link every neighbour (and ``u``) to the smallest of them all."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("v_min")).withColumn("root", F.least("u", "v_min"))
    smallest = smallest.select("u", "root")
    return pairs.join(smallest, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).union(smallest)


def _distinct_links(pairs: DataFrame) -> DataFrame:
    return pairs.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(links: DataFrame, a: str, b: str, node: str = "node", component: str = "component") -> DataFrame:
    """``node`` and its ``component``: the smallest node it is linked to, over any number of steps.

    ``links`` holds one link per row in the columns ``a`` and ``b``, in any direction, repeated or
    not.  Links with a null end and links of a node to itself are ignored; nodes without a link to
    another node are not returned.  Each pass is two grouped minima and two joins over the links
    left, and the number of passes grows with the logarithm of the longest chain.  No group is ever
    gathered: a node with a large share of the links is pre-aggregated, and adaptive execution
    splits its join.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    current, before = checkpointed(_distinct_links(ends)), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("u").alias(node), F.col("v").alias(component)).union(
                current.select("v", "v").distinct()
            )
        before = state
        # Neighbours above a node go to its smallest neighbour, then those below it do.
        both_ways = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        raised = _distinct_links(_link_to_smallest(both_ways).where("u > v"))
        current = checkpointed(_distinct_links(_link_to_smallest(raised)))
