"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronosplit.session import cut_lineage


def _to_least(links: DataFrame) -> DataFrame:
    """(u, v) links with ``least``, the smallest neighbour of u.

    Grouped minima and a join rather than a window: a node with very many
    neighbours is reduced before the shuffle and its rows can be split after it.
    """
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least, "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_to_least(both).where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = _to_least(down)
    return (least.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(least.select("u", F.col("least").alias("v"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v); component is its smallest node.

    Large-star and small-star steps alternate until every node points at the
    smallest node of its component, which takes a number of rounds logarithmic in
    the number of nodes.  Each round is saved, so a lost executor repeats one round.
    Links of a node to itself and repeated links change nothing; no links give no rows.
    """
    now = cut_lineage(links.select("u", "v").where("u <> v").distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        now = cut_lineage(_small_star(_large_star(now)), "links")
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
