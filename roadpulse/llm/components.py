"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import stored


def _pull(links: DataFrame) -> DataFrame:
    """Tie each node's neighbours ``v`` to the smallest node among them and itself.

    The minimum is combined before it is shuffled and joined back, so a node with very
    many neighbours is not gathered in one task.
    """
    least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (``u``, ``v``: long) with their component's smallest node.

    Returns ``node`` and ``component`` for every node that is linked to a smaller one.
    Alternates two steps until nothing changes: tie each node's larger neighbours to
    its smallest, then its smaller ones. Only a count and a checksum of the links
    reach the driver.
    """
    both_ways = lambda a, b, c, d: F.inline(
        F.array(*[F.struct(F.col(x).alias("u"), F.col(y).alias("v")) for x, y in ((a, b), (c, d))])
    )
    links, before = stored(links.where("u != v").distinct(), "links"), None
    while True:
        large = _pull(links.select(both_ways("u", "v", "v", "u"))).where("v > u and v != m")
        small = _pull(large.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # Each link (u, v) of the second step becomes links of both ends to the least node.
        found = small.select(both_ways("v", "m", "u", "m")).where("u != v").distinct()
        links = stored(found, "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
