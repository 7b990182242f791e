"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest neighbour it knows.  A node's links are
reduced by a partial ``min`` before they are shuffled, and joined back on the node, a
join whose hot keys adaptive execution splits; no node's links are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.store import saved


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                    F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that has a link to another
    node; ``component`` is the smallest node it can reach.

    Links have no direction; repeated links, links of a node to itself and links with
    a null end change nothing.  Without links the result is empty.
    """
    a, b = F.col("a"), F.col("b")
    links = saved(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before, now = None, _fingerprint(links)
    while now != before:
        both = links.union(links.select(b, a))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(least, "a").where(b > a)
                 .select(b.alias("a"), F.least(a, F.col("m")).alias("b")).distinct())
        large = saved(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", "m")).distinct())
        links = saved(small, "links")
        before, now = now, _fingerprint(links)
    roots = links.select(b.alias("node"), b.alias("component")).distinct()
    return links.select(a.alias("node"), b.alias("component")).union(roots)
