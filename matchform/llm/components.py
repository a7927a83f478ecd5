"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.corpus import settled


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``root``, for every node that has a link.

    ``links`` has two columns of the same ordered type; direction, repeats and
    self links do not matter.  Alternates the "large star" and "small star"
    steps: every node hands its larger, then its smaller neighbours over to
    the smallest node it knows.  The number of links never grows and the
    depth of every component shrinks geometrically, so a long chain takes a
    logarithmic number of passes.  Each pass is a partial aggregate and a join
    that adaptive execution can split when one node has very many links.
    A root has no row of its own.
    """
    first, second = links.columns
    links = settled(
        links.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other"))
        .distinct()
    )
    before, now = None, _fingerprint(links)
    while now != before:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = _smallest_neighbour(both).select("node", F.least("node", "least").alias("least"))
        large = (
            both.where(F.col("other") > F.col("node"))
            .join(least, "node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        least = _smallest_neighbour(large)
        handed = large.join(least, "node").where(F.col("other") != F.col("least"))
        small = handed.select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = settled(small.unionByName(least.select("node", F.col("least").alias("other"))).distinct())
        before, now = now, _fingerprint(links)
    return links.select("node", F.col("other").alias("root"))
