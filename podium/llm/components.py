"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import stored


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """One large-star or small-star step: neighbours are relinked to the smallest one."""
    if large:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m"))
    joined = links.join(least, links["a"] == least["of"])
    if large:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    own = least.select(F.col("of").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(own).filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: every linked node but the roots, and its smallest reachable node.

    ``links`` has integer columns ``a`` and ``b``. Large-star and small-star steps
    alternate until nothing changes. Each round's links are written to the shared
    folder; only their count and a checksum reach the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, links = state, stored(_stars(_stars(links, True), False), "links")
