"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pitwall.llm.store import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Each link from ``a`` to ``b`` with the least neighbour of ``a``, itself included."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: (node, component).

    ``links`` has columns ``a`` and ``b``; their order does not matter, and
    links with a null end or from a node to itself are ignored. A component is
    named by its smallest node. Each round hangs every node's neighbours on its
    least neighbour, first the larger and then the smaller ones, until each
    component is a star around its smallest node. The number of rounds grows
    with the logarithm of the nodes; no component is ever gathered in one task.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_with_least(both).where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .unionAll(links.groupBy("a").agg(F.min("b").alias("b")))
                  .where("a <> b").distinct())
        nearest = _with_least(larger)
        links = stored(nearest.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionAll(nearest.select("a", F.col("least").alias("b")))
                       .where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
