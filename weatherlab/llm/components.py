"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlab.llm.common import remove_tables, shuffles_removed, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    ``links`` has columns ``a`` and ``b``. Each step hangs a node's larger
    neighbours, then its smaller ones, on the smallest it knows; the links left
    at the end join every node to its component's smallest one. The steps are
    aggregations and joins by node, and each one's links are stored.
    """
    spark, made = links.sparkSession, []
    links = stored(_ordered(links), "links", made)
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        read, made = made, []
        links = stored(_ordered(smaller), "links", made)
        remove_tables(spark, read)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    with shuffles_removed(links.sparkSession):
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())
