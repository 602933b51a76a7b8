"""Exact nearest neighbours of binary codes by multi-index hashing.

A code of 64 bits is cut into segments, each with an index of its own. If a
code is within ``m * (r + 1) - 1`` bits of a query, with ``m`` segments, one of
its segments is within ``r``. The search looks up segments at distance 0, then
1, and so on, and a query is done as soon as its ``k``-th neighbour is within
the distance that the radius so far covers.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherlab.llm.common import stored

BITS = 64


def sign_code(vector: str) -> Column:
    """64 bits that tell which of the vector's numbers are positive; more than 64 numbers share bits by XOR."""
    bits = F.transform(
        vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i % BITS)).otherwise(F.lit(0).cast("long"))
    )
    return F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: code.bitwiseXOR(bit))


def segments(rows: int) -> list[tuple[int, int]]:
    """Start and width of segments no wider than the number of rows has bits: in wider ones most lookups find nothing."""
    count = max(2, math.ceil(BITS / max(4, math.log2(max(2, rows)))))
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of each query by distance, then id."""
    order = Window.partitionBy("query").orderBy("distance", "id", "code")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _values(code: str, parts: list[tuple[int, int]]) -> Column:
    """The code's segments, one row each with its number ``part``."""
    return F.posexplode(F.array(*[F.shiftrightunsigned(code, a).bitwiseAND((1 << width) - 1) for a, width in parts])).alias("part", "value")


def top_k(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries`` by Hamming distance.

    Both have ``id`` and ``code`` (a long). Rows where either is NULL are left
    out, repeated rows count once, and an id with several codes is several
    rows. Among equal distances smaller ids come first. A query that is in
    ``codes`` finds itself. Returns ``query_id``, ``rank`` from 1, ``id`` and
    ``distance``; fewer than ``k`` rows per query only if ``codes`` has fewer.

    Queries with one code are searched once. A lookup passes on only codes as
    near as the ``k``-th neighbour known so far, its ``bound``.
    """
    rows = codes.select("id", "code").where("id IS NOT NULL AND code IS NOT NULL").distinct()
    # Of rows with one code, only the first k can be among the nearest.
    place = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    rows = stored(rows.withColumn("place", place).where(F.col("place") <= k).drop("place"), "codes")
    distinct = rows.select("code").distinct()
    count, wanted = distinct.count(), min(k, rows.count())
    parts = segments(count)
    index = stored(distinct.select("code", _values("code", parts)), "code_index")
    asked = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).where("query_id IS NOT NULL AND query IS NOT NULL")
    asked = stored(asked.distinct(), "queries")
    still_open = stored(asked.select("query", F.lit(BITS).alias("bound")).distinct(), "open_queries")
    spark = codes.sparkSession
    best = spark.createDataFrame([], f"query long, id {rows.schema['id'].dataType.simpleString()}, code long, distance int, rank int")
    done = [best]
    radius = 0
    while wanted and still_open.count():
        masks = [(p, sum(1 << b for b in bits)) for p, (_, width) in enumerate(parts) for bits in combinations(range(width), radius)]
        changed = spark.createDataFrame(masks, "part int, mask long")
        probes = still_open.select("query", "bound", _values("query", parts)).join(changed, "part")
        probes = probes.select("query", "bound", "part", F.col("value").bitwiseXOR(F.col("mask")).alias("value")).alias("p")
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        same = (F.col("p.part") == F.col("i.part")) & (F.col("p.value") == F.col("i.value"))
        met = probes.join(index.alias("i"), same & (distance <= F.col("bound"))).select("query", "code").distinct()
        found = met.join(rows, "code").select("query", "id", "code", distance.alias("distance"))
        best = stored(_nearest(best.drop("rank").unionByName(found).distinct(), wanted), "neighbours")
        covered = len(parts) * (radius + 1) - 1
        reached = best.groupBy("query").agg(F.when(F.count("*") >= wanted, F.max("distance")).alias("last"))
        proven = reached.where(F.col("last") <= covered)
        done.append(best.join(proven, "query", "left_semi"))
        best = best.join(proven, "query", "left_anti")
        unproven = still_open.select("query").join(reached, "query", "left").where(F.coalesce("last", F.lit(BITS)) > covered)
        still_open = stored(unproven.select("query", F.coalesce("last", F.lit(BITS)).alias("bound")), "open_queries")
        radius += 1
    return asked.join(reduce(DataFrame.unionByName, done), "query").select("query_id", "rank", "id", "distance")
