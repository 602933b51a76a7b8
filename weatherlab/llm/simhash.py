"""Near-duplicate texts by SimHash fingerprints and a vantage-point tree.

The tree finds all pairs of fingerprints within a few differing bits. If two
fingerprints differ in at most ``d`` bits, one of their 32-bit halves differs
in at most ``d // 2``. Each half therefore gets a tree of its own: a level has
a vantage point and sends a fingerprint inward or outward by its distance from
it. By the triangle inequality, a partner's distance differs by at most
``d // 2``, so fingerprints that close to the border go both ways and every
pair shares a shard. The shards are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlab.llm.common import stored, text_hash
from weatherlab.llm.components import connected_components

SEED = 42
#: The tree gets deeper until a shard has about so many fingerprints.
SHARD_ROWS = 1000
#: A shard with more than this, of many similar fingerprints, is compared block by block.
BLOCK_ROWS = 4000
HALF_BITS = 32
#: Fingerprints at most this far from a level's vantage point go inward.
RADIUS = HALF_BITS // 2
PART_WORDS = 100_000


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64 bits, each the majority among the XXH64 hashes of the text's word shingles."""
    words = (text or b"").lower().split()
    n = max(1, len(words) - shingle_words + 1)
    if not words:
        return 0
    ones = np.zeros(64, np.int64)
    for at in range(0, n, PART_WORDS):
        part = words[at : at + PART_WORDS + shingle_words - 1]
        shifted = [part[i:] for i in range(min(shingle_words, len(part)))]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (as a signed number) of each row of ``docs``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select("doc_id", text_hash().alias("text_hash"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"doc_id {kind}, text_hash long, fingerprint long")


def vantage_points(levels: int) -> np.ndarray:
    """Random points of a half's space, one per level and half, the same on every call."""
    return np.random.default_rng(SEED).integers(0, 1 << HALF_BITS, (2, levels), np.uint64)


def shards_of(prints: np.ndarray, levels: int, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Shards and fingerprints, one pair for each way a fingerprint takes through the two trees."""
    shards, members = [], []
    for half, points in enumerate(vantage_points(levels)):
        part = prints >> np.uint64(HALF_BITS * half) & np.uint64((1 << HALF_BITS) - 1)
        rows, path = np.arange(len(prints)), np.full(len(prints), half + 2, np.int64)
        for point in points:
            distance = np.bitwise_count(part[rows] ^ point)
            inner, outer = distance <= RADIUS + slack, distance > RADIUS
            rows, path = np.concatenate([rows[inner], rows[outer]]), np.concatenate([2 * path[inner], 2 * path[outer] + 1])
        shards.append(path)
        members.append(prints[rows])
    return np.concatenate(shards), np.concatenate(members)


def linked(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that have a partner within ``max_bits``, each with one that stands for its group."""
    prints = np.unique(prints)
    group = np.arange(len(prints))
    for at in range(0, len(prints), 256):
        near = np.bitwise_count(prints[at : at + 256, None] ^ prints[None, : at + 256]) <= max_bits
        for row in np.flatnonzero(near.sum(1) > 1) if len(near) else ():
            groups = np.unique(group[np.flatnonzero(near[row])])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    moved = group != np.arange(len(prints))
    return prints[moved], prints[group[moved]]


def near_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all within ``max_bits`` of one another.

    ``prints`` has one column, ``fingerprint``, without repeats. In a group of
    similar fingerprints each is linked to one that stands for the group, so
    the links do not grow with the square of a group.
    """
    count = prints.count()
    inward = sum(math.comb(HALF_BITS, k) for k in range(RADIUS + 1)) / 2**HALF_BITS
    levels = max(0, math.ceil(math.log(max(1, count / SHARD_ROWS)) / -math.log(inward)))
    slack = max_bits // 2

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, members = shards_of(batch.column(0).to_numpy().view(np.uint64), levels, slack)
            yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array(members.view(np.int64))], ["shard", "fingerprint"])

    routed = stored(prints.mapInArrow(route, "shard long, fingerprint long"), "shards")
    large = routed.groupBy("shard").count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "own"), F.greatest(k, "own")))
    blocked = (
        routed.join(large, "shard", "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .select("shard", "fingerprint", F.explode(meetings).alias("meeting"))
    )

    def compare(table: pa.Table) -> pa.Table:
        a, b = linked(table.column("fingerprint").to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return blocked.groupBy("shard", "meeting").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``fingerprint``, ``component`` and ``component_id``.

    ``component`` is the smallest fingerprint of the row's group, and ``component_id`` is the smallest ``doc_id`` among all texts that links of
    at most ``max_bits`` differing bits lead to, itself included. Texts
    without words have fingerprint zero and link like others. It is NULL only
    if no document of the component has an id.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    found = connected_components(near_pairs(nodes.select("fingerprint"), max_bits))
    placed = nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(placed.join(ids, "component").drop("first_id"), "fingerprint")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its fingerprint as 16 hex digits and its component."""
    found = near_duplicates(docs)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, **rule) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Rows without an id stay only if no other of their group has one. Repeated
    rows count as copies; of those with one id, one text stays. ``rule`` goes
    to :func:`near_duplicates`.
    """
    found = near_duplicates(docs, **rule)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    stays = found.groupBy("component").agg(F.min(place).alias("first")).select("first.doc_id", "first.text_hash").alias("s")
    rows = docs.select(F.struct("*").alias("row")).join(
        stays, F.col("row.doc_id").eqNullSafe(F.col("s.doc_id")) & (text_hash(F.col("row.text")) == F.col("s.text_hash")), "left_semi"
    )
    key = [F.col("row.doc_id").alias("id"), text_hash(F.col("row.text")).alias("hash")]
    return rows.groupBy(*key).agg(F.first("row").alias("row")).select("row.*")
