"""Groups of texts that share most of their word shingles: a size-aware similarity join.

Two texts link if their sets of shingles have at least a given share of their
union in common. Elements are ordered from rare to common, so that similar sets
meet in the first few elements of both. Small sets are listed under all pairs of
their first elements, large ones under each first element alone; pairs are more
selective but more numerous. The size that parts small from large sets is the
one with the least work, from the lists' lengths in the data. Sets that share a
list are compared by bitmaps, which rule out most pairs, and then in full.

In a list of many similar sets, all are first compared with a leader.
Only sets that these comparisons leave in different groups are compared with
one another, so the work doesn't grow with the square of a group of copies, yet
no link between two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlab.llm.common import remove_tables, sent_to_tasks, shuffles_removed, stored, text_hash
from weatherlab.llm.components import connected_components
from weatherlab.llm.keys import WordKeys, marked, marks_of

#: Similarity in per cent from which two sets link.
LEAST_PERCENT = 80
SHINGLE_WORDS = 5
#: Shingles are looked through for common ones in stretches of so many.
STRETCH = 4_000_000
#: Shingles in more than this share of all texts are ordered by their number, the others by hash.
COMMON_SHARE = 1e-4
COMMON_TEXTS = 20
#: Sets up to this size can count as small.
SMALL_LIMIT = 64
BITMAP_WORDS = 16
LEADER_ROUNDS = 1
#: Full sets are compared by so many slices of their elements, one after another: each pair moves only that part of both.
SLICES = [f"slice_{i}" for i in range(4)]
FACTOR = np.int64(6364136223846793005)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes | None, keys: WordKeys, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles; a shorter text's words make one."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.int64)
    of_words = keys.of(words)
    size = min(size, len(words))
    n = len(words) - size + 1
    found = of_words[:n].copy()
    for i in range(1, size):
        found *= FACTOR
        found += of_words[i : i + n]
    return np.unique(found)


def sliced(found: np.ndarray) -> list[np.ndarray]:
    """Sorted hashes, cut at the same values for every text."""
    cuts = [(i << 64) // len(SLICES) - (1 << 63) for i in range(1, len(SLICES))]
    return np.split(found, np.searchsorted(found, np.array(cuts, np.int64)))


def common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of shingles that many texts have, and about how many have each.

    They only order the elements, so the numbers need not be exact: each
    stretch of texts reports what occurs in it several times. At most one in
    ``COMMON_SHARE`` of the texts' average number of shingles can be common.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held, waiting = WordKeys(), [], 0

        def flush() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate([*held, np.empty(0, np.int64)]), return_counts=True)
            held.clear()
            often = times > 2
            return pa.RecordBatch.from_arrays([pa.array(found[often]), pa.array(times[often])], ["shingle", "n"])

        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                held.append(shingles(text.as_py(), keys, size))
                waiting += len(held[-1])
                if waiting > STRETCH:
                    yield flush()
                    waiting = 0
        yield flush()

    texts = docs.count()
    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    with shuffles_removed(docs.sparkSession):
        found = counts.where(F.col("n") > max(COMMON_TEXTS, COMMON_SHARE * texts)).toArrow().sort_by("shingle")
    return found["shingle"].to_numpy(), found["n"].to_numpy()


def bitmap(elements: np.ndarray) -> np.ndarray:
    """Parities of the elements that fall on each bit: two sets' bitmaps differ in at most as many bits as the sets in elements."""
    places = (elements.view(np.uint64) * MIX >> np.uint64(64 - (BITMAP_WORDS * 64 - 1).bit_length())).astype(np.int64)
    odd = np.bincount(places, minlength=BITMAP_WORDS * 64) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def sketches(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``n_shingles``, ``digest`` of the set, its ``first`` elements and ``bits``."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, (often, times) = WordKeys(), common.value
        for batch in batches:
            sizes, digests, firsts, maps = [], [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch.column("text").cast(pa.binary()):
                found = shingles(text.as_py(), keys, size)
                n = len(found)
                sizes.append(n)
                sums = found.view(np.uint64) * MIX
                digests.append(np.array([np.bitwise_xor.reduce(sums ^ sums >> np.uint64(29)), sums.sum(dtype=np.uint64)]).tobytes())
                maps.append(bitmap(found))
                if len(often):
                    at = np.minimum(np.searchsorted(often, found), len(often) - 1)
                    found = found[np.argsort(np.where(often[at] == found, times[at], 0), kind="stable")]
                # So many that two similar sets share at least two of them.
                firsts.append(found[: n + percent * n // -100 + 2])
            ends = [np.cumsum([len(x) for x in part]).astype(np.int32) for part in (firsts, maps)]
            lists = [pa.ListArray.from_arrays(pa.array(e), pa.array(np.concatenate(x))) for e, x in zip(ends, (firsts, maps))]
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "digest", "first", "bits"])

    rows = docs.select("doc_id", text_hash().alias("text_hash"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"doc_id {kind}, text_hash long, n_shingles long, digest binary, first array<long>, bits array<long>")


def least_work(sets: DataFrame) -> int:
    """Up to which size sets are best listed under pairs of elements.

    A pair costs one entry. A single element costs an entry and what else its list holds.
    """
    small = sets.where(F.col("n") <= SMALL_LIMIT).select("n", F.size("first").alias("width"), F.explode(F.slice("first", 1, F.size("first") - 1)).alias("element"))
    lengths = small.groupBy("element").agg(F.count(F.lit(1)).alias("length"))
    with shuffles_removed(sets.sparkSession):
        by_size = small.join(lengths, "element").groupBy("n").agg(F.sum("length").alias("alone"), F.sum(F.col("width") / 2).alias("paired")).collect()
    saved = np.zeros(SMALL_LIMIT + 1)
    for row in by_size:
        saved[row.n] = row.alone - row.paired
    total = np.cumsum(saved)
    return int(total.argmax()) if total.max() > 0 else 0


def listed(sets: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``id`` of all sets that share a list with another one."""
    small = least_work(sets)

    def keys_of(n: int, first: np.ndarray) -> np.ndarray:
        mixed = first.view(np.uint64) * MIX
        found = [mixed[:-1]] if n > small else []
        if percent * n <= 100 * small:  # may be similar to a small one
            a, b = np.triu_indices(len(first), 1)
            found.append((np.minimum(mixed[a], mixed[b]) ^ np.maximum(mixed[a], mixed[b]) << np.uint64(1)) * MIX + np.uint64(1))
        return np.concatenate(found).view(np.int64)

    def lists(marks) -> DataFrame:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                firsts = batch.column("first")
                values, ends = firsts.values.to_numpy(), firsts.offsets.to_numpy()
                keys = [keys_of(n, values[ends[i] : ends[i + 1]]) for i, n in enumerate(batch.column("n").to_pylist())]
                ids = np.repeat(batch.column("id").to_numpy(), [len(k) for k in keys])
                keys = np.concatenate([*keys, np.empty(0, np.int64)])
                if marks is not None:
                    known = marked(marks.value, keys)
                    keys, ids = keys[known], ids[known]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], ["key", "id"])

        return sets.where("n > 1").select("id", "n", "first").mapInArrow(read, "key long, id long")

    made: list[str] = []
    shared = stored(lists(None).groupBy("key").agg(F.count(F.lit(1)).alias("length")).where("length > 1"), "shared_lists", made)
    with sent_to_tasks(sets.sparkSession, marks_of(shared)) as marks:
        entries = stored(lists(marks).join(shared, "key"), "list_entries")
    remove_tables(sets.sparkSession, made)
    return entries


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps of sets ``a`` and ``b`` leave room for a link."""
    both = F.col("a.n") + F.col("b.n")
    common = F.ceil(both * percent / (100 + percent) - 1e-6)
    differing = F.aggregate(F.zip_with("a.bits", "b.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent) & (differing <= both - 2 * common)


def linked_sets(sets: DataFrame, elements, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets with a link.

    ``sets`` has ``id``, size ``n``, ``first``, ``bits`` and the ``text_hash`` of
    a text; ``elements`` stores ``id`` and the full set in ``SLICES`` for rows with
    ``id`` and ``text_hash``, and adds the table to a list of those to remove.
    """
    spark = sets.sparkSession
    entries = listed(sets, percent)
    known = sets.select("id", "n", "bits")
    made: list[str] = []

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y")).distinct()
        rough = pairs.join(known.alias("a"), F.col("x") == F.col("a.id")).join(known.alias("b"), F.col("y") == F.col("b.id"))
        rough = stored(rough.where(_may_link(percent)).select("x", "y"), "rough_pairs", made)
        ids = rough.select(F.explode(F.array("x", "y")).alias("id")).distinct()
        read: list[str] = []
        full = elements(ids.join(sets.select("id", "text_hash"), "id"), read)

        def shared_in(part: str) -> DataFrame:
            left, right = (full.select(F.col("id").alias(k), F.col(part).alias(f"of_{k}")) for k in "xy")
            shared = F.size(F.array_intersect("of_x", "of_y")).cast("long").alias("shared")
            return stored(rough.join(left, "x").join(right, "y").select("x", "y", shared), "shared_elements", made)

        overlaps = reduce(DataFrame.union, map(shared_in, SLICES)).groupBy("x", "y").agg(F.sum("shared").alias("shared"))
        # Full sets are the largest tables here, and the next turn reads its own.
        remove_tables(spark, read)
        of_x, of_y = (sets.select(F.col("id").alias(k), F.col("n").alias(f"n_{k}")) for k in "xy")
        union = F.col("n_x") + F.col("n_y") - F.col("shared")
        return overlaps.join(of_x, "x").join(of_y, "y").where(100 * F.col("shared") >= percent * union).select(F.col("x").alias("a"), F.col("y").alias("b"))

    groups = None
    placed = entries.select("key", "id", F.col("id").alias("component"))
    for turn in range(LEADER_ROUNDS + 1):
        if turn < LEADER_ROUNDS:
            # Each list has one leader a round.
            one = placed.groupBy("key").agg(F.min_by(F.struct("id", "component"), F.xxhash64("id", F.lit(turn))).alias("one"))
            met = placed.join(one.select("key", F.col("one.id").alias("a"), F.col("one.component").alias("other")), "key")
        else:
            # What is not in a list's largest group is compared with all that is in another group.
            sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"))
            largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("size", "component")).alias("largest"))
            rest = placed.join(largest, "key").where("component <> largest").select("key", F.col("id").alias("a"), F.col("component").alias("other"))
            met = placed.join(rest, "key")
        found = confirmed(met.where("component <> other").select("a", F.col("id").alias("b")))
        links = found if groups is None else found.union(groups.select("node", "component"))
        groups = stored(connected_components(links), "set_groups")
        remove_tables(spark, made)
        if turn < LEADER_ROUNDS:
            moved = entries.join(groups, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("component"))
            several = moved.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
            placed = stored(moved.join(several.select("key"), "key", "left_semi"), "open_lists")
            with shuffles_removed(spark):
                if placed.isEmpty():
                    break
    return groups


def similar_documents(docs: DataFrame, percent: int = LEAST_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included; rows without an id count as later than all others. A text
    with fewer words than a shingle has all of them as its only one. Texts that
    are NULL or have no words link with nothing, so theirs is their own id.
    Repeated rows are copies of one another and all are returned.
    """
    spark, made = docs.sparkSession, []
    rows = stored(sketches(docs, percent, size), "shingle_sketches", made)
    same = rows.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("first_id"), F.first(F.struct("text_hash", "first", "bits")).alias("one"))
    same = same.select(F.monotonically_increasing_id().alias("id"), F.col("n_shingles").alias("n"), "digest", "first_id", "one.*")
    sets = stored(same, "distinct_sets")
    # From here on, one copy of each set's elements and bits is enough.
    rows = stored(rows.select("doc_id", "n_shingles", "digest"), "text_sets")
    remove_tables(spark, made)
    filled = rows.where("n_shingles > 0")

    def elements(ids: DataFrame, made: list[str]) -> DataFrame:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys = WordKeys()
            for batch in batches:
                hashes = batch.column("text_hash").to_numpy()
                _, first = np.unique(hashes, return_index=True)
                first = first[marked(marks.value, hashes[first])]
                texts = batch.column("text").cast(pa.binary())
                found = [sliced(shingles(texts[i].as_py(), keys, size)) for i in first]
                slices = [pa.array([of_text[k] for of_text in found], pa.list_(pa.int64())) for k in range(len(SLICES))]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[first]), *slices], ["text_hash", *SLICES])

        with sent_to_tasks(spark, marks_of(ids.select(F.col("text_hash").alias("key")))) as marks:
            schema = ", ".join(["text_hash long", *(f"{name} array<long>" for name in SLICES)])
            rows = docs.select(text_hash().alias("text_hash"), "text").mapInArrow(read, schema)
            # Grouped by text first, the sets are dealt out once for both the grouping and the join.
            found = rows.groupBy("text_hash").agg(*(F.first(name).alias(name) for name in SLICES)).join(ids, "text_hash")
            return stored(found.select("id", *SLICES), "full_sets", made)

    groups = linked_sets(sets, elements, percent)
    placed = sets.join(groups, F.col("id") == F.col("node"), "left").select("digest", F.col("n").alias("n_shingles"), "first_id", F.coalesce("component", "id").alias("component"))
    firsts = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = placed.join(firsts, "component").select("digest", "n_shingles", "component_id")
    together = filled.select("doc_id", "n_shingles", "digest").join(by_set, ["n_shingles", "digest"])
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return together.select("doc_id", "n_shingles", "component_id").union(alone)
