"""The cheapest edits that give a conversation its proper order of speakers.

A conversation may open with a system message; then user and assistant take
turns, and the assistant has the last word. Messages can be kept, given another
role or deleted, and empty ones inserted. The costs span a lattice: a node for
each place in the conversation and each speaker that came last, an arc for each
edit. Shortest paths come from an auction: every node has a price, at most the
cost of an arc plus the price at its other end. A path grows along an arc that
attains its node's price, and where none does, the price rises and the path
shrinks by a node. Started from the last nodes backwards, each path soon meets
prices that have converged. These expose the arcs of all shortest paths; the
one traced takes the first letter wherever several fit.

Messages are range-partitioned in their order, so that a conversation of any
length is spread over many tasks. Only two letters per message meet in one
place, and the auction takes them in blocks of fixed size.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlab.llm.common import ASCII_BLANK, stored

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Last speaker: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Who may speak next.
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: Cost to end a conversation properly after its last message, by who sent that.
CLOSING = (0, 2 * INSERT, INSERT, 0)
#: 2 to the power of this many messages are at most one block.
BLOCK_BITS = 6
#: First fault of a message, as a letter.
FINE, BLANK, DUPLICATE, CUT_OFF = "-bdt"

Node = tuple[int, int]


def arcs(roles: str, faults: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """Edits possible at a node before a message: letter, cost and the node they lead to, by letter."""
    at, last = node
    extra = TRUNCATED if faults[at] == CUT_OFF else 0
    stays = faults[at] not in (BLANK, DUPLICATE)
    own = SPEAKERS.get(roles[at])
    other = ASSISTANT if last == USER else USER
    yield "D", DELETE, (at + 1, last)
    yield "I", INSERT, (at, other)
    if stays and own in NEXT[last]:
        yield "K", extra, (at + 1, own)
    if stays:
        yield "R", RELABEL + extra, (at + 1, other)


@lru_cache(2000)
def auction(roles: str, faults: str, ends: tuple[int, ...]) -> dict[Node, int]:
    """Converged prices of a block's nodes: the cost from there to the end, given those at the block's ``ends``."""
    prices: dict[Node, int] = defaultdict(int, {(len(roles), last): price for last, price in enumerate(ends)})
    settled = set(prices)
    for origin in ((at, last) for at in range(len(roles) - 1, -1, -1) for last in range(4)):
        path = [origin]
        while path[-1] not in settled:
            node = path[-1]
            best, ahead = min((cost + prices[to], to) for _, cost, to in arcs(roles, faults, node))
            if prices[node] == best:
                path.append(ahead)
            else:
                prices[node] = best
                path = path[:-1] or [origin]
        settled.update(path)
    return prices


def cheapest_edits(blocks: list[tuple[str, str]]) -> tuple[int, list[list[tuple[str, int]]]]:
    """Cost, and each block's edits: Delete, Insert, Keep or Rerole, with the speaker that came last after it.

    A block is the role initials and the faults of its messages. Of equally
    cheap edits, the alphabetically first are taken.
    """
    total, ends, solved = 0, CLOSING, []
    for roles, faults in reversed(blocks):
        prices = auction(roles, faults, ends)
        solved.append(prices)
        # Prices count from the lowest one, so that they stay small in conversations of any length.
        starts = [prices[0, last] for last in range(4)]
        least = min(starts)
        total += least
        ends = tuple(price - least for price in starts)
    last, found = START, []
    for (roles, faults), prices in zip(blocks, reversed(solved)):
        node, edits = (0, last), []
        while node[0] < len(roles):
            letter, node = next((x, to) for x, cost, to in arcs(roles, faults, node) if cost + prices[to] == prices[node])
            edits.append((letter, node[1]))
        last = node[1]
        found.append(edits)
    while CLOSING[last]:
        last = ASSISTANT if last == USER else USER
        found[-1].append(("I", last))
    return total + ends[START], found


def messages_in_order(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts by ``place``, which rises along each conversation, and the first ``fault`` of each message; both stored.

    Order is by ``turn`` (NULL first), then ``role`` and ``text``, so that it
    doesn't depend on how rows arrive. A NULL role or text is one space.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    rows = messages.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(dealt.withColumn("place", F.monotonically_increasing_id()), "placed_messages")
    same = F.xxhash64("role", "text")
    first = placed.groupBy("conv_id", same.alias("same")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    ending = F.right(F.rtrim("text", F.lit(ASCII_BLANK)), F.lit(1))
    known = placed.select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), ending.alias("ending"))
    fault = (
        F.when(F.col("ending") == "", BLANK)
        .when(F.col("new").isNull(), DUPLICATE)
        .when(~F.col("ending").isin(".", "!", "?"), CUT_OFF)
        .otherwise(FINE)
    )
    faults = known.join(first, "place", "left").select("conv_id", "turn", "place", "initial", fault.alias("fault"))
    return placed.select("place", "role", "text"), stored(faults, "message_faults")


def solve(faults: DataFrame) -> DataFrame:
    """One row per block of a conversation: its ``edits``, and the ``steps`` that give the repaired messages.

    A step has the ``place`` of the message used, NULL for an inserted one, and the new ``role``, NULL if
    it stays. A conversation's first block has its ``cost`` and ``illegal``, the others 0.
    """
    speaker = F.when(F.col("initial").isin(*SPEAKERS), F.col("initial")).otherwise("?")
    letters = F.array_sort(F.collect_list(F.struct("place", speaker.alias("role"), "fault")))
    blocks = faults.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(letters.alias("all"))
    joined = [F.array_join(F.col(f"all.{name}"), "").alias(name) for name in ("role", "fault")]
    blocks = blocks.select("conv_id", F.struct(F.col("all")[0]["place"].alias("place"), *joined).alias("block"))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list("block")).alias("blocks"))

    step = pa.struct({"place": pa.int64(), "role": pa.string()})
    names = ["conv_id", "place", "cost", "illegal", "edits", "steps"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                blocks = batch.column("blocks")[i].as_py()
                cost, found = cheapest_edits([(b["role"], b["fault"]) for b in blocks])
                roles = "".join(b["role"] for b in blocks)
                illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))
                rows = [[], [], [], []]
                for block, edits in zip(blocks, found):
                    place, steps = block["place"], []
                    for letter, speaker in edits:
                        if letter != "D":
                            steps.append({"place": None if letter == "I" else place, "role": None if letter == "K" else ROLES[speaker]})
                        place += letter != "I"
                    first = block is blocks[0]
                    for column, value in zip(rows, (cost * first, illegal * first, "".join(x for x, _ in edits), steps)):
                        column.append(value)
                ids = batch.column("conv_id").take(pa.array([i] * len(blocks)))
                columns = [pa.array(x, kind) for x, kind in zip(rows, (pa.int64(), pa.int64(), pa.string(), pa.list_(step)))]
                yield pa.RecordBatch.from_arrays([ids, pa.array([b["place"] for b in blocks], pa.int64()), *columns], names)

    kind = faults.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, place long, cost long, illegal long, edits string, steps array<struct<place:long,role:string>>"
    return stored(whole.mapInArrow(read, schema), "conversation_edits")


def apply_edits(texts: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired messages: ``conv_id``, ``role`` and ``text``, in the order of ``block`` and ``nth``."""
    steps = edits.select("conv_id", F.col("place").alias("block"), F.posexplode("steps").alias("nth", "step"))
    steps = steps.select("conv_id", "block", "nth", "step.place", F.col("step.role").alias("new_role"))
    own = steps.where("place IS NOT NULL").join(texts, "place")
    inserted = steps.where("place IS NULL").select("conv_id", "block", "nth", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return own.select("conv_id", "block", "nth", F.coalesce("new_role", "role").alias("role"), "text").union(inserted)


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text``, joined by newlines; texts pass by one after another."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

        digest = None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, role, text in zip(*(batch.column(name) for name in ("conv_id", "role", "text"))):
                if digest is None or conv.as_py() != current:
                    if digest is not None:
                        yield row()
                    current, digest = conv.as_py(), hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
        if digest is not None:
            yield row()

    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block", "nth").select("conv_id", "role", "text")
    return rows.mapInArrow(read, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The messages of all conversations after repair: ``conv_id``, ``role`` and ``text``, in the order of ``block`` and ``nth``."""
    texts, faults = messages_in_order(messages)
    return apply_edits(texts, solve(faults))


def beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left`` with the columns that ``right`` has for the same ``conv_id``, NULL included."""
    right = right.withColumnRenamed("conv_id", "same_conv_id")
    return left.join(right, F.col("conv_id").eqNullSafe(F.col("same_conv_id")), "left").drop("same_conv_id")


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it is repaired.

    Per distinct ``conv_id`` of ``conversations``: ``gaps`` (turns missing
    between the first and the last), messages by first fault (``blank``,
    ``duplicate`` of an earlier one, ``truncated``), ``illegal`` successions of
    roles, ``cost`` and letters (``audit``) of the cheapest edits, and a digest
    of the repaired messages. One without messages has zeros and empty texts.
    Rows without a ``conv_id`` are one conversation; a NULL role or text is
    one space, an empty role fits nowhere; repeated rows are duplicates; other
    columns are left aside.
    """
    texts, faults = messages_in_order(messages)
    edits = solve(faults)
    turns = faults.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == letter).alias(name) for letter, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (CUT_OFF, "truncated"))])
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    counts = turns.groupBy("conv_id").agg(gaps.cast("long").alias("gaps"), *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])
    letters = F.array_join(F.array_sort(F.collect_list(F.struct("place", "edits")))["edits"], "")
    costs = edits.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), letters.alias("audit"))
    found = beside(beside(beside(conversations.select("conv_id").distinct(), counts), costs), digests(apply_edits(texts, edits)))
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
