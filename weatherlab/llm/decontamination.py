"""Search for benchmark passages in documents with a suffix automaton.

The automaton holds every run of words of every benchmark item. Documents
stream through it word by word; it tells the longest run ending at each word
that some item has too. Runs of at least a window's length mark words as hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlab.llm.common import stored

#: Turns ASCII capitals into small letters, and all else but digits, letters and non-ASCII bytes into blanks.
WORD_BYTES = bytes(
    b if chr(b).isdigit() or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)
#: So many characters of benchmark text go into one automaton, which takes about 130 bytes of memory for each.
#: More text takes more automata, each in a pass of its own over the documents.
AUTOMATON_CHARS = 3_000_000

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the words of several items, each item read from the start state."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, [self.numbers.setdefault(w, len(self.numbers)) for w in words]) for name, words in items if words]
        for _, codes in coded:
            last = 0
            for c in codes:
                last = self._extend(last, c)
        self.shortest = min((min(len(codes), window) for _, codes in coded), default=window)
        self._note_items(coded)

    def _add(self, length: int, arcs: dict[int, int], link: int) -> int:
        self.next.append(arcs)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, c: int, target: int) -> int:
        """A state for the target's runs that are no longer than one word after ``state``."""
        clone = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(c) == target:
            self.next[state][c] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, c: int) -> int:
        known = self.next[last].get(c)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, c, known)
        new = self._add(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and c not in self.next[state]:
            self.next[state][c] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][c]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, c, target)
        return new

    def _note_items(self, coded: list[tuple[str, list[int]]]) -> None:
        """At each state, the windows that end there: their lengths and items."""
        self.ends: dict[int, dict[int, set[str]]] = {}
        for name, codes in coded:
            state, size = 0, min(len(codes), self.window)
            for i, c in enumerate(codes):
                state = self.next[state][c]
                if i + 1 >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    self.ends.setdefault(at, {}).setdefault(size, set()).add(name)
        #: The shortest match at a state that completes a window; for a window of a suffix, any match does.
        never = 1 << 60
        self.alarm = [min(self.ends.get(s, {never: 0})) for s in range(len(self.next))]
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.alarm[s] = min(self.alarm[s], self.alarm[self.link[s]])

    def search(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged spans of hit words, start and end exclusive, and the items whose windows occur."""
        spans: list[list[int]] = []
        found: set[str] = set()
        if len(words) < self.shortest:
            return spans, found
        codes = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(codes >= 0, prepend=False, append=False))
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= self.shortest:
                self._follow(codes[start:end].tolist(), start, spans, found)
        return spans, found

    def _follow(self, codes: list[int], start: int, spans: list[list[int]], found: set[str]) -> None:
        arcs, link, length, alarm = self.next, self.link, self.length, self.alarm
        state = matched = 0
        for i, c in enumerate(codes, start + 1):
            to = arcs[state].get(c)
            while to is None:  # every code has an arc from the start state
                state = link[state]
                matched = length[state]
                to = arcs[state].get(c)
            state, matched = to, matched + 1
            if matched >= alarm[state]:
                hit, at = 0, state
                while at > 0:
                    for size, names in self.ends.get(at, {}).items():
                        if size <= matched:
                            hit = max(hit, size)
                            found |= names
                    at = link[at]
                while spans and spans[-1][0] >= i - hit:
                    spans.pop()
                if spans and spans[-1][1] >= i - hit:
                    spans[-1][1] = i
                else:
                    spans.append([i - hit, i])


def _automata(items: DataFrame, window: int) -> Iterator[ItemAutomaton]:
    """Automata over disjoint parts of the items, each part of bounded size."""
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = 1 + chars // AUTOMATON_CHARS
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield ItemAutomaton([(r.item_id, words_of(r.text.encode())) for r in rows], window)


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with a column ``found``: what they share with the benchmark's items.

    ``found.n_words`` counts the document's words, ``found.spans`` are the hit
    ones as merged (start, end) word positions, ``found.items`` the ids of
    items with a window in the document. A window is ``window`` consecutive
    words of an item, or a shorter item as a whole. Texts and items that are
    NULL or have no word match nothing; items that share an id count as one.
    A column named ``found`` in ``docs`` is replaced.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text").distinct()
    context = docs.sparkSession.sparkContext
    out = docs.withColumn("found", F.lit(None).cast(FOUND))
    for i, automaton in enumerate(_automata(items, window)):
        if i:  # tasks never hold two automata at once
            out = stored(out, "searched_documents")
        shared = context.broadcast(automaton)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in batches:
                place = batch.schema.get_field_index("found")
                rows = []
                for text, before in zip(batch.column("text").cast(pa.binary()), batch.column("found").to_pylist()):
                    words = words_of(text.as_py())
                    spans, names = automaton.search(words)
                    if before:
                        spans, names = _merged(spans + before["spans"]), names | set(before["items"])
                    rows.append({"n_words": len(words), "spans": spans, "items": sorted(names)})
                yield batch.set_column(place, batch.schema.field(place), pa.array(rows, batch.schema.field(place).type))

        out = out.mapInArrow(search, out.schema)
    return out


def n_hit():
    """Number of hit words in ``found``."""
    return F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])


def is_contaminated(least_share: int = 20):
    """Whether hit words make up at least one in ``least_share`` of the document's words."""
    return (n_hit() > 0) & (n_hit() * least_share >= F.col("found.n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: counts of words, hit words and items, a digest of the items, and the verdict."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones; all others stay as they are."""
    row = docs.select(F.struct("*").alias("row"), "text")
    return find_benchmark_passages(row, benchmark).where(~is_contaminated()).select("row.*")
