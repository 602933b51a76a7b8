"""Secrets in texts: known patterns, and strings that look random.

Patterns find assigned passwords, access keys and long hex numbers. Other long
strings are read in the encoding that their characters suggest and put to
three tests of randomness: whether all its characters are equally frequent,
whether high and low ones alternate as often as by chance, and whether
neighbours are uncorrelated. Names made of all the texts' own words, such as
programmers write them, take the same tests; the share of those of about the
same length that look at least as random is a string's p-value.
The Benjamini-Hochberg rule over all strings of the corpus then decides.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlab.llm.common import stored

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
#: One of these is in every text that ASSIGN matches.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Kinds of spans in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")
LEAST = {"assign": 12, "access": 18, "hex": 16, "random": 20}

#: Characters that long strings are made of, besides letters and digits.
SYMBOLS = "+/_=-"
RUN_CHARS = np.array([chr(c).isalnum() or chr(c) in SYMBOLS for c in range(128)] + [False])
LONG = re.compile("[A-Za-z0-9+/_=-]{16,}")
HEX_DIGITS = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: A string is compared with ordinary names of the greatest of these lengths that it reaches.
LENGTHS = (20, 24, 32, 48, 64)
#: The tests' result is kept as a step on a scale of so many, from random (0) to not at all.
STEPS = 400
#: Names are made of so many characters of a text at a time.
STRETCH = 1 << 16
FALSE_DISCOVERIES = 0.05

SPAN = "struct<start:int,kind:int,end:int>"
TRIED = "struct<start:int,end:int,length:int,step:int>"


def long_runs(text: str) -> list[tuple[int, int]]:
    """Start and end of all runs of letters, digits and symbols that are long enough for a hex number."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    edges = np.flatnonzero(np.diff(RUN_CHARS[np.minimum(points, 128)], prepend=False, append=False)).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= LEAST["hex"]].tolist()


def known_secrets(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Start, kind and end of the spans that the patterns find, in order."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    for start, end in runs:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, start, end) if len(m[0]) >= LEAST["hex"]]
    return sorted(found)


def encoding(text: str) -> str | None:
    """The alphabet of the narrowest encoding that the text fits; letters of one case alone are words."""
    digits, lower, upper = (any(map(test, text)) for test in (str.isdigit, str.islower, str.isupper))
    if not digits and not (lower and upper):
        return None
    for alphabet in (HEX_DIGITS, HEX_DIGITS.upper(), BASE32):
        if set(text) <= set(alphabet):
            return alphabet
    return BASE64


def randomness_steps(places: np.ndarray, k: int) -> np.ndarray:
    """How far the three tests' joint result is from that of random text, as steps of the scale.

    Each row of ``places`` is a string, as places in an alphabet of ``k`` characters.
    """
    rows, n = places.shape
    counts = np.bincount((places + k * np.arange(rows)[:, None]).ravel(), minlength=rows * k).reshape(rows, k)
    uniform = (np.einsum("ij,ij->i", counts, counts) * k / n - n - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)
    high = places >= k / 2
    runs = (2 * np.count_nonzero(high[:, 1:] != high[:, :-1], axis=1) - (n - 1)) / math.sqrt(n - 1)
    centred = places - (k - 1) / 2
    serial = np.einsum("ij,ij->i", centred[:, 1:], centred[:, :-1]) / ((k * k - 1) / 12 * math.sqrt(n - 1))
    departure = np.maximum(0.0, uniform) ** 2 + runs**2 + serial**2
    return np.minimum(STEPS - 1, (10 * np.sqrt(departure)).astype(np.int64))


def randomness_step(text: str, alphabet: str) -> int:
    places = np.array([alphabet.find(c) for c in text.replace("-", "+").replace("_", "/") if c in alphabet])
    return int(randomness_steps(places[None], len(alphabet))[0]) if len(places) >= 3 else STEPS - 1


def length_class(n: int) -> int:
    return max(i for i, least in enumerate(LENGTHS) if n >= least)


def count_names(text: str, counts: np.ndarray) -> None:
    """Adds the results of names made of all words of the text to ``counts``, by length class and step.

    Long strings are left out, since they may be secrets.
    """
    text = LONG.sub(" ", text)
    for start in range(0, len(text), STRETCH):
        letters = "".join(map(str.capitalize, re.findall("[A-Za-z]+", text[start : start + STRETCH])))
        places = np.frombuffer(letters.encode(), np.uint8).astype(np.int64)
        places -= np.where(places < ord("a"), ord("A"), ord("a") - 26)
        words = np.flatnonzero(places < 26)
        for i, n in enumerate(LENGTHS):
            # One name from the first word that starts in each piece of its length.
            first = words[np.unique(words // n, return_index=True)[1]]
            first = first[first + n <= len(places)]
            if len(first):
                counts[i] += np.bincount(randomness_steps(places[first[:, None] + np.arange(n)], len(BASE64)), minlength=STEPS)


def scan(text: str) -> dict:
    runs = long_runs(text)
    known = known_secrets(text, runs)
    starts, reached = [s for s, _, _ in known], [0, *accumulate((e for _, _, e in known), max)]
    tried = []
    for start, end in runs:
        # None of the known spans that start before the run's end goes beyond its start.
        if end - start >= LEAST["random"] and reached[bisect_left(starts, end)] <= start:
            if alphabet := encoding(text[start:end]):
                tried.append({"start": start, "end": end, "length": length_class(end - start), "step": randomness_step(text[start:end], alphabet)})
    return {
        "known": [{"start": s, "kind": k, "end": e} for s, k, e in known],
        "tried": tried,
    }


def accepted_steps(names: np.ndarray, tried: np.ndarray) -> list[int]:
    """The last step at which a string counts as random, by length class; -1: none does.

    Both tables count results by length class and step.
    """
    chance = (1 + np.cumsum(names, 1)) / (1 + names.sum(1, keepdims=True))
    limit = 0.0
    for p in np.unique(chance[tried > 0]):
        if p * tried.sum() <= FALSE_DISCOVERIES * tried[chance <= p].sum():
            limit = p
    return [int(np.count_nonzero(row <= limit)) - 1 for row in chance]


def _counts(results: DataFrame) -> np.ndarray:
    table = np.zeros((len(LENGTHS), STEPS))
    for row in results.groupBy("length", "step").agg(F.sum("n").alias("n")).collect():
        table[row.length, row.step] = row.n
    return table


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, and ``known`` and ``random`` spans (start, kind, end) in code points.

    ``kind`` numbers :data:`KINDS`. Random strings don't overlap known spans.
    A NULL text counts as empty.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.struct({"start": pa.int32(), "kind": pa.int32(), "end": pa.int32()})
        tries = pa.struct({"start": pa.int32(), "end": pa.int32(), "length": pa.int32(), "step": pa.int32()})
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found = [scan(text) for text in texts]
            counts = np.zeros((len(LENGTHS), STEPS), np.int64)
            for text in texts:
                count_names(text, counts)
            # The batch's counts go with its first row.
            names = [[{"length": i, "step": step, "n": counts[i, step]} for i, step in np.argwhere(counts)], *[[]] * len(texts)][: len(texts)]
            columns = [
                pa.array([f["known"] for f in found], pa.list_(kinds)),
                pa.array([f["tried"] for f in found], pa.list_(tries)),
                pa.array(names, pa.list_(pa.struct({"length": pa.int32(), "step": pa.int32(), "n": pa.int64()}))),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "known", "tried", "names"])

    narrow = docs.select("doc_id", "text")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, known array<{SPAN}>, tried array<{TRIED}>, names array<struct<length:int,step:int,n:bigint>>"
    found = stored(narrow.mapInArrow(read, schema), "scanned_texts")
    names = _counts(found.select(F.inline("names")))
    tried = _counts(found.select(F.explode("tried").alias("t")).select("t.length", "t.step", F.lit(1).alias("n")))
    steps = F.array(*map(F.lit, accepted_steps(names, tried)))
    random = F.filter("tried", lambda t: t["step"] <= F.get(steps, t["length"]))
    spans = F.transform(random, lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), t["end"].alias("end")))
    return found.select("doc_id", "known", spans.alias("random"))


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, by start and then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: counts of known secrets by kind, a digest of their spans, and all spans."""
    found = find_secrets(docs)
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS[:3])
    ]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(F.col("known")), 256).alias("base_sha256"), span_list(F.concat("known", "random")).alias("spans")
    )
