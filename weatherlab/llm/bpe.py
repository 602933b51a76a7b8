"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts become arrays of code-point classes. A small automaton over these
classes says where pieces begin; its transition functions are composed block
by block (composition is associative), so that numpy handles many texts at
once without a regular expression. Pieces are merged by rank, and each
distinct piece is merged only once while it stays in the cache.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Classes of code points in their place. SPACE is a blank before a piece that takes it in, LONE is other white
# space before a piece, WHITE is white space before more of it or the end.
LETTER, NUMBER, OTHER, WHITE, SPACE, LONE, ENDING_1, ENDING_2 = range(8)
# States: what the current piece is made of. CLOSED pieces take in nothing more.
IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_WHITE, AFTER_SPACE, CLOSED, WANTS_1, WANTS_2 = range(8)
#: Endings that an apostrophe splits off, with the class that the apostrophe gets.
ENDINGS = {"s": ENDING_1, "t": ENDING_1, "m": ENDING_1, "d": ENDING_1, "re": ENDING_2, "ve": ENDING_2, "ll": ENDING_2}

#: A worker forgets its merged pieces when it has so many.
CACHED_PIECES = 300_000
#: So many characters are cut into pieces at once, or one longer text.
CHUNK_CHARS = 1 << 20
BLOCK = 64
#: Rows of one batch that go back to Spark.
ROWS = 500


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, by class and state."""
    to, begins = np.zeros((8, 8), np.uint8), np.ones((8, 8), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, WHITE: IN_WHITE}
    for kind, state in runs.items():
        to[kind] = state
        begins[kind, [state, AFTER_SPACE]] = False
    to[LETTER, WANTS_2], to[LETTER, WANTS_1] = WANTS_1, CLOSED
    begins[LETTER, [WANTS_1, WANTS_2]] = False
    to[SPACE], to[LONE] = AFTER_SPACE, CLOSED
    for kind, state in ((ENDING_1, WANTS_1), (ENDING_2, WANTS_2)):
        to[kind] = state
        to[kind, [IN_OTHER, AFTER_SPACE]] = IN_OTHER
        begins[kind, [IN_OTHER, AFTER_SPACE]] = False
    return to, begins


def _compositions(to: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of classes make of states: their values, the class's own, and a table of products."""
    functions = [tuple(range(8))]
    for f in functions:
        functions += dict.fromkeys(g for row in to.tolist() if (g := tuple(row[s] for s in f)) not in functions)
    number = {f: i for i, f in enumerate(functions)}
    products = [[number[tuple(g[s] for s in f)] for g in functions] for f in functions]
    return np.array(functions, np.uint8), np.array([number[tuple(row)] for row in to.tolist()]), np.array(products, np.uint8)


TO, BEGINS = _transitions()
STATE_AFTER, OF_CLASS, COMPOSED = _compositions(TO)
SAME = 0


@cache
def code_point_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    table[WHITE_SPACE] = WHITE
    return table


def _classes(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Classes of code points in their places; at ``breaks`` stands a line feed that parts two texts."""
    kind = code_point_classes()[points]
    last = (kind == WHITE) & (np.append(kind[1:], WHITE) != WHITE)
    kind[last] = np.where(points[last] == ord(" "), SPACE, LONE)
    marks = np.flatnonzero(points == ord("'"))
    padded = np.append(points, [0, 0])
    for ending, state in ENDINGS.items():
        fits = np.ones(len(marks), bool)
        for i, letter in enumerate(ending, 1):
            fits &= padded[marks + i] == ord(letter)
        kind[marks[fits]] = state
    kind[breaks] = LONE
    return kind


def _starts(functions: np.ndarray) -> np.ndarray:
    """What the functions before each one, in a row, do together: pairs are composed first, then pairs of pairs."""
    n = len(functions)
    if n == 1:
        return np.array([SAME], np.uint8)
    pairs = COMPOSED[functions[: n - 1 : 2], functions[1::2]]
    starts = np.empty(n, np.uint8)
    starts[::2] = _starts(np.append(pairs, functions[-1:]) if n % 2 else pairs)
    starts[1::2] = COMPOSED[starts[: n - 1 : 2], functions[: n - 1 : 2]]
    return starts


def _states_before(kinds: np.ndarray) -> np.ndarray:
    """The automaton's state before each code point.

    Many blocks advance side by side, each noting what its classes so far do to
    any state; the functions of the blocks before then give its first state.
    """
    blocks = np.append(kinds, np.full(-len(kinds) % BLOCK, WHITE, np.uint8)).reshape(-1, BLOCK).T
    so_far = np.empty(blocks.shape, np.uint8)
    function = np.full(blocks.shape[1], SAME, np.uint8)
    step = COMPOSED[:, OF_CLASS].astype(np.uint8).reshape(-1)
    for i, row in enumerate(blocks):
        so_far[i] = function
        function = step.take(function * np.uint8(8) + row)
    first = STATE_AFTER[_starts(function), CLOSED]
    return STATE_AFTER.reshape(-1).take(so_far * np.uint8(8) + first).T.reshape(-1)[: len(kinds)]


def split_pieces(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All pieces of the texts in order, and the number of pieces of each text."""
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    breaks = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kinds = _classes(points, breaks)
    begins = BEGINS.reshape(-1).take(kinds * np.uint8(8) + _states_before(kinds))
    starts = np.flatnonzero(begins)
    inside = np.ones(len(points), bool)
    inside[breaks] = False
    stops = np.append(starts[1:], len(points))[inside[starts]].tolist()
    starts = starts[inside[starts]]
    counts = np.diff(np.searchsorted(starts, breaks), prepend=0)
    return [joined[a:b] for a, b in zip(starts.tolist(), stops)], counts


class MergedPieces(dict):
    """Token ids by piece; a piece that is missing gets merged."""

    def __init__(self, merge: Callable[[bytes], tuple[int, ...]]):
        self.merge = merge

    def __missing__(self, piece: str) -> tuple[int, ...]:
        self[piece] = ids = self.merge(piece.encode())
        return ids


class ByteBpe:
    """Token ids by merge rank, and back."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        by_rank = sorted(ranks, key=ranks.__getitem__)
        self.ids = np.array([ranks[t] for t in by_rank])
        self.sizes = np.zeros(self.ids[-1] + 1, np.int64)
        self.sizes[self.ids] = [len(t) for t in by_rank]
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(by_rank), np.uint8)
        self.cache = MergedPieces(self.merge)

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Joins the neighbours of lowest rank, the leftmost first, while any two make a token."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        parts: list[bytes] = [piece[i : i + 1] for i in range(len(piece))]
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        rank = self.ranks.get
        queue = [(r, i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank(a + b)) is not None]
        heapify(queue)
        while queue:
            r, i = heappop(queue)
            j = after[i]
            if j == len(parts) or not parts[i] or rank(parts[i] + parts[j]) != r:
                continue  # one of the two has been merged since
            parts[i], parts[j] = parts[i] + parts[j], b""
            after[i] = j = after[j]
            if j < len(parts):
                before[j] = i
                if (r := rank(parts[i] + parts[j])) is not None:
                    heappush(queue, (r, i))
            if (h := before[i]) >= 0 and (r := rank(parts[h] + parts[i])) is not None:
                heappush(queue, (r, h))
        return tuple(self.ranks[p] for p in parts if p)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and where each text's ids start (with the end of the last)."""
        ids, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for part in chunks(texts):
            pieces, counts = split_pieces(part)
            if len(self.cache) > CACHED_PIECES:
                self.cache.clear()
            coded = list(map(self.cache.__getitem__, pieces))
            total = np.append(0, np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded))))
            ids.append(np.fromiter(chain.from_iterable(coded), np.int32, total[-1]))
            sizes.append(np.diff(total[np.cumsum(counts)], prepend=0))
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))

    def ends(self, ids: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """For each token, the position in its text's bytes where it ends."""
        total = np.append(0, np.cumsum(self.sizes[ids]))
        return total[1:] - np.repeat(total[stops[:-1]], np.diff(stops))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bytes of the tokens in a row; a token's length is that between two ``ends`` of a text."""
        sizes = np.diff(ends, prepend=0)
        sizes = np.where(sizes > 0, sizes, ends)
        starts = np.cumsum(sizes) - sizes
        return self.bytes[np.repeat(self.places[ids] - starts, sizes) + np.arange(sizes.sum())]


def chunks(texts: list[str | None]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= CHUNK_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def read_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Tokens and ranks of the vocabulary file in ``folder``, by default that named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, token ``ids``, and in ``ends`` where each token's bytes end in the text.

    A NULL or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(shared.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                ids, stops = coder.encode(rows.column("text").to_pylist())
                lists = [pa.ListArray.from_arrays(stops.astype(np.int32), pa.array(x.astype(np.int32))) for x in (ids, coder.ends(ids, stops))]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *lists], ["doc_id", "ids", "ends"])

    narrow = docs.select("doc_id", "text")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(encode, f"doc_id {kind}, ids array<int>, ends array<int>")


def decode_tokens(tokens: DataFrame, ranks: dict[bytes, int], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``tokens``, and the ``bytes`` decoded from their ``ids`` and ``ends``."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(shared.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                texts = [
                    coder.decode(ids.values.to_numpy(), ends.values.to_numpy()).tobytes()
                    for ids, ends in zip(rows.column("ids"), rows.column("ends"))
                ]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), pa.array(texts, pa.binary())], [*keep, "bytes"])

    return tokens.mapInArrow(decode, tokens.select(*keep).schema.add("bytes", "binary"))


def tokens_with_digests(docs: DataFrame, ranks: dict[bytes, int], keep_ids: bool = True) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``ids`` if wanted, ``n_tokens``, and SHA-256 digests.

    ``ids_sha256`` is that of the ids as text, ``decoded_sha256`` that of the
    bytes decoded from them, which equals the text's own. Ids are decoded where
    they arise, so that they needn't travel between two steps.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(shared.value)
        numerals = list(map(str, range(len(coder.sizes))))
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                ids, stops = coder.encode(rows.column("text").to_pylist())
                ends = coder.ends(ids, stops)
                digests = [
                    (sha256(" ".join(map(numerals.__getitem__, ids[a:b].tolist())).encode()).hexdigest(), sha256(coder.decode(ids[a:b], ends[a:b])).hexdigest())
                    for a, b in zip(stops, stops[1:])
                ]
                columns = {"doc_id": rows.column("doc_id")}
                if keep_ids:
                    columns["ids"] = pa.ListArray.from_arrays(stops.astype(np.int32), pa.array(ids))
                columns |= {"n_tokens": np.diff(stops), "ids_sha256": [a for a, _ in digests], "decoded_sha256": [b for _, b in digests]}
                yield pa.RecordBatch.from_pydict(columns)

    narrow = docs.select("doc_id", "text")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {'ids array<int>, ' * keep_ids}n_tokens long, ids_sha256 string, decoded_sha256 string"
    return narrow.mapInArrow(encode, schema)
