"""64-bit keys of words, and bit tables that tell most foreign keys from those of a set."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlab.llm.common import shuffles_removed

#: So many words are kept with their keys.
CACHED_WORDS = 500_000
#: A bit table has 2 to the power of this many bits.
MARK_BITS = 28


class WordKeys(dict):
    """The key of each word, worked out once for the words met last; ``salt`` gives other keys for the same words."""

    def __init__(self, salt: bytes = b""):
        super().__init__()
        self.salt = salt

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        key = int.from_bytes(hashlib.blake2b(word, digest_size=8, salt=self.salt).digest(), "little", signed=True)
        if len(word) < 100:
            self[word] = key
        return key

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are marked: all of those in the table's set, and few others as long as it isn't full."""
    cells = keys.view(np.uint64) >> np.uint64(64 - MARK_BITS)
    return (marks[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1)).astype(bool)


def marks_of(keys: DataFrame) -> np.ndarray:
    """The bit table for column ``key``: always of one size, however many keys there are."""
    cells = keys.select(F.shiftrightunsigned("key", 64 - MARK_BITS).alias("cell"))
    with shuffles_removed(keys.sparkSession):
        found = cells.groupBy(F.shiftright("cell", 6).alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(cell & 63 AS int)))").alias("bits")).toArrow()
    marks = np.zeros(1 << MARK_BITS - 6, np.int64)
    marks[found["place"].to_numpy()] = found["bits"].to_numpy()
    return marks.view(np.uint64)
