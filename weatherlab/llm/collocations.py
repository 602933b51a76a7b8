"""Collocations: phrases whose words occur together more often than their parts suggest.

Relational mining, one phrase length at a time. The occurrences of frequent
phrases are stored in the order of the text. Occurrences at adjacent positions
of one piece are merged into phrases one word longer, these are counted over
the corpus, and only the frequent ones stay for the next length. A phrase can't
be frequent unless both phrases that are one word shorter are.

The stored relation has one array per text: place ``i`` has the key of the
frequent phrase that starts at the text's ``i``-th word, or 0. A 0 also stands
between pieces and after the last one, so adjacent keys are always neighbours.

The relation is stored in numbered parts. The first part that has a frequent
phrase is the only one to tell which two shorter phrases it is made of, so these
rows grow with the number of phrases, not with that times the number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherlab.llm.common import remove_tables, sent_to_tasks, small_batches, stored
from weatherlab.llm.keys import MARK_BITS, WordKeys, marked, marks_of

#: So often must a phrase occur.
LEAST_TIMES = 100
MAX_WORDS = 5
TOP = 2000
UNKNOWN_LANGUAGE = "und"
#: Stands for the marks that end a piece of text; no UTF-8 text has this byte.
PIECE_END = b"\xff"
PIECE_BYTES = bytes(0xFF if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))
#: Keys are counted within a task in stretches of so many.
STRETCH = 2_000_000
#: Python workers send so many counts at a time.
SLICE_COUNTS = 100_000
MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD1342543DE82EF95)


def words_and_ends(text: bytes | None) -> list[bytes]:
    """Words with A-Z in lower case, and an end after each piece."""
    return [*(text or b"").translate(PIECE_BYTES).lower().replace(PIECE_END, b" \xff ").split(), PIECE_END]


def language_key(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


def word_occurrences(tokens: list[bytes], lang: np.uint64, keys: WordKeys) -> np.ndarray:
    """A text's occurrence relation of single words; a word has another key in each language."""
    found = keys.of(tokens)
    mixed = ((found.view(np.uint64) ^ lang) * MIX).view(np.int64)
    return np.where(found == keys[PIECE_END], 0, mixed)


def merged(phrases: np.ndarray) -> np.ndarray:
    """Occurrences one word longer: each phrase joined with the one that starts at the next word."""
    first, second = phrases[:-1].view(np.uint64), phrases[1:].view(np.uint64)
    longer = ((first * STEP + second ^ first >> np.uint64(31)) * MIX).view(np.int64)
    return np.append(np.where((phrases[:-1] != 0) & (phrases[1:] != 0), longer, 0), 0)


def in_parts(relation: DataFrame) -> DataFrame:
    """With the number of the ``part`` that each row will be stored in, from 1 on."""
    return relation.withColumn("part", F.spark_partition_id() + 1)


def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of the relation, with the number of their part."""
    for batch in batches:
        part = batch.column("part").to_numpy()
        starts = np.flatnonzero(np.diff(part, prepend=0)).tolist()
        for start, end in zip(starts, [*starts[1:], len(part)]):
            yield int(part[start]), batch.slice(start, end - start)


def naming_key(keys: np.ndarray, part: int) -> np.ndarray:
    """Another key for each phrase, marked if this part tells what it is made of."""
    return keys ^ np.int64(part) << np.int64(64 - MARK_BITS)


def slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, size) for start in range(0, batch.num_rows, size))


def counted(rows: DataFrame, occurrences: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]], least: int) -> DataFrame:
    """``key`` and number ``n`` of the phrases that occur at least so often, and the first ``part`` that has them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, last = [np.empty(0, np.int64)], 0, 0

        def flush() -> pa.RecordBatch:
            keys, times = np.unique(np.concatenate(held), return_counts=True)
            held[:] = [np.empty(0, np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times), pa.array(np.full(len(keys), last))], ["key", "n", "part"])

        for part, keys in occurrences(batches):
            if waiting > STRETCH or part != last:
                yield from slices(flush(), SLICE_COUNTS)
                waiting, last = 0, part
            held.append(keys[keys != 0])
            waiting += len(held[-1])
        yield from slices(flush(), SLICE_COUNTS)

    counts = rows.mapInArrow(count, "key long, n long, part long").groupBy("key")
    return counts.agg(F.sum("n").alias("n"), F.min("part").alias("part")).where(F.col("n") >= least)


def frequent_words(docs: DataFrame, least: int, made: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The relation of frequent words, the words themselves, and the number of all words by language.

    Tables that only the next length needs are added to ``made``.
    """

    def tokenised(batch: pa.RecordBatch, keys: WordKeys) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            tokens = words_and_ends(text.as_py())
            yield lang, tokens, word_occurrences(tokens, language_key(lang), keys)

    known = WordKeys()  # each task fills a copy of its own

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        return ((0, found) for batch in batches for _, _, found in tokenised(batch, known))

    counts = stored(counted(docs, occurrences, least).drop("part"), "frequent_words", made)

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen = WordKeys(), set()
        for batch in batches:
            phrases, sizes, names = [], [], {}
            for lang, tokens, found in tokenised(batch, keys):
                sizes.append(np.count_nonzero(found))
                found = np.where(marked(marks.value, found), found, 0)
                for key, at in zip(*(x.tolist() for x in np.unique(found, return_index=True))):
                    if key and key not in seen:
                        seen.add(key)
                        names[key] = (lang, tokens[at].decode())
                phrases.append(found)
            # The names of words that the task meets for the first time go with the batch's first row.
            named = [[{"key": k, "lang": lang, "word": word} for k, (lang, word) in names.items()], *[[]] * len(sizes)][: len(sizes)]
            ends = np.cumsum([0, *map(len, phrases)]).astype(np.int32)
            kind = pa.list_(pa.struct({"key": pa.int64(), "lang": pa.string(), "word": pa.string()}))
            columns = [
                batch.column("lang"),
                pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*phrases, np.empty(0, np.int64)]))),
                pa.array(named, kind),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrases", "named"])

    schema = "lang string, words long, phrases array<long>, named array<struct<key:bigint,lang:string,word:string>>"
    with sent_to_tasks(docs.sparkSession, marks_of(counts)) as marks:
        relation = stored(in_parts(docs.mapInArrow(relate, schema)), "word_occurrences", made)
    names = relation.select(F.inline("named")).dropDuplicates(["key"])
    words = counts.join(names, "key").select("key", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", F.array("n").alias("heads"), F.array("n").alias("tails"))
    totals = relation.groupBy("lang").agg(F.sum("words").alias("total"))
    return relation, stored(words, "named_words"), stored(totals, "language_words")


def frequent_longer(relation: DataFrame, shorter: DataFrame, least: int, made: list[str]) -> tuple[DataFrame, DataFrame]:
    """The relation of frequent phrases one word longer than those of ``relation``, and these phrases.

    Per phrase: its key, language, text and last word, its number ``n``, the
    numbers of its first 1, 2, ... words (``heads``) and of its last ones
    (``tails``), and the keys of its two shorter phrases, ``a`` and ``b``.
    Tables that only the next length needs are added to ``made``.
    """

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        return ((part, merged(batch.column("phrases").flatten().to_numpy())) for part, batch in parts_of(batches))

    rows = relation.select("part", "phrases")
    counts = stored(counted(rows, occurrences, least), "frequent_phrases", made)

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.int64)
        for part, batch in parts_of(batches):
            column = batch.column("phrases")
            before = column.flatten().to_numpy()
            longer = merged(before)
            longer[~marked(marks.value, longer)] = 0
            ends = np.append(0, np.cumsum(column.value_lengths().to_numpy())).astype(np.int32)
            own = np.flatnonzero(longer)
            own = own[marked(marks.value, naming_key(longer[own], part))]
            keys, at = np.unique(longer[own], return_index=True)
            new = ~np.isin(keys, seen)
            keys, at = keys[new], own[at[new]]
            seen = np.concatenate([seen, keys])
            named = pa.StructArray.from_arrays([pa.array(keys), pa.array(before[at]), pa.array(before[at + 1])], ["key", "a", "b"])
            places = np.full(len(ends), len(keys), np.int32)
            places[0] = 0
            columns = [pa.ListArray.from_arrays(pa.array(ends), pa.array(longer[: ends[-1]])), pa.ListArray.from_arrays(pa.array(places), named)]
            yield pa.RecordBatch.from_arrays(columns, ["phrases", "named"])

    schema = "phrases array<long>, named array<struct<key:bigint,a:bigint,b:bigint>>"
    naming = F.col("key").bitwiseXOR(F.shiftleft("part", 64 - MARK_BITS)).alias("key")
    with sent_to_tasks(relation.sparkSession, marks_of(counts.select("key").union(counts.select(naming)))) as marks:
        found = stored(in_parts(rows.mapInArrow(relate, schema)), "phrase_occurrences", made)
    names = found.select(F.inline("named")).dropDuplicates(["key"])
    first = shorter.select(F.col("key").alias("a"), "lang", "phrase", "heads")
    second = shorter.select(F.col("key").alias("b"), "last", "tails")
    own = F.array("n")
    phrases = counts.join(names, "key").join(first, "a").join(second, "b").select(
        "key", "a", "b", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n", F.concat("heads", own).alias("heads"), F.concat("tails", own).alias("tails")
    )
    return found, stored(phrases, "named_phrases")


def weakest_cut(size: int, total: Column) -> Column:
    """The cut of a phrase of so many words with the lowest score, then the fewest words before it."""

    def cut(k: int) -> Column:
        left, right = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(size - k - 1))
        wide = [c.cast("decimal(19,0)") for c in (F.col("n") * 1000, total, left, right)]
        score = F.call_function("div", wide[0] * wide[1], wide[2] * wide[3])
        return F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.array(*map(cut, range(1, size))))


def collocations(docs: DataFrame, least: int = LEAST_TIMES, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase has 2 to ``max_words`` words of one piece and occurs ``a >= least``
    times among the language's ``n`` words. Its score is 1000 a n / (l r),
    rounded down, where ``l`` and ``r`` are the numbers of its parts at the
    weakest cut. A phrase that never occurs but within one longer phrase is left
    out for that one. Ties in the score go to the more frequent phrase, then by
    text. A NULL text is empty, a NULL language ``und``. Repeated rows count
    each time. Without frequent phrases the result has no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    with small_batches(docs.sparkSession):
        made: list[str] = []
        relation, words, totals = frequent_words(texts, least, made)
        found = [words]
        while len(found) < max_words:
            read, made = made, []
            relation, phrases = frequent_longer(relation, found[-1], least, made)
            found.append(phrases)
            remove_tables(docs.sparkSession, read)
        remove_tables(docs.sparkSession, made)
    scored, absorbed = [], []
    for size, phrases in enumerate(found[1:], 2):
        cut = phrases.join(totals, "lang").withColumn("cut", weakest_cut(size, F.col("total")))
        scored.append(cut.select("key", "lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))
        for part, numbers in (("a", "heads"), ("b", "tails")):
            absorbed.append(phrases.where(F.col("n") >= F.element_at(numbers, -2)).select(F.col(part).alias("key")))
    everything, inner = scored[0], absorbed[0]
    for more in scored[1:]:
        everything = everything.union(more)
    for more in absorbed[1:]:
        inner = inner.union(more)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = everything.join(inner, "key", "left_anti").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
