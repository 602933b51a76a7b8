"""Log-probabilities of texts under a backoff n-gram model, by a weighted automaton.

The model has every word of the training texts and every longer n-gram that
occurs in them at least twice. A word's probability is that of the longest
n-gram in the model that it ends; each word of history that has to be dropped
for that costs the history's backoff weight. Written as a sum, each n-gram adds
one fixed value wherever it occurs: what it changes against the n-gram one word
shorter.

N-grams that make up at least a fixed share of the corpus are the states of an
automaton. A state's failure arc leads to the n-gram one word shorter, and its
weight is the sum of the values along these arcs. Texts are read from left to
right: the state is carried from word to word, and the weights of the states
add up to the score. Many stretches of text are read side by side.

All other n-grams are too many for memory, so their values are joined to the
texts that use them. One bit table of fixed size tells most n-grams outside the
model from those in it, to spare their join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlab.llm.common import remove_tables, sent_to_tasks, small_batches, stored
from weatherlab.llm.keys import WordKeys, marked, marks_of

#: N-grams with at least this share of all tokens are states of the automaton: two million of each length at most.
STATE_SHARE = 5e-7
#: Words of a text that are read one after another; other stretches are read beside them.
STRETCH = 64
#: Longer n-grams are in the model from this count on, at any corpus size.
LEAST = 2
DISCOUNT = 0.5
#: The token after a text's last word, which no word equals. It also stands before the first one.
END = b""
FLUSH_WORDS = 500_000
TURN = 23


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words with A-Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


def longer(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of the n-grams made of a history and one more word."""
    bits = history.view(np.uint64)
    return (bits << np.uint64(TURN) | bits >> np.uint64(64 - TURN)).view(np.int64) ^ word


def longer_key(history: Column, word: Column) -> Column:
    """The same as :func:`longer`."""
    return F.shiftleft(history, TURN).bitwiseOR(F.shiftrightunsigned(history, 64 - TURN)).bitwiseXOR(word)


@dataclass
class Automaton:
    """States in the order of their n-grams' keys; the last one is the root, which stands for no word."""

    keys: np.ndarray
    failure: np.ndarray
    length: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, states: pa.Table) -> Automaton:
        """From n-grams' ``key``, ``suffix`` (key without the first word), ``length`` and what they add: ``value``, ``base`` and ``known``.

        With an n-gram, the table has all shorter ones in it.
        """
        states = states.sort_by("key")
        keys, suffix, length = (states[name].to_numpy() for name in ("key", "suffix", "length"))
        weights = np.stack([np.append(states[name].to_numpy(), 0.0) for name in ("value", "base", "known")], axis=1)
        failure = np.append(np.where(length > 1, np.searchsorted(keys, suffix), len(keys)), len(keys))
        for n in (2, 3):
            own = np.flatnonzero(length == n)
            weights[own] += weights[failure[own]]
        return cls(keys, failure.astype(np.int32), np.append(length, 0).astype(np.int8), weights)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states after one more word each: the longest n-gram that it ends."""
        root = len(self.keys)
        found = np.full(len(states), root, np.int32)
        if not root:
            return found
        # The longest n-grams have no longer ones.
        states = np.where(self.length[states] == 3, self.failure[states], states)
        waiting = np.arange(len(states))
        while len(waiting):
            history, word = states[waiting], words[waiting]
            key = np.where(history == root, word, longer(self.keys[np.minimum(history, root - 1)], word))
            at = np.minimum(np.searchsorted(self.keys, key), root - 1)
            hit = (self.keys[at] == key) & (self.length[at] == self.length[history] + 1)
            found[waiting[hit]] = at[hit]
            waiting = waiting[~hit & (history != root)]
            states[waiting] = self.failure[states[waiting]]
        return found

    def read(self, words: np.ndarray) -> np.ndarray:
        """The state after each word. Each stretch starts two words early, which settle its first state."""
        lanes = -(-len(words) // STRETCH)
        padded = np.zeros(lanes * STRETCH + 2, np.int64)
        padded[2 : len(words) + 2] = words
        states = np.full(lanes, len(self.keys), np.int32)
        found = np.empty((lanes, STRETCH), np.int32)
        for i in range(STRETCH + 2):
            states = self.step(states, padded[i:][::STRETCH][:lanes])
            if i >= 2:
                found[:, i - 2] = states
        return found.ravel()[: len(words)]


def count_words(docs: DataFrame) -> DataFrame:
    """``key`` of each word and its number ``n`` in all texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            keys, sizes = WordKeys().of(list(seen)), list(seen.values())
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sizes, pa.int64())], ["key", "n"])

        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                seen.update(tokens_of(text.as_py()))
                if len(seen) > FLUSH_WORDS:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def count_longer(docs: DataFrame, marks: Broadcast | None = None) -> DataFrame:
    """Pairs of words that occur often enough, or with the ``marks`` of those pairs, triples.

    Per row: ``key``, ``history`` (key of all words but the last), ``word`` (key of the last) and ``n``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = WordKeys()
        for batch in batches:
            histories, words = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch.column("text").cast(pa.binary()):
                word = keys.of([END, *tokens_of(text.as_py())])
                history, word = word[:-1], word[1:]
                if marks is not None:
                    pairs = longer(history, word)
                    known = marked(marks.value, pairs)
                    both = known[:-1] & known[1:]
                    history, word = pairs[:-1][both], word[1:][both]
                histories.append(history)
                words.append(word)
            history, word = np.concatenate(histories), np.concatenate(words)
            _, at, sizes = np.unique(longer(history, word), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(history[at]), pa.array(word[at]), pa.array(sizes.astype(np.int64))], ["history", "word", "n"])

    counts = docs.select("text").mapInArrow(count, "history long, word long, n long").groupBy("history", "word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= LEAST).select(longer_key(F.col("history"), F.col("word")).alias("key"), "history", "word", "n")


def backoff_weights(grams: DataFrame) -> DataFrame:
    """``key`` of each history and its ``backoff`` in log10, from the probabilities ``p`` of what follows and those ``below``, by one word less."""
    rest = [F.greatest(1 - F.sum(p), F.lit(1e-9)) for p in ("p", "below")]
    return grams.groupBy(F.col("history").alias("key")).agg(F.log10(rest[0] / rest[1]).alias("backoff"))


def model_values(training: DataFrame, words: DataFrame, scale: float, least: float) -> DataFrame:
    """Per n-gram of the model: ``key``, ``length``, its number ``n``, and the ``value`` that it adds to a score.

    Those with a number of at least ``least`` also have their ``suffix``, the key without the first word. Words have theirs without ``scale``, the logarithm by which word counts are divided.
    """
    made: list[str] = []
    p = (F.col("n") - DISCOUNT) / F.col("total")
    totals = words.select(F.col("key").alias("history"), F.col("n").alias("total"))
    alone = words.select(F.col("key").alias("word"), ((F.col("n") + 1) / 10**scale).alias("below"))
    pairs = count_longer(training).join(totals, "history").join(alone, "word").withColumn("p", p).drop("total")
    pairs = stored(pairs, "pair_odds", made)

    totals = pairs.select(F.col("key").alias("history"), F.col("n").alias("total"), F.col("word").alias("middle"))
    ends = pairs.select(F.col("key").alias("end"), F.col("p").alias("below"))
    with sent_to_tasks(training.sparkSession, marks_of(pairs)) as marks:
        triples = count_longer(training, marks).join(totals, "history").withColumn("end", longer_key(F.col("middle"), F.col("word"))).join(ends, "end")
        triples = stored(triples.select("key", "history", F.col("end").alias("suffix"), "n", "below", p.alias("p")), "triple_odds", made)

    after_one, after_two = stored(backoff_weights(pairs), "word_backoff", made), stored(backoff_weights(triples), "pair_backoff", made)
    own = F.coalesce("backoff", F.lit(0.0))
    gain = F.log10(F.col("p") / F.col("below")) - F.col("dropped")

    def gains(grams: DataFrame, weights: DataFrame) -> DataFrame:
        return grams.join(weights.select(F.col("key").alias("history"), F.col("backoff").alias("dropped")), "history").select("key", "suffix", "n", gain.alias("gain"))

    def rows(grams: DataFrame, length: int, value: Column) -> DataFrame:
        suffix = F.when(F.col("n") >= least, F.col("suffix")).alias("suffix")
        return grams.select("key", suffix, F.lit(length).alias("length"), "n", value.alias("value"))

    values = rows(words.withColumn("suffix", F.lit(0).cast("long")).join(after_one, "key", "left"), 1, F.log10(F.col("n") + 1) + own)
    values = values.union(rows(gains(pairs.withColumnRenamed("word", "suffix"), after_one).join(after_two, "key", "left"), 2, F.col("gain") + own))
    values = stored(values.union(rows(gains(triples, after_two), 3, F.col("gain"))), "ngram_values")
    remove_tables(training.sparkSession, made)
    return values


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores all ``docs`` by a model of those not ``held_out``, a condition on ``doc_id``.

    Per row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    training texts have), ``train_tokens``, ``base_score`` (by smoothed word
    counts) and ``score`` (by the model), both log10 probabilities of the whole
    text. A NULL text is an empty one: its end is its only token. Repeated
    rows count and are returned each time.
    """
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    training = docs.where("NOT held_out")
    words = stored(count_words(training), "word_counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = math.log10(total + distinct + 1)
    values = model_values(training, words, scale, total * STATE_SHARE)
    is_word = F.col("length") == 1
    values = values.select("*", F.when(is_word, F.log10(F.col("n") + 1)).otherwise(0.0).alias("base"), is_word.cast("long").alias("known"))
    frequent = F.col("n") >= total * STATE_SHARE
    model = marks_of(values), Automaton.of(values.where(frequent).drop("n").toArrow())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, (marks, automaton) = WordKeys(), shared.value
        for batch in batches:
            texts = [keys.of([END, *tokens_of(text.as_py())]) for text in batch.column("text").cast(pa.binary())]
            if not texts:
                continue
            ends = np.cumsum([len(t) for t in texts])
            starts = np.append(0, ends[:-1])
            word = np.concatenate(texts)
            owner = np.repeat(np.arange(len(texts)), ends - starts)
            # Two zeros before each text, which no n-gram has, keep it apart from the one before.
            places = np.arange(len(word)) + 2 * owner
            apart = np.zeros(places[-1] + 1, np.int64)
            apart[places] = word
            states = automaton.read(apart)[places]
            weights, length = automaton.weights[states], automaton.length[states]
            # The end before a text is history only.
            weights[starts] = 0
            sums = np.add.reduceat(weights, starts)

            at = np.arange(len(word)) - starts[owner]
            pairs = longer(word[:-1], word[1:])
            rare = [(word, at > 0, 1), (np.append(0, pairs), at > 0, 2), (np.concatenate([[0, 0], longer(pairs[:-1], word[2:])]), at > 1, 3)]
            used = [np.flatnonzero(inside & (length < n)) for _, inside, n in rare]
            key, owner = np.concatenate([k[u] for (k, _, _), u in zip(rare, used)]), np.concatenate([owner[u] for u in used])
            known = marked(marks, key)
            order = np.lexsort((key[known], owner[known]))
            key, owner = key[known][order], owner[known][order]
            first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[: len(key)])
            times = np.diff(np.append(first, len(key))).astype(np.int32)
            offsets = pa.array(np.searchsorted(owner[first], np.arange(len(texts) + 1)).astype(np.int32))
            columns = [pa.array(ends - starts - 1), pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(sums[:, 2].astype(np.int64))]
            columns += [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (key[first], times)]
            names = ["n_tokens", "score", "base_score", "n_known", "rare", "times"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns], ["doc_id", "held_out", *names])

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, score double, "
        "base_score double, n_known long, rare array<long>, times array<int>"
    )
    with small_batches(docs.sparkSession), sent_to_tasks(docs.sparkSession, model) as shared:
        read_texts = stored(docs.mapInArrow(read, schema).withColumn("row", F.monotonically_increasing_id()), "read_texts")

    uses = read_texts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("use")).select("row", F.col("use.rare").alias("key"), "use.times")
    sums = [F.sum(F.col("times") * F.col(name)).alias(f"rare_{name}") for name in ("value", "base", "known")]
    by_row = stored(uses.join(values.where(~frequent), "key").groupBy("row").agg(*sums), "rare_sums")

    def with_rare(column: str, name: str) -> Column:
        return F.col(column) + F.coalesce(f"rare_{name}", F.lit(0))

    return read_texts.drop("rare", "times").join(by_row, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        with_rare("n_known", "known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (with_rare("base_score", "base") - F.col("n_tokens") * scale).alias("base_score"),
        (with_rare("score", "value") - F.col("n_tokens") * scale).alias("score"),
    )
