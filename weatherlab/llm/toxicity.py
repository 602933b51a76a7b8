"""Toxicity scores by a small convolutional network over hashed words.

A word's embedding is the sum of two rows of one table: those of its own hash
and of the hash of its first letters. Filters of several widths slide over a
text's words, each filter keeps its highest response, and a logistic output
turns these into a score. All labelled texts are learned from: they are dealt
into shares of bounded size, Spark tasks train one copy of the network on each,
and the copies' changes are averaged. Thresholds are then set for each language
that the texts themselves show, on texts that no copy has seen.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlab.llm.common import remove_tables, sent_to_tasks, shuffles_removed, stored
from weatherlab.llm.language_id import LanguageModel, fit_languages

BUCKETS = 1 << 18
PREFIX_BYTES = 5
DIMS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
#: Each copy of the network learns from texts of about so many characters in all.
CHARS_PER_COPY = 20_000_000
#: One labelled text in so many sets thresholds; the others train the network.
THRESHOLD_PART = 4
#: Thresholds are found among multiples of this.
LOGIT_STEP = 0.001
#: Tasks pass on matrices in slices of so many rows.
SLICE_ROWS = 1024
EPOCHS = 4
RATE = 0.02
#: Scores from here on count as toxic; each language's own threshold is moved to this score.
TOXIC_SCORE = 0.7
CACHED_WORDS = 1_000_000
#: ASCII capitals become small letters; other ASCII bytes than letters part words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class WordCodes(dict):
    """Both table rows of a word in one number, worked out once per word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = (1 + zlib.crc32(word) % (BUCKETS - 1)) * BUCKETS + 1 + zlib.crc32(word[:PREFIX_BYTES], 1) % (BUCKETS - 1)
        return code


def word_codes(text: str | None, codes: WordCodes) -> np.ndarray:
    words = (text or "").encode().translate(WORD_BYTES).split()
    if len(codes) > CACHED_WORDS:
        codes.clear()
    return np.fromiter(map(codes.__getitem__, words), np.int64, len(words))


def logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


@dataclass
class ToxicityModel:
    """Embeddings, filters by width (one matrix per place), and the output layer."""

    table: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    cuts: dict[str, float] = field(default_factory=dict)
    any_cut: float = 0.0
    languages: LanguageModel | None = None

    def pooled(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Highest responses by text and filter, the word where each begins, and all words in a row.

        Two empty words follow every text, so that each has a window of every width.
        """
        gap = np.zeros(max(WIDTHS) - 1, np.int64)
        words = np.concatenate([x for t in texts for x in (t, gap)] + [gap])
        sizes = np.array([len(t) + len(gap) for t in texts])
        starts = np.cumsum(sizes) - sizes
        vectors = self.table[words // BUCKETS] + self.table[words % BUCKETS]
        best, places = [], []
        n = len(words) - len(gap)
        for width, weights in zip(WIDTHS, self.filters):
            response = sum(vectors[j : j + n] @ weights[j] for j in range(width))
            top = np.maximum.reduceat(response, starts, axis=0)
            best.append(top)
            if self.training:
                is_top = response == np.repeat(top, sizes, axis=0)
                places.append(np.minimum.reduceat(np.where(is_top, np.arange(n)[:, None], n), starts, axis=0))
        return np.concatenate(best, 1) + self.bias, np.concatenate(places, 1) if places else np.empty(0), words

    training: bool = False

    def parameters(self) -> np.ndarray:
        """All trained numbers: the embeddings, then the other layers in rows of the same length."""
        others = np.concatenate([*[f.ravel() for f in self.filters], self.bias, self.weights, [self.offset]])
        return np.concatenate([self.table, np.append(others, np.zeros(-len(others) % DIMS)).reshape(-1, DIMS)]).astype(np.float32)

    def set_parameters(self, values: np.ndarray) -> None:
        self.table, others = values[:BUCKETS].copy(), values[BUCKETS:].ravel()
        for part in [*self.filters, self.bias, self.weights]:
            part[...], others = others[: part.size].reshape(part.shape), others[part.size :]
        self.offset = float(others[0])

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        return np.maximum(self.pooled(texts)[0], 0) @ self.weights + self.offset

    def scores(self, texts: list[str | None], codes: WordCodes) -> np.ndarray:
        """Scores from 0 to 1; each text is judged by the threshold of the language it seems to be in."""
        out = np.empty(len(texts))
        for at in range(0, len(texts), 64):
            part = texts[at : at + 64]
            cuts = [self.cuts.get(lang, self.any_cut) for lang in self.languages.predict(part)[0]]
            out[at : at + 64] = self.logits([word_codes(t, codes) for t in part]) - cuts
        return 1 / (1 + np.exp(-np.clip(out + logit(TOXIC_SCORE), -30, 30)))


def untrained(found: np.ndarray, texts: np.ndarray) -> ToxicityModel:
    """The network before training; the first dimension starts as each bucket's log odds.

    ``texts`` counts the clean and toxic texts, ``found`` those that each bucket occurs in.
    """
    rng = np.random.default_rng(7)
    table = rng.normal(0, 0.05, (BUCKETS, DIMS)).astype(np.float32)
    share = (texts + 1) / (texts.sum() + 2)
    clean, toxic = np.log(found / share[:, None] + 2)
    table[:, 0] = np.clip(toxic - clean, -2, 4) / 2
    table[0] = 0
    filters = [rng.normal(0, 0.1, (w, DIMS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[0, 0] += 1
    return ToxicityModel(table, filters, np.full(len(WIDTHS) * FILTERS, -0.5, np.float32), np.full(len(WIDTHS) * FILTERS, 0.5, np.float32))


def train(model: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray, class_weights: np.ndarray) -> None:
    """Fits the network to the texts by Adam steps on batches."""
    rng = np.random.default_rng(7)
    model.training = True
    table = model.table
    values = [*model.filters, model.bias, model.weights]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            pooled, places, words = model.pooled([texts[i] for i in rows])
            hidden = np.maximum(pooled, 0)
            error = 1 / (1 + np.exp(-np.clip(hidden @ model.weights + model.offset, -30, 30))) - toxic[rows]
            error *= class_weights[toxic[rows]] / len(rows)
            back = error[:, None] * model.weights * (pooled > 0)
            slopes = []
            for k, (width, weights) in enumerate(zip(WIDTHS, model.filters)):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                slope = np.zeros_like(weights)
                for j in range(width):
                    at_word = words[places[:, own] + j]
                    vectors = table[at_word // BUCKETS] + table[at_word % BUCKETS]
                    slope[j] = np.einsum("bfd,bf->df", vectors, back[:, own])
                    change = RATE * back[:, own, None] * weights[j].T
                    np.subtract.at(table, at_word // BUCKETS, change)
                    np.subtract.at(table, at_word % BUCKETS, change)
                slopes.append(slope)
            table[0] = 0
            slopes += [back.sum(0), hidden.T @ error]
            model.offset -= RATE * float(error.sum())
            step += 1
            for value, slope, m, v in zip(values, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                value -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.training = False


def best_cut(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the fewest errors, in the middle of the gap around it; both classes weigh the same.

    ``clean`` and ``toxic`` count the texts at each of the ascending ``logits``.
    """
    ranked = np.concatenate([[logits[0] - 2], logits, [logits[-1] + 2]])
    missed = np.append(0, np.cumsum(toxic)) * clean.sum()
    wrong = missed + (clean.sum() - np.append(0, np.cumsum(clean))) * toxic.sum()
    best = np.flatnonzero(wrong == wrong.min())
    k = best[len(best) // 2]
    return float((ranked[k] + ranked[k + 1]) / 2)


def in_slices(matrix: np.ndarray) -> pa.Table:
    """The matrix in slices of rows with the place of each, without slices that are all zero."""
    places = [at for at in range(0, len(matrix), SLICE_ROWS) if matrix[at : at + SLICE_ROWS].any()]
    parts = [matrix[at : at + SLICE_ROWS].astype(np.float32).tobytes() for at in places]
    return pa.table({"at": pa.array(places, pa.int32()), "part": pa.array(parts, pa.binary())})


def summed(parts: DataFrame, rows: int, columns: int) -> np.ndarray:
    """The sum of the tasks' matrices. Tasks add up the slices; the driver gets one matrix."""

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, np.float32).astype(float) for part in sorted(group.column("part").to_pylist()))
        return pa.table({"at": group.column("at")[:1], "part": pa.array([total.tobytes()], pa.binary())})

    out = np.zeros((rows, columns))
    with shuffles_removed(parts.sparkSession):
        for row in parts.groupBy("at").applyInArrow(add, "at int, part binary").toArrow().to_pylist():
            part = np.frombuffer(row["part"]).reshape(-1, columns)
            out[row["at"] : row["at"] + len(part)] = part
    return out


def word_counts(rows: DataFrame) -> np.ndarray:
    """How many clean and how many toxic texts of ``rows`` each bucket occurs in."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, found = WordCodes(), np.zeros((BUCKETS, 2), np.int32)
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = word_codes(text, codes)
                found[np.unique(np.concatenate([words // BUCKETS, words % BUCKETS])), toxic] += 1
        yield from in_slices(found).to_batches()

    return summed(rows.select("toxic", "text").mapInArrow(count, "at int, part binary"), BUCKETS, 2).T


def train_copies(rows: DataFrame, copies: int, model: ToxicityModel, class_weights: np.ndarray) -> None:
    """Trains a copy of ``model`` on each of ``copies`` shares of ``rows``, and changes it by their average.

    A row of numbers that some copies leave as it was, such as the embedding
    of a word they never met, changes by the average of the others.
    """
    start = model.parameters()
    with sent_to_tasks(rows.sparkSession, model) as shared:

        def learn(group: pa.Table) -> pa.Table:
            codes = WordCodes()
            texts = [word_codes(t, codes) for t in group.column("text").to_pylist()]
            codes.clear()
            toxic = group.column("toxic").to_numpy()
            order = sorted(range(len(texts)), key=lambda i: (zlib.crc32(texts[i]), texts[i].tobytes(), toxic[i]))
            copy = deepcopy(shared.value)
            train(copy, [texts[i] for i in order], toxic[order], class_weights)
            change = copy.parameters() - shared.value.parameters()
            return in_slices(np.column_stack([change, change.any(1)]))

        shares = rows.select("toxic", "text", F.pmod("place", F.lit(copies)).alias("share"))
        shares = shares.repartitionByRange(2 * copies, "share")  # a hash would put several shares into one task
        total = summed(shares.groupBy("share").applyInArrow(learn, "at int, part binary"), len(start), DIMS + 1)
    model.set_parameters(start + total[:, :DIMS] / np.maximum(total[:, DIMS:], 1))


def set_thresholds(rows: DataFrame, model: ToxicityModel) -> bool:
    """Sets the thresholds of ``model`` by all of ``rows``; false if these aren't of both classes."""
    with sent_to_tasks(rows.sparkSession, model) as shared:

        def respond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codes = WordCodes()
            for batch in batches:
                texts = batch.column("text").to_pylist()
                parts = [[word_codes(t, codes) for t in texts[i : i + 64]] for i in range(0, len(texts), 64)]
                logits = np.concatenate([np.clip(shared.value.logits(part), -30, 30) for part in parts])
                columns = [batch.column("toxic"), pa.array(shared.value.languages.predict(texts)[0]), pa.array(np.rint(logits / LOGIT_STEP).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["toxic", "lang", "steps"])

        found = rows.select("toxic", "text").mapInArrow(respond, "toxic int, lang string, steps int")
        counts = found.groupBy("lang", "steps").agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic"))
        with shuffles_removed(rows.sparkSession):
            table = counts.orderBy("steps", "lang").toPandas()
    if not (table["clean"].any() and table["toxic"].any()):
        return False

    def cut(part: pd.DataFrame) -> float:
        part = part.groupby("steps")[["clean", "toxic"]].sum()
        return best_cut(part.index.to_numpy() * LOGIT_STEP, part["clean"].to_numpy(), part["toxic"].to_numpy())

    model.any_cut = cut(table)
    model.cuts = {lang: cut(own) for lang, own in table.groupby("lang") if own[["clean", "toxic"]].sum().min() >= 20}
    return True


def fit_toxicity(docs: DataFrame, labels: DataFrame, languages: LanguageModel) -> ToxicityModel:
    """Learns from all texts of ``docs`` that ``labels`` marks in ``toxic``.

    Rows without a text or label are left out, and a text marked both ways
    counts as toxic. Without texts of both classes, all scores are low.
    """
    marked = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(marked.hint("merge"), "doc_id")  # labels may be too many for every task
    place = F.xxhash64("doc_id", "text")
    made: list[str] = []
    rows = stored(texts.select("toxic", "text", F.pmod(place, F.lit(THRESHOLD_PART)).alias("part"), F.shiftright(place, 8).alias("place")), "toxicity-texts", made)
    try:
        for learned in (rows.where("part > 0"), rows):  # all of them if there are too few to spare any
            sizes = {r.toxic: r for r in learned.groupBy("toxic").agg(F.count(F.lit(1)).alias("texts"), F.sum(F.char_length("text")).alias("chars")).collect()}
            if len(sizes) == 2:
                break
        else:
            empty = np.zeros(len(WIDTHS) * FILTERS, np.float32)
            return ToxicityModel(np.zeros((BUCKETS, DIMS), np.float32), [np.zeros((w, DIMS, FILTERS), np.float32) for w in WIDTHS], empty, empty, any_cut=3.0, languages=languages)
        count = np.array([sizes[0].texts, sizes[1].texts])
        model = untrained(word_counts(learned), count)
        train_copies(learned, 1 + sum(r.chars for r in sizes.values()) // CHARS_PER_COPY, model, count.sum() / (2 * count))
        model.languages = languages
        if not set_thresholds(rows.where("part = 0"), model):
            set_thresholds(rows, model)
        return model
    finally:
        remove_tables(docs.sparkSession, made)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``score``; texts that are NULL or have no word score like one another."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            scores = shared.value.scores(batch.column("text").to_pylist(), codes)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    narrow = docs.select("doc_id", "text")
    return narrow.mapInArrow(score, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all ``docs`` by a model learned from those not ``held_out``, a condition on ``doc_id``."""
    learned = docs.where(~held_out)
    model = fit_toxicity(learned, labels.where(~held_out), fit_languages(learned))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
