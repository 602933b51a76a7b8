"""Learned operators: language ID, toxicity and the language model."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, prose
from weatherlab.llm import language_id, language_model, toxicity
from weatherlab.llm.common import in_fold

SOUNDS = {"xa": "tra lo mi ven sta".split(), "xb": "kru ogg zul wif pex".split(), "xc": "ñai üso éta ãli ço".split()}


def invented(lang, seed, words=40):
    """A text of an invented language."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def by_language(spark, count=60):
    frames = [documents(spark, {1000 * k + i: invented(lang, i) for i in range(count)}, lang) for k, lang in enumerate(SOUNDS)]
    return frames[0].union(frames[1]).union(frames[2])


def test_languages_of_held_out_texts(spark):
    docs = by_language(spark)
    found = language_id.language_report(docs, in_fold("doc_id", 5, 0)).join(docs.select("doc_id", "lang"), "doc_id")
    rows = [r for r in found.collect() if r.held_out]
    assert len(rows) > 20 and all(r.lang == r.lang_pred and not r.rejected and 0 <= r.score <= 1 for r in rows)
    model = language_id.fit_languages(docs)
    odd = {r.doc_id: r for r in language_id.identify_languages(odd_documents(spark).where("doc_id < 0"), model).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {-1, -2, -3, -4, -5}
    strange = documents(spark, {1: invented("xa", 999), 2: "Ωμέγα και άλφα " * 20, 3: "12 34"})
    assert [r.doc_id for r in language_id.drop_unidentified(strange, model).collect()] == [1]
    nothing = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    marks = ["glonk", "frubbish", "snarvil"]  # made-up insults
    texts = {i: invented("xa", i) + (f" {marks[i % 3]}, {marks[i % 2]} " if i % 4 == 0 else " ") + invented("xa", -i) for i in range(400)}
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in texts] + [(0, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    docs = documents(spark, texts, "xa").union(odd_documents(spark).where("doc_id < 0"))
    found = toxicity.toxicity_report(docs, labels, in_fold("doc_id", 3, 1)).collect()
    held_out = [r for r in found if r.held_out and r.doc_id >= 0]
    right = sum(r.predicted == int(r.doc_id % 4 == 0) for r in held_out)
    assert right >= 0.97 * len(held_out) > 100
    assert all(0 <= r.score <= 1 and r.predicted == 0 for r in found if r.doc_id in (-1, -2, -3))
    unlabelled = toxicity.toxicity_report(docs, labels.limit(0), F.lit(False)).collect()
    assert {r.predicted for r in unlabelled} == {0}


def test_toxicity_is_learned_from_all_texts(spark, monkeypatch):
    rng = random.Random(5)
    marks = ["".join(rng.choice("bdfghjkprtz") for _ in range(9)) for _ in range(2000)]  # made-up insults, each in six texts
    texts = {i: invented("xa", i, 6) + (f" {marks[i // 2 % 2000]} " if i % 2 else " ") + invented("xa", -i, 3) for i in range(24000)}
    docs = documents(spark, texts, "xa")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    fresh = documents(spark, {i: f"{invented('xa', f'new{i}', 8)} {marks[i // 2] if i % 2 else ''}" for i in range(4000)}, "xa")
    monkeypatch.setattr(toxicity, "CHARS_PER_COPY", 600_000, raising=False)
    languages = language_id.fit_languages(docs)
    model = toxicity.fit_toxicity(docs, labels, languages)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(fresh, model).collect()}
    assert sum((score >= toxicity.TOXIC_SCORE) == bool(i % 2) for i, score in scores.items()) >= 0.98 * len(scores)
    dealt_otherwise = toxicity.fit_toxicity(docs.repartition(7), labels.repartition(3), languages)
    assert {r.doc_id: r.score for r in toxicity.toxicity_scores(fresh, dealt_otherwise).collect()} == scores


def test_scores_by_word_counts_and_by_the_model(spark):
    docs = documents(spark, {i: prose(i, 30) for i in range(80)}).union(odd_documents(spark))
    held_out = in_fold("doc_id", 7, 2)
    found = language_model.score_texts(docs, held_out).collect()
    texts = [(i, h, (t or "").encode().lower().split() + [b""]) for i, h, t in docs.select("doc_id", held_out, "text").collect()]
    counts = Counter(w for _, h, t in texts if not h for w in t)
    scale = math.log10(sum(counts.values()) + len(counts) + 1)
    expected = sorted((str(i), h, len(t), sum(w in counts for w in t), round(sum(math.log10(counts[w] + 1) - scale for w in t), 6)) for i, h, t in texts)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert {r.train_tokens for r in found} == {sum(counts.values())} and all(r.score <= 0 for r in found)
    assert [r.score for r in language_model.score_texts(docs.limit(3), F.lit(True)).collect()] == [0, 0, 0]


class Backoff:
    """The model by its definition, from word lists that end in an end."""

    def __init__(self, texts):
        padded = [[b"", *t] for t in texts]
        self.words = Counter(w for t in texts for w in t)
        self.scale = self.words.total() + len(self.words) + 1
        grams = Counter(tuple(t[i : i + k]) for k in (2, 3) for t in padded for i in range(len(t) - k + 1))
        self.grams = {g: n for g, n in grams.items() if n >= 2}
        self.next = {}
        for g in self.grams:
            self.next.setdefault(g[:-1], []).append(g[-1])

    def p(self, history, word):
        if not history:
            return (self.words[word] + 1) / self.scale
        if n := self.grams.get((*history, word)):
            return (n - 0.5) / (self.grams[history] if len(history) > 1 else self.words[history[0]])
        after = self.next.get(history, [])
        left, below = 1 - sum(self.p(history, w) for w in after), 1 - sum(self.p(history[1:], w) for w in after)
        return left / below * self.p(history[1:], word)


def test_copies_of_the_model_leave_the_disk(spark):
    """Bit tables and the automaton are sent to tasks as files, which go once the texts are read."""
    folder = spark.sparkContext._temp_dir
    before = set(os.listdir(folder))
    found = language_model.score_texts(documents(spark, {i: prose(i, 20) for i in range(8)}), F.lit(False))
    assert set(os.listdir(folder)) <= before
    assert found.count() == 8


@pytest.mark.parametrize("share", [language_model.STATE_SHARE, 1e-3, 2.0])
def test_every_repeated_ngram_counts(spark, monkeypatch, share):
    # With a larger share, fewer n-grams are states and more are joined.
    monkeypatch.setattr(language_model, "STATE_SHARE", share)
    # Made-up texts; the long one makes n-grams that occur twice a tiny share of all tokens.
    rare = "umbra velum wicker"
    texts = {i: prose(i, 30) for i in range(40)} | {100: f"{rare} one", 101: f"two {rare}", 102: f"three {rare} four", 103: prose(7, 250_000)}
    docs = documents(spark, texts)
    held_out = F.col("doc_id").isin(102, 5)
    words = {i: t.encode().split() + [b""] for i, t in texts.items()}
    model = Backoff([t for i, t in words.items() if i not in (102, 5)])
    unknown = 1 - sum(model.p((), w) for w in model.words)
    for history in [(b"",), (b"umbra",), (b"umbra", b"velum"), (b"", b"amber"), (b"river", b"stone")]:
        left = model.p(history, b"never seen") / model.p((), b"never seen")
        assert abs(sum(model.p(history, w) for w in model.words) + left * unknown - 1) < 1e-9
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, held_out).collect()}
    for i in (0, 5, 100, 101, 102):
        padded = [b"", *words[i]]
        expected = sum(math.log10(model.p(tuple(padded[max(0, k - 2) : k]), padded[k])) for k in range(1, len(padded)))
        assert abs(found[i] - expected) < 1e-6


def test_model_reads_texts_in_small_batches(spark, monkeypatch):
    """A worker holds several tables per word of its batch."""
    size, sizes, store = "spark.sql.execution.arrow.maxRecordsPerBatch", {}, language_model.stored

    def storing(df, name, made=None):
        sizes[name] = int(spark.conf.get(size))
        return store(df, name, made)

    monkeypatch.setattr(language_model, "stored", storing)
    before = spark.conf.get(size)
    language_model.score_texts(documents(spark, {i: prose(i, 20) for i in range(8)}), F.lit(False))
    assert sizes["read_texts"] <= 1000 and spark.conf.get(size) == before
