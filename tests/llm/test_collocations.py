import os
import random
import re
from collections import Counter, defaultdict

from pyspark import SparkContext

from tests.llm.rows import WORDS, documents, odd_documents
from weatherlab.llm import collocations as c


def expected(texts, least, max_words, top):
    """The same phrases by plain counting, for one language."""
    f, n = Counter(), 0
    for text in texts:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n += len(words)
            f.update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
    inside = defaultdict(int)
    for p, a in frequent.items():
        for i in range(len(p)):
            for j in range(i + 1, len(p) + 1):
                if j - i < len(p):
                    inside[p[i:j]] = max(inside[p[i:j]], a)
    rows = []
    for p, a in frequent.items():
        if inside[p] < a:
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
    return [(i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]


def made_up_texts(count):
    rng = random.Random(4)
    phrases = ["ICE cold water", "new jersey turnpike exit", "la la la", "é à é", "on the other hand side"]
    return [
        "".join(rng.choice([*phrases, *WORDS[:8]]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.randint(0, 40)))
        for _ in range(count)
    ]


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(c, "STRETCH", 500)
    texts, others = made_up_texts(300), made_up_texts(120)[::-1]
    docs = documents(spark, dict(enumerate(texts))).union(documents(spark, dict(enumerate(others)), None))
    found = sorted(c.collocations(docs, least=9, max_words=5, top=60).collect(), key=lambda r: (r.lang, r["rank"]))
    for lang, own in (("en", texts), ("und", others)):
        assert [tuple(r)[1:] for r in found if r.lang == lang] == expected(own, 9, 5, 60)
    assert any(len(r.phrase.split()) == 5 for r in found)


def test_one_part_tells_what_a_phrase_is_made_of(spark, monkeypatch):
    told, store = [], c.stored

    def storing(df, name, made=None):
        found = store(df, name, made)
        if name in ("frequent_phrases", "phrase_occurrences"):
            told.append(found.count() if name == "frequent_phrases" else found.select(c.F.inline("named")).count())
        return found

    monkeypatch.setattr(c, "stored", storing)
    texts = made_up_texts(300)
    found = c.collocations(documents(spark, dict(enumerate(texts))).repartition(7), least=9, max_words=3, top=60)
    assert [tuple(r)[1:] for r in found.orderBy("rank").collect()] == expected(texts, 9, 3, 60)
    assert told[0] == told[1] > 0 and told[2] == told[3] > 0


def test_products_beyond_64_bits_are_exact(spark):
    big = 3_000_000_000_000
    row = spark.createDataFrame([(big - 1, 7 * big, [big, big - 1], [big + 1, big - 1])], "n long, total long, heads array<long>, tails array<long>")
    cut = row.select(c.weakest_cut(2, c.F.col("total")).alias("c")).first().c
    assert cut.score == 1000 * (big - 1) * 7 * big // (big * (big + 1))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert c.collocations(docs, least=1000).collect() == [] and c.collocations(docs.limit(0)).collect() == []
    assert {r.lang for r in c.collocations(docs, least=20).collect()} == {"en"}


def test_copies_of_bit_tables_and_read_occurrences_are_removed(spark, monkeypatch):
    sent, tables = [], []
    send, store = SparkContext.broadcast, c.stored

    def sending(context, value):
        sent.append(send(context, value))
        return sent[-1]

    def storing(df, name, made=None):
        found = store(df, name, made)
        tables.append((name, found.inputFiles()[0].removeprefix("file:")))
        return found

    monkeypatch.setattr(SparkContext, "broadcast", sending)
    monkeypatch.setattr(c, "stored", storing)
    c.collocations(documents(spark, dict(enumerate(made_up_texts(50)))), least=9, max_words=3)
    assert len(sent) == 3 and not any(os.path.exists(b._path) for b in sent)
    left = {name for name, path in tables if os.path.exists(path)}
    assert left == {"named_words", "language_words", "named_phrases"}
