import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import documents, odd_documents, prose
from weatherlab.llm import decontamination as d


def brute(words, items, window):
    hit, names = set(), set()
    for name, item in items:
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for k in range(len(words) - size + 1):
                if words[k : k + size] == item[i : i + size]:
                    hit |= set(range(k, k + size))
                    names.add(name)
    return hit, names


TOKENS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@settings(max_examples=300, deadline=None)
@given(st.lists(TOKENS, max_size=5), st.lists(st.sampled_from([b"a", b"b", b"c", b"z"]), max_size=40), st.integers(1, 5))
def test_automaton_finds_what_comparing_all_windows_finds(items, words, window):
    named = [(str(i), item) for i, item in enumerate(items)]
    spans, names = d.ItemAutomaton(named, window).search(words)
    assert ({i for a, b in spans for i in range(a, b)}, names) == brute(words, named, window)


def test_report_and_filter(spark, monkeypatch):
    passage = prose(500, 20)
    benchmark = spark.createDataFrame([(1, passage), (1, passage), (2, "Short item"), (3, None), (4, "!"), (None, "x")], "item_id long, text string")
    texts = {1: prose(1) + ". " + passage.upper(), 2: prose(2), 3: "a short, ITEM", 4: prose(3, 2000) + " short item", 5: None}
    docs = documents(spark, texts)
    for limit in (50_000_000, 40):  # one automaton, and several
        monkeypatch.setattr(d, "AUTOMATON_CHARS", limit)
        found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in d.contamination_report(docs, benchmark).collect()}
        assert found == {1: (80, 20, 1, True), 2: (60, 0, 0, False), 3: (3, 2, 1, True), 4: (2002, 2, 1, False), 5: (0, 0, 0, False)}
    kept = d.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id: r.text for r in kept.collect()} == {i: texts[i] for i in (2, 4, 5)}


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert sorted(map(str, d.drop_contaminated(docs, nothing).collect())) == sorted(map(str, docs.collect()))
    assert d.drop_contaminated(docs.limit(0), nothing).collect() == []
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for text in (r.text or "" for r in docs.collect()):
        lower = "".join(c.lower() if c.isascii() else c for c in text)
        assert [w.decode() for w in d.words_of(text.encode())] == words.findall(lower)
