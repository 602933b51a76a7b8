from collections import Counter

from tests.llm.rows import documents, odd_documents, prose
from weatherlab.llm.line_dedup import drop_shared_lines, line_report


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def test_lines_in_many_documents_go_everywhere(spark):
    texts = {i: f"{prose(i)}\n All Rights\t\n\n{'É' if i % 2 else 'é'}a\n{prose(i % 5, 4)}" for i in range(18)}
    texts |= {50: "all rights\n" * 300 + "end", 51: None, 52: ""}
    uses = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")} if k)
    expected = {i: "\n".join(x for x in (t or "").split("\n") if uses[key(x)] < 10) for i, t in texts.items()}
    found = drop_shared_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text or "" for r in found} == expected
    assert {r.doc_id: r.text for r in found}[51] is None
    report = {r.doc_id: (r.n_lines, r.n_dropped) for r in line_report(documents(spark, texts)).collect()}
    assert report[50] == (301, 300) and report[51] == (1, 0)


def test_first_use_can_stay(spark):
    found = drop_shared_lines(documents(spark, {i: f"same\nown {i}\nsame" for i in range(12)}), keep_first=True)
    assert {r.doc_id: r.text for r in found.collect()} == {0: "same\nown 0"} | {i: f"own {i}" for i in range(1, 12)}


def test_odd_rows_keep_their_columns(spark):
    docs = odd_documents(spark)
    assert sorted(map(str, drop_shared_lines(docs).collect())) == sorted(map(str, docs.collect()))
    assert drop_shared_lines(docs.limit(0)).collect() == []
