import numpy as np

from tests.llm.rows import documents, odd_documents, prose
from weatherlab.llm import simhash as s


def groups(prints, bits):
    """Smallest fingerprint reachable from each, by comparing all pairs."""
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            near = min(root[b] for b in prints if (a ^ b).bit_count() <= bits)
            if near < root[a]:
                root[a], changed = near, True
    return root


def near_prints(count):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 1 << 63, count // 3)]
    while len(prints) < count:
        flips = rng.choice(64, rng.integers(1, 5), replace=False)
        prints.append(prints[rng.integers(len(prints))] ^ sum(1 << int(b) for b in flips))
    return sorted({p - (1 << 64) if p >> 63 else p for p in prints})


def test_tree_finds_all_near_pairs(spark, monkeypatch):
    monkeypatch.setattr(s, "SHARD_ROWS", 20)
    monkeypatch.setattr(s, "BLOCK_ROWS", 25)
    prints = near_prints(400)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r.node: r.component for r in s.connected_components(s.near_pairs(frame)).collect()}
    unsigned = {p % (1 << 64): p for p in prints}
    expected = groups(list(unsigned), 3)
    members = {}
    for p, root in expected.items():
        members.setdefault(root, set()).add(unsigned[p])
    assert {p: found.get(p, p) for p in prints} == {p: min(m) for m in members.values() for p in m}


def test_one_document_of_each_group_stays(spark):
    long = prose(5, 4000)
    docs = documents(spark, [(3, long), (1, long + " end"), (2, long.upper()), (9, prose(6)), (9, prose(6)), (None, prose(6)), (4, prose(8))])
    found = {(r.doc_id, r.component_id) for r in s.near_duplicate_report(docs).collect()}
    assert found == {(3, 1), (1, 1), (2, 1), (9, 9), (None, 9), (4, 4)}
    kept = s.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 9]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = s.near_duplicate_report(docs).collect()
    zero = {r.doc_id: r.component_id for r in found if r.fingerprint == "0" * 16}
    assert zero == {i: -4 for i in (-1, -2, -3, -4, None)} and len(found) == docs.count()
    assert s.near_duplicate_report(docs.limit(0)).collect() == []
    assert s.keep_one_of_each_group(docs.limit(0)).collect() == []
