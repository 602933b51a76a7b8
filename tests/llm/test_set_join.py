import os
import random

import pytest

from tests.llm.rows import WORDS, documents, odd_documents, prose
from weatherlab.llm import set_join as s
from weatherlab.session import shared_dir
from weatherlab.sources.current_table import names_in


def shingle_set(text, size=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts):
    """Smallest id reachable from each text, by comparing all pairs."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return {i: (len(sets[i]), root[i]) for i in texts}


def copies(count, seed=1):
    """Made-up texts of all lengths, many of them edited copies of earlier ones at about the limit of similarity."""
    rng = random.Random(seed)
    texts = [prose(i, rng.choice([1, 3, 5, 6, 8, 9, 10, 12, 14, 20, 40, 80, 200])) for i in range(count // 4)]
    while len(texts) < count:
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 1 + len(words) // 40)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice([[], [rng.choice(WORDS)]])
        texts.append(" ".join(words) or "amber")
    return dict(enumerate(texts))


@pytest.mark.parametrize("small", [None, 0, 64])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, small):
    if small is not None:
        monkeypatch.setattr(s, "least_work", lambda sets: small)
    monkeypatch.setattr(s, "COMMON_TEXTS", 3)
    texts = copies(400)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in s.similar_documents(documents(spark, texts)).collect()}
    assert found == expected(texts)
    assert len({c for _, c in found.values()}) < 300


def test_chain_of_copies_is_one_group(spark):
    """Each text is like the next one only; the ends have nothing in common."""
    words = [f"w{i}" for i in range(400)]
    texts = {i: " ".join(words[5 * i : 5 * i + 100]) for i in range(60)}
    assert {r.component_id for r in s.similar_documents(documents(spark, texts)).collect()} == {0}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = s.similar_documents(docs).collect()
    assert len(found) == docs.count()
    by_id = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
    assert all(by_id[i] == (0, i) for i in (-1, -2, -3, -4)) and by_id[-7] == (1, -7)
    assert s.similar_documents(docs.limit(0)).collect() == []


def test_full_sets_leave_the_disk(spark):
    """Full sets, the sketches with their elements and the lengths of lists are removed as soon as nothing reads them."""

    def tables():
        return {name for name in names_in(spark, os.path.join(shared_dir(spark), "weatherlab")) if name.startswith(("full_sets", "shingle_sketches", "shared_lists"))}

    s.similar_documents(documents(spark, {0: "amber"})).collect()
    before = tables()
    found = s.similar_documents(documents(spark, copies(40))).collect()
    assert len(found) == 40
    assert tables() == before


def test_groups_are_formed_without_full_sets(spark, monkeypatch):
    """Slices of the sets are compared one after another; the sets themselves are gone before links are followed."""
    seen, group = [], s.connected_components

    def full_sets():
        return {name for name in names_in(spark, os.path.join(shared_dir(spark), "weatherlab")) if name.startswith("full_sets")}

    def grouping(links):
        seen.append(full_sets())
        return group(links)

    s.similar_documents(documents(spark, {0: "amber"})).collect()
    before = full_sets()
    monkeypatch.setattr(s, "connected_components", grouping)
    s.similar_documents(documents(spark, copies(40))).collect()
    assert seen and all(names == before for names in seen)
