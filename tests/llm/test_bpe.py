import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import odd_documents
from weatherlab.llm.bpe import ByteBpe, decode_tokens, encode_texts, read_ranks, tokens_with_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = st.one_of(st.sampled_from(["'s", "'re", "'ll", "'", " ", "  ", "\n", "\r\n", " ", "a", "Re", "1", "½", "é", "中", "."]), st.characters(exclude_categories=["Cs"]))


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_tokenizer_library(ranks, library):
    coder = ByteBpe(ranks)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.lists(PARTS, max_size=30).map("".join), max_size=4))
    def check(texts):
        ids, stops = coder.encode(texts)
        ends = coder.ends(ids, stops)
        for text, a, b in zip(texts, stops, stops[1:]):
            assert ids[a:b].tolist() == library.encode_ordinary(text)
            assert coder.decode(ids[a:b], ends[a:b]).tobytes() == text.encode()

    check()


def test_odd_rows(spark, ranks, library):
    docs = odd_documents(spark)
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    found = tokens_with_digests(docs, ranks).collect()
    assert sorted((str(r.doc_id), r.ids, r.decoded_sha256) for r in found) == sorted(
        (str(i), library.encode_ordinary(t), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts
    )
    decoded = decode_tokens(encode_texts(docs, ranks), ranks, ["doc_id"]).collect()
    assert sorted((str(r.doc_id), bytes(r.bytes)) for r in decoded) == sorted((str(i), t.encode()) for i, t in texts)
    assert tokens_with_digests(docs.limit(0), ranks).collect() == []
