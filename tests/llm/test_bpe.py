"""Byte-level tokens against the tiktoken library, and back to the same bytes."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from seatrack.llm import bpe

#: The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "'s", "'re", "'ll", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "a", "Lee", "é", "漢", "😀", "12", "٣", "...", "<|endoftext|>"]


@lru_cache
def plain(name: str) -> tiktoken.Encoding:
    words = bpe.vocabulary(bpe.vocabulary_file(name))
    return tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=words.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=20), st.lists(st.sampled_from(PARTS)).map("".join)), max_size=6))
def test_tokens_match_tiktoken(texts):
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json"):
        words = bpe.vocabulary(bpe.vocabulary_file(name))
        ids, upto = words.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(upto, upto[1:])] == plain(name).encode_ordinary_batch(texts)


def test_long_pieces_and_portions():
    name = "byte_bpe_50k.tiktoken"
    words = bpe.vocabulary(bpe.vocabulary_file(name))
    texts = ["ab" * 50_000, " " * 5_000, "", "x"]
    ids, upto = words.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(upto, upto[1:])] == plain(name).encode_ordinary_batch(texts)
    assert list(bpe.portions(texts, 6_000)) == [(0, 1), (1, 4)]
    assert list(bpe.portions([], 9)) == []


def test_encoded_and_decoded_keep_rows_and_other_columns(spark):
    content = bpe.vocabulary_file("byte_bpe_50k.tiktoken")
    rows = [(1, "It's  here.", 5), (1, "It's  here.", 5), (None, None, 6), (3, "", None), (4, "漢字 <|endoftext|>\n", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    tokens = bpe.encoded(df, content)
    assert tokens.columns == ["doc_id", "text", "ids", "ends"]
    library = plain("byte_bpe_50k.tiktoken")
    for row in tokens.collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.ends[-1:] == ([len(row.text.encode())] if row.text else [])
    back = bpe.decoded(tokens, content).collect()
    assert sorted((r.text or "", bytes(r.decoded).decode()) for r in back) == sorted((r[1] or "", r[1] or "") for r in rows)
    assert bpe.decoded(bpe.encoded(df.limit(0), content), content).count() == 0


def test_query_returns_the_digests_of_every_document(spark, odd_dir):
    library = plain("byte_bpe_50k.tiktoken")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for doc_id, text in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode_ordinary(text or "")
        want.append((doc_id, len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode())))
    assert sorted(map(tuple, bpe.token_round_trips(spark, odd_dir).collect()), key=str) == sorted(want, key=str)
