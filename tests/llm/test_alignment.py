"""Alignment of two tokenizers against a plain count of all linked pairs."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import lru_cache
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seatrack.llm import alignment
from seatrack.llm.bpe import vocabulary, vocabulary_file


@lru_cache
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def tokens(text):
    """Ids and bytes of the tokens on both sides, by the tokenizers' own libraries."""
    first, second = libraries()
    lengths = vocabulary(vocabulary_file("byte_bpe_50k.json")).lengths
    a = [(i, int(lengths[i])) for i in first.encode(f" {text}", add_special_tokens=False).ids]
    spelt = [(i, second.id_to_piece(i)) for i in second.encode(text)]
    spelt = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in spelt]
    if not text or b"".join(s for _, s in spelt) != f" {text}".encode():
        return [], []
    return a, [(i, len(s)) for i, s in spelt]


def plain(texts):
    rows, holders = [], Counter()
    for text in texts:
        groups, ends = defaultdict(lambda: ([], [])), []
        for side in tokens(text or ""):
            at = 0
            ends.append([(i, at := at + n) for i, n in side])
        shared = sorted({e for _, e in ends[0]} & {e for _, e in ends[1]})
        for side in (0, 1):
            for i, end in ends[side]:
                groups[shared[bisect_left(shared, end)]][side].append(i)
        groups = [groups[s] for s in shared]
        links = Counter((a, b) for left, right in groups for a in left for b in right)
        holders.update(set(links))
        line = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append(([len(ends[0]), len(ends[1]), len(groups), links.total()], line, links))
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    score = lambda links: [sum(n * holders[p] for p, n in links.items()), sum(n for p, n in links.items() if holders[p] == most[p[0]])]
    return [(*counts, line, *score(links)) for counts, line, links in rows]


# Made-up texts with spaces, control characters, and what looks like special tokens.
TEXTS = [
    None, "", " ", "  ", "a", "a  b   ", "It's  here.\n\tNow", "漢字かな 😀😀", "▁", "a▁b", "<s> <0x41> <|endoftext|> <unk>", "\x00\x1c\x85",
    "the cat and the dog and the cat " * 30, "the " * 9, "x" * 300, "12345 67.8", "naïve café", "the cat",
]


@pytest.mark.parametrize("links", [10, 1 << 22])
def test_odd_texts(spark, links):
    texts = TEXTS + ["the cat"] * 40 + TEXTS
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(3)
    contents = [vocabulary_file(f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = alignment.aligned(df, *contents, block_links=links)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "count_sum", "n_best"]
    assert [tuple(r)[1:] for r in sorted(found.collect())] == plain(texts)
    assert alignment.aligned(df.limit(0), *contents).isEmpty()


def test_documents(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = [(i, *r[:4], sha256(r[4].encode()).hexdigest() if r[4] else "", *r[5:]) for (i, _), r in zip(docs, plain([t for _, t in docs]))]
    assert sorted(map(tuple, alignment.aligned_documents(spark, odd_dir).collect()), key=str) == sorted(want, key=str)
