"""Byte-level byte-pair encoding: texts to token ids and back.

Texts are cut into pieces (words with the space before them, numbers, punctuation, white
space, English contractions) and the pieces into tokens. The cuts come from a small
automaton instead of a regular expression. Each character is a function from the state
before it to the state after it. These functions form a finite set that is closed under
composition, so NumPy composes them for whole batches by table lookups.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.llm.common import documents, portions

#: Characters encoded at once, unless one text is longer, and the pieces a worker remembers.
TOGETHER, REMEMBERED = 1 << 19, 1 << 18

# Classes of characters, then those of symbols, which also know what follows.
OTHER, LETTER, NUMBER, SPACE, BLANK, END = range(6)
# SPACE and BLANK stand before a word; WHITE before more white space or the end of a text.
WHITE, SHORT, LONG = 6, 7, 8  # an apostrophe before s, t, m, d, and before re, ve, ll
# What the last character is part of; BETWEEN: a piece has just ended.
BETWEEN, WORD, DIGITS, MARKS, WHITES, JOINING, ONE_LEFT, TWO_LEFT = range(8)


def _next(symbol: int, state: int) -> tuple[int, bool]:
    """State after a symbol, and whether a piece begins with it."""
    if symbol == END:
        return BETWEEN, True
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (BETWEEN, ONE_LEFT)[state == TWO_LEFT], False
    if symbol in (SPACE, BLANK):
        return (JOINING, BETWEEN)[symbol == BLANK], True
    if symbol in (SHORT, LONG):
        if state not in (MARKS, JOINING):
            return (ONE_LEFT, TWO_LEFT)[symbol == LONG], True
        symbol = OTHER
    inside = {LETTER: WORD, NUMBER: DIGITS, OTHER: MARKS, WHITE: WHITES}[symbol]
    return inside, state not in (inside, JOINING)


def _closure() -> tuple[np.ndarray, np.ndarray]:
    """All compositions of the symbols' functions: a row of states each, and the table of products."""
    found = [tuple(_next(symbol, state)[0] for state in range(8)) for symbol in range(9)]
    number = {}
    for f in found:
        number.setdefault(f, len(number))
    every = list(number)
    for f in every:
        for g in found:
            both = tuple(g[state] for state in f)
            if both not in number:
                number[both] = len(number)
                every.append(both)
    product = [[number[tuple(g[state] for state in f)] for g in every] for f in every]
    return np.array([number[f] for f in found], np.uint8), np.array(every, np.uint8), np.array(product, np.uint8)


FUNCTION, STATES, PRODUCT = _closure()
BEGINS = np.array([[_next(symbol, state)[1] for symbol in range(9)] for state in range(8)])


def _compose(functions: np.ndarray) -> np.ndarray:
    """Each function composed with all before it: blocks side by side, then the blocks' totals."""
    n, many = len(functions), len(PRODUCT)
    flat = PRODUCT.ravel()
    if n < 64:
        out = functions.copy()
        for i in range(1, n):
            out[i] = PRODUCT[out[i - 1], out[i]]
        return out
    deep = 32
    blocks = np.zeros((-(-n // deep), deep), np.uint8)
    blocks.ravel()[:n] = functions
    lines = np.ascontiguousarray(blocks.T).astype(np.uint16)
    for i in range(1, deep):
        lines[i] = flat[lines[i - 1] * many + lines[i]]
    before = _compose(lines[-1].astype(np.uint8))[:-1].astype(np.uint16)
    lines[:, 1:] = flat[before * many + lines[:, 1:]]
    return np.ascontiguousarray(lines.T).ravel()[:n].astype(np.uint8)


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point, as the pattern engine of tiktoken sees it."""
    # Only the first four planes hold letters, numbers or white space.
    every = "".join(chr(c) for c in range(0x40000) if not 0xD800 <= c < 0xE000)
    table = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        engine = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        table[[ord(c) for c in bytes(engine.encode_ordinary(every)).decode()]] = kind
    table[ord(" ")] = SPACE
    return table


def piece_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined by one character, where pieces begin in that, and which are joints."""
    joined = "\n".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _classes()[points]
    symbols[np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1] = END
    after = np.append(symbols[1:], np.uint8(END))
    white = (symbols == SPACE) | (symbols == BLANK)
    symbols[white & ((after == SPACE) | (after == BLANK) | (after == END))] = WHITE
    for at in np.flatnonzero((points == ord("'")) & (after == LETTER)):
        tail = joined[at + 1 : at + 3]
        symbols[at] = SHORT if tail[0] in "stmd" else LONG if tail in ("re", "ve", "ll") else OTHER
    states = STATES[_compose(FUNCTION[symbols]), BETWEEN]
    begins = BEGINS[np.append(np.uint8(BETWEEN), states[:-1]), symbols]
    starts = np.flatnonzero(begins)
    return joined, starts, symbols[starts] == END


class Vocabulary(dict):
    """Tokens of a vocabulary. As a mapping, it gives the token ids of a piece of text and
    remembers them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int32)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = self.merged(piece.encode("utf-8", "surrogatepass"))
        return ids

    def merged(self, piece: bytes) -> tuple[int, ...]:
        """Join neighbouring parts, those of the lowest rank first, until no pair is a token."""
        ranks, n = self.ranks, len(piece)
        if piece in ranks:
            return (ranks[piece],)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by first byte; an end of 0: joined to the part before
        queue = [(ranks[piece[i : i + 2]], i) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapify(queue)
        while queue:
            rank, i = heappop(queue)
            middle = ends[i]
            if not middle or middle == n or ranks.get(piece[i : ends[middle]]) != rank:
                continue  # one of its parts has grown since
            ends[i], ends[middle] = ends[middle], 0
            if ends[i] < n:
                before[ends[i]] = i
            for first in (before[i], i):
                if first >= 0 and ends[first] < n:
                    rank = ranks.get(piece[first : ends[ends[first]]])
                    if rank is not None:
                        heappush(queue, (rank, first))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : ends[i]]])
            i = ends[i]
        return tuple(ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and how many tokens come before each text and in all."""
        joined, starts, joints = piece_starts(texts)
        ends = np.append(starts[1:], len(joined))
        words = ~joints
        found = [self[joined[a:b]] for a, b in zip(starts[words].tolist(), ends[words].tolist())]
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        so_far = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        pieces = np.cumsum(words)[joints]  # pieces up to the end of each text
        return ids, np.concatenate([[0], so_far[pieces]])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bytes of tokens that end at the given places, one after the other."""
        lengths = self.lengths[ids]
        total = int(ends[-1]) if len(ends) else 0
        return self.bytes[np.repeat(self.firsts[ids] - (ends - lengths), lengths) + np.arange(total)]


@lru_cache(2)
def vocabulary(content: bytes) -> Vocabulary:
    """Read a vocabulary: a JSON tokenizer file with byte-level entries, or lines of base64 token and rank."""
    if content.lstrip()[:1] != b"{":
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token})
    model = json.loads(content)
    special = {token["content"] for token in model["added_tokens"]}
    # Printable Latin-1 characters stand for their own byte, those from 256 on for the others in order.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    entries = model["model"]["vocab"].items()
    return Vocabulary({bytes(letters[c] for c in token): rank for token, rank in entries if token not in special})


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _lists(values: np.ndarray, upto: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)), pa.array(values.astype(np.int32)))


def _strings(data: np.ndarray, upto: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(upto) - 1, [None, pa.py_buffer(upto.astype(np.int32)), pa.py_buffer(data)])


def encoded(df: DataFrame, content: bytes, text: str = "text", ids: str = "ids", ends: str = "ends", back: str | None = None) -> DataFrame:
    """Add the token ids of each text, and the byte in its UTF-8 form at which each token ends.

    ``content`` is that of a tokenizer file (see :func:`vocabulary`). NULL and empty texts
    have no tokens. Special tokens are not known: their strings are ordinary text. ``back``
    names a further column for the bytes decoded from the tokens, to check them on the spot.
    Columns of the same names as the new ones are replaced.
    """
    new = {ids: "array<int>", ends: "array<int>"} | ({back: "binary"} if back else {})
    kept = df.drop(*new)
    shared = df.sparkSession.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            for a, b in portions(texts, TOGETHER):
                tokens, upto = words.encode(texts[a:b])
                through = np.concatenate([[0], np.cumsum(words.lengths[tokens], dtype=np.int64)])
                places = through[1:] - np.repeat(through[upto[:-1]], np.diff(upto))
                columns = [*batch.slice(a, b - a).columns, _lists(tokens, upto), _lists(places, upto)]
                if back:
                    columns.append(_strings(words.decode(tokens, through[1:]), through[upto]))
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *new])

    return kept.mapInArrow(encode, kept.withColumns({c: F.lit(None).cast(kind) for c, kind in new.items()}).schema)


def decoded(df: DataFrame, content: bytes, ids: str = "ids", ends: str = "ends", name: str = "decoded") -> DataFrame:
    """Turn the columns that :func:`encoded` adds into one: the bytes that the tokens stand for."""
    kept = df.drop(name)
    shared = df.sparkSession.sparkContext.broadcast(content)
    schema = kept.drop(ids, ends).withColumn(name, F.lit(None).cast("binary")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        for batch in batches:
            tokens, places = batch.column(ids), batch.column(ends)
            rest = batch.drop_columns([ids, ends])
            found = [words.decode(t.values.to_numpy(), p.values.to_numpy()).tobytes() for t, p in zip(tokens, places)]
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(found, pa.binary())], schema.names)

    return kept.mapInArrow(decode, schema)


def token_round_trips(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Encode every document and decode it again, with digests of the ids and of the bytes that came back."""
    content = vocabulary_file("byte_bpe_50k.tiktoken", folder)
    tokens = encoded(documents(spark, data_dir).select("doc_id", "text"), content, back="decoded")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
