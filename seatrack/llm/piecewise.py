"""Context-triggered piecewise hashes: fingerprints that survive local edits."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 7
#: A signature has at most this many pieces; the pieces are twice as long where there are more.
PIECES = 64
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
SMALLEST = 2  # log2 of the shortest mean piece, in bytes
#: Bytes hashed at once, so that a very long text needs no more memory.
BLOCK = 1 << 20
#: Signatures must share a run of this length, as unrelated ones share single letters.
SHARED_RUN = 4


def _rolling(data: bytes) -> np.ndarray:
    """A 32-bit hash of the ``WINDOW`` bytes that end at each place."""
    values = np.frombuffer(data, np.uint8).astype(np.uint32)
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint32), values])
    total = np.zeros(len(values), np.uint32)
    for i in range(WINDOW):
        total *= np.uint32(0x01000193)
        total += padded[i : i + len(values)]
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x9E3779B1)
    return total


def piecewise_hash(text: str | None) -> str:
    """Fingerprint ``size:signature:coarser``.

    A piece ends where the hash of the last seven bytes is below a limit, so an edit
    changes only the pieces around it. Each piece gives one letter. ``size`` is log2 of the
    mean piece length, the smallest that gives under 64 ends; the second signature has
    pieces twice as long. NULL counts as empty text, which has empty signatures.
    """
    data = (text or "").encode()
    ends, low = [], max(SMALLEST, (len(data) // PIECES).bit_length() - 3)
    while True:
        found = []
        for at in range(0, len(data), BLOCK):
            start = max(0, at - WINDOW + 1)
            rolled = _rolling(data[start : at + BLOCK])[at - start :]
            here = np.flatnonzero(rolled < (1 << (32 - low)))
            found.append((here + at + 1, rolled[here]))
        if low == SMALLEST or sum(len(f[0]) for f in found) >= PIECES:
            break
        low = SMALLEST  # few places qualify, as in repetitive text: look at all
    ends = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.int64)
    rolled = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.uint32)
    size = low
    while size < 31 and (rolled < (1 << (32 - size))).sum() >= PIECES:
        size += 1

    def signature(size: int) -> str:
        cuts = [0, *ends[rolled < (1 << (32 - size))].tolist()]
        if cuts[-1] < len(data):
            cuts.append(len(data))
        return "".join(ALPHABET[crc32(data[a:b]) % len(ALPHABET)] for a, b in zip(cuts, cuts[1:]))

    return f"{size}:{signature(size)}:{signature(size + 1)}"


def piecewise_fingerprint(text: Column) -> Column:
    """:func:`piecewise_hash` as a column."""

    @F.pandas_udf("string")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([piecewise_hash(t) for t in texts], dtype=object)

    return hashed(text)


def _alike(a: Column, b: Column) -> Column:
    """1 less the share of edits between two signatures; 0 if they share no run."""
    shorter, longer = F.least(F.length(a), F.length(b)), F.greatest(F.length(a), F.length(b))
    runs = lambda s: F.transform(F.sequence(F.lit(1), F.greatest(F.length(s) - SHARED_RUN + 1, F.lit(1))), lambda i: F.substring(s, i, F.lit(SHARED_RUN)))
    edits = F.levenshtein(a, b) / longer
    return F.when(shorter == 0, 0.0).when((shorter >= SHARED_RUN) & ~F.arrays_overlap(runs(a), runs(b)), 0.0).otherwise(1 - edits)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; NULL if either is.

    Signatures are compared where their pieces have the same mean length: both pairs at
    equal sizes, one pair at neighbouring sizes, none otherwise.
    """
    x, y = F.split(a, ":"), F.split(b, ":")
    apart = x[0].cast("int") - y[0].cast("int")
    compared = (
        F.when(apart == 0, F.greatest(_alike(x[1], y[1]), _alike(x[2], y[2])))
        .when(apart == 1, _alike(x[1], y[2]))
        .when(apart == -1, _alike(x[2], y[1]))
        .otherwise(0.0)
    )
    return F.when(a.isNull() | b.isNull(), None).when(a == b, 1.0).otherwise(compared)
