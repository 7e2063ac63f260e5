"""How the tokens of two tokenizers correspond, from an index of linked token pairs.

Where both tokenizers end a token at the same byte, a group of tokens ends, and every token
of one tokenizer is linked with every token of the other in its group. The index holds, for
each linked pair of ids, which documents hold it: a compressed bitmap for each block of
documents. How often a document links the pair stands in further bitmaps, one for each
binary digit. A pair's number of documents then goes back to the documents on these bitmaps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor

from seatrack.llm.bpe import REMEMBERED, TOGETHER, Vocabulary, vocabulary, vocabulary_file
from seatrack.llm.common import documents, portions
from seatrack.session import fresh_folder
from seatrack.sources.sinks import materialize

#: Token ids, and the places of documents in a block, fit so many bits.
ID_BITS, PLACE_BITS = 20, 15
ID, PLACE = (1 << ID_BITS) - 1, (1 << PLACE_BITS) - 1
#: A block is full with so many different pairs in its documents, counted in each document.
BLOCK_LINKS = 1 << 22

_DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups string"
#: ``plane`` 0 has the documents of a pair, plane i the binary digit i - 1 of its further links.
_BITMAP = "a int, b int, plane int, dense boolean, n int, bitmap binary"


class Pieces(dict):
    """A SentencePiece model. As a mapping, it gives the ids of a word with the spaces before
    it and remembers them; the id is -1 if its pieces don't spell the word."""

    def __init__(self, content: bytes):
        self.model = model = SentencePieceProcessor(model_proto=content)
        names = model.id_to_piece(list(range(model.get_piece_size())))
        self.spellings = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.lengths = np.array([len(s) for s in self.spellings], np.int64)
        # Words can be encoded one by one if no piece reaches from one into the next.
        apart = not any("▁" in p.lstrip("▁") for p in names)
        self.words = re.compile(" +[^ ]*" if apart else ".+", re.DOTALL).findall

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        # The model puts a space before what it encodes, but not before nothing.
        ids = self.model.encode(word[1:], num_threads=1) if word != " " else [self.model.piece_to_id("▁")]
        spelt = b"".join([self.spellings[i] for i in ids]) == word.encode("utf-8", "surrogatepass")
        ids = self[word] = tuple(ids) if spelt else (-1,)
        return ids


@lru_cache(2)
def pieces(content: bytes) -> Pieces:
    """The model in a file, read once by each worker."""
    return Pieces(content)


@lru_cache(1)
def _written(n: int) -> list[str]:
    """Each number below ``n`` with each mark that may follow it in the text of the groups."""
    return [f"{i}{mark}" for i in range(n) for mark in ",|;"]


def _groups(ids: np.ndarray, ends: np.ndarray, other_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For tokens: whether a group ends with each, and its group. Then the different ids of
    each group: their group, id and number."""
    last = other_ends[np.searchsorted(other_ends, ends)] == ends
    group = np.cumsum(last) - last
    codes, n = np.unique(group << ID_BITS | ids, return_counts=True)
    return last, group, codes >> ID_BITS, codes & ID, n


def align(texts: list[str], words: Vocabulary, model: Pieces, digest: bool) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray]:
    """Align the tokens of some texts.

    Returns the counts ``n_a, n_b, n_groups, n_links`` of each text, its groups as text (or
    the digest of that), and for each text and linked pair of ids a code and the number of
    links. Codes hold the two ids and the text's number.
    """
    found = [[model[word] for word in model.words(f" {text}")] if text else [] for text in texts]
    spelt = [bool(f) and (-1,) not in f for f in found]
    n_b = np.array([sum(map(len, f)) if ok else 0 for f, ok in zip(found, spelt)], np.int64)
    b = np.fromiter(chain.from_iterable(chain.from_iterable(f for f, ok in zip(found, spelt) if ok)), np.int64)
    a, upto = words.encode([f" {text}" if ok else "" for text, ok in zip(texts, spelt)])
    a, n_a, every = a.astype(np.int64), np.diff(upto), np.arange(len(texts))
    if not len(a):
        return [n_a] * 4, [""] * len(texts), a, a
    ends_a, ends_b = np.cumsum(words.lengths[a], dtype=np.int64), np.cumsum(model.lengths[b])
    last_a, group_a, in_a, id_a, times_a = _groups(a, ends_a, ends_b)
    last_b, group_b, in_b, id_b, times_b = _groups(b, ends_b, ends_a)
    text_of = np.repeat(every, n_a)[last_a]  # by group

    # Every id of one side of a group with every id of the other.
    others = np.bincount(in_b, minlength=len(text_of))
    reach = others[in_a]
    left = np.repeat(np.arange(len(in_a)), reach)
    right = np.arange(len(left)) + np.repeat((np.cumsum(others) - others)[in_a] - (np.cumsum(reach) - reach), reach)
    codes = (id_a[left] << ID_BITS | id_b[right]) << PLACE_BITS | text_of[in_a][left]
    order = np.argsort(codes)
    codes, times = codes[order], (times_a[left] * times_b[right])[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    codes, times = codes[first], np.add.reduceat(times, first)
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, codes & PLACE, times)

    # A group's tokens of the first side come before those of the second.
    marked = np.empty(len(a) + len(b), np.int64)
    marked[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a * 3 + last_a
    marked[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b * 3 + 2 * last_b
    marked, written, groups, at = marked.tolist(), _written(max(len(words.lengths), len(model.lengths))), [], 0
    for n in (n_a + n_b).tolist():
        line = "".join([written[m] for m in marked[at : at + n]])[:-1]
        groups.append(sha256(line.encode()).hexdigest() if digest and n else line)
        at += n
    return [n_a, n_b, np.bincount(text_of, minlength=len(texts)), n_links], groups, codes, times


def _bitmaps(codes: np.ndarray, times: np.ndarray, places: int) -> Iterator[list[pa.Array]]:
    """Merge the codes of a block's texts into the bitmaps of each pair of ids.

    The first bitmap has the documents that hold the pair. The others have the binary digits
    of the number of further links. Few documents are written as a list of their places.
    """
    order = np.argsort(codes)
    codes, more = codes[order], times[order] - 1
    for plane in range(int(more.max(initial=0)).bit_length() + 1):
        held = codes[(more >> (plane - 1) & 1) > 0] if plane else codes
        pairs, at = held >> PLACE_BITS, (held & PLACE).astype(np.uint16)
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        n = np.diff(np.append(first, len(held)))
        for dense in (False, True):
            chosen = (n * 16 > places) == dense
            if dense:
                ranges = zip(first[chosen].tolist(), n[chosen].tolist())
                marks = (np.bincount(at[start : start + size], minlength=places) for start, size in ranges)
                maps = pa.array([np.packbits(m > 0, bitorder="little").tobytes() for m in marks], pa.binary())
            else:
                kept = at[np.repeat(chosen, n)]
                offsets = np.concatenate([[0], 2 * np.cumsum(n[chosen])]).astype(np.int32)
                maps = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
            pair, size = pairs[first[chosen]], n[chosen]
            yield [
                pa.array((pair >> ID_BITS).astype(np.int32)),
                pa.array((pair & ID).astype(np.int32)),
                pa.array(np.full(len(pair), plane, np.int32)),
                pa.array(np.full(len(pair), dense)),
                pa.array(size.astype(np.int32)),
                maps,
            ]


def _scores(bitmaps: pa.Table) -> pa.Table:
    """Add up the numbers that come back on the bitmaps of one block, for each document."""
    totals = np.zeros((2, PLACE + 1), np.int64)
    for dense in (False, True):
        some = bitmaps.filter(pc.field("dense") == dense)
        maps, size = some.column("bitmap").to_pylist(), some.column("n").to_numpy()
        if dense:
            places = [np.flatnonzero(np.unpackbits(np.frombuffer(m, np.uint8), bitorder="little")) for m in maps]
            places = np.concatenate([np.zeros(0, np.int64), *places])
        else:
            places = np.frombuffer(b"".join(maps), np.uint16)
        links = 1 << np.maximum(some.column("plane").to_numpy().astype(np.int64) - 1, 0)
        np.add.at(totals[0], places, np.repeat(links * some.column("documents").to_numpy(), size))
        np.add.at(totals[1], places, np.repeat(links * some.column("best").to_numpy(), size))
    held = np.flatnonzero(totals[0])
    block = np.full(len(held), bitmaps.column("block")[0].as_py())
    return pa.table({"block": block, "place": held.astype(np.int32), "count_sum": totals[0][held], "n_best": totals[1][held]})


def aligned(df: DataFrame, first: bytes, second: bytes, text: str = "text", digest: bool = False, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Align the tokens that two tokenizers make of each text, and score the links.

    ``first`` is the content of a byte-level vocabulary, ``second`` that of a SentencePiece
    model. Both encode the text with a space before it. Adds the numbers of tokens, groups
    and links, the groups as text (``a1,a2|b1;a3|b2,b3``; with ``digest``, its SHA-256),
    ``count_sum``, the sum over all links of the number of documents that hold the same pair,
    and ``n_best``, how many links have a pair as common as any with the same first id.

    NULL and empty texts, and texts that the second tokenizer changes, have no tokens: zeros
    and an empty text. Repeated rows count as documents of their own. The text is left out of
    the result; other columns stay, unless they have the name of a new one.
    """
    new = [*[field.split()[0] for field in _DOCUMENT.split(", ")], "count_sum", "n_best"]
    kept = df.drop(text, *new).columns
    rows = df.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), F.col(text).alias("text"))
    shared = df.sparkSession.sparkContext.broadcast((first, second))
    schema = StructType([StructField("row", rows.schema["row"].dataType), *StructType.fromDDL(f"block long, place int, {_DOCUMENT}, {_BITMAP}")])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = vocabulary(shared.value[0]), pieces(shared.value[1])
        shape = to_arrow_schema(schema)
        block, places, held = TaskContext.get().partitionId() << 32, 0, []

        def filled(columns: list[pa.Array], start: int) -> pa.RecordBatch:
            """Columns from number ``start`` on, beside the number of the block."""
            n = len(columns[0])
            given = dict(enumerate(columns, start)) | {1: pa.array(np.full(n, block))}
            return pa.RecordBatch.from_arrays([given.get(i, pa.nulls(n, f.type)) for i, f in enumerate(shape)], schema=shape)

        def finished() -> Iterator[pa.RecordBatch]:
            for columns in _bitmaps(*map(np.concatenate, zip(*held)), places) if held else ():
                yield filled(columns, len(shape) - len(columns))

        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in portions(texts, TOGETHER):
                if places + b - a > PLACE or sum(len(h[0]) for h in held) > block_links:
                    yield from finished()
                    block, places, held = block + 1, 0, []
                counts, groups, codes, times = align(texts[a:b], words, model, digest)
                number = pa.array(np.arange(places, places + b - a, dtype=np.int32))
                of_texts = filled([number, *map(pa.array, counts), pa.array(groups, pa.string())], 2)
                yield of_texts.set_column(0, shape[0], batch.column(0).slice(a, b - a).cast(shape[0].type))
                held.append((codes + places, times))
                places += b - a
        yield from finished()

    every = materialize(rows.mapInArrow(index, schema), fresh_folder(df.sparkSession, "alignment"))
    bitmaps = every.where("bitmap is not null").select("block", *[field.split()[0] for field in _BITMAP.split(", ")])
    # Different blocks share no document, so the sizes of a pair's first bitmaps add up.
    holders = bitmaps.where("plane = 0").groupBy("a", "b").agg(F.sum("n").alias("documents"))
    most = F.max("documents").over(Window.partitionBy("a"))
    holders = holders.withColumn("best", (F.col("documents") == most).cast("long"))
    scored = bitmaps.join(holders, ["a", "b"]).drop("a", "b").groupBy("block")
    scores = scored.applyInArrow(_scores, "block long, place int, count_sum long, n_best long")
    result = every.where("row is not null").join(scores, ["block", "place"], "left")
    return result.select("row.*", *[F.coalesce(c, F.lit("" if c == "groups" else 0)).alias(c) for c in new]).drop("_")


def aligned_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Align the byte-level tokens of every document with its SentencePiece tokens."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = aligned(docs, vocabulary_file("byte_bpe_50k.json", folder), vocabulary_file("piece_bpe_32k.model", folder), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
