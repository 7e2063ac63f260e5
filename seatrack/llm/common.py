"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.session import pin
from seatrack.sources.tables import read_table, table_path

#: A word is a run of characters other than space, tab, line feed, vertical tab,
#: form feed and carriage return. ``bytes.split()`` splits at exactly these.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return read_table(spark, table_path(data_dir, "documents"))


def n_words(text: Column) -> Column:
    """Number of words in a text, as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold_of(key: Column, folds: int) -> Column:
    """A row's fold: CRC32 of the key's text, modulo ``folds``. NULL keys count as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def numbered(df: DataFrame, group: str, order: list[str], name: str = "slot", chunks: int = 1024) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each ``group``, in a shuffled but fixed order.

    Each group is cut into ``chunks`` by a hash of the ``order`` columns, chunks are
    numbered by themselves and shifted by the size of those before them, so no task
    sorts a whole group. ``df`` is read twice and must give the same rows each time.
    """
    cut = df.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    shifts = cut.groupBy(group, "_chunk").agg(F.count("*").alias("_n"))
    shifts = shifts.select(
        F.col(group).alias("_group"), F.col("_chunk").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")
    )
    inside = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(*order))
    placed = cut.withColumn("_place", inside - 1)
    joined = placed.join(shifts, placed[group].eqNullSafe(shifts["_group"]) & (placed["_chunk"] == shifts["_of"]))
    return joined.withColumn(name, (F.col("_place") + F.col("_shift")).cast("long")).drop("_chunk", "_place", "_group", "_of", "_shift")


def portions(texts: list[str], limit: int, most: int = 1 << 13) -> Iterator[tuple[int, int]]:
    """Ranges of up to ``most`` texts with up to ``limit`` characters each, or of one longer text."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and (size + len(text) > limit or i - first == most):
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


class Numbers(dict):
    """Numbers words as they come, after those given."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number
