"""From raw documents to padded training batches, one stage after the other.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last
return the columns of ``documents``. ``run`` writes every stage to the shared
checkpoint folder and reads it again, so that a lost executor never costs more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.llm.common import documents
from seatrack.llm.mixing import mixed
from seatrack.llm.packing import packed
from seatrack.llm.secrets import without_secrets
from seatrack.llm.simhash import one_of_each_group
from seatrack.llm.toxicity import without_toxic
from seatrack.session import fresh_folder
from seatrack.sources.tables import read_table, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likely toxic; the rest stay as they are."""
    return without_toxic(docs, read_table(spark, table_path(data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts; no document goes, and ``n_chars`` follows the text."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out each source to its share of the mix."""
    return mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its place in a padded batch, beside its own columns."""
    return packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed batches."""
    docs = documents(spark, data_dir)
    folder = fresh_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
