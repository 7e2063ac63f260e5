"""The stages one after the other, on ordinary, odd and no documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stages(spark, folder, request, tmp_path):
    path = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, path).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns, name
    all_, harmless, single, masked, mix, packed = counts
    assert all_ > harmless > single == masked > 0.5 * all_
    assert mix == packed > 0
    assert docs.where(F.col("text").rlike("AKIA[A-Z0-9]{12}")).count() == 0


def test_no_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        assert docs.count() == 0
