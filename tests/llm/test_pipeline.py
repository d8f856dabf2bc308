"""The whole corpus pipeline on a normal, an odd and an empty table, and its stages' own decisions."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forkcast.llm import simhash
from forkcast.llm.rows import read_documents
from forkcast.sources.workspace import shared_dir


def tables_left(spark) -> set[str]:
    return {path.name for path in Path(shared_dir(spark).removeprefix("file:")).iterdir() if path.name.startswith("forkcast-")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_takes_effect_and_nothing_is_left_over(spark, data_root, folder):
    docs = read_documents(spark, f"{data_root}/{folder}")
    before = tables_left(spark)
    packed = corpus_pipeline.run(spark, f"{data_root}/{folder}")
    assert len(tables_left(spark) - before) == 1
    kept = docs.join(packed.select("doc_id").distinct(), "doc_id", "left_semi")
    assert 0 < kept.count() < docs.count()
    assert packed.where("piece = 0").count() == packed.select("doc_id").distinct().count()
    assert simhash.near_duplicates(kept).where("doc_id != component_id").count() == 0
    assert kept.where(F.size(F.split(F.trim("text"), r"\s+")) < 50).count() == 0


def test_an_empty_table_gives_no_sequences(spark, sf0001, scratch):
    read_documents(spark, sf0001).limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_documents_without_a_known_language_go(spark, sf0001):
    docs = read_documents(spark, sf0001)
    strange = spark.createDataFrame([(-1, "12345 67890 !!!"), (-2, None), (-3, "")], "doc_id long, text string")
    kept = corpus_pipeline.language(spark, docs.unionByName(strange, allowMissingColumns=True), sf0001)
    assert kept.columns == docs.columns and kept.where("doc_id < 0").count() == 0
    assert kept.count() > 0.8 * docs.where("text is not null").count()
