"""Jobs describe the tables as they stand, even when files were replaced without Spark."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from forkcast.plans import jobs
from tests.helpers import TABLES, as_bag


@pytest.fixture()
def folder(sf0001, scratch) -> str:
    for table in TABLES:
        shutil.copyfile(f"{sf0001}/{table}.parquet", f"{scratch}/{table}.parquet")
    return scratch


def replace(folder: str, table: str, keep) -> None:
    """Swap a table's file for one with only the rows that ``keep`` picks."""
    path = f"{folder}/{table}.parquet"
    rows = pq.read_table(path)
    pq.write_table(rows.filter(keep(rows)), f"{path}.new")
    os.replace(f"{path}.new", path)


def half(rows):
    return [i % 2 == 0 for i in range(rows.num_rows)]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("popular_rating_rows", "rating_log"),
        ("seed_ratings", "starter_recipes"),
        ("train_rating_model", "rating_log"),
        ("recommend_for_requests", "rating_log"),
        ("predict_holdout", "rating_log"),
    ],
)
def test_results_follow_replaced_files(spark, folder, scratch, name, table):
    job = getattr(jobs, name)
    before = as_bag(job(spark, folder).collect())
    replace(folder, table, half)
    after = as_bag(job(spark, folder).collect())
    os.makedirs(f"{folder}/fresh")
    for other in TABLES:
        shutil.copyfile(f"{folder}/{other}.parquet", f"{folder}/fresh/{other}.parquet")
    assert before != after
    assert after == as_bag(job(spark, f"{folder}/fresh").collect())


def test_no_cached_sides_remain(spark, folder):
    def cached() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    before = cached()
    jobs.popular_rating_rows(spark, folder).count()
    jobs.seed_ratings(spark, folder).count()
    assert cached() <= before
