"""Replaced and compacted tables, the clean catalog and list recall, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forkcast.operators import catalog, model
from forkcast.sources.schemas import RATING_LOG, RECIPE_CATALOG
from forkcast.sources.versions import TableVersions
from tests.helpers import as_bag, assert_same_rows


@pytest.fixture()
def many_files(spark, scratch):
    rows = [(i % 50, i % 7, float(i % 5)) for i in range(400)] + [(1, 1, None), (1, 1, float("nan"))] * 2
    spark.createDataFrame(rows, RATING_LOG).repartition(40).write.parquet(f"{scratch}/appended")
    return TableVersions.begin(spark, f"{scratch}/log", RATING_LOG, f"{scratch}/appended")


def test_compacting_keeps_rows_and_later_appends_work(spark, many_files):
    before = many_files.read()
    rows, size = as_bag(before.collect()), before.select("_metadata.file_path", "_metadata.file_size").distinct()
    total = size.agg(F.sum("file_size")).first()[0]
    for limit in (1 << 27, total // 3):
        merged = many_files.compact(limit)
        assert as_bag(merged.collect()) == rows and len(merged.inputFiles()) <= -(-total // limit)
    assert as_bag(before.collect()) == rows  # the old files are still there
    grown = many_files.append(spark.createDataFrame([(7, 7, 7.0)], "recipe_id long, user_id int, rating float"))
    assert grown.count() == sum(rows.values()) + 1 and grown.schema == RATING_LOG


def test_a_failed_replacement_leaves_the_old_version(spark, many_files):
    old = many_files.read().count()
    broken = spark.range(10).select(
        F.lit(1).alias("user_id"), F.lit(1).alias("recipe_id"), F.raise_error(F.lit("made to fail")).cast("float").alias("rating")
    )
    with pytest.raises(Exception, match="made to fail"):
        many_files.replace(broken)
    with pytest.raises(RuntimeError, match="stays current"):
        many_files.replace(many_files.read().limit(3), expected=4)
    with pytest.raises(ValueError):
        many_files.append(many_files.read())
    assert many_files.read().count() == old
    assert many_files.replace(many_files.read().limit(3)).count() == 3


def test_clean_catalog_merges_rows_in_any_order_once_and_for_all(spark):
    rows = [
        (1, " Soup ", "u1", "30-Minutes-or-less", " spicy"), (1, "Soup", None, "30-minutes-or-less ", "Not Spicy"),
        (2, "", "  ", None, "odd label"), (2, None, "u2", None, None), (3, "A", "u", "x", "y"), (3, "a", "u", "x", "y"),
    ]
    want = [(1, "Soup", "u1", "30-minutes-or-less", None), (2, None, "u2", None, "odd label"), (3, None, "u", "x", "y")]
    for given in (rows, rows[::-1], rows * 2):
        clean = catalog.clean_catalog(spark.createDataFrame(given, RECIPE_CATALOG))
        assert_same_rows(clean.collect(), want, "catalog")
        assert_same_rows(catalog.clean_catalog(clean).collect(), want, "cleaned again")
    apart = catalog.conflicting_rows(spark.createDataFrame(rows, RECIPE_CATALOG)).collect()
    assert sorted((r.recipe_id, *r.conflicts) for r in apart) == [(1, "spicy_or_no")] * 2 + [(3, "name")] * 2


def test_list_recall_equals_a_hand_count(spark):
    split = spark.createDataFrame(
        [
            (1, 10, 5.0, False), (1, 11, 4.0, False), (1, 11, 4.0, False), (1, 12, 3.0, False), (1, 13, float("nan"), False),
            (2, 12, 5.0, False), (3, 10, 5.0, False), (4, 10, 1.0, False),
            (1, 12, 5.0, True), (2, 12, 5.0, True), (2, 11, 5.0, True), (4, 10, 5.0, True),
        ],
        "user_id int, recipe_id int, rating float, in_train boolean",
    )
    lists = spark.createDataFrame([(1, 1, 10), (1, 2, 99), (2, 1, 10), (4, 1, 10)], "user_id int, rank int, recipe_id int")
    # users 1 and 2 have both a list and a target; the two most rated recipes are 12 and then 10
    assert tuple(model.evaluate_lists(lists, split, n=2).first()) == (2, 0.25, 0.75)
    assert tuple(model.evaluate_lists(lists.limit(0), split).first()) == (0, None, None)
