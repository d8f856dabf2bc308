"""Readers for the Parquet tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forkcast.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan Parquet at ``path`` with a declared schema (no footer-based inference)."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one of the known tables of ``data_dir`` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ratings export, all text."""
    return read_table(spark, data_dir, "raw_ratings")


def rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rating log."""
    return read_table(spark, data_dir, "rating_log")


def recipe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recipe catalog."""
    return read_table(spark, data_dir, "recipe_catalog")


def starter_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The onboarding picks per cuisine."""
    return read_table(spark, data_dir, "starter_recipes")


def user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The questionnaire answers."""
    return read_table(spark, data_dir, "user_requests")


def submitted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The submitted-ratings feed as delivered."""
    return read_table(spark, data_dir, "submitted_ratings")
