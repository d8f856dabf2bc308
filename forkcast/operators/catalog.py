"""One row for each recipe of the catalog, whatever its rows disagree on.

A column takes the one value that a recipe's rows agree on, so the result
doesn't depend on their order, and cleaning it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.sources.schemas import RECIPE_CATALOG

TEXTS = ("name", "recipe_url", "time_to_cook", "spicy_or_no")
LABELS = ("time_to_cook", "spicy_or_no")


def uniform_texts(catalog: DataFrame) -> DataFrame:
    """Catalog rows without surrounding spaces or empty texts, and with lower-case labels."""

    def uniform(name: str):
        text = F.trim(F.lower(name) if name in LABELS else F.col(name))
        return F.when(text != "", text).alias(name)

    return catalog.select("recipe_id", *map(uniform, TEXTS))


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """One row for each recipe: each text is the value all its non-NULL values share, or NULL."""
    merged = uniform_texts(catalog).groupBy("recipe_id")
    return merged.agg(*[F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in TEXTS]).select(*RECIPE_CATALOG.names)


def conflicting_rows(catalog: DataFrame) -> DataFrame:
    """The distinct uniform rows of recipes with two values for one text, and the names of those ``conflicts``."""
    rows = uniform_texts(catalog).distinct()
    differing = F.array_compact(F.array(*[F.when(F.min(c) != F.max(c), F.lit(c)) for c in TEXTS])).alias("conflicts")
    split = rows.groupBy("recipe_id").agg(differing).filter(F.size("conflicts") > 0)
    return rows.join(split, "recipe_id")


# Reference SQL (DuckDB dialect) over the view recipe_catalog.
CLEAN_CATALOG_SQL = """
WITH uniform AS (
  SELECT recipe_id, nullif(trim(name, ' '), '') AS name, nullif(trim(recipe_url, ' '), '') AS recipe_url,
         nullif(trim(lower(time_to_cook), ' '), '') AS time_to_cook, nullif(trim(lower(spicy_or_no), ' '), '') AS spicy_or_no
  FROM recipe_catalog)
SELECT recipe_id,
  CASE WHEN count(DISTINCT name) = 1 THEN min(name) END AS name,
  CASE WHEN count(DISTINCT recipe_url) = 1 THEN min(recipe_url) END AS recipe_url,
  CASE WHEN count(DISTINCT time_to_cook) = 1 THEN min(time_to_cook) END AS time_to_cook,
  CASE WHEN count(DISTINCT spicy_or_no) = 1 THEN min(spicy_or_no) END AS spicy_or_no
FROM uniform GROUP BY recipe_id
"""
