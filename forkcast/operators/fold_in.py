"""Factors for users the model never saw, from their ratings and the recipes' factors.

With the recipes' factors ``v`` fixed, a user's own factors ``u`` are the
non-negative numbers that minimise the sum over the user's ``n`` ratings of
``(rating - u.v)^2``, plus the penalty ``reg * n * |u|^2``. That problem depends
on the ratings only through a few sums, which add up across rows, files and
micro-batches, so no task ever gathers a user's ratings. Nothing is
retrained, and one user's factors don't depend on another's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from forkcast.operators.joins import join_checked
from forkcast.operators.model import AlsParams, RatingModel

PENALTY = AlsParams().reg_param
MAX_SWEEPS = 10_000
#: Users and recipes whose scores are held at once.
BLOCK_USERS, BLOCK_RECIPES = 1024, 8192


def save_recipe_factors(model: RatingModel, path: str) -> None:
    """Write the recipes' factors of a fitted model as a table of ``(recipe_id, features)``."""
    model.itemFactors.select(F.col("id").alias("recipe_id"), "features").write.parquet(path)


def load_recipe_factors(spark: SparkSession, path: str) -> DataFrame:
    """The factors that ``save_recipe_factors`` wrote."""
    return spark.read.schema("recipe_id int, features array<float>").parquet(path)


def sum_columns(rank: int) -> list[str]:
    """Names of the sums for ``rank`` factors: the ratings' number, products of factors, factors times ratings."""
    return ["n", *(f"v{i}v{j}" for i in range(rank) for j in range(i, rank)), *(f"v{i}r" for i in range(rank))]


def rating_sums(ratings: DataFrame, factors: DataFrame, rank: int, by: str) -> DataFrame:
    """The sums of each ``by`` over its ratings; those without factors or a finite number are left out."""
    rating = F.col("rating").cast("double")
    finite = F.col("rating").isNotNull() & ~F.isnan("rating") & (F.abs("rating") < float("inf"))
    rated = join_checked(ratings.filter(finite & F.col(by).isNotNull()).select(by, "recipe_id", "rating"), factors, "recipe_id")
    v = [F.col("features")[i].cast("double") for i in range(rank)]
    terms = [F.lit(1.0), *(v[i] * v[j] for i in range(rank) for j in range(i, rank)), *(v[i] * rating for i in range(rank))]
    return rated.groupBy(by).agg(*[F.sum(term).alias(name) for term, name in zip(terms, sum_columns(rank), strict=True)])


def add_sums(parts: DataFrame, rank: int, by: str) -> DataFrame:
    """Sums that share a ``by``, added up."""
    return parts.groupBy(by).agg(*[F.sum(name).alias(name) for name in sum_columns(rank)])


def nonnegative_solutions(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each row the ``u >= 0`` that minimises ``u.gram.u / 2 - target.u``, by coordinate descent.

    ``gram`` holds a positive definite matrix for each row; a penalty above
    zero makes it one, and then the minimum is unique.
    """
    u = np.zeros_like(target)
    for _ in range(MAX_SWEEPS):
        before = u.copy()
        for i in range(target.shape[1]):
            slope = np.einsum("nj,nj->n", gram[:, i], u) - target[:, i]
            u[:, i] = np.maximum(0.0, u[:, i] - slope / gram[:, i, i])
        if np.abs(u - before).max(initial=0.0) <= 1e-10 * max(1.0, np.abs(u).max(initial=0.0)):
            break
    return u


def solve_factors(sums: DataFrame, rank: int, by: str, penalty: float = PENALTY) -> DataFrame:
    """``by`` and ``features`` of every row of sums with at least one rating."""
    upper = np.triu_indices(rank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]])
            gram = np.zeros((len(values), rank, rank))
            gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = values[:, 1:-rank]
            gram[:, range(rank), range(rank)] += penalty * values[:, :1]
            solved = nonnegative_solutions(gram, values[:, -rank:]).astype(np.float32)
            features = pa.array(list(solved), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), features], [by, "features"])

    schema = StructType([sums.schema[by]]).add("features", ArrayType(FloatType()))
    return sums.filter("n >= 1").select(by, *sum_columns(rank)).mapInArrow(run, schema)


def best_recipes(users: DataFrame, factors: DataFrame, k: int, by: str) -> DataFrame:
    """The ``k`` recipes with the highest ``u.v`` for each ``by``: ``rank``, ``recipe_id`` and ``rating``.

    Users and recipes are scored block against block; of each block only a
    user's best ``k`` go on. Ties go to the smaller recipe id.
    """
    user_blocks, recipe_blocks = (
        max(1, -(-df.count() // size)) for df, size in ((users, BLOCK_USERS), (factors, BLOCK_RECIPES))
    )

    def spread(blocks: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias(name)

    asking = users.select(by, "features", F.pmod(F.xxhash64(by), F.lit(user_blocks)).cast("int").alias("u"), spread(recipe_blocks, "v"))
    offered = factors.select(
        "recipe_id", "features", F.pmod(F.xxhash64("recipe_id"), F.lit(recipe_blocks)).cast("int").alias("v"), spread(user_blocks, "u")
    )

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(table.num_rows, -1).astype(np.float64)

    def score(asked: pa.Table, items: pa.Table) -> pa.Table:
        found = {by: [], "recipe_id": [], "rating": []}
        if asked.num_rows and items.num_rows:
            items = items.sort_by("recipe_id")
            recipes, offers = items["recipe_id"].to_numpy(), matrix(items).T
            for start in range(0, asked.num_rows, BLOCK_USERS):
                part = asked.slice(start, BLOCK_USERS)
                scores = (matrix(part) @ offers).astype(np.float32)
                order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found[by].append(np.repeat(part[by].to_numpy(), order.shape[1]))
                found["recipe_id"].append(recipes[order].ravel())
                found["rating"].append(np.take_along_axis(scores, order, axis=1).ravel())
        kinds = {by: asked.schema.field(by).type, "recipe_id": pa.int32(), "rating": pa.float32()}
        return pa.table({c: pa.array(np.concatenate(v) if v else [], kinds[c]) for c, v in found.items()})

    kind = users.schema[by].dataType.simpleString()
    candidates = asking.groupBy("u", "v").cogroup(offered.groupBy("u", "v")).applyInArrow(score, f"{by} {kind}, recipe_id int, rating float")
    order = Window.partitionBy(by).orderBy(F.desc("rating"), F.asc("recipe_id"))
    return candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
