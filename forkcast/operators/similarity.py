"""Recipes that share their fans.

Counting shared fans takes every pair of recipes that one user likes, and a
very active user has many. The pairs themselves are never shuffled. Recipes
are dealt into blocks, and a block gets the likes of all users who like one
of its recipes, as lists of bounded length. There the pairs are spelled
out a few million at a time and counted, and only the best few partners of a
recipe leave the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.joins import join_checked
from forkcast.operators.stats import popular_recipes
from forkcast.sources.workspace import shared_dir
from forkcast.vocabulary import MIN_RATINGS, TOP_N

LIKED = 4
#: Likes of one user that stand in one list.
BLOCK_LIKES = 1000
#: Pairs of likes that a block of recipes has on average, at most; it bounds the counts that a task holds.
BLOCK_PAIRS = 10_000_000
#: Pairs that are spelled out at once.
SLICE_PAIRS = 2_000_000


def likes(log: DataFrame, liked: float = LIKED) -> DataFrame:
    """Each user and recipe once where a row rates the recipe ``liked`` or more (NaN is no like)."""
    rating = F.col("rating")
    fans = log.filter((rating >= liked) & ~F.isnan(rating) & F.col("user_id").isNotNull() & F.col("recipe_id").isNotNull())
    return fans.select("user_id", "recipe_id").distinct()


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
    return key[starts], np.add.reduceat(count[order], starts) if len(key) else count


def _pair_slices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Each recipe of ``own`` with each other one of ``liked`` in its row, as ``a * 2**32 + b + 2**31``."""
    own, liked = batch.column("own"), batch.column("liked")
    own_ids, liked_ids = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in (own, liked))
    lengths = liked.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), own.value_lengths().to_numpy(zero_copy_only=False))
    begin, length = (np.cumsum(lengths) - lengths)[row], lengths[row]
    ends = np.cumsum(length)
    at = 0
    while at < len(row):
        until = max(at + 1, int(np.searchsorted(ends, ends[at] - length[at] + SLICE_PAIRS, "right")))
        n = length[at:until]
        place = np.arange(n.sum()) + np.repeat(begin[at:until] - (np.cumsum(n) - n), n)
        a, b = np.repeat(own_ids[at:until], n), liked_ids[place]
        yield ((a << 32) + b + 2**31)[a != b]
        at = until


def _count_partners(best: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the pairs of one block, and returns each of its recipes with its ``best`` partners, or all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        pairs, shared, recipes, fans = none, none, none, none
        new: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = 0
        for batch in batches:
            ids, first = np.unique(np.concatenate([recipes, batch.column("liked").flatten().to_numpy()]), return_index=True)
            fans = np.concatenate([fans, batch.column("fans").flatten().to_numpy()])[first]
            recipes = ids
            for keys in _pair_slices(batch):
                new.append(np.unique(keys, return_counts=True))
                waiting += len(new[-1][0])
                if waiting > max(SLICE_PAIRS, len(pairs)):
                    pairs, shared = _summed([pairs, *(k for k, _ in new)], [shared, *(c for _, c in new)])
                    new, waiting = [], 0
        pairs, shared = _summed([pairs, *(k for k, _ in new)], [shared, *(c for _, c in new)])
        a, b = pairs >> 32, (pairs & (2**32 - 1)) - 2**31
        either = fans[np.searchsorted(recipes, a)] + fans[np.searchsorted(recipes, b)] - shared
        similarity = shared / either
        order = np.lexsort((-similarity, a))  # pairs are in order of b already
        starts = np.flatnonzero(np.diff(a, prepend=a[:1] - 1))
        rank = np.arange(len(a)) - np.repeat(starts, np.diff(starts, append=len(a))) + 1
        kept = slice(None) if best is None else rank <= best
        order, rank = order[kept], rank[kept]
        columns = [a[order].astype(np.int32), rank.astype(np.int32), b[order].astype(np.int32), shared[order], similarity[order]]
        names = ["recipe_id", "rank", "similar_recipe_id", "shared_users", "similarity"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    # the hints tell Spark to hand over a block's rows in batches
    count.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return count


def partners(liked: DataFrame, best: int | None = None, block_likes: int = BLOCK_LIKES) -> DataFrame:
    """For each recipe the ``best`` others, or all, that share a fan with it.

    ``liked`` has each ``user_id`` and ``recipe_id`` once, with the number of
    the recipe's ``fans``. Ranked by similarity, then smaller id.
    """
    spark = liked.sparkSession
    sizes = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("likes")).filter("likes > 1")
    pairs = sizes.agg(F.sum(F.col("likes").cast("double") * F.col("likes"))).first()[0] or 0
    blocks = max(2 * spark.sparkContext.defaultParallelism, int(pairs // BLOCK_PAIRS) + 1)
    sized = liked.join(sizes, "user_id")
    own = sized.groupBy("user_id", F.pmod(F.xxhash64("recipe_id"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.collect_list("recipe_id").alias("own")
    )
    part = F.pmod(F.hash("recipe_id"), F.ceil(F.col("likes") / block_likes)).alias("part")
    lists = sized.groupBy("user_id", part).agg(F.sort_array(F.collect_list(F.struct("fans", "recipe_id"))).alias("all"))
    # in order of their fans, equal numbers stand together and take next to no room in a shuffle
    lists = lists.select("user_id", F.col("all.recipe_id").alias("liked"), F.col("all.fans").alias("fans"))
    placed = own.join(lists, "user_id").select("block", "own", "liked", "fans")
    return placed.groupBy("block").applyInArrow(
        _count_partners(best),
        "recipe_id int, rank int, similar_recipe_id int, shared_users long, similarity double",
    )


def with_fans(liked: DataFrame) -> DataFrame:
    """``liked`` with the number of each recipe's ``fans``."""
    return join_checked(liked, liked.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("fans")), "recipe_id")


def shared_fans(fans: DataFrame, block_likes: int = BLOCK_LIKES) -> DataFrame:
    """For each two recipes with a fan in common, once: ``a`` < ``b`` and ``shared_users``.

    ``fans`` has each ``user_id`` and ``recipe_id`` once.
    """
    found = partners(with_fans(fans), None, block_likes).filter("recipe_id < similar_recipe_id")
    return found.select(F.col("recipe_id").alias("a"), F.col("similar_recipe_id").alias("b"), "shared_users")


def similar_recipes(log: DataFrame, n: int = TOP_N, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """For each popular recipe, the ``n`` popular recipes that share most of its fans.

    ``similarity`` is the number of users who like both recipes divided by
    those who like at least one. Ranked by similarity, then smaller id; a
    recipe that shares no fan has no rows.
    """
    shared_dir(log.sparkSession)
    liked = likes(log).checkpoint()
    popular = popular_recipes(log, min_ratings).select("recipe_id")
    fans = liked.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("fans"))
    return partners(join_checked(liked, popular.join(fans, "recipe_id"), "recipe_id").checkpoint(), n)


# Reference SQL (DuckDB dialect) over the view rating_log.
SIMILAR_RECIPES_SQL = """
WITH popular AS (SELECT recipe_id FROM rating_log GROUP BY recipe_id HAVING count(rating) >= 5),
liked AS (SELECT DISTINCT user_id, recipe_id FROM rating_log
          WHERE rating >= 4 AND NOT isnan(rating) AND recipe_id IN (FROM popular)),
fans AS (SELECT recipe_id, count(*) AS fans FROM liked GROUP BY recipe_id),
pairs AS (SELECT a.recipe_id, b.recipe_id AS similar_recipe_id, count(*) AS shared_users
          FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.recipe_id <> b.recipe_id GROUP BY ALL),
scored AS (SELECT p.*, shared_users / (x.fans + y.fans - shared_users) AS similarity
           FROM pairs p JOIN fans x ON p.recipe_id = x.recipe_id JOIN fans y ON similar_recipe_id = y.recipe_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY recipe_id ORDER BY similarity DESC, similar_recipe_id) AS rank
           FROM scored)
SELECT recipe_id, rank, similar_recipe_id, shared_users, similarity FROM ranked WHERE rank <= 20
"""
