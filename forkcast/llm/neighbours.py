"""Approximate nearest neighbours over learned partitions.

A bounded sample of the vectors gives a graph of nearest neighbours, which is
cut into parts of equal size with few links between them. A small network
learns which part a vector belongs to. It then files every vector under its
likeliest part and sends every query to its several likeliest ones, where
all vectors are compared exactly. How many parts a query visits is measured:
some probes are compared with every vector, and enough parts are visited to
find nearly all of their true neighbours.

Parts are compared in blocks of bounded size, so a vector that very many
rows share fills more blocks, not a larger task.

Vectors that are null, zero, of another length than most, or that hold null
or non-finite components take no part. Rows with the same id count as one
vector, the smallest in array order. With few vectors there is one part and
the result is exact. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.llm.rows import written

NEIGHBOURS = 10
#: The partitioning is learned from this many vectors, or from so many for each part if that is more.
SAMPLE_VECTORS, SAMPLE_PER_PART = 6000, 20
#: Parts grow in number with the table, up to a bound that keeps the sample small enough for one machine.
ROWS_PER_PART, MAX_PARTS = 1000, 1024
#: Vectors that are compared with all others, and the share of their neighbours that visits must find.
PROBES, TARGET_RECALL = 200, 0.96
#: Candidates, and queries, that are compared in one task at once.
BLOCK_ROWS = 4000


class Router(NamedTuple):
    """A network with one hidden layer that scores the parts."""

    hidden: np.ndarray
    output: np.ndarray

    def parts(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` likeliest parts of each vector, the likeliest first."""
        return np.argsort(-_scores(vectors, self.hidden, self.output)[1], axis=1, kind="stable")[:, :count]


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def _scores(vectors: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    inner = np.maximum(_with_one(unit) @ hidden, 0)
    return inner, _with_one(inner) @ output


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The positions of the ``k`` nearest others of each vector."""
    squares = (vectors**2).sum(axis=1)
    found = []
    for start in range(0, len(vectors), 500):
        own = slice(start, start + 500)
        distance = squares - 2 * vectors[own] @ vectors.T
        distance[np.arange(len(distance)), np.arange(start, start + len(distance))] = np.inf
        found.append(np.argpartition(distance, min(k, len(vectors) - 1) - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """A part for each node of the graph: equal sizes, few links cut.

    Parts first grow from one node along links until full. Then, for some
    rounds, nodes with more neighbours elsewhere trade places with nodes that
    gain from the opposite move.
    """
    n = len(graph)
    links: list[set[int]] = [set(row) for row in graph.tolist()]
    for node, row in enumerate(graph.tolist()):
        for other in row:
            links[other].add(node)
    part = np.full(n, -1)
    free = iter(range(n))
    for which in range(parts):
        room = n // parts + (which < n % parts)
        edge: dict[int, int] = {}
        while room:
            node = max(edge, key=edge.__getitem__) if edge else next(i for i in free if part[i] < 0)
            edge.pop(node, None)
            part[node] = which
            room -= 1
            for other in links[node]:
                if part[other] < 0:
                    edge[other] = edge.get(other, 0) + 1
    for _ in range(rounds):
        wishes: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for node in range(n):
            held = np.bincount(part[list(links[node])], minlength=parts)
            best = int(held.argmax())
            if held[best] > held[part[node]]:
                wishes.setdefault((int(part[node]), best), []).append((int(held[best] - held[part[node]]), node))
        moved = 0
        for (source, target), there in wishes.items():
            back = wishes.get((target, source), []) if source < target else []
            for (_, one), (_, other) in zip(sorted(there, reverse=True), sorted(back, reverse=True), strict=False):
                part[one], part[other] = target, source
                moved += 1
        if not moved:
            break
    return part


def train_router(vectors: np.ndarray, parts: int, steps: int = 300) -> Router:
    """Partition a sample's neighbour graph and learn it."""
    if parts < 2:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), np.zeros((2, 1)))
    graph = neighbour_graph(vectors, NEIGHBOURS)
    target = np.eye(parts)[balanced_parts(graph, parts)]
    random = np.random.default_rng(11)
    width = 2 * vectors.shape[1]
    weights = [random.normal(0, 1, (vectors.shape[1] + 1, width)), random.normal(0, 0.1, (width + 1, parts))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    unit = _with_one(vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300))
    for step in range(1, steps + 1):
        rows = random.choice(len(vectors), min(len(vectors), 1024), replace=False)
        inner, score = _scores(vectors[rows], *weights)
        share = np.exp(score - score.max(axis=1, keepdims=True))
        error = (share / share.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
        back = (error @ weights[1][:-1].T) * (inner > 0)
        for weight, moment, slope in zip(weights, moments, (unit[rows].T @ back, _with_one(inner).T @ error), strict=True):
            moment[0] = 0.9 * moment[0] + 0.1 * slope
            moment[1] = 0.99 * moment[1] + 0.01 * slope**2
            weight -= 0.02 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
    return Router(*weights)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (array of double) of the vectors that take part, each id once."""
    clean = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists("embedding", lambda x: x != 0)
    )
    once = written(clean.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    lengths = once.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return once.where(F.size("embedding") == (lengths.n if lengths else 0))


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _filed(vectors: DataFrame, router: Router, visits: int) -> DataFrame:
    """Every vector once for each of its ``visits`` likeliest parts."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = router.parts(_matrix(batch.column(1), batch.num_rows), visits)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts.tolist())], ["vec_id", "embedding", "parts"])

    found = vectors.mapInArrow(file, "vec_id long, embedding array<double>, parts array<bigint>")
    return found.select("vec_id", "embedding", F.explode("parts").alias("part"))


def _visits(candidates: DataFrame, router: Router, probes: np.ndarray, parts: int, k: int) -> int:
    """How many of its likeliest parts a query must visit to find ``TARGET_RECALL`` of its ``k`` nearest others.

    The probes are compared with all filed vectors; of each batch, a probe's
    nearest go on.
    """
    if parts < 2 or not len(probes):
        return 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, part = _matrix(batch.column(0), batch.num_rows), batch.column(1).to_numpy()
                squares = (probes**2).sum(axis=1)[:, None] + (rows**2).sum(axis=1) - 2 * probes @ rows.T
                near = np.argsort(squares, axis=1)[:, : k + 1]
                columns = np.repeat(np.arange(len(probes)), near.shape[1]), np.take_along_axis(squares, near, axis=1).ravel(), part[near].ravel()
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["probe", "square", "part"])

    found = candidates.select("embedding", "part").mapInArrow(compare, "probe long, square double, part long")
    rank = F.row_number().over(Window.partitionBy("probe").orderBy("square", "part"))
    true = found.withColumn("rank", rank).where(F.col("rank").between(2, k + 1)).select("probe", "part").collect()  # the first is itself
    order = np.argsort(router.parts(probes, parts), axis=1)
    reached = np.sort([order[row.probe, row.part] for row in true])
    return int(reached[min(len(reached) - 1, int(TARGET_RECALL * len(reached)))]) + 1 if len(reached) else 1


def _nearest_in_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if queries.num_rows and candidates.num_rows:
            ids = candidates["vec_id"].to_numpy()
            rows = _matrix(candidates["embedding"], len(ids))
            asked = _matrix(queries["embedding"], queries.num_rows)
            for query, vector in zip(queries["vec_id"].to_pylist(), asked, strict=True):
                distance = np.sqrt(((rows - vector) ** 2).sum(axis=1))
                distance[ids == query] = np.inf
                most = np.partition(distance, k - 1)[k - 1] if len(ids) > k else np.inf
                near = np.flatnonzero((distance <= most) & (distance < np.inf))
                near = near[np.lexsort((ids[near], distance[near]))[:k]]
                found += [(query, int(ids[i]), float(distance[i])) for i in near]
        columns = zip(*found, strict=True) if found else ([], [], [])
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, types, strict=True)})

    return compare


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of each query's nearest others."""
    rows = usable_vectors(vectors)
    total = rows.count()
    parts = min(MAX_PARTS, total // ROWS_PER_PART)
    wanted = max(SAMPLE_VECTORS, SAMPLE_PER_PART * parts)
    chosen = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1_000_000)) < int(1e6 * min(1, wanted / max(1, total)))
    taken = [row.embedding for row in rows.where(chosen).orderBy("vec_id").select("embedding").collect()]
    sample = np.array(taken, dtype=float).reshape(len(taken), len(taken[0]) if taken else 0)
    parts = min(parts, len(sample) // SAMPLE_PER_PART)
    router = train_router(sample, parts)
    candidates = written(_filed(rows, router, 1), "filed-vectors")
    visits = _visits(candidates, router, sample[:: max(1, len(sample) // PROBES)], parts, k)
    queries = written(_filed(rows.where(is_query), router, visits), "routed-queries")

    def blocks(filed: DataFrame) -> Column:
        sizes = {row.part: row["count"] for row in filed.groupBy("part").count().collect()}
        return F.get(F.lit([-(-sizes.get(i, 0) // BLOCK_ROWS) or 1 for i in range(max(1, parts))]), F.col("part").cast("int"))

    ours, theirs = blocks(queries), blocks(candidates)
    own_block = F.pmod(F.xxhash64("vec_id"), ours).cast("int"), F.pmod(F.xxhash64("vec_id"), theirs).cast("int")
    every = (lambda n: F.explode(F.sequence(F.lit(0), n - 1)))
    asked = queries.withColumn("q", own_block[0]).withColumn("c", every(theirs)).groupBy("part", "q", "c")
    known = candidates.withColumn("c", own_block[1]).withColumn("q", every(ours)).groupBy("part", "q", "c")
    found = asked.cogroup(known).applyInArrow(_nearest_in_block(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
