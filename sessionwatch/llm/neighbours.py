"""Approximate nearest neighbours in a low-dimensional random projection.

A Gaussian projection is 2-stable: a squared distance after it, over the one
before, follows a chi-square law.  Projected neighbours are visited nearest
first through kd-trees and verified on the full vectors, until that law says
that an unseen vector is hardly nearer than those found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import prepare_python, saved

DIMENSIONS = 8
LEAF = 64


def chi_square_share(x: float, freedom: int) -> float:
    """Chance that a chi-square variable of an even number of degrees is at most ``x``."""
    half = x / 2
    return 1 - math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(freedom // 2))


def chi_square_point(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, freedom) < share else (low, middle)
    return high


class KdTree:
    """A full binary tree of median splits, each across the widest side; nodes in heap order."""

    def __init__(self, points: np.ndarray, depth: int):
        self.sides, self.values = np.zeros((1 << depth) - 1, np.int64), np.zeros((1 << depth) - 1)
        self.depth = depth
        parts = {0: np.arange(len(points))}
        for node in range((1 << depth) - 1):
            own = parts.pop(node)
            if len(own):
                held = points[own]
                self.sides[node] = side = int(np.ptp(held, axis=0).argmax())
                self.values[node] = np.median(held[:, side])
            right = points[own, self.sides[node]] > self.values[node]
            parts[2 * node + 1], parts[2 * node + 2] = own[~right], own[right]

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            right = points[np.arange(len(points)), self.sides[node]] > self.values[node]
            node = 2 * node + 1 + right
        return node - len(self.sides)

    def boxes(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper corners of the leaves, open at the outside."""
        low = np.full((2 * len(self.sides) + 1, dimensions), -np.inf)
        high = -low
        for node, (side, value) in enumerate(zip(self.sides, self.values)):
            for child in (2 * node + 1, 2 * node + 2):
                low[child], high[child] = low[node], high[node]
            high[2 * node + 1, side] = low[2 * node + 2, side] = value
        return low[len(self.sides):], high[len(self.sides):]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _projected(vectors: np.ndarray, size: int = DIMENSIONS) -> np.ndarray:
    """Unit vectors times a fixed Gaussian matrix; distances between them order as cosines do."""
    normal = np.random.default_rng(17).standard_normal((vectors.shape[1], size))
    return vectors / np.linalg.norm(vectors, axis=1)[:, None] @ normal


def _gap(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)


def _search_cell(count: int, limit: float):
    """Nearest vectors of a cell for its queries, visiting kd-tree leaves by projected distance."""
    def run(key: tuple, held: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query": [], "point": [], "score": []}
        if len(held) and len(asked):
            vectors, queries = _matrix(held["vector"]), _matrix(asked["target"])
            norms, points, places = np.linalg.norm(vectors, axis=1), _projected(vectors), _projected(queries)
            tree = KdTree(points, max(0, math.ceil(math.log2(len(points) / LEAF))))
            leaf = tree.leaf(points)
            order = np.argsort(leaf, kind="stable")
            vectors, norms, points, ids = vectors[order], norms[order], points[order], held["point"].to_numpy()[order]
            starts = np.flatnonzero(np.diff(leaf[order], prepend=-1))
            ends = np.append(starts[1:], len(order))
            low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
            for query, vector, place, bound in zip(asked["query"].to_pylist(), queries, places, asked["reach"].to_pylist()):
                gaps = _gap(place, low, high)
                near = np.argsort(gaps, kind="stable")
                size = np.sqrt((vector * vector).sum())
                scores, found, at, step = np.zeros(0), np.zeros(0, np.int64), 0, 4
                while at < len(near) and gaps[near[at]] <= limit * bound + 1e-9:
                    rows = np.concatenate([np.arange(starts[i], ends[i]) for i in near[at:at + step]])
                    # Row sums, not a matrix product, so that equal vectors get equal scores.
                    scores = np.append(scores, (vectors[rows] * vector).sum(axis=1) / (norms[rows] * size))
                    found = np.append(found, ids[rows])
                    best = np.lexsort([found, -scores])[:count]
                    scores, found = scores[best], found[best]
                    if len(found) == count:
                        bound = min(bound, max(0.0, 2 - 2 * scores[-1]))
                    at, step = at + step, step * 2
                out["query"] += [query] * len(found)
                out["point"] += found.tolist()
                out["score"] += scores.tolist()
        return pa.table(out, schema=pa.schema([("query", pa.int64()), ("point", pa.int64()), ("score", pa.float64())]))

    return run


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, sureness: float = 0.95,
            cell_rows: int = 50_000, most_sample: int = 50_000) -> DataFrame:
    """The ``count`` vectors with the largest cosine to each query, out of all but itself.

    ``vectors`` has vec_id and embedding; ``queries`` has the vec_id of some of
    them.  An upper kd-tree, fitted on at most ``most_sample`` vectors, cuts
    all of them into cells of about ``cell_rows``.  A query first searches its
    own cell, then every cell that the stopping test doesn't rule out at the
    distance found.  A true neighbour is missed with a chance of at most
    1 - ``sureness``.

    Equal vectors are searched once: of each, the ``count`` + 1 smallest ids
    can be in an answer.  Vectors that are null, empty, zero, of another length
    than most, or hold a null, NaN or infinite component take no part, neither
    as query nor as candidate.  Returns query_id, rank (from 1), vec_id and
    score, ties to the smaller vec_id; fewer rows where there are fewer
    candidates.  A repeated row counts once.
    """
    spark = vectors.sparkSession
    prepare_python(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where("vec_id is not null").select("vec_id", F.col("embedding").alias("vector"))
                     .where(finite & F.exists("vector", lambda x: x != 0)))
    width = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == width["n"]).distinct()
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = saved(usable.withColumn("_n", first).where(F.col("_n") <= count + 1)
                         .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                         .withColumn("point", F.col("ids")[0]), "points")
    total = points.count()
    sample = points.orderBy(F.xxhash64("point")).limit(most_sample).select("vector").toArrow()
    tree = KdTree(_projected(_matrix(sample["vector"])), min(12, max(0, math.ceil(math.log2(total / cell_rows)))))
    limit = chi_square_point(sureness, DIMENSIONS)

    def own_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = tree.leaf(_projected(_matrix(batch["vector"]))) if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], names=[*batch.schema.names, "cell"])

    def other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = tree.boxes(DIMENSIONS)
        for batch in batches:
            if not len(batch):
                continue
            places, bounds = _projected(_matrix(batch["vector"])), batch["bound"].to_numpy()
            hits = [np.flatnonzero(_gap(p, low, high) <= limit * b + 1e-9) for p, b in zip(places, bounds)]
            rows = np.repeat(np.arange(len(batch)), [len(x) for x in hits])
            cells = np.concatenate(hits)
            away = cells != batch["cell"].to_numpy()[rows]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n].take(pa.array(rows[away])) for n in ("point", "vector", "bound")), pa.array(cells[away])],
                names=["point", "vector", "bound", "cell"])

    kind = points.schema["vector"].dataType.simpleString()
    placed = saved(points.select("point", "vector").mapInArrow(own_cell, f"point long, vector {kind}, cell long"), "cells")
    wanted = saved(queries.select(F.col("vec_id").alias("query_id")).distinct()
                          .join(usable.withColumnRenamed("vec_id", "query_id"), "query_id")
                          .join(points.select("vector", "point"), "vector").select("query_id", "point"), "queries")
    asked = placed.join(wanted.select("point").distinct(), "point", "left_semi")

    def search(questions: DataFrame) -> DataFrame:
        questions = questions.select(F.col("point").alias("query"), F.col("vector").alias("target"),
                                     F.col("bound").alias("reach"), F.col("cell").alias("place"))
        return (placed.groupBy("cell").cogroup(questions.groupBy("place"))
                      .applyInArrow(_search_cell(count + 1, limit), "query long, point long, score double"))

    found = saved(search(asked.withColumn("bound", F.lit(4.0))), "found")
    # With too few vectors in the cell, the bound is the largest distance there is.
    bounds = found.groupBy(F.col("query").alias("point")).agg(
        F.when(F.count(F.lit(1)) > count, F.greatest(F.lit(0.0), 2 - 2 * F.min("score"))).otherwise(4.0).alias("bound"))
    more = asked.join(bounds, "point").select("point", "vector", "bound", "cell").mapInArrow(
        other_cells, f"point long, vector {kind}, bound double, cell long")
    if tree.depth:
        found = found.unionByName(search(more))
    near = (wanted.withColumnRenamed("point", "query").join(found, "query")
                  .join(points.select("point", "ids"), "point")
                  .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (near.withColumn("rank", rank).where(F.col("rank") <= count)
                .select("query_id", "rank", "vec_id", "score"))
