"""Hard negatives for contrastive training, found exactly through packed R-trees.

For an anchor, positives are the rows of its label with the largest inner products.
Negatives are rows of other labels that score somewhat below a positive: near enough
to teach something, not so near that they may be unlabelled positives.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import prepare_python, saved

LEAF = 512
FAN = 16
CELL_ROWS = 100_000
BLOCK_QUERIES = 100_000


def packed_leaves(vectors: np.ndarray, rows: np.ndarray, side: int = 0) -> list[np.ndarray]:
    """Sort-tile-recursive packing: sort by one coordinate, cut in even slabs, go on with the next."""
    pages = math.ceil(len(rows) / LEAF)
    if pages == 1:
        return [rows]
    slabs = math.ceil(pages ** (1 / (vectors.shape[1] - side)))
    size = LEAF * math.ceil(pages / slabs)
    rows = rows[np.argsort(vectors[rows, side], kind="stable")]
    return [leaf for i in range(0, len(rows), size) for leaf in packed_leaves(vectors, rows[i:i + size], side + 1)]


class RTree:
    """Minimum bounding boxes over packed leaves; level 0 has the boxes of the leaves."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        leaves = packed_leaves(vectors, np.arange(len(vectors)))
        self.leaves = [(vectors[rows], ids[rows]) for rows in leaves]
        self.levels = [(np.array([v.min(axis=0) for v, _ in self.leaves]), np.array([v.max(axis=0) for v, _ in self.leaves]))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FAN)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def scores(self, level: int, boxes: slice, vector: np.ndarray) -> tuple[list, list]:
        """Smallest and largest inner products that each box allows, summed over the coordinates."""
        low, high = (x[boxes] for x in self.levels[level])
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        return (low @ up + high @ down).tolist(), (high @ up + low @ down).tolist()


def best_in_windows(trees: list[RTree], vector: np.ndarray, windows: list[tuple[float, float]],
                    count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the ``count`` largest in it and their ids, ties to the smaller id.

    Boxes wait in a queue, the one that allows the largest score first.  A box
    is left out once each window lies outside its scores or already holds
    ``count`` larger ones.
    """
    least, most = (np.array(x, dtype=float) for x in zip(*windows))
    found = [(np.zeros(0), np.zeros(0, np.int64))] * len(windows)
    queue: list[tuple[float, int, int, int]] = []

    def offer(tree: int, level: int, boxes: slice) -> None:
        for i, (low, high) in enumerate(zip(*trees[tree].scores(level, boxes, vector)), boxes.start):
            if ((high >= least) & (low <= most)).any():
                heapq.heappush(queue, (-high, tree, level, i))

    for tree, own in enumerate(trees):
        offer(tree, len(own.levels) - 1, slice(0, 1))
    while queue:
        high, tree, level, i = heapq.heappop(queue)
        if -high < least.min():
            break
        if level:
            offer(tree, level - 1, slice(i * FAN, (i + 1) * FAN))
            continue
        vectors, ids = trees[tree].leaves[i]
        scores = vectors @ vector
        inside = (scores >= least[:, None]) & (scores <= most[:, None])
        for window in np.flatnonzero(inside.any(axis=1)):
            new, held = np.append(found[window][0], scores[inside[window]]), np.append(found[window][1], ids[inside[window]])
            order = np.lexsort([held, -new])[:count]
            found[window] = new[order], held[order]
            if len(order) == count:
                least[window] = new[order[-1]]
    return found


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(size, -1)


def _search(count: int, same_label: bool, shares: tuple[int, int]):
    """Search one cell for one block of queries.

    With ``same_label`` there is one window for all scores, else one for each
    score in ``wanted``, from the smaller to the larger percentage of it.
    """
    def run(key: tuple, held: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query": [], "wanted": [], "point": [], "score": []}
        if len(held) and len(asked):
            vectors, targets = _matrix(held["vector"], len(held)), _matrix(asked["target"], len(asked))
            largest = int(np.abs(vectors.astype(np.int64)).max()) * int(np.abs(targets.astype(np.int64)).max())
            # Doubles hold whole numbers up to 2^53; beyond them, use Python's own.
            kind = np.float64 if largest * vectors.shape[1] < 1 << 53 else object
            vectors, targets = vectors.astype(kind), targets.astype(kind)
            labels, ids = held["label"].to_numpy(), held["point"].to_numpy()
            trees = {x: RTree(vectors[labels == x], ids[labels == x]) for x in np.unique(labels).tolist()}
            for query, label, wanted, target in zip(*(asked[c].to_pylist() for c in ("query", "own", "wanted")), targets):
                near = [t for x, t in trees.items() if (x == label) == same_label]
                windows = [(-math.inf, math.inf)] if same_label else [
                    (-(-shares[0] * w // 100), shares[1] * w // 100) for w in wanted]
                for w, (scores, points) in zip(wanted, best_in_windows(near, target, windows, count)):
                    out["query"] += [query] * len(points)
                    out["wanted"] += [w] * len(points)
                    out["point"] += points.tolist()
                    out["score"] += [int(x) for x in scores]
        return pa.table(out, schema=pa.schema([(c, pa.int64()) for c in out]))

    return run


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   shares: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor's best positives, the best rows of other labels within a window below them.

    ``vectors`` has vec_id, label and embedding; ``anchors`` has the vec_id of
    some of them.  Components become floor(``scale`` * x), so that scores are
    exact whole numbers.  Positives are the ``positives`` rows of the same
    label, but for the anchor, with the largest scores; negatives are the
    ``negatives`` largest among those from ``shares[0]`` to ``shares[1]``
    percent of the positive's score.  Ties go to the smaller vec_id.

    Rows with a null id or label, or with a vector that is null, empty, of
    another length than most or holds a null, NaN or infinite component, take
    no part.  Repeated rows count once; otherwise a vec_id has one row.
    Components beyond 32 bits are an error.  Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score; pairs without
    negatives have no row.

    Equal vectors of a label are searched once, with the smallest ids that an
    answer can hold.  Every vector lies in one cell of at most about
    ``CELL_ROWS``, and every cell is searched for blocks of queries.
    """
    spark = vectors.sparkSession
    prepare_python(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")))
    usable = (vectors.where("vec_id is not null and label is not null")
                     .select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"))
                     .where("size(vector) > 0"))
    width = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    usable = usable.where(F.size("vector") == width["n"]).distinct()
    first = F.row_number().over(Window.partitionBy("label", "vector").orderBy("vec_id"))
    points = saved(usable.withColumn("_n", first).where(F.col("_n") <= max(positives + 1, negatives))
                         .groupBy("label", "vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                         .withColumn("point", F.col("ids")[0]), "points")
    total = points.count()
    cells = max(math.ceil(total / CELL_ROWS), min(spark.sparkContext.defaultParallelism, math.ceil(total / LEAF)))
    near = [F.try_element_at("vector", F.lit(i)) for i in (1, 2, 3)]
    placed = saved(points.repartitionByRange(cells, "label", *near, "point")
                         .select("point", "label", "vector", F.spark_partition_id().alias("cell")), "cells")
    wanted = saved(anchors.select(F.col("vec_id").alias("anchor_id")).distinct()
                          .join(usable.withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
                          .join(points, ["label", "vector"]).select("anchor_id", F.col("point").alias("query")), "anchors")
    blocks = math.ceil(max(1, wanted.select("query").distinct().count()) / BLOCK_QUERIES)
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")
    asked = placed.join(wanted.select(F.col("query").alias("point")).distinct(), "point", "left_semi").select(
        F.col("point").alias("query"), F.col("label").alias("own"), F.col("vector").alias("target"))
    held = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(questions: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The best ``count`` rows for each query and wanted score, as an array of structs."""
        found = (held.groupBy("cell", "part").cogroup(questions.withColumn("block", block).groupBy("place", "block"))
                     .applyInArrow(_search(count, same_label, shares), "query long, wanted long, point long, score long"))
        rows = found.join(points.select("point", "ids"), "point").select(
            "query", "wanted", "score", F.explode("ids").alias("vec_id"))
        rank = F.row_number().over(Window.partitionBy("query", "wanted").orderBy(F.desc("score"), "vec_id"))
        best = rows.withColumn("rank", rank).where(F.col("rank") <= count)
        return best.groupBy("query", "wanted").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best"))

    homes = placed.select(F.col("label").alias("own"), F.col("cell").alias("place")).distinct()
    own = saved(search(asked.join(homes, "own").withColumn("wanted", F.array(F.lit(0).cast("long"))),
                       positives + 1, True).select("query", "best"), "positives")
    scores = own.select("query", F.array_distinct("best.score").alias("wanted"))
    others = search(asked.join(scores, "query").withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))),
                    negatives, False)
    pairs = wanted.join(own, "query").select("anchor_id", "query", F.explode(F.slice(
        F.filter("best", lambda x: x["vec_id"] != F.col("anchor_id")), 1, positives)).alias("positive"))
    pairs = pairs.select("anchor_id", "query", F.col("positive.vec_id").alias("positive_id"),
                         F.col("positive.score").alias("wanted"))
    return (pairs.join(others, ["query", "wanted"])
                 .select("anchor_id", "positive_id", F.col("wanted").alias("positive_score"), F.explode("best").alias("negative"))
                 .select("anchor_id", "positive_id", "negative.rank", F.col("negative.vec_id").alias("negative_id"),
                         "positive_score", F.col("negative.score").alias("negative_score")))
