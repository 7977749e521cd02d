"""Approximate nearest vectors by inner product, from a hierarchical k-means tree.

Vectors are filed under the leaves of a tree whose nodes were split by k-means.
A query walks the tree best bin first: a priority queue holds the branches not
yet taken, and the nearest is opened next.  How many leaves a query opens is
calibrated: it is doubled until sampled queries find the wished share of their
true neighbours, and a query whose leaves hold too few vectors opens more.
Queries and vectors then meet in Spark, leaf by leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from broadsheet.session import Scratch

#: Vectors that the tree is fitted on, and queries that calibrate it, at most.
SAMPLE, TRIALS = 20_000, 200
BRANCHES, LEAF_SHARE = 8, 1 / 64
#: Vectors of one leaf that a task scores together.
BLOCK = 4_096
RECALL = 0.97


class KMeansTree:
    """A tree of centres; ``leaves`` numbers the nodes without children."""

    def __init__(self, vectors: np.ndarray, leaf_size: int, seed: int = 0) -> None:
        self.children: dict[int, list[int]] = {}
        self.centres: list[np.ndarray] = [vectors.mean(axis=0)]
        rng = np.random.default_rng(seed)
        waiting = [(0, vectors)]
        while waiting:
            node, own = waiting.pop()
            if len(own) <= leaf_size:
                continue
            centres = own[rng.choice(len(own), min(BRANCHES, len(own)), replace=False)]
            for _ in range(10):
                near = self._nearest(own, centres)
                centres = np.array([own[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(len(centres))])
            near = self._nearest(own, centres)
            used = np.unique(near)
            if len(used) < 2:
                continue
            self.children[node] = []
            for i in used:
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), own[near == i]))
                self.centres.append(centres[i])
        self.table = np.array(self.centres)
        self.leaf_count = len(self.centres) - len(self.children)

    @staticmethod
    def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres * centres).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector is filed under."""
        at = np.zeros(len(vectors), int)
        moving = [0] if self.children else []
        while moving:
            node = moving.pop()
            rows = np.flatnonzero(at == node)
            own = self.children[node]
            if len(rows):
                at[rows] = np.array(own)[self._nearest(vectors[rows], self.table[own])]
            moving += [child for child in own if child in self.children]
        return at

    def best_bins(self, query: np.ndarray, count: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``count`` leaves that a best-bin-first walk reaches, by inner product with the centres.

        With the ``sizes`` of the leaves, it goes on until they hold ``least`` vectors.
        """
        products = -(self.table @ query)
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < count or held < least):
            _, node = heapq.heappop(queue)
            while node in self.children:
                own = sorted((products[child], child) for child in self.children[node])
                for branch in own[1:]:
                    heapq.heappush(queue, branch)
                node = own[0][1]
            found.append(node)
            held += sizes.get(node, 0) if sizes else 0
        return found


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``.  ``score`` is the inner
    product in double precision; nearest come first, ties go to the smaller
    ``vec_id``, and a query never finds its own id.  Vectors that are null,
    zero or of another length than most, or that hold null or non-finite
    components, take no part; nor do rows without an id.  A leaf is scored in
    blocks of bounded size, so a vector with many copies fills no single task.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark, "neighbours")
    usable = F.expr("vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    clean = lambda rows: rows.filter(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors, asked = clean(embeddings), clean(queries)
    schema = "query_id long, rank int, vec_id long, score double"
    width = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], schema)
    vectors, asked = (rows.filter(F.size("embedding") == width.width) for rows in (vectors, asked))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    matrix = _matrix(sample["embedding"])
    tree = KMeansTree(matrix, max(k, int(len(matrix) * LEAF_SHARE)))

    # widen the walk until sampled queries find enough of their true neighbours
    filed, trials = tree.leaves(matrix), matrix[:TRIALS]
    products = trials @ matrix.T
    np.fill_diagonal(products, -np.inf)
    true = np.argsort(-products, axis=1)[:, : min(k, len(matrix) - 1)]
    visits = 1
    while visits < tree.leaf_count:
        hits = [np.isin(filed[own], tree.best_bins(query, visits)).mean() if len(own) else 1.0 for query, own in zip(trials, true, strict=True)]
        if np.mean(hits) >= recall:
            break
        visits = min(tree.leaf_count, 2 * visits)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaves(_matrix(batch["embedding"])))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=[tree.best_bins(query, visits, sizes, least) for query in _matrix(batch["embedding"])]).explode("leaf").astype({"leaf": "int64"})

    filed_schema = "vec_id long, embedding array<double>, leaf long"
    leaves = scratch.store(vectors.mapInPandas(file, filed_schema))
    # a query's own rows don't count, so a walk needs room for them besides k others
    sizes = {row.leaf: row.n for row in leaves.groupBy("leaf").agg(F.count("*").alias("n")).collect()}
    least = k + (leaves.groupBy("vec_id").count().agg(F.max("count")).first()[0] or 0)
    blocks = leaves.groupBy("leaf").agg((F.ceil(F.count("*") / BLOCK)).cast("int").alias("blocks"))
    placed = leaves.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).drop("blocks")
    visiting = asked.mapInPandas(walk, filed_schema).join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def score(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("vec_id", kind="stable")
        own, numbers = _matrix(held["embedding"]), held["vec_id"].to_numpy()
        parts = []
        for query_id, query in zip(asking["vec_id"], _matrix(asking["embedding"]), strict=True):
            products = np.where(numbers == query_id, -np.inf, own @ query)
            best = np.argsort(-products, kind="stable")[:k]
            best = best[products[best] > -np.inf]
            parts.append(pd.DataFrame({"query_id": query_id, "vec_id": numbers[best], "score": products[best]}))
        return pd.concat(parts)

    found = visiting.groupBy("leaf", "block").cogroup(placed.groupBy("leaf", "block")).applyInPandas(score, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
