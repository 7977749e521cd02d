"""Similar documents by Jensen-Shannon divergence of topic weights.

Exact k-nearest search in blocks.  Queries and corpus are dealt into blocks of
bounded size, and every pair of blocks is one task's work, so memory is bounded
and the number of tasks grows with the work.

Within a task a matrix product gives the squared Hellinger distance ``h`` of
all pairs.  The divergence is never more than ``h`` nor less than ``ln 2`` times
``h``, so only the few documents that can be among the nearest by these bounds
get their divergence computed.  Each task returns its ``k`` nearest per query,
and the best of them are kept.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from broadsheet.functions.columns import argmax, divergence
from broadsheet.session import materialize

_LN2 = math.log(2.0)

#: Weights in one block of documents: 32 MB.
BLOCK_WEIGHTS = 4_000_000

#: Smaller blocks than this many documents aren't worth a task of their own.
LEAST_BLOCK = 2_000

# More than the error of a squared distance in single precision.
_SLACK = 4e-6


def corner_distances(theta: F.Column) -> F.Column:
    """sqrt(JS(theta, e_t)) for every topic t, in closed form."""
    total = F.aggregate(theta, F.lit(0.0), lambda acc, x: acc + x)

    def one(x, i):
        own = F.when(x > 0, x * F.log(2.0 * x / (x + 1.0))).otherwise(F.lit(0.0))
        js = 0.5 * ((total - x) * _LN2 + own + F.log(2.0 / (1.0 + x)))
        return F.sqrt(F.greatest(js, F.lit(0.0)))

    return F.transform(theta, one)


def _weights(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks])
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _least_ids(weights: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` rows of each group of equal rows."""
    rows = np.ascontiguousarray(weights).view(np.dtype((np.void, weights.itemsize * weights.shape[1]))).ravel()
    _, group, sizes = np.unique(rows, return_inverse=True, return_counts=True)
    together = np.argsort(group, kind="stable")
    place = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.sort(together[place < n])


def _divergences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon divergence of each row of ``p`` and the same row of ``q``."""
    m = (p + q) / 2.0
    total = np.zeros(len(p))
    for side in (p, q):
        ratio = np.divide(side, m, out=np.ones_like(m), where=side > 0)
        total += (side * np.log(ratio)).sum(axis=1)
    return np.clip(total / 2.0, 0.0, _LN2)


def _nearest_in_block(queries: pa.Table, corpus: pa.Table, k: int, exclude_self: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the queries, ids and divergences of their ``k`` nearest documents in one block."""
    need = k + 1 if exclude_self else k
    ids = corpus["id"].to_numpy()
    by_id = np.argsort(ids, kind="stable")
    ids, theta = ids[by_id], _weights(corpus["theta"])[by_id]
    # of documents with equal weights only those with the smallest ids can be among the nearest
    kept = _least_ids(theta, need)
    ids, theta = ids[kept], theta[kept]
    qtheta = _weights(queries["qtheta"])
    own = queries["qid"].to_numpy() if exclude_self else None

    size = max(1, min(128, len(ids) // (8 * need)))
    groups = -(-len(ids) // size)
    right = np.zeros((groups * size, theta.shape[1] + 2), np.float32)
    right[: len(ids), :-2] = np.sqrt(theta)
    right[:, -2] = 1.0
    right[: len(ids), -1] = theta.sum(axis=1) / 2.0
    right[len(ids) :, -1] = 1e9
    left = np.column_stack([-np.sqrt(qtheta), qtheta.sum(axis=1) / 2.0, np.ones(len(qtheta))]).astype(np.float32)

    found = []
    step = max(1, 8_000_000 // len(right))
    for start in range(0, len(left), step):
        squared = (left[start : start + step] @ right.T).reshape(-1, groups, size)
        least = squared.min(axis=2)
        # the groups' nearest are different documents, so the k-th of them bounds the k-th nearest of all
        bound = np.partition(least, need - 1, axis=1)[:, need - 1] if groups >= need else np.full(len(least), 2.0)
        bound = (bound + _SLACK) / _LN2 + _SLACK
        query, group = np.nonzero(least <= bound[:, None])
        row, place = np.nonzero(squared[query, group] <= bound[query, None])
        query, document = query[row] + start, group[row] * size + place
        if exclude_self:
            others = ids[document] != own[query]
            query, document = query[others], document[others]
        score = np.empty(len(query))
        for at in range(0, len(query), 50_000):
            part = slice(at, at + 50_000)
            score[part] = _divergences(qtheta[query[part]], theta[document[part]])
        # documents stand in id order, so a place breaks ties as its id does
        order = np.lexsort((document, np.round(score, 12), query))
        query, document, score = query[order], document[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((query[best], ids[document[best]], score[best]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def nearest(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    exclude_self: bool = False,
    probe_topics: int | None = None,
) -> DataFrame:
    """The ``k`` corpus documents nearest each query: ``(qid, rank, id, divergence)``.

    ``queries`` is ``(qid, qtheta)`` and ``corpus`` is ``(id, theta)``; both are
    read several times.  With ``exclude_self`` a corpus document whose id equals
    the query id is never returned.  Ties break on the smaller id.
    ``probe_topics`` compares a query only with documents whose dominant topic
    is among the query's heaviest topics, which makes the search approximate.
    """
    spark = corpus.sparkSession
    schema = StructType([StructField("qid", queries.schema["qid"].dataType), StructField("id", LongType()), StructField("divergence", DoubleType())])
    if probe_topics is None:
        corpus, queries = corpus.withColumn("t", F.lit(0)), queries.withColumn("t", F.lit(0))
    else:
        heaviest = F.array_sort(F.transform("qtheta", lambda x, i: F.struct((-x).alias("w"), i.cast("int").alias("t"))))
        corpus = corpus.withColumn("t", argmax("theta"))
        queries = queries.withColumn("t", F.explode(F.slice(heaviest, 1, probe_topics)["t"]))

    first = corpus.select(F.size("theta").alias("n")).first()
    most = BLOCK_WEIGHTS // max(first.n, 1) if first else 1
    spread = math.ceil(math.sqrt(4 * spark.sparkContext.defaultParallelism))
    n_blocks = lambda n: max(math.ceil(n / most), min(math.ceil(n / LEAST_BLOCK), spread))
    sizes, asked = ({row.t: n_blocks(row["count"]) for row in side.groupBy("t").count().collect()} for side in (corpus, queries))
    topics = range(max([*sizes, *asked], default=0) + 1)
    count = lambda blocks: F.element_at(F.lit([blocks.get(t, 0) for t in topics]), F.col("t") + 1)
    every = lambda blocks: F.explode(F.when(count(blocks) > 0, F.sequence(F.lit(0), count(blocks) - 1)))
    own = lambda key, blocks: F.pmod(F.xxhash64(key), count(blocks)).cast("int")
    left = queries.select("t", own("qid", asked).alias("q"), every(sizes).alias("c"), "qid", "qtheta")
    right = corpus.select("t", every(asked).alias("q"), own("id", sizes).alias("c"), "id", "theta")

    def search(asking: pa.Table, block: pa.Table) -> pa.Table:
        if not len(asking) or not len(block):
            return pa.table({"qid": asking["qid"][:0], "id": pa.array([], pa.int64()), "divergence": pa.array([], pa.float64())})
        query, ids, score = _nearest_in_block(asking, block, k, exclude_self)
        return pa.table({"qid": asking["qid"].take(pa.array(query)), "id": pa.array(ids, pa.int64()), "divergence": score})

    # a given number of partitions keeps small but slow blocks in tasks of their own
    tasks = max(1, sum(n * asked.get(t, 0) for t, n in sizes.items()))
    left, right = (side.repartition(tasks, "t", "q", "c").groupBy("t", "q", "c") for side in (left, right))
    found = left.cogroup(right).applyInArrow(search, schema)
    w = Window.partitionBy("qid").orderBy(F.round("divergence", 12), F.col("id"))
    ranked = found.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("qid", "rank", "id", "divergence")


def _stored_weights(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The articles' weights as queries and as corpus."""
    corpus = materialize(valid.select("id", "theta"), valid.sparkSession, "neighbour_weights")
    return corpus.select(F.col("id").alias("qid"), F.col("theta").alias("qtheta")), corpus


def related_articles(valid: DataFrame, k: int = 5) -> DataFrame:
    """Each weighted article's ``k`` nearest other articles, exact."""
    out = nearest(*_stored_weights(valid), k, exclude_self=True)
    return out.select(F.col("qid").alias("id"), "rank", F.col("id").alias("related_id"), "divergence")


def related_articles_approx(valid: DataFrame, k: int = 5, probe_topics: int = 2) -> DataFrame:
    """Approximate neighbours: compare only articles led by one of each article's heaviest topics.

    Articles that find fewer than ``k`` neighbours that way are searched
    exactly, so every article with ``k`` others gets ``k`` rows.
    """
    queries, corpus = _stored_weights(valid)
    quick = materialize(nearest(queries, corpus, k, exclude_self=True, probe_topics=probe_topics), valid.sparkSession, "quick_neighbours")
    short = quick.groupBy("qid").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k).select("qid")
    rest = queries.join(short, "qid", "left_anti")
    full = nearest(rest, corpus, k, exclude_self=True)
    done = quick.join(short, "qid", "left_semi")
    out = done.unionByName(full)
    return out.select(F.col("qid").alias("id"), "rank", F.col("id").alias("related_id"), "divergence")


def similar_documents(valid: DataFrame, query_ids, k: int = 5) -> DataFrame:
    """The ``k`` articles nearest each listed query article, itself included."""
    queries, corpus = _stored_weights(valid)
    if isinstance(query_ids, DataFrame):
        wanted = query_ids.select(F.col("id").alias("qid")).distinct()
        queries = queries.join(wanted, "qid", "left_semi")
    else:
        queries = queries.filter(F.col("qid").isin(sorted(set(int(i) for i in query_ids))))
    out = nearest(queries, corpus, k, exclude_self=False)
    return out.select(F.col("qid").alias("query_id"), "rank", "id", "divergence")


def region_divergence(region_shares: DataFrame) -> DataFrame:
    """JS divergence of the topic-share distributions of every pair of regions ``a < b``."""
    s = region_shares.select(F.col("cohort").alias("region"), "topic", "share")
    a = s.select(F.col("region").alias("region_a"), "topic", F.col("share").alias("p"))
    b = s.select(F.col("region").alias("region_b"), "topic", F.col("share").alias("q"))
    j = a.join(b, "topic").filter(F.col("region_a") < F.col("region_b"))
    m = (F.col("p") + F.col("q")) / 2.0
    term = F.when(F.col("p") > 0, F.col("p") * F.log(F.col("p") / m)).otherwise(0.0) + F.when(
        F.col("q") > 0, F.col("q") * F.log(F.col("q") / m)
    ).otherwise(0.0)
    return j.groupBy("region_a", "region_b").agg(divergence(F.sum(term)).alias("js"))
