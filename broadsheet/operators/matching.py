"""Matching the topics of two models by how their weights vary over the same articles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def topic_correlations(weights: DataFrame) -> DataFrame:
    """``(topic, old_topic, similarity)``: Pearson correlation of every topic of two models.

    ``weights`` has one row per article with its topic weights in both models,
    ``theta`` and ``old_theta``.  One pass over the articles: each task adds up
    the products of all couples of topics, which are as many for any number of
    articles, and Spark sums them.  The correlation is null if either topic
    has the same weight in every article.
    """
    sizes = weights.select(F.size("theta"), F.size("old_theta")).first()
    if sizes is None:
        return weights.sparkSession.createDataFrame([], "topic int, old_topic int, similarity double")
    new, old = sizes

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # sums are taken around the mean weight, so that small variances keep their digits
        total, count = np.zeros((new + old + 1, new + old)), 0
        low, high = np.full(new + old, np.inf), np.full(new + old, -np.inf)
        for batch in batches:
            if batch.num_rows:
                both = np.hstack([_matrix(batch.column("theta")) - 1 / new, _matrix(batch.column("old_theta")) - 1 / old])
                total[:-1] += both.T @ both
                total[-1] += both.sum(axis=0)
                low, high = np.minimum(low, both.min(axis=0)), np.maximum(high, both.max(axis=0))
                count += batch.num_rows
        if count:
            rows = np.arange(new + old + 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(np.repeat(rows, new + old), rows[:-1] - new - old)), pa.array(np.append(np.tile(rows[:-1], len(rows)), rows[:-1])),
                pa.array(np.append(total.ravel(), np.full(new + old, float(count)))), pa.array(np.append(np.zeros(total.size), low)), pa.array(np.append(np.zeros(total.size), high)),
            ], names=["row", "topic", "total", "low", "high"])

    sums = weights.select("theta", "old_theta").mapInArrow(add_up, "row long, topic long, total double, low double, high double")
    sums = sums.groupBy("row", "topic").agg(F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"))
    ranges = sums.filter("row < 0").select("topic", F.col("total").alias("n"), (F.col("low") < F.col("high")).alias("varies"))
    means = sums.filter(F.col("row") == new + old).select("topic", "total").join(ranges, "topic").select("topic", "varies", "n", (F.col("total") / F.col("n")).alias("mean"))
    squares = sums.filter("row = topic").select("topic", F.col("total").alias("squares"))
    topics = means.join(squares, "topic").select("topic", "varies", "n", "mean", (F.col("squares") / F.col("n") - F.col("mean") * F.col("mean")).alias("variance"))
    a = topics.select(*[F.col(name).alias(f"a_{name}") for name in topics.columns])
    b = topics.select(*[F.col(name).alias(f"b_{name}") for name in topics.columns])
    couples = sums.filter((F.col("row") >= 0) & (F.col("row") < new) & (F.col("topic") >= new)).join(a, F.col("row") == F.col("a_topic")).join(b, F.col("topic") == F.col("b_topic"))
    spread = F.sqrt(F.col("a_variance") * F.col("b_variance"))
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (F.col("total") / F.col("a_n") - F.col("a_mean") * F.col("b_mean")) / spread))
    return couples.select(
        F.col("row").cast("int").alias("topic"), (F.col("topic") - new).cast("int").alias("old_topic"),
        F.when(F.col("a_varies") & F.col("b_varies") & (spread > 0), correlation).alias("similarity"),
    )


def closest_topics(correlations: DataFrame) -> DataFrame:
    """``(topic, old_topic, similarity)``: each topic's most similar old topic, the smaller one on ties."""
    best = correlations.filter("similarity is not null").groupBy("topic").agg(F.min(F.struct((-F.col("similarity")).alias("less"), "old_topic")).alias("best"))
    return best.select("topic", "best.old_topic", (-F.col("best.less")).alias("similarity"))


def carry_labels(topic_words: DataFrame, correlations: DataFrame, labels: DataFrame) -> DataFrame:
    """Every topic of ``topic_words`` ``(topic, words)`` with the label of its closest old topic.

    ``labels`` is ``(topic, label)`` of the old model.  Topics without a
    defined correlation have no old topic and no label.
    """
    named = labels.select(F.col("topic").alias("old_topic"), "label")
    return topic_words.join(closest_topics(correlations), "topic", "left").join(named, "old_topic", "left").select("topic", "old_topic", "similarity", "label", "words")
