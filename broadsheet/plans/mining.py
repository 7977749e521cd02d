"""Jobs relating topics to each other and articles to articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import mining as mn
from broadsheet.operators import similarity as sm
from broadsheet.operators import topics as tp
from broadsheet.plans import inputs
from broadsheet.plans.topics import _valid, monthly_topic_weight, topic_share
from broadsheet.session import materialize


def topic_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.topic_correlation(monthly_topic_weight(spark, tables_dir))


def correlation_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = materialize(monthly_topic_weight(spark, tables_dir), spark, "monthly_topic_weight")
    return mn.correlation_periods(series)


def correlated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.correlated_pairs(topic_correlation(spark, tables_dir), 5)


def topics_in_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.topics_in_pairs(correlated_pairs(spark, tables_dir))


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = monthly_topic_weight(spark, tables_dir)
    pairs = mn.correlated_pairs(mn.topic_correlation(series), 5)
    return mn.pair_points(series, pairs, 0.25, 1)


def regress_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.regress_topics(_points(spark, tables_dir))


def regression_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = _points(spark, tables_dir)
    return mn.regression_residuals(points, mn.regress_topics(points))


def region_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.region_divergence(tp.region_shares(topic_share(spark, tables_dir)))


def similar_documents(spark: SparkSession, tables_dir: str, query_ids=None) -> DataFrame:
    """Nearest articles of a batch of query articles; by default every delivered weight row's id."""
    valid = _valid(spark, tables_dir)
    if query_ids is None:
        query_ids = inputs.doc_topics(spark, tables_dir).select("id")
    return sm.similar_documents(valid, query_ids, 5)


def related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.related_articles(_valid(spark, tables_dir), 5)


def related_articles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.related_articles_approx(_valid(spark, tables_dir), 5)
