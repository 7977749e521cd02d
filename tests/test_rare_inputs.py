"""Hand-worked results for inputs that seldom occur."""

from __future__ import annotations

import inspect
import math

from pyspark.sql import functions as F

from broadsheet.functions.columns import js_divergence
from broadsheet.operators import mining, text, topics
from broadsheet.sources import directory


def test_constant_series_have_no_correlation(spark):
    series = spark.createDataFrame([(p, t, 0.1 if t == 0 else float(p)) for p in range(3) for t in (0, 1)], "period int, topic int, weight double")
    row = mining.topic_correlation(series).filter("topic_a = 0 and topic_b = 1").first()
    assert row.corr is None and row.n_periods == 3


def test_constant_test_months_have_no_r2(spark):
    rows = [("positive", 1, 0, 1, split, x, y) for split, x, y in [("train", 0.0, 0.0), ("train", 1.0, 1.0), ("train", 0.5, 0.7), ("test", 0.2, 0.1), ("test", 0.4, 0.1), ("test", 0.6, 0.1)]]
    points = spark.createDataFrame(rows, "sign string, rank int, topic_a int, topic_b int, split string, x double, y double")
    row = mining.regress_topics(points).first()
    assert row.test_r2 is None and row.train_r2 > 0.9


def test_event_topics_take_a_topic_without_any_share(spark):
    means = spark.createDataFrame([("1900", 0, 0.5), ("1900", 1, 0.2)], "period string, topic int, weight double")
    shares = spark.createDataFrame([("all", 0, 0.25), ("all", 1, 0.0)], "cohort string, topic int, share double")
    rows = topics.event_topics(means, shares).orderBy("rank").collect()
    assert [(row.topic, row.score) for row in rows] == [(0, 1.0), (1, None)]


def test_divergence_stays_in_its_range(spark):
    near = spark.range(2000).select(F.transform(F.sequence(F.lit(1), F.lit(5)), lambda i: F.rand(3) + i).alias("p"))
    near = near.select("p", F.transform("p", lambda x: x * (1 + 1e-12)).alias("q"))
    low, high = near.agg(F.min(js_divergence("p", "q")), F.max(js_divergence("p", "q"))).first()
    assert 0 <= low <= high <= math.log(2)


def test_counted_terms_beat_uncounted_ones(spark):
    vocabulary = spark.createDataFrame([("hause", 3)], "token string, occurrences long")
    dictionary = spark.createDataFrame([("house", 50), ("cause", None)], "term string, count long")
    assert text.correct_spelling(vocabulary, dictionary).first().correction == "house"


def test_table_class_is_compared_exactly(spark):
    html = "<table class='TABLE datatable'><tr><td>no</td></tr></table><TABLE class='table datatable'><tr><td>yes</td></tr></TABLE>"
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert directory.html_table_rows(pages).first().cells == ["yes"]
