"""Exchangeable text preparation, label transfer between models, and window counts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.operators import matching
from broadsheet.plans import modeling


@pytest.fixture()
def steps(spark, tmp_path):
    """One step of every kind over small made-up word lists."""
    spark.createDataFrame([("sbip", "ship")], "token string, correction string").write.parquet(f"{tmp_path}/corrections")
    forms = [("ships", "ship", "NOUN"), ("sailed", "sail", "VERB"), ("them", "they", "PRON")]
    spark.createDataFrame(forms, "term string, form string, pos string").write.parquet(f"{tmp_path}/forms")
    return {
        "correct": {"do": "correct_words", "path": f"{tmp_path}/corrections"},
        "phrases": {"do": "merge_phrases", "rules": [[["new", "york"], "new_york"]]},
        "split": {"do": "split_words"},
        "stop": {"do": "drop_stop_words", "words": ["the"]},
        "forms": {"do": "map_forms", "path": f"{tmp_path}/forms"},
        "content": {"do": "map_forms", "path": f"{tmp_path}/forms", "classes": ["NOUN", "VERB"]},
        "letters": {"do": "split_words", "pattern": "[a-z]{4,15}", "with_title": False},
    }


def test_a_tf_idf_model_reads_new_text_with_its_own_weights(spark, steps, tmp_path):
    draw = random.Random(4)
    words = [["wool", "sheep", "farm", "rain"], ["ship", "port", "cargo", "crew"]]
    rows = [(number, None, " ".join(draw.choices(words[number % 2], k=30))) for number in range(40)]
    articles = spark.createDataFrame(rows, "id long, title string, content string")
    fitted = modeling.fit_prepared(spark, articles, [steps["letters"]], 2, f"{tmp_path}/fit", weights="tf_idf")
    features = fitted.weigh(fitted.chain.prepared(articles)).filter("id = 0").first()
    n_docs, counts = 40, {word: rows[0][2].split().count(word) for word in words[0]}
    frequency = {word: sum(word in row[2].split() for row in rows) for word in words[0]}
    expected = [counts.get(term, 0) * np.log((n_docs + 1) / (frequency[term] + 1)) if term in counts else 0 for term in fitted.terms]
    assert features.n_tokens == 30 and np.allclose(features.features.toArray(), expected)
    reloaded = modeling.load_model(spark, fitted.path).infer(spark, articles)
    topics = {row.id: int(np.argmax(row.theta)) for row in reloaded.collect()}
    assert len({topics[0], topics[1]}) == 2 and all(topics[number] == topics[number % 2] for number in topics)


def weights_table(spark, new, old):
    rows = [(number, a, b) for number, (a, b) in enumerate(zip(new.tolist(), old.tolist()))]
    return spark.createDataFrame(rows, "id long, theta array<double>, old_theta array<double>").repartition(3)


def test_topic_correlations_equal_numpy(spark):
    draw = np.random.default_rng(3)
    new, old = draw.dirichlet(np.full(4, 0.3), 50), draw.dirichlet(np.full(3, 0.3), 50)
    old[:, 2] = 0.25
    found = {(row.topic, row.old_topic): row.similarity for row in matching.topic_correlations(weights_table(spark, new, old)).collect()}
    expected = np.corrcoef(new.T, old[:, :2].T)[:4, 4:]
    assert len(found) == 12 and all(found[topic, 2] is None for topic in range(4))
    assert all(abs(found[a, b] - expected[a, b]) < 1e-12 for a in range(4) for b in range(2))


def test_labels_survive_a_match_with_itself(spark):
    theta = np.random.default_rng(6).dirichlet(np.full(5, 0.5), 30) * 0.8
    theta[:, 3] = 0.2
    correlations = matching.topic_correlations(weights_table(spark, theta, theta))
    words = spark.createDataFrame([(topic, f"word{topic}") for topic in range(5)], "topic int, words string")
    labels = spark.createDataFrame([(0, "wool"), (3, "never used"), (4, None)], "topic int, label string")
    carried = {row.topic: row for row in matching.carry_labels(words, correlations, labels).collect()}
    assert all(carried[topic].old_topic == topic and carried[topic].similarity == pytest.approx(1) for topic in (0, 1, 2, 4))
    assert (carried[3].old_topic, carried[3].similarity, carried[3].label) == (None, None, None)
    assert [carried[topic].label for topic in range(5)] == ["wool", None, None, None, None]
    none = matching.topic_correlations(weights_table(spark, theta, theta).filter("false"))
    assert matching.carry_labels(words, none, labels).filter("old_topic is null and label is null").count() == 5


def test_noise_free_refit_carries_labels_to_every_topic(spark, sf0001):
    carried = modeling.carry_topic_labels(spark, sf0001, k=6).collect()
    assert sorted(row.topic for row in carried) == list(range(6))
    assert all(len(row.words.split()) == 20 for row in carried)
    assert all(row.similarity is None or -1 <= row.similarity <= 1 for row in carried)
    labels = {}
    assert all(labels.setdefault(row.old_topic, row.label) == row.label for row in carried)


def test_one_chain_is_marked_best(spark, sf0001):
    compared = modeling.compare_text_chains(spark, sf0001, k=3).collect()
    assert [row.chain for row in compared] == ["content", "forms", "plain", "spelling", "tfidf"]
    assert [row.chain for row in compared if row.best] == [max(compared, key=lambda row: row.coherence).chain]
    assert all(0 < row.n_terms <= row.n_tokens for row in compared)
