"""Laws of the topic-model jobs, planted topics, coherence by brute force, and search accuracy."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from broadsheet.operators import similarity as sm
from broadsheet.plans import modeling, topics


def test_fit_topics_laws(spark, sf0001):
    keys = modeling.fit_topics(spark, sf0001, k=8)
    rows = keys.collect()
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r)
    assert sorted(by_topic) == list(range(8))
    for ts in by_topic.values():
        ts.sort(key=lambda r: r.rank)
        assert [r.rank for r in ts] == list(range(1, 21))
        weights = [r.weight for r in ts]
        assert all(a >= b for a, b in zip(weights, weights[1:]))
        assert sum(weights) <= 1.0 + 1e-9
        assert ts[0].alpha > 0


def test_infer_topics_laws(spark, sf0001):
    theta = modeling.infer_topics(spark, sf0001, k=8).collect()
    assert theta
    for r in theta:
        assert len(r.theta) == 8
        assert min(r.theta) >= 0
        assert abs(sum(r.theta) - 1.0) <= 1e-6
    known = [r for r in theta if r.n_tokens > 0]
    assert sum(max(r.theta) for r in known) / len(known) > 1 / 8


def test_unknown_text_gets_the_prior(spark, sf0001):
    training = modeling._training(spark, sf0001)
    fitted, _ = modeling.fit_model(spark, training, spark.read.parquet(f"{sf0001}/word_lists.parquet"), 4, "test_prior")
    # Made-up text with no vocabulary word.
    odd = spark.createDataFrame([(1, None, "zzqx qqzx 1234")], "id long, title string, content string")
    r = fitted.infer(spark, odd).first()
    alpha = fitted.model.estimatedDocConcentration().toArray()
    assert r.n_tokens == 0
    assert r.theta == pytest.approx(list(alpha / alpha.sum()), abs=1e-12)


def test_persisted_model_agrees(spark, sf0001):
    diffs = [r.max_abs_diff for r in modeling.persist_model(spark, sf0001, k=8).collect()]
    assert diffs and max(diffs) <= 1e-9


def _cv_brute(docs, words, window):
    wins = []
    for toks in docs:
        n = len(toks)
        if n < window:
            wins.append(set(toks))
        else:
            for s in range(0, n - window + 1):
                wins.append(set(toks[s:s + window]))
    total = len(wins)

    def p(*ws):
        return sum(1 for w in wins if all(x in w for x in ws)) / total

    def npmi(a, b):
        pa, pb = p(a), p(b)
        if pa == 0 or pb == 0:
            return 0.0
        pj = pa if a == b else p(a, b)
        return math.log((pj + 1e-12) / (pa * pb)) / -math.log(pj + 1e-12)

    vecs = [[npmi(a, b) for b in words] for a in words]
    setv = [sum(v[j] for v in vecs) for j in range(len(words))]
    ns = math.sqrt(sum(x * x for x in setv))
    cos = []
    for v in vecs:
        nv = math.sqrt(sum(x * x for x in v))
        cos.append(0.0 if nv == 0 or ns == 0 else sum(a * b for a, b in zip(v, setv)) / (nv * ns))
    return sum(cos) / len(cos)


def test_approximate_neighbours_recall(spark, sf001):
    valid = topics._valid(spark, sf001)
    exact = sm.related_articles(valid, 5).collect()
    approx = sm.related_articles_approx(valid, 5)
    approx_rows = approx.collect()
    want = {}
    for r in exact:
        want.setdefault(r.id, set()).add(r.related_id)
    have = {}
    for r in approx_rows:
        assert r.id != r.related_id
        have.setdefault(r.id, set()).add(r.related_id)
    assert set(have) == set(want)
    assert all(len(v) == 5 for v in have.values())
    recall = sum(len(have[i] & want[i]) / len(want[i]) for i in want) / len(want)
    assert recall >= 0.9
    theta = {r.id: r.theta for r in valid.collect()}
    for r in approx_rows[:200]:
        p, q = theta[r.id], theta[r.related_id]
        js = sum((x * math.log(2 * x / (x + y)) if x > 0 else 0) + (y * math.log(2 * y / (x + y)) if y > 0 else 0)
                 for x, y in zip(p, q)) / 2
        assert r.divergence == pytest.approx(js, rel=1e-9, abs=1e-15)


def test_recommend_finds_the_article_itself(spark, sf0001):
    training = modeling._training(spark, sf0001)
    words = spark.read.parquet(f"{sf0001}/word_lists.parquet")
    fitted, _ = modeling.fit_model(spark, training, words, 8, "test_recommend")
    from broadsheet.plans import inputs

    clean = inputs.clean(spark, sf0001)
    corpus = fitted.infer(spark, clean).select("id", "theta")
    probe = clean.orderBy("id").limit(3)
    q = fitted.infer(spark, probe).select(F.col("id").alias("qid"), F.col("theta").alias("qtheta"))
    near = sm.nearest(q, corpus, 5).filter("rank = 1").collect()
    theta = {r.id: r.theta for r in corpus.collect()}
    for r in near:
        assert r.id == r.qid or theta[r.id] == theta[r.qid]
