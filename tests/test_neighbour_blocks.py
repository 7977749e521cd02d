"""The search for similar articles gives the same neighbours however its work is cut into blocks."""

import numpy as np
import pytest

from broadsheet.operators import similarity as sm


@pytest.fixture
def weights(spark, monkeypatch):
    """Made-up weights of 300 articles, 40 of them alike, searched in blocks of about 60."""
    monkeypatch.setattr(sm, "BLOCK_WEIGHTS", 300)
    theta = np.random.default_rng(5).dirichlet([0.3] * 5, 300)
    theta[::8] = theta[0]
    rows = [(1000 - i, row.tolist()) for i, row in enumerate(theta)]
    return dict(rows), spark.createDataFrame(rows, "id long, theta array<double>")


def brute_force(theta, query, k, exclude_self):
    def js(p, q):
        return sum(x * np.log(2 * x / (x + y)) + y * np.log(2 * y / (x + y)) for x, y in zip(p, q)) / 2

    others = [(round(js(theta[query], row), 12), i) for i, row in theta.items() if not (exclude_self and i == query)]
    return [i for _, i in sorted(others)[:k]]


def neighbours(rows, query, found):
    out = {}
    for row in sorted(rows, key=lambda row: row["rank"]):
        out.setdefault(row[query], []).append(row[found])
    return out


def test_related_articles_over_many_blocks(weights):
    theta, valid = weights
    got = neighbours(sm.related_articles(valid, 5).collect(), "id", "related_id")
    assert got == {i: brute_force(theta, i, 5, True) for i in theta}


def test_approximate_neighbours_over_many_blocks(weights):
    theta, valid = weights
    got = neighbours(sm.related_articles_approx(valid, 5).collect(), "id", "related_id")
    assert set(got) == set(theta) and all(len(set(ids) - {i}) == 5 for i, ids in got.items())
    assert np.mean([len(set(ids) & set(brute_force(theta, i, 5, True))) / 5 for i, ids in got.items()]) >= 0.9


def test_similar_documents_over_many_blocks(weights):
    theta, valid = weights
    got = neighbours(sm.similar_documents(valid, [1000, 990, 990, 5], 5).collect(), "query_id", "id")
    assert got == {i: brute_force(theta, i, 5, False) for i in (1000, 990)}
