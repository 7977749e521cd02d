"""Exports that replace their predecessor, quantiles by counting, and phrase rules in any number."""

from __future__ import annotations

import itertools
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.operators import text as tx
from broadsheet.operators.quantiles import exact_quantiles
from broadsheet.plans import corpus, topics
from broadsheet.session import replace_output


def test_a_new_export_takes_the_place_of_the_old_one(spark):
    write = lambda *lines: lambda path: spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    read = lambda: sorted(row.value for row in spark.read.text(path).collect())
    path = replace_output(spark, "made_up/export", write("a", "b"))
    assert replace_output(spark, "made_up/export", write("c")) == path and read() == ["c"]

    def fail(path):
        write("half of it")(path)
        raise ValueError("made up")

    with pytest.raises(ValueError):
        replace_output(spark, "made_up/export", fail)
    assert read() == ["c"]


def test_export_jobs_can_run_again(spark, sf0001):
    first = topics.export_ordered_series(spark, sf0001)
    rows = first.collect()
    assert topics.export_ordered_series(spark, sf0001).collect() == rows == first.collect()
    assert [row.line_no for row in rows] == list(range(1, len(rows) + 1))
    assert [(row.period, row.topic) for row in rows] == sorted((row.period, row.topic) for row in rows)
    text = corpus.build_training_set(spark, sf0001)
    assert text.count() == corpus.build_training_set(spark, sf0001).count() == text.count()


def test_quantiles_equal_numpy(spark):
    draw = np.random.default_rng(1)
    groups = {"spread": draw.random(3000), "skewed": draw.random(2000) ** 40, "one value": np.full(9, 0.3), "single": np.array([-2.0]), "two": np.array([1.0, 1.0 + 2e-16]), "ties": draw.integers(0, 4, 500) / 3}
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = exact_quantiles(spark.createDataFrame(rows, "name string, value double"), ["name"], "value", shares).collect()
    assert {row.name: row.n for row in found} == {name: len(values) for name, values in groups.items()}
    assert all(np.allclose(row.quantiles, np.quantile(groups[row.name], shares), rtol=1e-12, atol=0) for row in found)


def plain_merge(text, rules):
    """Words from left to right, the longest rule at each one."""
    words, merged, at = re.findall(r"[a-z']+", text), [], 0
    while at < len(words):
        sizes = [size for size in (4, 3, 2, 1) if tuple(words[at : at + size]) in rules and at + size <= len(words)]
        size = sizes[0] if sizes else 1
        merged.append(rules.get(tuple(words[at : at + size]), words[at]))
        at += size
    return merged


def test_phrases_equal_a_plain_scan(spark):
    draw = random.Random(2)
    words = ["a", "ab", "abc", "b", "b'c", "ca", "cab"]
    rules = {phrase: draw.choice(["_".join(phrase), "named " + phrase[0]]) for size in (1, 2, 3, 4) for phrase in draw.sample([*itertools.product(words, repeat=size)], 5 * size)}
    texts = ["".join(word + draw.choice([" ", ", ", "-"]) for word in draw.choices(words, k=200)) for _ in range(20)]
    table = spark.createDataFrame([(list(phrase), replacement) for phrase, replacement in rules.items()], "words array<string>, replacement string")
    merged = tx.merge_phrases(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), table, F.col("text"))
    assert {row.id: row.tokens for row in merged.collect()} == {number: plain_merge(text, rules) for number, text in enumerate(texts)}


def test_time_hardly_depends_on_the_number_of_rules(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=6))
    texts = spark.createDataFrame([(number, " ".join(word() for _ in range(400))) for number in range(2000)], "id long, text string").cache()
    texts.count()

    def seconds(n):
        rules = spark.createDataFrame([([word(), word()], None) for _ in range(n)], "words array<string>, replacement string").withColumn("replacement", F.array_join("words", "_"))
        times = []
        for _ in range(3):
            begin = time.perf_counter()
            tx.merge_phrases(texts, rules, F.col("text")).write.format("noop").mode("overwrite").save()
            times.append(time.perf_counter() - begin)
        return min(times)

    few = seconds(10)
    assert seconds(5000) < 4 * few + 1
