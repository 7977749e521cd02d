"""Hand-worked results for delivered weight files, cohort series, learned phrase rules and applied corrections."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from broadsheet.operators import profile, text, topics
from broadsheet.sources import topic_files, word_lists


def test_matrix_lines_keep_bad_fields_in_place(spark):
    lines = ["#doc name topic", "", "\r", "0\t12\t0.5\t1.2E-5\r", "x\t99999999999999999999\t0,5\tNaN\t\t-1", "7", "8\t3"]
    table = spark.createDataFrame([("a.txt", at, line) for at, line in enumerate(lines)], "file_name string, line_no long, line string")
    rows = topic_files.parse_topic_matrix(table).orderBy("line_no").collect()
    assert [(row.doc_index, row.id, row.theta) for row in rows] == [
        (0, 12, [0.5, 1.2e-5]), (None, None, [None, None, None, -1.0]), (7, None, []), (8, 3, []),
    ]


def test_invalid_weights_count_by_first_reason(spark):
    good, other = [0.5, 0.5], [0.25, 0.75]
    rows = [("a", 1, good), ("a", 1, good), ("a", 2, good), ("a", 2, other), ("a", 2, other), ("a", 9, good), ("a", None, good),
            ("a", 9, [1.0]), ("a", 1, [None, 1.0]), ("a", 1, [0.5, 0.6]), ("b", 1, other), ("b", 1, None)]
    weights = spark.createDataFrame(rows, "source string, id long, theta array<double>")
    clean = spark.createDataFrame([(1,), (2,)], "id long")
    report = topics.weight_quality(weights, topics.invalid_weights(weights, clean, 2)).collect()
    found = {(row.source, row.reason): row.rows for row in report}
    assert found == {
        ("a", "length"): 1, ("a", "value"): 1, ("a", "sum"): 1, ("a", "orphan"): 2, ("a", "conflict"): 3,
        ("b", "length"): 1, ("b", "value"): 0, ("b", "sum"): 0, ("b", "orphan"): 0, ("b", "conflict"): 0,
    }
    assert {row.percent for row in report if row.source == "b"} == {50.0, 0.0}


def test_cohorts_stand_beside_their_comparison_groups(spark):
    rows = [
        ("North", dt.date(1914, 8, 4), False, [0.25, 0.75]), ("North", dt.date(1914, 9, 1), False, [0.75, 0.25]),
        ("unknown", dt.date(1914, 8, 9), None, [1.0, 0.0]), ("South", dt.date(1900, 1, 1), False, [0.5, 0.5]), ("North", None, True, [0.0, 1.0]),
    ]
    weighted = spark.createDataFrame(rows, "region string, date date, ads boolean, theta array<double>")
    series = topics.cohort_series(weighted).filter("topic = 0").collect()
    found = {(row.cohort, row.period): (row.weight, row.articles, row.others_weight, row.others_articles) for row in series}
    assert found == {
        ("wwi", "1914"): (0.5, 2, None, 0), ("wwi", "1914-08"): (0.25, 1, None, 0), ("wwi", "1914-09"): (0.75, 1, None, 0),
        ("wwi", "1900"): (None, 0, 0.5, 1), ("wwi", "1900-01"): (None, 0, 0.5, 1),
        ("North", "1914"): (0.5, 2, 1.0, 1), ("North", "1914-08"): (0.25, 1, 1.0, 1), ("North", "1914-09"): (0.75, 1, None, 0),
        ("North", "1900"): (None, 0, 0.5, 1), ("North", "1900-01"): (None, 0, 0.5, 1),
        ("South", "1914"): (None, 0, pytest.approx(2 / 3), 3), ("South", "1914-08"): (None, 0, 0.625, 2), ("South", "1914-09"): (None, 0, 0.75, 1),
        ("South", "1900"): (0.5, 1, None, 0), ("South", "1900-01"): (0.5, 1, None, 0),
    }


def test_pairs_merge_from_left_to_right(spark):
    tokens = spark.createDataFrame([(1, "a b c".split()), (2, "a a a a a x b c".split()), (3, []), (4, ["a"])], "id long, tokens array<string>")
    rules = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "a")], "word1 string, word2 string")
    merged = text.apply_pairs(tokens, rules).collect()
    assert sorted((row.id, row.pos, row.word1 + row.word2) for row in merged) == [(1, 1, "ab"), (2, 1, "aa"), (2, 3, "aa"), (2, 7, "bc")]


def test_corrections_spare_protected_names(spark):
    names = spark.createDataFrame([(" Harbury  Port ",), ("",), ("HARBURY",)], "line string")
    protected = word_lists.protected_words(names)
    assert sorted(row.term for row in protected.collect()) == ["harbury", "port"]
    corrections = spark.createDataFrame([("harbonr", "harbour"), ("harbury", "harbour")], "token string, correction string")
    wanted = corrections.join(protected.withColumnRenamed("term", "token"), "token", "left_anti")
    tokens = spark.createDataFrame([(1, ["harbonr", "harbury", "harbonr"]), (2, []), (3, ["sea"])], "id long, tokens array<string>")
    rows = text.apply_corrections(tokens, wanted).orderBy("id").collect()
    assert [tuple(row) for row in rows] == [(1, ["harbour", "harbury", "harbour"], 3, 2), (2, [], 0, 0), (3, ["sea"], 1, 0)]


def test_copies_compare_by_whole_trigrams(spark):
    rows = [(1, "ab\n😀d"), (1, "ab\n😀"), (2, "x"), (2, "y"), (3, None), (3, "abc")]
    found = profile.duplicate_similarity(spark.createDataFrame(rows, "id long, content string")).collect()
    assert {row.id: (row.len_a, row.len_b, row.dice) for row in found} == {1: (5, 4, 0.8), 2: (1, 1, 1.0)}
    long = spark.range(2).select(F.lit(1).alias("id"), F.repeat(F.lit("ten chars "), 15_600).alias("content"))
    assert profile.duplicate_similarity(long).first().dice == 1.0
