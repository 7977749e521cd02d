"""Hand-worked cases for the column functions and operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from broadsheet.functions import columns as C
from broadsheet.operators import cohorts as co
from broadsheet.operators import mining as mn
from broadsheet.operators import similarity as sm
from broadsheet.operators import text as tx
from broadsheet.operators import topics as tp
from broadsheet.sources import directory
from broadsheet.sources.text_files import text_documents


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_parse_date(spark):
    assert one(spark, C.parse_date("v"), "1851-01-11T23:00:00.000Z") == dt.date(1851, 1, 11)
    assert one(spark, C.parse_date("v"), "1894-01-11T11:00:00.000Z") == dt.date(1894, 1, 11)
    assert one(spark, C.parse_date("v"), "1900-02-03") == dt.date(1900, 2, 3)
    for bad in ("x", "unknown", "0000-00-00T00:00:00.000Z", "1900-02-30T00:00:00.000Z", "", None, "1900-02-03 10:00"):
        assert one(spark, C.parse_date("v"), bad) is None


def test_flag_ads(spark):
    assert one(spark, C.flag_ads("v"), "Page 2 Advertisements Column 1 (P, 1 May 1900)") is True
    assert one(spark, C.flag_ads("v"), "Advertisement") is True
    assert one(spark, C.flag_ads("v"), "ADVERTISEMENTS") is False
    assert one(spark, C.flag_ads("v"), None) is None


def test_clean_title(spark):
    assert one(spark, C.clean_title("v"), "A (B) (P, 1 May 1900)") == "A (B)"
    assert one(spark, C.clean_title("v"), "none") == "Untitled Illustration"
    assert one(spark, C.clean_title("v"), "(Lone Publisher)") == "Untitled Illustration"
    assert one(spark, C.clean_title("v"), " (P, 1 May 1900)") == "Untitled Illustration"
    assert one(spark, C.clean_title("v"), None) is None


def test_dominant_topic_counts_the_last_topic(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4],), ([0.1, 0.2, 0.7],)], "t array<double>")
    rows = df.select(C.argmax("t").alias("k"), F.array_max("t").alias("w")).collect()
    assert [(r.k, r.w) for r in rows] == [(1, 0.4), (2, 0.7)]


def test_keyword_weights_three_words(spark):
    keys = spark.createDataFrame([(0, 1.0, "a b c ")], "topic int, alpha double, words string")
    got = [r.weight for r in tp.keyword_weights(keys).orderBy("position").collect()]
    assert got == pytest.approx([1 / 2, 1 / 3, 1 / 6])


def test_minmax_scaling(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", 2.0), ("b", 1.0), ("b", 2.0), ("b", 3.0)], "g string, v double")
    got = sorted((r.g, r.v, r.scaled) for r in tp.scaled_within(df, "v", ["g"]).collect())
    assert [s for _, _, s in got] == [0.0, 0.0, 0.0, 0.5, 1.0]


def test_cohort_edges(spark):
    rows = [(1, dt.date(1912, 1, 1), False), (2, dt.date(1921, 12, 31), False), (3, dt.date(1922, 1, 1), False),
            (4, dt.date(1915, 6, 1), True), (5, None, False)]
    df = spark.createDataFrame(rows, "id long, date date, ads boolean")
    inside = {r.id for r in df.filter(co.in_dates()).collect()}
    assert inside == {1, 2}


def test_tokenizer_pattern(spark):
    df = spark.createDataFrame([(1, None, "it's an o'clock end.start 12s café")], "id long, title string, content string")
    assert tx.tokenize(df).first().tokens == ["it's", "o'clock", "end.start", "café"]


def test_phrases_longest_first(spark):
    df = spark.createDataFrame([(1, "", "Port of Call, at the port of call.")], "id long, title string, content string")
    rules = spark.createDataFrame([(["port", "of", "call"], "port_of_call"), (["of", "call"], "of_call")],
                                  "words array<string>, replacement string")
    assert tx.merge_phrases(df, rules).first().tokens == ["port_of_call", "at", "the", "port_of_call"]


def test_phrases_leftmost_then_longest(spark):
    df = spark.createDataFrame([(1, "", "a b c d")], "id long, title string, content string")
    rules = spark.createDataFrame([(["b", "c", "d"], "bcd"), (["a", "b"], "ab")], "words array<string>, replacement string")
    assert tx.merge_phrases(df, rules).first().tokens == ["ab", "c", "d"]


def test_ngrams_short_documents(spark):
    df = spark.createDataFrame([(1, ["a"]), (2, []), (3, ["a", "b", "c"])], "id long, tokens array<string>")
    got = {r.id: r.ngrams for r in tx.ngrams(df, 2).collect()}
    assert got == {1: [], 2: [], 3: ["a b", "b c"]}


def test_significant_topics_example(spark):
    activity = spark.createDataFrame([("1900", 0, 0.5, 2, 1.0), ("1901", 0, 0.25, 0, 0.0)],
                                     "period string, topic int, weight double, count long, value double")
    assert tp.significant_topics(activity, 10).first().score == pytest.approx(0.707107, abs=1e-6)


def test_contrast_example(spark):
    shares = spark.createDataFrame([("wwi", 0, 0.1, 1), ("wwi_others", 0, 0.3, 1)],
                                   "cohort string, topic int, share double, articles long")
    assert tp.contrast_topics(shares).first().score == pytest.approx(2.0)


def test_event_example(spark):
    means = spark.createDataFrame([("1899", 0, 0.2, 1), ("1900", 0, 0.4, 1)], "period string, topic int, weight double, articles long")
    shares = spark.createDataFrame([("all", 0, 0.2, 2)], "cohort string, topic int, share double, articles long")
    assert tp.event_topics(means, shares).first().score == pytest.approx(0.5)


def test_constant_series_correlates_to_null(spark):
    series = spark.createDataFrame([("1900-01", 0, 0.5), ("1900-02", 0, 0.5), ("1900-01", 1, 0.1), ("1900-02", 1, 0.9)],
                                   "period string, topic int, weight double")
    row = mn.topic_correlation(series).first()
    assert row.corr is None and row.n_periods == 2


def test_js_divergence_cases(spark):
    df = spark.createDataFrame([([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.0, 1.0])], "p array<double>, q array<double>")
    got = [r.js for r in df.select(C.js_divergence("p", "q").alias("js")).collect()]
    assert got[0] == pytest.approx(0.0, abs=1e-15)
    assert got[1] == pytest.approx(math.log(2), abs=1e-12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(0.0, 1.0), min_size=3, max_size=3), st.lists(st.floats(0.0, 1.0), min_size=3, max_size=3))
def test_js_symmetric_and_bounded(spark, a, b):
    if sum(a) == 0 or sum(b) == 0:
        return
    p = [x / sum(a) for x in a]
    q = [x / sum(b) for x in b]
    df = spark.createDataFrame([(p, q)], "p array<double>, q array<double>")
    r = df.select(C.js_divergence("p", "q").alias("pq"), C.js_divergence("q", "p").alias("qp")).first()
    assert r.pq == pytest.approx(r.qp, abs=1e-12)
    assert -1e-12 <= r.pq <= math.log(2) + 1e-12


def test_corner_distances_match_direct_formula(spark):
    theta = [0.7, 0.2, 0.1, 0.0]
    df = spark.createDataFrame([(theta,)], "t array<double>")
    got = df.select(sm.corner_distances(F.col("t")).alias("d")).first().d
    corners = [[1.0 if i == j else 0.0 for i in range(4)] for j in range(4)]
    want = []
    for c in corners:
        js = 0.0
        for x, y in zip(theta, c):
            m = (x + y) / 2
            js += (x * math.log(x / m) if x > 0 else 0) + (y * math.log(y / m) if y > 0 else 0)
        want.append(math.sqrt(js / 2))
    assert got == pytest.approx(want, abs=1e-12)


def test_nearest_equals_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(120):
        peak = rnd.randrange(4)
        w = [rnd.random() * 0.3 for _ in range(6)]
        w[peak] += rnd.random() * 3
        s = sum(w)
        rows.append((i, [x / s for x in w]))
    rows.append((500, list(rows[7][1])))
    corpus = spark.createDataFrame(rows, "id long, theta array<double>")
    got = sm.related_articles(corpus, 5).collect()

    def js(p, q):
        t = 0.0
        for x, y in zip(p, q):
            m = (x + y) / 2
            t += (x * math.log(x / m) if x > 0 else 0) + (y * math.log(y / m) if y > 0 else 0)
        return t / 2

    want = {}
    for i, p in rows:
        d = sorted((round(js(p, q), 12), j) for j, q in rows if j != i)[:5]
        want[i] = [j for _, j in d]
    have = {}
    for r in sorted(got, key=lambda r: (r.id, r.rank)):
        have.setdefault(r.id, []).append(r.related_id)
    assert have == want


def test_directory_table(spark):
    # A made-up directory page: a summary table, the listing with one blank row, and a second listing.
    html = ("<table class='table summary'><tr><td>x</td></tr></table>"
            "<table class=\"table datatable\"><tr><th>Title</th></tr>"
            "<tr><td> <a href='/a'>A &amp; B</a>\n </td><td>R</td><td>1</td><td>2</td></tr>"
            "<tr><td> </td><td></td></tr><tr><td>Free Lance Weekly</td><td>R2</td><td>1</td><td>2</td></tr></table>"
            "<table class=\"table datatable\"><tr><td>no</td><td>no</td><td>no</td><td>no</td></tr></table>")
    pages = spark.createDataFrame([(1, "h/newspapers/all#region", html)], "page_id long, url string, html string")
    got = sorted((r.publisher, r.region) for r in directory.publisher_regions(pages).collect())
    assert got == [("A & B", "R"), ("Ashvale Free Lance", "R2")]


def test_text_documents_join_lines(spark):
    files = spark.createDataFrame([("p", "  a b \r\n\nc\n")], "path string, text string")
    assert text_documents(files).first().text == "a b  c"


def test_sample_ignores_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "id")
    a = {r.id for r in co.sample_corpus(df.repartition(7), 0.2, 1).collect()}
    b = {r.id for r in co.sample_corpus(df.coalesce(1), 0.2, 1).collect()}
    assert a == b and 300 < len(a) < 500


def test_melt_and_stack(spark):
    wide = spark.createDataFrame([("1900", 0.25, 0.75)], "period string, `0` double, `1` double")
    got = sorted((r.topic, r.weight) for r in tp.melt_topics(wide).collect())
    assert got == [(0, 0.25), (1, 0.75)]
    a = spark.createDataFrame([(1,)], "x int")
    stacked = tp.stack_cohorts({"a": a, "b": a})
    assert sorted(r.cohort for r in stacked.collect()) == ["a", "b"]
    assert tp.filter_values(stacked, "cohort", ["a"]).count() == 1


def test_topic_matrix_file(spark, tmp_path):
    from broadsheet.sources.topic_files import read_topic_matrix

    path = tmp_path / "doc_topics.txt"
    path.write_text("#doc name topic proportion\n0\t11\t0.25\t0.75\n1\t12\t0.5\t0.5\n")
    rows = read_topic_matrix(spark, str(path), 2).orderBy("id").collect()
    assert [(r.id, r.theta) for r in rows] == [("11", [0.25, 0.75]), ("12", [0.5, 0.5])]
