"""Plan shape checks, round trips and brute-force comparisons for jobs without fixed SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from broadsheet.operators import clean as cl
from broadsheet.operators import cohorts as co
from broadsheet.operators import text as tx
from broadsheet.plans import corpus, inputs, mining, text, topics
from broadsheet.session import output_dir
from broadsheet.sources import delimited


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_corpus_and_topic_plans_stay_in_the_jvm(spark, sf0001):
    for df in (corpus.clean_corpus(spark, sf0001), topics.topic_share(spark, sf0001),
               topics.mean_topic_weight(spark, sf0001), text.tokenize_articles(spark, sf0001)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_neighbour_search_has_no_cartesian_product(spark, sf0001):
    p = plan(mining.related_articles(spark, sf0001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_id_lookup_reaches_the_scan(spark, sf0001):
    df = co.fetch_documents(inputs.clean(spark, sf0001), [10000010, 10000015])
    p = plan(df)
    assert "PushedFilters: [IsNotNull(id), In(id" in p or "In(id, [10000010,10000015])" in p


def test_clean_table_round_trip_keeps_text_exact(spark):
    # Made-up rows with quotes, commas, line breaks, padding, empty and null titles, accents.
    rows = [
        (1, "P, Ltd", "R", dt.date(1839, 1, 1), True, "", ' he said "no", then\r\nleft  '),
        (2, "Q", "R", None, None, None, "café £10\n\nline\rend,"),
        (3, "Q", "unknown", dt.date(1949, 12, 31), False, '"quoted"', "  "),
    ]
    df = spark.createDataFrame(rows, delimited.CLEAN_SCHEMA)
    path = output_dir(spark, "round_trip")
    delimited.write_table(df, path, ",", "gzip")
    back = delimited.read_table(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


def test_spelling_equals_brute_force(spark):
    # A made-up dictionary and OCR-damaged vocabulary.
    dictionary = [("the", 100), ("they", 20), ("then", 30), ("house", 5), ("horse", 9), ("a", 50), ("cat", 4)]
    vocab = [("tbe", 3), ("thev", 2), ("hoase", 1), ("xyzzyq", 1), ("teh", 2), ("ca", 1), ("the", 9), ("b", 1)]
    d = spark.createDataFrame(dictionary, "term string, count long")
    v = spark.createDataFrame(vocab, "token string, occurrences long")
    got = {r.token: (r.correction, r.distance) for r in tx.correct_spelling(v, d, 2).collect()}
    want = {}
    for tok, _ in vocab:
        if tok in dict(dictionary):
            continue
        best = None
        for term, count in dictionary:
            dist = _lev(tok, term)
            if dist <= 2:
                key = (dist, -count, term)
                best = key if best is None or key < best else best
        want[tok] = (best[2], best[0]) if best else (None, None)
    assert got == want


def test_approximate_percentiles_stay_within_one_percent(spark, sf001):
    approx = {r.set: r for r in corpus.approx_length_stats(spark, sf001).collect()}
    dedup = inputs.dedup(spark, sf001)
    lens = sorted(len(r.content) for r in dedup.collect())
    sets = {"deduplicated": lens, "clean": [x for x in lens if x >= cl.MIN_CHARS]}
    for name, values in sets.items():
        r = approx[name]
        n = len(values)
        assert r.n == n and r.min == values[0] and r.max == values[-1]
        for q, got in ((0.01, r.p01), (0.5, r.median), (0.99, r.p99)):
            assert got in values
            ranks = [i for i, x in enumerate(values) if x == got]
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_phrase_rules_in_two_cases_count_once(spark, sf0001):
    merged = text.merge_phrases(spark, sf0001)
    tokens = [t for r in merged.collect() for t in r.tokens]
    assert "town_council" in tokens or "town council" not in " ".join(tokens)
    assert all(t == t.lower() for t in tokens)


def test_prepared_tables_match_their_queries(spark, sf0001):
    counts = {r.table: r.rows for r in topics.prepare_topic_tables(spark, sf0001).collect()}
    assert counts["weights"] == topics.validate_doc_topics(spark, sf0001).count()
    assert counts["dominant"] == topics.dominant_topics(spark, sf0001).count()
    assert counts["yearly"] == topics.mean_topic_weight(spark, sf0001).count()
    assert counts["monthly"] == topics.monthly_topic_weight(spark, sf0001).count()
    assert counts["shares"] == topics.topic_share(spark, sf0001).count()


def test_cohorts_hold_only_their_members(spark, sf0001):
    written = corpus.build_cohorts(spark, sf0001)
    clean = inputs.clean(spark, sf0001)
    assert co.cohort_violations(written, clean).count() == 0
    assert written.filter(F.col("cohort") == "unknown").count() == 0


def test_phrase_merging_equals_a_sequential_scan(spark, sf0001):
    import regex

    from broadsheet.sources import word_lists as wl

    rules = wl.phrase_rules(inputs.word_lists(spark, sf0001)).collect()
    table = {tuple(r.words): r.replacement for r in rules}
    longest = max(len(k) for k in table)
    clean = inputs.clean(spark, sf0001)
    got = {r.id: r.tokens for r in text.merge_phrases(spark, sf0001).collect()}
    for r in clean.collect():
        words = regex.findall(r"[\p{L}']+", ((r.title or "") + " " + r.content).lower())
        out, i = [], 0
        while i < len(words):
            for n in range(min(longest, len(words) - i), 1, -1):
                if tuple(words[i:i + n]) in table:
                    out.append(table[tuple(words[i:i + n])])
                    i += n
                    break
            else:
                out.append(table.get((words[i],), words[i]))
                i += 1
        assert got[r.id] == out


def test_word_break_repairs_equal_brute_force(spark):
    dictionary = spark.createDataFrame(
        [("the", 100), ("house", 9), ("of", 80), ("fire", 7), ("brigade", 3), ("in", 60)], "term string, count long"
    )
    # Made-up OCR output with run-together and broken words.
    docs = spark.createDataFrame([(1, ["thehouse", "bri", "gade", "ofthe", "fire"]), (2, ["fi", "re", "in"])],
                                 "id long, tokens array<string>")
    got = {(r.kind, r.source): r.repaired for r in tx.repair_word_breaks(docs, dictionary).collect()}
    terms = {"the": 100, "house": 9, "of": 80, "fire": 7, "brigade": 3, "in": 60}
    want = {}
    tokens = [t for row in ([("thehouse", "bri", "gade", "ofthe", "fire")], [("fi", "re", "in")]) for t in row[0]]
    for tok in set(tokens) - set(terms):
        best = None
        for cut in range(1, len(tok)):
            a, b = tok[:cut], tok[cut:]
            if a in terms and b in terms:
                key = (-min(terms[a], terms[b]), cut)
                if best is None or key < best[0]:
                    best = (key, f"{a} {b}")
        if best:
            want[("split", tok)] = best[1]
    for seq in (["thehouse", "bri", "gade", "ofthe", "fire"], ["fi", "re", "in"]):
        for a, b in zip(seq, seq[1:]):
            if (a not in terms or b not in terms) and a + b in terms:
                want[("join", f"{a} {b}")] = a + b
    assert got == want


def test_matrices_hold_the_series(spark, sf0001):
    matrix = {r.topic: r.asDict() for r in topics.topic_year_matrix(spark, sf0001).collect()}
    for r in topics.mean_topic_weight(spark, sf0001).collect():
        assert matrix[r.topic][r.period] == r.weight
    shares = {r.topic: r.asDict() for r in topics.region_share_matrix(spark, sf0001).collect()}
    regions = [r for r in topics.topic_share(spark, sf0001).collect()
               if not r.cohort.startswith("others:") and r.cohort not in ("all", "wwi", "wwi_others", "ads", "ads_others")]
    for r in regions:
        assert shares[r.topic][r.cohort] == r.share


def test_sweep_laws(spark, sf0001):
    from broadsheet.plans import modeling

    rows = modeling.sweep_topic_count(spark, sf0001).collect()
    assert [r.k for r in sorted(rows, key=lambda r: r.k)] == list(range(10, 100, 5))
    assert sum(r.best for r in rows) == 1
    assert all(-1.0 <= r.coherence <= 1.0 for r in rows)
    best = max(rows, key=lambda r: (r.coherence, -r.k))
    assert best.best
