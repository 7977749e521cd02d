"""Jobs that read the articles' words several times prepare them once."""

from broadsheet.operators import text as tx
from broadsheet.plans import modeling, text


def plan(df):
    return df._jdf.queryExecution().toString()


def test_measures_of_topics_read_stored_tokens(spark, sf0001):
    tokens = modeling._clean_tokens(spark, sf0001)
    assert "regexp_extract_all" not in plan(tokens) and tokens.count() > 0


def test_spelling_is_applied_to_the_tokens_it_was_learned_from(spark, sf0001, monkeypatch):
    tokenize, calls = tx.tokenize, []
    monkeypatch.setattr(tx, "tokenize", lambda *given: calls.append(1) or tokenize(*given))
    text.spelling_applied_tokens(spark, sf0001)
    assert len(calls) == 1


def test_only_words_with_a_base_form_are_shuffled(spark):
    tokens = spark.createDataFrame([(1, ["ships", "sail", "ships"]), (2, [])], "id long, tokens array<string>")
    forms = spark.createDataFrame([("ships", "ship")], "term string, form string")
    got = tx.normalize_terms(tokens, forms)
    assert {row.id: row.tokens for row in got.collect()} == {1: ["ship", "sail", "ship"], 2: []}
    assert "posexplode" not in plan(got)
