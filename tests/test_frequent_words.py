"""Counts of very frequent words."""

import pytest
from pyspark.sql import functions as F

from broadsheet.operators import text as tx


def test_trigrams_of_words_found_millions_of_times(spark):
    # Made-up text: two words in turn, 2.2 million times each.
    tokens = spark.range(4400).select("id", F.expr("flatten(array_repeat(array('tick', 'tock'), 500))").alias("tokens"))
    rows = tx.trigram_collocations(tokens).collect()
    assert {(row.word1, row.word2, row.word3): row.freq for row in rows} == {("tick", "tock", "tick"): 4400 * 499, ("tock", "tick", "tock"): 4400 * 499}
    assert all(row.chi2 == pytest.approx(rows[0].chi2) and row.chi2 > 0 for row in rows)
