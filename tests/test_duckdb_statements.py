"""Every job with a fixed answer equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from broadsheet.plans import corpus, corpus_sql, mining, mining_sql, sources, sources_sql, text, text_sql, topics, topics_sql
from oracle import compare, duck

CASES = [
    (corpus, corpus_sql, [
        "publisher_regions", "clean_corpus", "cleaning_report", "null_profile", "duplicate_keys",
        "duplicate_similarity", "publisher_domain_check", "date_range", "length_stats", "length_histogram",
        "ads_share", "articles_per_period", "issues", "articles_per_issue", "issues_by_group", "issues_per_year",
        "top_regions_issue_series", "preview_articles", "corpus_overview", "sample_corpus", "build_training_set",
        "build_cohorts", "fetch_documents", "read_clean_table", "sample_balance",
    ]),
    (topics, topics_sql, [
        "validate_doc_topics", "dominant_topics", "mean_topic_weight", "monthly_topic_weight",
        "regional_topic_weight", "topic_share", "dominant_counts", "dominant_share", "topic_activity",
        "significant_topics", "significant_topics_by_region", "rank_topics_per_year", "hottest_topics",
        "most_distinct_documents", "representative_documents", "top_topics", "document_top_topics",
        "scaled_topic_heatmap", "contrast_topics", "divergent_topics", "event_topics", "topic_profile",
        "period_coverage", "export_ordered_series", "drop_noise_documents", "keyword_weights",
        "keyword_frequency", "label_topics",
    ]),
    (mining, topics_sql, ["region_divergence", "topic_correlation", "correlated_pairs", "topics_in_pairs", "correlation_periods"]),
    (mining, mining_sql, ["regress_topics", "regression_residuals", "related_articles", "similar_documents"]),
    (sources, topics_sql, ["read_topic_keys"]),
    (sources, sources_sql, ["read_raw_lines", "read_instances", "file_inventory", "read_text_documents", "read_word_lists"]),
    (text, text_sql, [
        "tokenize_articles", "remove_stopwords", "token_ngrams", "build_vocabulary", "prune_vocabulary",
        "bag_of_words", "tf_idf", "ocr_quality", "document_sentiment", "topic_sentiment", "sentiment_over_time",
        "bigram_collocations", "learn_phrases", "trigram_collocations", "build_phrase_list", "normalize_terms", "word_history", "find_noise_topics",
    ]),
]

PARAMS = [pytest.param(plan, sql, name, id=name) for plan, sql, names in CASES for name in names]


@pytest.fixture(scope="module")
def small(sf0001):
    return sf0001, duck(sf0001)


@pytest.fixture(scope="module")
def odd(odd_dir):
    return odd_dir, duck(odd_dir)


@pytest.mark.parametrize("plan,sql,name", PARAMS)
def test_matches_duckdb_statement(spark, small, plan, sql, name):
    tables, con = small
    compare(getattr(plan, name)(spark, tables), con, getattr(sql, name.upper()))


ODD = ["clean_corpus", "cleaning_report", "null_profile", "duplicate_keys", "validate_doc_topics",
       "topic_share", "tokenize_articles", "sample_balance", "word_history", "correlation_periods", "find_noise_topics", "read_raw_lines", "read_word_lists", "related_articles"]


@pytest.mark.parametrize("plan,sql,name", [p for p in PARAMS if p.values[2] in ODD])
def test_matches_duckdb_statement_on_odd_rows(spark, odd, plan, sql, name):
    tables, con = odd
    compare(getattr(plan, name)(spark, tables), con, getattr(sql, name.upper()))
