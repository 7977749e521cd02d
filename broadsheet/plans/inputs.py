"""The archive tables every job starts from, read from one folder.

A tables folder holds one Parquet table per input: ``articles_raw``,
``directory_pages``, ``doc_topics``, ``topic_keys``, ``word_lists``,
``tsv_lines`` and ``query_texts``, and for some jobs ``topic_matrix_lines``
and ``protected_words``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators.clean import clean_corpus, deduplicated
from broadsheet.session import load, spread
from broadsheet.sources.directory import publisher_regions


def raw_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(load(spark, tables_dir, "articles_raw"))


def regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publisher_regions(load(spark, tables_dir, "directory_pages"))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_corpus(raw_articles(spark, tables_dir), regions(spark, tables_dir))


def dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplicated(raw_articles(spark, tables_dir))


def word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "word_lists")


def topic_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "topic_keys")


def doc_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "doc_topics")


def tsv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "tsv_lines")


def query_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "query_texts")


def topic_matrix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "topic_matrix_lines")


def protected_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "protected_words")
