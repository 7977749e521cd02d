"""Jobs that read the delivered files: raw lines, word lists, keys, texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.plans import inputs
from broadsheet.session import output_dir
from broadsheet.sources import raw_lines as rl
from broadsheet.sources import word_lists as wl
from broadsheet.sources.text_files import text_documents
from broadsheet.sources.topic_files import read_topic_keys as _read_topic_keys


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw lines; store well-formed rows as a raw table and quarantine the rest."""
    parsed = rl.parse_raw_lines(inputs.tsv_lines(spark, tables_dir))
    out = output_dir(spark, "read_raw_lines")
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    parsed.filter(~F.col("malformed")).select("id", *rl.RAW_COLUMNS).write.mode("overwrite").parquet(f"{out}/articles")
    parsed.filter(F.col("malformed")).select("file_name", "line_no").write.mode("overwrite").parquet(f"{out}/quarantine")
    return parsed


def read_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.read_instances(inputs.tsv_lines(spark, tables_dir))


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.file_inventory(inputs.tsv_lines(spark, tables_dir))


def read_text_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_documents(inputs.query_texts(spark, tables_dir))


def read_word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.read_word_lists(inputs.word_lists(spark, tables_dir))


def read_topic_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_topic_keys(inputs.topic_keys(spark, tables_dir))
