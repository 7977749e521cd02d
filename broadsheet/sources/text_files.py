"""Unseen article texts, one document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.columns import trim_space


def join_lines(text) -> F.Column:
    """Lines of a text trimmed and joined by single spaces.

    A final newline ends the last line and adds none; a carriage return
    before a newline is part of the line ending; blank lines stay as empty
    strings.
    """
    body = F.regexp_replace(text, r"\r?\n\z", "")
    lines = F.split(body, r"\r?\n", -1)
    return F.array_join(F.transform(lines, trim_space), " ")


def text_documents(files: DataFrame) -> DataFrame:
    """``(path, text)`` rows with each text's lines trimmed and joined."""
    return files.select("path", join_lines(F.col("text")).alias("text"))


def read_text_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path`` as one document ``(path, text)``."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")
    )
    return text_documents(files)
