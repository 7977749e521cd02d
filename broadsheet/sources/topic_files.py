"""Topic key files and delivered document-topic weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from broadsheet.functions.columns import trim_space


def read_topic_keys(keys: DataFrame) -> DataFrame:
    """``(topic, alpha, share, words array, n_words)`` from ``(topic, alpha, words)`` rows.

    ``share`` is alpha over the sum of alpha.  The key table has one row per
    topic, so the total is a window over K rows.
    """
    words = F.filter(F.split(trim_space("words"), " "), lambda w: w != "")
    total = F.sum("alpha").over(Window.partitionBy())
    return keys.select(
        F.col("topic").cast("int").alias("topic"),
        "alpha",
        (F.col("alpha") / total).alias("share"),
        words.alias("words"),
        F.size(words).cast("int").alias("n_words"),
    )


def read_topic_key_file(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read a delimited topic key file: topic, weight, words (words end in a space)."""
    schema = T.StructType(
        [
            T.StructField("topic", T.IntegerType()),
            T.StructField("alpha", T.DoubleType()),
            T.StructField("words", T.StringType()),
        ]
    )
    raw = spark.read.schema(schema).csv(path, sep=sep, quote="", header=False)
    return read_topic_keys(raw)


def topic_words(keys: DataFrame) -> DataFrame:
    """``(topic, words)`` with the words text trimmed, for labelling results."""
    return keys.select(F.col("topic").cast("int").alias("topic"), trim_space("words").alias("words"))


def read_topic_matrix(
    spark: SparkSession, path: str, k: int, keys: tuple[str, ...] = ("index", "id"), sep: str = "\t"
) -> DataFrame:
    """Read key columns followed by ``k`` weights per line, skipping ``#`` lines.

    Serves per-document matrices (``index, id, w0 .. w{k-1}``) and
    per-period ones (``period, w0 ..``); the weights become one array.
    """
    fields = [T.StructField(c, T.StringType()) for c in keys]
    fields += [T.StructField(f"w{i}", T.DoubleType()) for i in range(k)]
    raw = spark.read.schema(T.StructType(fields)).csv(path, sep=sep, comment="#", header=False)
    return raw.select(*keys, F.array(*[F.col(f"w{i}") for i in range(k)]).alias("theta"))


def parse_topic_matrix(lines: DataFrame) -> DataFrame:
    """Weights ``(file_name, line_no, doc_index, id, theta)`` from the lines of delivered matrix files.

    A line holds the document's index, its article id and one weight per
    topic, joined by tabs.  Comments and empty lines are left out.  What is
    not a number becomes null in its place, and ``theta`` is as long as the
    line says: judging the rows is left to their users.
    """
    line = F.regexp_replace("line", r"\r\z", "")
    rows = lines.select("file_name", "line_no", line.alias("_line")).filter("_line != '' and not startswith(_line, '#')")
    rows = rows.select("file_name", "line_no", F.split("_line", "\t").alias("_fields"))

    def number(field: F.Column, pattern: str, kind: str) -> F.Column:
        return F.when(field.rlike(rf"\A{pattern}\z"), field.try_cast(kind))

    weights = F.slice("_fields", F.lit(3), F.greatest(F.size("_fields") - 2, F.lit(0)))
    return rows.select(
        "file_name", "line_no",
        number(F.get("_fields", F.lit(0)), "[0-9]+", "bigint").alias("doc_index"),
        number(F.get("_fields", F.lit(1)), "[0-9]+", "bigint").alias("id"),
        F.transform(weights, lambda w: number(w, r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", "double")).alias("theta"),
    )
