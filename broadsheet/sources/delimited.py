"""Headerless delimited files: the clean table, exports and training text.

Parquet is the default format between jobs; these writers serve outside
tools that read delimited text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("ads", T.BooleanType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

# Options that keep text exact through a CSV round trip: values quoted only
# when needed, so a null is an empty field and an empty string is "";
# no white-space trimming; records may span lines, and with the line
# separator fixed a carriage return inside a value is kept as it is.
_WRITE_CSV = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
}

# Marker the reader returns for a quoted empty field, turned back into "".
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

_READ_CSV = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "multiLine": "true",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def write_table(df: DataFrame, path: str, sep: str = ",", compression: str | None = "gzip") -> None:
    """Overwrite ``path`` with headerless delimited files that keep text exact."""
    w = df.write.mode("overwrite").options(**_WRITE_CSV).option("sep", sep)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType = CLEAN_SCHEMA, sep: str = ",") -> DataFrame:
    """Read headerless delimited files with a fixed schema (never inferred)."""
    df = spark.read.schema(schema).options(**_READ_CSV).option("sep", sep).csv(path)
    cols = [
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def one_line(c) -> F.Column:
    """Text with every tab, carriage return and newline replaced by one space; null stays null."""
    return F.regexp_replace(c, r"[\t\r\n]", " ")


def write_lines(df: DataFrame, path: str, sep: str, order_by: list[str]) -> None:
    """Overwrite ``path`` with headerless lines, the values joined by ``sep``.

    The rows are range-partitioned and sorted, so part files in name order
    hold the lines in key order.  Values must not contain ``sep`` or line
    breaks (see :func:`one_line`).
    """
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    lines = df.orderBy(*order_by).select(F.concat_ws(sep, *cols).alias("value"))
    lines.write.mode("overwrite").text(path)


def write_csv_ordered(df: DataFrame, path: str, order_by: list[str], single_file: bool = False) -> None:
    """Overwrite ``path`` with headerless CSV in key order.

    ``single_file`` gathers the sorted rows into one file; use it only for
    results of bounded size, such as per-period series.
    """
    sorted_df = df.repartition(1).sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
    sorted_df.write.mode("overwrite").option("header", "false").csv(path)


def count_lines(spark: SparkSession, path: str) -> int:
    """Number of lines in the text files under ``path``."""
    return spark.read.text(path).count()


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of one small file, numbered from 1 in file order."""
    whole = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    return whole.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )
