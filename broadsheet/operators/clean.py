"""From raw articles to the clean corpus.

Cleaning drops rows without content, keeps one row per id and drops short
content, then derives the date, the advertisement flag, the headline and the
region.  All of it is one aggregation on ``id`` (with map-side combining, so a
hot id never lands whole in one task) and a broadcast join to the small
region dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.columns import clean_title, flag_ads, parse_date

# Shortest content, in characters, that the clean corpus keeps.
MIN_CHARS = 160

# Region given to publishers the directory does not list.
UNKNOWN_REGION = "unknown"

CLEAN_COLUMNS = ["id", "publisher", "region", "date", "ads", "title", "content"]


def _null_last(c: str):
    return [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]


def best_rows(raw: DataFrame) -> DataFrame:
    """One row per id with its row counts and its best row with content.

    ``best`` is the row with the longest content, then the smallest content
    in code-point order, then the smallest url, time and title (nulls last).
    It is null for ids whose rows all lack content.  ``n_rows`` counts all
    rows of the id and ``n_content`` those with content.
    """
    has_content = F.col("content").isNotNull()
    key = F.struct(
        (-F.length("content")).alias("neg_len"),
        F.col("content").alias("content"),
        *_null_last("url"), *_null_last("time"), *_null_last("title"),
        *_null_last("publisher"),
    )
    return raw.groupBy("id").agg(
        F.min(F.when(has_content, key)).alias("best"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(has_content).alias("n_content"),
    )


def deduplicated(raw: DataFrame) -> DataFrame:
    """The single row per id that cleaning keeps, before the length rule."""
    b = best_rows(raw).filter(F.col("best").isNotNull())
    return b.select(
        "id",
        *[F.col(f"best.{c}").alias(c) for c in ("url", "publisher", "time", "title", "content")],
    )


def attach_region(df: DataFrame, regions: DataFrame, default: str = UNKNOWN_REGION) -> DataFrame:
    """Left join on publisher, filling unlisted publishers with ``default``.

    The dimension holds one row per listed newspaper, so it is broadcast.
    """
    dim = F.broadcast(regions.select("publisher", F.col("region").alias("_region")))
    joined = df.join(dim, "publisher", "left")
    return joined.withColumn("region", F.coalesce("_region", F.lit(default))).drop("_region")


def derive_clean(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Date, advertisement flag, headline and region of deduplicated rows."""
    derived = rows.select(
        "id", "publisher",
        parse_date("time").alias("date"),
        flag_ads("title").alias("ads"),
        clean_title("title").alias("title"),
        "content",
    )
    return attach_region(derived, regions).select(*CLEAN_COLUMNS)


def clean_corpus(raw: DataFrame, regions: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The clean corpus ``(id, publisher, region, date, ads, title, content)``."""
    kept = deduplicated(raw).filter(F.length("content") >= min_chars)
    return derive_clean(kept, regions)


def cleaning_report(raw: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Rows in, removed by each rule in order, and kept, with percentages.

    Removed rows count once, under the first rule that removes them.  The
    figures come from one pass over the per-id table of :func:`best_rows`.
    """
    per_id = best_rows(raw)
    kept = F.col("best").isNotNull() & (-F.col("best.neg_len") >= min_chars)
    short = F.col("best").isNotNull() & (-F.col("best.neg_len") < min_chars)
    totals = per_id.agg(
        F.sum("n_rows").alias("raw"),
        (F.sum("n_rows") - F.sum("n_content")).alias("null_content"),
        (F.sum("n_content") - F.count_if(F.col("best").isNotNull())).alias("duplicate_id"),
        F.count_if(short).alias("short_content"),
        F.count_if(kept).alias("kept"),
    )
    steps = ["raw", "null_content", "duplicate_id", "short_content", "kept"]
    rows = totals.select(
        F.col("raw").alias("_raw"),
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("step"), F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("rows"))
            for s in steps
        ])),
    )
    return rows.select(
        "step", "rows",
        F.round(F.try_divide(F.col("rows") * 100.0, F.col("_raw")), 2).alias("percent"),
    )
