"""Samples, cohorts and lookups over the clean corpus."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.columns import unit_hash
from broadsheet.operators.clean import UNKNOWN_REGION

# The war-years cohort: non-advertisements dated in this inclusive range.
WAR_START = dt.date(1912, 1, 1)
WAR_END = dt.date(1921, 12, 31)


def sample_corpus(df: DataFrame, fraction: float = 0.2, seed: int = 1, key: str = "id") -> DataFrame:
    """Bernoulli sample by a hash of key and seed; the same ids whatever the partitioning."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.filter(unit_hash(F.col(key), seed) < fraction)


def sample_balance(clean: DataFrame, fraction: float = 0.2, seed: int = 1) -> DataFrame:
    """How well :func:`sample_corpus` represents the corpus by year, region, publisher and advertisement flag.

    One row ``(dimension, value, articles, sampled, corpus_share,
    sample_share)`` per value that occurs, all counted in one pass; missing
    values are the text ``null``.
    """
    values = {"year": F.date_format("date", "yyyy"), "region": F.col("region"), "publisher": F.col("publisher"), "ads": F.col("ads").cast("string")}
    listed = F.array(*(F.struct(F.lit(name).alias("dimension"), F.coalesce(value, F.lit("null")).alias("value")) for name, value in values.items()))
    counts = clean.select((unit_hash(F.col("id"), seed) < fraction).alias("drawn"), F.inline(listed)).groupBy("dimension", "value").agg(
        F.count("*").alias("articles"), F.count_if("drawn").alias("sampled")
    )
    share = lambda name: F.try_divide(name, F.sum(name).over(Window.partitionBy("dimension")))
    return counts.withColumns({"corpus_share": share("articles"), "sample_share": share("sampled")})


def split_text_meta(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The text half ``(id, title, content)`` and the metadata half ``(id, publisher, region, date, ads)``."""
    return (
        df.select("id", "title", "content"),
        df.select("id", "publisher", "region", "date", "ads"),
    )


def in_dates(start: dt.date = WAR_START, end: dt.date = WAR_END, exclude_ads: bool = True) -> F.Column:
    """Predicate of the date cohort; null dates (and null flags) fall outside."""
    within = F.col("date").between(F.lit(start), F.lit(end))
    return (within & ~F.col("ads")) if exclude_ads else within


def cohort_names(start: dt.date = WAR_START, end: dt.date = WAR_END) -> F.Column:
    """Cohorts of one article: ``wwi``, ``ads`` and its region unless unknown."""
    none = F.array().cast("array<string>")
    return F.concat(
        F.when(in_dates(start, end), F.array(F.lit("wwi"))).otherwise(none),
        F.when(F.col("ads"), F.array(F.lit("ads"))).otherwise(none),
        F.when(F.col("region") != UNKNOWN_REGION, F.array(F.col("region"))).otherwise(none),
    )


def build_cohorts(clean: DataFrame) -> DataFrame:
    """``(cohort, id, title, content)``: one row per cohort an article belongs to.

    All cohorts come from a single scan: each row carries the array of its
    cohort names, which is exploded.
    """
    return clean.select(
        F.explode(cohort_names()).alias("cohort"), "id", "title", "content"
    )


def cohort_violations(written: DataFrame, clean: DataFrame) -> DataFrame:
    """Members of a written cohort that do not satisfy its predicate (empty when correct)."""
    meta = clean.select("id", "region", "date", "ads")
    joined = written.select("cohort", "id").join(meta, "id", "left")
    wrong = (
        ((F.col("cohort") == "wwi") & ~F.coalesce(in_dates(), F.lit(False)))
        | ((F.col("cohort") == "ads") & ~F.coalesce(F.col("ads"), F.lit(False)))
        | (~F.col("cohort").isin("wwi", "ads") & (F.col("cohort") != F.col("region")))
    )
    return joined.filter(wrong | F.col("region").isNull())


def fetch_documents(clean: DataFrame, ids, max_chars: int = 2000) -> DataFrame:
    """Clean articles whose id is listed, with content cut to ``max_chars``.

    ``ids`` is a list of ids or a DataFrame with an ``id`` column; repeats
    count once.  A list becomes an ``isin`` filter that reaches the scan; a
    DataFrame a semi join.
    """
    if isinstance(ids, DataFrame):
        rows = clean.join(ids.select("id").distinct(), "id", "left_semi")
    else:
        rows = clean.filter(F.col("id").isin(sorted(set(int(i) for i in ids))))
    return rows.select(
        "id", "publisher", "date", "title",
        F.substring("content", 1, max_chars).alias("snippet"),
    )
