"""Jobs over the raw and clean corpus.

Every job takes a Spark session and the folder of archive tables, and
returns a DataFrame.  Jobs that store results write them under the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import clean as cl
from broadsheet.operators import cohorts as co
from broadsheet.operators import profile as pr
from broadsheet.plans import inputs
from broadsheet.session import materialize, output_dir, replace_output
from broadsheet.sources import delimited
from broadsheet.sources.directory import publisher_regions as _publisher_regions


def clean_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw articles, store the clean table and its cleaning report."""
    raw = inputs.raw_articles(spark, tables_dir)
    out = output_dir(spark, "clean_corpus")
    cl.clean_corpus(raw, inputs.regions(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/clean")
    cl.cleaning_report(raw).write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/clean")


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cleaning_report(inputs.raw_articles(spark, tables_dir))


def publisher_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publisher_regions(spark.read.parquet(f"{tables_dir}/directory_pages.parquet"))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = inputs.raw_articles(spark, tables_dir)
    return pr.null_profile(raw, "raw").unionByName(
        pr.null_profile(inputs.clean(spark, tables_dir), "clean")
    )


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.duplicate_keys(inputs.raw_articles(spark, tables_dir))


def duplicate_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.duplicate_similarity(inputs.raw_articles(spark, tables_dir))


def publisher_domain_check(spark: SparkSession, tables_dir: str, expected: int = 68) -> DataFrame:
    return pr.domain_check(inputs.raw_articles(spark, tables_dir), "publisher", expected)


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.date_range(inputs.clean(spark, tables_dir))


def length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.length_stats(inputs.dedup(spark, tables_dir))


def approx_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.approx_length_stats(inputs.dedup(spark, tables_dir))


def length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.length_histogram(inputs.dedup(spark, tables_dir))


def ads_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.label_share(inputs.clean(spark, tables_dir), "ads")


def articles_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.documents_per_period(inputs.clean(spark, tables_dir))


def issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.issues(inputs.clean(spark, tables_dir))


def articles_per_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.articles_per_issue(issues(spark, tables_dir))


def issues_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.issues_by(issues(spark, tables_dir))


def issues_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.issues_per_period(issues(spark, tables_dir), "region")


def top_regions_issue_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.top_groups_series(issues(spark, tables_dir), 4)


def preview_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.preview(inputs.clean(spark, tables_dir), 20)


def corpus_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary computed in a single aggregation over the per-id table."""
    raw = inputs.raw_articles(spark, tables_dir)
    per_id = cl.best_rows(raw)
    kept = F.col("best").isNotNull() & (-F.col("best.neg_len") >= cl.MIN_CHARS)
    rows = per_id.select(
        "n_rows",
        kept.alias("k"),
        F.col("best.publisher").alias("publisher"),
        cl.parse_date(F.col("best.time")).alias("date"),
        cl.flag_ads(F.col("best.title")).alias("ads"),
    )
    both = cl.attach_region(rows, inputs.regions(spark, tables_dir))
    k = F.col("k")
    dated = k & F.col("date").isNotNull()
    issue = F.when(dated, F.struct("publisher", "date"))
    agg = both.agg(
        F.sum("n_rows").cast("bigint").alias("raw_rows"),
        F.count_if(k).alias("articles"),
        F.count_if(k & F.col("ads")).alias("ads"),
        F.count_distinct(issue).alias("issues"),
        F.count_distinct(F.when(k, F.col("publisher"))).alias("publishers"),
        F.count_distinct(F.when(k, F.col("region"))).alias("regions"),
        F.min(F.when(k, F.col("date"))).alias("first_date"),
        F.max(F.when(k, F.col("date"))).alias("last_date"),
        F.count_distinct(F.when(dated, F.year("date"))).alias("years"),
        F.count_distinct(F.when(dated, F.date_format("date", "yyyy-MM"))).alias("months"),
        F.count_if(dated).alias("_dated"),
    )
    return agg.select(
        "raw_rows", "articles", "ads", "issues", "publishers", "regions",
        "first_date", "last_date", "years", "months",
        F.try_divide(F.col("_dated").cast("double"), F.col("issues")).alias("per_issue"),
    )


def sample_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.sample_corpus(inputs.clean(spark, tables_dir), 0.2, 1)


def sample_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.sample_balance(inputs.clean(spark, tables_dir), 0.2, 1)


def build_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the sample's text half as TSV and metadata half as CSV, both ordered by id.

    The sample is stored once, so both exports and the line-count check read
    the same rows.  The exports replace those of the last run once their line
    counts are right.
    """
    sample = materialize(co.sample_corpus(inputs.clean(spark, tables_dir), 0.2, 1), spark, "build_training_set")
    text, meta = co.split_text_meta(sample)
    text = text.select("id", delimited.one_line(F.col("title")).alias("title"),
                       delimited.one_line(F.col("content")).alias("content"))
    n = sample.count()

    def write(path: str) -> None:
        delimited.write_lines(text, f"{path}/text", "\t", ["id"])
        delimited.write_table(meta.orderBy("id"), f"{path}/meta", compression=None)
        for part in ("text", "meta"):
            lines = delimited.count_lines(spark, f"{path}/{part}")
            if lines != n:
                raise RuntimeError(f"{part} export has {lines} lines for {n} sampled articles")

    replace_output(spark, "training_set", write)
    return text


def build_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every cohort partitioned by name, check membership, return the members."""
    out = output_dir(spark, "build_cohorts")
    clean = inputs.clean(spark, tables_dir)
    co.build_cohorts(clean).write.mode("overwrite").partitionBy("cohort").parquet(out)
    written = spark.read.parquet(out)
    bad = co.cohort_violations(written, clean).limit(1).count()
    if bad:
        raise RuntimeError("a written cohort holds an article outside its definition")
    return written.select("cohort", "id", "title", "content")


def fetch_documents(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    """Look up articles by id; by default the ids that carry delivered topic weights."""
    if ids is None:
        ids = inputs.doc_topics(spark, tables_dir).select("id")
    return co.fetch_documents(inputs.clean(spark, tables_dir), ids, 2000)


def read_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the clean corpus through headerless gzip CSV with a fixed schema."""
    out = output_dir(spark, "read_clean_table")
    delimited.write_table(inputs.clean(spark, tables_dir), out, ",", "gzip")
    return delimited.read_table(spark, out, delimited.CLEAN_SCHEMA, ",")
