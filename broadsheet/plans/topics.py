"""Jobs over delivered document-topic weights.

Each job validates the weights against the clean corpus and the topic key
table, then runs one analysis.  :func:`prepare_topic_tables` is the stored
form of the same start: it writes the tables the analyses share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import topics as tp
from broadsheet.operators.cohorts import cohort_names
from broadsheet.plans import inputs
from broadsheet.session import materialize, output_dir, replace_output
from broadsheet.sources import delimited
from broadsheet.sources import word_lists as wl
from broadsheet.sources.topic_files import parse_topic_matrix


def _k(spark: SparkSession, tables_dir: str) -> int:
    return inputs.topic_keys(spark, tables_dir).count()


def _valid(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    clean = clean if clean is not None else _meta(spark, tables_dir)
    return tp.validate_doc_topics(inputs.doc_topics(spark, tables_dir), clean, _k(spark, tables_dir))


def _meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-corpus metadata ``(id, region, date, ads, title)``, stored once per job."""
    meta = inputs.clean(spark, tables_dir).select("id", "region", "date", "ads", "title")
    return materialize(meta, spark, "clean_meta")


def _weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid weights with their metadata, stored once per job so analyses read them in one pass."""
    meta = _meta(spark, tables_dir)
    return materialize(tp.weighted_articles(_valid(spark, tables_dir, meta), meta), spark, "weighted")


def _dominant(spark: SparkSession, tables_dir: str, weighted: DataFrame | None = None) -> DataFrame:
    weighted = weighted if weighted is not None else _weighted(spark, tables_dir)
    return tp.dominant_topics(weighted, inputs.topic_keys(spark, tables_dir))


def validate_doc_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store valid weights by id and quarantine the invalid rows with their reason."""
    clean = inputs.clean(spark, tables_dir)
    checked = tp.check_doc_topics(inputs.doc_topics(spark, tables_dir), clean, _k(spark, tables_dir))
    out = output_dir(spark, "validate_doc_topics")
    checked.filter(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    valid = checked.filter(F.col("problem").isNull()).select(
        "id", "theta", tp.argmax("theta").alias("topic"), F.array_max("theta").alias("weight")
    )
    valid.repartition("id").write.mode("overwrite").parquet(f"{out}/weights")
    return spark.read.parquet(f"{out}/weights")


def dominant_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dominant(spark, tables_dir)


def mean_topic_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.mean_topic_weight(_weighted(spark, tables_dir), "year")


def monthly_topic_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.mean_topic_weight(_weighted(spark, tables_dir), "month")


def regional_topic_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.mean_topic_weight(_weighted(spark, tables_dir), "year", ("region",))


def topic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.topic_share(_weighted(spark, tables_dir))


def cohort_topic_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean topic weights of each cohort beside its comparison group.

    Also stores each cohort's series with one column per topic, and its
    articles with their dominant topics.
    """
    weighted = _weighted(spark, tables_dir)
    series = materialize(tp.cohort_series(weighted), spark, "cohort_topic_series")
    out = output_dir(spark, "cohort_tables")
    wide = series.groupBy("cohort", "grain", "period").pivot("topic", list(range(_k(spark, tables_dir)))).agg(F.first("weight"))
    wide.write.partitionBy("cohort").parquet(f"{out}/series")
    dominant = weighted.select(F.explode(cohort_names()).alias("cohort"), "id", "date", "topic", "weight")
    dominant.write.partitionBy("cohort").parquet(f"{out}/dominant")
    return series


def read_topic_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the lines of delivered matrix files as a typed weight table."""
    return materialize(parse_topic_matrix(inputs.topic_matrix_lines(spark, tables_dir)), spark, "topic_matrix")


def weight_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid weight rows of every delivery by reason; the rows themselves are stored apart."""
    delivered = inputs.doc_topics(spark, tables_dir).select(F.lit("doc_topics").alias("source"), "id", "theta")
    files = read_topic_matrix(spark, tables_dir).select(F.col("file_name").alias("source"), "id", "theta")
    weights = delivered.unionByName(files)
    invalid = tp.invalid_weights(weights, _meta(spark, tables_dir), _k(spark, tables_dir))
    return tp.weight_quality(weights, materialize(invalid, spark, "invalid_weights"))


def dominant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.dominant_counts(_dominant(spark, tables_dir))


def dominant_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.dominant_share(_dominant(spark, tables_dir))


def _activity(spark: SparkSession, tables_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    weighted = _weighted(spark, tables_dir)
    means = tp.mean_topic_weight(weighted, "year", by)
    counts = tp.dominant_counts(_dominant(spark, tables_dir, weighted), by)
    return tp.topic_activity(means, counts, by)


def topic_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity(spark, tables_dir)


def significant_topics(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    ranked = tp.significant_topics(_activity(spark, tables_dir), n)
    words = inputs.topic_keys(spark, tables_dir).select(
        F.col("topic").cast("int").alias("topic"), tp.trim_space("words").alias("words")
    )
    return ranked.join(F.broadcast(words), "topic", "left").select("rank", "topic", "score", "words")


def significant_topics_by_region(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    ranked = tp.significant_topics(_activity(spark, tables_dir, ("region",)), n, ("region",))
    return ranked.select("region", "rank", "topic", "score")


def rank_topics_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.rank_topics(mean_topic_weight(spark, tables_dir))


def hottest_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.hottest_topics(mean_topic_weight(spark, tables_dir), 1)


def most_distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.most_distinct_documents(_dominant(spark, tables_dir), 3)


def representative_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    meta = _meta(spark, tables_dir)
    weighted = materialize(tp.weighted_articles(_valid(spark, tables_dir, meta), meta), spark, "weighted")
    return tp.representative_documents(_dominant(spark, tables_dir, weighted), meta, 1)


def top_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.top_topics(topic_share(spark, tables_dir), inputs.topic_keys(spark, tables_dir))


def document_top_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.document_top_topics(_valid(spark, tables_dir), inputs.topic_keys(spark, tables_dir), 5)


def scaled_topic_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.scaled_topic_heatmap(mean_topic_weight(spark, tables_dir))


def topic_year_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.topic_period_matrix(mean_topic_weight(spark, tables_dir))


def region_share_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.region_share_matrix(topic_share(spark, tables_dir))


def contrast_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.contrast_topics(topic_share(spark, tables_dir), 10)


def divergent_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.divergent_topics(topic_share(spark, tables_dir), 10)


def event_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    weighted = _weighted(spark, tables_dir)
    return tp.event_topics(tp.mean_topic_weight(weighted, "year"), tp.topic_share(weighted), 1899, 1902, 10)


def topic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    weighted = _weighted(spark, tables_dir)
    means = tp.mean_topic_weight(weighted, "year")
    return tp.topic_profile(means, _dominant(spark, tables_dir, weighted), 1912, 1921)


def period_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    meta = _meta(spark, tables_dir)
    weighted = materialize(tp.weighted_articles(_valid(spark, tables_dir, meta), meta), spark, "weighted")
    return tp.period_coverage(meta, tp.mean_topic_weight(weighted, "year"))


def keyword_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.keyword_weights(inputs.topic_keys(spark, tables_dir))


def keyword_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.keyword_frequency(inputs.topic_keys(spark, tables_dir), 1000)


def label_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = wl.topic_labels(inputs.word_lists(spark, tables_dir))
    return tp.label_topics(inputs.topic_keys(spark, tables_dir), labels)


def drop_noise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = materialize(inputs.clean(spark, tables_dir), spark, "clean")
    noise = tp.noise_topics(wl.topic_labels(inputs.word_lists(spark, tables_dir)))
    return tp.drop_noise_documents(clean, _valid(spark, tables_dir, clean), noise)


def export_ordered_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the yearly series as one ordered headerless CSV file and read it back numbered."""
    series = mean_topic_weight(spark, tables_dir).select("period", "topic", "weight")
    out = replace_output(spark, "yearly_topic_series", lambda path: delimited.write_csv_ordered(series, path, ["period", "topic"], single_file=True))
    # stored, so that these rows outlive the next export
    lines = materialize(delimited.read_numbered_lines(spark, f"{out}/*.csv"), spark, "export_ordered_series")
    parts = F.split("line", ",")
    return lines.select(
        "line_no",
        F.get(parts, 0).alias("period"),
        F.get(parts, 1).cast("int").alias("topic"),
        F.get(parts, 2).cast("double").alias("weight"),
    )


def prepare_topic_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the weights once, write the five analysis tables, report their row counts.

    Invalid weight rows are quarantined beside the tables.  The years of the
    dominant-topic table must equal the periods of the yearly series.
    """
    out = output_dir(spark, "prepare_topic_tables")
    clean = inputs.clean(spark, tables_dir)
    k = _k(spark, tables_dir)
    checked = tp.check_doc_topics(inputs.doc_topics(spark, tables_dir), clean, k)
    checked.filter(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    valid = checked.filter(F.col("problem").isNull()).select(
        "id", "theta", tp.argmax("theta").alias("topic"), F.array_max("theta").alias("weight")
    )
    valid.write.mode("overwrite").parquet(f"{out}/weights")
    valid = spark.read.parquet(f"{out}/weights")
    weighted = tp.weighted_articles(valid, clean)
    weighted.write.mode("overwrite").parquet(f"{out}/weighted")
    weighted = spark.read.parquet(f"{out}/weighted")
    tables = {
        "weights": valid,
        "dominant": tp.dominant_topics(weighted, inputs.topic_keys(spark, tables_dir)),
        "yearly": tp.mean_topic_weight(weighted, "year"),
        "monthly": tp.mean_topic_weight(weighted, "month"),
        "shares": tp.topic_share(weighted),
    }
    counts = {}
    for name, df in tables.items():
        if name != "weights":
            df.write.mode("overwrite").parquet(f"{out}/{name}")
        counts[name] = spark.read.parquet(f"{out}/{name}").count()
    dom_years = spark.read.parquet(f"{out}/dominant").filter(F.col("period").isNotNull()).select("period").distinct()
    yearly = spark.read.parquet(f"{out}/yearly").select("period").distinct()
    if dom_years.exceptAll(yearly).limit(1).count() or yearly.exceptAll(dom_years).limit(1).count():
        raise RuntimeError("the years of the yearly series differ from the years of the weighted articles")
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table string, rows bigint")
