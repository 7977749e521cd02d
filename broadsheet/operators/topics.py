"""Analyses of document-topic weights: validation, series, shares and rankings.

Weights are kept as one ``theta`` array per document.  Aggregations explode
the array and aggregate in the same stage, so only per-(group, topic) partial
sums are shuffled, never the N x K long form.  Per-group top-k uses a
``row_number`` filter, which Spark plans as a group limit applied before the
shuffle; global top-k uses ``orderBy().limit()``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.columns import argmax, minmax_scaled, period_key, short_label, trim_space
from broadsheet.operators.clean import UNKNOWN_REGION
from broadsheet.operators.cohorts import WAR_END, WAR_START
from broadsheet.operators.quantiles import exact_quantiles
from broadsheet.session import materialize

# A document's weights must sum to 1 within this tolerance to be valid.
SUM_TOLERANCE = 1e-4


def _theta_sum(theta: F.Column) -> F.Column:
    return F.aggregate(theta, F.lit(0.0), lambda acc, x: acc + x)


def theta_problem(theta: F.Column, k: int) -> F.Column:
    """Why a weight vector is invalid (``length``, ``value``, ``sum``), or null when valid."""
    bad_value = F.exists(theta, lambda x: x.isNull() | F.isnan(x) | (x < 0))
    return (
        F.when(theta.isNull() | (F.size(theta) != k), F.lit("length"))
        .when(bad_value, F.lit("value"))
        .when(F.abs(_theta_sum(theta) - 1.0) > SUM_TOLERANCE, F.lit("sum"))
    )


def check_doc_topics(doc_topics: DataFrame, clean: DataFrame, k: int) -> DataFrame:
    """Every distinct ``(id, theta)`` row with its problem, null for valid rows.

    Identical repeats count once.  An id with two different valid rows makes
    both invalid (``conflict``); rows of ids outside the clean corpus are
    ``orphan``.
    """
    distinct_rows = doc_topics.select("id", "theta").dropDuplicates(["id", "theta"])
    checked = distinct_rows.withColumn("problem", theta_problem(F.col("theta"), k))
    per_id = Window.partitionBy("id")
    checked = checked.withColumn("_valid_rows", F.count_if(F.col("problem").isNull()).over(per_id))
    ids = clean.select("id", F.lit(True).alias("_known"))
    out = checked.join(ids, "id", "left")
    problem = (
        F.when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.col("_known").isNull(), F.lit("orphan"))
        .when(F.col("_valid_rows") > 1, F.lit("conflict"))
    )
    return out.select("id", "theta", problem.alias("problem"))


#: Why a delivered row of weights can be invalid, in the order in which the reasons are tried.
WEIGHT_PROBLEMS = ("length", "value", "sum", "orphan", "conflict")


def invalid_weights(weights: DataFrame, clean: DataFrame, k: int) -> DataFrame:
    """The invalid rows ``(source, id, theta, reason, rows)`` of several deliveries.

    ``weights`` is ``(source, id, theta)``; ``rows`` counts identical rows.
    Two different rows of one id conflict only within their source.
    """
    rows = weights.groupBy("source", "id", "theta").agg(F.count(F.lit(1)).alias("rows"))
    known = clean.select("id", F.lit(True).alias("_known"))
    orphan = F.when(F.col("_known").isNull(), F.lit("orphan"))
    checked = rows.join(known, "id", "left").withColumn("reason", F.coalesce(theta_problem(F.col("theta"), k), orphan))
    rivals = checked.filter("reason is null").groupBy("source", "id").count().filter("count > 1")
    checked = checked.join(rivals, ["source", "id"], "left")
    reason = F.coalesce("reason", F.when(F.col("count").isNotNull(), F.lit("conflict")))
    return checked.select("source", "id", "theta", reason.alias("reason"), "rows").filter("reason is not null")


def weight_quality(weights: DataFrame, invalid: DataFrame) -> DataFrame:
    """``(source, reason, rows, percent)``: invalid rows per delivery, every reason listed."""
    totals = weights.groupBy("source").agg(F.count(F.lit(1)).alias("_total"))
    counts = invalid.groupBy("source").agg(*[F.sum(F.when(F.col("reason") == r, F.col("rows"))).alias(r) for r in WEIGHT_PROBLEMS])
    listed = F.array(*[F.struct(F.lit(r).alias("reason"), F.coalesce(r, F.lit(0)).cast("bigint").alias("rows")) for r in WEIGHT_PROBLEMS])
    report = totals.join(counts, "source", "left").select("source", "_total", F.inline(listed))
    return report.select("source", "reason", "rows", (100.0 * F.col("rows") / F.col("_total")).alias("percent"))


def validate_doc_topics(doc_topics: DataFrame, clean: DataFrame, k: int) -> DataFrame:
    """Valid weights ``(id, theta, topic, weight)``: one row per id with its dominant topic."""
    ok = check_doc_topics(doc_topics, clean, k).filter(F.col("problem").isNull())
    return ok.select(
        "id", "theta", argmax("theta").alias("topic"), F.array_max("theta").alias("weight")
    )


def weighted_articles(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Valid weights joined to their article's region, date and advertisement flag."""
    meta = clean.select("id", "region", "date", "ads")
    return valid.join(meta, "id")


def dominant_topics(weighted: DataFrame, keys: DataFrame) -> DataFrame:
    """``(id, region, period, topic, weight, words)`` of every weighted article."""
    words = F.broadcast(keys.select(F.col("topic").cast("int").alias("topic"), trim_space("words").alias("words")))
    rows = weighted.select(
        "id", "region", period_key("date", "year").alias("period"), "topic", "weight"
    )
    return rows.join(words, "topic", "left").select("id", "region", "period", "topic", "weight", "words")


def mean_topic_weight(weighted: DataFrame, grain: str = "year", by: tuple[str, ...] = ()) -> DataFrame:
    """Mean weight per period (and ``by`` groups) and topic, each article counting once.

    Articles without a date are left out; empty periods are absent.
    """
    dated = weighted.filter(F.col("date").isNotNull())
    long = dated.select(*by, period_key("date", grain).alias("period"), F.posexplode("theta").alias("topic", "w"))
    agg = long.groupBy(*by, "period", "topic").agg(
        F.avg("w").alias("weight"), F.count(F.lit(1)).alias("articles")
    )
    return agg.select(*by, "period", F.col("topic").cast("int").alias("topic"), "weight", "articles")


def _states(start: dt.date, end: dt.date) -> list[F.Column]:
    within = F.col("date").between(F.lit(start), F.lit(end))
    wwi = F.when(within & ~F.col("ads"), F.lit("in")).when(
        F.col("date").isNotNull() & ~within, F.lit("out")
    )
    return [wwi.alias("wwi_state"), F.col("ads").alias("ads_state")]


def topic_share(weighted: DataFrame, start: dt.date = WAR_START, end: dt.date = WAR_END) -> DataFrame:
    """Share of total weight per topic for each cohort and its comparison group.

    One pass groups the weights by region, date state and advertisement flag;
    every cohort (``all``, ``wwi``, ``wwi_others``, ``ads``, ``ads_others``,
    each region and ``others:<region>``) is then summed from that small table.
    """
    long = weighted.select(
        "region", *_states(start, end), F.posexplode("theta").alias("topic", "w")
    )
    g = long.groupBy("region", "wwi_state", "ads_state", "topic").agg(
        F.sum("w").alias("s"), F.count(F.lit(1)).alias("n")
    )
    # The grouped table is small (regions x 3 x 3 x K) and feeds every cohort:
    # store it once so the weights are read in a single pass.
    g = materialize(g, weighted.sparkSession, "topic_share_groups")

    def cohort(name, cond=None):
        part = g if cond is None else g.filter(cond)
        return part.groupBy("topic").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).select(
            F.lit(name).alias("cohort"), "topic", "s", "n"
        )

    parts = [
        cohort("all"),
        cohort("wwi", F.col("wwi_state") == "in"),
        cohort("wwi_others", F.col("wwi_state") == "out"),
        cohort("ads", F.col("ads_state")),
        cohort("ads_others", ~F.col("ads_state")),
    ]
    per_region = g.groupBy("region", "topic").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    named = per_region.filter(F.col("region") != UNKNOWN_REGION)
    parts.append(named.select(F.col("region").alias("cohort"), "topic", "s", "n"))
    a = named.select(F.col("region").alias("ra"), "topic")
    b = per_region.select(F.col("region").alias("rb"), "topic", "s", "n")
    others = a.join(b, "topic").filter(F.col("ra") != F.col("rb")).groupBy("ra", "topic").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n")
    )
    parts.append(others.select(F.concat(F.lit("others:"), F.col("ra")).alias("cohort"), "topic", "s", "n"))
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    total = F.sum("s").over(Window.partitionBy("cohort"))
    return allc.filter(F.col("n") > 0).select(
        "cohort", F.col("topic").cast("int").alias("topic"),
        (F.col("s") / total).alias("share"), F.col("n").cast("bigint").alias("articles"),
    )


def cohort_series(weighted: DataFrame, start: dt.date = WAR_START, end: dt.date = WAR_END) -> DataFrame:
    """Yearly and monthly mean weights of each cohort beside its comparison group.

    Cohorts are ``wwi``, ``ads`` and every known region; each is compared
    with the articles outside it.  The weights are summed by region, date
    state, advertisement flag and month in one pass; that table is bounded by
    the calendar, and all cohorts and years are summed from it.  A side
    without articles in a period has a null weight; a cohort without articles
    has no rows.
    """
    month = period_key("date", "month").alias("month")
    long = weighted.filter(F.col("date").isNotNull()).select("region", *_states(start, end), month, F.posexplode("theta").alias("topic", "w"))
    sums = long.groupBy("region", "wwi_state", "ads_state", "month", "topic").agg(F.sum("w").alias("s"), F.count(F.lit(1)).alias("n"))
    sums = materialize(sums, weighted.sparkSession, "cohort_series_groups")
    # as many as the directory page lists
    regions = [r["region"] for r in sums.filter(F.col("region") != UNKNOWN_REGION).select("region").distinct().collect()]

    def sides(table: DataFrame, cohort: F.Column, inside: F.Column) -> DataFrame:
        return table.select("*", cohort.alias("cohort")).select("cohort", inside.alias("inside"), "month", "topic", "s", "n")

    per_region = sums.groupBy("region", "month", "topic").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    names = F.array(*[F.lit(r) for r in regions]).cast("array<string>")
    both = sides(sums, F.lit("wwi"), F.col("wwi_state") == "in").unionByName(sides(sums, F.lit("ads"), F.col("ads_state")))
    both = both.unionByName(sides(per_region, F.explode(names), F.col("region") == F.col("cohort"))).filter("inside is not null")
    grains = F.array(
        F.struct(F.lit("year").alias("grain"), F.split_part("month", F.lit("-"), F.lit(1)).alias("period")),
        F.struct(F.lit("month").alias("grain"), F.col("month").alias("period")),
    )
    both = both.select("cohort", "inside", "topic", "s", "n", F.inline(grains))
    totals = [F.sum(F.when(F.col("inside") == side, F.col(c))).alias(f"{c}_{name}") for side, name in ((True, "in"), (False, "out")) for c in "sn"]
    series = both.groupBy("cohort", "grain", "period", "topic").agg(*totals)
    series = series.join(both.filter("inside").select("cohort").distinct(), "cohort", "left_semi")
    return series.select(
        "cohort", "grain", "period", F.col("topic").cast("int").alias("topic"),
        (F.col("s_in") / F.col("n_in")).alias("weight"), F.coalesce("n_in", F.lit(0)).cast("bigint").alias("articles"),
        (F.col("s_out") / F.col("n_out")).alias("others_weight"), F.coalesce("n_out", F.lit(0)).cast("bigint").alias("others_articles"),
    )


def dominant_counts(dominant: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Articles per period (and ``by`` groups) and dominant topic; null periods left out."""
    return dominant.filter(F.col("period").isNotNull()).groupBy(*by, "period", "topic").agg(
        F.count(F.lit(1)).alias("count")
    )


def dominant_share(dominant: DataFrame) -> DataFrame:
    """Articles per dominant topic and their fraction of all, to 4 places."""
    counts = dominant.groupBy("topic").agg(F.count(F.lit(1)).alias("articles"))
    total = F.sum("articles").over(Window.partitionBy())
    return counts.select("topic", "articles", F.round(F.col("articles") / total, 4).alias("fraction"))


def topic_activity(means: DataFrame, counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Full join of mean weights and dominant counts, zero-filled, with ``value = weight x count``."""
    keys = [*by, "period", "topic"]
    j = means.select(*keys, "weight").join(counts.select(*keys, "count"), keys, "full")
    w = F.coalesce("weight", F.lit(0.0))
    c = F.coalesce("count", F.lit(0)).cast("bigint")
    return j.select(*keys, w.alias("weight"), c.alias("count"), (w * c).alias("value"))


def _ranked(df: DataFrame, score: str, n: int, by: tuple[str, ...] = (), tie: str = "topic") -> DataFrame:
    w = Window.partitionBy(*by).orderBy(F.round(score, 12).desc_nulls_last(), F.col(tie))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def significant_topics(activity: DataFrame, n: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """Topics ranked by the sample standard deviation of yearly activity."""
    scores = activity.groupBy(*by, "topic").agg(F.stddev_samp("value").alias("score"))
    return _ranked(scores, "score", n, by)


def rank_topics(means: DataFrame) -> DataFrame:
    """Rank of each topic within its period by mean weight, ties by smaller topic."""
    w = Window.partitionBy("period").orderBy(F.round("weight", 12).desc(), F.col("topic"))
    return means.select("period", "topic", "weight", F.row_number().over(w).cast("int").alias("rank"))


def hottest_topics(means: DataFrame, n: int = 1) -> DataFrame:
    """Full series of every topic ranked in the top ``n`` of some period."""
    ranked = rank_topics(means).withColumn("top", F.col("rank") <= n)
    on_top = ranked.groupBy("topic").agg(F.count_if("top").alias("periods_on_top")).filter(
        F.col("periods_on_top") > 0
    )
    return ranked.join(on_top, "topic").select("topic", "period", "weight", "top", "periods_on_top")


def top_rows(df: DataFrame, order: list, n: int, by: list[str]) -> DataFrame:
    """The first ``n`` rows by ``order`` within each ``by`` group, numbered ``rank``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def most_distinct_documents(dominant: DataFrame, n: int = 3) -> DataFrame:
    """Articles with the highest dominant weight: scope ``all`` and each region."""
    order = [F.col("weight").desc(), F.col("id")]
    overall = dominant.orderBy(*order).limit(n)
    overall = overall.select(
        F.lit("all").alias("scope"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", "topic", "weight",
    )
    regional = top_rows(dominant, order, n, ["region"]).select(
        F.col("region").alias("scope"), "rank", "id", "topic", "weight"
    )
    return overall.unionByName(regional)


def representative_documents(dominant: DataFrame, clean: DataFrame, n: int = 1) -> DataFrame:
    """For each topic the ``n`` articles it dominates most strongly, with their titles."""
    best = top_rows(dominant, [F.col("weight").desc(), F.col("id")], n, ["topic"])
    titles = clean.select("id", "title")
    return best.join(titles, "id", "left").select("topic", "rank", "id", "weight", "title")


def top_topics(shares: DataFrame, keys: DataFrame, n_main: int = 20, n_region: int = 4) -> DataFrame:
    """Heaviest topics: ``n_main`` for ``all``, ``wwi`` and ``ads``, ``n_region`` for each region."""
    main = ["all", "wwi", "ads"]
    keep = ~F.col("cohort").startswith("others:") & ~F.col("cohort").isin("wwi_others", "ads_others")
    ranked = top_rows(shares.filter(keep), [F.round("share", 12).desc(), F.col("topic")], n_main, ["cohort"])
    limit = F.when(F.col("cohort").isin(*main), F.lit(n_main)).otherwise(F.lit(n_region))
    ranked = ranked.filter(F.col("rank") <= limit)
    words = F.broadcast(keys.select(F.col("topic").cast("int").alias("topic"), trim_space("words").alias("words")))
    return ranked.join(words, "topic", "left").select("cohort", "rank", "topic", "share", "words")


def document_top_topics(valid: DataFrame, keys: DataFrame, n: int = 5, *more: str) -> DataFrame:
    """Each article's ``n`` heaviest topics, found inside the row by sorting its weights; columns ``more`` are kept."""
    pairs = F.transform("theta", lambda x, i: F.struct((-x).alias("k"), i.cast("int").alias("topic"), x.alias("weight")))
    top = F.slice(F.array_sort(pairs), 1, n)
    rows = valid.select("id", *more, F.posexplode(top).alias("pos", "t")).select(
        "id", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.topic").alias("topic"), F.col("t.weight").alias("weight"), *more,
    )
    words = F.broadcast(keys.select(F.col("topic").cast("int").alias("topic"), trim_space("words").alias("words")))
    return rows.join(words, "topic", "left").select("id", "rank", "topic", "weight", "words", *more)


def scaled_within(df: DataFrame, value: str, by: list[str], name: str = "scaled") -> DataFrame:
    """Min-max scaling of ``value`` within ``by`` groups (0 when the group is constant)."""
    w = Window.partitionBy(*by)
    return df.withColumn(name, minmax_scaled(F.col(value), F.min(value).over(w), F.max(value).over(w)))


def scaled_topic_heatmap(means: DataFrame) -> DataFrame:
    return scaled_within(means.select("period", "topic", "weight"), "weight", ["period"])


def topic_period_matrix(means: DataFrame) -> DataFrame:
    """Topic by period matrix of mean weights, one column per period."""
    return means.groupBy("topic").pivot("period").agg(F.first("weight")).orderBy("topic")


def region_share_matrix(shares: DataFrame) -> DataFrame:
    """Region cohort shares side by side, one column per region."""
    regions = shares.filter(
        ~F.col("cohort").startswith("others:")
        & ~F.col("cohort").isin("all", "wwi", "wwi_others", "ads", "ads_others")
    )
    return regions.groupBy("topic").pivot("cohort").agg(F.first("share")).orderBy("topic")


def contrast_topics(shares: DataFrame, n: int = 10) -> DataFrame:
    """Topics whose share differs most between a cohort and its comparison group."""
    s = shares.select("cohort", "topic", "share")
    others = s.select(
        F.when(F.col("cohort") == "wwi_others", F.lit("wwi"))
        .when(F.col("cohort") == "ads_others", F.lit("ads"))
        .when(F.col("cohort").startswith("others:"), F.expr("substr(cohort, 8)"))
        .alias("cohort"),
        "topic", F.col("share").alias("others_share"),
    ).filter(F.col("cohort").isNotNull())
    cohorts = s.filter(
        ~F.col("cohort").startswith("others:") & ~F.col("cohort").isin("all", "wwi_others", "ads_others")
    ).withColumnRenamed("share", "cohort_share")
    pairs = cohorts.join(others, ["cohort", "topic"])
    score = F.when(F.col("cohort_share") == 0, F.lit(None).cast("double")).otherwise(
        F.abs(F.col("cohort_share") - F.col("others_share")) / F.col("cohort_share")
    )
    pairs = pairs.withColumn("score", score)
    return _ranked(pairs, "score", n, ("cohort",)).select(
        "cohort", "rank", "topic", "cohort_share", "others_share", "score"
    )


def region_shares(shares: DataFrame) -> DataFrame:
    """Share rows of the region cohorts (every region except ``unknown``)."""
    return shares.filter(
        ~F.col("cohort").startswith("others:")
        & ~F.col("cohort").isin("all", "wwi", "wwi_others", "ads", "ads_others", UNKNOWN_REGION)
    )


def divergent_topics(shares: DataFrame, n: int = 10) -> DataFrame:
    """Topics whose within-region scaled share varies most across regions."""
    scaled = scaled_within(region_shares(shares), "share", ["cohort"])
    scores = scaled.groupBy("topic").agg(
        F.stddev_samp("scaled").alias("score"), F.avg("share").alias("mean_share")
    )
    return _ranked(scores, "score", n).select("rank", "topic", "score", "mean_share")


def event_topics(means: DataFrame, shares: DataFrame, start: int = 1899, end: int = 1902, n: int = 10) -> DataFrame:
    """Topics that rose most during the event years against their overall share."""
    years = F.col("period").cast("int")
    event = means.filter(years.between(start, end)).groupBy("topic").agg(F.avg("weight").alias("event"))
    base = shares.filter(F.col("cohort") == "all").select("topic", F.col("share").alias("baseline"))
    j = event.join(base, "topic").withColumn(
        "score", F.try_divide(F.col("event") - F.col("baseline"), F.col("baseline"))
    )
    return _ranked(j, "score", n).select("rank", "topic", "event", "baseline", "score")


def topic_profile(means: DataFrame, dominant: DataFrame, start: int = 1912, end: int = 1921) -> DataFrame:
    """Per period and topic: mean weight, dominant count, quartiles of dominant weights, event flag."""
    dated = dominant.filter(F.col("period").isNotNull())
    q = exact_quantiles(dated, ["period", "topic"], "weight", [0.25, 0.5, 0.75]).toDF("period", "topic", "count", "_q")
    j = means.select("period", "topic", "weight").join(q, ["period", "topic"], "left")
    year = F.col("period").cast("int")
    return j.select(
        "period", "topic", "weight",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        year.between(start, end).alias("in_event"),
    )


def period_coverage(clean: DataFrame, means: DataFrame) -> DataFrame:
    """Years of the corpus against periods of the topic series, side by side."""
    left = clean.filter(F.col("date").isNotNull()).select(period_key("date", "year").alias("period")).distinct()
    right = means.select("period").distinct()
    j = left.withColumn("in_corpus", F.lit(True)).join(right.withColumn("in_topics", F.lit(True)), "period", "full")
    return j.select(
        "period",
        F.coalesce("in_corpus", F.lit(False)).alias("in_corpus"),
        F.coalesce("in_topics", F.lit(False)).alias("in_topics"),
    )


def keyword_weights(keys: DataFrame) -> DataFrame:
    """Word ``i`` of ``n`` gets ``(n - i) / (n (n + 1) / 2)``; a topic's weights sum to 1."""
    words = F.filter(F.split(trim_space("words"), " "), lambda w: w != "")
    rows = keys.select(F.col("topic").cast("int").alias("topic"), words.alias("words"))
    rows = rows.select("topic", F.size("words").alias("n"), F.posexplode("words").alias("position", "word"))
    weight = (F.col("n") - F.col("position")) / (F.col("n") * (F.col("n") + 1) / 2.0)
    return rows.select("topic", F.col("position").cast("int").alias("position"), "word", weight.alias("weight"))


def keyword_frequency(keys: DataFrame, top: int = 1000) -> DataFrame:
    """How often each word occurs across all topic key lists, most frequent first."""
    words = F.filter(F.split(trim_space("words"), r"\s+"), lambda w: w != "")
    counts = keys.select(F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    order = [F.col("count").desc(), F.col("word")]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def label_topics(keys: DataFrame, labels: DataFrame, n: int = 60) -> DataFrame:
    """Each topic with its hand-written label (or null) and a short word label."""
    base = keys.select(F.col("topic").cast("int").alias("topic"), short_label("words", n).alias("short_label"))
    return base.join(F.broadcast(labels), "topic", "left").select("topic", "label", "short_label")


def noise_topics(labels: DataFrame, label: str = "bad ocr") -> DataFrame:
    """Topics labelled as bad OCR (trimmed, case ignored)."""
    return labels.filter(F.lower(trim_space("label")) == label.lower()).select("topic")


def find_noise_topics(valid: DataFrame, quality: DataFrame, key_words: DataFrame, dictionary: DataFrame, labels: DataFrame) -> DataFrame:
    """Topics by the share of unknown words in their articles, each article weighing as much as the topic does in it.

    ``quality`` has ``(id, n_tokens, n_unknown)`` and ``key_words`` ``(topic,
    words)``, of which ``unknown_keys`` counts those missing from the
    dictionary.  Topics of OCR errors come first.
    """
    weights = valid.join(quality, "id").select(F.posexplode("theta").alias("topic", "w"), "n_tokens", "n_unknown")
    share = F.try_divide(F.sum(F.col("w") * F.col("n_unknown")), F.sum(F.col("w") * F.col("n_tokens")))
    shares = weights.groupBy("topic").agg(share.alias("unknown_share"))
    words = key_words.select("topic", F.explode("words").alias("word")).select("topic", F.lower("word").alias("term"))
    unknown = words.join(dictionary, "term", "left_anti").groupBy("topic").agg(F.count("*").alias("n"))
    order = Window.orderBy(F.round("unknown_share", 9).desc_nulls_last(), "topic")
    joined = key_words.select("topic").join(shares, "topic", "left").join(unknown, "topic", "left").join(labels, "topic", "left")
    return joined.select("topic", F.row_number().over(order).alias("rank"), "unknown_share", F.coalesce("n", F.lit(0)).cast("int").alias("unknown_keys"), "label")


def drop_noise_documents(clean: DataFrame, valid: DataFrame, noise: DataFrame) -> DataFrame:
    """Clean articles except those whose valid weights are dominated by a noise topic."""
    noisy = valid.join(F.broadcast(noise), "topic", "left_semi").select("id")
    return clean.join(noisy, "id", "left_anti")


def melt_topics(wide: DataFrame, key: str = "period") -> DataFrame:
    """Period x K wide columns (named by topic number) to ``(period, topic, weight)``."""
    values = [c for c in wide.columns if c != key]
    long = wide.unpivot([key], values, "topic", "weight")
    return long.select(key, F.col("topic").cast("int").alias("topic"), "weight")


def stack_cohorts(frames: dict[str, DataFrame]) -> DataFrame:
    """Tag each cohort's rows with its name and append them."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn("cohort", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def filter_values(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose ``col`` is listed: an ``isin`` for a list, a semi join for a DataFrame."""
    if isinstance(values, DataFrame):
        return df.join(values.select(F.col(values.columns[0]).alias(col)).distinct(), col, "left_semi")
    return df.filter(F.col(col).isin(list(values)))
