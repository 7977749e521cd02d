"""Relations between topic series: correlation, strongest pairs and regression.

The inputs are per-period series (one row per period and topic), whose size
is bounded by periods x K, so pairing topics within a period is bounded by
the model's topic count, not by the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.columns import minmax_scaled, unit_hash


def topic_correlation(series: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Pearson correlation of every topic pair ``a < b`` over the periods, within each group ``by``.

    Series are centred per topic first; the correlation is the sum of
    products of deviations over the root of the sums of squares, null (no
    error) for a constant series or fewer than two periods.
    """
    per_topic = Window.partitionBy(*by, "topic")
    centred = series.select(
        *by, "period", "topic", (F.col("weight") - F.avg("weight").over(per_topic)).alias("d"),
        (F.min("weight").over(per_topic) < F.max("weight").over(per_topic)).alias("varies"),
    )
    a = centred.select(*by, "period", F.col("topic").alias("topic_a"), F.col("d").alias("da"), F.col("varies").alias("va"))
    b = centred.select(*by, "period", F.col("topic").alias("topic_b"), F.col("d").alias("db"), F.col("varies").alias("vb"))
    j = a.join(b, [*by, "period"]).filter(F.col("topic_a") < F.col("topic_b"))
    agg = j.groupBy(*by, "topic_a", "topic_b").agg(
        F.sum(F.col("da") * F.col("db")).alias("sab"),
        F.sum(F.col("da") * F.col("da")).alias("saa"),
        F.sum(F.col("db") * F.col("db")).alias("sbb"),
        F.count(F.lit(1)).alias("n_periods"),
        F.bool_and(F.col("va") & F.col("vb")).alias("vary"),
    )
    denom = F.sqrt(F.col("saa") * F.col("sbb"))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sab") / denom))
    corr = F.when((F.col("n_periods") >= 2) & F.col("vary") & (denom > 0), clamped)
    return agg.select(*by, "topic_a", "topic_b", corr.alias("corr"), "n_periods")


def correlation_periods(series: DataFrame, years: int = 10, least_months: int = 24) -> DataFrame:
    """The ``years`` in which each topic pair of a monthly series moved together, or apart, most strongly.

    A window begins in every year that has a month, and counts if it holds
    ``least_months`` months of the series.  Returns ``(topic_a, topic_b,
    start, months, corr, overall)`` with the earliest of the strongest
    windows, and the correlation over the whole range beside it.
    """
    months = series.select("period").distinct().withColumn("year", F.substring("period", 1, 4).cast("int"))
    starts = months.select(F.col("year").alias("start")).distinct()
    windows = months.join(starts, F.col("year").between(F.col("start"), F.col("start") + years - 1)).select("start", "period")
    enough = windows.groupBy("start").count().filter(F.col("count") >= least_months).select("start")
    within = topic_correlation(series.select("period", "topic", "weight").join(windows.join(enough, "start"), "period"), ("start",))
    strength = F.struct((-F.round(F.abs("corr"), 9)).alias("less"), "start", F.col("n_periods").alias("months"), "corr")
    best = within.filter("corr is not null").groupBy("topic_a", "topic_b").agg(F.min(strength).alias("best"))
    overall = topic_correlation(series).select("topic_a", "topic_b", F.col("corr").alias("overall"))
    return overall.join(best, ["topic_a", "topic_b"], "left").select("topic_a", "topic_b", "best.start", "best.months", "best.corr", "overall")


def correlated_pairs(corr: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most positive and ``n`` most negative pairs, each pair once."""
    known = corr.filter(F.col("corr").isNotNull())
    pos_order = [F.round("corr", 12).desc(), F.col("topic_a"), F.col("topic_b")]
    neg_order = [F.round("corr", 12).asc(), F.col("topic_a"), F.col("topic_b")]
    pos = known.orderBy(*pos_order).limit(n).select(
        F.lit("positive").alias("sign"), F.row_number().over(Window.orderBy(*pos_order)).cast("int").alias("rank"),
        "topic_a", "topic_b", "corr",
    )
    neg = known.orderBy(*neg_order).limit(n).select(
        F.lit("negative").alias("sign"), F.row_number().over(Window.orderBy(*neg_order)).cast("int").alias("rank"),
        "topic_a", "topic_b", "corr",
    )
    return pos.unionByName(neg)


def topics_in_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct topics of each sign's pairs, with the number of pairs holding them."""
    rows = pairs.select("sign", F.explode(F.array_distinct(F.array("topic_a", "topic_b"))).alias("topic"))
    return rows.groupBy("sign", "topic").agg(F.count(F.lit(1)).alias("pairs"))


def _scaled_series(series: DataFrame) -> DataFrame:
    w = Window.partitionBy("topic")
    return series.select(
        "period", "topic",
        minmax_scaled(F.col("weight"), F.min("weight").over(w), F.max("weight").over(w)).alias("v"),
    )


def pair_points(series: DataFrame, pairs: DataFrame, test: float = 0.25, seed: int = 1) -> DataFrame:
    """Per pair and period: scaled x (topic_a), scaled y (topic_b) and the split."""
    s = _scaled_series(series)
    xa = s.select("period", F.col("topic").alias("topic_a"), F.col("v").alias("x"))
    yb = s.select("period", F.col("topic").alias("topic_b"), F.col("v").alias("y"))
    p = pairs.select("sign", "rank", "topic_a", "topic_b")
    pts = p.join(xa, "topic_a").join(yb, ["topic_b", "period"])
    split = F.when(unit_hash(F.col("period"), seed) < test, F.lit("test")).otherwise(F.lit("train"))
    return pts.withColumn("split", split)


def regress_topics(points: DataFrame) -> DataFrame:
    """Least squares ``y = intercept + slope x`` on train periods, scored on both splits."""
    train = F.col("split") == "train"
    fit = points.groupBy("sign", "rank", "topic_a", "topic_b").agg(
        F.count_if(train).alias("train_months"),
        F.count_if(~train).alias("test_months"),
        F.var_pop(F.when(train, F.col("x"))).alias("vx"),
        F.covar_pop(F.when(train, F.col("x")), F.when(train, F.col("y"))).alias("cxy"),
        (F.min(F.when(train, F.col("x"))) < F.max(F.when(train, F.col("x")))).alias("varies"),
        F.avg(F.when(train, F.col("x"))).alias("mx"),
        F.avg(F.when(train, F.col("y"))).alias("my"),
    )
    ok = (F.col("train_months") >= 2) & F.col("varies") & (F.col("vx") > 0)
    fit = fit.select(
        "sign", "rank", "topic_a", "topic_b", "train_months", "test_months",
        F.when(ok, F.col("cxy") / F.col("vx")).alias("slope"),
    ).join(fit.select("sign", "rank", "mx", "my"), ["sign", "rank"])
    fit = fit.withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    scored = points.join(fit.select("sign", "rank", "slope", "intercept"), ["sign", "rank"])
    scored = scored.withColumn("pred", F.col("intercept") + F.col("slope") * F.col("x"))
    tmean = Window.partitionBy("sign", "rank", "split")
    scored = scored.withColumn("ybar", F.avg("y").over(tmean))
    err = (F.col("pred") - F.col("y")) * (F.col("pred") - F.col("y"))
    dev = (F.col("y") - F.col("ybar")) * (F.col("y") - F.col("ybar"))
    stats = scored.groupBy("sign", "rank").agg(
        F.sum(F.when(train, err)).alias("sse_tr"), F.sum(F.when(train, dev)).alias("sst_tr"),
        F.sum(F.when(~train, err)).alias("sse_te"), F.sum(F.when(~train, dev)).alias("sst_te"),
        F.avg(F.when(~train, err)).alias("test_mse"),
        *((F.min(F.when(own, F.col("y"))) < F.max(F.when(own, F.col("y")))).alias(name) for own, name in ((train, "vary_tr"), (~train, "vary_te"))),
    )
    out = fit.join(stats, ["sign", "rank"], "left")
    has_fit = F.col("slope").isNotNull()
    r2_tr = F.when(has_fit & F.col("vary_tr") & (F.col("sst_tr") > 0), 1.0 - F.col("sse_tr") / F.col("sst_tr"))
    r2_te = F.when(has_fit & (F.col("test_months") >= 2) & F.col("vary_te") & (F.col("sst_te") > 0), 1.0 - F.col("sse_te") / F.col("sst_te"))
    return out.select(
        "sign", "rank", "topic_a", "topic_b", "slope", "intercept",
        r2_tr.alias("train_r2"), F.when(has_fit, F.col("test_mse")).alias("test_mse"), r2_te.alias("test_r2"),
        F.col("train_months").cast("bigint").alias("train_months"),
        F.col("test_months").cast("bigint").alias("test_months"),
    )


def regression_residuals(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Per pair and period: split, x, y, prediction and residual (predicted minus actual)."""
    j = points.join(fits.select("sign", "rank", "slope", "intercept"), ["sign", "rank"])
    pred = F.col("intercept") + F.col("slope") * F.col("x")
    return j.select(
        "sign", "rank", "period", "split", "x", "y",
        pred.alias("predicted"), (pred - F.col("y")).alias("residual"),
    )
