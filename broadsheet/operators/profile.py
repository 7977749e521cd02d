"""Profiles of the raw and clean corpus: nulls, duplicates, lengths, issues.

Each function is one or two aggregations with map-side combining.  Results
that must list every year of a range are built by exploding a ``sequence``
from the aggregated bounds, never by joining to an unbounded calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from broadsheet.functions.columns import period_key

HIST_BINS = 1000
SHORT_BINS = 100
SHORT_MAX_LEN = 1000


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Nulls and empty strings per column of one table, with its row count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name) == "").alias(f"e_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e_{f.name}"))
    one = df.agg(*aggs)
    return one.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(table).alias("table"), F.lit(f.name).alias("column"),
                F.col(f"n_{f.name}").cast("bigint").alias("nulls"),
                F.col(f"e_{f.name}").cast("bigint").alias("empties"),
                F.col("_rows").cast("bigint").alias("rows"),
            )
            for f in fields
        ]))
    )


def duplicate_keys(raw: DataFrame, key: str = "id") -> DataFrame:
    """Ids found on two or more rows with content, with copies and distinct contents.

    Contents are compared through their SHA-256 digest, so the shuffle carries
    32-byte digests rather than whole texts.
    """
    rows = raw.filter(F.col("content").isNotNull())
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.sha2("content", 256)).alias("distinct_contents"),
    )
    return agg.filter("copies >= 2")


def _trigrams(s: F.Column) -> F.Column:
    # looks ahead at three characters, then moves on by one: a single scan of the text
    return F.array_distinct(F.regexp_extract_all(s, F.lit("(?s)(?=(...))."), 1))


def duplicate_similarity(raw: DataFrame, key: str = "id") -> DataFrame:
    """Dice score of character-trigram sets for every pair of rows sharing an id.

    Rows of an id are numbered by length descending, then content; each pair
    ``a < b`` gets ``2 |A & B| / (|A| + |B|)``, 1 when both sets are empty.
    Only ids with two or more rows take part in the self-join.
    """
    rows = raw.filter(F.col("content").isNotNull()).select(key, "content")
    multi = rows.groupBy(key).count().filter("count >= 2").select(key)
    rows = rows.join(multi, key, "left_semi")
    w = Window.partitionBy(key).orderBy(F.length("content").desc(), F.col("content"))
    numbered = rows.select(
        key,
        F.row_number().over(w).cast("int").alias("n"),
        F.length("content").cast("int").alias("len"),
        _trigrams(F.col("content")).alias("grams"),
    )
    a = numbered.select(key, F.col("n").alias("a"), F.col("len").alias("len_a"), F.col("grams").alias("ga"))
    b = numbered.select(key, F.col("n").alias("b"), F.col("len").alias("len_b"), F.col("grams").alias("gb"))
    pairs = a.join(b, key).filter(F.col("a") < F.col("b"))
    inter = F.size(F.array_intersect("ga", "gb"))
    total = F.size("ga") + F.size("gb")
    dice = F.when(total == 0, F.lit(1.0)).otherwise(2.0 * inter / total)
    return pairs.select(key, "a", "b", "len_a", "len_b", dice.alias("dice"))


def domain_check(df: DataFrame, col: str = "publisher", expected: int = 68) -> DataFrame:
    """Distinct values of a column with their row counts, and whether their number is as expected."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    n = F.count(F.lit(1)).over(Window.partitionBy())
    return counts.select(
        col, "rows", n.alias("n_distinct"), (n == expected).alias("as_expected")
    )


def date_range(clean: DataFrame) -> DataFrame:
    """First and last date, and undated articles, overall (scope ``all``) and per region."""
    agg = clean.rollup("region").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("date").isNull()).alias("undated"),
        F.grouping("region").alias("_all"),
    )
    scope = F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("region"))
    return agg.select(scope.alias("scope"), "first_date", "last_date", "undated")


def _length_sets(dedup: DataFrame, min_chars: int) -> DataFrame:
    n = F.length("content")
    sets = F.when(n >= min_chars, F.array(F.lit("deduplicated"), F.lit("clean"))).otherwise(
        F.array(F.lit("deduplicated"))
    )
    return dedup.select(F.explode(sets).alias("set"), n.cast("bigint").alias("len"))


def length_stats(dedup: DataFrame, min_chars: int = 160) -> DataFrame:
    """Exact length statistics of the deduplicated rows and of the clean corpus.

    Percentiles interpolate linearly at position ``q (n - 1)``; Spark's exact
    ``percentile`` keeps one counter per distinct length, which is bounded
    by the longest article.
    """
    lens = _length_sets(dedup, min_chars)
    agg = lens.groupBy("set").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("len").alias("min"),
        F.max("len").alias("max"),
        F.avg("len").alias("mean"),
        F.percentile("len", [0.5, 0.01, 0.99]).alias("_p"),
        F.stddev_pop("len").alias("std"),
    )
    return agg.select(
        "set", "n", "min", "max", "mean",
        F.col("_p")[0].alias("median"), "std",
        F.col("_p")[1].alias("p01"), F.col("_p")[2].alias("p99"),
    )


def approx_length_stats(dedup: DataFrame, min_chars: int = 160, accuracy: int = 10000) -> DataFrame:
    """Length statistics with sketch-based percentiles for very large corpora.

    ``percentile_approx`` returns lengths that occur in the set, with a rank
    error of at most ``n / accuracy``; count, min, max and mean stay exact.
    """
    lens = _length_sets(dedup, min_chars)
    agg = lens.groupBy("set").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("len").alias("min"),
        F.max("len").alias("max"),
        F.avg("len").alias("mean"),
        F.percentile_approx("len", [0.01, 0.5, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        "set", "n", "min", "max", "mean",
        F.col("_p")[0].cast("bigint").alias("p01"),
        F.col("_p")[1].cast("bigint").alias("median"),
        F.col("_p")[2].cast("bigint").alias("p99"),
    )


def length_histogram(
    dedup: DataFrame,
    bins: int = HIST_BINS,
    short_bins: int = SHORT_BINS,
    short_max: int = SHORT_MAX_LEN,
) -> DataFrame:
    """Equal-width length histograms: ``full`` over the whole range, ``short`` up to ``short_max``.

    Bin ``i`` covers ``[min + i w, min + (i + 1) w)`` and the last bin also holds
    the maximum.  Bins are found with integer arithmetic, so a length on a
    boundary always lands in the upper bin.  Empty bins are listed with 0.
    """
    n = F.length("content").cast("bigint")
    views = F.when(n <= short_max, F.array(F.lit("full"), F.lit("short"))).otherwise(
        F.array(F.lit("full"))
    )
    lens = dedup.select(F.explode(views).alias("view"), n.alias("len"))
    nbins = F.when(F.col("view") == "full", F.lit(bins)).otherwise(F.lit(short_bins)).cast("bigint")
    stats = lens.groupBy("view").agg(F.min("len").alias("lo_len"), F.max("len").alias("hi_len"))
    stats = stats.withColumn("nb", nbins)
    span = F.col("hi_len") - F.col("lo_len")
    binned = lens.join(F.broadcast(stats), "view").select(
        "view",
        F.when(span == 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col("len") - F.col("lo_len")) * F.col("nb") / span), F.col("nb") - 1)
        ).cast("int").alias("bin"),
    )
    counts = binned.groupBy("view", "bin").agg(F.count(F.lit(1)).alias("count"))
    last = F.when(span == 0, F.lit(0)).otherwise(F.col("nb") - 1)
    grid = stats.select(
        "view", "lo_len", "hi_len", "nb",
        F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("bin"),
    )
    width = span.cast("double") / F.col("nb")
    lo = F.when(span == 0, F.col("lo_len").cast("double")).otherwise(F.col("lo_len") + F.col("bin") * width)
    hi = F.when(span == 0, F.col("lo_len").cast("double")).otherwise(F.col("lo_len") + (F.col("bin") + 1) * width)
    out = grid.join(counts, ["view", "bin"], "left")
    return out.select(
        "view", "bin", lo.alias("lo"), hi.alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def label_share(clean: DataFrame, label: str = "ads") -> DataFrame:
    """Articles per value of a flag (``true``, ``false``, ``null``, each listed) and their percentage.

    One aggregation counts all three values, so a value with no article is
    listed with 0.
    """
    flag = F.col(label)
    one = clean.agg(
        F.count_if(flag).alias("t"), F.count_if(~flag).alias("f"),
        F.count_if(flag.isNull()).alias("n"), F.count(F.lit(1)).alias("_all"),
    )
    rows = one.select("_all", F.inline(F.array(
        F.struct(F.lit("true").alias("label"), F.col("t").alias("articles")),
        F.struct(F.lit("false").alias("label"), F.col("f").alias("articles")),
        F.struct(F.lit("null").alias("label"), F.col("n").alias("articles")),
    )))
    return rows.select(
        "label", F.col("articles").cast("bigint").alias("articles"),
        F.round(F.try_divide(F.col("articles") * 100.0, F.col("_all")), 2).alias("percent"),
    )


def documents_per_period(clean: DataFrame) -> DataFrame:
    """Articles per year (zero-filled over the range), per month and per day.

    Null dates are ignored.  Only the yearly view is zero-filled, from a
    ``sequence`` between the first and last year present.
    """
    dated = clean.filter(F.col("date").isNotNull())
    grains = F.array(*[
        F.struct(F.lit(g).alias("grain"), period_key("date", g).alias("period"))
        for g in ("year", "month", "day")
    ])
    counts = dated.select(F.inline(grains)).groupBy("grain", "period").agg(
        F.count(F.lit(1)).alias("count")
    )
    years = counts.filter(F.col("grain") == "year")
    bounds = years.agg(
        F.min(F.col("period").cast("int")).alias("lo"), F.max(F.col("period").cast("int")).alias("hi")
    ).filter(F.col("lo").isNotNull())
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("y")).select(
        F.lit("year").alias("grain"),
        F.lpad(F.col("y").cast("string"), 4, "0").alias("period"),
    )
    filled = calendar.join(years, ["grain", "period"], "left").select(
        "grain", "period", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )
    return filled.unionByName(counts.filter(F.col("grain") != "year"))


def issues(clean: DataFrame) -> DataFrame:
    """One row per issue (publisher and date) with its region and article count."""
    dated = clean.filter(F.col("date").isNotNull())
    return dated.groupBy("publisher", "date").agg(
        F.first("region").alias("region"), F.count(F.lit(1)).alias("articles")
    ).select("publisher", "date", "region", "articles")


def articles_per_issue(iss: DataFrame) -> DataFrame:
    """Issues, dated articles and articles per issue, overall (``all``) and per region."""
    agg = iss.rollup("region").agg(
        F.count(F.lit(1)).alias("issues"),
        F.sum("articles").cast("bigint").alias("articles"),
        F.grouping("region").alias("_all"),
    )
    scope = F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("region"))
    return agg.select(
        scope.alias("scope"), "issues", "articles",
        (F.col("articles") / F.col("issues")).alias("per_issue"),
    )


def issues_by(iss: DataFrame, cols=("publisher", "region")) -> DataFrame:
    """Issues per value of each grouping column, ranked largest first within the group."""
    parts = None
    for c in cols:
        g = iss.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("issues"))
        g = g.select(F.lit(c).alias("group"), "value", "issues")
        parts = g if parts is None else parts.unionByName(g)
    w = Window.partitionBy("group").orderBy(F.col("issues").desc(), F.col("value"))
    return parts.withColumn("rank", F.row_number().over(w).cast("int"))


def issues_per_period(iss: DataFrame, by: str = "region") -> DataFrame:
    """Issues per year for scope ``all`` and each value of ``by``, zero-filled.

    Every scope spans the first to the last issue year of the whole table.
    One ``cube`` gives the per-scope and the overall yearly counts.
    """
    per = iss.select(F.year("date").alias("y"), F.col(by).alias("scope"))
    counts = per.cube("scope", "y").agg(
        F.count(F.lit(1)).alias("issues"), F.grouping("scope").alias("_all")
    ).filter(F.col("y").isNotNull())
    counts = counts.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("scope")).alias("scope"),
        "y", "issues",
    )
    everywhere = Window.partitionBy()
    bounds = counts.select(
        "scope",
        F.min("y").over(everywhere).alias("lo"),
        F.max("y").over(everywhere).alias("hi"),
    ).dropDuplicates(["scope"])
    grid = bounds.select("scope", F.explode(F.sequence("lo", "hi")).alias("y"))
    filled = grid.join(counts, ["scope", "y"], "left")
    return filled.select(
        "scope",
        F.lpad(F.col("y").cast("string"), 4, "0").alias("year"),
        F.coalesce("issues", F.lit(0)).cast("bigint").alias("issues"),
    )


def top_groups_series(iss: DataFrame, n: int = 4) -> DataFrame:
    """Yearly issue counts of the ``n`` regions with the most issues."""
    ranked = issues_by(iss, ("region",)).filter(F.col("rank") <= n).select(
        F.col("value").alias("scope"), F.col("rank").alias("region_rank")
    )
    series = issues_per_period(iss, "region").filter(F.col("scope") != "all")
    series = series.join(F.broadcast(ranked), "scope")
    return series.select(
        F.col("scope").alias("region"), "region_rank", "year", "issues"
    )


def preview(clean: DataFrame, n: int = 20, max_chars: int = 200) -> DataFrame:
    """The ``n`` rows with the smallest ids, content cut to ``max_chars``."""
    top = clean.orderBy("id").limit(n)
    w = Window.orderBy("id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "id", "publisher", "region", "date", "ads", "title",
        F.substring("content", 1, max_chars).alias("content"),
    )
