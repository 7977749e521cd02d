"""Exact quantiles of groups of any size, by counting in ever narrower ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.session import Scratch

#: Ranges into which each pass divides the one that holds a wanted value.
RANGES = 1024


def exact_quantiles(values: DataFrame, by: list[str], value: str, shares: list[float]) -> DataFrame:
    """``(*by, n, quantiles)``: each group's size and its interpolated quantiles.

    A quantile lies between the values at two ranks.  Each pass counts the
    values in ``RANGES`` equal parts of the range known to hold a wanted rank,
    which leaves that rank's part for the next pass, until a part holds one
    value only.  So tasks keep counts, never a group's values.  ``values`` is
    read once per pass and should be stored; its ``by`` columns and values
    must not be null.
    """
    scratch = Scratch(values.sparkSession, "quantiles")
    rows = values.select(*by, F.col(value).alias("_value"))
    groups = scratch.store(rows.groupBy(*by).agg(F.count("*").alias("n"), F.min("_value").alias("low"), F.max("_value").alias("high")))
    place = F.transform(F.array(*map(F.lit, shares)), lambda share: share * (F.col("n") - 1))
    ranks = F.array_distinct(F.flatten(F.transform(place, lambda at: F.array(F.floor(at), F.ceil(at)))))
    wanted = scratch.store(groups.select(*by, F.explode(ranks).alias("rank"), "low", "high", F.lit(0).cast("long").alias("below")))
    found = wanted.filter("low = high")
    span = [*by, "low", "high"]
    while not (unsettled := wanted.filter("low < high")).isEmpty():
        part = F.least(F.floor((F.col("_value") - F.col("low")) / (F.col("high") - F.col("low")) * RANGES), F.lit(RANGES - 1))
        inside = rows.join(unsettled.select(*span).distinct(), by).filter("_value between low and high")
        parts = inside.groupBy(*span, part.alias("part")).agg(F.count("*").alias("count"), F.min("_value").alias("new_low"), F.max("_value").alias("new_high"))
        until = F.sum("count").over(Window.partitionBy(*span).orderBy("part"))
        parts = parts.withColumn("until", until)
        holds = unsettled.join(parts, span).filter("rank - below >= until - count and rank - below < until")
        wanted = scratch.store(holds.select(*by, "rank", F.col("new_low").alias("low"), F.col("new_high").alias("high"), (F.col("below") + F.col("until") - F.col("count")).alias("below")))
        found = found.union(wanted.filter("low = high"))
    at_ranks = found.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("rank", "low"))).alias("at"))

    def between(at):
        lower, upper = (F.element_at("at", side(at)) for side in (F.floor, F.ceil))
        return lower + (upper - lower) * (at - F.floor(at))

    return groups.join(at_ranks, by).select(*by, "n", F.transform(place, between).alias("quantiles"))
