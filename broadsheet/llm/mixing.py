"""Mixing of document sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from broadsheet.session import Scratch

#: Each leaf's documents are ordered by a seeded number, in so many equal ranges.
RANGES = 4096


def share_out(budget: float, weights: list[float], limits: list[float]) -> list[float]:
    """Divide ``budget`` by weight; what a child can't use goes to its siblings by their weights."""
    given = [0.0] * len(weights)
    open_children = {i for i, weight in enumerate(weights) if weight > 0 and limits[i] > 0}
    while open_children and budget > 1e-9:
        total = sum(weights[i] for i in open_children)
        full = {i for i in open_children if limits[i] <= budget * weights[i] / total}
        if not full:
            for i in open_children:
                given[i] = budget * weights[i] / total
            break
        for i in full:
            given[i] = limits[i]
        budget -= sum(limits[i] for i in full)
        open_children -= full
    return given


def leaf_budgets(leaves: dict[tuple, float], weights: dict[tuple, float], budget: float, epochs: int, power: float = 0.0) -> dict[tuple, float]:
    """Token budgets of a tree's leaves.

    ``leaves`` maps paths to the tokens they hold, ``weights`` maps paths of
    any depth to a weight among their siblings; others weigh their tokens to the
    power of ``power``, so 0 makes them equal and 1 keeps their proportions.  A leaf
    gives at most ``epochs`` times its tokens.  A node's budget never exceeds
    what its leaves can give, so a shortage is first made up by siblings and
    only what they can't give moves to the next level up.
    """
    limits: dict[tuple, float] = {}
    for path, tokens in leaves.items():
        for depth in range(len(path) + 1):
            limits[path[:depth]] = limits.get(path[:depth], 0.0) + tokens * epochs
    children: dict[tuple, list[tuple]] = {}
    for path in limits:
        if path:
            children.setdefault(path[:-1], []).append(path)
    budgets = {(): min(budget, limits.get((), 0.0))}
    for node in sorted(children, key=len):
        own = sorted(children[node], key=str)
        parts = share_out(budgets[node], [weights.get(child, limits[child] ** power) for child in own], [limits[child] for child in own])
        budgets |= dict(zip(own, parts, strict=True))
    return {path: budgets[path] for path in leaves}


def mix_sources(documents: DataFrame, levels: dict[str, Column], weights: dict[tuple, float], budget_share: float = 1.0, epochs: int = 2, power: float = 0.0, seed: int = 0) -> DataFrame:
    """Select documents so that the nodes of a source tree get their target weights.

    ``levels`` names the tree's levels from the root down and tells how a
    document's value is found.  The budget is ``budget_share`` of all tokens
    (words).  Each leaf takes whole documents in an order drawn anew for each
    epoch, as long as the tokens before a document are within its budget.

    Returns the documents with ``_epoch`` (from 0) and ``_tokens``, which
    replace columns of these names; a document comes once per epoch that takes it.  Null values form a branch of their
    own, and documents without words are never taken.  Repeated rows count
    each.  Only the leaves' totals reach Spark's driver: their number is that
    of the sources.
    """
    scratch = Scratch(documents.sparkSession, "mixing")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("_epoch"), F.col("doc_id"), F.xxhash64(text)), F.lit(1 << 52))
    # the documents' own columns travel in one, so that no name clashes with those used here
    own = F.struct(*(F.col(f"`{name}`") for name in documents.columns if name not in ("_epoch", "_tokens"))).alias("_row")
    keyed = documents.select("doc_id", "text", own, *(value.cast("string").alias(f"_{name}") for name, value in levels.items()), words.cast("long").alias("_tokens")).filter("_tokens > 0")
    path = [f"_{name}" for name in levels]
    dealt = keyed.withColumn("_epoch", F.explode(F.array(*(F.lit(epoch) for epoch in range(epochs))))).withColumn("_drawn", drawn).withColumn("_range", F.floor(F.col("_drawn") / ((1 << 52) / RANGES)).cast("int"))
    sizes = scratch.store(dealt.groupBy(*path, "_epoch", "_range").agg(F.sum("_tokens").alias("tokens")))
    totals = {tuple(row[:-1]): float(row[-1]) for row in sizes.filter("_epoch = 0").groupBy(*path).agg(F.sum("tokens")).collect()}
    budgets = leaf_budgets(totals, weights, budget_share * sum(totals.values()), epochs, power)
    schema = ", ".join(f"{name} string" for name in path) + ", budget double"
    limits = documents.sparkSession.createDataFrame([(*leaf, budget) for leaf, budget in budgets.items()], schema)

    def same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
        condition = F.lit(True)
        for name in names:
            condition &= left[name].eqNullSafe(right[name])
        return condition

    # tokens of the leaf's earlier ranges, and so the range in which its budget ends
    order = Window.partitionBy(*path).orderBy("_epoch", "_range")
    before = sizes.withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
    ranges = before.join(limits, same(before, limits, path)).select(*(before[name] for name in path), "_epoch", "_range", "before", "tokens", "budget").filter("before < budget")
    ranges = scratch.store(ranges)
    ends = ranges.filter("before + tokens > budget")
    whole = ranges.filter("before + tokens <= budget").groupBy(*path).agg(F.max(F.struct("_epoch", "_range")).alias("last"))
    taken = dealt.join(whole, same(dealt, whole, path)).filter(F.struct("_epoch", "_range") <= F.col("last")).select("_row", "_epoch", "_tokens")
    partly = dealt.join(ends, same(dealt, ends, [*path, "_epoch", "_range"])).select("doc_id", "_row", *(dealt[name] for name in [*path, "_epoch", "_range", "_drawn", "_tokens"]), "before", "budget")
    inside = Window.partitionBy(*path, "_epoch", "_range").orderBy("_drawn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cut = partly.withColumn("_ahead", F.coalesce(F.sum("_tokens").over(inside), F.lit(0))).filter("before + _ahead < budget").select("_row", "_epoch", "_tokens")
    return taken.unionByName(cut).select("_row.*", "_epoch", "_tokens")
