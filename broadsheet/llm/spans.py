"""Where patterns match in a text, with SQL functions only.

Spans are structs ``start, end, found``: code points from 0, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,found:string>>"


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def match_spans(text: Column, pattern: str) -> Column:
    """All leftmost matches of ``pattern`` that don't overlap.

    The text between the matches and the matches themselves alternate, so
    their lengths add up to the places.
    """

    def place(whole: Column) -> Column:
        def step(state: Column, between: Column) -> Column:
            start = state["at"] + F.length(between["0"])
            end = start + F.length(between["1"])
            span = F.struct(start.alias("start"), end.alias("end"), between["1"].alias("found"))
            return F.struct(F.concat(state["spans"], F.array(span)).cast(SPANS).alias("spans"), end.cast("int").alias("at"))

        found = F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))
        pairs = F.arrays_zip(F.split(whole, pattern, -1).alias("0"), found.alias("1"))
        none = F.struct(F.array().cast(SPANS).alias("spans"), F.lit(0).alias("at"))
        return F.aggregate(F.filter(pairs, lambda pair: pair["1"].isNotNull()), none, step)["spans"]

    return F.when(text.rlike(pattern), bind(text, place)).otherwise(F.array().cast(SPANS))


def labelled(spans: Column, kind: str, order: int) -> Column:
    """Spans with their kind, ready to be merged with others."""
    return F.transform(spans, lambda span: F.struct(span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"), F.lit(kind).alias("kind")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; spans are sorted by start and may overlap."""

    def rebuild(whole: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            before = F.substring(whole, state["at"] + 1, span["start"] - state["at"])
            next_one = F.struct(F.concat(state["out"], before, F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("out"), span["end"].alias("at"))
            overlap = F.struct(state["out"].alias("out"), F.greatest(state["at"], span["end"]).alias("at"))
            return F.when(span["start"] < state["at"], overlap).otherwise(next_one)

        begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
        return F.aggregate(spans, begin, step, lambda state: F.concat(state["out"], F.substring(whole, state["at"] + 1, F.length(whole))))

    return F.when(F.size(spans) > 0, bind(text, rebuild)).otherwise(text)
