"""Secrets in texts, found by patterns and by tests of randomness, with SQL functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.spans import bind, labelled, match_spans, span_text

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
#: Strings that may encode random bytes.
ENCODED = "[A-Za-z0-9+/_-]{20,}"
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets by encoding, smallest first, and the share of ordinary text's characters in them.
ENCODINGS = {
    "decimal": (_DIGITS, 1.0),
    "hex": (_DIGITS + "abcdef", 0.3),
    "base32": (_LOWER.upper() + "234567", 0.1),
    "base36": (_DIGITS + _LOWER, 1.0),
    "base64": (_LOWER.upper() + _LOWER + _DIGITS + "+/", 1.0),
}
#: Chance that two letters of ordinary text are equal.
REPEAT_CHANCE = 0.065
FALSE_DISCOVERIES = 0.01
_BINS = 400


def base_spans(text: Column) -> dict[str, Column]:
    """Assigned values, cloud access keys and long hexadecimal strings."""
    long_value = lambda span: F.length(F.regexp_extract(span["found"], ASSIGN, 2)) >= 12
    return {"assign": F.filter(match_spans(text, ASSIGN), long_value), "access": match_spans(text, ACCESS), "hex": match_spans(text, HEX)}


def randomness(token: Column) -> Column:
    """Struct ``log_p, orderly`` of a string that may encode random bytes.

    The alphabet is inferred from the characters.  ``log_p`` is the natural
    logarithm of the chance that ordinary text of this length stays within
    the alphabet and spreads over it as evenly as the string does
    (chi-squared statistic, normal approximation).  ``orderly`` tells that a runs test or the correlation of
    neighbouring characters contradicts randomness.
    """
    encoding = None
    for letters, share in reversed(ENCODINGS.values()):
        own = F.struct(F.lit(letters).alias("letters"), F.lit(math.log(share)).alias("log_share"))
        encoding = own if encoding is None else F.when(F.length(F.translate(token, letters, "")) == 0, own).otherwise(encoding)

    def tests(encoding: Column) -> Column:
        letters = encoding["letters"]
        n, size = F.length(token).cast("double"), F.length(letters).cast("double")
        squares = F.aggregate(F.split(letters, ""), F.lit(0.0), lambda total, letter: total + F.pow(F.length(token) - F.length(F.replace(token, letter, F.lit(""))), F.lit(2)))
        chi = size * squares / n - n
        usual = size * (1 + (n - 1) * REPEAT_CHANCE) - n
        spread = F.sqrt(2 * (size - 1) + 4 * n * size * REPEAT_CHANCE * 0.25)
        z = (chi - usual) / spread
        log_p = n * encoding["log_share"] - F.log1p(F.exp(F.least(F.lit(700.0), -1.5976 * z - 0.07056 * F.pow(z, F.lit(3)))))

        def order(places: Column) -> Column:
            upper = lambda place: (place > size / 2).cast("int")
            runs = F.aggregate(F.transform(places, lambda place, i: F.coalesce((upper(place) != upper(F.get(places, i - 1))).cast("int"), F.lit(1))), F.lit(0), lambda total, more: total + more)
            mean = (size + 1) / 2
            joint = F.aggregate(F.transform(places, lambda place, i: F.coalesce((place - mean) * (F.get(places, i - 1) - mean), F.lit(0.0))), F.lit(0.0), lambda total, more: total + more)
            return (F.abs(runs - (n + 1) / 2) > 3.3 * F.sqrt(n - 1) / 2) | (F.abs(joint) > 3.3 * F.sqrt(n - 1) * (size * size - 1) / 12)

        return F.struct(log_p.alias("log_p"), bind(F.transform(F.split(token, ""), lambda letter: F.instr(letters, letter).cast("double")), order).alias("orderly"))

    return bind(encoding, tests)


def length_class(token: Column) -> Column:
    """Strings are judged among those of similar length: one class per doubling."""
    return F.floor(F.log2(F.length(token))).cast("int")


def discovery_limits(candidates: DataFrame, rate: float) -> dict[int, float]:
    """Per length class, the largest ``log_p`` whose expected share of false discoveries is at most ``rate``.

    Benjamini and Hochberg's rule on counts in ``_BINS`` steps of ``log_p``,
    so that only one small table is gathered however many strings there are.
    """
    width = 40 / _BINS
    step = F.least(F.lit(_BINS), F.floor(-F.col("log_p") / width)).cast("int")
    counts = candidates.groupBy("length_class", step.alias("step")).agg(F.count("*").alias("n"), F.count_if(~F.col("orderly")).alias("random")).collect()
    limits = {}
    for own in {row.length_class for row in counts}:
        rows = sorted((row for row in counts if row.length_class == own), key=lambda row: -row.step)
        total, found = sum(row.n for row in rows), 0
        for row in rows:
            found += row.random
            if total * math.exp(-row.step * width) <= rate * found:
                limits[own] = -row.step * width
    return limits


def find_secrets(documents: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Add each document's secrets to its columns.

    ``assign``, ``access`` and ``hex`` are arrays of spans found by pattern.
    ``base`` merges them and ``found`` adds strings (kind ``random``) that
    pass the tests of randomness, at a false-discovery rate of ``rate`` among
    strings of similar length over all documents.  Both are sorted by start
    and then kind.  Null texts count as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tests = documents.select(F.explode(match_spans(text, ENCODED)).alias("span")).select(length_class(F.col("span.found")).alias("length_class"), randomness(F.col("span.found")).alias("test"))
    limits = discovery_limits(tests.select("length_class", "test.*"), rate)
    spans = documents.withColumns(base_spans(text) | {"random": F.array().cast("array<struct<start:int,end:int,found:string>>")})
    if limits:
        table = F.create_map(*(F.lit(value) for pair in limits.items() for value in pair))

        def passes(span: Column) -> Column:
            limit = table[length_class(span["found"])]
            return F.coalesce(bind(randomness(span["found"]), lambda test: ~test["orderly"] & (test["log_p"] <= limit)), F.lit(False))

        spans = spans.withColumn("random", F.filter(match_spans(text, ENCODED), passes))
    kinds = {name: labelled(F.col(name), name, order) for order, name in enumerate(("assign", "access", "hex", "random"))}
    base = F.sort_array(F.concat(*(kinds[name] for name in ("assign", "access", "hex"))))
    return spans.withColumns({"base": base, "found": F.sort_array(F.concat(*kinds.values()))}).drop("random")


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts and places of every document's secrets."""
    found = find_secrets(documents)
    counts = (F.size(name).cast("long").alias(f"n_{name}") for name in ("assign", "access", "hex"))
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("found")).alias("spans"))
