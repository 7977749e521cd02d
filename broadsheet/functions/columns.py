"""Column expressions shared by the operators.

Every function here returns a Spark ``Column`` built from built-in
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title given to articles whose raw title has no headline part.
UNTITLED = "Untitled Illustration"

# Case-sensitive marker of advertisement titles ("Advertisements", "Advertisement").
AD_MARKER = "dvertisement"

# Leading calendar date of an ISO time text, followed by nothing or a clock part.
_DATE_PREFIX = r"(?s)^(\d{4}-\d{2}-\d{2})(?:T.*)?\z"

# Headline before the last white space followed by a parenthesised part.
_TITLE_HEAD = r"(?s)^(.*)\s\(.*\)"

_GRAIN_FORMATS = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(time: Column | str) -> Column:
    """Date of an ISO time text; the clock part is ignored, bad input gives null."""
    prefix = F.regexp_extract(col_of(time), _DATE_PREFIX, 1)
    return F.when(prefix != "", prefix.try_cast("date"))


def flag_ads(title: Column | str, marker: str = AD_MARKER) -> Column:
    """True when the raw title holds the marker (case-sensitive); null stays null."""
    return col_of(title).contains(marker)


def clean_title(title: Column | str, default: str = UNTITLED) -> Column:
    """Headline of a raw title: the text before its last ``(...)`` part."""
    t = col_of(title)
    head = F.regexp_extract(t, _TITLE_HEAD, 1)
    return F.when(t.isNull(), F.lit(None).cast("string")).when(
        head == "", F.lit(default)
    ).otherwise(head)


def period_key(date: Column | str, grain: str = "year") -> Column:
    """``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` text of a date."""
    if grain not in _GRAIN_FORMATS:
        raise ValueError(f"grain must be one of {sorted(_GRAIN_FORMATS)}")
    return F.date_format(col_of(date), _GRAIN_FORMATS[grain])


def unit_hash(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) from the MD5 of ``<key>:<seed>``.

    The first 8 hex digits are read as an unsigned integer over 2^32, so the
    value depends on the key alone, never on row order or partitioning.
    """
    text = F.concat(col_of(key).cast("string"), F.lit(f":{seed}"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def short_label(words: Column | str, n: int = 60) -> Column:
    """First ``n`` characters followed by ``...``, appended even to short text."""
    return F.concat(F.substring(col_of(words), 1, n), F.lit("..."))


def trim_space(c: Column | str) -> Column:
    """Trim every kind of white space (Spark's ``trim`` only removes blanks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def key_words(words: Column | str) -> Column:
    """Topic key words: the words text split on runs of white space."""
    return F.filter(F.split(trim_space(words), r"\s+"), lambda w: w != "")


def argmax(theta: Column | str) -> Column:
    """Zero-based index of the largest weight; the lowest index wins a tie."""
    t = col_of(theta)
    return (F.array_position(t, F.array_max(t)) - 1).cast("int")


def minmax_scaled(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``, and 0 when the range is empty."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def divergence(terms: Column) -> Column:
    """Half the summed terms of a Jensen-Shannon divergence, kept within [0, ln 2] despite rounding."""
    return F.greatest(F.lit(0.0), F.least(F.lit(math.log(2)), terms / 2.0))


def js_divergence(p: Column | str, q: Column | str) -> Column:
    """Jensen-Shannon divergence of two distributions, natural log, no root.

    ``(KL(p, m) + KL(q, m)) / 2`` with ``m = (p + q) / 2``; zero entries add 0.
    """

    def term(a: Column, b: Column) -> Column:
        m = (a + b) / 2.0
        left = F.when(a > 0, a * F.log(a / m)).otherwise(F.lit(0.0))
        right = F.when(b > 0, b * F.log(b / m)).otherwise(F.lit(0.0))
        return left + right

    parts = F.zip_with(col_of(p), col_of(q), term)
    return divergence(F.aggregate(parts, F.lit(0.0), lambda acc, x: acc + x))
