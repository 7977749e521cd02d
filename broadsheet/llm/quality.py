"""Line-first cleaning of documents, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.spans import bind

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture, looked for in short lines.
BOILERPLATE = r"(?i)\b(cookies?|javascript|privacy policy|terms of (use|service)|all rights reserved|click here|sign (in|up)|log ?in|subscribe|share this|read more|skip to|back to top)\b"
#: Separators that join menu entries.
NAVIGATION = "|>»›•·"
REPEAT_WORDS = 5


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of five words that the text holds twice or more."""

    def grams(own: Column) -> Column:
        window = lambda at: F.xxhash64(*(F.get(own, at + shift) for shift in range(REPEAT_WORDS)))
        return F.transform(F.sequence(F.lit(0), F.size(own) - REPEAT_WORDS), window)

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get(starts, i + 1) - at, F.lit(REPEAT_WORDS))))
        return F.aggregate(reach, F.lit(0), lambda total, more: total + more)

    def twice(ordered: Column) -> Column:
        same = lambda gram, other: F.coalesce(other["gram"] == gram["gram"], F.lit(False))
        starts = F.filter(ordered, lambda gram, i: same(gram, F.get(ordered, i - 1)) | same(gram, F.get(ordered, i + 1)))
        return bind(F.sort_array(F.transform(starts, lambda gram: gram["at"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda gram, i: F.struct(gram.alias("gram"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), bind(F.sort_array(placed), twice)).otherwise(0)

    return F.when(F.size(words) >= REPEAT_WORDS, bind(bind(words, grams), count)).otherwise(0)


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose: sentence punctuation, no menu, no page furniture, few symbols."""
    size = F.length(line)
    symbols = size - F.length(F.translate(line, SYMBOLS, ""))
    unpunctuated = (size > 80) & ~line.rlike(r"[.,;:!?…。।؟]")
    furniture = (size < 120) & line.rlike(BOILERPLATE)
    menu = size - F.length(F.translate(line, NAVIGATION, "")) >= 3
    return ~(menu | (symbols * 10 > size) | unpunctuated | furniture)


def clean_lines(documents: DataFrame, least_kept: float = 0.5) -> DataFrame:
    """Judge every document line by line.

    Adds to the given columns, replacing any of the same names: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``;
    ``base_failed`` for texts of under 10 words or with over a fifth of
    repeated words; ``clean_text``, the lines that pass the line rules; and
    ``kept``, false for failed texts and for those whose clean lines hold less
    than ``least_kept`` of the characters.  Null texts count as empty; a line
    without a word neither fails nor counts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blank = " \t\n\x0b\f\r"

    def judge(whole: Column) -> Column:
        words = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))
        lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.translate(line, blank, "")) > 0)
        passed = lambda own: F.array_join(F.filter(own, line_passes), "\n")
        of_words = lambda own: F.struct(F.size(own).cast("long").alias("n_words"), repeated_words(own).cast("long").alias("n_repeat_words"))
        of_lines = lambda own: F.struct((F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"), passed(own).alias("clean_text"))
        return F.struct(
            F.length(F.translate(whole, blank, "")).cast("long").alias("word_chars"),
            (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            bind(words, of_words).alias("words"), bind(lines, of_lines).alias("lines"),
        )

    found = documents.withColumn("_judged", F.explode(F.array(bind(text, judge))))
    flat = {name: F.col(f"_judged.{name}") for name in ("word_chars", "n_symbols")}
    flat |= {name: F.col(f"_judged.words.{name}") for name in ("n_words", "n_repeat_words")}
    flat |= {name: F.col(f"_judged.lines.{name}") for name in ("n_dup_lines", "clean_text")}
    counted = found.withColumns(flat).drop("_judged")
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    share = F.length(F.translate("clean_text", blank, "")) >= least_kept * F.col("word_chars")
    return counted.withColumns({"base_failed": failed, "kept": ~failed & share})
