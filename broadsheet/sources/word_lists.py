"""Typed entries of the small word-list files.

The lists arrive as ``(list, line_no, line)`` rows, one per raw line.  Each
helper here returns a small DataFrame that the text operators take as an
argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.columns import trim_space

# Number of preamble lines at the top of every bigram count list.
BIGRAM_PREAMBLE_LINES = 12


def _empty():
    return F.lit(None).cast("string")


def _no_number():
    return F.lit(None).cast("double")


def _field(parts, i):
    return F.try_element_at(parts, F.lit(i + 1))


def _number(c):
    return c.try_cast("double")


def read_word_lists(lines: DataFrame) -> DataFrame:
    """One typed row per entry: ``(list, line_no, term, value, value2, number, number2)``."""
    trimmed = lines.select(
        "list", "line_no", trim_space("line").alias("text")
    ).filter(F.col("text") != "")
    tabs = F.split("text", "\t")
    lst = F.col("list")
    is_bigram = lst.isin("bigrams_1", "bigrams_2")
    body = trimmed.filter(~is_bigram | (F.col("line_no") > BIGRAM_PREAMBLE_LINES))

    stop = body.filter(lst == "stopwords").select(
        "list", "line_no", F.explode(F.split("text", r"\s+")).alias("w")
    ).select(
        "list", "line_no", F.lower("w").alias("term"), _empty().alias("value"),
        _empty().alias("value2"), _no_number().alias("number"), _no_number().alias("number2"),
    )

    phrase_text = F.when(F.instr("text", "\t") > 0, F.substring_index("text", "\t", 1)).otherwise(F.col("text"))
    phrase_value = F.when(
        F.instr("text", "\t") > 0,
        F.expr("substr(text, instr(text, '\t') + 1)"),
    )
    phrases = body.filter(lst == "phrases").select(
        "list", "line_no",
        F.regexp_replace(F.lower(trim_space(phrase_text)), r"\s+", " ").alias("term"),
        phrase_value.alias("value"), _empty().alias("value2"),
        _no_number().alias("number"), _no_number().alias("number2"),
    )

    spaced = F.split("text", " ")
    dictionary = body.filter(lst == "dictionary").select(
        "list", "line_no", _field(spaced, 0).alias("term"), _empty().alias("value"),
        _empty().alias("value2"), _number(_field(spaced, 1)).alias("number"),
        _no_number().alias("number2"),
    )

    bigrams = body.filter(is_bigram).select(
        "list", "line_no", _field(tabs, 2).alias("term"), _field(tabs, 3).alias("value"),
        _empty().alias("value2"), _number(_field(tabs, 1)).alias("number"),
        _no_number().alias("number2"),
    )

    lexicon = body.filter(lst == "lexicon").select(
        "list", "line_no", _field(tabs, 0).alias("term"), _empty().alias("value"),
        _empty().alias("value2"), _number(_field(tabs, 1)).alias("number"),
        _number(_field(tabs, 2)).alias("number2"),
    )

    forms = body.filter(lst == "term_forms").select(
        "list", "line_no", _field(tabs, 0).alias("term"), _field(tabs, 1).alias("value"),
        _field(tabs, 2).alias("value2"), _no_number().alias("number"),
        _no_number().alias("number2"),
    )

    label = _field(tabs, 1)
    labels = body.filter(lst == "topic_labels").select(
        "list", "line_no", _empty().alias("term"),
        F.when(label != "", label).alias("value"), _empty().alias("value2"),
        _number(_field(tabs, 0)).alias("number"), _no_number().alias("number2"),
    )

    out = stop
    for part in (phrases, dictionary, bigrams, lexicon, forms, labels):
        out = out.unionByName(part)
    return out


def _first_by_line(df: DataFrame, key: str) -> DataFrame:
    """Keep the entry with the smallest line number for each key."""
    w = Window.partitionBy(key).orderBy("line_no")
    return df.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def stop_words(lines: DataFrame) -> DataFrame:
    """Distinct lower-cased stop words: ``(term)``."""
    words = lines.filter(F.col("list") == "stopwords").select(
        F.explode(F.split(trim_space("line"), r"\s+")).alias("w")
    )
    return words.select(F.lower("w").alias("term")).filter("term != ''").distinct()


def phrase_rules(lines: DataFrame) -> DataFrame:
    """Phrase rules ``(words array, replacement)``; rules equal after lower-casing count once.

    The replacement is the text after a tab, else the words joined by ``_``.
    Of two rules with the same words the earlier line wins.
    """
    t = F.col("_t")
    tab = F.instr(t, "\t")
    phrase = F.when(tab > 0, F.substring_index(t, "\t", 1)).otherwise(t)
    given = F.when(tab > 0, F.expr("substr(_t, instr(_t, '\t') + 1)"))
    entries = (
        lines.filter(F.col("list") == "phrases")
        .select("line_no", trim_space("line").alias("_t"))
        .filter(F.col("_t") != "")
        .select("line_no", F.lower(trim_space(phrase)).alias("term"), given.alias("value"))
    )
    words = F.filter(F.split("term", r"\s+"), lambda w: w != "")
    rules = entries.select("line_no", words.alias("words"), F.col("value").alias("given"))
    rules = rules.withColumn("key", F.array_join("words", " "))
    rules = _first_by_line(rules, "key")
    return rules.select(
        "words",
        F.coalesce(F.col("given"), F.array_join("words", "_")).alias("replacement"),
    ).filter(F.size("words") > 0)


def protected_words(lines: DataFrame) -> DataFrame:
    """``(term)``: the distinct lower-cased words on the lines of a name list."""
    return lines.select(F.explode(F.split(F.lower("line"), r"\s+")).alias("term")).filter("term != ''").distinct()


def dictionary(lines: DataFrame) -> DataFrame:
    """Spelling dictionary ``(term, count)``, terms lower-cased; a repeated term keeps its largest count."""
    entries = read_word_lists(lines.filter(F.col("list") == "dictionary"))
    return (
        entries.filter(F.col("term").isNotNull() & (F.col("term") != ""))
        .groupBy(F.lower("term").alias("term"))
        .agg(F.max(F.col("number").cast("bigint")).alias("count"))
    )


def lexicon(lines: DataFrame) -> DataFrame:
    """Sentiment lexicon ``(word, polarity, subjectivity)``; a repeated word keeps its first line."""
    entries = read_word_lists(lines.filter(F.col("list") == "lexicon"))
    entries = entries.select(
        "line_no", F.lower("term").alias("word"),
        F.col("number").alias("polarity"), F.col("number2").alias("subjectivity"),
    ).filter(F.col("word").isNotNull())
    return _first_by_line(entries, "word").drop("line_no")


def term_forms(lines: DataFrame) -> DataFrame:
    """Term-to-form mapping ``(term, form, pos)``; a repeated term keeps its first line."""
    entries = read_word_lists(lines.filter(F.col("list") == "term_forms"))
    entries = entries.select(
        "line_no", F.lower("term").alias("term"),
        F.col("value").alias("form"), F.col("value2").alias("pos"),
    ).filter(F.col("term").isNotNull() & F.col("form").isNotNull())
    return _first_by_line(entries, "term").drop("line_no")


def topic_labels(lines: DataFrame) -> DataFrame:
    """Hand-written topic names ``(topic, label)``; a repeated topic keeps its first line."""
    entries = read_word_lists(lines.filter(F.col("list") == "topic_labels"))
    entries = entries.select(
        "line_no", F.col("number").cast("int").alias("topic"),
        trim_space("value").alias("label"),
    ).filter(F.col("topic").isNotNull())
    entries = _first_by_line(entries, "topic").drop("line_no")
    return entries.select("topic", F.when(F.col("label") != "", F.col("label")).alias("label"))


def bigram_counts(lines: DataFrame, lists=("bigrams_1", "bigrams_2")) -> DataFrame:
    """Bigram count lines ``(list, line_no, index, freq, word1, word2)`` after the preamble."""
    body = lines.filter(
        F.col("list").isin(*lists) & (F.col("line_no") > BIGRAM_PREAMBLE_LINES)
    )
    parts = F.split(trim_space("line"), "\t")
    return body.select(
        "list", "line_no",
        _field(parts, 0).try_cast("bigint").alias("index"),
        _field(parts, 1).try_cast("bigint").alias("freq"),
        _field(parts, 2).alias("word1"),
        _field(parts, 3).alias("word2"),
    ).filter(F.col("freq").isNotNull())
