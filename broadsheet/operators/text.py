"""Text preparation: tokens, stop words, phrases, n-grams, vocabulary, spelling.

Per-document work stays inside the row with built-in array and regex
expressions, so it runs in the scan's stage without a shuffle.  Corpus-wide
counts explode tokens and aggregate at once (map-side combining), and
lookups against word lists are joins, so a large dictionary is shuffled
rather than copied to every task.
"""

from __future__ import annotations

import re

import regex

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tokens: a letter, then letters or punctuation, then a letter (Unicode classes).
TOKEN_PATTERN = r"\p{L}[\p{L}\p{P}]+\p{L}"

# Words for phrase matching: maximal runs of letters and apostrophes.
WORD_PATTERN = r"[\p{L}']+"
_NON_WORD = r"[^\p{L}']+"


def article_text(clean: DataFrame) -> F.Column:
    """Lower-cased title, one space, content; a null title counts as empty."""
    return F.lower(F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "), F.coalesce(F.col("content"), F.lit(""))))


def tokenize(df: DataFrame, text: F.Column | None = None, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """``(id, tokens, n_tokens)``: the successive longest matches of ``pattern``."""
    text = article_text(df) if text is None else text
    tokens = F.regexp_extract_all(text, F.lit(pattern), 0)
    return df.select("id", tokens.alias("tokens")).withColumn("n_tokens", F.size("tokens").cast("int"))


def remove_stopwords(tokens: DataFrame, stop: DataFrame) -> DataFrame:
    """Drop stop words from ``tokens``, keeping order and repeats.

    The stop list is applied inside the row by
    Spark's ``StopWordsRemover`` (a hash-set lookup per token).
    """
    words = [r["term"] for r in stop.select("term").distinct().collect()]
    remover = StopWordsRemover(inputCol="tokens", outputCol="_kept", stopWords=words, caseSensitive=True)
    out = remover.transform(tokens.select("id", "tokens"))
    return out.select("id", F.col("_kept").alias("tokens"), F.size("_kept").cast("int").alias("n_tokens"))


def _phrase_pattern(phrases: list[list[str]]) -> str:
    """One regular expression for all phrases, as a tree of their letters.

    Phrases that begin alike share their beginning, so a word is compared with
    the letters that can come next and not with every phrase.  At each place
    going on comes before ending, so the longest phrase wins.
    """
    root: dict = {}
    for words in phrases:
        node = root
        for symbol in [part for word in words for part in (*word, _NON_WORD)][:-1]:
            node = node.setdefault(symbol, {})
        node[""] = {}

    def pattern(node: dict) -> str:
        ways = [(symbol if symbol == _NON_WORD else re.escape(symbol)) + pattern(rest) for symbol, rest in node.items() if symbol]
        if "" in node:
            ways.append(r"(?![\p{L}'])")
        return ways[0] if len(ways) == 1 else "(?:" + "|".join(ways) + ")"

    return pattern(root)


def merge_phrases(df: DataFrame, rules: DataFrame, text: F.Column | None = None) -> DataFrame:
    """``(id, tokens)``: words of the text with listed phrases merged into one token.

    The rules become one regular expression, followed by the single-word
    pattern.  Scanning left to right, each match is the longest rule starting
    at that word, so a single pass applies rules leftmost-longest without
    crossing documents.  Most phrases are replaced by their words joined by
    ``_``; only other replacements are looked up.
    """
    rows = rules.select("words", "replacement").collect()
    usable = [
        (list(r["words"]), r["replacement"])
        for r in rows
        if r["words"] and all(regex.fullmatch(r"[\p{L}']+", w) for w in r["words"])
    ]
    text = article_text(df) if text is None else text
    multi = [words for words, _ in usable if len(words) > 1]
    pattern = f"(?:{_phrase_pattern(multi)}|{WORD_PATTERN})" if multi else WORD_PATTERN
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    named = {"_".join(words): replacement for words, replacement in usable if replacement != "_".join(words)}

    def resolve(token):
        joined = F.regexp_replace(token, _NON_WORD, "_") if multi else token
        if not named:
            return joined
        return F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for item in sorted(named.items()) for x in item]), joined), joined)

    return df.select("id", F.transform(matches, resolve).alias("tokens"))


def ngrams(tokens: DataFrame, n: int = 2) -> DataFrame:
    """``(id, ngrams)``: every run of ``n`` consecutive tokens joined by a space."""
    size = F.size("tokens")
    grams = F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("tokens", i, n), " ")
    )
    return tokens.select("id", F.when(size >= n, grams).otherwise(F.array().cast("array<string>")).alias("ngrams"))


def _pairs(tokens: DataFrame, gap: int = 1) -> DataFrame:
    """Every ordered token pair ``gap`` apart within a document: ``(w1, w2)``."""
    size = F.size("tokens")
    idx = F.sequence(F.lit(1), size - gap)
    pairs = F.transform(idx, lambda i: F.struct(F.element_at("tokens", i).alias("w1"), F.element_at("tokens", i + gap).alias("w2")))
    return tokens.select(F.explode(F.when(size > gap, pairs)).alias("p")).select("p.w1", "p.w2")


def _triples(tokens: DataFrame) -> DataFrame:
    size = F.size("tokens")
    idx = F.sequence(F.lit(1), size - 2)
    trip = F.transform(idx, lambda i: F.struct(
        F.element_at("tokens", i).alias("w1"), F.element_at("tokens", i + 1).alias("w2"), F.element_at("tokens", i + 2).alias("w3")))
    return tokens.select(F.explode(F.when(size > 2, trip)).alias("t")).select("t.w1", "t.w2", "t.w3")


def unigram_counts(tokens: DataFrame) -> DataFrame:
    return tokens.select(F.explode("tokens").alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("n"))


def scalar(df: DataFrame, name: str):
    """One aggregated value, brought to the driver as a plan constant."""
    return df.select(name).first()[0]


def bigram_collocations(tokens: DataFrame, min_freq: int = 100, top: int = 1000) -> DataFrame:
    """Frequent adjacent pairs ranked by PMI, ``log2(n_ab T / (n_a n_b))``."""
    uni = unigram_counts(tokens)
    total = scalar(uni.agg(F.sum("n").alias("t")), "t") or 0
    pairs = _pairs(tokens).groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= min_freq)
    a = uni.select(F.col("w").alias("w1"), F.col("n").alias("n_a"))
    b = uni.select(F.col("w").alias("w2"), F.col("n").alias("n_b"))
    j = pairs.join(a, "w1").join(b, "w2")
    pmi = F.log2(F.col("freq") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b")))
    order = [F.round("pmi", 12).desc(), F.col("word1"), F.col("word2")]
    scored = j.select(F.col("w1").alias("word1"), F.col("w2").alias("word2"), "freq", pmi.alias("pmi"))
    best = scored.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word1", "word2", "freq", "pmi")


def trigram_collocations(tokens: DataFrame, min_freq: int = 100, top: int = 1000) -> DataFrame:
    """Frequent three-token runs ranked by Pearson chi-square against independence."""
    uni = unigram_counts(tokens)
    total = float(scalar(uni.agg(F.sum("n").alias("t")), "t") or 0)
    tri = _triples(tokens).groupBy("w1", "w2", "w3").agg(F.count(F.lit(1)).alias("n_abc")).filter(F.col("n_abc") >= min_freq)
    adj = _pairs(tokens, 1).groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n"))
    skip = _pairs(tokens, 2).groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n"))
    j = (
        tri.join(adj.select("w1", "w2", F.col("n").alias("n_ab")), ["w1", "w2"])
        .join(adj.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("n_bc")), ["w2", "w3"])
        .join(skip.select(F.col("w1").alias("w1"), F.col("w2").alias("w3"), F.col("n").alias("n_ac")), ["w1", "w3"])
        .join(uni.select(F.col("w").alias("w1"), F.col("n").alias("n_a")), "w1")
        .join(uni.select(F.col("w").alias("w2"), F.col("n").alias("n_b")), "w2")
        .join(uni.select(F.col("w").alias("w3"), F.col("n").alias("n_c")), "w3")
    )
    c = F.col
    o111 = c("n_abc")
    o011 = c("n_bc") - o111
    o101 = c("n_ac") - o111
    o110 = c("n_ab") - o111
    o001 = c("n_c") - o111 - o011 - o101
    o010 = c("n_b") - o111 - o011 - o110
    o100 = c("n_a") - o111 - o101 - o110
    o000 = F.lit(total) - o111 - o011 - o101 - o110 - o001 - o010 - o100
    t = F.lit(total)
    # the product of three counts of frequent words doesn't fit 64 bits
    m = {1: tuple(c(name).cast("double") for name in ("n_a", "n_b", "n_c"))}
    cells = {
        (1, 1, 1): o111, (0, 1, 1): o011, (1, 0, 1): o101, (1, 1, 0): o110,
        (0, 0, 1): o001, (0, 1, 0): o010, (1, 0, 0): o100, (0, 0, 0): o000,
    }
    chi2 = F.lit(0.0)
    for bits, obs in cells.items():
        margins = [m[1][j] if bit else (t - m[1][j]) for j, bit in enumerate(bits)]
        expected = margins[0] * margins[1] * margins[2] / (t * t)
        chi2 = chi2 + (obs - expected) * (obs - expected) / expected
    scored = j.select(
        F.col("w1").alias("word1"), F.col("w2").alias("word2"), F.col("w3").alias("word3"),
        F.col("n_abc").alias("freq"), chi2.alias("chi2"),
    )
    order = [F.col("chi2").desc(), F.col("word1"), F.col("word2"), F.col("word3")]
    best = scored.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word1", "word2", "word3", "freq", "chi2")


def learn_phrases(tokens: DataFrame, min_count: int = 5, threshold: float = 100.0) -> DataFrame:
    """Pairs scoring ``(n_ab - min_count) V / (n_a n_b)`` above the threshold.

    ``V`` counts distinct tokens plus distinct adjacent pairs.
    """
    uni = unigram_counts(tokens)
    pairs = _pairs(tokens).groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("freq"))
    v = float(uni.count() + pairs.count())
    a = uni.select(F.col("w").alias("w1"), F.col("n").alias("n_a"))
    b = uni.select(F.col("w").alias("w2"), F.col("n").alias("n_b"))
    score = (F.col("freq") - min_count) * F.lit(v) / (F.col("n_a") * F.col("n_b"))
    j = pairs.filter(F.col("freq") > min_count).join(a, "w1").join(b, "w2")
    return j.select(F.col("w1").alias("word1"), F.col("w2").alias("word2"), "freq", score.alias("score")).filter(
        F.col("score") > threshold
    )


def apply_pairs(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Where the pairs ``(word1, word2)`` merge, as rows ``(id, pos, word1, word2)``.

    Each article is scanned from left to right, and a merged pair takes both
    of its words.  So in a run of neighbouring places where pairs could start,
    every other one does.
    """
    size = F.size("tokens")
    pairs = F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.struct(
        i.alias("pos"), F.element_at("tokens", i).alias("word1"), F.element_at("tokens", i + 1).alias("word2")))
    possible = tokens.select("id", F.inline(F.when(size > 1, pairs))).join(rules.select("word1", "word2"), ["word1", "word2"])
    run = F.col("pos") - F.row_number().over(Window.partitionBy("id").orderBy("pos"))
    turn = F.row_number().over(Window.partitionBy("id", "_run").orderBy("pos"))
    return possible.withColumn("_run", run).withColumn("_turn", turn).filter("_turn % 2 = 1").select("id", "pos", "word1", "word2")


def ordinal(df: DataFrame, order: list, name: str) -> DataFrame:
    """Number rows from 0 in ``order`` without gathering them in one task.

    The sorted rows are checkpointed so that partition contents are fixed;
    per-partition counts (one row per partition) give each partition's
    offset, and rows are numbered by offset plus position in the partition.
    """
    spark = df.sparkSession
    from broadsheet.session import shared_dir

    shared_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = sorted((r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = {}, 0
    for pid, n in counts:
        offsets[pid] = running
        running += n
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("int")).limit(0)
    offset_map = F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    number = (F.element_at(offset_map, F.col("_pid")) + local).cast("int")
    return tagged.withColumn(name, number).drop("_pid", "_mid")


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """``(term, tf, df)``: occurrences and documents of every distinct token."""
    tf = tokens.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("tf"))
    df_ = tokens.select(F.explode(F.array_distinct("tokens")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("df")
    )
    return tf.join(df_, "term")


def build_vocabulary(tokens: DataFrame) -> DataFrame:
    """``(term_id, term, tf, df)`` with ids by frequency, then term."""
    terms = term_frequencies(tokens)
    numbered = ordinal(terms, [F.col("tf").desc(), F.col("term")], "term_id")
    return numbered.select("term_id", "term", "tf", "df")


def prune_vocabulary(vocab: DataFrame, n_docs: int, min_idf: float = 0.0, max_idf: float = 8.0) -> DataFrame:
    """Terms with ``ln(N / df)`` within bounds, renumbered by frequency, then term."""
    idf = F.log(F.lit(float(n_docs)) / F.col("df"))
    kept = vocab.select("term", "tf", "df", idf.alias("idf")).filter(F.col("idf").between(min_idf, max_idf))
    numbered = ordinal(kept, [F.col("tf").desc(), F.col("term")], "term_id")
    return numbered.select("term_id", "term", "tf", "df", "idf")


def word_history(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, year, count, articles, share)``: the use of each of ``terms`` in each year.

    ``tokens`` is ``(year, tokens)``, one row per article.  ``share`` is the
    word's part of all tokens of its year.  An article's tokens are sorted
    first, so its first use of a word is seen in passing and nothing has to be
    grouped by article.
    """
    ordered = tokens.filter("year is not null").select("year", F.array_sort("tokens").alias("_t"))
    first = lambda token, at: F.coalesce(F.get("_t", at - 1) != token, F.lit(True))
    uses = ordered.select("year", F.inline(F.transform("_t", lambda token, at: F.struct(token.alias("term"), first(token, at).alias("first")))))
    counts = uses.groupBy("term", "year").agg(F.count("*").alias("count"), F.count_if("first").alias("articles"))
    totals = ordered.groupBy("year").agg(F.sum(F.size("_t")).alias("_total"))
    return counts.join(terms.select("term"), "term", "left_semi").join(totals, "year").select("term", "year", "count", "articles", (F.col("count") / F.col("_total")).alias("share"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """``(id, term, tf)``: occurrences of each term in each document."""
    return tokens.select("id", F.explode("tokens").alias("term")).groupBy("id", "term").agg(
        F.count(F.lit(1)).alias("tf")
    )


def bag_of_words(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(id, term_id, count)`` over the vocabulary; other tokens are ignored."""
    counts = term_counts(tokens)
    return counts.join(vocab.select("term", "term_id"), "term").select(
        "id", "term_id", F.col("tf").alias("count")
    )


def tf_idf(tokens: DataFrame, vocab: DataFrame, n_docs: int, min_doc_freq: int = 10) -> DataFrame:
    """``tf ln((N + 1) / (df + 1))`` per document and term, 0 for terms in few documents."""
    counts = term_counts(tokens).join(vocab.select("term", "df"), "term")
    weight = F.when(F.col("df") < min_doc_freq, F.lit(0.0)).otherwise(
        F.col("tf") * F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))
    )
    return counts.select("id", "term", "tf", weight.alias("weight"))


def normalize_terms(tokens: DataFrame, forms: DataFrame) -> DataFrame:
    """Replace tokens by their base form from a ``(term, form)`` table, keeping order."""
    return replace_words(tokens, forms)


def ocr_quality(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Share of each document's tokens missing from the dictionary."""
    words = tokens.select("id", F.explode_outer("tokens").alias("term"))
    known = dictionary.select("term", F.lit(True).alias("_known")).distinct()
    j = words.join(known, "term", "left")
    agg = j.groupBy("id").agg(
        F.count("term").cast("int").alias("n_tokens"),
        F.count_if(F.col("term").isNotNull() & F.col("_known").isNull()).cast("int").alias("n_unknown"),
    )
    return agg.select(
        "id", "n_tokens", "n_unknown",
        F.when(F.col("n_tokens") > 0, F.col("n_unknown") / F.col("n_tokens")).alias("unknown_share"),
    )


def _deletes(w: F.Column) -> F.Column:
    n = F.length(w)
    return F.when(
        n > 0,
        F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.substring(w, 1, i - 1), F.substring(w, i + 1, n))),
    ).otherwise(F.array().cast("array<string>"))


def delete_variants(w: F.Column, max_edit: int = 2) -> F.Column:
    """The word and every string made by deleting up to ``max_edit`` characters."""
    level = F.array(w)
    out = level
    for _ in range(max_edit):
        level = F.array_distinct(F.flatten(F.transform(level, _deletes)))
        out = F.concat(out, level)
    return F.array_distinct(out)


def correct_spelling(vocab: DataFrame, dictionary: DataFrame, max_edit: int = 2) -> DataFrame:
    """Nearest dictionary word, within ``max_edit`` edits, of every unknown token.

    Candidates are found by a join on shared deletion variants, which finds
    every pair within the edit bound, then checked with ``levenshtein``.  The
    closest term wins, then the most frequent, then the smallest.  ``vocab``
    is ``(token, occurrences)``.
    """
    terms = dictionary.select("term", "count")
    unknown = vocab.join(terms.select(F.col("term").alias("token")), "token", "left_anti")
    max_len = scalar(terms.agg(F.max(F.length("term")).alias("m")), "m") or 0
    probe = unknown.filter(F.length("token") <= max_len + max_edit)
    tv = probe.select("token", F.explode(delete_variants(F.col("token"), max_edit)).alias("v"))
    dv = terms.select("term", "count", F.explode(delete_variants(F.col("term"), max_edit)).alias("v"))
    cand = tv.join(dv, "v").select("token", "term", "count").distinct()
    cand = cand.filter(F.abs(F.length("token") - F.length("term")) <= max_edit)
    cand = cand.withColumn("distance", F.levenshtein("token", "term", max_edit)).filter(
        (F.col("distance") >= 0) & (F.col("distance") <= max_edit)
    )
    best = cand.groupBy("token").agg(
        F.min(F.struct("distance", (-F.coalesce("count", F.lit(-1))).alias("neg"), "term")).alias("b")
    )
    out = unknown.join(best, "token", "left")
    return out.select(
        "token", F.col("b.term").alias("correction"), F.col("b.distance").cast("int").alias("distance"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )


def apply_corrections(tokens: DataFrame, corrections: DataFrame) -> DataFrame:
    """``(id, tokens, n_tokens, n_changed)``: tokens replaced by their correction ``(token, correction)``.

    Only the distinct words of an article that have a correction are shuffled.
    """
    words = tokens.select("id", F.explode(F.array_distinct("tokens")).alias("token")).join(corrections.select("token", "correction"), "token")
    changes = words.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("token", "correction"))).alias("_changes"))
    changed = lambda token: F.try_element_at("_changes", token)
    applied = F.transform("tokens", lambda token: F.coalesce(changed(token), token))
    n_changed = F.coalesce(F.size(F.filter("tokens", lambda token: changed(token).isNotNull())), F.lit(0))
    return tokens.join(changes, "id", "left").select(
        "id", applied.alias("tokens"), F.size("tokens").cast("int").alias("n_tokens"), n_changed.cast("int").alias("n_changed")
    )


def replace_words(tokens: DataFrame, table: DataFrame, keep_others: bool = True) -> DataFrame:
    """``(id, tokens)`` with each word in ``table`` ``(term, form)`` replaced by its form.

    Order and repeats stay; other words stay too unless ``keep_others`` is
    false.  Only the distinct words of an article that have a form are
    shuffled.
    """
    words = tokens.select("id", F.explode(F.array_distinct("tokens")).alias("term")).join(table.select("term", "form"), "term")
    forms = words.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("term", "form"))).alias("_forms"))
    replaced = F.transform("tokens", lambda token: F.coalesce(F.try_element_at("_forms", token), token if keep_others else F.lit(None)))
    listed = replaced if keep_others else F.coalesce(F.filter(replaced, lambda token: token.isNotNull()), F.array().cast("array<string>"))
    return tokens.select("id", "tokens").join(forms, "id", "left").select("id", listed.alias("tokens"))


def repair_word_breaks(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Repairs of broken and run-together words found over the distinct vocabulary.

    ``join``: two adjacent tokens, at least one unknown, whose concatenation
    is a dictionary word.  ``split``: an unknown token that splits into two
    dictionary words; the split whose rarer part is most frequent wins, then
    the earliest.  Returns ``(kind, source, repaired, occurrences)``.
    """
    terms = dictionary.select("term", "count")
    known = terms.select(F.col("term").alias("w"), F.lit(True).alias("k"))
    occ = tokens.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    unknown = occ.join(terms.select(F.col("term").alias("token")), "token", "left_anti")

    n = F.length("token")
    cuts = unknown.filter(n >= 2).select(
        "token", "occurrences", F.explode(F.sequence(F.lit(1), n - 1)).alias("cut")
    ).select(
        "token", "occurrences", "cut",
        F.substring("token", 1, F.col("cut")).alias("left"),
        F.expr("substr(token, cut + 1)").alias("right"),
    )
    lc = terms.select(F.col("term").alias("left"), F.col("count").alias("lc"))
    rc = terms.select(F.col("term").alias("right"), F.col("count").alias("rc"))
    splits = cuts.join(lc, "left").join(rc, "right")
    best_split = splits.groupBy("token", "occurrences").agg(
        F.min(F.struct((-F.least("lc", "rc")).alias("k"), F.col("cut"), F.col("left"), F.col("right"))).alias("b")
    ).select(
        F.lit("split").alias("kind"), F.col("token").alias("source"),
        F.concat_ws(" ", "b.left", "b.right").alias("repaired"), "occurrences",
    )

    pairs = _pairs(tokens).groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("occurrences"))
    pairs = pairs.join(known.select(F.col("w").alias("w1"), F.col("k").alias("k1")), "w1", "left").join(
        known.select(F.col("w").alias("w2"), F.col("k").alias("k2")), "w2", "left"
    ).filter(F.col("k1").isNull() | F.col("k2").isNull())
    joined = pairs.withColumn("term", F.concat("w1", "w2")).join(terms.select("term"), "term").select(
        F.lit("join").alias("kind"), F.concat_ws(" ", "w1", "w2").alias("source"),
        F.col("term").alias("repaired"), "occurrences",
    )
    return best_split.unionByName(joined)


def lexicon_sentiment(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(id, matched, polarity, subjectivity)``: means over tokens found in the lexicon, 0 without any."""
    words = tokens.select("id", F.explode_outer("tokens").alias("word"))
    j = words.join(lexicon.withColumn("_hit", F.lit(True)), "word", "left")
    agg = j.groupBy("id").agg(
        F.count_if(F.col("_hit").isNotNull()).cast("int").alias("matched"),
        F.avg("polarity").alias("p"), F.avg("subjectivity").alias("s"),
    )
    return agg.select(
        "id", "matched",
        F.coalesce("p", F.lit(0.0)).alias("polarity"), F.coalesce("s", F.lit(0.0)).alias("subjectivity"),
    )
