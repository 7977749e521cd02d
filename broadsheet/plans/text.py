"""Jobs that prepare article text: tokens, phrases, vocabulary, spelling, sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import text as tx
from broadsheet.operators import topics as tp
from broadsheet.plans import inputs
from broadsheet.session import materialize
from broadsheet.sources import word_lists as wl
from broadsheet.sources.topic_files import read_topic_keys


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article tokens, stored once per job: counting jobs read them several times."""
    return materialize(tx.tokenize(inputs.clean(spark, tables_dir)), spark, "tokens")


def _kept_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    stop = wl.stop_words(inputs.word_lists(spark, tables_dir))
    return materialize(tx.remove_stopwords(tx.tokenize(inputs.clean(spark, tables_dir)), stop), spark, "kept_tokens")




def tokenize_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tokens(spark, tables_dir)


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept_tokens(spark, tables_dir)


def merge_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = wl.phrase_rules(inputs.word_lists(spark, tables_dir))
    return tx.merge_phrases(inputs.clean(spark, tables_dir), rules)


def token_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.ngrams(_tokens(spark, tables_dir), 2)


def bigram_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.bigram_collocations(_kept_tokens(spark, tables_dir), 100, 1000)


def trigram_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.trigram_collocations(_kept_tokens(spark, tables_dir), 100, 1000)


def learn_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.learn_phrases(_tokens(spark, tables_dir), 5, 100.0)


def phrase_rules_from_learned_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned pairs as phrase rules, with how often each merges; the rules are also stored as word-list lines."""
    tokens = _tokens(spark, tables_dir)
    learned = materialize(tx.learn_phrases(tokens, 5, 100.0), spark, "learned_phrases")
    used = tx.apply_pairs(tokens, learned).groupBy("word1", "word2").agg(
        F.count(F.lit(1)).alias("merged"), F.count_distinct("id").alias("articles")
    )
    rules = materialize(learned.join(used, ["word1", "word2"], "left").select(
        F.concat_ws(" ", "word1", "word2").alias("phrase"), F.concat_ws("_", "word1", "word2").alias("replacement"),
        "freq", "score", F.coalesce("merged", F.lit(0)).alias("merged"), F.coalesce("articles", F.lit(0)).alias("articles"),
    ), spark, "phrase_rules")
    lines = rules.select(
        F.lit("phrases").alias("list"), F.monotonically_increasing_id().alias("line_no"),
        F.concat_ws("\t", "phrase", "replacement").alias("line"),
    )
    materialize(lines, spark, "phrase_rule_lines")
    return rules


def build_phrase_list(spark: SparkSession, tables_dir: str, min_freq: int = 100) -> DataFrame:
    """Bigram count lists appended, frequent pairs kept, most frequent first."""
    counts = wl.bigram_counts(inputs.word_lists(spark, tables_dir)).filter(F.col("freq") >= min_freq)
    ranked = tx.ordinal(counts, [F.col("freq").desc(), F.col("list"), F.col("line_no")], "_r")
    return ranked.select(
        "list", F.col("line_no").cast("int").alias("line_no"),
        F.concat_ws(" ", "word1", "word2").alias("phrase"), "freq",
        (F.col("_r") + 1).cast("int").alias("rank"),
    )


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.build_vocabulary(_kept_tokens(spark, tables_dir))


def prune_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _kept_tokens(spark, tables_dir)
    return tx.prune_vocabulary(tx.build_vocabulary(kept), kept.count(), 0.0, 8.0)


def word_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly use of every vocabulary word, to check topic trends against the text."""
    clean = materialize(inputs.clean(spark, tables_dir), spark, "clean")
    stop = wl.stop_words(inputs.word_lists(spark, tables_dir))
    kept = materialize(tx.remove_stopwords(tx.tokenize(clean), stop), spark, "kept_tokens")
    terms = tx.prune_vocabulary(tx.build_vocabulary(kept), kept.count(), 0.0, 8.0)
    return tx.word_history(kept.join(clean.select("id", F.date_format("date", "yyyy").alias("year")), "id"), terms)


def bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _kept_tokens(spark, tables_dir)
    pruned = tx.prune_vocabulary(tx.build_vocabulary(kept), kept.count(), 0.0, 8.0)
    return tx.bag_of_words(kept, pruned)


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _kept_tokens(spark, tables_dir)
    return tx.tf_idf(kept, tx.term_frequencies(kept), kept.count(), 10)


def normalize_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    forms = wl.term_forms(inputs.word_lists(spark, tables_dir))
    return tx.normalize_terms(_kept_tokens(spark, tables_dir), forms)


def ocr_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.ocr_quality(_tokens(spark, tables_dir), wl.dictionary(inputs.word_lists(spark, tables_dir)))


def find_noise_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics made of OCR errors, found by the unknown words of their articles."""
    from broadsheet.plans.topics import _valid

    clean = materialize(inputs.clean(spark, tables_dir), spark, "clean")
    lists = inputs.word_lists(spark, tables_dir)
    words = read_topic_keys(inputs.topic_keys(spark, tables_dir)).select("topic", "words")
    quality = tx.ocr_quality(tx.tokenize(clean), wl.dictionary(lists))
    return tp.find_noise_topics(_valid(spark, tables_dir, clean), quality, words, wl.dictionary(lists), wl.topic_labels(lists))


def _corrections(spark: SparkSession, tables_dir: str, tokens: DataFrame) -> DataFrame:
    vocab = tx.unigram_counts(tokens).select(F.col("w").alias("token"), F.col("n").alias("occurrences"))
    return tx.correct_spelling(vocab, wl.dictionary(inputs.word_lists(spark, tables_dir)), 2)


def correct_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _corrections(spark, tables_dir, _tokens(spark, tables_dir))


def wanted_corrections(spark: SparkSession, tables_dir: str, tokens: DataFrame | None = None) -> DataFrame:
    """``(token, correction, ...)`` of the corpus' unknown words, protected names left out."""
    tokens = tokens if tokens is not None else _tokens(spark, tables_dir)
    names = wl.protected_words(inputs.protected_words(spark, tables_dir)).withColumnRenamed("term", "token")
    return _corrections(spark, tables_dir, tokens).filter("correction is not null").join(names, "token", "left_anti")


def spelling_applied_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article tokens with unknown words corrected and protected names kept, ready for a refit."""
    tokens = _tokens(spark, tables_dir)
    return tx.apply_corrections(tokens, wanted_corrections(spark, tables_dir, tokens))


def repair_word_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.repair_word_breaks(_tokens(spark, tables_dir), wl.dictionary(inputs.word_lists(spark, tables_dir)))


def document_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.lexicon_sentiment(_tokens(spark, tables_dir), wl.lexicon(inputs.word_lists(spark, tables_dir)))


def topic_sentiment_table(keys: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean lexicon polarity of each topic's key words, scaled across topics."""
    words = read_topic_keys(keys).select("topic", F.explode_outer("words").alias("word"))
    j = words.join(lexicon.withColumn("_hit", F.lit(True)), "word", "left")
    agg = j.groupBy("topic").agg(
        F.count_if(F.col("_hit").isNotNull()).cast("int").alias("matched"),
        F.avg("polarity").alias("p"),
    ).select("topic", "matched", F.coalesce("p", F.lit(0.0)).alias("polarity"))
    return tp.scaled_within(agg, "polarity", [], "scaled")


def topic_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = wl.lexicon(inputs.word_lists(spark, tables_dir))
    return topic_sentiment_table(inputs.topic_keys(spark, tables_dir), lex)


def sentiment_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the sum of mean topic weight times scaled topic polarity, scaled across years."""
    from broadsheet.plans.topics import mean_topic_weight

    scores = topic_sentiment(spark, tables_dir).select("topic", F.col("scaled").alias("tone"))
    means = mean_topic_weight(spark, tables_dir)
    per = means.join(F.broadcast(scores), "topic").groupBy("period").agg(
        F.sum(F.col("weight") * F.col("tone")).alias("score")
    )
    return tp.scaled_within(per, "score", [], "scaled")
