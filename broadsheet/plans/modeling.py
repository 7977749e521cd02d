"""Jobs that fit, store, apply and assess topic models.

A fit stores, under one folder: the text chain's settings, its frozen
vocabulary, the model and the topic keys.  Inference replays the
stored chain on any text, so word ids never change after fitting.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.feature import IDF, IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import cohorts as co
from broadsheet.operators import matching
from broadsheet.operators import model as md
from broadsheet.operators import similarity as sm
from broadsheet.operators import text as tx
from broadsheet.operators import topics as tp
from broadsheet.operators.chain import TextChain, fit_text_chain, standard_steps
from broadsheet.operators.lda import TopicModel
from broadsheet.plans import inputs
from broadsheet.session import materialize, output_dir
from broadsheet.sources import word_lists as wl
from broadsheet.sources.text_files import text_documents
from broadsheet.sources.topic_files import read_topic_keys

SEED = 1

#: TF-IDF weights are 0 for words in fewer articles.
MIN_DOC_FREQ = 10

#: Models of different size that are fitted side by side; each pass alone leaves cores idle at its end.
FITS_AT_ONCE = 4


@dataclass
class FittedModel:
    """A stored fit: folder, chain, vocabulary terms and the model."""

    path: str
    chain: TextChain
    terms: list
    model: TopicModel

    def infer(self, spark: SparkSession, articles: DataFrame) -> DataFrame:
        """``(id, theta, n_tokens)`` of any articles; words outside the vocabulary are ignored."""
        return md.infer(self.model, self.weigh(self.chain.prepared(articles)))

    def infer_training(self, spark: SparkSession) -> DataFrame:
        """Topic weights of the training articles from their stored prepared text."""
        return md.infer(self.model, self.weigh(spark.read.parquet(f"{self.path}/tokens")))

    def weigh(self, tokens: DataFrame) -> DataFrame:
        """What the model reads per word: counts, or TF-IDF weights as fitted."""
        vectors = md.count_vectors(tokens, self.terms)
        return vectors if self.chain.weights == "counts" else _tf_idf_vectors(IDFModel.load(f"{self.path}/idf"), vectors)

    def topic_words(self, spark: SparkSession) -> DataFrame:
        """``(topic, words)``: each topic's most probable words in order."""
        return _words_of(spark.read.parquet(f"{self.path}/topic_keys"))


def _words_of(keys: DataFrame) -> DataFrame:
    ranked = keys.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_w"))
    return ranked.select("topic", F.col("_w.term").alias("words"))


def _tf_idf_vectors(idf: IDFModel, counts: DataFrame) -> DataFrame:
    return idf.transform(counts.withColumnRenamed("features", "counts")).drop("counts")


def fit_prepared(
    spark: SparkSession, training: DataFrame, steps: list[dict], k: int, path: str,
    seed: int = SEED, max_iter: int = md.FIT_ITERATIONS, weights: str = "counts",
) -> FittedModel:
    """Fit a chain of ``steps`` and an LDA model on ``training``; store both, the tokens and the topic keys in ``path``."""
    chain, tokens = fit_text_chain(training, steps, f"{path}/vocabulary", weights=weights)
    chain.save(f"{path}/chain", spark)
    tokens.write.mode("overwrite").parquet(f"{path}/tokens")
    terms = md.vocabulary_terms(chain.vocabulary(spark))
    vectors = md.count_vectors(spark.read.parquet(f"{path}/tokens"), terms)
    if weights == "tf_idf":
        idf = IDF(inputCol="counts", outputCol="features", minDocFreq=MIN_DOC_FREQ).fit(vectors.withColumnRenamed("features", "counts"))
        idf.write().overwrite().save(f"{path}/idf")
        vectors = _tf_idf_vectors(idf, vectors)
    model = md.fit_lda(vectors, k, seed, max_iter)
    model.save(spark, f"{path}/model")
    md.topic_terms(model, terms, 20).write.mode("overwrite").parquet(f"{path}/topic_keys")
    return FittedModel(path, chain, terms, model)


def fit_model(
    spark: SparkSession, training: DataFrame, word_lists: DataFrame, k: int, name: str,
    seed: int = SEED, max_iter: int = md.FIT_ITERATIONS, path: str | None = None,
) -> tuple[FittedModel, DataFrame]:
    """Fit a model on text prepared in the standard way; return the fit and its topic keys."""
    steps = standard_steps(wl.phrase_rules(word_lists), wl.stop_words(word_lists))
    fitted = fit_prepared(spark, training, steps, k, path or output_dir(spark, f"models/{name}"), seed, max_iter)
    return fitted, spark.read.parquet(f"{fitted.path}/topic_keys")


def load_model(spark: SparkSession, path: str) -> FittedModel:
    """Reload a stored fit: chain settings, vocabulary and model."""
    chain = TextChain.load(spark, f"{path}/chain")
    terms = md.vocabulary_terms(chain.vocabulary(spark))
    return FittedModel(path, chain, terms, TopicModel.load(spark, f"{path}/model"))


def _training(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    clean = clean if clean is not None else inputs.clean(spark, tables_dir)
    return co.sample_corpus(clean, 0.2, 1)


def prepare_model_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the text chain on the training sample, store it, return the training tokens."""
    path = output_dir(spark, "prepare_model_text")
    words = inputs.word_lists(spark, tables_dir)
    steps = standard_steps(wl.phrase_rules(words), wl.stop_words(words))
    chain, tokens = fit_text_chain(_training(spark, tables_dir), steps, f"{path}/vocabulary")
    chain.save(f"{path}/chain", spark)
    tokens.write.mode("overwrite").parquet(f"{path}/tokens")
    return spark.read.parquet(f"{path}/tokens")


def fit_training_sample(spark: SparkSession, tables_dir: str, k: int = 200) -> FittedModel:
    """The stored model of the training sample, to be applied to any articles."""
    return fit_model(spark, _training(spark, tables_dir), inputs.word_lists(spark, tables_dir), k, "fit_topics")[0]


def fit_topics(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    return spark.read.parquet(f"{fit_training_sample(spark, tables_dir, k).path}/topic_keys")


def infer_topics(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Fit on the training sample, then infer every clean article once."""
    clean = inputs.clean(spark, tables_dir)
    fitted, _ = fit_model(spark, _training(spark, tables_dir, clean), inputs.word_lists(spark, tables_dir), k, "infer_topics")
    return fitted.infer(spark, clean)


def persist_model(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Store a fit, reload it from storage, and compare inference on the training articles."""
    training = _training(spark, tables_dir)
    fitted, _ = fit_model(spark, training, inputs.word_lists(spark, tables_dir), k, "persist_model")
    reloaded = load_model(spark, fitted.path)
    if reloaded.terms != fitted.terms:
        raise RuntimeError("the reloaded vocabulary differs from the stored one")
    a = fitted.infer(spark, training).select("id", F.col("theta").alias("a"))
    b = reloaded.infer(spark, training).select("id", F.col("theta").alias("b"))
    diff = F.array_max(F.zip_with("a", "b", lambda x, y: F.abs(x - y)))
    return a.join(b, "id").select("id", diff.alias("max_abs_diff"))


def _clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article tokens without stop words, stored once: measures of topics read them several times."""
    stop = wl.stop_words(inputs.word_lists(spark, tables_dir))
    return materialize(tx.remove_stopwords(tx.tokenize(inputs.clean(spark, tables_dir)), stop), spark, "clean_tokens")


def topic_coherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """C_v of the delivered topic keys over the clean corpus."""
    words = read_topic_keys(inputs.topic_keys(spark, tables_dir)).select("topic", "words")
    return md.coherence_cv(_clean_tokens(spark, tables_dir), words)


def sweep_topic_count(spark: SparkSession, tables_dir: str, ks=tuple(range(10, 100, 5)), max_iter: int = md.FIT_ITERATIONS) -> DataFrame:
    """One fit per topic count on the same training text; mean C_v of each; best marked."""
    training = _training(spark, tables_dir)
    word_lists = inputs.word_lists(spark, tables_dir)
    base = output_dir(spark, "sweep_topic_count")
    steps = standard_steps(wl.phrase_rules(word_lists), wl.stop_words(word_lists))
    chain, tokens = fit_text_chain(training, steps, f"{base}/vocabulary")
    tokens.write.mode("overwrite").parquet(f"{base}/tokens")
    tokens = spark.read.parquet(f"{base}/tokens")
    terms = md.vocabulary_terms(chain.vocabulary(spark))
    vectors = md.count_vectors(tokens, terms).cache()
    clean_tokens = _clean_tokens(spark, tables_dir)
    with ThreadPool(FITS_AT_ONCE) as pool:
        models = pool.map(inheritable_thread_target(lambda k: md.fit_lda(vectors, k, SEED, max_iter)), ks)
    for k, model in zip(ks, models, strict=True):
        _words_of(md.topic_terms(model, terms, 20)).write.mode("overwrite").parquet(f"{base}/keys/k={k}")
    vectors.unpersist()
    all_keys = spark.read.parquet(f"{base}/keys").select(F.col("k").cast("int").alias("k"), "topic", "words")
    per_k = md.coherence_cv(clean_tokens, all_keys, group=("k",)).filter(F.col("topic") == -1)
    rows = [(int(r["k"]), r["coherence"]) for r in per_k.collect()]
    rows.sort()
    best = max(rows, key=lambda r: (r[1] if r[1] is not None else float("-inf"), -r[0]))[0]
    out = [(k, c, k == best) for k, c in rows]
    return spark.createDataFrame(out, "k int, coherence double, best boolean")


def topic_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    from broadsheet.plans.topics import _valid

    valid = _valid(spark, tables_dir)
    words = read_topic_keys(inputs.topic_keys(spark, tables_dir)).select("topic", "words")
    return md.topic_diagnostics(valid, words, _clean_tokens(spark, tables_dir))


def _refit(spark: SparkSession, tables_dir: str, k: int) -> FittedModel:
    """A model of a sample of the corpus without bad-OCR-dominated articles."""
    from broadsheet.plans.topics import drop_noise_documents

    training = co.sample_corpus(drop_noise_documents(spark, tables_dir), 0.2, 1)
    fitted, _ = fit_model(spark, training, inputs.word_lists(spark, tables_dir), k, "refit_without_noise")
    return fitted


def refit_without_noise(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Refit on a sample of the corpus without bad-OCR-dominated articles."""
    return spark.read.parquet(f"{_refit(spark, tables_dir, k).path}/topic_keys")


def carry_topic_labels(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """The refitted model's topics with the hand-written labels of the delivered topics they match.

    Both models' weights are compared over every article with valid delivered
    weights, those left out of the refit included.
    """
    from broadsheet.plans.topics import _valid

    clean = materialize(inputs.clean(spark, tables_dir), spark, "clean")
    old = materialize(_valid(spark, tables_dir, clean).select("id", F.col("theta").alias("old_theta")), spark, "old_weights")
    fitted = _refit(spark, tables_dir, k)
    new = fitted.infer(spark, clean.join(old, "id", "left_semi")).select("id", "theta")
    correlations = materialize(matching.topic_correlations(new.join(old, "id")), spark, "topic_correlations")
    words = fitted.topic_words(spark).withColumn("words", F.array_join("words", " "))
    return matching.carry_labels(words, correlations, wl.topic_labels(inputs.word_lists(spark, tables_dir)))


def text_chains(spark: SparkSession, tables_dir: str, path: str) -> dict[str, tuple[list[dict], str]]:
    """Five ways of preparing text: their steps, and whether the model reads counts or TF-IDF weights.

    The spelling corrections and word forms they use are stored under ``path``.
    """
    from broadsheet.plans.text import wanted_corrections

    word_lists = inputs.word_lists(spark, tables_dir)
    corrections, forms = f"{path}/corrections", f"{path}/forms"
    wanted_corrections(spark, tables_dir).write.parquet(corrections)
    wl.term_forms(word_lists).write.parquet(forms)
    plain = standard_steps(wl.phrase_rules(word_lists), wl.stop_words(word_lists))
    map_forms = {"do": "map_forms", "path": forms}
    return {
        "plain": (plain, "counts"),
        "spelling": ([{"do": "correct_words", "path": corrections}, *plain], "counts"),
        "forms": ([*plain, map_forms], "counts"),
        "content": ([*plain, map_forms | {"classes": ["NOUN", "ADJ", "VERB", "ADV"]}], "counts"),
        "tfidf": ([{"do": "split_words", "pattern": "[a-z]{4,15}", "with_title": False}, plain[-1]], "tf_idf"),
    }


def compare_text_chains(spark: SparkSession, tables_dir: str, k: int = 35) -> DataFrame:
    """Fit one model per way of preparing the training text and compare their mean coherence."""
    path = output_dir(spark, "compare_text_chains")
    training = materialize(_training(spark, tables_dir), spark, "training")
    rows = []
    for name, (steps, weights) in text_chains(spark, tables_dir, path).items():
        fitted = fit_prepared(spark, training, steps, k, f"{path}/{name}", weights=weights)
        tokens = spark.read.parquet(f"{fitted.path}/tokens")
        mean = md.coherence_cv(tokens, fitted.topic_words(spark)).filter("topic = -1").first()
        n_tokens = tokens.agg(F.sum("n_tokens")).first()[0] or 0
        rows.append((name, len(fitted.terms), n_tokens, mean.coherence if mean else None))
    rows.sort()
    best = max(rows, key=lambda row: -math.inf if row[3] is None else row[3])
    return spark.createDataFrame([(*row, row is best) for row in rows], "chain string, n_terms long, n_tokens long, coherence double, best boolean")


def rising_falling_topics(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """From raw articles to the topics whose yearly activity varied most, fitting on the way."""
    clean = materialize(inputs.clean(spark, tables_dir), spark, "clean")
    fitted, keys = fit_model(spark, clean, inputs.word_lists(spark, tables_dir), k, "rising_falling_topics")
    # Every clean article is a training article, so its prepared text is already stored.
    theta = fitted.infer_training(spark)
    valid = md.dominant_of(theta)
    weighted = tp.weighted_articles(valid, clean)
    means = tp.mean_topic_weight(weighted, "year")
    dom = weighted.select("id", "region", F.year("date").cast("string").alias("period"), "topic", "weight")
    counts = tp.dominant_counts(dom)
    ranked = tp.significant_topics(tp.topic_activity(means, counts), 10)
    words = _words_of(keys).withColumn("words", F.array_join("words", " "))
    return ranked.join(words, "topic", "left").select("rank", "topic", "score", "words")


def recommend(spark: SparkSession, tables_dir: str, k_topics: int = 200, k: int = 5) -> DataFrame:
    """Unseen texts to topic weights to the nearest clean articles, with metadata and text."""
    clean = inputs.clean(spark, tables_dir)
    fitted, _ = fit_model(spark, _training(spark, tables_dir, clean), inputs.word_lists(spark, tables_dir), k_topics, "recommend")
    corpus = fitted.infer(spark, clean).select("id", "theta")
    corpus.write.mode("overwrite").parquet(f"{fitted.path}/corpus_theta")
    corpus = spark.read.parquet(f"{fitted.path}/corpus_theta")
    texts = text_documents(inputs.query_texts(spark, tables_dir))
    articles = texts.select(F.col("path").alias("id"), F.lit(None).cast("string").alias("title"), F.col("text").alias("content"))
    qtheta = fitted.infer(spark, articles).select(F.col("id").alias("qid"), F.col("theta").alias("qtheta"))
    near = sm.nearest(qtheta, corpus, k, exclude_self=False)
    meta = clean.select("id", "publisher", "date", "title", F.substring("content", 1, 2000).alias("snippet"))
    return near.join(meta, "id").select(
        F.col("qid").alias("path"), "rank", "id", "divergence", "publisher", "date", "title", "snippet"
    )
