"""Jobs over a folder of corpus tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import collocations, language_model, licences, mixing, near_duplicates, neighbours, packing, passages, privacy, quality, secrets, spelling_variants, toxicity
from broadsheet.session import load


def tokenizer_path() -> str:
    """The word tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_tree() -> dict[str, Column]:
    """Levels of the source tree: long or short form, language and source."""
    domain = F.when(F.length("text") > 2000, "long").otherwise("short")
    return {"domain": domain, "language": F.col("lang"), "source": F.col("source")}


#: Long texts count twice as much as short ones; sources by their size to this power.
DOMAIN_WEIGHTS = {("long",): 2.0, ("short",): 1.0}
SIZE_POWER = 0.7


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(load(spark, tables_dir, "documents"), tokenizer_path())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that repeat, as a digest."""
    cleaned = passages.remove_repeated_passages(load(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.score_toxicity(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def near_duplicate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates."""
    return near_duplicates.near_duplicate_groups(load(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, digest and places."""
    return privacy.personal_data_report(load(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training mixture takes in which epoch, and their words."""
    mixed = mixing.mix_sources(load(spark, tables_dir, "documents"), source_tree(), DOMAIN_WEIGHTS, power=SIZE_POWER)
    return mixed.select("doc_id", "lang", "source", F.col("_epoch").alias("epoch"), F.col("_tokens").alias("n_words"))


def secret_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts, digest and places."""
    return secrets.secret_report(load(spark, tables_dir, "documents"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.clean_lines(load(spark, tables_dir, "documents")).select(*columns)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document states, with their scores."""
    found = licences.find_licences(load(spark, tables_dir, "documents"))
    return found.select("doc_id", F.size("licences").cast("long").alias("n_licences"), "licences")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = load(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(embeddings, embeddings.filter("vec_id % 20 = 0"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations.mine_collocations(load(spark, tables_dir, "documents"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document in a language model; a tenth of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scores = language_model.score_texts(load(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with the more frequent spelling that each is probably a variant of."""
    return spelling_variants.spelling_variants(load(spark, tables_dir, "documents"))
