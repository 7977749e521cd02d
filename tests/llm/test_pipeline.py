"""The whole pipeline on made-up documents whose extra columns bear every name that the stages use themselves."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

#: Names of working columns, with values that must come through unchanged.
NAMES = ["budget", "before", "last", "_epoch", "_source", "_id", "_hash", "_tokens", "_row", "email", "phone", "terms", "spans", "score", "key", "node"]


def test_stages_keep_clean_documents_with_all_their_columns(spark, tmp_path):
    draw = random.Random(4)
    prose = lambda count: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(3, 8))) for _ in range(count))
    texts = {number: prose(60) for number in range(120)}
    for number in range(0, 40):
        texts[number] += " you %s %s" % tuple(draw.sample(["vilewort", "badwort", "meanwort"], 2))
    texts[100] = texts[101] = texts[102] = prose(80)
    texts[103] = texts[104] + " end"
    # the address is made up
    texts[110] += " write to someone@mail.example.com today"
    texts |= {118: None, 119: ""}
    rows = spark.createDataFrame([(number, text, "en", "made-up") for number, text in texts.items()], "doc_id long, text string, lang string, source string")
    rows = rows.withColumn("n_chars", F.length("text")).withColumns({name: F.concat(F.lit(name + " "), F.col("doc_id")) for name in NAMES})
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(number, int(number < 40)) for number in range(90)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = rows, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        if name != "pack_sequences":
            assert docs.columns == rows.columns
            found = docs.collect()
            assert all(row[column] == f"{column} {row.doc_id}" for row in found for column in NAMES)
            kept[name] = {row.doc_id: row.text for row in found}
            docs = spark.createDataFrame(found, docs.schema)
    assert set(kept["drop_toxic"]) == set(range(40, 120))
    assert set(kept["drop_near_duplicates"]) == set(range(40, 120)) - {101, 102, 104}
    assert "[EMAIL]" in kept["remove_personal_data"][110] and "example.com" not in kept["remove_personal_data"][110]
    assert set(kept["mix_sources"]) <= set(kept["remove_personal_data"]) - {118, 119}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.collect()} == set(kept["mix_sources"]) == {row.doc_id for row in docs.collect()}
