"""Removal of personal data and of the terms that reveal it, with SQL functions only.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Other
words may give the same person away: a name that stands in texts with one
address and hardly anywhere else.  Such a term is judged by information theory.  With
``p(x)`` the share of the distinct texts that hold ``x``, the term ``t`` discloses

    log(p(t, e) / (p(t) p(e))) / -log p(e)

of the information in the entity ``e``: 1 if it occurs only with ``e``, 0 if
it is independent.  Terms above ``REMOVE`` are removed, those above
``GENERALISE`` are replaced by their class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.spans import bind, labelled, match_spans, replace_spans, span_text
from broadsheet.llm.words import keep_aside
from broadsheet.session import Scratch

#: A match starts where the last one ended or at the start of a run, so long runs are tried once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]
_BYTE = "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: The surroundings of an entity reach this far to both sides, in characters.
REACH = 40
TERM = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}{2,}(?![\p{L}\p{N}])"
REMOVE, GENERALISE = 0.9, 0.7
#: A pair of term and entity needs this many different surroundings.
LEAST_CONTEXTS = 3


def base_spans(text: Column) -> dict[str, Column]:
    """The personal data that patterns find, checked by value."""
    digits = lambda span: F.regexp_replace(span["found"], "[^0-9]", "")
    card = lambda span: bind(digits(span), lambda number: F.length(number).between(16, 19) & F.call_function("luhn_check", number))
    phone = lambda span: F.length(digits(span)).between(8, 15)
    return {
        "email": match_spans(text, EMAIL),
        "ip": F.filter(match_spans(text, IP), lambda span: span["found"].rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")),
        "card": F.filter(match_spans(text, CARD), card),
        "phone": F.filter(match_spans(text, PHONE), phone),
    }


def entity_contexts(found: DataFrame) -> DataFrame:
    """Texts with personal data: ``text_hash``, ``entities`` and ``words``, both as structs ``found, around``.

    ``words`` are the text's capitalised words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spans = F.concat(*(F.col(kind) for kind in KINDS))

    def place(span: Column) -> Column:
        begin = F.greatest(F.lit(0), span["start"] - REACH)
        return F.struct(span["found"].alias("found"), F.substring(F.col("text"), begin + 1, span["end"] + REACH - begin).alias("around"))

    rows = found.filter(F.size(spans) > 0).select(F.xxhash64(text).alias("text_hash"), text.alias("text"), spans.alias("spans"))
    return rows.select("text_hash", F.transform("spans", place).alias("entities"), F.transform(match_spans(F.col("text"), TERM), place).alias("words"))


def terms_in(text: Column) -> Column:
    """The distinct capitalised words of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))


def revealing_terms(contexts: DataFrame, texts: DataFrame) -> DataFrame:
    """Terms that disclose an entity: rows ``term, kind`` (``removed`` or ``generalised``).

    ``texts`` has ``text_hash`` and ``terms``.  Terms, entities and pairs are
    all counted in distinct texts, so copies change nothing.  Pairs are judged
    wherever both stand in a text, if their surroundings differ often enough:
    those that hold both or, further apart, those of each.  Near copies, which
    repeat surroundings word for word, make no term telling.
    """
    texts = texts.select("text_hash", "terms").dropDuplicates(["text_hash"])
    total = texts.count()
    terms = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("all"))
    places = contexts.select("text_hash", F.inline("entities")).withColumnRenamed("found", "entity")
    entities = places.groupBy("entity").agg(F.countDistinct("text_hash").alias("own"), F.countDistinct("around").alias("contexts")).filter(F.col("contexts") >= LEAST_CONTEXTS).drop("contexts")
    known = places.join(entities.select("entity"), "entity")
    beside = known.select("entity", "around", F.explode(terms_in(F.col("around"))).alias("term")).groupBy("entity", "term").agg(F.countDistinct("around").alias("beside"))
    words = contexts.select("text_hash", F.inline("words")).groupBy("text_hash", F.col("found").alias("term")).agg(F.min("around").alias("setting"))
    met = known.groupBy("entity", "text_hash").agg(F.min("around").alias("around")).join(words, "text_hash")
    pairs = met.groupBy("entity", "term").agg(F.count("*").alias("both"), F.least(F.countDistinct("around"), F.countDistinct("setting")).alias("apart"))
    often = F.greatest("apart", "beside") >= LEAST_CONTEXTS
    judged = pairs.join(beside, ["entity", "term"], "left").filter(often).join(entities, "entity").join(terms, "term")
    share = F.expr(f"try_divide(ln(both * {total}D / (all * own)), ln({total}D / own))")
    kind = F.when(F.col("share") >= REMOVE, "removed").when(F.col("share") >= GENERALISE, "generalised")
    return judged.groupBy("term").agg(F.max(share).alias("share")).select("term", kind.alias("kind")).filter("kind is not null")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add each document's personal data to its columns.

    ``email``, ``ip``, ``card`` and ``phone`` are arrays of spans found by
    pattern, and ``terms`` holds the spans of revealing terms; they replace
    columns of these names.  A term that
    discloses an entity does so in every text, so all its places are found,
    with or without the entity.  Null texts count as empty; other columns pass
    through unchanged.
    """
    scratch = Scratch(documents.sparkSession, "privacy")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = documents.withColumns(base_spans(text))
    contexts = scratch.store(entity_contexts(found))
    texts = scratch.store(documents.select("doc_id", F.xxhash64(text).alias("text_hash"), terms_in(text).alias("terms")))
    revealing = scratch.store(revealing_terms(contexts, texts))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    if revealing.isEmpty():
        return found.withColumn("terms", none)
    held = texts.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.explode("terms").alias("term")).join(revealing, "term")
    own = held.groupBy("_id", "_hash").agg(F.map_from_entries(F.collect_set(F.struct("term", "kind"))).alias("_kinds"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    places = F.filter(match_spans(text, TERM), lambda span: F.map_contains_key(F.col("_kinds"), span["found"]))
    spans = F.transform(places, lambda span: F.struct(span["start"].alias("start"), F.lit(len(KINDS)).alias("order"), span["end"].alias("end"), F.col("_kinds")[span["found"]].alias("kind")))
    return found.join(own, same, "left").withColumn("terms", F.when(F.col("_kinds").isNotNull(), spans).otherwise(none)).drop("_id", "_hash", "_kinds")


def _all_spans() -> tuple[Column, Column]:
    base = F.concat(*(labelled(F.col(kind), kind, order) for order, kind in enumerate(KINDS)))
    return base, F.concat(base, F.col("terms"))


def sanitise(documents: DataFrame) -> DataFrame:
    """The documents with personal data and revealing terms replaced by their kinds, such as ``[EMAIL]``.

    Only ``text`` changes; the other columns come back as they were.
    """
    _, spans = _all_spans()
    replaced = replace_spans(F.col("text"), F.sort_array(spans))
    return keep_aside(documents, ["doc_id", "text"], lambda texts: find_personal_data(texts).withColumn("text", replaced))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts and places of every document's personal data."""
    base, spans = _all_spans()
    counts = (F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS)
    return find_personal_data(documents).select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(spans).alias("spans"))
