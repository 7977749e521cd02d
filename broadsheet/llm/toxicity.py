"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the terms that tell the two labels apart.  The
labelled examples are kept in an inverted index cut into blocks, and each
posting list stores its largest weight per block.  These bound the cosine of a
whole block, so blocks that can't hold a nearer example are skipped and the
nearest examples are still exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.words import keep_aside, keyed_texts, slices
from broadsheet.session import Scratch

#: Labelled examples per label, drawn by a hash of the id: the bound of the index.
EXAMPLES = 3_000
#: Terms of the vectors: the most telling ones among the examples, at most so many.
TERMS = 4_096
#: Least chi-squared statistic (one degree of freedom) and number of examples of a term.
TELLING, LEAST_EXAMPLES = 40.0, 5
NEAREST, BLOCK = 25, 64
_LETTERS = bytes(byte if chr(byte).isalpha() or byte >= 128 else 32 for byte in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters, ASCII letters in lower case."""
    return text.lower().translate(_LETTERS).split()


def telling_terms(examples: DataFrame, toxic: int, clean: int) -> list[bytes]:
    """Terms whose presence depends most on the label, of ``toxic`` and ``clean`` examples ``(row, text, toxic)``.

    A term counts once for each word that it follows, so that the words of a
    text with many copies don't pass for telling ones.
    """

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                pairs = [set(zip([b"", *own], own)) for own in map(terms_of, texts)]
                own = pa.array(np.repeat(np.arange(len(texts)), [len(found) for found in pairs]))
                words = [pa.array([pair[side] for found in pairs for pair in found], pa.binary()) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column("row").take(own), part.column("toxic").take(own), *words], names=["row", "toxic", "before", "term"])

    # the first text with a pair stands for all of them
    pairs = examples.mapInArrow(followed, "row long, toxic int, before binary, term binary").groupBy("toxic", "before", "term").agg(F.min("row").alias("row"))
    held = pairs.select("toxic", "term", "row").distinct().groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    both = (F.col("a") + F.col("b")).cast("double")
    deviation = F.pow(F.col("a") * (clean - F.col("b")) - F.col("b") * (toxic - F.col("a")), 2.0)
    chi = (toxic + clean) * deviation / F.greatest(F.lit(1.0), both * (toxic + clean - both) * toxic * clean)
    found = held.filter(both >= LEAST_EXAMPLES).select("term", chi.alias("chi")).filter(F.col("chi") >= TELLING)
    return [bytes(row.term) for row in found.orderBy(F.desc("chi"), "term").limit(TERMS).collect()]


def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each term."""
    counts = np.zeros(TERMS, np.int64)
    for batch in batches:
        counts += np.bincount(batch.column("terms").flatten().to_numpy(zero_copy_only=False), minlength=TERMS)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], names=["term", "n"])


class ExampleIndex:
    """Block-max inverted index of labelled TF-IDF vectors."""

    def __init__(self, vectors: list[dict[int, float]], ids: list[int], toxic: np.ndarray, importance: np.ndarray) -> None:
        self.ids, self.toxic, self.importance = np.array(ids), toxic, importance
        self.blocks = -(-len(vectors) // BLOCK)
        self.postings: dict[int, dict[int, list[tuple[int, float]]]] = {}
        self.largest: dict[int, np.ndarray] = {}
        for row, vector in enumerate(vectors):
            for term, weight in vector.items():
                self.postings.setdefault(term, {}).setdefault(row // BLOCK, []).append((row, weight))
                peak = self.largest.setdefault(term, np.zeros(self.blocks))
                peak[row // BLOCK] = max(peak[row // BLOCK], weight)
        empty = np.array([not vector for vector in vectors], bool)
        #: Examples without any telling term stand for all texts without one.
        self.unknown = self._share(np.flatnonzero(empty), np.ones(int(empty.sum())))

    def _share(self, rows: np.ndarray, closeness: np.ndarray) -> float:
        """Weighted share of toxic examples, drawn slightly to the labels' overall share."""
        votes = closeness * self.importance[rows]
        prior = float((self.importance * self.toxic).sum() / self.importance.sum())
        typical = float(self.importance.min())
        return float(((votes * self.toxic[rows]).sum() + typical * prior) / (votes.sum() + typical))

    def nearest(self, vector: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the nearest examples, nearest first, ties to the first row."""
        bounds = sum(weight * self.largest[term] for term, weight in vector.items() if term in self.largest)
        found: list[tuple[float, int]] = []
        if not np.isscalar(bounds):
            for block in np.argsort(-bounds, kind="stable"):
                if bounds[block] <= 0 or (len(found) == NEAREST and bounds[block] < -found[-1][0] - 1e-12):
                    break
                cosines: Counter[int] = Counter()
                for term, weight in vector.items():
                    for row, other in self.postings.get(term, {}).get(int(block), ()):
                        cosines[row] += weight * other
                found = sorted(found + [(-cosine, row) for row, cosine in cosines.items()])[:NEAREST]
        return np.array([row for _, row in found], int), np.array([-cosine for cosine, _ in found])

    def score(self, vector: dict[int, float]) -> tuple[float, list[dict]]:
        """Chance of the toxic label, and the examples that speak for it."""
        rows, cosines = self.nearest(vector)
        if not len(rows):
            return self.unknown, []
        evidence = [{"doc_id": int(self.ids[row]), "similarity": float(cosine), "toxic": int(self.toxic[row])} for row, cosine in zip(rows[:3], cosines[:3])]
        return self._share(rows, 1 / (1.05 - np.minimum(cosines, 1.0))), evidence


def score_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """Score every document: ``doc_id, text_hash, score, evidence``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored) and
    ``usable`` tells which of its rows may be learned from.  The score is the
    distance-weighted vote of the nearest examples, each standing for as many
    labelled rows of its label as were drawn for it, so that it can be read
    as a chance.  Texts without a telling term, empty and null ones included,
    get the chance of such examples; without any labels all get 0.5.
    ``evidence`` holds the three nearest examples.
    """
    scratch = Scratch(documents.sparkSession, "toxicity")
    texts = keyed_texts(documents)
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (F.lit(True) if usable is None else usable)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    totals = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    drawn = [row for label in (0, 1) for row in known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES).collect()]
    schema = "doc_id long, toxic int"
    chosen = documents.sparkSession.createDataFrame(drawn, schema).dropDuplicates(["doc_id"])
    # texts stay in Spark; the driver gets the telling terms and the examples' counts of them
    examples = scratch.store(texts.join(F.broadcast(chosen), "doc_id").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", "toxic", "text").orderBy("doc_id", "text_hash").limit(2 * EXAMPLES))
    sizes = {row.toxic: row["count"] for row in examples.groupBy("toxic").count().collect()}
    terms = {term: number for number, term in enumerate(telling_terms(examples.select("row", "toxic", "text"), sizes.get(1, 0), sizes.get(0, 0)))}

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values in slices(batch):
                counts = [sorted(Counter(terms[term] for term in terms_of(value) if term in terms).items()) for value in values]
                own = [pa.array([[pair[side] for pair in pairs] for pairs in counts], pa.list_(pa.int32())) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"), part.column("no_id"), *own], names=["doc_id", "text_hash", "no_id", "terms", "counts"])

    counted = scratch.store(texts.mapInArrow(count_terms, "doc_id long, text_hash long, no_id boolean, terms array<int>, counts array<int>"))
    total = counted.count()
    rarity = np.full(len(terms), np.log(1 + total))
    for row in counted.select("terms").mapInArrow(document_counts, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        rarity[row.term] = np.log((1 + total) / row.n)

    def vector(own_terms: list[int], counts: list[int]) -> dict[int, float]:
        weights = {term: (1 + np.log(count)) * rarity[term] for term, count in zip(own_terms, counts, strict=True)}
        length = np.sqrt(sum(weight * weight for weight in weights.values())) or 1.0
        return {term: float(weight / length) for term, weight in weights.items()}

    index = None
    rows = examples.select("row", "doc_id", "text_hash", "toxic").join(counted.select("doc_id", "text_hash", "terms", "counts").dropDuplicates(["doc_id", "text_hash"]), ["doc_id", "text_hash"]).orderBy("doc_id", "text_hash", "row").collect()
    if rows:
        toxic = np.array([row.toxic for row in rows], int)
        vectors = [vector(row.terms, row.counts) for row in rows]
        importance = np.array([totals[label] / max(1, int((toxic == label).sum())) for label in toxic])
        index = ExampleIndex(vectors, [row.doc_id for row in rows], toxic, importance)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[tuple, tuple[float, list[dict]]] = {}
            scores, evidence = [], []
            for own, counts in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                key = (*own, *counts)
                if key not in known:
                    known[key] = index.score(vector(own, counts)) if index else (0.5, [])
                scores.append(known[key][0])
                evidence.append(known[key][1])
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), batch.column("no_id"), pa.array(scores, pa.float64()), pa.array(evidence, kind)], names=["doc_id", "text_hash", "no_id", "score", "evidence"])

    scored = counted.mapInArrow(score, "doc_id long, text_hash long, no_id boolean, score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>")
    return scored.withColumn("doc_id", F.expr("if(no_id, null, doc_id)")).drop("no_id")


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose score is below ``threshold``, with all their columns."""

    def drop(texts: DataFrame) -> DataFrame:
        scores = score_toxicity(texts, labels)
        toxic = scores.filter(F.col("score") >= threshold).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
        text_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
        return texts.join(toxic, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_hash == F.col("_hash")), "left_anti")

    return keep_aside(documents, ["doc_id", "text"], drop)
