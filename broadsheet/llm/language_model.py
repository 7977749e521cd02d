"""A hidden Markov language model and the probability it gives to each text.

The model moves between a few latent states; each state has its own word
frequencies.  Words are told apart as finely as the corpus allows:

* A word that makes up at least 1 in ``OWN_CLASS`` of all tokens is a class of
  its own, so there are at most that many.
* All others share the ``ENDINGS`` classes of words with similar endings.  A
  state chooses the class, and the word's corpus count chooses it within its
  class.  That second factor is the same in every state, so it stays outside
  the recursion and needs only a join with the word counts.

The classes have a bounded number and the word counts stay a table, whatever
the size of the corpus.  Training is Baum-Welch: each pass reads all learning
texts, tasks add up expected counts, and Spark sums them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.words import slices
from broadsheet.session import Scratch

OWN_CLASS = 1 << 16
ENDINGS = 1024
#: Words with at least this share of all tokens are looked up in memory, rarer ones by a join.
AT_HAND = 1 << 20
STATES = 8
PASSES = 8
#: Training reads a text in runs of this many tokens.
RUN = 256
#: Added to every count, and once for all words never seen.
UNSEEN = 0.1
#: How many tokens the corpus-wide frequencies weigh in each state's own.
PRIOR = 200.0
#: Words counted in memory before a task hands them on.
COUNTED = 500_000
#: The token that ends every text.
END = b""


def tokens(text: bytes) -> list[bytes]:
    """Words of a text with A-Z in lower case, and the end token."""
    return [*text.lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts, end tokens included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for _, values in slices(batch):
                for text in values:
                    counts.update(tokens(text))
                if len(counts) > COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ending(word: bytes) -> int:
    """The class of a word that has none of its own."""
    return zlib.crc32(word[-3:]) % ENDINGS


def ending_of(word: str) -> Column:
    """:func:`ending` of a column."""
    return (F.crc32(F.expr(f"substring({word}, -3, 3)")) % ENDINGS).cast("int")


@dataclass
class Vocabulary:
    """Word counts in the form that tasks need: totals, endings and the words at hand."""

    n_tokens: int
    n_words: int
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    numbers: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        endings = np.zeros((2, ENDINGS))
        for number, total, words in counts.filter(F.col("n") * OWN_CLASS < n_tokens).groupBy(ending_of("word")).agg(F.sum("n"), F.count("*")).collect():
            endings[:, number] = total, words
        known = counts.filter(F.col("n") * AT_HAND >= n_tokens).orderBy("word").toArrow()
        words, found = known.column("word").to_pylist(), known.column("n").to_numpy()
        own = found * OWN_CLASS >= n_tokens
        classes = np.where(own, ENDINGS + np.cumsum(own) - 1, [ending(word) for word in words] or 0)
        return cls(n_tokens, n_words, *endings, {word: number for number, word in enumerate(words)}, found, classes.astype(np.int32))

    def class_shares(self) -> np.ndarray:
        """The share of each class among all tokens."""
        own = self.counts[self.classes >= ENDINGS]
        sizes = np.concatenate([self.ending_tokens, own]) + UNSEEN
        return sizes / sizes.sum()

    def base(self) -> float:
        """What the counts are divided by when each word stands alone."""
        return self.n_tokens + UNSEEN * (self.n_words + 1)

    def within_ending(self) -> np.ndarray:
        """What the counts of each ending's words are divided by."""
        return self.ending_tokens + UNSEEN * (self.ending_words + 1)


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text's classes, what its words at hand add to the scores, and its other words with counts."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        own = known.classes >= ENDINGS
        # the last place stands for words not at hand
        base = np.append(np.log10((known.counts + UNSEEN) / known.base()), 0)
        within = np.append(np.where(own, 0, np.log10((known.counts + UNSEEN) / known.within_ending()[np.where(own, 0, known.classes)])), 0)
        classes = np.append(known.classes, -1)
        missing = len(known.counts)
        for batch in batches:
            for rows, values in slices(batch):
                lists = [tokens(text) for text in values]
                first = np.cumsum([0, *map(len, lists)])
                words = [word for sequence in lists for word in sequence]
                numbers = np.fromiter(map(known.numbers.get, words, repeat(missing)), np.int32, len(words))
                codes = classes[numbers].astype(np.int32)
                rare = np.flatnonzero(numbers == missing)
                codes[rare] = [ending(words[place]) for place in rare.tolist()]
                bounds = np.searchsorted(rare, first)
                others = [[{"word": word, "times": times} for word, times in Counter(words[place] for place in rare[begin:end].tolist()).items()] for begin, end in zip(bounds, bounds[1:])]
                sums = [np.add.reduceat(part, first[:-1]) for part in (numbers != missing, base[numbers], within[numbers])]
                yield pa.RecordBatch.from_arrays([
                    *(rows.column(name) for name in ("row", "doc_id", "learn")), pa.array(np.diff(first)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                    pa.array([codes[begin:end].tobytes() for begin, end in zip(first, first[1:])], pa.binary()), pa.array(others, pa.list_(pa.struct({"word": pa.binary(), "times": pa.int64()}))),
                ], names=["row", "doc_id", "learn", "n_tokens", "n_known", "base", "within", "codes", "others"])

    return texts.mapInArrow(read, "row long, doc_id long, learn boolean, n_tokens long, n_known long, base double, within double, codes binary, others array<struct<word: binary, times: long>>")


@dataclass
class Model:
    """State probabilities at text starts and within texts, moves between states, and each state's classes."""

    starts: np.ndarray
    moves: np.ndarray
    classes: np.ndarray

    @classmethod
    def first_guess(cls, shares: np.ndarray, seed: int) -> Model:
        """States that differ at random and rarely change."""
        guess = shares[:, None] * np.random.default_rng(seed).gamma(2.0, size=(len(shares), STATES))
        moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return cls(np.full((2, STATES), 1 / STATES), moves, guess / guess.sum(axis=0))

    @classmethod
    def from_counts(cls, counts: np.ndarray, shares: np.ndarray) -> Model:
        """The likeliest model for expected counts, each smoothed a little."""
        starts, moves, classes = np.split(counts, [2, 2 + STATES])
        classes = classes + PRIOR * shares[:, None]
        starts, moves = starts + 1.0, moves + 1.0
        return cls(starts / starts.sum(axis=1, keepdims=True), moves / moves.sum(axis=1, keepdims=True), classes / classes.sum(axis=0))

    def add_expected(self, codes: np.ndarray, begin: np.ndarray, length: np.ndarray, inner: np.ndarray, counts: np.ndarray) -> None:
        """Add the expected counts of some runs of ``codes``, sorted from the longest down."""
        active = len(length) - np.searchsorted(length[::-1], np.arange(length[0]), side="right")
        edges = np.append(0, np.cumsum(active))
        places = np.concatenate([codes[begin[:n] + step] for step, n in enumerate(active.tolist())])
        # one row per state, and the runs' tokens side by side, step after step
        odds = np.ascontiguousarray(self.classes.astype(np.float32)[places].T)
        back = self.moves.astype(np.float32)
        onward = np.ascontiguousarray(back.T)
        expected = np.empty_like(odds)
        state = self.starts[inner].T.astype(np.float32)
        for step, (left, right) in enumerate(zip(edges, edges[1:])):
            state = (onward @ state[:, : right - left] if step else state) * odds[:, left:right]
            total = state.sum(axis=0)
            state /= total
            odds[:, left:right] /= total
            expected[:, left:right] = state
        moved = np.zeros((STATES, STATES))
        backward = np.ones((STATES, active[-1]), np.float32)
        for step in range(len(active) - 1, 0, -1):
            before, left, right = edges[step - 1 : step + 2]
            ahead = odds[:, left:right] * backward
            expected[:, left:right] *= backward
            moved += expected[:, before : before + right - left] @ ahead.T
            backward = np.ones((STATES, left - before), np.float32)
            backward[:, : right - left] = back @ ahead
        expected[:, : edges[1]] *= backward
        np.add.at(counts, inner, expected[:, : edges[1]].T)
        counts[2 : 2 + STATES] += moved * self.moves
        for number in range(STATES):
            counts[2 + STATES :, number] += np.bincount(places, expected[number], len(self.classes))

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each sequence of classes, by the scaled forward recursion."""
        length = np.array([len(text) for text in texts])
        order = np.argsort(-length, kind="stable")
        codes = np.concatenate([texts[number] for number in order])
        length = length[order]
        begin = np.cumsum(length) - length
        result = np.zeros(len(texts))
        state = np.repeat(self.starts[:1], len(texts), axis=0)
        for step in range(length[0]):
            n = np.searchsorted(-length, -step)
            state = (state[:n] @ self.moves if step else state) * self.classes[codes[begin[:n] + step]]
            total = state.sum(axis=1)
            state /= total[:, None]
            result[:n] += np.log10(total)
        result[order] = result.copy()
        return result


def train(encoded: DataFrame, shares: np.ndarray, seed: int) -> Model:
    """Fit the model by ``PASSES`` Baum-Welch passes over all encoded texts."""
    model = Model.first_guess(shares, seed)
    size = 2 + STATES + len(shares)
    columns = [f"state_{number}" for number in range(STATES)]
    for _ in range(PASSES):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((size, STATES))
            for batch in batches:
                for _, texts in slices(batch, "codes"):
                    codes = np.frombuffer(b"".join(texts), np.int32)
                    end = np.cumsum([len(text) // 4 for text in texts])
                    begin = np.concatenate([np.arange(start, stop, RUN) for start, stop in zip(np.append(0, end), end)])
                    stop = end[np.searchsorted(end, begin, side="right")]
                    inner = np.ones(len(begin), np.int64)
                    inner[np.searchsorted(begin, np.append(0, end[:-1]))] = 0
                    length = np.minimum(stop - begin, RUN)
                    order = np.argsort(-length, kind="stable")
                    shared.value.add_expected(codes, begin[order], length[order], inner[order], counts)
            used = np.flatnonzero(counts.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(counts[used, number]) for number in range(STATES))], names=["number", *columns])

        sums = encoded.select("codes").mapInArrow(expect, "number long, " + ", ".join(f"{name} double" for name in columns)).groupBy("number").agg(*(F.sum(name).alias(name) for name in columns)).toArrow()
        counts = np.zeros((size, STATES))
        counts[sums.column("number").to_numpy()] = np.column_stack([sums.column(name).to_numpy() for name in columns])
        model = Model.from_counts(counts, shares)
        shared.destroy()
    return model


def score_texts(documents: DataFrame, learn: Column, seed: int = 1) -> DataFrame:
    """The log10 probability of every whole text, from a model of the rows where ``learn`` holds.

    Tokens are the words with A-Z in lower case and one end per text.  Returns
    ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score``:
    ``n_known`` tokens occur in the learning texts, which have
    ``train_tokens``; ``base_score`` takes each word alone by its frequency
    and ``score`` is the model's.  Null texts are empty and consist of their
    end; a null in ``learn`` counts as true.  Repeated rows are learned and
    scored each time.  Without learning texts every word is unknown.  Other
    columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "language_model")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(True)).alias("learn"), text)
    counts = scratch.store(word_counts(texts.filter("learn")))
    vocabulary = Vocabulary.of(counts)
    encoded = scratch.store(encode(texts, vocabulary))
    model = documents.sparkSession.sparkContext.broadcast(train(encoded.filter("learn"), vocabulary.class_shares(), seed))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.value.log10_likelihood([np.frombuffer(codes, np.int32) for codes in batch.column("codes").to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*batch.schema.names[:-1], "score"])

    scored = encoded.select("row", "doc_id", "learn", "n_tokens", "n_known", "base", "within", "codes").mapInArrow(
        judge, "row long, doc_id long, learn boolean, n_tokens long, n_known long, base double, within double, score double"
    )
    # the same sums for the words that were not at hand
    divisors = F.element_at(F.array(*map(F.lit, vocabulary.within_ending().tolist())), ending_of("word") + 1)
    others = encoded.select("row", F.inline("others")).join(counts, "word", "left")
    count = F.coalesce("n", F.lit(0)) + UNSEEN
    others = others.select("row", (F.col("times") * F.log10(count / vocabulary.base())).alias("base"), (F.col("times") * F.log10(count / divisors)).alias("within"), F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("n_known"))
    added = others.groupBy("row").agg(*(F.sum(name).alias(f"more_{name}") for name in ("base", "within", "n_known")))
    more = lambda name: F.coalesce(f"more_{name}", F.lit(0))
    return scored.join(added, "row", "left").select(
        "doc_id", F.col("learn").alias("learned"), "n_tokens", (F.col("n_known") + more("n_known")).alias("n_known"), F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more("base")).alias("base_score"), (F.col("score") + F.col("within") + more("within")).alias("score"),
    )
