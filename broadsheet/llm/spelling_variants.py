"""Words that differ by one letter, grouped under their most frequent form.

One error lies in one half of a word, so the other half is exact.  The search
matches one half in an FM-index and goes on across the other with one error
allowed; words read backwards serve the second direction.  Matches are ranges
of suffix ranks, so a search costs the same however many words are indexed.

Spark sorts the vocabulary into blocks of ``BLOCK`` words.  Words that share
their exact half lie next to each other there, so each word is searched for in
its own block and in those neighbours that its half reaches into.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.words import slices
from broadsheet.session import Scratch

#: About how many words one index holds.
BLOCK = 1 << 15
#: Runs of letters counted in memory before a task hands them on.
COUNTED = 500_000
_LETTERS = [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]
#: Keeps Latin-1 letters, with A-Z in lower case, and turns all else to spaces.
_NORMAL = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte in _LETTERS else 32 for byte in range(256))


def damaged_words(documents: DataFrame, damage: int, min_length: int, least: int) -> DataFrame:
    """``word, n``: runs of Latin letters, of which one in ``damage`` per text loses a letter.

    The lost letters stand in for typing errors; a hash of id and run chooses
    them, so every occurrence in a text is damaged alike.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array([word.decode("latin-1") for word in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
        for batch in batches:
            for part, texts in slices(batch):
                for name, text in zip(part.column("id").to_pylist(), texts):
                    seed = zlib.crc32(name.encode() + b":")
                    for word, times in Counter(text.decode().encode("latin-1", "replace").translate(_NORMAL).split()).items():
                        if len(word) >= min_length:
                            chosen = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
                            if chosen % damage == 0:
                                lost = chosen % len(word)
                                word = word[:lost] + word[lost + 1 :]
                            if len(word) >= min_length:
                                counts[word] += times
                if len(counts) > COUNTED:
                    yield rows()
                    counts.clear()
        yield rows()

    texts = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


class WordIndex:
    """An FM-index over words, each followed by a delimiter, that extends matches from a word's first letter on.

    The words are laid out backwards, so that prepending to a suffix reads
    them forwards.  A match is a range of suffix ranks.
    """

    def __init__(self, words: list[bytes]) -> None:
        mirrored = sorted(word[::-1] for word in words)
        #: The words in the order of their delimiters' ranks.
        self.words = [word[::-1] for word in mirrored]
        text = np.frombuffer(b"\0" + b"\0".join(mirrored) + b"\0", np.uint8).astype(np.int64)
        self.size = len(text)
        delimiters = np.cumsum(text == 0)
        rank = np.where(text == 0, delimiters - 1, delimiters[-1] + text)
        width = 1
        while True:
            following = np.append(rank[width:], np.zeros(min(width, self.size), np.int64))[: self.size]
            keys = rank * (max(self.size, int(rank.max())) + 1) + following
            suffixes = np.argsort(keys)
            ordered = keys[suffixes]
            rank = np.empty(self.size, np.int64)
            rank[suffixes] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
            if rank[suffixes[-1]] == self.size - 1:
                break
            width *= 2
        #: The letter before each suffix, in rank order.
        self.before = text[suffixes - 1]
        places = np.argsort(self.before, kind="stable")
        self.keys = self.before[places] * self.size + places
        self.letters = np.unique(self.before[self.before > 0])

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of matches that go on with ``letter``."""
        return np.searchsorted(self.keys, letter * self.size + low), np.searchsorted(self.keys, letter * self.size + high)

    def continuations(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every way to go on from each range: the range's number, the letter and the new range."""
        wide = np.flatnonzero(high - low > len(self.letters))
        narrow = np.flatnonzero(high - low <= len(self.letters))
        sizes = (high - low)[narrow]
        owner = np.repeat(narrow, sizes)
        rows = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]
        pairs = np.unique(owner * 256 + self.before[rows])
        owner = np.concatenate([pairs // 256, np.repeat(wide, len(self.letters))])
        letter = np.concatenate([pairs % 256, np.tile(self.letters, len(wide))])
        new_low, new_high = self.extend(letter, low[owner], high[owner])
        found = np.flatnonzero((new_high > new_low) & (letter > 0))
        found = found[np.argsort(owner[found], kind="stable")]
        return owner[found], letter[found], new_low[found], new_high[found]


def one_error_matches(index: WordIndex, words: list[bytes], exact: np.ndarray, forward: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a number in ``words`` and one in ``index.words`` that differ by one error.

    The first ``exact`` letters of each word match; the error lies behind
    them.  An error inside a run of equal letters can be placed anywhere in
    it.  It counts where the run ends as one reads the word: for words read
    backwards (``forward`` false) that is where the search meets it first.  So
    the two directions never find the same pair, nor does either find it twice.
    """
    text = np.frombuffer(b"\0" + b"\0".join(words) + b"\0\0", np.uint8).astype(np.int64)
    length = np.array([len(word) for word in words])
    start = np.cumsum(length + 1) - length
    order = np.argsort(-length, kind="stable")
    low, high = np.zeros(len(words), np.int64), np.full(len(words), len(index.words) + 1)
    erring = np.zeros((4, 0), np.int64)
    pairs = []
    step = 0
    while len(order) or erring.shape[1]:
        order = order[length[order] >= step]
        order = order[high[order] > low[order]]
        branch = order[exact[order] <= step]
        if len(branch):
            ranges, number = np.unique(low[branch], return_index=True)
            owner, letter, new_low, new_high = index.continuations(ranges, high[branch][number])
            counts = np.bincount(owner, minlength=len(ranges))
            own_range = np.searchsorted(ranges, low[branch])
            repeats = counts[own_range]
            word = np.repeat(branch, repeats)
            child = np.arange(len(word)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + np.repeat((np.cumsum(counts) - counts)[own_range], repeats)
            letter, new_low, new_high = letter[child], new_low[child], new_high[child]
            place = start[word] + step
            replaced = (letter != text[place]) & (text[place] > 0)
            inserted = letter != text[place if forward else place - 1]
            if not forward:
                inserted &= exact[word] < step
            at = start[branch] + step
            deleted = (text[at] > 0) & (text[at] != text[at + 1 if forward else at - 1])
            erring = np.concatenate([
                erring, np.stack([word, place + 1, new_low, new_high])[:, replaced], np.stack([word, place, new_low, new_high])[:, inserted], np.stack([branch, at + 1, low[branch], high[branch]])[:, deleted],
            ], axis=1)
        word, at, old_low, old_high = erring
        letter = text[at]
        new_low, new_high = index.extend(letter, old_low, old_high)
        alive = new_high > new_low
        whole = alive & (letter == 0)
        pairs.append(np.stack([word[whole], new_low[whole] - 1]))
        erring = np.stack([word, at + 1, new_low, new_high])[:, alive & ~whole]
        low[order], high[order] = index.extend(text[start[order] + step], low[order], high[order])
        step += 1
    return tuple(np.concatenate(pairs, axis=1)) if pairs else (np.zeros(0, np.int64),) * 2


def near_counts(vocabulary: DataFrame, forward: bool, scratch: Scratch) -> DataFrame:
    """``word, near, form``: how many words each is near to, and the most frequent of them.

    Covers the pairs whose error lies in the second half of the word, or in
    the first if not ``forward``.
    """
    blocks = max(1, -(-vocabulary.count() // BLOCK))
    read = F.col("word") if forward else F.reverse("word")
    table = scratch.store(vocabulary.select(read.alias("read"), "n").repartitionByRange(blocks, "read").withColumn("block", F.spark_partition_id()))
    bounds = sorted((row.first, row.block) for row in table.groupBy("block").agg(F.min("read").alias("first")).collect())
    first, number = np.array([bound[0] for bound in bounds], object), np.array([bound[1] for bound in bounds], np.int32)

    def exact_letters(length: int) -> int:
        return length // 2 if forward else length - length // 2

    def address(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("read").to_pylist()
            halves = np.array([word[: exact_letters(len(word))] for word in words], object)
            begin = np.maximum(np.searchsorted(first, halves, side="right") - 1, 0)
            end = np.searchsorted(first, halves + "\U0010ffff")
            row = np.repeat(np.arange(len(words)), end - begin)
            target = np.concatenate([number[start:stop] for start, stop in zip(begin, end)] or [number[:0]])
            yield pa.RecordBatch.from_arrays([batch.column("block").take(pa.array(row)), pa.array(target), batch.column("read").take(pa.array(row))], names=["asks", "block", "read"])

    def search(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        words = [word.encode("latin-1") for word in asked.column("read").to_pylist()]
        counts = dict(zip((word.encode("latin-1") for word in indexed.column("read").to_pylist()), indexed.column("n").to_pylist()))
        near = np.zeros(len(words), np.int64)
        best: list[dict | None] = [None] * len(words)
        if words and counts:
            index = WordIndex(list(counts))
            own, other = one_error_matches(index, words, np.array([exact_letters(len(word)) for word in words]), forward)
            near = np.bincount(own, minlength=len(words))
            spelled = [word if forward else word[::-1] for word in index.words]
            alphabetic = np.empty(len(spelled), np.int64)
            alphabetic[sorted(range(len(spelled)), key=spelled.__getitem__)] = np.arange(len(spelled))
            n = np.array([counts[word] for word in index.words])
            order = np.lexsort((alphabetic[other], -n[other], own))
            own, other = own[order], other[order]
            for place in np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else ():
                best[own[place]] = {"less": -int(n[other[place]]), "word": spelled[other[place]].decode("latin-1")}
        return pa.table({
            "word": pa.array([(word if forward else word[::-1]).decode("latin-1") for word in words], pa.string()), "near": pa.array(near, pa.int64()),
            "form": pa.array(best, pa.struct({"less": pa.int64(), "word": pa.string()})),
        })

    asked = scratch.store(table.select("block", "read").mapInArrow(address, "asks int, block int, read string"))
    indexed = asked.select("asks", "block").distinct().join(table.select("block", "read", "n"), "block").toDF("holds", "asked_by", "read", "n")
    found = asked.groupBy("asks", "block").cogroup(indexed.groupBy("asked_by", "holds")).applyInArrow(search, "word string, near long, form struct<less: long, word: string>")
    return found.filter("near > 0")


def last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word, root``: where each word of ``word, form`` ends up if one follows forms to the last.

    Forms grow in frequency, so there are no circles.  Each pass doubles the
    distance followed.
    """
    roots = scratch.store(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = scratch.store(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        scratch.drop(roots)
        roots = followed.select("word", "root")
        scratch.stored[id(roots)] = scratch.stored.pop(id(followed))
        if followed.filter("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, damage: int = 97, min_length: int = 5, least: int = 3) -> DataFrame:
    """Words of a corpus with the more frequent spelling that each is probably a variant of.

    Words are runs of Latin letters (:func:`damaged_words`) of ``min_length``
    letters or more that occur ``least`` times or more.  Two are near if one
    inserted, deleted or replaced letter separates them.  A word's form is its
    most frequent near word (the first in code-point order on ties), if that
    occurs at least twice as often.  Returns ``word, form, root, n, n_near,
    form_n``; ``root`` is the end of the chain of forms, or the word itself.
    Null texts have no words and a null id counts as empty; repeated rows
    count each time.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "spelling_variants")
    vocabulary = scratch.store(damaged_words(documents, damage, min_length, least))
    found = near_counts(vocabulary, True, scratch).union(near_counts(vocabulary, False, scratch))
    near = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("form").alias("best"))
    follows = -F.col("best.less") >= 2 * F.col("n")
    judged = scratch.store(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("best.word")).alias("form"), F.when(follows, -F.col("best.less")).alias("form_n"),
    ))
    roots = last_forms(judged.filter("form is not null"), scratch)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
