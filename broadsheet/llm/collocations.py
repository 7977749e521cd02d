"""Phrases whose words occur together more often than their parts suggest.

Copies and boilerplate make most of a corpus' word sequences repeat, so texts
are parsed before anything is counted (prefix-free parsing):

1. A run of ``max_words - 1`` words whose hash is divisible by ``SPACING``
   ends one chunk and begins the next.  Cuts depend on content alone, so equal
   stretches of text give equal chunks wherever they lie.
2. Spark counts each distinct chunk once.  This is the dictionary.
3. Phrases are counted inside distinct chunks and weighted with the chunk's
   count.  Neighbouring chunks overlap by the run at the cut; a phrase that
   starts in it belongs to the later chunk, so each occurrence counts once.

A phrase can only be frequent if all its words, word pairs and triples are.
Those are counted by hash first and kept as bitmaps of a fixed size.  A collision lets a
rare phrase through to the exact count; it never hides a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm.words import hash_words, mix, sequence_hashes, slices
from broadsheet.session import Scratch

#: One chunk begins every so many words on average.
SPACING = 32
#: Bits of the maps of frequent words, pairs and triples: 16 MB each.
MAP_BITS = 1 << 27
#: Bits of a hash by which these are counted, so that little is shuffled.
COUNT_BITS = 40
#: Stands for the end of a piece of text; no UTF-8 text holds this byte.
GAP = b"\xff"
_GAPS = b".,;:!?\n\x0b\x0c\r"
_NORMAL = bytes.maketrans(bytes(range(65, 91)) + _GAPS, bytes(range(97, 123)) + GAP * len(_GAPS))


def text_chunks(documents: DataFrame, overlap: int) -> DataFrame:
    """``lang, chunk, n``: each distinct chunk of each language and how often it occurs."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                words = [text.translate(_NORMAL).replace(GAP, b" " + GAP + b" ").split() + [GAP] * overlap for text in texts]
                hashes, first = hash_words(words)
                cuts = np.flatnonzero(sequence_hashes(hashes, overlap) % np.uint64(SPACING) == 0)
                chunks, own = [], []
                for row, sequence in enumerate(words):
                    end = len(sequence) - overlap
                    inside = cuts[np.searchsorted(cuts, first[row] + 1) : np.searchsorted(cuts, first[row] + end)] - first[row]
                    edges = [0, *inside.tolist(), end]
                    if end:
                        chunks += [b" ".join(sequence[begin : stop + overlap]) for begin, stop in zip(edges, edges[1:])]
                        own += [row] * (len(edges) - 1)
                yield pa.RecordBatch.from_arrays([rows.column("lang").take(pa.array(own, pa.int64())), pa.array(chunks, pa.binary())], names=["lang", "chunk"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    return documents.select(lang, text).mapInArrow(parse, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count("*").alias("n"))


class ChunkWords:
    """The words of some chunks in a row, with the places where phrases may start."""

    def __init__(self, rows: pa.RecordBatch, chunks: list[bytes], overlap: int) -> None:
        sequences = [chunk.split() for chunk in chunks]
        hashes, first = hash_words(sequences)
        self.words = [word for sequence in sequences for word in sequence]
        self.row = np.repeat(np.arange(len(chunks)), np.diff(first))
        self.is_word = hashes != hash_words([[GAP]])[0][0]
        self.starts = np.arange(len(hashes)) < (first[1:] - overlap)[self.row]
        langs = hash_words([[lang.encode()] for lang in rows.column("lang").to_pylist()])[0]
        self.hashes = mix(hashes + mix(langs)[self.row])
        self.weights = rows.column("n").to_numpy(zero_copy_only=False)[self.row]

    def phrases(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each place on; 0 where the row of words ends."""
        found = sequence_hashes(self.hashes, size)
        return np.pad(found, (0, len(self.hashes) - len(found)))

    def counted(self, hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes at ``places``, one place of each, and their summed weights."""
        places = places[np.argsort(hashes[places])]
        ordered = hashes[places]
        begin = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(places) else np.zeros(0, np.int64)
        sums = np.add.reduceat(self.weights[places], begin) if len(places) else np.zeros(0, np.int64)
        return ordered[begin], places[begin], sums


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set."""
    bit = (hashes & np.uint64(MAP_BITS - 1)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def frequent_bitmap(chunks: DataFrame, overlap: int, least: int, hashes_of: Callable[[ChunkWords], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A map of the hashes that occur ``least`` times or more.

    ``hashes_of`` gives a hash for each place and which places have one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "chunk"):
                words = ChunkWords(rows, texts, overlap)
                every, present = hashes_of(words)
                hashes, _, sums = words.counted(every, np.flatnonzero(present & words.starts))
                yield pa.RecordBatch.from_arrays([pa.array((hashes & np.uint64((1 << COUNT_BITS) - 1)).view(np.int64)), pa.array(sums)], names=["hash", "n"])

    frequent = chunks.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    place = F.col("hash").bitwiseAND(F.lit(MAP_BITS - 1)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(MAP_BITS // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        bitmap[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def phrase_counts(documents: DataFrame, max_words: int, least: int, scratch: Scratch) -> DataFrame:
    """``lang, phrase, size, n``: phrases of up to ``max_words`` words that occur ``least`` times or more.

    The phrase of size 0 counts all words of its language.
    """
    overlap = max_words - 1
    context = documents.sparkSession.sparkContext
    chunks = scratch.store(text_chunks(documents, overlap))
    maps: list[Broadcast] = []

    def possible(words: ChunkWords, size: int) -> list[np.ndarray]:
        """Where phrases of 1 to ``size`` words can be frequent, judged by the maps made so far."""
        places = [words.is_word]
        for length in range(1, size + 1):
            found = places[-1] if length == 1 else places[-1] & np.append(places[-1][1:], False)
            places.append(found & marked(maps[length - 1].value, words.phrases(length)) if length <= len(maps) else found)
        return places[1:]

    for size in range(1, min(max_words, 3) + 1):
        maps.append(context.broadcast(frequent_bitmap(chunks, overlap, least, lambda words, size=size: (words.phrases(size), possible(words, size)[-1]))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "chunk"):
                words = ChunkWords(rows, texts, overlap)
                own, phrases, sizes, sums = [], [], [], []
                for size, places in enumerate(possible(words, max_words), 1):
                    _, found, counts = words.counted(words.phrases(size), np.flatnonzero(words.starts & places))
                    own.append(words.row[found])
                    phrases += [b" ".join(words.words[place : place + size]) for place in found.tolist()]
                    sizes += [size] * len(found)
                    sums.append(counts)
                all_words = np.zeros(len(texts), np.int64)
                np.add.at(all_words, words.row, words.weights * (words.starts & words.is_word))
                own.append(np.arange(len(texts)))
                sums.append(all_words)
                columns = [rows.column("lang").take(pa.array(np.concatenate(own))), pa.array(phrases + [b""] * len(texts), pa.binary()), pa.array(sizes + [0] * len(texts), pa.int32()), pa.array(np.concatenate(sums))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size", "n"])

    counts = chunks.mapInArrow(count, "lang string, phrase binary, size int, n long").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    kept = scratch.store(counts.filter((F.col("n") >= least) | (F.col("size") == 0)).withColumn("phrase", F.col("phrase").cast("string")))
    scratch.drop(chunks)
    for known in maps:
        known.destroy()
    return kept


def part(begin: str, length: str) -> str:
    """SQL for ``length`` words of ``words`` from place ``begin`` on, joined by spaces."""
    return f"array_join(slice(words, {begin}, {length}), ' ')"


def mine_collocations(documents: DataFrame, top: int = 2000, max_words: int = 5, least: int = 100) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``max_words`` words by how far they exceed chance.

    Texts are split at punctuation and line ends; A-Z are lower-cased.  A
    phrase scores ``1000 a n / (l r)``, rounded down, where it occurs ``a``
    times, its language has ``n`` words, and ``l`` and ``r`` count its two
    parts at the cut that scores lowest (the first such cut on ties).  Phrases
    that occur only inside a longer one are left out.  Returns ``lang, rank,
    phrase, a, l, r, n, score``, ties by ``a`` and then by phrase.  Null texts
    are empty and null languages are ``und``; repeated rows count each time,
    and an empty table gives no rows.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "collocations")
    counts = phrase_counts(documents, max_words, least, scratch)
    total = counts.filter("size = 0").select("lang", F.col("n").alias("total"))
    phrases = counts.filter("size > 0").select("lang", "phrase", "n")
    several = counts.filter("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = several.select("lang", "phrase", F.col("n").alias("a"), F.expr(f"inline(transform(sequence(1, size - 1), cut -> struct(cut, {part('1', 'cut')} as left, {part('cut + 1', 'size - cut')} as right)))"))
    cuts = cuts.join(phrases.toDF("lang", "left", "l"), ["lang", "left"]).join(phrases.toDF("lang", "right", "r"), ["lang", "right"]).join(total, "lang")
    score = F.expr("(cast(a as decimal(17)) * 1000 * cast(total as decimal(17))) div (cast(l as decimal(17)) * cast(r as decimal(17)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r", "total")).alias("best"))
    inner = f"transform(sequence(2, size - 1), length -> transform(sequence(1, size - length + 1), begin -> {part('begin', 'length')}))"
    longer = several.filter("size > 2").select("lang", F.explode(F.array_distinct(F.flatten(F.expr(inner)))).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    free = scored.join(longer, ["lang", "phrase"], "left").filter("inside is null or inside < a")
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "best.l", "best.r", F.col("best.total").alias("n"), "best.score")
