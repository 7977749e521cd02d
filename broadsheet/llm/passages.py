"""Removal of long passages that occur more than once in a corpus.

The word sequences of a corpus form a de Bruijn graph whose edges are its
windows of ``window`` words.  Most edges lie on paths without branches, so a
path is handled as one row instead of one row per window:

1. Each window is filed under its *anchor*, the run of ``ANCHOR_WORDS`` words
   with the smallest hash in it.  Neighbouring windows with the same anchor
   make one path segment (``doc_id``, first and last window).
2. Spark counts the segments of each anchor.  An anchor that occurs once has
   no repeated window.  If all its segments are equal, every window in them is
   repeated.  Otherwise the paths branch there.
3. At branches, equal segments are repeated as a whole, and one of them stands
   for all when single windows are compared.  Windows are read back from the
   source texts at the segments' coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.words import KEY, SpanHashes, hash_words, keyed_texts, mix, sequence_hashes, slices
from broadsheet.session import Scratch

ANCHOR_WORDS = 8


def path_segments(documents: DataFrame, window: int) -> DataFrame:
    """Runs of neighbouring windows that share an anchor: one row each."""
    anchors = window - ANCHOR_WORDS + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                words, first = hash_words([text.split() for text in texts])
                if len(words) < window:
                    continue
                runs = sequence_hashes(words, ANCHOR_WORDS)
                anchor = np.lib.stride_tricks.sliding_window_view(runs, anchors).argmin(axis=1) + np.arange(len(words) - window + 1)
                text_of = np.repeat(np.arange(len(texts)), np.diff(first))
                inside = text_of[: len(anchor)] == text_of[window - 1 :]
                change = np.ones(len(anchor), bool)
                change[1:] = (anchor[1:] != anchor[:-1]) | (text_of[1 : len(anchor)] != text_of[: len(anchor) - 1]) | (inside[1:] != inside[:-1])
                begin = np.flatnonzero(change)
                end = np.append(begin[1:], len(anchor)) - 1
                begin, end = begin[inside[begin]], end[inside[begin]]
                paths = SpanHashes(mix(words)).of(begin, end + window)
                own = text_of[begin]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").take(pa.array(own)), rows.column("text_hash").take(pa.array(own)),
                    pa.array((begin - first[own]).astype(np.int32)), pa.array((end - first[own]).astype(np.int32)),
                    pa.array(runs[anchor[begin]].view(np.int64)), pa.array(paths.view(np.int64)),
                ], names=["doc_id", "text_hash", "first", "last", "anchor", "path"])

    return documents.mapInArrow(cut, "doc_id long, text_hash long, first int, last int, anchor long, path long")


def branch_windows(texts: DataFrame, window: int) -> DataFrame:
    """The single windows of the segments marked ``compared``, with 128 bits of hash each.

    ``whole`` tells those whose segment has equals elsewhere.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in slices(batch):
                words, first = hash_words([text.split() for text in values])
                compared = [(path["first"] + first[row], path["last"] + 1 + first[row], path["whole"]) for row, paths in enumerate(rows.column("paths").to_pylist()) for path in paths if path["compared"]]
                start = np.concatenate([np.arange(begin, end) for begin, end, _ in compared])
                whole = np.repeat([whole for _, _, whole in compared], [end - begin for begin, end, _ in compared])
                own = np.searchsorted(first, start, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").take(pa.array(own)), rows.column("text_hash").take(pa.array(own)), pa.array((start - first[own]).astype(np.int32)),
                    *(pa.array(SpanHashes(values).of(start, start + window).view(np.int64)) for values in (words, mix(words))), pa.array(whole),
                ], names=["doc_id", "text_hash", "first", "hash", "hash2", "whole"])

    return texts.mapInArrow(cut, "doc_id long, text_hash long, first int, hash long, hash2 long, whole boolean")


def repeated_segments(segments: DataFrame, scratch: Scratch) -> DataFrame:
    """The segments whose anchor occurs again: ``doc_id, text_hash, path``.

    ``path`` holds ``first`` and ``last``, ``whole`` if an equal segment exists
    and ``compared`` if its windows must be compared one by one.  Of equal
    segments at a branch only one is compared, however many copies there are.
    """
    anchors = segments.groupBy("anchor").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high")).filter("n > 1")
    repeated = scratch.store(segments.join(anchors, "anchor").select(*segments.columns, (F.col("low") != F.col("high")).alias("branching")))
    place = F.struct(*KEY, "first")
    branches = repeated.filter("branching")
    equal = branches.groupBy("anchor", "path").agg(F.count("*").alias("copies"), F.min(place).alias("chosen"))
    at_branches = branches.join(equal, ["anchor", "path"]).select(*KEY, F.struct("first", "last", (F.col("copies") > 1).alias("whole"), (place == F.col("chosen")).alias("compared")).alias("path"))
    return repeated.filter("not branching").select(*KEY, F.struct("first", "last", F.lit(True).alias("whole"), F.lit(False).alias("compared")).alias("path")).union(at_branches)


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word inside a window of ``window`` words that also starts elsewhere.

    "Elsewhere" is any other place of the corpus, the same document included;
    all windows are judged on the given texts.  Returns ``doc_id, text,
    n_words, n_removed``: the kept words joined by one space, and the counts
    before and of the removal.  Null and empty texts have no words and give an
    empty text.  Rows with equal id and text count as copies of each other,
    so their long passages go from both.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "passages")
    keyed = keyed_texts(documents)
    segments = scratch.store(path_segments(keyed.drop("no_id"), window))
    repeated = repeated_segments(segments, scratch)
    texts = keyed.join(repeated.groupBy(*KEY).agg(F.collect_set("path").alias("paths")), KEY, "left")
    # the same columns as below, so that Spark shuffles the texts once for both
    windows = branch_windows(texts.filter(F.exists("paths", lambda path: path.compared)).select(*KEY, "text", "no_id", "paths"), window)
    shared = windows.groupBy("hash", "hash2").agg(F.count("*").alias("n"), F.max("whole").alias("elsewhere")).filter("n > 1 or elsewhere").select("hash", "hash2")
    found = windows.filter("not whole").join(shared, ["hash", "hash2"]).groupBy(*KEY).agg(F.collect_set("first").alias("windows"))
    judged = texts.join(found, KEY, "left").select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "text", "paths", "windows")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in slices(batch):
                kept, counts, removed = [], [], []
                for text, paths, starts in zip(values, rows.column("paths").to_pylist(), rows.column("windows").to_pylist(), strict=True):
                    words = text.split()
                    edges = np.zeros(len(words) + 1, np.int32)
                    for begin, end in [(path["first"], path["last"]) for path in paths or () if path["whole"]] + [(start, start) for start in starts or ()]:
                        edges[begin] += 1
                        edges[end + window] -= 1
                    covered = np.cumsum(edges[:-1]) > 0
                    gone = int(covered.sum())
                    kept.append(b" ".join([words[at] for at in np.flatnonzero(~covered)] if gone else words))
                    counts.append(len(words))
                    removed.append(gone)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(kept, pa.binary()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    cleaned = judged.mapInArrow(clean, "doc_id long, text binary, n_words long, n_removed long")
    return cleaned.withColumn("text", F.col("text").cast("string"))
