"""Words of UTF-8 texts and hashes of word sequences, for Arrow batches of documents.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Word sequences are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Texts are hashed together in slices of about this many bytes.
SLICE_BYTES = 1 << 21
#: Tells rows apart even where an id is null or repeated.
KEY = ["doc_id", "text_hash"]


def keyed_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, text, no_id``: texts as bytes, null texts empty, null ids -1 and marked."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    return documents.select(F.coalesce(doc_id, F.lit(-1)).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"), doc_id.isNull().alias("no_id"))


def keep_aside(documents: DataFrame, names: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on the columns ``names`` of ``documents`` alone; all other columns come back unchanged.

    ``work`` gets the others in one column, which it must pass on, so their
    names can't clash with those it uses itself.
    """
    others = [name for name in documents.columns if name not in names]
    held = F.struct(*(F.col(f"`{name}`") for name in others)) if others else F.lit(None)
    result = work(documents.select(*(name for name in names if name in documents.columns), held.alias("kept_aside")))
    return result.select(*(F.col("kept_aside")[name].alias(name) if name in others else F.col(name) for name in documents.columns))


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into row ranges of bounded text size; null texts become empty."""
    texts = [value or b"" for value in batch.column(text).to_pylist()]
    start = size = 0
    for row, value in enumerate(texts):
        size += len(value)
        if size >= SLICE_BYTES or row == len(texts) - 1:
            yield batch.slice(start, row + 1 - start), texts[start : row + 1]
            start, size = row + 1, 0


def hash_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts in a row, and each text's first word number."""
    first = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(words) for words in texts], out=first[1:])
    hashes = np.fromiter((xxh3_64_intdigest(word) for words in texts for word in words), np.uint64, int(first[-1]))
    return hashes, first


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for shift in range(length):
        total *= _BASE
        total += words[shift : shift + count]
    return mix(total)


class SpanHashes:
    """Hashes of any spans of a word row, each from two sums of position-weighted words."""

    def __init__(self, words: np.ndarray) -> None:
        weights = np.cumprod(np.full(len(words), _BASE), dtype=np.uint64)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(words * weights, dtype=np.uint64)))
        self.shifts = np.cumprod(np.full(len(words) + 1, _INVERSE), dtype=np.uint64)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``begin`` up to, not including, ``end``."""
        return mix((self.sums[end] - self.sums[begin]) * self.shifts[begin])
