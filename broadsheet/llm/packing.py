"""Token sequences of a fixed size, filled with whole documents by sum-of-squares packing."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from broadsheet.session import Scratch

#: Pieces packed together by one task: enough to fill all but a few of its sequences.
GROUP_PIECES = 20_000
#: Distinct words whose ids a Python process remembers at most, about 200 bytes each.
CACHED_WORDS = 1_000_000
#: Stands between words that are tokenized together.
MARK = "\x1f"
#: Punctuation that often follows a word.
ENDS = ".,;:!?"
#: Letters before this one are told from punctuation alike by all versions of Unicode.
LATIN_END = "\u0250"


class WordTokenizer:
    """Token ids of whole texts, as little-endian 32-bit integers.

    The vocabulary never joins characters across white space, so each
    distinct word is tokenized once and remembered.  New words are tokenized
    together, with a control character between them whose id tells them apart.
    It also never joins a letter and punctuation, so a word with punctuation
    behind it takes the ids of both.
    When half of the memory is full, it becomes the older half; words that
    occur again move back from there, and the rest is forgotten next time.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        marks = self._encode(MARK)
        self.mark = int(marks[0]) if len(marks) == 1 else None

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, new: set[str]) -> None:
        # special tokens begin with "<" and may span what is otherwise apart
        alone = {word for word in new if "<" in word or MARK in word} if self.mark is not None else new
        ended = []
        whole = set()
        for word in new - alone:
            stem = word.rstrip(ENDS)
            if len(stem) < len(word) and stem and stem[-1] < LATIN_END and stem[-1].isalpha():
                end = word[len(stem) :]
                ended.append((word, stem, end))
                whole.update(part for part in (stem, end) if part not in self.words)
            else:
                whole.add(word)
        if whole:
            ids = self._encode(f" {MARK} ".join(whole))
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids)).tolist()
            raw, start = ids.tobytes(), 0
            for word, stop in zip(whole, ends, strict=True):
                self.words[word] = raw[4 * start : 4 * stop]
                start = stop + 1
        for word, stem, end in ended:
            self.words[word] = self.words[stem] + self.words[end]
        for word in alone:
            self.words[word] = self._encode(word).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, concatenated."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.words) > CACHED_WORDS // 2:
            self.words, self.older = {}, self.words
        missing = set(filterfalse(self.words.__contains__, chain.from_iterable(split)))
        known = missing.intersection(self.older)
        self.words.update((word, self.older[word]) for word in known)
        if new := missing - known:
            self._learn(new)
        for words in split:
            yield b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, which remembers words from task to task."""
    return WordTokenizer(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Cut each document's token ids into pieces of at most ``size``.

    A document is the ids of its whole text (null counts as empty) and then
    ``end_id``, so that every document has a piece.  Only documents longer
    than ``size`` are cut; their last piece may be shorter.  Returns
    ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.
    """
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    fields += [("ids", pa.list_(pa.int32()))] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(texts), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * size)):
                        own = ids[start : start + 4 * size]
                        row = (doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own))
                        rows.append((*row, np.frombuffer(own, "<i4")) if with_ids else row)
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), fields)], names=[name for name, _ in fields])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def fill_sequences(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Place pieces one by one; returns each one's sequence number and offset.

    ``open_at[gap]`` counts the open sequences with ``gap`` places left.  A
    piece goes where the sum of the squares of these counts becomes smallest,
    at a tie where the gap is smallest; a new sequence is one of the choices.
    """
    open_at = np.zeros(size + 1, np.int64)
    waiting: dict[int, list[int]] = defaultdict(list)
    never = np.int64(1) << 60
    sequences, offsets, used = [], [], 0
    for length in lengths:
        gap = size
        if length < size:
            before, after = open_at[length:size], open_at[: size - length]
            change = np.where(before > 0, 2 * (after - before) + 2, never)
            change[0] -= before[0] > 0  # a filled sequence leaves the counts
            best = int(change.argmin())
            if change[best] <= 2 * open_at[size - length] + 1:
                gap = best + length
        if gap == size:
            sequence, used = used, used + 1
        else:
            sequence = waiting[gap].pop()
            open_at[gap] -= 1
        sequences.append(sequence)
        offsets.append(size - gap)
        if gap > length:
            open_at[gap - length] += 1
            waiting[gap - length].append(sequence)
    return sequences, offsets


def pack(pieces: DataFrame, groups: int, size: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces no longer than ``size``.

    Pieces are dealt evenly to ``groups`` tasks, whatever their documents;
    each packs its own, longest first, and leaves a few sequences part empty.
    """
    number = F.shiftleft(F.spark_partition_id().cast("long"), 40)
    dealt = pieces.repartition(groups).sortWithinPartitions(F.desc("length"), "doc_id", "start").withColumn("sequence_id", number)
    names = [*dealt.columns, "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        sequences, offsets = fill_sequences(rows["length"].to_pylist(), size)
        own = pa.array(rows["sequence_id"].to_numpy() + np.array(sequences, np.int64))
        rows = rows.set_column(rows.column_names.index("sequence_id"), "sequence_id", own)
        yield from rows.append_column("offset", pa.array(offsets, pa.int64())).select(names).to_batches()

    schema = StructType([*dealt.schema, StructField("offset", LongType())])
    return dealt.mapInArrow(place, schema)


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents into as few sequences of ``size`` tokens as it can.

    Returns a row per piece with the columns of ``token_pieces``,
    ``sequence_id`` and ``offset``.  Pieces of a sequence lie side by side
    from offset 0.  Empty and null texts give pieces of one token, repeated
    rows are packed as often as they occur, other columns are ignored and an
    empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession, "packing")
    pieces = scratch.store(token_pieces(documents, tokenizer_path, size, end_id))
    return pack(pieces, 1 + pieces.count() // GROUP_PIECES, size)
