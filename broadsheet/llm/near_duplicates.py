"""Groups of near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when the Jaccard similarity of their sets of ``SHINGLE``-word
shingles reaches ``percent`` / 100.  Linked sets must share a shingle among the
first few of each, in any order common to all documents (rarest first here).
The join is size-aware:

- *light* sets are few shingles long; each is filed under all pairs of its
  first shingles, so that unrelated short texts rarely meet;
- *heavy* sets are filed under single shingles, and the inverted lists are
  scanned.

The boundary is the size at which scanning lists becomes cheaper than
enumerating pairs, from counts over all documents.

A list of thousands of near copies is never expanded into all its pairs.  Each
scan compares every member of a list with one leader; groups found so far are
merged, lists whose members all belong to one group are finished, and the rest
are scanned again with the next leader.  When scans no longer merge much, the
pairs left between different groups are compared one by one: their places in
the lists and short bit maps rule out nearly all that are not similar.  Every
link that joins two groups is found, and every link is checked on the full
sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from broadsheet.llm.components import connected_components
from broadsheet.llm.words import KEY, hash_words, keep_aside, keyed_texts, mix, sequence_hashes, slices
from broadsheet.session import Scratch

SHINGLE = 5
#: Sets up to this size may be filed under pairs of shingles.
LIGHT_LIMIT = 64
#: Frequent shingles that are put last in the common order.  More of them only save work.
FREQUENT_LIMIT = 100_000
#: Lists are scanned with new leaders while a scan still merges this share of their rows into groups.
WORTH_A_SCAN = 0.003
#: Words of 64 bits in the short bit map that list rows carry.
SKETCH_WORDS = 4


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in ASCII lower case."""
    split = [text.lower().split() for text in texts]
    words, first = hash_words(split)
    runs = sequence_hashes(words, SHINGLE)
    sets = []
    for own, begin, end in zip(split, first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= SHINGLE:
            sets.append(np.unique(runs[begin : end - SHINGLE + 1]))
        else:
            sets.append(np.array([xxh3_64_intdigest(b" ".join(own), seed=1)] if own else [], np.uint64))
    return sets


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that keep recurring across documents, and how often, in hash order.

    Each task counts the shingles of all its documents and passes on those
    that several of them share; single occurrences are not worth a row.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values in slices(batch):
                shingles, counts = np.unique(np.concatenate(shingle_sets(values)), return_counts=True)
                often = counts >= 3
                yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

    top = texts.select("text").mapInArrow(tally, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT_LIMIT).toPandas()
    shingles = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["n"].to_numpy(np.int64)[order]


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bit map in which each shingle flips one bit.

    Two maps differ in no more bits than their sets differ in shingles, so a
    pair whose maps differ too much can be ruled out without its sets.
    """
    size = 1 << max(8, int(len(shingles)).bit_length())
    return np.packbits(np.bincount((mix(shingles) % np.uint64(size)).astype(np.int64), minlength=size) & 1).tobytes()


def short_sketch(bits: bytes) -> np.ndarray:
    """The bit map folded to ``SKETCH_WORDS`` words, so that maps of all sizes compare."""
    whole = np.frombuffer(bits, np.uint8)
    width = 8 * SKETCH_WORDS
    return np.bitwise_xor.reduce(whole.reshape(-1, width), axis=0).view(np.int64)


def set_profiles(texts: DataFrame, percent: int) -> DataFrame:
    """Per document: set size, ``node`` (a hash of the whole set), its first shingles and its bit map."""
    often, counts = frequent_shingles(texts)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in slices(batch):
                sizes, nodes, firsts, bits, sketches = [], [], [], [], []
                for own in shingle_sets(values):
                    take = len(own) - -(-len(own) * percent // 100) + 1 + (len(own) <= LIGHT_LIMIT)
                    ordered = own
                    if len(often):
                        at = np.searchsorted(often, own).clip(max=len(often) - 1)
                        ordered = own[np.lexsort((own, np.where(often[at] == own, counts[at], 0)))]
                    sizes.append(len(own))
                    nodes.append(xxh3_64_intdigest(own.tobytes()))
                    firsts.append(ordered[:take].view(np.int64))
                    bits.append(parity_bits(own))
                    sketches.append(short_sketch(bits[-1]))
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), rows.column("text_hash"), rows.column("no_id"), pa.array(sizes, pa.int64()), pa.array(np.array(nodes, np.uint64).view(np.int64)),
                    pa.array(firsts, pa.list_(pa.int64())), pa.array(bits, pa.binary()), pa.array(sketches, pa.list_(pa.int64())),
                ], names=["doc_id", "text_hash", "no_id", "size", "node", "firsts", "bits", "sketch"])

    return texts.mapInArrow(profile, "doc_id long, text_hash long, no_id boolean, size long, node long, firsts array<long>, bits binary, sketch array<long>")


def _single(size: str, percent: int) -> str:
    return f"slice(firsts, 1, cast({size} - ceil({size} * {percent} / 100.0) + 1 as int))"


def light_boundary(profiles: DataFrame, percent: int) -> int:
    """The largest set size that is cheaper to file under pairs of shingles than under single ones.

    Pairs cost a row each; single shingles cost the scans of their lists.
    """
    small = profiles.filter(f"size between 2 and {LIGHT_LIMIT}").select("size", F.size("firsts").alias("k"), F.explode(F.expr(_single("size", percent))).alias("shingle"))
    lists = small.groupBy("size", "k", "shingle").count()
    costs = lists.groupBy("size").agg(F.sum(F.col("count") * F.col("count")).alias("scan"), F.sum(F.col("count") * F.col("k") / 2).alias("pairs")).collect()
    total = lambda limit: sum(row.pairs for row in costs if row.size <= limit) + sum(row.scan for row in costs if 100 * row.size >= percent * limit)
    return min([0, *sorted(row.size for row in costs)], key=total)


def inverted_lists(profiles: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Rows ``key, node, size, place`` of all keys that different sets share; ``place`` counts from the rarest shingle."""
    limit = light_boundary(profiles, percent)
    pairs = "flatten(transform(firsts, (x, i) -> transform(slice(firsts, i + 2, size(firsts)), y -> struct(xxhash64(x, y) as key, i as place))))"
    single = f"transform({_single('size', percent)}, (x, i) -> struct(x as key, i as place))"
    keys = F.expr(f"concat(if(size <= {limit}, {pairs}, array()), if(100 * size >= {percent} * {limit}, {single}, array()))")
    rows = profiles.filter("size > 1").select("node", "size", F.inline(keys))
    shared = rows.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low != high").select("key")
    return scratch.store(rows.join(shared, "key").distinct())


def verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough: first by bit maps, then on the full sets."""

    def with_both(rows: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            rows = rows.join(members.select(F.col("node").alias(side), *(F.col(name).alias(f"{name}_{side}") for name in columns)), side)
        return rows

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for bits_a, bits_b, size_a, size_b in zip(*(batch.column(name).to_pylist() for name in ("bits_a", "bits_b", "size_a", "size_b")), strict=True):
                a, b = np.frombuffer(bits_a, np.uint8), np.frombuffer(bits_b, np.uint8)
                if len(a) != len(b):
                    common = np.unpackbits(max(a, b, key=len)).reshape(-1, 8 * min(len(a), len(b)))
                    longer, shorter = np.packbits(np.bitwise_xor.reduce(common, axis=0)), min(a, b, key=len)
                    a, b = longer, shorter
                keep.append(int(np.bitwise_count(a ^ b).sum()) * (100 + percent) <= (100 - percent) * (size_a + size_b))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            keep = []
            for a, b, text_a, text_b in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "text_a", "text_b")), strict=True):
                if len(known) > 256:
                    known.clear()
                for node, text in ((a, text_a), (b, text_b)):
                    if node not in known:
                        known[node] = shingle_sets([text])[0]
                both = len(np.intersect1d(known[a], known[b], assume_unique=True))
                keep.append(100 * both >= percent * (len(known[a]) + len(known[b]) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    near = with_both(pairs, "size", "bits").mapInArrow(differ, "a long, b long")
    return with_both(near, "text").mapInArrow(similar, "a long, b long")


def open_lists(lists: DataFrame, early: str) -> DataFrame:
    """The rows of lists in which different groups may still link.

    Adds ``members``, a hash of the list's members, their number ``n`` and
    ``pairs``, a bound on the pairs to compare.
    """
    hashes = [F.bit_xor(F.xxhash64("node", F.lit(salt))).alias(f"hash{salt}") for salt in (0, 1)]
    groups = lists.groupBy("key", "root").agg(F.count("*").alias("n"), F.count_if(F.expr(early)).alias("early"), *hashes)
    bound = F.sum("n") * F.sum("early") - F.sum(F.col("n") * F.col("early"))
    groups = groups.groupBy("key").agg(F.sum("n").alias("n"), bound.alias("pairs"), F.bit_xor("hash0").alias("hash0"), F.bit_xor("hash1").alias("hash1"))
    return lists.join(groups.filter("pairs > 0").select("key", "n", "pairs", F.xxhash64("n", "hash0", "hash1").alias("members")), "key")


def link_sets(lists: DataFrame, members: DataFrame, percent: int, scratch: Scratch) -> DataFrame | None:
    """Groups of linked sets as rows ``node, root``.

    If a shared shingle is the rarest that two sets share, all they share lies
    behind it.  That rules out most pairs that meet only in a common passage:
    the smaller set of a pair must have it among its very first shingles
    (``early`` rows).
    """
    roots, merged = None, 0
    early = f"place * {100 + percent} <= size * {100 - percent}"
    lists = lists.withColumn("root", F.col("node"))
    differing = " + ".join(f"bit_count(sketch_a[{word}] ^ sketch_b[{word}])" for word in range(SKETCH_WORDS))
    possible = F.expr(
        f"root_a != root_b and 100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"
        f" and {100 + percent} * least(size_a - place_a, size_b - place_b) >= {percent} * (size_a + size_b)"
        f" and {100 + percent} * ({differing}) <= {100 - percent} * (size_a + size_b)"
    )
    columns = ["node", "size", "place", "root", "sketch"]
    for scan in count():
        # near copies share many lists with the same members: one of these does for all
        share = F.max(F.col("pairs") / F.col("n")).alias("pairs")
        unfinished = scratch.store(open_lists(lists, early).groupBy("members", "node").agg(F.min("place").alias("place"), share, *(F.any_value(name).alias(name) for name in ("size", "root", "sketch"))).withColumnRenamed("members", "key"))
        rows, pairs = unfinished.agg(F.count("*"), F.sum("pairs")).first()
        if not rows:
            return roots
        one = unfinished.select("key", *(F.col(name).alias(f"{name}_a") for name in columns))
        if last := pairs <= rows or (roots is not None and merged < WORTH_A_SCAN * rows):
            others = unfinished.filter(early).select("key", *(F.col(name).alias(f"{name}_b") for name in columns))
        else:
            leader = F.max_by(F.struct(*columns), F.struct(F.expr(early), F.xxhash64("node", F.lit(scan))))
            others = unfinished.groupBy("key").agg(leader.alias("leader")).select("key", *(F.col(f"leader.{name}").alias(f"{name}_b") for name in columns))
        met = one.join(others, (one.key == others.key) & possible)
        found = verified(met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct(), members, percent)
        before = 0 if roots is None else roots.count()
        roots = connected_components(found if roots is None else found.union(roots.toDF("a", "b")), scratch)
        if last:
            return roots
        merged = roots.count() - before
        # a leader has met its whole list and leaves it
        rest = unfinished.join(others.select("key", F.col("node_b").alias("node")), ["key", "node"], "left_anti").drop("root")
        lists = rest.join(roots, "node", "left").select("key", "node", "size", "place", "sketch", F.coalesce("root", "node").alias("root"))


def grouped_rows(documents: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Rows ``doc_id, text_hash, n_shingles, node``: linked texts, and they alone, have the same node."""
    texts = keyed_texts(documents)
    profiles = scratch.store(set_profiles(texts, percent))
    lists = inverted_lists(profiles, percent, scratch)
    known = profiles.select(*KEY, "node", "size", "bits", "sketch").join(lists.select("node").distinct(), "node").dropDuplicates(["node"])
    members = scratch.store(texts.select(*KEY, "text").join(known, KEY).dropDuplicates(["node"]).drop(*KEY))
    roots = link_sets(lists.join(members.select("node", "sketch"), "node"), members, percent, scratch)
    rows = profiles.select(F.expr("if(no_id, null, doc_id)").alias("doc_id"), "text_hash", F.col("size").alias("n_shingles"), "node")
    if roots is None:
        return rows
    return rows.join(roots, "node", "left").withColumn("node", F.coalesce("root", "node")).drop("root")


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Each document's set size and group: ``doc_id, text_hash, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to.  A text of
    fewer than ``SHINGLE`` words has its whole word sequence as one shingle;
    empty and null texts have none and link with nothing.  Repeated rows link
    with each other; rows without an id keep a null id and don't name a group
    unless all its rows lack one.  Other columns are ignored.
    """
    rows = grouped_rows(documents, percent, Scratch(documents.sparkSession, "near-duplicates"))
    smallest = rows.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "node", "left").select("doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest id stays.

    Groups are told apart by their texts, so unrelated texts stay even if they
    share an id or have none.  Texts without words all stay, and so do all
    columns of the rows kept.
    """
    return keep_aside(documents, ["doc_id", "text"], lambda texts: _first_of_each(texts, percent))


def _first_of_each(documents: DataFrame, percent: int) -> DataFrame:
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    rows = scratch.store(grouped_rows(documents, percent, scratch).filter("n_shingles > 0"))
    first = rows.groupBy("node").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), *KEY)).alias("first"))
    others = rows.join(first, "node").filter("not (doc_id <=> first.doc_id and text_hash = first.text_hash)").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kept = documents.join(others, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left_anti")
    if rows.groupBy(*KEY).count().filter("count > 1").isEmpty():
        return kept
    some = text.rlike(r"[^ \t\n\x0B\f\r]")
    return kept.filter(some).withColumn("_hash", F.xxhash64(text)).dropDuplicates(["doc_id", "_hash"]).drop("_hash").unionByName(kept.filter(~some))
