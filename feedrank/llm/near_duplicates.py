"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it.  Documents link when their fingerprints differ in at
most three bits.  To find such pairs without comparing all, each 32-bit half is
turned into keys that survive one wrong bit, since three wrong bits leave one
half with one at most:

* 23 bits of the half are decoded with the binary Golay code.  Every 23-bit
  word lies within three bits of exactly one code word; a word and its
  neighbours decode to six code words at most.  Two words that differ in up to
  two bits share one of them.  The other 9 bits join the key as they are.
* If the wrong bit is among those 9, the 23 bits agree: they are a key as well.

Fingerprints that share a key are compared exactly.  Only distinct fingerprints
take part, so thousands of equal documents cost no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedrank.llm.buffers import text_slices
from feedrank.llm.components import connected_components, forest, stored
from feedrank.session import ship_package

MOST_DISTANCE = 3
#: Fingerprints under one key that a task compares at once.
GROUP_ROWS = 50_000

_LANES = np.uint64(0x0101010101010101)
_GENERATOR = 0b110001110101
_CODE_BITS, _CHECK_BITS = 23, 11


def _shingle_hashes(text: str, size: int) -> list[int]:
    words = text.encode().lower().split()
    if not words:
        return []
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0] + [end + 1 for end in ends[:-1]]
    size = min(size, len(words))
    return [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1:])]


def simhash(texts: list[str], size: int) -> np.ndarray:
    """Fingerprints of whole texts; a text without words has fingerprint zero."""
    hashes = [_shingle_hashes(text, size) for text in texts]
    counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
    found = np.zeros(len(texts), np.uint64)
    rows = np.flatnonzero(counts)
    if not len(rows):
        return found
    flat = np.concatenate([np.array(hashes[row], np.uint64) for row in rows])
    counts = counts[rows]
    blocks = -(-counts // 255)
    first = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first, blocks)
    cuts = np.repeat(np.cumsum(counts) - counts, blocks) + 255 * within
    for shift in range(8):
        lanes = np.add.reduceat((flat >> np.uint64(shift)) & _LANES, cuts)
        bits = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
        most = np.packbits(2 * bits > counts[:, None], axis=1, bitorder="little").reshape(-1)
        for byte in range(8):
            found[rows] |= ((most.astype(np.uint64) >> np.uint64(byte)) & np.uint64(1)) << np.uint64(8 * byte + shift)
    return found


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Every text's fingerprint as a bigint.  A text with fewer words than a
    shingle is one shingle; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        parts = [simhash([t or "" for t in part.to_pylist()], shingle_words) for part in text_slices(texts)]
        return pa.array(np.concatenate(parts).view(np.int64) if parts else [], pa.int64())

    return fingerprint(text)


def _remainder(word: int) -> int:
    for bit in range(_CODE_BITS - 1, _CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - _CHECK_BITS)
    return word


def _nearby_patterns() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and by remainder the up to six changes
    that lead from a word, or from a word one bit away, to a code word."""
    upper = np.array([_remainder(k << _CHECK_BITS) for k in range(1 << 12)], np.int64)
    nearest = {_remainder(change): change for weight in range(4)
               for bits in combinations(range(_CODE_BITS), weight) for change in [sum(1 << b for b in bits)]}
    single = [(1 << bit, _remainder(1 << bit)) for bit in range(_CODE_BITS)]
    changes = np.empty((1 << _CHECK_BITS, 6), np.int64)
    for rest in range(1 << _CHECK_BITS):
        near = sorted({nearest[rest]} | {nearest[rest ^ r] ^ bit for bit, r in single})
        changes[rest] = near + near[:1] * (6 - len(near))
    return upper, changes


def link_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints, and for each the position of its fingerprint."""
    upper, changes = _nearby_patterns() if not _TABLES else _TABLES[0]
    _TABLES[:] = [(upper, changes)]
    keys = []
    for half in range(2):
        part = (prints >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
        word, rest = part & ((1 << _CODE_BITS) - 1), part >> _CODE_BITS
        code = (word[:, None] ^ changes[upper[word >> _CHECK_BITS] ^ (word & ((1 << _CHECK_BITS) - 1))]) >> _CHECK_BITS
        keys += [(2 * half << 32) + (rest[:, None] << 12) + code, ((2 * half + 1) << 32) + word[:, None]]
    keys = np.concatenate(keys, axis=1)
    keys.sort(axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return keys[new], np.nonzero(new)[0]


_TABLES: list = []


def _group_links(prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a group like all its close pairs do: each fingerprint
    reached is compared with those not reached yet only."""
    rest, queue, left, right = prints, [], [], []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        centre = queue.pop()
        near = np.bitwise_count(rest ^ centre) <= most
        if near.any():
            found = rest[near]
            left.append(np.full(len(found), centre))
            right.append(found)
            queue.extend(found)
            rest = rest[~near]
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _sorted_links(keys: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within all groups of equal keys; small groups are done side by side."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    sizes = np.diff(starts, append=len(keys))
    left, right = [], []
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
        a, b = _group_links(prints[start:start + size], most)
        left.append(a)
        right.append(b)
    small = np.repeat((sizes > 1) & (sizes <= 16), sizes)
    keys, prints = keys[small], prints[small]
    for step in range(1, 16):
        close = (keys[step:] == keys[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= most)
        left.append(prints[:-step][close])
        right.append(prints[step:][close])
    return forest(np.concatenate(left), np.concatenate(right))


def _near_links(keyed: DataFrame, most: int) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints that share a key.  Members of a
    group that is too large for one task come back with their ``key`` instead."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(a: np.ndarray, b: np.ndarray | None = None, key: int | None = None) -> pa.RecordBatch:
            a = a.view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(b.view(np.int64)) if b is not None else pa.nulls(len(a), pa.int64()),
                 pa.nulls(len(a), pa.int64()) if key is None else pa.array(np.full(len(a), key))], ["a", "b", "key"])

        keys, prints, large = np.empty(0, np.int64), np.empty(0, np.uint64), None
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if not len(keys):
                continue
            if large is not None:
                end = int(np.searchsorted(keys, large, "right"))
                yield table(prints[:end], key=large)
                keys, prints = keys[end:], prints[end:]
                large = large if not len(keys) else None
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield table(*_sorted_links(keys[:last], prints[:last], most))
                keys, prints = keys[last:], prints[last:]
            if len(keys) > GROUP_ROWS:
                large = int(keys[0])
                yield table(prints, key=large)
                keys, prints = keys[:0], prints[:0]
        if len(keys):
            yield table(*_sorted_links(keys, prints, most))

    return keyed.sortWithinPartitions(keyed.columns[0]).mapInArrow(link, "a bigint, b bigint, key bigint")


def _split_groups(left_over: DataFrame) -> DataFrame:
    """Large groups dealt into parts such that every pair of members meets in
    one: parts are pairs of slices of half the permitted size."""
    sizes = left_over.groupBy("key").agg(F.ceil(F.count("*") / (GROUP_ROWS // 3)).alias("slices"))
    slot = left_over.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("a"), F.col("slices")))
    other = slot.select("key", "a", "own", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"))
    return other.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "a")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` (bigint), ``component`` and
    ``component_id`` of every document.  A component is what chains of links of
    at most ``most_bits`` differing bits connect; it is named by its smallest
    fingerprint and by the smallest id among its documents.

    Null and empty texts have fingerprint zero and link like any other.  Rows
    that repeat an id each count.  A null id is never the smallest one; where
    all ids of a component are null, so is its id.
    """
    if not 0 <= most_bits <= MOST_DISTANCE:
        raise ValueError(f"fingerprints can be linked at up to {MOST_DISTANCE} differing bits")
    ship_package(docs.sparkSession)
    prints = stored(docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash"),
                                fingerprints(F.col(text_column), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False)
            key, row = link_keys(found.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(found[row])], ["key", "fingerprint"])

    keyed = distinct.select("fingerprint").mapInArrow(keys, "key bigint, fingerprint bigint").repartition("key")
    links = stored(_near_links(keyed, most_bits), "links")
    pairs = links.where("key is null").select("a", "b")
    left_over = links.where("key is not null")
    if not left_over.isEmpty():
        parts = _split_groups(left_over).repartition("part")
        pairs = pairs.union(stored(_near_links(parts, most_bits), "links").select("a", "b"))
    groups = connected_components(pairs)
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group the row with the
    smallest ``doc_id`` stays (ties: the smallest text hash, then any one of
    the equal rows; null ids come last), with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, most_bits=most_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = groups.groupBy("component").agg(F.min(order).alias("kept")).select("kept.doc_id", "kept.text_hash")
    key = F.struct(F.col("doc_id"), F.xxhash64("text"))
    marked = docs.withColumn("_kept_key", key)
    kept = kept.select(F.struct("doc_id", "text_hash").alias("_kept_key")).distinct()
    one = Window.partitionBy("_kept_key").orderBy("_kept_key")
    return (marked.join(kept, marked["_kept_key"].eqNullSafe(kept["_kept_key"]), "left_semi")
            .withColumn("_copy", F.row_number().over(one)).where("_copy = 1").drop("_copy", "_kept_key"))
