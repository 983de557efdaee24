"""Benchmark decontamination: training documents that quote test items.

The runs of five words of an item are its seeds, without those that many items
share if it has enough of its own; short items have shorter seeds, and in Chinese
or Japanese each character is a word.
The seeds go into a bitmap of bounded size, which marks the passages of documents
that may hold one; a join on the seeds then pairs passages with items.  Each
pair is aligned word by word (Smith-Waterman), so copies with words changed,
added or left out are found as well, and chance matches are not reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.llm.buffers import Words, flat_bytes, text_slices
from feedrank.llm.components import stored
from feedrank.session import ship_package

#: Words in a seed, from the shortest of short items to the usual length.
LEAST_SEED, SEED_WORDS = 3, 5
LENGTHS = (0, *range(LEAST_SEED, SEED_WORDS + 1))
#: A seed in more item texts than this is common.  It is left out where at least
#: this share of an item's seeds are rarer.
COMMON_ITEMS, RARE_SHARE = 16, 2 / 3
#: Share of the best possible alignment score from which a passage is a copy.
LEAST_SCORE = 0.6
#: Items of fewer words need a larger share, as a common phrase soon fills half of them.
SHORT_WORDS, SHORT_SCORE = 8, 0.8

_SEEDS = "array<bigint>"
_PASSAGES = "array<struct<passage string, seeds array<bigint>>>"
_MATCH, _OTHER, _GAP = 2, -1, -1
_BLOCK_BITS = 1 << 15


def _words(texts: pa.Array) -> Words:
    return Words(*flat_bytes(texts), unspaced=True)


def _seeds(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the run of ``length`` words that begins at each word, and whether
    there is one.  Length 0 stands for the whole text, if it is shorter than any seed."""
    single = words.hashes(words.starts, words.ends)
    first = np.searchsorted(words.owner, words.owner, "left")
    last = np.searchsorted(words.owner, words.owner, "right")
    here, steps = np.arange(len(single)), length or LEAST_SEED - 1
    whole = here + length <= last if length else (here == first) & (last - first < LEAST_SEED)
    found = np.full(len(single), length, np.uint64)
    for step in range(steps):
        inside = here + step < last
        found[inside] = (found[inside] + single[here[inside] + step] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        found[inside] ^= found[inside] >> np.uint64(31)
    return found.view(np.int64), whole


def _seed_lengths(words: Words, rows: int) -> np.ndarray:
    """Words in a seed of each text: about a quarter of a short text, so that
    some seed outlives a change in every fifth word."""
    counts = np.bincount(words.owner, minlength=rows)
    return np.where(counts < LEAST_SEED, 0, np.clip(counts // 4, LEAST_SEED, SEED_WORDS))


def _item_seeds(text: Column) -> Column:
    @F.arrow_udf(_SEEDS)
    def seeds(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        lengths = _seed_lengths(words, len(texts))[words.owner]
        found, chosen = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), bool)
        for length in LENGTHS:
            own, whole = _seeds(words, length)
            found, chosen = np.where(lengths == length, own, found), chosen | whole & (lengths == length)
        cuts = np.searchsorted(words.owner[chosen], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found[chosen]))

    return seeds(text)


def _rare_seeds(seeds: DataFrame) -> DataFrame:
    """``seeds (seed, item)`` without common phrases such as "which of the
    following is", which would pair every document that has one with all items
    that do.  Items that consist mostly of common seeds, like those made from
    one template, keep them all: a copy with other numbers has no rarer ones."""
    common = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > COMMON_ITEMS)
    rare, item = F.col("items").isNull(), Window.partitionBy("item")
    share = F.count_if(rare).over(item) / F.count(F.lit(1)).over(item)
    marked = seeds.join(common, "seed", "left").withColumn("rare_share", share)
    return marked.where(rare | (F.col("rare_share") < RARE_SHARE)).select("seed", "item")


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit for each value that seeds take modulo the bitmap's size: 256 bits
    a seed, from 2 MB up to 64 MB.  Spark sets the bits; what reaches the
    driver has the size of the bitmap.  A fuller bitmap only marks more
    passages, which the join on the seeds sorts out."""
    count = seeds.count()
    size = 1 << min(29, max(24, (256 * count).bit_length()))
    place = F.pmod(F.col("seed"), F.lit(size)) + 1
    blocks = seeds.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    for block, part in blocks.toLocalIterator():
        at = (block - 1) * (_BLOCK_BITS // 8)
        bits[at:at + len(part)] = np.frombuffer(bytes(part), np.uint8)
    return bits


def _mark(texts: pa.Array, bits: np.ndarray, reach: int) -> list[list[dict] | None]:
    """Passages around possible seeds, ``reach`` words beyond them on either side."""
    data, offsets = flat_bytes(texts)
    words = Words(data, offsets, unspaced=True)
    hits, kept = [], []
    for length in LENGTHS:
        seeds, whole = _seeds(words, length)
        place = seeds & (8 * len(bits) - 1)
        hits.append(np.flatnonzero(whole & (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)))
        kept.append(seeds[hits[-1]])
    order = np.argsort(np.concatenate(hits), kind="stable")
    hit, seeds = np.concatenate(hits)[order], np.concatenate(kept)[order]
    found: list[list[dict] | None] = [None] * len(texts)
    if not len(hit):
        return found
    begin = np.flatnonzero((np.diff(words.owner[hit], prepend=-1) != 0) | (np.diff(hit, prepend=0) > 2 * reach))
    for a, b in zip(begin, np.append(begin[1:], len(hit))):
        row = int(words.owner[hit[a]])
        first = max(hit[a] - reach, np.searchsorted(words.owner, row, "left"))
        last = min(hit[b - 1] + SEED_WORDS + reach, np.searchsorted(words.owner, row, "right")) - 1
        passage = data[words.starts[first]:words.ends[last]].tobytes().decode()
        found[row] = (found[row] or []) + [{"passage": passage, "seeds": np.unique(seeds[a:b])}]
    return found


def alignment_scores(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each item with its passage, as a share of the
    score that the item reaches with itself.  Words come as hashes.  A row of
    all pairs' score tables is computed at once: a gap within the row costs the
    same per word, so a running maximum finds where it is best opened."""
    lengths = np.array([len(i) for i in items])
    wide, tall = max(map(len, passages)), int(lengths.max())
    text, query = np.zeros((len(items), wide), np.uint64), np.ones((len(items), tall), np.uint64)
    for row, (passage, item) in enumerate(zip(passages, items)):
        text[row, :len(passage)], query[row, :len(item)] = passage, item
    before, best = np.zeros((len(items), wide + 1), np.int32), np.zeros(len(items), np.int32)
    slope = np.arange(wide + 1, dtype=np.int32) * -_GAP
    for k in range(tall):
        now = np.zeros_like(before)
        now[:, 1:] = before[:, :-1] + np.where(text == query[:, k:k + 1], _MATCH, _OTHER)
        np.maximum(now, before + _GAP, out=now)
        np.maximum(now, 0, out=now)
        now = np.maximum.accumulate(now + slope, axis=1) - slope
        now[k >= lengths] = 0
        np.maximum(best, now.max(axis=1), out=best)
        before = now
    return best / (_MATCH * np.maximum(lengths, 1))


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    words = _words(texts)
    return np.split(words.hashes(words.starts, words.ends), np.searchsorted(words.owner, np.arange(1, len(texts))))


def _word_counts(text: Column) -> Column:
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.bincount(_words(texts).owner, minlength=len(texts)))

    return count(text)


def _alignment(passage: Column, item: Column) -> Column:
    @F.arrow_udf("double")
    def align(passages: pa.Array, items: pa.Array) -> pa.Array:
        left, right = _word_hashes(passages), _word_hashes(items)
        order = np.argsort([len(p) for p in left])
        scores, start = np.zeros(len(order)), 0
        while start < len(order):
            end = min(len(order), start + max(1, (1 << 20) // (len(left[order[min(start + 255, len(order) - 1)]]) + 1)), start + 256)
            rows = order[start:end]
            scores[rows] = alignment_scores([left[r] for r in rows], [right[r] for r in rows])
            start = end
        return pa.array(scores)

    return align(passage, item)


def benchmark_copies(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``doc_id``, ``text_hash``, ``item_id`` and ``score`` for every document
    and benchmark item that it holds a copy of.

    Items of one or two words are found only where they are the whole text.
    Equal item texts are searched for once and all reported.  Null texts and
    texts without words match nothing.  Repeated rows give one result row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = stored(items.where("text is not null").select(
        F.xxhash64("text").alias("item"), F.col("text").alias("item_text")).distinct().withColumn(
            "item_words", _word_counts(F.col("item_text"))), "benchmark-items")
    reach = texts.agg(F.max("item_words")).first()[0] or 0
    seeds = stored(texts.select(F.explode(_item_seeds(F.col("item_text"))).alias("seed"), "item").distinct(), "benchmark-seeds")
    seeds = stored(_rare_seeds(seeds), "benchmark-seeds")
    bits = spark.sparkContext.broadcast(_bitmap(seeds.select("seed").distinct()))

    @F.arrow_udf(_PASSAGES)
    def mark(batch: pa.Array) -> pa.Array:
        found = [row for part in text_slices(batch) for row in _mark(part, bits.value, reach)]
        return pa.array(found, pa.list_(pa.struct([("passage", pa.string()), ("seeds", pa.list_(pa.int64()))])))

    passages = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(mark(F.col("text"))).alias("found"))
    passages = stored(passages.select("doc_id", "text_hash", "found.*").distinct(), "benchmark-passages")
    passages = passages.withColumn("place", F.xxhash64("passage"))
    pairs = (passages.select("place", F.explode("seeds").alias("seed")).distinct()
             .join(seeds, "seed").select("place", "item").distinct())
    pairs = pairs.join(passages.select("place", "passage").dropDuplicates(["place"]), "place").join(texts, "item")
    scored = pairs.select("place", "item", "item_words", _alignment(F.col("passage"), F.col("item_text")).alias("score"))
    least = F.when(F.col("item_words") < SHORT_WORDS, max(SHORT_SCORE, least_score)).otherwise(least_score)
    scored = stored(scored.where(F.col("score") >= least).drop("item_words"), "benchmark-copies")
    named = items.select("item_id", F.xxhash64("text").alias("item")).distinct()
    return (passages.select("doc_id", "text_hash", "place").join(scored, "place").join(named, "item")
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max("score").alias("score")))


def without_benchmark_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item, with all columns."""
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    found = benchmark_copies(docs, items).select(F.struct("doc_id", "text_hash").alias("_copied")).distinct()
    return docs.join(found, key.eqNullSafe(F.col("_copied")), "left_anti")
