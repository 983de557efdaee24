"""Groups spelling variants: words of a corpus that are one letter apart.

All words of the corpus are held in Bloom filters, one for each word length.
Every word with one letter taken out or replaced is looked up there, which needs
no shuffle; only what a filter seems to hold is joined with the word table, and
that join drops the filters' false answers.  A word with one letter more is
found from the other side, by taking that letter out.

The filters are sent to all tasks in slices of a fixed size.  A vocabulary of
many millions of words takes several rounds, each with the next slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.llm.components import stored
from feedrank.session import ship_package

#: Runs of these letters are words; only A to Z are put in lower case.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Filter bits for each word, in blocks of 64 of which a word sets at most five.
WORD_BITS = 20
SLICE_BLOCKS = 4 << 20
CHUNK_LETTERS = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def word_counts(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``(word, n)``: every word of at least ``shortest`` letters that the
    texts hold at least ``fewest`` times.  Null texts have no words."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    runs = runs.where(F.char_length("run") >= shortest).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    words = runs.groupBy(F.translate("run", CAPITALS, SMALL).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= fewest)


def _powers(length: int) -> tuple[np.ndarray, np.uint64]:
    """Powers of the hash base up to this length, and the inverse of the base."""
    powers = np.full(length + 1, _BASE, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64), np.uint64(pow(_BASE, -1, 1 << 64))


def _places(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each key, and the bits that it has there."""
    mixed = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros(len(keys), np.uint64)
    for k in range(5):
        bits |= np.uint64(1) << (mixed >> np.uint64(6 * k) & np.uint64(63))
    return ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of words of one length, with their letters as a table of
    bytes, in chunks that hold a bounded number of letters."""
    data = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.fromiter(map(len, data), np.int64, len(data))
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, -(-len(rows) * length // CHUNK_LETTERS)):
            if len(part):
                yield part, np.frombuffer(b"".join(data[r] for r in part), np.uint8).reshape(-1, length)


def _filter_rows(words: DataFrame, blocks: dict[int, int]) -> DataFrame:
    """``(length, block, bits)`` of the filters that hold all words."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch["word"]):
                length = letters.shape[1]
                keys = (letters * _powers(length)[0][:length]).sum(axis=1, dtype=np.uint64)
                block, bits = _places(keys, blocks[length])
                yield pa.record_batch({"length": np.full(len(keys), length), "block": block, "bits": bits.view(np.int64)})

    return (words.mapInArrow(places, "length bigint, block bigint, bits bigint")
            .groupBy("length", "block").agg(F.bit_or("bits").alias("bits")))


class FilterSlice:
    """Filter blocks from ``first`` on, counted over all lengths, and where
    the filter of each length begins."""

    def __init__(self, first: int, bits: np.ndarray, starts: dict[int, int], blocks: dict[int, int]):
        self.first, self.bits, self.starts, self.blocks = first, bits, starts, blocks

    def covers(self, length: int) -> bool:
        start = self.starts.get(length)
        return start is not None and start < self.first + len(self.bits) and start + self.blocks[length] > self.first

    def holds(self, keys: np.ndarray, length: int) -> np.ndarray:
        """Places of the keys that this slice seems to hold."""
        block, bits = _places(keys, self.blocks[length])
        block += self.starts[length] - self.first
        here = np.flatnonzero((block >= 0) & (block < len(self.bits)))
        return here[self.bits[block[here]] & bits[here] == bits[here]]


def near_candidates(letters: np.ndarray, alphabet: np.ndarray, held: FilterSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words and, for each, another text that the filters seem to hold:
    the word without one letter, or with a later letter of the alphabet in the
    place of one."""
    length = letters.shape[1]
    powers, inverse = _powers(length)
    sums = np.zeros((len(letters), length + 1), np.uint64)
    np.cumsum(letters * powers[:length], axis=1, dtype=np.uint64, out=sums[:, 1:])
    if held.covers(length - 1):
        differs = np.ones(letters.shape, bool)
        differs[:, 1:] = letters[:, 1:] != letters[:, :-1]
        row, at = np.nonzero(differs)
        hit = held.holds(sums[row, at] + (sums[row, length] - sums[row, at + 1]) * inverse, length - 1)
        row, at = row[hit], at[hit]
        kept = np.ones((len(row), length), bool)
        kept[np.arange(len(row)), at] = False
        yield row, letters[row][kept].reshape(-1, length - 1)
    if held.covers(length):
        for letter in alphabet:
            row, at = np.nonzero(letters < letter)
            step = (letter - letters[row, at]).astype(np.uint64)
            hit = held.holds(sums[row, length] + step * powers[at], length)
            row, at = row[hit], at[hit]
            other = letters[row]
            other[np.arange(len(row)), at] = letter
            yield row, other


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: every pair of words that differ by one
    inserted, deleted or replaced letter, in both directions.  ``words`` has
    distinct words of Latin-1 letters and their counts."""
    spark = words.sparkSession
    ship_package(spark)
    counts = words.groupBy(F.char_length("word").alias("length")).count().orderBy("length").collect()
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", "")).alias("letter"))
                               .where("letter != ''").distinct().collect()), np.uint8)
    blocks = {r["length"]: -(-r["count"] * WORD_BITS // 64) for r in counts}
    starts = dict(zip(blocks, np.cumsum([0, *blocks.values()]).tolist()))
    total = sum(blocks.values())
    filters = stored(_filter_rows(words, blocks), "spelling") if total else None
    found = spark.createDataFrame([], "word string, n bigint, near string")
    for first in range(0, total, SLICE_BLOCKS):
        place = F.col("block") + F.element_at(F.create_map(*(F.lit(v) for pair in starts.items() for v in pair)), F.col("length"))
        rows = filters.select((place - first).alias("place"), "bits").where(F.col("place").between(0, SLICE_BLOCKS - 1)).toArrow()
        bits = np.zeros(min(SLICE_BLOCKS, total - first), np.uint64)
        bits[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        held = spark.sparkContext.broadcast(FilterSlice(first, bits, starts, blocks))

        def candidates(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, letters in _by_length(batch["word"]):
                    for row, near in near_candidates(letters, alphabet, held.value):
                        if len(row):
                            source = pa.array(rows[row])
                            texts = [t.tobytes().decode("latin-1") for t in near]
                            yield pa.record_batch({"word": batch["word"].take(source), "n": batch["n"].take(source), "near": texts})

        found = found.union(stored(words.select("word", "n").mapInArrow(candidates, found.schema), "spelling"))
    pairs = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), back)).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for every row of ``(word, form)``: where the forms
    lead in the end.  Each round doubles the steps taken."""
    found = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        found = stored(found, "spelling")
        if found.where("moved").isEmpty():
            return found.drop("moved")
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """A row for every word of at least five letters that the texts hold at
    least three times: its count ``n``, the number of words one letter apart
    (``n_near``), its more usual ``form`` and that word's count.  The form is
    the most frequent near word, if that is at least twice as frequent as the
    word itself, else null; ``root`` is where following the forms ends.  Tables
    without texts give no rows."""
    words = stored(word_counts(docs), "spelling")
    best = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    form = F.when(-F.col("best.rank") >= 2 * F.col("n"), F.col("best.near"))
    best = stored(best.select("word", "n_near", form.alias("form"), F.when(form.isNotNull(), -F.col("best.rank")).alias("form_n")),
                  "spelling")
    roots = last_forms(best.where("form is not null"))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
