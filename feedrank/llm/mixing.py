"""Mixing sources to target weights.

Each source has a target number of words: its weight's share of all words, but
at most three times what it has, with the excess shared among the others.  A
source's documents fall into blocks; to reach its target it gives all blocks
once for each full repetition, then further blocks in random order, the last
one in part.

The blocks are dealt to output shards along a tree: at each node the blocks of
every source are split between the two halves of the shards by a multivariate
hypergeometric draw, as if all blocks had been shuffled and cut in the middle.
So every shard has a random mix in the right proportions, its blocks belong to
no other shard, and only the shard itself is shuffled.

The plan needs a row for each source on the driver, as the weights do, and a
row for each block (about a million at most) in Spark.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedrank.llm.components import stored
from feedrank.session import ship_package

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3.0
WORD = r"[^\x20\x09-\x0D]+"
LEAST_BLOCK_WORDS, MOST_BLOCKS = 1 << 14, 1 << 20
#: A shard has about so many words; beyond many shards they become larger first.
SHARD_WORDS, MANY_SHARDS, LARGE_SHARD_WORDS = 1 << 22, 1 << 12, 1 << 26
#: Numbers of blocks that a worker keeps of the tree.
KEPT_QUOTAS = 1 << 22

_SOURCE = "source string, source_no int, source_size bigint, target double, repeats int, extra bigint, blocks bigint"


def words(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: list[int], weights: list[float], most_repeats: float = MOST_REPEATS) -> list[float]:
    """Words wanted of each source: all words by weight, none above its limit."""
    limits, total = [most_repeats * size for size in sizes], float(sum(sizes))
    found: dict[int, float] = {}
    while len(found) < len(sizes):
        open_ = [k for k in range(len(sizes)) if k not in found]
        share = (total - sum(found.values())) / sum(weights[k] for k in open_)
        above = {k: limits[k] for k in open_ if share * weights[k] > limits[k]}
        found |= above or {k: share * weights[k] for k in open_}
    return [found[k] for k in range(len(sizes))]


class QuotaTree:
    """Deals the blocks of all sources to shards.  Each node of the tree halves
    its shards and draws how many blocks of every source go left; a draw depends
    on the node alone, so every worker finds the same ones and keeps only those
    it needs."""

    def __init__(self, quotas: np.ndarray, shards: int, seed: int):
        self.shards, self._quotas, self._seed = shards, quotas, seed
        self._left = lru_cache(max(64, KEPT_QUOTAS // max(1, len(quotas))))(self._left)

    def __reduce__(self):
        return QuotaTree, (self._quotas, self.shards, self._seed)

    def _left(self, first: int, count: int) -> np.ndarray:
        """Blocks of each source for the left half of some shards."""
        quotas, rng = self.quotas(first, count), np.random.default_rng([self._seed, first, count])
        return rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * (count // 2) // count, method="marginals")

    def quotas(self, first: int, count: int = 1) -> np.ndarray:
        """Blocks of each source for ``count`` shards that a node of the tree holds."""
        found, at, wide = self._quotas, 0, self.shards
        while (at, wide) != (first, count):
            left = self._left(at, wide)
            if first < at + wide // 2:
                found, wide = left, wide // 2
            else:
                found, at, wide = found - left, at + wide // 2, wide - wide // 2
        return found

    def shard(self, source: int, turn: int) -> int:
        """The shard of a source's block, by the block's turn among all that the
        source gives; -1 beyond them."""
        if not 0 <= turn < self._quotas[source]:
            return -1
        at, wide = 0, self.shards
        while wide > 1:
            left = int(self._left(at, wide)[source])
            if turn < left:
                wide //= 2
            else:
                turn, at, wide = turn - left, at + wide // 2, wide - wide // 2
        return at


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


class Mix:
    """A reproducible mix of the documents' sources.

    Sources are taken in code point order, null last, and weigh 5, 2, 1, 5, ...
    unless other ``weights`` are given, which repeat likewise.  Documents of a
    null or empty text have no words and aren't taken.  Rows that repeat an id
    share its fate.  Without documents, or without words, the mix is empty.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 42):
        ship_package(docs.sparkSession)
        self._spark, self._seed = docs.sparkSession, seed
        self.sized = stored(docs.select("doc_id", "source", words(F.col("text")).alias("size")), "mix-sizes")
        rows = self.sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
        rows.sort(key=lambda row: (row.source is None, row.source or ""))
        sizes = [row["size"] for row in rows]
        wanted = targets(sizes, [weights[k % len(weights)] for k in range(len(rows))])
        wide = max(LEAST_BLOCK_WORDS, sum(sizes) // MOST_BLOCKS)
        plan = []
        for k, (row, size, target) in enumerate(zip(rows, sizes, wanted)):
            repeats = math.floor(target / size) if size else 0
            plan.append((row.source, k, size, target, repeats, round(target - repeats * size), max(1, size // wide)))
        self.sources = self._spark.createDataFrame(plan, _SOURCE)
        self.blocks = stored(self._blocks(), "mix-blocks")

    def _placed(self, docs: DataFrame) -> DataFrame:
        """Documents with their source's plan, their block and their place in it."""
        plan = self.sources.withColumnRenamed("source", "_source")
        return docs.join(plan, docs.source.eqNullSafe(F.col("_source"))).drop("_source").withColumns({
            "place": _order(self._seed), "block": F.pmod(_order(self._seed + 1), F.col("blocks"))})

    def _blocks(self) -> DataFrame:
        """Every block with the shards it goes to, one for each repetition and
        one for the further part: the words up to ``cut`` and a ``share`` of those at it."""
        own, before = Window.partitionBy("source_no"), (Window.unboundedPreceding, -1)
        placed = self._placed(self.sized)
        turn = F.xxhash64(F.lit(self._seed), "source_no", "block")
        blocks = placed.groupBy("source_no", "block", "repeats", "extra").agg(F.sum("size").alias("words"))
        drawn = F.col("extra") - F.coalesce(F.sum("words").over(own.orderBy("turn", "block").rowsBetween(*before)), F.lit(0))
        blocks = blocks.withColumn("turn", turn).withColumns({
            "rank": F.row_number().over(own.orderBy("turn", "block")) - 1, "count": F.count("*").over(own),
            "part": F.least(F.greatest(drawn, F.lit(0)), "words")}).drop("extra", "turn")
        blocks = stored(blocks, "mix-draws")
        split = blocks.where("part > 0 and part < words").select("source_no", "block", "part")
        inside = Window.partitionBy("source_no", "block").orderBy("place").rowsBetween(*before)
        cuts = (placed.join(split, ["source_no", "block"]).groupBy("source_no", "block", "part", "place")
                .agg(F.sum("size").alias("here"))
                .withColumn("left", F.col("part") - F.coalesce(F.sum("here").over(inside), F.lit(0)))
                .where("left > 0 and left <= here")
                .select("source_no", "block", F.col("place").alias("cut"), (F.col("left") / F.col("here")).alias("share")))
        cuts = cuts.groupBy("source_no", "block").agg(F.min_by("cut", "share").alias("cut"), F.min("share").alias("share"))
        used = F.col("repeats") + F.when(F.col("part") > 0, 1).otherwise(0)
        quotas = {row.source_no: row.quota for row in blocks.groupBy("source_no").agg(F.sum(used).alias("quota")).collect()}
        return blocks.join(cuts, ["source_no", "block"], "left").select(
            "source_no", "block", (F.col("part") == F.col("words")).alias("whole"), "cut", "share",
            self._shards(quotas)(*(F.col(c) for c in ("source_no", "rank", "count")), used.cast("int")).alias("shards"))

    def _shards(self, quotas: dict[int, int]):
        counts = np.array([quotas.get(k, 0) for k in range(max(quotas, default=0) + 1)], np.int64)
        total = sum(row.target for row in self.sources.select("target").toLocalIterator())
        self.shard_count = int(max(1, min(MANY_SHARDS, total // SHARD_WORDS), total // LARGE_SHARD_WORDS))
        tree = QuotaTree(counts, self.shard_count, self._seed)

        @F.arrow_udf("array<int>")
        def deal(source: pa.Array, rank: pa.Array, count: pa.Array, used: pa.Array) -> pa.Array:
            rows = zip(*(x.to_pylist() for x in (source, rank, count, used)))
            return pa.array([[tree.shard(s, n * turn + r) for turn in range(k)] for s, r, n, k in rows], pa.list_(pa.int32()))

        return deal

    def _taken(self, docs: DataFrame) -> DataFrame:
        """``part``: words that the document gives beyond its full repetitions."""
        part = (F.when(F.col("whole"), F.col("size")).when(F.col("place") < F.col("cut"), F.col("size"))
                .when(F.col("place") == F.col("cut"), F.floor(F.col("size") * F.col("share") + 1e-6)).otherwise(0))
        return self._placed(docs).join(self.blocks, ["source_no", "block"]).withColumn("part", part.cast("bigint"))

    def report(self) -> DataFrame:
        """What the mix takes of every document: the words of all its copies
        that the tree deals to shards."""
        dealt = F.expr("""aggregate(transform(shards, (shard, k) -> if(shard < 0, 0L, if(k < repeats, size, part))),
                          0L, (total, words) -> total + words)""")
        return self._taken(self.sized).select("doc_id", "size", "source_size", "target", dealt.alias("taken"))

    def documents(self, docs: DataFrame) -> DataFrame:
        """The mixed documents, shard by shard in random order, with their own
        columns.  A document taken several times has as many rows; one taken in
        part keeps its first words, joined by blanks."""
        own, row = docs.columns, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
        taken = self._taken(docs.select("doc_id", "source", words(F.col("text")).alias("size"), row))
        copy = F.explode(F.expr("""transform(shards, (shard, k) -> struct(
            shard, k, if(k < repeats, size, part) as words))""")).alias("copy")
        taken = taken.where("size > 0").select("row", "size", copy).where("copy.words > 0")
        first = F.expr(r"array_join(slice(filter(split(row.text, '[\\x20\\x09-\\x0D]+'), w -> w != ''), 1, int(copy.words)), ' ')")
        text = F.when(F.col("copy.words") < F.col("size"), first).otherwise(F.col("row.text"))
        turn = F.xxhash64(F.lit(self._seed + 2), "row.doc_id", "copy.k")
        return (taken.select("row", text.alias("text"), F.col("copy.shard").alias("shard"), turn.alias("turn"))
                .repartition(self.shard_count, "shard").sortWithinPartitions("shard", "turn")
                .select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in own)))
