"""Cosine similarity between TF-IDF vectors, and other dot products, in tiles.

With 1,000 hashed buckets nearly every pair of articles shares a bucket, and
even an index on each article's rarest buckets alone leaves a third of all pairs
of different articles to compare.  So all pairs are compared, as cheaply as
possible: the vectors of either side are packed into rows of a few megabytes,
which are stored once, and every packed row of queries meets every one of items.
They are read from the store for that, not shuffled, so the disk that a search
takes follows its vectors and not their pairs.

There NumPy multiplies them tile by tile in single precision.  That is only a
sieve: products that could still be among a query's best (or, for duplicate
search, above the threshold) within the rounding error are computed again in
double precision, so every result is exact.  A task goes through the items row by
row and keeps the best it has found for one packed row of queries.  Vectors are
written out in full only for one tile at a time, so it holds little more than
these two rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.operators.features import NUM_FEATURES
from feedrank.session import new_run_dir, ship_package

#: Size of a row into which a block of vectors is packed.
ROW_BYTES = 4 << 20
#: Bytes that an entry of a packed vector takes.
ENTRY_BYTES = 12
TILE_QUERIES, TILE_ITEMS = 1024, 4096
#: Pairs whose exact products are computed at once.
EXACT_PAIRS = 4096
#: Blocks that the approximate search keeps together, and most queries of a task that searches them.
REGION_BLOCKS = 16
REGION_QUERIES = 16384
#: Clusters of the approximate search, and articles for each from which they are found.
MOST_CLUSTERS = 512
SAMPLE_ROWS = 16
_SCORED = "qid long, iid long, score double"
_PACKED = "block int, ids binary, lengths binary, indices binary, weights binary, seen_by binary, seen binary"


def _dense(lengths: np.ndarray, indices: np.ndarray, weights: np.ndarray, dim: int) -> np.ndarray:
    rows = np.zeros((len(lengths), dim))
    np.add.at(rows, (np.repeat(np.arange(len(lengths)), lengths), indices), weights)
    return rows


def _densify(indices: pd.Series, weights: pd.Series, dim: int) -> np.ndarray:
    lengths = np.fromiter(map(len, indices), np.int64, len(indices))
    if not lengths.sum():
        return np.zeros((len(lengths), dim))
    return _dense(lengths, np.concatenate([*indices]).astype(np.int64), np.concatenate([*weights]).astype(float), dim)


class Block:
    """The vectors of a packed row, the longest first or in order of their ids."""

    def __init__(self, row: dict, dim: int, by_length: bool = False):
        kinds = {"ids": np.int64, "lengths": np.int32, "indices": np.int32, "weights": np.float64}
        ids, lengths, self._indices, self._weights = (np.frombuffer(row[c], t) for c, t in kinds.items())
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        norms = np.sqrt(np.bincount(np.repeat(np.arange(len(ids)), lengths), self._weights ** 2, len(ids)))
        order = np.lexsort((ids, -norms)) if by_length else np.argsort(ids)
        self.ids, self._lengths, self._starts, self.norms = ids[order], lengths[order], starts[order], norms[order]
        self.positive, self._dim = not (self._weights < 0).any(), dim

    def _entries(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The entries of some rows: number of the row among them, index and weight."""
        lengths, starts = self._lengths[rows], self._starts[rows]
        owner = np.repeat(np.arange(len(lengths)), lengths)
        at = np.arange(len(owner)) + (starts - np.cumsum(lengths, dtype=np.int64) + lengths)[owner]
        return owner, self._indices[at], self._weights[at]

    def tiles(self, size: int, kind: type = np.float32) -> Iterator[tuple[int, np.ndarray]]:
        """Parts of the block: place of the first row, and vectors written out in full."""
        for first in range(0, len(self.ids), size):
            owner, indices, weights = self._entries(slice(first, first + size))
            rows = np.zeros((min(size, len(self.ids) - first), self._dim), kind)
            rows[owner, indices] = weights
            yield first, rows

    def products(self, others: np.ndarray, pairs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact dot products of ``others[pairs]`` and the block's ``rows``."""
        found = [np.empty(0)]
        for first in range(0, len(rows), EXACT_PAIRS):
            part = slice(first, first + EXACT_PAIRS)
            owner, indices, weights = self._entries(rows[part])
            found.append(np.bincount(owner, others[pairs[part][owner], indices] * weights, len(rows[part])))
        return np.concatenate(found)

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Where each of ``ids`` is in the block; -1 if it isn't there."""
        order = np.argsort(self.ids)
        at = order[np.minimum(np.searchsorted(self.ids, ids, sorter=order), len(order) - 1)]
        return np.where(self.ids[at] == ids, at, -1)


class Sieve:
    """Tells what a product in single precision is at least, if the exact one,
    rounded to ``decimals``, is ``least`` or more."""

    def __init__(self, queries: Block, items: Block, dim: int, decimals: int | None):
        self._error = (dim + 4) * 2.0 ** -23
        self._positive = queries.positive and items.positive
        self._reach = items.norms.max(initial=0)
        self._rounding = 0.0 if decimals is None else 1.02 * 10.0 ** -decimals

    def lowest(self, least: np.ndarray | float, norms: np.ndarray, rounded: bool = True) -> np.ndarray:
        least = least - self._rounding if rounded else least
        # sums of positive products are off by a share of themselves, others by a share of the lengths
        return least - self._error * (np.abs(least) if self._positive else norms * self._reach)

    def above(self, floor: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """The same for rounded products over ``floor``: those of vectors without a common bucket fall through."""
        return self.lowest(floor + 0.48 * self._rounding, norms, rounded=False)


def _pack(group: pa.Table) -> pa.Table:
    group = group.sort_by("id")
    vectors, shown = group.filter(pc.is_null(group["seen"])), group.filter(pc.is_valid(group["seen"]))
    if not len(vectors):
        return pa.table({c.split()[0]: [] for c in _PACKED.split(", ")}).cast(_packed_schema())
    data = {"ids": vectors["id"].to_numpy().astype(np.int64),
            "lengths": pc.list_value_length(vectors["indices"]).to_numpy().astype(np.int32),
            "indices": vectors["indices"].combine_chunks().flatten().to_numpy().astype(np.int32),
            "weights": vectors["weights"].combine_chunks().flatten().to_numpy().astype(np.float64),
            "seen_by": shown["id"].to_numpy().astype(np.int64), "seen": shown["seen"].to_numpy().astype(np.int64)}
    return pa.table({"block": group["block"][:1].cast(pa.int32())} | {c: pa.array([v.tobytes()], pa.binary()) for c, v in data.items()})


def _packed_schema() -> pa.Schema:
    return pa.schema([(name, pa.int32() if kind == "int" else pa.binary()) for name, kind in map(str.split, _PACKED.split(", "))])


def _packed(vectors: DataFrame, blocks: int, seen: DataFrame | None = None) -> DataFrame:
    """``(id, indices, weights)`` rows as one row for each block, with the
    ``(id, seen)`` pairs of its ids, stored in the checkpoint folder."""
    if seen is None:
        vectors = vectors.withColumn("seen", F.lit(None).cast("long"))
    else:
        vectors = vectors.unionByName(seen, allowMissingColumns=True)
    vectors = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return vectors.repartitionById(blocks, F.col("block")).groupBy("block").applyInArrow(_pack, _PACKED).checkpoint()


def block_count(rows: int, dim: int, tasks: int, block_rows: int | None = None) -> int:
    """Blocks of about ``ROW_BYTES``, if vectors have ``dim`` entries each, or of
    ``block_rows`` if that is less; more where few large ones would leave tasks idle."""
    most = min(block_rows or rows, ROW_BYTES // (ENTRY_BYTES * max(1, dim)))
    return max(1, math.ceil(rows / max(1, most)), min(math.ceil(rows / TILE_QUERIES), math.ceil(math.sqrt(3 * tasks))))


def tile_rows(queries: DataFrame, items: DataFrame, dim: int, block_rows: int | None = None,
              seen: DataFrame | None = None) -> DataFrame:
    """What the tasks get: every packed row of queries, with the ``seen`` pairs of
    its ids, beside every packed row of items (columns ``item_...``).

    Each task reads one row of queries and a share of the items: all of them,
    unless there are fewer rows of queries than tasks that could run."""
    tasks = queries.sparkSession.sparkContext.defaultParallelism
    blocks = []
    for side in (queries, items):
        rows, entries = side.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("indices")), F.lit(0))).first()
        blocks.append(block_count(rows, math.ceil(entries / max(1, rows)), tasks, block_rows))
    packed_i = _packed(items.withColumnRenamed("iid", "id"), blocks[1]).drop("seen_by", "seen")
    packed_i = packed_i.select(*(F.col(c).alias(f"item_{c}") for c in packed_i.columns))
    packed_q = _packed(queries.withColumnRenamed("qid", "id"), blocks[0], seen and seen.toDF("id", "seen"))
    return packed_i.coalesce(math.ceil(3 * tasks / blocks[0])).hint("shuffle_replicate_nl").crossJoin(packed_q)


def _in_tiles(pairs: DataFrame, begin: Callable, dim: int, by_length: bool = False) -> DataFrame:
    """Scores pairs of packed rows.  ``begin(query_block, seen_pairs)`` gives a
    function that is called with each block of items that these queries meet, and
    with None after the last.  It returns what it has found so far or nothing."""
    ship_package(pairs.sparkSession)

    def found(columns: tuple | None) -> Iterator[pa.RecordBatch]:
        if columns is not None and len(columns[0]):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["qid", "iid", "score"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = score = None
        for batch in batches:
            for at in range(len(batch)):
                row = {c: batch[c][at] for c in batch.schema.names}
                row = {c: v.as_py() if c.endswith("block") else v.as_buffer() for c, v in row.items()}
                if row["block"] != block:
                    if score:
                        yield from found(score(None))
                    block, seen = row["block"], [np.frombuffer(row[c], np.int64) for c in ("seen_by", "seen")]
                    score = begin(Block(row, dim, by_length), seen)
                items = {c.removeprefix("item_"): v for c, v in row.items() if c.startswith("item_")}
                yield from found(score(Block(items, dim, by_length)))
        if score:
            yield from found(score(None))

    return pairs.mapInArrow(meet, _SCORED)


def _scores(queries: np.ndarray, items: np.ndarray, decimals: int | None) -> np.ndarray:
    scores = queries @ items.T
    return scores if decimals is None else np.round(scores, decimals)


def _cut(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best entries of every row, ties by id."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows, "left") < k
    return rows[kept], ids[kept], scores[kept]


def _best(scores: np.ndarray, item_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best finite entries of every row of scores: rows, item ids and scores."""
    cut = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    rows, columns = np.nonzero((scores >= cut[:, None]) & np.isfinite(scores))
    return _cut(rows, item_ids[columns], scores[rows, columns], k)


def _lowest_ids(queries: Block, items: Block, hidden: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best items of zero vectors, whose products are all 0: those with the
    lowest ids.  Compared like others, each would be level with every item."""
    zero = np.flatnonzero(queries.norms == 0)
    hidden = hidden[:, queries.norms[hidden[0]] == 0]
    first = np.argsort(items.ids)[:k + np.bincount(hidden[0]).max(initial=0)]
    rows, columns = np.repeat(zero, len(first)), np.tile(first, len(zero))
    kept = ~np.isin(rows * len(items.ids) + columns, hidden[0] * len(items.ids) + hidden[1])
    return _cut(rows[kept], items.ids[columns[kept]], np.zeros(kept.sum()), k)


def top_k(queries: DataFrame, items: DataFrame, k: int, *, exclude_self: bool = True,
          seen: DataFrame | None = None, dim: int = NUM_FEATURES, block_rows: int | None = None,
          floor: float | None = 0.0, decimals: int | None = 6) -> DataFrame:
    """``(qid, iid, score, rank)``: each query's ``k`` best items by dot
    product rounded to ``decimals`` and above ``floor`` (for unit vectors:
    cosine, by default > 0), ties by item id.

    ``queries (qid, indices, weights)`` and ``items (iid, indices, weights)``
    have distinct ids.  ``seen (qid, iid)`` pairs never count."""

    def begin(query_block: Block, shown: list[np.ndarray]) -> Callable:
        best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        # what a product must reach to be among a query's best
        bounds = np.full(len(query_block.ids), -np.inf if floor is None else floor)
        shown_by = query_block.places(shown[0])

        def score(item_block: Block | None) -> tuple | None:
            nonlocal best
            if item_block is None:
                return query_block.ids[best[0]], *best[1:]
            hidden = np.array([shown_by, item_block.places(shown[1])])
            if exclude_self:
                hidden = np.hstack([hidden, [np.arange(len(query_block.ids)), item_block.places(query_block.ids)]])
            hidden = hidden[:, (hidden >= 0).all(axis=0)]
            sieve, found = Sieve(query_block, item_block, dim, decimals), [best]
            if floor is None or floor < 0:
                found.append(_lowest_ids(query_block, item_block, hidden, k))
            for first_q, q in query_block.tiles(TILE_QUERIES, np.float64):
                norms, single = query_block.norms[first_q:first_q + len(q)], q.astype(np.float32)
                hidden_q, hidden_i = hidden[:, (hidden[0] >= first_q) & (hidden[0] < first_q + len(q))]
                least = bounds[first_q:first_q + len(q)].copy()
                above = sieve.above(np.full(len(q), -np.inf if floor is None else floor), norms)
                near = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
                for first_i, i in item_block.tiles(TILE_ITEMS):
                    # items come by falling length, which bounds their products with each query
                    live = np.flatnonzero((norms > 0) & (norms * item_block.norms[first_i] * (1 + 1e-9) >= least - 1e-6))
                    if not len(live):
                        break
                    scores = (single if len(live) == len(q) else single[live]) @ i.T
                    place = np.full(len(q), -1)
                    place[live] = np.arange(len(live))
                    here = (hidden_i >= first_i) & (hidden_i < first_i + len(i)) & (place[hidden_q - first_q] >= 0)
                    scores[place[hidden_q[here] - first_q], hidden_i[here] - first_i] = -np.inf
                    if not first_i and len(i) > k and not len(best[0]):
                        kth = np.partition(scores, -k, axis=1)[:, -k].astype(float)
                        least[live] = np.maximum(least[live], sieve.lowest(kth, norms[live], rounded=False))
                    wanted = np.maximum(sieve.lowest(least[live], norms[live]), above[live])
                    wanted = np.maximum(wanted, np.finfo(np.float32).min).astype(np.float32)
                    rows, columns = np.divmod(np.flatnonzero(scores >= np.nextafter(wanted, np.float32(-np.inf))[:, None]), len(i))
                    if not len(rows):
                        continue
                    near = [*map(np.concatenate, zip(near, (live[rows], columns + first_i, scores[rows, columns])))]
                    order = np.lexsort((-near[2], near[0]))
                    near = [column[order] for column in near]
                    full = np.flatnonzero(np.bincount(near[0], minlength=len(q)) >= k)
                    kth = near[2][np.searchsorted(near[0], full) + k - 1]
                    least[full] = np.maximum(least[full], sieve.lowest(kth, norms[full], rounded=False))
                    kept = near[2] >= sieve.lowest(least, norms)[near[0]]
                    near = [column[kept] for column in near]
                exact = item_block.products(q, *near[:2])
                exact = exact if decimals is None else np.round(exact, decimals)
                kept = slice(None) if floor is None else exact > floor
                found.append((near[0][kept] + first_q, item_block.ids[near[1]][kept], exact[kept]))
            best = _cut(*map(np.concatenate, zip(*found)), k)
            counts = np.bincount(best[0], minlength=len(bounds))
            full = np.flatnonzero(counts == k)
            bounds[full] = best[2][np.cumsum(counts)[full] - 1]
            return None

        return score

    seen = seen and seen.select("qid", "iid").dropna()
    scored = _in_tiles(tile_rows(queries, items, dim, block_rows, seen), begin, dim, by_length=True)
    w = Window.partitionBy("qid").orderBy(F.desc("score"), "iid")
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def content_similarity(unit_vectors: DataFrame, k: int = 10, block_rows: int | None = None,
                       query_ids: DataFrame | None = None) -> DataFrame:
    """``(news_id, other_id, score, rank)``: each article's ``k`` most similar
    other articles; ``unit_vectors`` is ``(news_id, indices, weights)`` with
    zero vectors removed and unit length.  ``query_ids`` (a ``news_id``
    column) limits the articles asked about, which bounds the cost."""
    queries = unit_vectors
    if query_ids is not None:
        queries = queries.join(query_ids.select("news_id").distinct(), "news_id", "left_semi")
    queries = queries.select(F.col("news_id").alias("qid"), "indices", "weights")
    items = unit_vectors.select(F.col("news_id").alias("iid"), "indices", "weights")
    return top_k(queries, items, k, block_rows=block_rows).select(
        F.col("qid").alias("news_id"), F.col("iid").alias("other_id"), "score", F.col("rank").cast("int"))


def near_duplicate_pairs(unit_vectors: DataFrame, min_score: float = 0.9, block_rows: int | None = None) -> DataFrame:
    """``(news_id, other_id, score)`` for every pair with rounded cosine >= ``min_score``."""

    def begin(query_block: Block, _) -> Callable:
        def score(item_block: Block | None) -> tuple | None:
            if item_block is None:
                return None
            found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            sieve, same = Sieve(query_block, item_block, NUM_FEATURES, 6), query_block.ids[0] == item_block.ids[0]
            for first_q, q in query_block.tiles(TILE_QUERIES, np.float64):
                single, q_ids = q.astype(np.float32), query_block.ids[first_q:first_q + len(q)]
                for first_i, i in item_block.tiles(TILE_ITEMS):
                    i_ids = item_block.ids[first_i:first_i + len(i)]
                    if same and q_ids[0] >= i_ids[-1]:
                        continue
                    rows, columns = np.divmod(np.flatnonzero(single @ i.T >= sieve.lowest(min_score, 1.0)), len(i))
                    if same:
                        ordered = q_ids[rows] < i_ids[columns]
                        rows, columns = rows[ordered], columns[ordered]
                    scores = np.round(item_block.products(q, rows, columns + first_i), 6)
                    kept = scores >= min_score
                    found.append((q_ids[rows][kept], i_ids[columns][kept], scores[kept]))
            return tuple(map(np.concatenate, zip(*found)))

        return score

    sides = (unit_vectors.select(F.col("news_id").alias(name), "indices", "weights") for name in ("qid", "iid"))
    # both sides have the same blocks, so each two of them need to meet only once
    blocks = tile_rows(*sides, NUM_FEATURES, block_rows).filter(F.col("block") <= F.col("item_block"))
    pairs = _in_tiles(blocks, begin, NUM_FEATURES)
    return pairs.select(F.least("qid", "iid").alias("news_id"), F.greatest("qid", "iid").alias("other_id"), "score")


def _centres(sample: np.ndarray, count: int, steps: int = 5) -> np.ndarray:
    """``count`` unit vectors around which the sample's vectors gather (spherical k-means)."""
    centres = sample[:count]
    for _ in range(steps):
        sums = np.zeros_like(centres)
        np.add.at(sums, (sample @ centres.T).argmax(axis=1), sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def _kept(table: DataFrame) -> DataFrame:
    path = new_run_dir(table.sparkSession, "similar_articles")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _in_blocks(items: DataFrame, sample: np.ndarray, clusters: int, blocks: int, dim: int) -> DataFrame:
    """``items`` with the ``block`` of each: its cluster, cut where it is large
    into articles that resemble the average article more or less."""
    centres, average = _centres(sample, clusters), sample.mean(axis=0)

    @F.pandas_udf("double")
    def place(indices: pd.Series, weights: pd.Series) -> pd.Series:
        rows = _densify(indices, weights, dim)
        return pd.Series((rows @ centres.T).argmax(axis=1) + 1 - np.clip(rows @ average, 1e-6, 1))

    placed = _kept(items.withColumn("place", place("indices", "weights")))
    bounds = np.arange(clusters, dtype=float)
    if blocks > 1:
        shares = F.array(*(F.lit(b / blocks) for b in range(1, blocks)))
        bounds = np.union1d(bounds, placed.agg(F.percentile_approx("place", shares, max(10_000, 10 * blocks))).first()[0])

    @F.pandas_udf("int")
    def block(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, places, "right") - 1)

    return placed.withColumn("block", block("place")).drop("place")


def _block_means(items: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all blocks and the mean vector of each."""
    sizes = items.groupBy("block").agg(F.count(F.lit(1)).alias("rows")).toPandas().sort_values("block")
    sums = (items.select("block", F.explode(F.arrays_zip("indices", "weights")).alias("w"))
            .groupBy("block", "w.indices").agg(F.sum("w.weights").alias("weight")).toPandas())
    numbers = sizes["block"].to_numpy()
    means = np.zeros((len(numbers), dim))
    means[np.searchsorted(numbers, sums["block"]), sums["indices"]] = sums["weight"]
    return numbers, means / sizes["rows"].to_numpy()[:, None]


def _regions(chosen: np.ndarray) -> np.ndarray:
    """The blocks in regions of at most ``REGION_BLOCKS`` (a row of their places
    each, filled up with -1) that are mostly searched together.  ``chosen`` has a
    row for each query of a sample and a column for each block.

    Blocks are halved again and again along the first principal component."""
    found, open_sets = [], [np.arange(chosen.shape[1])]
    while open_sets:
        blocks = open_sets.pop()
        if len(blocks) <= REGION_BLOCKS:
            found.append(np.pad(blocks, (0, REGION_BLOCKS - len(blocks)), constant_values=-1))
            continue
        columns = chosen[:, blocks].astype(np.float32)
        columns -= columns.mean(axis=1, keepdims=True)
        place = np.linspace(-1, 1, len(blocks), dtype=np.float32)
        for _ in range(20):
            place = columns.T @ (columns @ place)
            place /= max(np.linalg.norm(place), 1e-30)
        order = np.argsort(place, kind="stable")
        # whole regions on the one side, so that few stay partly empty
        half = math.ceil(len(blocks) / REGION_BLOCKS) // 2 * REGION_BLOCKS
        open_sets += [blocks[order[:half]], blocks[order[half:]]]
    return np.array(found)


def _region_scorer(k: int, dim: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Each query's ``k`` best items in the blocks of a region that it searches, itself left out."""

    def score(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for slot, block in items.groupby("slot"):
            i_ids, i = block["iid"].to_numpy(np.int64), _densify(block["item_indices"], block["item_weights"], dim)
            searching = queries[(queries["slots"].to_numpy() >> slot) & 1 == 1]
            for first in range(0, len(searching), TILE_QUERIES):
                part = searching.iloc[first:first + TILE_QUERIES]
                q_ids = part["qid"].to_numpy(np.int64)
                scores = _scores(_densify(part["indices"], part["weights"], dim), i, 6)
                scores[(scores <= 0) | (q_ids[:, None] == i_ids[None, :])] = -np.inf
                rows, ids, best = _best(scores, i_ids, k)
                found.append((q_ids[rows], ids, best))
        return pd.DataFrame(dict(zip(("qid", "iid", "score"), _cut(*map(np.concatenate, zip(*found)), k))))

    return score


def approx_top_k(unit_vectors: DataFrame, k: int = 10, near: int = 24, block_rows: int = 1024,
                 dim: int = NUM_FEATURES) -> DataFrame:
    """``(news_id, other_id, score, rank)``: each article's ``k`` best others
    in the ``near`` blocks whose articles resemble it most on average.

    Blocks are clusters of at most about ``block_rows`` articles.  Long texts
    resemble nearly every article, so large clusters are cut by likeness to the
    average article: that gathers these common neighbours in few blocks, which
    most articles search.  Of articles with equal vectors only the first ``k + 1``
    can be among anyone's best, so the others are searched for but not searched.

    Blocks that are mostly searched together form a region.  A query is sent once
    to each region with a block that it searches, not once to every block, and the
    queries of a region are spread over tasks that each get its blocks.

    Work grows with ``near x articles x block_rows`` instead of the square of
    the articles.  Every returned score is the exact rounded cosine; only recall
    is approximate."""
    ship_package(unit_vectors.sparkSession)
    base = unit_vectors.select(F.col("news_id").alias("qid"), "indices", "weights")
    count = base.count()
    blocks = max(1, math.ceil(count / block_rows))
    clusters = min(MOST_CLUSTERS, math.ceil(blocks / 4))
    sample = base.orderBy(F.xxhash64("qid"), "qid").limit(SAMPLE_ROWS * clusters).toPandas()
    if sample.empty:
        return base.sparkSession.createDataFrame([], "news_id long, other_id long, score double, rank int")
    equal = Window.partitionBy("indices", "weights").orderBy("qid")
    items = base.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= k + 1).drop("copy")
    sample = _densify(sample["indices"], sample["weights"], dim)
    items = _in_blocks(items, sample, clusters, blocks, dim)
    numbers, means = _block_means(items, dim)

    def nearest(vectors: np.ndarray) -> np.ndarray:
        """Which blocks each vector searches."""
        chosen = np.zeros((len(vectors), len(numbers)), bool)
        order = np.argsort(-(vectors @ means.T), axis=1, kind="stable")[:, :near]
        np.put_along_axis(chosen, order, True, axis=1)
        return chosen

    regions = _regions(nearest(sample))

    @F.pandas_udf("array<long>")
    def searched(indices: pd.Series, weights: pd.Series) -> pd.Series:
        """For each region to search its number and, in the lowest bits, its blocks to search."""
        chosen = nearest(_densify(indices, weights, dim))[:, regions] & (regions >= 0)
        slots = chosen @ (1 << np.arange(REGION_BLOCKS))
        return pd.Series([(np.flatnonzero(row) << REGION_BLOCKS) + row[row > 0] for row in slots])

    queries = _kept(base.withColumn("searched", searched("indices", "weights")))
    queries = queries.withColumn("searched", F.explode("searched")).select(
        "qid", "indices", "weights", F.shiftright("searched", REGION_BLOCKS).cast("int").alias("region"),
        (F.col("searched") % (1 << REGION_BLOCKS)).cast("int").alias("slots"))
    # fewer to a task where large parts would leave tasks idle
    most = min(REGION_QUERIES, max(TILE_QUERIES, count // (2 * base.sparkSession.sparkContext.defaultParallelism)))
    parts = F.broadcast(queries.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("parts")))
    queries = queries.join(parts, "region").withColumn("part", F.pmod(F.xxhash64("qid"), "parts").cast("int"))
    region, slot = np.nonzero(regions >= 0)
    places = base.sparkSession.createDataFrame(pa.table(
        {"block": numbers[regions[region, slot]].astype(np.int32), "region": region.astype(np.int32), "slot": slot.astype(np.int32)}))
    items = items.join(F.broadcast(places), "block").join(parts, "region").select(
        "region", "slot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("qid").alias("iid"),
        F.col("indices").alias("item_indices"), F.col("weights").alias("item_weights"))
    scored = (
        queries.drop("parts").groupBy("region", "part").cogroup(items.groupBy("region", "part"))
        .applyInPandas(_region_scorer(k, dim), schema=_SCORED)
    )
    w = Window.partitionBy("qid").orderBy(F.desc("score"), "iid")
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        F.col("qid").alias("news_id"), F.col("iid").alias("other_id"), "score", F.col("rank").cast("int")
    )
