"""Token ids of whole documents in binary files, with access by document id.

Documents are written in ascending order of their id, cut into shards:

* ``<shard>.bin`` holds nothing but token ids, little-endian and of the width
  named in the table of shards, each document followed by its end id;
* ``<shard>.npz`` holds where each document starts, and an index over ids: a
  minimal perfect hash function gives every id of the shard a slot of its own,
  where a 32-bit fingerprint (to refuse ids that aren't there) and the
  document's place are stored.  A look-up takes the same time in any shard;
* ``shards`` is a Parquet table with a row for each shard.  It names the files
  that count: those of a lost or repeated task are in no row.

Files are written through Arrow's file systems, so the folder can be in any
store that Arrow and all executors reach.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedrank.llm.buffers import text_slices
from feedrank.llm.tokenizers import share_vocabulary, worker_encoder
from feedrank.session import ship_package

_SHARD = "part int, name string, width int, first_id bigint, last_id bigint, documents bigint, ids bigint"
_READ_IDS = 1 << 21


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """Gives each of ``n`` distinct keys a slot from 0 to ``n`` - 1.

    Level by level, keys that are alone at their place in a bit array of twice
    their number stay there and the others go on; a key's slot is the number
    of bits set before its own.
    """

    sizes: np.ndarray
    bits: np.ndarray
    before: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, parts = [], []
        while len(keys):
            size = 64 * -(-2 * len(keys) // 64)
            place = _mixed(keys, len(sizes)) % np.uint64(size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            keys = keys[~alone[place]]
            sizes.append(size)
            parts.append(np.packbits(alone, bitorder="little"))
        bits = np.concatenate(parts).view("<u8") if parts else np.empty(0, "<u8")
        counts = np.bitwise_count(bits).astype(np.int64)
        return cls(np.array(sizes, np.int64), bits, np.cumsum(counts) - counts)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; some slot or -1 for keys that weren't among those built from."""
        found, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = _mixed(keys[open_], level) % np.uint64(size) + np.uint64(base)
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            held = self.bits[word] >> bit
            hit = (held & np.uint64(1)).astype(bool)
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[open_[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            open_ = open_[~hit]
            base += size
        return found


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1000) >> np.uint64(32)).astype(np.uint32)


def _index(keys: np.ndarray, without_id: int, starts: np.ndarray) -> dict[str, np.ndarray]:
    """``keys``: ids of the shard's documents in order, ``without_id`` of them null at the front."""
    distinct, first, count = np.unique(keys[without_id:], return_index=True, return_counts=True)
    table = PerfectHash.build(distinct)
    slot = table.slots(distinct)
    marks, rows, copies = np.empty(len(slot), np.uint32), np.empty(len(slot), np.int64), np.empty(len(slot), np.int64)
    marks[slot], rows[slot], copies[slot] = _fingerprint(distinct), first + without_id, count
    return {"sizes": table.sizes, "bits": table.bits, "before": table.before, "marks": marks, "rows": rows,
            "copies": copies, "starts": starts, "keys": keys, "without_id": np.array(without_id)}


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> DataFrame:
    """Encodes every whole text and writes the shards below ``folder``, a new
    folder; returns the table of shards.

    Null and empty texts are documents with only their end id.  Documents
    without an id come first.  Rows that repeat an id are all kept, next to
    each other, and found together.  Without documents there are no shards.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name = share_vocabulary(spark, vocabulary)
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    sorted_ = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, lengths, without_id, out = None, [], [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                encoder = worker_encoder(name)
                end = np.array([end_id], encoder.dtype).tobytes()
                store, path = pa.fs.FileSystem.from_uri(folder)
                shard = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
                store.create_dir(path)
                out = store.open_output_stream(f"{path}/{shard}.bin")
            without_id += batch.column(0).null_count
            # a copy, as a view would keep the whole batch with its texts in memory
            keys.append(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).copy())
            for part in text_slices(batch.column(1)):
                for ids in encoder.encode([t or "" for t in part.to_pylist()]):
                    out.write(ids + end)
                    lengths.append(len(ids) // encoder.dtype.itemsize + 1)
        if out is None:
            return
        out.close()
        known, starts = np.concatenate(keys), np.concatenate([[0], np.cumsum(lengths)])
        packed = io.BytesIO()
        np.savez(packed, **_index(known, without_id, starts))
        with store.open_output_stream(f"{path}/{shard}.npz") as file:
            file.write(packed.getbuffer())
        with_id = known[without_id:].tolist() or [None]
        yield pa.RecordBatch.from_pylist([{
            "part": TaskContext.get().partitionId(), "name": shard, "width": encoder.dtype.itemsize,
            "first_id": with_id[0], "last_id": with_id[-1], "documents": len(known), "ids": int(starts[-1])}],
            pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("first_id", pa.int64()),
                       ("last_id", pa.int64()), ("documents", pa.int64()), ("ids", pa.int64())]))

    sorted_.mapInArrow(write, _SHARD).write.parquet(f"{folder}/shards")
    return shards(spark, folder)


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The table of shards, with the number of ids in all earlier ones as ``base``."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    found = spark.read.schema(_SHARD).parquet(f"{folder}/shards")
    return found.withColumn("base", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


class TokenShard:
    """One shard, opened for reading."""

    def __init__(self, folder: str, name: str, width: int):
        self._store, path = pa.fs.FileSystem.from_uri(folder)
        with self._store.open_input_file(f"{path}/{name}.npz") as file:
            self.index = dict(np.load(io.BytesIO(file.read())))
        self._hash = PerfectHash(*(self.index[k] for k in ("sizes", "bits", "before")))
        self._ids, self._type = self._store.open_input_file(f"{path}/{name}.bin"), np.dtype(f"<u{width}")

    def rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first document of every id and the number of documents that have it (0: none)."""
        slot = self._hash.slots(keys)
        if not len(self.index["marks"]):
            return slot, np.zeros(len(keys), np.int64)
        there = (slot >= 0) & (self.index["marks"][slot] == _fingerprint(keys))
        return self.index["rows"][slot], np.where(there, self.index["copies"][slot], 0)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from one position of the shard up to another."""
        width = self._type.itemsize
        return np.frombuffer(self._ids.read_at((last - first) * width, first * width), self._type)

    def document(self, key: int) -> list[np.ndarray]:
        """Ids of all documents with this id, each with its end id."""
        (row,), (copies,) = self.rows(np.array([key]))
        starts = self.index["starts"][row:row + copies + 1]
        return [self.ids(a, b) for a, b in zip(starts, starts[1:])]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of every document, read from the files through the index."""
    ship_package(spark)
    found = shards(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            store = TokenShard(folder, shard["name"], shard["width"])
            keys, starts, without_id = store.index["keys"], store.index["starts"], int(store.index["without_id"])
            rows = np.arange(len(keys))
            first, copies = store.rows(keys[without_id:])
            repeat = rows[without_id:] - np.searchsorted(keys[without_id:], keys[without_id:]) - without_id
            if not (repeat < copies).all():
                raise ValueError(f"the index of shard {shard['name']} lacks some of its documents")
            rows[without_id:] = first + repeat
            at = 0
            while at < len(rows):
                end = max(at + 1, int(np.searchsorted(starts, starts[at] + _READ_IDS, "right")) - 1)
                own, base = rows[at:end], int(starts[at])
                ids = store.ids(base, int(starts[end])).astype("<u4")
                sums = [zlib.crc32(ids[starts[r] - base:starts[r + 1] - base]) for r in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at:end], mask=np.arange(at, end) < without_id), pa.array(starts[own] + shard["base"]),
                     pa.array(starts[own + 1] - starts[own]), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])
                at = end

    parts = found.select("name", "width", "base").repartition(max(1, found.count()))
    return parts.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
