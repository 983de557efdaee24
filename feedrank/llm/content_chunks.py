"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last 16 bytes decides where a text is cut, so an
insertion moves only the boundaries next to it.  Chunks are kept near a normal
length: cuts are rare before it and frequent after it.  The fingerprint is the
set of the chunks' digests with their lengths, and the share of a text's bytes
whose chunks another text has too tells how much of it the other contains.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrank.llm.buffers import flat_bytes, text_slices

LEAST, NORMAL, MOST = 16, 48, 192
#: Share of places where a text may be cut before and after the normal length: 1 in 2**7 and 1 in 2**4.
RARE_BITS, FREQUENT_BITS = 7, 4

_GEAR = np.random.default_rng(20).integers(0, 1 << 16, 256, dtype=np.uint16)


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the sum of the gear values of the last 16 bytes, each
    shifted by its distance; twice as many bytes are summed in every step."""
    found = _GEAR[data]
    for reach in (1, 2, 4, 8):
        found[reach:] += found[:-reach] << np.uint16(reach)
    return found


def _cuts(start: int, end: int, rare: list[int], frequent: list[int]) -> list[int]:
    cuts = []
    while end - start > LEAST:
        k = bisect_left(rare, start + LEAST)
        cut = rare[k] if k < len(rare) else end
        if cut >= start + NORMAL:
            k = bisect_left(frequent, start + NORMAL)
            cut = min(frequent[k] if k < len(frequent) else end, start + MOST)
        if cut >= end:
            break
        cuts.append(cut)
        start = cut
    return cuts + [end]


def _fingerprints(texts: pa.Array) -> list[str]:
    data, offsets = flat_bytes(texts)
    hashes, raw = _gear_hashes(data), data.tobytes()
    frequent = np.flatnonzero(hashes < 1 << (16 - FREQUENT_BITS))
    rare = frequent[hashes[frequent] < 1 << (16 - RARE_BITS)] + 1
    frequent = frequent + 1
    rare_at, frequent_at = np.searchsorted(rare, offsets), np.searchsorted(frequent, offsets)
    rare, frequent, found = rare.tolist(), frequent.tolist(), []
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        parts = {}
        for cut in _cuts(start, end, rare[rare_at[row]:rare_at[row + 1] + 1],
                         frequent[frequent_at[row]:frequent_at[row + 1] + 1]) if end > start else ():
            parts[xxhash.xxh32_hexdigest(raw[start:cut])] = cut - start
            start = cut
        found.append(" ".join([f"{digest}{length:x}" for digest, length in sorted(parts.items())]))
    return found


def chunk_fingerprint(text: Column) -> Column:
    """Digest (8 hexadecimal digits) and length (the digits after) of every
    distinct chunk, sorted.  Null and empty texts have an empty fingerprint."""

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([f for part in text_slices(texts) for f in _fingerprints(part)], pa.string())

    return fingerprint(text)


def containment(own: Column, other: Column) -> Column:
    """Share of the first fingerprint's text, by length, whose chunks are in
    the second: 1 for equal texts, 0 for texts without a common chunk.  An
    empty text is contained in empty texts only."""

    @F.arrow_udf("double")
    def share(owns: pa.Array, others: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(owns.to_pylist(), others.to_pylist()):
            if a == b:
                found.append(1.0)
                continue
            there, common, total = {part[:8] for part in b.split()}, 0, 0
            for part in a.split():
                length = int(part[8:], 16)
                total += length
                common += length if part[:8] in there else 0
            found.append(common / total if total else 0.0)
        return pa.array(found, pa.float64())

    return share(own, other)
