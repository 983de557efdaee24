"""Which tokens of one vocabulary stand for which tokens of another.

Both vocabularies cut the same bytes of a text, each in its own way.  Wherever a
token of both ends, the text can be cut into groups; inside a group every token
is linked to the tokens of the other side that share bytes with it.

Neither vocabulary has a token that goes on over a blank after another visible
character.  Texts are therefore aligned part by part, and each worker keeps the
result of the parts it has seen.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from feedrank.llm.buffers import text_slices
from feedrank.llm.components import stored
from feedrank.llm.piece_encoding import PieceVocabulary
from feedrank.llm.tokenizers import PieceTable, local_vocabulary

KEPT_GROUPS = 100_000
JOINED = 200
#: So many linked pairs of tokens are sent to all tasks (some 30 MB); more are joined by a shuffle.
SENT_PAIRS = 1_000_000
#: Begins with a blank and ends before the next one that follows a visible character.
_PARTS = re.compile(r" +[^ ]+(?:(?<=\s) +[^ ]*)*(?: +\Z)?| +\Z")
ALIGNED = pa.struct({"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups": pa.string(),
                     "links": pa.list_(pa.int64()), "link_counts": pa.list_(pa.int32())})


def common_groups(ends_a: Iterable[int], ends_b: Iterable[int]) -> list[tuple[int, slice, slice]]:
    """The byte positions at which tokens of both sides end, each with the
    slices of both rows of tokens since the one before."""
    at_a = {end: k for k, end in enumerate(ends_a, 1)}
    at_b = {end: k for k, end in enumerate(ends_b, 1)}
    groups, a, b = [], 0, 0
    for end in sorted(at_a.keys() & at_b.keys()):
        groups.append((end, slice(a, at_a[end]), slice(b, at_b[end])))
        a, b = at_a[end], at_b[end]
    return groups


def overlaps(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int]]:
    """Places of all pairs of tokens that share bytes, within one group."""
    a = b = 0
    while a < len(ends_a) and b < len(ends_b):
        yield a, b
        end_a, end_b = ends_a[a], ends_b[b]
        a += end_a <= end_b
        b += end_b <= end_a


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible
    Latin-1 characters for themselves, the others in turn from U+0100 on."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class VocabularyPair:
    """A byte-level vocabulary A and a SentencePiece vocabulary B, which puts a
    blank before a text.  A gets the text with that blank as well."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_str(byte_vocabulary)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_alphabet()
        entries = self._a.get_vocab(with_added_tokens=False).items()
        self._bytes_a = {k: bytes(alphabet.get(c, 0) for c in entry) for entry, k in entries}
        self._bytes_b = PieceVocabulary(piece_model).surface_bytes()
        self._size_a = {k: len(surface) for k, surface in self._bytes_a.items()}
        self._size_b = [len(surface) for surface in self._bytes_b]
        self._group = lru_cache(KEPT_GROUPS)(self._group)
        self._table = PieceTable(self._align)

    def _group(self, a: tuple[int, ...], b: tuple[int, ...]) -> tuple[str, bytes]:
        """A group as text, and its links as packed pairs of ids."""
        ends_a, ends_b = list(accumulate(map(self._size_a.get, a))), list(accumulate(map(self._size_b.__getitem__, b)))
        links = [a[i] << 32 | b[j] for i, j in overlaps(ends_a, ends_b)]
        return f"{','.join(map(str, a))}|{','.join(map(str, b))}", np.array(links, np.int64).tobytes()

    def _align(self, parts: list[str]) -> list[tuple]:
        """Groups and links of every part: numbers of tokens and groups, the
        groups as text, and the links as packed pairs of ids.  An empty tuple
        stands for a part whose bytes one of the vocabularies doesn't keep.
        Many parts are aligned as one text, as both vocabularies cut it there."""
        visible = [p for p in parts if not p[-1].isspace()]
        runs = [visible[k:k + JOINED] for k in range(0, len(visible), JOINED)] + [[p] for p in parts if p[-1].isspace()]
        found = self._align_runs(runs)
        lost = [[part] for run in runs if len(run) > 1 and run[0] not in found for part in run]
        if lost:
            found |= self._align_runs(lost)
        return [found.get(part, ()) for part in parts]

    def _align_runs(self, runs: list[list[str]]) -> dict[str, tuple]:
        """The results of all parts, but for runs whose bytes aren't kept."""
        joined = ["".join(run) for run in runs]
        all_a = [tuple(e.ids) for e in self._a.encode_batch_fast(joined, add_special_tokens=False)]
        all_b = map(tuple, self._b.encode([text[1:] for text in joined], num_threads=1))
        size_a, size_b, found = self._size_a.__getitem__, self._size_b.__getitem__, {}
        for run, text, a, b in zip(runs, joined, all_a, all_b):
            if not b"".join(map(self._bytes_a.__getitem__, a)) == b"".join(map(self._bytes_b.__getitem__, b)) == text.encode():
                continue
            parts = zip(run, accumulate(len(part.encode()) for part in run))
            part, border = next(parts)
            first_a = first_b = 0
            texts, links = [], []
            for end, in_a, in_b in common_groups(accumulate(map(size_a, a)), accumulate(map(size_b, b))):
                group_text, group_links = self._group(a[in_a], b[in_b])
                texts.append(group_text)
                links.append(group_links)
                if end == border:
                    found[part] = in_a.stop - first_a, in_b.stop - first_b, len(texts), ";".join(texts), b"".join(links)
                    part, border = next(parts, ("", 0))
                    first_a, first_b, texts, links = in_a.stop, in_b.stop, [], []
        return found

    def align(self, texts: list[str]) -> list[dict | None]:
        """A row with the fields of ``ALIGNED`` for each text, or None for an
        empty text or one whose bytes aren't kept."""
        rows = []
        for found in self._table.results([_PARTS.findall(" " + text) if text else [] for text in texts]):
            if not found or () in found:
                rows.append(None)
                continue
            n_a, n_b, n_groups, groups, links = zip(*found)
            pairs, counts = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
            rows.append({"n_a": sum(n_a), "n_b": sum(n_b), "n_groups": sum(n_groups), "groups": ";".join(groups),
                         "links": pairs, "link_counts": counts.astype(np.int32)})
        return rows


@lru_cache(maxsize=1)
def worker_pair(byte_name: str, piece_name: str) -> VocabularyPair:
    """This Python worker's vocabularies, from files that all executors have."""
    with open(SparkFiles.get(piece_name), "rb") as file:
        return VocabularyPair(local_vocabulary(byte_name), file.read())


def aligned(byte_name: str, piece_name: str) -> Callable[[Column], Column]:
    """A column function that aligns the tokens of whole texts.  ``groups``
    reads ``a1,a2|b1;a3|b2,b3`` in the order of the text; ``links`` holds each
    linked pair once, A's id in the upper 32 bits, with its number of links."""

    @F.arrow_udf(from_arrow_type(ALIGNED))
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = worker_pair(byte_name, piece_name)
        for batch in batches:
            rows = [row for part in text_slices(batch) for row in pair.align([t or "" for t in part.to_pylist()])]
            yield pa.array(rows, ALIGNED)

    return align


def score_links(texts: DataFrame) -> DataFrame:
    """Adds to aligned texts how usual their links are.  ``texts`` has the
    fields ``links`` and ``link_counts``, which the result replaces by
    ``n_links``, by ``n_best`` (links to the token of A that the token of B has
    most links with, in all texts) and by ``count_sum`` (for every link, how
    many links of all texts join the same two tokens).  Repeated rows count
    each; rows without links, or with nulls there, have zeros."""
    texts = stored(texts.withColumn("text_row", F.monotonically_increasing_id()), "alignment")
    links = texts.select("text_row", F.explode(F.arrays_zip("links", "link_counts")).alias("link")).select(
        "text_row", F.col("link.links").alias("pair"), F.col("link.link_counts").cast("bigint").alias("n"))
    totals = links.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("token", F.col("pair").bitwiseAND(0xFFFFFFFF))
    totals = stored(totals, "alignment")
    highest = totals.groupBy("token").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "token").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    totals = stored(totals, "alignment")
    if totals.count() <= SENT_PAIRS:
        totals = F.broadcast(totals)
    scores = links.join(totals, "pair").groupBy("text_row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    found = texts.drop("links", "link_counts").join(scores, "text_row", "left").drop("text_row")
    return found.fillna(0, ["n_links", "n_best", "count_sum"])
