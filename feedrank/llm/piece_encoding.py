"""Exact encoding and decoding for merge-type SentencePiece vocabularies.

Such a vocabulary encodes a text by merging neighbours, best score first.  The
same tokens come out from left to right: take the longest token that matches,
and go back to a shorter one where the next token can't stand beside it.  Two
tokens can stand side by side if merging their joined text gives just these two.
Any stretch of text has exactly one row of tokens in which all neighbours can
stand side by side, so a position from which the rest can't be encoded never
needs a second try: one bit for each position remembers it, and the time stays
in proportion to the length even without any blank.

No token goes on over a blank that follows another character.  Texts are
therefore cut there, and each worker keeps the tokens of the parts it has seen.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrank.llm.buffers import release_memory, text_slices

BLANK = "▁"
KEPT_PARTS = 300_000
KEPT_PAIRS = 200_000
KEPT_LENGTH = 64
#: Ids decoded at once, but for longer texts; this bounds the temporary arrays.
DECODED_IDS = 1 << 18
NEVER = float("inf")
_PARTS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")

codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceVocabulary:
    """A SentencePiece model of the merge type with byte fallback, which keeps
    all white space and puts one blank before a text."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        rules = sentencepiece_model_pb2.ModelProto.FromString(model)
        trained, normal = rules.trainer_spec, rules.normalizer_spec
        kinds = rules.SentencePiece
        self.ids = {p.piece: k for k, p in enumerate(rules.pieces) if p.type == kinds.NORMAL}
        usual = (trained.model_type == trained.BPE and trained.byte_fallback and normal.add_dummy_prefix
                 and normal.escape_whitespaces and not normal.remove_extra_whitespaces
                 and not normal.precompiled_charsmap and not trained.treat_whitespace_as_suffix
                 and not any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in rules.pieces)
                 and not any(BLANK in piece.lstrip(BLANK) for piece in self.ids))
        if not usual:
            raise ValueError("a merge-type vocabulary with byte fallback, one blank before a text and no other rules is needed")
        self._costs = {piece: -rules.pieces[k].score for piece, k in self.ids.items()}
        self._bytes = {int(p.piece[1:-1], 16): k for k, p in enumerate(rules.pieces) if p.type == kinds.BYTE}
        surfaces = [piece.replace(BLANK, " ").encode() if piece in self.ids else b"" for piece in (p.piece for p in rules.pieces)]
        surfaces[trained.unk_id] = trained.unk_surface.encode()
        for byte, k in self._bytes.items():
            surfaces[k] = bytes([byte])
        #: The bytes that each id stands for, and after them those at the start of a text.
        self.surfaces = pa.array(surfaces + [s.removeprefix(b" ") if p.type == kinds.NORMAL else s
                                              for s, p in zip(surfaces, rules.pieces)], pa.binary())
        self._silent = np.array([p.type == kinds.CONTROL for p in rules.pieces])
        #: Length of the next shorter token that begins like each one.
        self._shorter = {p: next(n for n in range(len(p) - 1, 0, -1) if n == 1 or p[:n] in self.ids)
                         for p in self.ids if len(p) > 1}
        self._matches = ahocorasick.Automaton()
        for piece in self.ids:
            self._matches.add_word(piece, len(piece))
        self._matches.make_automaton()
        self._fit = lru_cache(KEPT_PAIRS)(self._fit)
        self._known = lru_cache(KEPT_PARTS)(self._part_ids)

    def surface_bytes(self) -> list[bytes]:
        """The bytes that each id stands for inside a text."""
        return self.surfaces[:len(self.surfaces) // 2].to_pylist()

    def merged(self, text: str) -> list[str]:
        """The text's tokens, by merging the best pair until none is left."""
        parts, cost = list(text), self._costs.get
        costs = [cost(a + b, NEVER) for a, b in pairwise(parts)]
        while (best := min(costs, default=NEVER)) < NEVER:
            k = costs.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del costs[k]
            if k < len(costs):
                costs[k] = cost(parts[k] + parts[k + 1], NEVER)
            if k:
                costs[k - 1] = cost(parts[k - 1] + parts[k], NEVER)
        return parts

    def _fit(self, left: str, right: str) -> bool:
        return self.merged(left + right) == ([left, right] if left else [right])

    def tokens(self, text: str) -> list[str]:
        """The tokens of a text in which blanks are written as ``BLANK``."""
        longest, fit, shorter, stop = bytearray(b"\1") * len(text), self._fit, self._shorter.get, len(text)
        for end, size in self._matches.iter(text):
            longest[end - size + 1] = size
        longest.append(0)
        failed, any_failed = bytearray(stop // 8 + 1), False
        sizes, at, size, last = bytearray(), 0, longest[0], ""
        while at < stop:
            end = at + size
            token = text[at:end]
            if not (any_failed and failed[end >> 3] >> (end & 7) & 1) and fit(last, token):
                sizes.append(size)
                at, last, size = end, token, longest[end]
                continue
            size = shorter(token, 0)
            if not size:
                any_failed = True
                failed[at >> 3] |= 1 << (at & 7)
                size = sizes.pop()
                at -= size
                last = text[at - sizes[-1]:at] if sizes else ""
        return [text[end - size:end] for size, end in zip(sizes, accumulate(sizes))]

    def _part_ids(self, part: str) -> bytes:
        tokens = self.tokens(part)
        found = list(map(self.ids.get, tokens))
        if None in found:
            found = [k for token, known in zip(tokens, found)
                     for k in ([self._bytes[b] for b in token.encode()] if known is None else [known])]
        return array("i", found).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as 32-bit integers, without begin or end ids."""
        if not text:
            return b""
        parts = _PARTS.findall(BLANK + text.replace(" ", BLANK))
        if max(map(len, parts)) <= KEPT_LENGTH:
            return b"".join(map(self._known, parts))
        return b"".join(self._known(p) if len(p) <= KEPT_LENGTH else self._part_ids(p) for p in parts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of rows of ids, without the blank put before each.  Bytes that
        are no character give U+FFFD each; a null row gives a null."""
        if not len(ids):
            return pa.array([], pa.string())
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
        flat = ids.flatten().to_numpy()
        spoken = ~self._silent[flat]
        ends, flat = np.concatenate([[0], np.cumsum(spoken)])[ends], flat[spoken]
        flat[ends[:-1][np.diff(ends) > 0]] += len(self.surfaces) // 2
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.surfaces.take(pa.array(flat))), b"")
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([t.decode("utf-8", "each_byte") for t in texts.to_pylist()], pa.string())
        return pc.if_else(ids.is_valid(), texts, None)


@lru_cache(maxsize=1)
def worker_vocabulary(name: str) -> PieceVocabulary:
    """This Python worker's vocabulary, from a file that all executors have."""
    with open(SparkFiles.get(name), "rb") as file:
        return PieceVocabulary(file.read())


def piece_ids(vocabulary_name: str) -> Callable[[Column], Column]:
    """A column function that gives the token ids of whole texts with a shared
    vocabulary.  Null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = worker_vocabulary(vocabulary_name)
        for batch in batches:
            rows = [vocabulary.encode(t or "") for part in text_slices(batch) for t in part.to_pylist()]
            ends = np.cumsum([0, *map(len, rows)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return encode


def piece_texts(vocabulary_name: str) -> Callable[[Column], Column]:
    """A column function that turns rows of token ids into texts again."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = worker_vocabulary(vocabulary_name)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch), 0).to_numpy())
            cuts = [0, *np.flatnonzero(np.diff(ends // DECODED_IDS)) + 1, len(batch)]
            yield pa.concat_arrays([vocabulary.decode(batch.slice(a, b - a)) for a, b in pairwise(cuts)])
            release_memory()

    return decode
