"""Token ids and token counts for vocabularies that drop white space.

In such a vocabulary (byte-pair encoding with word-end symbols) no token spans
white space, so a text's tokens are those of its pieces between blanks, one
piece after another.  Pieces repeat, so each worker encodes a piece once and
keeps the result in a table of bounded size.

``TokenEncoder`` gives the ids themselves, from the vocabulary's own library.
``TokenCounter`` only counts.  It merges many words at once: their symbols lie
in one flat array, and in every round each word merges its pair of lowest rank
wherever the pair stands, until no word has a pair left.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.buffers import release_memory, text_slices

KEPT_PIECES = 500_000
KEPT_LENGTH = 64
IDLE_SECONDS = 5.0
GROUPED = 200
_FENCE = "\x01"
_NO_RANK = np.int32(np.iinfo(np.int32).max)


def share_vocabulary(spark: SparkSession, path: str) -> str:
    """Sends the vocabulary file (some megabytes) to all executors and returns
    the name under which ``local_vocabulary`` finds it there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def local_vocabulary(name: str) -> str:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def worker_encoder(name: str) -> TokenEncoder:
    """The encoder of this Python worker, which keeps its known pieces from task to task."""
    return TokenEncoder(local_vocabulary(name))


@lru_cache(maxsize=1)
def worker_counter(name: str) -> TokenCounter:
    return TokenCounter(local_vocabulary(name))


def pieces(text: str) -> list[str]:
    """The text cut at blanks, tabs and line ends.  Rarer white space stays
    inside a piece, where the vocabulary's own rules treat it."""
    for blank in "\n\t\r\v\f":
        text = text.replace(blank, " ")
    return text.split(" ")


def check_vocabulary(tokenizer) -> None:
    """Refuses vocabularies whose tokens can hold white space."""
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("a b", "a", "b", " \n")]
    if ids[0] != ids[1] + ids[2] or ids[3]:
        raise ValueError("the vocabulary keeps white space, so texts can't be encoded piece by piece")


class PieceTable:
    """Results by piece.  Common pieces come early, so a full table stays as it
    is.  Very long pieces aren't kept.  An unused table is emptied, as Spark
    keeps idle workers for later stages, which need the memory."""

    def __init__(self, compute: Callable[[list[str]], list]):
        self._compute, self._known, self._idle = compute, {}, None

    def _empty(self) -> None:
        self._known = {}
        release_memory()

    def results(self, texts: list[list[str]]) -> list[list]:
        """The result of every piece of every text; new ones are computed together."""
        if self._idle:
            self._idle.cancel()
        found = [list(map(self._known.get, text)) for text in texts]
        holes = [row for row, results in enumerate(found) if None in results]
        new = list({piece for row in holes for piece, result in zip(texts[row], found[row]) if result is None})
        if new:
            fresh = dict(zip(new, self._compute(new)))
            for row in holes:
                found[row] = [fresh[p] if r is None else r for p, r in zip(texts[row], found[row])]
            if len(self._known) < KEPT_PIECES:
                self._known.update((p, r) for p, r in fresh.items() if len(p) <= KEPT_LENGTH)
        self._idle = Timer(IDLE_SECONDS, self._empty)
        self._idle.daemon = True
        self._idle.start()
        return found


def _plain(vocabulary: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    check_vocabulary(tokenizer)
    return tokenizer


class TokenEncoder:
    """Token ids of texts as little-endian unsigned integers: of 16 bits if
    the vocabulary has no larger ids, else of 32 bits."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = _plain(vocabulary)
        self.dtype = np.dtype("<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4")
        [self._fence_id] = self._tokenizer.encode(_FENCE, add_special_tokens=False).ids
        self._table = PieceTable(self._encode)

    def _encode(self, new: list[str]) -> list[bytes]:
        """Encodes many pieces as one text, with a control character between
        them whose id then shows where each piece ends."""
        alone = [p for p in new if _FENCE in p]
        joined = [p for p in new if _FENCE not in p] if alone else new
        groups = [joined[k:k + GROUPED] for k in range(0, len(joined), GROUPED)]
        batch = self._tokenizer.encode_batch_fast(
            alone + [f" {_FENCE} ".join([*group, ""]) for group in groups], add_special_tokens=False)
        found = {p: np.array(e.ids, self.dtype).tobytes() for p, e in zip(alone, batch)}
        for group, encoding in zip(groups, batch[len(alone):]):
            ids = np.array(encoding.ids, self.dtype)
            ends = np.flatnonzero(ids == self._fence_id).tolist()
            data, start, width = ids.tobytes(), 0, self.dtype.itemsize
            for piece, end in zip(group, ends, strict=True):
                found[piece] = data[width * start:width * end]
                start = end + 1
        return [found[p] for p in new]

    def encode(self, texts: list[str]) -> list[bytes]:
        return [b"".join(found) for found in self._table.results([pieces(t) for t in texts])]


class Merges:
    """Ranks and results of symbol pairs in an open-addressing table."""

    SLOTS = 18

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        pairs = [(vocabulary[a] << 32 | vocabulary[b]) for a, b in merges]
        self.results = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._keys = np.full(1 << self.SLOTS, -1, np.int64)
        self._ranks = np.full(1 << self.SLOTS, _NO_RANK, np.int32)
        for rank, (key, slot) in enumerate(zip(pairs, self._slots(np.array(pairs, np.int64)).tolist())):
            while self._keys[slot] not in (-1, key):
                slot = (slot + 1) & ((1 << self.SLOTS) - 1)
            if self._keys[slot] == -1:
                self._keys[slot], self._ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.SLOTS)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        slots = self._slots(keys)
        held = self._keys[slots]
        found = np.where(held == keys, self._ranks[slots], _NO_RANK)
        open_ = np.flatnonzero((held != keys) & (held != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.SLOTS) - 1)
            held = self._keys[slots[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self._ranks[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return found

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Symbols left of each word after all merges.  ``symbols`` holds the
        words one after another."""
        left = lengths.copy()
        word = np.repeat(np.arange(len(lengths)), lengths)
        ranks = np.full(len(symbols), _NO_RANK, np.int32)
        stale = np.arange(len(symbols))
        while len(symbols):
            stale = stale[stale < len(symbols) - 1]
            ranks[stale] = np.where(word[stale] == word[stale + 1],
                                    self.ranks(symbols[stale], symbols[stale + 1]), _NO_RANK)
            ranks[-1] = _NO_RANK
            first = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(first, append=len(word))
            lowest = np.minimum.reduceat(ranks, first)
            merging = lowest != _NO_RANK
            left[word[first[~merging]]] = sizes[~merging]
            chosen = (ranks == np.repeat(lowest, sizes)) & (ranks != _NO_RANK)
            at = np.flatnonzero(chosen)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            symbols[at] = self.results[ranks[at]]
            kept = np.repeat(merging, sizes)
            kept[at + 1] = False
            place = np.cumsum(kept) - 1
            symbols, word, ranks = symbols[kept], word[kept], ranks[kept]
            stale = place[at]
            stale = np.unique(np.concatenate([stale, np.maximum(stale - 1, 0)]))
        return left


class TokenCounter:
    """Numbers of tokens, equal to those of the vocabulary's own library."""

    def __init__(self, vocabulary: str):
        rules = json.loads(vocabulary)
        model, self._tokenizer = rules["model"], _plain(vocabulary)
        if model["type"] != "BPE" or model.get("ignore_merges") or not model.get("end_of_word_suffix"):
            raise ValueError("a byte-pair vocabulary with word-end symbols is needed")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._merges = Merges(model["vocab"], merges)
        special = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        letters = {c: i for c, i in model["vocab"].items() if len(c) == 1}
        self._inner, self._last = (np.full(max(map(ord, letters)) + 1, -1, np.int64) for _ in range(2))
        for letter in letters:
            self._inner[ord(letter)] = letters[letter]
            self._last[ord(letter)] = model["vocab"][letter + model["end_of_word_suffix"]]
        self._table = PieceTable(self._count)

    def _count(self, new: list[str]) -> list[int]:
        """Merges the words of all new pieces side by side."""
        normal, split = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        totals, words, owner = np.zeros(len(new), np.int64), [], []
        for row, piece in enumerate(new):
            parts = [piece]
            if self._special and self._special.search(piece):
                parts = self._special.split(piece)
                totals[row] = len(parts) - 1
            for part in parts:
                found = split.pre_tokenize_str(normal.normalize_str(part)) if part else ()
                words += [w for w, _ in found]
                owner += [row] * len(found)
        if words:
            letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            symbols, last = self._inner[letters], np.cumsum(lengths) - 1
            symbols[last] = self._last[letters[last]]
            totals += np.bincount(owner, self._merges.surviving_symbols(symbols, lengths), len(new)).astype(np.int64)
        return totals.tolist()

    def count(self, texts: list[str]) -> list[int]:
        return [sum(found) for found in self._table.results([pieces(t) for t in texts])]


def token_counts(vocabulary_name: str) -> Callable[[Column], Column]:
    """A column function that counts the tokens of whole texts with a shared
    vocabulary.  Special strings inside a text count as their special token;
    none is added.  Null and empty texts have no tokens."""
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = worker_counter(vocabulary_name)
        for batch in batches:
            found: list[int] = []
            for part in text_slices(batch):
                found += counter.count([t or "" for t in part.to_pylist()])
            yield pa.array(found, pa.int64())

    return count
