"""Toxicity scores that don't depend on which group a text mentions.

A logistic model weighs the words of a text and their beginnings, so that a
stem counts with any ending.  Plain training would also blame words for groups
of people that abusive texts often mention.  Therefore every training text
that names a group is paired with a copy in which other groups (or just
"people") take its place, and differences between the two scores are penalised.

Training takes a bounded sample of labelled documents on the driver; scoring
needs a few thousand weights and one pass over whole texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.llm.buffers import Words, flat_bytes, text_slices
from feedrank.llm.sampling import even_sample

#: Words for groups of people that can stand for each other in a sentence; the first is neutral.
IDENTITIES = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "immigrants",
     "refugees", "gays", "lesbians"),
    ("person", "woman", "man", "muslim", "christian", "jew", "hindu", "buddhist", "atheist", "immigrant", "refugee"),
    ("other", "black", "white", "asian", "african", "european", "arab", "latino", "gay", "lesbian", "bisexual",
     "transgender", "straight", "jewish", "disabled", "old", "young"),
)

_GROUP = {word: group for group in IDENTITIES for word in group[1:]}
_IDENTITY = re.compile(rf"\b(?:{'|'.join(_GROUP)})\b", re.IGNORECASE)
_BEGINNINGS = (4, 5, 6, 1 << 30)
_SLOT_BITS = 20


def swap_identities(text: str, rng: np.random.Generator) -> str:
    """The text with every group that it names replaced by another word of the same list."""
    def other(match: re.Match) -> str:
        group = _GROUP[match[0].lower()]
        return group[(group.index(match[0].lower()) + int(rng.integers(1, len(group)))) % len(group)]

    return _IDENTITY.sub(other, text)


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of all words and beginnings of words, and the text of each."""
    words = Words(*flat_bytes(texts))
    found = [words.hashes(words.starts, np.minimum(words.starts + size, words.ends)) for size in _BEGINNINGS]
    return (np.concatenate(found) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64), np.tile(words.owner, len(found))


@dataclass
class ToxicityModel:
    """``place`` gives each hash slot its position among ``weights``, or the last one, which is 0."""

    place: np.ndarray
    weights: np.ndarray
    bias: float

    def presence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of text and weight position, each once."""
        slots, owner = _slots(texts)
        place = self.place[slots].astype(np.int64)
        used = place < len(self.weights) - 1
        pairs = np.unique(owner[used] * len(self.weights) + place[used])
        return pairs // len(self.weights), pairs % len(self.weights)

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, place = self.presence(texts)
        return 1 / (1 + np.exp(-self.bias - np.bincount(text, self.weights[place], len(texts))))


def train(texts: list[str], toxic: list[int], evenness: float = 1.0, features: int = 1024, steps: int = 300,
          seed: int = 11) -> ToxicityModel:
    """``evenness`` is the weight of the penalty on score changes between a
    text and its copy with other groups; 0 switches it off."""
    label, rng = np.array(toxic, np.float32), np.random.default_rng(seed)
    if not label.any():
        return ToxicityModel(np.zeros(1 << _SLOT_BITS, np.int16), np.zeros(1, np.float32), -np.inf)
    found, row = [], 0
    for part in text_slices(pa.array(texts, pa.string())):
        slots, owner = _slots(part)
        found.append(np.unique(slots * len(texts) + owner + row))
        row += len(part)
    pairs = np.concatenate(found)
    slot, kind = pairs // len(texts), label[pairs % len(texts)]
    bad, all_ = np.bincount(slot, kind, 1 << _SLOT_BITS), np.bincount(slot, minlength=1 << _SLOT_BITS)
    contrast = np.abs(bad / label.sum() - (all_ - bad) / max(1, len(label) - label.sum())) * (all_ >= 2)
    chosen = np.argsort(-contrast, kind="stable")[:features]
    place = np.full(1 << _SLOT_BITS, features, np.int16)
    place[chosen] = np.arange(features)
    model = ToxicityModel(place, np.zeros(features + 1, np.float32), 0.0)

    def matrix(rows: list[str]) -> np.ndarray:
        found, row = np.zeros((len(rows), features), np.float32), 0
        for part in text_slices(pa.array(rows, pa.string())):
            text, place = model.presence(part)
            found[text + row, place] = 1
            row += len(part)
        return found

    given, named = matrix(texts), [k for k, t in enumerate(texts) if _IDENTITY.search(t)]
    change = given[named] - matrix([swap_identities(texts[k], rng) for k in named])
    weights, bias = np.zeros(features, np.float32), 0.0
    first, second, balance = np.zeros(features + 1), np.zeros(features + 1), np.where(label > 0, 0.5 / label.mean(), 0.5 / max(1e-9, 1 - label.mean()))
    for step in range(1, steps + 1):
        error = balance * (1 / (1 + np.exp(-(given @ weights + bias))) - label) / len(label)
        slope = given.T @ error + 1e-4 * weights
        if named:
            slope += evenness * change.T @ (change @ weights) / len(named)
        slope = np.append(slope, error.sum())
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights -= move[:-1].astype(np.float32)
        bias -= move[-1]
    return ToxicityModel(place, np.append(weights, np.float32(0)), float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_of_each: int = 3000, most_chars: int = 20_000) -> ToxicityModel:
    """Trains on at most ``most_of_each`` documents of either label, chosen by
    a hash of their id, with at most ``most_chars`` characters each; of rows
    that repeat an id, one counts.  Without toxic examples every score is 0."""
    sample = even_sample(labels.where("toxic in (0, 1)"), "toxic", "doc_id", most_of_each)
    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("doc_id", "toxic")
            .agg(F.min(F.left("text", F.lit(most_chars))).alias("text")).collect())
    rows.sort(key=lambda row: (row.doc_id, row.toxic, row.text))
    return train([row.text for row in rows], [row.toxic for row in rows])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Scores of whole texts from 0 to 1.  Null and empty texts get the score
    of a text without telling words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(part) for part in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)
