"""Language identification with a small bidirectional recurrent network.

A gated recurrent network reads the UTF-8 bytes of a text in both directions
and gives every byte a probability for each language; a document's score is
the mean over its bytes.  The network is trained in NumPy by backpropagation
through time on a bounded sample of labelled documents, then sent to the
executors (a few thousand numbers), which label whole texts.

Long texts are read in segments of 128 bytes, so memory does not depend on the
length of a document, and segments of many documents are computed side by side.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.llm.buffers import flat_bytes, text_slices
from feedrank.llm.sampling import even_sample

UNKNOWN = "und"
SEGMENT = 128
SLICE_BYTES = 1 << 18
RESULT = "lang string, score double"

HALVED_INPUTS = np.array([0.5, 0.5, 1], np.float32).reshape(3, 1, 1)

_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether there is any letter; number signs such as a half aren't letters."""
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Reader:
    """One direction of the network: ``inputs`` holds a row per byte value,
    ``inner`` maps the state to the update gate, reset gate and candidate."""

    inputs: np.ndarray
    inner: np.ndarray

    @property
    def width(self) -> int:
        return self.inner.shape[0]

    def gates(self, codes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.width
        given, held = self.inputs[codes], state @ self.inner
        both = _sigmoid(given[:, :2 * w] + held[:, :2 * w])
        update, reset = both[:, :w], both[:, w:]
        fresh = np.tanh(given[:, 2 * w:] + reset * held[:, 2 * w:])
        return update, reset, fresh, held[:, 2 * w:]

    def stepper(self) -> Callable[[np.ndarray, np.ndarray], None]:
        """The same step for labelling many segments: it moves ``state`` on in
        place.  Weights are laid out by gate, and halved where that spares
        turning a hyperbolic tangent into a sigmoid (s(x) = tanh(x/2)/2 + 1/2)."""
        w = self.width
        given = np.ascontiguousarray(self.inputs.reshape(256, 3, w).transpose(1, 0, 2)) * HALVED_INPUTS
        inner = np.ascontiguousarray(self.inner.reshape(w, 3, w).transpose(1, 0, 2)) * np.float32(0.5)

        def step(codes: np.ndarray, state: np.ndarray) -> None:
            gates, held = np.take(given, codes, axis=1, mode="clip"), np.matmul(state, inner)
            doubled, fresh = gates[:2], held[2]
            doubled += held[:2]
            np.tanh(doubled, out=doubled)
            doubled += 1
            fresh *= doubled[1]
            fresh += gates[2]
            np.tanh(fresh, out=fresh)
            state -= fresh
            state *= doubled[0]
            state *= np.float32(0.5)
            state += fresh

        return step


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Reader
    backward: Reader
    out: np.ndarray
    bias: np.ndarray

    def document_scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probability of every language over the bytes of each document."""
        lengths = np.diff(offsets)
        pieces = -(-lengths // SEGMENT)
        owner = np.repeat(np.arange(len(lengths)), pieces)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = offsets[owner] + within * SEGMENT
        sizes = np.minimum(SEGMENT, offsets[owner + 1] - starts)
        order = np.argsort(-sizes, kind="stable")
        sums = self._segment_sums(data, starts[order], sizes[order])
        totals = np.stack([np.bincount(owner[order], sums[:, k], len(lengths)) for k in range(sums.shape[1])], axis=1)
        return totals / np.maximum(lengths, 1)[:, None]

    def _segment_sums(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Summed byte probabilities per segment; segments come longest first,
        so those still running at a position are always the first ones."""
        width, count = self.forward.width, len(starts)
        sums = np.zeros((count, len(self.bias)), np.float32)
        if not count:
            return sums
        running = np.searchsorted(-sizes, -np.arange(int(sizes[0])), "left")
        codes = [data[starts[:n] + position].astype(np.intp) for position, n in enumerate(running)]
        onward, back, every = self.forward.stepper(), self.backward.stepper(), np.ones((len(self.bias),) * 2, np.float32)
        state, seen = np.zeros((count, width), np.float32), []
        for n, code in zip(running, codes):
            onward(code, state[:n])
            seen.append(state[:n] @ self.out[:width])
        state = np.zeros((count, width), np.float32)
        for n, code in zip(running[::-1], codes[::-1]):
            back(code, state[:n])
            chances = state[:n] @ self.out[width:]
            chances += seen.pop()
            chances += self.bias
            np.exp(chances, out=chances)
            chances /= chances @ every
            sums[:n] += chances
        return sums


def train(texts: list[str], languages: list[str], width: int = 8, length: int = 48, batch: int = 128,
          steps: int = 500, rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Fits the network to random windows of the texts, drawn equally from all
    languages, with every byte labelled by its text's language."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    kinds = len(names)
    corpora = [np.frombuffer(b"\n".join(t.encode() for t, k in zip(texts, languages) if k == name).ljust(length + 1),
                             np.uint8) for name in names]
    weights = [rng.normal(0, s, shape).astype(np.float32) for s, shape in (
        (0.3, (256, 3 * width)), (0.3, (width, 3 * width)), (0.3, (256, 3 * width)), (0.3, (width, 3 * width)),
        (0.3, (2 * width, kinds)), (0.0, (kinds,)))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        label = rng.integers(0, kinds, batch)
        codes = np.stack([corpora[k][at:at + length] for k in label
                          for at in [rng.integers(0, len(corpora[k]) - length)]])
        slopes = _slopes(weights, codes, label)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return LanguageModel(names, Reader(*weights[0:2]), Reader(*weights[2:4]), weights[4], weights[5])


def _slopes(weights: list[np.ndarray], codes: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy over all bytes of a batch of windows."""
    rows, length = codes.shape
    out, bias = weights[4], weights[5]
    width = out.shape[0] // 2
    readers = [Reader(*weights[0:2]), Reader(*weights[2:4])]
    orders = [range(length), range(length - 1, -1, -1)]
    states, traces = np.zeros((length, rows, 2 * width), np.float32), ([], [])
    for side, (reader, order) in enumerate(zip(readers, orders)):
        state = np.zeros((rows, width), np.float32)
        for t in order:
            gates = reader.gates(codes[:, t], state)
            traces[side].append((state, *gates))
            state = gates[2] + gates[0] * (state - gates[2])
            states[t, :, side * width:(side + 1) * width] = state
    scores = states @ out + bias
    chances = np.exp(scores - scores.max(axis=2, keepdims=True))
    error = chances / chances.sum(axis=2, keepdims=True)
    error[:, np.arange(rows), label] -= 1
    error /= rows * length
    found = [None] * 6
    found[4] = states.reshape(-1, 2 * width).T @ error.reshape(-1, len(bias))
    found[5] = error.sum(axis=(0, 1))
    onto = error @ out.T
    for side, (reader, order) in enumerate(zip(readers, orders)):
        inner, later = np.zeros_like(reader.inner), np.zeros((rows, width), np.float32)
        given = np.zeros((length, rows, 3 * width), np.float32)
        for t in reversed(order):
            state, update, reset, fresh, held = traces[side].pop()
            later = later + onto[t, :, side * width:(side + 1) * width]
            pull = later * (1 - update) * (1 - fresh * fresh)
            to_update = later * (state - fresh) * update * (1 - update)
            to_reset = pull * held * reset * (1 - reset)
            inside = np.concatenate([to_update, to_reset, pull * reset], axis=1)
            given[t] = np.concatenate([to_update, to_reset, pull], axis=1)
            inner += state.T @ inside
            later = later * update + inside @ reader.inner.T
        by_byte = np.zeros((256, length * rows), np.float32)
        by_byte[codes.T.reshape(-1), np.arange(length * rows)] = 1
        found[2 * side], found[2 * side + 1] = by_byte @ given.reshape(-1, 3 * width), inner
    return found


def fit_language_model(docs: DataFrame, most_of_each: int = 400, most: int = 4000, most_chars: int = 4000) -> LanguageModel | None:
    """Trains on labelled documents: at most ``most_of_each`` texts of a language
    and ``most`` in all, chosen by a hash of the text, with at most ``most_chars``
    characters each.  None if no document has both a text and a language."""
    labelled = docs.where("text != '' and lang is not null").select(F.left("text", F.lit(most_chars)).alias("text"), "lang")
    rows = even_sample(labelled, "lang", "text", most_of_each).orderBy("turn", "lang").limit(most).collect()
    return train([row.text for row in rows], [row.lang for row in rows]) if rows else None


def language(text: Column, model: LanguageModel | None) -> Column:
    """The likeliest language of every whole text and its probability.  Texts
    that are null or have no letters are ``und`` with probability 0, and so
    are all texts if there is no model."""

    @F.arrow_udf(RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in text_slices(texts, SLICE_BYTES):
            chances = model.document_scores(*flat_bytes(part)) if model else None
            for row, value in enumerate(part.to_pylist()):
                known = model is not None and value is not None and has_letter(value)
                best = int(chances[row].argmax()) if known else 0
                names.append(model.languages[best] if known else UNKNOWN)
                scores.append(min(1.0, float(chances[row, best])) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify(text)
