"""Spelling variants, SentencePiece encoding and the alignment of vocabularies,
against brute force and the tokenizers' own libraries.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedrank.llm import alignment, jobs, piece_encoding, spelling
from feedrank.llm.alignment import VocabularyPair, byte_alphabet
from feedrank.llm.piece_encoding import PieceVocabulary
from feedrank.llm.spelling import spelling_variants

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = st.text(alphabet="aeinorst  .,1{<s>/|▁\n\t\r\0é中文ß🙂", max_size=60)
ODD_TEXTS = [None, "", " ", "  two  blanks  ", "a▁b", "<s> </s> <|endoftext|>", "中文没有空格的句子", "tab\t new\n line ", "e" * 5000,
             "The same words and the other words.", "The same words and the other words.", " " * 50 + "x"]


@pytest.fixture(scope="module")
def pieces():
    with open(PIECES, "rb") as file:
        return PieceVocabulary(file.read()), SentencePieceProcessor(model_file=PIECES)


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_encoding_equals_the_library(pieces, text):
    own, library = pieces
    ids = np.frombuffer(own.encode(text), np.int32)
    assert ids.tolist() == library.encode(text)
    assert own.decode(pa.array([ids.tolist(), None], pa.list_(pa.int32()))).to_pylist() == [library.decode(ids.tolist()), None]


def test_long_texts_without_blanks(pieces):
    own, library = pieces
    text = "".join(np.random.default_rng(3).choice(list("abcdefghijklmnop"), 100_000))
    assert np.frombuffer(own.encode(text), np.int32).tolist() == library.encode(text)


def test_every_piece_alone(pieces):
    """Also those that merging never gives, which the encoder must not use."""
    own, library = pieces
    for piece in list(own.ids)[::7]:
        text = piece.replace("▁", " ")
        assert np.frombuffer(own.encode(text), np.int32).tolist() == library.encode(text)


def _write_texts(spark, folder, texts):
    rows = [(k, t, "aa", "here") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, ids string, found string").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_decoding_in_slices(spark, pieces, monkeypatch):
    """Slices end anywhere between rows, also beside empty rows and nulls."""
    vocabulary, _ = pieces
    monkeypatch.setattr(piece_encoding, "DECODED_IDS", 4)
    monkeypatch.setattr(piece_encoding, "worker_vocabulary", lambda name: vocabulary)
    texts = ["", "one two three", None, "", "a long text " * 9, "x", "y", None]
    rows = [None if t is None else np.frombuffer(vocabulary.encode(t), np.int32).tolist() for t in texts]
    batches = [pa.array(rows, pa.list_(pa.int32())), pa.array([], pa.list_(pa.int32()))]
    found = list(piece_encoding.piece_texts("any").func(iter(batches)))
    assert [part.to_pylist() for part in found] == [texts, []]


def test_encoded_table(spark, pieces, tmp_path):
    library = pieces[1]
    for row in jobs.piece_encoding(spark, _write_texts(spark, tmp_path, ODD_TEXTS)).collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids))]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]


def _spans(surfaces: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([0, *map(len, surfaces)]).tolist()
    return list(zip(ends, ends[1:]))


def _plain_alignment(text: str) -> tuple[list[int], list[int], str, list[tuple[int, int]]]:
    """Tokens, groups and links of a whole text, comparing every token with every other."""
    library, first = SentencePieceProcessor(model_file=PIECES), Tokenizer.from_file(BYTES)
    first.encode_special_tokens = True
    a, b = first.encode(" " + text, add_special_tokens=False).ids, library.encode(text)
    alphabet = byte_alphabet()
    surface_a = [bytes(alphabet[c] for c in first.id_to_token(k)) for k in a]
    surface_b = [bytes([int(p[1:-1], 16)]) if library.is_byte(k) else p.replace("▁", " ").encode()
                 for k, p in zip(b, map(library.id_to_piece, b))]
    if not text or not b"".join(surface_a) == b"".join(surface_b) == f" {text}".encode():
        return [], [], "", []
    at_a, at_b = _spans(surface_a), _spans(surface_b)
    links = [(k, m) for k, (s, e) in zip(a, at_a) for m, (t, f) in zip(b, at_b) if s < f and t < e]
    cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
    groups = [[",".join(str(k) for k, (s, e) in zip(ids, at) if begin <= s and e <= end) for ids, at in ((a, at_a), (b, at_b))]
              for begin, end in zip([0, *cuts], cuts)]
    return a, b, ";".join("|".join(g) for g in groups), links


@pytest.mark.parametrize("sent_pairs", [1_000_000, 0])
def test_alignment_equals_brute_force(spark, monkeypatch, tmp_path, sent_pairs):
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent_pairs)
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 1000]
    plain = [_plain_alignment(t or "") for t in texts]
    counts = Counter(link for *_, links in plain for link in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    found = {r.doc_id: r for r in jobs.vocabulary_alignment(spark, _write_texts(spark, tmp_path, texts)).collect()}
    for k, (a, b, groups, links) in enumerate(plain):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(found[k]) == (k, len(a), len(b), groups.count(";") + bool(groups), len(links),
                                   sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links), digest)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_parts_are_aligned_like_whole_texts(text):
    [found] = _pair().align([text])
    a, b, groups, links = _plain_alignment(text)
    assert (found or {"groups": ""})["groups"] == groups
    assert not found or (found["n_a"], found["n_b"], found["link_counts"].sum()) == (len(a), len(b), len(links))


def _pair(kept: list[VocabularyPair] = []) -> VocabularyPair:
    if not kept:
        with open(BYTES, encoding="utf-8") as first, open(PIECES, "rb") as second:
            kept.append(VocabularyPair(first.read(), second.read()))
    return kept[0]


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return len(longer) == len(shorter) + 1 and any(longer[:k] + longer[k + 1:] == shorter for k in range(len(longer)))


def _plain_variants(texts: list[str | None]) -> dict[str, tuple]:
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(runs).items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("slice_blocks", [4 << 20, 3])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, slice_blocks):
    """Also with filters that need many rounds."""
    monkeypatch.setattr(spelling, "SLICE_BLOCKS", slice_blocks)
    rng = np.random.default_rng(5)
    stems = ["letter", "lettér", "Letters", "better", "bettér", "aaaaa", "aaaaaa", "÷×øþß", "wort", "ÉCOLE", "école", "a" * 300]
    words = [w for s in stems for w in (s, s[1:], s[:-1] + "e", s + "s", s[:2] + s[3:])]
    texts = [None, "", "12 -", *(" ".join(rng.choice(words, 12, p=np.arange(1, 61) / 1830)) + ".x" for _ in range(120))]
    docs = spark.createDataFrame([(k, t, "w", 1) for k, t in enumerate(texts)], "doc_id bigint, text string, word string, n int")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert found == _plain_variants(texts) and len(found) > 20


def test_no_words_at_all(spark):
    assert spelling_variants(spark.createDataFrame([(1, None)], "doc_id bigint, text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([], "text string").where(F.lit(False))).collect() == []
