"""Corpus decoding and ingest against plain Python, name folding, and the
error bounds of the approximate reports."""

from __future__ import annotations

import unicodedata

import numpy as np
import pytest

from feedrank.functions.text import WHITE_SPACE
from feedrank.plans import corpus, reports
from feedrank.plans.common import Tables
from feedrank.sources import corpus as corpus_src

from .conftest import data_dir

ENCODINGS = ("utf-8", "gbk", "latin1", "gb18030", "big5")


def py_decode(raw: bytes, encodings=ENCODINGS):
    for name in encodings:
        try:
            text = raw.decode(name)
        except UnicodeDecodeError:
            continue
        return name, text.replace("\r\n", "\n").replace("\r", "\n")
    return None, None


def test_worked_decoding_examples(spark):
    # made-up file bytes for the test
    rows = [("/c/a/1", bytes.fromhex("e696b0e997bb")), ("/c/a/2", bytes.fromhex("d0c2cec5")),
            ("/c/a/3", bytes.fromhex("636166e9")), ("/c/a/4", bytes.fromhex("b773bb44")),
            ("/c/a/5", bytes.fromhex("610d0a620d63")), ("/c/a/6", bytes.fromhex("efbbbf61")),
            ("/c/a/7", b"")]
    files = spark.createDataFrame(rows, "path string, content binary")
    got = {r.path: (r.encoding, r.content) for r in corpus_src.decode_files(files).collect()}
    assert got == {"/c/a/1": ("utf-8", "新闻"), "/c/a/2": ("gbk", "新闻"), "/c/a/3": ("latin1", "café"),
                   "/c/a/4": ("gbk", "穝籇"), "/c/a/5": ("utf-8", "a\nb\nc"), "/c/a/6": ("utf-8", "﻿a"),
                   "/c/a/7": ("utf-8", "")}
    strict = spark.createDataFrame([("/c/a/8", bytes.fromhex("ff"))], "path string, content binary")
    bad = corpus_src.decode_files(strict.withColumn("length", strict.content.cast("string").isNull().cast("long")),
                                  ("utf-8", "gbk")).collect()
    assert bad[0].encoding is None and bad[0].error


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python(spark, folder):
    path = data_dir(folder)
    files = {r.path: bytes(r.content) for r in Tables(spark, path).corpus_files.collect()}
    got = {r.path: (r.encoding, r.content) for r in corpus.corpus_decode(spark, path).collect()}
    assert got == {p: py_decode(b) for p, b in files.items()}
    rejected = {r.path for r in corpus.corpus_quarantine(spark, path).collect()}
    assert rejected == {p for p, b in files.items() if py_decode(b, ("utf-8", "gbk"))[0] is None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encoding_summary_and_ingest(spark, folder):
    path = data_dir(folder)
    t = Tables(spark, path)
    files = t.corpus_files.collect()
    want = {}
    for r in files:
        key = (r.path.rsplit("/", 2)[-2], py_decode(bytes(r.content))[0])
        f, b, e = want.get(key, (0, 0, 0))
        want[key] = (f + 1, b + r.length, e + (r.length == 0))
    got = {(r.folder, r.encoding): (r.files, r.bytes, r.empty_files)
           for r in corpus.corpus_encoding_summary(spark, path).collect()}
    assert got == want
    listed = {r.folder for r in t.corpus_folders.collect() if r.listed}
    start = max([r.news_id for r in t.news.collect()] or [0])
    chosen = sorted(r.path for r in files if r.path.rsplit("/", 2)[-2] in listed)
    ingested = sorted((r.news_id, r.path, r.category) for r in corpus.ingest_corpus(spark, path).collect())
    assert [(i, p) for i, p, _ in ingested] == [(start + n + 1, p) for n, p in enumerate(chosen)]
    for _, p, category in ingested:
        label = p.rsplit("/", 2)[-2]
        assert category == "".join(c for c in label if unicodedata.category(c) != "Nd")


def test_ids_do_not_depend_on_partitioning(spark):
    path = data_dir("sf0.01")
    a = {(r.path, r.news_id) for r in corpus.assign_news_ids(spark, path).collect()}
    files = Tables(spark, path).corpus_files.select("path").repartition(7)
    b = {(r.path, r.news_id) for r in corpus_src.assign_ids(files, "path", start=0).collect()}
    offset = min(i for _, i in a) - 1
    assert {(p, i - offset) for p, i in a} == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ambiguous_usernames_match_python(spark, folder):
    path = data_dir(folder)
    holders, variants = {}, {}
    for r in Tables(spark, path).users.collect():
        if r.username is None:
            continue
        folded = unicodedata.normalize("NFC", r.username.strip(WHITE_SPACE)).casefold()
        variants.setdefault(folded, set()).add(r.username)
        holders[folded] = holders.get(folded, 0) + 1
    want = {(f, len(v), holders[f]) for f, v in variants.items() if len(v) >= 2}
    got = {(r.folded, r.variants, r.holders) for r in reports.ambiguous_usernames(spark, path).collect()}
    assert got == want


def _valid_events(spark, path):
    log = Tables(spark, path).feedback.toPandas().drop_duplicates("event_id")
    ok = log.user_id.notna() & log.news_id.notna() & (log.news_id >= 0) & log.action.isin(["click", "like", "hate"])
    return log[ok]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_readers_within_bounds(spark, folder):
    path = data_dir(folder)
    exact = _valid_events(spark, path).groupby("news_id").user_id.nunique()
    got = {r.news_id: r.readers for r in reports.approx_distinct_readers(spark, path).collect()}
    assert set(got) == set(exact.index)
    err = np.array([abs(got[n] - c) / c for n, c in exact.items()])
    assert err.max() <= 0.15 and np.mean(err <= 0.05) >= 0.95
    assert all(got[n] == c for n, c in exact.items() if c <= 10)


def test_lag_quantiles_within_rank_error(spark):
    path = data_dir("sf0.01")
    ev = _valid_events(spark, path)
    ev = ev[ev.ts.notna()]
    lag = (ev.received_at - ev.ts).dt.total_seconds()
    day = ev.received_at.dt.tz_localize(None).dt.date if ev.received_at.dt.tz else ev.received_at.dt.date
    for r in reports.feedback_lag_quantiles(spark, path).collect():
        lags = np.sort(lag[day == r.day].to_numpy())
        assert r.events == len(lags)
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            lo, hi = np.searchsorted(lags, v - 1e-6), np.searchsorted(lags, v + 1e-6, side="right")
            target = q * len(lags)
            assert lo - 0.01 * len(lags) - 1 <= target <= hi + 0.01 * len(lags) + 1


def test_heavy_hitters_within_bounds(spark):
    path = data_dir("sf0.1")
    clicks = _valid_events(spark, path)
    clicks = clicks[clicks.action == "click"].groupby("news_id").size()
    total = clicks.sum()
    got = {r.news_id: (r.clicks, r.share) for r in reports.approx_heavy_hitter_articles(spark, path).collect()}
    assert {n for n, c in clicks.items() if c >= 0.01 * total} <= set(got)
    assert all(clicks[n] >= 0.005 * total and abs(c - clicks[n]) <= 0.001 * total for n, (c, _) in got.items())


def test_scan_corpus_reads_chosen_folders(spark, tmp_path):
    # a made-up corpus written for the test
    files = {
        "体育12/a.txt": "新闻".encode("utf-8"),
        "体育12/b.txt": "新闻".encode("gbk"),
        "体育12/.hidden.txt": b"x",
        "体育12/empty.txt": b"",
        "World7/c.txt": b"caf\xe9",
        "draft/d.txt": b"skip me",
    }
    for rel, data in files.items():
        path = tmp_path / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    scanned = corpus_src.scan_corpus(spark, str(tmp_path), ["体育12", "World7"])
    decoded = {r.path.rsplit("/", 2)[-2] + "/" + r.path.rsplit("/", 1)[-1]: (r.encoding, r.content)
               for r in corpus_src.decode_files(scanned).collect()}
    assert decoded == {"体育12/a.txt": ("utf-8", "新闻"), "体育12/b.txt": ("gbk", "新闻"),
                       "World7/c.txt": ("latin1", "café")}
    folders = spark.createDataFrame([("体育12", True), ("World7", True), ("draft", False)], "folder string, listed boolean")
    listed = {r.raw_category for r in corpus_src.corpus_listing(
        corpus_src.scan_corpus(spark, str(tmp_path)), folders).collect()}
    assert listed == {"体育12", "World7"}
