"""Operators that compare or arrange many documents, against brute force."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from feedrank.llm import near_duplicates as nd
from feedrank.llm.decontaminate import _rare_seeds, alignment_scores, benchmark_copies, without_benchmark_copies
from feedrank.llm.mixing import Mix, QuotaTree, targets
from feedrank.llm.token_store import PerfectHash, TokenShard, read_documents, shards, write_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, component string, shard string"


def _texts(count: int, words: int, seed: int = 0) -> list[str]:
    rng = np.random.default_rng(seed)
    names = ["".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(3000)]
    return [" ".join(rng.choice(names, words)) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with edited and exact copies, repeated rows, nulls and
    columns named like those that operators use."""
    texts = _texts(60, 120)
    texts += [t + " end" for t in texts[:20]] + texts[:10] + [None, "", "One two", " \t", "ONE\ttwo"]
    rows = [(k, t, "aa", None if k % 7 == 0 else f"s{k % 3}", 0, "c", "s") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "no id here at all", None, None, 0, "c", "s")], SCHEMA).cache()


def _print(text: str | None) -> int:
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: list[int]) -> list[int]:
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_close_fingerprints_share_a_key():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = prints.copy()
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, 3000, dtype=np.uint64)
    held = [set() for _ in prints]
    for key, row in zip(*nd.link_keys(prints)):
        held[row].add(key)
    met = {row for key, row in zip(*nd.link_keys(near)) if key in held[row]}
    assert len(met) == 3000


@pytest.mark.parametrize("group_rows", [50_000, 30])
def test_groups_equal_brute_force(spark, docs, monkeypatch, group_rows):
    """Also with so small a limit that the groups of a key are split."""
    monkeypatch.setattr(nd, "GROUP_ROWS", group_rows)
    extra = [(1000 + k, f"same words here {k % 9} {k}", None, None, 0, None, None) for k in range(60)]
    both = docs.union(spark.createDataFrame(extra, SCHEMA))
    rows = both.select("doc_id", "text").collect()
    prints = [_print(r.text) for r in rows]
    group = _components(prints)
    least = {}
    for row, g in zip(rows, group):
        if row.doc_id is not None:
            least[g] = min(least.get(g, row.doc_id), row.doc_id)
    want = sorted((str(r.doc_id), p, str(least.get(g))) for r, p, g in zip(rows, prints, group))
    got = nd.near_duplicate_groups(both).collect()
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), str(r.component_id)) for r in got) == want
    kept = nd.keep_one_of_each(both)
    assert kept.columns == both.columns and kept.count() == len(set(group))


def test_benchmark_copies(spark, docs):
    items = _texts(6, 40, seed=9)
    words = items[1].split()
    edited = " ".join(w if k % 8 else "changed" for k, w in enumerate(words))
    added = [(500, f"before {items[0].upper()} after"), (501, edited), (502, " ".join(words[:12])), (503, items[4])]
    both = docs.union(spark.createDataFrame([(i, t, None, None, 0, None, None) for i, t in added], SCHEMA))
    bench = spark.createDataFrame([*enumerate(items), (6, items[4]), (7, None), (8, "")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_copies(both, bench).collect()}
    assert found == {(500, 0), (501, 1), (503, 4), (503, 6)}
    clean = without_benchmark_copies(both, bench)
    assert clean.columns == both.columns and clean.count() == both.count() - 3
    assert benchmark_copies(both, bench.limit(0)).count() == benchmark_copies(both.limit(0), bench).count() == 0


def test_short_edited_and_unspaced_items(spark):
    """Made-up questions: short ones inside longer texts, Chinese ones inside a
    sentence, and copies in which a fifth of 15 words is changed."""
    items = _texts(200, 15, seed=21)
    rng, edited = np.random.default_rng(3), []
    for item in items:
        words = item.split()
        for k in rng.choice(15, 3, replace=False):
            words[k] = "changed"
        edited.append(f"so {' '.join(words)} then")
    short = ["capital of France Paris", "中国的首都是什么", "go home"]
    bench = spark.createDataFrame([*enumerate(items + short)], "item_id bigint, text string")
    texts = [*edited, "ask for the Capital of France: Paris, they say", "有人问中国的首都是什么呢", "they go home now", "go home", "the capital of France is far"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_copies(docs, bench).collect()}
    assert {pair for pair in found if pair[0] >= 200} == {(200, 200), (201, 201), (203, 202)}
    assert all(doc == item for doc, item in found if doc < 200) and len(found) - 3 >= 180


def _plain_alignment(text: list[int], item: list[int]) -> float:
    table = np.zeros((len(text) + 1, len(item) + 1), int)
    for k, a in enumerate(text, 1):
        for m, b in enumerate(item, 1):
            table[k, m] = max(0, table[k - 1, m - 1] + (2 if a == b else -1), table[k - 1, m] - 1, table[k, m - 1] - 1)
    return table.max() / (2 * len(item))


def test_alignment_equals_the_plain_table():
    rng = np.random.default_rng(8)
    pairs = [[rng.integers(1, 6, rng.integers(1, 30)).astype(np.uint64) for _ in range(2)] for _ in range(60)]
    scores = alignment_scores(*map(list, zip(*pairs)))
    assert scores == pytest.approx([_plain_alignment(*map(list, pair)) for pair in pairs])


def test_copies_of_items_from_one_template(spark):
    """Of a made-up template with a number in it, a copy with yet another number is found, too."""
    words = _texts(1, 40, seed=12)[0].split()
    items = [" ".join([*words[:20], str(k), *words[20:]]) for k in range(15)]
    bench = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, " ".join(["so", *words[:20], "99", *words[20:]])), (2, " ".join(words[:8]))],
                                 "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_copies(docs, bench).collect()} == {(1, k) for k in range(15)}


def test_a_common_phrase_pairs_nothing(spark):
    """Made-up items that all begin with one phrase: only their own words lead to them."""
    seeds = [(seed, item) for item in range(40) for seed in (0, *range(10 * item + 1, 10 * item + 6))]
    family = [(seed, item) for item in range(40, 80) for seed in (1000, 1001, 1002, 2000 + item)]
    kept = _rare_seeds(spark.createDataFrame(seeds + family, "seed bigint, item bigint"))
    assert {tuple(r) for r in kept.collect()} == {*seeds, *family} - {(0, item) for item in range(40)}
    phrase = "which of the following is"
    items = [f"{phrase} {text}" for text in _texts(60, 20, seed=31)]
    texts = [*(f"so {item} then" for item in items), *(f"{phrase} {text}" for text in _texts(60, 20, seed=32))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    bench = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_copies(docs, bench).collect()} == {(k, k) for k in range(60)}


def test_targets_are_capped_and_reshared():
    found = targets([10, 1000, 990, 0], [5, 2, 1, 5])
    assert found[0] == 30 and found[3] == 0 and sum(found) == pytest.approx(2000)
    quotas = np.array([50, 7, 0, 900])
    tree = QuotaTree(quotas, 13, 1)
    split = np.array([tree.quotas(shard) for shard in range(13)])
    assert (split.sum(axis=0) == quotas).all() and np.ptp(split.sum(axis=1)) <= 4
    dealt = [[tree.shard(source, turn) for turn in range(-1, quotas[source] + 1)] for source in range(4)]
    assert all(own[0] == own[-1] == -1 for own in dealt)
    assert [np.bincount(own[1:-1], minlength=13).tolist() for own in dealt] == split.T.tolist()


def test_mix_reaches_its_targets(spark, docs):
    mix = Mix(docs)
    rows = mix.report().toPandas()
    assert len(rows) == docs.count() and (rows.taken <= 3 * rows["size"]).all()
    for _, own in rows.groupby(["target", "source_size"]):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 3
    again, order = Mix(docs).report().toPandas(), ["doc_id", "size", "taken"]
    pd.testing.assert_frame_equal(*(found[order].sort_values(order, ignore_index=True) for found in (rows, again)))
    mixed = mix.documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0] == rows.taken.sum()
    assert Mix(docs.limit(0)).report().count() == Mix(docs.limit(0)).documents(docs.limit(0)).count() == 0


def test_perfect_hash_has_no_gaps():
    keys = np.arange(0, 30_000, 3)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_token_files_hold_every_document(spark, docs, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    write_tokens(docs, folder, VOCABULARY, 1)
    library, start = Tokenizer.from_file(VOCABULARY), 0
    rows = docs.select("doc_id", "text").orderBy(F.asc_nulls_first("doc_id"), F.xxhash64("text")).collect()
    got = sorted(read_documents(spark, folder).collect(), key=lambda r: r.start)
    for row, found in zip(rows, got, strict=True):
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    stores = [TokenShard(folder, s["name"], s.width) for s in shards(spark, folder).collect()]
    assert sum(len(s.document(3)) for s in stores) == 3 and not any(s.document(77_777) for s in stores)


def test_unlabelled_documents_stay(spark, docs):
    for labelled in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        kept = corpus_pipeline.keep_known_languages(spark, labelled, "")
        assert kept.count() == docs.where("text is not null and trim(text) not in ('', '\t')").count()


def test_texts_in_no_likely_language_go(spark):
    """Made-up languages; the last text takes every language in turn."""
    rng = np.random.default_rng(0)
    parts = {"aa": ["lo", "mi", "ka "], "bb": ["sch", "g ", "ße"], "cc": ["qu", "ix ", "zz"], "dd": ["wyn", "th ", "dd"],
             "ee": ["vo", "vu ", "va"], "ff": ["jej", "jo ", "ja"], "hh": ["ppe", "pu ", "po"]}
    rows = [(k, "".join(rng.choice(parts[lang], 60)), lang) for k, lang in enumerate([*parts] * 40)]
    mixed = "".join(piece for _ in range(30) for own in parts.values() for piece in rng.choice(own, 8))
    table = spark.createDataFrame([*rows, (900, mixed, None), (901, "½ 12", "aa"), (902, None, "aa")], "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()}
    assert kept == {r[0] for r in rows}


def test_pipeline_on_small_tables(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, _texts(1, 40, seed=9)[0])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert 0 < corpus_pipeline.run(spark, str(tmp_path)).count() == kept.count()
