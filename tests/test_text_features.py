"""Text features and similarity against brute force in plain Python/NumPy."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from feedrank.operators import features, similarity
from feedrank.plans import recommend
from feedrank.plans.common import Tables

from .conftest import data_dir

_SEPARATOR = re.compile("[ \t\n\x0b\f\r]")


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, as a signed 32-bit integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    k = 0
    tail = data[n:]
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str, n: int = 1000) -> int:
    return murmur3_32(token.encode("utf-8")) % n


def tokens(text_value):
    parts = _SEPARATOR.split((text_value or "").lower())
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and (text_value or "") != "":
        return []
    return parts


def brute_tfidf(rows):
    tf = {}
    for news_id, content_value in rows:
        counts = {}
        for tok in tokens(content_value):
            b = bucket(tok)
            counts[b] = counts.get(b, 0) + 1
        tf[news_id] = counts
    n = len(rows)
    df = {}
    for counts in tf.values():
        for b in counts:
            df[b] = df.get(b, 0) + 1
    return {i: {b: c * math.log((n + 1) / (df[b] + 1)) for b, c in counts.items()} for i, counts in tf.items()}


def test_known_buckets():
    assert bucket("") == 372
    assert bucket("a") == 467
    assert bucket("新闻") == 690


def test_worked_tfidf_example(spark):
    # made-up articles for the test
    news = spark.createDataFrame(
        [(1, "spark spark news"), (2, "spark hello"), (3, "spark world news"), (4, "spark")],
        "news_id long, content string")
    got = {r.news_id: dict(zip(r.indices, r.weights)) for r in features.tfidf_features(news).collect()}
    assert got[1] == pytest.approx({286: 0.0, 433: 0.510826}, abs=1e-6)
    assert got[3] == pytest.approx({286: 0.0, 360: 0.916291, 433: 0.510826}, abs=1e-6)
    assert got[4] == {286: 0.0}
    sims = similarity.content_similarity(features.normalized(features.tfidf_features(news))).collect()
    assert {(r.news_id, r.other_id, r.score) for r in sims} == {(1, 3, 0.486935), (3, 1, 0.486935)}


def test_tokenizer_edge_cases(spark):
    # made-up texts for the test
    rows = [(1, "A  b\tC \n"), (2, " x"), (3, ""), (4, "  "), (5, "新闻 推荐　系统"), (6, None)]
    news = spark.createDataFrame(rows, "news_id long, content string")
    got = {r.news_id: list(r.words) for r in features.tokenize(news).collect()}
    assert got == {1: ["a", "", "b", "c"], 2: ["", "x"], 3: [""], 4: [], 5: ["新闻", "推荐　系统"], 6: [""]}


def _unit_matrix(vectors):
    ids = sorted(i for i, v in vectors.items() if any(w != 0 for w in v.values()))
    mat = np.zeros((len(ids), 1000))
    for row, i in enumerate(ids):
        for b, w in vectors[i].items():
            mat[row, b] = w
    mat /= np.linalg.norm(mat, axis=1, keepdims=True)
    return ids, mat


def brute_top_k(q_ids, q_mat, i_ids, i_mat, k, exclude=None):
    scores = np.round(q_mat @ i_mat.T, 6)
    out = {}
    for r, q in enumerate(q_ids):
        cands = [(-scores[r, c], i_ids[c]) for c in range(len(i_ids))
                 if scores[r, c] > 0 and not (exclude and exclude(q, i_ids[c]))]
        out[q] = [(i, -s) for s, i in sorted(cands)[:k]]
    return out


def test_small_blocks_give_the_same_top_k(spark):
    path = data_dir("sf0.01")
    unit = features.normalized(features.tfidf_features(Tables(spark, path).news))
    whole = {(r.news_id, r.other_id, r.rank) for r in similarity.content_similarity(unit).collect()}
    blocked = {(r.news_id, r.other_id, r.rank)
               for r in similarity.content_similarity(unit, block_rows=37).collect()}
    assert whole == blocked
    pairs = [{tuple(r) for r in similarity.near_duplicate_pairs(unit, 0.5, block_rows=n).collect()} for n in (None, 37)]
    assert pairs[0] == pairs[1] != set()


def test_only_packed_blocks_are_copied(spark):
    """Without packing, each of the vectors would go to every block of the other side."""
    unit = features.normalized(features.tfidf_features(Tables(spark, data_dir("sf0.01")).news))
    sides = [unit.withColumnRenamed("news_id", name) for name in ("qid", "iid")]
    blocks = similarity.block_count(unit.count(), features.NUM_FEATURES, 8, block_rows=37)
    assert blocks > 5
    pairs = similarity.tile_rows(*sides, features.NUM_FEATURES, block_rows=37)
    assert pairs.count() == blocks ** 2 < unit.count() / 2
    assert "Exchange" not in pairs._jdf.queryExecution().toString()


def test_zero_vectors_are_not_compared_with_every_item():
    """All their products are 0, so the lowest ids that aren't hidden are their best."""
    def block(ids, weights):
        kinds = (ids, np.int64), ([1] * len(ids), np.int32), ([0] * len(ids), np.int32), (weights, np.float64)
        return similarity.Block({c: np.array(v, t).tobytes() for c, (v, t) in zip(("ids", "lengths", "indices", "weights"), kinds)}, 1)

    queries, items = block([1, 2, 3], [0.0, 1.0, 0.0]), block(range(10, 1010), np.arange(1000.0))
    hidden = np.array([[2, 1], [0, 1]])  # places of 3 and 10, and of 2 and 11
    rows, ids, scores = similarity._lowest_ids(queries, items, hidden, 2)
    assert (rows.tolist(), ids.tolist(), scores.tolist()) == ([0, 0, 2, 2], [10, 11, 11, 12], [0.0] * 4)


def test_top_k_of_zero_vectors(spark):
    def side(name, rows):
        return spark.createDataFrame([(i, [0], [w]) for i, w in rows], f"{name} long, indices array<int>, weights array<double>")

    seen = spark.createDataFrame([(1, 5), (1, None)], "qid long, iid long")
    top = similarity.top_k(side("qid", [(1, 0.0), (2, 1.0)]), side("iid", [(i, float(i)) for i in range(5, 90)]), 2,
                           exclude_self=False, seen=seen, dim=1, floor=None, decimals=None)
    assert sorted((r.qid, r["rank"], r.iid, r.score) for r in top.collect()) == [(1, 1, 6, 0.0), (1, 2, 7, 0.0), (2, 1, 89, 89.0), (2, 2, 88, 88.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommend_content_matches_brute_force(spark, folder):
    path = data_dir(folder)
    t = Tables(spark, path)
    rows = [(r.news_id, r.content) for r in t.news.collect()]
    vectors = brute_tfidf(rows)
    ids, mat = _unit_matrix(vectors)
    index = {i: n for n, i in enumerate(ids)}
    users = {r.user_id for r in t.users.collect()}
    seen, likes = {}, {}
    for r in t.interactions.collect():
        seen.setdefault(r.user_id, set()).add(r.news_id)
        if r.react == "like" and r.news_id in index and r.user_id in users:
            likes.setdefault(r.user_id, []).append(index[r.news_id])
    q_ids = sorted(likes)
    profiles = np.array([mat[likes[u]].sum(axis=0) for u in q_ids])
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    want = brute_top_k(q_ids, profiles, ids, mat, 10, exclude=lambda u, i: i in seen.get(u, set()))
    want = {u: v for u, v in want.items() if v}
    got = {}
    for r in recommend.recommend_content(spark, path).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.news_id, r.score))
    got = {u: [(i, s) for _, i, s in sorted(v)] for u, v in got.items()}
    assert got.keys() == want.keys()
    for u in want:
        assert [i for i, _ in got[u]] == [i for i, _ in want[u]], u


def test_approx_similar_recall_with_many_blocks(spark):
    unit = features.normalized(features.tfidf_features(Tables(spark, data_dir("sf0.1")).news)).cache()
    exact = {(r.news_id, r.other_id) for r in similarity.content_similarity(unit).collect()}
    for block_rows in (60, 25):
        found = {(r.news_id, r.other_id) for r in similarity.approx_top_k(unit, block_rows=block_rows).collect()}
        assert len(exact & found) >= 0.9 * len(exact), block_rows
    assert similarity.approx_top_k(unit.limit(0)).isEmpty()


def test_blocks_that_are_searched_together_share_a_region():
    """A query is sent once to each region, so its copies follow the regions and not the blocks."""
    rng = np.random.default_rng(3)
    topic_of = rng.permutation(np.repeat(np.arange(10), similarity.REGION_BLOCKS))
    chosen = np.zeros((400, len(topic_of)), bool)
    for row in chosen:
        row[rng.choice(np.flatnonzero(topic_of == rng.integers(10)), 12, replace=False)] = True
    regions = similarity._regions(chosen)
    assert sorted(regions[regions >= 0]) == list(range(len(topic_of)))
    sent = (chosen[:, regions] & (regions >= 0)).any(axis=2).sum()
    assert sent < chosen.sum() / 4


def test_profiles_match_brute_force(spark):
    path = data_dir("odd")
    t = Tables(spark, path)
    vectors = brute_tfidf([(r.news_id, r.content) for r in t.news.collect()])
    users = {r.user_id for r in t.users.collect()}
    sums, liked = {}, {}
    for r in t.interactions.collect():
        vec = vectors.get(r.news_id)
        if r.react != "like" or r.user_id not in users or vec is None:
            continue
        norm = math.sqrt(sum(w * w for w in vec.values()))
        if norm == 0:
            continue
        acc = sums.setdefault(r.user_id, {})
        for b, w in vec.items():
            acc[b] = acc.get(b, 0.0) + w / norm
        liked[r.user_id] = liked.get(r.user_id, 0) + 1
    got = {r.user_id: (r.liked, dict(zip(r.indices, r.weights)))
           for r in recommend.user_content_profiles(spark, path).collect()}
    assert got.keys() == sums.keys()
    for u, acc in sums.items():
        assert got[u][0] == liked[u]
        want = {b: w for b, w in acc.items() if abs(w) > 1e-12}
        assert got[u][1] == pytest.approx(want, rel=1e-9, abs=1e-9)
