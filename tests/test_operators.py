"""Small operators: vector helpers, assembling, flattening nested top-k
lists, subsets of users and queries, and exclusion of seen articles."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from feedrank.operators import cards, features


def test_vector_helpers(spark):
    # made-up vectors for the test
    df = spark.createDataFrame(
        [(1, Vectors.sparse(4, [1, 3], [0.5, 2.0])), (2, Vectors.sparse(4, [], [])), (3, None)],
        T.StructType([T.StructField("id", T.LongType()), T.StructField("v", VectorUDT())]))
    sparse = {r.id: r.feature_values for r in features.vector_values(df, "v").collect()}
    assert sparse == {1: [0.5, 2.0], 2: [], 3: []}
    dense = {r.id: r.feature_values for r in features.vector_values(df, "v", dense=True).collect()}
    assert dense[1] == [0.0, 0.5, 0.0, 2.0] and dense[2] == [0.0] * 4
    arrays = spark.createDataFrame([(1, [1.0, 2.0])], "id long, a array<double>")
    assert features.arrays_to_vectors(arrays, "a").first().feature_vector.toArray().tolist() == [1.0, 2.0]


def test_assemble_features_handles_empty_frames(spark):
    # made-up vectors for the test
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", VectorUDT()),
                           T.StructField("b", VectorUDT())])
    df = spark.createDataFrame([(1, Vectors.dense([1.0, 2.0]), Vectors.dense([3.0]))], schema)
    out = features.assemble_features(df, ["a", "b"], [2, 1]).first().assembled.toArray().tolist()
    assert out == [1.0, 2.0, 3.0]
    assert features.assemble_features(df.limit(0), ["a", "b"], [2, 1]).count() == 0


def test_exclude_seen_drops_every_stored_pair(spark):
    # made-up candidates and state for the test
    cands = spark.createDataFrame([(1, 10), (1, 11), (2, 10)], "user_id long, news_id long")
    state = spark.createDataFrame([(1, 10, "hate"), (2, 10, None)], "user_id long, news_id long, react string")
    assert [tuple(r) for r in cards.exclude_seen(cands, state).collect()] == [(1, 11)]
