"""Text features of the content recommender: tokens, hashed term counts and
TF-IDF weights, all with MLlib's JVM transformers.

Tokens are the lower-cased text split at every single ASCII white-space
character; 1,000 MurmurHash3 buckets hold the term counts; the IDF weight of
a bucket is ``ln((N + 1) / (df + 1))`` over all articles.  Fitting the IDF is
one tree aggregate of 1,000 document frequencies, however many articles
there are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Tokenizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_FEATURES = 1000


def _text(news: DataFrame) -> DataFrame:
    return news.select("news_id", F.coalesce(F.col("content"), F.lit("")).alias("text"))


def _stages(num_features: int) -> list:
    return [
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf"),
    ]


def tokenize(news: DataFrame) -> DataFrame:
    """``(news_id, words)``; NULL text reads as ''."""
    return Tokenizer(inputCol="text", outputCol="words").transform(_text(news)).select("news_id", "words")


def hashing_tf(news: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``(news_id, indices, counts)``: occupied buckets ascending and their counts."""
    stages = _stages(num_features)[:2]
    tf = Pipeline(stages=stages).fit(_text(news)).transform(_text(news))
    return tf.select("news_id", *_sparse_arrays("tf", "counts"))


def fit_tfidf(news: DataFrame, num_features: int = NUM_FEATURES) -> PipelineModel:
    """Tokenizer, hashing and the IDF fitted on every article (NULL text
    included, as an empty document).  Without articles the model is that of
    one empty document, which has nothing to be applied to."""
    texts = _text(news)
    if texts.isEmpty():
        texts = news.sparkSession.createDataFrame([(0, "")], texts.schema)
    return Pipeline(stages=_stages(num_features)).fit(texts)


def _sparse_arrays(vector_col: str, values_name: str) -> list:
    unwrapped = F.unwrap_udt(F.col(vector_col))
    return [
        unwrapped["indices"].alias("indices"),
        unwrapped["values"].alias(values_name),
    ]


def tfidf_features(news: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """``(news_id, indices, weights)``: TF-IDF weights at each occupied bucket,
    zero weights kept, no normalisation."""
    model = model or fit_tfidf(news)
    return model.transform(_text(news)).select("news_id", *_sparse_arrays("tfidf", "weights"))


def tfidf_table(news: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """``(news_id, indices, weights, tfidf)``: the arrays plus the MLlib
    vector, for jobs that aggregate vectors in the JVM."""
    model = model or fit_tfidf(news)
    return model.transform(_text(news)).select("news_id", *_sparse_arrays("tfidf", "weights"), "tfidf")


def tfidf_vectors(news: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """``(news_id, tfidf)`` with MLlib sparse vectors."""
    model = model or fit_tfidf(news)
    return model.transform(_text(news)).select("news_id", "tfidf")


def dense_tfidf(news: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """``(news_id, features)``: the full dense vector as 1,000 doubles."""
    return tfidf_vectors(news, model).select("news_id", vector_to_array("tfidf").alias("features"))


def vector_values(df: DataFrame, vector_col: str, dense: bool = False,
                  out_col: str = "feature_values") -> DataFrame:
    """Adds a vector column's stored values as an array (sparse indices are
    dropped; NULL gives []), or with ``dense`` every entry of the vector."""
    if dense:
        values = F.when(F.col(vector_col).isNotNull(), vector_to_array(vector_col))
    else:
        values = F.unwrap_udt(F.col(vector_col))["values"]
    return df.withColumn(out_col, F.coalesce(values, F.array().cast("array<double>")))


def arrays_to_vectors(df: DataFrame, array_col: str, out_col: str = "feature_vector") -> DataFrame:
    """Adds a dense MLlib vector made from an array-of-doubles column."""
    return df.withColumn(out_col, array_to_vector(F.col(array_col)))


def assemble_features(df: DataFrame, cols: list[str], sizes: list[int],
                      out_col: str = "assembled") -> DataFrame:
    """Concatenates vector columns into one.  Declaring each column's size
    lets the assembler run on an empty frame and on streams, where sizes
    cannot be read from the first row."""
    for col, size in zip(cols, sizes):
        df = VectorSizeHint(inputCol=col, size=size, handleInvalid="error").transform(df)
    return VectorAssembler(inputCols=list(cols), outputCol=out_col).transform(df)


def tfidf_value_arrays(features: DataFrame) -> DataFrame:
    """``(news_id, feature_values)``: stored weights only, bucket numbers dropped."""
    return features.select("news_id", F.coalesce("weights", F.array().cast("array<double>")).alias("feature_values"))


def idf_bucket_weights(news: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``(bucket, doc_freq, idf)`` for every bucket, used or not.

    Document frequencies come from exploding each article's occupied buckets
    (at most ``num_features`` per article) and counting; the 1,000-row bucket
    range is joined on the right so unused buckets appear with 0."""
    tf = hashing_tf(news, num_features)
    n_docs = news.select(F.count(F.lit(1))).scalar()
    df = tf.select(F.explode("indices").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    buckets = news.sparkSession.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(df, "bucket", "left").select(
        "bucket",
        F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq"),
        F.log((n_docs + 1) / (F.coalesce("doc_freq", F.lit(0)) + 1)).alias("idf"),
    )


def normalized(features: DataFrame) -> DataFrame:
    """Keeps articles with a non-zero vector and scales weights to unit length.

    The length is bound as a variable: as a column of its own, Spark would put
    its formula in place of the name and compute it again for every weight."""
    norm = F.sqrt(F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + x * x))
    unit = F.transform(F.array(norm), lambda n: F.transform("weights", lambda x: x / n))[0]
    return features.filter(norm > 0).withColumn("weights", unit)


def token_document_frequency(news: DataFrame) -> DataFrame:
    """``(token, docs, occurrences)`` over all articles, empty token left out.

    Each article lists its tokens and, apart from them, its distinct tokens, so
    one aggregate by token gives both counts.  It sums on the map side: a task
    sends one row for each token it has seen."""
    def listed(words, first):
        return F.transform(words, lambda w: F.struct(w.alias("token"), F.lit(first).alias("first")))

    tokens = tokenize(news).select(F.explode(F.concat(
        listed(F.col("words"), 0), listed(F.array_distinct("words"), 1))).alias("found")).select("found.*")
    return tokens.filter(F.col("token") != "").groupBy("token").agg(
        F.sum("first").cast("bigint").alias("docs"), F.count_if(F.col("first") == 0).alias("occurrences")
    )


def category_top_terms(news: DataFrame, n: int = 20) -> DataFrame:
    """``(category, rank, token, docs)``: the ``n`` tokens in most articles of
    each category, ties by token; cut per category by a group-limited window."""
    labelled = news.filter(F.col("category").isNotNull()).select(
        "category", F.coalesce("content", F.lit("")).alias("text"))
    per_doc = (
        Tokenizer(inputCol="text", outputCol="words").transform(labelled)
        .select("category", F.explode(F.array_distinct("words")).alias("token"))
        .filter(F.col("token") != "")
    )
    docs = per_doc.groupBy("category", "token").agg(F.count(F.lit(1)).alias("docs"))
    w = Window.partitionBy("category").orderBy(F.desc("docs"), "token")
    return (
        docs.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("category", "rank", "token", "docs")
    )
