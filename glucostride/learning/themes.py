"""Identify recurring themes in the text model's replies."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucostride.functions.measures import reported_band
from glucostride.learning.clustering import fit_best_kmeans
from glucostride.operators.parsing import valid_recommendation_messages
from glucostride.workspace import materialize

TERMS_PER_THEME = 6

_WORD_PATTERN = r"\p{L}+"
_N_STARTS = 3


def cluster_reply_themes(
    messages: DataFrame, n_themes: int, n_features: int = 2**15
) -> DataFrame:
    """Cluster replies with k-means on TF-IDF vectors and summarise themes by glucose band and activity.

    Returns one row per `theme`, glucose `band` and `active` flag. `terms` lists the theme's most
    distinctive words. `share` is the theme's proportion of replies for that band and activity, and
    `lift` is `share` divided by the theme's overall proportion. Replies with no tokens are excluded.

    All words except English stop words are used. They are hashed to `n_features` dimensions, so no
    vocabulary needs to fit in memory.
    """
    replies = materialize(_tokenize_replies(messages))
    if replies.isEmpty():
        return _count_replies_by_context(
            replies.withColumn("theme", F.lit(0)), terms=[""], shares=[1.0]
        )
    hashing_tf = HashingTF(inputCol="words", outputCol="counts", numFeatures=n_features)
    tfidf_model = Pipeline(
        stages=[
            hashing_tf,
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
    ).fit(replies)
    vectors = tfidf_model.transform(replies)
    # Spark's block solver fails if there are fewer distinct replies than themes.
    kmeans = KMeans(k=n_themes, predictionCol="theme", tol=0.01, solver="row")
    kmeans_model = fit_best_kmeans(vectors, kmeans, _N_STARTS)
    centroids = np.array(kmeans_model.clusterCenters())
    sizes = np.array(kmeans_model.summary.clusterSizes[: len(centroids)])
    shares = sizes / sizes.sum()
    is_observed = np.array(tfidf_model.stages[1].docFreq) > 0
    top_features = [
        _select_distinctive_features(centroid - shares @ centroids, is_observed)
        for centroid in centroids
    ]
    words = _map_features_to_words(
        replies,
        hashing_tf,
        {feature for features in top_features for feature in features},
    )
    terms = [
        ", ".join(words[feature] for feature in features) for features in top_features
    ]
    return _count_replies_by_context(
        kmeans_model.transform(vectors), terms, shares.tolist()
    )


def _tokenize_replies(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and extract each full reply's distinct words, excluding numbers and stop words."""
    words = F.regexp_extract_all(F.lower("recommendation"), F.lit(_WORD_PATTERN), 0)
    words = F.array_except(
        words, F.lit(StopWordsRemover.loadDefaultStopWords("english"))
    )
    return (
        valid_recommendation_messages(messages)
        .distinct()
        .select("total_steps", "avg_glucose", words.alias("words"))
        .filter(F.size("words") > 0)
    )


def _select_distinctive_features(
    weight_deltas: np.ndarray, is_observed: np.ndarray
) -> list[int]:
    """Return the features whose weight in a theme most exceeds their overall weight.

    With a single theme all deltas are zero, so any observed feature qualifies.
    """
    candidates = np.flatnonzero(
        weight_deltas > 0 if weight_deltas.any() else is_observed
    )
    return candidates[np.argsort(-weight_deltas[candidates], kind="stable")][
        :TERMS_PER_THEME
    ].tolist()


def _map_features_to_words(
    replies: DataFrame, hashing_tf: HashingTF, features: set[int]
) -> dict[int, str]:
    """Map each feature index to the most frequent word that hashes to it."""
    word_counts = (
        replies.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    hashed = hashing_tf.transform(word_counts.withColumn("words", F.array("word")))
    feature = F.unwrap_udt("counts")["indices"][0]
    top_word = F.max(F.struct("count", "word"))["word"]
    return dict(
        hashed.filter(feature.isin(features)).groupBy(feature).agg(top_word).collect()
    )


def _count_replies_by_context(
    replies: DataFrame, terms: list[str], shares: list[float]
) -> DataFrame:
    """Count replies by theme, glucose band and activity, given each theme's terms and overall share."""
    theme = F.col("theme")
    group_stats = replies.groupBy(
        theme,
        F.lit(terms)[theme].alias("terms"),
        reported_band(F.col("avg_glucose")).alias("band"),
        (F.col("total_steps") > 0).alias("active"),
    ).agg(
        F.count("*").alias("n_replies"),
        F.avg("avg_glucose").alias("avg_glucose"),
        F.avg("total_steps").alias("avg_steps"),
    )
    share = F.col("n_replies") / F.sum("n_replies").over(
        Window.partitionBy("band", "active")
    )
    return group_stats.withColumns(
        {"share": share, "lift": share / F.lit(shares)[theme]}
    )
