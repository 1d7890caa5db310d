"""A sentiment classifier trained on labelled articles, for comparison with the keyword lexicon.

The model is naive Bayes over hashed unigrams and bigrams, so it needs no vocabulary and trains in a single
pass. Its probabilities rank articles well but are poorly calibrated, tending towards 0 and 1.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    concat,
    count,
    explode,
    get,
    isnull,
    lit,
    signum,
    when,
)

from tickweave.functions.text import article_text, words
from tickweave.models.training import report_metrics
from tickweave.scratch import materialize

LABELS = ["negative", "neutral", "positive"]
HASH_BUCKETS = 2**16

# Most hash buckets are empty, so additive smoothing uses a small pseudocount.
_SMOOTHING = 0.25


def _with_features(articles: DataFrame) -> DataFrame:
    """Add ``features``, a binary vector of the hashed unigrams and bigrams in the title and description."""
    tokenized = articles.withColumn("words", words(article_text()))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    hashed = hashing_tf.transform(
        with_bigrams.withColumn("terms", concat("words", "pairs"))
    )
    return hashed.select(*articles.columns, "features")


def fit_classifier(labelled_articles: DataFrame, path: str) -> None:
    """Train a classifier that predicts ``label`` from title and description, and save it to a new directory."""
    # Add an empty example per label so that the fit is defined even if some or all labels are missing from the data.
    placeholders = labelled_articles.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(LABELS)).alias("label")
    )
    texts = labelled_articles.select("label", "title", "description").unionByName(
        placeholders, allowMissingColumns=True
    )
    target = (array_position(lit(LABELS), col("label")) - 1).cast("double")
    examples = _with_features(texts).withColumn("target", target)
    NaiveBayes(labelCol="target", smoothing=_SMOOTHING).fit(examples).save(
        f"{path}/model"
    )


def classify(articles: DataFrame, path: str) -> DataFrame:
    """Score articles with a saved model, adding ``predicted_label`` and its probability, ``confidence``."""
    scored = NaiveBayesModel.load(f"{path}/model").transform(_with_features(articles))
    return scored.select(
        *articles.columns,
        get(lit(LABELS), col("prediction").cast("int")).alias("predicted_label"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def train_and_classify_sentiment(
    deduped_news: DataFrame, labels: DataFrame, cutoff: datetime, path: str
) -> DataFrame:
    """Train on the labelled articles published before the cutoff, then classify all articles.

    Reports accuracy on the remaining labelled articles, with the sign of the keyword score as a baseline.
    """
    split = when(isnull("label"), "unlabeled").when(
        col("published_at") < cutoff, "train"
    )
    articles = deduped_news.join(
        labels.where(col("label").isin(LABELS)), "url", "left"
    ).select(
        "url",
        split.otherwise("test").alias("split"),
        "label",
        get(lit(LABELS), signum("sentiment_score").cast("int") + 1).alias(
            "keyword_label"
        ),
        "title",
        "description",
    )
    articles = materialize(articles, "articles")
    fit_classifier(articles.where(col("split") == "train"), path)
    classified = classify(articles, path).drop("title", "description")

    def accuracy(prediction_col: str) -> Column:
        return avg((col(prediction_col) == col("label")).cast("int"))

    metrics = classified.where(col("split") == "test").agg(
        count("*").alias("test_rows"),
        accuracy("predicted_label").alias("accuracy"),
        accuracy("keyword_label").alias("keyword_accuracy"),
    )
    report_metrics(deduped_news.sparkSession, path, **metrics.first().asDict())
    return classified
