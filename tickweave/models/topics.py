"""Unsupervised news topic clustering using bisecting k-means with cosine distance (Steinbach et al., 2000).

Terms are hashed, so the model size is independent of the vocabulary size. Each iteration scans every article.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from tickweave.functions.text import article_text, words
from tickweave.functions.times import utc_day
from tickweave.operators.news import filter_published
from tickweave.scratch import materialize

HASH_BUCKETS = 2**16

_LABEL_WORDS, _PASSES_PER_SPLIT = 6, 10
# A term is too common to distinguish topics if its document frequency exceeds both this count and this fraction.
_FEW_ARTICLES, _GREATEST_SHARE = 3, 0.18


def with_terms(articles: DataFrame) -> DataFrame:
    """Add ``terms``, the distinct words in the title and description that contain three consecutive letters."""
    distinct_words = array_distinct(words(article_text()))
    return articles.withColumn(
        "terms", F.filter(distinct_words, lambda word: word.rlike(r"\p{L}{3}"))
    )


def _build_stop_words(documents: DataFrame) -> list[str]:
    """Return the English stop words plus the terms with a high document frequency in this corpus.

    The latter are safe to collect: there are at most six times as many as there are terms in an average article.
    """
    doc_frequencies = (
        documents.select(explode("terms").alias("term")).groupBy("term").count()
    )
    common_terms = doc_frequencies.where(
        col("count") > max(_FEW_ARTICLES, _GREATEST_SHARE * documents.count())
    )
    return [
        *StopWordsRemover.loadDefaultStopWords("english"),
        *(row.term for row in common_terms.collect()),
    ]


def fit_topics(documents: DataFrame, path: str, num_topics: int) -> bool:
    """Fit and save a topic model on the ``terms`` column. Return False if no terms remain after stop word removal."""
    feature_stages = [
        StopWordsRemover(
            inputCol="terms",
            outputCol="content",
            stopWords=_build_stop_words(documents),
            caseSensitive=True,
        ),
        HashingTF(inputCol="content", outputCol="features", numFeatures=HASH_BUCKETS),
    ]
    examples = (
        PipelineModel(feature_stages).transform(documents).where(size("content") > 0)
    )
    if examples.isEmpty():
        return False
    estimator = BisectingKMeans(
        k=num_topics, seed=0, maxIter=_PASSES_PER_SPLIT, distanceMeasure="cosine"
    )
    PipelineModel(
        [*feature_stages, estimator.setPredictionCol("topic").fit(examples)]
    ).save(f"{path}/model")
    return True


def assign_topics(documents: DataFrame, path: str) -> DataFrame:
    """Apply a saved model, adding ``content`` (terms without stop words) and ``topic`` (null if there are none)."""
    *feature_stages, model = PipelineModel.load(f"{path}/model").stages
    hashed = PipelineModel(feature_stages).transform(documents)
    has_content = size("content") > 0
    clustered = model.transform(hashed.where(has_content)).unionByName(
        hashed.where(~has_content), True
    )
    return clustered.drop("features")


def label_topics(clustered: DataFrame) -> DataFrame:
    """Return each topic's ``top_terms``, the terms with the highest document frequency within that topic."""
    rank = row_number().over(Window.partitionBy("topic").orderBy(desc("count"), "term"))
    return (
        clustered.select("topic", explode("content").alias("term"))
        .groupBy("topic", "term")
        .count()
        .withColumn("rank", rank)
        .where(col("rank") <= _LABEL_WORDS)
        .groupBy("topic")
        .agg(
            array_join(
                sort_array(collect_list(struct("rank", "term")))["term"], " "
            ).alias("top_terms")
        )
    )


def summarize_news_topics(
    deduped_news: DataFrame, path: str, num_topics: int = 8
) -> DataFrame:
    """Compute the article count, share of the day's articles and mean sentiment per day and topic."""
    articles = with_terms(filter_published(deduped_news)).withColumn(
        "day", utc_day("published_at")
    )
    documents = materialize(
        articles.select("day", "sentiment_score", "terms"), "documents"
    )
    if fit_topics(documents, path, num_topics):
        clustered = materialize(assign_topics(documents, path).drop("terms"), "themes")
    else:
        clustered = documents.withColumns(
            {"content": col("terms"), "topic": lit(None).cast("int")}
        )
    return (
        clustered.groupBy("day", "topic")
        .agg(
            count("*").alias("article_count"),
            avg("sentiment_score").alias("avg_sentiment"),
        )
        .join(label_topics(clustered), "topic", "left")
        .select("day", "topic", "top_terms", "article_count", "avg_sentiment")
        .withColumn(
            "day_share",
            col("article_count")
            / F.sum("article_count").over(Window.partitionBy("day")),
        )
    )
