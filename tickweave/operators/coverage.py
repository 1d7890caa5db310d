"""News feed reports: duplicate bias, outlet metrics and term frequencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    row_number,
    struct,
    unix_date,
    unix_micros,
    when,
)

from tickweave.functions.text import article_text, outlet_name, words
from tickweave.functions.times import DAY, seconds_between, shift, utc_day
from tickweave.operators.blocks import with_running_aggregate
from tickweave.operators.news import distinct_articles, news_windows, filter_published
from tickweave.scratch import materialize
from tickweave.settings import AlertRule, Lexicon

_BASELINE_DAYS = 7


def measure_duplicate_bias(
    articles: DataFrame, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Compare each news window before and after deduplication, flagging alerts that duplicates cause or suppress."""
    deduped_windows = news_windows(distinct_articles(articles)).select(
        "window_start",
        col("news_count").alias("distinct_count"),
        col("sentiment_score").alias("distinct_sentiment"),
    )
    raw_alert, deduped_alert = (
        (F.abs(name) >= rule.sentiment).eqNullSafe(True)
        for name in ("sentiment_score", "distinct_sentiment")
    )
    effect = when(raw_alert == deduped_alert, "none").when(raw_alert, "false_alert")
    return (
        news_windows(articles)
        .select("window_start", "news_count", "sentiment_score")
        .join(deduped_windows, "window_start", "left")
        .fillna({"distinct_count": 0})
        .withColumn("effect", effect.otherwise("missed_alert"))
    )


def _compute_median_delays(articles: DataFrame) -> DataFrame:
    """Compute each outlet's exact median delay from cumulative counts, so no task holds a large outlet's values."""
    counts = (
        articles.where(isnotnull("delay"))
        .groupBy("outlet", "delay")
        .agg(F.count("*").alias("copies"))
    )
    totals = counts.groupBy("outlet").agg(F.sum("copies").alias("total"))
    cumulative = with_running_aggregate(
        counts, ["outlet"], "delay", floor("delay"), F.sum, "copies", "through"
    )
    midpoint = col("total") / 2
    return (
        cumulative.join(totals, "outlet")
        .where(midpoint.between(col("through") - col("copies"), col("through")))
        .groupBy("outlet")
        .agg(avg("delay").alias("median_delay_seconds"))
    )


def _count_reused_headlines(articles: DataFrame) -> DataFrame:
    """Count each outlet's articles whose headline another outlet published in the preceding 24 hours.

    It is enough to check the first two outlets to publish the headline that day and the last two on the
    previous day. This caps the join at four candidates per article, however widely the headline was copied.
    """
    headlines = articles.where(isnotnull("headline")).withColumn(
        "day", utc_day("published_at")
    )
    earliest = F.min("published_at")
    latest = F.max("published_at")

    def build_candidate(days_ahead: int, timestamp: Column, rank_by: Column) -> Column:
        return struct(
            lit(days_ahead).alias("days_ahead"),
            timestamp.alias("led_at"),
            rank_by.alias("rank_by"),
        )

    candidates = array(
        build_candidate(0, earliest, unix_micros(earliest)),
        build_candidate(1, latest, -unix_micros(latest)),
    )
    rank_window = Window.partitionBy("headline", "day", "days_ahead").orderBy(
        "rank_by", "leader"
    )
    top_candidates = (
        headlines.groupBy("headline", "day", col("outlet").alias("leader"))
        .agg(candidates.alias("leads"))
        .select("headline", "day", "leader", inline("leads"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= 2)
        .select(
            col("headline").alias("led_headline"),
            date_add("day", "days_ahead").alias("led_day"),
            "leader",
            "led_at",
        )
    )
    join_conditions = [
        col("led_headline") == col("headline"),
        col("led_day") == col("day"),
        col("leader") != col("outlet"),
        col("led_at") < col("published_at"),
        col("led_at") >= shift("published_at", -DAY),
    ]
    reused_headlines = headlines.join(top_candidates, join_conditions, "left_semi")
    return reused_headlines.groupBy("outlet").agg(F.count("*").alias("follower_count"))


def build_outlet_scorecard(deduped_articles: DataFrame) -> DataFrame:
    """Summarize each outlet's volume, mean sentiment, median ingestion delay and reuse of others' headlines."""
    headline = nullif(array_join(words(lower("title")), " "), lit(""))
    articles = filter_published(deduped_articles).select(
        outlet_name("source").alias("outlet"),
        headline.alias("headline"),
        "published_at",
        seconds_between("published_at", "ingestion_time").alias("delay"),
        "sentiment_score",
        "deliveries",
    )
    articles = materialize(articles, "stories")
    return (
        articles.groupBy("outlet")
        .agg(
            F.count("*").alias("article_count"),
            F.sum("deliveries").alias("delivery_count"),
            avg("sentiment_score").alias("avg_sentiment"),
        )
        .join(_compute_median_delays(articles), "outlet", "left")
        .join(_count_reused_headlines(articles), "outlet", "left")
        .fillna({"follower_count": 0})
    )


def audit_lexicon_terms(
    deduped_articles: DataFrame, lexicon: Lexicon = Lexicon()
) -> DataFrame:
    """List the words containing each lexicon term (e.g. ``update`` for ``up``) with their share of its articles."""
    polarities = lexicon.polarities
    matched_terms = F.filter(
        lit(list(polarities)), lambda term: col("text").contains(term)
    )
    matched_words = array_distinct(
        F.filter("words", lambda word: word.contains(col("term")))
    )
    counts = (
        deduped_articles.select(article_text().alias("text"))
        .select(words(col("text")).alias("words"), matched_terms.alias("terms"))
        .select("words", explode("terms").alias("term"))
        .select("term", posexplode(matched_words).alias("position", "word"))
        .groupBy("term", "word")
        # Each article has one match at position 0 per term, so first_hits sums to the term's article count.
        .agg(
            F.count("*").alias("article_count"),
            count_if(col("position") == 0).alias("first_hits"),
        )
    )
    counts = materialize(counts, "term-hits")
    totals = counts.groupBy("term").agg(F.sum("first_hits").alias("articles"))
    return counts.join(totals, "term").select(
        "term",
        "word",
        when(col("term").isin(*lexicon.positive), 1).otherwise(-1).alias("polarity"),
        "article_count",
        (col("article_count") / col("articles")).alias("share"),
    )


def find_trending_terms(
    deduped_articles: DataFrame,
    count: int = 10,
    min_articles: int = 3,
    min_length: int = 3,
) -> DataFrame:
    """Return each day's top ``count`` headline terms, ranked by lift over the previous seven days."""
    baseline_window = (
        Window.partitionBy("term")
        .orderBy(unix_date("day"))
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    rank_window = Window.partitionBy("day").orderBy(
        desc("lift"), desc("article_count"), "term"
    )
    terms = explode(array_distinct(words(lower("title"))))
    return (
        filter_published(deduped_articles)
        .select(utc_day("published_at").alias("day"), terms.alias("term"))
        .where(length("term") >= min_length)
        .groupBy("day", "term")
        .agg(F.count("*").alias("article_count"))
        .withColumn(
            "prior_count",
            coalesce(F.sum("article_count").over(baseline_window), lit(0)),
        )
        .where(col("article_count") >= min_articles)
        .withColumn(
            "lift",
            _BASELINE_DAYS
            * col("article_count")
            / (col("prior_count") + _BASELINE_DAYS),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= count)
        .select("day", "place", "term", "article_count", "prior_count", "lift")
    )
