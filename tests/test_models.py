"""Tests that compare the models with NumPy reference implementations or evaluate them on held-out data."""

from __future__ import annotations

import json
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.examples import NEXT_DAY, make_article, trade
from tests.helpers import (
    assert_rows,
    utc_time,
    create_df,
    run_sql,
    values,
    write_tables,
)
from tickweave.models import forecasts, regimes, sentiment, topics
from tickweave.models.factor import compute_market_factor
from tickweave.operators.news import distinct_articles
from tickweave.plans import inputs, learning, sql


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql.build_statement(name), data_dir).to_pandas()


def read_metrics(model_dir) -> dict:
    return json.loads((model_dir / "metrics.json").read_text())


def area_under_roc(predictions: pd.DataFrame) -> float:
    positives = predictions["label"].sum()
    negatives = (~predictions["label"]).sum()
    return (
        predictions["probability"].rank()[predictions["label"]].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    expected = []
    for symbol, group in run_reference_query("minute_candles", data_dir).groupby(
        "symbol"
    ):
        if len(group) < 30:
            continue
        features = np.log(
            [
                group.close_price / group.open_price,
                group.high_price / group.low_price,
                group.turnover,
            ]
        )
        scores = [None] * len(group)
        if (
            np.ptp(features, axis=1).all()
            and np.linalg.det(np.corrcoef(features)) >= 1e-9
        ):
            centered = features - features.mean(axis=1, keepdims=True)
            scores = (
                (centered * np.linalg.solve(np.cov(features), centered))
                .sum(axis=0)
                .tolist()
            )
        pairs = zip(group.window_start, scores, strict=True)
        expected += [
            (symbol, start, score, score is not None and score > 16.27)
            for start, score in pairs
        ]
    assert_rows(
        values(learning.bar_anomaly_scores(spark, data_dir)), expected, tolerance=1e-6
    )


def least_squares_forecast(volatility: pd.Series) -> tuple | None:
    """Fit one symbol's per-minute volatility and return sample counts, coefficients and RMSEs, or None without samples."""
    rolling_means = {
        minutes: volatility.rolling(f"{minutes}min").mean() for minutes in (1, 5, 30)
    }
    samples = pd.DataFrame(
        {"one": 1.0, **rolling_means, "target": volatility.shift(-1, freq="min")}
    ).dropna()
    if samples.empty:
        return None
    is_train = samples.index < learning.CUTOFF
    train = samples[is_train].to_numpy()
    test = samples[~is_train].to_numpy()

    def rmse(predictions: np.ndarray) -> float | None:
        return (
            float(np.sqrt(np.mean((test[:, -1] - predictions) ** 2)))
            if len(test)
            else None
        )

    fit = [None] * 5
    if len(train) >= 20 and np.linalg.matrix_rank(train[:, :-1]) == 4:
        weights = np.linalg.lstsq(train[:, :-1], train[:, -1])[0]
        fit = [*weights.tolist(), rmse(test[:, :-1] @ weights)]
    return (len(train), len(test), *fit, rmse(test[:, 1]))


def test_volatility_forecast_matches_least_squares_fit(spark, data_dir):
    bars = (
        run_reference_query("trade_bars", data_dir)
        .dropna(subset=["symbol", "volatility"])
        .set_index("window_start")
    )
    fits = {
        symbol: least_squares_forecast(group.volatility.sort_index())
        for symbol, group in bars.groupby("symbol")
    }
    expected = [(symbol, *fit) for symbol, fit in fits.items() if fit]
    assert_rows(
        values(learning.volatility_forecast(spark, data_dir)), expected, tolerance=1e-6
    )


def assert_first_component(factor, returns: pd.DataFrame) -> None:
    factor = factor.toPandas().set_index("symbol").sort_index()
    return_matrix = returns.pivot(
        index="window_start", columns="symbol", values="log_return"
    )
    assert factor.return_count.to_dict() == return_matrix.count().to_dict()
    if factor.empty:
        return
    covariance = return_matrix.fillna(0).cov().to_numpy()
    loadings = factor.loading.to_numpy()
    max_eigenvalue = np.linalg.eigvalsh(covariance)[-1]
    assert (
        np.linalg.norm(covariance @ loadings - max_eigenvalue * loadings)
        <= 1e-4 * max_eigenvalue
    )
    assert np.linalg.norm(loadings) == pytest.approx(1)
    assert loadings.sum() >= 0
    assert factor.explained_share.to_numpy() == pytest.approx(
        max_eigenvalue / np.trace(covariance)
    )


def test_market_factor_is_first_principal_component(spark, data_dir):
    returns = run_reference_query("minute_candles", data_dir).dropna(
        subset="log_return"
    )
    assert_first_component(learning.market_factor(spark, data_dir), returns)


@pytest.mark.parametrize("strength", [1, 0], ids=["clear factor", "only noise"])
def test_market_factor_converges_or_raises(spark, strength):
    rng = np.random.default_rng(2)
    minutes = pd.date_range(
        utc_time("12:00"), periods=80, freq="min", name="window_start"
    )
    log_returns = strength * np.outer(
        rng.normal(1, 5, 80), rng.normal(size=20)
    ) + rng.normal(size=(80, 20))
    return_matrix = pd.DataFrame(
        log_returns, minutes, pd.Index([f"S{n:02}" for n in range(20)], name="symbol")
    )
    returns = (
        return_matrix.stack()
        .rename("log_return")
        .reset_index()
        .sample(frac=0.95, random_state=1)
    )
    assert_first_component(
        compute_market_factor(spark.createDataFrame(returns)), returns
    )
    with pytest.raises(ArithmeticError, match="residual"):
        compute_market_factor(spark.createDataFrame(returns), most_passes=1)


@pytest.mark.parametrize(
    "moves",
    [{"12:00": 0.5}, {"12:00": 0.1, "12:01": 0.1}],
    ids=["one minute", "constant"],
)
def test_market_factor_is_empty_for_zero_variance(spark, moves):
    rows = [
        (symbol, utc_time(time_str), log_return)
        for symbol in "AB"
        for time_str, log_return in moves.items()
    ]
    returns_df = spark.createDataFrame(
        rows, "symbol string, window_start timestamp, log_return double"
    )
    assert values(compute_market_factor(returns_df)) == []


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_regime_clusters_are_compact_ordered_and_persisted(
    spark, sample_root, tmp_path, size
):
    regimes_df = learning.market_regimes(spark, str(sample_root / size), str(tmp_path))
    hourly_pdf = regimes_df.toPandas()
    features = hourly_pdf[list(regimes.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(hourly_pdf.regime).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert centroids.log_range.is_monotonic_increasing
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == hourly_pdf.regime).mean() >= 0.99
    assert (
        squared_distances[hourly_pdf.index, hourly_pdf.regime].sum()
        <= 0.55 * (scaled**2).to_numpy().sum()
    )
    loaded_model = regimes.RegimeModel.load(spark, str(tmp_path))
    assert values(loaded_model.assign(regimes_df.drop("regime"))) == values(regimes_df)
    assert loaded_model.scatter_share == pytest.approx(
        squared_distances.min(axis=1).sum() / scaled.size, abs=0.01
    )


@pytest.mark.parametrize(
    ("ranges", "expected"), [([1.0, 1.0], [0, 0]), ([1.0, 1.0, 3.0], [0, 0, 1])]
)
def test_regime_count_is_capped_by_distinct_feature_vectors(spark, ranges, expected):
    hourly_df = spark.createDataFrame(
        [(0.0, log_range, 5.0) for log_range in ranges], list(regimes.FEATURES)
    )
    assert [
        regime
        for (regime,) in values(
            regimes.fit_regimes(hourly_df).assign(hourly_df), "regime"
        )
    ] == expected


@pytest.mark.parametrize(
    "query",
    [learning.market_regimes, learning.market_factor, learning.bar_anomaly_scores],
)
def test_model_output_is_finite_for_extreme_trade_values(spark, tmp_path, query):
    magnitudes = random.Random(6).choices([1e300, 1e-300, 1.0, 2.0], k=80)
    rows = [
        trade("A", utc_time(f"12:{n // 2:02}"), value, quantity=value, trade_id=n)
        for n, value in enumerate(magnitudes)
    ]
    result = query(
        spark,
        write_tables(
            tmp_path, trades=[*rows, trade("B", utc_time("12:00"), trade_id=1)]
        ),
    ).toPandas()
    assert len(result)
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)


def test_classifier_beats_keyword_baseline_on_test_split(spark, sample_dir, tmp_path):
    articles = learning.sentiment_classifier(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    test = articles[articles["split"] == "test"]
    accuracy = (test.predicted_label == test.label).mean()
    baseline = (test.keyword_label == test.label).mean()
    assert accuracy >= 0.8
    assert accuracy > baseline
    assert articles.confidence.between(1 / 3, 1).all()
    expected_metrics = {
        "test_rows": len(test),
        "accuracy": accuracy,
        "keyword_accuracy": baseline,
    }
    assert read_metrics(tmp_path) == pytest.approx(expected_metrics)


def test_classifier_is_case_insensitive_and_handles_null_text(spark, tmp_path):
    train_rows = [
        ("negative", "shares plunge", None),
        ("positive", None, "shares soar"),
    ] * 5
    train_df = spark.createDataFrame(
        train_rows, "label string, title string, description string"
    )
    sentiment.fit_classifier(train_df, str(tmp_path))
    test_df = create_df(
        spark,
        "articles",
        [make_article(title, None) for title in ("PLUNGE", "plunge", "soar", None)],
    )
    predictions_df = sentiment.classify(test_df, str(tmp_path))
    upper_row, lower_row, positive_row, null_row = values(
        predictions_df, "title", "predicted_label", "confidence"
    )
    assert upper_row[1:] == lower_row[1:]
    assert (lower_row[1], positive_row[1]) == ("negative", "positive")
    assert null_row[1] in sentiment.LABELS


@pytest.mark.parametrize(
    ("query", "least"),
    [(learning.alert_forecast, 0.65), (learning.price_direction_model, 0.52)],
)
def test_forecast_meets_minimum_auc_on_held_out_data(
    spark, sample_root, tmp_path, query, least
):
    predictions = query(spark, str(sample_root / "sf0.1"), str(tmp_path)).toPandas()
    assert predictions.probability.between(0, 1).all()
    assert area_under_roc(predictions) >= least
    assert read_metrics(tmp_path)["area_under_roc"] == pytest.approx(
        area_under_roc(predictions)
    )


@pytest.mark.parametrize("model", ["alerts", "direction"])
def test_forecast_has_no_lookahead_bias(spark, awkward_dir, tmp_path, model):
    as_of = learning.CUTOFF + timedelta(minutes=25)

    def predict_probabilities(run_name, end_time):
        model_path = str(tmp_path / run_name)
        is_observed = col("window_start") < end_time
        if model == "alerts":
            predictions_df = forecasts.forecast_alerts(
                inputs.bars(spark, awkward_dir).where(is_observed),
                learning.CUTOFF,
                model_path,
            )
        else:
            # Labels require future candles, so mask their prices with a constant instead of dropping them.
            masked_prices = {
                name: when(is_observed, col(name)).otherwise(1.0)
                for name in ("open_price", "close_price", "vwap")
            }
            news_df = inputs.distinct(spark, awkward_dir).where(
                col("ingestion_time") < end_time
            )
            candles_df = inputs.load_minute_candles(spark, awkward_dir).withColumns(
                masked_prices
            )
            predictions_df = forecasts.forecast_price_direction(
                candles_df, news_df, learning.CUTOFF, model_path
            )
        return values(
            predictions_df.where(col("window_start") < as_of),
            "symbol",
            "window_start",
            "probability",
        )

    full_data_predictions = predict_probabilities("whole", as_of + timedelta(days=365))
    assert full_data_predictions
    assert_rows(
        predict_probabilities("cut", as_of), full_data_predictions, tolerance=1e-6
    )


def test_topics_separate_articles_with_different_vocabularies(spark, tmp_path):
    rng = random.Random(4)
    themes = ["mining", "courts", "wallet", "yields"]
    rows = [
        make_article(
            " ".join(f"{theme}{n}" for n in rng.sample(range(20), 8)),
            utc_time("12:00", f"2026-05-0{day}"),
        )
        for day, theme in enumerate(themes, 1)
        for _ in range(60)
    ]
    articles_df = create_df(
        spark, "articles", [{**row, "url": str(n)} for n, row in enumerate(rows)]
    )
    daily_topics = topics.summarize_news_topics(
        distinct_articles(articles_df), str(tmp_path)
    ).toPandas()
    assert daily_topics.groupby("day").article_count.sum().tolist() == [60] * 4
    assert daily_topics.groupby("day").day_share.sum().tolist() == pytest.approx(
        [1] * 4
    )
    # Each day uses a distinct vocabulary, so a well-separated topic contains articles from a single day.
    assert daily_topics.groupby("topic").article_count.max().sum() >= 0.9 * len(rows)


def test_finds_topic_in_terms_outside_20k_most_frequent(spark, tmp_path):
    common_rows = [
        make_article(
            " ".join(f"often{group}x{n}" for n in range(7000)), utc_time("12:00")
        )
        for group in range(3)
    ] * 12
    titles = [
        " ".join(f"seldom{(offset + n) % 200}" for n in range(10))
        for offset in range(200)
    ]
    rare_rows = [make_article(title, utc_time("12:00", NEXT_DAY)) for title in titles]
    articles_df = create_df(
        spark,
        "articles",
        [{**row, "url": str(n)} for n, row in enumerate(common_rows + rare_rows)],
    )
    daily_topics = topics.summarize_news_topics(
        distinct_articles(articles_df), str(tmp_path)
    ).toPandas()
    assert daily_topics.topic.notna().all()
    assert daily_topics[
        daily_topics.top_terms.str.startswith("seldom")
    ].article_count.sum() >= 0.8 * len(rare_rows)


@pytest.mark.parametrize(
    ("titles", "sizes"),
    [(["the", None], {None: 2}), (["rally", "Rally", "of"], {0: 2, None: 1})],
)
def test_topic_is_null_only_for_articles_without_content_words(
    spark, tmp_path, titles, sizes
):
    articles_df = create_df(
        spark,
        "articles",
        [
            make_article(title, utc_time("12:00"), url=str(n))
            for n, title in enumerate(titles)
        ],
    )
    daily_topics_df = topics.summarize_news_topics(
        distinct_articles(articles_df), str(tmp_path)
    )
    assert dict(values(daily_topics_df, "topic", "article_count")) == sizes


def test_topic_counts_sum_to_published_article_count(spark, data_dir):
    published_count = run_reference_query(
        "distinct_articles", data_dir
    ).published_at.count()
    assert (
        sum(
            count
            for (count,) in values(
                learning.news_topics(spark, data_dir), "article_count"
            )
        )
        == published_count
    )
