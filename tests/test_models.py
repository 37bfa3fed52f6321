"""Test the fitted models against NumPy reference fits and verify their saved artifacts."""

from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from tests.brute_force import bars, clean_minutes, to_pandas
from tests.builders import DAY, HOUR, MINUTE, T0, candle, frame, ms
from tests.comparison import assert_same_rows
from wickhouse.functions.validation import is_minute_interval
from wickhouse.models import (
    anomalies,
    direction,
    factors,
    queries,
    range_forecast,
    regimes,
)
from wickhouse.models.linear import load_model
from wickhouse.quality.queries import price_spikes
from wickhouse.schemas import DOUBLE, MINUTE_KEY, PRICE_COLUMNS, SERIES_KEY, schema_of
from wickhouse.sources.datasets import read_clean_minutes, read_table

HOLDOUT_MS = ms(queries.HOLDOUT_FROM.isoformat())


def test_range_forecast_matches_least_squares(spark, data_dir, tmp_path):
    minutes = clean_minutes(data_dir)
    log_ranges = np.log(minutes.high / minutes.low)
    group_keys = [minutes.symbol, minutes.exchange, minutes.timestamp // DAY * DAY]
    daily_ranges = log_ranges.groupby(group_keys).median()
    # Columns: day, target, intercept term and the three features.
    examples = np.array(
        [
            [day, target, 1, *(series.iloc[:i].tail(n).mean() for n in (1, 5, 20))]
            for _, series in daily_ranges.groupby(level=[0, 1])
            for i, ((_, _, day), target) in enumerate(series.items())
            if i > 0
        ]
    )
    train = examples[examples[:, 0] < HOLDOUT_MS]
    test = examples[examples[:, 0] >= HOLDOUT_MS]
    predicted = test[:, 2:] @ np.linalg.lstsq(train[:, 2:], train[:, 1])[0]

    candles = read_clean_minutes(spark, data_dir)
    forecasts = range_forecast.train_range_forecast(
        candles, queries.HOLDOUT_FROM, str(tmp_path)
    )
    result = to_pandas(forecasts, *SERIES_KEY, "day")[
        ["actual", "baseline", "predicted"]
    ]
    assert_allclose(
        result, np.column_stack([test[:, 1], test[:, 3], predicted]), 1e-8, 1e-14
    )

    errors = spark.read.parquet(str(tmp_path / "errors")).first()
    assert errors.predicted_rmse == pytest.approx(
        np.sqrt(np.mean((predicted - test[:, 1]) ** 2))
    )
    assert errors.predicted_rmse < errors.baseline_rmse
    holdout_df = range_forecast.build_range_examples(candles).where(
        "day >= '2025-02-01'"
    )
    saved_model = load_model(spark, str(tmp_path / "model"))
    assert_same_rows(range_forecast.predict_ranges(holdout_df, saved_model), forecasts)


def test_range_forecast_is_null_when_features_are_collinear(spark, tmp_path):
    # Each training example has only one day of history, so all three features are identical.
    minutes = [
        candle(T0 + day * DAY, high=101.0 + day + series**2, symbol=f"S{series}")
        for series in range(8)
        for day in range(3)
    ]
    holdout = date(2024, 1, 3)
    forecasts = range_forecast.train_range_forecast(
        frame(spark, minutes), holdout, str(tmp_path)
    )
    assert [row.predicted for row in forecasts.collect()] == [None] * 8
    assert load_model(spark, str(tmp_path / "model")) is None


def test_direction_classifier_converges_to_regularized_optimum(
    spark, data_dir, tmp_path
):
    hourly_bars = bars(clean_minutes(data_dir), HOUR)
    next_bars = hourly_bars.assign(start=hourly_bars.start - HOUR)
    examples = hourly_bars.merge(
        next_bars, on=[*SERIES_KEY, "start"], suffixes=("", "_next")
    )
    hour = examples.start // HOUR % 24
    log_ratios = [
        np.log(examples.close / examples.open),
        np.log(examples.high / examples.low),
    ]
    x = np.column_stack(
        [*log_ratios, *(hour.between(start, start + 2) for start in (7, 12, 13))]
    )
    y = (examples.close_next > examples.close).to_numpy(int)
    train = (examples.start + HOUR < HOLDOUT_MS).to_numpy()
    std = x[train].std(axis=0, ddof=1)
    standardized = (x - x[train].mean(axis=0)) / np.where(std, std, np.inf)
    x = np.column_stack([standardized, np.ones(len(x))])
    weights = np.zeros(6)
    penalty = np.diag([0.01] * 5 + [0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x[train].T @ (p - y)[train] / train.sum() + penalty @ weights
        hessian = (x[train].T * (p * (1 - p))[train]) @ x[train] / train.sum() + penalty
        weights -= np.linalg.solve(hessian, gradient)

    candles = read_clean_minutes(spark, data_dir)
    scored = direction.train_direction_classifier(
        candles, queries.HOLDOUT_FROM, str(tmp_path)
    )
    result = to_pandas(scored, *SERIES_KEY, "tf_time")
    assert result.label.tolist() == y.tolist()
    assert (result.split == "train").tolist() == train.tolist()
    assert_allclose(result.probability, p, atol=1e-7)
    assert_allclose(
        load_model(spark, str(tmp_path / "model")).weights, weights[:5], atol=1e-6
    )

    def log_loss(probability):
        return -np.log(np.where(y, probability, 1 - probability))[~train].mean()

    losses = spark.read.parquet(str(tmp_path / "losses")).first()
    assert losses.log_loss == pytest.approx(log_loss(p))
    assert losses.base_rate_log_loss == pytest.approx(log_loss(y[train].mean()))


def test_direction_classifier_requires_both_classes(spark, tmp_path):
    uptrend_df = frame(
        spark, [candle(T0 + hour * HOUR, 100 + hour) for hour in range(5)]
    )
    scored = direction.train_direction_classifier(
        uptrend_df, date(2025, 1, 1), str(tmp_path)
    )
    assert [(row.label, row.probability) for row in scored.collect()] == [(1, None)] * 4


def test_direction_classifier_predicts_base_rate_for_constant_features(spark, tmp_path):
    flat_df = frame(
        spark, [candle(T0 + hour * HOUR, p) for hour, p in enumerate([1, 2, 3, 4, 1])]
    )
    scored = direction.train_direction_classifier(
        flat_df, date(2025, 1, 1), str(tmp_path)
    )
    assert [row.probability for row in scored.collect()] == pytest.approx([0.75] * 4)


def best_kmeans_inertia(points: np.ndarray) -> float:
    """Return the lowest within-cluster sum of squares over many random k-means restarts."""
    rng, inertias = np.random.default_rng(1), []
    for _ in range(40):
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == i].mean(axis=0) for i in np.unique(labels)]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def test_regime_clusters_are_ordered_and_have_low_inertia(spark, data_dir, tmp_path):
    daily = bars(clean_minutes(data_dir), DAY)
    mean_volume = daily.groupby(SERIES_KEY).volume.transform("mean")
    activity = (daily.volume / (daily.volume + mean_volume)).fillna(0)
    ranges = daily.high - daily.low
    body = (daily.close - daily.open) / ranges
    close_position = (daily.close - daily.low) / ranges
    points = np.column_stack([body, close_position, activity])
    points = points[ranges > 0]

    candles = read_clean_minutes(spark, data_dir)
    labelled = regimes.train_regimes(candles, str(tmp_path))
    result = to_pandas(labelled, *SERIES_KEY, "day")
    assert_allclose(result[regimes.FEATURES], points, atol=1e-12)
    centroids = np.array(
        [points[result.regime == regime].mean(axis=0) for regime in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (distances.argmin(axis=1) == result.regime).mean() >= 0.95
    inertia = distances[np.arange(len(points)), result.regime].sum()
    best_known = best_kmeans_inertia(points)
    target = 0.25 * points.var(axis=0).sum() * len(points)
    assert inertia <= 1.001 * best_known
    assert inertia <= target or best_known > target

    regime_col = regimes.nearest_centroid_index(
        regimes.load_centroids(spark, str(tmp_path))
    )
    assert_same_rows(
        regimes.day_features(candles).withColumn("regime", regime_col), labelled
    )


@pytest.mark.parametrize(
    ("bodies", "expected"),
    [
        ([0.5, 0.5], [0, 0]),
        ([-1, 0, 0, 1], [0, 0, 0, 0]),
        ([0, 1e-9, 2e-9, 1, 1], [0, 1, 2, 3, 3]),
    ],
)
def test_regimes_handle_few_or_near_duplicate_points(spark, bodies, expected):
    schema = schema_of(**dict.fromkeys(regimes.FEATURES, DOUBLE))
    df = frame(
        spark, [dict(zip(regimes.FEATURES, [b, 0.5, 0.5])) for b in bodies], schema
    )
    labelled = df.withColumn(
        "regime", regimes.nearest_centroid_index(regimes.fit_centroids(df))
    )
    assert [row.regime for row in labelled.orderBy("body").collect()] == expected


def test_factors_match_leading_singular_vectors(spark, data_dir, tmp_path):
    daily_bars = bars(clean_minutes(data_dir), DAY)
    prev_close = daily_bars.groupby(SERIES_KEY).close.shift()
    returns = daily_bars.assign(
        change=(daily_bars.close - prev_close) / prev_close
    ).dropna()
    matrix = returns.pivot(
        index=SERIES_KEY, columns="start", values="change"
    ).sort_index()
    matrix = matrix[(matrix.count(axis=1) >= 5) & (matrix.nunique(axis=1) > 1)]
    matrix = matrix.dropna(axis=1, how="all")
    matrix = matrix.sub(matrix.mean(axis=1), axis=0).fillna(0).to_numpy()
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = np.array(
        [v * np.sign(v[np.abs(v).argmax()]) for v in np.linalg.svd(matrix)[2][:3]]
    )
    loadings = matrix @ vectors.T

    exposures = factors.train_factors(
        read_clean_minutes(spark, data_dir), str(tmp_path)
    )
    result = to_pandas(exposures, *SERIES_KEY, "factor")
    assert_allclose(result.loading, loadings.ravel(), atol=1e-10)
    assert_allclose(result.explained, np.tile((loadings**2).mean(axis=0), len(matrix)))
    saved_factors = to_pandas(spark.read.parquet(str(tmp_path)), "factor", "day")
    assert_allclose(saved_factors.value, vectors.ravel(), atol=1e-10)


def test_factors_scale_to_twenty_years_of_daily_data(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(70, 3)) @ rng.normal(size=(3, 7300))
    matrix += rng.normal(size=matrix.shape)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    weights_df = spark.createDataFrame(pa.table({"weights": list(matrix)}))
    entry_expr = "named_struct('day', date_from_unix_date(i), 'weight', w)"
    series = weights_df.selectExpr(
        f"transform(weights, (w, i) -> {entry_expr}) AS entries"
    )
    fitted = factors.fit_factors(series)
    vectors = np.linalg.svd(matrix, full_matrices=False)[2][:3]
    expected = [v * np.sign(v[np.abs(v).argmax()]) for v in vectors]
    assert_allclose([row["value"] for row in fitted], np.ravel(expected), atol=1e-10)


@pytest.mark.parametrize(
    ("module", "limit", "query"),
    [
        (direction, 1, queries.direction_classifier),
        (regimes, 0, queries.day_regime_clusters),
    ],
)
def test_fit_raises_on_non_convergence(
    spark, sample_dir, monkeypatch, module, limit, query
):
    monkeypatch.setattr(module, "MAX_ITERATIONS", limit)
    with pytest.raises(ArithmeticError, match="did not"):
        query(spark, sample_dir)


def test_factor_count_is_capped_at_matrix_rank(spark, tmp_path):
    minutes = [
        candle(T0 + day * DAY, scale * price, symbol=f"S{scale}")
        for scale in (1, 2, 3)
        for day, price in enumerate([10, 12, 11, 15, 14, 13, 19])
    ]
    exposures = factors.train_factors(frame(spark, minutes), str(tmp_path))
    assert_same_rows(exposures.drop(*SERIES_KEY), [(1, 1.0, 1.0)] * 3)


def test_garch_likelihood_is_no_worse_than_grid_search(spark, data_dir):
    def evaluate_garch(returns, alpha, beta):
        variance = np.mean(returns**2)
        h, log_likelihood = variance, 0
        for r in returns:
            log_likelihood = log_likelihood - 0.5 * (np.log(h) + r * r / h)
            h = variance * (1 - alpha - beta) + alpha * r * r + beta * h
        return log_likelihood, np.sqrt(h)

    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    closes = bars(clean_minutes(data_dir), HOUR).groupby(SERIES_KEY).close
    log_returns = {key: np.diff(np.log(values)) for key, values in closes}
    fits = {
        (f.symbol, f.exchange): f
        for f in queries.garch_volatility(spark, data_dir).collect()
    }
    assert fits.keys() == {
        key for key, r in log_returns.items() if len(r) >= 20 and r.any()
    }
    for key, fit in fits.items():
        returns = log_returns[key]
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit.return_count == len(returns)
        assert fit.variance == pytest.approx(np.mean(returns**2))
        actual = [fit.log_likelihood, fit.next_volatility]
        assert_allclose(actual, evaluate_garch(returns, fit.alpha, fit.beta))
        assert fit.log_likelihood >= evaluate_garch(returns, *grid)[0].max() - 1e-6


@pytest.mark.parametrize("exchanges", [2, 3])
def test_anomaly_scores_flag_only_injected_anomalies_in_holdout(
    spark, tmp_path, exchanges
):
    rng = np.random.default_rng(3)

    def simulate_candles(start_ms: int) -> list[dict]:
        prices = 100 * np.exp(np.cumsum(rng.normal(0, 1e-3, 601)))
        rows = []
        for exchange in ("binance", "kucoin", "third")[:exchanges]:
            exchange_prices = prices * np.exp(rng.normal(0, 2e-4, len(prices)))
            for i, (open_, close) in enumerate(
                zip(exchange_prices, exchange_prices[1:])
            ):
                wick = 1 + rng.uniform(0, 1e-3)
                volume = rng.lognormal(5, 0.4)
                high_low = {
                    "high": max(open_, close) * wick,
                    "low": min(open_, close) / wick,
                }
                fields = {
                    "open": open_,
                    "volume": volume,
                    "exchange": exchange,
                    **high_low,
                }
                rows.append(candle(start_ms + i * MINUTE, close, **fields))
        return rows

    anomalies.train_anomaly_scores(frame(spark, simulate_candles(T0)), str(tmp_path))
    holdout = simulate_candles(T0 + DAY)
    holdout[100]["high"] *= 1.05
    holdout[200]["volume"] *= 1000
    holdout[300].update({name: holdout[300][name] * 1.02 for name in PRICE_COLUMNS})
    holdout[400]["close"] = float("nan")
    for stale_candle in holdout[500:504]:
        stale_candle.update(dict.fromkeys(PRICE_COLUMNS, holdout[499]["close"]))
    signals = anomalies.candle_signals(frame(spark, holdout))
    scored = anomalies.score_signals(signals, spark.read.parquet(str(tmp_path)))
    result = to_pandas(scored, "exchange", "timestamp")

    injected = result.loc[[100, 200, 300, 400]]
    assert injected.is_anomaly.all()
    assert injected.reason.tolist() == ["range", "volume", "dislocation", "non_finite"]
    assert set(result.index[result.is_anomaly]) == {
        100,
        200,
        300,
        400,
        500,
        501,
        502,
        503,
    }


def test_every_candle_gets_one_anomaly_score(spark, data_dir):
    scores = to_pandas(queries.candle_anomaly_scores(spark, data_dir), "score")
    assert len(scores) == read_table(spark, data_dir, "raw_ohlc").count()
    assert scores.score.between(0, 1).all() and scores.reason.notna().all()
    assert 0 < scores.is_anomaly.mean() < 0.05


def assert_all_flagged(spark, data_dir, minutes):
    scores = queries.candle_anomaly_scores(spark, data_dir).where(is_minute_interval())
    assert {row.is_anomaly for row in scores.join(minutes, MINUTE_KEY).collect()} == {
        True
    }


def test_anomaly_scores_flag_all_price_spikes_in_sample(spark, larger_sample_dir):
    assert_all_flagged(spark, larger_sample_dir, price_spikes(spark, larger_sample_dir))


def test_anomaly_scores_flag_outliers_in_training_data(spark, awkward_dir):
    outliers = read_clean_minutes(spark, awkward_dir).where(
        "abs(close / open - 1) > 0.1"
    )
    assert_all_flagged(spark, awkward_dir, outliers)
