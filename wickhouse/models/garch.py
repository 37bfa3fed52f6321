"""A GARCH(1,1) model with variance targeting for each series' hourly log returns.

With the long-run variance v fixed, the conditional variance h satisfies h - v = alpha * d, where d
is the sum of past r^2 - v terms with decay beta. The recurrence is therefore computed once per beta
and reused for every alpha, which makes a global grid search cheap.
"""

import numpy as np
from pyspark.sql import DataFrame

from wickhouse.operators.bars import hourly_bars
from wickhouse.operators.kernels import apply_kernel, decayed_sum
from wickhouse.schemas import DOUBLE, LONG, SERIES_KEY, schema_of

MIN_RETURNS = 20
MAX_PERSISTENCE = 0.999

_COARSE_GRID = np.arange(20) / 20
_FINE_STEPS = (0.02, 0.008, 0.003)

_FIT_SCHEMA = schema_of(
    return_count=LONG,
    variance=DOUBLE,
    alpha=DOUBLE,
    beta=DOUBLE,
    log_likelihood=DOUBLE,
    next_volatility=DOUBLE,
)


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple:
    """Return (log likelihood, alpha, beta, next variance) for the best feasible parameter pair."""
    variance = squared_returns.mean()
    shocks = decayed_sum(
        np.concatenate([[0], squared_returns - variance]), betas[:, None]
    )
    fits = []
    for beta, shock in zip(betas, shocks):
        valid_alphas = alphas[alphas + beta <= MAX_PERSISTENCE]
        h = variance + valid_alphas[:, None] * shock
        log_likelihood = -0.5 * (np.log(h[:, :-1]) + squared_returns / h[:, :-1]).sum(
            axis=1
        )
        fits += zip(log_likelihood, valid_alphas, [beta] * len(valid_alphas), h[:, -1])
    return max(fits, key=lambda fit: fit[0])


def _fit_series(_: np.ndarray, close: np.ndarray) -> dict:
    squared_returns = np.log(close[1:] / close[:-1]) ** 2
    if len(squared_returns) < MIN_RETURNS or not squared_returns.any():
        return dict.fromkeys(_FIT_SCHEMA.names, [])
    log_likelihood, alpha, beta, next_h = _grid_search(
        squared_returns, _COARSE_GRID, _COARSE_GRID
    )
    for step in _FINE_STEPS:
        grids = [
            np.unique((value + step * np.arange(-1, 2)).clip(0))
            for value in (alpha, beta)
        ]
        log_likelihood, alpha, beta, next_h = _grid_search(squared_returns, *grids)
    fit = [
        len(squared_returns),
        squared_returns.mean(),
        alpha,
        beta,
        log_likelihood,
        np.sqrt(next_h),
    ]
    return {name: [value] for name, value in zip(_FIT_SCHEMA.names, fit)}


def fit_garch(minutes: DataFrame) -> DataFrame:
    """Return the fitted parameters and next-hour volatility forecast for each series.

    Series with a constant close or fewer than ``MIN_RETURNS`` returns are skipped.
    """
    return apply_kernel(
        hourly_bars(minutes), SERIES_KEY, ["hour_ms", "close"], _fit_series, _FIT_SCHEMA
    )
