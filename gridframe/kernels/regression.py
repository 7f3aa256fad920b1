"""Ridge and LASSO price models, each fitted on a bounded training window for one area."""

from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Candidate LASSO penalties, strongest first, for standardised features and labels.
PENALTIES = (0.3, 0.1, 0.03, 0.01)
CV_FOLDS = 3

# Convergence tolerance: the maximum KKT violation as a fraction of the penalty.
TOLERANCE = 1e-4
# Fits still above the tolerance after this many iterations are reported as not converged.
MAX_STEPS = 20_000
_STEPS_PER_CHECK = 20

# Weekdays (Monday = 0) that get dummy variables because they differ from the rest of the week.
SPECIAL_WEEKDAYS = (0, 5, 6)
PRICE_LAG_DAYS = (1, 2, 3, 7)


class TargetDay(NamedTuple):
    """A forecast day covering `[start, end)`, with training window `[train_from, start)`, in epoch microseconds."""

    day: date
    train_from: int
    start: int
    end: int


class RidgeConfig(NamedTuple):
    """Ridge model settings. `quantiles` maps column names to percentiles."""

    features: tuple[str, ...]
    penalty: float
    min_rows: int
    quantiles: dict[str, int]


def fit_ridge(
    features: np.ndarray, prices: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a ridge regression on the `train_mask` slots and predict all slots. `features` has one row per feature.

    Missing feature values are imputed with the training median. Features are scaled by their training standard
    deviation so they are penalised equally. Centring features and prices leaves the intercept unpenalised.
    """
    observed = [
        values[~np.isnan(values)] for values in features.compress(train_mask, axis=1)
    ]
    median = np.array(
        [[np.median(values) if len(values) else 0] for values in observed]
    )
    centred = np.where(np.isnan(features), 0, features - median)
    design = centred.compress(train_mask, axis=1)
    mean = design.mean(axis=1, keepdims=True)
    std = design.std(axis=1, ddof=1, keepdims=True)
    std[std == 0] = 1

    design = (design - mean) / std
    intercept = prices[train_mask].mean()
    normal_matrix = design @ design.T + penalty * np.eye(len(design))
    coefficients = np.linalg.lstsq(
        normal_matrix, design @ (prices[train_mask] - intercept), rcond=None
    )[0]
    return intercept + (coefficients / std[:, 0]) @ (centred - mean)


def _inf_to_nan(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column to NumPy, replacing infinities with NaN so that one bad record cannot corrupt a fit."""
    values = column.to_numpy(zero_copy_only=False)
    return np.where(np.isinf(values), np.nan, values)


def ridge_forecasts(
    rows: pa.Table, target_days: list[TargetDay], model: RidgeConfig
) -> list[dict]:
    """Forecast each target day's slots for one area. A day with too few training rows gets one metadata-only record."""
    times = rows["epoch_micros"].to_numpy()
    prices = _inf_to_nan(rows["price"])
    features = np.stack([_inf_to_nan(rows[name]) for name in model.features])
    records = []
    for target in target_days:
        train_mask = (
            (times >= target.train_from) & (times < target.start) & ~np.isnan(prices)
        )
        metadata = {
            "area": rows["area"][0].as_py(),
            "target_date": target.day,
            "train_rows": int(train_mask.sum()),
        }
        if metadata["train_rows"] < model.min_rows:
            records.append(metadata)
            continue
        fitted = fit_ridge(features, prices, train_mask, model.penalty)
        offsets = np.percentile(
            (prices - fitted)[train_mask], list(model.quantiles.values())
        )
        for slot in np.flatnonzero((times >= target.start) & (times < target.end)):
            price = None if np.isnan(prices[slot]) else prices[slot]
            point_forecast = {
                "delivery_start": int(times[slot]),
                "price": price,
                "forecast": fitted[slot],
            }
            records.append(
                metadata
                | point_forecast
                | dict(zip(model.quantiles, fitted[slot] + offsets))
            )
    return records


def kkt_violation(
    gram: np.ndarray, xty: np.ndarray, penalty: float, coefficients: np.ndarray
) -> np.ndarray:
    """Return each LASSO problem's largest violation of the KKT optimality conditions, relative to the penalty."""
    neg_grad = xty - gram @ coefficients
    violations = np.where(
        coefficients == 0,
        np.abs(neg_grad) - penalty,
        np.abs(neg_grad - penalty * np.sign(coefficients)),
    )
    return violations.max(axis=(1, 2)) / penalty


def solve_lasso(
    gram: np.ndarray, xty: np.ndarray, penalty: float, start: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Solve a batch of LASSO problems with ADMM (Boyd et al., 2011). Return coefficients and whether all converged.

    Neighbouring prices are nearly collinear, which stalls gradient descent but not the exact quadratic step used here.
    Each problem is removed from the batch once it meets the tolerance.
    """
    rho = 3 * penalty
    inverse = np.linalg.inv(gram / rho + np.eye(gram.shape[-1]))
    coefficients = start.copy()
    pending = np.arange(len(gram))
    primal = start
    dual = np.clip(xty - gram @ start, -penalty, penalty) / rho
    for _ in range(0, MAX_STEPS, _STEPS_PER_CHECK):
        for _ in range(_STEPS_PER_CHECK):
            prox_input = (
                dual + primal + 1.7 * (inverse @ (xty / rho + primal - dual) - primal)
            )
            dual = np.clip(prox_input, -penalty / rho, penalty / rho)
            primal = prox_input - dual
        coefficients[pending] = primal
        unconverged = kkt_violation(gram, xty, penalty, primal) > TOLERANCE
        if not unconverged.any():
            return coefficients, True
        pending = pending[unconverged]
        primal = primal[unconverged]
        dual = dual[unconverged]
        gram = gram[unconverged]
        xty = xty[unconverged]
        inverse = inverse[unconverged]
    return coefficients, False


def _lasso_path(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Fit a batch of LASSO models for each of `PENALTIES`. Return the predictions and whether all fits converged.

    `design` is slots x days x features, `labels` is slots x days, and `weights` is fits x slots x days. A weight of 0
    excludes a day from a fit. Predictions have shape penalties x fits x slots x days.
    """
    weights = (weights / np.maximum(weights.sum(axis=-1, keepdims=True), 1))[..., None]
    design = design - (weights * design).sum(axis=-2, keepdims=True)
    feature_std = np.sqrt((weights * design**2).sum(axis=-2, keepdims=True))
    design = design / np.where(feature_std > 1e-9, feature_std, np.inf)
    label_mean = (weights * labels[..., None]).sum(axis=-2, keepdims=True)
    centred = labels[..., None] - label_mean
    label_std = np.sqrt((weights * centred**2).sum(axis=-2, keepdims=True))

    weighted = (weights * design).swapaxes(-1, -2)
    gram, xty = (
        np.concatenate(weighted @ rhs)
        for rhs in (design, centred / np.where(label_std > 0, label_std, 1))
    )

    coefficients = np.zeros_like(xty)
    predictions = []
    all_converged = True
    for penalty in PENALTIES:
        coefficients, converged = solve_lasso(gram, xty, penalty, coefficients)
        predictions.append(
            (
                label_mean
                + label_std * (design @ coefficients.reshape(*design.shape[:2], -1, 1))
            )[..., 0]
        )
        all_converged &= converged
    return np.array(predictions), all_converged


def _build_design_matrix(
    history: np.ndarray, covariates: list[np.ndarray], weekdays: np.ndarray
) -> np.ndarray:
    """Build the candidate features with shape slots x days x features. Day d uses only prices from earlier days."""
    days, slots = history.shape
    lagged_prices = [
        history[np.maximum(np.arange(days) - lag, 0)] for lag in PRICE_LAG_DAYS
    ]
    window_indices = np.clip(np.arange(slots)[:, None] + np.arange(-4, 5), 0, slots - 1)
    columns = []
    for vectors in (*lagged_prices, *covariates):
        columns += [
            vectors,
            vectors[:, window_indices].mean(axis=2),
            vectors.mean(axis=1, keepdims=True),
        ]
    yesterday = lagged_prices[0]
    columns += [
        yesterday[:, -1:],
        yesterday.min(axis=1, keepdims=True),
        yesterday.max(axis=1, keepdims=True),
    ]
    columns += [(weekdays == weekday)[:, None] for weekday in SPECIAL_WEEKDAYS]
    return np.stack(np.broadcast_arrays(*columns), axis=-1).swapaxes(0, 1)


def fit_sparse_autoregression(
    labels: np.ndarray,
    history: np.ndarray,
    covariates: list[np.ndarray],
    weekdays: np.ndarray,
    train_days: int,
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Forecast the last day with one LASSO model per slot, based on the LEAR model of Lago et al. (2021).

    Price and covariate arrays are days x slots. `labels` holds the prices, NaN where unknown, and `history` is the
    gap-filled version. All slots share one penalty, chosen by cross-validation over the training days. Returns the
    forecast, the out-of-fold residuals (training residuals would be too optimistic), and whether all fits converged.
    """
    window = slice(max(1, len(labels) - 1 - train_days), None)
    design = np.nan_to_num(_build_design_matrix(history, covariates, weekdays))[
        :, window
    ]
    labels = labels[window].T
    is_known = ~np.isnan(labels)
    is_known[:, -1] = False

    # The last fit has no holdout set and produces the forecast.
    held_out = (
        np.arange(labels.shape[1]) % CV_FOLDS == np.arange(CV_FOLDS + 1)[:, None]
    )[:, None, :]
    predictions, converged = _lasso_path(
        design, np.nan_to_num(labels), (is_known & ~held_out).astype(float)
    )
    residuals = (labels - predictions)[:, is_known & held_out]
    best_index = np.abs(residuals).sum(axis=1).argmin()
    return predictions[best_index, -1, :, -1], residuals[best_index], converged


def lasso_forecasts(
    rows: pa.Table,
    target_weekday: int,
    train_days: int,
    min_days: int,
    percentiles: tuple[int, ...],
) -> list[dict]:
    """Return one area's `by_clock` forecast and quantile `offsets`, or an empty list if too few days have prices."""
    days_back = rows["days_back"].to_numpy()
    features = rows["feature"].to_numpy()
    vectors = _inf_to_nan(rows["slot_values"].combine_chunks().flatten()).reshape(
        len(rows), -1
    )
    days = days_back.max() + 1
    matrices = {
        name: np.full((days, vectors.shape[1]), np.nan)
        for name in sorted({*features, "label", "price"})
    }
    for name, matrix in matrices.items():
        matrix[days - 1 - days_back[features == name]] = vectors[features == name]

    labels = matrices.pop("label")
    history = matrices.pop("price")
    sample_counts = np.count_nonzero(~np.isnan(labels[1:][-1 - train_days :]), axis=0)
    if sample_counts.min() < min(min_days, train_days):
        return []
    weekdays = (target_weekday + np.arange(1 - days, 1)) % 7
    forecast, residuals, converged = fit_sparse_autoregression(
        labels, history, [*matrices.values()], weekdays, train_days
    )
    offsets = np.percentile(residuals, percentiles)
    return [
        {
            "area": rows["area"][0].as_py(),
            "by_clock": forecast,
            "offsets": offsets,
            "converged": converged,
        }
    ]
