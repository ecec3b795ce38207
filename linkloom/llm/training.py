"""The held-out split, bounded training samples, and sparse logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32, lit, xxhash64

FOLDS = 5

_TOLERANCE = 1e-7


def is_held_out() -> Column:
    """Return whether `doc_id` is in the held-out 20%, whose labels must not be trained on."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and `label` for the rows that are not held out."""
    return labels.where(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most `limit` rows by a hash of `key`, keeping all rows if they fit the limit.

    Rows are filtered down to roughly `limit` before sorting, so tasks emit little more than the
    sample itself.
    """
    key_hash = xxhash64(lit("sample"), key)
    fraction = limit / max(df.count(), 1)
    return df.where(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(limit)


def sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` rows of `doc_id` and `label`, dropping null and conflicting labels."""
    valid = labels.where(
        col("doc_id").isNotNull() & col("label").cast("int").isin(0, 1)
    )
    consensus = valid.groupBy("doc_id").agg(
        avg(col("label").cast("int")).alias("label")
    )
    consensus = consensus.where("label IN (0, 1)").withColumn(
        "label", col("label").cast("int")
    )
    return bounded_sample(consensus, "doc_id", limit)


def collect_matrix(df: DataFrame) -> np.ndarray:
    """Collect a small numeric DataFrame as a float64 matrix, sorted for reproducible fits."""
    columns = [column.to_numpy().astype(float) for column in df.toArrow().columns]
    return np.column_stack(columns)[np.lexsort(columns)]


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_lasso_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float, ridge: float = 1e-6
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights that minimise mean log loss plus `penalty` times the L1 norm.

    Targets may be probabilities. The small `ridge` (L2) penalty keeps the solution finite when all
    targets are equal. Takes proximal Newton steps until the objective stops decreasing.
    """
    design = np.column_stack(
        [np.ones(len(features), np.float32), features.astype(np.float32)]
    )
    penalties = np.r_[0, np.full(features.shape[1], penalty)]

    def margins(weights: np.ndarray) -> np.ndarray:
        return (design @ weights.astype(np.float32)).astype(float)

    def objective(weights: np.ndarray) -> float:
        log_odds = margins(weights)
        loss = np.mean(np.logaddexp(0, log_odds) - targets * log_odds)
        return loss + penalties @ abs(weights) + ridge / 2 * weights @ weights

    weights, improvement = np.zeros(design.shape[1]), np.inf
    while improvement > _TOLERANCE:
        fitted = probability(margins(weights))
        gradient = (fitted - targets).astype(np.float32) @ design / len(
            design
        ) + ridge * weights
        active = np.flatnonzero((weights != 0) | (abs(gradient) > penalties))
        scaled = design[:, active]
        scaled *= np.sqrt(fitted * (1 - fitted) / len(design))[:, None]
        hessian = scaled.T @ scaled + ridge * np.eye(len(active))
        step = np.zeros_like(weights)
        step[active] = _newton_step(
            weights[active], gradient[active], hessian, penalties[active]
        )
        prev_objective = objective(weights)
        while (improvement := prev_objective - objective(weights + step)) < 0:
            step /= 2
        weights += step
    return float(weights[0]), weights[1:]


def _newton_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the penalised quadratic approximation of the loss by coordinate descent."""
    new_weights = weights.copy()
    gradient = gradient.copy()
    max_change = np.inf
    while max_change > _TOLERANCE:
        max_change = 0.0
        for j, curvature in enumerate(hessian.diagonal()):
            rho = curvature * new_weights[j] - gradient[j]
            delta = (
                np.copysign(max(abs(rho) - penalties[j], 0), rho) / curvature
                - new_weights[j]
            )
            if delta:
                new_weights[j] += delta
                gradient += delta * hessian[j]
                max_change = max(max_change, curvature * delta**2)
    return new_weights - weights
