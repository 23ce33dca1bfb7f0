"""Distributed model fitting. Only parameters and aggregates are collected to the driver."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from itertools import combinations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, posexplode

log = logging.getLogger(__name__)

# Safety limit for fits that never converge. Most reach their tolerance within a tenth of this.
MAX_ITERATIONS = 500

_FINITE_DIFFERENCE_STEP = 1e-3


def warn_if_not_converged(model_name: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        log.warning(
            "The %s did not converge within %d iterations", model_name, MAX_ITERATIONS
        )


def fit_classifier(
    examples: DataFrame, num_features: int, path: str, *, penalty: float
) -> None:
    """Fit a logistic regression of the boolean ``label`` on ``features``, and save it to ``path``.

    One all-zero example per class provides Laplace smoothing: with empty or single-class input,
    the model is still defined and never predicts a probability of 0 or 1.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), num_features)), "id"
    )
    training = examples.select("features", col("label").cast("bigint")).union(prior)
    model = LogisticRegression(
        family="binomial", regParam=penalty, maxIter=MAX_ITERATIONS, tol=1e-4
    ).fit(training)
    warn_if_not_converged("classifier", model.summary.totalIterations)
    model.write().overwrite().save(path)


def with_probability(df: DataFrame, path: str, output_column: str) -> DataFrame:
    """Replace ``features`` with the positive-class probability from the classifier saved at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(df)
    return scored.select(
        *df.drop("features").columns,
        vector_to_array(col("probability"))[1].alias(output_column),
    )


def maximise_likelihood(
    df: DataFrame, log_likelihood: Column, initial_params: Mapping[str, float]
) -> dict[str, float]:
    """Estimate positive parameters by maximum likelihood over the materialized ``df``, weighted by ``count``.

    ``log_likelihood`` refers to the parameters as columns. Newton's method runs in log space, regularized
    by a weak prior centred on ``initial_params``. One pass over the data evaluates all the
    finite-difference points needed for a step's gradient and Hessian.
    """
    prior_mean = np.log(list(initial_params.values()))
    deltas = np.eye(len(initial_params)) * _FINITE_DIFFERENCE_STEP
    axis_pairs = list(combinations(range(len(initial_params)), 2))
    offsets = np.array(
        [
            0 * prior_mean,
            *deltas,
            *-deltas,
            *(deltas[i] + deltas[j] for i, j in axis_pairs),
        ]
    )

    def evaluate_objective(centre: np.ndarray) -> np.ndarray:
        points = centre + offsets
        exploded = df.select(
            "*", posexplode(lit(np.exp(points).tolist())).alias("probe", "point")
        )
        exploded = exploded.withColumns(
            {name: col("point")[axis] for axis, name in enumerate(initial_params)}
        )
        sums = dict(
            exploded.groupBy("probe")
            .agg(F.sum(col("count") * log_likelihood))
            .collect()
        )
        return np.array(
            [
                sums.get(index, 0.0) - 0.05 * np.sum((p - prior_mean) ** 2)
                for index, p in enumerate(points)
            ]
        )

    log_params = prior_mean
    values = evaluate_objective(prior_mean)
    max_step = 1.5
    for _ in range(MAX_ITERATIONS):
        step = _newton_step(values, len(initial_params), axis_pairs)
        step *= max_step / max(np.abs(step).max(), max_step)
        if np.abs(step).max() < 0.02:
            break
        trial_values = evaluate_objective(log_params + step)
        if trial_values[0] > values[0]:
            log_params = log_params + step
            values = trial_values
        else:
            max_step = np.abs(step).max() / 3
    else:
        warn_if_not_converged("likelihood", MAX_ITERATIONS)
    return dict(zip(initial_params, np.exp(log_params).tolist()))


def _newton_step(
    values: np.ndarray, num_params: int, axis_pairs: list[tuple[int, int]]
) -> np.ndarray:
    """Compute a finite-difference Newton step. It is an ascent direction even where the objective is not concave."""
    centre, forward, backward, corners = np.split(
        values, [1, 1 + num_params, 1 + 2 * num_params]
    )
    second_diffs = np.diag(forward + backward - 2 * centre)
    for (i, j), corner in zip(axis_pairs, corners):
        second_diffs[i, j] = second_diffs[j, i] = (
            corner - forward[i] - forward[j] + centre[0]
        )
    eigenvalues, eigenvectors = np.linalg.eigh(
        second_diffs / _FINITE_DIFFERENCE_STEP**2
    )
    gradient = (forward - backward) / (2 * _FINITE_DIFFERENCE_STEP)
    return eigenvectors @ (
        eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-6)
    )
