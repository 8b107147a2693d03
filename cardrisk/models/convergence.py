"""Fit estimators to a convergence tolerance, raising an error if they do not converge."""

from pyspark.ml import Estimator, Model
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame

# Spark's estimators require an iteration limit. Reaching it is treated as an error.
MAX_ITERATIONS = 10_000


def iterations(model: Model) -> int:
    """Return the number of training iterations of a fitted model."""
    summary = model.summary
    return (
        summary.numIter if isinstance(model, KMeansModel) else summary.totalIterations
    )


def fit_to_tolerance[M: Model](
    estimator: Estimator[M], rows: DataFrame, tolerance: float
) -> M:
    """Fit until the estimator's own convergence metric falls below ``tolerance``."""
    model = estimator.fit(
        rows, {estimator.tol: tolerance, estimator.maxIter: MAX_ITERATIONS}
    )
    if iterations(model) >= MAX_ITERATIONS:
        raise RuntimeError(
            f"no convergence to {tolerance} within {MAX_ITERATIONS} iterations"
        )
    return model
