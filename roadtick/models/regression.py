"""Ridge regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


def fit_linear(
    training_data: DataFrame, features: Sequence[str], target: str, ridge: float = 10.0
) -> Column:
    """Regress ``target`` on ``features`` (all non-null SQL expressions) and return the prediction column.

    The coefficients are solved in closed form from means and covariances computed in a single aggregation. An L2
    penalty with the weight of ``ridge`` rows handles constant and collinear features and limits overfitting on
    small training sets. The prediction is null if there are no training rows.
    """
    terms = [f"double({term})" for term in (*features, target)]
    upper_indices = np.triu_indices(len(terms))
    n_rows, means, covariances = (
        training_data.selectExpr(*[f"{term} AS t{i}" for i, term in enumerate(terms)])
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg(t{i})' for i in range(len(terms)))})",
            f"array({', '.join(f'covar_pop(t{i}, t{j})' for i, j in zip(*upper_indices))})",
        )
        .first()
    )
    if not n_rows:
        return lit(None).cast("double")

    cov_matrix = np.zeros((len(terms), len(terms)))
    cov_matrix[upper_indices] = cov_matrix.T[upper_indices] = covariances
    stddev = np.sqrt(np.diag(cov_matrix)[:-1])
    scale = np.divide(
        1, stddev, out=np.zeros_like(stddev), where=stddev > 1e-9 * np.abs(means[:-1])
    )
    corr_matrix = cov_matrix[:-1, :-1] * np.outer(scale, scale)
    penalty = ridge / n_rows * np.eye(len(features))
    weights = scale * np.linalg.solve(
        corr_matrix + penalty, scale * cov_matrix[:-1, -1]
    )
    effects = (
        f"double('{weight}') * ({term} - double('{mean}'))"
        for weight, term, mean in zip(weights, terms, means)
    )
    return expr(" + ".join([f"double('{means[-1]}')", *effects]))
