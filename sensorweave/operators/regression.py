"""Per-group least-squares regression for a few features and any number of groups.

MLlib fits a single model to an entire table. This module computes each group's means and covariances,
which support partial aggregation, and solves the normal equations with Cramer's rule in a projection.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FEATURES = 4
# Features are treated as collinear if the determinant of their correlation matrix is below this threshold.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A linear regression of ``target`` on ``features`` with an intercept. All input columns must be non-null."""

    target: str
    features: Sequence[str]

    def __post_init__(self):
        if not 1 <= len(self.features) <= MAX_FEATURES:
            raise ValueError(
                f"Cramer's rule is practical for 1 to {MAX_FEATURES} features"
            )

    @property
    def covariances(self) -> list[str]:
        """Names of the covariance columns from :meth:`moments` that determine the slopes."""
        return [self._covariance(*pair) for pair in self._pairs()]

    def moments(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the row count (``observations``), means and covariances of each group."""
        return df.groupBy(*keys).agg(
            F.expr("count(*) AS observations"),
            *(
                F.expr(f"avg({name}) AS mean_{name}")
                for name in (*self.features, self.target)
            ),
            *(
                F.expr(f"covar_pop({a}, {b}) AS {self._covariance(a, b)}")
                for a, b in self._pairs()
            ),
        )

    def solve(self, moments: DataFrame, *, ridge: float = 0.0) -> DataFrame:
        """Add ``intercept`` and ``slope_{feature}`` columns, dropping groups without a unique solution.

        A positive ``ridge`` penalty is added to each feature's variance, which guarantees a unique solution.
        """
        matrix = [
            [
                f"({self._covariance(a, b)} + {float(ridge if a == b else 0)}D)"
                for b in self.features
            ]
            for a in self.features
        ]
        target_covariances = [
            self._covariance(name, self.target) for name in self.features
        ]
        slopes = [
            f"{_determinant([*matrix[:n], target_covariances, *matrix[n + 1 :]])} / _determinant AS slope_{name}"
            for n, name in enumerate(self.features)
        ]
        variance_product = " * ".join(row[n] for n, row in enumerate(matrix))
        weighted_mean_sum = " + ".join(
            f"slope_{name} * mean_{name}" for name in self.features
        )
        return (
            moments.selectExpr("*", f"{_determinant(matrix)} AS _determinant")
            .where(
                f"_determinant > {0.0 if ridge else _SINGULARITY_TOLERANCE}D * {variance_product}"
            )
            .selectExpr("*", *slopes)
            .selectExpr("*", f"mean_{self.target} - ({weighted_mean_sum}) AS intercept")
            .drop("_determinant", *self.covariances)
        )

    def prediction(self) -> Column:
        """Return the predicted target for rows already joined to their group's coefficients."""
        return F.expr(
            " + ".join(
                ["intercept", *(f"slope_{name} * {name}" for name in self.features)]
            )
        )

    def _pairs(self) -> list[tuple[str, str]]:
        feature_pairs = combinations_with_replacement(self.features, 2)
        return [*feature_pairs, *((name, self.target) for name in self.features)]

    @staticmethod
    def _covariance(col_a: str, col_b: str) -> str:
        return "_".join(["cov", *sorted((col_a, col_b))])


def _determinant(matrix: Sequence[Sequence[str]]) -> str:
    """Build SQL for the determinant of a matrix of SQL expressions, using Laplace expansion along the first row."""
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    minors = (
        _determinant([[*row[:n], *row[n + 1 :]] for row in other_rows])
        for n in range(len(first_row))
    )
    terms = (
        f"{'+-'[n % 2]} {first_row[n]} * {minor}" for n, minor in enumerate(minors)
    )
    return f"({' '.join(terms)})"
