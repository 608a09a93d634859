"""Ridge regression with a separate model for each group in a DataFrame.

With few features, the model can be solved directly from means and covariances. A single aggregation
therefore fits all groups and penalties, whereas MLlib would run a series of jobs for each.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmeter.functions.columns import alias_columns
from fieldmeter.functions.statistics import covariance, mean


def _covariance_column_name(row: str, column: str) -> str:
    return f"_cov_{row}_{column}"


@dataclass(frozen=True)
class Ridge:
    """A linear model with an intercept that minimizes the mean squared error plus an L2 penalty.

    The penalty multiplies the sum of squared weights, and features are not standardized. Fitted models are
    rows with ``penalty``, ``n_examples``, ``intercept`` and one ``weight_<feature>`` column per feature.
    """

    features: Sequence[str]
    label: str

    def fit(
        self,
        examples: DataFrame,
        group_by: Sequence[str],
        penalties: Sequence[float] = (1.0,),
    ) -> DataFrame:
        """Fit one model per ``group_by`` key and penalty. The examples must have finite features and labels."""
        if min(penalties) <= 0:
            raise ValueError(
                "penalties must be positive, or a constant feature would have no solution"
            )
        columns = [*self.features, self.label]
        moments = {f"_mean_{name}": mean(F.col(name)) for name in columns}
        moments |= {
            _covariance_column_name(a, b): covariance(F.col(a), F.col(b))
            for a, b in product(self.features, columns)
        }
        normal_equations = (
            examples.groupBy(*group_by)
            .agg(F.count("*").alias("n_examples"), *alias_columns(moments))
            .withColumn("penalty", F.explode(F.lit(list(penalties))))
            .withColumns(
                {
                    _covariance_column_name(name, name): F.col(
                        _covariance_column_name(name, name)
                    )
                    + F.col("penalty")
                    for name in self.features
                }
            )
        )

        weights = {
            name: F.col(_covariance_column_name(name, self.label))
            for name in self.features
        }
        weighted_sum_of_means = sum(
            weight * F.col(f"_mean_{name}") for name, weight in weights.items()
        )
        return self._solve(normal_equations).select(
            *group_by,
            "penalty",
            "n_examples",
            (F.col(f"_mean_{self.label}") - weighted_sum_of_means).alias("intercept"),
            *(weight.alias(f"weight_{name}") for name, weight in weights.items()),
        )

    def prediction(self) -> Column:
        """Return the prediction expression for examples that have been joined with their model."""
        return sum(
            (F.col(name) * F.col(f"weight_{name}") for name in self.features),
            F.col("intercept"),
        )

    def _solve(self, normal_equations: DataFrame) -> DataFrame:
        """Solve by Gauss-Jordan elimination. The penalty makes the matrix positive definite, so no pivot is 0."""
        for pivot_index, pivot in enumerate(self.features):
            updates = {}
            for row, column in product(
                self.features, [*self.features[pivot_index + 1 :], self.label]
            ):
                scaled = F.try_divide(
                    _covariance_column_name(pivot, column),
                    _covariance_column_name(pivot, pivot),
                )
                reduced = (
                    F.col(_covariance_column_name(row, column))
                    - F.col(_covariance_column_name(row, pivot)) * scaled
                )
                updates[_covariance_column_name(row, column)] = (
                    scaled if row == pivot else reduced
                )
            normal_equations = normal_equations.withColumns(updates)
        return normal_equations
