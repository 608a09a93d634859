"""Tune MLlib regressors with cross-validation and compare them on a held-out test set."""

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmeter.config import SEED
from fieldmeter.functions.columns import row_hash
from fieldmeter.functions.statistics import r2
from fieldmeter.models.folds import N_FOLDS, assign_folds
from fieldmeter.workspace import create_local_df

REPORT_SCHEMA = "model string, best_params string, train_rows bigint, test_rows bigint, train_score double, test_score double"

# Display names for MLlib parameters in the report. Unlisted parameters keep their own name.
_PARAM_ALIASES = {"fitIntercept": "intercept", "maxDepth": "depth"}

_ROWS_PER_TASK = 250_000


class Candidate(NamedTuple):
    """An estimator that uses the default column names, and its hyperparameter grid."""

    estimator: Estimator
    grid: Mapping[str, Sequence[Any]]


class R2Evaluator(Evaluator):
    """R2 that, unlike MLlib's, is defined for a constant label: 1 if it is matched, otherwise 0."""

    def _evaluate(self, dataset: DataFrame) -> float:
        score = dataset.agg(r2(F.col("label"), F.col("prediction"))).first()[0]
        return math.nan if score is None else score


def default_candidates(seed: int = SEED) -> dict[str, Candidate]:
    """Return linear regression, decision tree and random forest candidates, each with a small parameter grid."""
    return {
        "linear": Candidate(
            LinearRegression(solver="normal"), {"fitIntercept": [True, False]}
        ),
        "tree": Candidate(DecisionTreeRegressor(seed=seed), {"maxDepth": [2, 4, 8]}),
        "forest": Candidate(
            RandomForestRegressor(numTrees=20, seed=seed), {"maxDepth": [4, 8]}
        ),
    }


def _tune(
    candidate: Candidate, train: DataFrame, test: DataFrame, n_folds: int
) -> tuple[str, float, float]:
    """Return a candidate's best parameters and its train and test scores after refitting on all training rows."""
    builder = ParamGridBuilder()
    for name, values in candidate.grid.items():
        builder.addGrid(candidate.estimator.getParam(name), list(values))
    grid, evaluator = builder.build(), R2Evaluator()
    cv_model = CrossValidator(
        estimator=candidate.estimator,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=n_folds,
        foldCol="fold",
        parallelism=len(grid),
    ).fit(train)
    best_param_map = grid[cv_model.avgMetrics.index(max(cv_model.avgMetrics))]
    best_params = ",".join(
        f"{_PARAM_ALIASES.get(param.name, param.name)}={str(value).lower()}"
        for param, value in best_param_map.items()
    )
    return (
        best_params,
        evaluator.evaluate(cv_model.transform(train)),
        evaluator.evaluate(cv_model.transform(test)),
    )


def evaluate_models(
    train: DataFrame,
    test: DataFrame,
    candidates: Mapping[str, Candidate],
    features: Sequence[str],
    label: str,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return one row per candidate with its best parameters and its train and test R2.

    Training rows are assigned to random folds unless they already have a ``fold`` from ``assign_folds`` or
    ``temporal_train_test_split``. Test rows are never used for fitting. Candidates are tuned in parallel.
    """
    spark = train.sparkSession
    if "fold" not in train.columns:
        columns = [F.col(name) for name in (*features, label)]
        train = assign_folds(
            train, [row_hash(columns, SEED), *columns], n_folds=n_folds
        )
    n_train, n_test = train.count(), test.count()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")

    # Random forest sampling depends on partitioning and row order, so fix both for reproducibility.
    repartitioned = train.repartition(
        n_train // _ROWS_PER_TASK + 1, "position"
    ).sortWithinPartitions("position")
    train = (
        assembler.transform(repartitioned)
        .select("features", F.col(label).alias("label"), "fold")
        .persist()
    )
    test = (
        assembler.transform(test)
        .select("features", F.col(label).alias("label"))
        .persist()
    )

    @inheritable_thread_target(spark)
    def evaluate_candidate(name: str) -> tuple:
        best_params, train_score, test_score = _tune(
            candidates[name], train, test, n_folds
        )
        return name, best_params, n_train, n_test, train_score, test_score

    try:
        with ThreadPoolExecutor() as pool:
            return create_local_df(
                spark, list(pool.map(evaluate_candidate, candidates)), REPORT_SCHEMA
            )
    finally:
        train.unpersist()
        test.unpersist()
