"""Class-weighted binary classifiers built on MLlib.

Rows with identical features and label are aggregated into one cell with a row count. Logistic
regression and the decision tree train on these cells with the counts as weights, which gives
exactly the same model as the raw rows at a cost nearly independent of table size. The random forest
bootstraps individual rows, so the cells are expanded for MLlib; above ``MAX_SINGLE_ROWS``,
``forests`` draws the same bootstrap directly from the cells.

Trees are trained with MLlib's regressors on the 0/1 label. The label's variance is half its Gini
impurity, so the splits and feature importances match a Gini classifier, and each leaf predicts its
weighted fraction of class 1. MLlib's classifiers would also merge sibling leaves that predict the
same class, coarsening the probabilities used to rank the watchlist.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.operators.features import (
    ROW_COUNT_COLUMN,
    Scaler,
    balanced_weights,
    count_combinations,
    class_weight_column,
)
from emberwatch.operators.forests import grow_forests
from emberwatch.session import shuffle_partitions, run_concurrently
from emberwatch.sources.scratch import materialize

# Enough bins to split between any two consecutive scores on the 0.0 to 10.0 scale.
SPLIT_CANDIDATES = 128

TREE_DEPTH, FOREST_DEPTH, FOREST_TREES = 6, 8, 200
MAX_SINGLE_ROWS = 2_000_000
_ROWS_PER_BLOCK = 100_000

MAX_ITERATIONS = 1000
# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-6

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "weightCol": "_weight",
    "predictionCol": "_prediction",
}


class TrainingError(ValueError):
    """Raised when a model cannot be fitted to the training data."""


@dataclass(frozen=True)
class TrainingSet:
    """Materialized row counts per combination of numeric, non-null ``features`` and 0/1 ``label``."""

    cells: DataFrame
    features: Sequence[str]
    label: str
    class_rows: Mapping[int, int]
    cell_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        weight: str | None = None,
    ) -> "TrainingSet":
        """Build a training set from ``df``. ``weight`` names an optional frequency weight column."""
        cells = materialize(count_combinations(df, [*features, label], weight))
        cell_count, *class_counts = cells.agg(
            F.count("*"),
            *(
                F.sum(F.when(F.col(label) == c, F.col(ROW_COUNT_COLUMN)))
                for c in (0, 1)
            ),
        ).first()
        class_rows = {c: count or 0 for c, count in enumerate(class_counts)}
        return cls(cells, features, label, class_rows, cell_count)

    @property
    def rows(self) -> int:
        return sum(self.class_rows.values())

    @property
    def has_both_classes(self) -> bool:
        return all(self.class_rows.values())

    def require_both_classes(self) -> "TrainingSet":
        for label, row_count in self.class_rows.items():
            if not row_count:
                raise TrainingError(f"class {label} has no training rows")
        return self

    def sample(self, max_rows: int | None, seed: int) -> "TrainingSet":
        """Downsample to about ``max_rows`` rows if the training set exceeds that limit.

        Each cell's row count is scaled by the same fraction, with stochastic rounding.
        """
        if max_rows is None or self.rows <= max_rows:
            return self
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), *self.cells.columns), 11)
            / 2.0**53
        )
        sampled = self.cells.withColumn(
            ROW_COUNT_COLUMN,
            F.floor(F.col(ROW_COUNT_COLUMN) * (max_rows / self.rows) + uniform_draw),
        )
        return self.of(
            sampled.filter(F.col(ROW_COUNT_COLUMN) > 0),
            self.features,
            self.label,
            weight=ROW_COUNT_COLUMN,
        )


def fit_logistic(
    training: TrainingSet, c: float = 1.0, balanced: bool = True
) -> PipelineModel:
    """Fit an L2-regularized logistic regression on standardized features.

    Minimizes ``c`` times the weighted logistic loss plus half the sum of squared coefficients. The
    intercept is not penalized.
    """
    weighted = repartition_deterministically(
        _with_label_and_weight(training, training.cells, balanced), training.cell_count
    )
    scaler = Scaler.fit(training.cells, training.features)
    z_score_exprs = {f"_z_{name}": scaler.formula(name) for name in training.features}
    select_list = ", ".join(
        f"{formula} AS `{name}`" for name, formula in z_score_exprs.items()
    )
    standardizer = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    # MLlib averages the loss over the total weight, which equals the row count.
    estimator = LogisticRegression(
        regParam=1 / (c * training.rows),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        rawPredictionCol="_margins",
        probabilityCol="_probabilities",
        **_COLUMN_PARAMS,
    )
    return _fit_pipeline(
        weighted, [standardizer, _assembler(list(z_score_exprs))], estimator
    )


@dataclass(frozen=True)
class LogisticSolution:
    """Solver result. ``terms`` holds the intercept, then one coefficient per standardized feature."""

    terms: list[float]
    iterations: int
    converged: bool


def solve_logistic(training: TrainingSet, c: float = 1.0) -> LogisticSolution:
    """Refine the class-balanced ``fit_logistic`` coefficients to full precision for reporting.

    MLlib stops when the loss plateaus, at which point predictions are stable but the coefficients
    lack a few digits of precision. Two or three Newton steps, one aggregation each, recover them.
    """
    *preparation, model = fit_logistic(training, c).stages
    cells = PipelineModel(preparation).transform(
        _with_label_and_weight(training, training.cells)
    )
    x = ["1", *(f"`{name}`" for name in preparation[-1].getInputCols())]
    gradient_exprs = [f"sum(_weight * (_p - _label) * {a})" for a in x]
    hessian_exprs = [
        f"sum(_weight * _p * (1 - _p) * {min(a, b)} * {max(a, b)})"
        for a in x
        for b in x
    ]
    penalty = np.diag([0.0] + [1 / c] * len(training.features))

    terms = np.array([model.intercept, *model.coefficients])
    iterations = model.summary.totalIterations
    converged = False
    while not converged and iterations < MAX_ITERATIONS:
        margin = " + ".join(
            f"double('{term!r}') * {a}" for term, a in zip(terms.tolist(), x)
        )
        predictions = cells.withColumn("_p", 1 / (1 + F.exp(-F.expr(margin))))
        sums = np.array(
            predictions.selectExpr(*gradient_exprs, *hessian_exprs).first()
        ).reshape(-1, len(x))
        step = np.linalg.solve(sums[1:] + penalty, sums[0] + penalty @ terms)
        terms -= step
        iterations += 1
        converged = bool(np.abs(step).max() < _STEP_TOLERANCE)
    return LogisticSolution(terms.tolist(), iterations, converged)


def fit_tree(
    training: TrainingSet, seed: int, max_depth: int = TREE_DEPTH
) -> PipelineModel:
    """Fit a decision tree using Gini impurity and balanced class weights."""
    estimator = DecisionTreeRegressor(
        maxDepth=max_depth, maxBins=SPLIT_CANDIDATES, seed=seed, **_COLUMN_PARAMS
    )
    weighted = repartition_deterministically(
        _with_label_and_weight(training, training.cells), training.cell_count
    )
    return _fit_pipeline(weighted, [_assembler(training.features)], estimator)


def fit_forest(
    training: TrainingSet,
    seed: int,
    trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
    max_training_rows: int | None = None,
) -> PipelineModel:
    """Fit a random forest with balanced class weights.

    Each tree trains on its own bootstrap sample, and each split considers floor(sqrt(n)) of the n
    features. All rows are used regardless of table size, unless ``max_training_rows`` is set to
    downsample them.
    """
    (forest,) = fit_forests(training, seed, trees, [max_depth], max_training_rows)
    return forest


def fit_forests(
    training: TrainingSet,
    seed: int,
    trees: int,
    depths: Sequence[int],
    max_training_rows: int | None = None,
) -> list[PipelineModel]:
    """Fit one random forest per maximum depth in ``depths``. See ``fit_forest``.

    Above ``MAX_SINGLE_ROWS``, tree levels shared between the forests are trained only once.
    """
    make_estimator = partial(
        RandomForestRegressor,
        numTrees=trees,
        maxBins=SPLIT_CANDIDATES,
        featureSubsetStrategy=str(math.isqrt(len(training.features))),
        cacheNodeIds=True,
        seed=seed,
        **_COLUMN_PARAMS,
    )
    training = training.sample(max_training_rows, seed)
    make_assembler = partial(_assembler, training.features)
    if training.rows > MAX_SINGLE_ROWS:
        weights = balanced_weights(training.class_rows)
        forests = grow_forests(
            make_estimator(),
            depths,
            training.cells,
            training.features,
            training.label,
            weights,
        )
        return [PipelineModel([make_assembler(), forest]) for forest in forests]
    weighted = repartition_deterministically(
        _with_label_and_weight(training, _single_rows(training.cells)), training.rows
    )
    fit_tasks = (
        partial(
            _fit_pipeline, weighted, [make_assembler()], make_estimator(maxDepth=depth)
        )
        for depth in depths
    )
    return run_concurrently(weighted.sparkSession, fit_tasks)


def with_probability(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """Add a column with the predicted probability of class 1."""
    scored = model.transform(df)
    if "_probabilities" in scored.columns:
        scored = scored.withColumn(
            "_prediction", vector_to_array(F.col("_probabilities"))[1]
        )
    return scored.select(*df.columns, F.col("_prediction").alias(name, metadata={}))


def repartition_deterministically(cells: DataFrame, size: int) -> DataFrame:
    """Hash-partition and sort up to ``size`` distinct rows by all columns.

    MLlib seeds its RNG per partition, so reproducing a model requires the same partitioning and
    row order, independent of the cluster and the input order.
    """
    num_partitions = max(min(8, math.ceil(size / 500)), math.ceil(size / 100_000), 1)
    return cells.repartition(num_partitions, *cells.columns).sortWithinPartitions(
        *cells.columns
    )


def _single_rows(cells: DataFrame) -> DataFrame:
    """Explode cells into individual rows indexed by ``_copy``, splitting large cells across tasks."""
    last_index = F.col(ROW_COUNT_COLUMN) - 1
    block_start = F.col("_first")
    block_offsets = F.sequence(F.lit(0), last_index, F.lit(_ROWS_PER_BLOCK))
    blocks = cells.withColumn("_first", F.explode(block_offsets))
    copy_indices = F.sequence(
        block_start, F.least(block_start + _ROWS_PER_BLOCK - 1, last_index)
    )
    repartitioned = blocks.repartition(
        shuffle_partitions(cells.sparkSession), *blocks.columns
    )
    return (
        repartitioned.withColumn("_copy", F.explode(copy_indices))
        .drop("_first")
        .withColumn(ROW_COUNT_COLUMN, F.lit(1))
    )


def _with_label_and_weight(
    training: TrainingSet, cells: DataFrame, balanced: bool = True
) -> DataFrame:
    if not training.rows:
        raise TrainingError("there are no training rows")
    weights = balanced_weights(training.class_rows) if balanced else {0: 1.0, 1: 1.0}
    return cells.select(
        "*",
        F.col(training.label)
        .cast("double")
        .alias("_label", metadata=_BINARY_LABEL_METADATA),
        (class_weight_column(training.label, weights) * F.col(ROW_COUNT_COLUMN)).alias(
            "_weight"
        ),
    )


def _assembler(columns: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=list(columns), outputCol=_COLUMN_PARAMS["featuresCol"]
    )


def _fit_pipeline(
    cells: DataFrame, preparation: list[Transformer], estimator: Estimator
) -> PipelineModel:
    prepared = PipelineModel(preparation).transform(cells)
    return PipelineModel([*preparation, estimator.fit(prepared)])
