"""Row segmentation with k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.operators.classifiers import (
    TrainingError,
    repartition_deterministically,
)
from emberwatch.operators.features import (
    ROW_COUNT_COLUMN,
    Scaler,
    count_combinations,
    mean_of_cells,
)
from emberwatch.operators.joins import lookup_join
from emberwatch.session import run_concurrently
from emberwatch.sources.scratch import materialize

NUM_INITIALIZATIONS = 3
MAX_ATTEMPTS = 10
MAX_ITERATIONS = 500


def with_segments(
    df: DataFrame, columns: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Add a one-based ``segment`` and the ``distance`` to its centroid in standardized units.

    Produces ``k`` non-empty segments, or one per distinct point if there are fewer, ordered by the
    sum of their centroid coordinates. K-means runs on the distinct points, weighted by row count.
    ``df`` is read twice and must have no nulls in ``columns``.
    """
    cells = materialize(count_combinations(df, columns))
    cell_count = cells.count()
    scaler = Scaler.fit(cells, columns)
    points = repartition_deterministically(cells, cell_count).withColumn(
        "point", F.array(*map(scaler.z_score, columns))
    )
    if cell_count <= k:
        assignments = points.withColumn(
            "cluster", F.row_number().over(Window.orderBy(*columns))
        )
    else:
        assignments = _fit_best_kmeans(points, k, seed)

    dimensions = range(len(columns))
    point, centroid = F.col("point"), F.col("centre")
    means = F.array(*(mean_of_cells(point[i]) for i in dimensions))
    segment_window = Window.orderBy(
        F.round(sum(centroid[i] for i in dimensions), 9), "cluster"
    )
    centroids = (
        assignments.groupBy("cluster")
        .agg(means.alias("centre"))
        .withColumn("segment", F.row_number().over(segment_window))
    )
    segments = assignments.join(F.broadcast(centroids), "cluster").select(
        *columns,
        "segment",
        F.sqrt(sum((point[i] - centroid[i]) ** 2 for i in dimensions)).alias(
            "distance"
        ),
    )
    return lookup_join(df, materialize(segments), columns).select(
        *df.columns, "segment", "distance"
    )


def _fit_best_kmeans(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Assign points using the lowest-cost random restart that converged to ``k`` clusters."""
    vectors = points.withColumn("features", array_to_vector(F.col("point")))

    def make_fit_task(seed_offset: int):
        estimator = KMeans(
            k=k,
            initMode="random",
            tol=1e-9,
            maxIter=MAX_ITERATIONS,
            seed=seed + seed_offset,
            weightCol=ROW_COUNT_COLUMN,
            predictionCol="cluster",
        )
        return lambda: estimator.fit(vectors)

    def is_valid_model(model: KMeansModel) -> bool:
        summary = model.summary
        return (
            summary.numIter < MAX_ITERATIONS
            and sum(map(bool, summary.clusterSizes)) == k
        )

    for attempt in range(MAX_ATTEMPTS):
        seed_offsets = range(
            attempt * NUM_INITIALIZATIONS, (attempt + 1) * NUM_INITIALIZATIONS
        )
        models = run_concurrently(points.sparkSession, map(make_fit_task, seed_offsets))
        if valid_models := list(filter(is_valid_model, models)):
            best_model = min(
                valid_models,
                key=lambda model: float(f"{model.summary.trainingCost:.9e}"),
            )
            return best_model.transform(vectors).drop("features")
    raise TrainingError(f"no start converged on {k} non-empty segments")
