"""Random forest training on pre-aggregated data, with row-level bootstrap sampling.

MLlib's bootstrap samples each row Poisson(1) times. A tree cannot distinguish n identical rows and
depends only on the sum of their sample counts, which is Poisson(n). One draw per distinct
combination and tree is therefore equivalent, and its cost scales with combinations, not rows.

MLlib does not support per-tree weights, so its algorithm is reimplemented here, training all trees
together at one level per pass. Tasks compute histograms over bounded blocks of combinations, which
are shuffled by tree, merged and searched for splits. Only the nodes are collected to the driver,
and they are converted to a standard MLlib model.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.operators.distributions import count_metric_values
from emberwatch.operators.features import ROW_COUNT_COLUMN
from emberwatch.operators.frames import create_small_dataframe
from emberwatch.operators.slices import (
    next_non_null,
    running_sum,
    scan_value_counts,
    group_aggregate,
)
from emberwatch.session import run_concurrently
from emberwatch.sources.files import OwnedFolder
from emberwatch.sources.scratch import materialize, scratch_scope, shared_folder

CELLS_PER_BLOCK = 50_000

# Node i is the root of tree i; the remaining nodes follow in level order. Rows above ``bin`` go to
# node ``left + 1``. A leaf has zero ``gain``, and its ``left`` points to itself.
_NODE_INDEX_FIELDS = [(name, "i4") for name in ("tree", "left", "feature", "bin")]
_NODE_DTYPE = np.dtype(
    [*_NODE_INDEX_FIELDS, ("gain", "f8"), ("zeros", "i8"), ("ones", "i8")]
)
_LAST_BIN = 2**31 - 1
_HISTOGRAM_COLUMNS = ("places", "zeros", "ones")
_SPLIT_COLUMNS = ("node", "feature", "bin", "zeros", "ones", "left_zeros", "left_ones")


def grow_forest(
    estimator: RandomForestRegressor,
    counts_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    class_weights: Mapping[int, float],
) -> RandomForestRegressionModel:
    """Train a forest with ``estimator``'s params on materialized ``count_combinations`` output.

    Labels must be 0 or 1, and the feature subset strategy must be a number of features. The result
    is deterministic for the same data and seed, regardless of the cluster or input order.
    """
    depths = [estimator.getMaxDepth()]
    (forest,) = grow_forests(
        estimator, depths, counts_df, features, label_col, class_weights
    )
    return forest


def grow_forests(
    estimator: RandomForestRegressor,
    depths: Sequence[int],
    counts_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    class_weights: Mapping[int, float],
) -> list[RandomForestRegressionModel]:
    """Return the ``grow_forest`` model for each maximum depth, training only the deepest.

    Sampling and splits never depend on deeper levels, so each shallower forest is an exact
    snapshot of the deepest one at that depth.
    """
    input_cols = [f"x{i}" for i in range(len(features))]
    values = (
        F.col(name).cast("double").alias(x) for name, x in zip(features, input_cols)
    )
    counts_df = counts_df.select(
        *values,
        F.col(label_col).cast("int").alias("label"),
        F.col(ROW_COUNT_COLUMN).cast("long"),
    )
    num_trees = estimator.getNumTrees()
    max_depth = max(depths)
    subset_size = int(estimator.getFeatureSubsetStrategy())
    seed = estimator.getSeed() % 2**64
    rng = np.random.default_rng(seed)

    with scratch_scope():
        thresholds = _compute_split_thresholds(
            counts_df, input_cols, estimator.getMaxBins()
        )
        blocks = _build_blocks(counts_df, num_trees)
        nodes, num_active = _create_leaves(np.arange(num_trees), 0), num_trees
        nodes_by_depth = dict.fromkeys(depths, nodes)
        # Even at depth 0, one pass is needed to compute the class counts of the roots.
        for level in range(max(max_depth, 1)):
            feature_subsets = rng.random((num_active, len(input_cols))).argsort(1)[
                :, :subset_size
            ]
            histograms = _compute_histograms(
                blocks, thresholds, nodes, feature_subsets, seed
            )
            best_splits_df = _best_splits(
                histograms, _histogram_shape(nodes, thresholds), class_weights
            )
            best_splits = best_splits_df.toArrow().sort_by("node").to_pandas()
            for count_col in ("zeros", "ones"):
                nodes[count_col][best_splits["node"]] = best_splits[count_col]
            splits = best_splits[best_splits["gain"] > 0]
            if splits.empty or not max_depth:
                break
            nodes, num_active = _apply_splits(nodes, splits), 2 * len(splits)
            nodes_by_depth |= {depth: nodes for depth in depths if depth > level}

    def build_model(depth: int) -> RandomForestRegressionModel:
        nodes_df = _build_node_table(
            counts_df.sparkSession, nodes_by_depth[depth], thresholds, class_weights
        )
        return _to_mllib_model(
            nodes_df, estimator.copy({estimator.maxDepth: depth}), len(features)
        )

    return run_concurrently(
        counts_df.sparkSession, (partial(build_model, depth) for depth in depths)
    )


def _compute_split_thresholds(
    counts_df: DataFrame, input_cols: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Return each feature's split thresholds: the midpoints between adjacent distinct values.

    Features with more than ``max_bins`` distinct values are split only at quantile boundaries.
    """
    ranked = scan_value_counts(
        count_metric_values(counts_df, input_cols, weight=ROW_COUNT_COLUMN),
        ["metric"],
        "value",
        through=running_sum("rows"),
        n=group_aggregate(F.sum, "rows"),
        levels=group_aggregate(F.sum, F.lit(1)),
        next_value=next_non_null("value"),
        next_rows=next_non_null("rows"),
    )
    midranks = (
        F.col("through") - F.col("rows") / 2,
        F.col("through") + F.col("next_rows") / 2,
    )
    current_bin, next_bin = (
        F.floor(midrank / F.col("n") * max_bins) for midrank in midranks
    )
    is_boundary = F.isnotnull("next_value") & (
        (F.col("levels") <= max_bins) | (current_bin < next_bin)
    )
    thresholds = (
        ranked.where(is_boundary)
        .selectExpr("metric", "(value + next_value) / 2")
        .collect()
    )
    return [
        np.sort([threshold for metric, threshold in thresholds if metric == name])
        for name in input_cols
    ]


def _build_blocks(counts_df: DataFrame, trees: int) -> DataFrame:
    """Materialize work units: a ``block``, its combinations (``cells``) and assigned ``trees``.

    Block membership and sort order depend only on the data. With fewer blocks than cores, each
    block is replicated and the trees are divided among the replicas; sampling is unaffected.
    """
    num_blocks = math.ceil(counts_df.count() / CELLS_PER_BLOCK)
    num_replicas = min(
        trees,
        math.ceil(counts_df.sparkSession.sparkContext.defaultParallelism / num_blocks),
    )
    block_id = F.pmod(F.xxhash64(*counts_df.columns), F.lit(num_blocks)).alias("block")
    sorted_rows = F.sort_array(F.collect_list(F.struct(*counts_df.columns))).alias(
        "cells"
    )
    blocks = counts_df.groupBy(block_id).agg(sorted_rows)
    replicated = blocks.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    assigned_trees = F.sequence("share", F.lit(trees - 1), F.lit(num_replicas)).alias(
        "trees"
    )
    repartitioned = replicated.repartitionByRange(
        num_blocks * num_replicas, "block", "share"
    )
    return materialize(repartitioned.select("block", assigned_trees, "cells"))


def _histogram_shape(
    nodes: np.ndarray, thresholds: list[np.ndarray]
) -> tuple[int, int, int]:
    """Return the shape (nodes, features, bins). ``places`` holds flat indices into this shape."""
    return len(nodes), len(thresholds), max(map(len, thresholds)) + 1


def _compute_histograms(
    blocks: DataFrame,
    thresholds: list[np.ndarray],
    nodes: np.ndarray,
    feature_subsets: np.ndarray,
    seed: int,
) -> DataFrame:
    """Compute a sparse histogram of the active nodes for each block and ``tree``.

    ``zeros`` and ``ones`` hold the sampled class counts at the flat indices in ``places``. The
    active nodes are the last entries of ``nodes``, and ``feature_subsets`` has one row for each.
    """
    left, feature, split_bin = (
        nodes[name].copy() for name in ("left", "feature", "bin")
    )
    first_active = len(nodes) - len(feature_subsets)
    shape = _histogram_shape(nodes, thresholds)

    # Nested functions are serialized by value, so executors do not need the package installed.
    def compute_tree_histogram(
        tree: int, bins: np.ndarray, labels: np.ndarray, sample_counts: np.ndarray
    ) -> list:
        row_idx = np.flatnonzero(sample_counts)
        node = np.full(len(row_idx), tree)
        while len(row_idx) and node[0] < first_active:
            child = left[node] + (bins[feature[node], row_idx] > split_bin[node])
            is_internal = child != node
            row_idx = row_idx[is_internal]
            node = child[is_internal]
        node -= first_active
        sample_weights = sample_counts[row_idx].astype(float)
        base_idx = node * (2 * shape[-1]) + labels[row_idx]
        histograms = []
        for features in feature_subsets.T:
            row_bins = bins.ravel()[features[node] * len(sample_counts) + row_idx]
            codes, uniques = pd.factorize(base_idx + 2 * row_bins, size_hint=shape[-1])
            counts = np.bincount(codes, sample_weights).astype(np.int64)
            active_idx, bin_idx, is_positive = np.unravel_index(
                uniques, (len(feature_subsets), shape[-1], 2)
            )
            flat_indices = np.ravel_multi_index(
                (first_active + active_idx, features[active_idx], bin_idx), shape
            )
            histograms.append(
                [flat_indices, counts * (1 - is_positive), counts * is_positive]
            )
        return [pa.ListArray.from_arrays([0, len(a)], a) for a in np.hstack(histograms)]

    def compute_block_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, trees, combinations in zip(*batch.columns):
                *values, labels, row_counts = (
                    field.to_numpy() for field in combinations.values.flatten()
                )
                if not np.isfinite(values).all():
                    raise ValueError("the features of a forest must be finite")
                bins = np.array(
                    [np.searchsorted(*pair) for pair in zip(thresholds, values)]
                )
                for tree in trees.as_py():
                    seed_sequence = np.random.SeedSequence(
                        seed, spawn_key=(tree, block_id.as_py())
                    )
                    sample_counts = np.random.default_rng(seed_sequence).poisson(
                        row_counts
                    )
                    histogram = compute_tree_histogram(
                        tree, bins, labels, sample_counts
                    )
                    yield pa.record_batch(
                        [[tree], *histogram], ["tree", *_HISTOGRAM_COLUMNS]
                    )

    array_fields = ", ".join(f"{name} array<long>" for name in _HISTOGRAM_COLUMNS)
    return blocks.mapInArrow(compute_block_histograms, f"tree long, {array_fields}")


def _total_weight_and_positive_share(
    zeros: Column, ones: Column, weights: Mapping[int, float]
) -> tuple[Column, Column]:
    """Return the weighted sum of the class counts and the fraction contributed by class 1."""
    positive = ones * weights.get(1, 0.0)
    total = zeros * weights.get(0, 0.0) + positive
    return total, F.coalesce(F.try_divide(positive, total), F.lit(0.0))


def _best_splits(
    tally: DataFrame, shape: tuple[int, int, int], weights: Mapping[int, float]
) -> DataFrame:
    """Return the class counts and the split with the largest variance reduction per ``node``.

    Ties go to the first split. Each tree's histograms are merged incrementally, so task memory
    does not grow with the number of blocks.
    """
    negative_weight, positive_weight = (float(weights.get(c, 0)) for c in (0, 1))

    def find_group_starts(sorted_keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.diff(sorted_keys, prepend=-1))

    def merge_histograms(acc: np.ndarray, histogram: np.ndarray) -> np.ndarray:
        combined = np.hstack([acc, histogram])
        combined = combined.take(combined[0].argsort(kind="stable"), axis=1)
        starts = find_group_starts(combined[0])
        return np.vstack(
            [combined[0, starts], np.add.reduceat(combined[1:], starts, axis=1)]
        )

    def compute_weighted_stats(
        zeros: np.ndarray, ones: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive = ones * positive_weight
        total = zeros * negative_weight + positive
        return total, np.divide(
            positive, total, out=np.zeros_like(total), where=total > 0
        )

    def find_tree_splits(
        flat_indices: np.ndarray, counts: np.ndarray
    ) -> list[np.ndarray]:
        starts = find_group_starts(flat_indices // shape[-1])
        num_bins = np.diff(starts, append=len(flat_indices))
        cumulative = counts.cumsum(1)
        left_counts = cumulative - (cumulative - counts)[:, starts].repeat(
            num_bins, axis=1
        )
        node_counts = np.add.reduceat(counts, starts, axis=1).repeat(num_bins, axis=1)
        left_weight, left_share = compute_weighted_stats(*left_counts)
        right_weight, right_share = compute_weighted_stats(*(node_counts - left_counts))
        gain = (
            left_weight
            * right_weight
            * ((left_share - right_share) / (left_weight + right_weight)) ** 2
        )
        node, *split = np.unravel_index(flat_indices, shape)
        best_idx = np.lexsort((-gain, node))[find_group_starts(node)]
        return [
            column[best_idx]
            for column in (node, *split, *node_counts, *left_counts, gain)
        ]

    def find_partition_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = (
            (tree.as_py(), np.array([array.values.to_numpy() for array in arrays]))
            for batch in batches
            for tree, *arrays in zip(*batch.columns)
        )
        for _, group in groupby(histograms, itemgetter(0)):
            merged = reduce(
                merge_histograms,
                map(itemgetter(1), group),
                np.empty((len(_HISTOGRAM_COLUMNS), 0), np.int64),
            )
            yield pa.record_batch(
                find_tree_splits(merged[0], merged[1:]), [*_SPLIT_COLUMNS, "gain"]
            )

    by_tree = tally.repartition("tree").sortWithinPartitions("tree")
    long_fields = ", ".join(f"{name} long" for name in _SPLIT_COLUMNS)
    return by_tree.mapInArrow(find_partition_splits, f"{long_fields}, gain double")


def _create_leaves(trees: np.ndarray, first: int) -> np.ndarray:
    """Create an empty leaf for each entry in ``trees``, with node IDs starting at ``first``."""
    leaves = np.zeros(len(trees), _NODE_DTYPE)
    leaves["tree"], leaves["left"], leaves["bin"] = (
        trees,
        first + np.arange(len(trees)),
        _LAST_BIN,
    )
    return leaves


def _apply_splits(nodes: np.ndarray, splits: pd.DataFrame) -> np.ndarray:
    """Return a copy of ``nodes`` with the splits applied and two leaves appended per split."""
    parents = splits["node"].to_numpy()
    first_child = len(nodes)
    nodes = np.concatenate(
        [nodes, _create_leaves(nodes["tree"][parents].repeat(2), first_child)]
    )
    nodes["left"][parents] = np.arange(first_child, len(nodes), 2)
    for name in ("feature", "bin", "gain"):
        nodes[name][parents] = splits[name]
    for count_col in ("zeros", "ones"):
        nodes[count_col][first_child::2] = splits[f"left_{count_col}"]
        nodes[count_col][first_child + 1 :: 2] = (
            splits[count_col] - splits[f"left_{count_col}"]
        )
    return nodes


def _build_node_table(
    spark: SparkSession,
    nodes: np.ndarray,
    thresholds: list[np.ndarray],
    weights: Mapping[int, float],
) -> DataFrame:
    """Convert the nodes to MLlib's saved forest schema, with zero-based IDs within each tree."""
    nodes_pdf = pd.DataFrame(nodes)
    nodes_pdf["id"] = nodes_pdf.groupby("tree").cumcount().astype("i4")
    nodes_pdf["left"] = nodes_pdf["id"].to_numpy()[nodes["left"]]
    nodes_pdf["threshold"] = 0.0
    for feature, feature_thresholds in enumerate(thresholds):
        splits_on_feature = (nodes["gain"] > 0) & (nodes["feature"] == feature)
        nodes_pdf.loc[splits_on_feature, "threshold"] = feature_thresholds[
            nodes["bin"][splits_on_feature]
        ]

    def if_split(value: Column, otherwise: Column | int = -1) -> Column:
        return F.when(F.col("gain") > 0, value).otherwise(otherwise)

    weight, positive_share = _total_weight_and_positive_share(
        F.col("zeros"), F.col("ones"), weights
    )
    split = F.struct(
        if_split(F.col("feature")).alias("featureIndex"),
        if_split(F.array("threshold"), F.array()).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        "id",
        positive_share.alias("prediction"),
        (positive_share * (1 - positive_share)).alias("impurity"),
        F.array(weight, weight * positive_share, weight * positive_share).alias(
            "impurityStats"
        ),
        (F.col("zeros") + F.col("ones")).alias("rawCount"),
        if_split(F.col("gain")).alias("gain"),
        if_split(F.col("left")).alias("leftChild"),
        if_split(F.col("left") + 1).alias("rightChild"),
        split.alias("split"),
    )
    nodes_df = spark.createDataFrame(pa.Table.from_pandas(nodes_pdf)).repartition(
        "tree"
    )
    return nodes_df.select(F.col("tree").alias("treeID"), node.alias("nodeData"))


def _to_mllib_model(
    nodes: DataFrame, estimator: RandomForestRegressor, features: int
) -> RandomForestRegressionModel:
    """Save the nodes as a forest and load it, as MLlib has no other public API to import trees."""
    spark = nodes.sparkSession
    num_trees = estimator.getNumTrees()

    def build_metadata(model_type: str, uid: str, params: dict, **extra: int) -> str:
        model_info = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "uid": uid,
        }
        common_fields = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "defaultParamMap": {},
        }
        return json.dumps({**model_info, **common_fields, "paramMap": params, **extra})

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    forest_metadata = build_metadata(
        "RandomForest", estimator.uid, params, numFeatures=features, numTrees=num_trees
    )
    tree_params = {
        name: params[name] for name in ("featuresCol", "predictionCol", "maxDepth")
    }
    tree_rows = [
        (i, build_metadata("DecisionTree", f"tree_{i}", tree_params), 1.0)
        for i in range(num_trees)
    ]
    trees_metadata = create_small_dataframe(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    folder = OwnedFolder(shared_folder(spark), "forest")
    try:
        nodes.write.parquet((folder / "data").path)
        trees_metadata.write.parquet((folder / "treesMetadata").path)
        (folder / "metadata" / "part-00000").create(forest_metadata)
        return RandomForestRegressionModel.load(folder.path)
    finally:
        folder.remove()
