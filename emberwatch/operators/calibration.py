"""Probability calibration: reliability bins and isotonic regression."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwatch.operators.curves import score_tally
from emberwatch.operators.frames import union_all
from emberwatch.operators.slices import SLICE_COLUMN, Slices
from emberwatch.sources.scratch import materialize

_RUNS_PER_MERGE = 16


def calibration_bins(
    df: DataFrame, label: str, probability: str, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compare predicted and observed risk per group and equal-width bin (zero-based ``bin_no``).

    Returns ``cases``, ``positives``, ``mean_probability``, ``positive_share`` and ``brier``.
    """
    predicted = F.col(probability)
    # Compare against the edges instead of multiplying, so boundary values land in the upper bin.
    bin_no = sum(
        ((predicted >= edge / bins).cast("int") for edge in range(1, bins)), F.lit(0)
    )
    return df.groupBy(*by, bin_no.alias("bin_no")).agg(
        F.count("*").alias("cases"),
        F.sum(label).alias("positives"),
        F.avg(predicted).alias("mean_probability"),
        F.avg(label).alias("positive_share"),
        F.avg((predicted - F.col(label)) ** 2).alias("brier"),
    )


def isotonic_calibration(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``cases`` and the ``calibrated`` probability per group and distinct ``score``.

    Fits the non-decreasing function of the score that minimizes squared error. The pool adjacent
    violators algorithm (PAVA) is order-independent, so each slice of the score range is pooled
    separately, followed by progressively longer runs of adjacent slices. Blocks have distinct
    rates, so n cases produce at most about n^(2/3) blocks. Each score is assigned the rate of the
    last block that starts at or below it.
    """
    cases = F.col("positives") + F.col("negatives")
    score_counts = materialize(
        score_tally(df, label, score, by).select(
            *by, "score", "positives", cases.alias("cases")
        )
    )
    slices = Slices.plan(score_counts, by, ["score"])
    sliced = slices.label(score_counts)
    blocks = _pool_adjacent_violators(sliced, [*by, SLICE_COLUMN])
    slices_per_run = 1
    while slices_per_run <= len(slices.cuts):
        slices_per_run *= _RUNS_PER_MERGE
        runs = blocks.drop("rate").withColumn(
            "_run", F.floor(F.col(SLICE_COLUMN) / slices_per_run)
        )
        blocks = _pool_adjacent_violators(runs, [*by, "_run"])

    merged = union_all(
        [blocks.select(*by, SLICE_COLUMN, "score", "rate"), sliced.drop("positives")]
    )
    score_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy(
        "score", F.asc_nulls_first("cases")
    )
    fill_window = score_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        merged.withColumn(
            "calibrated", F.last("rate", ignorenulls=True).over(fill_window)
        )
        .where(F.isnotnull("cases"))
        .select(*by, "score", "cases", "calibrated")
    )


def _pool_adjacent_violators(
    runs: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Pool adjacent score ranges until their positive rates are strictly increasing.

    Returns one row per block and slice, with its minimum score, counts and the overall block rate.
    """

    def pool_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("score", ignore_index=True)
        block_starts = np.arange(len(pdf))
        positives = pdf["positives"].to_numpy()
        cases = pdf["cases"].to_numpy()
        while True:
            rates = positives / cases
            boundaries = np.flatnonzero(np.diff(rates, prepend=-1.0) > 0)
            if len(boundaries) == len(block_starts):
                break
            block_starts = block_starts[boundaries]
            positives = np.add.reduceat(positives, boundaries)
            cases = np.add.reduceat(cases, boundaries)

        segment_starts = np.union1d(
            block_starts, np.flatnonzero(np.diff(pdf[SLICE_COLUMN], prepend=-1))
        )
        return pdf.iloc[segment_starts].assign(
            positives=np.add.reduceat(pdf["positives"].to_numpy(), segment_starts),
            cases=np.add.reduceat(pdf["cases"].to_numpy(), segment_starts),
            rate=rates[np.searchsorted(block_starts, segment_starts, side="right") - 1],
        )

    schema = StructType(list(runs.schema)).add("rate", "double")
    return runs.groupBy(*group_columns).applyInPandas(pool_group, schema)
