"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in a single task, which stalls on skewed data such as a shared
account with a third of all check-ins, or one model with a billion distinct scores. ``Slices``
range-partitions these groups into slices of roughly equal size. The window runs per slice, and
one summary row per slice propagates results between slices. Small groups are not split. The
result matches the standard window regardless of where the slice boundaries are.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from emberwatch.functions.numbers import as_column, is_low_cardinality_type
from emberwatch.session import shuffle_partitions
from emberwatch.sources.scratch import materialize

SLICE_COLUMN = "_slice"

MIN_SLICE_ROWS = 10_000
MAX_SLICES = 20_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 20

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: Column | str) -> Scan:
    """Build a scan for a non-null column's running sum per group, including the current row."""
    return Scan(
        within=lambda window: F.sum(column).over(window.rowsBetween(_FIRST, 0)),
        summary=lambda order: F.sum(column),
        across=lambda sums, window: F.sum(sums).over(window.rowsBetween(_FIRST, -1)),
        combine=lambda local, offset: local + F.coalesce(offset, F.lit(0)),
    )


def running_max(column: Column | str) -> Scan:
    """Build a scan for a column's running maximum per group, including the current row."""
    return Scan(
        within=lambda window: F.max(column).over(window.rowsBetween(_FIRST, 0)),
        summary=lambda order: F.max(column),
        across=lambda maxima, window: F.max(maxima).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=F.greatest,
    )


def group_aggregate(agg_fn: Callable, column: Column | str) -> Scan:
    """Build a scan that applies ``F.sum``, ``F.min`` or ``F.max`` over the whole group."""
    return Scan(
        within=lambda window: agg_fn(column).over(window.rowsBetween(_FIRST, _LAST)),
        summary=lambda order: agg_fn(column),
        across=lambda partials, window: agg_fn(partials).over(
            window.rowsBetween(_FIRST, _LAST)
        ),
        combine=lambda local, overall: F.coalesce(overall, local),
    )


def previous_non_null(column: Column | str) -> Scan:
    """Build a scan for the column's last non-null value before the current row."""
    return _nearest_non_null(as_column(column), "lag", F.max_by)


def next_non_null(column: Column | str) -> Scan:
    """Build a scan for the column's first non-null value after the current row."""
    return _nearest_non_null(as_column(column), "lead", F.min_by)


def _nearest_non_null(column: Column, fn_name: str, summary_fn: Callable) -> Scan:
    def lag_or_lead(value: Column, window: WindowSpec) -> Column:
        ignore_nulls = F.lit(True)
        return F.call_function(
            fn_name, value, F.lit(1), F.lit(None), ignore_nulls
        ).over(window)

    return Scan(
        within=lambda window: lag_or_lead(column, window),
        summary=lambda order: summary_fn(column, F.when(column.isNotNull(), order)),
        across=lag_or_lead,
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class Slices:
    """A range-partitioning plan for the large groups of a table.

    ``order`` lists non-null numeric or timestamp columns, sorted ascending. Each boundary in
    ``cuts`` is a group hash followed by one value per order column.
    """

    group: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple] = ()

    @classmethod
    def plan(
        cls, df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
    ) -> "Slices":
        """Choose slice boundaries from a bounded sample of keys. ``df`` is scanned twice.

        The sample only affects how work is distributed; every row is still processed.
        """
        row_count = df.count()
        num_tasks = shuffle_partitions(df.sparkSession)
        num_slices = min(
            _SLICES_PER_TASK * num_tasks, row_count // MIN_SLICE_ROWS, MAX_SLICES
        )
        if num_slices < 2:
            return cls(group_cols, order)
        keys = df.select(
            _group_hash(group_cols), *(_to_sort_key(df, name) for name in order)
        )
        fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
        samples = sorted(map(tuple, keys.sample(fraction, seed=0).collect()))
        step = max(1, len(samples) // num_slices)
        group_counts = Counter(sample[0] for sample in samples)
        boundaries = {
            sample for sample in samples[step::step] if group_counts[sample[0]] > step
        }
        return cls(group_cols, order, sorted(boundaries))

    @property
    def is_cut(self) -> Column:
        """Whether a row belongs to a group that is split into slices."""
        return _group_hash(self.group).isin(
            sorted({boundary[0] for boundary in self.cuts})
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, a slice ID that is non-decreasing in each group's sort order."""
        if not self.cuts:
            return df.withColumn(SLICE_COLUMN, F.lit(0))
        key_exprs = [
            _group_hash(self.group),
            *(_to_sort_key(df, name) for name in self.order),
        ]
        key = {f"_key_{i}": expr for i, expr in enumerate(key_exprs)}
        boundary_arrays = [_constant_array(values) for values in zip(*self.cuts)]

        def advance_search(acc: Column, step: Column) -> Column:
            boundary = [F.get(values, acc + step - 1) for values in boundary_arrays]
            return F.when(
                _is_at_or_after([*map(F.col, key)], boundary), acc + step
            ).otherwise(acc)

        # Binary search for the number of boundaries at or before the row. Keep it one expression:
        # with chained columns, Catalyst may inline each step into the next and blow up the plan.
        steps = [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        slice_id = F.when(
            self.is_cut, F.aggregate(F.lit(steps), F.lit(0), advance_search)
        )
        return (
            df.withColumns(key)
            .withColumn(SLICE_COLUMN, F.coalesce(slice_id, F.lit(0)))
            .drop(*key)
        )

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan. Rows in sliced groups are read twice."""
        sliced = self.label(df)
        row_window = Window.partitionBy(*self.group, SLICE_COLUMN).orderBy(*self.order)
        local_df = sliced.withColumns(
            {name: scan.within(row_window) for name, scan in scans.items()}
        )
        if not self.cuts:
            return local_df.drop(SLICE_COLUMN)

        summaries = (
            sliced.filter(self.is_cut)
            .groupBy(*self.group, SLICE_COLUMN)
            .agg(
                *(
                    scan.summary(F.struct(*self.order)).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        slice_window = Window.partitionBy(*self.group).orderBy(SLICE_COLUMN)
        join_keys = [*self.group, SLICE_COLUMN]
        cross_slice_df = summaries.select(
            *(F.col(key).alias(f"_of_{key}") for key in join_keys),
            *(
                s.across(F.col(name), slice_window).alias(f"_carried_{name}")
                for name, s in scans.items()
            ),
        )
        # Safe to broadcast: one row per slice, bounded by MAX_SLICES regardless of data size.
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in join_keys
        ]
        return local_df.join(
            F.broadcast(cross_slice_df), join_condition, "left"
        ).select(
            *df.columns,
            *(
                s.combine(F.col(n), F.col(f"_carried_{n}")).alias(n)
                for n, s in scans.items()
            ),
        )


def scan_value_counts(
    counts_df: DataFrame, group_cols: Sequence[str], value: str, **scans: Scan
) -> DataFrame:
    """Apply scans to a table with one row per group and ``value``, in ascending value order.

    For a low-cardinality value type, groups are small and a single lazy window is enough.
    Otherwise the counts are materialized and split into slices.
    """
    if is_low_cardinality_type(counts_df, value):
        return Slices(group_cols, [value]).scan(counts_df, **scans)
    materialized = materialize(counts_df)
    return Slices.plan(materialized, group_cols, [value]).scan(materialized, **scans)


def _group_hash(group_cols: Sequence[str]) -> Column:
    return F.xxhash64(*group_cols) if group_cols else F.lit(0).cast("long")


def _to_sort_key(df: DataFrame, name: str) -> Column:
    data_type = df.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return F.unix_micros(name)
    return F.col(name).cast("long" if isinstance(data_type, IntegralType) else "double")


def _is_at_or_after(key: Sequence[Column], boundary: Sequence[Column]) -> Column:
    if len(key) == 1:
        return key[0] >= boundary[0]
    return F.when(
        key[0] == boundary[0], _is_at_or_after(key[1:], boundary[1:])
    ).otherwise(key[0] > boundary[0])


def _constant_array(values: Sequence[int | float]) -> Column:
    """Build a constant-folded array from one string. A literal per value would bloat the plan."""
    element_type = "bigint" if isinstance(values[0], int) else "double"
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )
