"""Feature engineering: category encoding, standardization and class weights."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.operators.frames import create_small_dataframe
from emberwatch.operators.joins import lookup_join
from emberwatch.operators.ordering import with_row_number
from emberwatch.operators.profiling import distinct_values, level_counts
from emberwatch.sources.scratch import materialize

ROW_COUNT_COLUMN = "rows"

MAX_INLINE_LEVELS = 256
_CODES_SCHEMA = "column_name string, level string, code int"


def count_combinations(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with its row count in ``rows``.

    Low-cardinality columns reduce any number of rows to a few thousand combinations. If ``df`` is
    already aggregated at a finer grain, ``weight`` names its row count column.
    """
    return df.groupBy(*columns).agg(
        (F.sum(weight) if weight else F.count("*")).alias(ROW_COUNT_COLUMN)
    )


def code_name(column: str) -> str:
    return f"{column}_code"


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoder that maps each string to its zero-based index in code-point order.

    ``table`` has ``column_name``, ``level`` and ``code``. Small sets of levels are also stored in
    ``inline`` and embedded in the query as literals; larger sets are joined from the table.
    """

    columns: Sequence[str]
    table: DataFrame
    inline: Mapping[str, list[str]] | None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CategoryCodes":
        if not columns:
            return cls(
                columns, create_small_dataframe(df.sparkSession, [], _CODES_SCHEMA), {}
            )
        return cls.of_levels(
            distinct_values(df, columns).filter(F.isnotnull("level")), columns
        )

    @classmethod
    def of_levels(cls, levels: DataFrame, columns: Sequence[str]) -> "CategoryCodes":
        """Build an encoder from a DataFrame with one row per ``column_name`` and ``level``."""
        levels = levels.select("column_name", "level")
        level_rows = levels.limit(MAX_INLINE_LEVELS + 1).collect()
        if len(level_rows) > MAX_INLINE_LEVELS:
            numbered = with_row_number(levels, ["level"], by=["column_name"])
            code = (F.col("row_no") - 1).cast("int").alias("code")
            return cls(
                columns,
                materialize(numbered.select("column_name", "level", code)),
                None,
            )
        inline = {
            name: sorted(level for column, level in level_rows if column == name)
            for name in columns
        }
        code_rows = [
            (name, level, i) for name in columns for i, level in enumerate(inline[name])
        ]
        return cls(
            columns,
            create_small_dataframe(levels.sparkSession, code_rows, _CODES_SCHEMA),
            inline,
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` for each column; it is null for a null or unknown value."""
        if self.inline is not None:
            return df.withColumns(
                {code_name(n): self._inline_code(n) for n in self.columns}
            )
        encoded = df
        for name in self.columns:
            codes = self.table.filter(F.col("column_name") == name).select(
                F.col("level").alias(name), F.col("code").alias(code_name(name))
            )
            encoded = lookup_join(encoded, codes, [name], "left")
        return encoded.select(*df.columns, *map(code_name, self.columns))

    def fill_unknown(self, df: DataFrame) -> DataFrame:
        """Impute null and unknown values with the column's most frequent known level in ``df``."""
        counts = self.table.join(
            level_counts(df, self.columns), ["column_name", "level"], "left"
        )
        most_frequent = F.max_by("level", F.struct("row_count", -F.col("code")))
        modes = dict(counts.groupBy("column_name").agg(most_frequent).collect())
        imputed = {
            name: F.when(F.isnull(code_name(name)), mode).otherwise(F.col(name))
            for name, mode in modes.items()
        }
        return self.encode(df).withColumns(imputed).select(df.columns)

    def _inline_code(self, name: str) -> Column:
        position = F.array_position(
            F.lit(self.inline[name]).cast("array<string>"), F.col(name)
        )
        return F.when(position > 0, position - 1).cast("int")


def mean_of_cells(value: Column) -> Column:
    """Return the mean of ``value``, weighted by row count.

    Summing as decimals makes the result independent of row order. Expects values of roughly
    unit scale.
    """
    return F.sum((value * F.col(ROW_COUNT_COLUMN)).cast("decimal(38,20)")).cast(
        "double"
    ) / F.sum(ROW_COUNT_COLUMN)


@dataclass(frozen=True)
class Scaler:
    """Standardizes columns by their mean and population standard deviation (1 if constant)."""

    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, counts_df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit on materialized ``count_combinations`` output.

        Takes one pass each for the ranges, means and standard deviations.
        """
        values = [F.col(name).cast("double") for name in columns]

        def collect_stats(aggregates: Iterable[Column]) -> list[float]:
            return [stat or 0.0 for stat in counts_df.agg(*aggregates).first()]

        bounds = collect_stats(
            agg_fn(value) for value in values for agg_fn in (F.min, F.max)
        )
        lows = bounds[::2]
        spans = [high - low or 1.0 for low, high in zip(bounds[::2], bounds[1::2])]
        scaled = [(value - low) / span for value, low, span in zip(values, lows, spans)]
        means = collect_stats(map(mean_of_cells, scaled))
        stddevs = collect_stats(
            F.sqrt(mean_of_cells((s - m) ** 2)) for s, m in zip(scaled, means)
        )
        stats = zip(columns, lows, spans, means, stddevs)
        return cls(
            {
                name: (low + span * m, span * sd or 1.0)
                for name, low, span, m, sd in stats
            }
        )

    def formula(self, name: str) -> str:
        """Return a column's z-score as a SQL string, which can be saved in an ML pipeline."""
        mean, stddev = self.moments[name]
        return f"(double(`{name}`) - double('{mean!r}')) / double('{stddev!r}')"

    def z_score(self, name: str) -> Column:
        return F.expr(self.formula(name))


def balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return per-class row weights that give every non-empty class the same total weight."""
    non_empty = {label: count for label, count in class_counts.items() if count}
    total = sum(non_empty.values())
    return {
        label: total / (len(non_empty) * count) for label, count in non_empty.items()
    }


def class_weight_column(label_col: str, weights: Mapping[int, float]) -> Column:
    """Return an expression that maps each row's label to its class weight."""
    return F.coalesce(
        *(F.when(F.col(label_col) == c, weight) for c, weight in weights.items())
    )
