"""Apply a change data capture (CDC) log of upserts and deletes to a table.

Each change contains the full new row and replaces all earlier rows for its key, or deletes them if
its ``deleted`` column is true. Row order and duplicates in the log do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.operators.frames import union_all
from emberwatch.operators.joins import lookup_join
from emberwatch.operators.ordering import latest_per_key
from emberwatch.operators.slices import Slices, next_non_null
from emberwatch.sources.scratch import materialize

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def apply_changes(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    deleted: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the unchanged rows, and each key's latest change by ``order_by`` if it is an upsert."""
    latest_changes = materialize(latest_per_key(changes, [key], order_by))
    unchanged = lookup_join(table, latest_changes.select(key), [key], "left_anti")
    return unchanged.select(table.columns), latest_changes.filter(~F.col(deleted))


def merge_changes(
    original: DataFrame,
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    deleted: str,
    previous_result: DataFrame | None = None,
) -> DataFrame:
    """Merge the latest change per key into the table and tag each row with its ``origin``.

    An upserted row is ``updated`` if its key exists in ``original``, regardless of intermediate
    changes. Pass ``previous_result`` to merge incrementally.
    """
    table = (
        original.withColumn("origin", F.lit(KEPT))
        if previous_result is None
        else previous_result
    )
    unchanged, upserts = apply_changes(table, changes, key, order_by, deleted)
    existing_keys = lookup_join(
        original.select(key), upserts.select(key), [key], "left_semi"
    ).distinct()
    tagged_upserts = upserts.join(
        existing_keys.withColumn("origin", F.lit(UPDATED)), key, "left"
    )
    return unchanged.unionByName(
        tagged_upserts.fillna({"origin": INSERTED}).select(table.columns)
    )


def build_version_history(
    table: DataFrame, changes: DataFrame, key: str, changed_at: str, deleted: str
) -> DataFrame:
    """Build an SCD Type 2 history of all rows and upserts, with ``valid_from`` and ``valid_to``.

    ``changes`` must be materialized and have one row per key and timestamp. A null bound is
    open-ended. A delete closes the current version without opening a new one.
    """
    first_changes = changes.groupBy(key).agg(F.min(changed_at).alias("valid_to"))
    initial_versions = lookup_join(
        table, materialize(first_changes), [key], "left"
    ).select(*table.columns, "valid_to")
    end_dated = Slices.plan(changes, [key], [changed_at]).scan(
        changes, valid_to=next_non_null(changed_at)
    )
    new_versions = (
        end_dated.filter(~F.col(deleted))
        .drop(deleted)
        .withColumnRenamed(changed_at, "valid_from")
    )
    return union_all([initial_versions, new_versions])
