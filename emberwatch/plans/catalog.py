"""Build the clean table for teams that access tables only by catalog name."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.numbers import sum_counts
from emberwatch.operators.cleaning import HIGH_RISK
from emberwatch.operators.frames import stack_results
from emberwatch.plans.rules import RISK_THRESHOLD, clean_rows
from emberwatch.schema import EMPLOYEE_ID, WORKFORCE_CLEAN, WORKFORCE_RAW
from emberwatch.sources.inputs import require_columns
from emberwatch.sources.store import Workspace

# Subdirectory of the database location that stores the tables backing its views.
VERSIONS_FOLDER = "emberwatch_versions"


def rebuild_clean_table(
    spark: SparkSession,
    raw_name: str,
    clean_name: str,
    threshold: Decimal = RISK_THRESHOLD,
) -> DataFrame:
    """Rebuild the catalog's clean table from its raw table and return the changed employees.

    ``clean_name`` is a view that switches atomically to the new version. The ``outcome`` is
    ``added``, ``removed`` or ``altered``; on the first build, every employee is ``added``.
    """
    raw = require_columns(spark.table(raw_name), WORKFORCE_RAW)
    # A DataFrame stays pinned to the version the view referenced when the DataFrame was created.
    exists = spark.catalog.tableExists(clean_name)
    before = (
        spark.table(clean_name)
        if exists
        else spark.createDataFrame([], WORKFORCE_CLEAN)
    )

    database, _, name = clean_name.rpartition(".")
    db_location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    workspace = Workspace(spark, f"{db_location}/{VERSIONS_FOLDER}")
    workspace.replace(name, clean_rows(raw, threshold))
    workspace.publish_in_catalog(name, clean_name)
    return find_changed_employees(before, spark.table(clean_name))


def find_changed_employees(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return employee IDs whose clean rows differ in count or value, with before/after counts."""
    sides = {"before": before, "after": after}
    row_counts = (
        stack_results(sides, "side")
        .groupBy(*WORKFORCE_CLEAN.names)
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
    )
    is_high_risk = F.col("risk") == HIGH_RISK
    outcome = (
        F.when(F.sum("before") == 0, "added")
        .when(F.sum("after") == 0, "removed")
        .when(F.bool_or(F.col("before") != F.col("after")), "altered")
    )
    return (
        row_counts.groupBy(EMPLOYEE_ID)
        .agg(
            outcome.alias("outcome"),
            *(F.sum(side).alias(f"rows_{side}") for side in sides),
            *(
                sum_counts(F.when(is_high_risk, F.col(side))).alias(f"high_risk_{side}")
                for side in sides
            ),
        )
        .filter(F.isnotnull("outcome"))
    )
