"""Run context shared by the analysis stages: the raw table, output directory and settings."""

import hashlib
import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from emberwatch.plans.rules import FOREST, RISK_THRESHOLD, SEED, ModelSettings, read_raw
from emberwatch.sources.inputs import Data, fingerprint
from emberwatch.sources.store import Workspace

log = logging.getLogger("emberwatch")

MAX_LOGGED_ROWS = 50


@dataclass(frozen=True)
class Run:
    """Context for a single analysis of the raw table.

    Every output is tagged with a hash of the input files and the settings, so a later run in the
    same directory can identify and reuse results that are still valid.
    """

    spark: SparkSession
    raw: DataFrame
    out: Workspace
    threshold: Decimal
    seed: int
    model: str
    settings: ModelSettings

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        data_dir: Data,
        output_dir: str | None = None,
        threshold: float | Decimal = RISK_THRESHOLD,
        seed: int = SEED,
        model: str = FOREST,
        settings: ModelSettings = ModelSettings(),
    ) -> "Run":
        raw_df = read_raw(spark, data_dir)
        # A new output directory has no results to reuse, so the input needs no fingerprint.
        source_version = (
            fingerprint(spark, data_dir, "workforce_raw") if output_dir else None
        )
        return cls.of(
            raw_df, source_version, output_dir, threshold, seed, model, settings
        )

    @classmethod
    def of(
        cls,
        raw_df: DataFrame,
        source_version: object,
        output_dir: str | None,
        threshold: float | Decimal,
        seed: int,
        model: str,
        settings: ModelSettings,
    ) -> "Run":
        """Create a run from any employee data. ``source_version`` must change when the data does."""
        threshold = Decimal(str(threshold))
        cache_key = (
            f"{source_version}:{threshold.normalize()}:{seed}:{model}:{settings}"
        )
        tag = hashlib.sha256(cache_key.encode()).hexdigest()[:16]
        workspace = Workspace(raw_df.sparkSession, output_dir, tag)
        return cls(
            raw_df.sparkSession, raw_df, workspace, threshold, seed, model, settings
        )

    def report(self, name: str, summary_df: DataFrame) -> DataFrame:
        """Write a small summary table and log its rows."""
        stored_df = self.out.replace(name, summary_df)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s: %s",
                name,
                [row.asDict() for row in stored_df.take(MAX_LOGGED_ROWS)],
            )
        return stored_df
