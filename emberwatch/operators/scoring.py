"""Score raw feature columns with a fitted classifier, and persist it for later runs."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.operators.classifiers import with_probability
from emberwatch.operators.cleaning import complete_cases
from emberwatch.operators.features import CategoryCodes, code_name
from emberwatch.operators.joins import lookup_join
from emberwatch.sources.files import Location
from emberwatch.sources.scratch import materialize

DECISION_THRESHOLD = 0.5


def is_flagged(probability_col: str) -> Column:
    """Return whether class 1 is predicted. A probability of exactly 0.5 is not flagged."""
    return F.col(probability_col) > DECISION_THRESHOLD


@dataclass(frozen=True)
class Scorer:
    """A fitted classifier and the category encodings it was trained with."""

    model: PipelineModel
    codes: CategoryCodes
    features: Sequence[str]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of class 1, or null if any feature is null or an unseen category.

        Evaluating hundreds of trees costs far more than a lookup, so each distinct feature
        combination is scored once and joined back to the rows. ``df`` is scanned twice.
        """
        encoded = self.codes.encode(df.select(*self.features).distinct())
        valid = complete_cases(
            encoded, [*self.features, *map(code_name, self.codes.columns)]
        )
        repartitioned = valid.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *self.features
        )
        scores = with_probability(self.model, repartitioned, output_col).select(
            *self.features, output_col
        )
        return lookup_join(df, materialize(scores), self.features, "left").select(
            *df.columns, output_col
        )

    def save(self, model_dir: Location) -> None:
        """Write the MLlib pipeline, category encodings and column names to a new directory."""
        self.model.save((model_dir / "pipeline").path)
        self.codes.table.repartition("column_name", "level").write.parquet(
            (model_dir / "codes").path
        )
        columns = {
            "features": list(self.features),
            "categories": list(self.codes.columns),
        }
        (model_dir / "columns.json").create(json.dumps(columns))

    @classmethod
    def load(cls, model_dir: Location) -> "Scorer":
        columns = json.loads((model_dir / "columns.json").read_text())
        levels = model_dir.spark.read.parquet((model_dir / "codes").path)
        return cls(
            PipelineModel.load((model_dir / "pipeline").path),
            CategoryCodes.of_levels(levels, columns["categories"]),
            columns["features"],
        )
