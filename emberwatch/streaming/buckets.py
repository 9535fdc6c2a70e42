"""Partition a stored table into buckets so that a batch reads only the buckets for its keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.session import shuffle_partitions
from emberwatch.sources.files import Location
from emberwatch.sources.store import Layer, StoredResult, write_schema

_BUCKET = "bucket"


class Buckets:
    """Assign a result's rows to buckets by an integer expression modulo the bucket count.

    The bucket count is fixed at the number of shuffle partitions when the result is first written.
    """

    def __init__(self, result: StoredResult, bucket_key: Column):
        self._result = result
        stored_counts = result.notes("buckets")
        self._count = (
            int(stored_counts[0])
            if stored_counts
            else shuffle_partitions(result.folder.spark)
        )
        self._bucket = F.pmod(bucket_key, F.lit(self._count)).alias(_BUCKET)

    @staticmethod
    def path(version_folder: Location, bucket: int) -> str:
        return f"{version_folder.name}/{_BUCKET}={bucket}"

    def sizes(self, df: DataFrame) -> dict[int, int]:
        """Return the row count of each non-empty bucket."""
        return dict(df.select(self._bucket).groupBy(_BUCKET).count().collect())

    def write(self, df: DataFrame, folder: Location) -> None:
        self._result.add_note("buckets", str(self._count))
        # Unlike a repartition, a rebalance lets Spark split a skewed bucket across several tasks.
        rebalanced_df = df.select("*", self._bucket).hint("rebalance", _BUCKET)
        rebalanced_df.write.partitionBy(_BUCKET).parquet(folder.path)
        write_schema(df.schema, folder)

    def rows_near(self, keys: DataFrame) -> DataFrame:
        """Read only the buckets that ``keys`` map to. The result must be a full snapshot."""
        version = self._result.current()
        existing_paths = {
            f"{version.folder.name}/{name}" for name in version.folder.names()
        }
        required_paths = {
            self.path(version.folder, bucket) for bucket in self.sizes(keys)
        }
        return self._result.read_layers(
            [*map(Layer, sorted(required_paths & existing_paths))], version.schema()
        )
