"""A document DataFrame wrapper that joins per-document results back to the source rows."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.batches import merge_ranges
from emberwatch.llm.grouping import split_by_bloom_filter
from emberwatch.sources.scratch import materialize

# Ids can be null or duplicated, so the join key combines the document id and a hash of its text.
KEYS = ("doc_key", "text_key")
KEYS_SCHEMA = "doc_key long, text_key long"

_NULL_ID = 2**63 - 1


class Corpus:
    """Documents with fixed column names, to avoid collisions between input and internal columns.

    ``rows`` has ``doc``, ``text`` and the ``KEYS``; other columns are renamed by position.
    ``doc_key`` is the id, with null mapped to the maximum long value.
    """

    def __init__(self, docs_df: DataFrame, id_column: str, text_column: str):
        if missing_columns := {id_column, text_column} - set(docs_df.columns):
            raise ValueError(
                f"the documents have no column {' or '.join(sorted(missing_columns))}"
            )
        aliases = {id_column: "doc", text_column: "text"}
        self._names = {
            aliases.get(name, f"_{i}"): name for i, name in enumerate(docs_df.columns)
        }
        self.rows = docs_df.toDF(*self._names).select(
            "*",
            F.coalesce(F.col("doc").cast("long"), F.lit(_NULL_ID)).alias("doc_key"),
            F.xxhash64("text").alias("text_key"),
        )

    def attach(self, results_df: DataFrame) -> DataFrame:
        """Left join ``rows`` to a materialized table that has at most one row per document.

        Rows that the Bloom filter rules out bypass the shuffle.
        """
        candidates_df, unmatched_df = split_by_bloom_filter(
            self.rows, results_df, ["doc_key"]
        )
        joined_df = candidates_df.join(results_df, list(KEYS), "left")
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)

    def restore(
        self, df: DataFrame, new_columns: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Restore the original column names of ``df`` and append ``new_columns``."""
        new_columns = new_columns or {}
        original_columns = [
            F.col(c).alias(name)
            for c, name in self._names.items()
            if name.lower() not in new_columns
        ]
        return df.select(
            *original_columns,
            *(column.alias(name) for name, column in new_columns.items()),
        )

    def cut(self, ranges: DataFrame) -> DataFrame:
        """Remove byte ranges, adding the results as ``removed``, ``kept_bytes`` and ``kept_text``.

        ``ranges`` has the ``KEYS``, ``start`` and ``end``; ranges may overlap or be duplicated.
        """
        doc_ranges_df = ranges.groupBy(*KEYS).agg(
            F.collect_set(F.array("start", "end")).alias("ranges")
        )
        remove_ranges_udf = F.arrow_udf(
            _remove_byte_ranges, "removed array<array<int>>, kept binary"
        )
        affected_text = F.when(
            F.col("ranges").isNotNull(), F.col("text").cast("binary")
        )
        df = self.attach(materialize(doc_ranges_df)).withColumn(
            "cut", remove_ranges_udf(affected_text, "ranges")
        )
        kept_bytes = F.coalesce("cut.kept", F.col("text").cast("binary"))
        removed_ranges = F.transform(
            "cut.removed",
            lambda span: F.struct(span[0].alias("start"), span[1].alias("end")),
        )
        kept_text = F.make_valid_utf8(kept_bytes.cast("string"))
        return self.restore(
            df,
            {
                "removed": removed_ranges,
                "kept_bytes": kept_bytes,
                "kept_text": kept_text,
            },
        )


def _remove_byte_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    removed_ranges, kept_bytes = [], []
    for text, text_ranges in zip(texts.to_pylist(), ranges.to_pylist()):
        merged = merge_ranges(text_ranges or [])
        gaps = zip(
            [0, *(end for _, end in merged)], [*(start for start, _ in merged), None]
        )
        removed_ranges.append(merged)
        kept_bytes.append(
            b"".join(text[start:end] for start, end in gaps) if merged else None
        )
    columns = [
        pa.array(removed_ranges, pa.list_(pa.list_(pa.int32()))),
        pa.array(kept_bytes, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
