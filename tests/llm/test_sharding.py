import zlib
from collections import Counter
from statistics import correlation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberwatch.llm import jobs
from emberwatch.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    results,
    read_table_rows,
)
from tests.support import group_by, rows, tuples


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 10_001])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    restored_df = permuted_df.withColumn(
        "back", permutation.backward(F.col("position"))
    )
    ids, positions, restored_ids = zip(*tuples(restored_df))
    assert sorted(positions) == list(ids) == list(restored_ids)
    if size > 1000:
        assert abs(correlation(ids, positions)) < 0.05
        assert abs(correlation(positions[:-1], positions[1:])) < 0.05


def test_shard_assignments_depend_on_seed_but_not_partitioning(spark, request):
    input_rows = [
        *((doc_id, "copy") for doc_id in range(40)),
        *[(7, "copy")] * 30,
        *make_edge_case_rows(),
    ]

    def collect_assignments(docs, seed: int) -> Counter:
        return results(assign_shards(docs, 4, seed), "doc_id", "text", "shard", "slot")

    baseline = collect_assignments(make_documents(spark, input_rows), seed=1)
    assert Counter(row[:2] for row in baseline.elements()) == Counter(input_rows)
    assert sorted(4 * slot + shard for *_, shard, slot in baseline) == list(
        range(len(input_rows))
    )
    assert collect_assignments(make_documents(spark, input_rows), seed=2) != baseline
    request.getfixturevalue("large_scale_paths")
    assert (
        collect_assignments(
            make_documents(spark, input_rows[::-1], partitions=5), seed=1
        )
        == baseline
    )


def test_shard_and_slot_determine_row_number_and_output_file(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents(spark, [(doc_id, "x") for doc_id in range(50)]), 3, seed=9
    )
    row_number_col = row_number_at(
        F.col("shard"), F.col("slot"), rows=50, shards=3, seed=9
    )
    assert all(
        doc_id == row_number
        for doc_id, row_number in tuples(sharded_df.select("doc_id", row_number_col))
    )

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    (file,) = (tmp_path / "shards" / "shard=2" / "block=1").glob("*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(10, 16))


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(make_documents(spark, []), 0)


def test_manifest_has_balanced_shards_with_contiguous_slots(spark, small_data):
    texts = {
        d["doc_id"]: (d["text"] or "").encode()
        for d in read_table_rows(small_data, "documents")
    }
    manifest = rows(jobs.shard_documents(spark, small_data))
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in manifest} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    for shard, shard_rows in group_by(manifest, lambda r: r["shard"]).items():
        assert sorted(r["slot"] for r in shard_rows) == list(
            range(len(range(shard, len(texts), 16)))
        )
