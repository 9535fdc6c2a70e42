"""Test that samples and splits are exactly sized, unbiased and independent of partitioning and row order."""

from collections import Counter
from statistics import mean, pstdev

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberwatch.operators import sampling
from emberwatch.plans.charts import scatter_sample
from emberwatch.schema import MEASURES
from tests.support import table_rows, tuples


def make_labelled_df(spark, negatives: int, positives: int):
    return spark.range(negatives + positives).select(
        F.concat(F.lit("EMP"), "id").alias("key"),
        (F.col("id") < positives).cast("int").alias("label"),
    )


def held_out(df, seed: int = 42) -> list[tuple]:
    split_df = sampling.stratified_split(df, "label", "key", 0.25, seed)
    return sorted(tuples(split_df.filter("is_test").drop("is_test")))


@given(st.integers(0, 10**12), st.integers(1, 10**12))
def test_positive_class_holdout_size_rounds_half_up(negatives, positives):
    n = negatives + positives
    sizes = sampling.holdout_sizes({0: negatives, 1: positives}, 0.25)
    assert sum(sizes.values()) == -(-n // 4)
    assert sizes[1] == (2 * sum(sizes.values()) * positives + n) // (2 * n)


def test_split_sizes_match_known_class_counts(spark):
    test_rows = held_out(make_labelled_df(spark, 16_519, 2_071))
    assert Counter(label for _, label in test_rows) == {0: 4_130, 1: 518}
    row_indices = [int(key[3:]) for key, label in test_rows if label == 0]
    assert mean(row_indices) == pytest.approx((2_071 + 18_590) / 2, rel=0.03)


def test_split_depends_on_seed_but_not_partitioning_or_pass_count(spark, monkeypatch):
    df = make_labelled_df(spark, 9_000, 1_001)
    baseline = held_out(df)
    assert held_out(df, seed=43) != baseline
    monkeypatch.setattr(sampling, "MAX_BOUNDARY_ROWS", 1)
    assert held_out(df.repartition(7).orderBy(F.desc("key"))) == baseline


@pytest.mark.parametrize(
    "negatives, positives, tested", [(0, 0, 0), (1, 0, 1), (1, 1, 1), (4, 1, 2)]
)
def test_split_handles_empty_and_tiny_tables(spark, negatives, positives, tested):
    assert len(held_out(make_labelled_df(spark, negatives, positives))) == tested


def test_remainder_rows_are_assigned_to_first_folds(spark):
    folds_df = sampling.stratified_folds(
        make_labelled_df(spark, 12, 3), "label", "key", 5, 42
    )
    assert Counter(tuples(folds_df.select("label", "fold"))) == {
        **{(0, 1): 3, (0, 2): 3, (0, 3): 2, (0, 4): 2, (0, 5): 2},
        **{(1, 1): 1, (1, 2): 1, (1, 3): 1},
    }


def test_validation_and_test_sets_are_disjoint(spark):
    df = make_labelled_df(spark, 900, 100)
    split_df = df.withColumn(
        "part", sampling.successive_holdouts(df, "label", "key", [0.25, 0.2], 42)
    )
    assert Counter(row.part for row in split_df.collect()) == {0: 250, 1: 150, 2: 600}
    assert sorted(tuples(split_df.filter("part = 0").drop("part"))) == held_out(df)


def test_split_rejects_hot_key_or_too_many_classes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_BOUNDARY_ROWS", 10)
    with pytest.raises(ValueError, match="unique"):
        held_out(make_labelled_df(spark, 100, 0).withColumn("key", F.lit("same")))
    with pytest.raises(ValueError, match="classes"):
        held_out(make_labelled_df(spark, 100, 0).withColumn("label", F.col("key")))


def test_duplicate_rows_are_sampled_independently(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 3 == 0, None)
        .when(row_id % 3 == 1, -(row_id % 900))
        .otherwise(row_id)
    )
    df = spark.range(90_000).select(value.alias("value"))
    sampled_values = [r.value for r in sampling.sample_n(df, 3000, 42).collect()]
    category_counts = Counter(
        "hot" if v is None else "copied" if v < 0 else "single" for v in sampled_values
    )
    assert len(sampled_values) == 3000
    assert all(abs(count - 1000) < 100 for count in category_counts.values())
    resampled_df = sampling.sample_n(df.repartition(5), 3000, 42)
    assert Counter(r.value for r in resampled_df.collect()) == Counter(sampled_values)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_scatter_sample_is_representative_of_clean_table(spark, request, data):
    data = request.getfixturevalue(data)
    clean_rows = [
        (r["employee_id"], r["mental_fatigue_score"], r["burn_rate"])
        for r in table_rows(data, "workforce_raw")
        if all(r[name] is not None for name in MEASURES)
    ]
    sampled_rows = tuples(scatter_sample(spark, data))
    assert len(sampled_rows) == min(3000, len(clean_rows))
    assert Counter(sampled_rows) <= Counter(clean_rows)
    for column_index in (1, 2):
        values = [row[column_index] for row in clean_rows]
        assert (
            abs(mean(row[column_index] for row in sampled_rows) - mean(values))
            < pstdev(values) / 10
        )
