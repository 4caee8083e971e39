"""Test splits and resampling for exact counts, unbiased sampling and row-order independence."""

import math
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from cartscore.functions.chance import poisson
from cartscore.operators import sampling
from cartscore.plans import sampling as plans
from cartscore.plans.inputs import stored_profiles
from cartscore.schemas import LABEL_COL, CUSTOMER_KEY
from tests.comparing import assert_same_rows


def make_labeled_customers_df(spark, negatives: int, positives: int) -> DataFrame:
    return spark.range(negatives + positives).selectExpr(
        f"format_string('p%06d', id) AS {CUSTOMER_KEY}",
        f"int(id < {positives}) AS {LABEL_COL}",
    )


def assert_stratified(rows) -> None:
    holdout_counts = Counter(row[LABEL_COL] for row in rows if row.subset == "test")
    assert len({row[CUSTOMER_KEY] for row in rows}) == len(rows)
    assert holdout_counts.total() == math.ceil(len(rows) / 5)
    for label, count in Counter(row[LABEL_COL] for row in rows).items():
        assert (
            abs(holdout_counts[label] - holdout_counts.total() * count / len(rows)) < 1
        )


@pytest.mark.parametrize("sizes", [(0, 0), (1, 0), (0, 3), (14, 1), (10, 5), (988, 13)])
def test_stratified_split_holds_out_20_percent_per_label(spark, sizes):
    df = make_labeled_customers_df(spark, *sizes)
    subset_col = sampling.stratified_split(df).subset()
    assert_stratified(df.withColumn("subset", subset_col).collect())


def test_profile_store_split_is_stratified(spark, odd_dir):
    assert_stratified(plans.stratified_split(spark, odd_dir).collect())


def test_split_depends_only_on_ids_and_seed(spark):
    df = make_labeled_customers_df(spark, 29_000, 1000)
    split = sampling.stratified_split(df)
    assert sampling.stratified_split(df.repartition(7), most_rows=2) == split
    reseeded_split = sampling.stratified_split(df, seed=1)
    assert df.filter(
        split.is_test() & reseeded_split.is_test()
    ).count() == pytest.approx(1200, abs=150)
    first_half_df = df.filter(f"{CUSTOMER_KEY} < 'p015000'")
    assert first_half_df.filter(split.is_test()).count() == pytest.approx(3000, abs=200)


def test_hash_split_is_stable_when_customers_are_added(spark):
    subset_col = sampling.assign_hash_split().alias("subset")
    before = set(
        make_labeled_customers_df(spark, 300, 0)
        .select(CUSTOMER_KEY, subset_col)
        .collect()
    )
    assert before < set(
        make_labeled_customers_df(spark, 100, 900)
        .repartition(3)
        .select(CUSTOMER_KEY, subset_col)
        .collect()
    )


def test_stable_split_holds_out_about_20_percent_per_group(spark, small_dir):
    regions_df = stored_profiles(spark, small_dir).select(CUSTOMER_KEY, "region")
    rows = (
        plans.stable_holdout_split(spark, small_dir)
        .join(regions_df, CUSTOMER_KEY)
        .collect()
    )
    for column in (LABEL_COL, "region"):
        holdout_counts = Counter(row[column] for row in rows if row.subset == "test")
        for group, size in Counter(row[column] for row in rows).items():
            assert abs(holdout_counts[group] - size / 5) <= 2 * math.sqrt(size) + 1


def assert_balanced_sample(sampled_rows, negatives: int, positives: int) -> None:
    size = negatives + positives
    weights = (1, negatives // max(positives, 1))
    for label, class_size in enumerate((negatives, positives)):
        probability = weights[label] / max(negatives + positives * weights[1], 1)
        sampled_ids = [
            row[CUSTOMER_KEY] for row in sampled_rows if row[LABEL_COL] == label
        ]
        expected = size * class_size * probability, class_size * (
            1 - (1 - probability) ** size
        )
        for observed, mean in zip((len(sampled_ids), len(set(sampled_ids))), expected):
            assert abs(observed - mean) <= 5 * math.sqrt(mean)
    copy_counts = Counter(row[CUSTOMER_KEY] for row in sampled_rows)
    expected_keys = {
        (customer, n)
        for customer, count in copy_counts.items()
        for n in range(1, count + 1)
    }
    assert {(row[CUSTOMER_KEY], row.copy_no) for row in sampled_rows} == expected_keys


@pytest.mark.parametrize(
    "sizes", [(4900, 100), (30_000, 1), (40, 60), (50, 0), (0, 50)]
)
def test_resampling_follows_class_weights(spark, sizes):
    df = make_labeled_customers_df(spark, *sizes)
    label_counts = sampling.LabelCounts(*sizes)
    sampled_df = sampling.weighted_resample(df, label_counts)
    assert_balanced_sample(sampled_df.collect(), *sizes)
    assert_same_rows(
        sampling.weighted_resample(df.repartition(3), label_counts), sampled_df
    )


def test_profile_store_resample_is_balanced(spark, small_dir):
    label_counts = sampling.count_labels(stored_profiles(spark, small_dir))
    assert_balanced_sample(
        plans.weighted_resample(spark, small_dir).collect(), *label_counts
    )


@pytest.mark.parametrize("rate", [0.5, 99, 101, 20_000])
def test_poisson_samples_match_theoretical_moments(spark, rate):
    uniform_df = spark.range(20_000).selectExpr("(id + 0.5D) / 20000 AS chance")
    samples_df = uniform_df.select(poisson("chance", rate).alias("n"))
    moments = samples_df.selectExpr("avg(n)", "var_pop(n)", "skewness(n)").first()
    assert tuple(moments) == pytest.approx((rate, rate, rate**-0.5), rel=0.05)
