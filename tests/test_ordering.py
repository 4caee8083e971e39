"""Test running totals, medians, ranking metrics and skew helpers against brute-force results."""

import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from cartscore.operators import campaigns, features, ordering, ranking, skew
from cartscore.schemas import LABEL_COL, CUSTOMER_KEY
from cartscore.session import configured
from tests.brute_force import auroc, average_precision
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def many_ranges(spark):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
    }
    with configured(spark, conf):
        yield


@pytest.mark.parametrize("most_shifts", [1, 100])
def test_running_totals_span_partitions_and_reset_per_group(spark, most_shifts):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 4 + ["b", None]), n, rng.randrange(5)) for n in range(400)
    ]
    df = spark.createDataFrame(rows, "team string, n int, amount bigint")
    partitioned_df = ordering.range_partition(df, "team", desc("n"))
    totals_df = ordering.with_running_totals(
        partitioned_df, ["amount"], ["team"], most_shifts
    )
    actual = totals_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        team_rows = [(n, amount) for name, n, amount in rows if name == row.team]
        window_amounts = [amount for n, amount in team_rows if n >= row.n]
        assert (row.running_rows, row.running_amount) == (
            len(window_amounts),
            sum(window_amounts),
        )
        assert (row.all_rows, row.all_amount) == (
            len(team_rows),
            sum(amount for _, amount in team_rows),
        )


@pytest.mark.parametrize("most_values", [1, 1000])
@pytest.mark.parametrize(
    "values",
    [
        [4.0],
        [1.0, 2.0],
        [0.0] * 500 + [9.0] * 500,
        [n**1.5 for n in range(1000)],
        [-float(n % 37) for n in range(701)] + [-20.0] * 350,
    ],
)
def test_median_is_exact(spark, values, most_values):
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x double")
    median = ordering.exact_median(df, "x", accuracy=50, most_values=most_values)
    assert median == statistics.median(values)


@pytest.mark.parametrize(
    ("scored", "areas"),
    [
        ([(0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0)], (0.75, 5 / 6)),
        ([(0.0, 1), (-0.0, 0), (0.0, 0), (0.0, 0)], (0.5, 0.25)),
        ([(0.9, 1), (0.1, 1)], (None, 1.0)),
        ([(0.9, 0), (0.1, 0)], (None, None)),
    ],
)
def test_ranking_metrics_match_known_values(spark, scored, areas):
    df = spark.createDataFrame(scored, f"score double, {LABEL_COL} int")
    metrics = ranking.compute_ranking_metrics(df, "score").first()
    assert (metrics.auroc, metrics.auprc) == pytest.approx(areas)


@pytest.mark.parametrize("spread", [1e-3, 1.0, 1e6])
def test_exact_and_binned_metrics_match_brute_force(spark, spread):
    rng = random.Random(2)
    labels = [int(rng.random() < 0.2) for _ in range(600)]
    scored = [(spread * rng.choice([0.5, round(rng.gauss(y), 2)]), y) for y in labels]
    df = spark.createDataFrame(scored, f"score double, {LABEL_COL} int")
    exact = ranking.compute_ranking_metrics(df, "score").first()
    binned = ranking.compute_binned_ranking_metrics(df, "score").first()
    assert (exact.auroc, exact.auprc) == pytest.approx(
        (auroc(scored), average_precision(scored))
    )
    assert abs(binned.auroc - exact.auroc) <= binned.auroc_error + 1e-12
    assert abs(binned.auprc - exact.auprc) <= binned.auprc_error + 1e-12


def test_ranking_uses_one_python_worker_per_task(spark, monkeypatch):
    plans = []
    original_checkpointed = ordering.checkpointed

    def checkpoint_spy(input_df):
        plans.append(input_df._jdf.queryExecution().executedPlan().toString())
        return original_checkpointed(input_df)

    monkeypatch.setattr(ordering, "checkpointed", checkpoint_spy)
    df = spark.range(200).selectExpr(
        "double(id) AS score", f"int(id >= 150) AS {LABEL_COL}"
    )
    assert checkpoint_spy(ranking.compute_ranking_metrics(df, "score")).first() == (
        200,
        50,
        1.0,
        1.0,
    )
    assert len(re.findall("MapInArrow|EvalPython", "".join(plans))) == 1


def test_explode_copies_distributes_hot_row_across_partitions(spark):
    df = spark.createDataFrame([("hot", 995), ("one", 1), ("none", 0)], ["k", "copies"])
    rows = (
        skew.explode_copies(df, "k", chunk=10)
        .select("*", spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in rows) == [("hot", n) for n in range(1, 996)] + [
        ("one", 1)
    ]
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 4


@pytest.mark.parametrize(("address_bits", "most_strays"), [(1, 5000), (19, 5)])
def test_prefilter_has_no_false_negatives(spark, address_bits, most_strays):
    filtered_df = skew.prefilter(
        spark.range(5000), spark.range(0, 5000, 50), "id", address_bits
    )
    id_counts = Counter(row.id for row in filtered_df.collect())
    assert set(range(0, 5000, 50)) <= set(id_counts)
    assert len(id_counts) == id_counts.total() <= 100 + most_strays


def test_salted_join_matches_unsalted_left_join(spark):
    key_expr = "CASE id % 4 WHEN 0 THEN '1' WHEN 1 THEN 'stray' WHEN 2 THEN string(id) END AS k"
    skewed_df = spark.range(9000).selectExpr(key_expr, "id")
    lookup_df = spark.range(5000).selectExpr("string(id) AS k", "-id AS value")
    hot_keys = skew.find_hot_keys(skewed_df, "k")
    assert sorted(hot_keys) == ["1", "stray"]
    assert_same_rows(
        skew.salted_join(skewed_df, lookup_df, "k", hot_keys, "id"),
        skewed_df.join(lookup_df, "k", "left"),
    )


@pytest.mark.parametrize("buckets", [1, 7, 100])
def test_cumulative_gains_match_brute_force_for_hot_and_rare_scores(spark, buckets):
    rng = random.Random(4)
    scores = [0] * 300 + [1000] * 40 + [rng.randrange(1001) for _ in range(563)]
    rows = [(f"p{n}", score, rng.randrange(2)) for n, score in enumerate(scores)]
    expected = {}
    for rank, (_, score, label) in enumerate(
        sorted(rows, key=lambda row: (-row[1], row[0])), 1
    ):
        bucket = -(-buckets * rank // len(rows))
        size, positives, _ = expected.get(bucket, (0, 0, None))
        expected[bucket] = size + 1, positives + label, score
    scored_df = spark.createDataFrame(
        rows, f"{CUSTOMER_KEY} string, score_credito int, {LABEL_COL} int"
    )
    assert {
        row.bucket: row[1:4]
        for row in campaigns.cumulative_gains(scored_df, buckets).collect()
    } == expected


@pytest.mark.parametrize("most_listed", [4, 5])
def test_region_codes_match_for_list_and_rank_strategies(spark, most_listed):
    regions = ["sul", "Sul", None, "\U0001f600", "Sul", "\uffee"]
    profiles_df = spark.createDataFrame(
        [(region,) for region in regions], "region string"
    )
    assert sorted(features.fit_region_codes(profiles_df, most_listed).collect()) == [
        ("Desconocido", 0, 1),
        ("Sul", 1, 2),
        ("sul", 2, 1),
        ("\uffee", 3, 1),
        ("\U0001f600", 4, 1),
    ]
