"""Test segmentation rules, scoring defaults and scoring jobs."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cartscore.functions.segments import conversion_rate, credit_score, assign_segment
from cartscore.jobs.campaigns import publish_report, write_contact_lists
from cartscore.jobs.scoring import score_store, score_trial
from cartscore.operators import scoring
from cartscore.plans.inputs import model_path, store_path, stored_profiles
from cartscore.schemas import CUSTOMER_KEY, PROFILE_SCHEMA, SCORE_SCHEMA
from cartscore.session import configured
from tests.comparing import assert_same_rows, index_by_key, to_records


def test_segment_assignment_at_boundary_values(spark):
    cases = [
        (0.3, 4, 12, 1, "REVISAR", 300),
        (0.3, 3, 10, 1, "PREMIUM", 300),
        (1.0, 3, 9, 1, "CANDIDATO", 1000),
        (0.29999, 4, 12, 3, "POTENCIAL", 299),
        (0.15, 0, 0, 3, "NO_CANDIDATO", 150),
        (0.2, 0, 0, 2, "NO_CANDIDATO", 200),
    ]
    columns = ["p", "reviews_negativas", "cuotas_maximas_historico", "total_ordenes"]
    df = spark.createDataFrame([case[:4] for case in cases], columns)
    assert (
        df.select("*", assign_segment(col("p")), credit_score(col("p"))).collect()
        == cases
    )


def test_conversion_rates_round_half_up_exactly(spark):
    cases = [
        (0, 0, 0.0),
        (1, 32, 0.0313),
        (3, 20_000, 0.0002),
        (1, 3, 0.3333),
        (7, 7, 1.0),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], ["hits", "total"])
    assert df.select("*", conversion_rate("hits", "total")).collect() == cases


def test_logits_are_independent_of_batching_and_partitioning(
    spark, odd_dir, checkpoint
):
    profiles_df = stored_profiles(spark, odd_dir)

    def collect_logits(df) -> dict[str, float]:
        return dict(
            scoring.score_complete_profiles(df, checkpoint)
            .select(CUSTOMER_KEY, "logit")
            .collect()
        )

    baseline = collect_logits(profiles_df)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_logits(profiles_df.repartition(5)) == baseline
    assert (
        len(
            {
                logit
                for customer, logit in baseline.items()
                if customer.startswith("twin")
            }
        )
        == 1
    )


def test_record_scores_match_stored_profile_scores(spark, odd_dir, checkpoint):
    profiles_df = stored_profiles(spark, odd_dir)
    sparse_records = [
        {k: v for k, v in row.items() if v is not None}
        for row in to_records(profiles_df)
    ]
    expected_df = scoring.select_published_columns(
        scoring.with_scores(profiles_df, checkpoint)
    )
    assert_same_rows(
        scoring.score_records(spark, sparse_records, checkpoint), expected_df
    )
    default_row = scoring.score_records(spark, [{}], checkpoint).first()
    assert (
        default_row[CUSTOMER_KEY],
        default_row.region,
        default_row.total_ordenes,
    ) == ("N/A", "Desconocido", 0)


def test_each_profile_is_scored_or_written_to_rejects_unchanged(
    spark, tiny_dir, odd_dir, tmp_path
):
    score_store(spark, store_path(tiny_dir), model_path(odd_dir), str(tmp_path))
    scores_df = score_store(
        spark, store_path(odd_dir), model_path(odd_dir), str(tmp_path)
    )
    scored = index_by_key(scores_df, CUSTOMER_KEY)
    stored = index_by_key(stored_profiles(spark, odd_dir), CUSTOMER_KEY)
    rejects_df = spark.read.parquet(str(tmp_path / "rejects")).select(
        *PROFILE_SCHEMA.names
    )
    assert scored.keys() < stored.keys()
    assert_same_rows(
        rejects_df, [row for customer, row in stored.items() if customer not in scored]
    )


def test_trial_batches_are_nested_subsets_and_enforce_max_limit(spark, tiny_dir):
    def get_trial_ids(limit: int) -> set[str]:
        trial_df = score_trial(spark, store_path(tiny_dir), model_path(tiny_dir), limit)
        return set(index_by_key(trial_df, CUSTOMER_KEY))

    assert (
        get_trial_ids(10) < get_trial_ids(200) < get_trial_ids(500) == get_trial_ids(0)
    )
    with pytest.raises(ValueError, match="up to 500"):
        get_trial_ids(501)


def test_report_is_single_json_document_with_full_candidate_records(
    spark, tiny_dir, tmp_path
):
    publish_report(spark, store_path(tiny_dir), model_path(tiny_dir), str(tmp_path))
    [file] = tmp_path.glob("*.json")
    report = json.loads(file.read_bytes())
    assert [list(candidate) for candidate in report["top_candidatos"]] == [
        SCORE_SCHEMA.names
    ] * 10


def test_report_can_be_limited_to_trial_batch(spark, tiny_dir, tmp_path):
    inputs = spark, store_path(tiny_dir), model_path(tiny_dir)
    report = publish_report(*inputs, str(tmp_path), limit=50).first()
    segment_counts = Counter(
        row.segmento for row in score_trial(*inputs, limit=50).collect()
    )
    assert dict(report.distribucion_segmentos) == segment_counts


def test_contact_lists_are_partitioned_by_region(spark, small_dir, odd_dir, tmp_path):
    paths = model_path(odd_dir), str(tmp_path)
    write_contact_lists(spark, store_path(small_dir), *paths)
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        contacts_df = write_contact_lists(spark, store_path(odd_dir), *paths)
    partition_dirs = {path.name for path in tmp_path.glob("region=*")}
    assert partition_dirs == {f"region={row.region}" for row in contacts_df.collect()}
    assert "region=Nordeste" not in partition_dirs
    for file in tmp_path.glob("region=*/*.parquet"):
        ranks = pq.ParquetFile(file).read()["region_rank"].to_pylist()
        assert ranks == sorted(ranks)
