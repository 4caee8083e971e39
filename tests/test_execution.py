"""Tests for query plan and scratch directory properties that keep cluster jobs fast and safe."""

import re
import statistics
from collections.abc import Iterator
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cartscore.operators import orders, skew
from cartscore.operators.profiles import build_profiles
from cartscore.plans import profiles, requests, scoring
from cartscore.plans.orders import ORDERS_ENRICHED_SQL, orders_enriched
from cartscore.schemas import TABLE_SCHEMAS
from cartscore.session import prefetch_batches, configured
from cartscore.sources.folders import scratch_folder
from cartscore.sources.tables import PROFILE_SOURCES
from tests.comparing import assert_matches_sql


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    truncation_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    with configured(df.sparkSession, dict.fromkeys(truncation_keys, "9999")):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan")[0]
        )


def test_scoring_runs_in_one_stage_with_predicate_pushdown(spark, tiny_dir):
    plan = get_final_plan(
        scoring.network_forward(spark, tiny_dir).filter("probability > 0.5")
    )
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "IsNotNull(total_ordenes)" in plan
    assert "primera_compra" not in plan
    assert "from_json" not in plan, "the region names are folded into a constant"


def test_profile_build_scans_tables_once_and_prunes_review_text(spark, tiny_dir):
    plan = get_final_plan(profiles.customer_profiles(spark, tiny_dir))
    scanned_tables = sorted(re.findall(r"/(\w+)\.parquet", plan))
    assert scanned_tables == sorted(
        set(PROFILE_SOURCES) - {"geolocation"}
    ), "prefixes are looked up first"
    assert not re.search("Python|review_comment|geolocation_lat|NestedLoop", plan)


def test_request_bodies_are_parsed_once(spark, tiny_dir):
    plan = get_final_plan(requests.request_defaults(spark, tiny_dir))
    assert plan.count("read_bodies(") == plan.count("from_json(") == 1


def make_skewed_tables(spark) -> dict[str, DataFrame]:
    """Build raw tables whose customer, product and zip prefix join keys are 1/3 hot and 1/3 null."""

    def make_table(name: str, **column_exprs: str) -> DataFrame:
        return spark.range(0, 30_000, numPartitions=8).selectExpr(
            *(
                f"CAST({column_exprs.get(c.name, 'id')} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in TABLE_SCHEMAS[name]
            )
        )

    skewed_key_sql = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"
    return {name: make_table(name) for name in PROFILE_SOURCES} | {
        "shop_orders": make_table("shop_orders", customer_id=skewed_key_sql),
        "order_items": make_table("order_items", product_id=skewed_key_sql),
        "shop_customers": make_table(
            "shop_customers", customer_zip_code_prefix=skewed_key_sql
        ),
        "category_translation": make_table("category_translation").filter(
            "product_category_name < 68"
        ),
    }


def iter_shuffle_partition_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes in bytes for each shuffle under an executed plan node."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec":
        yield list(node.mapStats().get().bytesByPartitionId())
    if node_type.endswith("QueryStageExec"):
        yield from iter_shuffle_partition_sizes(node.plan())
    for index in range(node.children().size()):
        yield from iter_shuffle_partition_sizes(node.children().apply(index))


LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def count_balanced_shuffles(spark, tables: dict[str, DataFrame]) -> int:
    """Build profiles from skewed tables, assert each shuffle is balanced and return the shuffle count."""
    with configured(spark, LARGE_SCALE_CONF):
        profiles_df = build_profiles(tables)
        assert max(row.total_ordenes for row in profiles_df.collect()) == 10_000
    shuffles = list(
        iter_shuffle_partition_sizes(
            profiles_df._jdf.queryExecution().executedPlan().executedPlan()
        )
    )
    assert all(max(sizes) < 2 * statistics.median(sizes) for sizes in shuffles)
    return len(shuffles)


def test_hot_and_null_keys_do_not_skew_profile_shuffles(spark):
    assert count_balanced_shuffles(spark, make_skewed_tables(spark)) == 9


def test_only_hot_order_key_adds_deduplication_shuffle(spark):
    tables = make_skewed_tables(spark)
    duplicate_order = tables["shop_orders"].filter("order_id = '0'").first().asDict()
    is_hot = col("customer_id") == "0"
    tables["shop_orders"] = tables["shop_orders"].withColumns(
        {
            name: when(is_hot, value).otherwise(col(name))
            for name, value in duplicate_order.items()
        }
    )
    assert count_balanced_shuffles(spark, tables) == 10
    counts_df = orders.enrich_orders(tables).selectExpr(
        "count(*)", "count_if(order_id = '0')"
    )
    assert counts_df.first() == (30_000, 10_000)


def test_hot_zip_prefix_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(orders, "FEW_PREFIXES", 100)
    assert count_balanced_shuffles(spark, make_skewed_tables(spark)) == 11


def test_salted_and_shuffle_joins_match_reference_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(orders, "FEW_PREFIXES", 2)
    monkeypatch.setattr(orders, "FEW_CATEGORIES", 2)
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 5)
    assert_matches_sql(orders_enriched(spark, odd_dir), ORDERS_ENRICHED_SQL, odd_dir)


def test_scratch_folders_are_created_in_checkpoint_dir(spark, tmp_path):
    scratch_folder(spark, "earlier")
    conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with configured(spark, conf), configured(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        scratch_dirs = {scratch_folder(spark, "test") for _ in range(2)}
    assert scratch_dirs == {str(path) for path in tmp_path.iterdir()}
    assert len(scratch_dirs) == 2


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_prefetch_preserves_order_and_propagates_errors(spark):
    def yield_then_raise():
        yield 1
        raise LookupError

    batches = list(prefetch_batches(spark, iter(range(50)), most=4))
    assert [item for batch in batches for item in batch] == list(range(50))
    assert max(map(len, batches)) <= 4
    with pytest.raises(LookupError):
        list(prefetch_batches(spark, yield_then_raise(), most=4))
