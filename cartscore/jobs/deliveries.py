"""Incremental updates to a profile store, written in turn by full builds, deliveries and streams.

The store keeps each customer's running totals alongside their profile. A delivery is aggregated
separately and merged into those totals, so the cost doesn't grow with a customer's order history.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartscore.functions.times import timestamp_literal
from cartscore.operators import profiles
from cartscore.operators.orders import OrderLookups, build_order_deltas
from cartscore.schemas import CUSTOMER_KEY, PROFILE_SCHEMA
from cartscore.session import cached
from cartscore.sources.profile_store import SavedProfiles, save_profiles
from cartscore.sources.tables import PROFILE_SOURCES, read_table, read_tables
from cartscore.sources.upsert_table import BatchId, UpsertTable


class IncrementalProfileStore:
    """A profile store that applies batches of orders atomically and idempotently.

    Incremental updates are rejected if the store has no totals or uses a different cutoff.

    If only the orders change between calls, pass precomputed `lookups` for the other raw tables.
    Builds and merges then join these instead of re-aggregating the same tables each time.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        cutoff: date = profiles.DEFAULT_CUTOFF,
        lookups: OrderLookups | None = None,
    ) -> None:
        totals_ddl = ", ".join(
            f"{name} {spec.kind}" for name, spec in profiles.TOTAL_SPECS.items()
        )
        schema = f"{PROFILE_SCHEMA.toDDL()}, {totals_ddl}, was_stored boolean, version bigint"
        self._table = UpsertTable(
            spark, store, CUSTOMER_KEY, schema, f"profiles_as_of_{cutoff}"
        )
        self._cutoff = cutoff
        self._lookups = lookups

    def is_new(self) -> bool:
        """Return True if nothing has been written to the store yet."""
        return not (self._table.next_version() or self._table.holds_plain_files())

    def build(
        self, raw_tables: Mapping[str, DataFrame], backup: str | None = None
    ) -> SavedProfiles:
        """Rebuild all profiles from the raw tables and overwrite the store via `save_profiles`."""
        totals = profiles.aggregate_customer_totals(
            profiles.build_joined_orders(raw_tables, self._lookups)
        )
        profiles_df = self._with_profile(
            totals.selectExpr("*", "false AS was_stored"), version=None
        )
        return save_profiles(profiles_df, self._table.folder, backup, self._table.kind)

    def merge(
        self,
        base_tables: Mapping[str, DataFrame],
        orders: DataFrame,
        reviews: DataFrame,
        number: int,
    ) -> None:
        """Merge the `number`th delivery since the last build. `base_tables` must exclude it."""
        if number < 1:
            raise ValueError(f"Deliveries are numbered from 1, not {number}.")
        deltas = build_order_deltas(base_tables, orders, reviews, self._lookups)
        self.add(deltas, BatchId("deliveries", number - 1))

    def add(self, joined_orders: DataFrame, batch_id: BatchId) -> None:
        """Add `join_orders` rows to the totals and upsert only the affected customers' profiles."""
        if self._table.needs(batch_id):
            with cached(profiles.aggregate_customer_totals(joined_orders)) as deltas:
                totals = profiles.merge_totals(deltas, self._table.near(deltas))
                self._table.upsert(
                    self._with_profile(totals, self._table.next_version()), batch_id
                )

    def read(self) -> DataFrame:
        """Read the current profiles, each with its `merge_action` from the latest batch."""
        in_last_batch = f"version = {self._table.next_version() - 1}"
        action = f"if({in_last_batch}, if(was_stored, 'updated', 'inserted'), 'kept')"
        return self._table.read().selectExpr(
            *PROFILE_SCHEMA.names, f"{action} AS merge_action"
        )

    def _with_profile(self, totals: DataFrame, version: int | None) -> DataFrame:
        profiles_df = profiles.with_profile_columns(
            totals, timestamp_literal(self._cutoff)
        )
        return profiles_df.withColumn("version", lit(version).cast("bigint"))


def merge_delivery(
    spark: SparkSession,
    data_dir: str,
    delivery: str,
    store: str,
    number: int,
    cutoff: date = profiles.DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge a directory of new orders and late-arriving reviews into a profile store.

    `data_dir` holds the orders and reviews already in the store, plus the other tables in full.
    A new store is first built from it. Delivery numbering restarts at 1 after each build.
    """
    base_tables = read_tables(spark, data_dir, PROFILE_SOURCES)
    profile_store = IncrementalProfileStore(spark, store, cutoff)
    if profile_store.is_new():
        profile_store.build(base_tables)
    orders = read_table(spark, delivery, "shop_orders")
    reviews = read_table(spark, delivery, "order_reviews")
    profile_store.merge(base_tables, orders, reviews, number)
    return profile_store.read()
