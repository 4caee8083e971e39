"""Ingest the marketplace's CSV exports into Parquet tables and the profile store."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count_if

from cartscore.functions.columns import named
from cartscore.jobs.deliveries import IncrementalProfileStore
from cartscore.operators.profiles import DEFAULT_CUTOFF, build_snapshots
from cartscore.operators.quality import order_faults, payment_faults
from cartscore.operators.sampling import LabelCounts, count_labels
from cartscore.operators.skew import COPIES_COL, collapse_duplicates
from cartscore.schemas import CUSTOMER_KEY
from cartscore.session import run_in_parallel, create_small_df
from cartscore.sources.csv_exports import (
    export_path,
    read_export,
    read_exports,
    write_csv,
)
from cartscore.sources.folders import exists, scratch_folder
from cartscore.sources.profile_store import (
    SavedProfiles,
    export_documents,
    read_documents,
    read_profiles,
    restore_backup,
    save_profiles,
)
from cartscore.sources.tables import (
    PROFILE_SOURCES,
    read_with_schema_of,
    read_table,
    read_tables,
    overwrite_partitions,
    replace_table,
    table_path,
)

log = logging.getLogger(__name__)

# Data quality checks included in the ingest report, mapped to the table each one runs on.
_REPORTED_QUALITY_CHECKS = {
    "approval_missing": "shop_orders",
    "delivery_negative": "shop_orders",
    "payment_reversal": "order_payments",
}

# Large columns that are not needed to build profiles.
_UNUSED_COLUMNS = (
    "review_id",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
    "geolocation_lat",
    "geolocation_lng",
    "geolocation_city",
)

_PREVIEW_ROWS = 3


@dataclass(frozen=True)
class IngestRun:
    """Ingest result: saved profiles, summary counts and a preview of the first profiles by ID."""

    saved: SavedProfiles
    rows: dict[str, int]
    faults: dict[str, int]
    labels: LabelCounts
    preview: list[Row]

    def report(self) -> DataFrame:
        """Return the counts and preview as rows of `section`, `item`, `amount` and `share`."""
        report_rows = [
            ("rows", table, count, None) for table, count in self.rows.items()
        ]
        for check, count in self.faults.items():
            total_rows = self.rows[_REPORTED_QUALITY_CHECKS[check]]
            report_rows.append(("dirty", check, count, count / max(total_rows, 1)))
        for label, count in enumerate(self.labels):
            report_rows.append(
                ("labels", str(label), count, count / max(self.labels.rows, 1))
            )
        report_rows += [
            ("preview", row[CUSTOMER_KEY], row.total_ordenes, None)
            for row in self.preview
        ]
        records = (
            dict(zip(("section", "item", "amount", "share"), row))
            for row in report_rows
        )
        schema = "section string, item string, amount bigint, share double"
        return create_small_df(self.saved.profiles.sparkSession, records, schema)


def ingest_profiles(
    spark: SparkSession,
    exports: str | Mapping[str, str],
    store: str,
    backup: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> IngestRun:
    """Build one labelled profile per customer from the nine CSV exports and overwrite the store.

    `exports` is an export directory or a mapping of table name to path. If the store write fails,
    the profiles are written as CSV to `backup`, which defaults to <store>_backup.
    """
    export_dfs = read_exports(spark, exports)
    staged = run_in_parallel(
        spark, (partial(_stage_export, table, df) for table, df in export_dfs.items())
    )
    raw_dfs = {table: df for table, (df, _) in zip(export_dfs, staged)}
    counts = {table: metrics for table, (_, metrics) in zip(export_dfs, staged)}
    backup = backup or f"{store.rstrip('/')}_backup"
    saved = IncrementalProfileStore(spark, store, cutoff).build(raw_dfs, backup)
    run = IngestRun(
        saved,
        rows={table: metrics["rows"] for table, metrics in counts.items()},
        faults={
            check: counts[table][check]
            for check, table in _REPORTED_QUALITY_CHECKS.items()
        },
        labels=count_labels(saved.profiles),
        preview=saved.profiles.orderBy(CUSTOMER_KEY).take(_PREVIEW_ROWS),
    )
    log.info("Rows read: %s; faults among them: %s", run.rows, run.faults)
    log.info(
        "Saved the profiles to %s; their labels: %s",
        saved.location,
        run.labels._asdict(),
    )
    for profile in run.preview:
        log.info("Preview: %s", profile.asDict())
    return run


def _stage_export(table: str, records: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Stage an export as Parquet, counting rows and quality violations in the same pass."""
    checks = {"shop_orders": order_faults, "order_payments": payment_faults}.get(
        table, dict
    )()
    violation_counts = {
        name: count_if(cond)
        for name, cond in checks.items()
        if name in _REPORTED_QUALITY_CHECKS
    }
    pruned_df = records.drop(*_UNUSED_COLUMNS)
    row_count_expr = "count(*)"
    if table == "geolocation":
        # Duplicate (prefix, state) rows don't affect the region. Count them after the shuffle,
        # because a task retried before the shuffle would be observed twice.
        pruned_df = collapse_duplicates(pruned_df)
        row_count_expr = f"coalesce(sum({COPIES_COL}), 0)"
    observation = Observation()
    observed_df = pruned_df.observe(
        observation, *named(rows=row_count_expr, **violation_counts)
    )
    staging_dir = scratch_folder(records.sparkSession, table)
    return replace_table(observed_df, staging_dir), observation.get


def convert_exports(
    spark: SparkSession,
    exports: str | Mapping[str, str],
    data_dir: str,
    tables: Iterable[str],
) -> dict[str, DataFrame]:
    """Convert CSV exports to Parquet tables in `data_dir`, preserving text values."""
    table_names = list(tables)

    def convert_table(table: str) -> DataFrame:
        records = read_export(spark, export_path(exports, table), table)
        return replace_table(records, table_path(data_dir, table))

    return dict(
        zip(
            table_names,
            run_in_parallel(
                spark, (partial(convert_table, table) for table in table_names)
            ),
        )
    )


def export_tables(
    spark: SparkSession,
    data_dir: str,
    exports: str | Mapping[str, str],
    tables: Iterable[str],
) -> None:
    """Export the Parquet tables in `data_dir` as CSV."""

    def export_table(table: str) -> None:
        write_csv(read_table(spark, data_dir, table), export_path(exports, table))

    run_in_parallel(spark, (partial(export_table, table) for table in tables))


def backfill_snapshots(
    spark: SparkSession, data_dir: str, output: str, cutoffs: Sequence[date]
) -> DataFrame:
    """Write profile snapshots partitioned by cutoff, overwriting only the given cutoffs."""
    snapshots_df = build_snapshots(
        read_tables(spark, data_dir, PROFILE_SOURCES), cutoffs
    )
    observation = Observation()
    observed_df = snapshots_df.observe(
        observation, *named(earliest="string(min(cutoff))")
    )
    overwrite_partitions(observed_df, output, "cutoff")
    # Cutoffs before the first order have no rows, so the overwrite skips their stale partitions.
    min_cutoff = date.fromisoformat(observation.get["earliest"] or date.max.isoformat())
    for cutoff in cutoffs:
        if cutoff < min_cutoff and exists(
            spark, stale_partition := f"{output}/cutoff={cutoff}"
        ):
            replace_table(snapshots_df.drop("cutoff").limit(0), stale_partition)
    return read_with_schema_of(snapshots_df, output)


def restore_store(spark: SparkSession, backup: str, store: str) -> DataFrame:
    """Overwrite the profile store with the contents of a CSV backup."""
    return save_profiles(restore_backup(spark, backup), store).profiles


def export_store(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Export every profile as JSON for a document store, overwriting the previous export."""
    export_documents(read_profiles(spark, store), output)
    return read_documents(spark, output)
