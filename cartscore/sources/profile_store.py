"""Read and write the profile store, its CSV backup and its JSON document export."""

import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, json_object_keys, size
from pyspark.sql.types import StringType, StructField, StructType

from cartscore.functions.times import parse_timestamp, format_timestamp
from cartscore.schemas import CUSTOMER_KEY, PROFILE_SCHEMA
from cartscore.sources.csv_exports import CSV_OPTIONS, write_csv
from cartscore.sources.folders import create_folder
from cartscore.sources.tables import overwrite_json
from cartscore.sources.upsert_table import UpsertTable

log = logging.getLogger(__name__)

# Table kind for a store of profiles without totals, which only a full rebuild can update.
FIXED_PROFILES = "profiles_without_totals"

_TIMESTAMP_COLUMNS = ("primera_compra", "ultima_compra")

TEXT_PROFILE_SCHEMA = StructType(
    [
        StructField(c.name, StringType()) if c.name in _TIMESTAMP_COLUMNS else c
        for c in PROFILE_SCHEMA
    ]
)


class SavedProfiles(NamedTuple):
    """The sink used (`parquet` or `csv`), its location, and the profiles read back from it."""

    sink: str
    location: str
    profiles: DataFrame


def read_profiles(spark: SparkSession, store_path: str) -> DataFrame:
    """Read profiles from a store, either an `UpsertTable` or a plain Parquet table."""
    table = UpsertTable(spark, store_path, CUSTOMER_KEY, PROFILE_SCHEMA)
    if table.next_version():
        return table.read()
    # Even an empty store has a data file, so a path without files must not be treated as empty.
    if not table.holds_plain_files():
        raise FileNotFoundError(
            f"There is no profile store at {store_path}, or its last write failed."
        )
    return spark.read.schema(PROFILE_SCHEMA).parquet(store_path)


def get_stored_columns(spark: SparkSession, store_path: str) -> list[str]:
    """Return the columns present in a store; the explicit schema reads missing ones as null."""
    if UpsertTable(spark, store_path, CUSTOMER_KEY, PROFILE_SCHEMA).next_version():
        return PROFILE_SCHEMA.names
    return spark.read.parquet(store_path).columns


def save_profiles(
    profiles_df: DataFrame,
    store_path: str,
    backup: str | None = None,
    kind: str = FIXED_PROFILES,
) -> SavedProfiles:
    """Overwrite the store. On failure, fall back to writing CSV if a `backup` path is given."""
    spark = profiles_df.sparkSession
    try:
        # Fail fast on an unreachable store, before computing the profiles.
        create_folder(spark, store_path)
        UpsertTable(spark, store_path, CUSTOMER_KEY, profiles_df.schema, kind).replace(
            profiles_df
        )
        return SavedProfiles("parquet", store_path, read_profiles(spark, store_path))
    except (OSError, Py4JJavaError, PySparkException) as error:
        if backup is None:
            raise
        cause = " ".join(str(error).splitlines()[:2])
        log.warning(
            "The profile store at %s could not be written: %s", store_path, cause
        )
    write_csv(_format_timestamps(profiles_df), backup)
    log.warning("The profiles were saved as a CSV backup at %s instead.", backup)
    return SavedProfiles("csv", backup, restore_backup(spark, backup))


def read_backup(spark: SparkSession, backup: str) -> DataFrame:
    """Read a CSV backup with timestamps as strings. Only the customer ID can be an empty string."""
    df = spark.read.options(**CSV_OPTIONS).csv(
        backup, schema=TEXT_PROFILE_SCHEMA, enforceSchema=False
    )
    return df.fillna("", CUSTOMER_KEY)


def restore_backup(spark: SparkSession, backup: str) -> DataFrame:
    """Read a CSV backup as typed profiles, ready to be saved to the store."""
    return read_backup(spark, backup).withColumns(
        {c: parse_timestamp(col(c)) for c in _TIMESTAMP_COLUMNS}
    )


def export_documents(profiles_df: DataFrame, folder: str) -> None:
    """Overwrite a JSON Lines folder with one document per profile, for document store import."""
    overwrite_json(_format_timestamps(profiles_df), folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each exported `document` with its parsed fields and field count (`member_count`)."""
    documents_df = spark.read.text(folder).toDF("document")
    return documents_df.withColumn(
        "members", from_json("document", TEXT_PROFILE_SCHEMA)
    ).select(
        "members.*",
        size(json_object_keys("document")).alias("member_count"),
        "document",
    )


def _format_timestamps(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.select(*PROFILE_SCHEMA.names).withColumns(
        {c: format_timestamp(col(c)) for c in _TIMESTAMP_COLUMNS}
    )
