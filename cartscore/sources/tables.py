"""Read and write Parquet and JSON Lines tables. Reads always use an explicit schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cartscore.schemas import RAW_TABLE_SCHEMAS, TABLE_SCHEMAS
from cartscore.sources.folders import validate_overwrite_path

# Sellers are loaded and validated, but not used to build profiles.
PROFILE_SOURCES = tuple(name for name in RAW_TABLE_SCHEMAS if name != "sellers")

# Lookup tables that are joined to orders.
LOOKUP_SOURCES = tuple(name for name in PROFILE_SOURCES if name != "shop_orders")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables from `data_dir`, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def replace_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite an entire table with a DataFrame and return the saved table."""
    frame.write.option("partitionOverwriteMode", "static").parquet(
        validate_overwrite_path(frame.sparkSession, path),
        mode="overwrite",
        partitionBy=partition_by,
    )
    return read_with_schema_of(frame, path)


def overwrite_partitions(frame: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the table partitions that are present in the DataFrame."""
    frame.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )


def overwrite_json(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a JSON Lines folder, keeping null fields, and return the saved table."""
    spark = frame.sparkSession
    frame.write.json(
        validate_overwrite_path(spark, path), mode="overwrite", ignoreNullFields=False
    )
    return spark.read.json(path, frame.schema, mode="FAILFAST")


def read_with_schema_of(frame: DataFrame, path: str) -> DataFrame:
    """Read a Parquet table with the schema and column order of its source DataFrame."""
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .selectExpr(*frame.columns)
    )
