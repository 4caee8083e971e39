"""CSV and JSON ingestion and export queries for profiles and raw tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartscore.jobs import ingest
from cartscore.operators.quality import count_missing_values
from cartscore.plans.inputs import store_path, stored_profiles
from cartscore.plans.profiles import CUSTOMER_PROFILES_SQL
from cartscore.plans.quality import DATA_QUALITY_SQL
from cartscore.schemas import CUSTOMER_KEY, RAW_TABLE_SCHEMAS
from cartscore.sources.csv_exports import read_exports
from cartscore.sources.folders import create_marker, scratch_folder
from cartscore.sources.profile_store import read_backup, save_profiles

_NULL_MARKERS_SQL = """(
    '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
)"""

# Shadow each raw table with a CTE that converts missing-value markers to null.
_EXPORTS_CTE_SQL = "WITH " + ", ".join(f"""{table} AS (
        SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN {_NULL_MARKERS_SQL} THEN COLUMNS(*) END
        FROM main.{table}
    )""" for table in RAW_TABLE_SCHEMAS)


def _export_tables_to_csv(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = RAW_TABLE_SCHEMAS
) -> str:
    export_dir = scratch_folder(spark, "exports")
    ingest.export_tables(spark, data_dir, export_dir, tables)
    return export_dir


def ingest_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nine raw tables to CSV and build a profile store from the exported files."""
    store_dir = scratch_folder(spark, "profiles")
    return ingest.ingest_profiles(
        spark, _export_tables_to_csv(spark, data_dir), store_dir
    ).saved.profiles


INGESTED_PROFILES_SQL = f"{_EXPORTS_CTE_SQL} {CUSTOMER_PROFILES_SQL}"


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables with custom file names, ingest them and return the run report."""
    scratch_dir = scratch_folder(spark, "ingest")
    paths = {
        table: f"{scratch_dir}/export_{index}.csv"
        for index, table in enumerate(RAW_TABLE_SCHEMAS)
    }
    ingest.export_tables(spark, data_dir, paths, RAW_TABLE_SCHEMAS)
    return ingest.ingest_profiles(spark, paths, f"{scratch_dir}/profiles").report()


_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT 'rows', '{table}', count(*), NULL FROM {table}"
    for table in RAW_TABLE_SCHEMAS
)

INGEST_REPORT_SQL = f"""
{_EXPORTS_CTE_SQL}, written AS MATERIALIZED ({CUSTOMER_PROFILES_SQL})
SELECT 'dirty' AS section, check_name AS item, affected_rows AS amount, share
FROM ({DATA_QUALITY_SQL})
WHERE check_name IN ('approval_missing', 'delivery_negative', 'payment_reversal')
UNION ALL {_ROW_COUNTS_SQL}
UNION ALL SELECT 'labels', propenso_credito::VARCHAR, count(customer_unique_id),
    count(customer_unique_id) / greatest((SELECT count(*) FROM written), 1)
FROM unnest([0, 1]) l(propenso_credito) LEFT JOIN written USING (propenso_credito) GROUP BY 2
UNION ALL (
    SELECT 'preview', customer_unique_id, total_ordenes, NULL FROM written ORDER BY 2 LIMIT 3
)
"""


def load_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the nine raw tables through CSV and return row and null counts per column."""
    return count_missing_values(
        read_exports(spark, _export_tables_to_csv(spark, data_dir))
    )


MISSING_VALUES_SQL = _EXPORTS_CTE_SQL + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL) AS null_count
    FROM {table}
    """ for table, schema in RAW_TABLE_SCHEMAS.items() for column in schema.names)


def reviews_csv_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews to CSV and convert them to Parquet, preserving the review text."""
    export_dir = _export_tables_to_csv(spark, data_dir, ["order_reviews"])
    output_dir = scratch_folder(spark, "tables")
    return ingest.convert_exports(spark, export_dir, output_dir, ["order_reviews"])[
        "order_reviews"
    ]


CONVERTED_REVIEWS_SQL = f"{_EXPORTS_CTE_SQL} SELECT * FROM order_reviews"


def profile_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a store outage by saving profiles to an unwritable path, then read the CSV backup."""
    scratch_dir = scratch_folder(spark, "outage")
    create_marker(spark, f"{scratch_dir}/no_folder")
    profiles = stored_profiles(spark, data_dir)
    save_result = save_profiles(
        profiles, f"{scratch_dir}/no_folder/profiles", backup=f"{scratch_dir}/backup"
    )
    return read_backup(spark, save_result.location).withColumn(
        "sink", lit(save_result.sink)
    )


PROFILE_BACKUP_SQL = """
SELECT customer_unique_id, total_ordenes, ticket_promedio_historico, ticket_maximo,
    cuotas_maximas_historico, uso_credito_historico, score_promedio_historico, reviews_negativas,
    dias_entrega_promedio, retrasos_promedio, categorias_exploradas, nullif(region, '') AS region,
    strftime(primera_compra, '%Y-%m-%d %H:%M:%S') AS primera_compra,
    strftime(ultima_compra, '%Y-%m-%d %H:%M:%S') AS ultima_compra,
    antiguedad_dias, dias_desde_ultima_compra, propenso_credito, 'csv' AS sink
FROM stored_profiles
"""


def profile_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profiles as JSON documents and return each with a subset of its parsed fields."""
    documents = ingest.export_store(
        spark, store_path(data_dir), scratch_folder(spark, "documents")
    )
    fields = (
        CUSTOMER_KEY,
        "primera_compra",
        "ultima_compra",
        "ticket_promedio_historico",
        "region",
    )
    return documents.selectExpr(*fields, "member_count", "document")
