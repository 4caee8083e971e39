"""Read and write marketplace CSV exports: UTF-8, with a header and quotes escaped by doubling."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from cartscore.functions.columns import named
from cartscore.schemas import RAW_TABLE_SCHEMAS
from cartscore.session import run_in_parallel
from cartscore.sources.folders import exists, validate_overwrite_path

# Strings that are read as null. Matching is case-sensitive and applies to the whole field.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's defaults trim fields and treat backslash and NUL as special, which corrupts free text.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ExportError(ValueError):
    """Raised when an export is missing or lacks a required column."""


def export_path(exports: str | Mapping[str, str], table: str) -> str:
    """Resolve a table's CSV file or folder from a base folder or a table-to-path mapping."""
    if isinstance(exports, str):
        return f"{exports}/{table}.csv"
    if table not in exports:
        raise ExportError(f"The export of {table} is missing: no path is given for it.")
    return exports[table]


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a DataFrame, writing nulls as empty fields."""
    df.write.options(**CSV_OPTIONS).csv(
        validate_overwrite_path(df.sparkSession, path), mode="overwrite"
    )


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw table's CSV export and cast it to the table's schema.

    Columns are matched by name in any order, and extra columns are ignored. Null markers and
    unparseable numbers become null.

    An initial scan detects each file's line separator and whether it has multiline fields. Only
    multiline files are not splittable, so an export with free text should come as many files.
    """
    if not exists(spark, path):
        raise ExportError(f"The export of {table} is missing: nothing is at {path}.")
    lines_df = spark.read.text(path, lineSep="\n")
    header = next(csv.reader([row.value for row in lines_df.take(1)]), [])
    expected_schema = RAW_TABLE_SCHEMAS[table]
    if missing := [name for name in expected_schema.names if name not in header]:
        raise ExportError(
            f"The export of {table} at {path} lacks the columns {', '.join(missing)}."
        )
    string_schema = StructType([StructField(name, StringType()) for name in header])

    files_by_layout = _group_files_by_layout(lines_df)
    dfs = (
        spark.read.options(
            **{**CSV_OPTIONS, "multiLine": is_multiline, "lineSep": line_sep}
        ).csv(
            files if len(files_by_layout) > 1 else path,
            schema=string_schema,
            enforceSchema=False,
        )
        for (line_sep, is_multiline), files in files_by_layout.items()
    )
    return reduce(DataFrame.union, dfs).selectExpr(*map(_cast_expr, expected_schema))


def read_exports(
    spark: SparkSession, exports: str | Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read all nine exports, keyed by table name."""
    paths = {table: export_path(exports, table) for table in RAW_TABLE_SCHEMAS}
    readers = [
        partial(read_export, spark, path, table) for table, path in paths.items()
    ]
    return dict(zip(paths, run_in_parallel(spark, readers)))


def _group_files_by_layout(lines_df: DataFrame) -> dict[tuple[str, bool], list[str]]:
    """Group files by line separator and whether they have multiline fields.

    The separator comes from the header. A line with an odd quote count indicates a multiline field.
    """
    line_flags_df = lines_df.selectExpr(
        "_metadata.file_path AS file",
        "if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place",
        r"endswith(value, '\r') AS returns",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS is_open""",
    )
    agg_exprs = named(returns="min_by(returns, place)", spans_lines="bool_or(is_open)")
    files_by_layout = defaultdict(list)
    for file, is_crlf, is_multiline in (
        line_flags_df.groupBy("file").agg(*agg_exprs).collect()
    ):
        glob_escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file))
        files_by_layout["\r\n" if is_crlf else "\n", is_multiline].append(
            glob_escaped_path
        )
    return files_by_layout


def _cast_expr(column: StructField) -> str:
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    expr = f"CASE WHEN {column.name} NOT IN ({markers}) THEN {column.name} END"
    if isinstance(column.dataType, IntegralType):
        # Tools without nullable integers export 3 as 3.0.
        expr = rf"regexp_replace({expr}, r'\.0*\z', '')"
    return f"try_cast({expr} AS {column.dataType.simpleString()}) AS {column.name}"
