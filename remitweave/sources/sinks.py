"""Publish results as Parquet tables and the report as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitweave.sources.filesystem import split_path
from remitweave.sources.numbering import add_file_order_row_number
from remitweave.sources.releases import Release, resolve_result_paths

# The seven fields of a published record, in output order.
REPORT_FIELDS = {
    "invoice_id": "string",
    "matched_payment_ids": "array<string>",
    "status": "string",
    "confidence": "double",
    "remaining_balance": "decimal(19,2)",
    "suggested_action": "string",
    "explanation": "string",
}
REPORT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in REPORT_FIELDS.items())


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Publish a Parquet table in its own `Release`, replacing any existing table."""
    output_dir, name = split_path(rows.sparkSession, folder)
    with Release(rows.sparkSession, output_dir) as release:
        release.table(name, rows)
    return release.read(name)


def write_json(rows: DataFrame, folder: str) -> None:
    """Publish a JSON Lines export in its own `Release`, replacing any existing export."""
    output_dir, name = split_path(rows.sparkSession, folder)
    with Release(rows.sparkSession, output_dir) as release:
        release.json(name, rows)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a JSON report, failing on malformed lines instead of returning rows of nulls."""
    paths = resolve_result_paths(spark, *split_path(spark, folder))
    return spark.read.json(paths, schema=REPORT_SCHEMA, mode="FAILFAST")


def read_report_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report like `read_report`, adding a `report_position` ordered by file path and line."""
    numbered_df = add_file_order_row_number(
        read_report(spark, folder), "report_position"
    )
    return numbered_df.select("report_position", *REPORT_FIELDS)
