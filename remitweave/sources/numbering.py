"""Assign row numbers across files that are read in parallel, without sorting the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from remitweave.scaling.joins import lookup
from remitweave.scaling.ordered import scan
from remitweave.scaling.scratch import stage


def add_file_order_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number, ordered by file path and then by position within the file.

    `df` must come directly from a file reader. Rows are counted per file split, and each row's
    number is its position in its split plus the row count of all preceding splits.
    """
    split_key = struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = stage(
        df.withColumns({"_split": split_key, "_id": monotonically_increasing_id()})
    )
    splits_df = indexed_df.groupBy("_split").agg(
        count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    cumulative_df = scan(splits_df, order=["_split"], totals={"end": col("rows")})
    offsets_df = stage(
        cumulative_df.select("_split", (col("end") - col("last_id")).alias("_offset"))
    )
    row_number = (col("_id") + col("_offset")).alias(output_col)
    return lookup(indexed_df, offsets_df, "_split").select(*df.columns, row_number)
