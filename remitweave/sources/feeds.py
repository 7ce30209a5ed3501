"""Input table schemas, with batch and streaming readers.

`seq` is a row's position in its feed. It is unique within the feed and determines which row is
'first' or 'last', so results never depend on physical row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

MONEY_TYPE = "decimal(18,2)"
TIMESTAMP_TYPE = "timestamp_ntz"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True)
class Feed:
    """The definition of an input table.

    Attributes:
        name: the table name; stored in the data directory as `<name>.parquet` (file or directory).
        values: the data columns, mapped to their Spark SQL types.
        id_column: the business key, for feeds that require an unambiguous one on each row.
        ordered: whether the table also has a `seq` column.
    """

    name: str
    values: dict[str, str]
    id_column: str | None = None
    ordered: bool = True

    @property
    def content_schema(self) -> str:
        """The schema without `seq`, as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.values.items())

    @property
    def schema(self) -> str:
        """The full schema, as a DDL string."""
        return (
            f"seq bigint, {self.content_schema}"
            if self.ordered
            else self.content_schema
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns and cast them to their types. `seq` may be any orderable type."""
        order_cols = ["seq"] if self.ordered else []
        actual_types = dict(df.dtypes)
        missing_cols = [
            name for name in (*order_cols, *self.values) if name not in actual_types
        ]
        if missing_cols:
            raise MissingColumnsError(
                f"{self.name} lacks the columns {', '.join(missing_cols)}"
            )
        typed_cols = [
            name if actual_types[name] == dtype else col(name).cast(dtype)
            for name, dtype in self.values.items()
        ]
        return df.select(*order_cols, *typed_cols)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table from a data directory."""
        return self.conform(spark.read.parquet(f"{data_dir}/{self.name}.parquet"))

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A streaming source accepts a single file only via a glob, which also matches a directory.
        return reader.parquet(f"{data_dir}/{{{self.name}}}.parquet")


INVOICES = Feed(
    "invoices",
    {
        "invoice_id": "string",
        "vendor": "string",
        "po_number": "string",
        "invoice_date": TIMESTAMP_TYPE,
        "due_date": TIMESTAMP_TYPE,
        "currency": "string",
        "amount": MONEY_TYPE,
    },
    id_column="invoice_id",
)
PAYMENTS = Feed(
    "payments",
    {
        "payment_id": "string",
        "payment_date": TIMESTAMP_TYPE,
        "payer_name": "string",
        "currency": "string",
        "amount": MONEY_TYPE,
        "reference": "string",
    },
    id_column="payment_id",
)
NOTES = Feed("notes", {"source": "string", "text": "string"})
LEDGER_FEEDS = (INVOICES, PAYMENTS, NOTES)

REWRITE_REPLIES = Feed(
    "rewrite_replies", {"case_key": "string", "explanation": "string"}
)
INBOX_FILES = Feed(
    "inbox_files",
    {"file_id": "bigint", "kind": "string", "body": "string"},
    ordered=False,
)
REVIEW_EVENTS = Feed(
    "review_events",
    {
        "event_id": "bigint",
        "case_key": "string",
        "event_time": TIMESTAMP_TYPE,
        "reviewer": "string",
        "decision": "string",
        "remark": "string",
    },
    ordered=False,
)
MATCH_LABELS = Feed(
    "match_labels",
    {
        "label_id": "bigint",
        "payment_id": "string",
        "invoice_id": "string",
        "is_match": "int",
    },
    ordered=False,
)
