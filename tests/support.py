"""Helpers for building test tables and comparing results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from remitweave import Ledger, Rules
from remitweave.plans import sql
from remitweave.sources import feeds

FEEDS = {
    feed.name: feed for feed in vars(feeds).values() if isinstance(feed, feeds.Feed)
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    feeds.TIMESTAMP_TYPE: pa.timestamp("us"),
    feeds.MONEY_TYPE: pa.decimal128(18, 2),
}


def money(amount):
    return None if amount is None else Decimal(amount).quantize(Decimal("0.01"))


def invoice(invoice_id, vendor="Quill Paper", amount="100", **overrides):
    return {
        "invoice_id": invoice_id,
        "vendor": vendor,
        "po_number": None,
        "invoice_date": datetime(2024, 1, 1),
        "due_date": datetime(2024, 1, 31),
        "currency": "USD",
        "amount": money(amount),
        **overrides,
    }


def payment(payment_id, reference, payer_name="Quill Paper", amount="100", **overrides):
    return {
        "payment_id": payment_id,
        "payment_date": datetime(2024, 1, 20),
        "payer_name": payer_name,
        "currency": "USD",
        "amount": money(amount),
        "reference": reference,
        **overrides,
    }


def note(text, source="email"):
    return {"source": source, "text": text}


def make_arrow_table(name, rows):
    """Build an Arrow table with the feed's schema. A missing `seq` defaults to the row index."""
    feed = FEEDS[name]
    columns = {"seq": "bigint", **feed.values} if feed.ordered else feed.values
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist(
        [{"seq": seq, **row} for seq, row in enumerate(rows)], schema
    )


def make_feed_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), FEEDS[name].schema)


def make_ledger(spark, invoices, payments, notes=(), rules=Rules(id_digits=4)):
    tables = {"invoices": invoices, "payments": payments, "notes": notes}
    return Ledger.of(
        *(make_feed_df(spark, name, rows) for name, rows in tables.items()), rules
    )


def write_tables(data_dir, tables):
    """Append one Parquet file to each of the given tables in `data_dir`."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_reference_sql(name, data_dir):
    """Run the named SQL statement in DuckDB on the tables in `data_dir` and return its rows."""
    with duckdb.connect() as conn:
        for table in FEEDS:
            path = Path(data_dir, f"{table}.parquet")
            conn.register(
                table,
                pq.read_table(path) if path.exists() else make_arrow_table(table, []),
            )
        return conn.sql(sql.build_statement(name)).to_arrow_table().to_pylist()


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert exact row equality, including duplicate counts and ignoring row order."""

    def to_multiset(rows):
        rows = rows if isinstance(rows, list) else collect_dicts(rows)
        return Counter(
            tuple(
                (k, tuple(v) if isinstance(v, list) else v)
                for k, v in sorted(row.items())
            )
            for row in rows
        )

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def submit_concurrently(tasks):
    """Submit tasks to a thread pool and yield their futures by name, for use in a fixture.

    On tables this small, query planning dominates a job's runtime and leaves cores idle.
    """
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(task) for name, task in tasks.items()}
    pool.shutdown(cancel_futures=True)


def measure_bytes_read(spark, action):
    """Return the number of bytes the session reads from local files while running `action`.

    Disables vectored reads in the session because file system statistics do not count them.
    """
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    hadoop_fs = spark._jvm.org.apache.hadoop.fs.FileSystem

    def get_bytes_read():
        return hadoop_fs.getGlobalStorageStatistics().get("file").getLong("bytesRead")

    before = get_bytes_read()
    action()
    return get_bytes_read() - before


def get_executed_plan(df):
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
