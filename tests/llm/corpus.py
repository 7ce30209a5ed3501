"""Small test corpora with synthetic text generated from random syllables."""

import random
from collections import Counter
from pathlib import Path

import duckdb

DOCUMENTS_SCHEMA = "doc_id long, text string"


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "né", "ru", "sa", "ti", "vo", "ße", "zu"),
):
    """Generate random synthetic words separated by single spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(list(rows), schema)


def edge_case_rows():
    """Return rows with nulls, blanks, varied whitespace, very long texts and words, and duplicates."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "one"),
        (904, "Ünï ÇODE\u00a0stays\u2003whole 𝔘 \x00 日本語\r\n\r\nend  "),
        (905, generate_text("long", 60_000)),
        (906, "x" * 300_000),
        (907, "again " * 3000),
        (908, generate_text("twin", 70)),
        (908, generate_text("twin", 70)),
        (908, generate_text("same id", 70)),
        (None, generate_text("no id", 70)),
        (None, None),
        (-5, generate_text("negative id", 70)),
    ]


def to_multiset(rows):
    """Convert rows to a multiset that ignores order but preserves duplicates."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def query_duckdb(data_dir, query):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "labels"):
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
    return connection.execute(query).fetchall()


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
