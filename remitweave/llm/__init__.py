"""Training corpus preparation: text extraction, filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- Duplicate rows and rows with a duplicate or null `doc_id` are treated as separate documents.
- Empty input produces an empty DataFrame with the usual output schema.
- Extra columns are passed through, unless an output column of the same name overwrites them.

`remitweave.llm.jobs` applies each operator to a directory of Parquet tables.
"""
