"""Reading the input tables by name from a folder of Parquet tables.

Each table is read with its declared schema, so a file whose columns drift
fails at the scan instead of producing wrong counts later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the input tables (timestamps are stored as UTC wall
# clock without a zone).
SCHEMAS = {
    "text_files": ("file_id bigint, path string, corpus string, compression string, "
                   "size_bytes bigint, added_at timestamp_ntz"),
    "text_lines": "line_id bigint, file_id bigint, line_no bigint, line string",
    "stop_lists": "entry_id bigint, list_name string, line_no int, entry string",
    "shard_counts": ("shard_id bigint, run_id bigint, word string, cnt bigint, "
                     "written_at timestamp_ntz"),
    "count_lines": "line_id bigint, path string, format string, line string",
    "line_feed": ("msg_id bigint, source string, produced_at timestamp_ntz, "
                  "ingested_at timestamp_ntz, line string"),
    "count_requests": ("request_id bigint, submitted_at timestamp_ntz, job string, "
                       "corpora array<string>, output string, case_sensitive boolean, "
                       "stop_list string"),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))

