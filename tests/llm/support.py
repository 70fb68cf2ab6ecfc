"""Synthetic corpora and shared test helpers."""

import re
from collections import Counter
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.llm.tables import SCHEMAS

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)

# Synthetic edge cases: nulls, whitespace, Unicode, special tokens and long or repetitive text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "  two   words ",
    "12 345 !?",
    "Tabs\tand\nline\r\nends\vof\fall kinds",
    "no break   and　 wide   spaces \x85 \x1c x",
    "é ́ İstanbul ΟΔΟΣ ß 𝔘 😀 世界 \x00 ﻿ end",
    "<|endoftext|> <s> </s> <unk> <0x41> it's <|startoftext|>x",
    "same " * 60,
    "x" * 3000,
]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "row copies present size weight target block group node bucket id digest edges key host shard "
    "page count rank score n_tokens n_words kept secrets encoded verdict original lang_pred vector"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def table(
    spark: SparkSession, rows, schema: pa.Schema, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def create_documents_df(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    return table(spark, rows, DOCUMENT_SCHEMA, partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that operators must tolerate: conflicting names and a map with a dotted name."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash"))
    return df.withColumns(extra_columns | {"a.b": F.create_map(F.lit("k"), F.lit(1))})


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()
