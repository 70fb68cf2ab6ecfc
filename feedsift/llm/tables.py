"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedsift.files import Files
from feedsift.sources.datasets import SPLIT_BYTES, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Minimum on-disk size that justifies a separate task.
_MIN_TASK_BYTES = 1 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    A single small file usually has one row group, which only one task can read. Processing its rows
    costs far more than shuffling them, so they are first repartitioned across the cores.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    storage = Files(spark, path)
    if not storage.is_file(path) or (file_bytes := storage.size(path)) > SPLIT_BYTES:
        return df
    num_partitions = min(
        spark.sparkContext.defaultParallelism, file_bytes // _MIN_TASK_BYTES
    )
    return df.repartition(num_partitions) if num_partitions > 1 else df
