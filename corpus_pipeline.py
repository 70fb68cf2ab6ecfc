"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, including extra ones, and empty input produces
empty output. The stages share executors, so those that send text to Python workers run eagerly with
bounded Arrow batch sizes instead of deferring the work to downstream consumers.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.llm import plans
from feedsift.llm.batches import limit_arrow_batch_bytes
from feedsift.llm.language_id import filter_by_language_score
from feedsift.llm.mixing import mix_sources
from feedsift.llm.piece_encoding import encode_pieces
from feedsift.llm.rows import unique_column_name
from feedsift.llm.secret_scan import redact_secrets
from feedsift.llm.simhash import drop_near_duplicates
from feedsift.llm.tables import read_corpus_table
from feedsift.llm.vocabularies import PIECE_BPE, tokenizer_path
from feedsift.scratch import discard, materialize, materialize_with_cleanup


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely than not in one of the corpus's labelled languages.

    Rows whose text is null or has no letters are dropped. A null ``lang`` does not exclude a row,
    but a corpus with no labels yields no rows. Duplicate rows are all kept or all dropped.
    """
    with limit_arrow_batch_bytes(spark):
        return materialize(filter_by_language_score(docs, plans.fit_languages(docs)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each group of near duplicates.

    Null ids sort last. Duplicate rows belong to the same group, as do all texts with no words.
    """
    with limit_arrow_batch_bytes(spark):
        return drop_near_duplicates(docs, plans.SIMHASH)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact the secrets in each text and update ``n_chars``.

    No rows are dropped. Rows whose text is null or contains no secrets are unchanged.
    """
    original_col = unique_column_name(docs, "original")
    redacted = redact_secrets(
        docs.withColumn(original_col, F.col("text")), plans.fit_scanner(docs)
    )
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that every source gets its target share of the words.

    A document sampled twice appears as two identical rows. The null source is weighted last.
    """
    return mix_sources(docs, plans.MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``, ``n_tokens`` and a ``lossless`` flag.

    Null and empty texts produce no tokens. Duplicate rows are preserved.
    """
    with limit_arrow_batch_bytes(spark):
        return materialize(encode_pieces(docs, tokenizer_path(PIECE_BPE)).drop("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory.

    Each stage's output is written as Parquet to the shared directory and read back. A stage's
    intermediate data is deleted as soon as its output is materialized.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs, docs = docs, materialize_with_cleanup(
            lambda: stage(spark, docs, sf_dir)
        )
        discard(previous_docs)
    return docs
