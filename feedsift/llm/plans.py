"""Plans that apply each corpus operator to a full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.llm.html_extraction import extract_main_text
from feedsift.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from feedsift.llm.markov import bootstrap_samples, train_randomness_model
from feedsift.llm.mixing import MixConfig, plan_mix, repeating_weights
from feedsift.llm.piece_encoding import encode_pieces
from feedsift.llm.quality import evaluate_quality
from feedsift.llm.secret_scan import (
    ACCESS,
    ASSIGN,
    HEX,
    RANDOM,
    SecretScanner,
    scan_secrets,
)
from feedsift.llm.simhash import SimHash, near_duplicate_groups
from feedsift.llm.substring_dedup import remove_repeated_passages
from feedsift.llm.tables import read_corpus_table
from feedsift.llm.token_counts import count_tokens
from feedsift.llm.top_k import quantize, top_k
from feedsift.llm.vocabularies import PIECE_BPE, WORD_BPE, tokenizer_path

CONTEXT_TOKENS = 2048
VECTOR_SCALE = 64
QUERY_SPACING = 20
NEIGHBOURS = 20
PASSAGE_WORDS = 13
MIX_CONFIG = MixConfig(repeating_weights([5, 2, 1]), volume=1.5, max_epochs=2)
SIMHASH = SimHash(shingle_words=4, max_distance=4)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts_df = count_tokens(docs_df, tokenizer_path(WORD_BPE))
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors_df = quantize(
        read_corpus_table(spark, data_dir, "embeddings"), VECTOR_SCALE
    )
    return top_k(
        vectors_df.filter(F.col("vec_id") % QUERY_SPACING == 0), vectors_df, NEIGHBOURS
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of the kept text."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs_df, PASSAGE_WORDS).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it and its source pass the quality checks."""
    return evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), host="source"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template_chars")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the round trip is lossless."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    encoded_df = encode_pieces(docs_df, tokenizer_path(PIECE_BPE))
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "lossless")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and a hash of the regex match spans."""
    docs_df = read_corpus_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column | str) -> Column:
        fields = "kind", "start", "end"
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(parts, ",")

    return scan_secrets(docs_df, fit_scanner(docs_df)).select(
        "doc_id",
        *map(count_secrets, (ASSIGN, ACCESS, HEX)),
        F.sha2(serialize_spans(filter_by_kind(ASSIGN, ACCESS, HEX)), 256).alias(
            "base_sha256"
        ),
        serialize_spans("secrets").alias("spans"),
        count_secrets(RANDOM),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_languages(docs_df, fit_languages(docs_df))
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG).drop(
        "row"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SIMHASH
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def fit_languages(docs_df: DataFrame) -> LanguageModel:
    """Train a language classifier on the corpus labels, holding out a quarter of the documents."""
    return train_language_model(
        docs_df.filter(~_is_held_out()), tokenizer_path(PIECE_BPE)
    )


def fit_scanner(docs_df: DataFrame) -> SecretScanner:
    """Train a secret scanner using the corpus's ordinary words as non-random examples."""
    return SecretScanner(train_randomness_model(bootstrap_samples(docs_df)))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
