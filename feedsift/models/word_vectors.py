"""Find related words using word vectors, to expand routing phrases and filter patterns.

Each vector holds a word's positive pointwise mutual information (PPMI) with its context words,
which performs comparably to neural embeddings (Levy, Goldberg and Dagan, 2015). This needs only
counts and joins, so unlike Spark's Word2Vec, no single process holds the whole vocabulary.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from feedsift.functions.text import words
from feedsift.operators.joins import lookup
from feedsift.operators.ranking import top_per_group
from feedsift.scratch import materialize, materialize_and_measure

_LINKS_AND_MENTIONS = r"https?://\S+|@\w+"
# Signed feature hashing maps contexts to this many dimensions, roughly preserving cosine similarity.
_DIMENSIONS = 512
# Smoothing exponent for context counts, which reduces PMI's bias towards rare contexts.
_CONTEXT_POWER = 0.75

_MATCH_SCHEMA = pa.schema(
    {"word": pa.string(), "related_word": pa.string(), "similarity": pa.float64()}
)


def related_words(
    tweets: DataFrame,
    count: int = 10,
    min_count: int = 5,
    reach: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the ``count`` most similar words for each word in the vocabulary.

    The vocabulary contains words that occur at least ``min_count`` times, regardless of table size.
    A word's context is the vocabulary words within ``reach`` positions, and its neighbours are
    ranked by cosine ``similarity``. Words are case-sensitive, as in routing. Texts are deduplicated
    and stripped of links and mentions.
    """
    terms = words(F.regexp_replace("tweet_txt", _LINKS_AND_MENTIONS, " ")).alias(
        "terms"
    )
    sentences = materialize(tweets.select("tweet_txt").distinct().select(terms))
    return nearest_neighbours(word_vectors(sentences, min_count, reach, seed), count)


def word_vectors(
    sentences: DataFrame, min_count: int, reach: int, seed: int = 0
) -> DataFrame:
    """Build a PPMI ``vector`` for each frequent ``word`` in ``terms``, omitting trailing zeros."""
    counts = sentences.select(F.explode("terms").alias("word")).groupBy("word").count()
    vocabulary, context_mass = materialize_and_measure(
        counts.filter(F.col("count") >= min_count),
        F.sum(F.pow("count", _CONTEXT_POWER)),
    )
    offsets = [offset for offset in range(-reach, reach + 1) if offset]
    context_windows = F.transform(
        "terms",
        lambda word, i: F.struct(
            word, F.array(*(F.get("terms", i + offset) for offset in offsets))
        ),
    )
    pairs = materialize(
        sentences.select(F.inline(context_windows).alias("word", "contexts"))
        .select("word", F.explode(F.array_compact("contexts")).alias("context"))
        .groupBy("word", "context")
        .agg(F.count("*").alias("together"))
    )
    pairs = lookup(pairs, vocabulary.toDF("context", "context_count"), "context")
    expected = (
        F.col("count")
        * len(offsets)
        * F.pow("context_count", _CONTEXT_POWER)
        / context_mass
    )
    context_hash = F.xxhash64(F.lit(seed), "context")
    weight = F.greatest(F.log(F.col("together") / expected), F.lit(0.0)) * F.signum(
        context_hash
    )
    sparse = (
        lookup(pairs, vocabulary, "word")
        .groupBy(
            "word",
            F.pmod(context_hash, F.lit(_DIMENSIONS)).cast("int").alias("dimension"),
        )
        .agg(F.sum(weight).cast("float").alias("value"))
        .groupBy("word")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value"))).alias(
                "entries"
            )
        )
    )
    return vocabulary.join(sparse, "word", "left").select(
        "word", _to_dense_vector(F.col("entries"))
    )


def nearest_neighbours(
    vectors: DataFrame, count: int, block_rows: int = 2048
) -> DataFrame:
    """Find the exact nearest neighbours among (word, vector) rows, where vectors are numeric arrays.

    Words are hash-partitioned into blocks of about ``block_rows``. Each pair of blocks is compared
    separately and emits only the top matches per word. Short vectors are zero-padded.
    """
    vectors, num_words = materialize_and_measure(
        vectors.toDF("word", "vector"), F.count("*")
    )
    num_blocks = max(1, math.ceil(num_words / block_rows))

    def group_by_block_pair(block_col: str, other_block_col: str) -> GroupedData:
        return (
            vectors.withColumn(block_col, F.pmod(F.hash("word"), F.lit(num_blocks)))
            .withColumn(
                other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
            )
            .groupBy("asking", "answering")
        )

    matches = (
        group_by_block_pair("asking", "answering")
        .cogroup(group_by_block_pair("answering", "asking"))
        .applyInArrow(
            lambda queries, candidates: _top_k_in_block(queries, candidates, count),
            "word string, related_word string, similarity double",
        )
    )
    top_matches = top_per_group(
        matches, ["word"], [F.desc("similarity"), "related_word"], count
    )
    return top_matches.select("word", "rank", "related_word", "similarity")


def _to_dense_vector(entries: Column) -> Column:
    """Convert sparse entries sorted by dimension to a dense vector that ends at the last entry."""

    def pad_with_zeros(entry: Column, i: Column) -> Column:
        num_zeros = entry["dimension"] - F.coalesce(
            F.get(entries, i - 1)["dimension"] + 1, F.lit(0)
        )
        return F.array_append(
            F.array_repeat(F.lit(0).cast("float"), num_zeros), entry["value"]
        )

    vector = F.flatten(F.transform(entries, pad_with_zeros))
    return F.coalesce(vector, F.array().cast("array<float>")).alias("vector")


def _top_k_in_block(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return _MATCH_SCHEMA.empty_table()
    candidates = candidates.sort_by("word")
    left = _unit_vectors(queries)
    right = _unit_vectors(candidates)
    shared_dims = min(left.shape[1], right.shape[1])
    similarity = left[:, :shared_dims] @ right[:, :shared_dims].T
    # Take one extra candidate, since a word may match itself.
    top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, : count + 1]
    columns = [
        queries["word"].take(np.arange(queries.num_rows).repeat(top_indices.shape[1])),
        candidates["word"].take(top_indices.ravel()),
        np.take_along_axis(similarity, top_indices, axis=1).ravel(),
    ]
    return pa.table(columns, schema=_MATCH_SCHEMA).filter(
        pc.field("word") != pc.field("related_word")
    )


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
