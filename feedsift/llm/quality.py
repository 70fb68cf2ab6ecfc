"""Document-level quality rules and host-level failure rate checks."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.llm.batches import offsets_to_parent_indices, split_words, make_text_udf
from feedsift.llm.expressions import WORD_CHARACTER, let, null_to_empty, words
from feedsift.operators.joins import lookup
from feedsift.scratch import materialize

_SYMBOL = r"[#*$%&|<>]"
# Bounds on prior strength, in document pseudo-counts: from a flat prior to fully pooled hosts.
_LEAST_STRENGTH, _GREATEST_STRENGTH = 2.0, 1e6


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum failure rate allowed for a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5

    def failed(self) -> Column:
        """Return whether a row from :func:`add_text_statistics` violates a rule."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, with ``strength`` measured in document pseudo-counts."""

    mean: float
    strength: float

    def shrink(self, failure_count: Column, doc_count: Column) -> Column:
        """Return the posterior mean. Hosts with fewer documents shrink more toward the prior."""
        return (failure_count + self.mean * self.strength) / (doc_count + self.strength)


def evaluate_quality(
    docs_df: DataFrame,
    host: Column | str,
    rules: QualityRules = QualityRules(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Evaluate each document using its text statistics and its host's failure rate.

    ``host`` is a column of domains or sources; ``expressions.host`` extracts one from a URL.
    Returns the key, the columns from :func:`add_text_statistics`, and ``base_failed``, ``kept``,
    ``host`` and ``host_failure_rate``. A document is kept if it passes every rule and its host's
    smoothed failure rate is within the limit. Texts are read once and never shuffled.

    Null and empty texts have no words and fail. Documents with a null host skip the host check.
    Null keys are preserved, duplicate rows are each returned and counted, other columns are
    ignored, and empty input gives empty output.
    """
    input_df = docs_df.select(key, host, text).toDF("key", "host", "text")
    stats_df = (
        add_text_statistics(input_df)
        .drop("text")
        .withColumn("base_failed", rules.failed())
    )
    stats_df = materialize(stats_df)
    rates_df = host_failure_rates(stats_df).select("host", "host_failure_rate")
    host_passed = F.coalesce(
        F.col("host_failure_rate") <= rules.max_host_failure_rate, F.lit(True)
    )
    return lookup(stats_df, rates_df, "host", "left").select(
        F.col("key").alias(key),
        *stats_df.drop("key", "host").columns,
        (~F.col("base_failed") & host_passed).alias("kept"),
        "host",
        "host_failure_rate",
    )


def add_text_statistics(docs_df: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace the following count columns, computed over each full text.

    - ``n_words`` and ``word_chars``: words, and the code points they contain.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    lines = F.filter(
        F.split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_CHARACTER)
    )
    counts = {
        "n_words": F.size(words(text)),
        "word_chars": F.length(F.concat_ws("", words(text))),
        "n_symbols": F.regexp_count(null_to_empty(text), F.lit(_SYMBOL)),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": make_text_udf(lambda: _count_repeated_words, "long")(text),
    }
    return docs_df.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )


def host_failure_rates(evaluated_df: DataFrame) -> DataFrame:
    """Aggregate ``base_failed`` by ``host`` into counts and a smoothed failure rate."""
    hosts_df = materialize(
        evaluated_df.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
        )
    )
    smoothed_rate = fit_prior(hosts_df).shrink(F.col("failures"), F.col("documents"))
    return hosts_df.withColumn("host_failure_rate", smoothed_rate)


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``documents`` and ``failures`` by the method of moments.

    Hosts are weighted equally, so a large host cannot dominate the prior. The variance of the rates
    is ``mean * (1 - mean) * (noise + (1 - noise) / (strength + 1))``, where ``noise`` is the mean
    of ``1 / documents``. If the strength cannot be estimated, it defaults to the minimum.
    """
    rate = F.col("failures") / F.col("documents")
    moments_df = hosts_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    )
    mean, variance, noise = moments_df.first()
    if variance is None or mean in (0, 1) or noise == 1:
        return BetaPrior(mean or 0.0, _LEAST_STRENGTH)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / max(correlation, 1 / (_GREATEST_STRENGTH + 1)) - 1
    return BetaPrior(mean, max(strength, _LEAST_STRENGTH))


def _count_repeated_words(texts: pa.Array) -> pa.Array:
    all_words, offsets = split_words(texts)
    encoded = all_words.dictionary_encode()
    ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    row_indices = offsets_to_parent_indices(offsets)
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    bigram_ids, _ = pd.factorize(
        (row_indices[starts] * vocab_size + ids[starts]) * vocab_size + ids[starts + 1]
    )
    dup_starts = starts[
        pd.Index(bigram_ids * vocab_size + ids[starts + 2]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(ids), bool)
    is_repeated[dup_starts[:, None] + np.arange(3)] = True
    return pa.array(np.bincount(row_indices[is_repeated], minlength=len(texts)))
