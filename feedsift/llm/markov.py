"""Distinguish random strings from ordinary identifiers with two character-level Markov chains.

Training and scoring use only Spark's built-in functions.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.llm.expressions import let, uniform

# Characters used in keys and identifiers, grouped into classes with similar transition behaviour.
_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "_-/",
    "+",
)
_ALPHABET = "".join(_CLASSES)
_CLASS_OF = {
    character: char_class for char_class in _CLASSES for character in char_class
}
# Interpolation weight of the class-level transition probability, so that an unseen bigram
# does not by itself look random.
_CLASS_WEIGHT = 0.4

# Words that are common in the names of variables, settings and files.
_CODE_WORDS = """
    access account add address api application array auth backup base buffer build builder cache
    callback change check class client close cluster code column config connection context
    controller count create current customer data database date default delete deploy description
    directory document element enabled error event exception export factory field file filter find
    first format from function get global group handler header http id image import index info input
    instance interface internal item json key last length level limit list load local log manager
    map max message method min model module name network new next node number object offset open
    option order output package page parse path payment pool prefix process production project
    property provider public query queue read record release remove report request resource response
    result retry schema search select server service session set settings size source start state
    status storage stream string sync system table task test thread time timeout to type update url
    user util value version view window with worker write xml
""".split()
_CODE_PHRASES = 10_000
_PHRASE = r"(?<![\w+/=-])(?:[A-Za-z][a-z]{1,11} ){2,3}[a-z]{2,12}(?![\w+/=-])"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each character bigram in random versus ordinary strings."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token; higher means more likely random. Out-of-alphabet characters add 0."""
        log_ratios = F.from_json(F.lit(str(list(self.log_ratios))), "array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, bigram_id: acc + log_ratios[bigram_id],
        )


def train_randomness_model(samples_df: DataFrame) -> RandomnessModel:
    """Fit one Markov chain per label from samples with ``token`` and ``is_random`` columns.

    Rows with a null in either column are ignored, and duplicates count each time. Only bigram
    counts are collected to the driver. With no samples, the chains are equal and detect nothing.
    """
    bigrams_df = samples_df.dropna(subset=["token", "is_random"]).select(
        "is_random", F.explode(_transition_indices(F.col("token"))).alias("pair")
    )
    bigrams = list(product(_ALPHABET, repeat=2))
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram_id, count in (
        bigrams_df.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][bigrams[bigram_id]] = count
    prob_pairs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            round(math.log(p_random / p_ordinary), 4)
            for p_random, p_ordinary in prob_pairs
        )
    )


def bootstrap_samples(
    docs: DataFrame, *, text: str = "text", sample_documents: int = 300
) -> DataFrame:
    """Generate labelled training samples for an unlabelled corpus.

    Non-random samples are phrases formatted in common identifier styles. They come from common code
    words and a hash-based sample of about ``sample_documents`` whole documents. Random samples are
    hashes of those phrases in common key encodings.
    """
    fraction = sample_documents / max(1, docs.count())
    matched_phrase = F.explode(F.regexp_extract_all(text, F.lit(_PHRASE), 0))
    corpus_phrases_df = docs.filter(uniform(text) < fraction).select(matched_phrase)
    code_words = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    sampled_words = [
        code_words[_hash_to_index(len(_CODE_WORDS), "id", F.lit(i))] for i in range(4)
    ]
    code_phrases_df = docs.sparkSession.range(_CODE_PHRASES).select(
        F.concat_ws(" ", *sampled_words)
    )
    phrases_df = corpus_phrases_df.union(code_phrases_df).toDF("phrase").distinct()
    phrase = F.lower("phrase")
    sample_structs = [
        F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))
        for token, is_random in (
            (_phrase_to_identifier(phrase), False),
            (_random_key(phrase), True),
        )
    ]
    return phrases_df.select(F.inline(F.array(*sample_structs)))


def _transition_indices(token: Column) -> Column:
    """Return the transition index of each bigram whose characters are both in the alphabet."""

    def encode_bigrams(states: Column) -> Column:
        bigram_ids = F.transform(
            states, lambda state, i: F.get(states, i - 1) * len(_ALPHABET) + state
        )
        return F.filter(bigram_ids, lambda bigram_id: bigram_id.isNotNull())

    def encode_character(character: Column) -> Column:
        position = F.position(character, F.lit(_ALPHABET))
        return F.when(position > 0, position - 1)

    return let(F.transform(F.split(token, ""), encode_character), encode_bigrams)


def _transition_probabilities(bigram_counts: Counter) -> list[float]:
    """Return the smoothed probability P(second | first) for every bigram."""
    char_totals = Counter()
    class_totals = Counter()
    class_bigram_counts = Counter()
    for (first, second), count in bigram_counts.items():
        char_totals[first] += count
        class_totals[_CLASS_OF[first]] += count
        class_bigram_counts[_CLASS_OF[first], _CLASS_OF[second]] += count

    def estimate_probability(first: str, second: str) -> float:
        source = _CLASS_OF[first]
        target = _CLASS_OF[second]
        p_class = (class_bigram_counts[source, target] + 1) / (
            class_totals[source] + len(_CLASSES)
        )
        p_backoff = p_class / len(target)
        p_bigram = (bigram_counts[first, second] + p_backoff) / (char_totals[first] + 1)
        return _CLASS_WEIGHT * p_backoff + (1 - _CLASS_WEIGHT) * p_bigram

    return [estimate_probability(*bigram) for bigram in product(_ALPHABET, repeat=2)]


def _phrase_to_identifier(phrase: Column) -> Column:
    def join_words(text: Column, separator: str) -> Column:
        return F.replace(text, F.lit(" "), F.lit(separator))

    pascal_case = join_words(F.initcap(phrase), "")
    number = _hash_to_index(2100, phrase, F.lit("number")).cast("string")
    styles = [
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        *(join_words(F.upper(phrase), separator) for separator in ("", "_")),
        join_words(F.initcap(phrase), "-"),
        pascal_case,
        F.concat(F.left(phrase, F.lit(1)), F.substr(pascal_case, F.lit(2))),
        F.concat(join_words(phrase, "_"), F.lit("_"), number),
        F.concat(number, F.lit("-"), join_words(phrase, "-")),
    ]
    return F.array(*styles)[_hash_to_index(len(styles), phrase)]


def _random_key(phrase: Column) -> Column:
    hex_digest = F.sha2(phrase, 256)
    base64 = F.base64(F.unhex(hex_digest))
    alphanumeric = F.translate(base64, "+/=", "")
    encodings = [
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]
    return F.left(
        F.array(*encodings)[_hash_to_index(len(encodings), phrase)], F.lit(40)
    )


def _hash_to_index(num_buckets: int, *cols: Column | str) -> Column:
    return F.pmod(F.hash(*cols), F.lit(num_buckets))
