"""Word statistics for text files: collocations and TF-IDF keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.text import WORD, split_lines, words
from feedsift.operators.joins import lookup, with_group_total
from feedsift.operators.ranking import top_per_group
from feedsift.operators.words import count_per_element, extract_words
from feedsift.scratch import materialize, materialize_and_measure


def word_collocations(
    files: DataFrame, text: str = "file_text", min_count: int = 5
) -> DataFrame:
    """Score bigrams by lift to find collocations, such as names and idioms.

    A bigram is two consecutive words on the same line. Its ``lift`` is its ``count`` divided by the
    count expected if the two words were independent.
    """
    bigrams, total = materialize_and_measure(count_bigrams(files, text), F.sum("count"))
    scored = bigrams.filter(F.col("count") >= min_count)
    for word in ("first_word", "second_word"):
        marginals = bigrams.groupBy(word).agg(
            F.sum("count").cast("double").alias(f"{word}_pairs")
        )
        scored = lookup(scored, marginals, word)
    expected_count = (
        F.col("first_word_pairs") * F.col("second_word_pairs") / F.lit(total)
    )
    return scored.select(
        "first_word",
        "second_word",
        "count",
        (F.col("count") / expected_count).alias("lift"),
    )


def count_bigrams(files: DataFrame, text: str = "file_text") -> DataFrame:
    """Count each (``first_word``, ``second_word``) bigram. Bigrams do not span lines."""
    # For an inner explode, the optimizer would add a filter that splits each line twice more.
    exploded_words = F.posexplode_outer("words").alias("position", "second_word")
    return (
        files.select(F.explode(split_lines(text)).alias("line"))
        .select(words("line").alias("words"))
        .select("words", exploded_words)
        .filter(F.col("position") > 0)
        .groupBy(
            F.col("words")[F.col("position") - 1].alias("first_word"), "second_word"
        )
        .count()
    )


def file_keywords(
    files: DataFrame, text: str = "file_text", count: int = 5
) -> DataFrame:
    """Extract the most distinctive keywords of each text file, for use as labels.

    The ``score`` is TF-IDF, ``count * ln(N / files)``, where ``count`` is the word's frequency in
    the file, ``files`` is its document frequency and N is the number of files containing any word.
    """
    files_with_words = files.agg(F.count_if(F.col(text).rlike(WORD))).scalar()
    term_counts = materialize(
        count_per_element(extract_words(files, text, ["file_id"]))
    )
    scored = with_group_total(term_counts, "word", "files").withColumn(
        "score", F.col("count") * F.log(files_with_words / F.col("files"))
    )
    # Compare scores rounded to six decimal places and break ties by word.
    order_by = [F.floor(F.col("score") * 1e6 + 0.5).desc(), "word"]
    return top_per_group(scored, ["file_id"], order_by, count).select(
        "file_id", "rank", "word", "count", "files", "score"
    )
