"""Column expressions for tokenization, line splitting and regex matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters.
WORD = r"\p{L}+"
NON_LETTERS = r"[^\p{L}]+"

# Matches a line (group 1) and its terminator: CRLF, CR, LF or the end of the text.
_LINE = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"


def words(text: Column | str) -> Column:
    """Tokenize text into words, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams of a word array as space-separated strings."""
    starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - n + 1, F.lit(0)))
    return F.transform(
        starts, lambda _, i: F.array_join(F.slice(tokens, i + 1, n), " ")
    )


def split_lines(text: Column | str) -> Column:
    """Split text into lines. A trailing line terminator does not add an empty line."""
    return F.regexp_extract_all(text, F.lit(_LINE), 1)


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches a Java regular expression."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def is_blank(text: Column | str) -> Column:
    """Check whether the text has no character above U+0020."""
    return is_full_match(text, r"[\x00-\x20]*+")


def format_word_count(word: Column | str, count: Column | str) -> Column:
    """Format a word and its count as ``word: count``."""
    return F.concat_ws(": ", word, count)
