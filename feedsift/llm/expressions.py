"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal sequence of characters other than ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WORD = f"{WORD_CHARACTER}+"

_HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_SAMPLE_STEPS = 1 << 53


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.size(words(text)).cast("long")


def host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without user info or port, or null if it has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is deterministic across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(_SAMPLE_STEPS)) / _SAMPLE_STEPS


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array, such as a cumulative sum.

    The stride doubles on each pass, so the scan is O(n log n). Appending to an array in
    ``aggregate`` would be O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(items), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return let(values, scan)
