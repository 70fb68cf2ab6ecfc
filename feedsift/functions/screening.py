"""Cheap prefilters on raw payloads that avoid parsing most of them.

Parsing costs over ten times as much as a regex search. Prefilters have no false negatives but allow
false positives, so the exact predicate must still be applied to the parsed document.
"""

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON encodes ASCII letters, digits, spaces and underscores only literally or with these escapes.
_ESCAPED_PLAIN_CHARACTER = r"\\u00(?:20|3\d|[4-7]\p{XDigit})"


def may_contain(text: str) -> Column:
    """Check whether any string in ``payload`` could contain ``text``."""
    return _may_match(_longest_match(text, "[A-Za-z0-9_ ]+"))


def may_contain_words(text: str) -> Column:
    """Check whether ``payload`` could contain the given words, ignoring ASCII case and spacing."""
    return _may_match("(?i)" + _longest_match(text, "[A-Za-z]+"))


def may_have_key(key: str) -> Column:
    """Check whether ``payload`` could contain ``key`` (ASCII letters and underscores only)."""
    return _may_match(f'"{key}"')


def may_have_entries(*keys: str) -> Column:
    """Check whether ``payload`` could have a non-empty array under any of the plain ASCII keys."""
    return _may_match(*(rf'"{key}"\s*:\s*\[\s*[^\s\]]' for key in keys))


def _may_match(*patterns: str) -> Column:
    return reduce(
        operator.or_, map(F.col("payload").rlike, (*patterns, _ESCAPED_PLAIN_CHARACTER))
    )


def _longest_match(text: str, pattern: str) -> str:
    return max(re.findall(pattern, text), key=len, default="")
