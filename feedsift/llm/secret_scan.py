"""Detect and redact credentials in text using only built-in Spark functions.

Three regex patterns match secrets with a known format. A :class:`RandomnessModel` also flags
tokens that have no known format but look like random strings rather than identifiers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.llm.expressions import let, null_to_empty, prefix_scan
from feedsift.llm.markov import RandomnessModel

# Secret kinds, in tie-break order for spans with the same start offset.
KINDS = ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 12
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX_RUN = r"[0-9a-f]{16,}"
_TOKEN_CHARACTER = r"[A-Za-z0-9+/_-]"
# Numbers, dates and UUIDs look as random as keys, but are public identifiers.
_PUBLIC_TOKEN = r"^(?:[^A-Za-z]*|\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12})$"
# Placeholders such as xxxx-xxxx fit neither training class and have too little entropy to be keys.
_MIN_DISTINCT_CHARS = 7
_MATCH_ARRAY_TYPE = "array<struct<start:int,end:int,value:string>>"


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector with total and per-character thresholds on a model's log-likelihood ratio."""

    model: RandomnessModel
    min_chars: int = 16
    min_evidence: float = 8.0
    min_evidence_per_char: float = 0.4

    def spans(self, text: Column | str) -> Column:
        """Return secret spans (``kind``, ``start``, ``end``), sorted by start and then by kind.

        Offsets are zero-based code point positions, and ``end`` is exclusive. Matches of the same
        kind do not overlap. Random tokens already fully covered by a regex match are omitted.
        """
        return let(null_to_empty(text), self._spans)

    def _spans(self, text: Column) -> Column:
        def has_min_value_length(match: Column) -> Column:
            value = F.regexp_extract(match["value"], _ASSIGNMENT, 2)
            return F.length(value) >= _MIN_ASSIGNED_CHARS

        tokens = _find_matches(text, f"{_TOKEN_CHARACTER}{{{self.min_chars},}}={{0,2}}")
        matches_by_kind = (
            F.filter(_find_matches(text, _ASSIGNMENT), has_min_value_length),
            _find_matches(text, _ACCESS_KEY),
            _find_matches(text, _HEX_RUN),
            F.filter(tokens, lambda match: self._is_random(match["value"])),
        )
        ranked_spans = F.concat(
            *(_with_rank(matches, rank) for rank, matches in enumerate(matches_by_kind))
        )
        kinds = F.array(*map(F.lit, KINDS))
        return F.transform(
            let(F.sort_array(ranked_spans), _drop_covered_tokens),
            lambda span: F.struct(kinds[span["rank"]].alias("kind"), *_bounds(span)),
        )

    def _is_random(self, token: Column) -> Column:
        threshold = F.greatest(
            F.lit(self.min_evidence), self.min_evidence_per_char * F.length(token)
        )
        has_min_distinct_chars = (
            F.size(F.array_distinct(F.split(token, ""))) >= _MIN_DISTINCT_CHARS
        )
        is_candidate = has_min_distinct_chars & ~token.rlike(_PUBLIC_TOKEN)
        return is_candidate & (self.model.log_likelihood_ratio(token) >= threshold)


def scan_secrets(
    docs_df: DataFrame, scanner: SecretScanner, *, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the :meth:`SecretScanner.spans` of each full text.

    Null and empty texts have no spans, duplicate rows are each scanned, and empty input gives empty
    output. Other columns are preserved, and no shuffle is needed.
    """
    return docs_df.withColumn("secrets", scanner.spans(text))


def redact_secrets(
    docs_df: DataFrame,
    scanner: SecretScanner,
    *,
    text: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping or adjacent spans into one.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def redact(spans: Column) -> Column:
        starts = F.concat(spans["start"], F.array(F.length(text)))
        max_ends = F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))
        gaps = F.zip_with(
            max_ends, starts, lambda end, start: F.substr(text, end + 1, start - end)
        )
        unredacted_parts = F.filter(
            gaps, lambda gap, i: (gap != "") | (i == 0) | (i == F.size(spans))
        )
        return F.when(
            F.size(spans) > 0, F.array_join(unredacted_parts, mask)
        ).otherwise(F.col(text))

    return docs_df.withColumn(text, let(scanner.spans(text), redact))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as ``start``, ``end`` and ``value``.

    Spark returns the matches and the gaps between them, but not their offsets, so these are
    computed as a cumulative sum of the gap and match lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            prefix_scan(lengths, lambda acc, length: acc + length),
            values,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(
            F.array().cast(_MATCH_ARRAY_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _with_rank(matches: Column, rank: int) -> Column:
    def to_sort_key(match: Column) -> Column:
        start, end = _bounds(match)
        return F.struct(start, F.lit(rank).alias("rank"), end)

    return F.transform(matches, to_sort_key)


def _drop_covered_tokens(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["rank"] != KINDS.index(RANDOM))
            | (span["end"] > max_ends[i]),
        )

    return let(
        F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest)), filter_spans
    )


def _bounds(span: Column) -> tuple[Column, Column]:
    return span["start"].alias("start"), span["end"].alias("end")
