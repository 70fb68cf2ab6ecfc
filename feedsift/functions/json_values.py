"""Strictly typed access to parsed JSON.

Spark's built-in getters coerce types, so ``1`` can be read as ``"1"`` and ``"true"`` as true.
These getters return null unless the value has exactly the requested JSON type. A ``document`` is a
variant column and a ``path`` is a dot-separated list of keys, such as ``user.id_str``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsift.functions.text import is_full_match

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_MAX_NESTING = 32


def _as_scalar(value: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def _scalar_at(document: Column, path: str, sql_type: str) -> Column:
    return _as_scalar(F.try_variant_get(document, f"$.{path}", "variant"), sql_type)


def as_string(value: Column) -> Column:
    """Return a variant as decoded text, or null if it is not a JSON string."""
    return _as_scalar(value, "STRING")


def string_at(document: Column, path: str) -> Column:
    """Return the decoded JSON string at a path."""
    return _scalar_at(document, path, "STRING")


def long_at(document: Column, path: str) -> Column:
    """Return the JSON integer at a path, if it fits in 64 bits."""
    return _scalar_at(document, path, "BIGINT")


def boolean_at(document: Column, path: str) -> Column:
    """Return the JSON boolean at a path."""
    return _scalar_at(document, path, "BOOLEAN")


def values_in_list(document: Column, path: str, key: str) -> Column:
    """Extract ``key`` from each element of the JSON array at a path, as a variant or null."""
    return F.try_variant_get(document, f"$.{path}", f"array<struct<{key}: variant>>")[
        key
    ]


def is_object(document: Column, path: str = "") -> Column:
    """Check whether the value at a path (the root by default) is a JSON object. Never null."""
    json_path = f"$.{path}" if path else "$"
    return F.try_variant_get(document, json_path, "map<string,variant>").isNotNull()


def integer_text_at(document: Column, payload: Column, path: str) -> Column:
    """Return the JSON integer at a path as a string, with no loss of precision.

    The value is read from the raw ``payload`` because a variant keeps only 38 digits.
    """
    text = F.get_json_object(payload, f"$.{path}")
    return F.when(
        string_at(document, path).isNull() & is_full_match(text, "-?[0-9]+"), text
    )


def json_text(document: Column, payload: Column) -> Column:
    """Extract the leading JSON object from a valid payload verbatim, dropping trailing text.

    Taking a substring preserves numeric precision. A document is reserialized only if its objects
    nest deeper than ``_MAX_NESTING``, which keeps integers exact but rounds decimals.
    """
    matches = F.regexp_extract_all(
        payload, F.lit(rf"\A\s*+({_object_pattern(_MAX_NESTING)})"), 1
    )
    return F.coalesce(
        F.get(matches, 0), F.get_json_object(payload, "$"), F.to_json(document)
    )


def _object_pattern(depth: int) -> str:
    """Build a regex for balanced braces outside strings. Possessive quantifiers keep it linear."""
    nested = f"|{_object_pattern(depth - 1)}" if depth > 1 else ""
    return rf'\{{(?:[^"{{}}]++|{_STRING}{nested})*+\}}'
