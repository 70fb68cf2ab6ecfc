"""Profile the JSON paths and types in the feed to detect schema drift."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.json_values import is_object

_REST_OF_STRING = (
    r'[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*+)*+"'
)
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![\d.eE])"
# Matches the next string value or number, if it is well formed. Each match is anchored to the end
# of the previous one, so it never starts inside a string. Group 1 captures everything before the
# value, including keys; group 2 captures its opening quote, if any.
_SCALAR_VALUE_PATTERN = (
    rf'\G((?:[^"\d-]++|"{_REST_OF_STRING}\s*+:)*+)(?:("){_REST_OF_STRING}|{_NUMBER})'
)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
}
_FIELDS = pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string())]))


def payload_field_profile(messages: DataFrame) -> DataFrame:
    """List every JSON path and type in the feed, to detect upstream schema changes.

    For each ``path`` and ``json_type``, report how many JSON objects contain it (including
    non-tweets) and when it was first and last seen. Paths use dot notation, with ``[]`` for array
    elements. Payloads are grouped by shape first, so each distinct shape is validated and parsed
    only once.
    """
    shapes = messages.groupBy(_normalise_payload(F.col("payload")).alias("shape")).agg(
        F.count("*").alias("messages"),
        F.min("publish_ts").alias("first_seen"),
        F.max("publish_ts").alias("last_seen"),
    )
    object_json = F.when(
        is_object(F.try_parse_json("shape")), F.col("shape")
    ).otherwise("{}")

    @F.arrow_udf("array<struct<path: string, json_type: string>>")
    def extract_fields(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_field_types(shape) for shape in batch.to_pylist()], _FIELDS
        )

    return (
        shapes.select("*", F.inline(extract_fields(object_json)))
        .groupBy("path", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _normalise_payload(payload: Column) -> Column:
    """Replace numbers and string values with fixed placeholders. Malformed JSON stays malformed."""
    return F.regexp_replace(payload, _SCALAR_VALUE_PATTERN, "$1$2 0$2")


def _extract_field_types(shape: str) -> list[tuple[str, str]]:
    root, _ = json.JSONDecoder().raw_decode(shape.lstrip())
    fields = set()
    stack = list(root.items())
    while stack:
        path, value = stack.pop()
        # A key may contain an unpaired surrogate, which cannot be encoded as UTF-8.
        fields.add(
            (
                path.encode(errors="replace").decode(),
                _JSON_TYPES.get(type(value), "null"),
            )
        )
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    return list(fields)
