"""Derive both a schema and a projection from one list of field definitions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType


class Field(NamedTuple):
    """A column definition: its name, SQL type, and the Column or SQL expression for its value."""

    name: str
    type: str
    value: Column | str


def field_schema(fields: Sequence[Field]) -> StructType:
    """Build a schema from a list of fields."""
    names = {field.name.lower() for field in fields}
    if not fields or len(names) < len(fields):
        raise ValueError("a field list needs at least one field, and no name twice")
    return StructType(
        [StructField(field.name, DataType.fromDDL(field.type)) for field in fields]
    )


def project_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select ``fields`` from a batch or streaming DataFrame, casting each to its declared type."""
    exprs = (
        F.expr(value) if isinstance(value, str) else value for _, _, value in fields
    )
    return df.select(
        *(
            expr.cast(field.dataType).alias(field.name)
            for expr, field in zip(exprs, field_schema(fields))
        )
    )
