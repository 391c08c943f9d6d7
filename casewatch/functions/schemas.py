"""Flat table schemas written as ``"name type, name type"`` without needing a running session."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# Type names of flat schemas and their Spark types.
TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def flat_schema(columns: str) -> StructType:
    """A nullable StructType from ``"name type, ..."`` with the simple types above."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, TYPES[type_name], True))
    return StructType(fields)
