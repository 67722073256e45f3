"""Data types and spec classes for declaring tables and dimensions."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
PERCENT = DecimalType(5, 2)

# Exclusive upper bound for values in a MONEY column.
MONEY_LIMIT = 10 ** (MONEY.precision - MONEY.scale)

# Sentinel field default that resolves to the timestamp of the run writing the row.
RUN_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column definition with constraints checked at load time, as Parquet cannot enforce them."""

    name: str
    type: DataType
    required: bool = False
    width: int | None = None
    default: Any = None


def required(
    name: str, data_type: DataType, width: int | None = None, default: Any = None
) -> Field:
    """Define a non-nullable column."""
    return Field(name, data_type, True, width, default)


def optional(name: str, data_type: DataType, width: int | None = None) -> Field:
    """Define a nullable column."""
    return Field(name, data_type, False, width)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. Without ``fields``, the schema comes from the written data."""

    layer: str
    name: str
    fields: tuple[Field, ...] = ()
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def layout(self) -> list[str]:
        """The on-disk sort order: the partition column followed by the sort columns."""
        return ([self.partition_by] if self.partition_by else []) + list(self.sort_by)

    def schema_without(self, *names: str) -> StructType:
        return StructType([field for field in self.schema if field.name not in names])


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its surrogate key, business key and SCD Type 2 tracked attributes.

    ``compared_as`` maps an attribute to a function that takes its column name and returns the
    expression to compare for change detection.
    """

    table: TableSpec
    surrogate_key: str
    business_key: str
    tracked: tuple[str, ...] = ()
    modified_column: str | None = None
    compared_as: Mapping[str, Callable[[str], Column]] = dataclasses.field(
        default_factory=dict
    )
