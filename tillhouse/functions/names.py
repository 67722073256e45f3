"""Helpers for converting column names to Column objects and SQL identifiers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name for use as an identifier in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def pack_struct(names: Iterable[str]) -> Column:
    """Pack the named columns into a struct, which is non-null even if all its fields are null."""
    return F.expr(f"struct({', '.join(map(quoted, names))})")
