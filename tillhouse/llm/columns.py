"""Helpers for selecting and sanitizing input id and text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and sanitized ``text`` to avoid name collisions with other columns."""
    return docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
