"""Surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import number_rows
from tillhouse.session import run_concurrently
from tillhouse.tables import UNKNOWN_KEY


def get_max_key(existing_df: DataFrame, key: str) -> int:
    """Return the maximum key, or 0 if the table is empty or has only the unknown member."""
    max_key = existing_df.agg(F.max(key)).first()[0]
    return 0 if max_key in (None, UNKNOWN_KEY) else max_key


def assign_surrogate_keys(
    new_df: DataFrame, existing_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive keys to ``new_df``, starting after the maximum in ``existing_df``.

    Keys follow ``order_by``. If it is unique, they are deterministic regardless of partitioning.
    """
    numbered_df, max_key = run_concurrently(
        new_df.sparkSession,
        lambda: number_rows(new_df, order_by, key),
        lambda: get_max_key(existing_df, key),
    )
    return numbered_df.withColumn(key, F.col(key) + max_key)
