"""Filter documents by id, broadcasting small id lists to avoid shuffling the text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import unique_column_name
from tillhouse.session import broadcast_if_small, materialize


def semi_join_ids(docs: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Keep documents whose id is in the single-column ``ids``. The join is null-safe."""
    return _join_ids(docs, id_column, ids, "left_semi")


def anti_join_ids(docs: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Drop documents whose id is in the single-column ``ids``. The join is null-safe."""
    return _join_ids(docs, id_column, ids, "left_anti")


def _join_ids(docs: DataFrame, id_column: str, ids: DataFrame, how: str) -> DataFrame:
    join_key = unique_column_name(docs, "listed")
    distinct_ids = broadcast_if_small(materialize(ids.toDF(join_key).distinct()))
    return docs.join(distinct_ids, F.col(id_column).eqNullSafe(F.col(join_key)), how)
