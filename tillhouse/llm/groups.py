"""Group directly or transitively linked documents into connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.workers import Columns, map_batches
from tillhouse.operators.components import connected_components
from tillhouse.session import broadcast_if_small, materialize

_LINKS_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given (``id``, ``other``) edges, map each ``id`` to the lowest id in its component.

    Each task first contracts a bounded partition of the edges locally, which saves most of the
    iterations that the distributed algorithm would need.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if partition_batches := list(batches):
            table = pa.Table.from_batches(partition_batches)
            yield spanning_links(table["id"].to_numpy(), table["other"].to_numpy())

    materialized = materialize(edges.select("id", "other"))
    partitioned = materialized.repartition(materialized.count() // _LINKS_PER_TASK + 1)
    contracted = map_batches(partitioned, contract_partition, "id long, other long")
    return connected_components(contracted, "id", "other").selectExpr(
        "node AS id", "root AS other"
    )


def add_component_id(rows: DataFrame, components: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` with the lowest id in each row's component.

    ``components`` is the output of :func:`find_connected_components` and is joined on ``id``.
    """
    joined = rows.join(broadcast_if_small(components), "id", "left")
    return joined.withColumn(name, F.coalesce("other", "id")).drop("other")


def spanning_links(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Return a spanning forest linking each ``id`` to ``other``, the lowest id in its component."""
    ids, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = ids[roots] != ids
    return {"id": ids[is_non_root], "other": ids[roots[is_non_root]]}
