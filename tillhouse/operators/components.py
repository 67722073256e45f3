"""Connected components of a graph represented as an edge list of id pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookups import enrich
from tillhouse.session import materialize


def connected_components(
    pairs: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each connected non-root ``node`` to its ``root``, the lowest id in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long chains shrink geometrically and the edge count never
    grows. Each step aggregates a minimum per node and joins it back, so the neighbours of a
    high-degree node are never collected in a single task.
    """
    edges = pairs.filter(F.col(src_column) != F.col(dst_column)).select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("root"),
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is lower."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("_lowest")
    )
    return enrich(edges, min_neighbours, "root").select(
        "node", F.coalesce("_lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("_lowest"))
    return (
        enrich(edges, min_neighbours, "node")
        .selectExpr("IF(root = _lowest, node, root) AS node", "_lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_status = endpoints.groupBy("id").agg(
        F.expr("max(points) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def label_groups(
    ids: DataFrame, pairs: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Add ``group_id`` and ``group_size`` to a single-column DataFrame of distinct ids.

    An id with no edges forms a singleton group.
    """
    (id_column,) = ids.columns
    components = connected_components(pairs, src_column, dst_column)
    non_root_counts = components.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("_others")
    )
    labelled_ids = ids.join(
        components.withColumnRenamed("node", id_column), id_column, "left"
    ).select(id_column, F.coalesce("root", id_column).alias("group_id"))
    return enrich(labelled_ids, non_root_counts, "group_id").select(
        id_column, "group_id", F.expr("coalesce(_others, 0) + 1 AS group_size")
    )
