"""Exact search of large LSH buckets for near-duplicate links missed by candidate generation.

A document can resemble thousands of others but meet the similarity threshold with only one, which
may not be its neighbour in the LSH forest. Four lossless pruning steps keep the search small:

1. Skip buckets whose documents already belong to a single group.
2. A document can only link to another group if most of its shingles occur outside its own. This
   prunes documents that only share boilerplate or a quoted passage.
3. Those shingles must be enough to meet the threshold against the smallest document in its family
   (a connected component of overlapping buckets). This prunes heavily edited variants.
4. Skip pairs in which both documents belong to the family's largest group.

The remaining documents are variants of one text with similarity near the threshold. They are
compared by matrix multiplication in size-bounded tiles, and each tile returns only enough links to
connect its groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.groups import (
    find_connected_components,
    spanning_links,
    add_component_id,
)
from tillhouse.llm.joins import semi_join_ids
from tillhouse.llm.lsh_forest import LSHForestConfig
from tillhouse.llm.words import sorted_distinct
from tillhouse.llm.workers import list_array, make_text_udf
from tillhouse.operators.skew import broadcast_or_salted_join
from tillhouse.session import materialize

# Each side of a tile holds about this many documents or shingles, whichever limit is reached first.
TILE_DOCUMENTS = 512
_TILE_SHINGLES = 1 << 19
_COLUMNS_AT_ONCE = 4096


def find_links_in_large_buckets(
    large_buckets: DataFrame,
    texts: DataFrame,
    groups: DataFrame,
    config: LSHForestConfig,
) -> DataFrame:
    """Return links (``id``, ``other``) between ``groups`` with near-duplicates in large buckets."""
    members_df = add_component_id(large_buckets, groups, "group")
    members_df = materialize(
        broadcast_or_salted_join(
            members_df, _find_multi_group_keys(members_df, "region"), "region", "id"
        )
    )
    candidates_df = add_component_id(
        semi_join_ids(texts, "id", members_df.select("id")), groups, "group"
    )
    filtered_df = materialize(_filter_by_shared_shingles(candidates_df, config))
    if filtered_df.isEmpty():
        return groups.limit(0)

    # Merge overlapping buckets into a family so each pair is compared once, not once per tree.
    members_df = semi_join_ids(members_df, "id", filtered_df.select("id"))
    min_ids_df = members_df.groupBy("region").agg(F.min("id").alias("other"))
    families_df = find_connected_components(
        broadcast_or_salted_join(members_df, min_ids_df, "region", "id")
    )

    def compare(tile: pa.Table) -> pa.Table:
        return pa.table(_compare_tile(tile, config))

    tiles_df = _tiles(
        _filter_by_similarity_bound(
            add_component_id(filtered_df, families_df, "family"), config.percent
        )
    )
    return tiles_df.groupBy("family", "low", "high").applyInArrow(
        compare, "id long, other long"
    )


def _find_multi_group_keys(rows: DataFrame, key: str) -> DataFrame:
    key_flags_df = rows.groupBy(key).agg(
        (F.min("group") != F.max("group")).alias("mixed")
    )
    return key_flags_df.filter("mixed").select(key)


def _filter_by_shared_shingles(
    candidates: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Keep documents with enough shingles ``shared`` with other groups to reach the threshold."""

    def compute_shingles(block: list[str]) -> pa.Array:
        shingle_sets = config.shingle_sets(block)
        return list_array(
            np.concatenate(shingle_sets).view(np.int64), [len(s) for s in shingle_sets]
        )

    shingles_udf = make_text_udf(
        candidates.sparkSession, compute_shingles, "array<long>"
    )
    shingles_df = candidates.select(
        "id",
        "group",
        F.xxhash64("text").alias("version"),
        shingles_udf("text").alias("shingles"),
    )
    with_size_df = materialize(shingles_df.withColumn("size", F.size("shingles")))
    exploded_df = with_size_df.select(
        "id", "version", "group", "size", F.explode("shingles").alias("shingle")
    )
    return (
        broadcast_or_salted_join(
            exploded_df, _find_multi_group_keys(exploded_df, "shingle"), "shingle", "id"
        )
        .groupBy("id", "version", "group", "size")
        .agg(F.collect_set("shingle").alias("shared"))
        .filter(f"100L * size(shared) >= {config.percent}L * size")
    )


def _filter_by_similarity_bound(
    documents: DataFrame, threshold_percent: int
) -> DataFrame:
    """Keep documents whose Jaccard similarity upper bound meets the threshold.

    The bound assumes the family's smallest document contains all of a document's shared shingles.
    """
    min_sizes_df = documents.groupBy("family").agg(F.min("size").alias("smallest"))
    return broadcast_or_salted_join(documents, min_sizes_df, "family", "id").filter(
        f"100L * size(shared) >= {threshold_percent}L * (BIGINT(size) + smallest - size(shared))"
    )


def _tiles(documents: DataFrame) -> DataFrame:
    """Hash-partition families into blocks and replicate each to its (``low``, ``high``) tiles.

    Blocks of a family's largest group (``core``) are numbered last and never paired together.
    """
    weight = (
        F.greatest(F.size("shared"), F.lit(_TILE_SHINGLES // TILE_DOCUMENTS))
        / _TILE_SHINGLES
    )
    block_counts_df = (
        documents.groupBy("family", "group")
        .agg(F.sum(weight).alias("blocks"))
        .groupBy("family")
        .agg(
            F.expr("max_by(group, struct(blocks, group)) AS core"),
            F.expr("ceil(max(blocks)) AS inner"),
            F.expr("ceil(sum(blocks) - max(blocks)) AS outer"),
        )
        .filter("outer > 0")
    )
    block_pairs_df = broadcast_or_salted_join(
        documents, block_counts_df, "family", "id"
    ).selectExpr(
        "family",
        "group",
        "size",
        "shared",
        "IF(group = core, outer + pmod(xxhash64(id), inner), pmod(xxhash64(id), outer)) AS block",
        "explode(sequence(0, outer + IF(group = core, 0, inner) - 1)) AS facing",
    )
    tile_keys = {
        "low": F.least("block", "facing"),
        "high": F.greatest("block", "facing"),
    }
    return block_pairs_df.withColumns(tile_keys)


def _compare_tile(tile: pa.Table, config: LSHForestConfig) -> dict[str, np.ndarray]:
    left, right = (
        tile.filter(pc.field("block") == pc.field(side)) for side in ("low", "high")
    )
    intersection_sizes = _count_intersections(
        left["shared"].combine_chunks(), right["shared"].combine_chunks()
    )
    sizes = [side["size"].to_numpy().astype(np.int64) for side in (left, right)]
    left_idx, right_idx = np.nonzero(
        config.links(intersection_sizes, sizes[0][:, None], sizes[1])
    )
    return spanning_links(
        left["group"].to_numpy()[left_idx], right["group"].to_numpy()[right_idx]
    )


def _count_intersections(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between ``left`` and ``right`` sets."""
    distinct_values = [
        sorted_distinct(sets.flatten().to_numpy()) for sets in (left, right)
    ]
    common_values = np.intersect1d(*distinct_values, assume_unique=True)

    def iter_incidence_matrices(sets: pa.ListArray):
        col_idx = (
            pc.index_in(sets.flatten(), pa.array(common_values))
            .fill_null(-1)
            .to_numpy()
        )
        row_idx = sets.value_parent_indices().to_numpy()
        for start in range(0, len(common_values), _COLUMNS_AT_ONCE):
            width = min(_COLUMNS_AT_ONCE, len(common_values) - start)
            in_chunk = (col_idx >= start) & (col_idx < start + width)
            matrix = np.zeros((len(sets), width), np.float32)
            matrix[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
            yield matrix

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        iter_incidence_matrices(left), iter_incidence_matrices(right)
    ):
        intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return intersection_sizes
