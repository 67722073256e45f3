"""Fuzzy matching: find all string pairs within edit distance two, in blocks of any size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_branches
from tillhouse.operators.skew import broadcast_or_salted_join
from tillhouse.session import materialize, get_shuffle_partitions

MAX_EDITS = 2

# Groups up to this size are compared pairwise, which is cheaper than computing signatures.
SMALL_BLOCK_THRESHOLD = 200

_CHUNKS = 6

# Possible length changes from two edits in two chunks: (total delta, delta in the first chunk).
_LENGTH_DELTAS = ((0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1))


def find_similar_texts(
    df: DataFrame,
    block_col: str,
    text_col: str,
    small_block: int = SMALL_BLOCK_THRESHOLD,
) -> DataFrame:
    """Find the unique pairs of different strings in each block that are within two edits.

    Returns the block column, ``text_a``, ``text_b`` and their Levenshtein ``distance``.
    """
    return (
        generate_candidate_pairs(df, block_col, text_col, small_block)
        .withColumn("distance", F.levenshtein("text_a", "text_b", MAX_EDITS))
        .filter("distance > 0")
        .select(F.col("block").alias(block_col), "text_a", "text_b", "distance")
        .distinct()
    )


def generate_candidate_pairs(
    df: DataFrame,
    block_col: str,
    text_col: str,
    small_block: int = SMALL_BLOCK_THRESHOLD,
) -> DataFrame:
    """Generate a superset of the string pairs in each block that are within two edits.

    If the shorter string is split into six chunks, two edits affect at most two of them, so the
    other four appear in the longer string, offset by at most one position. Large blocks are split
    into groups by a signature hash of those four chunks. If a group is still too large, the two
    remaining chunks are split and hashed in the same way. The final groups are joined in tiles of
    bounded size. There are no false negatives.
    """
    texts_df = (
        df.select(F.col(block_col).alias("block"), F.col(text_col).alias("text"))
        .dropna()
        .distinct()
    )
    members_df = texts_df.selectExpr(
        "*",
        "xxhash64(block) AS group",
        "text AS rest",
        "explode(array(false, true)) AS longer",
    )
    needs_split = F.expr(
        f"least(shorters, longers) > {small_block} AND longest > {MAX_EDITS}"
    )
    level_dfs = [_with_group_sizes(members_df)]
    while not (oversized_df := level_dfs[-1].filter(needs_split)).isEmpty():
        shorter_signatures_df = _with_signatures(
            oversized_df.filter("NOT longer"), [(0, 0)]
        )
        level_dfs.append(
            _with_group_sizes(
                shorter_signatures_df.union(
                    _with_signatures(oversized_df.filter("longer"), _LENGTH_DELTAS)
                )
            )
        )
    final_groups_df = union_branches(*level_dfs).filter(~needs_split)

    def assign_tiles(
        side_df: DataFrame, size_col: str, other_size_col: str, alias: str
    ) -> DataFrame:
        tiled_df = side_df.selectExpr(
            "block",
            "group",
            f"text AS {alias}",
            f"pmod(xxhash64(text), ceil({size_col} / {small_block})) AS {size_col}",
            f"explode(sequence(0, ceil({other_size_col} / {small_block}) - 1)) AS {other_size_col}",
        )
        # Fix the partition count: AQE coalesces by byte size, ignoring how many pairs result.
        return tiled_df.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    join_keys = ["block", "group", "shorters", "longers"]
    shorter_df = assign_tiles(
        final_groups_df.filter("NOT longer"), "shorters", "longers", "text_a"
    )
    longer_df = assign_tiles(
        final_groups_df.filter("longer"), "longers", "shorters", "text_b"
    )
    pairs_df = shorter_df.join(longer_df.hint("merge"), join_keys)
    return pairs_df.filter("(length(text_a), text_a) < (length(text_b), text_b)")


def _with_group_sizes(members_df: DataFrame) -> DataFrame:
    """Add each group's row count per side, dropping groups that cannot form a pair."""
    members_df = materialize(members_df)
    sizes_df = members_df.groupBy("group").agg(
        F.expr("count_if(NOT longer) AS shorters"),
        F.expr("count_if(longer) AS longers"),
        F.expr("max(IF(longer, 0, length(rest))) AS longest"),
        F.expr("min(text) < max(text) AS mixed"),
    )
    candidate_groups_df = sizes_df.filter(
        "mixed AND shorters > 0 AND longers > 0"
    ).drop("mixed")
    return materialize(
        broadcast_or_salted_join(members_df, candidate_groups_df, "group", "text")
    )


def _with_signatures(
    members_df: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Explode rows into subgroups, with a signature of ``rest`` per chunk pair and length delta."""
    edit_patterns_sql = ", ".join(
        f"({first_chunk}, {second_chunk}, {total_delta}, {first_delta})"
        for first_chunk, second_chunk in combinations(range(_CHUNKS), 2)
        for total_delta, first_delta in length_deltas
    )

    def build_boundary_sql(chunk_index: str, offset: str) -> str:
        return f"(CAST(({chunk_index}) * _length DIV {_CHUNKS} AS INT) + {offset})"

    boundaries = [
        "0",
        build_boundary_sql("_first", "0"),
        build_boundary_sql("_first + 1", "_shift"),
        build_boundary_sql("_second", "_shift"),
        build_boundary_sql("_second + 1", "_growth"),
        "length(rest)",
    ]
    segments = [
        f"substring(rest, {start} + 1, {end} - {start})"
        for start, end in pairwise(boundaries)
    ]
    signature_sql = (
        f"xxhash64(group, _length, _first, _second, {', '.join(segments[0::2])})"
    )
    remainder_sql = f"concat({', '.join(segments[1::2])})"
    return (
        members_df.selectExpr(
            "*",
            f"inline(array({edit_patterns_sql})) AS (_first, _second, _growth, _shift)",
        )
        .withColumn("_length", F.expr("length(rest) - _growth"))
        .selectExpr(
            "block",
            "text",
            f"{signature_sql} AS group",
            f"{remainder_sql} AS rest",
            "longer",
        )
        .distinct()
    )
