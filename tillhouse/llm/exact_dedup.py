"""Exact deduplication, using a three-stage salted aggregation to avoid skew on large groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import select_id_and_text
from tillhouse.llm.joins import semi_join_ids, anti_join_ids
from tillhouse.operators.skew import broadcast_or_salted_join
from tillhouse.session import materialize

DEFAULT_SALTS = 64


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` flag and content ``digest``.

    Rows are duplicates if their content (the normalised text) is equal. The survivor is the row
    with the longest original text, with ties broken by lowest id. Equality is always checked on the
    full content, so hash collisions do not affect the result. The digest is only an optimisation:
    a row with a unique digest has no duplicates and skips the content aggregation.

    Null and empty texts form one group. Every input row is returned and counted, so repeated rows
    share a group, and all rows with the survivor's id are ``kept``. Null ids sort last in ties.
    Empty input gives an empty result, and other columns are ignored.
    """
    texts = select_id_and_text(docs, id_column, text_column)

    def add_digest(rows: DataFrame) -> DataFrame:
        with_content = rows.withColumn("content", normalize(F.col("text")))
        return with_content.withColumn("digest", digest(F.col("content")))

    digests = materialize(add_digest(texts).select("id", "digest"))
    candidate_ids = broadcast_or_salted_join(
        digests, _find_duplicate_digests(digests), "digest", "id"
    ).select("id")
    candidates = add_digest(semi_join_ids(texts, "id", candidate_ids))
    assigned = _assign_survivors(digests, candidates, _combine(candidates, salts))

    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(
        F.col("keep_id")
    )
    return assigned.select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the documents kept by :func:`find_exact_duplicates`, preserving all columns."""
    flagged = find_exact_duplicates(docs, id_column, text_column)
    return anti_join_ids(
        docs, id_column, flagged.filter(~F.col("kept")).select(id_column)
    )


def _find_duplicate_digests(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").count().filter("count > 1").select("digest")


def _combine(rows: DataFrame, salts: int) -> DataFrame:
    """Compute the ``keep_id`` and ``group_size`` for each distinct content.

    All rows in a partition share a salt, so Spark's map-side partial aggregation leaves one row per
    content and partition. The first shuffle merges those rows within each salt, and the second
    merges at most ``salts`` rows per content. Content is part of the key in all three stages.
    """
    rank_key = F.struct(-F.length("text"), F.col("id").isNull(), "id")
    survivors_per_salt = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min(rank_key).alias("winner"), F.count("*").alias("copies"))
    )
    return survivors_per_salt.groupBy("digest", "content").agg(
        F.min("winner")["id"].alias("keep_id"), F.sum("copies").alias("group_size")
    )


def _assign_survivors(
    digests: DataFrame, candidates: DataFrame, survivors: DataFrame
) -> DataFrame:
    """Join each row to its group's survivor. Rows with a unique digest get nulls.

    A digest that maps to a single content is used as the join key, which avoids shuffling the text
    again. Rows with a hash collision are also joined on their content.
    """
    groups = materialize(survivors.drop("content"))
    collisions = materialize(_find_duplicate_digests(groups))
    if collisions.isEmpty():
        return broadcast_or_salted_join(digests, groups, "digest", "id", "left")

    def keep_collisions(rows: DataFrame) -> DataFrame:
        return rows.join(collisions, "digest", "left_semi")

    def drop_collisions(rows: DataFrame) -> DataFrame:
        return rows.join(collisions, "digest", "left_anti")

    by_digest = broadcast_or_salted_join(
        drop_collisions(digests), drop_collisions(groups), "digest", "id", "left"
    )
    by_content = keep_collisions(candidates).join(
        keep_collisions(survivors), ["digest", "content"]
    )
    return by_digest.unionByName(by_content.select(by_digest.columns))
