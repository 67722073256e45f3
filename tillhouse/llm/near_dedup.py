"""Near-duplicate detection: LSH forest candidates, verified against their full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import select_id_and_text
from tillhouse.llm.crowds import find_links_in_large_buckets
from tillhouse.llm.groups import find_connected_components, add_component_id
from tillhouse.llm.joins import semi_join_ids, anti_join_ids
from tillhouse.llm.lsh_forest import LSHForestConfig, search, compute_minhash_signatures
from tillhouse.llm.workers import Columns, map_batches, text_blocks
from tillhouse.operators.skew import salted_join, broadcast_or_salted_join
from tillhouse.session import materialize


def find_near_duplicates(
    docs: DataFrame,
    config: LSHForestConfig = LSHForestConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag of each row.

    Documents are linked if the Jaccard similarity of their shingle sets meets the configured
    threshold. Each connected component is identified by its lowest id, and that document is kept.
    Links are never based on signatures alone, and are missed only as allowed by the configured
    ``miss_rate``. Only one document per distinct shingle set is indexed in the forest.

    Ids must be integers. A text that is null or has no words has no shingles and is never linked.
    Rows with a null id are never linked either, and are kept. Every row is returned, and rows with
    the same id count as one document for linking. Empty input produces no rows, and other columns
    are ignored.
    """
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "id", F.col("id").cast("long")
    )
    signatures = materialize(compute_minhash_signatures(texts, config))
    representatives = materialize(
        signatures.filter("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.any_value("signature").alias("signature"),
        )
    )
    components = _cluster_similar_documents(representatives, texts, config)

    duplicates = add_component_id(representatives, components, "component").filter(
        "copies > 1 OR component != id"
    )
    with_component = broadcast_or_salted_join(
        signatures.drop("signature"),
        duplicates.select("digest", "component"),
        "digest",
        "id",
        "left",
    )
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return with_component.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: LSHForestConfig = LSHForestConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` keeps, with all their columns."""
    flagged = find_near_duplicates(docs, config, id_column, text_column)
    return anti_join_ids(
        docs, id_column, flagged.filter(~F.col("kept")).select(id_column)
    )


def _cluster_similar_documents(
    signatures: DataFrame, texts: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Group similar documents into connected components, rereading only LSH candidates' texts."""
    candidates, large_buckets = search(signatures, config)
    candidates = materialize(candidates)
    candidate_ids = candidates.selectExpr("explode(array(id, other)) AS id").union(
        large_buckets.select("id")
    )
    texts = materialize(semi_join_ids(texts, "id", candidate_ids))
    components = find_connected_components(
        _verify_candidate_pairs(candidates, texts, config)
    )
    missed_links = materialize(
        find_links_in_large_buckets(large_buckets, texts, components, config)
    )
    return (
        components
        if missed_links.isEmpty()
        else find_connected_components(components.unionByName(missed_links))
    )


def _verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Return the pairs that meet the similarity threshold. Only the ``other`` key can be skewed."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in text_blocks(batches):
            left_sets = config.shingle_sets(block["text"].to_pylist())
            right_sets = config.shingle_sets(block["other_text"].to_pylist())
            sizes = [
                (
                    len(np.intersect1d(left, right, assume_unique=True)),
                    len(left),
                    len(right),
                )
                for left, right in zip(left_sets, right_sets)
            ]
            verified = block.filter(config.links(*np.transpose(sizes)))
            yield {"id": verified["id"], "other": verified["other"]}

    with_other_text = salted_join(
        candidates, texts.toDF("other", "other_text"), "other", "id"
    )
    return map_batches(
        with_other_text.join(texts, "id"), verify_batches, "id long, other long"
    )
