"""Detect benchmark contamination, including items whose numbers, names or units were changed.

Benchmark items and documents are split into windows of template tokens
(:mod:`tillhouse.llm.templates`) and joined on the window hash. The windows that an item shares with
a document at the same offset form an alignment. An alignment is valid if its slots map
consistently: each name in the item maps to exactly one name in the document, and vice versa.

A stock phrase can occur in thousands of items and millions of documents. To avoid a join explosion,
candidate pairs are generated from each item's rarest windows, and its more frequent windows are
looked up only for those pairs. Vague windows, which are mostly slots, are handled the same way and
generate no candidates unless copied verbatim. Items are deduplicated by text before the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import select_id_and_text
from tillhouse.llm.joins import anti_join_ids
from tillhouse.llm.templates import NAME, WINDOW_SCHEMA, build_token_views
from tillhouse.llm.workers import Columns, map_batches, text_blocks
from tillhouse.operators.skew import broadcast_or_salted_join
from tillhouse.session import materialize

# The Bloom filter uses 16 64-bit words per benchmark window, capped at 32 MB.
_FILTER_WORDS_PER_WINDOW = 16
_MAX_FILTER_WORDS = 1 << 22

# Sentinel frequency that ranks vague windows as more frequent than any other window.
_VAGUE_USES = (1 << 63) - 1


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document leaks a benchmark item.

    Attributes:
        window: number of tokens per window. Items shorter than this cannot be detected.
        min_tokens: minimum run of consecutive item tokens that counts as a leak.
        min_coverage: minimum fraction of the item, across all alignments, that counts as a leak.
    """

    window: int = 6
    min_tokens: int = 13
    min_coverage: float = 0.7


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item. ``benchmark`` needs ``item_id`` and ``text``.

    The output has the document id, ``item_id``, ``coverage`` (the fraction of item tokens matched),
    ``changed_slots`` (0 for a copy, positive for a re-parameterised item) and the ``start`` and
    exclusive ``end`` of the matches in the document, in code points.

    Null and empty texts never match. Rows with the same id, including null, are treated as one
    document or item, so duplicate rows do not affect the result. The result is empty if either
    input is empty. Other columns are ignored.
    """
    items = _prepare_benchmark_items(benchmark)
    leaks = _find_leaked_contents(
        select_id_and_text(docs, id_column, text_column), items, rule
    )
    item_leaks = broadcast_or_salted_join(
        leaks, items.select("content", "item_id").distinct(), "content", "id"
    )
    return item_leaks.select(F.col("id").alias(id_column), "item_id", "match.*")


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with a ``contaminated`` flag and a ``leaked_items`` count.

    The remaining columns of :func:`find_leaks` describe the item with the highest coverage, with
    ties broken by highest item id. They are null for clean documents.
    """
    items = _prepare_benchmark_items(benchmark)
    item_counts = items.groupBy("content").agg(
        F.count_distinct(F.struct("item_id")).alias("copies"),
        F.max("item_id").alias("item_id"),
    )
    leaks = _find_leaked_contents(
        select_id_and_text(docs, id_column, text_column), items, rule
    )
    leaks_with_counts = broadcast_or_salted_join(
        leaks, item_counts, "content", "id"
    ).select("*", "match.*")
    leak_summary = leaks_with_counts.groupBy(F.col("id").alias("leaking")).agg(
        F.sum("copies").alias("items"),
        F.max(F.struct("coverage", "item_id", "changed_slots", "start", "end")).alias(
            "leak"
        ),
    )
    ids = docs.select(F.col(id_column).alias("id"))
    return ids.join(leak_summary, F.expr("id <=> leaking"), "left").select(
        F.col("id").alias(id_column),
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.lit(0)).alias("leaked_items"),
        "leak.*",
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents reported by :func:`find_leaks`, preserving all columns."""
    texts = select_id_and_text(docs, id_column, text_column)
    leaks = _find_leaked_contents(texts, _prepare_benchmark_items(benchmark), rule)
    return anti_join_ids(docs, id_column, leaks.select("id"))


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return distinct (``item_id``, ``text``) rows with a ``content`` hash shared by duplicates."""
    rows = select_id_and_text(benchmark, "item_id", "text")
    texts = rows.select(F.struct("id").alias("item"), "text").distinct()
    content_hashes = texts.groupBy("item").agg(
        F.bit_xor(F.xxhash64("text")).alias("content")
    )
    items = broadcast_or_salted_join(texts, content_hashes, "item", "text")
    return materialize(items.selectExpr("item.id AS item_id", "content", "text"))


def _find_leaked_contents(
    texts: DataFrame, items: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return the best ``match`` per document ``id`` and distinct leaked ``content`` hash."""
    distinct_items = items.selectExpr("content AS id", "text").distinct()
    item_windows = materialize(_extract_windows(distinct_items, rule.window))
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows)
    )
    doc_windows = materialize(_extract_windows(texts, rule.window, bloom_filter))

    shared = _join_matching_windows(doc_windows, _mark_probes(item_windows, rule))
    alignments = _consistent_alignments(shared, rule.window)
    end_offset = rule.min_tokens - 1
    run_starts = F.filter(
        "covered",
        lambda token, i: F.get("covered", i + end_offset) == token + end_offset,
    )
    matches = (
        alignments.withColumn("has_run", F.size(run_starts) > 0)
        .withColumn("token", F.explode("covered"))
        .groupBy("id", "content", "view")
        .agg(
            (F.size(F.collect_set("token")) / F.max("tokens")).alias("coverage"),
            F.max("has_run").alias("has_run"),
            F.max("changed_slots").alias("changed_slots"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .filter(F.col("has_run") | (F.col("coverage") >= rule.min_coverage))
    )
    rank_key = F.struct("coverage", -F.col("changed_slots"), -F.col("view"))
    best_match = F.max_by(
        F.struct("coverage", "changed_slots", "start", "end"), rank_key
    )
    return materialize(matches.groupBy("id", "content").agg(best_match.alias("match")))


def _extract_windows(
    texts: DataFrame, width: int, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract template windows from the texts, optionally pre-filtered by a Bloom filter."""

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in text_blocks(batches):
            for view in build_token_views(block["text"].to_pylist()):
                for starts, hashes, vague in view.templates(width):
                    selected = (
                        _probe_bloom_filter(hashes, bloom_filter.value)
                        if bloom_filter
                        else slice(None)
                    )
                    row_indices, columns = view.describe(
                        starts[selected], hashes[selected], width
                    )
                    vague_flags = np.full(len(row_indices), vague)
                    yield {
                        "id": block["id"].take(row_indices),
                        "vague": vague_flags,
                        **columns,
                    }

    id_type = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, extract_partition, f"id {id_type}, {WINDOW_SCHEMA}")


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each window sets two bits of one word.

    The filter discards nearly all corpus windows before they are emitted as rows. Its size is
    capped, so a very large benchmark only lets more false positives through to the join.
    """
    num_words = min(
        1 << (windows.count() * _FILTER_WORDS_PER_WINDOW).bit_length(),
        _MAX_FILTER_WORDS,
    )
    bitmask_sql = "shiftleft(1L, INT(template & 63)) | shiftleft(1L, INT(shiftright(template, 6) & 63))"
    nonzero_words = (
        windows.groupBy(F.expr(f"shiftright(template, 12) & {num_words - 1} AS word"))
        .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    signed = hashes.view(np.int64)
    words = bloom_filter.take(signed >> 12 & len(bloom_filter) - 1)
    return np.flatnonzero(
        (words >> (signed & 63) & words >> (signed >> 6 & 63) & 1) != 0
    )


def _mark_probes(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Add a ``reading`` key (item id and view) and a ``probe`` flag to each window.

    An item's probes are its rarest windows in the benchmark. The frequency cutoff is chosen so that
    the remaining windows meet neither the run-length nor the coverage threshold, so every leak
    contains a probe. Vague windows are never probes. If they meet a threshold on their own, all of
    the item's other windows become probes.
    """
    template_counts = items.groupBy("template").agg(F.count("*").alias("uses"))
    keyed_windows = items.withColumn("reading", F.struct("id", "view"))
    with_counts = broadcast_or_salted_join(
        keyed_windows, template_counts, "template", "id"
    ).withColumn("uses", F.when(F.col("vague"), _VAGUE_USES).otherwise(F.col("uses")))
    tokens = (
        with_counts.withColumn(
            "token", F.expr(f"explode(sequence(0, {rule.window - 1}))")
        )
        .groupBy("reading", (F.col("position") + F.col("token")).alias("token"))
        .agg(F.max("uses").alias("uses"), F.min("tokens").alias("tokens"))
    )
    # Each window partition is bounded: it has one row per token of a single item.
    item_window = Window.partitionBy("reading")
    run_window = item_window.orderBy("token").rowsBetween(0, rule.min_tokens - 1)
    coverage = F.count("*").over(item_window.orderBy(F.desc("uses"))) / F.min(
        "tokens"
    ).over(item_window)
    candidate_cutoff = F.greatest(
        F.when(
            F.count("*").over(run_window) == rule.min_tokens,
            F.min("uses").over(run_window),
        ),
        F.when(coverage >= rule.min_coverage, F.col("uses")),
    )
    cutoffs = (
        tokens.withColumn("uses", candidate_cutoff)
        .groupBy("reading")
        .agg(F.max("uses").alias("most"))
    )
    with_cutoffs = broadcast_or_salted_join(with_counts, cutoffs, "reading", "template")
    return materialize(
        with_cutoffs.withColumn("probe", F.expr("NOT vague AND uses <= most"))
    )


def _join_matching_windows(doc_windows: DataFrame, items: DataFrame) -> DataFrame:
    """Join document windows to equal ``item`` windows, for pairs that match on a probe."""
    item = F.struct("id", "position", "tokens", "fillers").alias("item")
    probes, non_probes = (
        items.filter(condition).select("reading", "template", item)
        for condition in ("probe", "NOT probe")
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_windows = doc_windows.withColumn("holder", F.struct("id"))
    probe_matches = broadcast_or_salted_join(keyed_windows, probes, "template", "id")
    candidates = broadcast_or_salted_join(
        probe_matches.select("holder", "reading").distinct(),
        non_probes,
        "reading",
        "holder",
    )
    return probe_matches.unionByName(
        keyed_windows.join(candidates, ["holder", "template"])
    )


def _consistent_alignments(shared: DataFrame, width: int) -> DataFrame:
    """Return the alignments with consistent slots, each with its ``covered`` item tokens.

    An alignment has at most two windows per item token, regardless of document length. If its
    vague windows make it inconsistent, it is evaluated without them. At least one window must have
    a literal word or be a verbatim copy, since slot-only windows match any table in the document.
    """
    shared = shared.selectExpr(
        "id",
        "item.id AS content",
        "view",
        "position - item.position AS offset",
        "item.tokens AS tokens",
        "start",
        "end",
        "vague",
        f"NOT vague OR size(kinds) < {width} AS anchored",
        f"sequence(item.position, item.position + {width - 1}) AS covered",
        "transform(kinds, (kind, n) -> struct(kind, item.fillers[n] AS was, fillers[n] AS now))"
        " AS slots",
    )
    keys = ("id", "content", "view", "offset", "tokens")
    alignments = shared.groupBy(*keys).agg(
        F.max("anchored").alias("anchored"),
        _aggregate_match_span(F.lit(True)).alias("whole"),
        _aggregate_match_span(~F.col("vague")).alias("firm"),
    )
    spans = [
        F.when(_slots_are_consistent(F.col(name)["slots"]), F.col(name))
        for name in ("whole", "firm")
    ]
    consistent = (
        alignments.filter("anchored")
        .withColumn("extent", F.coalesce(*spans))
        .select(*keys, "extent.*")
        .filter("start IS NOT NULL")
    )
    changed_slots = F.filter("slots", lambda slot: slot["was"] != slot["now"])
    return consistent.withColumn("changed_slots", F.size(changed_slots)).drop("slots")


def _aggregate_match_span(condition: Column) -> Column:
    """Aggregate ``start``, ``end``, ``covered`` and ``slots`` over windows meeting a condition."""
    start, end, covered, slots = (
        F.when(condition, F.col(name)) for name in ("start", "end", "covered", "slots")
    )
    return F.struct(
        F.min(start).alias("start"),
        F.max(end).alias("end"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(covered)))).alias(
            "covered"
        ),
        F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"),
    )


def _slots_are_consistent(slots: Column) -> Column:
    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    return _all_distinct(slots["was"]) & _all_distinct(name_slots["now"])


def _all_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)
