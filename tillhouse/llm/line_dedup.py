"""Remove boilerplate lines that are duplicated across sites.

Counting distinct sites rather than occurrences preserves a line that one site repeats on every
page, but catches a cookie notice that appears once on each of a thousand sites. Short lines such as
"Yes." appear on several sites by chance, so they need a high threshold. Longer lines are likely to
have been copied, so a lower threshold is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import unique_column_name
from tillhouse.operators.skew import broadcast_or_salted_join
from tillhouse.session import is_broadcastable, materialize

DEFAULT_MIN_SITES = 10
DEFAULT_LONG_LINE_SITES = 3
# About three or four words, e.g. "All rights reserved."
DEFAULT_LONG_LINE_CHARACTERS = 20
DEFAULT_SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold are recounted exactly.
_SKETCH_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = DEFAULT_MIN_SITES,
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    sketch_bits: int = DEFAULT_SKETCH_BITS,
    long_line_sites: int = DEFAULT_LONG_LINE_SITES,
    long_line_characters: int = DEFAULT_LONG_LINE_CHARACTERS,
    group_column: str | None = None,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites and add a ``removed_lines`` count.

    Lines of at least ``long_line_characters`` code points need only ``long_line_sites`` sites.

    Text is split on line feeds. Lines are trimmed of ASCII whitespace, then measured and compared
    by a 64-bit hash. Blank lines are always kept. With ``keep_first``, the document with the lowest
    id keeps the line, so that one copy of a widely syndicated article is retained. If
    ``group_column`` is set, all documents in the lowest group keep it instead.

    All rows are returned, including duplicates, with their other columns; an existing
    ``removed_lines`` column is overwritten. Null text stays null, and text that is all boilerplate
    becomes empty. Rows with a null site are cleaned but do not contribute to site counts. A null id
    never counts as the first.
    """
    version = (
        F.xxhash64(text_column, id_column) if group_column else F.xxhash64(text_column)
    )
    row_key = F.struct(
        F.col(group_column or id_column).alias("id"), version.alias("version")
    )
    lines = F.split(text_column, "\n")
    occurrences = materialize(
        _explode_lines(docs, row_key, F.col(site_column), lines, long_line_characters)
    )
    site_threshold = F.when(
        F.col("is_long"), min(long_line_sites, min_sites)
    ).otherwise(min_sites)
    boilerplate = find_boilerplate_lines(occurrences, site_threshold, sketch_bits)

    lines_to_remove = broadcast_or_salted_join(
        occurrences.drop("site", "is_long"), boilerplate, "line", "row"
    )
    if keep_first:
        lines_to_remove = lines_to_remove.filter("row.id IS NULL OR row.id != first_id")
    removal_column = unique_column_name(docs, "cut")
    removals = lines_to_remove.groupBy("row").agg(
        F.collect_set("position").alias("positions")
    )
    removals = removals.select(F.struct("row", "positions").alias(removal_column))
    if is_broadcastable(lines_to_remove):
        removals = F.broadcast(removals)

    removed_positions = F.col(removal_column)["positions"]
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_positions
    )
    # Wrap the lines in a single-element array so the split runs once instead of once per position.
    kept_lines = F.transform(
        F.array(lines),
        lambda all_lines: F.transform(kept_positions, lambda i: all_lines[i]),
    )[0]
    cleaned_text = F.when(removed_positions.isNull(), F.col(text_column)).otherwise(
        F.array_join(kept_lines, "\n")
    )
    removed_count = F.coalesce(F.array_size(removed_positions), F.lit(0))
    return (
        docs.join(removals, row_key == F.col(removal_column)["row"], "left")
        .withColumns({text_column: cleaned_text, "removed_lines": removed_count})
        .drop(removal_column)
    )


def _explode_lines(
    docs: DataFrame,
    row_key: Column,
    site: Column,
    lines: Column,
    long_line_characters: int,
) -> DataFrame:
    """Explode non-blank lines into ``row``, ``position``, ``site``, ``line`` and ``is_long``."""
    trimmed = F.btrim("content", F.lit(" \t\v\f\r"))
    is_long = (F.length(trimmed) >= long_line_characters).alias("is_long")
    return (
        docs.select(
            row_key.alias("row"),
            F.when(site.isNotNull(), F.xxhash64(site)).alias("site"),
            lines.alias("lines"),
        )
        .select("row", "site", F.posexplode_outer("lines").alias("position", "content"))
        .filter(trimmed != "")
        .select("row", "position", "site", F.xxhash64(trimmed).alias("line"), is_long)
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: Column, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` sites, with its lowest id, ``first_id``.

    Distinct sites are estimated with HyperLogLog sketches that are built per task and merged, so a
    line on millions of sites costs ``2 ** sketch_bits`` bytes per task. An exact distinct count is
    computed only for lines whose estimate is within the error margin of the threshold. The
    threshold may depend on the ``is_long`` column.
    """
    margin = 1 + min_sites * _SKETCH_MARGIN_SIGMAS * 1.04 / 2 ** (sketch_bits / 2)
    site_estimates = occurrences.groupBy("line", "is_long").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
        F.min("row.id").alias("first_id"),
    )
    candidates = materialize(
        site_estimates.filter(F.col("sites") >= min_sites - margin)
    )
    is_above_margin = F.col("sites") > min_sites + margin

    borderline = candidates.filter(~is_above_margin).drop("sites", "is_long")
    recounted = (
        broadcast_or_salted_join(occurrences, borderline, "line", "row")
        .groupBy("line", "is_long", "first_id")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .unionByName(recounted)
        .drop("sites", "is_long")
    )
