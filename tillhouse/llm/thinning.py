"""Thinning shared lines to one document each, without tearing near copies apart.

Near copies on a few sites have most of their lines in common. Stripped of those, each would be left
as a scrap of its edited lines, which no later search could recognise as a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import select_id_and_text
from tillhouse.llm.joins import semi_join_ids
from tillhouse.llm.line_dedup import DEFAULT_MIN_SITES, remove_boilerplate
from tillhouse.llm.lsh_forest import LSHForestConfig
from tillhouse.operators.columns import unique_column_name
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import salted_join, broadcast_or_salted_join
from tillhouse.session import broadcast_if_small, materialize, store

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def deduplicate_shared_lines(
    docs: DataFrame,
    forest: LSHForestConfig = LSHForestConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Like :func:`remove_boilerplate` with ``keep_first``, but near copies are cleaned alike.

    Lines on many sites go first, so that a long footer makes no documents look like copies. A line
    on a few sites then stays in one group of near copies, by the similarity that ``forest`` asks
    for: the group with the lowest id. A document without copies is a group of its own.
    """
    names = {
        "id_column": id_column,
        "text_column": text_column,
        "site_column": site_column,
    }
    earlier = unique_column_name(docs, "earlier")
    group = unique_column_name(docs, "group")
    plain = remove_boilerplate(
        docs, keep_first=True, long_line_sites=DEFAULT_MIN_SITES, **names
    )
    plain = store(plain.withColumnRenamed("removed_lines", earlier))

    sharing = (
        remove_boilerplate(plain, **names).filter("removed_lines > 0").select(id_column)
    )
    texts = semi_join_ids(
        select_id_and_text(plain, id_column, text_column), "id", sharing
    )
    groups = connected_components(
        _find_near_duplicate_links(texts, forest), "id", "other"
    )
    groups = materialize(groups.select("node", "root").toDF(id_column, group))
    grouped = plain.join(broadcast_if_small(groups), id_column, "left").select(
        *plain.columns, F.coalesce(group, id_column).alias(group)
    )
    cleaned = remove_boilerplate(grouped, keep_first=True, group_column=group, **names)
    removed = F.col(earlier) + F.col("removed_lines")
    return cleaned.withColumn("removed_lines", removed).drop(earlier, group)


def _find_near_duplicate_links(texts: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Links between an ``id`` and an ``other`` whose whole shingle sets are similar enough.

    A text is compared with the first and the last text that have each of its lines.
    """
    lines = F.regexp_extract_all("text", F.lit(r"\S(?:[^\n]*\S)?"), 0)
    sets = materialize(
        texts.filter("id IS NOT NULL").select(
            "id",
            F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line))).alias(
                "lines"
            ),
            _hash_shingles(F.col("text"), forest.shingle_words).alias("shingles"),
        )
    )
    held = sets.selectExpr(
        "id", "BIGINT(size(shingles)) AS size", "explode(lines) AS line"
    )
    holder = F.struct("id", "size")
    ends = (
        held.groupBy("line")
        .agg(F.min(holder).alias("first"), F.max(holder).alias("last"))
        .filter("first.id != last.id")
        .select("line", F.explode(F.array("first", "last")).alias("other"))
    )
    # Sets whose sizes are further apart than the percentage cannot reach it.
    comparable = f"100 * least(size, other.size) >= {forest.percent} * greatest(size, other.size)"
    pairs = materialize(
        broadcast_or_salted_join(held, ends, "line", "id")
        .filter(f"id != other.id AND {comparable}")
        .select("id", F.col("other.id").alias("other"))
        .distinct()
    )
    others = sets.selectExpr("id AS other", "shingles AS others")
    compared = salted_join(pairs, others, "other", "id").join(sets.drop("lines"), "id")
    shared = F.size(F.array_intersect("shingles", "others")).cast("long")
    similar = forest.links(shared, F.size("shingles"), F.size("others"))
    return materialize(compared.filter(similar).select("id", "other"))


def _hash_shingles(text: Column, width: int) -> Column:
    """Hashes of the shingles of :func:`tillhouse.llm.words.shingle_sets`, by built-in functions."""

    def runs(words: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        return F.transform(
            firsts, lambda first: F.xxhash64(F.slice(words, first, width))
        )

    folded = F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    words = F.array_remove(F.split(folded, r"\s+"), "")
    # Wrapped in an array and unwrapped, the words are split once instead of once per shingle.
    return F.array_distinct(F.transform(F.array(words), runs)[0])
