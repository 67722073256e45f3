"""Unsupervised record linkage to find customer ids that belong to the same person.

Implements Fellegi and Sunter, "A Theory for Record Linkage" (1969). Each customer pair has a
*comparison level* for name, place, email and phone. The probability of each level among matches
(the m-probability) is estimated by expectation maximisation. The probability that non-matches
agree on a value (the u-probability) is that value's frequency, so common values are weaker
evidence and placeholders carry almost no weight.

Frequencies are counted over *households*: distinct combinations of surname and contact fields.
This keeps a person's duplicate ids from inflating the frequency of their own values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions import text
from tillhouse.functions.names import pack_struct
from tillhouse.operators.components import label_groups
from tillhouse.operators.identity import address_blocking_key, normalized_name
from tillhouse.operators.similar import MAX_EDITS, find_similar_texts
from tillhouse.operators.skew import broadcast_or_salted_join
from tillhouse.session import create_control_df, materialize, run_concurrently

CONTACT_FIELDS = ("place", "email", "phone")

# Comparison levels per field, weakest first. The level is null if either value is missing.
COMPARISON_LEVELS = {
    "name": ("different", "close", "same"),
    **{contact: ("different", "same") for contact in CONTACT_FIELDS},
}

# Smoothing term added to the household count, so that a value does not look common merely
# because the table is small.
_HOUSEHOLD_PSEUDOCOUNT = 1_000

_INITIAL_MATCH_RATES = {"different": 0.1, "close": 0.2, "same": 0.7}
_CONVERGENCE_TOLERANCE = 1e-6

Rates = Mapping[tuple[str, str], float]


class ComparisonPattern(NamedTuple):
    """A pair's levels in ``COMPARISON_LEVELS`` order, and its shared values' ``rarity`` in bits."""

    levels: tuple[str | None, ...]
    rarity: float


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter model parameters.

    ``one_person`` holds the m-probability of each field and level. ``close_strangers`` is the
    u-probability of a close name.
    """

    one_person: Rates
    close_strangers: float
    prior_odds: float

    def factors(self) -> Rates:
        """Return each level's odds multiplier. The rarity of equal values is applied separately."""
        close_name_key = ("name", "close")
        return {
            **self.one_person,
            close_name_key: self.one_person[close_name_key] / self.close_strangers,
        }

    def probability(self, pattern: ComparisonPattern) -> float:
        """Return the match probability of a pair with the given comparison pattern."""
        factors = self.factors()
        pattern_factors = [
            factors[field, level]
            for field, level in zip(COMPARISON_LEVELS, pattern.levels)
            if level
        ]
        odds = self.prior_odds * 2**pattern.rarity * math.prod(pattern_factors)
        return odds / (1 + odds)

    def probability_column(self) -> Column:
        """Return :meth:`probability` as an expression over ``rarity`` and each field's level."""
        odds = self.prior_odds * F.pow(F.lit(2.0), "rarity")
        for (field, level), factor in self.factors().items():
            odds *= F.when(F.col(field) == level, factor).otherwise(1)
        return odds / (1 + odds)

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame. Each level's ``weight`` is in bits, excluding rarity."""
        schema = StructType.fromDDL(
            "field string, level string, one_person double, weight double"
        )
        rows = [
            (*key, self.one_person[key], math.log2(f))
            for key, f in self.factors().items()
        ]
        return create_control_df(
            spark, [dict(zip(schema.names, row)) for row in rows], schema
        )


class MatchResult(NamedTuple):
    """The model and each customer's ``survivor_id``, ``group_size`` and ``match_probability``."""

    model: MatchModel
    people: DataFrame


def fit_model(
    pattern_counts: Mapping[ComparisonPattern, int],
    close_name_rate: float,
    total_pairs: int,
) -> MatchModel:
    """Fit the m-probabilities to pattern counts by expectation maximisation, until convergence."""
    rates = {
        (field, level): _INITIAL_MATCH_RATES[level]
        for field in COMPARISON_LEVELS
        for level in COMPARISON_LEVELS[field]
    }
    match_count = sum(pattern_counts.values()) / 2
    while True:
        model = MatchModel(rates, close_name_rate, match_count / total_pairs)
        expected_matches = {
            p: count * model.probability(p) for p, count in pattern_counts.items()
        }
        previous_count, match_count, rates = (
            match_count,
            math.fsum(expected_matches.values()),
            {},
        )
        for index, (field, levels) in enumerate(COMPARISON_LEVELS.items()):
            level_counts = {
                level: _INITIAL_MATCH_RATES[level]
                + math.fsum(
                    count
                    for p, count in expected_matches.items()
                    if p.levels[index] == level
                )
                for level in levels
            }
            rates.update(
                {
                    (field, level): level_counts[level] / sum(level_counts.values())
                    for level in levels
                }
            )
        deltas = [abs(rate - model.one_person[key]) for key, rate in rates.items()]
        if (
            max(*deltas, abs(match_count - previous_count) / (1 + match_count))
            < _CONVERGENCE_TOLERANCE
        ):
            return model


def match_customers(customers: DataFrame, threshold: float = 0.9) -> MatchResult:
    """Fit the model on one row per customer and merge pairs scoring at least ``threshold``.

    The survivor of each group is its lowest id. ``match_probability`` is the highest probability
    among a customer's candidate pairs, merged or not, and is null if there are none.
    """
    normalized = materialize(normalize_match_fields(customers))
    household_count = (
        normalized.select("household").distinct().count() + _HOUSEHOLD_PSEUDOCOUNT
    )
    pairs, weighted_records, close_name_rate = run_concurrently(
        customers.sparkSession,
        lambda: materialize(candidates(normalized)),
        lambda: materialize(_add_rarity_weights(normalized, household_count)),
        lambda: _estimate_close_name_rate(normalized),
    )
    comparisons = materialize(_compare_pairs(pairs, weighted_records))
    # For training, count each distinct record pair once and round rarity to a quarter of a bit.
    counts_df = comparisons.groupBy(
        pack_struct(COMPARISON_LEVELS), F.expr("round(rarity * 4) / 4")
    ).agg(F.count_distinct("records"))
    pattern_counts = {
        ComparisonPattern(tuple(levels), rarity): n
        for levels, rarity, n in counts_df.collect()
    }
    model = fit_model(pattern_counts, close_name_rate, math.comb(household_count, 2))

    scored_pairs = comparisons.withColumn("probability", model.probability_column())
    matched_pairs = scored_pairs.filter(F.col("probability") >= threshold)
    groups = label_groups(normalized.select("customer_id"), matched_pairs, "a", "b")
    best_scores = (
        scored_pairs.select(
            F.explode(F.array("a", "b")).alias("customer_id"), "probability"
        )
        .groupBy("customer_id")
        .agg(F.max("probability").alias("match_probability"))
    )
    survivor_mapping = groups.withColumnRenamed("group_id", "survivor_id")
    return MatchResult(model, survivor_mapping.join(best_scores, "customer_id", "left"))


def normalize_match_fields(customers: DataFrame) -> DataFrame:
    """Return each customer's four normalized match fields and a household hash."""
    normalized = customers.select(
        "customer_id",
        text.blank_to_null(normalized_name()).alias("name"),
        address_blocking_key().alias("place"),
        text.email_key("email").alias("email"),
        text.phone_key("phone").alias("phone"),
        F.lower(F.trim("last_name")).alias("surname"),
    )
    return normalized.withColumn(
        "household", F.xxhash64("surname", *CONTACT_FIELDS)
    ).drop("surname")


def candidates(customers: DataFrame) -> DataFrame:
    """Generate candidate id pairs ``a`` and ``b`` by blocking, at most nine per customer.

    For every combination of two fields, each id is paired with the lowest id that matches on
    both. It is also paired with the lowest id that shares a contact value and has a similar name.
    """
    blocking_keys = [
        F.array(F.lit("+".join(field_pair)), *field_pair)
        for field_pair in combinations(COMPARISON_LEVELS, 2)
    ]
    keyed_ids = customers.select(
        F.col("customer_id").alias("b"), F.explode(F.array(*blocking_keys)).alias("key")
    )
    keyed_ids = keyed_ids.filter("key[1] IS NOT NULL AND key[2] IS NOT NULL")
    blocks = keyed_ids.groupBy("key").agg(
        F.min("b").alias("a"), F.count("*").alias("holders")
    )
    exact_pairs = broadcast_or_salted_join(
        keyed_ids, blocks.filter("holders > 1"), "key", "b"
    )

    contact_values = _unpivot_fields(
        customers, CONTACT_FIELDS, "customer_id", "name"
    ).filter("name IS NOT NULL")
    min_ids = materialize(
        contact_values.groupBy("value", "name").agg(F.min("customer_id"))
    )
    fuzzy_pairs = (
        find_similar_texts(min_ids, "value", "name")
        .join(min_ids.toDF("value", "text_a", "one"), ["value", "text_a"])
        .join(min_ids.toDF("value", "text_b", "another"), ["value", "text_b"])
        .selectExpr("value", "stack(2, one, another, another, one) AS (id, partner)")
        .groupBy("value", "id")
        .agg(F.min("partner").alias("partner"))
        .selectExpr("least(id, partner) AS a", "greatest(id, partner) AS b")
    )
    return exact_pairs.select("a", "b").filter("a < b").union(fuzzy_pairs).distinct()


def _unpivot_fields(
    customers: DataFrame, fields: tuple[str, ...], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per customer and non-null field, with (field, content) as ``value``."""
    unpivoted = customers.unpivot(
        list(id_columns), list(fields), "field", "content"
    ).dropna(subset="content")
    return unpivoted.select(
        *id_columns, pack_struct(["field", "content"]).alias("value")
    )


def _add_rarity_weights(customers: DataFrame, household_count: int) -> DataFrame:
    """Return each id with a ``record`` struct of its field values and their rarities in bits."""
    field_values = _unpivot_fields(
        customers, tuple(COMPARISON_LEVELS), "customer_id", "household"
    )
    value_counts = field_values.groupBy("value").agg(
        F.count_distinct("household").alias("holders")
    )
    shared_value_counts = (
        broadcast_or_salted_join(
            field_values, value_counts.filter("holders > 1"), "value", "customer_id"
        )
        .groupBy("customer_id")
        .agg(
            *[
                F.expr(f"max(IF(value.field = '{f}', holders, 1)) AS {f}_holders")
                for f in COMPARISON_LEVELS
            ]
        )
    )
    rarity_exprs = [
        f"log2({household_count} / coalesce({f}_holders, 1)) AS {f}_rarity"
        for f in COMPARISON_LEVELS
    ]
    record_expr = f"struct({', '.join([*COMPARISON_LEVELS, *rarity_exprs])}) AS record"
    return customers.join(shared_value_counts, "customer_id", "left").selectExpr(
        "customer_id", record_expr
    )


_NAME_LEVEL_SQL = f"""CASE WHEN x.name = y.name THEN 'same'
    WHEN levenshtein(x.name, y.name, {MAX_EDITS}) > 0 THEN 'close'
    WHEN x.name <> y.name THEN 'different' END AS name"""


def _compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each pair's comparison levels, total ``rarity`` and a hash of both ``records``."""
    with_left_record = broadcast_or_salted_join(pairs, records.toDF("a", "x"), "a", "b")
    level_exprs = [
        f"CASE x.{field} = y.{field} WHEN true THEN 'same' WHEN false THEN 'different' END {field}"
        for field in CONTACT_FIELDS
    ]
    rarity_expr = " + ".join(
        f"IF(x.{field} = y.{field}, x.{field}_rarity, 0)" for field in COMPARISON_LEVELS
    )
    return with_left_record.join(records.toDF("b", "y"), "b").selectExpr(
        "a",
        "b",
        _NAME_LEVEL_SQL,
        *level_exprs,
        f"{rarity_expr} AS rarity",
        "xxhash64(x, y) AS records",
    )


def _estimate_close_name_rate(customers: DataFrame) -> float:
    """Estimate how often two different names are close, sampling pairs by hash bucket."""
    names = customers.select("name").dropna().distinct()
    close_count, pair_count = (
        names.groupBy(F.pmod(F.xxhash64("name"), F.lit(max(names.count() // 2, 1))))
        .agg(
            F.min(pack_struct(["name"])).alias("x"),
            F.max(pack_struct(["name"])).alias("y"),
        )
        .selectExpr(_NAME_LEVEL_SQL)
        .selectExpr("count_if(name = 'close')", "count_if(name <> 'same')")
        .first()
    )
    return (close_count + 1) / (pair_count + _HOUSEHOLD_PSEUDOCOUNT)
