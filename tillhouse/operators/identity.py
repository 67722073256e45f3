"""Identity resolution: find customer IDs that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import text
from tillhouse.functions.dates import epoch_micros
from tillhouse.operators.components import label_groups
from tillhouse.operators.lookups import enrich
from tillhouse.operators.similar import find_similar_texts
from tillhouse.session import broadcast_if_small, materialize

MATCH_SHARD_SIZE = 1_000


def normalized_name() -> Column:
    """Return the trimmed, lowercase full name, or null if the first or last name is missing."""
    return text.full_name(F.lower(F.trim("first_name")), F.lower(F.trim("last_name")))


def address_blocking_key() -> Column:
    """Build a blocking key from house number and five-digit ZIP, or null if either is missing.

    The key is unaffected by variations in street name spelling.
    """
    house_number = F.nullif(F.regexp_extract("address", "[0-9]+", 0), F.lit(""))
    return F.concat(
        house_number, F.lit("@"), F.substring(text.blank_to_null("zip_code"), 1, 5)
    )


def email_survivors(customers: DataFrame) -> DataFrame:
    """Add ``email_key``, ``survivor_id`` and ``group_size``. Expects one row per customer.

    Among customers sharing a valid email, the survivor is the most recently modified, with ties
    broken by the lowest ID.
    """
    keyed_df = customers.withColumn("email_key", text.email_key("email"))
    survivor_id = F.min(F.struct(-epoch_micros("last_modified_date"), "customer_id"))[
        "customer_id"
    ]
    shared_emails_df = (
        keyed_df.groupBy("email_key")
        .agg(survivor_id.alias("survivor_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return enrich(keyed_df, shared_emails_df, "email_key").withColumns(
        {
            "survivor_id": F.coalesce("survivor_id", "customer_id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def identity_groups(records: DataFrame) -> DataFrame:
    """Group customer IDs into connected components linked by shared emails or phone numbers.

    Each ID is linked only to the lowest ID with the same contact value, so the edge count is
    linear rather than quadratic, even for a placeholder shared by millions of customers.
    """
    contact = F.explode(F.array(text.email_key("email"), text.phone_key("phone")))
    contacts_df = records.select("customer_id", contact.alias("contact")).filter(
        "contact IS NOT NULL"
    )
    hubs_df = (
        contacts_df.groupBy("contact")
        .agg(F.min("customer_id").alias("hub"), F.max("customer_id").alias("_highest"))
        .filter("hub < _highest")
    )
    edges_df = enrich(contacts_df, hubs_df, "contact")
    return label_groups(
        records.select("customer_id").distinct(), edges_df, "customer_id", "hub"
    )


def near_duplicates(
    customers: DataFrame, shard_size: int = MATCH_SHARD_SIZE
) -> DataFrame:
    """Find customer pairs with the same address blocking key and names within edit distance 2.

    Distinct names are compared once, and only matches are joined back to customer IDs. Large
    groups with the same name are salted into shards to spread pair generation across tasks.
    """
    match_cols = ["place", "name"]
    normalized_df = materialize(
        customers.select("customer_id", address_blocking_key(), normalized_name())
        .toDF("id", *match_cols)
        .dropna()
    )
    duplicate_names_df = materialize(
        normalized_df.groupBy(*match_cols).count().filter("count > 1")
    )
    name_matches_df = find_similar_texts(normalized_df, *match_cols).unionByName(
        duplicate_names_df.selectExpr(
            "place", "name AS text_a", "name AS text_b", "0 AS distance"
        )
    )
    hot_keys_df = broadcast_if_small(
        duplicate_names_df.filter(F.col("count") > shard_size).selectExpr(
            "place", "name AS text_b", f"count DIV {shard_size} AS last_shard"
        )
    )

    def add_shard(df: DataFrame, shard_sql: str) -> DataFrame:
        joined_df = df.join(hot_keys_df, ["place", "text_b"], "left").fillna(
            0, "last_shard"
        )
        return joined_df.withColumn("shard", F.expr(shard_sql)).drop("last_shard")

    left_df = add_shard(name_matches_df, "explode(sequence(0, last_shard))").join(
        normalized_df.toDF("a", "place", "text_a"), ["place", "text_a"]
    )
    right_df = add_shard(
        normalized_df.toDF("b", "place", "text_b"), "pmod(xxhash64(b), last_shard + 1)"
    )
    return (
        left_df.join(right_df, ["place", "text_b", "shard"])
        .filter("distance > 0 OR a < b")
        .selectExpr(
            "least(a, b) AS customer_id_a",
            "greatest(a, b) AS customer_id_b",
            "distance",
        )
    )
