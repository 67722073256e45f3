"""Filter, deduplicate and cleanse customer records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import text
from tillhouse.functions.rules import Rules
from tillhouse.operators.columns import add_full_name
from tillhouse.operators.constraints import not_null_rules, max_length_rules
from tillhouse.operators.dedupe import keep_latest, mark_first, latest_first_order
from tillhouse.operators.routing import with_reject_reason
from tillhouse.operators.sieve import split_duplicate_candidates
from tillhouse.tables import CUSTOMER, STAGED_CUSTOMERS

_CUSTOMER = ["customer_id"]
_HAS_FULL_NAME = "first_name IS NOT NULL AND last_name IS NOT NULL"
_TRIMMED_ONLY = ("zip_code", "country", "loyalty_tier", "segment")

# Customer dimension spec for cleansed sources. Existing versions may be uncleansed, so compare
# standardized values to avoid creating a new version for a formatting-only change.
CLEANSED_CUSTOMER = replace(
    CUSTOMER,
    compared_as={
        "full_name": text.standard_name,
        "email": text.standard_email,
        "phone": text.standard_phone,
        "address": text.standard_address,
        "city": text.standard_place,
        "state": text.standard_place,
        **dict.fromkeys(_TRIMMED_ONLY, text.blank_to_null),
    },
)


def active_customers(records: DataFrame) -> DataFrame:
    """Filter to active customer records."""
    return records.filter("is_active")


def dedupe_customers(records: DataFrame) -> DataFrame:
    """Return the most recently modified record for each customer."""
    return keep_latest(records, _CUSTOMER, "last_modified_date")


def loadable_customers(records: DataFrame) -> DataFrame:
    """Return each customer's latest active record with a full name, for the dimension load."""
    return add_full_name(
        dedupe_customers(active_customers(records).filter(_HAS_FULL_NAME))
    )


def customer_updates(records: DataFrame) -> DataFrame:
    """Return active records with a full name, deduplicated by customer and modification time."""
    valid_df = active_customers(records).filter(_HAS_FULL_NAME)
    return add_full_name(
        keep_latest(valid_df, [*_CUSTOMER, "last_modified_date"], "last_modified_date")
    )


def screen_customers(records: DataFrame) -> DataFrame:
    """Return active records, with a reject ``reason`` on those :func:`loadable_customers` drops."""
    active_df = active_customers(records)
    is_missing_name = ~F.expr(_HAS_FULL_NAME)
    order_by = [
        is_missing_name,
        *latest_first_order(active_df, _CUSTOMER, "last_modified_date"),
    ]
    rules = {"missing_name": is_missing_name, "duplicate": ~F.col("_latest")}
    return with_reject_reason(
        mark_first(active_df, _CUSTOMER, order_by, "_latest"), rules
    ).drop("_latest")


def screen_newest(records: DataFrame) -> DataFrame:
    """Return all records, with a reject ``reason`` on superseded, inactive or invalid ones.

    Unlike :func:`screen_customers`, this never falls back to an older record when a customer's
    latest one is rejected.
    """
    order_by = latest_first_order(records, _CUSTOMER, "last_modified_date")
    candidates_df, unique_df = split_duplicate_candidates(records, _CUSTOMER)
    flagged_df = mark_first(candidates_df, _CUSTOMER, order_by, "_latest")
    combined_df = add_full_name(
        flagged_df.union(unique_df.withColumn("_latest", F.lit(True)))
    )
    rules = {
        "missing_name": ~F.expr(_HAS_FULL_NAME),
        "duplicate": ~F.col("_latest"),
        "inactive": ~F.col("is_active"),
        **not_null_rules(combined_df, STAGED_CUSTOMERS),
        **max_length_rules(combined_df, STAGED_CUSTOMERS),
    }
    return with_reject_reason(combined_df, rules).drop("_latest", "full_name")


def standardize_addresses(customers: DataFrame) -> DataFrame:
    """Standardize the address, city and state columns."""
    return customers.withColumns(
        {
            "address": text.standard_address("address"),
            "city": text.standard_place("city"),
            "state": text.standard_place("state"),
        }
    )


def cleanse_customer_records(customers: DataFrame) -> DataFrame:
    """Standardize all text columns except the ID. Invalid records are flagged, never dropped."""
    email = text.standard_email("email")
    phone = text.standard_phone("phone")
    has_raw_phone = text.blank_to_null("phone").isNotNull()
    standardized_df = standardize_addresses(customers).withColumns(
        {
            "first_name": F.trim("first_name"),
            "last_name": F.trim("last_name"),
            "email": email,
            "phone": phone,
            **{name: text.blank_to_null(name) for name in _TRIMMED_ONLY},
            "email_valid": text.is_valid_email(email),
            "phone_valid": F.when(has_raw_phone, phone.isNotNull()),
            "dates_valid": F.expr("last_modified_date >= created_date"),
        }
    )
    return add_full_name(standardized_df)


def cleansing_rules() -> Rules:
    """Return the data quality rules for records that have been screened and then cleansed."""
    return {
        "missing_name": F.expr("reason = 'missing_name'"),
        "duplicate": F.expr("reason = 'duplicate'"),
        "bad_email": F.expr("reason IS NULL AND NOT email_valid"),
        "bad_phone": F.expr("reason IS NULL AND NOT phone_valid"),
        "modified_before_created": F.expr("reason IS NULL AND NOT dates_valid"),
    }


def fill_optional(
    df: DataFrame, text_columns: Sequence[str], defaults: Mapping[str, Any]
) -> DataFrame:
    """Convert blank strings to null, then apply defaults and count them in ``defaults_used``."""
    normalized_df = df.withColumns(
        {name: text.blank_to_null(name) for name in text_columns}
    )
    null_count = sum((F.isnull(name).cast("int") for name in defaults), F.lit(0))
    fill_exprs = {
        name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()
    }
    return normalized_df.withColumns({**fill_exprs, "defaults_used": null_count})
