"""Transform staged point-of-sale (POS) transactions into sales facts.

There are two load paths. The *merge*, used by the nightly run, deduplicates transactions, skips
those already loaded and adds cost and profit. The *flow* converts every recent row without
deduplicating and computes net revenue instead of using the POS total.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.money import percent_of, round_to_cents
from tillhouse.functions.names import ColumnOrName
from tillhouse.functions.rules import all_matching_rules, first_matching_rule
from tillhouse.operators.columns import conform_to_schema, union_branches
from tillhouse.operators.dedupe import keep_latest, mark_first, latest_first_order
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.lookups import (
    Dimensions,
    enrich,
    lookup,
    lookup_customer_key,
    lookup_date_key,
    lookup_required_keys,
    mark_matched,
    missing_key_rules,
    star_join,
)
from tillhouse.operators.routing import trailing_window, with_reject_reason
from tillhouse.operators.sieve import BloomFilter
from tillhouse.operators.skew import profile_key_skew
from tillhouse.session import fits_broadcast, materialize
from tillhouse.specs import MONEY, MONEY_LIMIT
from tillhouse.tables import FACT_SALES

_TRANSACTION_KEY = ["transaction_id"]
_SAMPLED_IDS = 64

# No measure can reach MONEY_LIMIT while every input is below its threshold.
_OVERFLOW_THRESHOLDS = {
    "quantity": 10**6,
    "unit_price": 10**8,
    "unit_cost": 10**8,
    "discount": 999,
}

# Surrogate keys are assigned to new facts in storage order.
FACT_ORDER = ("date_key", "store_key", "product_key", "transaction_id")

# Columns required to build a fact from a validated sale. All measures are derived from these.
FACT_INPUTS = (
    *FACT_ORDER,
    "customer_id",
    "transaction_date",
    "quantity",
    "unit_price",
    "unit_cost",
    "discount",
    "total_amount",
)

Transform = Callable[[DataFrame], DataFrame]


def is_positive() -> Column:
    """Check that quantity and price are both positive. Nulls evaluate to false."""
    return F.expr("(quantity > 0 AND unit_price > 0) IS TRUE")


def valid_sales(staged: DataFrame) -> DataFrame:
    """Return rows with a positive quantity and price."""
    return staged.filter("quantity > 0 AND unit_price > 0")


def latest_valid_sales(staged: DataFrame) -> DataFrame:
    """Keep the latest extract of each transaction, then drop invalid sales."""
    return valid_sales(keep_latest(staged, _TRANSACTION_KEY, "extract_date"))


def daily_units(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the ``units`` sold per group and ``sale_day``."""
    return sales.groupBy(
        *group_cols, truncate_to_day("transaction_date").alias("sale_day")
    ).agg(F.sum("quantity").alias("units"))


def _revenue_measures() -> dict[str, Column]:
    revenue = F.expr("quantity * unit_price")
    return {
        "revenue": revenue,
        "discount_amount": round_to_cents(percent_of(revenue, "discount")),
    }


def _flow_measures() -> dict[str, Column]:
    measures = _revenue_measures()
    discount = F.coalesce(measures["discount_amount"], F.lit(0))
    return {**measures, "net_revenue": measures["revenue"] - discount}


def _merge_measures() -> dict[str, Column]:
    measures = _revenue_measures()
    cost = F.expr("quantity * unit_cost")
    return {**measures, "cost": cost, "gross_profit": measures["revenue"] - cost}


def sales_revenue(sales: DataFrame) -> DataFrame:
    """Add the flow path's measures. Net revenue is revenue minus any discount."""
    return sales.withColumns(
        {"discount_percent": F.col("discount"), **_flow_measures()}
    )


def sales_profit(sales: DataFrame) -> DataFrame:
    """Add the merge path's measures. ``sales`` must include the product's ``unit_cost``.

    Gross profit is before discount, and net revenue is what the customer paid.
    """
    return sales.withColumns(
        {
            "discount_percent": F.col("discount"),
            **_merge_measures(),
            "net_revenue": F.col("total_amount"),
        }
    )


def costed_sales(
    staged: DataFrame,
    dims: Dimensions,
    store: Sequence[str] = (),
    product: Sequence[str] = (),
) -> DataFrame:
    """Return the sales a full merge would load, with measures and the requested attributes."""
    sales = latest_valid_sales(staged)
    return sales_profit(
        star_join(sales, dims, "transaction_date", store, [*product, "unit_cost"])
    )


def _overflow_rules(
    measures: Mapping[str, Column], *input_cols: str
) -> dict[str, Column]:
    """Build the overflow rule. Wide decimals are slow, so only very large inputs are checked."""
    may_overflow = F.expr(
        " OR ".join(
            _out_of_bounds_sql(name, _OVERFLOW_THRESHOLDS[name]) for name in input_cols
        )
    )
    max_abs_measure = F.greatest(*map(F.abs, measures.values()))
    return {"amount_out_of_range": F.when(may_overflow, max_abs_measure) >= MONEY_LIMIT}


def _out_of_bounds_sql(column: str, bound: int) -> str:
    return f"{column} >= {bound} OR {column} <= {-bound}"


def _validate_for_merge(sales: DataFrame, dims: Dimensions) -> DataFrame:
    keyed_df = lookup_required_keys(
        sales, dims, "transaction_date", product=["unit_cost"]
    )
    rules = {
        "not_positive": ~is_positive(),
        **missing_key_rules(),
        **_overflow_rules(
            _merge_measures(), "quantity", "unit_price", "discount", "unit_cost"
        ),
    }
    return with_reject_reason(sales_profit(keyed_df), rules)


class SalesBatch:
    """Staged sales with a single-pass ID profile, used to choose the fact table join strategy."""

    def __init__(self, staged: DataFrame):
        self._staged = staged
        self._ids = staged.select("transaction_id")
        id_bounds = F.array(F.min("transaction_id"), F.max("transaction_id")).alias(
            "ends"
        )
        size_bytes = F.sum(F.octet_length("transaction_id")).alias("size")
        sample_id = F.min_by("transaction_id", F.xxhash64("transaction_id")).alias(
            "drawn"
        )
        self.hot, buckets = profile_key_skew(
            staged, _TRANSACTION_KEY, id_bounds, size_bytes, sample_id
        )
        self._sample = [bucket.drawn for bucket in buckets[:_SAMPLED_IDS]]
        self._ends = [
            bound for bucket in buckets for bound in bucket.ends if bound is not None
        ]
        self.count, id_bytes = (
            sum(row[name] or 0 for row in buckets) for name in ("rows", "size")
        )
        self._is_small = fits_broadcast(staged.sparkSession, self.count, id_bytes)

    def rank_and_match(
        self,
        order_by: Sequence[ColumnOrName],
        facts: DataFrame | None,
        preprocess: Transform = lambda df: df,
        rank_all: bool = False,
    ) -> DataFrame:
        """Flag each transaction's ``_first`` row, and whether the transaction is ``_loaded``.

        Most transactions have one row and are new (or already loaded, in a rerun). For a large
        batch, only the IDs are shuffled to find the exceptions, and full rows are shuffled only for
        those. ``preprocess`` adds the columns that ``order_by`` needs; set ``rank_all`` if it can
        duplicate rows.
        """

        def rank_rows(df: DataFrame) -> DataFrame:
            return mark_first(
                preprocess(df), _TRANSACTION_KEY, order_by, "_first", self.hot
            )

        if self._is_small and facts is None:
            return rank_rows(self._staged).withColumn("_loaded", F.lit(False))
        loaded_ids_df = (
            self._ids.limit(0)
            if facts is None
            else self.nearby(facts).select(*_TRANSACTION_KEY)
        )
        if self._is_small or rank_all:
            return mark_matched(
                rank_rows(self._staged),
                loaded_ids_df,
                "transaction_id",
                "_loaded",
                self.hot,
            )

        sample_match_count = (
            loaded_ids_df.filter(F.col("transaction_id").isin(self._sample))
            .distinct()
            .count()
        )
        is_mostly_loaded = F.lit(2 * sample_match_count > len(self._sample))
        exceptions_df = materialize(
            union_branches(self._ids, loaded_ids_df.withColumn("_fact", F.lit(True)))
            .groupBy("transaction_id")
            .agg(
                F.expr("count_if(_fact IS NULL) AS _rows"),
                F.expr("count(_fact) > 0 AS _loaded"),
            )
            .filter(
                F.expr("_rows > 1")
                | F.expr("_rows = 1") & (F.col("_loaded") != is_mostly_loaded)
            )
            .drop("_rows")
        )
        bloom_filter = BloomFilter(exceptions_df, _TRANSACTION_KEY)
        candidates_df = rank_rows(bloom_filter.candidates(self._staged))
        is_loaded = F.isnotnull("transaction_id") & F.coalesce(
            "_loaded", is_mostly_loaded
        )
        passthrough_df = preprocess(bloom_filter.others(self._staged))
        return (
            enrich(candidates_df, exceptions_df, "transaction_id", self.hot)
            .withColumn("_loaded", is_loaded)
            .unionByName(
                passthrough_df.withColumns(
                    {"_first": F.lit(True), "_loaded": is_mostly_loaded}
                )
            )
        )

    def nearby(self, facts: DataFrame) -> DataFrame:
        """Prefilter ``facts`` to a superset of the rows matching this batch's transactions."""
        min_id = min(self._ends, default=None)
        max_id = max(self._ends, default=None)
        # Transaction IDs increase over time, so Parquet statistics skip most historical data.
        in_range_df = facts.filter(F.col("transaction_id").between(min_id, max_id))
        if self._is_small:
            return in_range_df.join(
                F.broadcast(self._ids), _TRANSACTION_KEY, "left_semi"
            )
        # A single late-arriving or pending sale widens the range to include all later facts.
        if in_range_df.count() > 2 * self.count:
            return BloomFilter(self._ids, _TRANSACTION_KEY).candidates(in_range_df)
        return in_range_df


def prefilter_facts(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Cheaply filter ``facts`` to a superset of the rows matching the staged transactions."""
    return SalesBatch(staged).nearby(facts)


def screen_for_merge(
    staged: DataFrame, facts: DataFrame | None, dims: Dimensions
) -> DataFrame:
    """Validate every staged row for the merge, adding keys and measures or a reject ``reason``.

    Only the latest extract of each transaction is eligible. If ``facts`` is None, no transaction
    is treated as already loaded.
    """
    batch = SalesBatch(staged)
    order_by = latest_first_order(staged, _TRANSACTION_KEY, "extract_date")
    rules = {"duplicate": ~F.col("_first"), "already_loaded": F.col("_loaded")}
    flagged_df = with_reject_reason(batch.rank_and_match(order_by, facts), rules).drop(
        "_first", "_loaded"
    )
    if not batch.hot:
        return _validate_for_merge(flagged_df, dims)
    # Skip lookups for rejected rows: duplicates of a hot key would skew the dimension joins.
    eligible_df = flagged_df.filter("reason IS NULL")
    rejected_df = flagged_df.filter("reason IS NOT NULL")
    return union_branches(_validate_for_merge(eligible_df, dims), rejected_df)


def screen_arrivals(
    staged: DataFrame,
    facts: DataFrame,
    dims: Dimensions,
    measured: SalesBatch | None = None,
) -> DataFrame:
    """Validate like :func:`screen_for_merge`, but accept each transaction's earliest *valid* row.

    Facts are never updated, so this is the only choice that is independent of micro-batch
    boundaries. If no row is valid, the latest one provides the transaction's reject reason.
    Pass an existing :class:`SalesBatch` for ``staged`` as ``measured`` to avoid an extra scan.
    """
    latest_first, *tie_breakers = latest_first_order(
        staged, _TRANSACTION_KEY, "extract_date"
    )
    earliest_valid_first = F.expr("IF(reason IS NULL, extract_date, NULL)")
    order_by = [
        F.isnotnull("reason"),
        earliest_valid_first,
        latest_first,
        *tie_breakers,
    ]
    rules = {"already_loaded": F.col("_loaded"), "duplicate": ~F.col("_first")}
    has_duplicate_stores = (
        not dims.store.groupBy("store_id").count().filter("count > 1").isEmpty()
    )
    batch = measured or SalesBatch(staged)
    validate = partial(_validate_for_merge, dims=dims)
    flagged_df = batch.rank_and_match(
        order_by, facts, validate, rank_all=has_duplicate_stores
    )
    reason = F.coalesce(first_matching_rule(rules), "reason")
    return flagged_df.withColumn("reason", reason).drop("_first", "_loaded")


def validate_recent_sales(
    staged: DataFrame, dims: Dimensions, run_ts: datetime
) -> DataFrame:
    """Validate the last 24 hours of staged rows, keeping duplicates. Rejects get a ``reason``."""
    recent_df = trailing_window(staged, "transaction_date", run_ts)
    rules = {
        "not_positive": ~is_positive(),
        **missing_key_rules(),
        **_overflow_rules(_flow_measures(), "quantity", "unit_price", "discount"),
    }
    return with_reject_reason(
        sales_revenue(lookup_required_keys(recent_df, dims, "transaction_date")), rules
    )


def to_facts(
    accepted: DataFrame,
    dims: Dimensions,
    run_ts: datetime,
    finish: Transform | None = None,
) -> DataFrame:
    """Build fact rows from validated sales.

    ``finish`` runs after the customer lookup to add columns it doesn't need, such as ``sales_key``.
    """
    keyed_df = lookup_customer_key(accepted, dims.customer)
    return conform_to_schema(
        finish(keyed_df) if finish else keyed_df, FACT_SALES, run_ts
    )


def key_new_transactions(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Assign the next ``sales_key`` to each new transaction, ordered by its earliest date."""
    transactions_df = staged.groupBy("transaction_id").agg(
        F.min("transaction_date").alias("transaction_date")
    )
    new_df = transactions_df.join(
        facts.select("transaction_id").distinct(), _TRANSACTION_KEY, "left_anti"
    )
    return assign_surrogate_keys(
        new_df, facts, "sales_key", ["transaction_date", "transaction_id"]
    )


def apply_fact_repairs(facts: DataFrame, dims: Dimensions) -> DataFrame:
    """Repair facts, listing the fixes in ``repairs`` and setting ``reason`` on rows to delete.

    For duplicate transactions, the latest load is kept. A missing cost is backfilled from the
    referenced product version, and a date key that does not match the transaction date is
    corrected. Values that cannot be resolved from the dimensions are left unchanged.
    """
    flagged_df = mark_first(
        facts, _TRANSACTION_KEY, [F.desc("load_date"), F.desc("sales_key")], "_last"
    )
    with_cost_df, _ = lookup(
        flagged_df, dims.product, "product_key", ["unit_cost"], {"unit_cost": None}
    )
    renamed_df = with_cost_df.withColumnsRenamed(
        {"date_key": "_loaded_key", "cost": "_loaded_cost"}
    )
    repair_rules = {
        "date_key": F.expr("date_key <> _loaded_key"),
        "cost": F.expr("_loaded_cost IS NULL AND cost IS NOT NULL"),
    }
    return (
        lookup_date_key(renamed_df, dims.date, "transaction_date")
        .withColumn(
            "cost",
            F.expr("coalesce(_loaded_cost, quantity * unit_cost)").try_cast(MONEY),
        )
        .withColumns(
            {
                "repairs": all_matching_rules(repair_rules),
                "date_key": F.coalesce("date_key", "_loaded_key"),
                "gross_profit": F.expr(
                    "coalesce(gross_profit, revenue - cost)"
                ).try_cast(MONEY),
                "reason": F.when(~F.col("_last"), "loaded_twice"),
            }
        )
        .select(*facts.columns, "repairs", "reason")
    )
