"""The nightly refresh: extract new data, load dimensions and facts, summarize and validate.

Every step is idempotent, and the watermarks advance last. To restart a failed run, rerun it with
the same run timestamp; no state outside the warehouse is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.operators import quality
from tillhouse.operators.calendar import Calendar
from tillhouse.operators.changes import is_delete, get_net_changes
from tillhouse.operators.columns import apply_defaults
from tillhouse.operators.constraints import orphan_facts
from tillhouse.operators.customers import CLEANSED_CUSTOMER, screen_newest
from tillhouse.operators.history import scd2_apply
from tillhouse.operators.inventory import snapshot_days
from tillhouse.operators.lookups import Dimensions, mark_matched, new_members
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.plans import arrivals, cleansing, dimensions, extracts
from tillhouse.plans.audit import BatchLog, Step, record_issues
from tillhouse.plans.bookmarks import SourceOffset, Watermarks
from tillhouse.plans.bootstrap import add_unknown_customer
from tillhouse.plans.inventory_facts import load_inventory, units_sold
from tillhouse.plans.maintenance import refresh_statistics
from tillhouse.plans.sales_facts import (
    append_new_sales,
    save_pending_sales,
    with_pending_sales,
)
from tillhouse.plans.summaries import refresh_summaries
from tillhouse.plans.validation import require_balanced_counts, validate_run
from tillhouse.session import (
    HASH_JOIN_SETTINGS,
    default_settings,
    materialize,
    run_concurrently,
)
from tillhouse.sources.files import Folder
from tillhouse.sources.landing import scan_source
from tillhouse.sources.warehouse import Warehouse, format_batch_label
from tillhouse.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    STAGED_SALES,
    STAGED_STOCK,
)

BATCH_NAME = "nightly_refresh"
DEFAULT_LOOKBACK = timedelta(days=3)

# Gzip the error files when a run exceeds this many errors, since every row repeats its field names.
MAX_PLAIN_ERRORS = 50_000

# Parquet strings have no length limit, so sales are not rejected for long IDs.
_STAGERS = {
    "pos_sales": partial(extracts.stage_sales, check_widths=False),
    "stock_levels": extracts.stage_stock,
    "crm_customers": extracts.stage_customers,
    "order_pages": extracts.stage_orders,
    "supplier_files": extracts.stage_prices,
}


@dataclass(frozen=True)
class Sources:
    """Inputs to the nightly run. Steps for omitted sources are skipped.

    With ``crm_changes``, the change feed determines which customers are loaded, and deleted ones
    are expired. Without it, customers are loaded by modification time.
    """

    pos_sales: DataFrame | None = None
    stock_levels: DataFrame | None = None
    crm_customers: DataFrame | None = None
    order_pages: DataFrame | None = None
    supplier_files: DataFrame | None = None
    master_updates: DataFrame | None = None
    crm_changes: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.crm_changes is not None and self.crm_customers is None:
            raise ValueError("crm_changes cannot be applied without crm_customers")

    @classmethod
    def landed(
        cls, spark: SparkSession, data_dir: str, only: Sequence[str] = ()
    ) -> Sources:
        """Read all landing folder sources, or ``only`` those named. The change feed is optional."""
        has_feed = Folder(spark, data_dir).has("crm_changes.parquet")
        names = only or (SOURCE_NAMES if has_feed else SOURCES_WITHOUT_CHANGE_FEED)
        return cls(**{name: scan_source(spark, data_dir, name) for name in names})

    def given(self) -> dict[str, DataFrame]:
        return {
            name: df for name in SOURCE_NAMES if (df := getattr(self, name)) is not None
        }


SOURCE_NAMES = tuple(field.name for field in fields(Sources))
SOURCES_WITHOUT_CHANGE_FEED = tuple(
    name for name in SOURCE_NAMES if name != "crm_changes"
)


def run_nightly(
    spark: SparkSession,
    sources: Sources,
    root: str,
    run_ts: datetime,
    calendar: Calendar | None = None,
    lookback: timedelta = DEFAULT_LOOKBACK,
    after_phase: Callable[[str], None] | None = None,
) -> Warehouse:
    """Refresh the warehouse under ``root``. Steps within a phase run concurrently.

    Args:
        calendar: the dates the date dimension must cover; defaults to this year and last year.
        lookback: how far before the watermark to read sources that have no arrival timestamp.
        after_phase: called with the name of each completed phase. If it raises, the run fails.

    Raises:
        DataError: if the loaded data fails validation. No watermark is advanced in that case.
    """
    warehouse = Warehouse(spark, root)
    with default_settings(spark, HASH_JOIN_SETTINGS), BatchLog(
        warehouse, BATCH_NAME
    ) as log:
        run = _NightlyRun(
            warehouse, sources, run_ts, calendar or Calendar.for_run(run_ts), lookback
        )
        phases = {
            "extract": run.extract_steps,
            "dimensions": run.dimension_steps,
            "facts": run.fact_steps,
            "reports": run.report_steps,
        }
        for phase, build_steps in phases.items():
            log.run(build_steps())
            if after_phase:
                after_phase(phase)
        log.run({"advance_watermarks": run.advance_watermarks})
    return warehouse


class _NightlyRun:
    """The steps of a single nightly run and the state shared between them.

    Attributes:
        new: each source's rows that no previous run has processed.
        delivered: the raw source rows that this run processes.
        offered: the sales that this run attempts to load, including pending sales.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Sources,
        run_ts: datetime,
        calendar: Calendar,
        lookback: timedelta,
    ):
        self.warehouse = warehouse
        self.sources = sources
        self.run_ts = run_ts
        self.calendar = calendar
        self.marks = Watermarks(warehouse)
        self.marks.seed(None, run_ts, SOURCE_NAMES)
        inputs = sources.given()
        self.new = {
            source: self._unread(source, inputs[source], lookback) for source in inputs
        }
        self.delivered = dict(self.new)
        self.stock_days: list[date] = []
        self.deleted_customers: DataFrame | None = None
        self.offered: DataFrame | None = None
        self.extracted: dict[str, extracts.Extract] = {}
        self.reached: dict[str, SourceOffset] = {}
        if sources.crm_changes is not None:
            self._follow_feed()

    def _unread(self, source: str, df: DataFrame, lookback: timedelta) -> DataFrame:
        start = self.marks.start_of(source, self.run_ts)
        if source == "supplier_files":
            return arrivals.filter_unprocessed_files(
                self.warehouse, df, start, self.run_ts
            )
        return arrivals.filter_unprocessed_rows(source, df, start, lookback)

    def _follow_feed(self) -> None:
        """Select the customers in the change feed, or all non-deleted ones on an initial load."""
        records = self.sources.crm_customers
        changes = materialize(get_net_changes(self.new["crm_changes"]))
        self.deleted_customers = changes.filter(is_delete())
        if self.marks.start_of("crm_customers", self.run_ts).dated is None:
            maybe_deleted, not_deleted = split_by_bloom_filter(
                records, self.deleted_customers, ["customer_id"]
            )
            records = new_members(
                maybe_deleted, self.deleted_customers, "customer_id"
            ).union(not_deleted)
        else:
            candidates, _ = split_by_bloom_filter(records, changes, ["customer_id"])
            flagged = mark_matched(
                candidates, changes.filter(~is_delete()), "customer_id", "_named"
            )
            records = flagged.filter("_named").drop("_named")
            del self.new["crm_customers"]
        self.delivered["crm_customers"] = records

    def extract_steps(self) -> dict[str, Step]:
        steps = {
            f"extract_{source}": partial(self._extract, source)
            for source in self.delivered
        }
        steps["add_unknown_customer"] = lambda: add_unknown_customer(self.warehouse)
        if "crm_customers" in self.delivered:
            steps["cleanse_customers"] = lambda: cleansing.load_cleansed_customers(
                self.warehouse,
                self.delivered["crm_customers"],
                self.run_ts,
                screen_newest,
            ).count()
        return steps

    def _extract(self, source: str) -> int:
        if source == "stock_levels":
            self.stock_days = sorted(snapshot_days(self.new[source]))
            is_affected_day = F.col("snapshot_date").isin(self.stock_days)
            self.delivered[source] = self.sources.stock_levels.filter(is_affected_day)
        df = self.delivered[source]
        num_read, self.reached[source] = arrivals.measure_arrivals(
            source, df, self.run_ts
        )
        if source not in _STAGERS:
            return num_read
        staged = _STAGERS[source](self.warehouse, df, self.run_ts)
        num_staged = staged.count()
        if source in ("pos_sales", "stock_levels"):
            require_balanced_counts(
                source, num_read, num_staged, self._rejected(source).count()
            )
        self.extracted[source] = extracts.Extract(
            source, staged, num_staged, self.reached[source].dated
        )
        return num_staged

    def dimension_steps(self) -> dict[str, Step]:
        warehouse = self.warehouse
        run_ts = self.run_ts
        updates = self.new.get("master_updates")
        completed_extracts = [
            self.extracted[source] for source in sorted(self.extracted)
        ]
        steps = {
            "log_extracts": lambda: extracts.record_extracts(
                warehouse, completed_extracts, run_ts
            ),
            "load_calendar": lambda: dimensions.load_calendar(
                warehouse, self.calendar
            ).count(),
        }
        if self.new:
            steps["record_items"] = lambda: arrivals.record_processed(
                warehouse, self.new, run_ts
            )
        if "crm_customers" in self.delivered:
            steps["load_customers"] = self._load_customers
        if updates is not None:
            steps["load_stores"] = lambda: dimensions.load_stores(
                warehouse, warehouse.read(DIM_STORE), updates, run_ts
            ).count()
            steps["load_products"] = lambda: dimensions.load_products(
                warehouse, warehouse.read(DIM_PRODUCT), updates, run_ts
            ).count()
        if {"crm_customers", "order_pages"} <= self.extracted.keys():
            steps["validate_orders"] = lambda: cleansing.load_valid_orders(
                warehouse,
                self.extracted["order_pages"].rows,
                self.sources.crm_customers,
                run_ts,
            ).count()
        return steps

    def _load_customers(self) -> int:
        dim, cleansed = map(
            self.warehouse.read, (DIM_CUSTOMER, cleansing.CLEANSED_CUSTOMERS)
        )
        deleted = self.deleted_customers
        ids = cleansed.select("customer_id")
        if deleted is not None:
            ids = ids.union(deleted.select("customer_id"))
        candidates, unaffected = split_by_bloom_filter(dim, ids, ["customer_id"])
        result = scd2_apply(
            candidates,
            cleansed,
            CLEANSED_CUSTOMER,
            self.run_ts,
            deleted=deleted,
            keys_above=dim,
        )
        self.warehouse.table(DIM_CUSTOMER).replace(
            result.dimension.unionByName(unaffected)
        )
        return result.opened.count()

    def fact_steps(self) -> dict[str, Step]:
        """Build the fact steps. Quality checks and loads also receive rows rejected in staging.

        Otherwise the checks would find nothing, and a row superseded by a rejected row would
        survive deduplication.
        """
        warehouse = self.warehouse
        run_ts = self.run_ts
        dims = self.warehouse.dimensions()
        members = quality.known_members(dims)
        steps, checks = {}, {}
        if "pos_sales" in self.extracted:
            staged = self.extracted["pos_sales"].rows
            sales = staged.union(self._rejected("pos_sales").select(*staged.columns))
            checks["pos_sales"] = quality.build_sales_check(sales, members)
            steps["merge_sales"] = partial(self._merge_sales, sales, dims)
        if "stock_levels" in self.extracted:
            checks["stock_levels"] = quality.build_stock_check(self._counts(), members)
        if checks:
            steps["log_issues"] = lambda: record_issues(warehouse, checks, run_ts)
        return steps

    def _merge_sales(self, sales: DataFrame, dims: Dimensions) -> int:
        self.offered = with_pending_sales(self.warehouse, sales)
        inserted = append_new_sales(self.warehouse, self.offered, dims, self.run_ts)
        count_tasks = [
            df.count for df in (self.offered, inserted, self._rejected(FACT_SALES.name))
        ]
        num_read, num_loaded, num_rejected = run_concurrently(
            self.warehouse.spark, *count_tasks
        )
        require_balanced_counts(FACT_SALES.name, num_read, num_loaded, num_rejected)
        return num_loaded

    def report_steps(self) -> dict[str, Step]:
        """Build the steps that depend on the loaded sales facts, such as days of supply."""
        steps = {
            "refresh_summaries": lambda: refresh_summaries(self.warehouse),
            "validate_load": self._validate,
        }
        if "pos_sales" in self.extracted:
            steps["refresh_statistics"] = lambda: refresh_statistics(
                self.warehouse, FACT_SALES
            )
        if "stock_levels" in self.extracted:
            steps["load_inventory"] = self._load_inventory
        if self.extracted:
            steps["write_error_files"] = self._write_error_files
        return steps

    def _validate(self) -> None:
        if self.offered is None:
            input_sales = self.warehouse.table(STAGED_SALES).no_rows()
            rejected = input_sales.withColumn("reason", F.lit(""))
        else:
            input_sales = self.offered
            rejected = self._rejected(FACT_SALES.name)
        validate_run(self.warehouse, input_sales, rejected, self.run_ts)

    def _load_inventory(self) -> int:
        stock = self._counts()
        dims = self.warehouse.dimensions()
        sales = units_sold(self.warehouse.read(FACT_SALES), dims, self.stock_days)
        facts = load_inventory(self.warehouse, stock, dims, self.run_ts, sales)
        orphans = orphan_facts(facts, dims.by_key(facts))
        num_loaded, num_orphans = run_concurrently(
            self.warehouse.spark, facts.count, orphans.count
        )
        if num_orphans:
            raise DataError(f"{num_orphans} inventory facts point at no dimension row")
        return num_loaded

    def _write_error_files(self) -> None:
        """Export rows rejected by this run's extracts and sales load to flat files for review."""
        row_ids = {
            "pos_sales": "transaction_id",
            "stock_levels": quality.stock_row_id(),
            "crm_customers": "customer_id",
            "order_pages": "page_url",
            "orders": "order_id",
            "supplier_files": "file_name",
            FACT_SALES.name: "transaction_id",
        }
        # Lookbacks and restarts intentionally reread loaded sales, so those are not errors.
        is_batch_error = (F.col("batch") == format_batch_label(self.run_ts)) & F.expr(
            "reason <> 'already_loaded'"
        )
        rejects = {
            name: (table.read().filter(is_batch_error).drop("batch"), row_id)
            for name, row_id in row_ids.items()
            if (table := self.warehouse.quarantine(name)).exists()
        }
        cleansing.write_error_files(
            self.warehouse, rejects, self.run_ts.date(), MAX_PLAIN_ERRORS
        )

    def advance_watermarks(self) -> None:
        if self.offered is not None:
            save_pending_sales(self.warehouse, self._rejected(FACT_SALES.name))
        self.marks.advance_to(self.reached, self.run_ts)

    def _counts(self) -> DataFrame:
        return apply_defaults(self.delivered["stock_levels"], STAGED_STOCK, self.run_ts)

    def _rejected(self, name: str) -> DataFrame:
        return self.warehouse.quarantine(name).read_partition(
            format_batch_label(self.run_ts)
        )
