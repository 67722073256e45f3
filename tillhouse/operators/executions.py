"""Reconstruct load step runs from their start and end events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month, seconds_between
from tillhouse.functions.names import pack_struct
from tillhouse.operators.lookups import enrich, new_members
from tillhouse.operators.ordered import exact_medians
from tillhouse.session import materialize

RUNNING = "Running"
SUCCESS = "Success"
FAILED = "Failed"

# A run is slow if its duration exceeds this multiple of the median for its step and month.
SLOW_FACTOR = 3

_RUN_KEY = ["package_name", "start_time"]


def aggregate_run_events(events: DataFrame) -> DataFrame:
    """Return one row per run, with its ``first`` start event and ``last`` end event, if any.

    ``seconds`` is the run duration, or null if the end event is missing or precedes the start.
    """
    is_start = F.col("status") == RUNNING
    start_event = pack_struct(["event_id", "server_name", "user_name"])
    end_event = pack_struct(
        ["logged_at", "event_id", "status", "rows_processed", "error_message"]
    )
    runs_df = events.groupBy(*_RUN_KEY).agg(
        F.min(F.when(is_start, start_event)).alias("first"),
        F.max(F.when(~is_start, end_event)).alias("last"),
    )
    seconds = seconds_between("start_time", "last.logged_at")
    return runs_df.withColumn("seconds", F.when(seconds >= 0, seconds))


def execution_log(events: DataFrame) -> DataFrame:
    """Return one audit row per started run, with status ``Running`` until an end event arrives."""
    return (
        aggregate_run_events(events)
        .filter("first IS NOT NULL")
        .selectExpr(
            *_RUN_KEY,
            "first.event_id AS execution_id",
            "last.logged_at AS end_time",
            f"coalesce(last.status, '{RUNNING}') AS status",
            "last.rows_processed",
            "last.error_message",
            "first.server_name",
            "first.user_name",
        )
    )


def unmatched_end_events(events: DataFrame) -> DataFrame:
    """Return end events that have no matching start event."""
    keyed_df = events.withColumn("_run", pack_struct(_RUN_KEY))
    is_start = F.col("status") == RUNNING
    unmatched_df = new_members(
        keyed_df.filter(~is_start), keyed_df.filter(is_start), "_run"
    )
    return unmatched_df.drop("_run").withColumn("reason", F.lit("no_start_message"))


def run_history(events: DataFrame) -> DataFrame:
    """Summarize outcomes, row counts and successful-run durations per step and month."""
    group_cols = ["package_name", "run_month"]
    runs_df = materialize(
        aggregate_run_events(events)
        .withColumn("run_month", truncate_to_month("start_time"))
        .select(
            pack_struct(group_cols).alias("_group"),
            "last.status",
            "last.rows_processed",
            F.when(F.col("last.status") == SUCCESS, F.col("seconds")).alias("seconds"),
        )
    )
    medians_df = exact_medians(runs_df, ["_group"], "seconds", "_median")
    status = F.col("status")
    return (
        enrich(runs_df, medians_df, "_group")
        .groupBy(*[F.col("_group")[name].alias(name) for name in group_cols])
        .agg(
            F.count("*").alias("runs"),
            F.count_if(status == SUCCESS).alias("succeeded"),
            F.count_if(status != SUCCESS).alias("failed"),
            F.count_if(status.isNull()).alias("unfinished"),
            F.sum("rows_processed").alias("rows_processed"),
            F.max("_median").cast("double").alias("median_seconds"),
            F.max("seconds").cast("double").alias("max_seconds"),
            F.count_if(F.col("seconds") > F.col("_median") * SLOW_FACTOR).alias(
                "slow_runs"
            ),
        )
    )
