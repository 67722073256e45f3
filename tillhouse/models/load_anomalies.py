"""Anomaly detection on the nightly metrics of load steps and source systems.

Each series has one value per night, so every window is bounded by the date range. The baseline is
the median of the surrounding four weeks, adjusted for the day of week, so it tracks trend and
seasonality. Using medians keeps the anomalies themselves from distorting the baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.operators.executions import SUCCESS, aggregate_run_events

SERIES_KEY_COLUMNS = ["kind", "name", "metric"]

_BASELINE_WINDOW_DAYS = 14

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_DEVIATION = 1.4826

# Deviation floor: relative changes of this size are normal even for a very stable series.
_MIN_DEVIATION = 0.05

# Small-sample correction: divided by the number of nights, then added to the deviation.
_UNCERTAINTY_FACTOR = 1.0


def build_nightly_series(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each series' ``value`` and ``outcome`` per ``night``, starting at its first night.

    Step metrics are the mean row count of successful runs and the maximum duration of any run.
    The source system metric is the delivered row count. The outcome is ``ran``; ``failed`` if all
    of a step's runs failed or never finished; or ``missed``, with a value of zero, if there was
    no activity.
    """
    succeeded = F.col("last.status") == SUCCESS
    any_succeeded = F.count_if(succeeded) > 0
    rows_processed = F.col("last.rows_processed")
    step_metrics = (
        aggregate_run_events(events)
        .groupBy(
            F.col("package_name").alias("name"),
            truncate_to_day("start_time").alias("night"),
        )
        .agg(
            F.when(any_succeeded, "ran").otherwise("failed").alias("outcome"),
            F.when(any_succeeded, F.avg(F.when(succeeded, rows_processed)))
            .otherwise(0.0)
            .alias("rows"),
            F.max("seconds").cast("double").alias("seconds"),
        )
    )
    source_metrics = sales.groupBy(
        F.col("source_system").alias("name"),
        truncate_to_day("extract_date").alias("night"),
    ).agg(F.lit("ran").alias("outcome"), F.count("*").cast("double").alias("rows"))
    series = _fill_missing_nights(step_metrics, "step", "rows", "seconds").unionByName(
        _fill_missing_nights(source_metrics, "source", "rows")
    )
    return series.filter("value IS NOT NULL")


def _fill_missing_nights(
    nightly_metrics: DataFrame, kind: str, *metrics: str
) -> DataFrame:
    """Return one row per name, metric and night, filling gaps up to the latest night overall."""
    last_night = nightly_metrics.agg(F.max("night")).scalar()
    next_night = F.lead("night").over(Window.partitionBy("name").orderBy("night"))
    return (
        nightly_metrics.withColumn("_until", F.date_sub(next_night, 1))
        .withColumn("_nights", F.sequence("night", F.coalesce("_until", last_night)))
        .selectExpr("name", "outcome", *metrics, "posexplode(_nights) AS (_gap, night)")
        .unpivot(["name", "night", "outcome", "_gap"], list(metrics), "metric", "value")
        .selectExpr(
            f"'{kind}' AS kind",
            "name",
            "metric",
            "night",
            "IF(_gap = 0, outcome, 'missed') AS outcome",
            "IF(_gap = 0, value, 0D) AS value",
        )
    )


def score_anomalies(series: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Add the ``expected`` value, a robust z-score as ``score``, and the ``is_unusual`` flag.

    Values are compared on a log scale, so double and half the baseline are equally anomalous.
    Shorter series get a wider tolerance. Failed nights are scored and always flagged, but are
    excluded from the baseline. Missed nights are included in the baseline, so a weekly step is
    not flagged on the six nights it does not run.
    """
    series_window = Window.partitionBy(*SERIES_KEY_COLUMNS)
    rolling_window = series_window.orderBy(F.unix_date("night")).rangeBetween(
        -_BASELINE_WINDOW_DAYS, _BASELINE_WINDOW_DAYS
    )
    weekday_window = Window.partitionBy(*SERIES_KEY_COLUMNS, F.weekday("night"))
    failed = F.col("outcome") == "failed"
    level = F.col("_level")
    baseline = F.col("_normal")
    log_value = F.log1p(F.greatest("value", F.lit(0.0)))
    training_value = F.when(~failed, log_value)

    # Poisson noise matters for small row counts, which vary by about their square root.
    poisson_noise = F.when(F.col("metric") == "rows", F.exp(-baseline / 2))
    robust_stddev = (
        F.median(F.abs(training_value - baseline)).over(series_window)
        * _MAD_TO_DEVIATION
    )
    uncertainty = F.try_divide(
        F.lit(_UNCERTAINTY_FACTOR), F.count(training_value).over(series_window)
    )
    score = (log_value - baseline) / (
        F.greatest(robust_stddev, poisson_noise, F.lit(_MIN_DEVIATION)) + uncertainty
    )
    medians = [
        F.percentile(training_value, 0.5).over(window)
        for window in (rolling_window, series_window)
    ]
    return (
        series.withColumn("_level", F.coalesce(*medians))
        .withColumn(
            "_departures", F.collect_list(training_value - level).over(weekday_window)
        )
        .withColumn("_normal", level + _zero_padded_median(F.col("_departures")))
        .select(
            *SERIES_KEY_COLUMNS,
            "night",
            "outcome",
            "value",
            F.expm1(F.when(baseline < 0, 0.0).otherwise(baseline)).alias("expected"),
            score.alias("score"),
        )
        .withColumn("is_unusual", failed | (F.abs("score") > threshold))
    )


def _zero_padded_median(values: Column) -> Column:
    """Return the median of ``values`` with one zero appended.

    With two middle elements, the one closer to zero is used, so a single value yields zero.
    """
    sorted_values = F.array_sort(F.array_append(values, 0.0))
    lower, upper = (
        sorted_values[F.shiftright(F.size(values) + offset, 1)] for offset in (0, 1)
    )
    return F.greatest(lower, F.least(upper, F.lit(0.0)))
