"""The date dimension."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import first_matching_rule

# Holiday dates by name: "MM-dd" for an annual holiday, "yyyy-MM-dd" for a one-off date.
HOLIDAYS = {
    "New Year": ("01-01",),
    "Independence Day": ("07-04",),
    "Christmas": ("12-25",),
}


@dataclass(frozen=True)
class Calendar:
    """A range of full calendar years. A fiscal year is named for the year in which it ends."""

    first_year: int
    last_year: int
    fiscal_start_month: int = 1
    holidays: Mapping[str, tuple[str, ...]] = field(default_factory=HOLIDAYS.copy)

    def __post_init__(self) -> None:
        if not 1 <= self.fiscal_start_month <= 12:
            raise ValueError(f"No such month: {self.fiscal_start_month}")

    @classmethod
    def for_run(cls, run_ts: datetime, fiscal_start_month: int = 1) -> Calendar:
        """Return a calendar covering the run year and the previous year.

        Sales outside this range are assumed to have incorrect timestamps.
        """
        return cls(run_ts.year - 1, run_ts.year, fiscal_start_month)


def build_date_dim(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build one row per day with English day/month names, ISO week, holidays and fiscal labels."""
    start_date = date(calendar.first_year, 1, 1)
    end_date = date(calendar.last_year, 12, 31)
    fiscal_month_offset = (13 - calendar.fiscal_start_month) % 12
    holiday_name = first_matching_rule(
        {
            name: F.substring("_iso", 6, 5).isin(*days) | F.col("_iso").isin(*days)
            for name, days in calendar.holidays.items()
        }
    )
    return (
        spark.range((end_date - start_date).days + 1, numPartitions=1)
        .selectExpr(f"date_add(DATE '{start_date}', CAST(id AS INT)) AS date")
        .selectExpr(
            "date",
            "CAST(date AS STRING) AS _iso",
            f"add_months(date, {fiscal_month_offset}) AS _fiscal",
        )
        .withColumn("holiday_name", holiday_name)
        .selectExpr(
            "year(date) * 10000 + month(date) * 100 + day(date) AS date_key",
            "date",
            "date_format(date, 'EEEE') AS day_of_week",
            "day(date) AS day_of_month",
            "dayofyear(date) AS day_of_year",
            "weekofyear(date) AS week_of_year",
            "month(date) AS month",
            "date_format(date, 'MMMM') AS month_name",
            "quarter(date) AS quarter",
            "year(date) AS year",
            "holiday_name IS NOT NULL AS is_holiday",
            "holiday_name",
            "weekday(date) >= 5 AS is_weekend",
            "format_string('FY%d-P%02d', year(_fiscal), month(_fiscal)) AS fiscal_period",
            "format_string('FY%d-Q%d', year(_fiscal), quarter(_fiscal)) AS fiscal_quarter",
            "year(_fiscal) AS fiscal_year",
        )
    )
