from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import values
from tillhouse.functions import text
from tillhouse.functions.dates import epoch_micros, timestamp_literal, seconds_between
from tillhouse.functions.money import percent_of, safe_divide, round_to_cents
from tillhouse.functions.rules import all_matching_rules, first_matching_rule
from tillhouse.operators.calendar import Calendar, build_date_dim

# Synthetic contact details mapped to their expected standardized values.
STANDARDIZATION_CASES = {
    text.standard_phone: {
        "(555) 010-0001": "555-010-0001",
        "+1 555 010 0001": "555-010-0001",
        "155.501.0000": "155-501-0000",
        "010 0003": "010-0003",
        "25550100001": None,
        "1010 0003": None,
        "n/a": None,
        None: None,
    },
    text.standard_address: {
        " 1  mill\tstreet ": "1 MILL ST",
        "2 Road Avenue": "2 ROAD AVE",
        "road": "RD",
        "3 Broad": "3 BROAD",
        "4 Mill Street, Unit 2": "4 MILL STREET, UNIT 2",
        "5 åby road\n": "5 ÅBY ROAD\n",
        " \t ": None,
    },
    text.email_key: {
        " Ann.Lee+shop@Example.COM ": "ann.lee+shop@example.com",
        "ann@example": None,
        "ann at example.com": None,
        "änn@example.com": None,
        "ann@example.com\n": None,
        "": None,
    },
}


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    "standardize", STANDARDIZATION_CASES, ids=lambda func: func.__name__
)
def test_standardization_is_correct_and_idempotent(spark, standardize):
    cases = STANDARDIZATION_CASES[standardize]
    standardized_cols = [standardize(F.lit(raw).cast("string")) for raw in cases]
    assert evaluate(spark, *standardized_cols) == list(cases.values())
    assert evaluate(spark, *map(standardize, standardized_cols)) == list(cases.values())


def test_half_cents_round_away_from_zero(spark):
    amounts = [
        round_to_cents(percent_of(F.expr(a), F.expr("10.00BD")))
        for a in ("10.05BD", "-10.05BD")
    ]
    assert evaluate(spark, *amounts) == [Decimal("1.01"), Decimal("-1.01")]


def test_safe_divide_by_zero_returns_null(spark):
    assert evaluate(
        spark, safe_divide(F.lit(1), F.lit(4)), safe_divide(F.lit(1), F.lit(0))
    ) == [0.25, None]


def test_timestamp_arithmetic_ignores_daylight_saving_time(spark):
    before_dst = timestamp_literal(datetime(2023, 3, 12, 1))
    after_dst = timestamp_literal(datetime(2023, 3, 12, 4, 0, 0, 500))
    before_epoch = timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 999999))
    assert evaluate(
        spark, seconds_between(before_dst, after_dst), epoch_micros(before_epoch)
    ) == [
        Decimal("10800.0005"),
        -1,
    ]


def test_rule_with_null_condition_does_not_match(spark):
    rules = {
        "unknown": F.lit(None).cast("boolean"),
        "first": F.lit(True),
        "second": F.lit(True),
    }
    match_cols = (
        first_matching_rule(rules),
        all_matching_rules(rules),
        first_matching_rule({}, "none"),
    )
    assert evaluate(spark, *match_cols) == ["first", "first,second", "none"]


@pytest.mark.parametrize(
    ("start_month", "day", "labels"),
    [
        (1, "2023-12-31", ("FY2023-P12", "FY2023-Q4", 2023)),
        (2, "2023-02-01", ("FY2024-P01", "FY2024-Q1", 2024)),
        (2, "2024-01-31", ("FY2024-P12", "FY2024-Q4", 2024)),
        (12, "2024-02-29", ("FY2024-P03", "FY2024-Q1", 2024)),
    ],
)
def test_fiscal_year_is_labeled_by_end_year(spark, start_month, day, labels):
    date_df = build_date_dim(spark, Calendar(2023, 2024, start_month)).filter(
        f"date = '{day}'"
    )
    assert values(date_df, "fiscal_period", "fiscal_quarter", "fiscal_year") == [labels]


def test_date_dim_supports_recurring_and_one_off_holidays(spark):
    calendar = Calendar(
        2023, 2024, holidays={"Founding": ("05-02",), "Sale": ("2024-11-29",)}
    )
    assert values(
        build_date_dim(spark, calendar).filter("is_holiday"), "date", "holiday_name"
    ) == [
        (date(2023, 5, 2), "Founding"),
        (date(2024, 5, 2), "Founding"),
        (date(2024, 11, 29), "Sale"),
    ]


def test_invalid_fiscal_start_month_raises():
    with pytest.raises(ValueError, match="No such month"):
        Calendar(2023, 2024, 13)
