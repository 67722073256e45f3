"""Validate sketches against exact results and evaluate models on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    write_landing_tables,
    run_sql,
    table,
    values,
)
from tests.untidy import write_dirty_landing_tables
from tillhouse.models.demand import fit_chain_demand, forecast_units
from tillhouse.models.matching import (
    candidates,
    normalize_match_fields,
    match_customers,
)
from tillhouse.models.segments import predict_segments
from tillhouse.models.value_groups import FEATURES, assign_value_groups
from tillhouse.operators.statistics import frequent_values
from tillhouse.queries import learned, learned_sql, reconciliation, reports
from tillhouse.queries.reports_sql import EXACT_DISTINCT_CUSTOMERS
from tillhouse.sources.landing import scan_table


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["sample", "untidy"])
def any_dir(request, sample_dir, tmp_path_factory):
    return (
        sample_dir
        if request.param == "sample"
        else write_dirty_landing_tables(tmp_path_factory.mktemp("untidy"))
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    observations = defaultdict(list)
    for fact in scan_table(spark, any_dir, "fact_sales").collect():
        for measure in ("quantity", "unit_price", "net_revenue", "gross_profit"):
            if fact[measure] is not None:
                observations[
                    fact.transaction_date.date().replace(day=1), measure
                ].append(fact[measure])

    estimates = reconciliation.approx_fact_quantiles(spark, any_dir).collect()
    assert len(estimates) == 6 * len(observations)
    for month, measure, pct, count, estimate in estimates:
        group_values = observations[month, measure]
        assert count == len(group_values) and estimate in group_values
        assert (
            sum(value < estimate for value in group_values)
            <= (pct / 100 + 0.001) * count + 1
        )
        assert (
            sum(value <= estimate for value in group_values)
            >= (pct / 100 - 0.001) * count - 1
        )


def test_approx_frequent_keys_include_all_heavy_hitters_and_no_rare_keys(
    spark, any_dir
):
    sales = scan_table(spark, any_dir, "pos_sales").collect()
    estimates = reconciliation.approx_frequent_keys(spark, any_dir).collect()
    for column in ("store_id", "product_id", "customer_id"):
        exact = Counter(sale[column] for sale in sales if sale[column] is not None)
        total = exact.total()
        rows = [row for row in estimates if row.column_name == column]
        assert {row.key_value for row in rows} >= {
            k for k, n in exact.items() if n >= total / 100
        }
        for _, key, estimate, total_rows in rows:
            assert total_rows == total and exact[key] >= total / 200
            assert abs(estimate - exact[key]) <= total / 200


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    ids_df = spark.range(400_000).selectExpr("IF(pmod(id, 100) = 0, -1, id) AS id")
    ((_, key, estimate, _),) = frequent_values(ids_df, ["id"]).collect()
    assert key == "-1" and abs(estimate - 4_000) <= 400


def test_approx_distinct_customers_are_within_tolerance(spark, any_dir):
    exact = {row[:2]: row[2:] for row in run_sql(any_dir, EXACT_DISTINCT_CUSTOMERS)[1]}
    estimates = {
        row[:2]: row[2:]
        for row in reports.approx_distinct_customers(spark, any_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for group, (fact_count, customer_count) in exact.items():
        assert estimates[group] == (
            fact_count,
            pytest.approx(customer_count, rel=0.05, abs=3),
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    _, daily_sales = run_sql(data_dir, learned_sql.DAILY_STORE_UNITS)
    units = Counter({(store, day): quantity for store, day, quantity in daily_sales})
    forecast = learned.forecast_store_demand(spark, data_dir).collect()
    assert len(forecast) == 14 * len(
        run_sql(data_dir, "FROM dim_store WHERE is_active")[1]
    )

    model_sse = naive_sse = 0
    for store, day, actual, predicted in forecast:
        assert actual == units[store, day] and 0 <= predicted < math.inf
        model_sse += (predicted - actual) ** 2
        naive_sse += (units[store, date(2023, 12, 25 + day.weekday())] - actual) ** 2
    assert math.sqrt(model_sse) < 0.9 * math.sqrt(naive_sse)


def test_forecast_reproduces_weekly_pattern_and_ignores_data_after_cutoff(spark):
    train_start = date(2024, 1, 3)
    train_end = date(2024, 1, 31)
    days = [train_start + timedelta(days=n) for n in range(40)]
    rows = [
        (store, day, base_units * (day.weekday() + 1) if day <= train_end else 999)
        for store, base_units in (("A", 1), ("B", 3))
        for day in days
    ]
    daily_df = spark.createDataFrame(rows, "store_id string, sale_day date, units long")
    stores_df = table(spark, "dim_store", {"store_id": "B"}, {"store_id": "new"})
    forecast = forecast_units(
        daily_df, stores_df, train_start, train_end, horizon_days=7
    ).collect()
    assert len(forecast) == 14
    for store, day, units in forecast:
        assert units == pytest.approx(3 * (day.weekday() + 1) if store == "B" else 0)


def test_chain_demand_includes_leading_partial_week():
    train_start = date(2024, 1, 1)
    train_end = date(2024, 1, 10)
    units = {train_start + timedelta(days=n): 30 if n < 3 else 10 for n in range(10)}
    model = fit_chain_demand(units, train_start, train_end, half_life_days=3)
    assert (model.typical_level, model.recent_level) == (20, 10)


def test_chain_demand_is_zero_without_sales():
    model = fit_chain_demand({}, date(2024, 1, 1), date(2024, 1, 14), half_life_days=3)
    assert model.units_on(date(2024, 1, 15)) == 0


def test_held_out_segment_accuracy_beats_majority_class_baseline(spark, sample_dir):
    customers = learned.predict_customer_segment(spark, sample_dir).collect()
    train_counts = Counter(row.segment for row in customers if row.is_training)
    held_out_rows = [
        row for row in customers if not row.is_training and row.segment is not None
    ]
    model_correct = sum(row.predicted_segment == row.segment for row in held_out_rows)
    baseline_correct = sum(
        row.segment == train_counts.most_common(1)[0][0] for row in held_out_rows
    )
    assert {row.predicted_segment for row in customers} <= train_counts.keys()
    assert (model_correct - baseline_correct) / len(held_out_rows) >= 0.15


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], None),
        ([("A", 1)], "A"),
        ([("A", None), ("A", None), ("", None)], "A"),
        ([("A", -5), ("A", 10), ("", 9000)], ""),
    ],
)
def test_segment_model_fits_on_training_rows_only(spark, training, expected):
    train_rows = [
        {"segment": segment, "loyalty_points": points} for segment, points in training
    ]
    test_rows = [{"segment": "Other", "loyalty_points": 9000, "is_active": False}] * 5
    result_df = predict_segments(
        table(spark, "crm_customers", *train_rows, *test_rows), "is_active"
    )
    assert set(values(result_df.filter("NOT is_active"), "predicted_segment")) == {
        expected
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_four_value_clusters_explain_most_variance(spark, data_root, scale):
    customers = learned.cluster_customers_by_spend(
        spark, str(data_root / scale)
    ).collect()
    raw_features = np.array(
        [[row[name] for name in FEATURES] for row in customers], dtype=float
    )
    scaled_features = np.log1p(raw_features.clip(0))
    scaled_features /= scaled_features.std(axis=0)
    masks = [
        np.array([row.group_id == group for row in customers]) for group in (1, 2, 3, 4)
    ]
    mean_spend = [raw_features[mask, 2].mean() for mask in masks]
    assert sum(mask.sum() for mask in masks) == len(customers) and mean_spend == sorted(
        mean_spend
    )
    within_cluster_sse = sum(
        scaled_features[mask].var(axis=0).sum() * mask.sum() for mask in masks
    )
    assert within_cluster_sse <= 0.4 * scaled_features.size


@pytest.mark.parametrize(
    ("spend", "groups"),
    [
        ([], []),
        ([5, 5], [1, 1]),
        ([-3, 0, 9], [1, 1, 2]),
        ([1000, 1001, 1002, 10**9], [1, 2, 3, 4]),
    ],
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, spend, groups):
    schema = "recency_days int, facts long, net_revenue long"
    profiles_df = spark.createDataFrame([(3, 1, amount) for amount in spend], schema)
    assert values(assign_value_groups(profiles_df), "net_revenue", "group_id") == list(
        zip(spend, groups)
    )


def test_matching_finds_injected_duplicates_without_false_positives(spark, tmp_path):
    rng = random.Random(5)

    # All customer records are synthetic.
    def make_customer(number, **overrides):
        return {
            "customer_id": f"C{number:04d}",
            "first_name": "".join(rng.choices("abcdefghijklmnop", k=5)),
            "last_name": "".join(rng.choices("abcdefghijklmnop", k=7)),
            "email": (
                "none@example.com" if 300 <= number < 400 else f"p{number}@example.com"
            ),
            "phone": f"555-010-{number:04d}",
            "address": f"{number} Mill St",
            "zip_code": "01234",
            **overrides,
        }

    customers = [make_customer(number) for number in range(600)]
    expected_survivors = {}
    for number, original in enumerate(customers[:120], 1000):
        contacts = {
            name: original[name]
            for name in rng.sample(["email", "phone", "address"], 2)
        }
        noisy_name = rng.choice([original["last_name"], original["last_name"][1:]])
        customers.append(
            make_customer(
                number,
                first_name=original["first_name"],
                last_name=noisy_name,
                **contacts,
            )
        )
        expected_survivors[customers[-1]["customer_id"]] = original["customer_id"]
    customers += [
        make_customer(2000 + n, address=customers[200 + n]["address"])
        for n in range(30)
    ]
    customers.append(
        make_customer(3000, first_name=None, email=None, phone=None, address=None)
    )

    matched_df = learned.learned_customer_matching(
        spark, write_landing_tables(tmp_path, crm_customers=customers)
    )
    assert matched_df.count() == len(customers)
    duplicates_df = matched_df.filter("customer_id <> survivor_id")
    assert (
        dict(values(duplicates_df, "customer_id", "survivor_id")) == expected_survivors
    )


def one_person(id_count):
    # Duplicate records for a single synthetic customer.
    contacts = {"email": "rob@example.com", "address": "7 Mill St", "zip_code": "01234"}
    records = [{"first_name": name, **contacts} for name in ("Robert", "Bob", None)]
    return [{"customer_id": f"R{n:03d}", **records[n % 3]} for n in range(id_count)]


def make_walk_in_customers(count):
    """Build unrelated synthetic customers sharing one to three POS placeholder contact values."""
    rng = random.Random(9)
    return [
        {
            "customer_id": f"W{n:04d}",
            "first_name": rng.choice(["Ann", "Bo", None]),
            "last_name": "".join(rng.choices("abcdefghijklmnop", k=9)),
            "email": "none@example.com",
            "phone": "555-010-9999" if n % 3 else None,
            "address": "1 Shop St" if n % 2 else f"{n + 10} Far Rd",
            "zip_code": "01234",
        }
        for n in range(count)
    ]


@pytest.mark.parametrize(("ids", "strangers"), [(12, 0), (13, 60), (500, 60)])
def test_matching_merges_any_number_of_duplicates_and_ignores_placeholders(
    spark, ids, strangers
):
    customers_df = table(
        spark, "crm_customers", *one_person(ids), *make_walk_in_customers(strangers)
    )
    assert values(
        match_customers(customers_df).people, "survivor_id", "group_size"
    ) == ([("R000", ids)] * ids + [(f"W{n:04d}", 1) for n in range(strangers)])


def test_candidate_pairs_scale_linearly_with_records_sharing_a_contact(spark):
    customers_df = table(
        spark, "crm_customers", *one_person(900), *make_walk_in_customers(900)
    )
    assert candidates(normalize_match_fields(customers_df)).count() < 2 * 1_800


def test_failed_and_missed_runs_are_flagged_even_with_short_history(spark, tmp_path):
    def make_event(package, day_offset, status="Success", seconds=100, rows=5_000):
        start = datetime(2023, 10, 1, 2) + timedelta(days=day_offset)
        completion = {
            "logged_at": start + timedelta(seconds=seconds),
            "rows_processed": rows,
        }
        return {
            "package_name": package,
            "start_time": start,
            "status": status,
            **completion,
        }

    events = [make_event("daily", day) for day in range(39) if day not in (10, 20)]
    events += [
        make_event("daily", 10, "Failed", 9_000, 0),
        make_event("broken", 39, "Failed"),
    ]
    events += [make_event("weekly", day) for day in range(0, 40, 7)]
    events += [
        make_event("young", n, rows=0 if n == 38 else 5_000 + 400 * (n % 2))
        for n in range(36, 40)
    ]
    scored_df = learned.detect_unusual_loads(
        spark, write_landing_tables(tmp_path, package_events=events)
    )
    anomalies = values(
        scored_df.filter("is_unusual"),
        "name",
        "datediff(night, '2023-10-01')",
        "outcome",
    )
    assert scored_df.filter("is_unusual IS NULL").count() == 0 and set(anomalies) == {
        ("broken", 39, "failed"),
        ("daily", 10, "failed"),
        ("daily", 20, "missed"),
        ("daily", 39, "missed"),
        ("young", 38, "ran"),
    }


def test_injected_anomalies_are_flagged_but_trend_and_seasonality_are_not(
    spark, tmp_path
):
    rng, events, sales = random.Random(6), [], []
    for day in range(70):
        start = datetime(2023, 10, 1, 2) + timedelta(days=day)
        load_factor = (
            (1 + day / 100)
            * (2 if start.weekday() >= 5 else 1)
            * rng.uniform(0.95, 1.05)
        )
        completion = {
            "logged_at": start
            + timedelta(seconds=load_factor * (900 if day == 20 else 100)),
            "rows_processed": 0 if day == 30 else int(5000 * load_factor),
        }
        events.append(
            {"event_id": day, "start_time": start, "status": "Success", **completion}
        )
        sales += [] if day == 40 else [{"extract_date": start}] * int(60 * load_factor)
    events.append({**events[-1], "event_id": 99, "package_name": "new"})

    data_dir = write_landing_tables(tmp_path, package_events=events, pos_sales=sales)
    anomalies_df = learned.detect_unusual_loads(spark, data_dir).filter(
        F.col("is_unusual")
    )
    assert values(
        anomalies_df, "datediff(night, '2023-10-01')", "name", "metric", "score > 0"
    ) == [
        (20, "load", "seconds", True),
        (30, "load", "rows", False),
        (40, "POS", "rows", False),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "key"),
    [
        (learned.forecast_store_demand, ("store_id", "forecast_day")),
        (learned.learned_customer_matching, ("customer_id",)),
        (learned.detect_unusual_loads, ("kind", "name", "metric", "night")),
    ],
)
def test_models_return_one_row_per_key_on_dirty_data(spark, tmp_path, query, key):
    keys = values(query(spark, write_dirty_landing_tables(tmp_path)), *key)
    assert keys and len(keys) == len(set(keys))


def test_training_data_matches_reference_sql(spark, any_dir):
    segments_df = learned.predict_customer_segment(spark, any_dir).drop(
        "predicted_segment"
    )
    assert_matches_sql(segments_df, any_dir, learned_sql.TRAINING_CUSTOMERS)
    profiles_df = learned.cluster_customers_by_spend(spark, any_dir).drop("group_id")
    assert_matches_sql(profiles_df, any_dir, learned_sql.PURCHASE_PROFILES)
