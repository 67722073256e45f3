import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import table, values
from tillhouse.operators.components import connected_components
from tillhouse.operators.identity import (
    email_survivors,
    identity_groups,
    near_duplicates,
)
from tillhouse.operators.similar import generate_candidate_pairs, find_similar_texts
from tillhouse.plans.cleansing import SURVIVING_CUSTOMERS, merge_customers


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def misspell(text, rng):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("small_block", [1, 1000])
def test_find_similar_texts_matches_brute_force(spark, small_block):
    rng = random.Random(3)
    base_texts = [
        "".join(rng.choices("abcdefg ", k=size))
        for size in (0, 1, 2, 3, 5, 6, 7, 11, 13, 30)
    ]
    texts = sorted(
        {misspell(base_text, rng) for base_text in base_texts for _ in range(30)}
    )
    rows = [("here", text) for text in texts] * 2 + [
        ("there", texts[5]),
        ("here", None),
    ]
    matches_df = find_similar_texts(
        spark.createDataFrame(rows, "at string, t string"), "at", "t", small_block
    )
    assert values(
        matches_df, "least(text_a, text_b)", "greatest(text_a, text_b)", "distance"
    ) == [
        (a, b, distance)
        for a, b in combinations(texts, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]


def test_find_similar_texts_handles_long_common_prefix(spark):
    numbers = random.Random(8).sample(range(20_000), 250)
    texts = sorted(f"walk-in customer {number}" for number in numbers)
    names_df = spark.createDataFrame(
        [("here", text) for text in texts], "at string, t string"
    )
    matches_df = find_similar_texts(names_df, "at", "t", small_block=5)
    assert values(matches_df, "least(text_a, text_b)", "greatest(text_a, text_b)") == [
        (a, b) for a, b in combinations(texts, 2) if edit_distance(a[16:], b[16:]) <= 2
    ]


def test_candidate_pairs_with_common_prefix_avoid_cross_join_and_skew(spark):
    name_expr = "concat('walk-in customer ', 100000 + pmod(xxhash64(id), 900000)) AS t"
    candidates_df = generate_candidate_pairs(
        spark.range(5_000).selectExpr("'here' AS at", name_expr), "at", "t"
    )
    partition_sizes = values(
        candidates_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        sum(partition_sizes) < 5_000**2 / 10
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.parametrize("shard_size", [1, 1000])
def test_near_duplicates_require_same_house_number_and_zip(spark, shard_size):
    shared_address = {"address": "12 Mill St", "zip_code": "01234"}
    customers_df = table(
        spark,
        "crm_customers",
        {"customer_id": "a", **shared_address},
        {
            "customer_id": "b",
            "address": "Mill Street 12, Unit 3",
            "zip_code": " 01234-9999",
        },
        {"customer_id": "c", **shared_address, "first_name": " ÄNNE "},
        {"customer_id": "d", **shared_address, "first_name": "Bert"},
        {"customer_id": "e", **shared_address, "address": "13 Mill St"},
        {"customer_id": "f", **shared_address, "last_name": None},
    )
    pairs = values(near_duplicates(customers_df, shard_size))
    assert pairs == [("a", "b", 0), ("a", "c", 2), ("b", "c", 2)]


@pytest.mark.parametrize(
    "shape", ["chain", "shuffled chain", "star", "sparse", "empty"]
)
def test_connected_components_match_reference_implementation(spark, shape):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(200), 200)
    edges = {
        "chain": [(n, n + 1) for n in range(200)],
        "shuffled chain": list(zip(shuffled_nodes, shuffled_nodes[1:])),
        "star": [(200, n) for n in range(200)] * 2,
        "sparse": [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
        + [(7, 7)],
        "empty": [],
    }[shape]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        spark.createDataFrame([*edges, (1, None)], "a int, b int"), "a", "b"
    )
    assert values(components_df) == sorted(
        (n, min(component))
        for n, component in component_by_node.items()
        if n != min(component)
    )


def test_identity_groups_link_stale_records_and_ignore_invalid_contacts(spark):
    # Synthetic contact details.
    contacts = [
        ("a", "one@example.com", None),
        ("b", " ONE@example.com", None),
        ("b", None, "555-010-0002"),
        ("c", "n/a", "+1 (555) 010 0002"),
        ("d", "n/a", "010-0003"),
        ("e", None, "010-0003"),
    ]
    rows = [dict(zip(("customer_id", "email", "phone"), row)) for row in contacts]
    assert values(identity_groups(table(spark, "crm_customers", *rows))) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_merge_by_email_writes_survivors_and_id_map(spark, warehouse):
    customers_df = table(
        spark,
        "crm_customers",
        {"customer_id": "a", "last_modified_date": "2023-01-01"},
        {"customer_id": "b"},
        {"customer_id": "c"},
        {"customer_id": "d", "email": None},
        {"customer_id": "e", "email": None},
    )
    id_map_df = merge_customers(warehouse, email_survivors(customers_df))
    assert [
        "".join(pair) for pair in values(id_map_df, "customer_id", "survivor_id")
    ] == [
        "ab",
        "bb",
        "cb",
        "dd",
        "ee",
    ]
    assert values(warehouse.read(SURVIVING_CUSTOMERS), "customer_id") == ["b", "d", "e"]
