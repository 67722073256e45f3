import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, table
from tests.support import get_executed_plan, values
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    long_text = "word " * 200_000
    docs = documents(
        spark,
        ["ab", "a\tb", "a b", "Ab", None, "", "a\u00a0b", long_text, long_text + "!"],
    )
    assert values(find_exact_duplicates(docs), *RESULT_COLUMNS) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 1, True),
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns and values(deduplicated, "doc_id") == [
        1,
        3,
        4,
        6,
        7,
        8,
    ]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("digest", [exact_dedup.sha256, F.length])
def test_groups_correctly_with_skewed_keys_and_hash_collisions(spark, draw, digest):
    texts = [
        draw.choice(["hot", "hot", "hat", "long", draw.text(1)]) for _ in range(300)
    ]
    result = find_exact_duplicates(documents(spark, texts), digest=digest, salts=3)
    assert values(result, *RESULT_COLUMNS) == [
        (n, texts.index(text), texts.count(text), n == texts.index(text))
        for n, text in enumerate(texts)
    ]


def test_preserves_duplicate_rows_and_null_ids(spark):
    docs = table(spark, "documents", [(5, "a"), (5, "a"), (None, "a"), (None, "b")])
    assert values(find_exact_duplicates(docs), *RESULT_COLUMNS) == [
        (None, None, 1, True),
        (None, 5, 3, False),
        (5, 5, 3, True),
        (5, 5, 3, True),
    ]
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_every_aggregation_stage_groups_by_full_content(spark, monkeypatch):
    plans = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    find_exact_duplicates(documents(spark, ["a", "a"]))
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[([^\]]*)\], functions=\[\w*min", "".join(plans)
    )
    assert len(grouping_keys) == 4 and all("content" in keys for keys in grouping_keys)
    assert sum("salt" in keys for keys in grouping_keys) == 2
