"""Tests for decontamination. The questions are synthetic and not from any real benchmark."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, read_sample_rows, table
from tests.support import values
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import drop_leaks, find_leaks, flag_leaks
from tillhouse.llm.queries import benchmark_leaks

QUESTION_TEMPLATE = (
    "{0} rows a boat {1} {2} up the river and meets {3} at the mill. After resting there, {4} "
    "drifts back {5} {6} with the current. How far from the jetty is {7} now?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "miles", "Eva", "Tom", 5, "miles", "Tom"
)
SHORT_QUESTION = "Which planet has the shortest solar year?"
NUMBERS = "2 3 5 7 11 13 17 19"


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (None, NUMBERS),
        (4, None),
        (5, "Why not?"),
    ]
    return table(spark, "benchmark", items)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("filter_words", [1, 1 << 22])
def test_substituted_numbers_names_and_units_match_only_if_consistent(
    spark, benchmark, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
    substitutions = [
        ("Tom", 12, "miles", "Eva", "Tom", 5, "miles", "Tom"),
        (
            "Mary Ann",
            "1,250.5",
            "km",
            "Émile",
            "Mary Ann",
            "forty-two",
            "km",
            "Mary Ann",
        ),
        ("Eva", 12, "miles", "Tom", "Eva", 5, "miles", "Eva"),
        ("Ann", 9, "km", "Ida", "Bob", 4, "km", "Cyd"),
        ("Ann", 9, "km", "Ann", "Ann", 4, "km", "Ann"),
        ("Ann", 9, "km", "Ida", "Ann", 4, "hours", "Ann"),
    ]
    texts = [QUESTION_TEMPLATE.format(*slot_values) for slot_values in substitutions]
    leaks = find_leaks(
        documents(spark, [f"😀 quiz: {text} etc" for text in texts]), benchmark
    )
    assert values(leaks) == [
        (doc_id, 1, 1.0, changed_slots, 8, 7 + len(texts[doc_id]))
        for doc_id, changed_slots in enumerate([0, 5, 2])
    ]


def test_flags_copies_and_long_excerpts_but_not_common_phrases(spark, benchmark, draw):
    words = ORIGINAL_QUESTION.split()
    contaminated = [
        ORIGINAL_QUESTION.upper(),
        re.sub(r"\W+", "\n", ORIGINAL_QUESTION.lower()),
        ORIGINAL_QUESTION.replace("meets", "soon meets").replace("drifts", "floats"),
        ORIGINAL_QUESTION.replace("5 miles", "5 hours"),
        " ".join(words[5:18]),
        f"{draw.text(100_000)} {SHORT_QUESTION}",
        f"primes: {NUMBERS}",
    ]
    clean = [
        " ".join(words[5:17]),
        " ".join(words[17:29]),
        "1 2 3 4 5 6 7 8",
        "Why not?",
        "",
        None,
    ]
    docs = documents(spark, contaminated + clean)
    assert values(
        flag_leaks(docs, benchmark), "doc_id", "contaminated", "leaked_items"
    ) == [
        (n, n < len(contaminated), int(n < len(contaminated)))
        for n in range(len(contaminated + clean))
    ]
    decontaminated = drop_leaks(docs, benchmark)
    assert decontaminated.columns == docs.columns and set(
        values(decontaminated, "text")
    ) == set(clean)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, benchmark):
    docs = table(
        spark,
        "documents",
        [(None, SHORT_QUESTION), (1, f"{SHORT_QUESTION} {ORIGINAL_QUESTION}")] * 2,
    )
    flagged = flag_leaks(docs, benchmark)
    assert values(flagged, "doc_id", "leaked_items", "item_id") == (
        [(None, 1, 2)] * 2 + [(1, 2, 2)] * 2
    )
    assert drop_leaks(docs, table(spark, "benchmark", [])).count() == 4
    assert flag_leaks(documents(spark, []), benchmark).count() == 0


@pytest.mark.parametrize("copies", [1, 300])
def test_common_phrases_and_duplicate_items_do_not_cause_join_fanout(
    spark, monkeypatch, copies
):
    phrase = "which of the following is the most likely"
    items = [(n, f"{phrase} cause of fault f{n} in unit u{n} here") for n in range(100)]
    texts = [f"{phrase} reason for d{n}" for n in range(200)] + [items[7][1]]
    copy_ids = [7, *range(101, 100 + copies)]
    items += [(n, items[7][1]) for n in copy_ids]
    join_row_counts = []
    original_align = decontamination._consistent_alignments

    def count_and_align(shared_windows, width):
        join_row_counts.append(shared_windows.count())
        return original_align(shared_windows, width)

    monkeypatch.setattr(decontamination, "_consistent_alignments", count_and_align)
    tables = documents(spark, texts), table(spark, "benchmark", items)
    leaks = find_leaks(*tables)
    flagged = flag_leaks(*tables).filter("contaminated")
    assert values(leaks, "doc_id", "item_id", "coverage") == [
        (200, n, 1.0) for n in copy_ids
    ]
    assert values(flagged, "doc_id", "leaked_items", "item_id") == [
        (200, copies, copy_ids[-1])
    ]
    # The leaked text has 11 n-gram windows in each of the two views.
    assert join_row_counts == [22, 22]


def test_probing_rarest_ngrams_matches_probing_all_ngrams(spark, monkeypatch):
    rng = random.Random(3)
    phrases = [" ".join(f"p{n}w{k}" for k in range(2 + n)) for n in range(14)]

    def make_text(max_phrases):
        return " ".join(
            rng.choices(phrases, range(14, 0, -1), k=rng.randint(1, max_phrases))
        )

    items = table(
        spark, "benchmark", [(n % 70 or None, make_text(4)) for n in range(80)]
    )
    docs = table(
        spark, "documents", [(n % 140 or None, make_text(8)) for n in range(150)]
    )
    result = values(find_leaks(docs, items))
    mark_probes = decontamination._mark_probes
    monkeypatch.setattr(
        decontamination,
        "_mark_probes",
        lambda *args: mark_probes(*args).withColumn("probe", F.lit(True)),
    )
    assert result == values(find_leaks(docs, items)) and len(result) > 100


def test_sample_matches_brute_force_search(spark, sample_dir):
    def normalize_text(row):
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].casefold()), ""])

    items = list(map(normalize_text, read_sample_rows(sample_dir, "benchmark")))
    texts = {
        doc["doc_id"]: normalize_text(doc)
        for doc in read_sample_rows(sample_dir, "documents")
    }
    expected = sorted(
        (n, any(item in text for item in items)) for n, text in texts.items()
    )
    assert (
        values(benchmark_leaks(spark, sample_dir), "doc_id", "contaminated") == expected
    )
    assert sum(is_contaminated for _, is_contaminated in expected) > 10


def test_slot_heavy_ngrams_count_once_item_is_matched(spark, draw):
    # The questions and their variants are synthetic test data.
    conversion_template = "Convert {} miles to kilometers and {} pounds to kilograms"
    prefix = "find the median of these values"
    primes = "2 3 5 7 11 13 17 19 23 29 31 37 41 43"
    other_numbers = " ".join(map(str, range(50, 64)))
    items = [
        conversion_template.format(5, 3),
        f"{prefix} {primes}",
        f"{ORIGINAL_QUESTION} 1 2 3 4 4 4",
    ]
    variant = QUESTION_TEMPLATE.format("Ann", 9, "km", "Ida", "Ann", 8, "km", "Ann")
    contaminated = [
        conversion_template.format(8, 7),
        f"{prefix} {other_numbers}",
        f"{variant} 1 2 3 21 22 23",
    ]
    clean = [other_numbers, f"{prefix} {draw.text(20)} {other_numbers}"]
    docs = documents(spark, contaminated + clean)
    leaks = find_leaks(docs, table(spark, "benchmark", enumerate(items)))
    result = values(leaks, "doc_id", "item_id", "coverage", "changed_slots")
    assert [row[:2] for row in result] == [(0, 0), (1, 1), (2, 2)]
    assert result[:2] == [(0, 0, 1.0, 2), (1, 1, 1.0, 14)]
