import pytest

from tests.llm.support import table
from tests.support import values
from tillhouse.llm.line_dedup import remove_boilerplate


def pages(spark, *rows):
    return table(
        spark, "documents", [(doc_id, text, "en", site) for doc_id, site, text in rows]
    )


def test_removes_only_lines_on_enough_distinct_sites(spark):
    docs = pages(
        spark,
        (1, "a", "cookies\n\nown\nhouse style\ncookies"),
        (2, "a", "house style\ntwo sites"),
        (3, "a", "house style\n"),
        (4, "b", "two sites\n\n cookies\r"),
        (5, "c", "cookies"),
        (6, None, "two sites\ncookies\n"),
        (7, "c", None),
        (8, "d", ""),
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert cleaned.columns == [*docs.columns, "removed_lines"]
    assert values(cleaned, "doc_id", "text", "removed_lines") == [
        (1, "\nown\nhouse style", 2),
        (2, "house style\ntwo sites", 0),
        (3, "house style\n", 0),
        (4, "two sites\n", 1),
        (5, "", 1),
        (6, "two sites\n", 1),
        (7, None, 0),
        (8, "", 0),
    ]


def test_keep_first_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, "a", "x\np"),
        (2, "a", "x"),
        *[(3, "b", "q\nx")] * 2,
        (3, "b", "x\nr"),
    ]
    cleaned = remove_boilerplate(pages(spark, *rows), min_sites=2, keep_first=True)
    assert values(cleaned, "doc_id", "text") == [
        (None, "p"),
        (2, "x"),
        *[(3, "q")] * 2,
        (3, "r"),
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [1, 30, *range(195, 206), 500]
    rows = [
        (site, f"site{site}", "\n".join(f"on {n}" for n in site_counts if site < n))
        for site in range(500)
    ]
    cleaned = remove_boilerplate(pages(spark, *rows), min_sites=200, sketch_bits=6)
    assert values(cleaned, "doc_id", "text") == [
        (site, "\n".join(f"on {n}" for n in site_counts if site < n < 200))
        for site in range(500)
    ]


def test_handles_many_lines_and_empty_input(spark):
    unique_lines = [f"line {n}" for n in range(50_000)]
    docs = pages(spark, (1, "a", "\nmenu\n".join(unique_lines)), (2, "b", "menu"))
    assert values(remove_boilerplate(docs, min_sites=2), "text") == [
        "",
        "\n".join(unique_lines),
    ]
    assert remove_boilerplate(pages(spark)).count() == 0


@pytest.mark.usefixtures("without_broadcasts")
def test_default_threshold_is_three_sites_for_long_lines_and_ten_for_short(spark, draw):
    # The passages and notices are synthetic test data.
    removed = {draw.text(60): 3, "All rights reserved.": 3, draw.text(5): 9, "Menu": 10}
    retained = {draw.text(60): 2, f"  {'é' * 19}\r": 9, "Yes.": 9}

    def make_page(site, site_counts):
        return "\n".join(
            line for line, num_sites in site_counts.items() if site < num_sites
        )

    sites = [*range(10), *[0] * 5]
    rows = [
        (n, f"site{site}", make_page(site, removed | retained))
        for n, site in enumerate(sites)
    ]
    assert values(remove_boilerplate(pages(spark, *rows)), "doc_id", "text") == [
        (n, make_page(site, retained)) for n, site in enumerate(sites)
    ]
