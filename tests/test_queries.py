"""Check that every query with a reference SQL statement returns exactly the same result.

On tables this small, Spark planning and scheduling dominate the run time, so each class submits
all its selected comparisons to a thread pool and the tests collect the results.
"""

import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql, settings
from tests.untidy import write_dirty_landing_tables
from tillhouse.cli import find_queries

QUERIES = find_queries()


def statement_of(name):
    module = f"{QUERIES[name].__module__}_sql"
    spec = importlib.util.find_spec(module)
    return spec and getattr(importlib.import_module(module), name.upper(), None)


def compare_selected(request, spark, data_dir):
    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, statement_of(name))

    selected = [item for item in request.session.items if item.cls is request.cls]
    names = [item.callspec.params["name"] for item in selected]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


parametrize_queries = pytest.mark.parametrize(
    "name", sorted(filter(statement_of, QUERIES))
)


@pytest.fixture(scope="class")
def on_samples(request, spark, data_root):
    yield from compare_selected(request, spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="class")
def on_untidy(request, spark, tmp_path_factory):
    with settings(spark, LARGE_DATA_CONF):
        yield from compare_selected(
            request,
            spark,
            write_dirty_landing_tables(tmp_path_factory.mktemp("untidy")),
        )


class TestOnSampleTables:
    @parametrize_queries
    def test_matches_sql(self, on_samples, name):
        on_samples[name].result()


class TestOnDirtyTablesWithHotKeys:
    @parametrize_queries
    def test_matches_sql(self, on_untidy, name):
        on_untidy[name].result()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert (
        set(re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE)) == QUERIES.keys()
    )
