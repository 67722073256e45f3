"""Tests for source readers and writers. All data is synthetic, and some is deliberately malformed."""

import uuid
from datetime import date, datetime
from decimal import Decimal
from io import BytesIO
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.sql.types import StructType

from tests.support import RUN_TS, settings, table, values_as_strings, values
from tillhouse.sources.flat_files import read_delimited, read_rejects, write_rejects
from tillhouse.sources.order_pages import parse_orders
from tillhouse.sources.order_service import OrderService, fetch_pages
from tillhouse.sources.price_files import (
    validate_price_lines,
    land_files,
    parse_prices,
    read_price_files,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    'say "hi"',
    '"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\\",
    "#a",
    "é😀",
]


def price_files(spark, *lines):
    content = "\r\n".join(["any header", *lines]).encode("cp1252")
    return table(spark, "supplier_files", {"file_bytes": content})


def test_read_delimited_uses_column_positions_and_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        'too,short\r\n"€5 ""Œ""",01234,1,2024-01-02\r\n'.encode("cp1252")
    )
    schema = StructType.fromDDL(
        "note string, zip string, active boolean, at timestamp_ntz"
    )
    df = read_delimited(spark, str(tmp_path), schema, "Windows-1252")
    assert values(df) == [('€5 "Œ"', "01234", True, datetime(2024, 1, 2))]


def test_reject_files_round_trip_edge_case_strings(spark, tmp_path):
    overrides = {"transaction_date": "2023-03-12 02:30:00.000001"}
    sales = table(
        spark,
        "pos_sales",
        *[{"customer_id": text, **overrides} for text in EDGE_CASE_TEXTS],
    )
    write_rejects(sales, str(tmp_path), RUN_TS.date())
    assert values(read_rejects(spark, str(tmp_path), RUN_TS.date(), sales.schema)) == [
        (RUN_TS.date(), *row) for row in values(sales)
    ]


def test_write_rejects_overwrites_only_the_given_date(spark, tmp_path):
    first = date(2024, 1, 1)
    second = date(2024, 1, 2)
    sales = table(spark, "pos_sales", {}, {})
    for day, df in ((first, sales), (second, sales), (second, sales.limit(1))):
        write_rejects(df, str(tmp_path), day)
    counts = [
        read_rejects(spark, str(tmp_path), d, sales.schema).count()
        for d in (first, second)
    ]
    assert counts == [2, 1]


def test_parse_prices_trims_unquotes_and_rounds_to_cents(spark):
    files = price_files(
        spark, '"V ""Œ"", Ltd", P1 ,-1.005,2024-02-29 08:30:00', "", "V,P,7,2024-01-02"
    )
    prices = parse_prices(files)
    assert values_as_strings(
        prices, "supplier_id", "product_id", "unit_cost", "effective_date"
    ) == [
        ("V", "P", "7.00", "2024-01-02"),
        ('V "Œ", Ltd', "P1", "-1.01", "2024-02-29"),
    ]


def test_invalid_price_lines_report_line_number_and_reason(spark):
    reason_by_line = {
        "V,P,1": "wrong_field_count",
        "V,P,1,2024-01-02,": "wrong_field_count",
        " ,P,1,2024-01-02": "bad_supplier_id",
        f"V,{'P' * 51},1,2024-01-02": "bad_product_id",
        "V,P,€1,2024-01-02": "bad_unit_cost",
        'V,P,"1,5",2024-01-02': "bad_unit_cost",
        f"V,P,{'9' * 16},2024-01-02": "bad_unit_cost",
        "V,P,1,2023-02-29": "bad_effective_date",
        "V,P,1,2024-01-02T08:30:00": "bad_effective_date",
    }
    lines = validate_price_lines(price_files(spark, *reason_by_line))
    expected = [
        (line_number, *entry)
        for line_number, entry in enumerate(reason_by_line.items(), 2)
    ]
    assert values(lines, "line_number", "line", "reason") == expected


def test_landed_files_preserve_bytes_and_are_filtered_by_name(spark, tmp_path):
    names = ["pricing_a b%20.csv", "Pricing_c.csv", "pricing_d.csv.tmp"]
    content = bytes(range(256))
    files = table(
        spark,
        "supplier_files",
        *[{"file_name": n, "file_bytes": content} for n in names],
    )
    landing_dir = tmp_path / "drop box"
    land_files(files, str(landing_dir))
    landed = {path.name: path.read_bytes() for path in landing_dir.iterdir()}
    assert landed == dict.fromkeys(names, content)
    assert values(read_price_files(spark, str(landing_dir)), "file_name") == names[:1]


def test_land_files_rejects_path_traversal(spark, tmp_path):
    files = table(
        spark, "supplier_files", {"file_name": "../escaped", "file_bytes": b"x"}
    )
    with pytest.raises(Exception, match="Not a file name"):
        land_files(files, str(tmp_path / "inbox"))
    assert not (tmp_path / "escaped").exists()


def test_empty_price_directory_returns_no_rows(spark, tmp_path):
    assert parse_prices(read_price_files(spark, str(tmp_path))).count() == 0


def test_page_payload_must_be_a_single_json_array(spark):
    corrupt = [
        None,
        "",
        "null",
        "{}",
        "[{}",
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{'a':1}]",
        "[NaN]",
    ]
    corrupt += ["[{1:2}]", '[{"a":01}]', '[{"a":1.}]', '[{"a":"b}]']
    pages = table(spark, "order_pages", *[{"payload": p} for p in (*corrupt, " [ ]\n")])
    orders, rejected = parse_orders(pages)
    assert orders.count() == 0
    assert set(values(rejected, "payload")) == set(corrupt)


def test_malformed_field_or_element_does_not_affect_others(spark):
    payload = r"""[7, {"order_id": "aé\"", "order_date": "soon", "total_amount": "1.005"},
        {"Order_Id": "b", "order_date": "2024-01-02T03:04:05",
         "total_amount": 1234567890123456.78}]"""
    orders = parse_orders(table(spark, "order_pages", {"payload": payload})).accepted
    assert values(
        orders, "order_position", "order_id", "order_date", "total_amount"
    ) == [
        (2, 'aé"', None, Decimal("1.01")),
        (3, None, datetime(2024, 1, 2, 3, 4, 5), Decimal("1234567890123456.78")),
    ]


def test_tolerates_duplicate_keys_and_nested_values_regardless_of_session_config(spark):
    payload = r"""[{"order_id": "A", "x": 1, "x": 2}, "{\"order_id\": \"not an order\"}",
        {"order_id": {"a": 1}, "customer_id": [1], "order_status": "{\"a\":1}"},
        {"order_id": "B", "order_id": 7.50, "customer_id": "a\\", "order_status": "t: 5\u00e9"}]"""
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        orders = parse_orders(
            table(spark, "order_pages", {"payload": payload})
        ).accepted
        assert values(
            orders, "order_position", "order_id", "customer_id", "order_status"
        ) == [
            (1, "A", None, None),
            (3, None, None, '{"a":1}'),
            (4, "7.50", "a\\", "t: 5é"),
        ]


def test_parses_string_with_many_escape_sequences(spark):
    payload = '[{"order_id": "' + r"a\"" * 100_000 + '"}]'
    orders = parse_orders(table(spark, "order_pages", {"payload": payload})).accepted
    assert values(orders, "length(order_id)") == [200_000]


class TestOrderService:
    @pytest.fixture
    def service(self, tmp_path):
        (tmp_path / "site").mkdir()
        (tmp_path / "site" / "one").write_text('[{"order_id": "é"}]', encoding="utf-8")
        # Dummy API key, not a real credential.
        return OrderService(
            (tmp_path / "site").as_uri(), "made-up-key", backoff_seconds=0
        )

    def requests(self, spark, service, *paths):
        rows = [
            (page_id, service.base_url + path) for page_id, path in enumerate(paths, 1)
        ]
        return spark.createDataFrame(rows, "page_id long, page_url string")

    @pytest.mark.parametrize(
        ("outcomes", "answer"),
        [
            ([None, 429, 200], (200, "body")),
            ([503, 503, 502], (502, "body")),
            ([404], (404, "body")),
            ([None, None, None], (None, None)),
        ],
    )
    def test_retries_only_transient_failures(
        self, monkeypatch, service, outcomes, answer
    ):
        remaining = list(outcomes)

        def fake_urlopen(request, timeout):
            assert request.unredirected_hdrs == {"X-api-key": "made-up-key"}
            status = remaining.pop(0)
            if status is None:
                raise TimeoutError
            if status != 200:
                raise HTTPError(
                    request.full_url, status, "refused", {}, BytesIO(b"body")
                )
            return addinfourl(BytesIO(b"body"), {}, request.full_url, status)

        monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
        assert service.client()(f"{service.base_url}/one") == answer
        assert not remaining

    @pytest.mark.parametrize("path", ["-other/one", "/%2e%2e/one"])
    def test_api_key_is_not_leaked_to_other_urls_or_repr(self, spark, service, path):
        with pytest.raises(Exception, match="not an address of the order service"):
            fetch_pages(self.requests(spark, service, path), service).collect()
        assert "made-up-key" not in repr(service)
