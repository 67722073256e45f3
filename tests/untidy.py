"""Generate synthetic landing tables with dirty data that still conforms to their schemas.

Values are sampled from short lists to produce many ties, duplicates, nulls and boundary
timestamps. IDs are skewed: one hot key per entity accounts for about a third of the rows.
"""

import json
import random

from tests.support import write_landing_tables

EDGE_CASE_TIMESTAMPS = (
    "2022-12-31 23:59:59.999999",
    "2023-01-01 00:00",
    "2023-03-12 02:30",
    "2023-08-15 00:00",
    "2023-11-05 01:30",
    "2023-12-18 10:00",
    "2023-12-19 00:00",
    "2024-01-01 00:00",
    "2024-01-01 00:00:00.000001",
    "2024-01-08 02:00",
    "2024-01-14 00:00",
    "2024-01-14 02:00",
    "2024-01-15 02:00",
    "2024-12-31 23:59:59.5",
)
EXTRACT_TIMESTAMPS = (
    "2023-03-12 02:30",
    "2023-12-20 02:00",
    "2024-01-01 00:00",
    "2024-01-15 02:00",
)
DAYS = (
    "2022-12-31",
    "2023-12-30",
    "2024-01-02",
    "2024-01-13",
    "2024-01-14",
    "2024-01-15",
)


class _ValueSampler:
    def __init__(self, seed):
        self._random = random.Random(seed)

    def __call__(self, *options):
        return self._random.choice(options)

    def id(self, prefix, cardinality):
        is_hot_key = self._random.random() < 1 / 3
        return f"{prefix}{1 if is_hot_key else self._random.randrange(cardinality)}"

    def link(self, prefix, cardinality):
        return self(
            *[self.id(prefix, cardinality)] * 12,
            "",
            f"{prefix.lower()}1",
            f"{prefix}1 ",
        )


def _generate_person(sample):
    return {
        "email": sample(
            *["a@example.com"] * 6, " A@Example.com ", "b@example.com\n", "", None
        ),
        "phone": sample(
            *["555-010-0001"] * 8, "+1 (555) 010-0002", "010 0003", "n/a", " ", None
        ),
        "address": sample(
            *["1 Mill Street"] * 6, " 1  mill\troad ", "Broad", "Avenue", "", None
        ),
        "city": sample(*["Åby"] * 8, " new \t town", None),
        "zip_code": sample("01234", " 01234-5678", "", None),
        "country": sample("US", " ", None, "x" * 51),
        "loyalty_tier": sample("Plus", "Plus", "Summit", "", None),
        "loyalty_points": sample(-5, 0, 700, None),
        "segment": sample(*["Regular"] * 4, "Premier", None),
    }


def _generate_product(sample, *missing_values):
    return {
        "product_id": sample(*[sample.id("P", 9)] * 6, *missing_values),
        "category": sample("Toys", "Toys", "Décor", "", *missing_values),
        "brand": sample("Acme", "Acme", None),
        "unit_cost": sample("0.35", "12.00", None),
    }


def _generate_api_page(sample):
    def generate_order():
        fields = {
            "order_id": sample(*[sample.id("W", 40)] * 8, {"a": 1}, None),
            "customer_id": sample.link("C", 40),
            "order_date": sample(
                *["2023-03-12T02:30:00", "2024-01-05T10:00:00"] * 3, "2024-01-05"
            ),
            "ship_date": sample(
                "2024-01-05T10:00:00", "2024-01-04T09:00:01", "2023-02-30T00:00:00"
            ),
            "order_status": sample("shipped", " SHIPPED ", 'on "hold" ☃', None),
            "total_amount": sample(10.005, "7.10", 0, -1.005, "n/a", 12, {"net": 1}),
            "shipping_address": sample("1 Mill St", [1], "x" * 501, None),
            "ORDER_ID": "ignored",
        }
        return sample(*[fields] * 12, {}, 3, None, [fields], json.dumps(fields))

    valid_json = json.dumps([generate_order() for _ in range(sample(0, 3, 9))])
    return sample(
        *[valid_json] * 12,
        valid_json[:-1],
        valid_json + " x",
        valid_json + "]",
        "{}",
        "null",
        "<p>",
        "",
        None,
    )


def _generate_price_file(sample):
    def generate_line():
        fields = [
            sample("V1", "V1", " V2 ", '"V3 ""Œst"", Ltd"', "V" * 51),
            sample.link("P", 9),
            sample(
                "4.00",
                "4",
                " 4.005 ",
                "-1.005",
                '"5.50"',
                "0",
                '"5,50"',
                "€5",
                "1e2",
                "5.",
            ),
            sample(
                *DAYS, "2024-01-16", "2024-01-02 08:30:00", "2023-02-30", "2024-1-2"
            ),
        ]
        return ",".join(sample(*[fields] * 12, fields[:3], [*fields, ""], [""]))

    lines = [
        sample("supplier,cost", "", "V1,P1,9.99,2024-01-15"),
        *[generate_line() for _ in range(25)],
    ]
    return (sample("\n", "\r\n").join(lines) + sample("", "\n")).encode("cp1252")


def write_dirty_landing_tables(landing_dir, seed=0):
    sample = _ValueSampler(seed)
    sales = [
        {
            "transaction_id": sample.id("T", 400),
            "store_id": sample.link("S", 5),
            "product_id": sample.link("P", 9),
            "customer_id": sample(sample.link("C", 40), sample.link("C", 40), None),
            "transaction_date": sample(*EDGE_CASE_TIMESTAMPS),
            "quantity": sample(-1, 0, 1, 1, 2, 3, 7),
            "unit_price": sample(
                "-1.00", "0.00", "0.05", "10.05", "10.05", "20.00", "20.00"
            ),
            "discount": sample("-5.00", "0.00", "10.00", "33.33", "120.00", None),
            "total_amount": sample("9.03", "9.04", "9.05", "20.01", "-3.00"),
            "extract_date": sample(*EXTRACT_TIMESTAMPS),
            "source_system": sample("POS", "POS", "pos", "KIOSK"),
        }
        for _ in range(600)
    ]
    stock = [
        {
            "store_id": sample.link("S", 5),
            "product_id": sample.link("P", 9),
            "quantity_on_hand": sample(0, "0.9", "-3.7", 5, 30, 30, "2147483648", None),
            "quantity_on_order": sample(0, 0, 0, "2.5", "2147483647.9", None),
            "last_restock_date": sample(*EDGE_CASE_TIMESTAMPS, None),
            "reorder_point": sample(5, 5, "5.9", 0, None, "-2147483649"),
            "snapshot_date": sample(*DAYS),
            "extract_date": sample(*EXTRACT_TIMESTAMPS),
        }
        for _ in range(400)
    ]
    customers = [
        {
            "customer_id": sample.id("C", 40),
            "first_name": sample(*["Ann"] * 6, " ANN ", "Änne", "An😀", "", None),
            "last_name": sample(*["Lee"] * 8, "Le", 'O"Hara,\r\n', "x" * 101, None),
            **_generate_person(sample),
            "created_date": sample(*EDGE_CASE_TIMESTAMPS[:3]),
            "last_modified_date": sample(*EDGE_CASE_TIMESTAMPS),
            "is_active": sample(True, True, True, False),
        }
        for _ in range(150)
    ]
    changes = [
        {
            "change_version": version * 3,
            "customer_id": sample.id("C", 50),
            "change_type": sample("I", "U", "U", "D", "d"),
            "committed_at": EDGE_CASE_TIMESTAMPS[version // 6],
        }
        for version in range(80)
    ]
    return write_landing_tables(
        landing_dir,
        pos_sales=sales + sales[:60],
        stock_levels=stock + stock[:40],
        crm_customers=customers + customers[:30],
        crm_changes=changes + changes[::5],
        order_pages=[
            {"page_id": n, "payload": _generate_api_page(sample)} for n in range(60)
        ],
        supplier_files=[
            {
                "file_name": name,
                "modified_at": sample(*EDGE_CASE_TIMESTAMPS[:2]),
                "file_bytes": _generate_price_file(sample),
            }
            for n in range(4)
            for name in (
                f"pricing_{n}.csv",
                f"pricing_ {n}%20+.csv",
                f"Pricing_{n}.csv",
            )
        ]
        + [{"file_name": "pricing_.csv", "file_bytes": b""}],
        master_updates=[
            {
                "update_id": n,
                "received_at": sample(*EDGE_CASE_TIMESTAMPS),
                "product_row": sample(
                    _generate_product(sample, None),
                    _generate_product(sample, None),
                    None,
                ),
                "store_row": sample(
                    {"store_id": sample.id("S", 6), "city": sample("Port", "X", None)},
                    None,
                ),
            }
            for n in range(90)
        ],
        package_events=[
            {
                "event_id": n,
                "package_name": sample.id("step", 4),
                "start_time": sample(*EDGE_CASE_TIMESTAMPS),
                "status": sample(
                    "Running", "Running", "Success", "Success", "Failed", "running"
                ),
                "logged_at": sample(*EDGE_CASE_TIMESTAMPS),
                "rows_processed": sample(0, 5, 2**40, None),
                "error_message": sample("one\ntwo", None),
                "server_name": sample("a", "b", None),
            }
            for n in range(150)
        ],
        dim_store=[
            {
                "store_key": n,
                "store_id": f"S{n}",
                "region": sample("Coast", ""),
                "is_active": n != 2,
            }
            for n in range(4)
        ],
        dim_product=[
            {
                "product_key": n * 2,
                **_generate_product(sample),
                "is_current": sample(True, True, False),
            }
            for n in range(18)
        ],
        dim_customer=[
            {
                "customer_key": n,
                "customer_id": sample.id("C", 35),
                **sample(_generate_person(sample), {}),
                "start_date": sample(*EDGE_CASE_TIMESTAMPS),
                "end_date": sample(*EDGE_CASE_TIMESTAMPS, *[None] * 5),
                "is_current": sample(True, False, False),
            }
            for n in range(240)
        ],
        fact_sales=[
            {
                "sales_key": n * 5,
                "date_key": sample(
                    20230101, 20230704, 20230229, 20240114, 20240203, 19000101
                ),
                "store_key": sample(0, 1, 1, 2, 3, 99),
                "product_key": sample(*range(0, 40, 2)),
                "customer_key": sample(
                    -1, 999, sample(*range(240)), sample(*range(240))
                ),
                "transaction_id": sample.id("T", 150),
                "quantity": sample(1, 2),
                "discount_amount": sample("0.50", None),
                "net_revenue": sample("9.05", "-9.05", "0.00", "20.01"),
                "transaction_date": sample(*EDGE_CASE_TIMESTAMPS),
                "load_date": sample(*EDGE_CASE_TIMESTAMPS[2:8]),
            }
            for n in range(200)
        ],
    )
