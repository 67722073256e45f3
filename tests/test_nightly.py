"""End-to-end tests of the nightly pipeline on a small retail dataset, via the API and the CLI."""

from datetime import datetime

import pytest

from tests.support import (
    NEXT_RUN_TS,
    RUN_TS,
    get_file_mtimes,
    write_landing_tables,
    values,
)
from tillhouse import tables
from tillhouse.cli import find_queries, main
from tillhouse.errors import DataError
from tillhouse.plans import summaries
from tillhouse.plans.bookmarks import Watermarks
from tillhouse.plans.bootstrap import LEGACY_TABLES
from tillhouse.plans.nightly import BATCH_NAME, Sources, run_nightly
from tillhouse.queries.common import create_seeded_warehouse
from tillhouse.sources.warehouse import Warehouse

FIRST_RUN_ROWS = {
    "pos_sales": [
        {"transaction_id": "T0"},
        {"transaction_id": "known"},
        {
            "transaction_id": "all new",
            "store_id": "S2",
            "product_id": "P2",
            "customer_id": "C2",
        },
        {"transaction_id": "void", "quantity": 0},
        {"transaction_id": "early", "store_id": "S3", "transaction_date": "2023-12-01"},
    ],
    "stock_levels": [
        {},
        {"snapshot_date": "2023-12-01", "extract_date": "2023-12-01 01:00"},
    ],
    "crm_customers": [{"loyalty_tier": "Summit"}, {"customer_id": "C2"}],
    "order_pages": [{"payload": '[{"order_id": "W1"}]'}, {"page_id": 2}],
    "supplier_files": [{"file_bytes": b"header\nV1,P1,11.50,2024-01-02"}],
    "master_updates": [
        {"store_row": {"store_id": "S2"}, "product_row": {"product_id": "P2"}}
    ],
    **{spec.name: [{}] for spec in LEGACY_TABLES},
}
LOADED_TABLES = (
    *LEGACY_TABLES,
    tables.STAGED_SALES,
    tables.WATERMARKS,
    summaries.DAY_BY_STORE,
    summaries.MONTH_BY_CATEGORY,
    summaries.MONTH_BY_SEGMENT,
)


def snapshot_warehouse(warehouse):
    rows_by_table = {spec.name: values(warehouse.read(spec)) for spec in LOADED_TABLES}
    return {
        **rows_by_table,
        "inventory": values(
            warehouse.read(tables.FACT_INVENTORY).drop("inventory_key")
        ),
    }


def read_batch_log(warehouse):
    log_df = warehouse.read(tables.EXECUTION_LOG).filter(
        f"package_name = '{BATCH_NAME}'"
    )
    return [
        entry[1:] for entry in values(log_df, "execution_id", "status", "error_message")
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_landing_tables(tmp_path_factory.mktemp("landing"), **FIRST_RUN_ROWS)


@pytest.fixture(scope="module")
def refreshed(spark, data_dir):
    root = create_seeded_warehouse(spark, data_dir, *LEGACY_TABLES).root
    return run_nightly(spark, Sources.landed(spark, data_dir), root, RUN_TS)


def test_facts_reference_dimension_rows_from_same_run(refreshed):
    facts_df = refreshed.read(tables.FACT_SALES)
    assert values(
        facts_df, "transaction_id", "store_key", "product_key", "customer_key"
    ) == [
        ("T0", 1, 10, 100),
        ("all new", 2, 11, 102),
        ("known", 1, 10, 101),
    ]
    assert values(refreshed.read(tables.FACT_INVENTORY), "days_of_supply") == [
        None,
        30 * 28 // 3,
    ]


def test_nightly_run_writes_full_audit_trail(refreshed):
    log_df = refreshed.read(tables.EXECUTION_LOG)
    assert set(values(log_df, "status", "end_time >= start_time")) == {
        ("Success", True)
    }
    assert dict(values(log_df, "package_name", "rows_processed"))["merge_sales"] == 2
    assert dict(
        values(refreshed.read(tables.EXTRACT_LOG), "source_table", "row_count")
    ) == {
        "pos_sales": 5,
        "stock_levels": 2,
        "crm_customers": 2,
        "order_pages": 1,
        "supplier_files": 1,
    }
    issues_df = refreshed.read(tables.ISSUE_LOG).filter("affected_rows > 0")
    assert values(issues_df, "issue_type") == [
        "not_positive",
        "total_mismatch",
        "unknown_store",
    ]
    error_files = get_file_mtimes(refreshed.error_folder("rows"), "*.csv")
    assert {path.parent.name.removeprefix("source_table=") for path in error_files} == {
        "fact_sales",
        "order_pages",
        "orders",
    }


def test_retry_after_failure_at_each_phase_matches_clean_run(
    spark, data_dir, refreshed
):
    warehouse = create_seeded_warehouse(spark, data_dir, *LEGACY_TABLES)
    phases = ("extract", "dimensions", "facts", "reports")

    def run_pipeline(fail_after=None):
        def inject_failure(phase):
            if phase == fail_after:
                raise DataError(phase)

        run_nightly(
            spark,
            Sources.landed(spark, data_dir),
            warehouse.root,
            RUN_TS,
            after_phase=inject_failure,
        )

    for phase in phases:
        with pytest.raises(DataError):
            run_pipeline(phase)
        assert Watermarks(warehouse).get("pos_sales") is None
    for _ in range(2):
        run_pipeline()
        assert snapshot_warehouse(warehouse) == snapshot_warehouse(refreshed)
    failures = [("Failed", f"DataError: {phase}") for phase in phases]
    assert read_batch_log(warehouse) == [
        *failures,
        ("Success", None),
        ("Success", None),
    ]


def test_cli_runs_two_consecutive_nightly_loads(spark, data_dir, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    main(["bootstrap", root, "--inherit-from", data_dir, "--run-time", str(RUN_TS)])
    main(["nightly", data_dir, root, "--run-time", str(RUN_TS)])

    next_extract = {"extract_date": NEXT_RUN_TS}
    new_rows = {
        "pos_sales": [
            {
                "transaction_id": "next",
                "transaction_date": "2024-01-15 09:00",
                **next_extract,
            },
            {
                "transaction_id": "late",
                "transaction_date": "2024-01-12 09:00",
                **next_extract,
            },
            {
                "transaction_id": "weeks late",
                "transaction_date": "2023-12-02",
                **next_extract,
            },
        ],
        "stock_levels": [
            {"snapshot_date": "2023-12-01", "quantity_on_hand": 4, **next_extract}
        ],
        "master_updates": [{"update_id": 2, "store_row": {"store_id": "S3"}}],
    }
    next_data_dir = write_landing_tables(
        tmp_path,
        **{
            name: rows + new_rows.get(name, []) for name, rows in FIRST_RUN_ROWS.items()
        },
    )
    main(["nightly", next_data_dir, root, "--run-time", str(NEXT_RUN_TS)])
    main(["compact", root])

    warehouse = Warehouse(spark, root)
    expected_ids = ["T0", "all new", "early", "known", "late", "next", "weeks late"]
    assert values(warehouse.read(tables.FACT_SALES), "transaction_id") == expected_ids
    assert warehouse.read(tables.STAGED_SALES).count() == 5 + 3
    assert values(warehouse.read(summaries.DAY_BY_STORE), "sum(facts)") == [
        len(expected_ids)
    ]
    assert values(warehouse.read(tables.FACT_INVENTORY), "quantity_on_hand") == [4, 30]
    assert values(warehouse.read(tables.DIM_CUSTOMER), "customer_key") == [
        -1,
        100,
        101,
        102,
    ]
    assert Watermarks(warehouse).get("pos_sales") == datetime(2024, 1, 15, 9)
    assert "advance_watermarks" in capsys.readouterr().out


def test_cli_maintenance_commands(spark, data_dir, tmp_path, capsys):
    root = str(tmp_path)
    main(["bootstrap", root, "--inherit-from", data_dir, "--watermark", "2024-01-01"])
    main(["rewind", root, "pos_sales", "--to", "2023-12-01"])
    assert Watermarks(Warehouse(spark, root)).get("pos_sales") == datetime(2023, 12, 1)
    main(["superseded", root])
    assert capsys.readouterr().out.split() == [f"{root}/audit/watermarks/v000001"]
    main(["statistics", root])
    assert "2023-06-01 10:00:00" in capsys.readouterr().out


def test_nightly_run_reads_csv_exports(spark, data_dir, tmp_path):
    # The customer record is synthetic.
    exports = {
        "pos_sales.csv": "T1,S1,P1,,2024-01-14 09:15:00,2,20.00,0,40.00",
        "stock_levels.csv": "S1,P1,7,0,2024-01-10,5,2024-01-15",
        "crm_customers.csv": "C2,Bo,Ek,,555-0102,,,,01234,US,Plus,5,,2022-03-04,2024-01-10,1",
        "supplier_files/pricing_a.csv": "V1,P1,11.50,2024-01-02",
    }
    (tmp_path / "supplier_files").mkdir()
    for name, line in exports.items():
        (tmp_path / name).write_text(f"a header\n{line}\n")

    source_names = ("pos_sales", "stock_levels", "crm_customers", "supplier_files")
    root = create_seeded_warehouse(
        spark, data_dir, tables.DIM_STORE, tables.DIM_PRODUCT
    ).root
    warehouse = run_nightly(
        spark, Sources.landed(spark, str(tmp_path), source_names), root, RUN_TS
    )
    assert values(warehouse.read(tables.FACT_SALES), "customer_key", "revenue") == [
        (-1, 40)
    ]
    assert values(warehouse.read(tables.FACT_INVENTORY), "days_of_supply") == [
        7 * 28 // 2
    ]
    assert values(warehouse.read(tables.DIM_CUSTOMER), "customer_key", "zip_code") == [
        (-1, None),
        (1, "01234"),
    ]
    assert values(warehouse.read(tables.STAGED_PRICES), "supplier_id") == ["V1"]


def test_cli_lists_and_runs_queries(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(find_queries())
    main(
        [
            "query",
            "sales_by_year_region_category",
            data_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert values(
        spark.read.parquet(str(tmp_path / "out")), "region", "transactions"
    ) == [("Coast", 2)]
