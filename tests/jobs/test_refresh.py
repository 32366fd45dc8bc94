"""End-to-end domain tests from landing files to Gold, via the Python API and the CLI."""

from dataclasses import replace

import pytest

from tests.support import write_landing_file, tuples, write_extract
from tierline import cli
from tierline.jobs.domains import OPERATIONS, PRODUCTS, SALES, catch_up, refresh, update
from tierline.jobs.upkeep import row_counts
from tierline.plans.inventory import STOCK_REPORTS, STOCK_SNAPSHOT


def write_stock_reports(lakehouse, day, quantity):
    base_report = {"sku": "lamp", "warehouse_id": "WH-1", "updated_at": day}
    reports = [
        base_report | {"quantity_on_hand": on_hand} for on_hand in (quantity, -1)
    ]
    write_landing_file(lakehouse, STOCK_REPORTS, f"{day}.json", reports)


def read_stock_snapshot(lakehouse):
    return tuples(lakehouse.keyed(STOCK_SNAPSHOT).read().drop("_updated_at"))


def with_failing_silver_flow(domain):
    def raise_connection_error(lakehouse, feed):
        raise ConnectionError(feed.name)

    return replace(domain, silver_flow=raise_connection_error)


def test_failed_refresh_keeps_gold_available_and_can_be_retried(lakehouse):
    write_stock_reports(lakehouse, "2025-01-01", 5)
    refresh(lakehouse, OPERATIONS)
    write_stock_reports(lakehouse, "2025-01-02", 3)
    with pytest.raises(ConnectionError):
        refresh(lakehouse, with_failing_silver_flow(OPERATIONS))
    assert read_stock_snapshot(lakehouse) == [("WH-1", 1, 5)]

    refresh(lakehouse, OPERATIONS)
    assert read_stock_snapshot(lakehouse) == [("WH-1", 1, 3)]
    assert dict(tuples(row_counts(lakehouse, OPERATIONS))) == {
        "bronze.wms_inventory": 4,
        "silver_data_quality.wms_inventory_findings": 2,
        "silver_operations.inventory": 1,
        "gold_operations.fact_inventory_snapshot": 1,
    }


def test_dimension_failure_blocks_order_fact_but_not_other_domains(lakehouse):
    with pytest.raises(ConnectionError):
        update(lakehouse, with_failing_silver_flow(PRODUCTS), OPERATIONS, SALES)
    assert lakehouse.keyed(SALES.gold_table).version() is None
    assert lakehouse.keyed(OPERATIONS.gold_table).version() is not None


def test_cli_writes_query_result(spark, tmp_path):
    extract = write_extract(tmp_path, {})
    output = str(tmp_path / "result")
    arguments = ["query", "dq_reconciliation", extract, "--output", output]
    cli.run(spark, cli.build_parser().parse_args(arguments))
    assert tuples(spark.read.parquet(output), "input_rows") == [(0,)] * 8


@pytest.mark.parametrize(
    "arguments", [[], ["query"], ["query", "approx_hot_keys"], ["refresh"]]
)
def test_cli_prints_help_at_every_command_level(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert capsys.readouterr().out.startswith("usage: tierline")
