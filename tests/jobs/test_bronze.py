"""Tests for ingesting landing files into Bronze. Malformed lines are synthetic test data."""

import gzip
import re
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from tests.support import (
    parse_datetime,
    create_df,
    write_landing_file,
    run_with_crash_retries,
    session_settings,
    list_data_files,
    tuples,
)
from tierline.jobs.domains import load_source
from tierline.jobs.drop_folders import get_folder_table_spec, load_drop_folders
from tierline.lakehouse import Lakehouse
from tierline.plans.customers import ABC_CLASSES, CREDIT_SCORES
from tierline.plans.products import PRICES
from tierline.streaming.bronze import CUSTOMER_DROP, load_customer_drop, load_files


def read_bronze_prices(lakehouse, *columns):
    return tuples(lakehouse.appended(PRICES.bronze).read(), *columns)


def with_source_settings(lakehouse, **overrides):
    sources = {PRICES.source: lakehouse.settings.sources[PRICES.source] | overrides}
    return Lakehouse(
        lakehouse.spark, lakehouse.root, replace(lakehouse.settings, sources=sources)
    )


def test_rows_include_source_file_and_ingestion_timestamp(lakehouse):
    write_landing_file(
        lakehouse,
        PRICES,
        "a b+c.json",
        ['{"reference_price": 12.50}', " ", "{"],
        "2025-03-09",
    )
    started_at = datetime.now(UTC).replace(tzinfo=None)
    load_files(lakehouse, PRICES)
    lineage = (
        "internal_drop/prodman/product_pricing/a b+c.json",
        parse_datetime("2025-03-09"),
    )
    assert read_bronze_prices(
        lakehouse,
        "reference_price",
        "_corrupt_record",
        "_source_file",
        "_source_file_modified_at",
    ) == [(None, "{", *lineage), ("12.50", None, *lineage)]
    ((ingested_at,),) = set(read_bronze_prices(lakehouse, "_ingested_at"))
    assert started_at <= ingested_at <= datetime.now(UTC).replace(tzinfo=None)


def test_late_file_is_ingested_and_rerun_without_new_files_is_noop(lakehouse):
    write_landing_file(
        lakehouse, PRICES, "new.json", [{"product_id": "new"}], "2026-01-01"
    )
    load_files(lakehouse, PRICES)
    write_landing_file(
        lakehouse, PRICES, "held/up.json", [{"product_id": "old"}], "2020-01-01"
    )
    load_files(lakehouse, PRICES)
    files = list_data_files(lakehouse)
    load_files(lakehouse, PRICES)
    assert list_data_files(lakehouse) == files
    assert read_bronze_prices(lakehouse, "product_id") == [("new",), ("old",)]


def test_schema_evolution_adds_column_and_widens_type_losslessly(lakehouse):
    def ingest_and_read_tiers(name, value):
        write_landing_file(
            lakehouse, PRICES, name, [f'{{"product_id": "{name}", "tier": {value}}}']
        )
        load_files(lakehouse, PRICES)
        return [tier for _, tier in read_bronze_prices(lakehouse, "product_id", "tier")]

    write_landing_file(lakehouse, PRICES, "a", [{"product_id": "a", "tier": None}])
    load_files(lakehouse, PRICES)
    assert repr(ingest_and_read_tiers("b", "1")) == "[None, 1]"
    assert repr(ingest_and_read_tiers("c", "1.50")) == "[None, 1.0, 1.5]"
    assert ingest_and_read_tiers("d", '"gold"') == [None, "1", "1.50", "gold"]
    assert set(read_bronze_prices(lakehouse, "_rescued_data")) == {(None,)}


def test_rescue_mode_stores_new_fields_in_rescued_data(lakehouse):
    write_landing_file(lakehouse, PRICES, "a", [{"product_id": "a", "tier": 2}])
    load_files(with_source_settings(lakehouse, new_fields="rescue"), PRICES)
    assert "tier" not in lakehouse.appended(PRICES.bronze).read().columns
    assert read_bronze_prices(lakehouse, "_rescued_data['tier']") == [("2",)]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_files_are_ingested_exactly_once_despite_crash_at_every_commit(
    lakehouse, moment
):
    for name in "abc":
        write_landing_file(lakehouse, PRICES, name, [{"product_id": name, name: 1}] * 2)
    batched_lakehouse = with_source_settings(lakehouse, files_per_batch=1)
    assert run_with_crash_retries(moment, load_files, batched_lakehouse, PRICES) >= 3
    assert read_bronze_prices(lakehouse, "product_id", "coalesce(a, b, c)") == [
        (n, 1) for n in "aabbcc"
    ]


def test_source_loads_when_only_one_entity_has_files(lakehouse):
    file = write_landing_file(lakehouse, ABC_CLASSES, "packed.json.gz", [])
    file.write_bytes(gzip.compress(b'{"customer_id": "C1"}\r\n'))
    load_source(lakehouse, "finance")
    assert tuples(lakehouse.appended(ABC_CLASSES.bronze).read(), "customer_id") == [
        ("C1",)
    ]
    assert lakehouse.appended(CREDIT_SCORES.bronze).commits() == []


def test_submissions_are_partitioned_by_customer_folder_not_payload(lakehouse):
    for customer in ("north", "south"):
        folder = Path(lakehouse.root, "landing", "customer_drop", customer)
        folder.mkdir(parents=True)
        (folder / "upload.json").write_text('{"customer": "north"}\n')
    load_customer_drop(lakehouse)
    bronze_df = lakehouse.appended(CUSTOMER_DROP).read()
    assert tuples(
        bronze_df, "customer", "split_part(_metadata.file_path, '/', -2)"
    ) == [
        ("north", "rows_of=north"),
        ("south", "rows_of=south"),
    ]


def test_large_file_is_restored_as_part_files_but_ingested_as_one(
    large_spark, tmp_path
):
    lakehouse = Lakehouse(large_spark, str(tmp_path))
    folder = lakehouse.delivery(PRICES).folder
    path = folder + "huge.json"
    modified_at = parse_datetime("2025-01-01T00:00:00.5")
    files_schema = "file_id long, file_path string, modified_at timestamp_ntz"
    lines_df = large_spark.range(100).selectExpr(
        "1L AS file_id",
        "id AS line_id",
        "to_json(struct(id AS product_id)) AS line_text",
    )
    archived_files = [(1, path, modified_at), (2, folder + "empty", modified_at)]
    files_df = create_df(large_spark, files_schema, archived_files)
    with session_settings(
        large_spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lakehouse.landing().restore([folder], files_df, lines_df)
    write_landing_file(lakehouse, PRICES, "also empty", [])
    load_files(lakehouse, PRICES)

    part_files = sorted((tmp_path / "landing" / folder).rglob("part-*"))
    assert len(part_files) == 8
    assert re.findall(r"\d+", "".join(map(Path.read_text, part_files))) == list(
        map(str, range(100))
    )
    actual = tuples(lakehouse.landing().files_below(folder))
    assert actual == [(folder + name,) for name in ("also empty", "empty", "huge.json")]
    actual = read_bronze_prices(
        lakehouse, "int(product_id)", "_source_file", "_source_file_modified_at"
    )
    assert actual == [(product_id, path, modified_at) for product_id in range(100)]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_inferred_schema_widens_despite_crashes(lakehouse, moment):
    folder = Path(lakehouse.root, "landing/customer_drop/north")
    folder.mkdir(parents=True)
    lines = {
        "a": '{"items":[{"n":1}],"id":1.50}',
        "b": '{"items":[{"n":0.5}],"id":"x"}',
    }
    for name, line in lines.items():
        (folder / name).write_text(f"{line}\ncut off {name}")
        run_with_crash_retries(moment, load_drop_folders, lakehouse)

    bronze_df = lakehouse.appended(get_folder_table_spec("customer_drop/north/")).read()
    assert dict(bronze_df.dtypes)["items"] == "array<struct<n:double>>"
    assert tuples(
        bronze_df, "right(_source_file, 1)", "_corrupt_record", "id", "items.n"
    ) == [
        ("a", None, "1.50", [1.0]),
        ("a", "cut off a", None, None),
        ("b", None, "x", [0.5]),
        ("b", "cut off b", None, None),
    ]
