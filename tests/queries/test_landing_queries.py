"""Compare queries over landing files with a line-by-line Python reference implementation."""

from collections import Counter, defaultdict

import pytest

from tests.plain_json import (
    JSON_TYPE_NAMES,
    build_bronze_row,
    parse_array_elements,
    folder_of,
    is_bigint,
    parse_object_fields,
    infer_narrowest_type,
    get_field_text,
    waiting_lines,
)
from tests.support import assert_same_rows, parse_datetime
from tierline.jobs.domains import FEEDS, get_source_feeds
from tierline.plans.sales import CHANNELS, ORDER_CHECKS
from tierline.queries import bronze


def extract_optional_fields(source, fields):
    values = defaultdict(
        type(None), {name: pair[0] for name, pair in (fields or {}).items()}
    )
    device = (
        parse_object_fields(fields["device"][1])
        if isinstance(values["device"], dict)
        else None
    )
    tags, pallets = values["tags"], values["pallets"]
    return {
        "sap": {"plant": values["plant"] if is_bigint(values["plant"]) else None},
        "webshop": {
            "coupon_code": get_field_text(fields, "coupon_code"),
            "gift_note": get_field_text(fields, "gift_note"),
            "device_kind": get_field_text(device, "kind"),
        },
        "crm": {
            "newsletter": (
                values["newsletter"] if type(values["newsletter"]) is bool else None
            )
        },
        "mdm": {
            "tags": (
                tags if type(tags) is list and set(map(type, tags)) <= {str} else None
            )
        },
        "prodman": {},
        "wms": {"pallets": float(pallets) if type(pallets) in (int, float) else None},
    }[source]


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (bronze.bronze_sap_orders, "sap"),
        (bronze.bronze_webshop_orders, "webshop"),
        (bronze.bronze_crm_customers, "crm"),
        (bronze.bronze_mdm_products, "mdm"),
        (bronze.bronze_prodman_pricing, "prodman"),
        (bronze.bronze_wms_inventory, "wms"),
    ],
)
def test_bronze_ingests_every_line_verbatim(result, tables, source):
    (feed,) = get_source_feeds(source)
    expected = [
        build_bronze_row(feed, line) | extract_optional_fields(source, line["fields"])
        for line in waiting_lines(tables, folder_of(feed))
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", [bronze.bronze_finance_feeds])
def test_each_finance_entity_has_its_own_table(result, tables):
    expected = [
        {"bronze_table": feed.name, "credit_score": None, "abc_class": None}
        | build_bronze_row(feed, line)
        for feed in get_source_feeds("finance")
        for line in waiting_lines(tables, folder_of(feed))
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", [bronze.bronze_customer_drop])
def test_customer_drop_derives_customer_from_folder_name(result, tables):
    expected = [
        {
            "customer": next(iter(line["file_path"].split("/")[1:-1]), None),
            "payload": None if line["fields"] is None else line["line_text"],
            "_corrupt_record": line["line_text"] if line["fields"] is None else None,
            "_source_file": line["file_path"],
            "_source_file_modified_at": line["modified_at"],
        }
        for line in waiting_lines(tables, "customer_drop/")
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", [bronze.ingest_restart_ledger])
def test_files_are_ingested_exactly_once_after_crash(result, tables):
    lines = waiting_lines(tables)
    row_counts = Counter(line["file_path"] for line in lines)
    corrupt_counts = Counter(
        line["file_path"] for line in lines if line["fields"] is None
    )
    expected = [
        {
            "file_path": file["file_path"],
            "run_no": 1 if file["arrived_at"] < parse_datetime("2026-01-16") else 2,
            "row_count": row_counts[file["file_path"]],
            "corrupt_count": corrupt_counts[file["file_path"]],
        }
        for file in tables["landing_files"]
        if file["file_path"].startswith(tuple(map(folder_of, FEEDS)))
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", [bronze.landing_schema_inference])
def test_schema_inference_picks_narrowest_types(result, tables):
    occurrences_by_field = defaultdict(list)
    for line in waiting_lines(tables):
        folder = line["file_path"][: line["file_path"].rfind("/") + 1]
        for name, (value, _) in (line["fields"] or {}).items():
            occurrences_by_field[folder, name].append((value, line["arrived_at"]))

    expected = [
        {
            "folder": folder,
            "field_name": name,
            "data_type": infer_narrowest_type(
                [value for value, _ in occurrences if value is not None]
            ),
            "filled_lines": sum(value is not None for value, _ in occurrences),
            "first_arrived_at": min(arrived_at for _, arrived_at in occurrences),
        }
        for (folder, name), occurrences in occurrences_by_field.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", [bronze.landing_rescued_fields])
def test_new_fields_and_type_mismatches_are_rescued(result, tables):
    def matches_schema(name, value):
        if name == "quantity":
            return is_bigint(value)
        expected_type = "number" if name == "amount" else "string"
        return (
            name in ORDER_CHECKS.types and JSON_TYPE_NAMES[type(value)] == expected_type
        )

    expected = [
        {
            "line_id": line["line_id"],
            "field_name": name,
            "file_path": line["file_path"],
            "reason": "type_mismatch" if name in ORDER_CHECKS.types else "new_field",
            "json_type": JSON_TYPE_NAMES[type(value)],
            "value_text": (
                None
                if type(value) in (list, dict)
                else get_field_text(line["fields"], name)
            ),
        }
        for line in waiting_lines(tables, tuple(map(folder_of, CHANNELS)))
        for name, (value, _) in (line["fields"] or {}).items()
        if value is not None and not matches_schema(name, value)
    ]
    assert_same_rows(result, expected)


def describe_fields(path, occurrences):
    """Yield profile rows for a JSON pointer and its descendants from (value, raw text) pairs."""
    non_null = [(value, text) for value, text in occurrences if value is not None]
    data_type = infer_narrowest_type([value for value, _ in non_null])
    children = defaultdict(list)
    texts = (value if type(value) is str else text for value, text in non_null)
    is_number = data_type in ("bigint", "double")
    yield {
        "field_path": path,
        "data_type": data_type,
        "value_count": len(non_null),
        "number_sum": sum(float(value) for value, _ in non_null) if is_number else None,
        "text_length": sum(map(len, texts)) if data_type == "string" else None,
    }
    for _, text in non_null if data_type in ("array", "struct") else []:
        entries = (
            parse_object_fields(text).items()
            if data_type == "struct"
            else (("*", e) for e in parse_array_elements(text))
        )
        for name, occurrence in entries:
            children[name.replace("~", "~0").replace("/", "~1")].append(occurrence)
    for segment, child_occurrences in children.items():
        yield from describe_fields(f"{path}/{segment}", child_occurrences)


@pytest.mark.parametrize("query", [bronze.bronze_schema_evolution])
def test_schema_evolution_widens_types_without_data_loss(result, tables):
    landing_tables = {
        f"landing_{suffix}": tables[f"customer_drop_{suffix}"]
        for suffix in ("files", "lines")
    }
    objects = defaultdict(list)
    for line in waiting_lines(landing_tables):
        folder = line["file_path"][: line["file_path"].rfind("/") + 1]
        for run_no in (
            (1, 2) if line["arrived_at"] < parse_datetime("2026-01-16") else (2,)
        ):
            objects[run_no, folder].append((line["fields"], line["line_text"]))
    expected = [
        {"run_no": run_no, "folder": folder} | row
        for (run_no, folder), occurrences in objects.items()
        for row in describe_fields("", occurrences)
        if row["field_path"]
    ]
    assert_same_rows(result, expected)
