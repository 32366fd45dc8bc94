"""Compare query results with their DuckDB reference SQL."""

import json

import pytest
from tests.support import assert_same_rows, parse_datetime, run_duckdb_query
from tierline.jobs.domains import CUSTOMERS, FEEDS, PRODUCTS, SALES
from tierline.queries import bronze, gold, quality
from tierline.queries.statements import load_statement

FINDINGS_QUERIES = [
    quality.findings_orders,
    quality.findings_customers,
    quality.findings_products,
    quality.findings_inventory,
]
SURROGATE_KEYS = ("customer_key", "product_key")


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


@pytest.fixture
def expected(query, tables):
    return run_duckdb_query(tables, load_statement(query.__name__))


@pytest.mark.parametrize("query", [gold.stable_surrogate_keys])
def test_surrogate_keys_are_stable_and_never_reused(result, expected):
    assert_same_rows(drop_columns(result, "first_key", "second_key"), expected)
    initial_keys = [row["first_key"] for row in result if row["present_in"] != "second"]
    new_keys = [row["second_key"] for row in result if row["present_in"] == "second"]
    assert len({*initial_keys, *new_keys}) == len(result)
    assert all(key > max(initial_keys, default=0) for key in new_keys)
    for row in result:
        if row["present_in"] == "both":
            assert row["second_key"] == row["first_key"] > 0
        else:
            assert None in (row["first_key"], row["second_key"])
