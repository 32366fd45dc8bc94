"""Compare sketch estimates with exact results and evaluate models on held-out rows."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.support import assert_same_rows, run_duckdb_query
from tierline.jobs.domains import FEEDS
from tierline.plans.sales import CHANNELS
from tierline.queries import customers, quality, sales
from tierline.queries.statements import load_statement


def is_count_within_tolerance(estimate, exact_count):
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_matches_sql_except(prediction_column, query, result, tables):
    actual = [
        {name: value for name, value in row.items() if name != prediction_column}
        for row in result
    ]
    assert_same_rows(actual, run_duckdb_query(tables, load_statement(query.__name__)))


@pytest.fixture
def orders(tables):
    return run_duckdb_query(tables, load_statement("silver_sales_orders"))


@pytest.mark.parametrize("query", [quality.approx_column_profile])
def test_column_profile(result, tables):
    columns = sorted((feed.name, name) for feed in FEEDS for name in feed.raw_columns)
    assert sorted((row["feed"], row["column_name"]) for row in result) == columns
    for row in result:
        values = [record[row["column_name"]] for record in tables[row["feed"]]]
        non_null_values = [value for value in values if value is not None]
        assert row["row_count"] == len(values)
        assert row["null_count"] == len(values) - len(non_null_values)
        assert row["blank_count"] == sum(
            not value.strip(" ") for value in non_null_values
        )
        assert row["max_length"] == max(map(len, non_null_values), default=None)
        assert is_count_within_tolerance(
            row["distinct_estimate"], len(set(non_null_values))
        )


@pytest.mark.parametrize("query", [quality.approx_hot_keys])
def test_hot_keys(result, tables):
    for feed in CHANNELS:
        for column in ("customer_id", "product_id"):
            counts = Counter(
                row[column] for row in tables[feed.name] if row[column] is not None
            )
            total = counts.total()
            hot_key_rows = [
                r
                for r in result
                if (r["feed"], r["column_name"]) == (feed.name, column)
            ]
            reported_keys = {row["key_value"] for row in hot_key_rows}
            assert len(reported_keys) == len(hot_key_rows)
            assert reported_keys >= {
                value for value, n in counts.items() if n >= 0.01 * total
            }
            assert reported_keys <= {
                value for value, n in counts.items() if n >= 0.005 * total
            }
            for row in hot_key_rows:
                assert row["filled_rows"] == total
                assert (
                    abs(row["row_estimate"] - counts[row["key_value"]]) <= 0.005 * total
                )


@pytest.mark.parametrize("query", [sales.approx_active_customers])
def test_active_customers(result, orders):
    customers_by_day = defaultdict(list)
    for order in orders:
        if None not in (order["customer_id"], order["order_date"]):
            customers_by_day[order["order_date"]].append(order["customer_id"])
    assert sorted(row["order_date"] for row in result) == sorted(customers_by_day)
    for row in result:
        day = row["order_date"]
        customers_30_days = {
            customer
            for days_ago in range(30)
            for customer in customers_by_day[day - timedelta(days_ago)]
        }
        assert row["order_count"] == len(customers_by_day[day])
        assert is_count_within_tolerance(
            row["daily_customers"], len(set(customers_by_day[day]))
        )
        assert is_count_within_tolerance(
            row["customers_30_days"], len(customers_30_days)
        )


@pytest.mark.parametrize("query", [sales.approx_amount_quantiles])
def test_amount_quantiles(result, orders):
    groups = defaultdict(list)
    for order in orders:
        if order["order_date"] and math.isfinite(order["amount"]):
            month = order["order_date"].replace(day=1)
            groups[order["order_source"], month].append(order["amount"])
    assert sorted(
        (row["order_source"], row["order_month"]) for row in result
    ) == sorted(groups)
    for row in result:
        amounts = np.array(groups[row["order_source"], row["order_month"]])
        assert row["order_count"] == len(amounts)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in amounts
            assert (amounts <= row[name]).mean() >= quantile - 0.005
            assert (amounts < row[name]).mean() <= quantile + 0.005


@pytest.mark.parametrize("query", [customers.customer_segments])
def test_segments_are_compact_and_ordered_by_revenue(query, result, tables, extract):
    assert_matches_sql_except("segment", query, result, tables)
    labels = np.array([row["segment"] for row in result])
    features = np.array(
        [[row["recency_days"], row["order_count"], row["revenue"]] for row in result]
    )
    segment_ids = sorted(set(labels))
    assert segment_ids == list(range(1, len(segment_ids) + 1))
    mean_revenues = [
        features[labels == segment_id, 2].mean() for segment_id in segment_ids
    ]
    assert mean_revenues == sorted(mean_revenues)
    if extract == "sample":
        scaled_features = (np.log1p(features) - np.log1p(features).mean(0)) / np.log1p(
            features
        ).std(0)
        centroids = np.array(
            [
                scaled_features[labels == segment_id].mean(0)
                for segment_id in segment_ids
            ]
        )
        nearest_labels = ((scaled_features[:, None] - centroids) ** 2).sum(2).argmin(
            1
        ) + 1
        assert len(segment_ids) == 5
        assert (nearest_labels == labels).mean() >= 0.97
        assert ((scaled_features - centroids[labels - 1]) ** 2).sum() <= 0.35 * (
            scaled_features**2
        ).sum()


@pytest.mark.parametrize("query", [customers.abc_class_imputation])
def test_imputation_beats_majority_class_baseline(query, result, tables, extract):
    assert_matches_sql_except("predicted_class", query, result, tables)
    assert {row["predicted_class"] for row in result} <= {"A", "B", "C"}
    if extract == "sample":
        train_counts = Counter(
            row["known_class"] for row in result if row["data_role"] == "train"
        )
        held_out = [row for row in result if row["data_role"] == "test"]
        baseline_accuracy = np.mean(
            [
                row["known_class"] == max(train_counts, key=train_counts.get)
                for row in held_out
            ]
        )
        model_accuracy = np.mean(
            [row["known_class"] == row["predicted_class"] for row in held_out]
        )
        assert len(held_out) >= 100
        assert model_accuracy >= baseline_accuracy + 0.1


@pytest.mark.parametrize("query", [sales.order_cancellation_risk])
def test_risk_meets_auc_and_calibration_thresholds_on_later_orders(
    query, result, tables, extract
):
    assert_matches_sql_except("risk", query, result, tables)
    assert all(0 <= row["risk"] <= 1 for row in result)
    if extract == "sample":
        positive_scores = np.array(
            [row["risk"] for row in result if row["cancelled"] is True]
        )
        negative_scores = np.array(
            [row["risk"] for row in result if row["cancelled"] is False]
        )
        labeled_scores = np.concatenate([positive_scores, negative_scores])
        assert len(labeled_scores) >= 2000
        assert (positive_scores[:, None] > negative_scores).mean() >= 0.65
        assert (
            abs(labeled_scores.mean() - len(positive_scores) / len(labeled_scores))
            <= 0.02
        )
