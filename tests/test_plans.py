"""Test physical query plans and partition skew for large tables."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    parse_datetime,
    get_query_plan,
    rows_of,
    session_settings,
    write_extract,
)
from tierline.operators.sizing import estimate_sort_tasks
from tierline.operators.skew import HOT_ROWS_SETTING, HotKeys
from tierline.plans.customers import (
    CREDIT_SCORES,
    CUSTOMER_LOG,
    SCORE_HISTORY,
    SCORE_LOG,
)
from tierline.queries import bronze, customers, inventory, quality, sales, silver
from tierline.queries.extract import Extract
from tierline.reports.quality import feed_lateness

ROW_COUNT = 90_000
MICROSECONDS_PER_MINUTE = 60_000_000

# Maximum number of shuffles allowed for each report when there are no hot keys.
SHUFFLES_BY_QUERY = {
    quality.orders_classified: 0,
    quality.rejected_orders_followup: 1,
    quality.feed_lateness: 2,
    quality.enrichment_leak_audit: 2,
    silver.latest_crm_per_customer: 1,
    silver.silver_customers_validated: 1,
    silver.customer_events_daily_replay: 1,
    customers.customer_address_history: 2,
    customers.customer_history_point_in_time: 1,
    customers.current_customers: 1,
    customers.dimension_change_reasons: 1,
    inventory.stockout_periods: 1,
    inventory.inventory_daily_levels: 4,
    sales.revenue_restatement: 2,
    sales.sales_rollup: 4,
    sales.category_monthly_revenue: 6,
    bronze.redelivered_files: 7,
}


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with automatic broadcast joins disabled and a 5,000-row hot key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(HOT_ROWS_SETTING, "5000")
    return session


@pytest.mark.parametrize("query", SHUFFLES_BY_QUERY)
def test_reports_limit_shuffles_and_avoid_unscalable_operators(
    session, data_dir, query
):
    plan = get_query_plan(query(session, str(data_dir / "sf0.001")))
    assert not re.findall("Cartesian|NestedLoop|SinglePartition|Broadcast|Python", plan)
    assert len(re.findall(r"\bExchange ", plan)) <= SHUFFLES_BY_QUERY[query]


@pytest.mark.alone
def test_large_dimension_shuffle_is_not_coalesced(session, data_dir, monkeypatch):
    monkeypatch.setattr("tierline.operators.sizing.STORED_BYTES_PER_TASK", 1)
    plan = get_query_plan(
        sales.category_monthly_revenue(session, str(data_dir / "sf0.001"))
    )
    assert re.search(
        r"hashpartitioning\(product_id#\d+, 16\), REPARTITION_BY_NUM", plan
    )


def test_scans_prune_columns_and_push_down_filters(session, data_dir):
    report_df = quality.rejected_orders_followup(session, str(data_dir / "sf0.001"))
    plan = get_query_plan(report_df, "formatted")
    for read_schema in re.findall(r"ReadSchema: struct<(.*)>", plan):
        assert re.findall(r"(\w+):", read_schema) == [
            "order_id",
            "quantity",
            "amount",
            "_source_file_modified_at",
        ]
    assert plan.count("PushedFilters: [IsNotNull(order_id)]") == 2


def test_order_classification_prunes_unused_columns(session, data_dir):
    plan = get_query_plan(
        quality.orders_classified(session, str(data_dir / "sf0.001")), "formatted"
    )
    assert "customer_id" not in "".join(re.findall("ReadSchema: .*", plan))


def test_deduplication_applies_partial_window_limit_before_shuffle(session, data_dir):
    plan = get_query_plan(
        silver.latest_crm_per_customer(session, str(data_dir / "sf0.001"))
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query", [sales.category_monthly_revenue, sales.price_realization]
)
def test_order_scan_stages_do_not_sort(session, data_dir, query):
    stages = get_query_plan(query(session, str(data_dir / "sf0.001"))).split(
        "Exchange "
    )
    post_scan_plans = [
        stage.split("FileScan")[0] for stage in stages if "parquet [order_id" in stage
    ]
    assert post_scan_plans and not any("Sort " in plan for plan in post_scan_plans)


def create_priced_sales_extract(folder, order_count):
    """Write an extract with ``order_count`` orders across 50 priced products."""
    lineage = dict.fromkeys(
        ["_source_file_modified_at", "_ingested_at"], parse_datetime("2025-01-01")
    )
    base_order = lineage | {
        "order_date": "2025-02-01",
        "quantity": "2",
        "status": "completed",
    }
    orders = [
        base_order
        | {"order_id": f"o{n}", "product_id": f"p{n % 50}", "amount": str(n + 1)}
        for n in range(order_count)
    ]
    prices = [
        lineage | {"product_id": f"p{n}", "reference_price": "4"} for n in range(50)
    ]
    return write_extract(
        folder, {"sap_orders": orders, "prodman_product_pricing": prices}
    )


@pytest.mark.alone
def test_sort_partitions_scale_with_order_count(session, tmp_path_factory, monkeypatch):
    small_dir, large_dir = (
        create_priced_sales_extract(tmp_path_factory.mktemp("sales"), n)
        for n in (2000, 8000)
    )
    expected = rows_of(sales.price_realization(session, large_dir))
    monkeypatch.setattr("tierline.operators.sizing.STORED_BYTES_PER_SORT", 1000)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)
    reports = [
        sales.price_realization(session, folder) for folder in (small_dir, large_dir)
    ]

    for key in ("order_id", "_salt"):
        repartition_pattern = rf"{key}#\w+, (\d+)\), REPARTITION_BY_NUM"
        small_count, large_count = (
            int(re.search(repartition_pattern, get_query_plan(df))[1]) for df in reports
        )
        assert (
            large_count
            > 3 * small_count
            > 3 * int(session.conf.get("spark.sql.shuffle.partitions"))
        )
    assert len(expected) == 50
    assert_same_rows(rows_of(reports[1]), expected)


def test_sort_task_estimate_is_capped_for_huge_inputs_and_none_for_small_or_unknown(
    session,
):
    huge_df = session.range(10**12)
    small_df = session.range(10**5)
    assert estimate_sort_tasks(huge_df) == 200
    with session_settings(session, {"spark.sql.shuffle.partitions": "5000"}):
        assert estimate_sort_tasks(huge_df) == 5000
    assert estimate_sort_tasks(small_df.join(small_df, "id")) is None
    assert estimate_sort_tasks(session.createDataFrame([(1,)], "id bigint")) is None


def test_enrichment_feeds_are_preaggregated_before_a_single_shuffle(session, data_dir):
    enrichment_dfs = Extract(session, str(data_dir / "sf0.001")).bronze(
        CUSTOMER_LOG.feeds
    )
    plan = get_query_plan(
        CUSTOMER_LOG.events_of(
            CREDIT_SCORES, enrichment_dfs.pop(CREDIT_SCORES), enrichment_dfs
        )
    )
    assert len(re.findall(r"\bExchange ", plan)) <= 3
    source_plan, enrichment_plan = re.split(r"Exchange .*\n.*partial_max", plan)
    assert (source_plan.count("FileScan"), enrichment_plan.count("FileScan")) == (1, 2)


def test_refold_computes_helper_columns_after_shuffle(session, data_dir):
    events_df = SCORE_LOG.accepted(
        Extract(session, str(data_dir / "sf0.001")).bronze(SCORE_LOG.feeds)
    )
    plan = get_query_plan(
        SCORE_HISTORY.refold(events_df, events_df.limit(0), HotKeys(SCORE_LOG.key))
    )
    after_shuffle, before_shuffle = plan.split("Exchange ")
    assert "xxhash64" in after_shuffle and "xxhash64" not in before_shuffle


def estimate_max_partition_rows(df):
    """Execute a DataFrame and estimate the row count of its largest shuffle partition."""

    def iter_max_partition_rows(node):
        if node.nodeName() == "ShuffleQueryStage":
            partition_bytes = list(node.mapStats().get().bytesByPartitionId())
            yield node.getRuntimeStatistics().rowCount().get() * max(
                partition_bytes
            ) / sum(partition_bytes)
        if node.nodeName().endswith("QueryStage"):
            yield from iter_max_partition_rows(node.plan())
        for index in range(node.children().size()):
            yield from iter_max_partition_rows(node.children().apply(index))

    df.toArrow()
    return max(
        iter_max_partition_rows(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def create_skewed_scores(session, interval_micros):
    """Create a single batch of credit scores in which one customer has a third of the rows."""
    offset = f"id * IF(id % 3 = 0, {interval_micros}, {MICROSECONDS_PER_MINUTE})"
    bronze_df = session.range(ROW_COUNT, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id DIV 6)) AS customer_id",
        "string(pmod(hash(id), 4)) AS credit_score",
        f"string(timestampadd(MICROSECOND, {offset}, TIMESTAMP_NTZ '2025-01-01')) AS updated_at",
        "TIMESTAMP_NTZ '2025-12-31' AS _ingested_at",
    )
    return {CREDIT_SCORES: bronze_df}


@pytest.mark.parametrize(
    "apart",
    [MICROSECONDS_PER_MINUTE, 1, 0],
    ids=["long history", "burst", "one instant"],
)
@pytest.mark.parametrize(
    "build",
    [
        pytest.param(SCORE_LOG.derive, id="log"),
        pytest.param(SCORE_LOG.replay_daily, id="replay"),
        pytest.param(
            lambda bronze_dfs: SCORE_LOG.point_in_time(bronze_dfs, ("credit_score",)),
            id="history",
        ),
        pytest.param(SCORE_HISTORY.derive, id="dimension"),
        pytest.param(feed_lateness, id="lateness"),
    ],
)
def test_hot_key_does_not_skew_partitions(session, build, apart):
    assert (
        estimate_max_partition_rows(build(create_skewed_scores(session, apart)))
        < ROW_COUNT / 10
    )


def test_partitions_are_skewed_without_hot_key_handling(session):
    with session_settings(session, {HOT_ROWS_SETTING: str(ROW_COUNT)}):
        assert (
            estimate_max_partition_rows(
                SCORE_HISTORY.derive(
                    create_skewed_scores(session, MICROSECONDS_PER_MINUTE)
                )
            )
            > ROW_COUNT / 4
        )
