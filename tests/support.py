"""Test helpers for building inputs and comparing results."""

import io
import json
import math
import os
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.functions.sql import to_schema_ddl
from tierline.jobs.domains import FEEDS
from tierline.plans.purchasing import PURCHASE_ORDERS
from tierline.sources.files import FileSystem
from tierline.sources.tables import Batch

CRASH_MESSAGE = "crashed on purpose"
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
LANDING_FILES_SCHEMA = {
    "file_id": "bigint",
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "arrived_at": "timestamp_ntz",
}
LANDING_LINES_SCHEMA = {"line_id": "bigint", "file_id": "bigint", "line_text": "string"}
TABLE_SCHEMAS = {feed.name: feed.bronze.columns for feed in FEEDS} | {
    "landing_files": LANDING_FILES_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "customer_drop_files": LANDING_FILES_SCHEMA,
    "customer_drop_lines": LANDING_LINES_SCHEMA,
    "calling_codes": {"country": "string", "calling_code": "string"},
    "purchase_order_changes": {
        **PURCHASE_ORDERS.bronze.columns,
        "captured_at": "timestamp_ntz",
    },
}


def parse_datetime(text):
    """Parse an ISO 8601 string into a datetime."""
    return datetime.fromisoformat(text)


def rows_of(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting column expressions first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in rows_of(selected_df)), key=_row_sort_key
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def assert_same_rows(actual, expected):
    """Assert that two lists of row dictionaries match, ignoring order and float rounding."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert actual[0].keys() == expected[0].keys()
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=float_columns.__contains__)

    def sort_rows(rows):
        return sorted(
            ([row[name] for name in columns] for row in rows), key=_row_sort_key
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\nfound  {actual_row}\nwanted {expected_row}"


def create_arrow_table(name, rows):
    """Build an extract table in Arrow from dictionaries, filling missing columns with null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[name].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def write_extract(folder, tables):
    """Write a Parquet extract from rows keyed by table name. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_extract(folder):
    """Read every table in an extract as a list of dictionaries, keyed by table name."""
    return {
        name: pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


def run_duckdb_query(tables, sql):
    """Run a DuckDB query against the extract tables and return the rows as dictionaries."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in filter(sql.__contains__, tables):
            connection.register("given", create_arrow_table(name, tables[name]))
            connection.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def create_bronze_df(spark, feed, rows, modified_at="2025-01-01", ingested_at=None):
    """Create a feed's Bronze DataFrame, with lineage defaulting to a single source file."""
    lineage = {
        "_source_file": f"{feed.name}_{modified_at}.json",
        "_source_file_modified_at": parse_datetime(modified_at),
        "_ingested_at": parse_datetime(ingested_at or modified_at),
    }
    table = create_arrow_table(feed.name, [lineage | row for row in rows])
    return spark.createDataFrame(table, to_schema_ddl(feed.bronze.columns))


def append_to_bronze(lakehouse, feed, rows, modified_at="2025-01-01", ingested_at=None):
    """Append rows to a feed's Bronze table."""
    table = lakehouse.appended(feed.bronze)
    df = create_bronze_df(lakehouse.spark, feed, rows, modified_at, ingested_at)
    table.append(df, Batch("test", len(table.commits())))


def write_landing_file(lakehouse, feed, name, lines, modified_at="2025-01-01"):
    """Write dictionaries or raw lines to a file in a feed's landing folder and return its path."""
    delivery = lakehouse.delivery(feed)
    path = Path(delivery.landing, delivery.folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(line if type(line) is str else json.dumps(line) for line in lines)
    )
    os.utime(path, (0, parse_datetime(modified_at).replace(tzinfo=UTC).timestamp()))
    return path


@contextmanager
def crashes(lakehouse, crash_point):
    """Fail the first attempt at each commit, just "before" or just "after" it takes effect."""
    original_move = FileSystem.move
    attempted_targets = set()

    def flaky_move(file_system, source, target):
        is_first_attempt = (
            target.startswith(lakehouse.root) and target not in attempted_targets
        )
        attempted_targets.add(target)
        if crash_point == "after" or not is_first_attempt:
            original_move(file_system, source, target)
        if is_first_attempt:
            raise ConnectionError(CRASH_MESSAGE)

    with patch.object(FileSystem, "move", flaky_move):
        yield


def run_with_crash_retries(crash_point, job, lakehouse, *args):
    """Retry a job after each failure injected by :func:`crashes` and return the retry count."""
    with crashes(lakehouse, crash_point):
        for retries in range(20):
            try:
                job(lakehouse, *args)
                return retries
            except (ConnectionError, StreamingQueryException) as error:
                if CRASH_MESSAGE not in str(error):
                    raise
    raise AssertionError("the job makes no progress")


def get_query_plan(df, mode="simple"):
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_rows_read(spark, job):
    """Run a job and count the rows that its tasks read from files."""
    return _sum_stage_metric(spark, job, lambda stage: stage.inputRecords())


def count_rows_shuffled(spark, job):
    """Run a job and count the shuffle records that its tasks write."""
    return _sum_stage_metric(spark, job, lambda stage: stage.shuffleWriteRecords())


def _sum_stage_metric(spark, job, get_metric):
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    first_stage_id = context.dagScheduler().nextStageId()
    job()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .iterator()
    )
    total = 0
    while stages.hasNext() and (stage := stages.next()).stageId() >= first_stage_id:
        total += get_metric(stage)
    return total


def list_data_files(lakehouse):
    """List all Parquet files under the lakehouse root."""
    return sorted(Path(lakehouse.root).rglob("*.parquet"))


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _row_sort_key(values):
    def value_sort_key(value):
        if value is None:
            return (0, 0)
        return (2, 0) if value != value else (1, value)

    return [value_sort_key(value) for value in values]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
