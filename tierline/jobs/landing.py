"""Landing zone jobs for schema inference, type mismatch detection and load auditing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierline.functions.sql import format_in_list, starts_with_any, union_all
from tierline.lakehouse import Lakehouse
from tierline.operators.aggregate import summarize
from tierline.plans.feed import AUDIT_COLUMNS, Feed
from tierline.plans.sales import CHANNELS, ORDER_CHECKS
from tierline.reports.files import folder_of
from tierline.sources.schemas import (
    CORRUPT,
    FIELD_TYPES,
    RESCUED,
    apply_schema,
    infer_fields,
)
from tierline.sources.tables import Batch, TableSpec
from tierline.streaming.bronze import get_schema_store
from tierline.streaming.flow import add_write_timestamp

LANDING_SCHEMAS = TableSpec(
    "landing_audit.schemas",
    "The fields of each landing folder.",
    {
        "folder": "string",
        "field_name": "string",
        "data_type": "string",
        "filled_lines": "bigint",
        "first_arrived_at": "timestamp_ntz",
        **AUDIT_COLUMNS,
    },
    keys=("folder", "field_name"),
)

STRICT_ORDER_SCHEMA = dict.fromkeys(ORDER_CHECKS.types, "strict_string") | {
    "quantity": "bigint",
    "amount": "double",
}
STRICT_ORDERS = TableSpec(
    "landing_audit.strict_orders",
    "Order lines under the agreed JSON types, with the values that do not fit beside them.",
    {
        "line_id": "bigint",
        "file_path": "string",
        **{
            name: FIELD_TYPES[field_type].stored_as
            for name, field_type in STRICT_ORDER_SCHEMA.items()
        },
        RESCUED: "map<string,string>",
    },
    keys=("line_id",),
)

LOAD_LEDGER = TableSpec(
    "landing_audit.load_ledger",
    "The run that first found each landing file.",
    {"file_path": "string", "run_no": "int"},
)


def infer_landing_schemas(
    lakehouse: Lakehouse, lines_df: DataFrame, feeds: Sequence[Feed]
) -> None:
    """Infer and store each folder's schema, and extend the feeds' schemas for later loads.

    ``lines_df`` has the columns ``line``, ``file_path`` and ``arrived_at``.
    """
    table = lakehouse.keyed(LANDING_SCHEMAS)
    with_folder_df = lines_df.selectExpr(
        "line", f"{folder_of('file_path')} AS folder", "arrived_at"
    )
    table.replace(
        add_write_timestamp(
            infer_fields(with_folder_df, ["folder"], first_arrived_at="min(arrived_at)")
        )
    )

    feed_by_folder = {lakehouse.delivery(feed).folder: feed for feed in feeds}
    populated_fields_df = table.read().filter(
        f"folder IN {format_in_list(feed_by_folder)} AND filled_lines > 0"
    )
    fields = sorted(
        populated_fields_df.select("folder", "field_name", "data_type").collect()
    )
    for folder, feed in feed_by_folder.items():
        feed_fields = [
            (row.field_name, row.data_type) for row in fields if row.folder == folder
        ]
        get_schema_store(lakehouse, feed).extend(feed_fields)


def read_orders_strictly(lakehouse: Lakehouse, lines_df: DataFrame) -> None:
    """Parse and store order lines with the strict schema to expose source type mismatches.

    ``lines_df`` has the columns ``line``, ``line_id`` and ``file_path``.
    """
    folders = (lakehouse.delivery(feed).folder for feed in CHANNELS)
    orders_df = lines_df.filter(starts_with_any("file_path", folders))
    parsed_df = apply_schema(
        orders_df.select("line", "line_id", "file_path"), STRICT_ORDER_SCHEMA
    )
    lakehouse.keyed(STRICT_ORDERS).replace(
        parsed_df.filter(f"{CORRUPT} IS NULL").drop(CORRUPT)
    )


def record_discovered_files(
    lakehouse: Lakehouse, feeds: Sequence[Feed], run_no: int
) -> None:
    """Append newly discovered files to the ledger at the start of an ingestion run."""
    ledger = lakehouse.appended(LOAD_LEDGER)
    listing_dfs = (
        lakehouse.landing(feed).files_below(lakehouse.delivery(feed).folder)
        for feed in feeds
    )
    paths_df = union_all(listing_dfs).distinct()
    new_paths_df = paths_df.join(ledger.read(), "file_path", "left_anti")
    if not new_paths_df.isEmpty():
        ledger.append(
            new_paths_df.selectExpr("*", f"{run_no} AS run_no"), Batch("runs", run_no)
        )


def audit_loads(lakehouse: Lakehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Return the total and corrupt Bronze row counts for each file in the ledger."""

    def read_lineage(feed: Feed) -> DataFrame:
        bronze_df = lakehouse.appended(feed.bronze).read()
        is_corrupt = (
            f"{CORRUPT} IS NOT NULL" if CORRUPT in bronze_df.columns else "false"
        )
        return bronze_df.selectExpr(
            "_source_file AS file_path", f"{is_corrupt} AS corrupt"
        )

    lineage_df = union_all(map(read_lineage, feeds))
    counts_df = summarize(
        lineage_df, ["file_path"], stored="count(*)", corrupt="count_if(corrupt)"
    )
    return (
        lakehouse.appended(LOAD_LEDGER)
        .read()
        .join(counts_df, "file_path", "left")
        .selectExpr(
            "file_path",
            "run_no",
            "coalesce(stored, 0) AS row_count",
            "coalesce(corrupt, 0) AS corrupt_count",
        )
    )
