"""Ingest landing files into Bronze exactly once, raw and unvalidated."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tierline.functions.json_text import with_json_members
from tierline.lakehouse import Lakehouse
from tierline.plans.feed import LINEAGE, Feed
from tierline.sources.landing import LandingZone
from tierline.sources.schemas import CORRUPT, SchemaStore, apply_schema, rescued_fields
from tierline.sources.tables import Batch, Table, TableSpec
from tierline.streaming.flow import run_flow, add_write_timestamp

LANDING_FLOW = "landing"

CUSTOMER_DROP_FOLDER = "customer_drop/"
CUSTOMER_DROP = TableSpec(
    "bronze_untrusted.customer_drop",
    "The lines that outside customers submitted, as delivered. Nothing downstream reads them.",
    {"customer": "string", "payload": "string", CORRUPT: "string", **LINEAGE},
)


def get_schema_store(lakehouse: Lakehouse, feed: Feed) -> SchemaStore:
    """Return the schema store that tracks the fields found in a feed's files."""
    return SchemaStore(
        lakehouse.spark, lakehouse.delivery(feed).schema, feed.declared_fields
    )


def run_landing_flow(
    landing_zone: LandingZone,
    folder: str,
    target: Table,
    write_batch: Callable[[DataFrame, Batch], None],
    files_per_batch: int | None = None,
) -> None:
    """Pass the lines of a folder's new files to ``write_batch`` exactly once, with lineage columns."""
    lines_df = landing_zone.stream_lines(folder, files_per_batch)
    run_flow(
        lines_df,
        target,
        LANDING_FLOW,
        lambda df, batch: write_batch(landing_zone.as_delivered(df), batch),
    )


def load_files(
    lakehouse: Lakehouse,
    feed: Feed,
    files_per_batch: int | None = None,
    after_batch: Callable[[Batch], None] | None = None,
) -> None:
    """Append the lines of a feed's new files to its Bronze table.

    New fields become columns and existing types are widened, unless the source's settings disable
    schema evolution. Each file is read once. ``files_per_batch`` overrides the setting of the same
    name, and ``after_batch`` is called after each batch is committed.
    """
    table = lakehouse.appended(feed.bronze)
    schema_store = get_schema_store(lakehouse, feed)
    delivery = lakehouse.delivery(feed)

    def write_batch(lines_df: DataFrame, batch: Batch) -> None:
        staged = table.prepare(
            add_write_timestamp(
                apply_schema(lines_df, feed.declared_fields), "_ingested_at"
            )
        )
        inferred_types = schema_store.extend(
            rescued_fields(staged.rows) if delivery.adds_columns else []
        )
        table.commit(staged, batch, inferred=inferred_types)
        if after_batch:
            after_batch(batch)

    max_files = files_per_batch or delivery.files_per_batch
    run_landing_flow(
        lakehouse.landing(feed), delivery.folder, table, write_batch, max_files
    )


def load_customer_drop(lakehouse: Lakehouse) -> None:
    """Append the new files below ``customer_drop/<customer>/``, keeping customers apart.

    The folder alone says whose a line is, never its content. Objects stay whole JSON text, so one
    customer's fields cannot change another's columns. Each customer's rows are stored in folders of
    their own, which can be granted or removed separately.
    """
    table = lakehouse.appended(CUSTOMER_DROP)
    customer_expr = (
        f"nullif(regexp_extract(_source_file, '^{CUSTOMER_DROP_FOLDER}([^/]+)/'), '')"
    )

    def write_batch(lines_df: DataFrame, batch: Batch) -> None:
        payloads_df = with_json_members(lines_df, "line").selectExpr(
            f"{customer_expr} AS customer",
            "CASE WHEN _names IS NOT NULL THEN line END AS payload",
            f"CASE WHEN _names IS NULL THEN line END AS {CORRUPT}",
            "_source_file",
            "_source_file_modified_at",
        )
        table.append(
            add_write_timestamp(payloads_df, "_ingested_at"), batch, apart_by="customer"
        )

    run_landing_flow(lakehouse.landing(), CUSTOMER_DROP_FOLDER, table, write_batch)
