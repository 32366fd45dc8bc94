"""Load each external customer drop folder into its own typed Bronze table."""

import hashlib
import re
from functools import partial

from pyspark.sql import DataFrame

from tierline.functions.sql import literal, union_all, with_columns
from tierline.lakehouse import Lakehouse
from tierline.plans.feed import LINEAGE
from tierline.reports.files import folder_of
from tierline.session import ScratchSpace, run_concurrently
from tierline.sources.shapes import WRITTEN, Shape, json_types_by_folder
from tierline.sources.tables import Batch, TableSpec
from tierline.streaming.bronze import (
    CUSTOMER_DROP_FOLDER,
    LANDING_FLOW,
    run_landing_flow,
)
from tierline.streaming.flow import add_write_timestamp

DROP_LOADS = TableSpec(
    "bronze_untrusted.drop_loads",
    "How many lines each load took from each folder. Its notes keep the folders' schemas.",
    {"folder": "string", "line_count": "bigint", "_ingested_at": "timestamp_ntz"},
)


def get_folder_table_spec(folder: str) -> TableSpec:
    """Return a folder's table spec. A hash suffix prevents collisions between similar names."""
    words = re.findall(
        "[a-z0-9]+", folder.removeprefix(CUSTOMER_DROP_FOLDER).lower()[:60]
    )
    name = "_".join(["drop", *words, hashlib.sha256(folder.encode()).hexdigest()[:12]])
    comment = f"The lines submitted to {folder}, with a typed column per field."
    columns = {WRITTEN: "string", **LINEAGE}
    return TableSpec(f"bronze_untrusted.{name}", comment, columns, evolving=True)


def get_folder_schemas(lakehouse: Lakehouse) -> dict[str, Shape]:
    """Return the schema of every folder that has been loaded."""
    stored_schemas = (
        lakehouse.appended(DROP_LOADS).notes(LANDING_FLOW).get("shapes", {})
    )
    return {
        folder: Shape(field_types) for folder, field_types in stored_schemas.items()
    }


def load_drop_folders(lakehouse: Lakehouse) -> None:
    """Append the new files below ``customer_drop/`` to the typed tables of their folders.

    New fields, also nested ones, are simply added. When a type widens, that one table is typed
    again from the lines that it keeps, and readers see the old one until the new one is whole.
    """
    loads_table = lakehouse.appended(DROP_LOADS)

    def write_batch(lines: DataFrame, batch: Batch) -> None:
        schemas = get_folder_schemas(lakehouse)
        with_folder_df = with_columns(
            lines, {WRITTEN: "line", "folder": folder_of("_source_file")}
        )
        with ScratchSpace() as scratch:
            batch_df = scratch.store(
                add_write_timestamp(with_folder_df.drop("line"), "_ingested_at")
            )
            steps = []
            for folder, observed_types in json_types_by_folder(batch_df).items():
                known = schemas.get(folder, Shape({}))
                merged_schema = schemas[folder] = known.widened_by(observed_types)
                steps.append(
                    partial(
                        _append_folder_lines,
                        lakehouse,
                        folder,
                        batch_df,
                        known,
                        merged_schema,
                        batch,
                    )
                )
            run_concurrently(lakehouse.spark, steps)
            counts_df = batch_df.groupBy("folder", "_ingested_at").count()
            schema_metadata = {
                folder: schema.kinds for folder, schema in schemas.items()
            }
            loads_table.append(
                counts_df.withColumnRenamed("count", "line_count"),
                batch,
                shapes=schema_metadata,
            )

    run_landing_flow(
        lakehouse.landing(), CUSTOMER_DROP_FOLDER, loads_table, write_batch
    )


def describe_drop_folders(lakehouse: Lakehouse) -> DataFrame:
    """Profile each folder's stored fields, including nested ones, with type, count and sum."""
    schemas = get_folder_schemas(lakehouse) or {CUSTOMER_DROP_FOLDER: Shape({})}
    return union_all(
        schema.describe(
            lakehouse.appended(get_folder_table_spec(folder)).read()
        ).selectExpr(f"{literal(folder)} AS folder", "*")
        for folder, schema in schemas.items()
    )


def _append_folder_lines(
    lakehouse: Lakehouse,
    folder: str,
    lines: DataFrame,
    known: Shape,
    merged_schema: Shape,
    batch: Batch,
) -> None:
    table = lakehouse.appended(get_folder_table_spec(folder))
    if not table.holds(batch):
        folder_df = lines.filter(f"folder = {literal(folder)}").drop("folder")
        if not merged_schema.can_read(known):
            folder_df = folder_df.unionByName(table.read_declared())
            if table.is_whole():
                table.start_over()
        table.append(merged_schema.typed(folder_df), batch)
    table.declare_whole()
