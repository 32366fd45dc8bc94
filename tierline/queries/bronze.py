"""Queries that load and examine the waiting files of an extract."""

from collections.abc import Sequence
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tierline.functions.json_text import as_text, get_member_value, with_json_members
from tierline.functions.sql import literal, typed_nulls, union_all, with_columns
from tierline.functions.times import timestamp_literal
from tierline.jobs import landing
from tierline.jobs.domains import FEEDS, get_source_feeds, load_feeds, load_source
from tierline.jobs.drop_folders import describe_drop_folders, load_drop_folders
from tierline.lakehouse import Lakehouse
from tierline.plans.feed import Feed
from tierline.queries.extract import YEAR, Extract
from tierline.reports import files
from tierline.sources.schemas import CORRUPT, FIELD_TYPES
from tierline.sources.tables import Batch
from tierline.streaming.bronze import (
    CUSTOMER_DROP,
    CUSTOMER_DROP_FOLDER,
    load_customer_drop,
    load_files,
)

PROVENANCE = (CORRUPT, "_source_file", "_source_file_modified_at")

# Where files are loaded in two runs, the first finds these.
ARRIVED_EARLY = f"arrived_at < {timestamp_literal(date(YEAR + 1, 1, 16))}"


class DrillStop(Exception):
    """Ends a load on purpose, to rehearse its restart."""


def bronze_sap_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The waiting back-office order files, loaded into Bronze."""
    return _load_source(spark, folder, "sap").drop("bronze_table")


def bronze_webshop_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The waiting webshop order files, loaded into Bronze, with the kind of the nested device."""
    rows = _load_source(spark, folder, "webshop").drop("bronze_table")
    fields = [name for name in rows.columns if name not in ("device", *PROVENANCE)]
    kind = as_text(get_member_value(literal("kind")))
    return with_json_members(rows, "device").selectExpr(
        *fields, f"{kind} AS device_kind", *PROVENANCE
    )


def bronze_crm_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The waiting CRM customer files, loaded into Bronze."""
    return _load_source(spark, folder, "crm").drop("bronze_table")


def bronze_finance_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Finance's waiting credit score and value class files, loaded into their two Bronze tables."""
    return _load_source(spark, folder, "finance").select(
        "bronze_table",
        "customer_id",
        "credit_score",
        "abc_class",
        "updated_at",
        *PROVENANCE,
    )


def bronze_mdm_products(spark: SparkSession, folder: str) -> DataFrame:
    """The waiting product master files, loaded into Bronze."""
    return _load_source(spark, folder, "mdm").drop("bronze_table")


def bronze_prodman_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """The waiting price lists, loaded into Bronze with the times of their files."""
    return _load_source(spark, folder, "prodman").drop("bronze_table")


def bronze_wms_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The waiting stock exports, loaded into Bronze."""
    return _load_source(spark, folder, "wms").drop("bronze_table")


def bronze_customer_drop(spark: SparkSession, folder: str) -> DataFrame:
    """The files that outside customers submitted, loaded line by line under their owner."""
    extract = Extract(spark, folder)
    lakehouse = extract.lakehouse(loaded=())
    extract.restore_files(lakehouse, [CUSTOMER_DROP_FOLDER])
    load_customer_drop(lakehouse)
    return lakehouse.appended(CUSTOMER_DROP).read().drop("_ingested_at")


def bronze_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """The typed fields of each folder of outside customers, after each of two loads."""
    extract = Extract(spark, folder)
    lakehouse = extract.lakehouse(loaded=())
    reports = []
    for run_no, arrived in enumerate([ARRIVED_EARLY, f"NOT {ARRIVED_EARLY}"], 1):
        extract.restore_files(
            lakehouse, [CUSTOMER_DROP_FOLDER], arrived, "customer_drop"
        )
        load_drop_folders(lakehouse)
        reports.append(
            describe_drop_folders(lakehouse).selectExpr(f"{run_no} AS run_no", "*")
        )
    return union_all(reports)


def landing_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of each landing folder: their type, how often they are filled and since when."""
    extract = Extract(spark, folder)
    lakehouse = extract.lakehouse(loaded=())
    landing.infer_landing_schemas(lakehouse, extract.waiting_lines(), FEEDS)
    return lakehouse.keyed(landing.LANDING_SCHEMAS).read().drop("_updated_at")


def landing_rescued_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The values in the waiting order files that have a new name or not the agreed JSON type."""
    extract = Extract(spark, folder)
    lakehouse = extract.lakehouse(loaded=())
    landing.read_orders_strictly(lakehouse, extract.waiting_lines())
    stored = lakehouse.keyed(landing.STRICT_ORDERS).read()
    return files.rescued_values(stored, list(landing.STRICT_ORDER_SCHEMA))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The waiting files that repeat an earlier one, and so bring old values with a new time."""
    extract = Extract(spark, folder)
    return files.redelivered_files(
        extract.table("landing_files"), extract.table("landing_lines")
    )


def ingest_restart_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """A restart drill: the rows that Bronze holds per file after three runs and a crash.

    The first run finds the early files. The second finds the rest, late old ones among them, dies
    halfway and is started again. The third finds nothing.
    """
    extract = Extract(spark, folder)
    lakehouse = extract.lakehouse(loaded=())

    extract.restore_feeds(lakehouse, FEEDS, ARRIVED_EARLY)
    landing.record_discovered_files(lakehouse, FEEDS, run_no=1)
    load_feeds(lakehouse, FEEDS)

    extract.restore_feeds(lakehouse, FEEDS, f"NOT {ARRIVED_EARLY}")
    landing.record_discovered_files(lakehouse, FEEDS, run_no=2)
    _load_until_crash(lakehouse)
    load_feeds(lakehouse, FEEDS)

    landing.record_discovered_files(lakehouse, FEEDS, run_no=3)
    load_feeds(lakehouse, FEEDS)
    return landing.audit_loads(lakehouse, FEEDS)


def _load_until_crash(lakehouse: Lakehouse) -> None:
    """Stop at the worst moment: one file's rows are stored, but the stream has not noted it yet."""

    def stop(batch: Batch) -> None:
        raise DrillStop(batch)

    try:
        for feed in FEEDS:
            load_files(lakehouse, feed, files_per_batch=1, after_batch=stop)
    except StreamingQueryException as error:
        if DrillStop.__name__ not in str(error):
            raise


def _load_source(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Load a source's waiting files into empty tables and stack their known and optional fields."""
    extract = Extract(spark, folder)
    feeds = get_source_feeds(source)
    lakehouse = extract.lakehouse(loaded=())
    extract.restore_feeds(lakehouse, feeds)
    load_source(lakehouse, source)
    return _read_stored_fields(lakehouse, feeds)


def _read_stored_fields(lakehouse: Lakehouse, feeds: Sequence[Feed]) -> DataFrame:
    def fields(feed: Feed) -> DataFrame:
        rows = lakehouse.appended(feed.bronze).read()
        optional = {
            name: FIELD_TYPES[kind].stored_as for name, kind in feed.hints.items()
        }
        if CORRUPT not in rows.columns:
            rows = with_columns(rows, typed_nulls(optional | {CORRUPT: "string"}))
        return rows.selectExpr(
            f"{literal(feed.name)} AS bronze_table",
            *feed.raw_columns,
            *optional,
            *PROVENANCE,
        )

    return union_all(map(fields, feeds), pad=True)
