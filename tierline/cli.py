"""Run a lakehouse job, or run a built-in query against an extract."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tierline.jobs import catalog, database, domains, drop_folders, facts, sales, upkeep
from tierline.lakehouse import Lakehouse
from tierline.queries.listing import all_queries
from tierline.session import build_session
from tierline.settings import Settings
from tierline.streaming import bronze, orders

DOMAINS = {domain.name: domain for domain in domains.DOMAINS}
SOURCES = sorted({feed.source for feed in domains.FEEDS})

# Jobs that take the lakehouse and a source or table name.
LOAD_JOBS = {
    "load": domains.load_source,
    "load-database-table": database.load_database_table,
}

# Jobs that take the lakehouse and any number of domains.
DOMAIN_JOBS = {
    "update": domains.update,
    "catch-up": domains.catch_up,
    "refresh": domains.refresh,
    "row-counts": upkeep.row_counts,
    "compact": upkeep.compact,
    "obsolete-folders": upkeep.obsolete_folders,
}

# Jobs that take only the lakehouse.
NO_ARGUMENT_JOBS = {
    "publish-views": catalog.publish_views,
    "load-customer-drop": bronze.load_customer_drop,
    "load-drop-folders": drop_folders.load_drop_folders,
    "describe-drop-folders": drop_folders.describe_drop_folders,
    "check-dimensions": upkeep.check_dimensions,
    "unmatched-ids": upkeep.list_unmatched_ids,
    "rebuild-dimensions": facts.rebuild_order_dimensions,
    "use-unknown-members": facts.use_unknown_members,
    "repair-order-fact": facts.repair_order_fact,
    "publish-order-changes": sales.merge_and_publish_changes,
    "replay-rejected-orders": sales.replay_rejected_orders,
    "update-purchase-orders": database.update_purchase_orders,
    "track-daily-revenue": sales.track_daily_revenue,
    "track-arrivals": orders.track_arrivals,
    "monitor-findings": orders.monitor_findings,
    "price-webshop-orders": orders.price_webshop_orders,
}

MAX_DISPLAY_ROWS = 50


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="tierline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    for name, job in (LOAD_JOBS | DOMAIN_JOBS | NO_ARGUMENT_JOBS).items():
        subparser = subparsers.add_parser(name, **_get_help_kwargs(job))
        if name in LOAD_JOBS:
            subparser.add_argument(
                "source", choices=SOURCES if name == "load" else None
            )
        elif name in DOMAIN_JOBS:
            subparser.add_argument("domains", nargs="+", choices=[*DOMAINS, "all"])
        subparser.add_argument("--root", required=True, help="folder of the lakehouse")
        subparser.add_argument(
            "--environment", default="dev", help="environment of the settings"
        )
        subparser.add_argument(
            "--settings", help="TOML file to use instead of the packaged settings"
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over an extract."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="query", required=True, metavar="name"
    )
    for name, query in all_queries().items():
        subparser = query_subparsers.add_parser(name, **_get_help_kwargs(query))
        subparser.add_argument("extract", help="folder with one Parquet table per feed")
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and display its result or write it to Parquet."""
    result = _dispatch_command(spark, args)
    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=80)
    elif result:
        print(*result, sep="\n")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in a Spark session configured by ``spark-submit``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tierline").setLevel(logging.INFO)
    run(build_session(), args)


def _dispatch_command(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | list[str] | None:
    if args.command == "query":
        return all_queries()[args.query](spark, args.extract)
    lakehouse = Lakehouse(
        spark, args.root, Settings.load(args.environment, args.settings)
    )
    if args.command in LOAD_JOBS:
        return LOAD_JOBS[args.command](lakehouse, args.source)
    if args.command in DOMAIN_JOBS:
        domain_names = DOMAINS if "all" in args.domains else dict.fromkeys(args.domains)
        return DOMAIN_JOBS[args.command](lakehouse, *map(DOMAINS.get, domain_names))
    return NO_ARGUMENT_JOBS[args.command](lakehouse)


def _get_help_kwargs(job: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(job).replace("``", "")
    return {
        "help": docstring.splitlines()[0].replace("%", "%%"),
        "description": docstring,
    }
