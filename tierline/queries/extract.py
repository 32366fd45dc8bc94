"""An extract: a folder of Parquet tables with the feeds' ingested rows and pending files."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.sql import to_schema_ddl
from tierline.functions.times import timestamp_literal
from tierline.jobs.domains import FEEDS
from tierline.lakehouse import Lakehouse
from tierline.operators.skew import lookup_join
from tierline.plans.dimension import Dimension
from tierline.plans.event_log import Bronze
from tierline.plans.feed import Feed
from tierline.plans.inventory import STOCK_REPORTS
from tierline.plans.purchasing import PURCHASE_ORDERS
from tierline.plans.sales import union_channels, latest_orders
from tierline.session import run_concurrently, scratch_folder
from tierline.sources.tables import Batch, StagedWrite

# The reporting year and the cutoff dates at which replays split it into runs.
YEAR = 2025
YEAR_START = date(YEAR, 1, 1)
YEAR_END = date(YEAR, 12, 31)
MIDYEAR = date(YEAR, 7, 1)
LAST_QUARTER = date(YEAR, 10, 1)

FILES = "file_id bigint, file_path string, modified_at timestamp_ntz, arrived_at timestamp_ntz"
LINES = "line_id bigint, file_id bigint, line_text string"
OTHER_TABLES = {
    "landing_files": FILES,
    "landing_lines": LINES,
    "customer_drop_files": FILES,
    "customer_drop_lines": LINES,
    "calling_codes": "country string, calling_code string",
    "purchase_order_changes": to_schema_ddl(
        {**PURCHASE_ORDERS.bronze.columns, "captured_at": "timestamp_ntz"}
    ),
}


class Extract:
    """``<folder>/<feed>.parquet`` holds each feed's Bronze rows; see also :data:`OTHER_TABLES`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read one of the non-feed tables in :data:`OTHER_TABLES`."""
        return self.spark.read.schema(OTHER_TABLES[name]).parquet(self._path(name))

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's Bronze rows."""
        reader = self.spark.read.schema(to_schema_ddl(feed.bronze.columns))
        return reader.parquet(self._path(feed.name))

    def bronze(self, feeds: Iterable[Feed] = FEEDS) -> Bronze:
        """Read the Bronze rows of several feeds, keyed by feed."""
        return {feed: self.raw(feed) for feed in feeds}

    def raw_orders(self) -> DataFrame:
        """Union the Bronze order rows of both channels."""
        return union_channels(self.raw)

    def orders(self) -> DataFrame:
        """Return the latest valid version of each order from both channels."""
        return latest_orders(self.raw_orders())

    def stock(self) -> DataFrame:
        """Return the latest stock level of each product in each warehouse."""
        return STOCK_REPORTS.latest_accepted(self.raw(STOCK_REPORTS))

    def versions(self, dimension: Dimension) -> DataFrame:
        """Derive the versions of a dimension, without surrogate keys."""
        return dimension.derive(self.bronze(dimension.log.feeds))

    def waiting_lines(self) -> DataFrame:
        """Return each pending ``line`` joined with its file metadata."""
        lines_df = self.table("landing_lines").withColumnRenamed("line_text", "line")
        return lookup_join(lines_df, self.table("landing_files"), "file_id", "inner")

    def lakehouse(self, loaded: Iterable[Feed] = FEEDS) -> Lakehouse:
        """Create a lakehouse that uses the extract's rows as Bronze for the ``loaded`` feeds."""
        bronze_paths = {feed.bronze.name: self._path(feed.name) for feed in loaded}
        return Lakehouse(self.spark, scratch_folder(self.spark), adopted=bronze_paths)

    def restore_files(
        self,
        lakehouse: Lakehouse,
        folders: Sequence[str],
        condition: str = "true",
        table_prefix: str = "landing",
    ) -> None:
        """Restore the pending files under ``folders`` to the lakehouse's landing zone."""
        files_df = self.table(f"{table_prefix}_files").filter(condition)
        lakehouse.landing().restore(
            folders, files_df, self.table(f"{table_prefix}_lines")
        )

    def restore_feeds(
        self, lakehouse: Lakehouse, feeds: Iterable[Feed], condition: str = "true"
    ) -> None:
        """Restore the feeds' pending files to the lakehouse's landing zone."""
        self.restore_files(
            lakehouse, [lakehouse.delivery(feed).folder for feed in feeds], condition
        )

    def replay(
        self, lakehouse: Lakehouse, feeds: Sequence[Feed], cutoffs: Sequence[date]
    ) -> Iterator[int]:
        """Replay Bronze ingestion in batches: one up to each cutoff, then one for the remainder.

        All batches are staged concurrently, invisible to readers. The returned iterator then
        commits one batch per step and yields the run number, starting at 1.
        """
        tables = {feed: lakehouse.appended(feed.bronze) for feed in feeds}
        periods = list(pairwise([None, *cutoffs, None]))

        def stage_batch(
            feed: Feed, start: date | None, end: date | None
        ) -> StagedWrite:
            df = self.raw(feed)
            if start:
                df = df.filter(f"_ingested_at >= {timestamp_literal(start)}")
            if end:
                df = df.filter(f"_ingested_at < {timestamp_literal(end)}")
            return tables[feed].prepare(df)

        tasks = [
            partial(stage_batch, feed, *period) for period in periods for feed in feeds
        ]
        staged_writes = iter(run_concurrently(self.spark, tasks))

        def commit_batch(run_no: int) -> int:
            for table in tables.values():
                table.commit(next(staged_writes), Batch("replay", run_no))
            return run_no

        return map(commit_batch, range(1, len(periods) + 1))

    def after_two_runs(
        self,
        job: Callable[[Lakehouse], None],
        feeds: Sequence[Feed],
        loaded: Iterable[Feed] = (),
    ) -> Lakehouse:
        """Replay ``feeds`` into a new lakehouse, running ``job`` at midyear and at the end."""
        lakehouse = self.lakehouse(loaded)
        for _ in self.replay(lakehouse, feeds, [MIDYEAR]):
            job(lakehouse)
        return lakehouse

    def _path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"
