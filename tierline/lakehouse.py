"""Access to the tables and landing zones of a lakehouse deployment."""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from tierline.plans.feed import Feed
from tierline.settings import DeliveryConfig, Settings
from tierline.sources.files import FileSystem
from tierline.sources.landing import LandingZone
from tierline.sources.tables import AppendTable, KeyedTable, Table, TableSpec
from tierline.sources.views import create_or_replace_view


class Lakehouse:
    """Entry point for the data stored under ``root``, which must be accessible to all executors.

    ``adopted`` maps append-only table names to existing Parquet data that predates the lakehouse.
    That data is read as part of the table without being copied. The mapping defaults to the one in
    the settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings | None = None,
        adopted: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings or Settings.load()
        self._adopted = adopted or self.settings.defaults.get("adopted", {})
        self._files = FileSystem(spark, self.root)
        self._named = f"{self.root}/_named"

    def appended(self, spec: TableSpec) -> AppendTable:
        """Open an append-only table."""
        adopted = self._adopted.get(spec.name)
        return AppendTable(
            self.spark, self._files, self.root, spec, self._point, adopted=adopted
        )

    def keyed(self, spec: TableSpec) -> KeyedTable:
        """Open a table with one row per key."""
        return KeyedTable(self.spark, self._files, self.root, spec, self._point)

    def table(self, spec: TableSpec) -> AppendTable | KeyedTable:
        """Open a keyed table if the spec defines keys, otherwise an append-only table."""
        return self.keyed(spec) if spec.keys else self.appended(spec)

    def keep_names(self) -> None:
        """Enable catalog view registration for all subsequent table writes, by any job."""
        if not self._files.exists(self._named):
            self._files.create(self._named)

    def point_names(self, specs: Iterable[TableSpec]) -> None:
        """Refresh the tables' catalog views if registration is enabled, as every commit does."""
        if self._files.exists(self._named):
            for spec in specs:
                create_or_replace_view(self.table(spec), self.root)

    def delivery(self, feed: Feed) -> DeliveryConfig:
        """Return a feed's file location, schema location and load options."""
        return self.settings.delivery(self.root, feed.source, feed.entity)

    def landing(self, feed: Feed | None = None) -> LandingZone:
        """Return the feed's landing zone, or the environment's default if no feed is given."""
        root = self.delivery(feed).landing if feed else self.settings.landing(self.root)
        return LandingZone(self.spark, root)

    def _point(self, table: Table) -> None:
        self.point_names([table.spec])
