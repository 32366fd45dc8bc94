"""Parquet tables that support append, merge and overwrite with concurrent readers.

Plain Parquet has no atomic overwrite and no MERGE, so every write goes to a hidden staging folder
that is renamed on commit::

    <root>/<schema>/<table>/generation-0001/<commit>/part-*.parquet

Readers never see partial or failed writes, and a DataFrame stays pinned to the snapshot it was read
from. A commit can carry metadata (*notes*), such as job progress, which is published atomically
with its rows. Nothing is ever deleted. A full refresh starts a new *generation*, which also holds
the streaming checkpoints of the flows that write to it. Readers use the previous generation until
the new one is complete.
"""

import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tierline.functions.sql import (
    alias_expressions,
    get_column_types,
    typed_nulls,
    quoted,
    to_schema_ddl,
)
from tierline.operators.changes import apply_changes, symmetric_difference
from tierline.operators.surrogate_keys import assign_keys
from tierline.operators.touched import TouchedKeys
from tierline.session import COMPRESSION, ScratchSpace
from tierline.sources.files import FileSystem
from tierline.sources.schemas import with_inferred_columns

logger = logging.getLogger(__name__)

# Tombstone flag: marks the rows of a merge source whose key should be deleted.
DELETED = "_deleted"

# By default Spark ignores files a week older than the newest one, which would drop late arrivals.
MAX_FILE_AGE = "3650000d"

# Small pages and Parquet Bloom filters let selective key lookups skip nearly all rows.
DATA_SKIPPING_OPTIONS = {
    "parquet.page.row.count.limit": 2000,
    "parquet.bloom.filter.adaptive.enabled": True,
}


@dataclass(frozen=True)
class TableSpec:
    """A table's qualified name, comment and columns (name to SQL type).

    ``keys`` is the non-null primary key of a keyed table. With ``numbered``, the key is a single
    column, and rows that lack it get a previously unused surrogate key. Rows are sorted by
    ``cluster_by``, then by the keys. An ``evolving`` table also accepts undeclared columns.
    """

    name: str
    comment: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    numbered: bool = False
    evolving: bool = False

    @property
    def order(self) -> list[str]:
        """The sort columns: ``cluster_by`` followed by the keys."""
        return list(dict.fromkeys([*self.cluster_by, *self.keys]))


class Batch(NamedTuple):
    """Identifies a flow's micro-batch. Tables commit each batch once, so retries are idempotent."""

    flow: str
    number: int


class StagedWrite(NamedTuple):
    """Rows that have been written to a staging folder but not yet committed."""

    folder: str
    rows: DataFrame


class ChangeSet(NamedTuple):
    """The rows that differ between two versions. An update appears in both ``before`` and ``after``."""

    before: DataFrame
    after: DataFrame


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that reads every file under a folder once, regardless of file age."""
    return spark.readStream.options(maxFileAge=MAX_FILE_AGE, recursiveFileLookup=True)


class Table(ABC):
    """Base class that manages a table's storage layout. Each flow must have one writer at a time.

    ``on_change`` is called whenever the state visible to readers changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        fs: FileSystem,
        root: str,
        spec: TableSpec,
        on_change: Callable[["Table"], None],
    ):
        self.spark = spark
        self.spec = spec
        self._files = fs
        self._on_change = on_change
        self._home = f"{root}/{spec.name.replace('.', '/')}"
        self._generations = fs.names(self._home) or ["generation-0001"]

    @property
    def folder(self) -> str:
        """The folder of the latest generation."""
        return f"{self._home}/{self._generations[-1]}"

    def checkpoint_folder(self, flow: str) -> str:
        """Return the checkpoint location of a flow that writes to this table."""
        return f"{self.folder}/_checkpoints/{flow}"

    def commits(self, flow: str | None = None) -> list[str]:
        """List the commits in the latest generation, optionally filtered by flow."""
        names = self._files.names(self.folder)
        return [name for name in names if flow in (None, name.rpartition("-")[0])]

    def start_over(self) -> None:
        """Begin a full refresh by starting a new generation with no rows or checkpoints."""
        if self._files.exists(self.folder):
            self._generations.append(
                f"generation-{_parse_numeric_suffix(self._generations[-1]) + 1:04d}"
            )
            self._files.make_folder(self.folder)

    def stored_columns(self) -> dict[str, str]:
        """Return the names and types of the columns in the table's data files."""
        return dict(self.spec.columns)

    def shown_columns(self) -> list[str]:
        """Return the SQL select expressions that project the stored columns for readers."""
        return ["*"]

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table was never written."""
        return self._scan(self.stored_columns(), self.paths()).selectExpr(
            *self.shown_columns()
        )

    @abstractmethod
    def paths(self) -> list[str]:
        """Return the Parquet files or folders of the current snapshot."""

    @abstractmethod
    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has already been committed."""

    @abstractmethod
    def obsolete_folders(self) -> list[str]:
        """List the folders that new reads no longer use and that a retention job may delete."""

    def _conform(self, df: DataFrame, *helper_columns: str) -> DataFrame:
        """Cast columns to their declared types, raising on missing or unexpected columns."""
        declared, actual = self.spec.columns, df.columns
        extra = [name for name in actual if name not in declared]
        unexpected = (
            []
            if self.spec.evolving
            else [name for name in extra if name not in helper_columns]
        )
        missing = [name for name in declared if name not in actual]
        if unexpected or missing:
            raise ValueError(
                f"{self.spec.name}: missing {missing}, unexpected {unexpected}"
            )
        casts = {
            name: f"CAST({quoted(name)} AS {dtype})" for name, dtype in declared.items()
        }
        return df.selectExpr(*alias_expressions(casts), *map(quoted, extra))

    def _draft(self, df: DataFrame | None, partition_by: str | None = None) -> str:
        staging_folder = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        if df is not None:
            bloom_options = {
                f"parquet.bloom.filter.enabled#{name}": True
                for name in self.spec.order[:1]
            }
            writer = df.write.options(**DATA_SKIPPING_OPTIONS, **bloom_options)
            writer.parquet(
                staging_folder, partitionBy=partition_by, compression=COMPRESSION
            )
        return staging_folder

    def _reveal(
        self, staging_folder: str, commit_folder: str, metadata: Mapping[str, Any]
    ) -> None:
        self._files.create(
            f"{staging_folder}/_notes.json", json.dumps(metadata, indent=1).encode()
        )
        self._files.move(staging_folder, commit_folder)
        logger.info(
            "%s: committed %s", self.spec.name, commit_folder.rpartition("/")[2]
        )
        self._on_change(self)

    def _notes(self, commit_folder: str) -> dict[str, Any]:
        return self._files.read_json(f"{commit_folder}/_notes.json")

    def _scan(self, columns: Mapping[str, str], paths: Sequence[str]) -> DataFrame:
        if not paths:
            return (
                self.spark.range(0)
                .selectExpr(*alias_expressions(typed_nulls(columns)))
                .limit(0)
            )
        reader = self.spark.read.schema(to_schema_ddl(columns))
        return reader.parquet(*paths, recursiveFileLookup=True)


class AppendTable(Table):
    """An append-only table that supports concurrent flows and can be used as a streaming source.

    ``adopted`` is an external Parquet file or folder of existing rows. It is read in place as part
    of the table and never modified.
    """

    def __init__(self, *args: Any, adopted: str | None = None):
        super().__init__(*args)
        self._adopted = adopted

    def holds(self, batch: Batch) -> bool:
        return self._files.exists(self._commit_folder(batch))

    def notes(self, flow: str) -> dict[str, Any]:
        """Return the metadata of a flow's latest commit."""
        commits = self.commits(flow)
        return self._notes(f"{self.folder}/{commits[-1]}") if commits else {}

    def next_batch(self, flow: str) -> Batch:
        """Return the next batch of a flow that does not get its batch IDs from a streaming query."""
        commits = self.commits(flow)
        return Batch(flow, _parse_numeric_suffix(commits[-1]) + 1 if commits else 0)

    def append(
        self,
        df: DataFrame,
        batch: Batch,
        *,
        apart_by: str | None = None,
        **metadata: Any,
    ) -> None:
        """Append a batch idempotently, optionally partitioned by the ``apart_by`` column."""
        if not self.holds(batch):
            self.commit(self.prepare(df, apart_by), batch, **metadata)

    def prepare(self, df: DataFrame, apart_by: str | None = None) -> StagedWrite:
        """Stage rows, which stay invisible to readers until the returned write is committed."""
        df = self._conform(df)
        if self.spec.order:
            df = df.sortWithinPartitions(*self.spec.order)
        if apart_by:
            staging_folder = self._draft(
                df.selectExpr("*", f"{quoted(apart_by)} AS rows_of"), "rows_of"
            )
        else:
            staging_folder = self._draft(df)
        return StagedWrite(
            staging_folder, self._scan(get_column_types(df), [staging_folder])
        )

    def commit(self, staged: StagedWrite, batch: Batch, **metadata: Any) -> None:
        """Commit a staged write atomically.

        The ``inferred`` metadata entry gives the types of the rescued fields to expose as columns.
        """
        schema_metadata = (
            {"columns": get_column_types(staged.rows)} if self.spec.evolving else {}
        )
        self._reveal(
            staged.folder, self._commit_folder(batch), metadata | schema_metadata
        )

    def note(self, flow: str, **metadata: Any) -> None:
        """Write a metadata-only commit for a flow."""
        self._reveal(
            self._draft(None), self._commit_folder(self.next_batch(flow)), metadata
        )

    def is_whole(self) -> bool:
        """Return False from the start of a full refresh until :meth:`declare_whole` is called."""
        return self._published() == self._generations[-1]

    def declare_whole(self) -> None:
        """Publish the latest generation. Call this once all its flows have caught up."""
        if not self.is_whole():
            self._files.create(f"{self.folder}/_whole")
            self._on_change(self)

    def read_commits(self, commits: Sequence[str]) -> DataFrame:
        """Read the declared columns from the given :meth:`commits`."""
        return self._scan(
            self.spec.columns, [f"{self.folder}/{name}" for name in commits]
        )

    def read_declared(self) -> DataFrame:
        """Read the declared columns of the current snapshot, skipping schema discovery."""
        return self._scan(self.spec.columns, self.paths())

    def stream(self, *, declared_only: bool = True) -> DataFrame:
        """Return a stream that emits each row once, with either the declared columns or all columns."""
        self._files.make_folder(self.folder)
        columns = self.spec.columns if declared_only else self.stored_columns()
        reader = file_stream(self.spark).schema(to_schema_ddl(columns))
        stream_df = reader.parquet(self.folder)
        if self._adopted:
            # The file source accepts a single file only if its path is a glob pattern.
            parent, slash, name = self._adopted.rstrip("/").rpartition("/")
            stream_df = stream_df.union(reader.parquet(f"{parent}{slash}{{{name}}}"))
        return (
            stream_df if declared_only else stream_df.selectExpr(*self.shown_columns())
        )

    def stored_columns(self) -> dict[str, str]:
        """Return the declared columns plus any extra columns in the external or appended data."""
        columns = dict(self.spec.columns)
        if self._adopted:
            external_dtypes = self.spark.read.parquet(
                self._adopted, recursiveFileLookup=True
            ).dtypes
            columns |= {
                name: dtype for name, dtype in external_dtypes if name not in columns
            }
        return columns | self._latest_of_all_flows("columns")

    def shown_columns(self) -> list[str]:
        inferred_types = self._latest_of_all_flows("inferred")
        return (
            with_inferred_columns(self.stored_columns(), inferred_types)
            if inferred_types
            else ["*"]
        )

    def paths(self) -> list[str]:
        folder = f"{self._home}/{self._published()}"
        managed_paths = [folder] if self._files.names(folder) else []
        return [*managed_paths, self._adopted] if self._adopted else managed_paths

    def obsolete_folders(self) -> list[str]:
        published = self._published()
        return [
            f"{self._home}/{name}" for name in self._generations if name < published
        ]

    def _published(self) -> str:
        first, *later = self._generations
        completed = (
            name for name in later if self._files.exists(f"{self._home}/{name}/_whole")
        )
        return max(completed, default=first)

    def _latest_of_all_flows(self, metadata_key: str) -> dict[str, str]:
        folder = f"{self._home}/{self._published()}"
        commits = self._files.names(folder) if self.spec.evolving else []
        latest_commits = {name.rpartition("-")[0]: name for name in commits}.values()
        schemas = (
            self._notes(f"{folder}/{name}").get(metadata_key, {})
            for name in latest_commits
        )
        return {name: dtype for schema in schemas for name, dtype in schema.items()}

    def _commit_folder(self, batch: Batch) -> str:
        return f"{self.folder}/{batch.flow}-{batch.number:010d}"


class KeyedTable(Table):
    """A table with one row per key, published as snapshot versions whose names sort chronologically.

    Each file holds one range of the sort key. Merges are copy-on-write: only files with changed rows
    are rewritten, and the version's metadata lists both new and unchanged files. A read is therefore
    a plain scan, and the cost of a merge scales with the ranges it touches.
    """

    def version(self) -> str | None:
        """Return the published version, which stays readable while a new generation is being built."""
        for generation in reversed(self._generations):
            if commits := self._files.names(f"{self._home}/{generation}"):
                return f"{generation}/{commits[-1]}"
        return None

    def notes(self) -> dict[str, Any]:
        """Return the metadata accumulated by the published version and its predecessors."""
        version = self.version()
        return self._notes(f"{self._home}/{version}") if version else {}

    def holds(self, batch: Batch) -> bool:
        return (
            bool(self.commits())
            and self.notes()["batches"].get(batch.flow, -1) >= batch.number
        )

    def paths(self) -> list[str]:
        return self._below_home(self._files_of(self.version()))

    def was_replaced_after(self, version: str | None) -> bool:
        """Return whether the table has been overwritten, not just merged into, since ``version``."""
        return self.notes().get("replaced_in", "") > (version or "")

    def rewritten_since(self, version: str | None) -> ChangeSet:
        """Return the rows of the files removed and added since ``version``.

        These include every change, plus unchanged rows that were rewritten and appear on both sides.
        """
        old_files = self._files_of(version)
        new_files = self._files_of(self.version())
        return ChangeSet(
            self._read_files(old_files - new_files),
            self._read_files(new_files - old_files),
        )

    def changes_since(
        self,
        version: str | None,
        columns: Iterable[str] = (),
        scratch: ScratchSpace | None = None,
    ) -> ChangeSet:
        """Return the row-level changes since ``version``, where None means the empty table.

        If ``columns`` is given, only those and the keys are compared and returned. If ``scratch`` is
        given, the diff is materialized there to avoid recomputing it each time either side is read.
        """
        diff_columns = [*self.spec.keys, *columns] if columns else self.spec.columns
        old_df, new_df = (
            df.select(*map(quoted, diff_columns))
            for df in self.rewritten_since(version)
        )
        diff_df = symmetric_difference(old_df, new_df, self.spec.keys)
        diff_df = scratch.store(diff_df) if scratch else diff_df
        return ChangeSet(
            *(diff_df.filter(side).drop("_after") for side in ("NOT _after", "_after"))
        )

    def replace(
        self, df: DataFrame, batch: Batch | None = None, **metadata: Any
    ) -> None:
        """Overwrite the table with ``df``."""
        if not (batch and self.holds(batch)):
            version = self._next_version(self._generations[-1])
            self._publish(
                version,
                self._conform(df),
                (),
                batch,
                metadata | {"replaced_in": version},
            )

    def merge(
        self,
        changes_df: DataFrame,
        batch: Batch | None = None,
        *,
        moved_from: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        """Upsert one row per key into the published version, deleting keys flagged ``_deleted``.

        Existing rows are located by the ``cluster_by`` values of the incoming rows. If those values
        may have changed, ``moved_from`` must provide the keys with their previous values. Nothing is
        written if there are no changes, no batch and no metadata.
        """
        if batch and self.holds(batch):
            return
        if DELETED not in changes_df.columns:
            changes_df = changes_df.selectExpr("*", f"false AS {DELETED}")
        if self.version() is None:
            self.replace(
                changes_df.filter(f"NOT {DELETED}").drop(DELETED), batch, **metadata
            )
            return

        sort_columns = self.spec.order
        with ScratchSpace() as scratch:
            changes_df = scratch.store(self._conform(changes_df, DELETED))
            sort_keys_df = changes_df.select(*sort_columns)
            if moved_from is not None:
                old_keys_df = moved_from.select(*sort_columns)
                stale_keys_df = old_keys_df.join(
                    changes_df, list(self.spec.keys), "semi"
                )
                deletes_df = stale_keys_df.selectExpr("*", f"true AS {DELETED}")
                changes_df = changes_df.unionByName(
                    deletes_df, allowMissingColumns=True
                )
                sort_keys_df = sort_keys_df.union(old_keys_df)
            self.rewrite(
                sort_keys_df,
                lambda df: apply_changes(df, changes_df, sort_columns, DELETED),
                batch,
                **metadata,
            )

    def rewrite(
        self,
        sort_keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
        **metadata: Any,
    ) -> None:
        """Rewrite the published files that contain any of the given sort keys using ``transform``.

        ``sort_keys_df`` holds values of the table's sort columns. If the output of ``transform`` is
        range-partitioned by those columns, it is written without an extra shuffle.
        """
        if batch and self.holds(batch):
            return
        current_version = self.version()
        touched_keys = TouchedKeys(sort_keys_df, self.spec.order)
        files = self._files_of(current_version)
        if touched_keys or batch or metadata:
            stale_files = self._files_with(touched_keys, files)
            updated_df = (
                self._conform(transform(self._read_files(stale_files)))
                if touched_keys
                else None
            )
            next_version = self._next_version(current_version.partition("/")[0])
            self._publish(
                next_version, updated_df, files - stale_files, batch, metadata
            )

    def compact(self) -> None:
        """Rewrite the table to compact the small files left by merges."""
        if self.commits():
            self._publish(
                self._next_version(self._generations[-1]), self.read(), (), None, {}
            )

    def obsolete_folders(self) -> list[str]:
        """List the folders that new reads no longer use and that a retention job may delete.

        The two versions before the published one are retained for jobs that compare snapshots.
        """
        versions = [
            f"{generation}/{name}"
            for generation in self._generations
            for name in self._files.names(f"{self._home}/{generation}")
        ]
        files = (file for version in versions[-3:] for file in self._files_of(version))
        retained = {*versions[-3:], *(file.rpartition("/")[0] for file in files)}
        live_generations = {name.partition("/")[0] for name in retained} | {
            self._generations[-1]
        }
        obsolete = [
            generation
            for generation in self._generations
            if generation not in live_generations
        ]
        obsolete += [
            v
            for v in versions
            if v not in retained and v.partition("/")[0] in live_generations
        ]
        return self._below_home(obsolete)

    def _publish(
        self,
        version: str,
        df: DataFrame | None,
        unchanged_files: Iterable[str],
        batch: Batch | None,
        metadata: Mapping[str, Any],
    ) -> None:
        manifest = {"greatest_key": 0, **self.notes(), **metadata}
        if _parse_numeric_suffix(version) == 1:
            manifest["batches"] = {}
        if batch:
            manifest["batches"][batch.flow] = batch.number

        if df is not None:
            df = df.orderBy(*self.spec.order)
            if self.spec.numbered:
                df = assign_keys(df, *self.spec.keys, above=manifest["greatest_key"])
        staging_folder = self._draft(df)
        new_files = self._files.names(staging_folder)
        if new_files and self.spec.numbered:
            staged_df = self._scan(self.spec.columns, [staging_folder])
            (max_key,) = staged_df.groupBy().max(*self.spec.keys).first()
            manifest["greatest_key"] = max(manifest["greatest_key"], max_key or 0)
        manifest["files"] = sorted(
            [*unchanged_files, *(f"{version}/{name}" for name in new_files)]
        )
        self._reveal(staging_folder, f"{self._home}/{version}", manifest)

    def _files_with(self, touched_keys: TouchedKeys, files: set[str]) -> set[str]:
        if not (touched_keys and files):
            return set()
        file_keys_df = self._read_files(files).select(
            *self.spec.order, "_metadata.file_name"
        )
        matched_files_df = (
            touched_keys.rows_of(file_keys_df).select("file_name").distinct()
        )
        file_names = {name for (name,) in matched_files_df.collect()}
        return {file for file in files if file.rpartition("/")[2] in file_names}

    def _next_version(self, generation: str) -> str:
        commits = self._files.names(f"{self._home}/{generation}")
        return f"{generation}/version-{_parse_numeric_suffix(commits[-1]) + 1 if commits else 1:010d}"

    def _files_of(self, version: str | None) -> set[str]:
        return (
            set(self._notes(f"{self._home}/{version}")["files"]) if version else set()
        )

    def _read_files(self, files: Iterable[str]) -> DataFrame:
        return self._scan(self.spec.columns, self._below_home(files))

    def _below_home(self, relative_paths: Iterable[str]) -> list[str]:
        return [f"{self._home}/{path}" for path in sorted(relative_paths)]


def _parse_numeric_suffix(name: str) -> int:
    return int(name.rpartition("-")[2])
