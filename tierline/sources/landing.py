"""The landing zone: line-delimited files written by source systems, each ingested once."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.sql import literal, with_columns
from tierline.functions.times import to_utc
from tierline.operators.skew import lookup_join
from tierline.sources.files import FileSystem
from tierline.sources.tables import file_stream

# A file is restored as a folder of part files. A manifest maps each folder to its original file.
RESTORED_FOLDER = r"restored-[0-9a-f]{32}/file_id=-?\d+"
ORIGINAL_FILES_SCHEMA = (
    "restored_as string, file_path string, modified_at timestamp_ntz"
)


class LandingZone:
    """The directory tree under ``root``. Files are identified by their root-relative path."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")
        self._files = FileSystem(spark, self._root)
        self._originals = f"{self._root}/restored-originals"

    def stream_lines(
        self, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream each non-blank ``line`` under a folder with its file path and modification time."""
        self._files.make_folder(f"{self._root}/{folder}")
        reader = file_stream(self._spark)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        lines = reader.text(f"{self._root}/{folder}").selectExpr(
            "value AS line",
            f"{self._relative('_metadata.file_path')} AS _source_file",
            f"{to_utc('_metadata.file_modification_time')} AS _source_file_modified_at",
        )
        return lines.filter("trim(line) != ''")

    def as_delivered(self, lines: DataFrame) -> DataFrame:
        """Apply the original paths and modification times of restored files to a batch of lines."""
        if not self._files.exists(self._originals):
            return lines
        join_key = (
            f"regexp_extract(_source_file, r'{RESTORED_FOLDER}', 0) AS restored_as"
        )
        lineage = {
            "_source_file": "coalesce(file_path, _source_file)",
            "_source_file_modified_at": "coalesce(modified_at, _source_file_modified_at)",
        }
        joined = lookup_join(
            lines.selectExpr("*", join_key), self._read_originals(), "restored_as"
        )
        return with_columns(joined, lineage).select(*lines.columns)

    def files_below(self, folder: str) -> DataFrame:
        """List the ``file_path`` of every file currently visible to a load, including empty ones."""
        self._files.make_folder(f"{self._root}/{folder}")
        scan = self._spark.read.text(f"{self._root}/{folder}", recursiveFileLookup=True)
        uris = self._spark.createDataFrame(zip(scan.inputFiles()), "uri string")
        paths = uris.selectExpr(f"{self._relative('uri')} AS file_path")
        if not self._files.exists(self._originals):
            return paths
        restored = self._read_originals().filter(
            f"startswith(file_path, {literal(folder)})"
        )
        delivered = paths.filter(f"file_path NOT RLIKE r'{RESTORED_FOLDER}'")
        return delivered.union(restored.select("file_path"))

    def restore(
        self, folders: Sequence[str], files: DataFrame, lines: DataFrame
    ) -> None:
        """Restore archived files to the given folders for replay in this or another environment.

        ``files`` has ``file_id``, ``file_path`` and ``modified_at``; ``lines`` has ``file_id``,
        ``line_id`` and ``line_text``. Executors write each file's lines in order, split into part
        files according to its size, and each folder's files are published with a single rename.
        Original paths and modification times are saved to a manifest first and used for lineage.
        """
        restore_id = f"restored-{uuid.uuid4().hex}"
        staging_path = f"{self._root}/_{restore_id}"
        manifest_path = f"{self._originals}/{restore_id}"
        folder_cases = " ".join(
            f"WHEN startswith(file_path, {literal(folder)}) THEN {index}"
            for index, folder in enumerate(folders)
        )
        manifest = files.selectExpr(
            "*",
            f"CASE {folder_cases} END AS home",
            f"concat('{restore_id}/file_id=', file_id) AS restored_as",
        )
        manifest.filter("home IS NOT NULL").write.parquet(manifest_path)

        lookup_df = (
            self._spark.read.schema(manifest.schema)
            .parquet(manifest_path)
            .select("file_id", "home")
        )
        joined = lookup_join(lines, lookup_df, "file_id", "inner")
        ordered = joined.orderBy("home", "file_id", "line_id")
        writer = ordered.select("home", "file_id", "line_text").write.partitionBy(
            "home", "file_id"
        )
        writer.text(staging_path, compression="none")
        for index, folder in enumerate(folders):
            if self._files.exists(f"{staging_path}/home={index}"):
                self._files.make_folder(f"{self._root}/{folder}")
                self._files.move(
                    f"{staging_path}/home={index}", f"{self._root}/{folder}{restore_id}"
                )

    def _read_originals(self) -> DataFrame:
        return self._spark.read.schema(ORIGINAL_FILES_SCHEMA).parquet(
            self._originals, recursiveFileLookup=True
        )

    def _relative(self, uri: str) -> str:
        root_pattern = rf"^[^/]*(//[^/]*)?(/[^/]+){{{self._files.depth(self._root)}}}/"
        return f"url_decode(replace(regexp_replace({uri}, r'{root_pattern}', ''), '+', '%2B'))"
