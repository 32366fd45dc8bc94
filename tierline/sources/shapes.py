"""Infer a schema for schemaless JSON lines and parse them into typed, possibly nested, columns.

See :mod:`tierline.functions.json_trees` for how an inferred schema (*shape*) is represented. Every
row keeps its raw line, so it can be parsed again with any wider schema without data loss.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions import json_trees
from tierline.functions.json_trees import (
    conform_to_schema,
    infer_value_type,
    parse_object,
    to_pointer_segment,
    walk,
)
from tierline.functions.sql import format_column_list, quoted
from tierline.operators.aggregate import summarize
from tierline.sources.schemas import CORRUPT, resolve_column_names, widen_type

WRITTEN = "_written"
RESERVED = (
    WRITTEN,
    CORRUPT,
    "_source_file",
    "_source_file_modified_at",
    "_ingested_at",
)

# Spark overflows the stack on much deeper nesting, so values at this depth are stored as JSON text.
MAX_TYPED_DEPTH = 224

FIELD_TYPES = "field_path string, data_type string"
FIELD_TOTALS = (
    "field_path string, value_count long, number_sum double, text_length long"
)


class Shape:
    """An inferred schema. ``kinds`` maps JSON pointers to types in discovery order, parents first."""

    def __init__(self, field_types: Mapping[str, str | None]):
        self.kinds = dict(field_types)

    def widened_by(self, observed_types: Iterable[tuple[str, str | None]]) -> "Shape":
        """Return a schema widened to fit the observed types, dropping children of string fields."""
        field_types = dict(self.kinds)
        for path, dtype in sorted(observed_types, key=lambda pair: pair[0]):
            is_too_deep = (
                dtype in ("array", "struct") and path.count("/") >= MAX_TYPED_DEPTH
            )
            dtype = "string" if is_too_deep else dtype
            field_types[path] = (
                widen_type(field_types.get(path), dtype)
                if dtype
                else field_types.get(path)
            )
        pruned_types = {}
        for path, dtype in field_types.items():
            parent = path.rpartition("/")[0]
            if not parent or pruned_types.get(parent) in ("array", "struct"):
                pruned_types[path] = dtype
        return Shape(pruned_types)

    def can_read(self, previous: "Shape") -> bool:
        """Return whether this schema only adds fields to ``previous``, so no rewrite is needed."""
        return all(
            self._stored_as(path) == previous._stored_as(path)
            for path in previous.kinds
        )

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse ``_written`` into one column per field. Non-object lines go to ``_corrupt_record``."""
        field_types, columns = self.kinds, self._columns

        @F.arrow_udf("string")
        def conform_json(lines: pa.Array) -> pa.Array:
            json_strings = [
                (
                    None
                    if parse_object(line) is None
                    else conform_to_schema(line.strip(), field_types, columns)
                )
                for line in lines.to_pylist()
            ]
            return pa.array(json_strings, pa.string())

        fields = F.explode(
            F.array(F.from_json(conform_json(WRITTEN), self._sql_type("")))
        )
        return df.select("*", fields.alias("_fields")).selectExpr(
            *(f"_fields.{quoted(columns[path])}" for path in self._children[""]),
            f"IF(_fields IS NULL, {WRITTEN}, NULL) AS {CORRUPT}",
            *map(quoted, df.columns),
        )

    def describe(self, typed_df: DataFrame) -> DataFrame:
        """Profile each field path: its type, non-null count, and numeric sum or total text length."""
        field_types = {path: self._stored_as(path) for path in self.kinds}
        source_paths = {
            path.rpartition("/")[0] + to_pointer_segment(name): path
            for path, name in self._columns.items()
        }

        def compute_partial_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stats_by_path = defaultdict(
                    lambda: dict(value_count=0, number_sum=0.0, text_length=0)
                )
                for row in batch[0].to_pylist():
                    for path, value in walk(json.loads(row), source_paths):
                        stats, dtype = stats_by_path[path], (
                            None if value is None else field_types[path]
                        )
                        stats["value_count"] += dtype is not None
                        stats["number_sum"] += (
                            float(value) if dtype in ("bigint", "double") else 0
                        )
                        stats["text_length"] += len(value) if dtype == "string" else 0
                if stats_by_path:
                    rows = [
                        {"field_path": path} | stats
                        for path, stats in stats_by_path.items()
                    ]
                    yield pa.RecordBatch.from_pylist(rows)

        fields = format_column_list(self._columns[path] for path in self._children[""])
        json_df = typed_df.selectExpr(f"to_json(struct({fields})) AS object")
        partial_stats_df = json_df.mapInArrow(compute_partial_stats, FIELD_TOTALS)
        types_df = typed_df.sparkSession.createDataFrame(
            field_types.items(), FIELD_TYPES
        )
        return summarize(
            types_df.coalesce(1)
            .unionByName(partial_stats_df, allowMissingColumns=True)
            .na.fill(0),
            ["field_path"],
            data_type="max(data_type)",
            value_count="sum(value_count)",
            number_sum="IF(max(data_type) IN ('bigint', 'double'), sum(number_sum), NULL)",
            text_length="IF(max(data_type) = 'string', sum(text_length), NULL)",
        )

    @cached_property
    def _children(self) -> dict[str, list[str]]:
        return json_trees.get_child_pointers(self.kinds)

    @cached_property
    def _columns(self) -> dict[str, str]:
        """The column name of each field path. Names stay stable as new fields are added."""
        columns = {}
        for paths in list(self._children.values()):
            columns |= zip(
                paths,
                resolve_column_names(map(json_trees.name_at, paths), RESERVED).values(),
            )
        return columns

    def _stored_as(self, path: str) -> str:
        return self.kinds.get(path, "struct") or "string"

    def _sql_type(self, path: str) -> str:
        dtype = self._stored_as(path)
        children = self._children[path]
        if dtype == "array":
            return f"array<{self._sql_type(children[0]) if children else 'string'}>"
        if dtype != "struct":
            return dtype
        fields = [
            f"{quoted(self._columns[child])}: {self._sql_type(child)}"
            for child in children
        ]
        # Parquet does not support empty structs.
        return f"struct<{', '.join(fields or [f'{WRITTEN}: string'])}>"


def json_types_by_folder(df: DataFrame) -> dict[str, list[tuple[str, str | None]]]:
    """Return the distinct (JSON pointer, type) pairs in the ``_written`` lines of each ``folder``."""

    def infer_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        observed_types = set()
        for batch in batches:
            for folder, line in zip(*batch.to_pydict().values()):
                values = [("", None), *walk(parse_object(line) or {})]
                observed_types.update(
                    (folder, path, infer_value_type(value)) for path, value in values
                )
        if observed_types:
            columns = [pa.array(column, pa.string()) for column in zip(*observed_types)]
            yield pa.record_batch(columns, names=["folder", "path", "kind"])

    lines_df = df.select("folder", WRITTEN)
    types_df = lines_df.mapInArrow(
        infer_types, "folder string, path string, kind string"
    )
    types_by_folder = defaultdict(list)
    for folder, path, dtype in types_df.distinct().collect():
        types_by_folder[folder] += [(path, dtype)] if path else []
    return types_by_folder
