"""Reports on landing files."""

from pyspark.sql import DataFrame

from tierline.functions.json_text import as_text, json_type
from tierline.functions.sql import format_in_list
from tierline.operators.aggregate import summarize
from tierline.sources.schemas import RESCUED

# SHA-256 digests are summed in chunks of seven hex digits to avoid overflow.
DIGEST_CHUNKS = 9


def folder_of(path: str) -> str:
    """Return SQL for a path's directory with its trailing slash, or '' if there is no slash."""
    return f"left({path}, length({path}) - length(substring_index({path}, '/', -1)))"


def redelivered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file in the same folder, ignoring line order.

    A file's fingerprint is the sum of its lines' SHA-256 digests. The sum is order-independent,
    accounts for repeated lines and supports map-side aggregation, so no text is shuffled and no
    task has to hold an entire file.
    """
    chunk_exprs = (
        f"substr(digest, {1 + 7 * index}, 7)" for index in range(DIGEST_CHUNKS)
    )
    sum_exprs = (f"sum(bigint(conv({chunk}, 16, 10)))" for chunk in chunk_exprs)
    fingerprints = summarize(
        lines.selectExpr("file_id", "sha2(line_text, 256) AS digest"),
        ["file_id"],
        line_count="count(*)",
        fingerprint=f"concat_ws(' ', {', '.join(sum_exprs)})",
    )
    dedup_keys = ["folder", "fingerprint", "line_count"]
    fingerprinted_files = files.join(fingerprints, "file_id").selectExpr(
        "*", f"{folder_of('file_path')} AS folder"
    )
    originals = summarize(
        fingerprinted_files,
        dedup_keys,
        original_path="min(struct(arrived_at, file_path)).file_path",
    )
    return (
        fingerprinted_files.join(originals, dedup_keys)
        .filter("file_path != original_path")
        .select("file_path", "original_path", "line_count")
    )


def rescued_values(df: DataFrame, schema_fields: list[str]) -> DataFrame:
    """Explode rescued data into one row per value, with the reason and the value's JSON type."""
    is_scalar = f"{json_type('value')} NOT IN ('array', 'object')"
    return df.selectExpr(
        "line_id", "file_path", f"explode({RESCUED}) AS (field_name, value)"
    ).selectExpr(
        "line_id",
        "field_name",
        "file_path",
        f"IF(field_name IN {format_in_list(schema_fields)}, 'type_mismatch', 'new_field') AS reason",
        f"{json_type('value')} AS json_type",
        f"CASE WHEN {is_scalar} THEN {as_text('value')} END AS value_text",
    )
