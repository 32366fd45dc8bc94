"""Partition documents into shards of roughly equal byte size using a k-d tree over their metadata.

Each node is split at the weighted median of its widest dimension until the leaves reach the target
size. This colocates similar documents, so a reader filtering on one language or source can skip
the other shards. Only built-in functions are used. The texts are read once and never shuffled;
the tree is built from aggregates over a narrow table.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tierline.functions.parsing import is_finite
from tierline.functions.sql import alias_expressions, quoted, with_columns
from tierline.llm.quantiles import MAX_KEY, weighted_quantile_cutoffs
from tierline.operators.aggregate import summarize
from tierline.operators.running import with_global_rank
from tierline.operators.skew import lookup_join
from tierline.session import ScratchSpace

# A key is a coordinate followed by a tie-breaking hash, so a split can separate equal coordinates.
COORDINATE_BITS = 22
TIE_BITS = 40

# Duplicate texts are colocated if they total at most this fraction of a shard, or at most the size
# of the largest document.
MAX_GROUP_FRACTION = 0.02

TEXT_CRC32 = "crc32(binary(coalesce(text, '')))"


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int = 2**30,
) -> DataFrame:
    """Build a document manifest of ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The shard count is ``shards``, or is derived from ``target_bytes``. A document's size is its
    UTF-8 byte length plus one, and slots are numbered from 0 in ``doc_id`` order. Numeric and
    temporal ``dimensions`` preserve their order; other types are only clustered by equal value.

    Duplicate texts share a shard unless there are enough to skew shard sizes. Null text is treated
    as empty, and a text is never split, however long. Null and non-finite dimension values sort
    lowest, and a null ``doc_id`` takes the first slots. Ties are broken by a hash of id and text,
    so duplicate rows share a shard, each with its own slot. Some shards stay empty if there are
    too few documents. Other columns are ignored.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive target or number of shards"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    with ScratchSpace() as scratch:
        metadata_df = scratch.store(
            documents.selectExpr(
                "doc_id",
                "coalesce(octet_length(text), 0) + 1L AS size",
                f"{TEXT_CRC32} AS text_crc32",
                "xxhash64(text) AS text_hash",
                *(
                    f"{_numeric_expr(documents, name)} AS {ax}"
                    for name, ax in zip(dimensions, axes)
                ),
            )
        )
        stats_df = metadata_df.selectExpr(
            "sum(size) AS bytes", "max(size) AS largest", *_min_max_exprs(axes)
        )
        stats = stats_df.na.fill(0).first()
        shards = shards or max(math.ceil(stats.bytes / target_bytes), 1)
        max_group_bytes = max(stats.largest, MAX_GROUP_FRACTION * stats.bytes / shards)
        colocated_df = _colocate_duplicates(metadata_df, axes, max_group_bytes)
        keys = {
            axis: _key(axis, stats[f"{axis}_low"], stats[f"{axis}_high"])
            for axis in axes
        }
        points_df = scratch.store(
            colocated_df.selectExpr(
                "doc_id", "size", "text_crc32", *alias_expressions(keys)
            )
        )

        points_df, leaf_counts = points_df.selectExpr("*", "0 AS shard"), [shards]
        while max(leaf_counts) > 1:
            points_df, leaf_counts = _split_nodes(points_df, leaf_counts, axes, scratch)
        return _with_slots(points_df.drop(*axes), shards)


def write_shards(documents: DataFrame, manifest: DataFrame, folder: str) -> None:
    """Write one Parquet file per shard, in slot order, to ``shard=N`` under a new folder."""
    join_key_template = "named_struct('id', doc_id, 'checksum', {})"
    assignments_df = summarize(
        manifest,
        [f"{join_key_template.format('text_crc32')} AS identity"],
        place="min(struct(shard, slot))",
    )
    columns = map(quoted, documents.drop("shard").columns)
    keyed_df = documents.select(
        F.expr(join_key_template.format(TEXT_CRC32)).alias("identity"),
        F.struct(*columns).alias("document"),
    )
    assigned_df = lookup_join(keyed_df, assignments_df, "identity", "inner").select(
        "place.*", "document"
    )
    sorted_df = assigned_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.select("document.*", "shard").write.parquet(folder, partitionBy="shard")


def _numeric_expr(documents: DataFrame, name: str) -> str:
    column = quoted(name)
    data_type = documents.selectExpr(column).schema[0].dataType
    if isinstance(data_type, NumericType):
        return f"IF({is_finite(f'double({column})')}, double({column}), NULL)"
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return f"double(unix_seconds(timestamp({column})))"
    return f"IF({column} IS NULL, NULL, double(xxhash64({column})))"


def _min_max_exprs(axes: Sequence[str]) -> list[str]:
    aggs = {"low": "min", "high": "max"}
    return [
        f"{agg}({axis}) AS {axis}_{suffix}"
        for axis in axes
        for suffix, agg in aggs.items()
    ]


def _key(axis: str, low: float, high: float) -> str:
    normalized = (
        f"coalesce(try_divide({axis} / 2 - {low / 2!r}D, {high / 2 - low / 2!r}D), 0)"
    )
    coordinate = f"bigint({normalized} * {2**COORDINATE_BITS - 1})"
    return f"shiftleft({coordinate}, {TIE_BITS}) + shiftrightunsigned(tie, {64 - TIE_BITS})"


def _colocate_duplicates(
    df: DataFrame, axes: Sequence[str], max_bytes: float
) -> DataFrame:
    """Give each small group of duplicate texts the same coordinates; add a tie-breaker to all rows."""
    anchor_expr = f"min(struct({', '.join(axes)}))"
    groups_df = summarize(
        df, ["text_hash"], n="count(*)", bytes="sum(size)", home=anchor_expr
    )
    anchors_df = groups_df.filter(f"n > 1 AND bytes <= {max_bytes}").select(
        "text_hash", "home"
    )
    axis_exprs = {axis: f"IF(home IS NULL, {axis}, home.{axis})" for axis in axes}
    tie_breaker = "IF(home IS NULL, xxhash64(doc_id, text_hash), text_hash)"
    return with_columns(
        lookup_join(df, anchors_df, "text_hash"), axis_exprs | {"tie": tie_breaker}
    )


def _split_nodes(
    points_df: DataFrame,
    leaf_counts: Sequence[int],
    axes: Sequence[str],
    scratch: ScratchSpace,
) -> tuple[DataFrame, list[int]]:
    """Grow the tree by one level.

    ``shard`` numbers the level's nodes from left to right, and ``leaf_counts`` holds the number of
    shards each must produce. A node with an odd count is split proportionally, not at the median.
    """
    coordinates = (f"shiftright({axis}, {TIE_BITS})" for axis in axes)
    widths = ", ".join(f"max({coord}) - min({coord})" for coord in coordinates)
    nodes_df = summarize(
        points_df, ["shard"], bytes="sum(size)", widths=f"array({widths})"
    )
    split_axes = [0] * len(leaf_counts)
    left_bytes = [0] * len(leaf_counts)
    for node in nodes_df.collect():
        split_axes[node.shard] = node.widths.index(max(node.widths))
        left_bytes[node.shard] = (
            node.bytes * max(leaf_counts[node.shard] // 2, 1) // leaf_counts[node.shard]
        )

    key = f"array({', '.join(axes)})[int({_shard_lookup_expr(split_axes)})]"
    weights_df = points_df.selectExpr(
        "shard AS part", f"{key} AS key", "size AS weight"
    )
    node_ids_df = points_df.sparkSession.range(
        len(leaf_counts), numPartitions=1
    ).selectExpr("int(id) AS shard")
    targets_df = node_ids_df.selectExpr(
        "shard AS part", f"{_shard_lookup_expr(left_bytes)} AS wanted"
    )
    cutoffs = dict(weighted_quantile_cutoffs(weights_df, targets_df, scratch).collect())

    children = [
        [count // 2, count - count // 2] if count > 1 else [1] for count in leaf_counts
    ]
    left_child = _shard_lookup_expr(list(accumulate(map(len, children), initial=0)))
    cutoff = _shard_lookup_expr(
        [cutoffs.get(i, MAX_KEY) for i in range(len(leaf_counts))]
    )
    next_level_df = with_columns(
        points_df, {"shard": f"int({left_child}) + int({key} > {cutoff})"}
    )
    return next_level_df, [count for pair in children for count in pair]


def _with_slots(assigned_df: DataFrame, shards: int) -> DataFrame:
    ranked_df, _ = with_global_rank(
        assigned_df, [F.col("shard"), F.col("doc_id"), F.col("text_crc32")], "slot"
    )
    shard_offsets = dict(summarize(ranked_df, ["shard"], first="min(slot)").collect())
    offset_expr = _shard_lookup_expr(
        [shard_offsets.get(shard, 0) for shard in range(shards)]
    )
    return with_columns(ranked_df, {"slot": f"slot - {offset_expr}"})


def _shard_lookup_expr(values: Sequence[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})[shard]"
