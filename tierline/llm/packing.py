"""Bin-pack tokenized documents into sequences with a distributed island-model genetic algorithm.

Pieces are ranked by length and assigned round-robin to *pools* of bounded size, so that each pool
has the same length distribution as the corpus. Several *islands* evolve packings of each pool in
separate tasks. After every epoch, a shuffle migrates each island's elite to its neighbour. The
search uses only lengths; the pieces are joined to their bin assignments once at the end.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.sql import quoted
from tierline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
)
from tierline.llm.frames import broadcast_object, map_texts, map_tiles
from tierline.llm.genetic import Island
from tierline.llm.tokens import TokenEncoder
from tierline.operators.aggregate import summarize
from tierline.operators.latest import latest_by
from tierline.operators.running import with_global_rank
from tierline.session import ScratchSpace

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
INDIVIDUAL_SCHEMA = (
    "pool long, island int, lengths array<int>, bins array<int>, fitness double"
)


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it only if it exceeds ``capacity``.

    Each piece has a ``doc_id``, a zero-based ``piece`` index, a ``start`` token offset in its
    document, a ``length`` and token ``ids`` as little-endian unsigned 32-bit integers. A null or
    empty text yields only ``end_id``. Every row is treated as a separate document, even with a null
    or duplicate id. Other columns are ignored.
    """
    encoder = broadcast_object(documents.sparkSession, TokenEncoder(tokenizer_file))

    def split_batch(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = encoder.value.encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        ids_with_eos = np.insert(token_ids, offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": to_binary_array(ids_with_eos, lengths_to_offsets(lengths)),
        }

    return map_texts(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text"),
        split_batch,
        PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    pool_rows: int = 4096,
    islands: int = 3,
    epochs: int = 2,
    generations: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Pieces require ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises ``ValueError``. A pool never uses more sequences than best-fit decreasing would. Length
    ties are broken by id, so results are deterministic, and duplicate rows are each packed. Other
    columns pass through, except those with the output names. Empty input returns no rows.
    """
    row = F.struct(*map(quoted, pieces.drop("sequence_id", "offset").columns))
    with ScratchSpace() as scratch:
        stored = scratch.store(pieces.select(row.alias("row")))
        num_invalid, num_full = stored.selectExpr(
            f"count_if(coalesce(row.length, 0) NOT BETWEEN 1 AND {capacity})",
            f"count_if(row.length = {capacity})",
        ).first()
        if num_invalid:
            raise ValueError(
                f"{num_invalid} pieces have no length from 1 to {capacity}"
            )
        order = [F.desc("row.length"), F.col("row.doc_id"), F.col("row.piece")]
        ranked, num_pieces = with_global_rank(stored, order, "rank")

    num_pools = max(math.ceil((num_pieces - num_full) / pool_rows), 1)
    index_expr = f"(rank - {num_full + 1})"
    pooled_pieces = ranked.filter(f"rank > {num_full}").selectExpr(
        "row",
        f"{index_expr} % {num_pools} AS pool",
        f"int({index_expr} DIV {num_pools}) AS item",
    )
    population = _init_islands(pooled_pieces, islands)
    for epoch in range(epochs):
        evolve = partial(_evolve_island, capacity, islands, generations, [seed, epoch])
        tiles = population.selectExpr("*", f"pool * {islands} + island AS tile")
        population = map_tiles(tiles, "bins", evolve, INDIVIDUAL_SCHEMA)

    fittest = latest_by(population, ["pool"], ["fitness", "bins"])
    bins = fittest.selectExpr("pool", "posexplode(bins) AS (item, bin)")
    packed = pooled_pieces.join(bins, ["pool", "item"]).selectExpr(
        "row.*",
        f"{num_full} + bigint(bin) * {num_pools} + pool AS sequence_id",
        "sum(row.length) OVER (PARTITION BY pool, bin ORDER BY item) - row.length AS offset",
    )
    full_pieces = ranked.filter(f"rank <= {num_full}")
    return full_pieces.selectExpr(
        "row.*", "rank - 1 AS sequence_id", "0L AS offset"
    ).union(packed)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, and list its pieces' ``doc_ids`` and ``lengths``."""
    parts = "array_sort(collect_list(struct(offset, doc_id, length, ids)))"
    return summarize(packed, ["sequence_id"], parts=parts).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def _init_islands(pooled_pieces: DataFrame, islands: int) -> DataFrame:
    pools = summarize(
        pooled_pieces,
        ["pool"],
        lengths="sort_array(collect_list(int(row.length)), false)",
    )
    island_expr = f"explode(sequence(0, {islands - 1})) AS island"
    return pools.selectExpr(
        "pool", island_expr, "lengths", "CAST(NULL AS array<int>) AS bins"
    )


def _evolve_island(
    capacity: int,
    islands: int,
    generations: int,
    seed: list[int],
    batch: pa.RecordBatch,
) -> pa.RecordBatch:
    """Evolve one island for one epoch, emitting an extra copy of its elite for the next island."""
    pool_id = batch["pool"][0].as_py()
    island_id = batch["island"][0].as_py()
    lengths = batch["lengths"][0].values.to_numpy()
    island = Island(lengths, capacity, [*seed, pool_id, island_id])
    population = [bins.values.to_numpy() for bins in batch["bins"].drop_null()]
    packings = island.evolve(population, generations)

    target_islands = [island_id] * len(packings) + [(island_id + 1) % islands]
    packings.append(packings[0])
    offsets = np.arange(len(packings) + 1) * len(lengths)
    return pa.record_batch(
        {
            "pool": np.full(len(packings), pool_id),
            "island": np.array(target_islands, np.int32),
            "lengths": to_list_array(np.tile(lengths, len(packings)), offsets),
            "bins": to_list_array(np.concatenate(packings), offsets),
            "fitness": list(map(island.fitness, packings)),
        }
    )
