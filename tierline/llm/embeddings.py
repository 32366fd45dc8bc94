"""Find near-duplicate embeddings with a robust-pruned flat graph, built on overlapping shards.

1. Deduplicate identical vectors into a single *point*, weighted by its number of occurrences.
2. Assign each point to its few nearest clusters, so clusters overlap. A cluster forms one *shard*,
   or is split into several if it is too large for one task.
3. Build a graph per shard and merge each point's adjacency lists.
4. Search for every point in all shards of its clusters. Candidates are verified in double
   precision and counted within the task, so pairs are never shuffled.
5. Audit recall by comparing a 5% sample against all points by brute force. If recall is too low,
   retry the search with more overlap and a wider beam.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    to_list_array,
    to_padded_matrix,
    row_sums,
)
from tierline.llm.clusters import (
    MAX_MATMUL_ELEMENTS,
    Clustering,
    batch_by_dimension,
    normalize_embeddings,
)
from tierline.llm.frames import map_tiles, iter_with_memory_release
from tierline.llm.graph import ShardGraph, build_robust_graph
from tierline.operators.aggregate import summarize
from tierline.operators.components import component_roots
from tierline.operators.skew import lookup_join
from tierline.session import ScratchSpace, materialize

logger = logging.getLogger(__name__)

MAX_ATTEMPTS = 4

# The audit samples 1 in N points and compares them by brute force in blocks of about this size.
AUDIT_SAMPLE_MODULUS = 20
AUDIT_BLOCK_ROWS = 2048

# Points with more neighbors than this count as high-degree when measuring recall.
LOW_DEGREE_THRESHOLD = 4

IS_VALID_EMBEDDING = (
    "coalesce(forall(embedding, x -> abs(x) < double('infinity')) "
    "AND exists(embedding, x -> x != 0), false)"
)


def find_embedding_duplicates(
    vectors_df: DataFrame,
    *,
    threshold: float = 0.9,
    overlap: int = 3,
    beam: int = 12,
    shard_rows: int = 3000,
    audit_rows: int = 1000,
    min_recall: float = 0.95,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per row.

    Rows are linked if the cosine similarity of their ``embedding`` is at least ``threshold``, with
    no false positives. ``component_id`` is the minimum id in the connected component, and that row
    is kept. Recall is measured on 5% of the distinct vectors, and on at least ``audit_rows``;
    ``RuntimeError`` is raised if it stays below ``min_recall``. If no audited vector has a
    neighbor, recall is null, and the search is widened for as long as that links more vectors.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. A row with a null id has no links, has a null
    component and is kept. Exact duplicates are linked to each other. Other columns are ignored, and
    empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    fingerprint_expr = (
        "named_struct('a', xxhash64(embedding), 'b', xxhash64(1, reverse(embedding)))"
    )
    keyed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"IF(vec_id IS NOT NULL AND {IS_VALID_EMBEDDING}, {fingerprint_expr}, NULL) AS identity",
    )
    with ScratchSpace() as scratch:
        valid_df = keyed_df.where("identity IS NOT NULL")
        points_df = summarize(
            valid_df, ["identity", "embedding"], node="min(vec_id)", copies="count(*)"
        )
        points_df = scratch.store(points_df.selectExpr("*", "identity.a AS point"))
        ground_truth_df = scratch.store(
            _count_links_brute_force(points_df, threshold, audit_rows)
        )
        clustering = Clustering(points_df, threshold, overlap, shard_rows)

        num_linked = -1
        for attempt in range(MAX_ATTEMPTS):
            graph_df = _with_edges(clustering.shards(overlap << attempt, scratch))
            matches_df = scratch.store(
                _search_shards(graph_df, threshold, beam << attempt)
            )
            counts_df = scratch.store(
                summarize(matches_df, ["node", "point"], links="sum(links)")
            )
            recall = _compute_recall(ground_truth_df, counts_df)
            logger.info("recall %s with an overlap of %d", recall, overlap << attempt)
            if recall is None:
                prev_num_linked, num_linked = num_linked, counts_df.count()
                if num_linked <= prev_num_linked:
                    break
            elif recall >= min_recall:
                break
        if recall is not None and recall < min_recall:
            raise RuntimeError(
                f"recall stays at {recall:.3f}; raise the overlap or the beam"
            )

        roots_df = component_roots(matches_df.select("node", "root"))
        linked_df = points_df.join(counts_df, ["node", "point"], "left").join(
            roots_df, "node", "left"
        )
        point_results_df = linked_df.selectExpr(
            "identity",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(root, node) AS root",
        )
        result_df = lookup_join(
            keyed_df.drop("embedding"), point_results_df, "identity"
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
            "vec_id <=> component_id AS kept",
        )
        return materialize(
            result_df.withColumn("audited_recall", F.lit(recall).cast("double"))
        )


def _with_edges(shards_df: DataFrame) -> DataFrame:
    """Add each point's ``clusters`` and the union of its ``edges`` across all its shards."""

    def build_edges(shard: pa.RecordBatch) -> pa.RecordBatch:
        adjacency = build_robust_graph(
            normalize_embeddings(shard["embedding"]).astype(np.float32)
        )
        targets = shard["point"].to_numpy()[adjacency[adjacency >= 0]]
        edges = to_list_array(
            targets, lengths_to_offsets(np.sum(adjacency >= 0, axis=1))
        )
        return shard.select(key_cols).append_column("edges", edges)

    key_cols = ["node", "point", "cluster"]
    tiles_df = shards_df.selectExpr(
        "xxhash64(cluster, block) AS tile", *key_cols, "embedding"
    )
    merged_edges_df = summarize(
        map_tiles(
            tiles_df,
            "point",
            build_edges,
            "node long, point long, cluster long, edges array<long>",
        ),
        ["node", "point"],
        edges="array_sort(array_distinct(flatten(collect_list(edges))))",
        clusters="collect_set(cluster)",
    )
    return shards_df.join(merged_edges_df, ["node", "point"])


def _search_shards(shards_df: DataFrame, threshold: float, beam: int) -> DataFrame:
    """Return ``links`` and ``root`` per point and tile (one or two shards of the same cluster)."""
    block_pairs_df = shards_df.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS other"
    )
    tile_expr = "xxhash64(cluster, least(block, other), greatest(block, other)) AS tile"
    tiles_df = block_pairs_df.selectExpr("*", tile_expr)
    search_func = partial(_search_tile, threshold, beam)
    return map_tiles(
        tiles_df, "point", search_func, "node long, point long, links long, root long"
    )


def _search_tile(threshold: float, beam: int, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Find the links within a tile, counting each pair only in the first cluster it shares."""
    vectors_f64 = normalize_embeddings(tile["embedding"])
    vectors_f32 = vectors_f64.astype(np.float32)
    blocks = tile["block"].to_numpy()
    other_blocks = tile["other"].to_numpy()
    clusters = to_padded_matrix(*flatten_list_array(tile["clusters"]))
    is_earlier = (clusters >= 0) & (clusters < tile["cluster"][0].as_py())

    is_linked = np.zeros((len(tile), len(tile)), bool)
    for block in np.unique(blocks):
        nodes = np.flatnonzero(blocks == block)
        queries = np.flatnonzero(other_blocks == block)
        adjacency = _build_local_adjacency(
            tile["edges"], tile["point"].to_numpy()[nodes]
        )
        graph = ShardGraph(vectors_f32[nodes], adjacency[nodes])
        for i, hits in graph.range_search(
            vectors_f32[queries], adjacency[queries], threshold, beam
        ):
            query = queries[i]
            candidates = nodes[hits][nodes[hits] != queries[i]]
            if len(candidates):
                earlier_clusters = clusters[query, is_earlier[query]]
                candidates = candidates[
                    ~np.equal.outer(clusters[candidates], earlier_clusters).any(
                        axis=(1, 2)
                    )
                ]
                is_linked[
                    query,
                    candidates[
                        vectors_f64[candidates] @ vectors_f64[query] >= threshold
                    ],
                ] = True

    linked_rows = np.flatnonzero(is_linked.any(axis=0) | is_linked.any(axis=1))
    is_linked, tile = is_linked[np.ix_(linked_rows, linked_rows)], tile.take(
        linked_rows
    )
    is_linked |= is_linked.T
    copies = tile["copies"].to_numpy()
    link_counts = np.array(
        [copies[neighbor_mask].sum() for neighbor_mask in is_linked], np.int64
    )
    roots = _find_component_roots(is_linked, tile["node"].to_numpy())
    return pa.record_batch(
        {
            "node": tile["node"],
            "point": tile["point"],
            "links": link_counts,
            "root": roots,
        }
    )


def _build_local_adjacency(edges: pa.Array, point_ids: np.ndarray) -> np.ndarray:
    """Convert edges to a padded matrix of indices into ``point_ids``, dropping other targets."""
    unique_indices = np.flatnonzero(~pd.Index(point_ids).duplicated())
    targets, offsets = flatten_list_array(edges)
    positions = pd.Index(point_ids[unique_indices]).get_indexer(targets)
    return to_padded_matrix(
        unique_indices[positions[positions >= 0]],
        lengths_to_offsets(row_sums(positions >= 0, offsets)),
    )


def _find_component_roots(is_linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    roots = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(is_linked[frontier].any(axis=0) & unvisited)
    return roots


def _count_links_brute_force(
    points_df: DataFrame, threshold: float, audit_rows: int
) -> DataFrame:
    """Count ``true_links`` and ``partners`` for each audited point that has at least one link.

    Points are sampled by hash, so patterns in the ids cannot bias the audit.
    """
    hashed_df = points_df.selectExpr("*", "xxhash64(1, point) AS draw")
    (min_rows_cutoff,) = (
        hashed_df.select("draw")
        .orderBy("draw")
        .limit(audit_rows)
        .groupBy()
        .max()
        .first()
    )
    fraction_cutoff = -(2**63) + 2**64 // AUDIT_SAMPLE_MODULUS
    sample_df = hashed_df.where(
        F.col("draw") <= F.greatest(F.lit(fraction_cutoff), F.lit(min_rows_cutoff))
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            for pair in zip(batch["queries"], batch["others"]):
                blocks = (
                    pa.RecordBatch.from_struct_array(block.values) for block in pair
                )
                yield from _find_links_between_blocks(*blocks, threshold)

    block_pairs_df = _group_into_blocks(points_df, "others").crossJoin(
        _group_into_blocks(sample_df, "queries")
    )
    partial_counts_df = block_pairs_df.mapInArrow(
        count_links, "node long, point long, links long, partners long"
    )
    return summarize(
        partial_counts_df,
        ["node", "point"],
        true_links="sum(links)",
        partners="sum(partners)",
    )


def _group_into_blocks(points_df: DataFrame, output_col: str) -> DataFrame:
    """Group points into one row per block, so a vector is shuffled once, not per block pair."""
    num_blocks = max(math.ceil(points_df.count() / AUDIT_BLOCK_ROWS), 1)
    collect_expr = "collect_list(struct(node, point, copies, embedding))"
    blocks_df = summarize(
        points_df, [f"pmod(point, {num_blocks}) AS block"], **{output_col: collect_expr}
    )
    return blocks_df.select(output_col).coalesce(num_blocks)


def _find_links_between_blocks(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, threshold: float
) -> Iterator[pa.RecordBatch]:
    point_ids = candidates["point"].to_numpy()
    copies = candidates["copies"].to_numpy()
    queries_by_dim = {
        vectors.shape[1]: (queries.select(["node", "point"]).take(indices), vectors)
        for indices, vectors in batch_by_dimension(queries["embedding"], len(queries))
    }
    for indices, vectors in batch_by_dimension(
        candidates["embedding"], MAX_MATMUL_ELEMENTS // len(queries) + 1
    ):
        if vectors.shape[1] in queries_by_dim:
            query_keys, query_vectors = queries_by_dim[vectors.shape[1]]
            is_distinct = query_keys["point"].to_numpy()[:, None] != point_ids[indices]
            is_linked = is_distinct & (query_vectors @ vectors.T >= threshold)
            linked_rows = np.flatnonzero(is_linked.any(axis=1))
            link_counts = is_linked[linked_rows] @ copies[indices]
            degrees = is_linked[linked_rows].sum(axis=1)
            columns = [*query_keys.take(linked_rows).columns, link_counts, degrees]
            yield pa.record_batch(columns, ["node", "point", "links", "partners"])


def _compute_recall(ground_truth_df: DataFrame, counts_df: DataFrame) -> float | None:
    """Return the lower of micro-averaged (per link) and macro-averaged (per vector) recall.

    Low-degree and high-degree points are evaluated separately, and the lower recall is returned.
    Return ``None`` if the audit sample has no links.
    """
    audit_df = ground_truth_df.join(counts_df, ["node", "point"], "left").na.fill(0)
    recall_expr = "least(sum(links) / sum(true_links), avg(links / true_links), 1D)"
    group_recall_df = summarize(
        audit_df, [f"partners > {LOW_DEGREE_THRESHOLD} AS in_crowd"], recall=recall_expr
    )
    return group_recall_df.selectExpr("min(recall)").first()[0]
