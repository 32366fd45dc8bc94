"""Assign vectors to overlapping clusters and split those into shards that fit in one task.

Each point is assigned to a few of its nearest centroids. Oversized clusters are split the same way,
using pivots sampled from their own points, without collecting a pivot table. Clusters that are
still too large, such as groups of near-duplicates, are hash-partitioned into blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.arrays import lengths_to_offsets, top_k_indices, to_list_array
from tierline.llm.frames import hash_sample, map_tiles
from tierline.llm.graph import is_leader
from tierline.operators.aggregate import summarize
from tierline.operators.skew import lookup_join
from tierline.session import ScratchSpace

# Centroids are fitted on a proportionally sized sample and broadcast, so their count is capped.
MAX_CENTRES = 2**13
SAMPLES_PER_CENTROID = 16
KMEANS_ITERATIONS = 6

# Clusters with more than MAX_BLOCKS blocks are split again, using up to roughly MAX_PIVOTS pivots.
MAX_BLOCKS = 4
MAX_PIVOTS = 2**12

# Maximum number of similarity scores held in memory at once.
MAX_MATMUL_ELEMENTS = 2**22

POINT_COLUMNS = ("node", "point", "copies", "embedding")


def normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling first to avoid overflow and underflow."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def batch_by_dimension(
    embeddings: pa.Array, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices and normalized vectors in same-dimension batches of up to ``batch_size``."""
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        dim_indices = np.flatnonzero(dims == dim)
        for indices in np.split(
            dim_indices, range(batch_size, len(dim_indices), batch_size)
        ):
            yield indices, normalize_embeddings(embeddings.take(indices))


class Clustering:
    """Fits enough centroids for an average cluster to fill half a shard at a given ``overlap``."""

    def __init__(
        self, points_df: DataFrame, threshold: float, overlap: int, shard_rows: int
    ):
        self._points = points_df.select(*POINT_COLUMNS)
        self._threshold = threshold
        self._shard_rows = shard_rows

        num_centroids = min(
            math.ceil(2 * overlap * points_df.count() / shard_rows), MAX_CENTRES
        )
        sample_df = hash_sample(
            points_df, "point", num_centroids * SAMPLES_PER_CENTROID
        ).repartition(1)
        embeddings = (
            sample_df.select("point", "embedding")
            .toArrow()
            .sort_by("point")["embedding"]
        )
        samples = (
            vectors for _, vectors in batch_by_dimension(embeddings, len(embeddings))
        )
        centroids_by_dim = {
            vectors.shape[1]: _centres(vectors, threshold) for vectors in samples
        }
        self._centres = points_df.sparkSession.sparkContext.broadcast(centroids_by_dim)

    def shards(self, overlap: int, scratch: ScratchSpace) -> DataFrame:
        """Return a row per point and ``cluster``, with its ``block`` index and ``blocks`` count."""
        assignments_df = self._in_blocks(self._routed(overlap), scratch)
        oversized_df = assignments_df.filter(f"blocks > {MAX_BLOCKS}")
        if oversized_df.isEmpty():
            return assignments_df
        split_df = self._in_blocks(self._divided(oversized_df, overlap), scratch)
        return assignments_df.filter(f"blocks <= {MAX_BLOCKS}").unionByName(split_df)

    def _routed(self, overlap: int) -> DataFrame:
        broadcast_centroids = self._centres
        threshold = self._threshold

        @F.arrow_udf("array<long>")
        def assign_clusters(embeddings: pa.Array) -> pa.Array:
            row_indices, cluster_ids = [], []
            for indices, vectors in batch_by_dimension(
                embeddings, MAX_MATMUL_ELEMENTS // MAX_CENTRES
            ):
                centroids = broadcast_centroids.value.get(vectors.shape[1], vectors[:1])
                nearest, counts = _find_nearest_centroids(
                    vectors, centroids, overlap, threshold
                )
                cluster_ids.append(
                    to_list_array(
                        nearest + vectors.shape[1] * MAX_CENTRES,
                        lengths_to_offsets(counts),
                    )
                )
                row_indices.append(indices)
            return pa.concat_arrays(cluster_ids).take(
                np.argsort(np.concatenate(row_indices))
            )

        return self._points.select(
            "*", F.explode(assign_clusters("embedding")).alias("cluster")
        )

    def _divided(self, assignments_df: DataFrame, overlap: int) -> DataFrame:
        threshold = self._threshold
        columns = [*POINT_COLUMNS, "cluster"]

        def assign_subclusters(tile: pa.RecordBatch) -> pa.RecordBatch:
            pivots = tile.filter(tile["is_pivot"])
            members = tile.filter(pc.invert(tile["is_pivot"]))
            if not (len(pivots) and len(members)):
                return members.select(columns)
            centroids = normalize_embeddings(pivots["embedding"]).astype(np.float32)
            is_distinct = is_leader(centroids, threshold)
            vectors = normalize_embeddings(members["embedding"])
            nearest, counts = _find_nearest_centroids(
                vectors, centroids[is_distinct], overlap, threshold
            )
            subcluster_ids = (
                pivots["point"].to_numpy()[is_distinct][nearest]
                ^ tile["cluster"][0].as_py()
            )
            repeated = members.select(POINT_COLUMNS).take(
                np.repeat(np.arange(len(members)), counts)
            )
            return repeated.append_column(
                "cluster", pa.array(subcluster_ids & 2**63 - 1)
            )

        num_pivots_expr = f"least({2 * overlap} * blocks, {MAX_PIVOTS})"
        is_sampled = f"pmod(xxhash64(point, cluster), blocks * {self._shard_rows}) < {num_pivots_expr}"
        all_blocks_expr = "explode(sequence(0, blocks - 1)) AS block"
        pivots_df = assignments_df.filter(is_sampled).selectExpr(
            *columns, all_blocks_expr, "true AS is_pivot"
        )
        combined_df = assignments_df.selectExpr(
            *columns, "block", "false AS is_pivot"
        ).union(pivots_df)
        tiles_df = combined_df.selectExpr("*", "xxhash64(cluster, block) AS tile")
        return map_tiles(
            tiles_df,
            "point",
            assign_subclusters,
            assignments_df.select(columns).schema.toNullable(),
        )

    def _in_blocks(self, assignments_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        assignments_df = scratch.store(assignments_df)
        block_counts_df = summarize(
            assignments_df, ["cluster"], blocks=f"ceil(count(*) / {self._shard_rows})"
        )
        joined_df = lookup_join(
            assignments_df, scratch.store(block_counts_df), "cluster"
        )
        return scratch.store(joined_df.selectExpr("*", "pmod(point, blocks) AS block"))


def _centres(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Fit spherical k-means centroids, initialized from the first rows of a shuffled sample.

    Near-duplicate centroids are collapsed into one. Otherwise they would take up all ``overlap``
    assignments of the points near them.
    """
    sample = sample.astype(np.float32)
    centroids = sample[: math.ceil(len(sample) / SAMPLES_PER_CENTROID)]
    batches = np.array_split(
        sample, math.ceil(len(sample) * len(centroids) / MAX_MATMUL_ELEMENTS)
    )
    for _ in range(KMEANS_ITERATIONS):
        sums = centroids / 1000
        for batch in batches:
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids[is_leader(centroids, (1 + threshold) / 2)]


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, overlap: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened indices of each vector's nearest centroids and the count per vector.

    A centroid is dropped if its similarity is below the best score by more than the Euclidean
    distance between two unit vectors with cosine similarity ``threshold``.
    """
    similarities = vectors.astype(np.float32) @ centroids.T
    nearest = top_k_indices(similarities, overlap)
    scores = np.take_along_axis(similarities, nearest, 1)
    is_within_margin = scores >= scores.max(axis=1, keepdims=True) - math.sqrt(
        2 - 2 * threshold
    )
    return nearest[is_within_margin], is_within_margin.sum(axis=1)
