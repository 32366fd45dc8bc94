import logging

import numpy as np

from tests.llm.corpus import reference_component_ids, with_conflicting_columns
from tests.support import create_df, tuples
from tierline.llm import clusters, embeddings
from tierline.llm.embeddings import find_embedding_duplicates
from tierline.llm.graph import MAX_DEGREE, ShardGraph, build_robust_graph

SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(noise, dimensions=32):
    """Generate singletons, pairs, a dense cluster (a third of all rows), a chain and exact duplicates."""
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(900, dimensions)))
    pairs = base[:200] + noise * l2_normalize(rng.normal(size=(200, dimensions)))
    dense_cluster = (
        base[200] + noise * l2_normalize(rng.normal(size=(600, dimensions))) / 1.4
    )
    chain = [
        np.cos(step / 3) * base[201] + np.sin(step / 3) * base[202]
        for step in range(1, 9)
    ]
    return rng.permutation(
        np.vstack([base, pairs, dense_cluster, chain, base[190:210], base[190:210]])
    )


def brute_force_duplicates(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(row.sum()), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, row in enumerate(adjacency)
    ]


def create_embeddings_df(spark, vectors):
    return create_df(spark, SCHEMA, list(enumerate(vectors.tolist())))


def test_range_search_from_medoids_only_finds_near_neighbours():
    rng = np.random.default_rng(2)
    points = l2_normalize(rng.normal(size=(1500, 16))).astype(np.float32)
    queries = l2_normalize(points[:300] + 0.05 * rng.normal(size=(300, 16))).astype(
        np.float32
    )
    adjacency = build_robust_graph(points)
    assert (
        adjacency.shape == (1500, MAX_DEGREE)
        and not (adjacency == np.arange(1500)[:, None]).any()
    )
    results = ShardGraph(points, adjacency).range_search(
        queries, np.full((300, 1), -1), 0.9, beam=12
    )
    assert sum(query in neighbours for query, neighbours in results) >= 290


def test_near_duplicates_match_brute_force_when_dense_cluster_spans_shards(large_spark):
    vectors = generate_clustered_vectors(noise=0.1)
    result_df = find_embedding_duplicates(
        create_embeddings_df(large_spark, vectors), shard_rows=200
    )
    assert tuples(result_df, *RESULT_COLUMNS) == brute_force_duplicates(vectors)


def test_failed_recall_audit_widens_search_without_false_positives(spark, caplog):
    vectors = generate_clustered_vectors(noise=0.46)
    with caplog.at_level(logging.INFO, "tierline.llm"):
        result_df = find_embedding_duplicates(
            create_embeddings_df(spark, vectors), shard_rows=200, overlap=1
        )
    actual = np.array(
        [n_links for _, n_links in tuples(result_df, "vec_id", "n_links")]
    )
    expected = np.array([row[1] for row in brute_force_duplicates(vectors)])
    assert caplog.text.count("with an overlap of") > 1
    assert (actual <= expected).all() and actual.sum() % 2 == 0
    assert (
        actual.sum() > 0.9 * expected.sum()
        and np.mean(actual[expected > 0] / expected[expected > 0]) > 0.9
    )


def test_audit_sample_scales_with_table_and_is_compared_with_every_block(large_spark):
    base = l2_normalize(np.random.default_rng(3).normal(size=(2500, 32)))
    points_df = create_embeddings_df(
        large_spark, np.vstack([base, base + 0.01])
    ).selectExpr(
        "vec_id AS node", "xxhash64(embedding) AS point", "3L AS copies", "embedding"
    )
    sample_counts = tuples(
        embeddings._count_links_brute_force(points_df, 0.9, audit_rows=10), "true_links"
    )
    assert 200 < len(sample_counts) < 300 and set(sample_counts) == {(3,)}
    full_audit_df = embeddings._count_links_brute_force(points_df, 0.9, audit_rows=5000)
    assert tuples(full_audit_df, "node", "true_links", "partners") == [
        (i, 3, 1) for i in range(5000)
    ]


def test_dense_cluster_does_not_mask_missed_pairs_in_recall(spark):
    dense_cluster = [(i, i, 499) for i in range(500)]
    pairs = [(i, i, 1) for i in range(500, 504)]
    ground_truth_df = create_df(
        spark, "node long, point long, true_links long", dense_cluster + pairs
    )
    counts_df = create_df(
        spark, "node long, point long, links long", dense_cluster + pairs[:2]
    )
    assert (
        embeddings._compute_recall(
            ground_truth_df.selectExpr("*", "true_links AS partners"), counts_df
        )
        == 0.5
    )


def test_audit_without_links_reports_null_recall_and_widens_search(spark, caplog):
    with caplog.at_level(logging.INFO, "tierline.llm"):
        result_df = find_embedding_duplicates(create_embeddings_df(spark, np.eye(5)))
    assert tuples(result_df, "n_links", "audited_recall") == [(0, None)] * 5
    assert caplog.text.count("with an overlap of") == 2


def test_oversized_clusters_are_split_again_when_centroids_are_capped(
    spark, monkeypatch
):
    monkeypatch.setattr(clusters, "MAX_CENTRES", 2)
    vectors = generate_clustered_vectors(noise=0.1)
    original_shards = clusters.Clustering.shards
    sizes = []

    def record_cluster_sizes(*args):
        shards_df = original_shards(*args)
        sizes.extend(tuples(shards_df.groupBy("cluster").count(), "count"))
        return shards_df

    monkeypatch.setattr(clusters.Clustering, "shards", record_cluster_sizes)
    result_df = find_embedding_duplicates(
        create_embeddings_df(spark, vectors), shard_rows=200
    )
    assert tuples(result_df, *RESULT_COLUMNS) == brute_force_duplicates(vectors)
    assert len(sizes) > 20 and np.median(sizes) < 200


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
        (21, [1.0] * 5000),
    ]
    rows += [
        (30, [1e300, 1e299]),
        (31, [1e-300, 0.0]),
        (32, [1.0, 0.0]),
        (32, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "n_links", "point", "identity", "label"
    )
    assert tuples(find_embedding_duplicates(vectors_df), *RESULT_COLUMNS) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21]),
        *((vec_id, 3, 30, vec_id == 30) for vec_id in (30, 31, 32, 32)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(create_df(spark, SCHEMA, [])).isEmpty()
