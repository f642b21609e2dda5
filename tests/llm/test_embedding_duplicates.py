"""Tests for binary quantization error bounds, and for clustering against an all-pairs reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import find_components, create_partitioned_df, run_duckdb_query
from tests.support import assert_same_rows, collect_rows
from wattlake.llm import embedding_duplicates as operator
from wattlake.llm.binary_codes import Quantizer
from wattlake.llm.embedding_duplicates import CosineSearch, cluster_embeddings
from wattlake.llm.queries import embedding_duplicates

SCHEMA = "vec_id long, label int, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True))
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_deduplicate(rows):
    ids, labels, vectors = map(np.array, zip(*rows))
    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = find_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (vec_id, n_links, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


@pytest.mark.parametrize("dimensions", [3, 64, 150])
def test_estimates_are_unbiased_and_match_reported_standard_error(dimensions):
    vector = np.eye(dimensions)[:1]
    neighbor = make_vectors_at_cosine(np.random.default_rng(0), vector, 0.9)
    z_scores = []
    for seed in range(300):
        quantizer = Quantizer(dimensions, seed)
        estimate, standard_error = quantizer.estimate(
            quantizer.encode(vector), quantizer.encode(neighbor), 0.9
        )
        z_scores.append((estimate.item() - 0.9) / standard_error.item())
    assert abs(np.mean(z_scores)) < 0.2 and 0.8 < np.std(z_scores) < 1.2


@pytest.mark.parametrize("tile_vectors", [10, 150])
def test_links_and_groups_match_brute_force(spark, tile_vectors):
    rng = np.random.default_rng(3)
    centers = unit(rng.normal(size=(60, 32)))[
        np.append(np.zeros(150, int), rng.integers(60, size=450))
    ]
    vectors = make_vectors_at_cosine(
        rng, centers, rng.uniform(0.92, 1, (600, 1))
    ) * rng.uniform(0.1, 9, (600, 1))
    vectors = np.concatenate([vectors, vectors[rng.integers(600, size=100)]])
    rows = list(
        zip(
            rng.permutation(700).tolist(),
            rng.choice(2, 700, p=[0.9, 0.1]).tolist(),
            vectors.tolist(),
        )
    )
    groups = cluster_embeddings(
        create_partitioned_df(spark, rows, SCHEMA),
        CosineSearch(tile_vectors=tile_vectors),
    )
    assert_same_rows(collect_rows(groups), brute_force_deduplicate(rows))


def crowds(rng, *sizes_and_cosines):
    """Generate single-label rows with up to three clusters, some exact duplicates and random vectors.

    The first and third clusters share a center. Its cosine similarity to the second cluster's
    center is just below the link threshold.
    """
    base_center = unit(rng.normal(size=(1, 32)))
    centers = base_center, make_vectors_at_cosine(rng, base_center, 0.925), base_center
    clusters = [
        make_vectors_at_cosine(rng, center.repeat(size, 0), cosine)
        for center, (size, cosine) in zip(centers, sizes_and_cosines)
    ]
    vectors = np.concatenate(
        [*clusters, clusters[0][:20], unit(rng.normal(size=(100, 32)))]
    )
    return [
        (vec_id, 0, vector)
        for vec_id, vector in zip(
            rng.permutation(len(vectors)).tolist(), vectors.tolist()
        )
    ]


def test_dense_clusters_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = crowds(
        rng, (300, 0.999), (150, 0.998), (80, rng.uniform(0.92, 0.99, (80, 1)))
    )
    groups = cluster_embeddings(
        create_partitioned_df(spark, rows, SCHEMA),
        CosineSearch(0.93, 1 - 1e-7, 6, 30, crowded_tiles=3),
    )
    assert_same_rows(collect_rows(groups), brute_force_deduplicate(rows))


def test_dense_cluster_is_replicated_about_once_per_band(spark, monkeypatch):
    rows = crowds(np.random.default_rng(6), (4000, 0.999))
    captured_dfs = []
    original_fn = operator._meetings
    monkeypatch.setattr(
        operator,
        "_meetings",
        lambda *args: captured_dfs.extend([args[0], original_fn(*args)])
        or captured_dfs[1],
    )
    groups = cluster_embeddings(
        create_partitioned_df(spark, rows, SCHEMA), CosineSearch(tile_vectors=100)
    )
    assert dict(collect_rows(groups.groupBy("n_links").count())) == {0: 100, 4019: 4020}
    assert (
        groups.filter("kept").count() == 101
        and captured_dfs[1].count() < 1.5 * captured_dfs[0].count()
    )


def test_vectors_with_duplicate_ids_keep_separate_labels_and_links(spark):
    x_axis, y_axis = [1.0, 0.0], [0.0, 1.0]
    rows = [
        (1, 0, x_axis),
        (1, 1, y_axis),
        (2, 1, [2.0, 0.0]),
        (3, 0, [3.0, 0.0]),
        (3, 0, y_axis),
        (4, 0, [4.0, 0.0]),
    ]
    groups = cluster_embeddings(create_partitioned_df(spark, rows, SCHEMA)).drop("kept")
    assert_same_rows(
        collect_rows(groups),
        [(1, 2, 1), (1, 0, 1), (2, 0, 2), (3, 2, 1), (3, 0, 3), (4, 2, 1)],
    )


def test_lsh_banding_finds_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(4)
    base_vectors = unit(rng.normal(size=(4000, 64)))
    vectors = np.concatenate(
        [base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.9301)]
    )
    rows = [(vec_id, 0, vector) for vec_id, vector in enumerate(vectors.tolist())]
    search = CosineSearch(tile_vectors=64)
    assert (
        search.band_keys(search.quantizer(64).encode(base_vectors[:1]), 64, 8000).shape[
            1
        ]
        > 1
    )
    degree_counts = dict(
        collect_rows(
            cluster_embeddings(create_partitioned_df(spark, rows, SCHEMA), search)
            .groupBy("n_links")
            .count()
        )
    )
    assert set(degree_counts) <= {0, 1} and degree_counts[1] >= 0.999 * 8000


def test_invalid_rows_stay_unlinked_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    unlinked_rows = [
        (vec_id, 0, vector) for vec_id, vector in enumerate(2 * invalid_vectors)
    ]
    unlinked_rows += [
        (20, None, [1.0, 2.0]),
        (21, None, [1.0, 2.0]),
        (None, 0, [1.0, 2.0]),
        (22, 1, [1.0, 2.0]),
    ]
    unlinked_rows += [(23, 0, [1.0, 2.0, 0.0]), (24, 0, [-1.0, -2.0]), (25, 0, [3.0])]
    linked_rows = [
        (30, 0, [1.0, 2.0]),
        (30, 0, [1.0, 2.0]),
        (31, 0, [1e300, 2e300]),
        (32, 0, [1e-300, 2e-300]),
    ]
    conflicting_cols_df = create_partitioned_df(
        spark, unlinked_rows + linked_rows, SCHEMA
    ).withColumns({name: F.lit(1) for name in ("code", "n_links")})
    expected = [(row[0], 0, row[0], True) for row in unlinked_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in linked_rows
    ]
    assert_same_rows(collect_rows(cluster_embeddings(conflicting_cols_df)), expected)
    assert collect_rows(cluster_embeddings(conflicting_cols_df.limit(0))) == []


def test_sample_corpus_matches_duckdb(spark, sample_dir):
    groups = embedding_duplicates(spark, sample_dir)
    assert (
        groups.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(
        collect_rows(groups), run_duckdb_query("embedding_duplicates", sample_dir)
    )
