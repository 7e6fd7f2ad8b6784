"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np

from forecourt.llm.vector_dedup import VectorDedupConfig, find_similar_vectors
from tests.llm.support import create_documents_df, compute_component_ids
from tests.support import collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to the input unit vector."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_edge_counts_and_components_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    random_vectors = rng.standard_normal((900, 32))
    vectors = list(
        random_vectors / np.linalg.norm(random_vectors, axis=1, keepdims=True)
    )
    vectors += [
        make_vector_at_cosine(vectors[n], (0.9301, 0.9299)[n % 2], rng)
        for n in range(200)
    ]
    vectors += [
        make_vector_at_cosine(vectors[300], rng.uniform(0.92, 1), rng)
        for _ in range(300)
    ]
    vectors += [vectors[300]] * 100
    for _ in range(20):
        vectors.append(make_vector_at_cosine(vectors[-1], 0.95, rng))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (np.array(vectors) @ np.array(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    component_ids = compute_component_ids(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]

    rows = [
        (n, (vector * (1 + n % 2)).tolist(), int(labels[n]))
        for n, vector in enumerate(vectors)
    ]
    config = VectorDedupConfig(window=16, block_rows=256, tile_rows=64)
    result_df = find_similar_vectors(
        create_documents_df(spark, rows, EMBEDDING_SCHEMA), "label", config
    )
    assert collect_sorted_rows(result_df) == expected


def test_finds_pairs_among_vectors_with_common_direction(spark):
    rng = np.random.default_rng(2)
    direction = np.full(64, 1 / 8)
    vectors = [
        make_vector_at_cosine(direction, math.sqrt(0.8), rng) for _ in range(4000)
    ]
    vectors += [make_vector_at_cosine(vector, 0.935, rng) for vector in vectors[:200]]
    adjacency = np.array(vectors) @ np.array(vectors).T >= 0.93
    component_ids = compute_component_ids(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )

    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    result_df = find_similar_vectors(
        create_documents_df(spark, rows, EMBEDDING_SCHEMA),
        "label",
        VectorDedupConfig(window=8),
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    assert collect_sorted_rows(result_df) == expected


def test_quantization_does_not_add_or_drop_edges(spark):
    # One dominant component forces coarse quantization of all the others.
    rng = np.random.default_rng(1)
    rows = []
    expected = []
    for pair_id in range(200):
        base_vector = np.append(1.0, rng.uniform(-0.004, 0.004, 500 + pair_id % 3))
        base_vector /= np.linalg.norm(base_vector)
        n_edges = pair_id % 2
        paired_vector = make_vector_at_cosine(
            base_vector, 0.93 + (1e-7 if n_edges else -1e-7), rng
        )
        rows += [
            (2 * pair_id, base_vector.tolist(), pair_id),
            (2 * pair_id + 1, paired_vector.tolist(), pair_id),
        ]
        expected += [
            (2 * pair_id, n_edges, 2 * pair_id),
            (2 * pair_id + 1, n_edges, 2 * pair_id + 1 - n_edges),
        ]
    result_df = find_similar_vectors(
        create_documents_df(spark, rows, EMBEDDING_SCHEMA), "label"
    )
    assert (
        collect_sorted_rows(result_df, "vec_id", "n_links", "component_id") == expected
    )


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1e300, 0.0], 1),
        (30, [1e300, 0.0], 1),
        (31, [1e-300, 0.0], 1),
        (None, [1.0, 0.1], 1),
    ]
    expected_connected = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    result_df = find_similar_vectors(
        create_documents_df(spark, rows, EMBEDDING_SCHEMA), "label"
    )
    assert collect_sorted_rows(result_df) == expected_singletons + expected_connected


def test_empty_input_returns_no_components(spark):
    assert find_similar_vectors(
        create_documents_df(spark, [], EMBEDDING_SCHEMA)
    ).isEmpty()


def test_pass_count_increases_with_vector_count():
    pass_counts = [VectorDedupConfig().needed_for(10**power) for power in (0, 4, 6, 9)]
    assert pass_counts == sorted(set(pass_counts))
