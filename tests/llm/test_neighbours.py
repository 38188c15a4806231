"""Test multi-index hashing against brute-force nearest-neighbour search."""

from dataclasses import replace

import numpy as np
import pytest

from missionlake.llm import jobs, neighbours
from missionlake.llm.binary_codes import MultiIndex, Quantizer
from tests.llm.texts import make_df, read_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(rows, k=5):
    vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector) for vec_id, vector in rows
    }
    scores = {
        query_id: sorted(
            (-vectors[query_id] @ vector, vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        for query_id in vectors
        if query_id % 50 == 0
    }
    return {
        (query_id, vec_id): -neg_score
        for query_id, ranked in scores.items()
        for neg_score, vec_id in ranked[:k]
    }


@pytest.mark.parametrize("substring_bits", [8, 16])
@pytest.mark.parametrize("radius", [0, 7, 15, 16, 40, 55, 128])
def test_probing_returns_exactly_the_codes_within_hamming_radius(
    substring_bits, radius
):
    rng = np.random.default_rng(1)
    bits = rng.random((600, 128)) < rng.random((600, 1))
    codes = np.packbits(bits, axis=1).view(np.uint64)
    for query, matches in zip(
        bits,
        MultiIndex.build(codes, substring_bits).within(codes[:20], radius),
        strict=False,
    ):
        assert (
            matches.tolist()
            == np.flatnonzero((bits != query).sum(axis=1) <= radius).tolist()
        )


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(20, 64))[rng.integers(20, size=2000)]
        + rng.normal(size=(2000, 64)) / 3
    )
    quantizer = Quantizer.fit(vectors, 64)
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    assert np.allclose(quantizer.projection.T @ quantizer.projection, np.eye(64))
    centred = vectors - quantizer.mean
    assert (
        np.abs(centred @ quantizer.projection).mean()
        > 1.1 * np.abs(centred @ random_rotation).mean()
    )


def test_recall_and_scores_on_sample_table(spark, large_dir):
    expected = brute_force_neighbours(
        read_rows(large_dir, "embeddings", "vec_id", "embedding")
    )
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in jobs.nearest_embeddings(spark, large_dir).collect()
    }
    matched_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(matched_pairs) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in matched_pairs
    )


def test_search_spans_shards_and_blocks_and_widens_narrow_radius(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_BLOCK", 16 * 12)
    vectors = np.random.default_rng(3).normal(size=(120, 16)).tolist()
    rows = [(25 * i, vector) for i, vector in enumerate(vectors)]
    embeddings_df = make_df(spark, rows, SCHEMA)
    index = neighbours.build_index(embeddings_df, sample_size=50)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    exact_df = neighbours.exact_search(index, queries_df)
    assert (
        set(exact_df.select("query_id", "vec_id").collect())
        == brute_force_neighbours(rows).keys()
    )
    assert (
        index.radius < 64
        and neighbours.recall(neighbours.search(index, queries_df), exact_df) >= 0.9
    )
    widened_results = (
        neighbours.search(replace(index, radius=30), queries_df)
        .select("query_id", "rank")
        .collect()
    )
    assert sorted(widened_results) == [
        (query_id, rank) for query_id in range(0, 3000, 50) for rank in range(1, 6)
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 1.0]),
        (9, [2.0, 2.0]),
        (9, [2.0, 2.0]),
        (3, [2.0**900, 2.0**900]),
        (7, [-1.0, -1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 1.0]),
        *((50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    embeddings_df = make_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS block", "2 AS score", "3 AS query_id"
    )
    actual = neighbours.search(
        neighbours.build_index(embeddings_df), embeddings_df.filter("vec_id % 50 = 0")
    ).collect()
    assert [(*row[:3], round(row.score, 12)) for row in sorted(actual)] == [
        (0, 1, 3, 1),
        (0, 2, 9, 1),
        (0, 3, 7, -1),
    ]
