"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from missionlake.llm import near_duplicates, tiles
from missionlake.llm.minhash import MinHash
from tests.conftest import force_large_table_paths
from tests.llm.texts import EDGE_CASE_TEXTS, make_df, random_text, random_words


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def expected_duplicate_groups(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in sorted(groups.items())
    ]


def corpus():
    """Build a transitive chain, a large near-threshold group, texts sharing a passage, and pairs at and just below the threshold."""
    rng = random.Random(1)
    chain_words = random_words(400, "chain")
    base_words = random_words(80, "crowd")
    passage = random_words(40, "passage")
    chain = [chain_words[start : start + 104] for start in range(0, 290, 12)]
    variants = [
        [f"{word}{n}" if rng.random() < 0.03 else word for word in base_words]
        for n in range(80)
    ]
    shared_passage_docs = [
        passage + random_words(14, n // 2) + random_words(n % 2, "tail")
        for n in range(60)
    ]
    threshold_pairs = [
        random_words(size, f"pair {n}") for n in range(20) for size in (44, 34 - n % 2)
    ]
    texts = [
        *map(" ".join, chain + variants + shared_passage_docs + threshold_pairs),
        *EDGE_CASE_TEXTS * 2,
        *["A\tcopy", "a  COPY"] * 30,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize("size", ["in one tile", "across tiles", "crowded"])
def test_clusters_match_brute_force_regardless_of_tiling(spark, monkeypatch, size):
    if size != "in one tile":
        monkeypatch.setattr(tiles, "BLOCK_WEIGHT", 600)
    if size == "crowded":
        monkeypatch.setattr(near_duplicates, "CROWD", 3)
        force_large_table_paths(monkeypatch)
    actual_df = near_duplicates.cluster_near_duplicates(make_df(spark, corpus()))
    assert sorted(actual_df.drop("text_hash").collect()) == expected_duplicate_groups(
        corpus()
    )


def test_tiles_cover_all_pairs_with_different_labels(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_WEIGHT", 5)
    labels = {node: 0 if node % 4 else node for node in range(80)}
    members_df = make_df(spark, labels.items(), "node long, label long").selectExpr(
        "*", "0L AS group", "1L AS weight"
    )
    tiled_rows = tiles.tile_across_blocks(
        tiles.find_unresolved_groups(members_df, 80)
    ).collect()
    covered_pairs = {
        (a.node, b.node) for a in tiled_rows for b in tiled_rows if a.tile == b.tile
    }
    assert all(
        (a, b) in covered_pairs
        for a, b in combinations(labels, 2)
        if labels[a] != labels[b]
    )
    assert max(Counter(row.tile for row in tiled_rows).values()) < 25


def test_handles_duplicate_and_null_ids_long_texts_and_column_name_conflicts(spark):
    long_text = random_text(150_000, 1)
    short_text = random_text(30, 2)
    retained_rows = [
        (1, long_text),
        (1, long_text),
        (2, short_text),
        (None, "alone without an id"),
        (5, None),
        (6, None),
    ]
    dropped_rows = [
        (2, f"{long_text} and more"),
        (None, short_text),
        (7, f"{short_text} more"),
    ]
    docs_df = make_df(spark, retained_rows + dropped_rows).selectExpr(
        "*", "1 AS node", "2 AS text_hash", "3 AS kept", "4 AS _finding"
    )
    actual_df = near_duplicates.remove_near_duplicates(docs_df)
    assert Counter(actual_df.collect()) == Counter(
        (*row, 1, 2, 3, 4) for row in retained_rows
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(("shared", "own"), [(0, 50), (40, 30), (6, 1), (300, 50)])
def test_minhash_is_unbiased_and_band_collision_rate_matches_theory(bits, shared, own):
    minhash = MinHash(shingle_words=1, bits=bits)
    num_pairs = 300
    jaccard = shared / (shared + 2 * own)
    word_ranges = range(shared + own), range(own, shared + 2 * own)
    texts = [
        " ".join(f"{pair}-{word}" for word in word_range)
        for pair in range(num_pairs)
        for word_range in word_ranges
    ]
    minima = minhash.minima(*minhash.sets(pa.array(texts)))
    signatures = minhash.signatures(minima)
    band_keys = minhash.band_keys(minima)
    estimates = np.diag(minhash.similarity(signatures[::2], signatures[1::2]))
    mismatch_prob = (1 - jaccard) * (1 - 0.5**bits)
    assert signatures[0].nbytes == 32 * bits
    assert estimates.mean() == pytest.approx(jaccard, abs=0.012)
    assert estimates.std() == pytest.approx(
        (mismatch_prob * (1 - mismatch_prob) / 256) ** 0.5 / (1 - 0.5**bits), rel=0.15
    )
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(
        jaccard**4, abs=0.015
    )
