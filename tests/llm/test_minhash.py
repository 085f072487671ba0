"""Tests for MinHash estimates against exact similarity, and deduplication against brute force."""

import random

import numpy as np
import pytest

from shelfrank.llm.arrays import lengths_to_offsets
from shelfrank.llm.minhash import MinHasher
from shelfrank.llm.minhash_dedup import minhash_duplicates, sketch_documents
from tests.llm.made_up_corpus import create_documents_df
from tests.llm.test_jaccard_join import (
    brute_force_jaccard_join,
    generate_near_duplicate_rows,
)
from tests.support import collect_sorted_rows


def generate_signature_pairs(hasher, intersection_size, union_size, n_pairs=400):
    elements = np.random.default_rng(intersection_size).integers(
        0, 2**64, (n_pairs, union_size), np.uint64
    )
    set_size = (union_size + intersection_size) // 2
    offsets = lengths_to_offsets([set_size] * n_pairs)
    sides = elements[:, :set_size], elements[:, -set_size:]
    return [hasher.minima(side.ravel(), offsets) for side in sides]


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize(
    "shared, union", [(0, 2), (0, 100), (1, 3), (50, 100), (170, 200)]
)
def test_corrected_estimate_is_unbiased_with_theoretical_variance(bits, shared, union):
    hasher = MinHasher(bits=bits)
    left, right = map(
        hasher.signatures, generate_signature_pairs(hasher, shared, union)
    )
    assert left.shape[1] == 32 * bits
    estimates = hasher.estimates(left, right)
    p_collision = 0.5**bits
    p_match = p_collision + (1 - p_collision) * shared / union
    expected_std = np.sqrt(p_match * (1 - p_match) / hasher.n_hashes) / (
        1 - p_collision
    )
    assert estimates.mean() == pytest.approx(shared / union, abs=expected_std / 4)
    assert estimates.std() == pytest.approx(expected_std, rel=0.15)


def test_band_and_estimate_filters_accept_threshold_pairs_and_reject_dissimilar_pairs():
    hasher = MinHasher(threshold=0.85)
    for overlap, pass_rate in (170, 1), (20, 0):
        minima = generate_signature_pairs(hasher, overlap, 200, n_pairs=3_000)
        band_matches = np.equal(*map(hasher.bands, minima))
        assert band_matches.mean() == pytest.approx(
            (overlap / 200) ** hasher.band_rows, abs=0.01
        )
        assert band_matches.any(axis=1).mean() == pytest.approx(
            pass_rate, abs=0.001 * (1 - pass_rate)
        )
        estimates = hasher.estimates(*map(hasher.signatures, minima))
        assert (estimates >= hasher.least_estimate).mean() == pass_rate


@pytest.mark.parametrize("wrong", [{"n_hashes": 100}, {"bits": 0}, {"threshold": 0.01}])
def test_rejects_parameters_that_cannot_meet_false_negative_rate(wrong):
    with pytest.raises(ValueError):
        MinHasher(**wrong)


@pytest.mark.parametrize("size, threshold", [(5, "0.85"), (2, "0.5")])
def test_matches_brute_force_with_small_indexes_and_large_clusters(
    spark, size, threshold
):
    rows = generate_near_duplicate_rows()
    hasher = MinHasher(float(threshold))
    result = minhash_duplicates(
        create_documents_df(spark, rows), size, hasher, 5, index_shingles=2_000
    )
    expected = brute_force_jaccard_join(rows, size, threshold)
    assert collect_sorted_rows(result) == [
        (*row[:3], row[0] == row[2]) for row in expected
    ]


def test_verifies_candidates_with_exact_jaccard_and_handles_edge_case_rows(spark):
    words = [f"w{n}" for n in range(2_000)]
    shuffled = " ".join(random.Random(0).sample(words[:1_700], 1_700))
    rows = [(1, " ".join(words)), (2, shuffled), (3, " ".join(words[301:]))]
    rows += [
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (7, "c"),
        (5, "A  b"),
        (8, None),
        (9, ""),
    ]
    assert collect_sorted_rows(
        minhash_duplicates(create_documents_df(spark, rows), 1, MinHasher(0.85))
    ) == [
        (None, 2, None, True),
        (1, 2_000, 1, True),
        (2, 1_700, 1, False),
        (3, 1_699, 3, True),
        (5, 2, 5, True),
        (7, 1, 7, True),
        (7, 2, 5, False),
        (7, 2, 5, False),
        (8, 0, 8, True),
        (9, 0, 9, True),
    ]


def test_sketch_depends_only_on_shingle_set(spark):
    docs = create_documents_df(spark, enumerate(["a b a b", "B\ta b", None, "a c"]))
    original, equivalent, empty, different = (
        row[2:] for row in collect_sorted_rows(sketch_documents(docs, 2))
    )
    assert (
        original == equivalent != different
        and len(original[2]) == 64
        and empty == (0, None, b"", [])
    )


def test_empty_input_returns_no_components(spark):
    assert minhash_duplicates(create_documents_df(spark, [])).collect() == []
