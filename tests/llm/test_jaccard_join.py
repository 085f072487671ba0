"""Tests for T-occurrence search and the Jaccard join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import linking
from shelfrank.llm.arrays import lengths_to_offsets
from shelfrank.llm.divide_skip import InvertedIndex, merge_skip
from shelfrank.llm.jaccard_join import near_duplicates, deduplicate_by_component
from shelfrank.llm.minhash_dedup import minhash_duplicates
from tests.llm.made_up_corpus import (
    create_documents_df,
    apply_random_edits,
    generate_mixed_texts,
    generate_text,
)
from tests.support import executed_plan, collect_sorted_rows


def brute_force_jaccard_join(rows, shingle_size, threshold):
    shingles = []
    for _, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingles.append(
            {
                words[i : i + shingle_size]
                for i in range(max(1, len(words) - shingle_size + 1))
            }
            - {()}
        )
    components, degrees = [doc_id for doc_id, _ in rows], Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and Fraction(
            overlap, len(shingles[a]) + len(shingles[b]) - overlap
        ) >= Fraction(threshold):
            degrees.update((a, b))
            low, high = sorted((components[a], components[b]))
            components = (
                [low if label == high else label for label in components]
                if low < high
                else components
            )
    return sorted(
        (row[0], len(shingles[n]), components[n], degrees[n])
        for n, row in enumerate(rows)
    )


def generate_near_duplicate_rows():
    """Generate rows of mixed texts, an edit chain, dense and sparse clusters, and templated pages."""
    chain = [generate_text("chain", 150)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 2))
    dense_cluster = [
        apply_random_edits(generate_text("crowd", 90), n % 130, 1) for n in range(150)
    ]
    sparse_cluster = [
        apply_random_edits(generate_text("loose", 120), n, 1 + n % 4)
        for n in range(120)
    ]
    pages = [
        f"{generate_text('template', 80)} {generate_text(n % 50, n % 30)}"
        for n in range(80)
    ]
    texts = [*generate_mixed_texts(), *chain, *dense_cluster, *sparse_cluster, *pages]
    return list(zip(random.Random(1).sample(range(-99, 999), len(texts)), texts))


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 25), min_size=1), max_size=7), st.integers(1, 7))
def test_merge_skip_finds_values_meeting_min_count(posting_lists, min_count):
    values = [value for postings in posting_lists for value in sorted(postings)]
    bounds = pairwise(lengths_to_offsets([len(postings) for postings in posting_lists]))
    expected = sorted(
        value for value, count in Counter(values).items() if count >= min_count
    )
    assert list(merge_skip(values, bounds, min_count)) == expected


def test_inverted_index_counts_overlaps_across_pages():
    rng = random.Random(0)
    sizes = rng.choices(range(1, 300), k=300)
    sets = [{int(rng.paretovariate(0.4)) % 999 for _ in range(size)} for size in sizes]
    tokens = np.array([token for token_set in sets for token in token_set], np.uint64)
    index = InvertedIndex(
        tokens, lengths_to_offsets([len(token_set) for token_set in sets])
    )
    for query in [*sets[:150], {10**6}]:
        min_overlap, candidates = rng.randint(1, len(query)), range(
            rng.randrange(99), rng.randrange(301)
        )
        matches = index.search(
            np.array(sorted(query), np.uint64), min_overlap, candidates
        )
        overlaps = [(set_id, len(sets[set_id] & query)) for set_id in candidates]
        assert list(zip(*matches)) == [
            pair for pair in overlaps if pair[1] >= min_overlap
        ]


@pytest.mark.parametrize("count_links", [False, True])
@pytest.mark.parametrize("size, threshold", [(5, "0.8"), (1, "0.3")])
def test_matches_brute_force_with_small_shards_and_indexes(
    spark, size, threshold, count_links
):
    rows = generate_near_duplicate_rows()
    size_limits = {"shard_bytes": 50_000, "index_shingles": 2_000}
    joined = near_duplicates(
        create_documents_df(spark, rows),
        size,
        float(threshold),
        count_links,
        **size_limits,
    )
    assert collect_sorted_rows(joined) == [
        row[: 3 + count_links]
        for row in brute_force_jaccard_join(rows, size, threshold)
    ]


@pytest.mark.parametrize("operator", [near_duplicates, minhash_duplicates])
def test_near_duplicate_shuffle_volume_and_search_count_are_bounded(
    spark, monkeypatch, operator
):
    n_shuffled = spark.sparkContext.accumulator(0)
    n_searches = spark.sparkContext.accumulator(0)
    original_linker = linking._Linker

    def instrumented_search(search, sets, n_indexed):
        n_shuffled.add(len(sets))
        find_matches = search(sets, n_indexed)
        return lambda query: n_searches.add(1) or find_matches(query)

    monkeypatch.setattr(
        linking,
        "_Linker",
        lambda search, *args: original_linker(
            partial(instrumented_search, search), *args
        ),
    )
    variants = [
        apply_random_edits(generate_text("crowd", 200), n, 1) for n in range(3_000)
    ]
    templated = [
        f"{generate_text('template', 140)} {generate_text(n, 40)}" for n in range(1_500)
    ]
    components = operator(
        create_documents_df(spark, enumerate(variants + templated)),
        index_shingles=20_000,
    )
    assert [row[2] for row in collect_sorted_rows(components)] == [0] * 3_000 + list(
        range(3_000, 4_500)
    )
    assert n_shuffled.value < 2 * 4_500 and n_searches.value < 4_500


def test_links_near_duplicates_larger_than_index_limit(spark):
    texts = [apply_random_edits(generate_text(n // 2, 300), n, 1) for n in range(20)]
    components = near_duplicates(
        create_documents_df(spark, enumerate(texts)), index_shingles=50
    )
    assert [row[2] for row in collect_sorted_rows(components)] == [
        n // 2 * 2 for n in range(20)
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    joined = near_duplicates(
        create_documents_df(spark, rows), 1, threshold=0.85, count_links=True
    )
    assert collect_sorted_rows(joined) == [(1, 20, 1, 1), (2, 17, 1, 1), (3, 16, 3, 0)]


def test_large_duplicate_group_uses_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "string(id * (id % 3) * 3 + id % 3) text"
    )
    components = near_duplicates(docs, count_links=True, shard_bytes=50_000)
    assert "skew=true" in executed_plan(components)
    assert collect_sorted_rows(components) == [
        (n, 1, n, 0) if n % 3 else (n, 1, 0, 2_999) for n in range(9_000)
    ]


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a b"), (7, "a b"), (7, "a b"), (5, "A  b"), (8, None), (9, None)]
    assert collect_sorted_rows(
        near_duplicates(create_documents_df(spark, rows), count_links=True)
    ) == [
        (None, 1, None, 0),
        (5, 1, 5, 2),
        (7, 1, 5, 2),
        (7, 1, 5, 2),
        (8, 0, 8, 0),
        (9, 0, 9, 0),
    ]


def test_empty_input_returns_no_components(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []


def test_deduplicate_by_component_avoids_text_shuffle_when_ids_are_unique(spark):
    docs = create_documents_df(spark, [(1, "a b"), (2, "a b"), (3, "c"), (None, "a b")])
    deduplicated = deduplicate_by_component(docs, near_duplicates(docs))
    assert "Exchange hashpartitioning" not in executed_plan(deduplicated)
    assert [row[0] for row in collect_sorted_rows(deduplicated)] == [None, 1, 3]
