"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import jobs, suffix_arrays, suffix_dedup
from shelfrank.llm.arrays import unpack
from shelfrank.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.made_up_corpus import (
    create_documents_df,
    generate_mixed_texts,
    generate_text,
)
from tests.support import collect_sorted_rows, get_sample_folder

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9, b"a" * 33]), max_size=40
)


def reference_suffix_dedup(rows, window_size):
    seen, results = set(), []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        raw = (text or "").encode()
        duplicate_mask = bytearray(len(raw))
        for start in range(len(raw) - window_size + 1):
            if raw[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(raw[start : start + window_size])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(raw, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(raw),
                [m.span() for m in re.finditer(b"\1+", duplicate_mask)],
                deduplicated,
            )
        )
    return sorted(
        results, key=lambda row: [(value is not None, value) for value in row]
    )


@settings(deadline=None, max_examples=60)
@given(REPETITIVE_CHUNKS.map(b"".join), st.sampled_from([3, 8, 16, 20, 100]))
def test_suffix_and_lcp_arrays_match_brute_force(raw, depth):
    suffix_array = suffix_arrays.build_suffix_array(raw, depth)
    prefixes = [
        raw[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(raw))) and prefixes == sorted(
        prefixes
    )
    lcp = suffix_arrays.build_lcp_array(
        raw, suffix_array, np.argsort(suffix_array), depth
    )
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)
    ]


@pytest.mark.parametrize("depth", [4, 11])
def test_merging_runs_flags_all_but_first_occurrence_as_duplicates(depth):
    rng = random.Random(depth)
    raw, runs, group_ids, expected = bytes(rng.choices(b"\0\xf0", k=4_000)), [], [], []
    for group_id, n_runs in enumerate([1, 7, 2, 1, 12]):
        starts = rng.sample(range(len(raw) - depth), 150 * n_runs)
        group_runs = [
            {raw[pos : pos + depth]: pos for pos in starts[n::n_runs]}
            for n in range(n_runs)
        ]
        runs += [[pos for _, pos in sorted(run.items())] for run in group_runs]
        group_ids += [group_id] * n_runs
        merged = sorted(entry for run in group_runs for entry in run.items())
        expected += [curr[1] for prev, curr in pairwise(merged) if prev[0] == curr[0]]
    args = (
        np.concatenate(runs),
        np.array([len(run) for run in runs]),
        np.array(group_ids),
    )
    assert sorted(
        suffix_arrays.find_duplicates_across_runs(raw, *args, depth)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "size, shard_bytes", [(100, 9_000), (100, 10**7), (17, 30_000), (2, 90_000)]
)
def test_removes_duplicate_substrings_after_first_occurrence(spark, size, shard_bytes):
    texts = generate_mixed_texts()
    rows = list(zip(random.Random(1).sample(range(-99, 999), len(texts)), texts))
    rows += [
        (None, "b" * 150),
        (None, None),
        (2**62, "b" * 100),
        (5_000, "c" * 101),
        *rows[:9],
    ]
    deduplicated_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), size, shard_bytes
    )
    assert collect_sorted_rows(deduplicated_df) == reference_suffix_dedup(rows, size)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert collect_sorted_rows(
        remove_duplicate_substrings(create_documents_df(spark, rows))
    ) == reference_suffix_dedup(rows, 100)


def test_report_counts_removed_bytes_and_spans_on_sample_data(spark):
    folder = get_sample_folder("sf0.001")
    rows = (
        jobs.read_quality_labels(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_sorted_rows(jobs.repeated_string_report(spark, folder)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in reference_suffix_dedup(rows, 100)
    ]


@pytest.mark.parametrize("common_bytes", [81, 250])
def test_common_line_does_not_skew_buckets_as_corpus_grows(
    spark, monkeypatch, common_bytes
):
    line = generate_text("common", 99)[:common_bytes]
    original_merged = suffix_dedup._merged
    max_bucket_sizes = {}

    def record_max_bucket_size(messages, merge):
        arrow_messages = messages.toArrow()
        runs = arrow_messages.select(["bucket", "suffixes"]).drop_null()
        bucket_sizes = np.bincount(runs["bucket"], np.diff(unpack(runs["suffixes"])[1]))
        max_bucket_sizes[n_docs] = max(
            bucket_sizes.max(), max_bucket_sizes.get(n_docs, 0)
        )
        return original_merged(spark.createDataFrame(arrow_messages), merge)

    monkeypatch.setattr(suffix_dedup, "_merged", record_max_bucket_size)
    for n_docs in (300, 4_800):
        texts = (
            f"{generate_text(n, 20)}\n{line * (n % 3 == 0)}\n{generate_text(~n, 20)}"
            for n in range(n_docs)
        )
        rows = list(enumerate(texts))
        deduplicated_df = remove_duplicate_substrings(
            create_documents_df(spark, rows), shard_bytes=20_000
        )
        assert collect_sorted_rows(deduplicated_df) == reference_suffix_dedup(rows, 100)
    assert max_bucket_sizes[4_800] < 1.5 * max_bucket_sizes[300]
