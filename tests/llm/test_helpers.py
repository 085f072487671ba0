"""Tests for array packing, word splitting, cross-shard counts and connected components."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import arrays, shards
from shelfrank.llm.components import connected_components
from shelfrank.llm.shards import CountPool
from shelfrank.llm.texts import WordCache, Texts, make_text_udf
from shelfrank.session import create_local_dataframe
from shelfrank.shipping import ship_package
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import collect_sorted_rows


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300), max_size=5)
    )
)
def test_pack_unpack_round_trip(lists):
    values = np.array([value for sublist in lists for value in sublist], np.int64)
    offsets = arrays.lengths_to_offsets([len(sublist) for sublist in lists])
    unpacked, unpacked_offsets = arrays.unpack(arrays.pack(values, offsets))
    assert (
        unpacked.tolist() == values.tolist()
        and unpacked_offsets.tolist() == offsets.tolist()
    )


def test_words_respect_text_boundaries_and_hash_by_content():
    similar_words = " ".join(
        "x" * n + suffix for n in range(1, 45) for suffix in ("", "y", "\0")
    )
    texts = [*EDGE_CASE_TEXTS, similar_words]
    words = Texts.of(pa.array(["skipped", *texts, *texts])[1:]).words()
    expected = [re.findall(rb"\S+", (text or "").encode()) for text in texts * 2]
    all_words = [word for doc_words in expected for word in doc_words]
    assert [
        words.raw[start : start + n] for start, n in zip(words.starts, words.lengths)
    ] == all_words
    assert np.diff(words.offsets).tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_text_udf_batches_long_texts_without_truncation(spark):
    sizes = [700_000, 0, 700_000, 3_000_000, 5, 700_000]
    docs = create_documents_df(spark, enumerate("x" * size for size in sizes)).coalesce(
        1
    )
    sizes_udf = make_text_udf(
        spark,
        lambda texts: pa.array([[len(text), len(texts)] for text in texts]),
        "array<long>",
    )
    lengths, batch_sizes = zip(
        *(row[0] for row in docs.select(sizes_udf("text")).collect())
    )
    assert list(lengths) == sizes and max(batch_sizes) < len(sizes)


def test_word_cache_respects_memory_limit(monkeypatch):
    monkeypatch.setattr(WordCache, "MAX_BYTES", 2_000)
    cache = WordCache(str.encode)
    assert (
        all(cache[str(n)] == str(n).encode() for n in range(1_000)) and len(cache) < 20
    )


@pytest.mark.parametrize("team_size", [shards.TEAM_SIZE, 4, 2])
def test_count_pool_sums_counts_across_shards(spark, monkeypatch, team_size):
    ship_package(spark)
    monkeypatch.setattr(shards, "TEAM_SIZE", team_size)
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 300, np.uint64)
    keys_by_shard = [
        rng.choice(keys, size, replace=False) for size in (0, 1, 200, *[300] * 4)
    ]
    pool = CountPool(n_keys=7_000_000, spare_bits=20, n_shards=len(keys_by_shard))
    counts = [
        rng.integers(0, 10**9, (len(shard_keys), 2)) for shard_keys in keys_by_shard
    ]
    requests = pa.concat_tables(
        map(pool.request, range(len(keys_by_shard)), keys_by_shard, counts)
    )

    def answer_with_fan_in_check(bucket_requests):
        assert len(bucket_requests) <= team_size
        return shards._answer_bucket(bucket_requests)

    monkeypatch.setattr(shards, "_answer_bucket", answer_with_fan_in_check)
    responses = pool.answer(spark.createDataFrame(requests)).toArrow()

    expected = Counter()
    for key, count in zip(np.concatenate(keys_by_shard), np.concatenate(counts)):
        expected[key] += count
    assert (
        len(responses["bucket"].unique())
        == {shards.TEAM_SIZE: 7, 4: 4, 2: 2}[team_size]
    )
    for shard, shard_keys in enumerate(keys_by_shard):
        totals = CountPool.totals(
            shard_keys, responses.filter(responses["shard"].to_numpy() == shard), 2
        )
        assert totals.tolist() == [expected[key].tolist() for key in shard_keys]


def test_small_pool_has_a_bucket_per_partition_and_supports_full_hashes(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 50)
    pool = shards.DocumentShards(
        create_documents_df(spark, [(1, "tiny")]), 1 << 20
    ).pool(1, spare_bits=None)
    hashes = np.random.default_rng(0).integers(0, 2**62, 999, np.uint64) * 4
    hashes = np.concatenate([hashes, hashes + 2])
    requests = pool.request(0, hashes, np.ones((len(hashes), 1), int))
    responses = pool.answer(spark.createDataFrame(requests)).toArrow()
    assert len(requests) >= 50 and (CountPool.totals(hashes, responses) == 1).all()


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = random.Random(0).sample(range(100, 140), 40)
    star = [(50, n) for n in range(20, 40)]
    cycle = [(1, 2), (2, 3), (3, 1), (1, 2)]
    pairs = [*zip(path, path[1:]), *star, *cycle]
    edges = create_local_dataframe(
        spark, [(max(p), min(p)) for p in pairs], "node long, neighbour long"
    )
    components = [[1, 2, 3], [*range(20, 40), 50], range(100, 140)]
    assert collect_sorted_rows(connected_components(edges)) == [
        (n, nodes[0]) for nodes in components for n in nodes[1:]
    ]
