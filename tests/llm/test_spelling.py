"""Tests for variable-length n-grams and spelling variant groups against brute-force references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfrank.llm import spelling
from shelfrank.llm.spelling import count_words, group_variants, word_occurrences
from shelfrank.llm.variable_grams import GramDictionary, GramIndex, Spelled
from shelfrank.session import create_local_dataframe
from tests.llm.made_up_corpus import create_documents_df, generate_text
from tests.support import collect_sorted_rows

CONFLICTING_COLUMNS = "form root block length low high best index n_near count".split()


def create_vocabulary_df(spark, rows):
    df = create_local_dataframe(spark, rows, "word string, n long").coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("in the way")))


def generate_similar_words():
    """Generate word counts with many ties, using a small alphabet so most words have neighbors."""
    rng = random.Random(0)
    lengths = rng.choices(range(11), k=2_500)
    words = {
        "".join(rng.choices("abé\U0001d4b3", [9, 5, 1, 1], k=length))
        for length in lengths
    }
    return {word: rng.choice([1, 9, 10, 100, 1_000, 10_000]) for word in sorted(words)}


def generate_single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {
        a + char + b[n:] for a, b in splits for char in ["", *alphabet] for n in (0, 1)
    } - {word}


def reference_spelling_groups(counts):
    alphabet = set("".join(counts))
    forms = {}
    n_neighbors = {}
    for word, n in counts.items():
        neighbors = sorted(
            generate_single_edits(word, alphabet) & set(counts),
            key=lambda w: (-counts[w], w),
        )
        n_neighbors[word] = len(neighbors)
        forms[word] = (
            neighbors[0] if neighbors and counts[neighbors[0]] >= 10 * n else None
        )

    def find_root(word):
        return word if forms[word] is None else find_root(forms[word])

    return sorted(
        (w, f, find_root(w), counts[w], n_neighbors[w], counts.get(f))
        for w, f in forms.items()
    )


@pytest.fixture(scope="module", params=[(2, 4, 40), (1, 6, 300), (3, 3, 9)], ids=str)
def fitted(request, spark):
    vocabulary_df = create_vocabulary_df(spark, generate_similar_words().items())
    return request.param, GramDictionary.fit(vocabulary_df, *request.param)


def extract_ngram_keys(dictionary, words):
    keys, offsets, max_affected = dictionary.decompose(Spelled.of(pa.array(words)))
    return [
        word_keys.tolist() for word_keys in np.split(keys, offsets[1:-1])
    ], max_affected


def test_decomposes_words_into_maximal_ngrams(fitted):
    (min_length, max_length, max_frequent), dictionary = fitted
    padded = [f"^{word}$" for word in generate_similar_words()]
    lengths = range(min_length, max_length)
    counts = Counter(
        w[i : i + n] for w in padded for n in lengths for i in range(len(w) - n)
    )
    frequent = {
        gram for gram, n in counts.items() if n > len("".join(padded)) // max_frequent
    }

    expected = []
    for word in padded:
        prev_end = 0
        for start in range(len(word) - min_length + 1):
            end = start + min_length
            while word[start:end] in frequent:
                end += 1
            expected += [word[start:end]] * (end > prev_end)
            prev_end = end
    keys = [
        key
        for word_keys in extract_ngram_keys(dictionary, list(generate_similar_words()))[
            0
        ]
        for key in word_keys[1:]
    ]
    assert len(keys) == len(expected)
    assert len(set(zip(keys, expected))) == len(set(keys)) == len(set(expected))
    assert {len(gram) for gram in expected} >= {max(2, min_length), max_length}


def test_ngrams_affected_by_single_edit_stay_within_bound(fitted):
    for word in list(generate_similar_words())[::5]:
        (word_keys, *edited_keys), max_affected = extract_ngram_keys(
            fitted[1], [word, *generate_single_edits(word, "abéz")]
        )
        assert (
            max((Counter(word_keys) - Counter(keys)).total() for keys in edited_keys)
            <= max_affected[0]
        )


def test_index_finds_each_single_edit_pair_exactly_once(fitted):
    words = sorted(generate_similar_words(), key=len)
    index = GramIndex(Spelled.of(pa.array(words)), np.zeros(len(words)), fitted[1])
    batches = index.near_pairs(np.arange(len(words)))
    actual = [
        sorted([words[a], words[b]]) for batch in batches for a, b, _ in zip(*batch)
    ]
    vocabulary = set(words)
    alphabet = set("".join(words))
    expected = [
        [a, b]
        for a in words
        for b in generate_single_edits(a, alphabet) & vocabulary
        if a < b
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("block_words", [3, 60, 10_000])
def test_variant_groups_match_brute_force(spark, block_words):
    counts = generate_similar_words() | Counter(generate_text(1, 3_000).split())
    expected = reference_spelling_groups(counts)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    actual_df = group_variants(
        create_vocabulary_df(spark, counts.items()), block_words=block_words
    )
    assert collect_sorted_rows(actual_df) == expected


def test_common_prefix_and_suffix_do_not_skew_blocks(spark):
    vocabulary_df = spark.range(5_000).selectExpr(
        "concat('international', id, 'isation') word", "1L n"
    )
    block_sizes_df = (
        spelling._assign_blocks(vocabulary_df, 100).groupBy("block").count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 100


def test_group_variants_handles_edge_cases(spark):
    long_word = "ab" * 100_000
    rows = [
        ("colour", 10),
        ("colour", 10),
        ("color", 2),
        (None, 5),
        ("colours", None),
        ("x", 0),
    ]
    assert collect_sorted_rows(
        group_variants(
            create_vocabulary_df(spark, [*rows, (long_word, 30), (long_word[1:], 3)])
        )
    ) == [
        (long_word, None, long_word, 30, 1, None),
        (long_word[1:], long_word, long_word, 3, 1, 30),
        ("color", "colour", "colour", 2, 1, 20),
        ("colour", None, "colour", 20, 1, None),
    ]
    assert group_variants(create_vocabulary_df(spark, [])).collect() == []


def test_counts_long_alphabetic_tokens_occurring_at_least_twice(spark):
    texts = ["Écolière, ÉCOLIèRE écolière", None, "", "shorts shorts 9letters_letters"]
    docs = create_documents_df(spark, [*enumerate(texts), (None, "letters " * 50_000)])
    assert collect_sorted_rows(count_words(word_occurrences(docs))) == [
        ("letters", 50_002),
        ("Écolière", 2),
    ]
