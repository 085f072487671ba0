"""Tests for cross-entropy difference against a Counter-based reference n-gram model."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import median

from shelfrank.llm import jobs
from shelfrank.llm.lm_scoring import cross_entropy_difference
from shelfrank.session import create_local_dataframe
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import executed_plan, collect_sorted_rows, get_sample_folder


def reference_losses(rows, target_ids, order, min_count=2, prior=20.0):
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    in_target = [doc_id is not None and doc_id in target_ids for doc_id, _ in rows]
    word_counts = Counter(
        word
        for words, is_target in zip(doc_words, in_target)
        if is_target
        for word in words
    )
    vocabulary = {word for word, count in word_counts.items() if count >= min_count}
    doc_tokens = [
        [w if w in vocabulary else "?" for w in words] + ["end"] for words in doc_words
    ]
    doc_ngrams = [
        list(zip(*((["start"] * lag + tokens) for lag in range(order))))
        for tokens in doc_tokens
    ]

    def count_ngrams(ngrams):
        counts = Counter(ngram[:n] for ngram in ngrams for n in range(1, order + 1))
        return counts + Counter(
            ("any", *ngram[1:n]) for ngram in ngrams for n in range(1, order + 1)
        )

    def compute_loss(doc_idx, model, leave_out):
        held_out = count_ngrams(doc_ngrams[doc_idx] if leave_out else [])
        bits = 0.0
        for ngram in doc_ngrams[doc_idx]:
            probability = 1 / (len(vocabulary) + 2)
            for n in range(1, order + 1):
                ngram_count, context_count = (
                    model[k] - held_out[k] for k in (ngram[:n], ("any", *ngram[1:n]))
                )
                weight = (
                    prior * math.sqrt(1 + context_count)
                    if n > 1
                    else len(vocabulary) + 2
                )
                probability = (ngram_count + weight * probability) / (
                    context_count + weight
                )
            bits -= math.log2(probability)
        return bits / len(doc_ngrams[doc_idx])

    background = count_ngrams([ngram for ngrams in doc_ngrams for ngram in ngrams])
    target = count_ngrams(
        [
            ngram
            for ngrams, is_target in zip(doc_ngrams, in_target)
            if is_target
            for ngram in ngrams
        ]
    )
    return [
        (
            doc_id,
            len(doc_tokens[i]),
            compute_loss(i, target, in_target[i]),
            compute_loss(i, background, True),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "order, target_ids",
    [(1, [2, 20, 21]), (2, range(0, 60, 2)), (3, [*range(30), 4, None]), (2, [])],
)
def test_losses_match_reference(spark, order, target_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 20, 40) for n in range(24)),
        generate_text(0, 6_000),
    ]
    rows = list(enumerate(texts))
    rows = [(None, "a row without an id"), *sorted([*rows, rows[20]])]
    targets = create_local_dataframe(spark, zip(target_ids), "doc_id long")
    scored = cross_entropy_difference(
        create_documents_df(spark, rows), targets, order, shard_bytes=9_000
    )
    actual = collect_sorted_rows(
        scored.select("doc_id", "n_tokens", "target_loss", "background_loss", "score")
    )
    expected = [
        (*row, row[2] - row[3]) for row in reference_losses(rows, target_ids, order)
    ]
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected]


def test_empty_input_returns_no_scores(spark):
    targets = spark.range(3).toDF("doc_id")
    assert (
        cross_entropy_difference(create_documents_df(spark, []), targets).collect()
        == []
    )


def test_junk_scores_worse_and_text_is_shuffled_once(spark):
    folder = get_sample_folder("sf0.01")
    scores = jobs.cross_entropy_scores(spark, folder)
    assert executed_plan(scores).count("documents.parquet") == 1
    labeled = scores.join(jobs.read_ratings(spark, folder), "doc_id")
    median_by_grade = dict(labeled.groupBy("grade").agg(median("score")).collect())
    assert median_by_grade[jobs.CLEAN] + 0.3 < median_by_grade[jobs.JUNK]
