"""Tests for fertility metrics against the reference tokenizers, and for threshold rules."""

import base64
import math
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql.functions import avg, col

from shelfrank.llm import jobs
from shelfrank.llm.bpe import SPLIT_PATTERN
from shelfrank.llm.fertility import (
    FertilityThresholds,
    FertilityCalculator,
    apply_fertility_rules,
)
from shelfrank.llm.texts import Texts
from shelfrank.session import create_local_dataframe
from tests.llm.made_up_corpus import (
    create_documents_df,
    generate_mixed_texts,
    generate_text,
)
from tests.support import collect_sorted_rows, get_sample_folder

PIECES, RANKS = PATHS = [
    jobs.resolve_vocabulary_path(name) for name in jobs.FERTILITY_FILES
]
DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
METRICS = "chars_per_token", "fallback_share", "token_entropy", "collision_entropy"

# Synthetic test sentences, keyed by (script, language).
SENTENCES = {
    (
        "latin",
        "en",
    ): "The old bridge was closed for repairs, so we walked along the river until we "
    "found a small ferry that carried people and bicycles to the market on the other side.",
    (
        "latin",
        "de",
    ): "Die alte Brücke war wegen Bauarbeiten gesperrt, also gingen wir am Fluss "
    "entlang, bis wir eine kleine Fähre fanden, die Menschen und Fahrräder zum Markt brachte.",
    (
        "cyrillic",
        "ru",
    ): "Старый мост закрыли на ремонт, поэтому мы шли вдоль реки, пока не нашли "
    "маленький паром, который перевозил людей и велосипеды на рынок на другом берегу.",
    ("cjk", "ja"): "古い橋は修理のため通行止めだったので、私たちは川沿いを歩き、"
    "人と自転車を向こう岸の市場へ運ぶ小さな渡し船を見つけました。",
}


def reference_metrics(words, tokens, is_byte_fallback):
    counts = Counter(tokens).values()
    total = len(tokens)
    equal_pairs = sum(math.comb(count, 2) for count in counts)
    return (
        len("".join(words)) / total,
        sum(map(is_byte_fallback, tokens)) / total,
        -sum(count / total * math.log2(count / total) for count in counts),
        math.log2(max(1, math.comb(total, 2)) / max(1, equal_pairs)),
    )


def test_metrics_match_reference_tokenizers():
    sp_model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    lines = map(bytes.split, Path(RANKS).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    bpe = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [*generate_mixed_texts(), *SENTENCES.values()]
    metrics = FertilityCalculator(PATHS).measure(Texts.of(pa.array(texts)))
    for text, row in zip(texts, metrics.to_pylist()):
        words = [word.decode() for word in (text or "").encode().split()]
        actual = [row[name] for name in METRICS]
        if not words:
            assert actual == [None] * len(METRICS)
            continue
        bpe_tokens = [
            token for word in words for token in bpe.encode_ordinary(f" {word}")
        ]
        sp_metrics = reference_metrics(
            words, sp_model.encode(" ".join(words)), sp_model.is_byte
        )
        bpe_metrics = reference_metrics(
            words, bpe_tokens, lambda token: "�" in bpe.decode([token])
        )
        assert actual == pytest.approx(
            [(a + b) / 2 for a, b in zip(sp_metrics, bpe_metrics)], abs=1e-9
        )


def test_keeps_prose_in_every_script_and_rejects_noise(spark):
    # Synthetic corrupted or meaningless texts, keyed by the metric that should reject them.
    noise = {
        "chars_per_token": base64.b64encode(bytes(range(256))).decode(),
        "fallback_share": SENTENCES["latin", "en"] + " \U0001faa9\U0001f9ff",
        "token_entropy": "buy now " * 30,
        "collision_entropy": " | ".join(generate_text("menu", 200).split()),
    }
    rows = [(text, lang) for (_, lang), text in SENTENCES.items()]
    rows += [(text, "EN") for text in noise.values()]
    docs = create_local_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], DOCUMENT_SCHEMA
    )
    result = apply_fertility_rules(docs, PATHS, min_words=1, max_repeat_percent=100)
    expected = [(s, None, True) for s, _ in SENTENCES] + [
        ("latin", name, False) for name in noise
    ]
    actual = collect_sorted_rows(result["doc_id", "script", "rejected_by", "kept"])
    assert [row[1:] for row in actual] == expected


def test_most_specific_thresholds_take_precedence(spark):
    accept_all = FertilityThresholds(0, 99, 1, 0)
    reject_all = FertilityThresholds(98, 99, 1)
    thresholds = {
        (None, None): reject_all,
        ("latin", None): accept_all,
        ("latin", "xx"): reject_all,
    }
    rows = [
        (1, generate_text(1, 60), "xx"),
        (2, generate_text(1, 60), None),
        (3, "αβ", "xx"),
    ]
    docs = create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
    result = apply_fertility_rules(docs, PATHS[:1], thresholds, min_words=1)
    assert collect_sorted_rows(result["doc_id", "kept"]) == [
        (1, False),
        (2, True),
        (3, False),
    ]


def test_edge_case_rows_are_evaluated_independently(spark):
    rows = [
        *((doc_id, generate_text(1, 99)) for doc_id in (None, 1, 1)),
        (2, None),
        (3, "x" * 50_000),
    ]
    result = apply_fertility_rules(create_documents_df(spark, rows), PATHS[:1])
    assert collect_sorted_rows(result["doc_id", "n_words", "kept"]) == [
        (None, 99, True),
        (1, 99, True),
        (1, 99, True),
        (2, 0, False),
        (3, 1, False),
    ]
    assert apply_fertility_rules(create_documents_df(spark, []), PATHS).collect() == []


def test_default_thresholds_keep_high_quality_documents(spark):
    folder = get_sample_folder("sf0.01")
    result = jobs.fertility_verdicts(spark, folder).filter("NOT base_failed")
    labeled = result.join(jobs.read_quality_labels(spark, folder, "labels"), "doc_id")
    pass_rates = dict(
        labeled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_long_unicode_space_run_is_one_word_and_does_not_crash_tokenizers(spark):
    texts = [
        f"a{space * 1_100_000}b"
        for space in ("\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}")
    ]
    result = apply_fertility_rules(create_documents_df(spark, enumerate(texts)), PATHS)
    assert (
        collect_sorted_rows(result["n_words", "word_chars", "kept"])
        == [(1, 1_100_002, False)] * 2
    )
