"""Tests for license scanning: exact phrases, fuzzy notice matching and edge-case rows."""

import random

import pytest

from shelfrank.llm.license_templates import NOTICES, Template
from shelfrank.llm.licenses import scan_licenses
from tests.llm.made_up_corpus import create_documents_df, generate_text
from tests.support import executed_plan, collect_sorted_rows

WORDS = [f"w{n}" for n in range(40)]


def scan_license_spans(spark, texts, *scan_args):
    scanned = scan_licenses(create_documents_df(spark, enumerate(texts)), *scan_args)
    return [
        [tuple(span) for span in spans] for _, _, spans in collect_sorted_rows(scanned)
    ]


def test_edits_shift_alignment_and_lower_score(spark):
    cases = [
        (["a", "b", *WORDS, "c"], [(2, 41, "own", 1.0)]),
        ([*WORDS[:10], "new", "words", *WORDS[10:]], [(0, 41, "own", 0.95)]),
        ([*WORDS[:10], *WORDS[11:20], "other", *WORDS[21:]], [(0, 38, "own", 0.95)]),
        (WORDS * 2, [(0, 39, "own", 1.0), (40, 79, "own", 1.0)]),
        (WORDS[:30], [(0, 29, "own", 0.75)]),
        (WORDS[:29], []),
        ([*WORDS[:20], *"far too many words in between".split(), *WORDS[20:]], []),
        (WORDS[20:] + WORDS[:20], []),
    ]
    texts, expected = zip(*((" ".join(words), spans) for words, spans in cases))
    assert scan_license_spans(spark, texts, [Template("own", " ".join(WORDS))]) == list(
        expected
    )


def word_edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        prev_row, row = row, [i]
        for target_word, diagonal, upper in zip(target, prev_row, prev_row[1:]):
            row.append(
                min(diagonal + (source_word != target_word), upper + 1, row[-1] + 1)
            )
    return row[-1]


def generate_template_variant(rng, positions, new_words):
    words = list(WORDS)
    for pos in sorted(positions, reverse=True):
        new_word = rng.choice(new_words)
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return words


def test_scores_for_scattered_edits_match_reference_edit_distance(spark):
    rng, texts, expected = random.Random(0), [], []
    for offset in range(150):
        words = generate_template_variant(
            rng, rng.sample(range(3, 37, 4), rng.randint(0, 9)), ["new"]
        )
        texts.append(" ".join(["x"] * offset + words + ["y"] * (offset % 3)))
        score = 1 - word_edit_distance(words, WORDS) / len(WORDS)
        expected.append(
            [(offset, offset + len(words) - 1, "own", score)] * (score >= 0.84)
        )
    assert 0 < expected.count([]) < len(texts)
    assert (
        scan_license_spans(spark, texts, [Template("own", " ".join(WORDS))], 3, 4, 0.84)
        == expected
    )


def test_span_score_never_exceeds_reference_edit_similarity(spark):
    rng = random.Random(1)
    texts = [
        generate_template_variant(rng, rng.sample(range(40), n % 12), WORDS)
        for n in range(300)
    ]
    spans_by_doc = scan_license_spans(
        spark, map(" ".join, texts), [Template("own", " ".join(WORDS))]
    )
    assert sum(map(len, spans_by_doc)) > 150
    for words, spans in zip(texts, spans_by_doc):
        for first, last, _, score in spans:
            assert score <= 1 - word_edit_distance(
                words[first : last + 1], WORDS
            ) / len(WORDS)


def test_distinguishes_bsd_licenses_by_clauses(spark):
    preamble = next(notice.text for notice in NOTICES if notice.label == "bsd")
    source = "Redistributions of source code must retain the above copyright notice."
    binary = (
        "Binaries must reproduce it in other materials provided with the distribution."
    )
    endorsement = (
        "Neither the name of the holder nor those of its contributors may be used."
    )
    advertising = "All advertising materials must display an acknowledgement."
    variants = [
        [source, binary],
        [source, binary, endorsement],
        [source, binary, advertising, endorsement],
    ]
    texts = [
        "\n".join(
            [preamble, *(bullet.format(n) + text for n, text in enumerate(clauses, 1))]
        )
        + '\n\nTHIS SOFTWARE IS PROVIDED "AS IS".'
        for bullet in ("{}. ", " * ")
        for clauses in variants
    ]
    labels = [[span[2] for span in spans] for spans in scan_license_spans(spark, texts)]
    assert labels == [["bsd", f"bsd-{n}-clause"] for n in (2, 3, 4)] * 2


def test_verification_rejects_repeated_template_fragment(spark):
    assert scan_license_spans(
        spark, ["w0 w1 w2 " * 20], [Template("own", " ".join(WORDS))]
    ) == [[]]


def test_standard_notices_match_case_insensitively_in_comments(spark):
    texts = [
        f"{generate_text(0, 99)}\n * " + n.text.upper().replace(", ", ",\n * ")
        for n in NOTICES
    ]
    for notice, spans in zip(NOTICES, scan_license_spans(spark, texts)):
        assert (99, notice.label, 1.0) in [
            (first, *label_and_score) for first, _, *label_and_score in spans
        ]


def test_exact_phrases_match_every_occurrence(spark):
    texts = [
        "CC-BY cc by",
        "cc cc\nby",
        "all rights are reserved",
        "cc\xa0by",
        "la la la la",
    ]
    templates = [Template("cc", "cc by", True), Template("la", "la la la", True)]
    starts = [
        [span[0] for span in spans]
        for spans in scan_license_spans(spark, texts, templates)
    ]
    assert starts == [[0, 2], [1], [], [], [0, 1]]


def test_handles_edge_case_rows_without_python_udfs(spark):
    long_text = generate_text(0, 60_000) + " cc by"
    rows = [
        (None, "cc by"),
        (1, None),
        (2, "..."),
        (3, "cc by"),
        (3, "cc by"),
        (4, long_text),
    ]
    scanned = scan_licenses(create_documents_df(spark, rows))
    counts = [
        (doc_id, n_words, len(spans))
        for doc_id, n_words, spans in collect_sorted_rows(scanned)
    ]
    assert counts == [
        (None, 2, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 1),
        (3, 2, 1),
        (4, 60_002, 1),
    ]
    assert not any(
        name in executed_plan(scanned) for name in ("Python", "InArrow", "Pandas")
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_each_duplicate_row_gets_a_result_regardless_of_text_prefix(spark):
    templates = [Template("short", "cc by", True), Template("long", "cc by sa", True)]
    rows = list(
        enumerate([None, "cc", "cc by", "cc by sa", "see cc by", "nothing to find"])
    )
    baseline, tripled = (
        scan_licenses(create_documents_df(spark, rows * n), templates) for n in (1, 3)
    )
    results = collect_sorted_rows(baseline)
    assert [len(spans) for _, _, spans in results] == [0, 0, 1, 2, 1, 0]
    assert collect_sorted_rows(tripled) == sorted(results * 3)


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="template"):
        scan_licenses(create_documents_df(spark, []), [Template("empty", "--")])
