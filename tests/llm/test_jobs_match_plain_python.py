"""Compare jobs with plain Python reference implementations on edge-case and sample data."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from shelfrank.llm import jobs, ordinal
from shelfrank.llm.quality_classifier import HASH_BITS, QualityModel, classify_documents
from shelfrank.llm.texts import Texts, chain_hash
from shelfrank.llm.warc_records import train_dictionary
from tests.llm.made_up_corpus import create_documents_df, generate_mixed_texts
from tests.support import collect_sorted_rows, get_sample_folder

LICENSE_FAMILIES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, odd_corpus):
    return odd_corpus if request.param == "odd" else get_sample_folder(request.param)


def read_encoded_texts(folder, table="documents", columns=("doc_id", "text")):
    ids, texts = (
        pq.read_table(f"{folder}/{table}.parquet").select(columns).to_pydict().values()
    )
    return sorted(zip(ids, [(text or "").encode() for text in texts]))


def test_text_counts_match_reference(spark, folder):
    expected = []
    for doc_id, text in read_encoded_texts(folder):
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeat_positions = {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
        stats = (
            len(words),
            len(b"".join(words).decode()),
            len(re.findall(rb"[#*$%&|<>]", text)),
        )
        base_failed = len(words) < 50 or 2 * len(repeat_positions) > len(words)
        expected.append(
            (
                doc_id,
                *stats,
                len(lines) - len(set(lines)),
                len(repeat_positions),
                base_failed,
            )
        )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert (
        collect_sorted_rows(jobs.fertility_verdicts(spark, folder).select(columns))
        == expected
    )


def test_license_family_positions_match_reference(spark, folder):
    expected = []
    for doc_id, text in read_encoded_texts(folder):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.lower())
        matches = {
            start: label
            for phrase, label in LICENSE_FAMILIES.items()
            for start in range(len(words))
            if words[start : start + 1 + phrase.count(" ")] == phrase.encode().split()
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        expected.append(
            (doc_id, len(words), *match_stats, ",".join(sorted(set(matches.values()))))
        )
    assert (
        collect_sorted_rows(jobs.license_report(spark, folder).drop("labels", "score"))
        == expected
    )


def test_shared_line_report_matches_reference(spark, folder):
    docs = [(i, text.split(b"\n")) for i, text in read_encoded_texts(folder)]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in docs:
        for line in lines:
            doc_ids_by_line[line.strip().lower()].add(doc_id)
    shared_lines = [
        key
        for key, ids in doc_ids_by_line.items()
        if len(ids) >= 3 and len(key.decode()) >= 20
    ]
    owner_by_line = {key: max(doc_ids_by_line[key]) for key in shared_lines}
    expected = []
    for doc_id, lines in docs:
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(line.strip().lower(), doc_id) == doc_id
        ]
        digest = hashlib.sha256(b"\n".join(kept_lines)).hexdigest()
        expected.append((doc_id, len(lines), len(lines) - len(kept_lines), digest))
    assert collect_sorted_rows(jobs.shared_line_report(spark, folder)) == expected


def test_archive_records_match_reference(spark, folder):
    first_id_by_html, expected = {}, []
    for page_id, html in read_encoded_texts(folder, "pages", ("page_id", "html")):
        is_revisit = (
            len(html) >= 100 and first_id_by_html.setdefault(html, page_id) != page_id
        )
        record_fields = (
            ("revisit", first_id_by_html[html]) if is_revisit else ("response", None)
        )
        expected.append(
            (page_id, len(html), hashlib.sha256(html).hexdigest(), *record_fields)
        )
    assert collect_sorted_rows(jobs.archive_pages(spark, folder)) == expected


def test_dictionary_training_is_skipped_only_for_too_few_records(caplog):
    records = [b"a made-up record, number %d. " % n * 20 for n in range(7)]
    assert train_dictionary(records[:6], 1_000, 3) == b"" and "too few" in caplog.text
    assert train_dictionary(records, 1_000, 3)
    with pytest.raises(zstandard.ZstdError):
        train_dictionary(records, 10, 3)


def reference_score(text, weights):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", text.lower())
    terms = words + [
        word[:size] for word in words for size in (4, 6, 8) if len(word) > size
    ]
    hashes = Texts.of(pa.array([b" ".join(terms)])).words().hashes().tolist()
    tokens = text.split()
    for token, prev_token in zip(tokens, [None, *tokens]):
        shape_hash = np.array([token != prev_token], np.uint64)
        boundary_chars = re.sub(rb"[a-z\x80-\xff]", b"a", token[:1] + token[-1:])
        for char_class in re.sub(
            rb"[0-9]", b"0", re.sub(rb"[A-Z]", b"A", boundary_chars)
        ):
            shape_hash = chain_hash(shape_hash, char_class)
        hashes += shape_hash.tolist()
    counts = Counter(feature_hash >> 64 - HASH_BITS for feature_hash in hashes)
    return sum(
        weights[feature_id] * math.log1p(300 * n / len(tokens))
        for feature_id, n in counts.items()
    )


def test_quality_predictions_match_reference(spark):
    weights = np.random.default_rng(0).normal(0, 0.05, 1 << HASH_BITS)
    texts = generate_mixed_texts()
    model = QualityModel(np.array([0.0, 1.0, 4.0]), np.array([-1.0, 0.5]), weights)
    expected = []
    for doc_id, text in enumerate((text or "").encode() for text in texts):
        score = reference_score(text, weights)
        p_at_least_fair, p_good = (
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        )
        prediction = (
            (p_at_least_fair + 3 * p_good, p_good, p_good >= 0.5)
            if text.split()
            else (None, None, False)
        )
        expected.append(pytest.approx((doc_id, *prediction)))
    assert (
        collect_sorted_rows(
            classify_documents(create_documents_df(spark, enumerate(texts)), model, 4)
        )
        == expected
    )


def test_ordinal_fit_grows_active_set_until_convergence(monkeypatch):
    monkeypatch.setattr(ordinal, "_NEW_WEIGHTS", 2)
    feature_ids = np.arange(2_000) % 100
    features = ordinal.SparseRows(
        len(feature_ids),
        np.arange(len(feature_ids)),
        feature_ids,
        np.ones(len(feature_ids)),
    )
    weights, thresholds = ordinal.fit_cumulative_link(
        features, feature_ids % 3, 100, l1=0.1
    )
    assert np.count_nonzero(weights) > 60
    assert np.searchsorted(thresholds, weights).tolist() == [
        feature_id % 3 for feature_id in range(100)
    ]
