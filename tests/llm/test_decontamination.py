"""Tests for approximate matching against a dynamic programming edit distance reference."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from shelfrank.llm import jobs, pieces
from shelfrank.llm.decontamination import (
    find_contamination,
    expand_items_with_lines,
    drop_contaminated_documents,
)
from shelfrank.llm.pieces import SegmentIndex, edit_distances, segment_items
from shelfrank.llm.texts import Texts
from shelfrank.session import create_local_dataframe
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_sorted_rows, get_sample_folder


def reference_edit_distances(pattern, text):
    column = list(range(len(pattern) + 1))
    distances = []
    for symbol in text:
        previous_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = previous_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, previous_column[row + 1] + 1, column[-1] + 1)
            )
        distances.append(column[-1])
    return distances


def create_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distances_match_reference(pattern, text):
    assert list(edit_distances(pattern, text)) == reference_edit_distances(
        pattern, text
    )


@pytest.mark.parametrize(
    "rate, block_bytes", [(0.2, 9_999), (0.2, 400), (0, 9_999), (0.5, 9_999)]
)
def test_finds_all_matches_within_edit_budget(spark, rate, block_bytes):
    items = [
        generate_text(f"item {size}", size) for size in (2, 5, 6, 10, 15, 30, 200, 80)
    ]
    variants = [
        apply_random_edits(item, n, min(n, item.count(" ")))
        for item in items
        for n in (0, 1, 3, 7, 17)
    ]
    texts = [
        f"{generate_text(n, n % 3 * 9)} {variant} {generate_text(-n, n % 2 * 9)}"
        for n, variant in enumerate(variants)
    ]
    item_words = items[-1].split()
    texts += [
        " ".join(item_words[:40]),
        " ".join(item_words[40:]),
        f"{variants[-3]} {items[-1]} {items[3]}",
    ]

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(str.split, items)):
            distances = reference_edit_distances(item, text.split())
            if min(distances) <= int(rate * len(item)):
                best_match = min(distances), distances.index(min(distances))
                expected.append((doc_id, item_id, *best_match, len(item) < 5))
    docs_df = create_documents_df(spark, enumerate(texts))
    matches_df = find_contamination(
        docs_df,
        create_benchmark_df(spark, enumerate(items)),
        rate,
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(matches_df.drop("text_hash")) == expected


@pytest.mark.parametrize("block_bytes", [8 << 20, 100], ids=["broadcast", "joined"])
def test_decontamination_handles_edge_case_rows(spark, block_bytes):
    # Synthetic question, not taken from a real benchmark.
    item = "Which café stands next to the old harbour?"
    reformatted = "“WHICH  CAFÉ—stands next\nto the old harbour”"
    items_df = create_benchmark_df(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?")]
    )
    clean = [(None, "clean"), (1, "clean"), *enumerate(EDGE_CASE_TEXTS, 10)]
    contaminated = [
        (None, item),
        (1, reformatted),
        (1, reformatted),
        (2, f"{generate_text(0, 200_000)} {item}"),
    ]
    docs_df = create_documents_df(spark, clean + contaminated)
    matches_df = find_contamination(docs_df, items_df, block_bytes=block_bytes)
    assert collect_sorted_rows(
        matches_df.filter("item_id = 1")["doc_id", "n_edits"]
    ) == [(i, 0) for i, _ in contaminated]
    assert matches_df.filter("item_id IS NULL").count() == len(contaminated)
    assert collect_sorted_rows(
        drop_contaminated_documents(docs_df, matches_df)
    ) == collect_sorted_rows(create_documents_df(spark, clean))
    assert find_contamination(docs_df, create_benchmark_df(spark, [])).collect() == []
    assert (
        find_contamination(
            create_documents_df(spark, []), items_df, block_bytes=block_bytes
        ).collect()
        == []
    )


def test_line_expansion_matches_long_lines_individually(spark):
    lines = [
        generate_text("long", 8),
        generate_text("short", 7),
        generate_text("rest", 30),
    ]
    items_df = create_benchmark_df(spark, [(1, "\n".join(lines)), (2, None)])
    docs_df = create_documents_df(spark, enumerate(lines[:2]))
    assert find_contamination(docs_df, items_df).collect() == []
    assert collect_sorted_rows(
        find_contamination(docs_df, expand_items_with_lines(items_df))[
            "doc_id", "item_id"
        ]
    ) == [(0, 1)]


def test_report_flags_sample_documents_containing_benchmark_items(spark):
    data_dir = get_sample_folder("sf0.01")
    items, docs = (
        jobs.read_quality_labels(spark, data_dir, t).collect()
        for t in ("benchmark", "documents")
    )
    item_pattern = re.compile("|".join(re.escape(item.text) for item in items))
    exact_match_ids = {doc.doc_id for doc in docs if item_pattern.search(doc.text)}
    report = jobs.contamination_report(spark, data_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert (
        len(report) == len(docs) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    assert len(flagged_ids - exact_match_ids) <= 2


def test_reports_short_and_unspaced_items(spark, tmp_path):
    # Synthetic questions, not taken from a real benchmark.
    chinese = "一列火车每小时行驶六十公里，三小时后它行驶了多少公里？"
    thai = "เมืองหลวงของประเทศนี้คือเมืองอะไร"
    english = ["Define photosynthetic quantum yield", "Name the largest known moon"]
    items = [chinese, thai, *english, "水"]
    texts = [
        f"今天的作业是{chinese}请明天交",
        f"题目：{chinese.replace('六', '八').replace('，', ' ')}",
        f"คำถาม{thai}ครับ",
        "First, define photosynthetic quantum yield.",
        "Name the smallest known moon",
        "我想喝水",
        "Define photosynthetic quantum efficiency",
    ]
    for name, key, values in ("benchmark", "item_id", items), (
        "documents",
        "doc_id",
        texts,
    ):
        pq.write_table(
            pa.table({key: range(len(values)), "text": values}),
            tmp_path / f"{name}.parquet",
        )
    assert collect_sorted_rows(jobs.contamination_report(spark, tmp_path)) == [
        (0, True, 1, 0, 0, 0),
        (1, True, 1, 0, 0, 1),
        (2, True, 1, 0, 1, 0),
        (3, True, 1, 1, 2, 0),
        (4, True, 1, 0, 3, 1),
        (5, True, 1, 1, 4, 0),
        (6, False, 0, 0, None, None),
    ]
    retained_df = corpus_pipeline.drop_benchmark_leaks(
        spark, create_documents_df(spark, enumerate(texts)), tmp_path
    )
    assert [row[0] for row in collect_sorted_rows(retained_df)] == [3, 5, 6]


def test_common_prefix_is_excluded_from_segment_keys():
    prefix = "which of the following is"
    texts = [f"{prefix} {generate_text(n, 6 + n % 20)}" for n in range(1_600)]
    items = pa.table(
        {"item_id": range(1_600), "text": texts, "is_short": [False] * 1_600}
    )
    keys = {
        key
        for item_keys in segment_items(items, 0.2)["keys"].to_pylist()
        for key in item_keys
    }
    ngram_hashes = pieces._iter_ngram_hashes(
        Texts.of(pa.array([prefix])).words().hashes()
    )
    assert keys.isdisjoint(
        key for hashes in ngram_hashes for key in hashes.view("i8").tolist()
    )


def test_skips_edit_distance_for_segment_match_in_unrelated_text(monkeypatch):
    words = [f"w{n}" for n in range(30)]
    item = pa.table({"item_id": [1], "text": [" ".join(words)], "is_short": [False]})
    monkeypatch.setattr(pieces, "edit_distances", None)
    texts = pa.array(
        [f"{generate_text(0, 50)} {' '.join(words[5:25])} {generate_text(1, 50)}"]
    )
    assert SegmentIndex(segment_items(item, 0.2)).search(
        Texts.of(texts)
    ).to_pylist() == [[]]


def test_reads_each_document_once_for_multi_block_benchmark(spark):
    rows_read = spark.sparkContext.accumulator(0)
    items = [generate_text(n, 30) for n in range(60)]
    source_df = create_local_dataframe(
        spark, enumerate(items[:9] + ["clean"]), "doc_id long, text string"
    )
    docs_df = source_df.mapInArrow(
        lambda batches: (rows_read.add(len(b)) or b for b in batches), source_df.schema
    )
    matches_df = find_contamination(
        docs_df, create_benchmark_df(spark, enumerate(items)), block_bytes=1_000
    )
    assert (
        collect_sorted_rows(matches_df["doc_id", "item_id"])
        == [(n, n) for n in range(9)]
        and rows_read.value == 10
    )
