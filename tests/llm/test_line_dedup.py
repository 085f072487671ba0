"""Tests for line deduplication: which document retains a line, keep bitmaps and hot-key skew."""

import pytest

from shelfrank.llm import line_dedup
from shelfrank.llm.line_dedup import apply_bitmaps, keep_bitmaps
from shelfrank.sources.scratch import materialize
from tests.llm.made_up_corpus import create_documents_df, generate_text
from tests.support import executed_plan, collect_sorted_rows

SHARED_LINE = "exactly twenty chars"


def run_line_dedup(spark, rows, **options):
    docs = create_documents_df(spark, rows)
    deduplicated = apply_bitmaps(docs, keep_bitmaps(docs, **options))
    return collect_sorted_rows(
        deduplicated.select("doc.doc_id", "n_dropped", "kept_text")
    )


def test_bitmaps_encode_keep_drop_transitions(spark):
    texts = [
        f"{SHARED_LINE}\n{SHARED_LINE}\nown\n{SHARED_LINE.upper()} ",
        f"own\n\t{SHARED_LINE}\n",
        SHARED_LINE,
        "own",
    ]
    bitmaps = keep_bitmaps(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(bitmaps["doc_id", "flips"]) == [
        (0, [0, 2, 3, 4]),
        (1, [1, 2]),
    ]


@pytest.mark.parametrize("largest_id_keeps", [True, False])
def test_hot_key_line_is_distributed_across_tasks(
    spark, configure, monkeypatch, largest_id_keeps
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    materialized = {}

    def materialize_spy(df, name):
        materialized[name] = df
        return materialize(df, name)

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    rows = [
        (n, f"{SHARED_LINE}\n{generate_text(n, 20)}\n{SHARED_LINE}") for n in range(200)
    ]
    owner_id = 199 if largest_id_keeps else 0
    expected = [
        (n, 0, text) if n == owner_id else (n, 2, generate_text(n, 20))
        for n, text in rows
    ]
    assert run_line_dedup(spark, rows, largest_id_keeps=largest_id_keeps) == expected
    assert collect_sorted_rows(
        materialized["crowded-lines"]["slices", "keeper", "n_docs"]
    ) == [(6, owner_id, 200)]
    plans = "".join(map(executed_plan, materialized.values()))
    assert (
        "rangepartitioning" in plans
        and "Python" not in plans
        and "InArrow" not in plans
    )


def test_repeats_within_a_document_do_not_make_a_line_shared(spark):
    filler = "\n".join(generate_text(n, 9) for n in range(999))
    rows = [
        (1, f"{SHARED_LINE}\n{SHARED_LINE}"),
        (2, f"{SHARED_LINE}\n{SHARED_LINE}"),
        (3, filler),
    ]
    assert run_line_dedup(spark, rows) == [(doc_id, 0, text) for doc_id, text in rows]


def test_null_and_duplicate_ids_count_as_one_document(spark):
    rows = [
        (None, SHARED_LINE),
        (None, f"{SHARED_LINE}\nown"),
        (1, SHARED_LINE),
        (1, SHARED_LINE),
        (7, None),
    ]
    filler = [(9, "\n".join(generate_text(n, 9) for n in range(999)))]
    assert all(
        n_dropped == 0 for _, n_dropped, _ in run_line_dedup(spark, rows + filler)
    )
    assert run_line_dedup(spark, [*rows, (0, SHARED_LINE), *filler])[:-1] == [
        (None, 1, ""),
        (None, 1, "own"),
        (0, 1, ""),
        (1, 0, SHARED_LINE),
        (1, 0, SHARED_LINE),
        (7, 0, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []
