"""Tests for each pipeline stage in isolation and for the end-to-end run."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfrank.llm import jobs
from tests.llm.made_up_corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_sorted_rows, get_sample_folder

FOOTER = "a footer that many documents share"
ROWS = [
    (None, generate_text("no id", 60)),
    (1, None),
    (2, " "),
    (3, f"{generate_text('first', 200)}\n{FOOTER}"),
    (4, f"{apply_random_edits(generate_text('first', 200), 0, 1)}\n{FOOTER}"),
    (5, FOOTER),
    (6, f"{generate_text('sixth', 60)}\n{FOOTER}"),
    (7, generate_text("twice", 60)),
    (7, generate_text("twice", 60)),
    (8, f"{generate_text('long', 30_000)} {generate_text(3, 47)}"),
]


@pytest.mark.parametrize(
    "stage, remaining",
    [
        (corpus_pipeline.keep_good_documents, [None, 3, 4, 5, 6, 7, 7, 8]),
        (corpus_pipeline.drop_shared_lines, [None, 1, 2, 3, 4, 6, 7, 7, 8]),
        (corpus_pipeline.drop_near_duplicates, [None, 1, 2, 3, 5, 6, 7, 8]),
        (corpus_pipeline.drop_benchmark_leaks, [None, 1, 2, 3, 4, 5, 6, 7, 7]),
        (corpus_pipeline.tokenize, [None, 1, 2, 3, 4, 5, 6, 7, 7, 8]),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_cases_column_name_collisions_and_empty_input(
    spark, odd_corpus, stage, remaining
):
    docs = create_documents_df(spark, ROWS)
    result = stage(spark, docs, odd_corpus)
    rows = collect_sorted_rows(result)
    assert [row[0] for row in rows] == remaining
    if stage is not corpus_pipeline.tokenize:
        assert result.dtypes == docs.dtypes and {row[2:] for row in rows} == {
            docs.first()[2:]
        }
    assert stage(spark, create_documents_df(spark, []), odd_corpus).collect() == []


def test_drop_shared_lines_updates_text_and_length(spark, odd_corpus):
    docs = create_documents_df(spark, ROWS[3:7]).selectExpr(
        "doc_id", "text", "-1L AS n_chars"
    )
    updated, _, unchanged = collect_sorted_rows(
        corpus_pipeline.drop_shared_lines(spark, docs, odd_corpus)
    )
    assert updated == (
        3,
        generate_text("first", 200),
        len(generate_text("first", 200)),
    ) and unchanged == (*ROWS[6], -1)


def test_pipeline_outputs_clean_deduplicated_tokenized_documents(spark):
    folder = get_sample_folder("sf0.01")
    rows = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(jobs.resolve_vocabulary_path(jobs.TOKENIZER_FILE))
    texts = tokenizer.decode_batch([row.token_ids for row in rows])
    assert all(row.round_trips for row in rows) and len(set(texts)) == len(texts)
    benchmark_items = jobs.read_quality_labels(spark, folder, "benchmark").collect()
    assert not any(item.text in text for item in benchmark_items for text in texts)

    grades = dict(jobs.read_ratings(spark, folder).collect())
    output_ids = {row.doc_id for row in rows}
    junk_ids, clean_ids = (
        {n for n in grades if grades[n] == grade} for grade in (jobs.JUNK, jobs.CLEAN)
    )
    assert len(junk_ids & output_ids) <= 1 and len(clean_ids & output_ids) > 0.8 * len(
        clean_ids
    )
