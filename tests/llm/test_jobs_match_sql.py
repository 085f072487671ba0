"""Compare exact jobs, and the exact columns of the other jobs, with their reference SQL."""

import runpy
import sys

import pytest

from shelfrank.llm import jobs, jobs_sql
from tests.support import assert_tables_equal, get_sample_folder, run_sql

SQL_BY_JOB = {
    jobs.fertility_verdicts: jobs_sql.TEXT_COUNTS_SQL,
    jobs.near_duplicate_classes: jobs_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    jobs.license_report: jobs_sql.LICENSE_FAMILY_MATCHES_SQL,
    jobs.shared_line_report: jobs_sql.SHARED_LINE_REPORT_SQL,
    jobs.archive_pages: jobs_sql.ARCHIVE_RECORDS_SQL,
    jobs.minhash_classes: jobs_sql.FIRST_PER_COMPONENT_SQL,
    jobs.spelling_variants: jobs_sql.SPELLING_VARIANTS_SQL,
}


@pytest.mark.parametrize("corpus", ["odd", "sf0.001"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, odd_corpus, job, corpus):
    folder = odd_corpus if corpus == "odd" else get_sample_folder(corpus)
    expected = run_sql(folder, SQL_BY_JOB[job])
    assert_tables_equal(job(spark, folder).select(expected.column_names), expected)


def test_every_job_has_cli_help(monkeypatch, capsys):
    for job in jobs.JOBS:
        monkeypatch.setattr(sys, "argv", ["shelfrank.llm", job.__name__, "--help"])
        with pytest.raises(SystemExit, match="0"):
            runpy.run_module("shelfrank.llm", run_name="__main__")
        assert "--data-dir" in capsys.readouterr().out
