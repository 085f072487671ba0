"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from shelfrank import cli


def test_every_job_has_a_help_page(capsys):
    for args in [[], *([name] for name in cli.JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    assert "--no-tune" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, odd_shop, tmp_path):
    args = ["time_holdout", "--data-dir", odd_shop, "--share", "0.29"]
    cli.main([*args, "--save", str(tmp_path / "holdout")], spark)
    assert len(pq.read_table(tmp_path / "holdout")) == 29


def test_reads_table_argument_from_path(spark, odd_shop, tmp_path, capsys):
    delivery_args = [
        "--delivery",
        f"{odd_shop}/user_top_terms_log.parquet",
        "--name",
        "first",
    ]
    cli.main(
        [
            "merge_log_delivery",
            *delivery_args,
            "--table-dir",
            str(tmp_path),
            "--show",
            "3",
        ],
        spark,
    )
    assert capsys.readouterr().out.count("inserted") == 3
