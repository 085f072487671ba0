"""Streaming results match batch results regardless of input file splits and restarts."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.plans import scoring_sql, sessions_sql, signals_sql
from shelfrank.plans.feature_set import Lookups
from shelfrank.session import create_local_dataframe
from shelfrank.sources import key_layout
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.sources.schemas import TEST_SESSIONS
from shelfrank.sources.shop import Shop
from shelfrank.streaming import enrichment, enrichment_sql, lists, totals
from shelfrank.streaming.static_tables import StaticTables
from tests.made_up_shop import write_synthetic_shop
from tests.support import (
    assert_tables_equal,
    executed_plan,
    collect_sorted_rows,
    get_sample_folder,
    run_sql,
)

NUM_FILES = 3


class FileStreamSimulator:
    """Delivers a table split round-robin into files, each dated a month before the previous one."""

    def __init__(self, data_dir, table, base_dir):
        self.rows = pq.read_table(f"{data_dir}/{table}.parquet")
        self.folder = base_dir / "arrivals"
        self.options = {"arrivals_dir": self.folder, "output_dir": base_dir / "output"}
        self.folder.mkdir()

    def deliver(self, *file_indices):
        for index in file_indices:
            pq.write_table(self.rows[index::NUM_FILES], self.folder / "_unfinished")
            os.utime(
                self.folder / "_unfinished", (0, time.time() - index * 30 * 86_400)
            )
            (self.folder / "_unfinished").rename(self.folder / f"{index}.parquet")


@pytest.mark.parametrize(
    ("job", "table", "sql", "needs_shop"),
    [
        (
            totals.stream_content_search_signals,
            "content_top_terms_log",
            signals_sql.CONTENT_SEARCH_SIGNALS,
            False,
        ),
        (
            totals.stream_session_summary,
            "train_sessions",
            sessions_sql.SESSION_SUMMARY,
            False,
        ),
        (
            totals.stream_pair_sitewide_upsert,
            "user_content_sitewide_log",
            signals_sql.USER_CONTENT_SITEWIDE_SIGNALS,
            False,
        ),
        (
            totals.stream_session_pair_signals,
            "user_content_search_log",
            signals_sql.USER_CONTENT_SEARCH_SIGNALS,
            True,
        ),
        (lists.stream_ranked_lists, "test_sessions", scoring_sql.RANKED_LISTS, True),
    ],
    ids=["products", "sessions", "all pairs", "session pairs", "lists"],
)
def test_crash_after_upsert_does_not_double_count_rows(
    spark, odd_shop, tmp_path, monkeypatch, job, table, sql, needs_shop
):
    source = FileStreamSimulator(odd_shop, table, tmp_path)
    upsert = KeyedTable.upsert
    static_options = {"data_dir": odd_shop} if needs_shop else {}
    run_job = partial(job, spark, **source.options, **static_options, files_per_batch=1)

    def crash_after_second_write(keyed_table, df, batch_id):
        upsert(keyed_table, df, batch_id)
        if batch_id == "batch1":
            raise OSError("made-up crash")

    source.deliver(0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(KeyedTable, "upsert", crash_after_second_write)
        run_job()
    source.deliver(2)
    assert_tables_equal(run_job(), run_sql(odd_shop, sql))


def test_running_query_processes_new_files_until_stopped(spark, odd_shop, tmp_path):
    source = FileStreamSimulator(odd_shop, "train_sessions", tmp_path)
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            totals.stream_session_summary, spark, **source.options, every="1 second"
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            source.deliver(*range(NUM_FILES))
            query.processAllAvailable()
            snapshot = (
                totals.open_sessions_table(spark, tmp_path / "output").read().toArrow()
            )
        finally:
            query.stop()
    assert_tables_equal(snapshot, run_sql(odd_shop, sessions_sql.SESSION_SUMMARY))
    assert_tables_equal(job.result(), snapshot)


def test_enrichment_appends_exactly_once_after_lost_commit(spark, odd_shop, tmp_path):
    source = FileStreamSimulator(odd_shop, "test_sessions", tmp_path)
    run_job = partial(
        enrichment.stream_enrich_impressions, spark, data_dir=odd_shop, **source.options
    )
    assert run_job().count() == 0
    source.deliver(0, 1)
    run_job(files_per_batch=1)
    for filename in ["1", ".1.crc"]:
        os.remove(tmp_path / "output" / "checkpoint" / "commits" / filename)
    source.deliver(2)
    assert_tables_equal(
        run_job(), run_sql(odd_shop, enrichment_sql.ENRICHED_IMPRESSIONS)
    )


def bytes_of(table):
    return sum(os.path.getsize(uri.removeprefix("file:")) for uri in table.inputFiles())


def test_small_batch_prunes_static_tables_before_any_shuffle(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(key_layout, "ROWS_PER_FILE", 100)
    shop = Shop(spark, get_sample_folder("sf0.01"))
    lookups = Lookups.of(shop, wanted=())
    static_tables = StaticTables(spark, tmp_path, "1", lookups.merged)
    batch_df = create_local_dataframe(
        spark, shop.read(TEST_SESSIONS).dropna().take(2), TEST_SESSIONS.ddl
    )
    expected = enrichment.enrich(batch_df, lookups).toArrow()

    configure("spark.sql.autoBroadcastJoinThreshold", 600)
    enriched_df = enrichment.enrich(batch_df, static_tables.lookups_for(batch_df))
    assert (
        bytes_of(enriched_df) < sum(map(bytes_of, static_tables.whole().values())) / 10
    )
    plan_lines = executed_plan(enriched_df).splitlines()
    scan_indices = [i for i, line in enumerate(plan_lines) if "FileScan" in line]
    assert len(scan_indices) == 3
    for i in scan_indices:
        assert "LeftSemi" in next(
            line for line in plan_lines[i::-1] if re.search("Join|Exch", line)
        )
    assert_tables_equal(enriched_df, expected)


def test_composite_key_lookup_reads_one_file_despite_skew(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_layout, "ROWS_PER_FILE", 100)
    keys = "user", "item"
    pairs_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 0, id % 200) AS user", "id AS item"
    )
    static_tables = StaticTables(spark, tmp_path, "1", lambda: {keys: pairs_df})
    rows_read = collect_sorted_rows(
        static_tables.parts_for(pairs_df.filter("item = 900"))[keys]
    )
    assert (0, 900) in rows_read and len(rows_read) <= 100
    assert static_tables.parts_for(pairs_df.limit(0))[keys].count() == 0
    assert static_tables.parts_for(pairs_df)[keys].count() == 3_000
    monkeypatch.setattr(key_layout, "MAX_SOUGHT_KEYS", 1)
    assert static_tables.parts_for(pairs_df.filter("item < 2"))[keys].count() == 3_000


def test_static_tables_are_rebuilt_only_when_source_changes(spark, tmp_path):
    data_dir = write_synthetic_shop(tmp_path / "shop")
    built_versions = []

    def count_stored_rows():
        shop = Shop(spark, data_dir)
        tables = {("session_id",): shop.read(TEST_SESSIONS)}
        version = shop.version_of([TEST_SESSIONS])
        static_tables = StaticTables(
            spark, tmp_path, version, lambda: built_versions.append(version) or tables
        )
        return static_tables.whole()["session_id",].count()

    assert count_stored_rows() == count_stored_rows() > 5 and len(built_versions) == 1
    path = f"{data_dir}/test_sessions.parquet"
    pq.write_table(pq.read_table(path)[:5], path)
    assert count_stored_rows() == 5


def test_batch_reads_history_only_for_its_sessions(
    spark, odd_shop, tmp_path, monkeypatch
):
    source = FileStreamSimulator(odd_shop, "test_sessions", tmp_path)
    files_read = []
    look_up = lists.look_up
    is_target = pc.field("session_id") == source.rows["session_id"][0]
    target_rows = source.rows.filter(is_target)
    other_rows = source.rows.filter(~is_target)
    for index, rows in enumerate(
        [target_rows[:1], other_rows, target_rows[1:], target_rows[:0]]
    ):
        pq.write_table(rows, source.folder / f"{index}.parquet")
        os.utime(source.folder / f"{index}.parquet", (0, 1_000 * (index + 1)))

    def count_files(history_df, *args):
        files_read.append(len(history_df.inputFiles()))
        return look_up(history_df, *args)

    monkeypatch.setattr(lists, "look_up", count_files)
    result = lists.stream_ranked_lists(
        spark, data_dir=odd_shop, **source.options, files_per_batch=1
    )
    assert files_read == [1, 1, 2, 0]
    assert_tables_equal(result, run_sql(odd_shop, scoring_sql.RANKED_LISTS))


def test_median_and_batch_plans_shuffle_impressions_three_times(
    spark, odd_shop, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    source = FileStreamSimulator(odd_shop, "test_sessions", tmp_path)
    shuffle_counts = []
    raw_features = lists.raw_features
    pq.write_table(source.rows, source.folder / "all.parquet")

    def count_shuffles(*args, **kwargs):
        features_df = raw_features(*args, **kwargs)
        shuffle_counts.append(
            executed_plan(features_df).partition("FileScan")[0].count("Exchange")
        )
        return features_df

    monkeypatch.setattr(lists, "raw_features", count_shuffles)
    lists.stream_ranked_lists(spark, data_dir=odd_shop, **source.options)
    assert shuffle_counts == [3, 3]
