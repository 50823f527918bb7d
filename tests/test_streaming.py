"""Tests that each stream matches its batch query after a crash between two writes and a restart."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from chartlake.sources.lake import QUARANTINE
from chartlake.sources.store import StoredTable
from chartlake.sources.tables import read_table
from chartlake.streaming.audit import follow_audit
from chartlake.streaming.batches import RunningSummary
from chartlake.streaming.care import care_lines, ingest_care_files
from chartlake.streaming.consent import follow_consent
from tests.support import assert_same_rows, frame, collect_sorted_tuples

DAY_SECONDS = 24 * 3600


def write_input_files(input_dir, batch_dfs):
    """Write one file per DataFrame, with mtimes a month apart so the first files are much older than the last."""
    for month, batch_df in enumerate(batch_dfs, start=1):
        existing_files = set(input_dir.glob("*.parquet"))
        batch_df.coalesce(1).write.parquet(str(input_dir), "append")
        (new_file,) = set(input_dir.glob("*.parquet")) - existing_files
        os.utime(new_file, (0, month * 30 * DAY_SECONDS))


def split_into_thirds(df, key):
    return [
        df.filter(F.pmod(F.xxhash64(key), F.lit(3)) == bucket) for bucket in range(3)
    ]


def run_with_crash(monkeypatch, job, lake, input_dir, table_name):
    """Run the job, fail it just before the second micro-batch is appended to the named table, then restart it."""
    original_append = StoredTable.append

    def append_or_crash(table, rows, batch=None, notes=None):
        if batch == 1 and table.path.endswith(table_name):
            raise OSError("power cut")
        return original_append(table, rows, batch, notes)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "append", append_or_crash)
        job(lake, str(input_dir), files_per_batch=1)
    return job(lake, str(input_dir), files_per_batch=1)


def test_care_lines_are_stored_exactly_once(
    spark, odd_dir, odd_expected, lake, tmp_path, monkeypatch
):
    care_df = read_table(spark, odd_dir, "care_records")
    first_df, second_df, third_df = split_into_thirds(care_df, "line_no")
    write_input_files(
        tmp_path,
        [
            first_df,
            second_df.union(first_df),
            care_df.limit(0),
            third_df.union(second_df),
        ],
    )
    ledger_df = run_with_crash(
        monkeypatch, ingest_care_files, lake, tmp_path, "care_file_ledger"
    )
    assert_same_rows(
        care_lines(lake).read().select(*care_df.columns), care_df.distinct()
    )
    file_stats_sql = """SELECT source_system, source_file, count(*) AS row_count, min(line_no) AS first_line_no,
                         max(line_no) AS last_line_no, max(landed_at) AS last_landed_at,
                         count(*) FILTER (coalesce(patient_ref, '') = '') AS unlinked_rows
                  FROM (SELECT DISTINCT * FROM care_records) GROUP BY ALL"""
    assert_same_rows(ledger_df, odd_expected.query(file_stats_sql))


def test_consent_state_is_independent_of_arrival_order(
    spark, odd_dir, odd_expected, lake, tmp_path, monkeypatch
):
    history_df = read_table(spark, odd_dir, "consent_log")
    write_input_files(tmp_path, split_into_thirds(history_df, "consent_id"))
    state_df = run_with_crash(
        monkeypatch, follow_consent, lake, tmp_path, "consent_state"
    )
    assert_same_rows(
        state_df.drop("decisions", "refusals"), odd_expected["consent_latest"]
    )
    quarantined_count = lake.table(QUARANTINE, "streamed_consent").read().count()
    assert (
        state_df.agg(F.sum("decisions")).first()[0] + quarantined_count
        == history_df.count()
    )


def test_late_requests_are_counted_by_event_hour(
    spark, odd_dir, odd_expected, lake, tmp_path, monkeypatch
):
    write_input_files(
        tmp_path,
        split_into_thirds(read_table(spark, odd_dir, "access_audit"), "audit_id"),
    )
    counts_df = run_with_crash(
        monkeypatch, follow_audit, lake, tmp_path, "hourly_access"
    )
    assert_same_rows(counts_df, odd_expected["audit_hourly_counts"])


def test_running_summary_ignores_replayed_batches_and_compacts(spark, lake):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    summary = RunningSummary(
        lake.table("totals"), "key string, total bigint", sum_by_key, compact_after=2
    )
    assert summary.read().count() == 0
    for batch_id in (0, 0, 1, 2, 2, 1):
        summary.add(frame(spark, summary.schema, [("a", 10**batch_id)]), batch_id)
    assert (collect_sorted_tuples(summary.read()), len(summary.table.folders())) == (
        [("a", 111)],
        1,
    )
