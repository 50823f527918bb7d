"""Tests for stored tables, RAW reads and fingerprints."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartlake.session import (
    QUERY_DEFAULTS,
    SHARED_DIR_SETTING,
    build_session,
    map_concurrently,
    materialize,
    new_work_dir,
)
from chartlake.sources.files import Folder
from chartlake.sources.lake import RAW, Lake
from chartlake.sources.raw import capture_schemas, read_evolving_parquet, read_raw
from chartlake.sources.store import MissingTableError, WriteConflictError
from tests.support import frame, settings, collect_sorted_tuples

SCHEMA = "id int, name string"


def test_work_dir_uses_configured_shared_directory(spark):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {SHARED_DIR_SETTING: "hdfs://cluster.example/shared/"}):
            assert new_work_dir(spark, "lake").startswith(
                "hdfs://cluster.example/shared/lake_"
            )
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3))._jdf.rdd().toDebugString()
    )


def test_explicit_config_overrides_tuning_defaults(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert build_session().conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert all(spark.conf.get(name) == value for name, value in QUERY_DEFAULTS.items())


def test_insert_new_skips_existing_keys_and_upsert_overwrites_them(spark, lake):
    table = lake.table("people")
    table.insert_new(frame(spark, SCHEMA, [(1, "a"), (2, "b")]), ["id"])
    batch_df = frame(spark, SCHEMA, [(2, None), (3, "c")])
    assert collect_sorted_tuples(table.insert_new(batch_df, ["id"])) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    for _ in range(2):
        assert collect_sorted_tuples(table.upsert(batch_df, ["id"])) == [
            (1, "a"),
            (2, None),
            (3, "c"),
        ]


def test_append_aligns_rows_to_table_schema(spark, lake):
    table = lake.table("people")
    table.replace(frame(spark, SCHEMA, [(1, "a")]))
    stored_df = table.append(frame(spark, "extra string, NAME bigint", [("x", 42)]))
    assert (stored_df.dtypes, collect_sorted_tuples(stored_df)) == (
        [("id", "int"), ("name", "string")],
        [(None, "42"), (1, "a")],
    )


@pytest.mark.parametrize("write", ["replace", "append"])
def test_partial_write_failure_leaves_table_unchanged(spark, lake, write):
    table = lake.table("people")
    table.replace(frame(spark, SCHEMA, [(1, "a")]))
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "int(id)", "if(id = 7, raise_error('disk lost'), 'x') AS name"
    )
    with pytest.raises(Exception, match="disk lost"):
        getattr(table, write)(failing_df)
    assert collect_sorted_tuples(table.read()) == [(1, "a")]


def test_self_referencing_replace_succeeds_and_retains_old_files(spark, lake):
    table = lake.table("people")
    original_df = table.replace(frame(spark, SCHEMA, [(1, "a")]))
    old_folders = table.folders()
    assert collect_sorted_tuples(
        table.replace(original_df.selectExpr("id + 1 AS id"))
    ) == [(2,)]
    assert (collect_sorted_tuples(original_df), table.unused_folders()) == (
        [(1, "a")],
        old_folders,
    )


def test_missing_table_raises_unless_optional(lake):
    with pytest.raises(MissingTableError):
        read_raw(lake, "clinic", "patients")
    df, found_in = read_raw(lake, "clinic", "observations", if_missing=SCHEMA)
    assert (found_in, df.dtypes, df.count()) == (
        "missing",
        [("id", "int"), ("name", "string")],
        0,
    )


def test_raw_tables_resolve_by_qualified_name_then_bare_name_then_folder(spark, lake):
    for found_in, namespace in (
        ("folder", None),
        ("bare", None),
        ("qualified", "clinic"),
    ):
        table = (
            lake.table(RAW, "clinic", "visits")
            if found_in == "folder"
            else lake.table(found_in)
        )
        table.replace(frame(spark, f"{SCHEMA}, tags array<string>", [(1, found_in)]))
        if found_in != "folder":
            lake.register(table, "visits", namespace)
        result = read_raw(lake, "clinic", "visits")
        assert (result.found_in, result.rows.first().name) == (found_in, found_in)
    assert collect_sorted_tuples(capture_schemas(lake, "clinic")) == [
        ("visits", 1, "id", "int"),
        ("visits", 2, "name", "string"),
    ]


def test_register_does_not_replace_managed_table(spark, lake):
    spark.range(1).write.saveAsTable(lake.catalog_name("visits"))
    table = lake.table("visits")
    table.replace(spark.range(2))
    with pytest.raises(ValueError, match="owns its data"):
        lake.register(table, "visits")


def test_source_names_cannot_cause_path_traversal(spark, tmp_path):
    Lake(spark, tmp_path / "lake").table(RAW, "../..", "a/b *").replace(spark.range(1))
    assert [entry.name for entry in tmp_path.iterdir()] == ["lake"]
    assert len(list(tmp_path.glob("lake/raw/*/*/_versions"))) == 1


def test_columns_with_conflicting_types_are_read_as_strings(spark, tmp_path):
    pq.write_table(
        pa.table({"id": [1], "dose": [Decimal("1.50")]}), tmp_path / "a.parquet"
    )
    pq.write_table(
        pa.table({"id": [2], "dose": [b"two"], "note": ["n"]}), tmp_path / "b.parquet"
    )
    pq.write_table(
        pa.table({"id": [3], "dose": [Decimal("0.125")]}), tmp_path / "c.parquet"
    )
    df = read_evolving_parquet(spark, str(tmp_path))
    assert collect_sorted_tuples(df) == [
        (1, "1.50", None),
        (2, "two", "n"),
        (3, "0.125", None),
    ]


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("state.json", "é")
    with pytest.raises(FileExistsError):
        folder.publish_text("state.json", "other")
    assert folder.read_text("state.json") == "é"


def test_concurrent_appends_all_commit(spark, lake):
    map_concurrently(
        spark,
        lambda row_id: lake.table("people").append(
            frame(spark, SCHEMA, [(row_id, "a")])
        ),
        range(20),
    )
    assert collect_sorted_tuples(lake.table("people").read()) == [
        (row_id, "a") for row_id in range(20)
    ]


@pytest.mark.parametrize("write", ["insert_new", "upsert"])
def test_keyed_write_raises_conflict_after_concurrent_append(
    spark, lake, monkeypatch, write
):
    slow_writer = lake.table("people")
    concurrent_writer = lake.table("people")
    slow_writer.replace(frame(spark, SCHEMA, [(1, "a")]))
    original_write = slow_writer._write

    def write_after_concurrent_append(*args):
        concurrent_writer.append(frame(spark, SCHEMA, [(2, "rival")]))
        return original_write(*args)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_append)
    with pytest.raises(WriteConflictError):
        getattr(slow_writer, write)(frame(spark, SCHEMA, [(2, "slow")]), ["id"])
    assert collect_sorted_tuples(concurrent_writer.read()) == [(1, "a"), (2, "rival")]


def test_keyed_writes_access_only_affected_buckets(spark, lake):
    lake.table("people", bucket="id div 10").replace(
        frame(spark, SCHEMA, [(1, "a"), (11, "b"), (12, "c")])
    )
    table = lake.table("people")
    untouched_folder, rewritten_folder = table.folders()
    # Temporarily corrupt the unaffected bucket's file so that any read of it fails.
    (parquet_file,) = Path(untouched_folder.removeprefix("file:")).glob("*.parquet")
    original_bytes = parquet_file.read_bytes()
    parquet_file.write_bytes(b"?" * len(original_bytes))
    table.upsert(frame(spark, SCHEMA, [(11, "new")]), ["id"])
    for rows in ([(12, "ignored"), (13, "d")], [(14, "e")], []):
        table.insert_new(frame(spark, SCHEMA, rows), ["id"])
    table.compact(after=2)
    parquet_file.write_bytes(original_bytes)
    assert collect_sorted_tuples(table.read()) == [
        (1, "a"),
        (11, "new"),
        (12, "c"),
        (13, "d"),
        (14, "e"),
    ]
    assert (
        untouched_folder in table.folders()
        and rewritten_folder not in table.folders()
        and len(table.folders()) == 3
    )
    assert not any(
        folder.startswith(unused)
        for folder in table.folders()
        for unused in table.unused_folders()
    )
