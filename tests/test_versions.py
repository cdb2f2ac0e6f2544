"""Tests for versioned tables: atomic writes, replays and compaction."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tastegraph.sources import versions
from tastegraph.sources.versions import VersionedFolder, VersionedTable
from tests.samples import make_df, collect_sorted_rows

SCHEMA = "key long, n long"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_replace_overwrites_all_rows_with_snapshot_isolation(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.add(make_df(spark, [(1, 1)], SCHEMA))
    table.add(make_df(spark, [(1, 1)], SCHEMA))
    snapshot_df = table.read()
    table.replace(make_df(spark, [(2, 2)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(2, 2)]
    assert collect_sorted_rows(snapshot_df) == [(1, 1), (1, 1)]


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, [(1, 1)], SCHEMA), 0)
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(
            spark.range(8).selectExpr(
                "id AS key", "if(id < 7, id, raise_error('lost')) AS n"
            ),
            1,
        )
    make_df(spark, [(9, 9)], SCHEMA).write.parquet(table.draft(1).path)
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    table.replace(make_df(spark, [(2, 2)], SCHEMA), 1)
    assert collect_sorted_rows(table.read()) == [(2, 2)]


def test_batch_replay_is_idempotent_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 2)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, merge=add_up)
    for batch_id in [0, 1, 1, 2, 3, 3, 4]:
        table.add(make_df(spark, [(1, 1), (1, 1), (batch_id + 2, 1)], SCHEMA), batch_id)
    assert collect_sorted_rows(table.read()) == [
        (1, 10),
        *((key, 1) for key in range(2, 7)),
    ]
    assert [version.is_whole for version in table.versions()] == [
        False,
        False,
        False,
        True,
        False,
    ]


def test_metadata_is_committed_with_version(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).draft().commit(error=0.25)
    assert VersionedFolder(spark, str(tmp_path)).latest().read_notes() == {
        "error": 0.25
    }


def test_appends_keep_folder_count_bounded_and_expiry_retains_versions_from_other_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 3)
    VersionedTable(spark, str(tmp_path), SCHEMA).add(make_df(spark, [(0, 1)], SCHEMA))
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    other_run_version, n_snapshots = table.latest(), 0
    for batch_id in range(1, 24):
        table.add(make_df(spark, [(batch_id, 1)], SCHEMA), batch_id)
        table.expire(after_writes=1)
        n_snapshots += table.latest().is_whole
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 4
        assert len(list(tmp_path.glob("0*"))) == len(table.versions()) <= 6
    assert collect_sorted_rows(table.read()) == [
        (batch_id, 1) for batch_id in range(24)
    ]
    assert n_snapshots <= 2
    assert table.versions()[0] == other_run_version
