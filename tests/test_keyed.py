"""Tests for lookup results and file pruning in range-partitioned tables."""

import pytest

from tastegraph.sources import keyed
from tastegraph.sources.keyed import KeyedRows, RangePartitionedTable, open_keyed
from tests.samples import HIGHEST_ID, LOWEST_ID, make_df, collect_sorted_rows

SCHEMA = "key long, value long"
HOT_KEY = 500
ROWS = [(key, key % 7) for key in [LOWEST_ID, *range(0, 2_000, 2), HIGHEST_ID]] + [
    (HOT_KEY, -n) for n in range(1, 600)
]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    table_dir = str(tmp_path_factory.mktemp("keyed") / "two words")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(keyed, "FILE_BYTES", 1_000)
        RangePartitionedTable.write(
            make_df(spark, ROWS, SCHEMA), table_dir, "key", "value"
        )
    return open_keyed(spark, table_dir, SCHEMA, "key")


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize(
    "keys", [[], [None], [4], [HOT_KEY], [LOWEST_ID, 4, 4, 6, None, 1_500, HIGHEST_ID]]
)
def test_lookup_scans_only_files_containing_requested_keys(
    spark, table, monkeypatch, keys
):
    scans, original_read = [], table._read
    monkeypatch.setattr(
        table, "_read", lambda files: scans.append(original_read(files)) or scans[-1]
    )
    keys_df = make_df(spark, [(key,) for key in keys], "any_name long")
    expected = sorted(row for row in ROWS if row[0] in keys)
    result_df = table.rows_for(keys_df)
    assert (
        collect_sorted_rows(result_df)
        == expected
        == collect_sorted_rows(KeyedRows(table.rows, "key").rows_for(keys_df))
    )
    assert set(collect_sorted_rows(table.rows_around(keys_df))) >= set(expected)
    expected_files = {
        file
        for key, file in collect_sorted_rows(table.rows, "key", "_metadata.file_name")
        if key in keys
    }
    assert {
        path.rpartition("/")[2] for scan in scans for path in scan.inputFiles()
    } == expected_files


def test_hot_key_spans_multiple_files_and_table_is_readable_as_plain_parquet(
    spark, table
):
    assert (
        3
        < len(table.rows_at([HOT_KEY]).inputFiles())
        < len(table.rows.inputFiles()) - 3
    )
    assert collect_sorted_rows(spark.read.parquet(table.folder)) == sorted(ROWS)
    assert table.rows_at([3, -1, 5_000]).isEmpty()


@pytest.mark.parametrize("n", [3, 400, 5_000])
def test_lowest_keys_returns_smallest_distinct_keys(table, n):
    assert table.lowest_keys(n) == sorted({key for key, _ in ROWS})[:n]


def test_open_keyed_handles_empty_table_and_missing_range_metadata(spark, tmp_path):
    keys_df = make_df(spark, [(4,)], "key long")
    RangePartitionedTable.write(
        make_df(spark, [], SCHEMA), str(tmp_path / "empty"), "key"
    )
    empty_table = open_keyed(spark, str(tmp_path / "empty"), SCHEMA, "key")
    assert (
        collect_sorted_rows(empty_table.rows)
        == collect_sorted_rows(empty_table.rows_for(keys_df))
        == empty_table.lowest_keys(3)
        == []
    )
    make_df(spark, ROWS, SCHEMA).write.parquet(str(tmp_path / "plain"))
    assert collect_sorted_rows(
        open_keyed(spark, str(tmp_path / "plain"), SCHEMA, "key").rows_for(keys_df)
    ) == [(4, 4)]
