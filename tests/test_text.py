"""Tests for text file ingestion. The malformed lines are synthetic."""

import pytest

from tastegraph import TextOptions, read_catalog_files, read_rating_files
from tastegraph.sources.text import (
    MalformedLineError,
    check_rating_files,
    parse_rating_lines,
)
from tests.samples import HIGHEST_ID, LOWEST_ID, make_df, collect_sorted_rows

VALID_LINES = {
    "1\t10\t5\t881250949": (1, 10, 5.0),
    "1\t20\t3.5": (1, 20, 3.5),
    '007\t+7\t.5\t"open quote\tand\tmore': (7, 7, 0.5),
    "-3\t4\t4.": (-3, 4, 4.0),
    "2\t4\t -4E0 \t": (2, 4, -4.0),
    f"{HIGHEST_ID}\t{LOWEST_ID}\t+1e2": (HIGHEST_ID, LOWEST_ID, 100.0),
    "0" * 40 + "5\t1\t0": (5, 1, 0.0),
}
INVALID_LINES = {
    "": "short",
    "1\t20": "short",
    "1,20,3": "short",
    "user\titem\trating": "bad_id",
    "\t\t": "bad_id",
    " 7\t1\t3": "bad_id",
    "7\t1.0\t3": "bad_id",
    '"7"\t1\t3': "bad_id",
    "\N{FULLWIDTH DIGIT SEVEN}\t1\t3": "bad_id",
    "7\N{LINE SEPARATOR}\t1\t3": "bad_id",
    f"{HIGHEST_ID + 1}\t1\t3": "bad_id",
    **{
        f"1\t2\t{rating}": "bad_rating"
        for rating in ("", ".", "NaN", "Infinity", "1e999", "3,5", "4d", "0x1p2", "4e")
    },
}


@pytest.fixture
def rating_file(tmp_path):
    path = tmp_path / "ratings.tsv"
    path.write_text(
        "\r\n".join([*VALID_LINES, *INVALID_LINES, *VALID_LINES]), encoding="utf-8"
    )
    return str(path)


def test_reports_first_validation_error_per_line(spark):
    lines = make_df(
        spark, [(line,) for line in [*VALID_LINES, *INVALID_LINES]], "line string"
    )
    assert (
        dict(collect_sorted_rows(parse_rating_lines(lines), "line", "problem"))
        == dict.fromkeys(VALID_LINES) | INVALID_LINES
    )


def test_every_line_is_either_parsed_or_quarantined(spark, rating_file, tmp_path):
    ratings = read_rating_files(
        spark, rating_file, TextOptions(bad_lines_path=str(tmp_path / "bad"))
    )
    assert collect_sorted_rows(ratings) == sorted(2 * list(VALID_LINES.values()))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "bad/ratings")), "line", "problem"
    ) == sorted(INVALID_LINES.items())


def test_strict_mode_raises_only_on_malformed_lines(spark, rating_file, tmp_path):
    with pytest.raises(MalformedLineError, match=r"ratings\.tsv"):
        read_rating_files(spark, rating_file, TextOptions(strict=True))
    with pytest.raises(MalformedLineError, match="bad_id"):
        read_catalog_files(spark, rating_file, TextOptions(strict=True))
    (tmp_path / "clean.tsv").write_text("1\t2\t3\n")
    assert collect_sorted_rows(
        read_rating_files(spark, str(tmp_path / "clean.tsv"), TextOptions(strict=True))
    ) == [(1, 2, 3.0)]


def test_rejects_file_with_any_malformed_line(spark):
    lines = [
        (1, "a", "1\t2\t3"),
        (5, "A", "1\t2\tx"),
        (4, "A", ""),
        (3, "A", "1\t2\t3"),
        (6, "A", "x\t2\tx"),
    ]
    checks = check_rating_files(
        make_df(spark, lines, "line_id long, file_name string, line string")
    )
    assert collect_sorted_rows(checks) == [
        ("A", 4, 1, 1, 1, 4, False),
        ("a", 1, 0, 0, 0, None, True),
    ]


def test_catalog_titles_are_preserved_in_utf8_and_latin1(spark, tmp_path):
    lines = [
        "1|Café (1994)|x|y".encode(),
        "2|Café (1994)".encode("iso-8859-1"),
        b'3|"Quoted" title |x',
        b"4|",
        b"5",
        "6|é|".encode() + b"\xff",
        b"+7|Replaced",
        b"07||",
        b"id|title",
        b" 8|Padded id",
    ]
    (tmp_path / "items.txt").write_bytes(b"\n".join(lines))
    assert dict(
        collect_sorted_rows(read_catalog_files(spark, str(tmp_path / "items.txt")))
    ) == {
        1: "Café (1994)",
        2: "Café (1994)",
        3: '"Quoted" title ',
        4: None,
        5: None,
        6: "Ã©",
        7: None,
    }


def test_catalog_deduplication_keeps_last_line_across_splits_and_files(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "300")
    (tmp_path / "a.txt").write_text(
        "".join(f"{line % 3}|a{line}\n" for line in range(300))
    )
    (tmp_path / "b.txt").write_text("0|b\n")
    assert collect_sorted_rows(read_catalog_files(spark, str(tmp_path))) == [
        (0, "b"),
        (1, "a298"),
        (2, "a299"),
    ]
