"""Tests for reading delimited files: typed rows, rejects with source line numbers, and per-file load status."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from cupel.schemas import DATE, INT, LINE_ARCHIVE_SCHEMA, SALES, TEXT, build_schema
from cupel.sources.delimited import load_delimited, split_rejects
from cupel.sources.landing import find_feed_paths, restore_extract_files
from tests.support import assert_rows, configured, create_df

SCHEMA = build_schema(number=INT, text=TEXT, day=DATE)

# The malformed lines in this module are synthetic test data.
LONG_FILE = [
    "number,text,day",
    *(f"{n},line," if n % 97 else f"bad {n}" for n in range(2, 1001)),
]
LONG_FILE_REJECTS = [(n, f"bad {n}") for n in range(97, 1001, 97)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_lines_into_valid_rows_and_rejects(spark, tmp_path, line_end):
    lines = [
        "0,fits,",
        "1, a ,2020-01-02",
        "2,,",
        '3,"q",',
        "x,b,never",
        '5,"a,b",',
        "",
        "8,z,2020-02-30",
    ]
    (tmp_path / "my file+1.csv").write_bytes(line_end.join(lines).encode("utf-8-sig"))
    extract = split_rejects(spark, str(tmp_path), SCHEMA)
    assert_rows(
        extract.rows.drop("file_name"),
        [(1, " a ", date(2020, 1, 2)), (2, None, None), (3, '"q"', None)],
    )
    assert_rows(
        extract.rejects.select("line_no", "reason", "column_name"),
        [
            (5, "bad_integer", "number"),
            (6, "field_count", None),
            (7, "field_count", None),
            (8, "bad_date", "day"),
        ],
    )
    assert_rows(extract.files, [("my file+1.csv", 7, 4, "loaded", 3)])


def test_rejects_only_files_over_bad_line_limit(either, tmp_path):
    for folder, num_bad_lines in (("a", 10), ("b", 11)):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "same.csv").write_text(
            f"header\n{num_bad_lines},,\n" + "bad\n" * num_bad_lines
        )
    extract = split_rejects(either, str(tmp_path), SCHEMA)
    assert_rows(
        extract.files,
        [("same.csv", 11, 10, "loaded", 1), ("same.csv", 12, 11, "refused", 0)],
    )
    assert_rows(extract.rows.select("number"), [(10,)])
    assert_rows(extract.good_lines.select("number"), [(10,), (11,)])


def test_line_numbers_and_bad_line_limit_apply_across_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text("\n".join(LONG_FILE))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        extract = split_rejects(spark, str(tmp_path), SCHEMA, max_bad_lines=9)
    assert_rows(extract.rejects.select("line_no", "line_text"), LONG_FILE_REJECTS)
    assert_rows(extract.files, [("long.csv", 999, 10, "refused", 0)])


def test_archived_file_restored_in_parts_is_read_as_one_file(spark):
    archive_df = create_df(
        spark,
        [(SALES, "a/b 1%.csv", *line) for line in enumerate(LONG_FILE, 1)][::-1],
        LINE_ARCHIVE_SCHEMA,
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        folder = restore_extract_files(archive_df, part_lines=100)
    parts = sorted(Path(folder.removeprefix("file:")).rglob("part-*"))
    assert len(parts) > 3
    assert "".join(part.read_text() for part in parts).splitlines() == LONG_FILE

    extract = split_rejects(spark, find_feed_paths(spark, folder, SALES), SCHEMA)
    assert_rows(extract.rejects.select("line_no", "line_text"), LONG_FILE_REJECTS)
    assert_rows(extract.files, [("a/b 1%.csv", 999, 10, "loaded", 989)])


def test_reads_headerless_gzip_file_with_custom_separator(spark, tmp_path):
    (tmp_path / "piped.gz").write_bytes(gzip.compress(b"1|a,b|\n2||2024-02-29\n"))
    df = load_delimited(spark, str(tmp_path), SCHEMA, header=False, separator="|")
    assert_rows(
        df, [("piped.gz", 1, "a,b", None), ("piped.gz", 2, None, date(2024, 2, 29))]
    )


def test_missing_source_folder_raises_but_missing_feed_does_not(spark, tmp_path):
    assert find_feed_paths(spark, str(tmp_path), SALES) == []
    with pytest.raises(FileNotFoundError):
        find_feed_paths(spark, str(tmp_path / "typo"), SALES)
