"""Parse delimited extract files into typed rows and report every malformed line.

The extracts do not use quoting: a line is split at every separator, fields map to columns by position and an empty
field is null. Spark's CSV reader skips empty lines and does not report where or why a line failed, so the files are
read as text. They remain splittable: a large file is parsed by many tasks and its line numbers are preserved.
"""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from cupel.functions import divide_whole, parse_integer, total
from cupel.schemas import TEXT_WIDTH
from cupel.scratch import store, materialize_if_large
from cupel.settings import MAX_BAD_LINES

LOADED, REFUSED = "loaded", "refused"

# The only accepted date and time formats.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Spark's output file names cannot be set, so a logical file may also be a partition directory named
# <prefix><file name> that contains one or more numbered part files.
_FILE_PARTITION_PREFIX = "file_name="
LINES_PER_PART = 500_000

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class Extract:
    """Lines from a feed's extract files, validated against the feed's schema.

    The text is parsed once and materialized. File-level results are derived from per-block aggregates.

    Args:
        lines_df: Rows with ``line_text``, the file's ``path`` as a URI, the ``block`` within that file, and a
            ``position`` that increases by one per line within the block.
        max_bad_lines: A file with more bad lines than this is rejected entirely.
        header: Whether to skip the first line of each file, regardless of its content.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        schema: StructType,
        max_bad_lines: int = MAX_BAD_LINES,
        header: bool = True,
        separator: str = ",",
    ) -> None:
        self._schema = schema
        self._max_bad_lines = max_bad_lines
        self._header = header
        self._lines = store(_parse_and_validate_lines(lines_df, schema, separator))

    @cached_property
    def rows(self) -> DataFrame:
        """Valid lines as ``file_name`` plus the typed columns, excluding rejected files."""
        return self._typed_lines(skips_file=col("refused"))

    @cached_property
    def good_lines(self) -> DataFrame:
        """Like ``rows``, but including rejected files. Together with ``rejects``, this covers all data lines."""
        return self._typed_lines(skips_file=lit(False))

    @cached_property
    def rejects(self) -> DataFrame:
        """Every bad line with its file name, line number, ``reason`` and first invalid column."""
        blocks_df = self._blocks.select(
            "path", "block", "file_name", "line_shift", "header_position"
        )
        invalid_df = self._lines.filter(col("reason").isNotNull()).join(
            blocks_df, ["path", "block"]
        )
        line_no = (col("position") + col("line_shift")).alias("line_no")
        rejects_df = invalid_df.filter(
            ~col("position").eqNullSafe(col("header_position"))
        )
        return rejects_df.select(
            "file_name", line_no, "line_text", "reason", "column_name"
        )

    @cached_property
    def files(self) -> DataFrame:
        """Per-file load status and counts of data lines, bad lines and loaded rows."""
        totals_df = self._blocks.groupBy("file", "file_name", "refused").agg(
            F.sum("data_lines").alias("data_lines"),
            F.sum("bad_lines").alias("bad_lines"),
        )
        return totals_df.select(
            "file_name",
            "data_lines",
            "bad_lines",
            when(col("refused"), REFUSED).otherwise(LOADED).alias("status"),
            when(col("refused"), 0)
            .otherwise(col("data_lines") - col("bad_lines"))
            .alias("loaded_rows"),
        )

    def count_data_lines(self) -> int:
        """Count all non-header lines, including bad lines and lines in rejected files."""
        return self._blocks.coalesce(1).agg(total("data_lines")).first()[0]

    def _typed_lines(self, skips_file: Column) -> DataFrame:
        # Few blocks have lines to exclude, so the anti join is normally a broadcast and avoids a shuffle.
        has_valid_header = col("header_position").isNotNull() & ~col("starts_badly")
        join_keys = (col("path").alias("_path"), col("block").alias("_block"))
        exclusions_df = self._blocks.filter(skips_file | has_valid_header).select(
            *join_keys, skips_file.alias("skipped"), "header_position"
        )
        is_excluded = (
            (col("path") == col("_path"))
            & (col("block") == col("_block"))
            & (col("skipped") | (col("position") == col("header_position")))
        )
        valid_df = self._lines.filter(col("reason").isNull()).join(
            materialize_if_large(exclusions_df), is_excluded, "left_anti"
        )
        return _with_file_name(valid_df).select("file_name", "fields.*")

    @cached_property
    def _blocks(self) -> DataFrame:
        """Per-block line counts, the offset from position to line number, and whether the ``file`` is rejected."""
        is_invalid = col("reason").isNotNull()
        counts_df = self._lines.groupBy("path", "block").agg(
            F.min("position").alias("first_position"),
            min_by(is_invalid, "position").alias("starts_badly"),
            count("*").alias("lines"),
            count_if(is_invalid).alias("unfit_lines"),
        )
        with_file_df = _with_file_name(counts_df).withColumn(
            "file", _strip_part_suffix("path")
        )
        file_window = Window.partitionBy("file")
        lines_before = F.sum("lines").over(
            file_window.orderBy(length("path"), "path", "block")
        ) - col("lines")
        has_header = (col("lines_before") == 0) & self._header
        blocks_df = with_file_df.withColumn("lines_before", lines_before).withColumns(
            {
                "line_shift": col("lines_before") + 1 - col("first_position"),
                "header_position": when(has_header, col("first_position")),
                "data_lines": col("lines") - has_header.cast("int"),
                "bad_lines": col("unfit_lines")
                - (has_header & col("starts_badly")).cast("int"),
            }
        )
        return store(
            blocks_df.withColumn(
                "refused", F.sum("bad_lines").over(file_window) > self._max_bad_lines
            )
        )


def _parse_and_validate_lines(
    lines_df: DataFrame, schema: StructType, separator: str
) -> DataFrame:
    """Parse each line into typed ``fields``. Only bad lines get a ``reason`` and retain their raw text."""
    text = col("line_text")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    raw_values = [get("raw", index) for index in range(len(schema))]
    parsed_fields = [
        _parse_field(value, field.dataType)
        for value, field in zip(raw_values, schema, strict=True)
    ]

    def build_error(reason: str, column_name: str | None) -> Column:
        return struct(
            lit(reason).alias("reason"),
            lit(column_name).cast("string").alias("column_name"),
        )

    first_error = when(size("raw") != len(schema), build_error("field_count", None))
    for name, value, (_, reason) in zip(
        schema.names, raw_values, parsed_fields, strict=True
    ):
        first_error = first_error.when(
            col("fields")[name].isNull() & (value != ""), build_error(reason, name)
        )

    fields = struct(
        *(
            parsed.alias(name)
            for name, (parsed, _) in zip(schema.names, parsed_fields, strict=True)
        )
    )
    validated_df = (
        lines_df.withColumn("raw", split(text_without_cr, _escape_regex(separator)))
        .withColumn("fields", fields)
        .withColumn("fault", first_error)
    )
    bad_line_text = when(col("fault").isNotNull(), text).alias("line_text")
    return validated_df.select(
        "path", "block", "position", "fields", "fault.*", bad_line_text
    )


def _escape_regex(text: str) -> str:
    return "".join(
        character if character.isalnum() else "\\" + character for character in text
    )


def _parse_field(text: Column, data_type: DataType) -> tuple[Column, str]:
    """Return a field's parsed value (null if empty or invalid) and the reject reason to use if it is invalid."""
    match data_type:
        case StringType():
            return when(length(text).between(1, TEXT_WIDTH), text), "too_long"
        case IntegralType():
            return parse_integer(text, data_type), "bad_integer"
        case DateType():
            return (
                when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast(data_type)),
                "bad_date",
            )
        case TimestampNTZType():
            return (
                when(
                    text.rlike(rf"\A{_DATE_PATTERN}( {_TIME_PATTERN})?\z"),
                    text.try_cast(data_type),
                ),
                "bad_date",
            )
    raise TypeError(
        f"extract files cannot hold a column of type {data_type.simpleString()}"
    )


def read_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | Sequence[str]
) -> DataFrame:
    """Recursively read text lines with their file path and block offset, as a batch or a stream."""
    text_df = (
        reader.schema("line_text string")
        .options(lineSep="\n", recursiveFileLookup=True)
        .text(paths)
    )
    metadata_cols = (
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
    )
    return text_df.select(*metadata_cols, "line_text")


def list_files(
    reader: DataFrameReader | DataStreamReader, paths: str | Sequence[str]
) -> DataFrame:
    """Recursively list each part file's ``path`` and the logical ``file`` it belongs to, as a batch or a stream."""
    parts_df = (
        reader.schema(_FILE_LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(paths, format="binaryFile")
    )
    return parts_df.select("path", _strip_part_suffix("path").alias("file"))


def get_files_starting_in_batch(parts_df: DataFrame) -> list[str]:
    """Return the glob-escaped paths of the files whose first part is in this ``list_files`` micro-batch.

    This assigns each file to exactly one batch, even if its parts span several. The collected list is no larger
    than the file list that the stream already tracks for the batch.
    """
    batch_parts = parts_df.collect()
    new_files = [part.file for part in batch_parts if part.file == part.path]
    if multipart_files := sorted(
        {_escape_glob(part.file) for part in batch_parts if part.file != part.path}
    ):
        first_parts = (
            list_files(parts_df.sparkSession.read, multipart_files)
            .groupBy("file")
            .agg(F.min("path"))
            .collect()
        )
        batch_paths = {part.path for part in batch_parts}
        new_files += [
            file for file, first_path in first_parts if first_path in batch_paths
        ]
    return [_escape_glob(file) for file in new_files]


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _strip_part_suffix(path_col: str) -> Column:
    return regexp_replace(path_col, f"(/{_FILE_PARTITION_PREFIX}[^/]*)/[^/]*$", "$1")


def with_positions(lines_df: DataFrame) -> DataFrame:
    """Add a ``position`` column recording line order. Call directly after ``read_lines``, before any shuffle."""
    return lines_df.withColumn("position", monotonically_increasing_id())


def get_archived_lines(archive_df: DataFrame) -> DataFrame:
    """Convert line archive rows to the input schema of ``Extract``."""
    path = replace(url_encode("file_name"), lit("+"), lit("%20")).alias("path")
    block = divide_whole(col("line_no"), LINES_PER_PART).alias("block")
    return archive_df.select(path, block, col("line_no").alias("position"), "line_text")


def _with_file_name(df: DataFrame) -> DataFrame:
    """Derive ``file_name`` from ``path``. Each step uses a temporary column so that it is evaluated only once."""

    def percent_decode(text: Column) -> Column:
        return when(
            text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
        ).otherwise(text)

    folder = col("_folder")
    # A partition directory name is encoded twice: by Spark's writer, and again as part of a URI.
    partition_value = when(
        folder.startswith(_FILE_PARTITION_PREFIX),
        percent_decode(substr(folder, lit(len(_FILE_PARTITION_PREFIX) + 1))),
    )
    return (
        df.withColumn(
            "_folder", substring_index(substring_index("path", "/", -2), "/", 1)
        )
        .withColumn(
            "_escaped", partition_value.otherwise(substring_index("path", "/", -1))
        )
        .withColumn("file_name", percent_decode(col("_escaped")))
        .drop("_folder", "_escaped")
    )


def split_rejects(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    max_bad_lines: int = MAX_BAD_LINES,
    header: bool = True,
    separator: str = ",",
) -> Extract:
    """Read extract files into valid ``rows``, invalid ``rejects`` and a per-file status report in ``files``."""
    return Extract(
        with_positions(read_lines(spark.read, paths)),
        schema,
        max_bad_lines,
        header,
        separator,
    )


def load_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    header: bool = True,
    separator: str = ",",
) -> DataFrame:
    """Return ``file_name`` and the typed columns of every valid line, ignoring the per-file limit on bad lines."""
    return split_rejects(
        spark, paths, schema, header=header, separator=separator
    ).good_lines
