"""Locate extract files in a landing folder, and populate landing folders from archived rows."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, unix_seconds, width_bucket

from cupel import files, schemas
from cupel.functions import divide_whole
from cupel.scratch import create_scratch_folder
from cupel.sources.delimited import LINES_PER_PART, list_files

# Relative paths that the source systems use when exporting a feed as a single file.
SINGLE_EXPORT_PATHS = {
    schemas.CUSTOMERS: "source_crm/cust_info.csv",
    schemas.PRODUCTS: "source_crm/prd_info.csv",
    schemas.SALES: "source_crm/sales_details.csv",
    schemas.DEMOGRAPHICS: "source_erp/CUST_AZ12.csv",
    schemas.LOCATIONS: "source_erp/LOC_A101.csv",
    schemas.CATEGORIES: "source_erp/PX_CAT_G1V2.csv",
}

_WAVE = "wave"


def find_feed_paths(spark: SparkSession, source_folder: str, feed: str) -> list[str]:
    """Return the feed's existing paths among ``<feed>/``, ``feed=<feed>/`` and its single-file export."""
    if not files.exists(spark, source_folder):
        raise FileNotFoundError(f"there is no source folder {source_folder}")
    candidate_paths = (
        f"{source_folder}/{subpath}"
        for subpath in (feed, f"feed={feed}", SINGLE_EXPORT_PATHS[feed])
    )
    return [path for path in candidate_paths if files.exists(spark, path)]


def count_files(spark: SparkSession, source_folder: str, feed: str) -> int:
    """Count a feed's non-empty files without reading their contents. A multipart file counts once."""
    return (
        list_files(spark.read, find_feed_paths(spark, source_folder, feed))
        .select("file")
        .distinct()
        .count()
    )


def restore_extract_files(
    archive_df: DataFrame,
    partition_by: Sequence[str] = ("feed",),
    part_lines: int = LINES_PER_PART,
) -> str:
    """Write the files of a line archive, unchanged, to a new source folder and return its path.

    A file with more than ``part_lines`` lines may be written by several tasks. Lines are range-partitioned, so
    the part file numbers preserve their order.
    """
    source_folder = f"{create_scratch_folder(archive_df.sparkSession).path}/files"
    partition_cols = [*partition_by, "file_name"]
    part_index = divide_whole(col("line_no") - 1, part_lines)
    sorted_df = archive_df.repartitionByRange(
        *partition_cols, part_index
    ).sortWithinPartitions(*partition_cols, "line_no")
    sorted_df.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).text(source_folder)
    return source_folder


def replay_extract_files(archive_df: DataFrame, num_waves: int) -> Iterator[str]:
    """Replay archived files into a new landing folder in batches (waves), yielding its path after each wave."""
    waves_df = archive_df.withColumn(
        _WAVE, pmod(crc32("file_name"), lit(num_waves)) + 1
    )
    return _move_waves_to_inbox(
        archive_df.sparkSession, restore_extract_files(waves_df, [_WAVE]), num_waves
    )


def replay_updates(updates_df: DataFrame, num_waves: int) -> Iterator[str]:
    """Replay updates as Parquet into a new landing folder in equal time intervals, yielding its path after each."""
    spark = updates_df.sparkSession
    received_seconds = unix_seconds(col(schemas.RECEIVED_AT).cast("timestamp"))
    min_seconds, max_seconds = (
        updates_df.agg(F.min(received_seconds), F.max(received_seconds))
        .fillna(0)
        .first()
    )
    wave = width_bucket(
        received_seconds, lit(min_seconds), lit(max_seconds + 1), num_waves
    )
    staging_folder = f"{create_scratch_folder(spark).path}/files"
    updates_df.withColumn(_WAVE, wave).write.partitionBy(_WAVE).parquet(staging_folder)
    return _move_waves_to_inbox(spark, staging_folder, num_waves)


def _move_waves_to_inbox(
    spark: SparkSession, staging_folder: str, num_waves: int
) -> Iterator[str]:
    inbox = create_scratch_folder(spark).path
    for wave in range(1, num_waves + 1):
        if files.exists(spark, wave_path := f"{staging_folder}/{_WAVE}={wave}"):
            files.move(spark, wave_path, f"{inbox}/{_WAVE}-{wave}")
        yield inbox
