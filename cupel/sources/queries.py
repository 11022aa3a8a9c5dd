"""Queries that read and validate the extract files in a snapshot's line archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.jobs.bronze import REJECTED_LINES, record_rejects
from cupel.schemas import BRONZE_SCHEMAS, EXTRACT_LINES, FEEDS, SALES
from cupel.session import run_concurrently
from cupel.sources import delimited
from cupel.sources.landing import find_feed_paths, restore_extract_files
from cupel.sources.snapshot import read_table
from cupel.warehouse import scratch_warehouse


def load_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the sales extracts as files and read their valid lines as typed rows.

    No data is cleaned and no file is rejected. ``file_name`` identifies each row's source file.
    """
    source_folder = restore_extract_files(
        read_table(spark, folder, EXTRACT_LINES).filter(col("feed") == SALES)
    )
    return delimited.load_delimited(
        spark, find_feed_paths(spark, source_folder, SALES), BRONZE_SCHEMAS[SALES]
    )


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write every feed's valid lines, per-file report and rejected lines, and return the rejected lines.

    Each rejected line includes its original text, file name, line number, reason and first invalid column, so that
    the owner of the export can fix it.
    """
    archive_df = read_table(spark, folder, EXTRACT_LINES)
    warehouse = scratch_warehouse(spark)

    def load_feed(feed: str) -> delimited.Extract:
        extract = delimited.Extract(
            delimited.get_archived_lines(archive_df.filter(col("feed") == feed)),
            BRONZE_SCHEMAS[feed],
        )
        warehouse.full_refresh(f"bronze.{feed}_lines", extract.good_lines)
        return extract

    extracts = run_concurrently(spark, [partial(load_feed, feed) for feed in FEEDS])
    record_rejects(warehouse, dict(zip(FEEDS, extracts, strict=True)))
    return warehouse.read(REJECTED_LINES)
