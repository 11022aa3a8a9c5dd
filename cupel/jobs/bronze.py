"""Refresh the bronze layer from extract files."""

from collections.abc import Callable, Collection, Mapping
from functools import cache, partial, reduce
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cupel.schemas import BRONZE_SCHEMAS, FEEDS
from cupel.scratch import scratch_scope
from cupel.settings import MAX_BAD_LINES
from cupel.sources.delimited import Extract, split_rejects
from cupel.sources.landing import count_files, find_feed_paths
from cupel.warehouse import Run, Warehouse
from cupel.warehouse.audit import RowCounts, counted
from cupel.warehouse.raw import tables_invalidated_by_load

REJECTED_LINES = "quarantine.extract_lines"
FILE_REPORT = "control.extract_files"


class MissingFeedError(FileNotFoundError):
    """Raised when the source folder has no file for a required feed."""


def load_bronze(
    warehouse: Warehouse,
    source_folder: str,
    max_bad_lines: int = MAX_BAD_LINES,
    run: Run | None = None,
    required_feeds: Collection[str] = (),
) -> DataFrame:
    """Overwrite the six bronze tables with the valid lines from the files in a source folder.

    Invalid lines are quarantined. A file with more than ``max_bad_lines`` of them is rejected entirely, while the
    other files still load. Returns the per-file load report.

    Raises:
        MissingFeedError: Before anything is written, if one of ``required_feeds`` has no file. A rejected or
            header-only file counts as present.
    """
    spark = warehouse.spark
    run = run or Run(warehouse)
    require_feeds(run, source_folder, required_feeds)

    @cache
    def read_extract(feed: str) -> Extract:
        return split_rejects(
            spark,
            find_feed_paths(spark, source_folder, feed),
            BRONZE_SCHEMAS[feed],
            max_bad_lines,
        )

    def load_feed(feed: str) -> RowCounts:
        valid_df, get_row_count = counted(read_extract(feed).rows.drop("file_name"))
        warehouse.publish(
            warehouse.stage(f"bronze.{feed}", valid_df),
            withdraw=tables_invalidated_by_load(feed),
        )
        return RowCounts(read_extract(feed).count_data_lines(), get_row_count())

    with scratch_scope():
        run.steps("bronze", {feed: partial(load_feed, feed) for feed in FEEDS})
        if not run.has_finished(*REJECTED_LINES.split(".")):
            with run.logged(*REJECTED_LINES.split(".")) as counts:
                counts.rows_out = record_rejects(
                    warehouse, {feed: read_extract(feed) for feed in FEEDS}
                )
    return warehouse.read(FILE_REPORT)


def require_feeds(run: Run, source_folder: str, feeds: Collection[str]) -> None:
    """Check that each feed has a file; otherwise log and raise a ``MissingFeedError`` listing all missing feeds."""
    if missing_feeds := [
        feed
        for feed in feeds
        if not count_files(run.warehouse.spark, source_folder, feed)
    ]:
        with run.logged("bronze"):
            raise MissingFeedError(
                f"{source_folder} has no file of {', '.join(missing_feeds)}"
            )


def record_rejects(
    warehouse: Warehouse, extracts: Mapping[str, Extract], suffix: str = ""
) -> int:
    """Overwrite the quarantine table and file report from these extracts, and return the rejected line count.

    Args:
        suffix: Appended to both table names to keep different sources separate.
    """

    def union_feeds(get_df: Callable[[Extract], DataFrame]) -> DataFrame:
        feed_dfs = (
            get_df(extract).select(lit(feed).alias("feed"), "*")
            for feed, extract in extracts.items()
        )
        return reduce(DataFrame.union, feed_dfs)

    (rejected_df, get_row_count), report_df = counted(
        union_feeds(attrgetter("rejects"))
    ), union_feeds(attrgetter("files"))
    warehouse.publish_tables(
        {REJECTED_LINES + suffix: rejected_df, FILE_REPORT + suffix: report_df}
    )
    return get_row_count()
