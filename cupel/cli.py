"""The command line: loading and updating a warehouse, following its feeds, and running the ready-made queries."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from cupel import files, incremental, jobs, streaming
from cupel.jobs.full_load import ORPHAN_SALES
from cupel.layers import read_stored_layers
from cupel.registry import (
    PACKAGES,
    Query,
    get_all_queries,
    get_doc_summary,
    get_package_queries,
)
from cupel.schemas import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    FEEDS,
    SALES,
    SALES_UPDATES,
    UPDATE_SCHEMAS,
)
from cupel.session import build_session
from cupel.settings import ID_WIDTH, MAX_BAD_LINES, LoadSettings
from cupel.sources.snapshot import read_table, table_path
from cupel.warehouse import Warehouse
from cupel.warehouse.audit import read_audit_log, summarize_load

STREAMS = (
    "sales_files",
    "customers",
    "distinct_lines",
    "fact_sales",
    "daily_sales",
    "feed_health",
    "pending_sales",
)

# Rows printed to the terminal. With --output a result is written whole.
_PREVIEW_ROWS = 50

_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_PARSERS[date | None] = _PARSERS[date]


def _get_or_create_session(arguments: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(arguments.master)


def _warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(
        _get_or_create_session(arguments), arguments.warehouse, arguments.prefix
    )


def _required_feeds(arguments: Namespace) -> tuple[str, ...]:
    return () if arguments.require is None else tuple(arguments.require or FEEDS)


def _build_load_settings(arguments: Namespace) -> LoadSettings:
    return LoadSettings(
        arguments.load_time,
        arguments.id_width,
        arguments.max_bad_lines,
        arguments.strict_dates,
        arguments.sales_by_month,
        _required_feeds(arguments),
    )


def _show_preview(result: DataFrame) -> None:
    result.show(_PREVIEW_ROWS, truncate=60)


def _init(arguments: Namespace) -> None:
    """Discard what a warehouse holds and create its typed tables."""
    warehouse = _warehouse(arguments)
    snapshot = arguments.snapshot
    raw_tables = (
        {feed: read_table(warehouse.spark, snapshot, feed) for feed in FEEDS}
        if snapshot
        else None
    )
    jobs.init_warehouse(warehouse, raw_tables)


def _load(arguments: Namespace) -> None:
    """Take the extract files of a source folder through bronze and silver to the star schema."""
    run = jobs.run_warehouse(
        _warehouse(arguments),
        arguments.source,
        _build_load_settings(arguments),
        arguments.materialize,
    )
    _show_preview(
        summarize_load(run.warehouse, run.run_id).orderBy("layer", "table_name")
    )
    print(
        f"{run.warehouse.read(ORPHAN_SALES).count()} fact rows miss a dimension; see {ORPHAN_SALES}"
    )


def _resume(arguments: Namespace) -> None:
    """Finish the latest load, skipping the tables that it has built."""
    run = jobs.resume_warehouse(_warehouse(arguments))
    _show_preview(
        summarize_load(run.warehouse, run.run_id).orderBy("layer", "table_name")
    )


def _bronze(arguments: Namespace) -> None:
    """Refresh the raw tables from the extract files of a source folder."""
    warehouse = _warehouse(arguments)
    required = _required_feeds(arguments)
    report = jobs.load_bronze(
        warehouse, arguments.source, arguments.max_bad_lines, required_feeds=required
    )
    _show_preview(report.groupBy("feed", "status").count().orderBy("feed", "status"))


def _silver(arguments: Namespace) -> None:
    """Refresh the cleaned tables from the raw ones."""
    jobs.load_silver(_warehouse(arguments), _build_load_settings(arguments))


def _gold(arguments: Namespace) -> None:
    """Publish the star schema over the cleaned tables and check it for orphans."""
    print(
        f"{jobs.build_gold(_warehouse(arguments), arguments.materialize).count()} fact rows miss a dimension"
    )


def _update(arguments: Namespace) -> None:
    """Merge the update tables that a folder holds, and renew the star schema."""
    warehouse = _warehouse(arguments)
    folder = arguments.updates
    delivered = [
        feed
        for feed in UPDATE_SCHEMAS
        if files.exists(warehouse.spark, table_path(folder, feed))
    ]
    if not delivered:
        raise FileNotFoundError(f"{folder} holds none of {', '.join(UPDATE_SCHEMAS)}")
    updates = {feed: read_table(warehouse.spark, folder, feed) for feed in delivered}
    incremental.apply_updates(warehouse, updates, arguments.batch, arguments.load_time)


def _replay(arguments: Namespace) -> None:
    """Rebuild silver and gold from the raw layer and its deliveries."""
    jobs.replay_warehouse(_warehouse(arguments), arguments.cutoff)


def _consolidate(arguments: Namespace) -> None:
    """Load the extract files of several business units into one star schema."""
    jobs.consolidate_units(
        _warehouse(arguments),
        [arguments.source, *arguments.others],
        _build_load_settings(arguments),
    )


def _erase(arguments: Namespace) -> None:
    """Remove the personal data of the customers who asked for it, and list the old folders that must be deleted."""
    warehouse = _warehouse(arguments)
    for folder in jobs.erase_customers(
        warehouse, warehouse.spark.read.parquet(arguments.requests)
    ):
        print(folder)


def _stream(arguments: Namespace) -> None:
    """Follow the files that land in an inbox, which has a folder per feed."""
    warehouse = _warehouse(arguments)
    pace = streaming.Pace(arguments.every)
    inboxes = {feed: f"{arguments.inbox}/{feed}" for feed in UPDATE_SCHEMAS}
    match arguments.name:
        case "sales_files":
            streaming.follow_sales_files(warehouse, f"{arguments.inbox}/{SALES}", pace)
        case "customers":
            streaming.follow_customers(warehouse, inboxes[CUSTOMER_UPDATES], pace)
        case "distinct_lines":
            streaming.follow_distinct_lines(warehouse, inboxes[SALES_UPDATES], pace)
        case "fact_sales":
            streaming.follow_fact_sales(
                warehouse,
                inboxes[SALES_UPDATES],
                read_stored_layers(warehouse).star,
                pace,
            )
        case "daily_sales":
            streaming.follow_daily_sales(warehouse, inboxes[SALES_UPDATES], pace)
        case "feed_health":
            streaming.follow_feed_health(warehouse, inboxes, pace)
        case "pending_sales":
            sales = inboxes[SALES_UPDATES]
            customers = inboxes[CUSTOMER_UPDATES]
            known = warehouse.read(f"bronze.{CUSTOMERS}")
            streaming.follow_pending_sales(
                warehouse, sales, customers, known, pace=pace
            )


def _audit(arguments: Namespace) -> None:
    """Show the latest entries of the audit log."""
    _show_preview(
        read_audit_log(_warehouse(arguments)).orderBy("finished_at", ascending=False)
    )


def _compact(arguments: Namespace) -> None:
    """Fold the batches that were appended to a table into one."""
    _warehouse(arguments).compact(arguments.table)


def _superseded(arguments: Namespace) -> None:
    """List the folders that no table uses any more."""
    for folder in _warehouse(arguments).superseded_folders():
        print(folder)


def _list(arguments: Namespace) -> None:
    """List the ready-made queries."""
    for package in PACKAGES:
        print(package)
        for name, query in get_package_queries(package).items():
            print(f"  {name:30} {get_doc_summary(query)}")


def _query(arguments: Namespace) -> None:
    """Run a ready-made query on a snapshot or a warehouse."""
    query = get_all_queries()[arguments.name]
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_query_options(query)
    }
    result = query(_get_or_create_session(arguments), arguments.folder, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        _show_preview(result)


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _add_query_subparsers(parser: ArgumentParser) -> None:
    names = parser.add_subparsers(dest="name", metavar="name", required=True)
    for name, query in get_all_queries().items():
        command = names.add_parser(name, description=get_doc_summary(query))
        command.add_argument(
            "folder", help="a folder of <table>.parquet, or a warehouse"
        )
        command.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        for option in _get_query_options(query):
            flag = "--" + option.name.replace("_", "-")
            parse = _PARSERS[option.annotation]
            command.add_argument(
                flag, type=parse, default=option.default, help="default: %(default)s"
            )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cupel",
        description="Refine CRM and ERP extracts into a sales star schema.",
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable[[Namespace], None], on_warehouse: bool = True
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"),
            help=get_doc_summary(action),
            description=get_doc_summary(action),
        )
        added.set_defaults(action=action)
        if on_warehouse:
            added.add_argument("warehouse", help="the warehouse's folder")
            added.add_argument(
                "--prefix",
                default="",
                help="put before the namespaces of a new warehouse",
            )
        return added

    command(_init).add_argument(
        "--snapshot", help="a folder of <table>.parquet to store as the bronze layer"
    )
    load, _, bronze, silver, gold, update = map(
        command, (_load, _resume, _bronze, _silver, _gold, _update)
    )
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    consolidate = command(_consolidate)
    for job in (load, bronze, consolidate):
        job.add_argument("source", help="the folder of the extract files")
        job.add_argument(
            "--max-bad-lines",
            type=int,
            default=MAX_BAD_LINES,
            help="a file with more is refused",
        )
        job.add_argument(
            "--require",
            nargs="*",
            choices=FEEDS,
            metavar="FEED",
            help="fail without these; alone: all",
        )
    silver.set_defaults(max_bad_lines=MAX_BAD_LINES, require=None)
    for job in (load, silver, update, consolidate):
        job.add_argument(
            "--load-time",
            type=datetime.fromisoformat,
            default=now,
            help="default: now, in UTC",
        )
    for job in (load, silver, consolidate):
        job.add_argument(
            "--id-width",
            type=int,
            default=ID_WIDTH,
            help="digits of the customer id in an ERP id",
        )
        job.add_argument(
            "--strict-dates",
            action="store_true",
            help="fail on an impossible sales date",
        )
        job.add_argument(
            "--sales-by-month",
            action="store_true",
            help="partition sales for later merges",
        )
    for job in (load, gold):
        job.add_argument(
            "--materialize",
            action="store_true",
            help="store gold as tables instead of views",
        )
    update.add_argument("updates", help="a folder of <update feed>.parquet")
    update.add_argument(
        "--batch", required=True, help="a label for these updates, such as their date"
    )

    consolidate.add_argument(
        "others", nargs="+", help="the folders of further units, in order of precedence"
    )
    command(_erase).add_argument("requests", help="Parquet with a column cst_id")
    command(_replay).add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="leave out deliveries from then on",
    )
    stream = command(_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("inbox", help="the folder above those of the feeds")
    stream.add_argument(
        "--every", help="an interval such as '1 minute'; by default catch up and stop"
    )
    command(_audit)
    command(_compact).add_argument("table", help="such as gold.streamed_fact_sales")
    command(_superseded)
    command(_list, on_warehouse=False)
    _add_query_subparsers(command(_query, on_warehouse=False))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A job that fails raises its error, so the process ends with a non-zero status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    arguments.action(arguments)
