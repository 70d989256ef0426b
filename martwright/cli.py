"""Run the warehouse jobs from a scheduler or a shell."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.history import control, loader
from martwright.plans.history import queries as history_queries
from martwright.plans.history.source import SourceConfig
from martwright.plans.ingest import facilities, loads
from martwright.plans.ingest import queries as ingest_queries
from martwright.plans.lab import jobs as lab_jobs
from martwright.plans.lab import queries as lab_queries
from martwright.plans.people import exports, lookups
from martwright.plans.people import queries as people_queries
from martwright.plans.retail import dimensions, mart
from martwright.plans.retail import queries as retail_queries
from martwright.plans.retail.tables import RetailTables
from martwright.plans.warehouse import queries as warehouse_queries
from martwright.plans.warehouse import refresh
from martwright.session import build_session
from martwright.sources import catalog, topics
from martwright.sources.database import Database
from martwright.sources.raw import read_raw, register_raw
from martwright.sources.releases import TableStore
from martwright.streaming import queries as streaming_queries
from martwright.streaming import topic_jobs, windows

_QUERY_MODULES = (
    retail_queries,
    history_queries,
    lab_queries,
    people_queries,
    ingest_queries,
    streaming_queries,
    warehouse_queries,
)
_SEPARATORS = {"comma": ",", "semicolon": ";", "tab": "\t"}
_TABLES_HELP = "folder of the raw Parquet tables"
_PEOPLE_HELP = "CSV file or folder of people, with a header"
_STORE_HELP = "folder in which the job keeps its tables from run to run"
_TARGET_HELP = "name of the catalog table to load"
_NEW_FOLDER_HELP = "folder to create; an existing one is refused"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    spark_conf = {"spark.sql.catalogImplementation": "hive"} if args.hive else {}
    args.run(build_session(f"martwright {args.command}", spark_conf), args)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in the ``queries`` modules that take a ``data_dir`` parameter, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    parser.add_argument(
        "--hive", action="store_true", help="keep catalog tables in the Hive metastore"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    def add_exclusive_options(
        subparser: argparse.ArgumentParser, **options: str
    ) -> None:
        group = subparser.add_mutually_exclusive_group(required=True)
        for option, help_text in options.items():
            group.add_argument(f"--{option.replace('_', '-')}", help=help_text)

    load_cmd = add_command("history-load", _history_load, store=_STORE_HELP)
    add_exclusive_options(
        load_cmd,
        snapshot="Parquet copy of the whole source",
        snapshot_table="catalog table with the whole source",
    )
    load_cmd.add_argument(
        "--run-ts",
        type=_parse_utc_time,
        default=now,
        help="time of the snapshot, UTC unless stated (now)",
    )
    load_cmd.add_argument(
        "--revive", action="store_true", help="let deleted keys come back"
    )
    import_cmd = add_command(
        "history-import",
        _history_import,
        history="Parquet copy of the history",
        store=_STORE_HELP,
    )
    import_cmd.add_argument(
        "--mark",
        type=_parse_utc_time,
        required=True,
        help="latest time of change that it has seen",
    )
    for subparser in (load_cmd, import_cmd):
        subparser.add_argument(
            "--source",
            default=SourceConfig.name,
            help="name of the source table (%(default)s)",
        )
        subparser.add_argument(
            "--keys",
            nargs="+",
            default=SourceConfig.keys,
            help="business key columns (id)",
        )
        subparser.add_argument(
            "--tracked",
            nargs="+",
            default=SourceConfig.tracked,
            help="columns whose changes count (val)",
        )
        subparser.add_argument(
            "--changed-at",
            default=SourceConfig.changed_at,
            help="time-of-change column (%(default)s)",
        )
    add_command("history-log", _history_log, store=_STORE_HELP)

    promo_cmd = add_command("promo-mart", _promo_mart, table=_TARGET_HELP)
    promo_cmd.add_argument(
        "--etl-version", type=int, default=1, help="stamped on every row (%(default)s)"
    )
    refresh_cmd = add_command(
        "refresh", _refresh, database="database in which to leave the refreshed tables"
    )
    lab_cmd = add_command(
        "lab-report",
        _lab_report,
        workbooks="folder of result workbooks",
        output=_STORE_HELP,
    )
    for subparser in (
        promo_cmd,
        refresh_cmd,
        lab_cmd,
        add_command("dimensions", _dimensions, store=_STORE_HELP),
    ):
        add_exclusive_options(
            subparser,
            tables=_TABLES_HELP,
            raw_database="catalog database of the raw tables",
        )
    for subparser in (promo_cmd, refresh_cmd):
        subparser.add_argument(
            "--calculation-date",
            type=date.fromisoformat,
            default=now.date(),
            help="(today)",
        )
    for subparser in (load_cmd, lab_cmd):
        subparser.add_argument(
            "--database", help="database in which SQL users can then select the results"
        )

    csv_cmd = add_command("csv-load", _csv_load, table=_TARGET_HELP)
    csv_cmd.add_argument(
        "--delivery",
        nargs=3,
        action="append",
        required=True,
        metavar=("NAME", "FOLDER", "SEP"),
        help="repeat for each",
    )
    people_cmds = [
        add_command(
            "people-reports",
            _people_reports,
            input=_PEOPLE_HELP,
            output=_NEW_FOLDER_HELP,
        ),
        add_command(
            "country-extract",
            _country_extract,
            input=_PEOPLE_HELP,
            output=_NEW_FOLDER_HELP,
            country="its exact name",
        ),
        add_command(
            "salary-ranges", _salary_ranges, input=_PEOPLE_HELP, output=_NEW_FOLDER_HELP
        ),
    ]
    for subparser in people_cmds:
        subparser.add_argument(
            "--sep",
            type=_parse_separator,
            default="comma",
            help="comma, semicolon or tab (%(default)s)",
        )
    for subparser in (*people_cmds, csv_cmd):
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="values may hold line breaks; no file is split",
        )
    add_command(
        "facilities",
        _facilities,
        input="folder of tab-delimited files",
        table=_TARGET_HELP,
    )

    snapshot_cmd = add_command(
        "database-snapshot",
        _snapshot,
        url="JDBC URL",
        source_table="table to copy",
        table=_TARGET_HELP,
    )
    snapshot_cmd.add_argument(
        "--properties",
        type=Path,
        help="JSON file of connection properties, such as the password",
    )
    snapshot_cmd.add_argument(
        "--split-on",
        nargs="+",
        default=(),
        help="read in parallel by a numeric or date column, or by several integers",
    )
    snapshot_cmd.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="parallel reads (%(default)s)",
    )

    revenue_cmd = add_command(
        "product-revenue", _product_revenue, product="exact name of the product"
    )
    add_exclusive_options(
        revenue_cmd,
        servers="Kafka bootstrap servers",
        inbox="folder of archived records",
    )
    revenue_cmd.add_argument(
        "--topic", default="sales", help="topic of the sales messages (%(default)s)"
    )
    revenue_cmd.add_argument(
        "--window", default=windows.REVENUE_WINDOW, help="window length (%(default)s)"
    )
    revenue_cmd.add_argument(
        "--store",
        help="folder for the result and its checkpoint (print to the console)",
    )
    revenue_cmd.add_argument(
        "--every", help="trigger interval, such as '10 seconds' (catch up and stop)"
    )

    query_cmd = add_command("query", _query, tables=_TABLES_HELP)
    query_cmd.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="one of the queries listed below",
    )
    query_cmd.add_argument(
        "--output", help="folder for the whole result as Parquet (show the first rows)"
    )
    query_cmd.epilog = "\n".join(
        f"{name}\n    {function.__doc__}"
        for name, function in discover_queries().items()
    )
    query_cmd.formatter_class = argparse.RawDescriptionHelpFormatter

    add_command("retired", _retired, store=_STORE_HELP)
    return parser


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC).replace(tzinfo=None)
    )


def _parse_separator(text: str) -> str:
    return _SEPARATORS.get(text, text)


def _make_raw_reader(
    spark: SparkSession, args: argparse.Namespace
) -> Callable[[str], DataFrame]:
    if args.tables:
        return partial(read_raw, spark, args.tables)
    return lambda name: spark.table(f"{args.raw_database}.{name}")


def _source_from_args(args: argparse.Namespace) -> SourceConfig:
    return SourceConfig(
        args.source, tuple(args.keys), tuple(args.tracked), args.changed_at
    )


def _history_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one snapshot of a source table into its SCD Type 2 history."""
    store = TableStore(spark, args.store)
    source = _source_from_args(args)
    snapshot_df = (
        spark.read.parquet(args.snapshot)
        if args.snapshot
        else spark.table(args.snapshot_table)
    )
    loader.load_run(store, source, snapshot_df, args.run_ts, args.revive)
    if args.database:
        catalog.ensure_database(spark, args.database)
        release = store.current()
        history_table = source.table(loader.HISTORY_TABLE)
        release.expose(history_table, f"{args.database}.{history_table}")
        control.register_control_table(release, f"{args.database}.load_control")


def _history_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import an existing SCD Type 2 history and its high-water mark."""
    loader.import_history(
        TableStore(spark, args.store),
        _source_from_args(args),
        spark.read.parquet(args.history),
        args.mark,
    )


def _history_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the high-water mark of each source, and the latest loads."""
    release = TableStore(spark, args.store).current()
    control.read_control(release).show(truncate=False)
    control.read_run_log(release).orderBy("run_ts", ascending=False).show(
        truncate=False
    )


def _promo_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the promotion-effectiveness mart for one calculation date."""
    tables = RetailTables.from_reader(_make_raw_reader(spark, args))
    mart.load_mart(tables, args.table, args.calculation_date, args.etl_version)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh history, mart and laboratory reports as catalog tables, and show their sizes."""
    if args.tables:
        input_tables = register_raw(
            spark, args.tables, f"{args.database}_raw", refresh.INPUT_TABLES
        )
    else:
        input_tables = {
            name: f"{args.raw_database}.{name}" for name in refresh.INPUT_TABLES
        }
    refresh.refresh_warehouse(spark, input_tables, args.database, args.calculation_date)
    refresh.summarize_tables(spark, args.database).show(truncate=False)


def _dimensions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the typed retail dimensions."""
    dimensions.publish_dimensions(
        RetailTables.from_reader(_make_raw_reader(spark, args)),
        TableStore(spark, args.store),
    )


def _lab_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the patients with several abnormal results, and print the folder of the exported workbooks."""
    read_table = _make_raw_reader(spark, args)
    store = lab_jobs.run_report(
        args.workbooks, args.output, read_table("people"), read_table("lab_tests")
    )
    if args.database:
        catalog.ensure_database(spark, args.database)
        lab_jobs.expose_reports(store.current(), args.database)
    print(*store.current().folders(lab_jobs.WORKBOOKS))


def _people_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the nine standard people reports, and show their row counts."""
    regions_df = lookups.build_region_lookup(spark)
    counts_df = exports.export_standard_reports(
        args.input, args.output, regions_df, sep=args.sep, multiline=args.multiline
    )
    counts_df.show(truncate=False)


def _country_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one country's salaried people as semicolon-separated files."""
    exports.export_country(
        spark, args.input, args.output, args.country, args.sep, args.multiline
    )


def _salary_ranges(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export all people with their region, partitioned by salary range."""
    exports.export_salary_ranges(
        args.input,
        args.output,
        lookups.build_region_lookup(spark),
        args.sep,
        args.multiline,
    )


def _csv_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a catalog table with CSV deliveries, and print the inferred schema."""
    deliveries = {
        name: (folder, _parse_separator(sep)) for name, folder, sep in args.delivery
    }
    loads.load_csv_deliveries(
        spark, args.table, deliveries, args.multiline
    ).printSchema()


def _facilities(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the facility registry files as the external table TABLE_text, and convert them to Parquet."""
    facilities.convert_facilities(spark, args.input, f"{args.table}_text", args.table)


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a catalog table with a full snapshot of a database table."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(spark, args.url, properties, args.connections)
    loads.snapshot_database_table(
        database, args.source_table, args.table, args.split_on
    )


def _product_revenue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a topic of sales messages and aggregate one product's revenue per time window."""
    if args.servers:
        stream_df = topics.subscribe_kafka(spark, args.servers, args.topic)
    else:
        stream_df = topics.subscribe_archive(spark, args.inbox, args.topic)
    if args.store:
        store = TableStore(spark, args.store)
        query = topic_jobs.start_product_revenue(
            stream_df, store, args.product, args.window, args.every
        )
    else:
        query = topic_jobs.show_product_revenue(
            stream_df, args.product, args.window, args.every
        )
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on the raw tables."""
    result_df = discover_queries()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _retired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a store's data folders that are referenced only by earlier releases."""
    for folder in TableStore(spark, args.store).retired_folders():
        print(folder)
