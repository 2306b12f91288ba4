"""Command-line interface. Run with `python -m armgauge COMMAND ...` or through `spark-submit`."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from armgauge.functions.columns import MissingColumnError
from armgauge.jobs import (
    erasure,
    importing,
    learner_changes,
    log_files,
    publishing,
    refreshing,
)
from armgauge.operators import charts
from armgauge.plans import get_named_queries
from armgauge.session import build_session
from armgauge.sources.exports import ExportValidationError, validate_files
from armgauge.sources.files import (
    INPUT_PATTERNS,
    with_input_name,
    read_folder,
    read_folder_stream,
)
from armgauge.sources.warehouse import Warehouse, replace_table, scan_table
from armgauge.streaming import ingest


def _tag_input_files(files: DataFrame, args: argparse.Namespace) -> DataFrame:
    return with_input_name(
        files, {name: getattr(args, name) for name in INPUT_PATTERNS}
    )


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Say which files of a folder an import would refuse, and why."""
    return validate_files(
        _tag_input_files(read_folder(spark, args.folder), args)
    ).orderBy("file_path")


def _run_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import an export folder into the warehouse."""
    files = _tag_input_files(read_folder(spark, args.folder), args)
    return importing.import_files(
        files, Warehouse(spark, args.warehouse), args.first_log_only
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the arm report over the imported tables, as a table and as JSON."""
    return publishing.publish_report_from_warehouse(spark, args.warehouse)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import an export folder, then publish the report."""
    _run_import(spark, args)
    return _run_report(spark, args)


def _run_series(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn the published report into chart series."""
    report = Warehouse(spark, args.warehouse).table(publishing.REPORT_TABLE).read()
    return charts.build_metric_series(report, args.labels).orderBy(
        "position", "metric", "point"
    )


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a folder of uploaded learner files into the imported learners."""
    uploads = _tag_input_files(read_folder(spark, args.folder), args)
    merged = learner_changes.merge_learner_uploads(
        uploads, Warehouse(spark, args.warehouse)
    )
    return merged.groupBy("uploaded").count()


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the log files that are new in a folder to the stored log."""
    warehouse = Warehouse(spark, args.warehouse)
    file_stream = _tag_input_files(read_folder_stream(spark, args.folder), args)
    ingest.ingest_logs(file_stream, warehouse, args.every).awaitTermination()
    return log_files.summarize_log_files(warehouse).orderBy("file_path")


def _run_uploads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take a folder's learner and log uploads into the imported tables, and publish the report."""
    uploads = _tag_input_files(read_folder(spark, args.folder), args)
    return refreshing.ingest_uploads(uploads, Warehouse(spark, args.warehouse))


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase the learners that a Parquet change feed deletes, and publish the report."""
    return erasure.erase_learners(
        spark, args.warehouse, scan_table(spark, args.updates)
    )


def _superseded(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the folders with earlier runs' versions of tables, which are yours to delete."""
    folders = Warehouse(spark, args.warehouse).superseded()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a dataset folder or a warehouse."""
    query = get_named_queries()[args.name]
    accepts_warehouse = "warehouse" in inspect.signature(query).parameters
    return (
        query(spark, args.data, args.warehouse)
        if accepts_warehouse
        else query(spark, args.data)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="armgauge")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, handler, *positional: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        if "folder" in positional:
            for input_name, pattern in INPUT_PATTERNS.items():
                option = "--" + input_name.replace("_", "-")
                help_text = f"default: {pattern}"
                subparser.add_argument(
                    option, default=pattern, metavar="NAMES", help=help_text
                )
        subparser.add_argument(
            "--output", help="also store the result as the table at this location"
        )
        subparser.add_argument(
            "--rows", type=int, default=60, help="how many rows to print"
        )
        return subparser

    add_command("validate", _run_validate, "folder")
    for name, handler in (("import", _run_import), ("refresh", _run_refresh)):
        add_command(name, handler, "folder", "warehouse").add_argument(
            "--first-log-only",
            action="store_true",
            help="read only the first log file by name",
        )
    add_command("report", _run_report, "warehouse")
    add_command("series", _run_series, "warehouse").add_argument(
        "--labels", nargs="*", default=charts.ALL_LABELS, help="the labels to switch on"
    )
    add_command("merge", _run_merge, "folder", "warehouse")
    add_command("uploads", _run_uploads, "folder", "warehouse")
    add_command("erase", _run_erase, "updates", "warehouse")
    add_command("superseded", _superseded, "warehouse")
    add_command("ingest", _run_ingest, "folder", "warehouse").add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "5 minutes"',
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument("data")
    query_parser.add_argument(
        "--warehouse", help="where to keep the tables that the query stores"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the input is invalid or incomplete."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(get_named_queries().items()):
            print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = args.run(spark, args)
    except (ExportValidationError, MissingColumnError, FileNotFoundError) as error:
        print(f"armgauge: {error}", file=sys.stderr)
        return 1
    if args.output:
        result = replace_table(result, args.output)
    result.show(args.rows, truncate=0 if args.command == "superseded" else 80)
    return 0
