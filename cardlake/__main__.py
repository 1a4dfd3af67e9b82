"""CLI entry point: ``python -m cardlake COMMAND --help``. Set master, memory and credentials in the Spark config."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cardlake.ingest import landing, loads, user_ids
from cardlake.ingest.pulls import DropPull
from cardlake.lake import Lake, iso_day
from cardlake.plans import ENTITIES
from cardlake.session import create_local_df
from cardlake.sinks.dated import land_extract, replace_folder, write_json
from cardlake.sources.files import list_drop_folder
from cardlake.sources.warehouse import (
    CatalogWarehouse,
    JdbcWarehouse,
    Warehouse,
    extract,
)
from cardlake.standardize import audit, erasure, jobs, routes
from cardlake.storage import releasing_work_tables
from cardlake.streaming.base import read_delivered_files_stream, read_parquet_stream
from cardlake.streaming.bursts import BurstsStream
from cardlake.streaming.cards import CardFilesStream, CardUpsertsStream
from cardlake.streaming.evolving import RawZoneStream
from cardlake.streaming.transactions import (
    AcceptedTableStream,
    DedupeStream,
    HourlyTotalsStream,
    StandardizeStream,
)

EMPTY_FILE_CHECK_INTERVAL_SECONDS = 600
STREAMS = {
    "standardize": StandardizeStream,
    "accepted-table": AcceptedTableStream,
    "dedupe": DedupeStream,
    "hourly-totals": HourlyTotalsStream,
    "bursts": BurstsStream,
    "card-files": CardFilesStream,
    "card-upserts": CardUpsertsStream,
}


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if not args.jdbc_url:
        return CatalogWarehouse(spark)
    options = dict(option.split("=", 1) for option in args.jdbc_option)
    return JdbcWarehouse(spark, args.jdbc_url, options, getattr(args, "split_by", None))


def extract_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract a warehouse table or query to the raw zone as date-partitioned Parquet."""
    output_dir = (
        f"{args.lake.root}/{args.raw_prefix}"
        if args.raw_prefix
        else args.lake.raw("transactions")
    )
    land_extract(
        extract(_create_warehouse(spark, args), args.table, args.query, args.limit),
        output_dir,
        args.date,
    )


def land_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy cards or users files from a directory into the raw zone unchanged."""
    files_df = landing.dropped_files(spark, args.source, args.entity, args.date)
    print(f"Landed {landing.land_raw(files_df, args.lake, args.entity)} files.")


def pull_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new and changed files from a file-transfer drop folder and report the status of all other files."""
    DropPull(spark, args.source, args.lake, args.date).run().groupBy(
        "status"
    ).count().show()


def assign_ids_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Assign IDs to the records in the users files landed on the given date."""
    user_ids.key_landed_files(spark, args.lake, [args.date], args.date)


def archives_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest and standardize cards and users from a directory of ZIP archives."""
    archives_df = list_drop_folder(
        spark, args.source, args.date, "*.zip"
    ).withColumnRenamed("file_id", "archive_id")
    routes.archive_route(
        archives_df, args.lake, {"cards": args.cards_member, "users": args.users_member}
    ).show()


def standardize_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Standardize one Parquet, CSV or JSON Lines input."""
    jobs.standardize_path(
        spark,
        args.entity,
        args.source,
        args.lake,
        args.date,
        args.format,
        not args.single_line,
    )


def daily_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Standardize the latest raw batch of each entity, skipping completed batches."""
    jobs.run_daily(spark, args.entities, args.date, args.lake, redo=args.redo).show()


def day_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest and standardize the transactions table and the cards and users directories for one date."""
    input_dirs = {"cards": args.cards, "users": args.users}
    routes.run_daily_batch(
        _create_warehouse(spark, args),
        args.table,
        input_dirs,
        args.lake,
        args.date,
        args.redo,
    ).show()


def backfill_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Standardize all pending raw transactions extracts and record their schema changes."""
    jobs.record_schema_changes(spark, args.lake).show()
    print(f"Standardized {len(jobs.backfill(spark, args.lake))} dates.")


def follow_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch the raw zone and standardize new or corrected transactions extracts."""
    RawZoneStream(spark, args.lake).follow(args.every).awaitTermination()


def audit_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile standardized transactions with their raw extracts and rebuild the dates that differ."""
    report_df = audit.audit_transactions(spark, args.lake, repair=not args.dry_run)
    report_df.show(report_df.count())


def erase_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete users from every file and table in the lake and update the summaries."""
    report_df = erasure.erase_users(
        spark,
        args.lake,
        create_local_df(spark, [(uid,) for uid in args.user_ids], "id long"),
    )
    report_df.show(report_df.count())


def load_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a warehouse table with the cards or users files landed on the given date."""
    load_fn = {"cards": loads.load_cards, "users": loads.load_users}[args.entity]
    files_df = landing.read_landed(
        spark, args.lake, args.entity, [args.date], divided=True
    )
    load_fn(files_df, _create_warehouse(spark, args), args.namespace)


def stream_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in a directory, resuming from its checkpoint."""
    job = STREAMS[args.job](spark, args.lake)
    if not isinstance(job, CardFilesStream):
        if args.evolving:
            job.follow(
                args.source, args.files_per_increment, args.every
            ).awaitTermination()
        else:
            source_df = read_parquet_stream(
                spark, args.source, job.source_schema, args.files_per_increment
            )
            job.start(source_df, args.every).awaitTermination()
        return
    query = job.start(
        read_delivered_files_stream(spark, args.source, args.files_per_increment),
        args.every,
    )
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(EMPTY_FILE_CHECK_INTERVAL_SECONDS)
        job.count_empty_files(args.source)


def compact_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files written by the accepted-table stream. The stream must be stopped first."""
    files_before, files_after = AcceptedTableStream(spark, args.lake).compact(
        args.target_rows
    )
    print(f"{files_before} files became {files_after}.")


def query_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query, such as quality.late_arrivals, on a directory of raw tables."""
    package, _, query_name = args.name.rpartition(".")
    try:
        query_fn = getattr(
            importlib.import_module(f"cardlake.{package}.queries"), query_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise ValueError(
            f"There is no query {args.name}; the README lists them by package."
        ) from None
    result_df = query_fn(spark, args.data_dir)
    if args.output:
        (write_json if args.json else replace_folder)(
            result_df, f"{args.output}/{query_name}"
        )
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardlake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler,
        with_date: bool = True,
        with_lake: bool = True,
        with_jdbc: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if with_lake:
            subparser.add_argument(
                "--lake",
                type=Lake,
                required=True,
                help="root folder or URI of the lake",
            )
        if with_date:
            subparser.add_argument(
                "--date",
                type=iso_day,
                required=True,
                help="ingest or ETL date, YYYY-MM-DD",
            )
        if with_jdbc:
            subparser.add_argument(
                "--jdbc-url", help="use this database instead of the Spark catalog"
            )
            subparser.add_argument(
                "--jdbc-option", action="append", default=[], metavar="KEY=VALUE"
            )
        return subparser.add_argument

    add_arg = add_command("extract", extract_command, with_jdbc=True)
    add_arg("--table")
    add_arg("--query", help="SQL to run at the source; it wins over --table")
    add_arg("--limit", type=int, default=0, help="row cap; 0 means none")
    add_arg(
        "--split-by",
        help="numeric or date column by which a JDBC read is divided among tasks",
    )
    add_arg(
        "--raw-prefix",
        help="folder below the lake to land in, if not that of the transactions",
    )

    add_arg = add_command("land", land_command)
    add_arg("entity", choices=landing.FILE_EXTENSIONS)
    add_arg("source", help="folder of delivered files")

    add_arg = add_command("pull", pull_command)
    add_arg("source", help="address of the drop, which has a cards and a users folder")

    add_command("assign-ids", assign_ids_command)

    add_arg = add_command("archives", archives_command)
    add_arg("source", help="folder of ZIP archives")
    add_arg("--cards-member", default=landing.ARCHIVE_MEMBERS["cards"])
    add_arg("--users-member", default=landing.ARCHIVE_MEMBERS["users"])

    add_arg = add_command("standardize", standardize_command)
    add_arg("entity", choices=ENTITIES)
    add_arg("source", help="file or folder to read")
    add_arg(
        "--format",
        choices=("parquet", "csv", "json"),
        help="if not the usual one of the entity",
    )
    add_arg(
        "--single-line",
        action="store_true",
        help="no CSV field holds a line break, which saves one pass",
    )

    add_arg = add_command("daily", daily_command)
    add_arg("--entities", nargs="+", choices=ENTITIES, default=list(ENTITIES))
    add_arg(
        "--redo", action="store_true", help="also run the entities that are finished"
    )

    add_arg = add_command("day", day_command, with_jdbc=True)
    add_arg("--table", required=True, help="warehouse table of the transactions")
    add_arg("--cards", required=True, help="folder of delivered CSV files")
    add_arg("--users", required=True, help="folder of delivered JSON files")
    add_arg(
        "--redo",
        action="store_true",
        help="land and run again the entities that are finished",
    )

    add_command("backfill", backfill_command, with_date=False)

    add_arg = add_command("follow", follow_command, with_date=False)
    add_arg(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of stopping when caught up",
    )

    add_arg = add_command("audit", audit_command, with_date=False)
    add_arg("--dry-run", action="store_true", help="only report")

    add_arg = add_command("erase", erase_command, with_date=False)
    add_arg("user_ids", nargs="+", type=int)

    add_arg = add_command("load", load_command, with_jdbc=True)
    add_arg("entity", choices=landing.FILE_EXTENSIONS)
    add_arg("--namespace", default=loads.NAMESPACE)

    add_arg = add_command("stream", stream_command, with_date=False)
    add_arg("job", choices=STREAMS)
    add_arg(
        "source",
        help="folder of raw Parquet files; for card-files, of CSV files in ingest_date=D folders",
    )
    add_arg(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of stopping when caught up",
    )
    add_arg("--files-per-increment", type=int)
    add_arg(
        "--evolving",
        action="store_true",
        help="the Parquet files may differ in their columns, names and types",
    )

    add_arg = add_command("compact", compact_command, with_date=False)
    add_arg(
        "--target-rows", type=int, default=1_000_000, help="the most rows in one file"
    )

    add_arg = add_command("query", query_command, with_date=False, with_lake=False)
    add_arg("name", help="PACKAGE.QUERY")
    add_arg("data_dir", help="folder that holds the raw tables")
    add_arg(
        "--output",
        help="write the result to OUTPUT/QUERY instead of showing its first rows",
    )
    add_arg("--json", action="store_true", help="write JSON Lines instead of Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cardlake").setLevel(logging.INFO)
    try:
        with releasing_work_tables():
            args.run(SparkSession.builder.appName("cardlake").getOrCreate(), args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"cardlake: {error}") from error


if __name__ == "__main__":
    main()
