"""Command-line interface. Run `python -m rooftree COMMAND`, or pass this package's `__main__.py` to spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rooftree.catalog import QUERIES
from rooftree.functions.headers import HeaderRules
from rooftree.metrics import HOME, LAYER_TABLES, METRICS, RENT
from rooftree.plans import incremental, landing, layers, publish
from rooftree.plans.refresh import RefreshJob, get_refresh_status
from rooftree.plans.sql_layer import build_sql_layer, read_statements
from rooftree.quality.checks import QualityError, enforce
from rooftree.quality.suites import LAYER_SUITE, RAW_RULES
from rooftree.runtime.session import build_session
from rooftree.sources.database import URL_SETTING, Database
from rooftree.sources.landing import read_landing_folder, watch_landing_folder
from rooftree.sources.tables import SCHEMAS
from rooftree.sources.warehouse import Warehouse
from rooftree.sources.wide_csv import CsvSource
from rooftree.streaming import feeds, ingest, measures, monitoring

log = logging.getLogger("rooftree")

# Streaming jobs that consume the update feed. Each factory takes the target warehouse and returns a batch handler.
_STREAM_HANDLERS: dict[str, Callable[[Warehouse], feeds.BatchStep]] = {
    "values": lambda _: incremental.merge_updates,
    "ratios": lambda _: measures.update_ratios,
    "growth": lambda warehouse: partial(
        measures.update_growth, home=warehouse.read(HOME.raw_table)
    ),
    "quality": lambda _: monitoring.update_daily_quality,
    "alerts": lambda warehouse: partial(
        monitoring.raise_revision_alerts,
        home=warehouse.read(HOME.raw_table),
        rent=warehouse.read(RENT.raw_table),
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a quality check fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(args)
    except QualityError as error:
        log.error("%s", error)
        return 1
    return 0


def _refresh(args: argparse.Namespace) -> None:
    """Run or resume the monthly refresh, from two wide CSV sources to validated marts."""
    if args.candidate is None and (
        args.raw_rules or args.least_coverage or args.most_revised
    ):
        raise SystemExit(
            "Only a --candidate can be held back by --raw-rules, --least-coverage or --most-revised"
        )
    live = _get_warehouse(args)
    target = (
        live
        if args.candidate is None
        else publish.candidate_warehouse(live, args.candidate)
    )
    RefreshJob(
        target,
        *_get_csv_sources(args),
        retry_wait=args.retry_wait,
        **_build_header_rules(args),
    ).run()
    _validate_and_publish(args, live, target)


def _publish(args: argparse.Namespace) -> None:
    """Validate and publish an existing candidate, to roll back to an earlier release or retry a blocked one."""
    live = _get_warehouse(args)
    target = publish.candidate_warehouse(live, args.candidate)
    if get_refresh_status(target) in (None, "unfinished"):
        raise SystemExit(
            f"There is no finished candidate {args.candidate} in {live.root}"
        )
    _validate_and_publish(args, live, target)


def _validate_and_publish(
    args: argparse.Namespace, live: Warehouse, target: Warehouse
) -> None:
    extra_checks = RAW_RULES if args.raw_rules else ()
    decision = None
    if args.candidate is not None:
        drift_limit = (
            publish.DriftLimit(*args.least_coverage) if args.least_coverage else None
        )
        revision_limit = (
            publish.RevisionLimit(*args.most_revised) if args.most_revised else None
        )
        decision = publish.offer(
            live, args.candidate, extra_checks, drift_limit, revision_limit
        )
    _show_rows(target.read(layers.REPORT_TABLE))
    enforce(target.read(layers.REPORT_TABLE), (*LAYER_SUITE, *extra_checks))
    if decision and decision.outcome == "held":
        stats = {
            "has": decision.coverage,
            "would replace": decision.live_coverage,
            "revises": decision.revisions,
        }
        reasons = ", ".join(
            f"{label} {value}" for label, value in stats.items() if value
        )
        raise QualityError(f"Held back: the release {reasons}")
    if args.database:
        live.expose(args.database, *LAYER_TABLES)


def _load_raw(args: argparse.Namespace) -> None:
    """Load two wide CSV sources into the raw tables without building downstream layers."""
    warehouse = _get_warehouse(args)
    panels = [source.read(warehouse.spark) for source in _get_csv_sources(args)]
    for table, row_count in layers.load_raw_layer(
        warehouse, *panels, **_build_header_rules(args)
    ).items():
        print(f"{table}: {row_count} rows")


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild the staging tables and marts from the stored raw tables."""
    layers.rebuild_from_raw(_get_warehouse(args))


def _check(args: argparse.Namespace) -> None:
    """Run the quality suite on the six stored layer tables."""
    warehouse = _get_warehouse(args)
    layers.build_report(warehouse)
    _show_rows(warehouse.read(layers.REPORT_TABLE))
    enforce(warehouse.read(layers.REPORT_TABLE), LAYER_SUITE)


def _sql_layer(args: argparse.Namespace) -> None:
    """Build a table from each SQL file in a directory, ordered by numeric prefix."""
    build_sql_layer(_get_warehouse(args), read_statements(args.sql))


def _load_files(args: argparse.Namespace) -> None:
    """Load all CSV files in a landing directory into one long-format table. Headers may differ between files."""
    warehouse = _get_warehouse(args)
    rules = HeaderRules(tuple(args.id_column) or None, tuple(args.date_format))
    landing.load_deliveries(
        warehouse,
        read_landing_folder(warehouse.spark, args.landing, args.metric),
        rules,
    )


def _ingest(args: argparse.Namespace) -> None:
    """Append each CSV file that has arrived since the last run exactly once."""
    warehouse = _get_warehouse(args)
    files = watch_landing_folder(
        warehouse.spark, args.landing, args.metric, args.files_per_batch
    )
    feeds.start(
        files, warehouse, f"ingest_{args.metric}", ingest.ingest_files, args.every
    ).awaitTermination()


def _apply_updates(args: argparse.Namespace) -> None:
    """Apply a batch of updates to the current values and marts, which are initialized from the raw tables."""
    warehouse = _get_warehouse(args)
    incremental.apply_updates(
        warehouse,
        warehouse.spark.read.schema(SCHEMAS["value_updates"]).parquet(args.updates),
    )


def _follow(args: argparse.Namespace) -> None:
    """Update a table incrementally by streaming Parquet update files from a directory."""
    warehouse = _get_warehouse(args)
    updates = feeds.read_feed(
        warehouse.spark, args.updates, SCHEMAS["value_updates"], args.files_per_batch
    )
    feeds.start(
        updates, warehouse, args.job, _STREAM_HANDLERS[args.job](warehouse), args.every
    ).awaitTermination()


def _to_database(args: argparse.Namespace) -> None:
    """Export stored tables to the database configured by the spark.rooftree.jdbc settings."""
    warehouse = _get_warehouse(args)
    if not warehouse.spark.conf.get(URL_SETTING, None):
        raise SystemExit(f"Set {URL_SETTING} to the database's JDBC address")
    database = Database.from_session(warehouse.spark)
    write_table = database.append if args.append else database.replace
    for table in args.tables:
        print(f"{table}: {write_table(table, warehouse.read(table))} rows")


def _compact(args: argparse.Namespace) -> None:
    """Compact tables with many small files, preserving their partitioning and sort order."""
    warehouse = _get_warehouse(args)
    for table in args.tables:
        warehouse.compact(table)


def _unused(args: argparse.Namespace) -> None:
    """List orphaned directories that no stored table references. Nothing is deleted."""
    for directory in _get_warehouse(args).unused_folders():
        print(directory)


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory, and store its result or show the first rows."""
    query = partial(QUERIES[args.name], _get_session(args), args.data)
    if not args.warehouse:
        _show_rows(query())
        return
    warehouse = _get_warehouse(args)
    accepts_warehouse = "warehouse" in inspect.signature(query).parameters
    warehouse.replace(
        args.name, query(warehouse=warehouse) if accepts_warehouse else query()
    )


def _list(_args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _get_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master)


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(args), args.warehouse)


def _get_csv_sources(args: argparse.Namespace) -> list[CsvSource]:
    return [CsvSource(path, args.multiline) for path in (args.home, args.rent)]


def _build_header_rules(args: argparse.Namespace) -> dict[str, HeaderRules]:
    id_cols = {"home_rules": args.home_id, "rent_rules": args.rent_id}
    return {
        key: HeaderRules(tuple(ids) or None, keep_extra_ids=args.keep_extra_ids)
        for key, ids in id_cols.items()
    }


def _show_rows(df: DataFrame) -> None:
    df.show(50, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rooftree", description="Spark jobs for monthly regional housing data."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    storage, sources, release, files, updates, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    storage.add_argument(
        "--warehouse", required=True, help="the location of the stored tables"
    )
    sources.add_argument(
        "--home", required=True, help="the wide CSV file or folder of home values"
    )
    sources.add_argument(
        "--rent", required=True, help="the wide CSV file or folder of rents"
    )
    sources.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    sources.add_argument(
        "--home-id",
        nargs="+",
        default=[],
        help="the home source's ids; all other headers are months",
    )
    sources.add_argument(
        "--rent-id",
        nargs="+",
        default=[],
        help="the rent source's ids; all other headers are months",
    )
    sources.add_argument(
        "--keep-extra-ids",
        action="store_true",
        help="keep further id columns in the raw tables",
    )
    release.add_argument(
        "--raw-rules",
        action="store_true",
        help="also fail on null or repeated keys and long text",
    )
    release.add_argument(
        "--least-coverage",
        nargs=2,
        type=float,
        metavar=("REGIONS", "MONTHS"),
        help="hold the candidate back below these shares of the live regions and months, such as 0.9 0.9",
    )
    release.add_argument(
        "--most-revised",
        nargs=2,
        type=float,
        metavar=("PERCENT", "SHARE"),
        help="hold the candidate back if over this share of the live values move by over this percent, such as 10 0.05",
    )
    release.add_argument(
        "--database",
        help="a catalog database in which to expose the tables if they are sound",
    )
    files.add_argument(
        "--landing", required=True, help="the folder of delivered CSV files"
    )
    files.add_argument(
        "--metric", required=True, choices=[metric.name for metric in METRICS]
    )
    updates.add_argument(
        "--updates", required=True, help="the Parquet files of updates"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--every", help='keep running, at an interval such as "5 minutes"'
    )

    def add(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh = add("refresh", _refresh, sources, storage, release)
    refresh.add_argument(
        "--retry-wait",
        type=float,
        default=RefreshJob.retry_wait,
        help="seconds before a retry",
    )
    refresh.add_argument(
        "--candidate",
        type=int,
        help="build apart under this number, and publish only if sound",
    )
    add("publish", _publish, storage, release).add_argument(
        "candidate", type=int, help="the number it was built under"
    )
    add("load-raw", _load_raw, sources, storage)
    add("rebuild", _rebuild, storage)
    add("check", _check, storage)
    add("sql-layer", _sql_layer, storage).add_argument(
        "--sql", required=True, help="a folder of <number>_<table>.sql"
    )
    load_files = add("load-files", _load_files, files, storage)
    load_files.add_argument(
        "--id-column",
        action="append",
        default=[],
        help="an id header; all others are months",
    )
    load_files.add_argument(
        "--date-format",
        action="append",
        default=[],
        help='a further format, such as "MMM yyyy"',
    )
    add("ingest", _ingest, files, storage, stream)
    add("apply-updates", _apply_updates, updates, storage)
    add("follow", _follow, updates, storage, stream).add_argument(
        "job", choices=_STREAM_HANDLERS
    )
    to_database = add("to-database", _to_database, storage)
    to_database.add_argument("tables", nargs="+")
    to_database.add_argument(
        "--append",
        action="store_true",
        help="add the rows instead of replacing the tables",
    )
    add("compact", _compact, storage).add_argument("tables", nargs="+")
    add("unused", _unused, storage)
    query = add("query", _query)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--data",
        required=True,
        help="a folder of input tables, or a refreshed warehouse",
    )
    query.add_argument(
        "--warehouse", help="where to store the result, under the query's name"
    )
    add("list", _list)
    return parser
