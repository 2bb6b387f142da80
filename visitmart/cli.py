"""The command line. A command exits with 1 if data fails a gate, after its reports are written."""

from __future__ import annotations

import argparse
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from visitmart.catalog import discover_queries
from visitmart.operators.frames import create_small_df
from visitmart.plans.backfill import BACKFILL_SCHEMA, backfill
from visitmart.plans.csv_refresh import ExportRefresh
from visitmart.plans.refresh import STAGE_SCHEMA, Refresh
from visitmart.plans.tolerant import DEFAULT_MAX_LOST_SHARE, TolerantRefresh
from visitmart.quality.gates import PHASES, run_phase_checks
from visitmart.quality.report import GateFailed, write_model_test_report, write_report
from visitmart.reports.evaluate import evaluate_measures
from visitmart.reports.measures import MEASURES
from visitmart.session import build_session
from visitmart.sources import delivery
from visitmart.sources.csv_exports import ExportFolder, import_exports
from visitmart.sources.entity_files import EntityFiles
from visitmart.sources.folder import SCHEMAS
from visitmart.sources.lake import RawLake
from visitmart.sources.landing import LandingZone
from visitmart.sources.paged_api import DEFAULT_PAGE_SIZE, PagedApi
from visitmart.sources.retention import purge_inactive_patients
from visitmart.sources.supplements import Supplements
from visitmart.warehouse.build import build_warehouse, open_warehouse
from visitmart.warehouse.star import Star

logger = logging.getLogger("visitmart")

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 200
_SAVE_HELP = "write the whole result to this new Parquet folder instead of showing its first rows"
_REQUIRED_OPTIONS = {
    "date": (date.fromisoformat, "the ingest date, as YYYY-MM-DD"),
    "first": (date.fromisoformat, "the first ingest date"),
    "last": (date.fromisoformat, "the last ingest date"),
    "root": (
        str,
        "the output root, which holds the lake, landing tables, warehouse and reports",
    ),
    "lake": (str, "the root of the raw lake"),
    "landing": (str, "the root of the landing tables"),
    "warehouse": (str, "the root of the warehouse tables"),
    "report": (str, "the JSON file to write"),
    "page-log": (str, "a Parquet table of recorded API responses"),
    "exports": (str, "a folder of exported CSV files, or a glob of such folders"),
    "cut-off": (
        date.fromisoformat,
        "patients with no activity from this day on are removed",
    ),
    "holding": (
        str,
        "a folder outside the lake that receives the removed data, for you to destroy",
    ),
    "output": (str, "where to write the entities"),
    "data": (str, "a folder that holds the input tables as NAME.parquet"),
}


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Run the whole gated refresh for one date, or finish one that was stopped."""
    kind = (
        partial(TolerantRefresh, max_lost_share=args.max_lost_share)
        if args.quarantine
        else Refresh
    )
    _run_and_report(
        kind(
            spark,
            args.root,
            args.date,
            _source(spark, args),
            label=args.label,
            overwrite=args.overwrite,
        )
    )


def refresh_csv(spark: SparkSession, args: Arguments) -> None:
    """Run the refresh with CSV exports as the clinical source."""
    supplements = args.supplements and Supplements(spark.read.parquet(args.supplements))
    options = {"max_lost_share": args.max_lost_share, "overwrite": args.overwrite}
    _run_and_report(
        ExportRefresh(
            spark, args.root, args.date, _exports(spark, args), supplements, **options
        )
    )


def refresh_range(spark: SparkSession, args: Arguments) -> None:
    """Run the refresh for every recorded date in a range."""
    responses = _read_page_log(spark, args.page_log)
    dates = [
        day
        for day in delivery.list_recorded_dates(responses)
        if args.first <= day <= args.last
    ]
    results = backfill(
        spark, args.root, dates, delivery.from_page_log(responses), args.overwrite
    )
    _show(create_small_df(spark, results, BACKFILL_SCHEMA))
    if failed := [
        str(result.ingest_date) for result in results if result.outcome != "published"
    ]:
        raise GateFailed(f"not published: {', '.join(failed)}")


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Store one date's records in the raw lake."""
    lake = RawLake(spark, args.lake)
    if not lake.ingest(_source(spark, args), [args.date], args.overwrite):
        raise GateFailed(f"the source has no complete snapshot of {args.date}")
    _show(lake.manifest_history().filter(f"ingest_date = '{args.date}'"))


def verify(spark: SparkSession, args: Arguments) -> None:
    """Check a stored snapshot against its manifest."""
    findings = RawLake(spark, args.lake).verify(args.date)
    _show(findings)
    if not findings.filter(
        "NOT (rows_match AND bytes_match AND digest_match)"
    ).isEmpty():
        raise GateFailed(f"the snapshot of {args.date} differs from its manifest")


def purge(spark: SparkSession, args: Arguments) -> None:
    """Take long-inactive patients out of every stored snapshot, or finish a purge that was stopped."""
    counts = purge_inactive_patients(
        RawLake(spark, args.lake), args.cut_off, args.holding
    )
    _show(counts.orderBy("ingest_date", "entity"))


def load(spark: SparkSession, args: Arguments) -> None:
    """Replace the landing tables with one snapshot."""
    counts = LandingZone(spark, args.landing).load(RawLake(spark, args.lake), args.date)
    _show(create_small_df(spark, counts.items(), "table_name string, row_count bigint"))


def build(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the warehouse from the landing tables, with no gate."""
    _show(
        build_warehouse(
            spark, LandingZone(spark, args.landing).tables(), args.warehouse
        ).orderBy("kind", "model")
    )


def check(spark: SparkSession, args: Arguments) -> None:
    """Run the staging checks, the model tests or the mart checks, and write the report."""
    landed = LandingZone(spark, args.landing).tables()
    star = (
        open_warehouse(spark, args.warehouse, landed)
        if args.warehouse
        else Star(landed)
    )
    if args.phase == "models":
        outcome = write_model_test_report(
            star, args.report, f"{args.report.removesuffix('.json')}_failing_rows"
        )
    else:
        outcome = write_report(
            run_phase_checks(args.phase, star, args.date), args.report
        )
    _show(outcome.to_frame(spark))
    outcome.enforce()


def import_csv(spark: SparkSession, args: Arguments) -> None:
    """Normalize a clinical CSV export into JSON entities that can be ingested."""
    _show(import_exports(spark, _exports(spark, args), args.output))


def report(spark: SparkSession, args: Arguments) -> None:
    """Evaluate measures on the published warehouse."""
    filters = defaultdict(list)
    for attribute, _, value in (choice.partition("=") for choice in args.where):
        filters[attribute].append(value)
    result = evaluate_measures(
        open_warehouse(spark, args.warehouse), args.measures, args.by, filters
    )
    _write_or_show(result.orderBy(*args.by) if args.by else result, args.save)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.save)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.command(spark or build_session(args.master), args)
    except (GateFailed, FileExistsError, FileNotFoundError, ValueError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="visitmart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[SparkSession, Arguments], None], *required: str
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        options.set_defaults(command=command)
        for name in required:
            parse, explanation = _REQUIRED_OPTIONS[name]
            options.add_argument(
                f"--{name}", required=True, type=parse, help=explanation
            )
        return options

    daily = _add_source_options(add(refresh, "date", "root"))
    daily.add_argument(
        "--quarantine",
        action="store_true",
        help="set faulty rows aside instead of failing",
    )
    daily.add_argument(
        "--label", default="", help="give a new one to rebuild rather than resume"
    )
    ranged = add(refresh_range, "first", "last", "root", "page-log")
    exported = add(refresh_csv, "date", "root", "exports")
    exported.add_argument(
        "--supplements",
        help="a Parquet table of the CRM and finance files sent with the exports",
    )
    ingesting = _add_source_options(add(ingest, "date", "lake"))
    add(verify, "date", "lake")
    add(purge, "lake", "cut-off", "holding")
    add(load, "date", "lake", "landing")
    add(build, "landing", "warehouse")
    importing = add(import_csv, "exports", "output")

    for options in (daily, ranged, exported, ingesting):
        options.add_argument(
            "--overwrite",
            action="store_true",
            help="replace a date that is already ingested",
        )
    for options in (daily, exported):
        explanation = "fail if a greater share of any entity's files or rows is set aside (default: %(default)s)"
        options.add_argument(
            "--max-lost-share",
            type=float,
            default=DEFAULT_MAX_LOST_SHARE,
            help=explanation,
        )
    for options in (exported, importing):
        options.add_argument(
            "--split",
            action="store_true",
            help="split large files; no cell may hold a line break",
        )

    options = add(check, "landing", "report")
    options.add_argument("phase", choices=[*PHASES, "models"])
    options.add_argument(
        "--date", type=date.fromisoformat, help="the ingest date, needed for staging"
    )
    options.add_argument(
        "--warehouse", help="check these stored tables rather than deriving them"
    )

    options = add(report, "warehouse")
    options.add_argument("measures", nargs="+", choices=MEASURES, metavar="MEASURE")
    options.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    options.add_argument("--where", nargs="+", default=[], metavar="ATTRIBUTE=VALUE")
    options.add_argument("--save", help=_SAVE_HELP)

    options, queries = add(query, "data"), discover_queries()
    options.add_argument("name", choices=queries, metavar="NAME")
    options.add_argument("--save", help=_SAVE_HELP)
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}: {function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )
    return parser


def _add_source_options(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--api", help="the base address of a paged API")
    source.add_argument("--json", help="a folder of entities as JSON files")
    source.add_argument("--page-log", help=_REQUIRED_OPTIONS["page-log"][1])
    options.add_argument(
        "--page-size",
        type=int,
        default=DEFAULT_PAGE_SIZE,
        help="records per API request",
    )
    return options


def _exports(spark: SparkSession, args: Arguments) -> ExportFolder:
    return ExportFolder(spark, args.exports, line_breaks_in_cells=not args.split)


def _source(spark: SparkSession, args: Arguments) -> delivery.Source:
    if args.api:
        return delivery.from_api(PagedApi(spark, args.api, args.page_size))
    if args.json:
        return delivery.from_entity_files(EntityFiles(spark, args.json))
    return delivery.from_page_log(_read_page_log(spark, args.page_log))


def _read_page_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["api_pages"]).parquet(path)


def _run_and_report(run: Refresh) -> None:
    try:
        run.run()
    finally:
        _show(create_small_df(run.spark, run.results, STAGE_SCHEMA))


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        _show(result)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)
