"""The command line: `python -m hearthledger <command>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hearthledger import catalog
from hearthledger.functions.csv_lines import CsvFormat
from hearthledger.method import STANDARD, Method
from hearthledger.plans import marts, questions, revisions, waves
from hearthledger.session import build_session
from hearthledger.sources.extraction import Extraction, LevelError
from hearthledger.sources.files import Location
from hearthledger.sources.layouts import read_layouts
from hearthledger.sources.level_cache import cache_levels
from hearthledger.sources.mart_files import LoadError, load_marts, read_exports
from hearthledger.sources.releases import ReleaseStore
from hearthledger.sources.scratch import scratch_scope
from hearthledger.sources.tables import table_path
from hearthledger.survey import Survey

log = logging.getLogger("hearthledger")

MAX_DISPLAY_ROWS = 100


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of raw level files and report on all fifteen levels."""
    extraction = _build_extraction(spark, args)
    _show(extraction.report().orderBy("level"))
    if args.preview:
        _show(extraction.preview(args.preview).orderBy("level", "row_no"), rows=10_000)
    if args.quarantine_dir:
        ReleaseStore(spark, args.quarantine_dir).replace(
            "quarantine", extraction.rejected_lines()
        )
    if args.cache_dir:
        log.info("Cached levels %s", list(cache_levels(extraction, args.cache_dir)))


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of raw level files into three checked CSV marts."""
    built = marts.build_and_export(
        _build_extraction(spark, args), args.out_dir, args.method
    )
    _show(
        marts.summarize_marts(built, args.method).orderBy(
            "sector", "mpce_quintile", "category"
        )
    )


def items(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of raw level files into one table of consumption by household and item."""
    stored = waves.publish_item_mart(
        _build_extraction(spark, args), args.out_dir, args.method
    )
    _show(stored.groupBy("level").count().orderBy("level"))


def drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare a folder of raw level files, column by column, with the previous wave's tables."""
    columns = waves.vet_delivery(
        _build_extraction(spark, args), args.earlier_dir, args.limit
    )
    _write_or_show(columns.orderBy("distance", ascending=False), args.save)


def compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish how prices, spending and poverty moved between the last wave and a raw folder."""
    extraction = _build_extraction(spark, args)
    tables = waves.publish_comparison(
        extraction, args.earlier_dir, args.out_dir, args.method
    )
    _show(tables["poverty_change"].filter("state IS NULL").orderBy("sector", "measure"))


def rewind(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the spend lines as they stood at a time, from their published history."""
    _write_or_show(revisions.spend_as_of(spark, args.data_dir, args.time), args.save)


def vintages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give each sector's weighted MPCE as delivered and as it stood on later days."""
    figures = revisions.mpce_vintages(
        spark, args.data_dir, args.method, args.day, args.history_dir
    )
    _write_or_show(figures.orderBy("sector", "vintage"), args.save)


def scenario(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the three marts of a folder of tables under your own caps, classes and sector."""
    summary = marts.scenario_marts_run(
        spark, args.data_dir, args.out_dir, {args.name: args.method}
    )
    _show(summary.orderBy("sector", "mpce_class", "category"))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load exported marts into typed tables."""
    load_marts(spark, args.data_dir, args.out_dir, args.database)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer every standing question from exported marts."""
    answers = questions.answer_from_exports(
        spark, args.data_dir, args.out_dir, args.database
    )
    _show(questions.summarize_answers(answers))


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a SQL query of your own from exported marts."""
    for name, table in read_exports(spark, args.data_dir).items():
        table.createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args.save)


def prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store household totals in a folder of tables, so that most jobs skip the spend lines."""
    Survey.prepare(spark, args.data_dir)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job on a folder of Parquet tables."""
    given = {"out_dir": args.out_dir, "method": args.method}
    options = {name: value for name, value in given.items() if value}
    _write_or_show(catalog.jobs()[args.job](spark, args.data_dir, **options), args.save)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in catalog.jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        if args.command == "run":
            args.method = _resolve_job_method(args)
        elif "cap" in args:
            args.method = _apply_method_overrides(args, STANDARD)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        if not Location(spark, args.data_dir).is_folder():
            raise FileNotFoundError(f"There is no folder {args.data_dir}")
        with scratch_scope():
            args.action(spark, args)
    except (FileNotFoundError, LevelError, LoadError) as error:
        log.error("%s", error)
        return 1
    return 0


def _resolve_job_method(args: argparse.Namespace) -> Method | None:
    """Check the options against what the job takes, and give its method if it has one."""
    takes = inspect.signature(catalog.jobs()[args.job]).parameters
    if "out_dir" in takes and not args.out_dir:
        raise ValueError(
            f"{args.job} publishes tables; name their folder with --out-dir"
        )
    if args.out_dir and "out_dir" not in takes:
        raise ValueError(f"{args.job} publishes nothing; use --save to keep its result")
    if "method" in takes:
        return _apply_method_overrides(args, takes["method"].default)
    if args.cap or args.classes is not None or args.sector is not None:
        raise ValueError(f"{args.job} takes no --cap, --classes or --sector")
    return None


def _apply_method_overrides(args: argparse.Namespace, usual: Method) -> Method:
    changes = {"classes": args.classes, "sector": args.sector}
    caps = dict(args.cap)
    if None in caps and len(caps) > 1:
        raise ValueError("Give either one cap percentile, or one for each sector")
    if caps:
        others = (
            usual.cap_percentiles if isinstance(usual.cap_percentiles, dict) else {}
        )
        changes["cap_percentiles"] = caps.get(None, others | caps)
    return replace(
        usual, **{name: value for name, value in changes.items() if value is not None}
    )


def _build_extraction(spark: SparkSession, args: argparse.Namespace) -> Extraction:
    table = args.layouts or table_path(args.data_dir, "level_layouts")
    layouts = read_layouts(spark, table) if Location(spark, table).exists() else None
    if args.layouts and layouts is None:
        raise FileNotFoundError(f"There is no layout table {table}")
    csv_format = CsvFormat(args.delimiter, args.quote, encoding=args.encoding)
    return Extraction.of_folder(
        spark, args.data_dir, layouts, csv_format, dict(args.file)
    )


def _show(result: DataFrame, rows: int = MAX_DISPLAY_ROWS) -> None:
    result.show(rows, truncate=False)


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        _show(result)


def _sector_cap(text: str) -> tuple[int | None, float]:
    sector, _, percentile = text.rpartition("=")
    return int(sector) if sector else None, float(percentile)


def _level_file(text: str) -> tuple[int, str]:
    level, name = text.split("=", 1)
    return int(level), name


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthledger")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit has not set one"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that `run` knows.")

    def command(action: Callable) -> argparse.ArgumentParser:
        purpose = action.__doc__
        added = commands.add_parser(action.__name__, help=purpose, description=purpose)
        added.set_defaults(action=action)
        return added

    raw_commands = list(map(command, (extract, build, items, drift, compare)))
    extracting, building, uniting, vetting, comparing = raw_commands
    for raw in raw_commands:
        raw.add_argument("data_dir", help="folder of raw level files")
        raw.add_argument(
            "--layouts", help="a table of other layouts, as Parquet or CSV"
        )
        raw.add_argument(
            "--file",
            type=_level_file,
            action="append",
            default=[],
            metavar="LEVEL=NAME",
            help="read a level from this file of the folder, whatever its name",
        )
        raw.add_argument("--delimiter", default=CsvFormat.delimiter)
        raw.add_argument("--quote", default=CsvFormat.quote)
        raw.add_argument("--encoding", default=CsvFormat.encoding)
    extracting.add_argument(
        "--preview", type=int, metavar="ROWS", help="show the first rows"
    )
    extracting.add_argument(
        "--cache-dir", help="store the typed levels here as Parquet"
    )
    extracting.add_argument("--quarantine-dir", help="store the rejected lines here")
    building.add_argument("out_dir", help="folder for the exports")
    uniting.add_argument("out_dir", help="folder for the table's releases")
    for pairing in (vetting, comparing):
        pairing.add_argument(
            "earlier_dir", help="folder of Parquet tables, or a level cache"
        )
    comparing.add_argument("out_dir", help="folder for the tables' releases")
    vetting.add_argument(
        "--limit",
        type=float,
        default=waves.DRIFT_THRESHOLD,
        help="warn of distances above this",
    )

    rewinding = command(rewind)
    rewinding.add_argument(
        "data_dir", metavar="history_dir", help="output of spend_line_history"
    )
    rewinding.add_argument(
        "time", type=_instant, help="an ISO date or time; UTC without a zone"
    )

    tracing = command(vintages)
    tracing.add_argument(
        "--history-dir", help="output of spend_line_history, if there is one"
    )
    tracing.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="an ISO date; else each month's end",
    )

    for loading in (command(load), command(report)):
        loading.add_argument(
            "data_dir", metavar="export_dir", help="folder of exported marts"
        )
        loading.add_argument("out_dir")
        loading.add_argument(
            "--database", help="register the tables in this catalog database"
        )

    asking = command(sql)
    running = command(run)
    varying = command(scenario)
    asking.add_argument(
        "data_dir", metavar="export_dir", help="folder of exported marts"
    )
    asking.add_argument("statement")
    running.add_argument("job", choices=catalog.jobs(), metavar="job")
    for reading in (command(prepare), running, varying, tracing):
        reading.add_argument(
            "data_dir", help="folder of Parquet tables, or a level cache"
        )
    varying.add_argument("out_dir", help="folder that holds one folder per scenario")
    varying.add_argument("name", help="the scenario's name")
    running.add_argument("--out-dir", help="where a publishing job keeps its releases")
    for answering in (asking, running, vetting, rewinding, tracing):
        answering.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
    for analysing in (building, uniting, comparing, running, varying, tracing):
        analysing.add_argument(
            "--cap",
            type=_sector_cap,
            action="append",
            default=[],
            metavar="[SECTOR=]PERCENTILE",
        )
        analysing.add_argument("--classes", type=int, help="the number of MPCE classes")
        analysing.add_argument("--sector", type=int, help="analyse only this sector")
    return parser
