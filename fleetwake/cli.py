"""The command line: ``python -m fleetwake <job> ...``, or ``spark-submit`` of ``fleetwake/__main__.py``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import fleetwake.queries
from fleetwake.operators.extract import STANDARD_EXTRACT, ExtractSpec
from fleetwake.operators.manifest import availability_report, build_hourly_manifest
from fleetwake.operators.requests import (
    DEFAULT_BLOB_PREFIX,
    DEFAULT_RESULT_PREFIX,
    pair_feeds,
    require_distinct_prefixes,
)
from fleetwake.plans.compact import compact_outputs
from fleetwake.plans.daily_report import DailyReport
from fleetwake.plans.extract import extract_dumps
from fleetwake.plans.load import EVENTS_TABLE, EventWarehouse
from fleetwake.plans.mirror import (
    convert_mirror,
    fetch_from_web,
    get_mirror_status,
    update_mirror,
    verify_mirror,
)
from fleetwake.plans.refresh import refresh_extract
from fleetwake.plans.selection import DumpSelection
from fleetwake.plans.upsert import MessageArchive
from fleetwake.sinks.lineage import read_run_log
from fleetwake.sinks.mirror import Mirror
from fleetwake.sinks.outputs import OutputFolder
from fleetwake.sinks.tables import write_table
from fleetwake.sources.tables import Tables
from fleetwake.sources.web import WebStore
from fleetwake.streaming.common import run_available_now
from fleetwake.streaming.extract import stream_extract
from fleetwake.workspace import new_scratch_path

_MAX_DISPLAY_ROWS = 100

# Options that only some reports take, by the name of the parameter that receives each.
_REPORT_OPTIONS = {
    "out_dir": "where a report that writes files or tables puts them",
    "from_day": "the first operating day that a model predicts; it learns from those before",
    "before": "the first operating day that thinning leaves whole",
    "zone_file": "a GeoJSON file of named polygons to time passages through",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fleetwake").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    try:
        args.job(SparkSession.builder.appName("fleetwake").getOrCreate(), args)
    except (ValueError, OSError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made reports of ``fleetwake.queries``, by name."""
    found = pkgutil.iter_modules(fleetwake.queries.__path__, "fleetwake.queries.")
    return {
        name: function
        for module in (importlib.import_module(entry.name) for entry in found)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the dumps that are missing, mirrored and still to copy."""
    report = availability_report(
        get_mirror_status(
            _build_dump_selection(spark, args), Mirror(spark, args.target)
        )
    )
    _show(
        _save_result(report, args)
        .drop("missing_names", "present_names")
        .orderBy("file_date", "result_prefix")
    )


def _mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy and compress the dumps that a mirror lacks."""
    report = update_mirror(
        _build_dump_selection(spark, args), Mirror(spark, args.target)
    )
    print(
        f"{len(report.copied)} copied, {len(report.present)} present, {len(report.missing)} missing"
    )


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch what a mirror lacks from a web store, going on past addresses that are refused or fail."""
    store = WebStore(spark, args.store)
    feeds = require_distinct_prefixes(
        pair_feeds(args.blob_prefixes, args.result_prefixes)
    )
    manifest = build_hourly_manifest(
        spark, args.date, store.url, args.target, feeds, args.until
    )
    _show(
        _save_result(
            fetch_from_web(store, manifest, Mirror(spark, args.target)), args
        ).orderBy("csv_name")
    )


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a mirror's rows as CSV with a header and readable times."""
    convert_mirror(Mirror(spark, args.from_mirror), args.result_prefixes, args.to)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare a mirror with the store, line by line."""
    findings = verify_mirror(
        _build_dump_selection(spark, args), Mirror(spark, args.target), args.repair
    )
    _show(
        _save_result(findings, args)
        .filter("verdict != 'intact' OR torn_end")
        .orderBy("csv_name")
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Filter dumps into CSV outputs."""
    report = extract_dumps(
        _build_dump_selection(spark, args),
        OutputFolder(spark, args.target),
        _build_extract_spec(args),
    )
    print(
        f"{report.dumps_extracted} extracted, {report.dumps_available} available, {report.dumps_tried} tried"
    )
    print(f"{report.rows_read} rows read, {report.rows_kept} kept")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the extracted rows of dumps or mirror copies that have changed since."""
    changed = refresh_extract(
        _build_dump_selection(spark, args),
        OutputFolder(spark, args.target),
        _build_extract_spec(args),
    ).changed
    print(f"{len(changed)} extracted again", *changed, sep="\n")


def _log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the rows read, rows kept and outputs written for each dump that an extract's target holds."""
    _show(
        _save_result(read_run_log(OutputFolder(spark, args.target)), args).orderBy(
            "csv_name"
        )
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract each dump as it appears in a store folder."""
    job = stream_extract(
        spark,
        args.blob_prefixes,
        args.result_prefixes,
        args.store,
        args.target,
        _build_extract_spec(args),
    )
    if args.once:
        run_available_now(job)
    else:
        job.trigger(processingTime=args.every).start().awaitTermination()


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn outputs that are single files into folders that later extracts add to."""
    print(
        f"{len(OutputFolder(spark, args.target).adopt_single_files(args.template))} outputs adopted"
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load dumps into a typed table, with a quarantine for unusable lines."""
    warehouse = EventWarehouse(spark, args.target)
    print(f"{warehouse.load(_build_dump_selection(spark, args))} dumps loaded")
    if args.daily_report:
        print(
            f"{len(DailyReport(warehouse, args.daily_report).catch_up())} days renewed"
        )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge dumps into an archive with one row per message id."""
    print(
        f"{MessageArchive(spark, args.target).merge(_build_dump_selection(spark, args))} dumps merged"
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite CSV outputs without their duplicate rows."""
    _show(
        _save_result(
            compact_outputs(
                OutputFolder(spark, args.target), _build_extract_spec(args)
            ),
            args,
        ).orderBy("outfile")
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made report over a folder of Parquet tables, or over the events that ``load`` has written."""
    report = reports()[args.name]
    options = {
        name: getattr(args, name) for name in _REPORT_OPTIONS if getattr(args, name)
    }
    if unknown := sorted(options.keys() - inspect.signature(report).parameters.keys()):
        raise ValueError(
            f"{args.name} does not take {', '.join(map(_option, unknown))}"
        )
    tables = Tables(
        args.tables,
        args.loaded and f"{args.loaded}/{EVENTS_TABLE}",
        args.since,
        args.until,
    )
    _show(_save_result(report(spark, tables, **options), args))


def _build_dump_selection(
    spark: SparkSession, args: argparse.Namespace
) -> DumpSelection:
    store = Mirror(spark, args.from_mirror) if args.from_mirror else args.store
    return DumpSelection(
        spark, store, args.date, args.until, args.blob_prefixes, args.result_prefixes
    )


def _build_extract_spec(args: argparse.Namespace) -> ExtractSpec:
    return ExtractSpec(
        args.routes, args.event_types, args.required, args.columns, args.template
    )


def _save_result(result: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Write the whole result to ``--save``, or else to scratch, since only its first rows are shown."""
    path = args.save or new_scratch_path(result.sparkSession, "result")
    saved = write_table(result, path)
    print(f"the whole result is in {path}")
    return saved


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _option(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _items(text: str) -> list[str]:
    return text.split(",") if text else []


def _items_or_all(text: str) -> list[str] | None:
    return None if text == "all" else _items(text)


def _build_parser() -> argparse.ArgumentParser:
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--target", required=True, help="the existing folder to work on"
    )

    save = argparse.ArgumentParser(add_help=False)
    save.add_argument(
        "--save",
        metavar="PATH",
        help="where to write the whole result, as a new Parquet table",
    )

    date = argparse.ArgumentParser(add_help=False)
    date.add_argument("--until", metavar="DATE", help="the last file date of a range")
    date.add_argument("date", help="the file date, as yyyy-MM-dd")

    feeds = argparse.ArgumentParser(add_help=False)
    feeds.add_argument(
        "blob_prefixes",
        nargs="?",
        default=DEFAULT_BLOB_PREFIX,
        help="the feeds' folders: a,b,...",
    )
    feeds.add_argument(
        "result_prefixes",
        nargs="?",
        default=DEFAULT_RESULT_PREFIX,
        help="the feeds' names: a,b,...",
    )

    dumps = argparse.ArgumentParser(add_help=False, parents=[date, feeds, target])
    origin = dumps.add_mutually_exclusive_group(required=True)
    origin.add_argument("--store", help="a folder or an http(s) address")
    origin.add_argument(
        "--from-mirror", metavar="MIRROR", help="read a mirror in place of the store"
    )

    spec = argparse.ArgumentParser(add_help=False)
    for name in ("routes", "event_types", "columns"):
        option = _option(name)
        default = getattr(STANDARD_EXTRACT, name)
        spec.add_argument(
            option,
            type=_items_or_all,
            default=default,
            help=f"all, or a list: {','.join(default)}",
        )
    spec.add_argument(
        "--required",
        type=_items,
        default=STANDARD_EXTRACT.required,
        help="columns a row must have",
    )
    spec.add_argument(
        "--template",
        default=STANDARD_EXTRACT.template,
        help="the outputs' names: %(default)s",
    )

    parser = argparse.ArgumentParser(prog="fleetwake", description=fleetwake.__doc__)
    parser.add_argument("--quiet", action="store_true", help="do not log progress")
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(
        job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.removeprefix("_")
        subparser = commands.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    command(_status, dumps, save)
    command(_mirror, dumps)
    command(_fetch, date, feeds, target, save).add_argument(
        "--store", required=True, help="an http(s) address"
    )
    command(_verify, dumps, save).add_argument(
        "--repair", action="store_true", help="copy anew what is not intact"
    )
    convert = command(_convert)
    convert.add_argument(
        "result_prefixes", type=_items, help="the feeds' names: a,b,..."
    )
    convert.add_argument(
        "--from-mirror", metavar="MIRROR", required=True, help="the mirror to read"
    )
    convert.add_argument(
        "--to",
        metavar="PATH",
        required=True,
        help="the CSV target to create or append to",
    )
    command(_extract, dumps, spec)
    command(_refresh, dumps, spec)
    command(_log, target, save)
    command(_load, dumps).add_argument(
        "--daily-report", metavar="PATH", help="a route report to keep up to date"
    )
    command(_merge, dumps)
    watch = command(_watch, feeds, target, spec)
    watch.add_argument("--store", required=True, help="a folder")
    watch.add_argument(
        "--every",
        default="1 minute",
        help="how often to look for new dumps: %(default)s",
    )
    watch.add_argument("--once", action="store_true", help="catch up and stop")
    command(_compact, target, spec, save)
    command(_adopt, target, spec)
    report = command(_report, save)
    report.add_argument(
        "name", choices=sorted(reports()), metavar="name", help="one of: %(choices)s"
    )
    report.add_argument("--tables", help="the folder of Parquet tables")
    report.add_argument(
        "--loaded",
        metavar="FOLDER",
        help="take the events from the target of the load job",
    )
    report.add_argument(
        "--since", metavar="DATE", help="the first operating day of the events to read"
    )
    report.add_argument(
        "--until", metavar="DATE", help="the last operating day of the events to read"
    )
    for name, meaning in _REPORT_OPTIONS.items():
        report.add_argument(_option(name), help=meaning)
    return parser
