"""Run the jobs from a shell or a scheduler."""

import argparse
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from pumpwatch.domain import FEEDS, WHOLESALE_FEED
from pumpwatch.plans import compaction, export, incremental, ingest, refresh, warehouse
from pumpwatch.runtime import build_session, utc_now
from pumpwatch.sources.lake import Lake
from pumpwatch.sources.landing import STRICT_RULES, ReadingRules, read_landing_folder
from pumpwatch.sources.registry import read_download
from pumpwatch.sources.seeds import read_seeds
from pumpwatch.sources.tables import SCHEMAS

# The exit code of a run that published its tables but failed a check, when that is asked for.
EXIT_CHECKS_FAILED = 3


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(arguments)
    return options.run(Lake(build_session(), options.lake), options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pumpwatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.strip("_"), help=run.__doc__, description=run.__doc__
        )
        options.add_argument("lake", help="the lake's root folder")
        options.set_defaults(run=run)
        return options

    options = command(_adopt)
    options.add_argument(
        "folder", help="a folder that holds each table as <name>.parquet"
    )
    options.add_argument("tables", nargs="+", choices=list(SCHEMAS), metavar="table")

    for options in (command(_ingest), command(_replay)):
        options.add_argument("files", help="a CSV file, a workbook or a folder of them")
        options.add_argument("--feed", required=True, choices=[*FEEDS, WHOLESALE_FEED])
        options.add_argument(
            "--period", required=True, help="a free label such as 2026-01"
        )
        options.add_argument(
            "--header-rows",
            type=int,
            default=STRICT_RULES.header_rows,
            help="how deep a header may lie",
        )
        options.add_argument(
            "--fallback-encoding",
            help="for files that are not UTF-8, such as ISO-8859-1",
        )
        options.add_argument(
            "--csv-extensions",
            nargs="+",
            default=STRICT_RULES.csv_extensions,
            help="such as csv txt",
        )

    weekly = command(_refresh)
    weekly.add_argument(
        "--registry",
        required=True,
        help="the .json or .csv pages of one registry download",
    )
    weekly.add_argument(
        "--seeds", help="a folder with state_map.csv, name_exceptions.csv or both"
    )
    build = command(_build)
    build.add_argument(
        "--strict", action="store_true", help="fail on an unreadable price row"
    )
    for options in (weekly, build):
        options.add_argument(
            "--fail-on-checks",
            action="store_true",
            help=f"exit with {EXIT_CHECKS_FAILED} if any fails",
        )

    command(_restate).add_argument(
        "cutoff", type=datetime.fromisoformat, help="a time in UTC, such as 2025-07-01"
    )

    for run in (_increment, _backfill, _retract, _export, _compact):
        command(run)
    return parser


def _adopt(lake: Lake, options: argparse.Namespace) -> None:
    """Take existing Parquet tables as the lake's history, without copying them."""
    lake.adopt(options.folder, *options.tables)


def _ingest(lake: Lake, options: argparse.Namespace) -> None:
    """Load survey files into bronze."""
    files, rules = _read_landing_files(lake, options)
    ingest.ingest_survey_files(files, lake, rules=rules).groupBy(
        "status"
    ).count().show()


def _replay(lake: Lake, options: argparse.Namespace) -> None:
    """Load quarantined files again under wider rules."""
    files, rules = _read_landing_files(lake, options)
    ingest.replay_refused_files(files, lake, rules).groupBy("status").count().show()


def _refresh(lake: Lake, options: argparse.Namespace) -> int:
    """Snapshot the registry, load the seeds, rebuild the marts and check them."""
    seeds = read_seeds(lake.spark, options.seeds) if options.seeds else {}
    return _report_run(
        refresh.weekly_refresh(
            read_download(lake.spark, options.registry, utc_now()), seeds, lake
        ),
        options,
    )


def _build(lake: Lake, options: argparse.Namespace) -> int:
    """Rebuild the marts from what the lake holds and check them."""
    return _report_run(refresh.build_and_check(lake, strict=options.strict), options)


def _increment(lake: Lake, _options: argparse.Namespace) -> None:
    """Fold new loads into the incremental state-week mart."""
    incremental.refresh_state_prices(lake)
    incremental.read_refreshed_state_prices(lake).groupBy(
        "refresh_action"
    ).count().show()


def _backfill(lake: Lake, _options: argparse.Namespace) -> None:
    """Add unambiguous name suggestions to the dictionary and rebuild the marts."""
    refresh.dictionary_backfill(lake).orderBy("uf_sigla").show(100)


def _retract(lake: Lake, _options: argparse.Namespace) -> None:
    """Rebuild the marts without double loads and wholly re-issued files."""
    refresh.retract_superseded_loads(lake).groupBy("retracted").sum("n_rows").show()


def _restate(lake: Lake, options: argparse.Namespace) -> None:
    """Publish gold as it stood at a past time, and count the figures that differ in the last build."""
    past = warehouse.build_as_of(lake, options.cutoff)
    warehouse.restatements_since(past, lake).groupBy("change_kind").count().show()


def _export(lake: Lake, _options: argparse.Namespace) -> None:
    """Export the last build as one JSON document per municipality, and print the folder."""
    export.export_municipality_documents(lake)
    print(
        *(
            folder
            for folders in lake.table(export.DOCUMENTS_PATH).folders().values()
            for folder in folders
        )
    )


def _compact(lake: Lake, _options: argparse.Namespace) -> None:
    """Replace small bronze files by verified larger ones."""
    compaction.compact_bronze(lake).groupBy("fonte").sum(
        "files_before", "files_after"
    ).show()


def _read_landing_files(
    lake: Lake, options: argparse.Namespace
) -> tuple[DataFrame, ReadingRules]:
    rules = ReadingRules(
        [options.feed],
        {},
        options.csv_extensions,
        options.fallback_encoding,
        options.header_rows,
    )
    return (
        read_landing_folder(lake.spark, options.files, options.feed, options.period),
        rules,
    )


def _report_run(run: refresh.Run, options: argparse.Namespace) -> int:
    run.quality.report.show(100, truncate=False)
    return (
        EXIT_CHECKS_FAILED
        if options.fail_on_checks and run.quality.overall_status == "fail"
        else 0
    )
