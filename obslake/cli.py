"""The command line: one subcommand per job, for whatever scheduler runs them.

The exit status is 0 on success, 2 for wrong arguments and 3 if data failed a check.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.operators.checks import DataQualityError
from obslake.plans.compaction import compact
from obslake.plans.curated import OBSERVATION_FAULTS, CurationRules
from obslake.plans.cycle import run_cycle
from obslake.plans.export import export_features
from obslake.plans.incremental import (
    backfill_hourly,
    merge_observations,
    refresh_daily_since,
)
from obslake.plans.ingest import (
    DESTINATIONS,
    FEEDS,
    bootstrap_raw_logs,
    ingest,
    get_stored_raw_logs,
)
from obslake.plans.models import (
    FACT_LATEST,
    MODEL_NAMES,
    MODELS,
    RawLogs,
    make_raw_log_reader,
    select_models,
)
from obslake.plans.published import register_input_views
from obslake.plans.rebuild import check_models, rebuild
from obslake.reports import DELIVERY_AUDITS, REPORTS
from obslake.session import build_session
from obslake.sources.inputs import (
    FEED_RESPONSES,
    OBSERVATIONS_RAW,
    READING_LOG,
    STATIONS_RAW,
    read_landed_files,
)
from obslake.sources.warehouse import TableSpec, Warehouse
from obslake.streaming import documents, readings

CHECK_FAILED = 3

# Each stream's starter and the input table that it follows.
STREAMS = {
    "ingest": (documents.start_ingest, FEED_RESPONSES),
    "cycle": (documents.start_cycles, FEED_RESPONSES),
    "unpack": (documents.start_unpacking, OBSERVATIONS_RAW),
    "curate": (documents.start_curating, OBSERVATIONS_RAW),
    "dimension": (documents.start_station_dimension, STATIONS_RAW),
    "current": (documents.start_current_conditions, OBSERVATIONS_RAW),
    "daily": (readings.start_daily_summaries, READING_LOG),
    "volume": (readings.start_delivery_volume, READING_LOG),
    "silences": (readings.start_silence_alerts, READING_LOG),
    "final": (readings.start_final_readings, READING_LOG),
}
# The dates that some reports take.
_REPORT_DATES = {
    "score_from": "for predictions: train on what came before this date and score the rest",
    "first": "for the backfill preview: its first date",
    "last": "for the backfill preview: its last date",
}

_log = logging.getLogger("obslake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job that `argv` names and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    warehouse = Warehouse(
        SparkSession.getActiveSession() or build_session(), args.warehouse, args.catalog
    )
    warehouse.lay_out(args.buckets)
    try:
        args.job(warehouse, args)
    except DataQualityError as error:
        _log.error("%s", error)
        return CHECK_FAILED
    return 0


def _adopt(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Start the raw logs as copies of those in a data folder."""
    bootstrap_raw_logs(warehouse, make_raw_log_reader(warehouse.spark, args.data))


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append landed responses to the raw logs and the quarantine."""
    ingest(warehouse, _responses(warehouse, args))


def _rebuild(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build and test all models, or the selected ones."""
    models = select_models(args.select, args.with_upstream)
    rebuild(warehouse, _raw_logs(warehouse, args), models, _rules(args), args.run_id)


def _check(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Test published models without building them."""
    check_models(warehouse, select_models(args.select))


def _cycle(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest landed responses, then bring all models up to date and test them."""
    run_cycle(warehouse, _responses(warehouse, args), _rules(args), args.incremental)


def _merge(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Upsert recently ingested documents into the curated observations."""
    recent = _raw_logs(warehouse, args)("observations").filter(
        F.col("dt") >= args.since
    )
    merge_observations(warehouse, recent, _rules(args))


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Recompute the daily summaries that recent deliveries in the reading log touch."""
    refresh_daily_since(
        warehouse, READING_LOG.read(warehouse.spark, args.data), args.since
    )


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace a range of dates in the hourly facts from the raw log."""
    backfill_hourly(
        warehouse,
        _raw_logs(warehouse, args)("observations"),
        args.first,
        args.last,
        _rules(args),
    )


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Split the raw observation log into the documents that still matter and an archive."""
    compact(warehouse, _raw_logs(warehouse, args)("observations"))


def _tidy(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    """Merge the small files of the raw logs, and print the folders that logs and models no longer use."""
    for table in map(
        warehouse.table,
        (
            *DESTINATIONS.values(),
            OBSERVATION_FAULTS,
            *(model.table for model in MODELS),
        ),
    ):
        table.consolidate()
        for folder in table.unused_folders():
            print(folder)


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the published current conditions as GeoJSON lines and print their folder."""
    print(export_features(warehouse, warehouse.table(FACT_LATEST).read()))


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in a data folder."""
    start, source = STREAMS[args.name]
    options = (
        {"rules": _rules(args)}
        if "rules" in inspect.signature(start).parameters
        else {}
    )
    try:
        start(
            warehouse, source.stream(warehouse.spark, args.data), args.every, **options
        ).awaitTermination()
    except StreamingQueryException as error:
        # An error in a batch comes back from the JVM only as text.
        _, failed_check, message = str(error).partition(
            f"{DataQualityError.__name__}: "
        )
        if failed_check:
            raise DataQualityError(message.partition("\n")[0]) from error
        raise


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish audits or analyses of the warehouse or a data folder, each as a table of its name."""
    for name in args.names:
        report = REPORTS[name]
        taken = _REPORT_DATES.keys() & inspect.signature(report).parameters.keys()
        dates = {
            option: getattr(args, option) for option in taken if getattr(args, option)
        }
        data = args.data or register_input_views(
            warehouse, every_delivery=report in DELIVERY_AUDITS
        )
        warehouse.table(TableSpec(name, args.layer)).replace(
            report(warehouse.spark, data, **dates)
        )


def _responses(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    for feed in FEEDS:
        if folder := getattr(args, feed):
            return read_landed_files(warehouse.spark, folder, feed)
    return FEED_RESPONSES.read(warehouse.spark, args.data)


def _raw_logs(warehouse: Warehouse, args: argparse.Namespace) -> RawLogs:
    return (
        make_raw_log_reader(warehouse.spark, args.data)
        if args.data
        else get_stored_raw_logs(warehouse)
    )


def _rules(args: argparse.Namespace) -> CurationRules:
    return CurationRules(
        **{
            rule.name: getattr(args, rule.name)
            for rule in dataclasses.fields(CurationRules)
        }
    )


def _parser() -> argparse.ArgumentParser:
    target, data, landed, raw, rules, models = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    target.add_argument(
        "--warehouse", required=True, help="the folder that holds the published tables"
    )
    target.add_argument(
        "--catalog",
        action="store_true",
        help="also register what is published as <layer>.<table>",
    )
    target.add_argument(
        "--buckets",
        type=int,
        help="for a new warehouse: the buckets that a day's stations go into",
    )
    data.add_argument(
        "--data",
        required=True,
        help="the folder of the input tables, or catalog:<database>.",
    )
    raw.add_argument(
        "--data",
        help="read from this data folder, or catalog:<database>., and not from the warehouse",
    )
    source = landed.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="the folder that holds feed_responses.parquet")
    for feed in FEEDS:
        source.add_argument(
            f"--{feed}",
            metavar="FOLDER",
            help=f"documents of {feed} that were saved as a file each",
        )
    rules.add_argument(
        "--strict", action="store_true", help="fail if anything has to be quarantined"
    )
    rules.add_argument(
        "--keep-null-entries",
        action="store_true",
        help="take a JSON null for an empty reading",
    )
    rules.add_argument(
        "--keep-bad-station-keys",
        action="store_true",
        help="keep such entries with a null station",
    )
    rules.add_argument(
        "--accept-offsets",
        action="store_true",
        help="convert time keys with an offset to UTC",
    )
    models.add_argument(
        "--select", nargs="+", choices=MODEL_NAMES, default=MODEL_NAMES, metavar="MODEL"
    )

    parser = argparse.ArgumentParser(prog="obslake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Callable[..., None], *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.removeprefix("_")
        command = commands.add_parser(
            name, parents=[target, *options], help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        return command

    date = {
        "required": True,
        "type": datetime.date.fromisoformat,
        "metavar": "YYYY-MM-DD",
    }
    add(_adopt, data)
    add(_ingest, landed)
    command = add(_rebuild, raw, models, rules)
    command.add_argument(
        "--with-upstream",
        action="store_true",
        help="first build what the selected models read",
    )
    command.add_argument(
        "--run-id", help="give the same id again to resume a rebuild that was stopped"
    )
    add(_check, models)
    command = add(_cycle, landed, rules)
    command.add_argument(
        "--incremental",
        action="store_true",
        help="rewrite only the dates that the responses affect",
    )
    add(_merge, raw, rules).add_argument(
        "--since", help="the first ingest date to merge", **date
    )
    add(_refresh, data).add_argument(
        "--since", help="the first ingest date to apply", **date
    )
    command = add(_backfill, raw, rules)
    command.add_argument(
        "--first", help="the first observation date to replace", **date
    )
    command.add_argument("--last", help="the last observation date to replace", **date)
    add(_compact, raw)
    add(_tidy)
    add(_export)
    command = add(_stream, data, rules)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    command = add(_report, raw)
    command.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    command.add_argument(
        "--layer", help="the layer to publish in; analytics by default"
    )
    for option, purpose in _REPORT_DATES.items():
        command.add_argument(
            f"--{option.replace('_', '-')}", help=purpose, **date | {"required": False}
        )
    return parser
