"""The command line: ``python -m playmart COMMAND``, or the same through spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playmart.config import Settings
from playmart.definitions import discover_queries
from playmart.functions.time import TICKS_PER_SECOND, day_start_epoch
from playmart.maintenance.changes import export_all, export_changes
from playmart.maintenance.erasure import dormant_accounts, erase_accounts
from playmart.maintenance.replay import replay_quarantine
from playmart.plans import etl
from playmart.plans.staging import load_account
from playmart.plans.star import read_star, table_counts
from playmart.quality.constraints import full_report
from playmart.quality.raw_log import store_bad_lines
from playmart.reports.stored import REPORT_NAMES, run_report
from playmart.schemas import STG_EVENTS, STG_SONGS, TABLES
from playmart.session import get_session
from playmart.sources.files import (
    file_groups,
    read_numbered_lines,
    read_path_list,
    read_whole_files,
    stream_lines,
)
from playmart.sources.packing import PACKED_SONG_FILES, folder_summary, pack_song_files
from playmart.sources.trees import Tree, read_bodies
from playmart.storage.warehouse import Warehouse
from playmart.streaming.loads import ingest_log

log = logging.getLogger(__name__)


def reset(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Drop the seven tables and create them empty."""
    etl.reset(warehouse, settings.rules)
    return etl.describe_tables(warehouse)


def run(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Reset, stage both sources, build the star and check it."""
    return etl.run_etl(warehouse.spark, settings)


def load(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Stage the files that are new beside the old rows and bring the star up to date."""
    etl.load_delivery(warehouse, settings, args.again)
    return table_counts(warehouse, TABLES)


def stage(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Stage both sources and account for every record, without building the star."""
    etl.stage_sources(warehouse, settings, args.again)
    return load_account(warehouse)


def build(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Build the star from what is staged, or finish a build that stopped."""
    etl.refresh_star(warehouse, settings.rules)
    return table_counts(warehouse, TABLES)


def ingest(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Stage the log files that have landed since the last ingest."""
    lines = stream_lines(
        warehouse.spark, settings.require("log_folder"), args.files_per_batch
    )
    paths = read_path_list(warehouse.spark, settings.require("path_list"))
    ingest_log(warehouse, lines, paths, settings.rules, args.every).awaitTermination()
    return table_counts(warehouse, (STG_EVENTS,))


def pack(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Pack a folder of one-song files, for loads whose settings name no song_folder."""
    if (tree := Tree(warehouse.spark, args.folder)).is_reachable():
        with tree.walked() as (names, count):
            pack_song_files(warehouse, read_bodies(names, count))
    else:
        for group in file_groups(warehouse.spark, args.folder):
            pack_song_files(warehouse, read_whole_files(warehouse.spark, *group))
    return folder_summary(warehouse.read(PACKED_SONG_FILES))


def validate(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """List the log lines that a load would reject, with their line numbers."""
    lines = read_numbered_lines(warehouse.spark, settings.require("log_folder"))
    paths = read_path_list(warehouse.spark, settings.require("path_list"))
    return store_bad_lines(warehouse, lines, paths, settings.rules).drop("record")


def check(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Count the violations of every declared constraint."""
    return full_report(
        warehouse.read(STG_EVENTS), warehouse.read(STG_SONGS), read_star(warehouse)
    )


def report(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Answer a question from the stored star or the staged log."""
    return run_report(warehouse, args.name, settings.rules)


def sql(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Run Spark SQL over the warehouse's tables."""
    warehouse.create_views()
    return warehouse.spark.sql(args.statement)


def compact(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Merge the small files that many loads or micro-batches have left, in all tables."""
    for name in warehouse.table_names():
        warehouse.compact(name)
    etl.report_unused(warehouse)
    return etl.describe_tables(warehouse)


def erase(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Erase the accounts that were last seen before a day from every table that has them."""
    active_from = (
        day_start_epoch(args.active_from) * TICKS_PER_SECOND[settings.rules.epoch_unit]
    )
    erase_accounts(
        warehouse,
        dormant_accounts(warehouse.read(STG_EVENTS), active_from),
        settings.rules,
    )
    etl.report_unused(warehouse)
    return etl.describe_tables(warehouse)


def replay(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Repair the quarantined log lines, and bring them into staging and the star."""
    return replay_quarantine(
        warehouse,
        read_path_list(warehouse.spark, settings.require("path_list")),
        settings.rules,
    )


def export(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Give copies of the fact what has changed since the last export."""
    return export_all(warehouse) if args.whole else export_changes(warehouse)


def register(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Register the tables in the settings' database, take their statistics, and show the data dictionary."""
    return etl.register_tables(warehouse, settings.require("database"))


def unused(
    warehouse: Warehouse, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """List the folders that no table uses any more, which may be deleted."""
    return warehouse.spark.createDataFrame(
        [(folder,) for folder in warehouse.unused_folders()], "folder string"
    )


_WRITE_COMMANDS = (
    reset,
    run,
    load,
    stage,
    build,
    ingest,
    pack,
    validate,
    compact,
    erase,
    replay,
    export,
)
_READ_ONLY_COMMANDS = (check, report, sql, register, unused)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart", description="A star-schema warehouse of listening logs."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(name: str, summary: str) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        command.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        return command

    jobs = {}
    for job in _WRITE_COMMANDS + _READ_ONLY_COMMANDS:
        jobs[job] = add(job.__name__, job.__doc__)
        jobs[job].add_argument(
            "--config", required=True, type=Path, help="the TOML settings file"
        )
        jobs[job].set_defaults(job=job)
    for job in (load, stage):
        jobs[job].add_argument(
            "--again",
            action="store_true",
            help="also stage the files that were staged before",
        )
    jobs[ingest].add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    jobs[ingest].add_argument("--files-per-batch", type=int)
    jobs[erase].add_argument(
        "--active-from", required=True, type=date.fromisoformat, metavar="DAY"
    )
    jobs[export].add_argument(
        "--whole", action="store_true", help="export every fact, to start a copy from"
    )
    jobs[pack].add_argument("folder")
    jobs[report].add_argument("name", choices=REPORT_NAMES)
    jobs[sql].add_argument("statement")

    query = add("query", "Run a named query over a folder of Parquet datasets.")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--data", required=True, help="the folder of datasets")
    commands.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    spark = spark or get_session()
    if args.command == "query":
        result = discover_queries()[args.name](spark, args.data)
    else:
        settings = Settings.from_toml(args.config.read_text("utf-8"))
        warehouse = Warehouse(spark, settings.warehouse)
        if settings.database and args.job in _WRITE_COMMANDS:
            warehouse.publish(settings.database)
        result = args.job(warehouse, settings, args)
    if args.output:
        result.write.parquet(args.output)
        log.info("Wrote %s", args.output)
    else:
        result.show(args.show, truncate=False)
