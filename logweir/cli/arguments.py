"""Argument parser for the CLI subcommands and their options."""

from argparse import ArgumentParser
from collections.abc import Callable

from logweir.cli import commands
from logweir.jobs.ingest import DEFAULT_PARTITIONS
from logweir.jobs.log_store import MAX_ROWS_PER_FILE
from logweir.jobs.tuning import JOINS, STORAGE_LEVELS
from logweir.operators.anomalies import DEFAULT_RULE
from logweir.plans.catalog import all_queries
from logweir.schema import ALLOWED_ENVS, LOG_FIELDS

AddCommand = Callable[..., ArgumentParser]

_PATH_HELP = {
    "logs": "a folder of *.json log files, one such file, or a glob",
    "inbox": "the folder in which new files appear",
    "output": "the folder to write to",
    "results": "the folder that the metrics and anomalies commands wrote to",
    "export": "the folder of the partitioned export",
    "store": "the folder of the log store",
    "summaries": "the folder of the hourly summaries",
    "delivery": "Parquet files of collected logs",
}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed namespace holds the subcommand's handler in ``run``."""
    parser = ArgumentParser(
        prog="logweir",
        description="Analytics for service request logs on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_HELP[path_arg])
        return subparser

    _add_ingest_commands(add_command)
    _add_analysis_commands(add_command)
    _add_store_commands(add_command)
    _add_query_commands(add_command)
    return parser


def _add_ingest_commands(add_command: AddCommand) -> None:
    ingest = add_command("ingest", commands.ingest_files, "logs")
    ingest.add_argument(
        "--infer-schema",
        action="store_true",
        help="take the fields and types from the files",
    )
    ingest.add_argument("--output", help="also store the records in this folder")
    _add_partitions_option(ingest)
    _add_partitions_option(
        add_command("ingest-all", commands.store_all_fields, "logs", "output")
    )
    add_command("schema", commands.show_schema, "logs").add_argument(
        "--output", help="store the list in this folder"
    )
    clean = add_command("clean", commands.clean_files, "logs")
    clean.add_argument("--output", help="also store the clean records in this folder")
    _add_envs_option(clean)
    add_command("quarantine", commands.quarantine_lines, "inbox", "output")
    add_command("repair", commands.repair_rejected, "inbox", "output")
    add_command("load-new", commands.load_new_files, "inbox", "output")


def _add_analysis_commands(add_command: AddCommand) -> None:
    add_command("metrics", commands.store_metrics, "logs", "output")

    anomalies = add_command("anomalies", commands.store_anomalies, "logs", "output")
    anomalies.add_argument(
        "--time-col",
        default="timestamp",
        choices=LOG_FIELDS,
        help="the field to order by",
    )
    anomalies.add_argument(
        "--metric-col", default="responseTime", choices=["responseTime", "statusCode"]
    )
    _add_rule_options(anomalies)

    add_command("export", commands.export_stored, "results", "export")

    dashboard = add_command("dashboard", commands.show_dashboard, "export")
    dashboard.add_argument(
        "--pick", nargs=2, metavar=("SERVICE", "ENV"), help="the slice to show"
    )
    dashboard.add_argument(
        "--output", help="store the choices, or the slice's anomalies, in this folder"
    )

    pipeline = add_command("run", commands.run_whole_chain, "logs", "output")
    _add_envs_option(pipeline)
    _add_rule_options(pipeline)

    tune = add_command("tune", commands.time_layouts, "logs")
    _add_partitions_option(tune)
    tune.add_argument("--salts", type=int, default=8, help="sub-keys for each service")
    tune.add_argument(
        "--storage-levels",
        nargs="+",
        default=["MEMORY_ONLY", "MEMORY_AND_DISK"],
        choices=STORAGE_LEVELS,
    )
    tune.add_argument(
        "--joins",
        nargs="+",
        default=JOINS,
        choices=JOINS,
        help="plain leaves the choice to Spark",
    )

    compare = add_command("compare", commands.compare_tuning, "logs")
    compare.add_argument(
        "--partitions",
        type=int,
        default=DEFAULT_PARTITIONS,
        help="partitions to spread over",
    )
    compare.add_argument(
        "--salts", type=int, default=8, help="sub-keys for each service"
    )


def _add_store_commands(add_command: AddCommand) -> None:
    add_command("upsert", commands.upsert_delivery, "delivery", "store")
    compact = add_command("compact", commands.compact_store, "store")
    compact.add_argument(
        "--max-rows", type=int, default=MAX_ROWS_PER_FILE, help="rows in a full file"
    )
    retain = add_command("retain", commands.retain_recent, "store", "summaries")
    retain.add_argument(
        "--days", type=int, default=2, help="dates of arrival to keep in full"
    )

    stream = add_command("stream", commands.run_stream, "inbox", "output")
    stream.add_argument("--job", required=True, choices=commands.STREAM_JOBS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )


def _add_query_commands(add_command: AddCommand) -> None:
    add_command("queries", commands.list_queries)
    query = add_command("query", commands.run_query)
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="a name that the queries command lists",
    )
    query.add_argument("data_dir", help="the folder that holds the warehouse's tables")
    query.add_argument(
        "--output", help="store the whole result as Parquet in this folder"
    )


def _add_partitions_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--partitions",
        type=int,
        help="partitions to spread over; 8, or more for a large input",
    )


def _add_envs_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--envs",
        nargs="+",
        default=ALLOWED_ENVS,
        help="the environments that keep their name",
    )


def _add_rule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--preceding",
        type=int,
        default=DEFAULT_RULE.preceding,
        help="earlier rows in a baseline",
    )
    parser.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_RULE.threshold,
        help="z-score of an anomaly",
    )
    parser.add_argument(
        "--spike-rise",
        type=float,
        default=DEFAULT_RULE.spike_rise,
        help="relative rise of a spike",
    )
