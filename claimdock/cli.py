"""Command-line interface. Run `python -m claimdock --help` to list the commands."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimdock.config import ConfigError, LoaderConfig, read_config
from claimdock.layout import LayoutError
from claimdock.loader import REFUSED, Loader
from claimdock.plans import discover_jobs
from claimdock.plans.folders import folder_status
from claimdock.plans.stores import compact_tables
from claimdock.session import start_session
from claimdock.sinks.database import RefusedError, StoreError
from claimdock.sinks.warehouse import Warehouse
from claimdock.streaming.ingest import ingest, now

_log = logging.getLogger(__name__)


def _create_loader(arguments: argparse.Namespace, config: LoaderConfig) -> Loader:
    return Loader.from_config(arguments.spark or start_session(config.spark), config)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _output_results(df: DataFrame, arguments: argparse.Namespace) -> None:
    """Write, show or count the results. Rows may identify patients, so printing is opt-in."""
    if arguments.result:
        df.write.parquet(arguments.result)
    if arguments.show:
        df.show(arguments.show, truncate=60)
    if not arguments.result and not arguments.show:
        print(f"{df.count()} rows")


def _cmd_load(arguments: argparse.Namespace) -> None:
    loader = _create_loader(arguments, read_config(arguments.config))
    if refused_count := loader.run(arguments.run_time or now()).refused:
        raise RefusedError(f"{refused_count} files were refused; see the load log")


def _cmd_retry(arguments: argparse.Namespace) -> None:
    loader = _create_loader(arguments, read_config(arguments.config))
    retried_df = loader.retry(arguments.run_time or now(), arguments.names)
    file_counts = dict(retried_df.groupBy("failure").count().collect())
    print(f"{file_counts.pop(None, 0)} failed files are loaded now")
    for failure, count in sorted(file_counts.items()):
        print(f"{count} files failed again: {failure}")
    if REFUSED in file_counts:
        raise RefusedError(
            f"{file_counts[REFUSED]} files were refused; see the load log"
        )


def _cmd_replay(arguments: argparse.Namespace) -> None:
    loader = _create_loader(arguments, read_config(arguments.config))
    if not loader.store.has(loader.tables.quarantine):
        raise ConfigError("nothing has been loaded yet")
    print(f"{loader.replay(arguments.run_time or now()).count()} details recovered")


def _cmd_compact(arguments: argparse.Namespace) -> None:
    config = read_config(arguments.config)
    if not config.warehouse:
        raise ConfigError("compact needs a loader with a warehouse")
    warehouse = Warehouse(
        arguments.spark or start_session(config.spark), config.warehouse
    )
    print(
        f"compacted: {', '.join(compact_tables(warehouse, config.tables)) or 'nothing'}"
    )


def _cmd_watch(arguments: argparse.Namespace) -> None:
    config = read_config(arguments.config)
    checkpoint = arguments.checkpoint or config.warehouse
    if not checkpoint:
        raise ConfigError("a loader that writes to a database needs --checkpoint")
    loader = _create_loader(arguments, config)
    ingest(loader, checkpoint, lambda: arguments.run_time or now(), arguments.every)


def _cmd_status(arguments: argparse.Namespace) -> None:
    config = read_config(arguments.config)
    if not config.landing_folder:
        raise ConfigError("status needs a loader with a landing_folder")
    _output_results(folder_status(_create_loader(arguments, config)), arguments)


def _cmd_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.name]
    parameters = inspect.signature(job).parameters
    options = {"out_dir": arguments.out_dir, "run_time": arguments.run_time or now()}
    options = {name: value for name, value in options.items() if name in parameters}
    for name, _, raw_value in (option.partition("=") for option in arguments.set):
        if name not in parameters:
            raise ConfigError(f"{arguments.name} has no option {name}")
        parse = {int: int, float: float, datetime: _parse_timestamp}.get(
            type(parameters[name].default), str
        )
        options[name] = parse(raw_value)
    if "out_dir" in options and not options["out_dir"]:
        print(
            f"claimdock: without --out-dir, {arguments.name} keeps no tables",
            file=sys.stderr,
        )
    spark = arguments.spark or start_session({})
    _output_results(job(spark, arguments.data_dir, **options), arguments)


def _cmd_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _parser() -> argparse.ArgumentParser:
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument("config", help="the loader's TOML file")
    time_parser = argparse.ArgumentParser(add_help=False)
    time_parser.add_argument(
        "--run-time", type=_parse_timestamp, help="ISO time of the run (default: now)"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--result", help="write the result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, metavar="N", help="print N rows of the result"
    )

    parser = argparse.ArgumentParser(
        prog="claimdock", description="Load fixed-width claim files."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "load", _cmd_load, "load the files that have landed", config_parser, time_parser
    )
    retry = add_command(
        "retry", _cmd_retry, "load failed files once more", config_parser, time_parser
    )
    retry.add_argument("names", nargs="*", help="the names of the files (default: all)")
    add_command(
        "replay",
        _cmd_replay,
        "recover details from the quarantine",
        config_parser,
        time_parser,
    )
    add_command(
        "compact", _cmd_compact, "merge the small files of the warehouse", config_parser
    )
    watch = add_command(
        "watch", _cmd_watch, "load files as they arrive", config_parser, time_parser
    )
    watch.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    watch.add_argument(
        "--checkpoint", help="folder for the progress (default: the warehouse)"
    )
    add_command(
        "status",
        _cmd_status,
        "report what became of each file",
        config_parser,
        output_parser,
    )
    add_command("jobs", _cmd_jobs, "list the jobs")
    job = add_command(
        "job", _cmd_job, "run one job on a data folder", time_parser, output_parser
    )
    job.add_argument("name", choices=discover_jobs(), metavar="name")
    job.add_argument("data_dir")
    job.add_argument("--out-dir", help="where the job writes its tables")
    job.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Uses `spark` if given, otherwise a new session."""
    arguments = _parser().parse_args(argv, argparse.Namespace(spark=spark))
    try:
        arguments.action(arguments)
    except (ConfigError, LayoutError, FileExistsError) as error:
        print(f"claimdock: {error}", file=sys.stderr)
        return 2
    except StoreError as error:
        _log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def run() -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("claimdock").setLevel(logging.INFO)
    sys.exit(main())
