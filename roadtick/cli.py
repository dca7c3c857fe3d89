"""Command-line interface: one subcommand per pipeline stage, plus ``run`` for any job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from roadtick.functions.clock import Period, timestamp_literal, parse_bound_datetime
from roadtick.operators import events, questions
from roadtick.operators.history import StatsArchive
from roadtick.operators.requests import answer_requests
from roadtick.plans.catalogue import Job, all_jobs
from roadtick.schemas import OBSERVATION
from roadtick.session import build_session
from roadtick.sources import console, trajectory_csv
from roadtick.sources.mongo import mongo_store
from roadtick.sources.stores import TrafficStore
from roadtick.sources.tables import read_table
from roadtick.sources.topics import DEFAULT_TOPIC, KafkaTopic, LineTopic
from roadtick.streaming import ingest, statistics

_QUERIES = {
    "fewest": lambda store, period: questions.find_fewest_vehicle_links(
        store.stats.read(period)
    ),
    "fastest": lambda store, period: questions.fastest_links(store.stats.read(period)),
    "longest": lambda store, period: questions.find_longest_routes(
        store.history.read(period)
    ),
}

_EXIT_INTERRUPTED = 130


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _parser()
    options = parser.parse_args(arguments)
    try:
        options.command(options)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))
    except KeyboardInterrupt:
        print(
            "Interrupted. A stream carries on from its checkpoint when it is started again."
        )
        return _EXIT_INTERRUPTED
    return 0


def open_topic(spark: SparkSession, uri: str) -> KafkaTopic | LineTopic:
    """Open a topic at ``kafka://servers/name`` or a directory; ``?key=value&...`` adds options."""
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    if not location.startswith("kafka://"):
        return LineTopic(spark, location, options)
    url = urlsplit(location)
    partitions = int(options.pop("partitions", 0)) or None
    return KafkaTopic(
        spark, url.netloc, url.path.strip("/") or DEFAULT_TOPIC, partitions, options
    )


def open_store(spark: SparkSession, uri: str) -> TrafficStore:
    """Open a store at a ``mongodb://`` URI or a directory."""
    if uri.startswith(("mongodb://", "mongodb+srv://")):
        return mongo_store(spark, uri)
    return TrafficStore.at(spark, uri)


def _export(options: argparse.Namespace) -> None:
    """Write the trajectory table as CSV files, and list the exports that this makes obsolete."""
    trajectories = read_table(build_session(), options.tables, "trajectories")
    print(*trajectory_csv.export_csv(trajectories, options.csv), sep="\n")


def _replay(options: argparse.Namespace) -> None:
    """Publish trajectory CSV files as position events."""
    spark = build_session()
    if options.mixed_headers:
        lines = trajectory_csv.read_csv_lines(spark, options.csv)
        observations = trajectory_csv.parse_csv_lines(lines, "file")
    else:
        observations = trajectory_csv.read_csv(
            spark, options.csv, OBSERVATION, options.multi_line
        )
    ticks = events.sendable(
        observations, events.TickGrid(options.step, options.horizon)
    )
    timestamped = events.with_clock(
        ticks, timestamp_literal(options.started_at or datetime.now(timezone.utc))
    )
    ingest.publish_events(
        events.to_position_events(timestamped), open_topic(spark, options.topic)
    )


def _consume(options: argparse.Namespace) -> None:
    """Display the topic's events."""
    stream = open_topic(build_session(), options.topic).stream()
    ingest.consume(stream, options.folder).run(options.every)


def _watch(options: argparse.Namespace) -> None:
    """Display running link statistics."""
    stream = open_topic(build_session(), options.topic).stream()
    statistics.running_stats(stream, options.folder).run(options.every)


def _ingest(options: argparse.Namespace) -> None:
    """Feed the topic into the history and the link statistics."""
    spark = build_session()
    stream = open_topic(spark, options.topic).stream()
    store = open_store(spark, options.store)
    try:
        job = ingest.ingest(
            stream, store, options.folder, options.lateness, options.display
        )
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None
    job.run(options.every)


def _ask(options: argparse.Namespace) -> None:
    """Answer one of the three questions about a period."""
    store = open_store(build_session(), options.store)
    result = _QUERIES[options.question](store, Period(options.start, options.end))
    _output_result(result, options.question, options)


def _answer(options: argparse.Namespace) -> None:
    """Answer a whole table of typed period requests from a store."""
    spark = build_session()
    requests = read_table(spark, options.tables, "period_requests")
    store = open_store(spark, options.store)
    _output_result(
        answer_requests(requests, store.stats.read(), store.history.read()),
        "answers",
        options,
    )


def _compact(options: argparse.Namespace) -> None:
    """Merge a Parquet store's batches on the dates of a period, and list the obsolete folders."""
    for table in TrafficStore.at(build_session(), options.store):
        table.compact(Period(options.start, options.end))
        print(*table.obsolete_folders(), sep="\n")


def _expire(options: argparse.Namespace) -> None:
    """Archive and retire a Parquet store's old events, and list the obsolete folders."""
    spark = build_session()
    history = TrafficStore.at(spark, options.store).history
    StatsArchive(spark, f"{options.store}/archive").expire(history, options.before)
    print(*history.obsolete_folders(), sep="\n")


def _list(_: argparse.Namespace) -> None:
    """Name and describe the jobs that the run command takes."""
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a job over a folder of tables."""
    job = all_jobs()[options.job]
    parameters = _parse_job_parameters(job, options.set)
    _output_result(
        job(build_session(), options.tables, **parameters), options.job, options
    )


def _parse_job_parameters(job: Job, assignments: Sequence[str]) -> dict:
    """Parse ``name=value`` strings into keyword arguments, inferring types from the defaults."""
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    type_parsers = {int: int, float: float, tuple: lambda text: text.split(",")}
    parsers = {
        param.name: type_parsers.get(type(param.default), str)
        for param in optional_params
    }
    parameters = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        try:
            parameters[name] = parsers[name](text)
        except (KeyError, ValueError):
            usage = ", ".join(
                f"{param.name}={param.default}" for param in optional_params
            )
            message = (
                f"cannot set {assignment!r}; this job takes {usage or 'no parameters'}"
            )
            raise argparse.ArgumentTypeError(message) from None
    return parameters


def _output_result(result: DataFrame, title: str, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        console.show(result, title, options.rows)


def _moment(text: str) -> datetime:
    try:
        return parse_bound_datetime(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


_DATETIME_ARG_OPTIONS = {"type": _moment, "metavar": "'D/M/YYYY H:M:S'"}

_ARGUMENTS = {
    "job": {
        "choices": sorted(all_jobs()),
        "metavar": "job",
        "help": "see the list command",
    },
    "question": {"choices": list(_QUERIES)},
    "--tables": {"required": True, "help": "folder of the Parquet input tables"},
    "--csv": {"required": True, "help": "CSV file or folder"},
    "--topic": {
        "required": True,
        "help": "folder or kafka://servers/name, plus ?option=value",
    },
    "--store": {"required": True, "help": "folder or mongodb:// address"},
    "--folder": {"required": True, "help": "where the stream keeps its progress"},
    "--every": {"help": "keep running with this interval, such as '10 seconds'"},
    "--lateness": {
        "help": "close statistics this far behind the newest event, such as '1 day'"
    },
    "--display": {"action": "store_true", "help": "show each batch's statistics"},
    "--mixed-headers": {
        "action": "store_true",
        "help": "the files differ in their columns",
    },
    "--multi-line": {"action": "store_true", "help": "quoted text may span lines"},
    "--started-at": _DATETIME_ARG_OPTIONS
    | {"help": "clock time of second 0 in UTC; the default is now"},
    "--step": {
        "type": int,
        "default": events.TICK_SECONDS,
        "help": "seconds between ticks",
    },
    "--horizon": {
        "type": int,
        "default": events.HORIZON_SECONDS,
        "help": "seconds to replay",
    },
    "--start": _DATETIME_ARG_OPTIONS | {"required": True},
    "--end": _DATETIME_ARG_OPTIONS | {"required": True},
    "--before": _DATETIME_ARG_OPTIONS | {"required": True},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "job parameter",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {
        "type": int,
        "default": console.DEFAULT_SHOW_ROWS,
        "help": "rows to print otherwise",
    },
}

_COMMANDS: dict[Callable[[argparse.Namespace], None], str] = {
    _export: "--tables --csv",
    _replay: "--csv --topic --started-at --step --horizon --mixed-headers --multi-line",
    _consume: "--topic --folder --every",
    _watch: "--topic --folder --every",
    _ingest: "--topic --store --folder --every --lateness --display",
    _ask: "question --store --start --end --output --rows",
    _answer: "--tables --store --output --rows",
    _compact: "--store --start --end",
    _expire: "--store --before",
    _list: "",
    _run: "job --tables --set --output --rows",
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadtick", description="Road-traffic telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
