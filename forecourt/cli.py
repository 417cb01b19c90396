"""The command line: run a job over tables, or one of the live services."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from forecourt.catalog import discover_jobs
from forecourt.operators.cleaning import (
    clean_exports,
    clean_responses,
    with_parsed_time,
)
from forecourt.operators.responses import classify_responses
from forecourt.schemas import DELTA, SNAPSHOT, TOPIC, ExtraField
from forecourt.session import build_session
from forecourt.sources.batch_log import Intake
from forecourt.sources.brokers import MqttBroker
from forecourt.sources.csv_files import read_combined_files, save_csv
from forecourt.sources.feed_api import HttpTransport, fetch
from forecourt.sources.folders import materialize
from forecourt.sources.json_files import LAYOUTS
from forecourt.streaming.job import StreamJob
from forecourt.streaming.landing import POLL_INTERVAL_SECONDS, Landing, Poller
from forecourt.streaming.publisher import (
    MESSAGE_SEQUENCE,
    DeltaPublisher,
    Publisher,
    PublisherSettings,
    get_message_log,
)
from forecourt.streaming.relay import PAUSE_SECONDS, Relay
from forecourt.streaming.republisher import Republisher
from forecourt.streaming.subscriber import Subscriber


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    options.command(options)


def _list(_: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a job over a folder of tables."""
    job = discover_jobs()[options.job]
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    settings = {}
    for name, _, text in (setting.partition("=") for setting in options.set):
        if name not in defaults:
            raise SystemExit(
                f"{options.job} has no setting {name!r}. It has: {', '.join(defaults) or 'none'}."
            )
        settings[name] = text if defaults[name] is None else type(defaults[name])(text)
    result = job(build_session(), options.data, **settings)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=40)


def _export(options: argparse.Namespace) -> None:
    """Call one live feed once and export its cleaned prices as CSV."""
    schema = "poll_id BIGINT, feed_id BIGINT, kind STRING, url STRING"
    request = build_session().createDataFrame(
        [(1, 1, options.mode, options.url)], schema
    )
    response = materialize(fetch(request, HttpTransport(options.token_url)))
    status, error_text = (
        classify_responses(response).select("status", "error_text").first()
    )
    if status != "usable":
        raise SystemExit(
            f"Nothing was exported: {error_text or f'the response is {status}'}."
        )
    save_csv(with_parsed_time(clean_responses(response)), options.output)


def _clean(options: argparse.Namespace) -> None:
    """Clean old, uncleaned CSV exports into a new one."""
    cleaned = clean_exports(read_combined_files(build_session(), options.input))
    save_csv(cleaned.drop("line_id", "file_id"), options.output)


def _poll(options: argparse.Namespace) -> None:
    """Poll live feeds and land their responses."""
    spark = build_session()
    feeds = (
        spark.read.schema("feed_id BIGINT, url STRING")
        .options(header=True, mode="FAILFAST")
        .csv(options.feeds)
    )
    transport = HttpTransport(options.token_url)
    poller = Poller(
        spark, options.folder, feeds, transport, snapshots_only=options.snapshots_only
    )
    poller.start(poller.ticks(), options.interval).awaitTermination()


def _publish(options: argparse.Namespace) -> None:
    """Turn landed responses into state and messages."""
    spark = build_session()
    settings = PublisherSettings(
        topic=options.topic,
        clean_deltas=options.clean_deltas,
        publish_inserts=options.publish_inserts,
        export_seconds=_get_export_interval(options),
        extras=options.extra,
    )
    responses = Landing(spark, options.poller).responses.follow(options.max_batches)
    if options.snapshots_only:
        return _run_streaming_job(
            Republisher(spark, options.folder, settings), responses, options
        )
    publisher = (DeltaPublisher if options.restore else Publisher)(
        spark, options.folder, settings
    )
    if options.restore:
        publisher.restore(options.restore)
    _run_streaming_job(publisher, responses, options, publisher.export_csv)


def _relay(options: argparse.Namespace) -> None:
    """Send a publisher's messages to an MQTT broker."""
    spark = build_session()
    broker = MqttBroker(options.host, options.port)
    relay = Relay(
        spark,
        options.folder,
        broker,
        "feed_id",
        options.pause,
        options.lanes,
        MESSAGE_SEQUENCE,
    )
    _run_streaming_job(
        relay,
        get_message_log(spark, options.publisher).follow(options.max_batches),
        options,
    )


def _subscribe(options: argparse.Namespace) -> None:
    """Rebuild the latest prices from a publisher's messages or an MQTT broker."""
    spark = build_session()
    if options.publisher:
        stream = get_message_log(spark, options.publisher).follow(options.max_batches)
        sequence = MESSAGE_SEQUENCE
    else:
        stream = MqttBroker(options.host, options.port).subscribe(spark, options.topic)
        sequence = ("msg_id",)
    subscriber = Subscriber(
        spark,
        options.folder,
        options.topic,
        sequence,
        _get_export_interval(options),
        options.extra,
    )
    if options.restore:
        subscriber.restore_from(options.restore, options.layout)
    _run_streaming_job(subscriber, stream, options, subscriber.export_json)


def _run_streaming_job(
    job: StreamJob,
    source: DataFrame | Intake,
    options: argparse.Namespace,
    export: Callable = lambda: None,
) -> None:
    if options.once:
        job.catch_up(source)
        export()
    else:
        job.start(source, options.interval).awaitTermination()


def _get_export_interval(options: argparse.Namespace) -> float | None:
    """A single run exports once, at its end."""
    return None if options.once else options.export_seconds


def _extra_field(text: str) -> ExtraField:
    return ExtraField(*text.split(":"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Spark jobs for retail fuel price feeds."
    )
    commands = parser.add_subparsers(required=True)

    def command(function, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__, parents=parents
        )
        added.set_defaults(command=function)
        return added

    service = argparse.ArgumentParser(add_help=False)
    service.add_argument(
        "--folder",
        required=True,
        help="where this service keeps its progress and tables",
    )
    service.add_argument(
        "--interval", type=float, default=1, help="seconds between looks for new input"
    )
    service.add_argument(
        "--once", action="store_true", help="stop when the input so far is processed"
    )
    service.add_argument(
        "--max-batches",
        type=int,
        help="the most batches of its input to take in at a time",
    )
    stateful = argparse.ArgumentParser(add_help=False)
    stateful.add_argument("--topic", default=TOPIC)
    stateful.add_argument(
        "--export-seconds",
        type=float,
        default=300,
        help="the least time between state exports",
    )
    stateful.add_argument(
        "--extra",
        type=_extra_field,
        action="append",
        default=[],
        help="a further field to carry, such as prices:unit or stations:hours.open:DOUBLE",
    )

    command(_list)

    run = command(_run)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument(
        "--result",
        help="a new folder for the result as Parquet; without it some rows are printed",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as output=PATH",
    )

    export = command(_export)
    export.add_argument("--url", required=True, help="the feed's base address")
    export.add_argument("--token-url", required=True)
    export.add_argument("--mode", choices=[SNAPSHOT, DELTA], default=SNAPSHOT)
    export.add_argument("--output", required=True)

    clean = command(_clean)
    clean.add_argument("--input", required=True, help="a CSV file or a folder of them")
    clean.add_argument("--output", required=True)

    poll = command(_poll)
    poll.add_argument(
        "--feeds", required=True, help="a CSV file with the header feed_id,url"
    )
    poll.add_argument("--token-url", required=True)
    poll.add_argument("--folder", required=True)
    poll.add_argument(
        "--interval",
        type=float,
        default=POLL_INTERVAL_SECONDS,
        help="seconds between polls",
    )
    poll.add_argument(
        "--snapshots-only", action="store_true", help="never ask for deltas"
    )

    publish = command(_publish, service, stateful)
    publish.add_argument("--poller", required=True, help="the poller's folder")
    start = publish.add_mutually_exclusive_group()
    start.add_argument(
        "--snapshots-only",
        action="store_true",
        help="republish whole snapshots and ignore deltas",
    )
    start.add_argument(
        "--restore", help="a saved CSV state to apply the deltas to, ignoring snapshots"
    )
    publish.add_argument("--clean-deltas", action="store_true")
    publish.add_argument("--publish-inserts", action="store_true")

    relay = command(_relay, service)
    relay.add_argument("--publisher", required=True, help="the publisher's folder")
    relay.add_argument("--host", required=True)
    relay.add_argument("--port", type=int, default=MqttBroker.port)
    relay.add_argument(
        "--pause", type=float, default=PAUSE_SECONDS, help="seconds per message"
    )
    relay.add_argument(
        "--lanes", type=int, help="parallel connections; each feed keeps to one"
    )

    subscribe = command(_subscribe, service, stateful)
    source = subscribe.add_mutually_exclusive_group(required=True)
    source.add_argument("--publisher", help="the publisher's folder")
    source.add_argument("--host", help="an MQTT broker")
    subscribe.add_argument("--port", type=int, default=MqttBroker.port)
    subscribe.add_argument(
        "--restore",
        help="a subscriber's JSON export, or files of one array each, to start from",
    )
    subscribe.add_argument(
        "--layout",
        choices=LAYOUTS,
        default="auto",
        help="how the files to restore are laid out",
    )
    return parser
