"""Run pipeline stages and reports from the command line.

A TOPIC is a folder or kafka://SERVERS/NAME. A STORE is a folder or a mongodb:// URI.
"""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from contextlib import closing
from datetime import timedelta

from pyspark.sql import SparkSession

from ingestlens import defaults
from ingestlens.jobs.capture import capture_run
from ingestlens.jobs.dispatch import Outbox, generate_shards
from ingestlens.jobs.pipeline import Pipeline, live_load_test, load_test, slice_size
from ingestlens.operators.dashboard import format_snapshot
from ingestlens.operators.shards import with_request_id
from ingestlens.plans import all_plans
from ingestlens.plans.inputs import replay_topic
from ingestlens.session import build_session, size_shuffles
from ingestlens.sources.delivery import HttpTransport, deliver
from ingestlens.sources.files import Folder
from ingestlens.sources.stores import open_store
from ingestlens.sources.topics import open_topic, segment_size
from ingestlens.streaming.courier import EnvelopeSender
from ingestlens.streaming.dashboard import Dashboard
from ingestlens.streaming.dispatcher import dispatch_new_shards

Arguments = argparse.Namespace

# Approximate size of one generated user record as a JSON line.
_BYTES_PER_USER = 130


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run one command."""
    arguments = _parser().parse_args(argv)
    if arguments.run is None:
        _describe_plans(arguments.plan)
        return
    if arguments.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(arguments.master)
    size_shuffles(spark, _estimate_shuffle_bytes(spark, arguments))
    arguments.run(spark, arguments)


def _describe_plans(name: str | None) -> None:
    if name:
        print(inspect.getdoc(all_plans()[name]))
        return
    for name, plan in all_plans().items():
        print(f"{name:30}{inspect.getdoc(plan).splitlines()[0]}")


def _generate(spark: SparkSession, arguments: Arguments) -> None:
    """Write synthetic users as JSON-lines shards into an empty folder."""
    generate_shards(
        spark, arguments.volume, arguments.rows, arguments.shards, arguments.seed
    )


def _dispatch(spark: SparkSession, arguments: Arguments) -> None:
    """Batch records from a volume's newly committed shards into envelopes."""
    outbox = _open_outbox(arguments)
    dispatch_new_shards(
        spark,
        arguments.volume,
        outbox,
        arguments.size,
        every=_get_trigger_interval(arguments),
    )


def _send(spark: SparkSession, arguments: Arguments) -> None:
    """POST a volume's newly committed shards to an external service and count the outcomes."""
    transport = HttpTransport(arguments.url)
    sender = EnvelopeSender(
        _open_outbox(arguments), transport, arguments.size, arguments.concurrency
    )
    sender.watch(spark, arguments.volume, _get_trigger_interval(arguments))
    sender.outcomes.read(spark).groupBy("status", "error").count().show(truncate=False)


def _deliver(spark: SparkSession, arguments: Arguments) -> None:
    """POST the envelopes to an external service and count the outcomes."""
    requests = with_request_id(_open_outbox(arguments).envelopes.read(spark))
    transport = HttpTransport(arguments.url)
    outcomes = deliver(
        requests, transport, f"{arguments.folder}/outcomes", arguments.concurrency
    )
    outcomes.groupBy("status", "error").count().show(truncate=False)


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the envelopes' records to the record topic."""
    pipeline = _build_pipeline(spark, arguments)
    envelopes = pipeline.outbox.envelopes.stream(spark)
    pipeline.gateway.start(
        envelopes, _get_trigger_interval(arguments)
    ).awaitTermination()


def _consume(spark: SparkSession, arguments: Arguments) -> None:
    """Write the record topic's messages to the store and publish metrics."""
    consumer = _build_pipeline(spark, arguments).consumer
    if arguments.follow:
        consumer.start(spark).awaitTermination()
    else:
        consumer.catch_up(spark)


def _watch(spark: SparkSession, arguments: Arguments) -> None:
    """Refresh the dashboard's tables and print its metrics, alerts and feed."""
    queries = _build_pipeline(spark, arguments).watch(
        spark, _open_dashboard(arguments), _get_trigger_interval(arguments)
    )
    try:
        while arguments.follow and all(query.isActive for query in queries):
            time.sleep(arguments.interval.total_seconds())
            _print_dashboard(spark, arguments)
        # Await terminated queries first, so a failure is raised without blocking on active ones.
        for query in sorted(queries, key=lambda query: query.isActive):
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    _print_dashboard(spark, arguments)


def _run_all_stages(spark: SparkSession, arguments: Arguments) -> None:
    """Run all stages after the generator concurrently and print the dashboard until interrupted."""
    polls = _build_pipeline(spark, arguments).follow(
        spark,
        arguments.volume,
        _open_dashboard(arguments),
        arguments.size,
        arguments.pause,
    )
    with closing(polls):
        for _ in polls:
            _print_dashboard(spark, arguments)


def _print_status(spark: SparkSession, arguments: Arguments) -> None:
    """Print processed counts per stage, plus counts of rejected lines and unreadable shards."""
    pipeline = _build_pipeline(spark, arguments)
    skipped_counts = {
        "rejected_lines": pipeline.outbox.rejected_lines.read(spark).count(),
        "unreadable_shards": pipeline.outbox.unreadable_shards.read(spark).count(),
    }
    for name, count in (pipeline.totals(spark) | skipped_counts).items():
        print(f"{name:20}{count:15,}")


def _load_test(spark: SparkSession, arguments: Arguments) -> None:
    """Generate users, run the pipeline end to end, and print the totals."""
    pipeline = _build_pipeline(spark, arguments)
    load_test(
        spark,
        arguments.folder,
        arguments.rows,
        arguments.shards,
        arguments.size,
        arguments.interval,
        arguments.cap,
        records=pipeline.gateway.topic,
        metrics=pipeline.consumer.metrics,
        store=pipeline.consumer.store,
    ).show(vertical=True)


def _live_test(spark: SparkSession, arguments: Arguments) -> None:
    """Replay captured messages to a running consumer and print each micro-batch's metrics."""
    rows_per_slice = slice_size(arguments.cap)
    captured_messages = replay_topic(spark, arguments.data_dir, rows_per_slice)
    pipeline = _build_pipeline(spark, arguments, rows_per_slice)
    batch_metrics = live_load_test(
        spark, captured_messages, pipeline.gateway.topic, pipeline.consumer
    )
    batch_metrics.orderBy("batch_id").show(arguments.show, truncate=False)


def _capture(spark: SparkSession, arguments: Arguments) -> None:
    """Save a run as captured tables, for the jobs and reports to read."""
    tables = capture_run(
        spark, _build_pipeline(spark, arguments), arguments.data_dir, arguments.volume
    )
    print(*tables, sep="\n")


def _run_plan(spark: SparkSession, arguments: Arguments) -> None:
    """Run a job or report on captured tables."""
    plan = all_plans()[arguments.plan]
    if arguments.cap and "cap" not in inspect.signature(plan).parameters:
        raise SystemExit(f"{arguments.plan} has no micro-batches to cap")
    options = {"cap": arguments.cap} if arguments.cap else {}
    result = plan(spark, arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show)


def _print_dashboard(spark: SparkSession, arguments: Arguments) -> None:
    dashboard = _open_dashboard(arguments)
    format_snapshot(dashboard.figures.read(spark)).show(vertical=True)
    dashboard.alerts.read(spark).orderBy("window_start", ascending=False).show(
        arguments.show
    )
    for row in dashboard.feed.read(spark).orderBy("line_no").take(arguments.show):
        print(row.line)


def _open_outbox(arguments: Arguments) -> Outbox:
    return Outbox(f"{arguments.folder}/outbox")


def _open_dashboard(arguments: Arguments) -> Dashboard:
    return Dashboard(f"{arguments.folder}/dashboard")


def _build_pipeline(
    spark: SparkSession, arguments: Arguments, rows_per_slice: int | None = None
) -> Pipeline:
    folder = arguments.folder
    segment_rows = segment_size(spark, rows_per_slice or arguments.cap)
    records_uri = arguments.records or f"{folder}/records"
    return Pipeline.in_folder(
        spark,
        folder,
        _open_outbox(arguments),
        records=open_topic(records_uri, arguments.partitions, segment_rows),
        metrics=open_topic(arguments.metrics or f"{folder}/metrics"),
        store=open_store(arguments.store or f"{folder}/store"),
        interval=arguments.interval,
        cap=arguments.cap,
    )


def _get_trigger_interval(arguments: Arguments) -> timedelta | None:
    return arguments.interval if arguments.follow else None


def _estimate_shuffle_bytes(spark: SparkSession, arguments: Arguments) -> int:
    """Estimate the command's shuffle size in bytes; 0 for stages that shuffle no records."""
    if "rows" in arguments:
        return arguments.rows * _BYTES_PER_USER
    input_path = getattr(arguments, "volume", None) or getattr(
        arguments, "data_dir", None
    )
    return Folder(spark, input_path).size() if input_path else 0


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _parse_seconds(text: str) -> timedelta:
    if float(text) < 0.001:
        raise argparse.ArgumentTypeError("must be at least a millisecond")
    return timedelta(seconds=float(text))


_OPTIONS = {
    "volume": dict(help="folder of JSON-lines shards"),
    "folder": dict(help="the run's folder, for its outbox, logs and checkpoints"),
    "data_dir": dict(help="folder of captured tables"),
    "url": dict(help="address to post envelopes to"),
    "plan": dict(
        choices=list(all_plans()), metavar="plan", help="name of a job or report"
    ),
    "--volume": dict(help="folder of JSON-lines shards to include"),
    "--rows": dict(type=int, default=defaults.ROWS, help="users to generate"),
    "--shards": dict(
        type=_parse_positive_int, default=defaults.SHARDS, help="shards to write"
    ),
    "--seed": dict(
        type=int, default=defaults.SEED, help="the same seed gives the same users"
    ),
    "--size": dict(
        type=_parse_positive_int,
        default=defaults.ENVELOPE_SIZE,
        help="records per envelope",
    ),
    "--concurrency": dict(
        type=_parse_positive_int,
        default=defaults.CONCURRENCY,
        help="requests in flight per task",
    ),
    "--interval": dict(
        type=_parse_seconds, default=defaults.INTERVAL, help="seconds between triggers"
    ),
    "--cap": dict(
        type=_parse_positive_int,
        default=defaults.BATCH_CAP,
        help="most messages per micro-batch",
    ),
    "--partitions": dict(
        type=_parse_positive_int, help="partitions of a record topic in a folder"
    ),
    "--records": dict(
        metavar="TOPIC", help="record topic, by default in the run's folder"
    ),
    "--metrics": dict(
        metavar="TOPIC", help="metrics topic, by default in the run's folder"
    ),
    "--store": dict(metavar="STORE", help="user store, by default in the run's folder"),
    "--follow": dict(
        action="store_true", help="keep running, and take new input as it comes"
    ),
    "--pause": dict(
        type=_parse_seconds,
        default=timedelta(0),
        help="seconds to hold the consumer back at the start",
    ),
    "--output": dict(
        help="write the result to this new Parquet folder instead of printing it"
    ),
    "--show": dict(type=_parse_positive_int, default=20, help="rows to print"),
}

_PIPELINE_OPTIONS = "--records --metrics --store --partitions --interval --cap"

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], str]] = {
    "generate": (_generate, "volume --rows --shards --seed"),
    "dispatch": (_dispatch, "volume folder --size --follow --interval"),
    "deliver": (_deliver, "folder url --concurrency"),
    "send": (_send, "volume folder url --size --concurrency --follow --interval"),
    "ingest": (_ingest, f"folder --follow {_PIPELINE_OPTIONS}"),
    "consume": (_consume, f"folder --follow {_PIPELINE_OPTIONS}"),
    "dashboard": (_watch, f"folder --follow --show {_PIPELINE_OPTIONS}"),
    "up": (_run_all_stages, f"volume folder --size --pause --show {_PIPELINE_OPTIONS}"),
    "status": (_print_status, f"folder {_PIPELINE_OPTIONS}"),
    "load-test": (_load_test, f"folder --rows --shards --size {_PIPELINE_OPTIONS}"),
    "live-test": (_live_test, f"data_dir folder --show {_PIPELINE_OPTIONS}"),
    "capture": (_capture, f"folder data_dir --volume {_PIPELINE_OPTIONS}"),
    "run": (_run_plan, "plan data_dir --output --show --cap"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ingestlens", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives it")
    parser.add_argument("--verbose", action="store_true", help="log every write")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    plans_parser = subparsers.add_parser(
        "plans", help="List the jobs and reports, or describe one."
    )
    plans_parser.add_argument("plan", nargs="?", **_OPTIONS["plan"])
    plans_parser.set_defaults(run=None)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.choices["run"].set_defaults(cap=None)
    return parser
