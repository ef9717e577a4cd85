"""Run the producer, the consumer or any ready-made job.

A TOPIC is kafka://HOST:PORT/NAME or a folder. A TABLE is cassandra://KEYSPACE/NAME or a folder.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from rosterflow.catalog import jobs
from rosterflow.operators.responses import LEGACY_SPACING, SINGLE_SPACING
from rosterflow.plans.producer import daily, fetch, publish
from rosterflow.plans.repairs import erasure
from rosterflow.schemas import PROFILE_TOPIC, RECORD_FIELDS, RESPONSE_SCHEMA
from rosterflow.settings import OUTPUT_SETTING
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.folders import stream_files
from rosterflow.sources.http import HttpSource
from rosterflow.sources.tables import CassandraTable, Sink, save_table
from rosterflow.sources.topics import FolderTopic, KafkaTopic, Topic
from rosterflow.streaming import ingest
from rosterflow.streaming.batches import StreamRun
from rosterflow.streaming.landing import DailyLanding

# Each day has its own range of run ids, so a scheduled fetch needs no counter.
RUN_IDS_PER_DAY = 10**10


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in jobs().items()
        }
        print("\n".join(f"{name:<27}{summaries[name]}" for name in sorted(summaries)))
        return
    if error := _check_args(args):
        parser.error(error)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"rosterflow {args.command}")
    args.run(builder.config("spark.ui.enabled", "false").getOrCreate(), args)


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at ``uri``. The query string of a Kafka URI sets connector options."""
    url = urlsplit(uri)
    if url.scheme != "kafka":
        return FolderTopic(spark, uri)
    name = url.path.strip("/") or PROFILE_TOPIC
    options = dict(parse_qsl(url.query))
    partitions = int(options.pop("partitions")) if "partitions" in options else None
    return KafkaTopic(spark, url.netloc, name, partitions=partitions, options=options)


def open_table(spark: SparkSession, uri: str, key: Sequence[str] | None) -> Sink:
    """Open the table at ``uri``. A directory sink upserts by ``key``, or appends without one."""
    url = urlsplit(uri)
    if url.scheme == "cassandra":
        merge = ingest.keep_latest_message(key) if key else None
        options = dict(parse_qsl(url.query))
        return CassandraTable(
            url.netloc, url.path.strip("/"), merge=merge, options=options
        )
    return (
        ingest.profile_table(spark, uri, key)
        if key
        else ingest.record_table(spark, uri)
    )


def _read_landed_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path, recursiveFileLookup=True)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.failed_in:
        requests = fetch.find_failed_requests(
            _read_landed_responses(spark, args.failed_in)
        )
    else:
        default_run_id = datetime.now(UTC).toordinal() * RUN_IDS_PER_DAY
        first_run_id = default_run_id if args.first_run is None else args.first_run
        requests = fetch.plan_requests(spark, args.runs, first_run_id)
    fetch.fetch_and_publish(
        requests,
        HttpSource(
            args.endpoint,
            timeout_seconds=args.timeout,
            tasks=args.tasks,
            threads=args.threads,
            attempts=args.attempts,
        ),
        fetch.landing_table(spark, args.landing),
        open_topic(spark, args.topic),
        publish.quarantine_table(spark, args.quarantine),
        args.spacing,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    responses = _read_landed_responses(spark, args.responses)
    topic = open_topic(spark, args.topic)
    if args.on_invalid == "fail":
        publish.publish_all_or_nothing(responses, topic, args.spacing)
    elif args.on_invalid == "stop-run":
        report = publish.stopped_runs_table(spark, args.report)
        publish.publish_until_failure(responses, topic, report, args.spacing)
    else:
        quarantine = publish.quarantine_table(spark, args.report)
        publish.publish_valid(responses, topic, quarantine, args.spacing)


def _publish_days(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.by_day:
        responses = DailyLanding(spark, args.by_day).read_days(args.day, args.last_day)
    else:
        responses = _read_landed_responses(spark, args.responses)
    topic = open_topic(spark, args.topic)
    ledger = daily.ledger_table(spark, args.ledger)
    daily.publish_days(responses, topic, ledger, args.day, args.last_day, args.spacing)


def _partition_by_day(spark: SparkSession, args: argparse.Namespace) -> None:
    responses = stream_files(
        spark, args.responses, RESPONSE_SCHEMA, recursiveFileLookup="true"
    )
    run_config = StreamRun(args.checkpoint, args.follow, args.interval)
    DailyLanding(spark, args.by_day).start(responses, run_config).awaitTermination()


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    emails = spark.read.text(args.emails).toDF("email")
    stores = erasure.feed_stores(Dataset(spark, args.data_dir))
    save_table(erasure.erase(emails, stores, args.output), f"{args.output}/receipts")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    topic = open_topic(spark, args.topic)
    table = open_table(spark, args.table, args.key)
    run_config = StreamRun(args.checkpoint, args.follow, args.interval)
    if args.key:
        rejects = ingest.rejects_table(spark, args.rejects)
        query = ingest.start_upsert(topic, table, rejects, run_config, args.key)
    else:
        query = ingest.start_append(topic, table, run_config)
    query.awaitTermination()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.keep_in:
        spark.conf.set(OUTPUT_SETTING, args.keep_in)
    result = jobs()[args.job](spark, args.data_dir, **dict(args.time))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _check_args(args: argparse.Namespace) -> str | None:
    """Return an error message if the combination of options is invalid, otherwise ``None``."""
    if args.command == "ingest" and bool(args.key) != bool(args.rejects):
        return "--key and --rejects go together"
    if args.command == "publish" and args.on_invalid != "fail" and not args.report:
        return f"--on-invalid {args.on_invalid} needs --report"
    if args.command == "fetch" and args.failed_in == args.landing:
        return "a landing folder holds one answer per request; give the new answers another"
    if args.command == "run":
        supported = inspect.getfullargspec(jobs()[args.job]).kwonlyargs
        if unknown := [name for name, _ in args.time if name not in supported]:
            return f"{args.job} has no time {unknown[0]!r}; its times are {supported}"
    return None


def _parse_named_timestamp(text: str) -> tuple[str, datetime]:
    name, _, timestamp = text.partition("=")
    return name, datetime.fromisoformat(timestamp)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterflow", description=__doc__)
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    add_command("list", help="list the ready-made jobs")

    producer = argparse.ArgumentParser(add_help=False)
    producer.add_argument("--topic", required=True)
    producer.add_argument(
        "--legacy-spacing",
        dest="spacing",
        action="store_const",
        const=LEGACY_SPACING,
        default=SINGLE_SPACING,
        help="write the wide gaps that older producers put in names and addresses",
    )

    command = add_command(
        "fetch", parents=[producer], help="fetch profiles and publish them"
    )
    command.set_defaults(run=_fetch)
    command.add_argument("--endpoint", required=True, help="URL of the profile service")
    command.add_argument("--landing", required=True, help="folder for the raw answers")
    command.add_argument(
        "--quarantine", required=True, help="folder for the unusable answers"
    )
    command.add_argument(
        "--runs", type=int, default=1, help="runs of five requests each"
    )
    command.add_argument(
        "--first-run", type=int, help="default: follows from today's UTC date"
    )
    command.add_argument(
        "--failed-in", help="instead, repeat the failed requests of this landing"
    )
    command.add_argument("--timeout", type=float, default=HttpSource.timeout_seconds)
    command.add_argument("--tasks", type=int, default=HttpSource.tasks)
    command.add_argument(
        "--threads", type=int, default=HttpSource.threads, help="per task"
    )
    command.add_argument("--attempts", type=int, default=3, help="per request")

    command = add_command(
        "publish", parents=[producer], help="publish landed responses"
    )
    command.set_defaults(run=_publish)
    command.add_argument("--responses", required=True)
    command.add_argument(
        "--on-invalid", choices=["quarantine", "stop-run", "fail"], default="quarantine"
    )
    command.add_argument(
        "--report", help="folder for the quarantine or the stopped runs"
    )

    command = add_command(
        "publish-days", parents=[producer], help="publish days, each only once"
    )
    command.set_defaults(run=_publish_days)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--by-day", help="folder that file-by-day fills; only the days are read"
    )
    source.add_argument(
        "--responses", help="any folder of responses, all of which is listed"
    )
    command.add_argument(
        "--ledger", required=True, help="folder for the list of finished days"
    )
    command.add_argument("--day", required=True, type=date.fromisoformat)
    command.add_argument("--last-day", type=date.fromisoformat)

    stream = argparse.ArgumentParser(add_help=False)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--follow", action="store_true", help="run until stopped")
    stream.add_argument(
        "--interval", default=StreamRun.interval, help="between micro-batches"
    )

    command = add_command(
        "file-by-day", parents=[stream], help="sort responses into days"
    )
    command.set_defaults(run=_partition_by_day)
    command.add_argument("--responses", required=True)
    command.add_argument(
        "--by-day", required=True, help="folder that gets one folder per UTC day"
    )

    command = add_command(
        "ingest", parents=[stream], help="stream a topic into a table"
    )
    command.set_defaults(run=_ingest)
    command.add_argument("--topic", required=True)
    command.add_argument("--table", required=True)
    command.add_argument(
        "--key", nargs="+", choices=RECORD_FIELDS, help="upsert by these fields"
    )
    command.add_argument("--rejects", help="folder for the messages that lack the key")

    command = add_command("erase", help="write the tables without the people on a list")
    command.set_defaults(run=_erase)
    command.add_argument(
        "--emails", required=True, help="text files with one address per line"
    )
    command.add_argument("--data-dir", required=True)
    command.add_argument(
        "--output", required=True, help="folder for the tables and the receipts"
    )

    command = add_command("run", help="run a ready-made job on a folder of tables")
    command.set_defaults(run=_run_job)
    command.add_argument("job", choices=sorted(jobs()), metavar="JOB")
    command.add_argument("--data-dir", required=True)
    command.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    command.add_argument(
        "--keep-in", help="folder that keeps the job's tables and checkpoint"
    )
    command.add_argument(
        "--time",
        action="append",
        default=[],
        type=_parse_named_timestamp,
        metavar="NAME=TIME",
    )
    return parser
