"""Command-line interface, run with `python -m tallymark COMMAND` or through `spark-submit`."""

import inspect
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallymark.folders import Folder, resolve_output_folder
from tallymark.functions.text import split_words
from tallymark.models.feed_kinds import FeedKindModel
from tallymark.operators.words import count_words
from tallymark.plans.catalog import JOBS
from tallymark.plans.runs import report_arguments
from tallymark.plans.text import report_letter_lines
from tallymark.schemas import (
    SEARCH_TERMS_SCHEMA,
    SOCKET_LINES_SCHEMA,
    STORED_OFFSETS_SCHEMA,
)
from tallymark.session import session_builder
from tallymark.sinks.batch_tables import find_stale_parts
from tallymark.sinks.database import DEFAULT_TABLE, DatabaseLedger, get_database_config
from tallymark.sinks.files import write_and_reload, write_if_absent
from tallymark.sinks.ledger import Ledger, ParquetLedger
from tallymark.sinks.word_index import WordIndex
from tallymark.sources import text
from tallymark.sources.tables import read_table, stream_parquet, get_table_path
from tallymark.sources.topics import KafkaSource, RecordReplay, RecordSource
from tallymark.streaming import counts, keyed, matching, ranges, records
from tallymark.streaming.consumer import DEFAULT_GROUP, LedgerConsumer
from tallymark.streaming.job import StreamJob

LINE_JOBS = {
    "socket-words": counts.LineWordCount,
    "sliding-words": counts.SlidingWordCount,
    "heavy-words": counts.HeavyHitterWords,
}
RECORD_JOBS = {
    "print-records": records.RecordPrinter,
    "decode-records": records.RecordDecoder,
    "archive-records": records.TopicArchive,
    "sample-records": records.RecordSample,
    "drop-resends": matching.ResendDeduplicator,
    "batch-words": counts.RecordWordCount,
    "total-words": counts.RunningWordTotals,
    "event-time-words": counts.EventTimeWordCount,
    "log-ranges": ranges.RangeLogger,
    "latest-values": keyed.LatestValues,
    "key-sessions": keyed.KeySessions,
    "silence-alerts": keyed.InactivityAlerts,
}

Handler = Callable[[SparkSession, Namespace], object]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv[:1] == ["concat"]:
        # Bypass argparse: `concat` treats every argument as data, even if it looks like an option.
        args = Namespace(handler=_concat, arguments=argv[1:], conf=[])
    else:
        args = build_parser().parse_args(argv)
    args.handler(
        spark or session_builder().config(map=dict(args.conf)).getOrCreate(), args
    )


def _run_line_count(spark: SparkSession, args: Namespace) -> None:
    """Count the lines containing "a" and the lines containing "b" in a text file or folder."""
    report_letter_lines(spark, args.path)


def _run_word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the words in a text file or folder, splitting files of any size across tasks."""
    _save_or_show(
        count_words(text.read_lines(spark, args.path), split_words("line_text")), args
    )


def _concat(spark: SparkSession, args: Namespace) -> None:
    """Concatenate the remaining arguments and report the result."""
    report_arguments(spark, args.arguments)


def _import_files(spark: SparkSession, args: Namespace) -> None:
    """Import a folder of text files into the `text_files` table used by the text jobs."""
    write_and_reload(
        text.read_files(spark, args.path),
        Folder(spark, get_table_path(args.data, "text_files")),
    )


def _find_words(spark: SparkSession, args: Namespace) -> None:
    """Look up words in the index built by the `word_index` job."""
    _save_or_show(WordIndex(Folder(spark, args.index)).find(args.words), args)


def _watch_folder(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder for text files and count the lines containing "a" and those containing "b"."""
    job = counts.FileLineCount(_resolve_output_folder(spark, args))
    job.run(text.watch_files(spark, args.path), args.follow)


def _watch_terms(spark: SparkSession, args: Namespace) -> None:
    """Count the streamed lines that contain each search term, per second."""
    terms_df = spark.read.schema(SEARCH_TERMS_SCHEMA).parquet(args.terms)
    _run_on_line_source(
        counts.TermLineCount(_resolve_output_folder(spark, args), terms_df), args
    )


def _run_line_stream_job(spark: SparkSession, args: Namespace) -> None:
    _run_on_line_source(
        args.job(
            _resolve_output_folder(spark, args), **_get_job_kwargs(args.job, args)
        ),
        args,
    )


def _run_record_stream_job(spark: SparkSession, args: Namespace) -> None:
    job: StreamJob = args.job(
        _resolve_output_folder(spark, args), **_get_job_kwargs(args.job, args)
    )
    job.run(_build_record_source(args).stream(spark, args.start), _should_follow(args))


def _classify_records(spark: SparkSession, args: Namespace) -> None:
    """Classify a record stream with the model saved by the `feed_kind_classifier` job."""
    job = records.RecordLabeller(
        _resolve_output_folder(spark, args), FeedKindModel(Folder(spark, args.model))
    )
    job.run(_build_record_source(args).stream(spark), _should_follow(args))


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Consume topics: log offset ranges, count words, then commit the offsets to a ledger."""
    ledger = _open_ledger(spark, args)
    checkpoint_folder = Folder(spark, args.checkpoint)
    # Use a stable path rather than a new scratch folder so a resumed run finds its existing tables.
    output_folder = (
        Folder(spark, args.output) if args.output else checkpoint_folder / "output"
    )
    consumer = LedgerConsumer(
        ledger,
        checkpoint_folder,
        output_folder,
        fresh=args.fresh,
        preview_rows=args.preview_rows,
        guard=args.guard,
        journal=args.journal,
        run_id=args.run_id,
        group=args.group or DEFAULT_GROUP,
    )
    if args.import_offsets and ledger.is_new():
        offsets_df = spark.read.schema(STORED_OFFSETS_SCHEMA).parquet(
            args.import_offsets
        )
        ledger.load(offsets_df, output_folder / "quarantine")
    elif isinstance(ledger, DatabaseLedger) and consumer.attempt == 0:
        write_if_absent(ledger.unparsable(), consumer.folder / "quarantine")
    source = _build_record_source(args)
    if args.broker_tables and isinstance(source, KafkaSource):
        source = replace(
            source,
            partitions=read_table(spark, args.broker_tables, "topic_partitions"),
            marks=read_table(spark, args.broker_tables, "broker_marks"),
        )
    if args.archive:
        consumer.backfill(
            RecordReplay(args.archive, args.topics), source, _should_follow(args)
        )
    else:
        consumer.consume(source, args.from_ledger, _should_follow(args))


def _list_orphaned_parts(spark: SparkSession, args: Namespace) -> None:
    """List already compacted table parts under a folder that stopped jobs did not clean up."""
    for path in find_stale_parts(Folder(spark, args.path)):
        print(path)


def _show_ledger(spark: SparkSession, args: Namespace) -> None:
    """Show or save the current contents of an offset ledger."""
    _save_or_show(_open_ledger(spark, args).read(), args)


def _show_result(spark: SparkSession, args: Namespace) -> None:
    """Show or save a streaming job's current output; the job may still be running."""
    job: StreamJob = args.job(
        Folder(spark, args.output), **_get_job_kwargs(args.job, args)
    )
    _save_or_show(job.result(), args)


def _run_batch_job(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a folder of Parquet tables."""
    job_kwargs = _get_job_kwargs(args.job, args)
    if getattr(args, "ledger", None):
        job_kwargs["ledger"] = _open_ledger(spark, args)
    _save_or_show(args.job(spark, args.data, **job_kwargs), args)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=60)


def _resolve_output_folder(spark: SparkSession, args: Namespace) -> Folder:
    folder = resolve_output_folder(spark, args.output, args.command)
    print(f"writing to {folder.path}", file=sys.stderr)
    return folder


def _should_follow(args: Namespace) -> bool:
    return args.replay is None if args.follow is None else args.follow


def _run_on_line_source(job: StreamJob, args: Namespace) -> None:
    spark = job.folder.spark
    follow = _should_follow(args)
    if args.replay:
        job.run(
            stream_parquet(
                spark, args.replay, SOCKET_LINES_SCHEMA, args.files_per_batch
            ),
            follow,
        )
    else:
        job.run(
            text.socket_lines(spark, args.host, args.port), follow, has_backlog=False
        )


def _build_record_source(args: Namespace) -> RecordSource:
    if args.replay:
        return RecordReplay(
            args.replay,
            args.topics,
            args.subscribed_at,
            args.files_per_batch,
            args.ends_at,
        )
    if not args.topics:
        raise SystemExit("--brokers needs --topics")
    return KafkaSource(args.brokers, args.topics, args.group, dict(args.kafka_option))


def _open_ledger(spark: SparkSession, args: Namespace) -> Ledger:
    if args.ledger.startswith("jdbc:"):
        return DatabaseLedger(
            spark, get_database_config(spark, args.ledger), args.ledger_table
        )
    return ParquetLedger(Folder(spark, args.ledger))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallymark", description="Count text and message streams."
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a Spark setting; overrides the library's own",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Handler, job: Callable | None = None, parent=subparsers
    ):
        summary = inspect.getdoc(job or handler).splitlines()[0]
        subparser = parent.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler, job=job)
        for param_name, (arg_type, default) in _get_optional_params(job).items():
            flag = f"--{param_name.replace('_', '-')}"
            subparser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
        return subparser

    add_command("count-lines", _run_line_count).add_argument("path")
    subparser = add_command("count-words", _run_word_count)
    subparser.add_argument("path")
    _add_result_options(subparser)
    add_command("concat", _concat).add_argument("arguments", nargs="*")
    _add_consumer_options(add_command("consume", _consume))

    for name, job in LINE_JOBS.items():
        _add_line_source_options(add_command(name, _run_line_stream_job, job))
    for name, job in RECORD_JOBS.items():
        subparser = add_command(name, _run_record_stream_job, job)
        default_start = "latest" if job is records.RecordPrinter else "earliest"
        subparser.add_argument(
            "--start", choices=["earliest", "latest"], default=default_start
        )
        _add_record_source_options(subparser)

    subparser = add_command("label-records", _classify_records)
    subparser.add_argument("--model", required=True, help="folder of the saved model")
    _add_record_source_options(subparser)

    subparser = add_command("watch-terms", _watch_terms)
    subparser.add_argument(
        "--terms", required=True, help="Parquet table of term_id and term"
    )
    _add_line_source_options(subparser)

    subparser = add_command("watch-folder", _watch_folder)
    subparser.add_argument("path")
    subparser.add_argument(
        "--output", help="folder for the job's checkpoint and tables"
    )
    subparser.add_argument("--follow", action=BooleanOptionalAction, default=True)

    subparser = add_command("import-files", _import_files)
    subparser.add_argument("path")
    subparser.add_argument("--data", required=True, help="folder of Parquet tables")

    subparser = add_command("find-words", _find_words)
    subparser.add_argument("words", nargs="+")
    subparser.add_argument("--index", required=True)
    _add_result_options(subparser)

    add_command("list-leftovers", _list_orphaned_parts).add_argument("path")

    subparser = add_command("show-ledger", _show_ledger)
    _add_ledger_options(subparser)
    _add_result_options(subparser)

    show_subparsers = add_command("show", _show_result).add_subparsers(
        required=True, metavar="COMMAND"
    )
    for name, job in {
        **LINE_JOBS,
        **RECORD_JOBS,
        "watch-folder": counts.FileLineCount,
    }.items():
        subparser = add_command(name, _show_result, job, show_subparsers)
        subparser.add_argument(
            "--output", required=True, help="the folder that the job writes to"
        )
        _add_result_options(subparser)

    run_subparsers = add_command("run", _run_batch_job).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        subparser = add_command(name, _run_batch_job, job, run_subparsers)
        subparser.add_argument("--data", required=True, help="folder of Parquet tables")
        if "ledger" in inspect.signature(job).parameters:
            _add_ledger_options(subparser, required=False)
        _add_result_options(subparser)
    return parser


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show if it is not saved"
    )


def _add_stream_options(parser: ArgumentParser, live_flag: str, live_help: str) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(live_flag, help=live_help)
    source_group.add_argument(
        "--replay", help="Parquet file or folder to play as a stream"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most replay files per micro-batch"
    )
    parser.add_argument(
        "--output", help="the job's folder; name it again to resume the job"
    )
    parser.add_argument(
        "--follow",
        action=BooleanOptionalAction,
        help="keep running until stopped; the default for live sources",
    )


def _add_line_source_options(parser: ArgumentParser) -> None:
    _add_stream_options(parser, "--host", "server that sends lines of text")
    parser.add_argument("--port", type=int, default=9999)


def _add_record_source_options(parser: ArgumentParser) -> None:
    _add_stream_options(
        parser, "--brokers", "Kafka bootstrap servers, as host:port,host:port"
    )
    parser.add_argument(
        "--topics", nargs="+", help="topics to read; a replay defaults to all"
    )
    parser.add_argument("--group", help="Kafka consumer group")
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    parser.add_argument(
        "--subscribed-at",
        type=_parse_timestamp,
        help="the moment whose offsets a replay calls latest",
    )
    parser.add_argument(
        "--ends-at", type=_parse_timestamp, help="the moment at which a replay stops"
    )


def _add_ledger_options(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--ledger", required=required, help="a folder, or a jdbc: URL")
    parser.add_argument("--ledger-table", default=DEFAULT_TABLE)


def _add_consumer_options(parser: ArgumentParser) -> None:
    _add_record_source_options(parser)
    _add_ledger_options(parser)
    parser.add_argument(
        "--checkpoint", required=True, help="folder for the runs' checkpoints"
    )
    parser.add_argument(
        "--import-offsets", help="text offsets with which to fill a new ledger"
    )
    parser.add_argument(
        "--preview-rows",
        type=int,
        default=0,
        help="print each batch's ranges and this many words",
    )
    parser.add_argument(
        "--fresh", action="store_true", help="ignore any earlier checkpoint"
    )
    start_group = parser.add_mutually_exclusive_group()
    start_group.add_argument(
        "--from-ledger",
        action="store_true",
        help="begin at the ledger's offsets; needs --fresh after a run that began otherwise",
    )
    start_group.add_argument(
        "--archive", help="stored records to read before the source takes over"
    )
    parser.add_argument(
        "--broker-tables",
        help="folder with topic_partitions and broker_marks, to check start offsets against",
    )
    parser.add_argument(
        "--guard", action="store_true", help="never move a ledger offset back"
    )
    parser.add_argument(
        "--journal",
        action=BooleanOptionalAction,
        default=True,
        help="note every ledger write",
    )
    parser.add_argument(
        "--run-id", type=int, help="id in the journal; default: the run's number"
    )


def _parse_timestamp(value: str) -> datetime:
    timestamp = datetime.fromisoformat(value)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_PARSERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    datetime: _parse_timestamp,
}


def _get_optional_params(job: Callable | None) -> dict[str, tuple[Callable, object]]:
    """Return the parser and default for each optional parameter whose type the CLI can parse."""
    parameters = inspect.signature(job).parameters if job else {}
    return {
        name: (_PARSERS[parameter.annotation], parameter.default)
        for name, parameter in parameters.items()
        if parameter.default is not parameter.empty and parameter.annotation in _PARSERS
    }


def _get_job_kwargs(job: Callable, args: Namespace) -> dict[str, object]:
    return {name: getattr(args, name) for name in _get_optional_params(job)}
