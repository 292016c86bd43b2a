"""Command-line interface: one subcommand per job, with options for the source, sink and checkpoint location."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clicktide import schemas
from clicktide.batch.loads import (
    backfill_hourly_reach,
    daily_reach_table,
    insert_students,
    message_quarantine,
    validated,
)
from clicktide.batch.merges import AlertTable, ClickTable, ReachTable
from clicktide.batch.recovery import (
    open_quarantine_table,
    open_recovered_table,
    retry_quarantine,
)
from clicktide.functions.epoch import HOUR_MS, SECOND_MS, TumblingWindow
from clicktide.operators.decode import (
    CLICK_LINE,
    VIEW_LINE,
    decode_clicks,
    decode_views,
)
from clicktide.operators.inactivity import DEFAULT_TIMEOUT_MS, SHOP_PAGE, InactivityRule
from clicktide.operators.lateness import DEFAULT_DELAY_MS
from clicktide.plans.catalog import all_queries
from clicktide.session import get_session
from clicktide.sinks import (
    AppendTable,
    ConsoleSink,
    JdbcSink,
    JdbcUpsert,
    Sink,
    StopOnInvalid,
)
from clicktide.sinks.jdbc import DEFAULT_BATCH_SIZE, DEFAULT_WRITERS
from clicktide.sources.tables import filter_valid_clicks, filter_valid_views
from clicktide.sources.topics import FolderTopic, KafkaTopic, open_topic, read_lines
from clicktide.streaming import alerts, loads, reach
from clicktide.streaming.runner import DEFAULT_INTERVAL_MS, RunConfig, start_stream

CONSOLE = "console"
CLOCKS = ("event", "watermark", "arrival", "machine")
LINE_FIELDS_BY_TOPIC = {"clicks": CLICK_LINE, "views": VIEW_LINE}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    query = args.job(get_session(), args)
    if query is not None:
        query.awaitTermination()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="clicktide",
        description="Ad reach, inactivity alerts and database loads on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        help_text = inspect.getdoc(job)
        sub = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        sub.set_defaults(job=job)
        for add_options in option_sets:
            add_options(sub)
        return sub

    load_options = (
        _add_stream_options,
        _add_consumer_group_options,
        _add_sink_options,
        _add_validation_options,
    )
    add_command(
        "load-students", _load_students, *load_options, _add_batch_limit_options
    )
    add_command(
        "upsert-students", _upsert_students, *load_options, _add_batch_limit_options
    )
    add_command(
        "pending-views",
        _stream_pending_views,
        *load_options,
        _add_batch_limit_options,
        _add_alert_rule_options,
    )

    # Only these jobs default to the console sink, because their output is small relative to their input.
    report_options = (
        _add_stream_options,
        _add_consumer_group_options,
        partial(_add_sink_options, default=CONSOLE),
        _add_validation_options,
    )
    add_command(
        "late-clicks", _stream_late_clicks, *report_options, _add_window_options
    )

    sub = add_command(
        "reach",
        _stream_reach,
        *report_options,
        _add_window_options,
        _add_late_event_options,
    )
    mode = sub.add_mutually_exclusive_group()
    mode.add_argument(
        "--running",
        action="store_true",
        help="upsert counts as they rise, not once per closed window",
    )
    mode.add_argument(
        "--correction-ms",
        type=int,
        help="go on correcting a closed window for this long",
    )

    sub = add_command(
        "alerts",
        _alerts,
        *report_options,
        _add_alert_rule_options,
        _add_late_event_options,
    )
    sub.add_argument(
        "--clock", choices=CLOCKS, default="event", help="what passes deadlines"
    )
    sub.add_argument(
        "--last-seq",
        type=int,
        help="on the arrival clock, the message with which a recording ends",
    )
    sub.add_argument(
        "--delay-ms",
        type=int,
        default=0,
        help="disorder that the event clock tolerates",
    )
    sub.add_argument(
        "--catch-up",
        action="store_true",
        help="on the machine clock, apply the backlog before firing",
    )
    sub.set_defaults(interval_ms=SECOND_MS)

    add_command(
        "subscribe",
        _subscribe,
        _add_stream_options,
        _add_consumer_group_options,
        _add_batch_limit_options,
        _add_sink_options,
    )
    sub = add_command(
        "land", _land_raw_messages, _add_stream_options, _add_batch_limit_options
    )
    sub.add_argument(
        "--name", required=True, help="the name under which the topic is filed"
    )
    sub.add_argument("--sink", required=True, help="a folder that only this job writes")

    add_command(
        "insert-students",
        _insert_students,
        _add_backlog_options,
        _add_sink_options,
        _add_validation_options,
    )
    add_command(
        "backfill-reach",
        _backfill_reach,
        _add_backlog_options,
        _add_sink_options,
        _add_validation_options,
    )
    add_command("build", _build_result_table, _add_result_table_options)
    add_command(
        "merge",
        _merge_backlog,
        _add_result_table_options,
        _add_backlog_options,
        _add_validation_options,
    )

    sub = add_command("retry", _retry_quarantine, _add_backlog_options)
    sub.add_argument(
        "kind", choices=sorted(LINE_FIELDS_BY_TOPIC), help="which topic's lines"
    )
    sub.add_argument(
        "--quarantine",
        required=True,
        help="folder of the table that keeps the messages still invalid",
    )
    sub.add_argument("--sink", required=True, help="folder of the recovered events")

    sub = add_command("query", _run_query, _add_sink_options)
    sub.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    sub.add_argument(
        "--data",
        required=True,
        help="the folder that holds the tables as <name>.parquet",
    )
    return parser


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="kafka://host:port/topic, or a folder of Parquet messages",
    )
    parser.add_argument(
        "--start",
        choices=["earliest", "latest"],
        help="else latest for Kafka or a group",
    )
    parser.add_argument(
        "--source-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark's source",
    )
    parser.add_argument(
        "--checkpoint", required=True, help="folder from which a restart resumes"
    )
    parser.add_argument(
        "--interval-ms",
        type=int,
        default=DEFAULT_INTERVAL_MS,
        help="time between checkpoints",
    )
    parser.add_argument(
        "--drain",
        action="store_true",
        help="stop after the messages that are there now",
    )


def _add_consumer_group_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--group",
        help="consumer group whose positions a new job starts from, and which it moves",
    )


def _add_batch_limit_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-batch",
        type=int,
        help="files, or Kafka messages, per checkpoint; else by the cores",
    )


def _add_late_event_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--late",
        help="'console' or a folder for the late events; else <checkpoint>/late",
    )


def _add_backlog_options(parser: ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="folder of input files")


def _add_sink_options(parser: ArgumentParser, default: str | None = None) -> None:
    parser.add_argument(
        "--sink",
        default=default,
        required=default is None,
        help="'console', a folder, or a jdbc: URL",
    )
    parser.add_argument("--table", help="the table behind a jdbc: URL")
    parser.add_argument(
        "--writers",
        type=int,
        help=f"parallel writers; for a database {DEFAULT_WRITERS}",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        help=f"rows per file or batch; for a database {DEFAULT_BATCH_SIZE}",
    )
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )


def _add_validation_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--on-error",
        choices=["keep", "fail"],
        default="keep",
        help="what an invalid message does",
    )
    parser.add_argument(
        "--quarantine", help="folder for invalid messages; else <checkpoint>/quarantine"
    )


def _add_window_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--window-ms", type=int, default=HOUR_MS, help="length of a window"
    )
    parser.add_argument(
        "--offset-ms", type=int, default=0, help="shift of the windows' edges"
    )
    parser.add_argument(
        "--delay-ms", type=int, default=DEFAULT_DELAY_MS, help="tolerated disorder"
    )


def _add_alert_rule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--goal-page", default=SHOP_PAGE, help="the page that clears a deadline"
    )
    parser.add_argument(
        "--timeout-ms",
        type=int,
        default=DEFAULT_TIMEOUT_MS,
        help="silence that raises an alert",
    )


def _add_result_table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "kind", choices=["clicks", "reach", "alerts"], help="which table"
    )
    parser.add_argument("--path", required=True, help="folder of the table")
    parser.add_argument(
        "--archive", required=True, help="Parquet archive of typed clicks or views"
    )


def _load_students(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream JSON student messages into a database or a folder, with parallel, batched inserts."""
    return loads.start_student_load(
        _read_message_stream(spark, args),
        _build_sink(args),
        _build_run_config(args),
        quarantine=_build_quarantine_sink(args),
    )


def _upsert_students(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert students by id into a folder, or into a database through a staging table."""
    is_jdbc = args.sink.startswith("jdbc:")
    target = (
        JdbcUpsert(_build_sink(args), "id", loads.STUDENT_VERSION)
        if is_jdbc
        else _build_sink(args, loads.student_table)
    )
    return loads.start_student_upsert(
        _read_message_stream(spark, args),
        target,
        _build_run_config(args),
        quarantine=_build_quarantine_sink(args),
    )


def _stream_pending_views(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of users who have not reached the goal page."""
    messages = _read_message_stream(spark, args)
    target = _build_sink(args, loads.pending_view_table)
    return loads.start_pending_views(
        messages,
        target,
        _build_run_config(args),
        quarantine=_build_quarantine_sink(args),
        rule=_rule(args),
    )


def _stream_reach(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count distinct devices per ad and event-time window, and report late clicks."""
    start_job = reach.start_running_reach_job if args.running else reach.start_reach_job
    if args.correction_ms is not None:
        start_job = partial(
            reach.start_reach_corrections, correction_ms=args.correction_ms
        )
    return start_job(
        _read_message_stream(spark, args),
        _build_sink(args, reach.running_reach_table if args.running else AppendTable),
        _build_run_config(args),
        quarantine=_build_quarantine_sink(args),
        late_clicks=_build_late_sink(args),
        window=TumblingWindow(args.window_ms, args.offset_ms),
        delay_ms=args.delay_ms,
    )


def _stream_late_clicks(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """List the clicks that arrive after their window has closed."""
    return reach.start_late_click_report(
        _read_message_stream(spark, args),
        _build_sink(args),
        _build_run_config(args),
        quarantine=_build_quarantine_sink(args),
        window=TumblingWindow(args.window_ms, args.offset_ms),
        delay_ms=args.delay_ms,
    )


def _alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Alert on users who become inactive after viewing a page other than the goal page."""
    job_args = (
        _read_message_stream(spark, args),
        _build_sink(args),
        _build_run_config(args),
    )
    options = {"quarantine": _build_quarantine_sink(args), "rule": _rule(args)}
    if args.clock == "event":
        return alerts.start_event_time_alert_job(
            *job_args,
            **options,
            late_views=_build_late_sink(args),
            delay_ms=args.delay_ms,
        )
    if args.clock == "watermark":
        return alerts.start_out_of_order_alert_job(
            *job_args, **options, late_views=_build_late_sink(args)
        )
    if args.clock == "arrival":
        return alerts.start_arrival_clock_alert_job(
            *job_args, **options, last_seq=args.last_seq
        )
    return alerts.start_live_alert_job(*job_args, **options, catch_up=args.catch_up)


def _subscribe(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream a topic's messages to the sink unchanged."""
    return start_stream(
        _read_message_stream(spark, args), _build_sink(args), _build_run_config(args)
    )


def _land_raw_messages(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Store a topic's raw messages, partitioned by arrival date, for later backfills."""
    return loads.start_landing(
        {args.name: _read_message_stream(spark, args)},
        args.sink,
        _build_run_config(args),
    )


def _insert_students(spark: SparkSession, args: Namespace) -> None:
    """Append a backlog of Parquet student messages to a database or a folder."""
    insert_students(
        _read_backlog(spark, args),
        _build_sink(args),
        quarantine=_build_quarantine_sink(args, message_quarantine),
    )


def _backfill_reach(spark: SparkSession, args: Namespace) -> None:
    """Compute hourly reach from click log files, overwriting the daily partitions they cover."""
    backfill_hourly_reach(
        read_lines(spark, args.source),
        _build_sink(args, daily_reach_table),
        quarantine=_build_quarantine_sink(args),
    )


def _build_result_table(spark: SparkSession, args: Namespace) -> None:
    """Build the click, reach or alert table from an archive."""
    _open_result_table(spark, args).build()


def _merge_backlog(spark: SparkSession, args: Namespace) -> None:
    """Merge a backlog of Parquet messages into a table built from an archive."""
    decode = decode_views if args.kind == "alerts" else decode_clicks
    with validated(
        decode(_read_backlog(spark, args)),
        _build_quarantine_sink(args, message_quarantine),
    ) as events:
        _open_result_table(spark, args).merge(events)


def _retry_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Recover lines in a job's quarantine folder that failed validation only because of whitespace."""
    fields = LINE_FIELDS_BY_TOPIC[args.kind]
    quarantine = open_quarantine_table(args.quarantine)
    quarantine.reset(
        AppendTable(args.source, schemas.REJECTED_MESSAGE).read(spark).distinct()
    )
    retry_quarantine(spark, quarantine, open_recovered_table(args.sink, fields), fields)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    _build_sink(args).write(all_queries()[args.name](spark, args.data))


def _open_source_topic(args: Namespace) -> KafkaTopic | FolderTopic:
    options = dict(option.split("=", 1) for option in args.source_option)
    return open_topic(
        args.source,
        group=getattr(args, "group", None),
        start=args.start,
        options=options,
    )


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    topic = (
        _open_source_topic(args).bounded(spark, args.max_batch)
        if "max_batch" in args
        else _open_source_topic(args)
    )
    return topic.subscribe(spark, args.checkpoint)


def _read_backlog(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.MESSAGE).parquet(
        args.source, recursiveFileLookup=True
    )


def _build_run_config(args: Namespace) -> RunConfig:
    return RunConfig(
        args.checkpoint,
        args.drain,
        args.interval_ms,
        acknowledge=_open_source_topic(args).acknowledge,
    )


def _build_late_sink(args: Namespace) -> Sink:
    return (
        ConsoleSink()
        if args.late == CONSOLE
        else AppendTable(args.late or f"{args.checkpoint}/late")
    )


def _rule(args: Namespace) -> InactivityRule:
    return InactivityRule(
        goal=col("page") == args.goal_page, timeout_ms=args.timeout_ms
    )


def _build_sink(
    args: Namespace, table_factory: Callable[[str], Sink] = AppendTable
) -> Sink:
    if not args.sink.startswith("jdbc:"):
        sink = ConsoleSink() if args.sink == CONSOLE else table_factory(args.sink)
        if isinstance(sink, AppendTable):
            return replace(sink, writers=args.writers, rows_per_file=args.batch_size)
        if args.writers or args.batch_size:
            raise SystemExit(
                "--writers and --batch-size apply only to a database, or a folder that is appended to"
            )
        return sink
    if table_factory is not AppendTable:
        raise SystemExit(
            "This job replaces rows, which a jdbc: sink cannot do; give it a folder"
        )
    if args.table is None:
        raise SystemExit("A jdbc: sink needs --table")
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    writers = args.writers or DEFAULT_WRITERS
    batch_size = args.batch_size or DEFAULT_BATCH_SIZE
    return JdbcSink(args.sink, args.table, writers, batch_size, options)


def _build_quarantine_sink(
    args: Namespace, table_factory: Callable[[str], Sink] = AppendTable
) -> Sink:
    if args.on_error == "fail":
        return StopOnInvalid()
    if args.quarantine is None and "checkpoint" not in args:
        raise SystemExit("Give a --quarantine folder, or --on-error fail")
    return table_factory(args.quarantine or f"{args.checkpoint}/quarantine")


def _open_result_table(
    spark: SparkSession, args: Namespace
) -> ClickTable | ReachTable | AlertTable:
    if args.kind == "alerts":
        return AlertTable(
            args.path,
            filter_valid_views(spark.read.schema(schemas.VIEW).parquet(args.archive)),
        )
    table_class = ClickTable if args.kind == "clicks" else ReachTable
    return table_class(
        args.path,
        filter_valid_clicks(spark.read.schema(schemas.CLICK).parquet(args.archive)),
    )
