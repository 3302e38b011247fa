"""Road-traffic analytics over vehicle position reports."""

import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from milepost import catalog
from milepost.plans.core.exit_lane import run_exit_lane_job
from milepost.plans.core.segment_speeds import run_segment_job
from milepost.plans.core.speeding import SpeedingRule, run_speeding_job
from milepost.plans.ingest.validation import validate_text_files
from milepost.session import build_session
from milepost.sources.files import validate_output_paths
from milepost.sources.lines import UNREADABLE_LINE_ERROR
from milepost.sources.tables import load, store
from milepost.streaming import (
    alerts,
    core_jobs,
    ingest,
    positions,
    ramps,
    tolling,
    windows,
)
from milepost.streaming.feeds import Feed, ReportFeed, TextFeed
from milepost.streaming.runs import StreamRun
from milepost.streaming.watermarks import publish_hourly_counts

FEEDS = {"text": TextFeed, "parquet": ReportFeed}

# Streaming jobs other than the three core jobs: name -> (function, feed type, lookup tables).
STREAMING_JOBS = {
    "ingest": (ingest.publish_typed_reports, TextFeed, []),
    "dedup": (ingest.publish_distinct_reports, ReportFeed, []),
    "exit-counts": (publish_hourly_counts, ReportFeed, []),
    "sliding-speeds": (windows.publish_sliding_speeds, ReportFeed, []),
    "sessions": (windows.publish_sessions, ReportFeed, []),
    "positions": (positions.keep_positions, ReportFeed, []),
    "ramp-matches": (ramps.publish_ramp_matches, ReportFeed, []),
    "stop-alerts": (alerts.publish_stop_alerts, ReportFeed, []),
    "radar-alerts": (
        alerts.publish_radar_alerts,
        ReportFeed,
        ["road_segments", "vehicles"],
    ),
    "tolls": (tolling.collect_tolls, ReportFeed, ["road_segments"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in catalog.jobs().items():
            print(f"{name}: {catalog.summary(job)}")
        return
    try:
        args.handler(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except PySparkException as exc:
        if error_match := re.search(f"{UNREADABLE_LINE_ERROR}.*'", str(exc)):
            parser.exit(
                1, f"{error_match[0]}\nUse --quarantine to set such lines aside.\n"
            )
        raise
    except (ValueError, FileExistsError) as exc:
        parser.error(str(exc))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="milepost", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    exit_lane = _add_core_options(add_command("exit-lane", _run_exit_lane))
    exit_lane.add_argument("--output", help="new folder for the CSV result")

    speeding = _add_core_options(add_command("speeding", _run_speeding))
    speeding.add_argument(
        "--speed-limit", "--speed", type=int, required=True, metavar="MPH"
    )
    speeding.add_argument(
        "--window", "--time", type=int, required=True, metavar="SECONDS"
    )
    speeding.add_argument("--start-segment", "--startSegment", type=int, required=True)
    speeding.add_argument("--end-segment", "--endSegment", type=int, required=True)
    speeding.add_argument("--output", help="new folder for the CSV result")

    segment = _add_core_options(add_command("segment", _run_segment))
    segment.add_argument("--segment", type=int, required=True)
    segment.add_argument(
        "--speeds-output", "--output1", help="new folder for all averages"
    )
    segment.add_argument(
        "--fastest-output", "--output2", help="new folder for the fastest"
    )

    validate = add_command("validate", _run_validate)
    validate.add_argument("--input", required=True, help="text file, folder or glob")
    validate.add_argument("--output", help="new folder for the Parquet result")

    run = add_command("run", _run)
    run.add_argument(
        "job", choices=catalog.jobs(), metavar="JOB", help="see: milepost list"
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--output", help="new folder for the Parquet result")
    run.add_argument(
        "--store", help="folder for the tables, files or models that the job keeps"
    )

    follow = _add_stream_options(
        add_command("follow", _run_streaming_job), required=True
    )
    follow.add_argument("job", choices=STREAMING_JOBS)
    follow.add_argument("--input", required=True, help="the feed's folder")
    follow.add_argument(
        "--output", required=True, help="folder of the table to keep up to date"
    )
    follow.add_argument(
        "--data", help="folder of the lookup tables, for jobs that need them"
    )
    follow.add_argument(
        "--quarantine", help="for ingest: set unreadable lines aside here"
    )

    mark = add_command("mark", _mark_delivered)
    mark.add_argument("--input", required=True, help="the feed's folder")
    mark.add_argument("--format", choices=FEEDS, required=True)
    mark.add_argument("--before", type=int, required=True, metavar="TIME_S")

    commands.add_parser("list", help="List the ready-made jobs.")
    return parser


def _add_core_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--input", required=True, help="text file, folder or glob")
    parser.add_argument(
        "--quarantine", help="set unreadable lines aside here instead of failing"
    )
    return _add_stream_options(parser, required=False)


def _add_stream_options(parser: ArgumentParser, required: bool) -> ArgumentParser:
    stream = parser.add_argument_group("streaming")
    stream.add_argument(
        "--checkpoint", required=required, help="stream, keeping progress here"
    )
    stream.add_argument(
        "--poll", type=int, metavar="SECONDS", help="keep running at this pace"
    )
    stream.add_argument(
        "--lateness",
        type=int,
        metavar="SECONDS",
        help="let reports close windows, with this delay",
    )
    stream.add_argument(
        "--files-per-batch", type=int, metavar="N", help="bound each micro-batch"
    )
    stream.add_argument(
        "--close", action="store_true", help="end this job: close all its windows"
    )
    return parser


def _run_exit_lane(spark: SparkSession, args: Namespace) -> None:
    """Count exit-lane reports per expressway and hour."""
    if _is_streaming(args, args.output):
        core_jobs.publish_exit_counts(
            *_build_stream(spark, args), args.output, args.quarantine
        )
    else:
        _preview(
            run_exit_lane_job(spark, args.input, args.output, args.quarantine),
            args.output,
        )


def _run_speeding(spark: SparkSession, args: Namespace) -> None:
    """List eastbound vehicles that average above a limit on a stretch."""
    rule = SpeedingRule(
        args.speed_limit, args.window, args.start_segment, args.end_segment
    )
    paths = (args.output, args.quarantine)
    if _is_streaming(args, args.output):
        core_jobs.publish_speeding_report(*_build_stream(spark, args), rule, *paths)
    else:
        _preview(run_speeding_job(spark, args.input, rule, *paths), args.output)


def _run_segment(spark: SparkSession, args: Namespace) -> None:
    """Give hourly vehicle speeds in one segment, and each expressway's fastest vehicle."""
    output_paths = (args.speeds_output, args.fastest_output)
    job_args = (args.segment, *output_paths, args.quarantine)
    if _is_streaming(args, *output_paths):
        core_jobs.publish_segment_speeds(*_build_stream(spark, args), *job_args)
    else:
        for result_df in run_segment_job(spark, args.input, *job_args):
            _preview(result_df, *output_paths)


def _run_validate(spark: SparkSession, args: Namespace) -> None:
    """Name every text file that would stop a core job, and fail if there is one."""
    validate_output_paths(spark, args.output)
    validation_df = validate_text_files(spark, args.input)
    if args.output:
        validation_df = store(validation_df, args.output)
    failures_df = validation_df.filter(~validation_df.runnable).orderBy(
        "file_name", "job"
    )
    has_failures = False
    for failure in failures_df.toLocalIterator():
        has_failures = True
        print(
            f"{failure.file_name}:{failure.first_bad_line_id}: stops {failure.job}; "
            f"{failure.n_bad} of {failure.n_lines} lines are unreadable"
        )
    if has_failures:
        raise SystemExit(1)
    print("Every file is readable for every job.")


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job on the input tables."""
    validate_output_paths(spark, args.output)
    job = catalog.jobs()[args.job]
    if args.store and not catalog.requires_output_dir(job):
        raise ValueError(
            f"{args.job} keeps nothing besides its result, so it takes no --store"
        )
    options = {"output_dir": args.store} if args.store else {}
    result_df = job(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    _preview(result_df, args.output)


def _run_streaming_job(spark: SparkSession, args: Namespace) -> None:
    """Run a live job on a feed."""
    job, feed_type, tables = STREAMING_JOBS[args.job]
    if tables and not args.data:
        raise ValueError(f"{args.job} needs --data, for {' and '.join(tables)}")
    if args.quarantine and feed_type is not TextFeed:
        raise ValueError(f"{args.job} reads no text, so it takes no --quarantine")
    lookup_dfs = (load(spark, args.data, name) for name in tables)
    options = {"quarantine_path": args.quarantine} if args.quarantine else {}
    job(*_build_stream(spark, args, feed_type), *lookup_dfs, args.output, **options)


def _mark_delivered(spark: SparkSession, args: Namespace) -> None:
    """Tell a feed's jobs that every report before some time has been delivered."""
    FEEDS[args.format](spark, args.input).mark(args.before)


def _is_streaming(args: Namespace, *output_paths: str | None) -> bool:
    if args.checkpoint is None:
        if args.close or {args.poll, args.lateness, args.files_per_batch} != {None}:
            raise ValueError(
                "--poll, --lateness, --files-per-batch and --close need --checkpoint"
            )
        return False
    if not any(output_paths):
        raise ValueError("a streaming job needs an output")
    return True


def _build_stream(
    spark: SparkSession, args: Namespace, feed_type: type[Feed] = TextFeed
) -> tuple[Feed, StreamRun]:
    feed = feed_type(spark, args.input, args.lateness, args.files_per_batch)
    return feed, StreamRun(args.checkpoint, args.poll, args.close)


def _preview(df: DataFrame, *output_paths: str | None) -> None:
    if not any(output_paths):
        df.show(truncate=80)
