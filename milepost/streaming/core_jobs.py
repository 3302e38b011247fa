"""The three core jobs, streamed from text files. Each window is appended to CSV once, on closing.

They share their transformations with the batch jobs, and each line is read and parsed once,
regardless of the number of jobs and outputs. They are strict by default and fail on a malformed
line. With a ``quarantine_path`` they are lenient and write malformed and late lines there.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    substring_index,
    when,
)

from milepost.functions.fields import is_parseable
from milepost.plans.core import exit_lane, segment_speeds, speeding
from milepost.plans.core.speeding import SpeedingRule
from milepost.reports import FIELDS, HOUR_S
from milepost.session import run_concurrently
from milepost.sources.lines import LINE_COLUMN, READABLE_COLUMN, parse_lines
from milepost.sources.scratch import checkpoint_to_shared_folder, resolve_output_folder
from milepost.sources.step_tables import StepTable
from milepost.sources.tables import load
from milepost.streaming.feeds import TextFeed
from milepost.streaming.intake import BAD, FILTERED, LATE, OUTCOMES, Intake, Step
from milepost.streaming.replay import replay_line_deliveries, replay_lines
from milepost.streaming.runs import StreamRun

SPEED_SCHEMA = "vid int, xway int, avg_speed int"
QUARANTINE_SCHEMA = (
    f"file_name string, {LINE_COLUMN} string, job string, outcome string"
)
OUTCOME_COUNTS_SCHEMA = "delivery int, job string, " + ", ".join(
    f"n_{name} bigint" for name in OUTCOMES
)


@dataclass(frozen=True)
class JobOutput:
    path: str
    schema: str
    derive: Callable[[DataFrame], DataFrame] = lambda df: df

    def table(self, spark: SparkSession) -> StepTable:
        return StepTable(spark, self.path, self.schema, "csv")


@dataclass(frozen=True)
class LineJob:
    """A job that parses ``fields``, filters on ``wanted`` and aggregates once for all outputs."""

    name: str
    fields: Sequence[str]
    wanted: Column
    window_s: int
    aggregate: Callable[[DataFrame], DataFrame]
    outputs: Mapping[str, JobOutput]
    parameters: Mapping[str, int] = field(default_factory=dict)


def exit_lane_job(output_path: str) -> LineJob:
    """Build the job that counts exit-lane reports per hour and expressway."""
    return LineJob(
        "exit_lane",
        exit_lane.NEEDED_FIELDS,
        exit_lane.is_exit_report(),
        HOUR_S,
        exit_lane.count_exits,
        {
            "counts": JobOutput(
                output_path, "time_s int, xway int, lane int, n_reports bigint"
            )
        },
    )


def speeding_job(rule: SpeedingRule, output_path: str) -> LineJob:
    """Build the job that reports speeding vehicles per window and expressway."""
    return LineJob(
        "speeding",
        speeding.NEEDED_FIELDS,
        rule.applies(),
        rule.window_s,
        partial(speeding.report_speeding, rule=rule),
        {
            "speeders": JobOutput(
                output_path, "time_s int, xway int, n_vehicles bigint, vids string"
            )
        },
        asdict(rule),
    )


def segment_job(
    segment: int, speeds_path: str | None, fastest_path: str | None
) -> LineJob:
    """Build the job that computes each vehicle's hourly average speed in a segment.

    It outputs the averages and the fastest vehicle per expressway. Each output is optional.
    """
    outputs = {
        "speeds": JobOutput(speeds_path, SPEED_SCHEMA, segment_speeds.speeds_output),
        "fastest": JobOutput(fastest_path, SPEED_SCHEMA, segment_speeds.fastest_output),
    }
    return LineJob(
        "segment",
        segment_speeds.NEEDED_FIELDS,
        segment_speeds.in_segment(segment),
        HOUR_S,
        partial(segment_speeds.average_in_segment, segment=segment),
        {name: output for name, output in outputs.items() if output.path},
        {"segment": segment},
    )


def publish_jobs(
    feed: TextFeed,
    run: StreamRun,
    jobs: Sequence[LineJob],
    quarantine_path: str | None = None,
    accounts_path: str | None = None,
) -> list[DataFrame]:
    """Run ``jobs`` on a single read of the feed and return the full contents of each output.

    With an ``accounts_path``, line counts per outcome are saved there; see ``read_outcome_counts``.
    """
    spark = feed.spark
    outputs = {name: output for job in jobs for name, output in job.outputs.items()}
    if not outputs:
        raise ValueError("a streaming job needs at least one output")
    paths = {name: output.path for name, output in outputs.items()}
    run.claim(
        spark,
        {**paths, "quarantine": quarantine_path, "accounts": accounts_path},
        {job.name: {**job.parameters, "outputs": sorted(job.outputs)} for job in jobs},
    )
    lines_df = _classify_lines(feed, jobs, strict=quarantine_path is None)
    if accounts_path is None:
        lines_df = lines_df.filter(~col("outcome").eqNullSafe(FILTERED))
    window_sizes = {job.name: job.window_s for job in jobs}
    intake = Intake(
        feed, run, lines_df, window_sizes, evidence=("file_name", LINE_COLUMN)
    )

    for step in intake.steps():
        ready_jobs = [job for job in jobs if job.name in step.advanced]
        writes = [
            partial(_publish_closed_windows, job, intake, step) for job in ready_jobs
        ]
        if quarantine_path and step.arrived.keys() & {BAD, LATE}:
            quarantine_table = StepTable(spark, quarantine_path, QUARANTINE_SCHEMA)
            rejected_df = intake.arrivals(step).filter(col("outcome").isin(BAD, LATE))
            writes.append(partial(quarantine_table.put, step.number, rejected_df))
        if accounts_path and step.arrived:
            counts_table = StepTable(spark, accounts_path, OUTCOME_COUNTS_SCHEMA)
            writes.append(
                partial(counts_table.put, step.number, _count_outcomes(intake, step))
            )
        run_concurrently(spark, writes)
    return [output.table(spark).read() for output in outputs.values()]


def read_outcome_counts(spark: SparkSession, accounts_path: str) -> DataFrame:
    """Return the number of malformed, filtered, late and accepted lines per delivery and job.

    A delivery is a subfolder of the feed whose name ends in its number, such as ``delivery_7``.
    """
    totals = (F.sum(f"n_{name}").alias(f"n_{name}") for name in OUTCOMES)
    step_counts_df = StepTable(spark, accounts_path, OUTCOME_COUNTS_SCHEMA).read()
    return step_counts_df.groupBy("delivery", "job").agg(*totals)


def publish_exit_counts(
    feed: TextFeed, run: StreamRun, output_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Append hourly exit-lane counts per expressway and return all output so far."""
    return publish_jobs(feed, run, [exit_lane_job(output_path)], quarantine_path)[0]


def publish_speeding_report(
    feed: TextFeed,
    run: StreamRun,
    rule: SpeedingRule,
    output_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Append speeding vehicles per window and expressway and return all output so far."""
    return publish_jobs(feed, run, [speeding_job(rule, output_path)], quarantine_path)[
        0
    ]


def publish_segment_speeds(
    feed: TextFeed,
    run: StreamRun,
    segment: int,
    speeds_path: str | None = None,
    fastest_path: str | None = None,
    quarantine_path: str | None = None,
) -> list[DataFrame]:
    """Compute the segment averages once, then write and return each output that has a path."""
    job = segment_job(segment, speeds_path, fastest_path)
    return publish_jobs(feed, run, [job], quarantine_path)


def stream_exit_lane_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the raw lines through the streaming exit-lane job."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(
        publish_exit_counts,
        output_path=f"{folder}/counts",
        quarantine_path=f"{folder}/quarantine",
    )
    return replay_lines(load(spark, data_dir, "report_lines"), job, folder)


def stream_speeding_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the raw lines through the streaming speeding job."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(
        publish_speeding_report,
        rule=speeding.DEFAULT_RULE,
        output_path=f"{folder}/speeders",
        quarantine_path=f"{folder}/quarantine",
    )
    return replay_lines(load(spark, data_dir, "report_lines"), job, folder)


def stream_segment_speeds_and_fastest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the raw lines through the streaming segment job, with both of its outputs."""
    folder = resolve_output_folder(spark, output_dir)
    job = partial(
        publish_segment_speeds,
        segment=segment_speeds.DEFAULT_SEGMENT,
        speeds_path=f"{folder}/speeds",
        fastest_path=f"{folder}/fastest",
        quarantine_path=f"{folder}/quarantine",
    )
    outputs = replay_lines(load(spark, data_dir, "report_lines"), job, folder)
    return segment_speeds.union_outputs(*outputs)


def stream_jobs_accounting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the raw line deliveries through all three jobs and return line counts per outcome."""
    folder = resolve_output_folder(spark, output_dir)
    jobs = [
        exit_lane_job(f"{folder}/counts"),
        speeding_job(speeding.DEFAULT_RULE, f"{folder}/speeders"),
        segment_job(
            segment_speeds.DEFAULT_SEGMENT, f"{folder}/speeds", f"{folder}/fastest"
        ),
    ]
    paths = {
        "quarantine_path": f"{folder}/quarantine",
        "accounts_path": f"{folder}/accounts",
    }
    job = partial(publish_jobs, jobs=jobs, **paths)
    replay_line_deliveries(
        load(spark, data_dir, "report_lines"), job, folder, lateness_s=0
    )
    return read_outcome_counts(spark, paths["accounts_path"])


def _classify_lines(feed: TextFeed, jobs: Sequence[LineJob], strict: bool) -> DataFrame:
    """Return a row per line and job, with a null ``outcome`` if it parses and passes the filter."""

    def dispatch_by_job(condition: Callable[[LineJob], Column]) -> Column:
        return coalesce(*(when(col("job") == job.name, condition(job)) for job in jobs))

    fields = [name for name in FIELDS if any(name in job.fields for job in jobs)]
    folder_name = substring_index(substring_index("file_name", "/", -2), "/", 1)
    delivery = substring_index(folder_name, "_", -1).try_cast("int").alias("delivery")
    lines_df = feed.rows().withColumn("job", explode(lit([job.name for job in jobs])))
    is_readable = dispatch_by_job(
        lambda job: is_parseable(col(LINE_COLUMN), job.fields)
    )
    outcome = when(~col(READABLE_COLUMN), BAD).when(
        ~dispatch_by_job(lambda job: job.wanted), FILTERED
    )
    return parse_lines(lines_df, fields, strict, is_readable).select(
        "file_name", LINE_COLUMN, delivery, "job", outcome.alias("outcome"), *fields
    )


def _count_outcomes(intake: Intake, step: Step) -> DataFrame:
    counts = (count_if(col("outcome") == name).alias(f"n_{name}") for name in OUTCOMES)
    return intake.arrivals(step).groupBy("delivery", "job").agg(*counts)


def _publish_closed_windows(job: LineJob, intake: Intake, step: Step) -> None:
    aggregated_df = job.aggregate(intake.final_rows(step.span(job.name), job=job.name))
    if len(job.outputs) > 1:
        aggregated_df = checkpoint_to_shared_folder(aggregated_df)
    for output in job.outputs.values():
        output.table(aggregated_df.sparkSession).put(
            step.number, output.derive(aggregated_df)
        )
