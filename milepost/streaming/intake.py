"""Stage a feed in an event-time partitioned table for incremental processing by batch operators.

A stateful streaming query processes all rows of a key in one task and writes to a single sink. Jobs
that need a vehicle's reports in order, or have several outputs, instead use one stream to read each
file once and stage its rows by hour. Each run of that stream is followed by a batch step, which can
read both the newly ingested rows and the rows that the watermark has passed. Steps are recorded in
a write-ahead log, so an interrupted step is retried on exactly the same rows.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from milepost.functions.arithmetic import floor_to, wide
from milepost.reports import HOUR_S
from milepost.sources import files
from milepost.sources.journal import Journal
from milepost.streaming.feeds import END_OF_TIME_S, Feed
from milepost.streaming.runs import Sink, StreamRun

logger = logging.getLogger(__name__)

BAD, FILTERED, LATE, COUNTED = OUTCOMES = ("bad", "filtered", "late", "counted")
DEFAULT_JOB = "all"
LABEL_COLUMNS = ("step", "job", "outcome", "hour")
TALLY_NAME = "tally"


@dataclass(frozen=True)
class ClosedSpan:
    """The ``number``-th event-time interval closed by the watermark: ``[since_s, until_s)``."""

    number: int = 0
    since_s: int = -END_OF_TIME_S
    until_s: int = -END_OF_TIME_S


@dataclass(frozen=True)
class Step:
    """A step's row counts by outcome, latest span per job, and jobs whose watermark advanced."""

    number: int = 0
    arrived: dict[str, int] = field(default_factory=dict)
    spans: dict[str, dict[str, int]] = field(default_factory=dict)
    advanced: list[str] = field(default_factory=list)

    def span(self, job: str) -> ClosedSpan:
        return ClosedSpan(**self.spans.get(job, {}))


class Intake:
    """Stages the streaming DataFrame ``rows``, which is read from ``feed`` and has a ``time_s``.

    The watermark advances in multiples of ``window_s``, and rows behind it are labelled late.
    Without a window there is no watermark, so no row is late. Jobs that share an intake each have
    their own window and are identified by a ``job`` column. An optional ``outcome`` column can
    pre-label rows as bad or filtered. The ``evidence`` columns are retained only for bad and late
    rows. Rows are staged in the checkpoint directory, or in ``folder`` if they are the job's output.
    """

    def __init__(
        self,
        feed: Feed,
        run: StreamRun,
        rows: DataFrame,
        window_s: int | Mapping[str, int] | None = None,
        evidence: Sequence[str] = (),
        folder: str | None = None,
    ):
        self._feed = feed
        self._run = run
        self._evidence = evidence
        self._windows = (
            {DEFAULT_JOB: window_s} if isinstance(window_s, int) else window_s or {}
        )
        defaults = {"job": lit(DEFAULT_JOB), "outcome": lit(None).cast("string")}
        missing_columns = {
            name: value for name, value in defaults.items() if name not in rows.columns
        }
        self._rows = rows.withColumns(missing_columns)
        self._folder = _resolve_sink_folder(feed.spark, run, folder)
        self._filed: DataFrame | None = None

    def steps(self) -> Iterator[Step]:
        """Consume the feed and yield steps. A step is committed when the next one is requested."""
        write_ahead_log = self._journal("begun")
        commit_log = self._journal("done")
        step = Step(**write_ahead_log.last(default={}))
        if commit_log.length() < step.number:
            self._filed = self._sink(step).read()
            yield step
            commit_log.append({}, step.number)
        for complete_before_s in self._run.cycles(self._feed):
            batch_metrics = self._catch_up(step)
            next_step = self._step_after(step, batch_metrics, complete_before_s)
            if next_step.arrived or next_step.advanced:
                step = next_step
                write_ahead_log.append(asdict(step), step.number)
                yield step
                commit_log.append({}, step.number)

    def n_steps_done(self) -> int:
        return self._journal("done").length()

    def spans(self) -> Iterator[ClosedSpan]:
        """Consume the feed and yield the newly closed span each time the watermark advances."""
        return (step.span(DEFAULT_JOB) for step in self.steps() if step.advanced)

    def filed(self) -> DataFrame:
        """Return all rows staged so far, including their partition columns."""
        return self._filed

    def arrivals(self, step: Step) -> DataFrame:
        return self._filed.filter(col("step") == step.number)

    def final_rows(
        self, span: ClosedSpan, look_back_s: int = 0, job: str = DEFAULT_JOB
    ) -> DataFrame:
        """Return the valid, on-time rows in ``span`` and the ``look_back_s`` seconds before it."""
        since_s = span.since_s - look_back_s
        return self._filed.filter(
            (col("job") == job)
            & (col("outcome") == COUNTED)
            & col("hour").between(since_s - HOUR_S + 1, span.until_s - 1)
            & col("time_s").between(since_s, span.until_s - 1)
        ).drop(*LABEL_COLUMNS, *self._evidence)

    def _journal(self, name: str) -> Journal:
        return Journal(self._feed.spark, f"{self._run.checkpoint_dir}/steps/{name}")

    def _sink(self, previous_step: Step) -> Sink:
        late_labels = (
            when(
                (col("job") == job)
                & (wide("time_s") < previous_step.span(job).until_s),
                LATE,
            )
            for job in self._windows
        )
        outcome = col("outcome")
        labelled = self._rows.withColumn(
            "outcome", coalesce(outcome, *late_labels, lit(COUNTED))
        )
        labelled = labelled.withColumns(
            {
                "step": wide(previous_step.number + 1),
                "hour": when(outcome == COUNTED, floor_to("time_s", HOUR_S)),
                **{
                    name: when(outcome.isin(BAD, LATE), col(name))
                    for name in self._evidence
                },
            }
        )
        observed = labelled.observe(TALLY_NAME, *self._tally())
        return Sink("intake", observed, self._folder, partition_by=LABEL_COLUMNS)

    def _tally(self) -> list[Column]:
        """Build aggregates for the row count per outcome and the max counted event time per job."""
        outcome = col("outcome")
        counted_time_s = when(outcome == COUNTED, col("time_s"))
        counts = [count_if(outcome == name).alias(name) for name in OUTCOMES]
        return counts + [
            F.max(when(col("job") == job, counted_time_s)).alias(f"newest_{job}")
            for job in self._windows
        ]

    def _catch_up(self, previous_step: Step) -> list[Row]:
        """Stage the rows that arrived after ``previous_step`` and return metrics covering them all.

        Metrics are normally observed as each micro-batch is written. They are recomputed from the
        staged rows only if the query progress is incomplete, for example when an earlier run wrote
        some rows and stopped before recording their step.
        """
        step = Step(previous_step.number + 1)
        sink = self._sink(previous_step)
        partially_written = files.exists(
            self._feed.spark, f"{self._folder}/step={step.number}"
        )
        batches = self._run.catch_up(sink)
        self._filed = sink.read()
        if partially_written or not batches:
            return self.arrivals(step).agg(*self._tally()).collect()
        return [
            batch.observedMetrics[TALLY_NAME]
            for batch in batches
            if TALLY_NAME in batch.observedMetrics
        ]

    def _step_after(
        self, previous_step: Step, batch_metrics: Sequence[Row], complete_before_s: int
    ) -> Step:
        step = Step(previous_step.number + 1, spans=dict(previous_step.spans))
        for outcome in OUTCOMES:
            if count := sum(metrics[outcome] for metrics in batch_metrics):
                step.arrived[outcome] = count
        watermarks = dict.fromkeys(self._windows, complete_before_s)
        for metrics, job in product(batch_metrics, self._windows):
            max_time_s = metrics[f"newest_{job}"]
            if max_time_s is not None and self._feed.lateness_s is not None:
                watermarks[job] = max(
                    watermarks[job], max_time_s - self._feed.lateness_s
                )
        for job, window_s in self._windows.items():
            previous_span = previous_step.span(job)
            until_s = watermarks[job] // window_s * window_s
            if until_s > previous_span.until_s:
                step.spans[job] = asdict(
                    ClosedSpan(previous_span.number + 1, previous_span.until_s, until_s)
                )
                step.advanced.append(job)
        if LATE in step.arrived:
            logger.warning(
                "%d late reports kept in %s", step.arrived[LATE], self._folder
            )
        return step


def read_late_rows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the rows that arrived behind the watermark and were excluded from the job's results."""
    staged_rows = spark.read.parquet(_resolve_sink_folder(spark, run))
    return staged_rows.filter(col("outcome") == LATE).drop("outcome", "hour")


def _resolve_sink_folder(
    spark: SparkSession, run: StreamRun, folder: str | None = None
) -> str:
    """Return the sink folder recorded in the checkpoint, recording it on first use.

    Spark's file sink stores absolute paths, so a copied checkpoint keeps its original folder.
    """
    journal = Journal(spark, f"{run.checkpoint_dir}/filed_at")
    if not journal.length():
        journal.append(folder or f"{run.checkpoint_dir}/filed")
    return journal.last()
