"""Streaming congestion tolling: quote on segment entry, charge on exit, and maintain balances.

Reports are processed only after the watermark has passed them, so the minutes that a price depends
on are complete when it is quoted. An open visit keeps its original quote across steps and is
charged that amount regardless of its duration.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from milepost.functions.arithmetic import difference, floor_div
from milepost.operators.blocks import BLOCK_COL
from milepost.operators.joins import broadcast_if_small
from milepost.operators.runs import collapse_runs
from milepost.plans.journeys.pricing import Tariff, price_visits
from milepost.plans.tracks import MAX_GAP_S, TRACK_BLOCKS, build_track_points
from milepost.reports import FIELDS, MINUTE_S, SEGMENT_KEYS, is_complete
from milepost.sources.scratch import checkpoint_to_shared_folder, resolve_output_folder
from milepost.sources.step_tables import KeyedTable, StepTable
from milepost.sources.tables import load, load_reports
from milepost.streaming.feeds import ReportFeed
from milepost.streaming.intake import Intake, ClosedSpan
from milepost.streaming.replay import replay_reports
from milepost.streaming.runs import StreamRun

QUOTE_COLUMNS = (
    "segment_id bigint, surcharge_cents bigint, waived boolean, toll_cents bigint"
)
LEDGER_SCHEMA = f"vid bigint, entered_s int, kind string, time_s int, {QUOTE_COLUMNS}"
VISIT_SCHEMA = f"vid bigint, xway bigint, dir int, seg int, entered_s int, time_s int, {QUOTE_COLUMNS}"
ACCOUNT_SCHEMA = "vid bigint, n_charges bigint, balance_cents bigint"


class TollLedger:
    """The ledger of quotes and charges, open visits and account balances stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ledger = StepTable(spark, f"{path}/ledger", LEDGER_SCHEMA)
        self.open_visits = StepTable(spark, f"{path}/open_visits", VISIT_SCHEMA)
        self.accounts = KeyedTable(
            spark, f"{path}/accounts", ACCOUNT_SCHEMA, _aggregate_accounts
        )

    def post(
        self, span: ClosedSpan, reports: DataFrame, segments: DataFrame, tariff: Tariff
    ) -> None:
        """Quote the visits that begin in ``span``, and charge those that are known to have ended.

        ``reports`` must also cover the tariff's look-back period before the span.
        """
        points = checkpoint_to_shared_folder(build_track_points(reports))
        prior_open_visits = self.open_visits.read([span.number - 1])
        visits = checkpoint_to_shared_folder(
            _build_visits(
                points.filter(col("time_s") >= span.since_s), prior_open_visits, span
            )
        )
        is_new = col("entered_s") >= span.since_s
        stored_quotes = prior_open_visits.drop(*SEGMENT_KEYS, "time_s")
        continued_visits = visits.filter(~is_new).join(
            stored_quotes, ["vid", "entered_s"]
        )
        new_visits = price_visits(visits.filter(is_new), points, segments, tariff)
        quoted_visits = new_visits.unionByName(continued_visits)

        is_chargeable = ~col("is_open") & (col("toll_cents") > 0)
        entry_kinds = array_compact(
            array(when(is_new, "quote"), when(is_chargeable, "charge"))
        )
        time_s = when(col("kind") == "quote", col("entered_s")).otherwise(col("time_s"))
        entries = quoted_visits.withColumn("kind", explode(entry_kinds)).withColumn(
            "time_s", time_s
        )
        self.ledger.put(span.number, entries)
        self.open_visits.put(span.number, quoted_visits.filter("is_open"))

        charges = self.ledger.read([span.number]).filter(col("kind") == "charge")
        account_deltas = lit(1).alias("n_charges"), col("toll_cents").alias(
            "balance_cents"
        )
        self.accounts.upsert(span.number, charges.select("vid", *account_deltas))

    def statements(self) -> DataFrame:
        """Return every quote and charge, joined with its vehicle's current ``balance_cents``."""
        balances = broadcast_if_small(
            self.accounts.read().select("vid", "balance_cents")
        )
        return (
            self.ledger.read()
            .join(balances, "vid", "left")
            .fillna({"balance_cents": 0})
        )


def collect_tolls(
    feed: ReportFeed,
    run: StreamRun,
    segments: DataFrame,
    path: str,
    tariff: Tariff = Tariff(),
) -> TollLedger:
    """Incrementally update the toll ledger under ``path`` from the feed.

    A visit ends when its vehicle reports from another segment or stops reporting.
    """
    run.claim(feed.spark, {"books": path}, asdict(tariff))
    ledger = TollLedger(feed.spark, path)
    reports = feed.rows().filter(is_complete()).select("report_id", *FIELDS)
    intake = Intake(feed, run, reports, window_s=1)
    for span in intake.spans():
        ledger.post(
            span,
            intake.final_rows(span, tariff.look_back_s + MINUTE_S),
            segments,
            tariff,
        )
    return ledger


def stream_congestion_tolling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the reports through the tolling job and return quotes, charges and balances."""
    folder = resolve_output_folder(spark, output_dir)
    segments = load(spark, data_dir, "road_segments")
    job = partial(collect_tolls, segments=segments, path=f"{folder}/tolls")
    return replay_reports(load_reports(spark, data_dir), job, folder).statements()


def _build_visits(
    points: DataFrame, prior_open_visits: DataFrame, span: ClosedSpan
) -> DataFrame:
    """Sessionise track points into segment visits from ``entered_s`` to ``time_s``.

    ``is_open`` flags visits that may continue after ``span``.
    """
    interval_columns = ["vid", *SEGMENT_KEYS, "entered_s", "time_s", BLOCK_COL]
    intervals = points.withColumn("entered_s", col("time_s")).select(*interval_columns)
    intervals = intervals.union(
        TRACK_BLOCKS.assign(prior_open_visits).select(*interval_columns)
    )
    runs = collapse_runs(
        intervals, TRACK_BLOCKS, same=SEGMENT_KEYS, max_gap=MAX_GAP_S, since="entered_s"
    )
    age_bucket = floor_div(difference(span.until_s - 1, "run_end"), MAX_GAP_S)
    is_last = col("run_end") == F.max("run_end").over(
        Window.partitionBy("vid", age_bucket)
    )
    return runs.select(
        "vid",
        *SEGMENT_KEYS,
        col("run_start").alias("entered_s"),
        col("run_end").alias("time_s"),
        ((age_bucket == 0) & is_last).alias("is_open"),
    )


def _aggregate_accounts(parts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("n_charges", "balance_cents"))
    return parts.groupBy("vid").agg(*totals)
