"""Compute a driving profile per vehicle and hour with a custom window function."""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from milepost.operators.window_apply import (
    KeyedWindow,
    WindowFunction,
    apply_per_window,
)
from milepost.reports import HOUR_S, REPORT_INTERVAL_S, all_not_null
from milepost.sources.tables import load_reports


class DrivingProfile(WindowFunction):
    """Compute the lower median speed, the time-weighted mean speed and the largest speed drop.

    Each report is weighted by the seconds until the next one, capped at the reporting interval. A
    partial summary therefore defers weighting its last report until ``combine`` or ``finish``.
    """

    columns = ("time_s", "spd")
    result_schema = (
        "n_reports bigint, median_speed int, weighted_speed double, max_drop bigint"
    )

    def summarise(self, window: KeyedWindow, batch: pa.RecordBatch) -> dict:
        times, speeds = (column.to_numpy().astype(np.int64) for column in batch.columns)
        weights = np.minimum(times[1:] - times[:-1], REPORT_INTERVAL_S)
        return {
            "speeds": Counter(speeds.tolist()),
            "first": (int(times[0]), int(speeds[0])),
            "last": (int(times[-1]), int(speeds[-1])),
            "weight": int(weights.sum()),
            "weighted": int(weights @ speeds[:-1]),
            "max_drop": int((speeds[:-1] - speeds[1:]).max(initial=0)),
        }

    def combine(self, earlier: dict, later: dict) -> dict:
        (time, speed), (next_time, next_speed) = earlier["last"], later["first"]
        weight = min(next_time - time, REPORT_INTERVAL_S)
        return {
            "speeds": earlier["speeds"] + later["speeds"],
            "first": earlier["first"],
            "last": later["last"],
            "weight": earlier["weight"] + weight + later["weight"],
            "weighted": earlier["weighted"] + weight * speed + later["weighted"],
            "max_drop": max(earlier["max_drop"], speed - next_speed, later["max_drop"]),
        }

    def finish(self, window: KeyedWindow, summary: dict) -> Iterator[tuple]:
        speeds, counts = zip(*sorted(summary["speeds"].items()))
        n_reports = sum(counts)
        median = next(
            s
            for s, cum_count in zip(speeds, accumulate(counts))
            if 2 * cum_count >= n_reports
        )
        _, last_speed = summary["last"]
        weighted_sum = summary["weighted"] + REPORT_INTERVAL_S * last_speed
        total_weight = summary["weight"] + REPORT_INTERVAL_S
        yield n_reports, median, weighted_sum / total_weight, summary["max_drop"]


def compute_driving_profiles(reports: DataFrame) -> DataFrame:
    valid_reports = reports.filter(all_not_null("time_s", "vid", "spd"))
    profiles = apply_per_window(valid_reports, ["vid"], HOUR_S, DrivingProfile())
    return profiles.withColumnRenamed("window_start", "hour_start")


def driving_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's hourly median speed, time-weighted speed and largest speed drop."""
    return compute_driving_profiles(load_reports(spark, data_dir))
