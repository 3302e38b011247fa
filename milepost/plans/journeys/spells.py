"""Detect sustained speeding episodes with a custom window function that emits zero or more rows."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from milepost.operators.window_apply import (
    KeyedWindow,
    WindowFunction,
    apply_per_window,
)
from milepost.plans.core.speeding import DEFAULT_RULE
from milepost.reports import all_not_null
from milepost.sources.tables import load_reports


@dataclass(frozen=True)
class SpeedingEpisodes(WindowFunction):
    """Emit each run of at least ``min_reports`` speeding reports, with the report that ends it.

    A partial summary is a list of speeding and non-speeding runs. It retains qualifying episodes,
    the first and last runs (which ``combine`` may extend), and the run after each retained speeding
    run.
    """

    speed_limit: int = DEFAULT_RULE.speed_limit
    min_reports: int = 3

    columns = ("time_s", "report_id", "spd")
    result_schema = (
        "window_end bigint, spell_no bigint, start_s int, end_s int, n_reports bigint, "
        "max_speed int, next_report_id bigint, next_speed int"
    )

    def summarise(self, window: KeyedWindow, batch: pa.RecordBatch) -> list[dict]:
        runs = []
        for is_speeding, reports in groupby(
            zip(*batch.to_pydict().values()), self._is_fast
        ):
            times, ids, speeds = zip(*reports)
            run = {
                "fast": is_speeding,
                "first": (ids[0], speeds[0]),
                "top": max(speeds) if is_speeding else 0,
            }
            runs.append(
                run | {"start_s": times[0], "end_s": times[-1], "n": len(times)}
            )
        return self._worth_keeping(runs)

    def combine(self, earlier: list[dict], later: list[dict]) -> list[dict]:
        last_run, first_run = earlier[-1], later[0]
        if last_run["fast"] != first_run["fast"]:
            return earlier + later
        merged_stats = {
            "n": last_run["n"] + first_run["n"],
            "top": max(last_run["top"], first_run["top"]),
        }
        return [
            *earlier[:-1],
            last_run | merged_stats | {"end_s": first_run["end_s"]},
            *later[1:],
        ]

    def finish(self, window: KeyedWindow, summary: list[dict]) -> Iterator[tuple]:
        next_reports = [*(run["first"] for run in summary[1:]), (None, None)]
        episodes = (
            pair for pair in zip(summary, next_reports) if self._is_spell(pair[0])
        )
        for episode_no, (run, next_report) in enumerate(episodes, 1):
            run_stats = run["start_s"], run["end_s"], run["n"]
            yield window.end_s, episode_no, *run_stats, run["top"], *next_report

    def _is_fast(self, report: tuple) -> bool:
        *_, speed = report
        return speed is not None and speed > self.speed_limit

    def _is_spell(self, run: dict) -> bool:
        return run["fast"] and run["n"] >= self.min_reports

    def _worth_keeping(self, runs: list[dict]) -> list[dict]:
        retained_runs = runs[:1]
        for run in runs[1:]:
            if retained_runs[-1]["fast"] or self._is_spell(run) or run is runs[-1]:
                retained_runs.append(run)
        return retained_runs


def find_speeding_episodes(
    reports: DataFrame,
    window_function: SpeedingEpisodes = SpeedingEpisodes(),
    window_s: int = DEFAULT_RULE.window_s,
) -> DataFrame:
    """Return speeding episodes per vehicle, expressway and window.

    A null speed ends an episode; a time gap between reports does not.
    """
    keys = ["vid", "xway"]
    episodes = apply_per_window(
        reports.filter(all_not_null("time_s", *keys)), keys, window_s, window_function
    )
    return episodes.select(*keys, *episodes.drop(*keys).columns)


def speeding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's sustained speeding episodes, per expressway and half hour."""
    return find_speeding_episodes(load_reports(spark, data_dir))
