"""Position report fields, units and shared filter predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Report fields, in the column order of the text format.
FIELDS = ("time_s", "vid", "spd", "xway", "lane", "dir", "seg", "pos")
REQUIRED_FIELDS = FIELDS[:7]

# Keys that identify a one-mile carriageway segment and an exact location, respectively.
SEGMENT_KEYS = ("xway", "dir", "seg")
LOCATION_KEYS = ("xway", "dir", "lane", "pos")

# Lane and direction codes.
ENTRY_LANE = 0
TRAVEL_LANES = (1, 2, 3)
EXIT_LANE = 4
EASTBOUND = 0
WESTBOUND = 1

REPORT_INTERVAL_S = 30
MAX_PLAUSIBLE_SPEED_MPH = 100
FEET_PER_MILE = 5280
MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400


def all_not_null(*fields: str) -> Column:
    """True where none of ``fields`` is null."""
    return reduce(and_, (col(field).isNotNull() for field in fields))


def is_complete() -> Column:
    return all_not_null(*FIELDS)


def is_plausible() -> Column:
    """True for complete reports with a speed between 0 and ``MAX_PLAUSIBLE_SPEED_MPH``."""
    return is_complete() & col("spd").between(0, MAX_PLAUSIBLE_SPEED_MPH)


def is_through_traffic() -> Column:
    """True for plausible reports in a travel lane, where speed reflects road conditions."""
    return is_plausible() & col("lane").between(TRAVEL_LANES[0], TRAVEL_LANES[-1])


def on_exit_lane() -> Column:
    return col("lane") == EXIT_LANE


def on_ramp() -> Column:
    return col("lane").isin(ENTRY_LANE, EXIT_LANE)


def is_eastbound() -> Column:
    return col("dir") == EASTBOUND


def direction_sign() -> Column:
    """Return 1 or -1 as ``pos`` and ``seg`` rise or fall downstream; null for unknown ``dir``."""
    return when(is_eastbound(), 1).when(col("dir") == WESTBOUND, -1).cast("long")
