"""Event-time and windowing helpers for batch and streaming DataFrames.

Spark initializes every watermark to the Unix epoch, so a report with a negative ``time_s`` would
be dropped as late data. Streams therefore shift event time forward far enough to make every
32-bit time positive. This shifted "stream time" never appears in results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
    window,
)

from milepost.functions.arithmetic import Operand, floor_to, wide

WINDOW = "window"
STREAM_TIME_COL = "stream_time"
STREAM_SHIFT_S = 2**32
# Offset event times by half a second so they never equal a watermark, which uses whole seconds.
MID_SECOND_MS = 500


def to_timestamp(seconds: Operand) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return timestamp_seconds(wide(seconds))


def to_stream_time(seconds: Operand) -> Column:
    return timestamp_millis((wide(seconds) + STREAM_SHIFT_S) * 1000 + MID_SECOND_MS)


def from_stream_time(timestamp: Column) -> Column:
    return unix_seconds(timestamp) - STREAM_SHIFT_S


def stream_time_window(length_s: int, slide_s: int | None = None) -> Column:
    """Return stream-time windows aligned to multiples of the slide in unshifted ``time_s``."""
    slide_s = slide_s or length_s
    durations = (length_s, slide_s, STREAM_SHIFT_S % slide_s)
    return window(STREAM_TIME_COL, *(f"{seconds} seconds" for seconds in durations))


def tumbling_window(df: DataFrame, length_s: int) -> Column:
    """Return the ``window`` grouping column for ``time_s`` in ``[k * length_s, (k + 1) * length_s)``.

    Grouping a result by ``window`` again keeps each row in its window, including on streams.
    """
    if length_s < 1:
        raise ValueError(f"a window must last at least 1 second, not {length_s}")
    if df.isStreaming:
        return stream_time_window(length_s)
    return floor_to("time_s", length_s).alias(WINDOW)


def window_start(df: DataFrame) -> Column:
    """Return the start of the ``window`` column of ``df``, in seconds."""
    return from_stream_time(col(WINDOW)["start"]) if df.isStreaming else col(WINDOW)
