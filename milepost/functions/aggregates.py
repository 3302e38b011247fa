"""Deterministic aggregates that do not depend on row order or partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    count,
    lit,
    min_by,
    sort_array,
)

from milepost.functions.arithmetic import Operand, truncated_div, wide

# Output format for a list of vehicle ids: "[ 1 - 9 - 10 ]".
LIST_OPEN = "[ "
LIST_SEPARATOR = " - "
LIST_CLOSE = " ]"


def truncated_mean(value: Column | str) -> Column:
    """Return the mean of 32-bit integers, truncated toward zero, or null if there are none."""
    return truncated_div(F.sum(value), count(value)).cast("int")


def composite_sort_key(primary: Operand, secondary: Operand) -> Column:
    """Encode a 32-bit ``primary`` and a 64-bit ``secondary`` key as one decimal sort key.

    A struct would give the same ordering but force a sort-based aggregate. A decimal is
    fixed-width, so Spark can use a hash aggregate.
    """
    return wide(primary).cast("decimal(10,0)") * lit(Decimal(2**64)) + wide(secondary)


def earliest_value(value_col: str, time_col: str = "time_s") -> Column:
    """Return the integer ``value_col`` at the earliest time, breaking ties by lowest value."""
    return min_by(value_col, composite_sort_key(time_col, value_col))


def argmax_id(id_col: str, score_col: str) -> Column:
    """Return the id with the highest 32-bit score, breaking ties by lowest id."""
    return min_by(id_col, composite_sort_key(-wide(score_col), id_col))


def first_by_arrival(field: str) -> Column:
    """Return ``field`` from the report with the lowest ``report_id``, even if the value is null."""
    return min_by(field, "report_id")


def collect_sorted_ids(id_col: str) -> Column:
    return sort_array(collect_list(id_col))


def format_id_list(ids: Column) -> Column:
    joined = array_join(ids.cast("array<string>"), LIST_SEPARATOR)
    return concat(lit(LIST_OPEN), joined, lit(LIST_CLOSE))
