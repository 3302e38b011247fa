"""Exact integer arithmetic. Operands are widened to 64 bits so 32-bit input cannot overflow."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, pmod, xxhash64

Operand = Column | str | int


def wide(value: Operand) -> Column:
    """Cast a column, column name or literal to a 64-bit integer."""
    return (col(value) if isinstance(value, str) else lit(value)).cast("long")


def difference(left: Operand, right: Operand) -> Column:
    return wide(left) - wide(right)


def truncated_div(dividend: Operand, divisor: Operand) -> Column:
    """Divide and truncate toward zero: -7 divided by 2 is -3."""
    return call_function("div", wide(dividend), wide(divisor))


def floor_to(value: Operand, step: Operand) -> Column:
    """Round ``value`` toward negative infinity to a multiple of a positive ``step``."""
    widened = wide(value)
    return widened - pmod(widened, wide(step))


def floor_div(dividend: Operand, divisor: Operand) -> Column:
    """Divide by a positive divisor and round down: -7 divided by 2 is -4."""
    return truncated_div(floor_to(dividend, divisor), divisor)


def hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a value from 0 to 1. Unlike ``rand``, it is stable on task retries."""
    return xxhash64(*columns) / 2.0**64 + 0.5
