"""Helpers that control when Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated exactly once per input row.

    Predicate pushdown inlines a projected expression into every filter that references it. This
    repeats expensive work, grows exponentially across chained projections, and can let another
    filter bypass a check. A generator acts as a barrier: filters on its output are not pushed down.
    """
    return explode(array(expr))
