"""Block partitioning for bounded window functions over skewed keys.

``Window.partitionBy(key)`` sends all rows of a key to one task. When a function only looks a fixed
distance back or ahead, the ordering axis can be split into blocks instead. Rows just outside a
block are replicated into it as margins, so every block can be processed independently.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, sequence

from milepost.functions.arithmetic import floor_div, wide

BLOCK_COL = "_block"


@dataclass(frozen=True)
class BlockPartitioning:
    """Splits each key's rows into blocks of ``width`` along the integer column ``axis``.

    Rows are ordered by ``axis``, then by the tie-breaker columns ``ties``.
    """

    keys: tuple[str, ...]
    axis: str
    width: int
    ties: tuple[str, ...] = ()

    @property
    def window(self) -> WindowSpec:
        """The ordered per-block window. All functions over it share one shuffle and one sort."""
        return Window.partitionBy(*self.keys, BLOCK_COL).orderBy(self.axis, *self.ties)

    def assign(
        self, df: DataFrame, look_back: int = 0, look_ahead: int = 0
    ) -> DataFrame:
        """Assign each row to its block and replicate it to blocks whose margins include it."""
        if not look_back and not look_ahead:
            return df.withColumn(BLOCK_COL, floor_div(self.axis, self.width))
        first_block = floor_div(wide(self.axis) - look_ahead, self.width)
        last_block = floor_div(wide(self.axis) + look_back, self.width)
        return df.withColumn(BLOCK_COL, explode(sequence(first_block, last_block)))

    def without_margins(self, df: DataFrame) -> DataFrame:
        return df.filter(col(BLOCK_COL) == floor_div(self.axis, self.width))
