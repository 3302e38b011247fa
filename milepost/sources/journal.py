"""An append-only log of small, numbered JSON files, each written atomically."""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from milepost.sources import files


@dataclass(frozen=True)
class Journal:
    """A log numbered from 1 without gaps, so binary search finds the end without listing files."""

    spark: SparkSession
    folder: str

    def length(self) -> int:
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=self._lacks)
            - 1
        )

    def last(self, default: Any = None) -> Any:
        if not (seq_num := self.length()):
            return default
        return json.loads(
            files.read_text(self.spark, f"{self.folder}/{_entry_file_name(seq_num)}")
        )

    def append(self, entry: Any, seq_num: int | None = None) -> None:
        """Append an entry. Fails if a concurrent writer has already used ``seq_num``."""
        file_name = _entry_file_name(seq_num or self.length() + 1)
        files.publish(
            self.spark,
            self.folder,
            file_name,
            json.dumps(entry, sort_keys=True).encode(),
        )

    def _lacks(self, seq_num: int) -> bool:
        return not files.exists(
            self.spark, f"{self.folder}/{_entry_file_name(seq_num)}"
        )


def _entry_file_name(seq_num: int) -> str:
    return f"{seq_num:010d}.json"
