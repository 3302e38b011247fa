"""Feeds: file-based streaming sources of reports, with explicit watermarks.

With clock skew or delayed reports, any fixed lateness threshold can lose data, so by default
reports never advance the watermark. Instead, the producer calls ``mark`` once everything before a
given time has been delivered. A job reads the watermark first, ingests all available files, and
only then applies it, so the watermark cannot get ahead of its data. Jobs never write to a feed.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from milepost.sources.journal import Journal
from milepost.sources.lines import FILE_LISTING_OPTIONS, line_columns
from milepost.sources.tables import SCHEMAS

# Greater than any difference between two 32-bit timestamps, and later than the end of any window.
END_OF_TIME_S = 2**33


@dataclass(frozen=True)
class Feed(ABC):
    """A streaming source folder. Files, or whole subfolders, must be added to it atomically.

    With ``lateness_s``, reports that pass a job's filter also advance its watermark, with that
    delay. ``files_per_batch`` limits the number of files per micro-batch.
    """

    file_format: ClassVar[str]

    spark: SparkSession
    folder: str
    lateness_s: int | None = None
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.lateness_s is not None and self.lateness_s < 0:
            raise ValueError(f"lateness_s must not be negative, not {self.lateness_s}")
        if self.files_per_batch is not None and self.files_per_batch < 1:
            raise ValueError(
                f"files_per_batch must be at least 1, not {self.files_per_batch}"
            )

    def mark(self, complete_before_s: int) -> None:
        """Advance the watermark, declaring that no earlier report will be added. Idempotent."""
        if complete_before_s > self.complete_before_s():
            self._marks().append(min(complete_before_s, END_OF_TIME_S))

    def close(self) -> None:
        """Signal end of input to all jobs. To end a single job, set ``close`` on its run."""
        self.mark(END_OF_TIME_S)

    def complete_before_s(self) -> int:
        return self._marks().last(default=-END_OF_TIME_S)

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return a streaming DataFrame of all rows in the feed."""

    def _marks(self) -> Journal:
        # Spark's readers skip names that begin with an underscore.
        return Journal(self.spark, f"{self.folder}/_marks")

    def _reader(self) -> DataStreamReader:
        # By default Spark ignores files that are a week older than the newest it has seen.
        options = {**FILE_LISTING_OPTIONS, "maxFileAge": f"{END_OF_TIME_S}s"}
        if self.files_per_batch is not None:
            options["maxFilesPerTrigger"] = str(self.files_per_batch)
        return self.spark.readStream.format(self.file_format).options(**options)


class TextFeed(Feed):
    """A feed of report text files, with the columns ``file_name`` and ``raw_line``."""

    file_format = "text"

    def rows(self) -> DataFrame:
        return self._reader().load(self.folder).select(*line_columns())


class ReportFeed(Feed):
    """A feed of Parquet files with the ``position_reports`` schema."""

    file_format = "parquet"

    def rows(self) -> DataFrame:
        return self._reader().schema(SCHEMAS["position_reports"]).load(self.folder)
