"""Run streaming queries into file sinks with exactly-once semantics across restarts."""

import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from milepost.session import session_settings, small_task_settings
from milepost.sources import files
from milepost.sources.journal import Journal
from milepost.streaming.feeds import END_OF_TIME_S, Feed

STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Keep state off-heap in RocksDB, and upload only the changelog with each micro-batch.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Renames are atomic on a locally mounted file system, and Hadoop already writes checksums there.
LOCAL_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
KEEP_ALL_PROGRESS = {"spark.sql.streaming.numRecentProgressUpdates": 2**31 - 1}
FAILURE_POLL_INTERVAL_S = 5

# A query copies the session config when it starts, so query startup must be serialised.
_start_lock = Lock()


@dataclass(frozen=True)
class Sink:
    """A stream and the Parquet table it is appended to. ``name`` identifies its checkpoint."""

    name: str
    rows: DataFrame
    path: str
    partition_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read the committed rows, ignoring files left by an interrupted micro-batch."""
        reader = self.rows.sparkSession.read.schema(
            self.rows.schema.toNullable().toDDL()
        )
        return reader.parquet(self.path).select(*self.rows.columns)


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job. All executors must share ``checkpoint_dir``.

    By default a job processes all available data and returns, to be called again later. With
    ``poll_s`` it polls at that interval until the feed is closed. ``close`` signals end of input
    for this job only, which closes all its windows. ``settings`` apply only to its streaming queries.
    """

    checkpoint_dir: str
    poll_s: int | None = None
    close: bool = False
    settings: Mapping[str, object] = field(default_factory=dict)

    def with_settings(self, settings: Mapping[str, object]) -> "StreamRun":
        return replace(self, settings={**self.settings, **settings})

    def claim(
        self,
        spark: SparkSession,
        outputs: Mapping[str, str | None],
        parameters: Mapping[str, object] | None = None,
    ) -> None:
        """Validate and register the job's outputs and parameters, raising before any write.

        Checkpointed state is valid only for the parameters that produced it, so a job cannot resume
        with different ones. It also cannot change an output path or take over an existing output.
        """
        journal = Journal(spark, f"{self.checkpoint_dir}/claims")
        initial = {"outputs": {}, "parameters": dict(parameters or {})}
        registered = journal.last(default=initial)
        if registered["parameters"] != initial["parameters"]:
            raise ValueError(
                f"{self.checkpoint_dir} belongs to a run with {registered['parameters']}"
            )
        requested = {
            name: path.rstrip("/") for name, path in outputs.items() if path is not None
        }
        if any(
            requested.get(name, path) != path
            for name, path in registered["outputs"].items()
        ):
            raise ValueError(
                f"{self.checkpoint_dir} belongs to a run with {registered['outputs']}"
            )
        if new_outputs := {
            name: path
            for name, path in requested.items()
            if name not in registered["outputs"]
        }:
            files.validate_output_paths(spark, *new_outputs.values())
            journal.append(
                registered | {"outputs": registered["outputs"] | new_outputs}
            )
        for path in requested.values():
            files.make_folder(spark, path)

    def cycles(self, feed: Feed) -> Iterator[int]:
        """Yield, at the start of each poll, the event time before which the feed is complete."""
        while True:
            complete_before_s = (
                END_OF_TIME_S if self.close else feed.complete_before_s()
            )
            yield complete_before_s
            if self.poll_s is None or complete_before_s == END_OF_TIME_S:
                return
            time.sleep(self.poll_s)

    def follow(self, feed: Feed, *sinks: Sink) -> None:
        """Run a job that only writes to these sinks and needs no watermark."""
        self.claim(feed.spark, {sink.name: sink.path for sink in sinks})
        for _ in self.cycles(feed):
            self.catch_up(*sinks)

    def catch_up(self, *sinks: Sink) -> list[StreamingQueryProgress]:
        """Run one query per sink concurrently on all available data. If one fails, stop the rest."""
        spark = sinks[0].rows.sparkSession
        queries: list[StreamingQuery] = []
        try:
            with _start_lock, session_settings(spark, self._stream_settings(spark)):
                for sink in sinks:
                    queries.append(self._start(sink))
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(FAILURE_POLL_INTERVAL_S)
                ]
        finally:
            for query in queries:
                query.stop()
        return [progress for query in queries for progress in query.recentProgress]

    def _stream_settings(self, spark: SparkSession) -> dict[str, object]:
        fs_defaults = (
            LOCAL_FS_DEFAULTS if files.is_local_path(spark, self.checkpoint_dir) else {}
        )
        defaults = (STATE_DEFAULTS | fs_defaults).items()
        unset_defaults = {
            key: value for key, value in defaults if spark.conf.get(key, None) is None
        }
        return {
            **unset_defaults,
            **small_task_settings(spark),
            **KEEP_ALL_PROGRESS,
            **self.settings,
        }

    def _start(self, sink: Sink) -> StreamingQuery:
        return (
            sink.rows.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{self.checkpoint_dir}/{sink.name}")
            .partitionBy(*sink.partition_by)
            .trigger(availableNow=True)
            .start(sink.path)
        )
