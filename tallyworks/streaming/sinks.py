"""Checkpoint and output locations for streaming queries, and helpers for starting them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyworks import settings
from tallyworks.sources.logs import BatchLog
from tallyworks.streaming.tables import CurrentTable

BatchHandler = Callable[[DataFrame, int], None]

# Streams retain one state row per key indefinitely, so store state on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class RunningStream:
    """A started ``query`` and a ``read`` callable that returns the output written so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


@dataclass
class PollingStream(RunningStream):
    """A stream that processes all pending files, calls ``after_pass`` and optionally repeats after a pause."""

    after_pass: Callable[[], None]
    start_pass: Callable[[], StreamingQuery]
    pause_seconds: float | None

    def finish(self) -> DataFrame:
        """Complete the current pass and return the output. If ``pause_seconds`` is set, poll until interrupted."""
        while True:
            self.query.awaitTermination()
            if self.query.status["isDataAvailable"]:
                # The query was stopped with files still pending, so leave the pass for the next run to complete.
                return self.read()
            self.after_pass()
            if self.pause_seconds is None:
                return self.read()
            sleep(self.pause_seconds)
            self.query = self.start_pass()


@dataclass(frozen=True)
class Destination:
    """A stream's checkpoint and output ``folder``, along with its trigger settings.

    If ``every`` is a trigger interval such as ``"1 minute"``, the stream runs until stopped; otherwise it
    processes the available data and terminates. ``parts`` is the number of partitions in the current-state
    table. Only partitions with changes are rewritten.
    """

    folder: str
    every: str | None = None
    parts: int = 8

    def log(self, name: str, template_df: DataFrame) -> BatchLog:
        """Return the named batch log in this destination, with the schema of ``template_df``."""
        return BatchLog(
            template_df.sparkSession, f"{self.folder}/{name}", template_df.schema
        )

    def current(
        self, template_df: DataFrame, keys: Sequence[str], additive: bool = False
    ) -> CurrentTable:
        """Open or create the current-state table, with one row per key and the schema of ``template_df``."""
        return CurrentTable.open_or_create(
            template_df, self.folder, keys, additive, self.parts
        )

    def start(
        self, stream: DataFrame, batch_handler: BatchHandler, mode: str = "update"
    ) -> StreamingQuery:
        """Run ``batch_handler`` on each micro-batch, using RocksDB unless the session configures a state store."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        # A query copies the session config when it starts.
        with settings.unless_set(stream.sparkSession, _STATE_STORE_DEFAULTS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def start_in_passes(
        self,
        stream: DataFrame,
        batch_handler: BatchHandler,
        after_pass: Callable[[], None],
        read_output: Callable[[], DataFrame],
    ) -> PollingStream:
        """Like ``start``, but call ``after_pass`` each time all pending files have been processed."""

        def start_pass() -> StreamingQuery:
            return replace(self, every=None).start(stream, batch_handler)

        pause_seconds = None
        if self.every:
            pause_seconds = (
                stream.sparkSession.range(1)
                .select(expr(f"INTERVAL {self.every}"))
                .first()[0]
                .total_seconds()
            )
        return PollingStream(
            start_pass(), read_output, after_pass, start_pass, pause_seconds
        )


def upsert_stream(
    aggregated: DataFrame, keys: Sequence[str], destination: Destination
) -> RunningStream:
    """Upsert a streaming aggregation into a table that holds the latest row per key."""
    table = destination.current(aggregated, keys)
    return RunningStream(destination.start(aggregated, table.apply), table.read)
