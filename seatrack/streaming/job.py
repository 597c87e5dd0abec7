"""Base classes for streaming jobs with exactly-once output to a file sink or a ``Store``."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.sources.scratch import materialize, scratch_scope
from seatrack.stores.store import ChangeSet, Store, Table


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: SearchSettings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.settings = settings

    def start(self, source: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. ``trigger`` takes Spark's options, such as ``processingTime='1 minute'``."""
        writer = self._writer(self.transform(source)).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all currently available data, stop, and return the ``result``."""
        self.start(source, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far. Safe to read while the job is running."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""


class AppendJob(StreamJob):
    """A job with append-only output. The metadata log of Spark's file sink tracks the committed files."""

    schema: str
    partition_by: tuple[str, ...] = ()

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/output")

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.folder}/output"
        )
        return writer.partitionBy(*self.partition_by)


class StoreJob(StreamJob):
    """A job that writes each micro-batch as one ``Store`` commit and skips replayed batches.

    The output and any state needed by the next batch are committed atomically.
    """

    output: Table
    output_mode = "append"

    def result(self) -> DataFrame:
        return Store(self.spark, self.folder).read(self.output)

    @abstractmethod
    def apply(self, batch: DataFrame, store: Store, changes: ChangeSet) -> None:
        """Stage the ``changes`` to the ``store`` for a materialized micro-batch."""

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        store = Store(self.spark, self.folder)

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # Materialize replayed batches too, because evaluating a batch is what updates the query's state.
                batch = materialize(batch, self.spark)
                if batch_id > store.notes.get("batch_id", -1):
                    with store.commit() as changes:
                        changes.notes["batch_id"] = batch_id
                        self.apply(batch, store, changes)

        return df.writeStream.outputMode(self.output_mode).foreachBatch(commit_batch)
