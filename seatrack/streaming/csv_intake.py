"""Streaming ingestion of CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from seatrack.functions.sql import exprs
from seatrack.sources.csv_files import CHECK_COLUMNS, FILE_PATTERN, CsvFiles, load_files
from seatrack.sources.reports import FIELD_SCHEMA
from seatrack.stores.store import ChangeSet, Store, Table
from seatrack.streaming.job import StoreJob

_FILES_TABLE = Table("files", ", ".join(f"{column} STRING" for column in CHECK_COLUMNS))


def watch_folder(
    spark: SparkSession,
    directory: str,
    pattern: str = FILE_PATTERN,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream the ``path`` of each matching file that arrives in a directory. Files must be added atomically."""
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
        )
        .options(pathGlobFilter=pattern, maxFilesPerTrigger=files_per_batch)
        # A file may be moved in long after it was written, and must still be loaded.
        .option("maxFileAge", "36500d")
        .load(str(directory))
        .select("path")
    )


class CsvIntake(StoreJob):
    """Appends each file from ``watch_folder`` to the typed reports table and records its header validation result.

    The stream contains only paths, at most ``files_per_batch`` per micro-batch. The files themselves
    are loaded with the batch reader, in parallel splits.
    """

    output = Table("reports", f"file_name STRING, {FIELD_SCHEMA}")

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.hint("rebalance")

    def apply(self, batch_df: DataFrame, store: Store, changes: ChangeSet) -> None:
        paths = [row.path for row in batch_df.collect()]
        if paths:
            csv_batch = load_files(CsvFiles(self.spark, paths, pattern="*"))
            changes.append(_FILES_TABLE, csv_batch.files)
            changes.append(self.output, csv_batch.reports)

    def files(self) -> DataFrame:
        """Return the header validation result and row statistics for each ingested file."""
        store = Store(self.spark, self.folder)
        stats_df = (
            store.read(self.output)
            .groupBy("file_name")
            .agg(
                *exprs(
                    "count(*) AS n_rows",
                    "count(ts, mmsi, lat, lon) AS n_complete",
                    "min(ts) AS first_ts",
                    "max(ts) AS last_ts",
                )
            )
        )
        return (
            store.read(_FILES_TABLE)
            .join(stats_df, "file_name", "left")
            .fillna(0, ["n_rows", "n_complete"])
        )
