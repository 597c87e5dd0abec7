"""Ingest a directory of CSV files into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from seatrack.sources.csv_files import FILE_PATTERN, load_folder


def ingest_folder(
    spark: SparkSession, input_dir: str, output_dir: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Write and return the typed ``reports`` table, and write per-file validation results to ``files``.

    Both are created as Parquet tables in ``output_dir``. The job fails rather than overwrite existing tables.
    """
    batch = load_folder(spark, input_dir, pattern)
    reports = batch.reports
    reports.write.parquet(f"{output_dir}/reports")
    batch.files.write.parquet(f"{output_dir}/files")
    return spark.read.schema(reports.schema).parquet(f"{output_dir}/reports")


def archive_folder(
    spark: SparkSession, input_dir: str, output_dir: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Write and return the ``lines`` table, which stores every column of every usable file as strings.

    Each row is one data line, with columns accessible by name, e.g. ``fields['destination']``. Per-file
    validation results are written to ``files``. The job fails rather than overwrite existing tables.
    """
    batch = load_folder(spark, input_dir, pattern)
    lines = batch.texts
    lines.write.parquet(f"{output_dir}/lines")
    batch.files.write.parquet(f"{output_dir}/files")
    return spark.read.schema(lines.schema).parquet(f"{output_dir}/lines")
