"""Main batch job: find the closest encounter between two moving vessels and their trajectories around that time."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from seatrack.jobs.plot import render_empty_svg, render_encounter_svg
from seatrack.jobs.report_text import NO_RESULT_TEXT, REPORT_TEXT
from seatrack.operators.cleaning import (
    TIE_BREAK_BY_RECORD,
    TIE_BREAK_BY_VALUES,
    drop_jumps,
    vessel_timeline,
)
from seatrack.operators.pairs import to_encounter_report, find_closest_encounters
from seatrack.operators.stages import (
    STAGES,
    diagnose_outcome,
    filter_and_count,
    with_clean_count,
)
from seatrack.operators.trajectories import trajectories
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.sources.csv_files import FILE_PATTERN, CsvFiles, load_files
from seatrack.sources.files import HadoopPath
from seatrack.sources.reports import REPORT_FIELDS, REQUIRED_RAW_COLUMNS, parse_reports
from seatrack.sources.scratch import materialize
from seatrack.sources.tables import UnusableInput, read_table

log = logging.getLogger(__name__)

REPORT_FILE = "report.txt"
COUNTS_FILE = "stage_counts.csv"
PLOT_FILE = "encounter.svg"
LATEST_TABLES_FILE = "latest_tables.txt"

TRAJECTORY_COLUMNS = (
    "role",
    "seq",
    "mmsi",
    "name",
    "ts",
    "lat",
    "lon",
    "sog",
    "cog",
    "minutes_from_event",
)


@dataclass(frozen=True)
class SearchResult:
    """Result of a search. If no encounter was found, the DataFrames are empty and ``text`` gives the reason."""

    report: DataFrame
    trajectories: DataFrame
    stage_counts: dict[str, int]
    found: bool
    text: str

    def write_plot(self, output_dir: str) -> None:
        folder = HadoopPath(self.report.sparkSession, output_dir)
        (folder / PLOT_FILE).write_text(
            render_encounter_svg(self.report, self.trajectories)
        )


class RunOutput:
    """Writer for one run's output, which supersedes earlier results in the same directory.

    Tables can be large, so tasks write them as part files to a new directory for each run. The
    small files, including a pointer to that directory, are overwritten last. An interrupted run
    therefore leaves the previous results intact, and no run ever deletes a file.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = HadoopPath(spark, output_dir)
        self._tables = (
            f"tables/{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        )

    def write_refusals(self, rejected_files: DataFrame) -> None:
        rejected_files.write.text(f"{self._folder}/{self._tables}/refused_files")

    def write_trajectories(self, tracks: DataFrame) -> None:
        """Write materialized tracks as CSV part files, sorted by vessel and time when read in file name order."""
        tracks.selectExpr(*TRAJECTORY_COLUMNS).orderBy("role", "seq").write.options(
            header=True,
            timeZone="UTC",
            timestampFormat="yyyy-MM-dd HH:mm:ss",
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        ).csv(f"{self._folder}/{self._tables}/trajectories")

    def write_report(self, text: str, stage_counts: dict[str, int]) -> None:
        """Overwrite the report and stage counts, and replace any existing plot with an empty one."""
        csv_rows = [
            f"{number},{stage},{count}\n"
            for number, (stage, count) in enumerate(stage_counts.items(), 1)
        ]
        (self._folder / COUNTS_FILE).write_text(
            "".join(["stage_no,stage,n_rows\n", *csv_rows])
        )
        (self._folder / REPORT_FILE).write_text(text + "\n")
        if (self._folder / PLOT_FILE).exists():
            (self._folder / PLOT_FILE).write_text(render_empty_svg())

    def write_result(self, result: SearchResult) -> None:
        self.write_trajectories(result.trajectories)
        self.write_report(result.text, result.stage_counts)

    def publish(self) -> None:
        (self._folder / LATEST_TABLES_FILE).write_text(self._tables + "\n")
        log.info("Wrote the results to %s", self._folder)


def search_csv_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pattern: str = FILE_PATTERN,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> SearchResult:
    """Search a directory of CSV files and write the results, including a list of rejected files.

    If no file is usable, write the error to the report and re-raise it.
    """
    batch = load_files(CsvFiles(spark, [input_dir], pattern))
    output = RunOutput(spark, output_dir)
    output.write_refusals(batch.refusals)
    try:
        batch.require_usable()
    except UnusableInput as error:
        output.write_report(str(error), {stage: 0 for _, stage, _ in STAGES})
        output.publish()
        raise
    result = search(
        parse_reports(batch.raw, REPORT_FIELDS),
        f"{input_dir}/{pattern}",
        settings,
        TIE_BREAK_BY_VALUES,
    )
    output.write_result(result)
    output.publish()
    return result


def search_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> SearchResult:
    """Search the archived ``ais_reports`` table and write the results."""
    raw = read_table(spark, data_dir, "ais_reports", required=REQUIRED_RAW_COLUMNS)
    result = search(
        parse_reports(raw, ("record_id", *REPORT_FIELDS)),
        f"ais_reports in {data_dir}",
        settings,
    )
    output = RunOutput(spark, output_dir)
    output.write_result(result)
    output.publish()
    return result


def search(
    reports: DataFrame,
    source: str,
    settings: SearchSettings = DEFAULT_SETTINGS,
    tie_break: Sequence[str] = TIE_BREAK_BY_RECORD,
) -> SearchResult:
    """Find the closest encounter in parsed reports, scanning them once. ``source`` labels the input in messages."""
    filtered_reports, counts = filter_and_count(reports, settings)
    fixes = materialize(
        drop_jumps(filtered_reports, settings, vessel_timeline(tie_break=tie_break))
    )
    report = to_encounter_report(
        find_closest_encounters(fixes, settings, tie_break=tie_break)
    )
    text_row = report.selectExpr(REPORT_TEXT).first()
    found = text_row is not None

    diagnosis = diagnose_outcome(
        with_clean_count(counts, fixes), str(found), source, settings
    )
    summary = diagnosis.selectExpr("*", f"{NO_RESULT_TEXT} AS text").first()
    stage_counts = {stage: summary[column] for column, stage, _ in STAGES}
    for stage, count in stage_counts.items():
        log.info("%s: %d rows", stage, count)

    tracks = materialize(build_report_trajectories(report, fixes, settings, tie_break))
    return SearchResult(
        report, tracks, stage_counts, found, text_row[0] if found else summary["text"]
    )


def build_report_trajectories(
    report: DataFrame,
    fixes: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    tie_break: Sequence[str] = TIE_BREAK_BY_RECORD,
) -> DataFrame:
    """Return the trajectories for a reported encounter, with both vessels' display names on each fix."""
    return trajectories(report, fixes, ("name_a", "name_b"), settings, tie_break)
