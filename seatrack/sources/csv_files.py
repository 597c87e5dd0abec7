"""Read CSV files, parsing each file according to its own header.

Spark's CSV reader applies one header to all files, which silently misaligns values in files with a
different column order. This module first collects the headers into a table of per-file layouts. It
then reads the files as lines, in parallel splits, and parses each line using its file's layout.
"""

import io
import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import broadcast

from seatrack.functions.names import column_name, matches_glob
from seatrack.functions.sql import exprs, literal, literals
from seatrack.operators.rows import with_columns_no_pushdown
from seatrack.sources.reports import REPORT_FIELDS, parse_reports
from seatrack.sources.scratch import largest_source_bytes, materialize
from seatrack.sources.tables import UnusableInput

log = logging.getLogger(__name__)

# Glob matching the daily files of the default study period.
FILE_PATTERN = "aisdk-2021-12-*.csv"

# Mapping from normalized header name to raw report column.
REQUIRED_HEADERS = {
    "Latitude": "latitude",
    "Longitude": "longitude",
    "MMSI": "mmsi",
    "Timestamp": "timestamp_text",
}
OPTIONAL_HEADERS = {
    "Name": "ship_name",
    "SOG": "sog",
    "COG": "cog",
    "Navigational_status": "navigational_status",
    "Type_of_mobile": "type_of_mobile",
}
_HEADERS = REQUIRED_HEADERS | OPTIONAL_HEADERS
_POSITIONS = [f"{column}_at" for column in _HEADERS.values()]
_NAMED_LAYOUT = (
    "file_path",
    "file_name",
    "split(columns_found, ',') AS names",
    "size(names) AS width",
)
# File paths are URLs. Escape plus signs so that url_decode does not turn them into spaces.
_FILE_NAME = "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))"

CHECK_COLUMNS = (
    "file_name",
    "status",
    "columns_found",
    "missing_required",
    "backfilled",
)
REFUSAL = "format_string('%s: %s; missing [%s], found [%s]', file_name, status, missing_required, columns_found)"

# Matches a field and its trailing comma. Quotes escape commas only if they enclose the whole field.
_FIELD = r'\G("(?:[^"]++|"")*+"(?=,)|[^,]*+),'
_MAX_BROADCAST_LAYOUTS = 500_000
# Maximum number of rejected files listed in a message; the validation results contain all of them.
_REFUSALS_SHOWN = 20


def validate_headers(headers_df: DataFrame, pattern: str = FILE_PATTERN) -> DataFrame:
    """Validate each file's ``file_name`` and ``header`` line.

    Adds ``CHECK_COLUMNS`` and, for each raw report column, ``<column>_at``: its 1-based position in
    the file, or null. The status is 'not_selected', 'missing_columns', 'name_collision' or 'ok'.
    """

    def missing_expr(expected: Sequence[str]) -> str:
        return f"array_join(filter(array({literals(expected)}), n -> NOT array_contains(folded, lower(n))), ',')"

    status = f"""CASE
        WHEN NOT {matches_glob('file_name', pattern)} THEN 'not_selected'
        WHEN missing_required != '' THEN 'missing_columns'
        WHEN size(array_distinct(folded)) < size(folded) THEN 'name_collision'
        ELSE 'ok' END"""
    positions = [
        f"nullif(int(array_position(folded, {literal(header.lower())})), 0) AS {column}_at"
        for header, column in _HEADERS.items()
    ]
    normalized = f"transform(split(header, ','), cell -> {column_name('cell')})"
    return (
        headers_df.selectExpr("*", f"array_join({normalized}, ',') AS columns_found")
        .selectExpr("*", "split(lower(columns_found), ',') AS folded")
        .selectExpr(
            "*",
            f"{missing_expr(REQUIRED_HEADERS)} AS missing_required",
            f"{missing_expr(OPTIONAL_HEADERS)} AS backfilled",
        )
        .selectExpr("* EXCEPT (header, folded)", f"{status} AS status", *positions)
    )


@dataclass(frozen=True)
class CsvFiles:
    """A source of CSV files whose names match ``pattern``. ``paths`` may contain files or directories."""

    spark: SparkSession
    paths: Sequence[str]
    pattern: str = FILE_PATTERN
    small_delivery_bytes: int = 2**30

    def headers(self) -> DataFrame:
        """Return the ``file_path``, ``file_name`` and first line (``header``) of each non-empty file.

        Spark cannot stop reading a file after one line, so for large inputs the tasks try to read the
        headers through Arrow, falling back to a full scan only if any of those reads fails.
        """
        lines_df = self._load(self.spark.read.format("text")).select(
            "_metadata", "value"
        )
        headers_df = None
        if largest_source_bytes(lines_df) > self.small_delivery_bytes:
            paths_df = self._load(self.spark.read.format("binaryFile")).select(
                "_metadata.file_path"
            )
            headers_df = materialize(
                paths_df.mapInArrow(_read_headers, "file_path STRING, header STRING")
            )
        if headers_df is None or not headers_df.filter("header IS NULL").isEmpty():
            headers_df = (
                lines_df.filter("_metadata.file_block_start = 0")
                .selectExpr(
                    "_metadata.file_path",
                    "value",
                    "monotonically_increasing_id() AS read_order",
                )
                .groupBy("file_path")
                .agg(*exprs("min_by(value, read_order) AS header"))
            )
        return headers_df.selectExpr("*", f"{_FILE_NAME} AS file_name")

    def layouts(self) -> DataFrame:
        """Run ``validate_headers`` on every file and materialize the result. Zero-byte files have no columns."""
        layouts_df = materialize(validate_headers(self.headers(), self.pattern))
        # Spark lists empty files but does not assign them to any task.
        source_df = self._load(self.spark.read.format("text"))
        if len(source_df._jdf.inputFiles()) == layouts_df.count():
            return layouts_df
        paths_df = self.spark.createDataFrame(
            pa.table({"file_path": source_df.inputFiles()})
        )
        files_df = paths_df.selectExpr(
            "*", "'' AS header", f"{_FILE_NAME} AS file_name"
        )
        empty_files_df = validate_headers(
            files_df.join(layouts_df, "file_name", "left_anti"), self.pattern
        )
        return materialize(layouts_df.unionByName(empty_files_df))

    def fields(self, layouts_df: DataFrame) -> DataFrame:
        """Join each non-blank data line to its file's row in ``layouts_df`` and split it into a ``fields`` array.

        The array holds the first ``width`` fields with quotes preserved, where ``width`` is a layout
        column. Any further content is ignored, so lines are never rejected for length or field count.
        """
        # Lines never contain a carriage return, so with that separator the reader only drops headers and blank lines.
        reader = (
            self.spark.read.format("csv")
            .schema("line STRING")
            .options(header=True, sep="\r", quote="")
        )
        quote_aware_split = f"regexp_extract_all(line || ',', {literal(_FIELD)})"
        fields_expr = f"""IF(contains(line, '"'), {quote_aware_split}, split(line, ',', width + 1))"""
        lines_df = (
            self._load(reader)
            .selectExpr("_metadata.file_path", "line")
            .join(layouts_df, "file_path")
        )
        return with_columns_no_pushdown(
            lines_df, fields=f"slice({fields_expr}, 1, width)"
        ).drop("line", "width")

    def named_fields(self) -> DataFrame:
        """Return ``file_name`` and ``fields`` (``name``/``value`` structs) per data line, including rejected files."""
        entries = f"transform(names, (name, i) -> struct(name, {_unquote('get(fields, i)')} AS value))"
        return self.fields(self.layouts().selectExpr(*_NAMED_LAYOUT)).selectExpr(
            "file_name", f"{entries} AS fields"
        )

    def _load(self, reader: DataFrameReader) -> DataFrame:
        escaped_paths = [
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(path)) for path in self.paths
        ]
        return reader.option("pathGlobFilter", self.pattern).load(escaped_paths)


@dataclass(frozen=True)
class CsvBatch:
    """A batch of CSV files, with each file's header validation result and the data from the valid files."""

    source: CsvFiles
    layouts: DataFrame
    n_files: int
    n_usable: int

    @property
    def files(self) -> DataFrame:
        return self.layouts.selectExpr(*CHECK_COLUMNS)

    @property
    def refusals(self) -> DataFrame:
        """One ``message`` per rejected file, with its name and its missing and found columns."""
        return self.layouts.filter("status != 'ok'").selectExpr(f"{REFUSAL} AS message")

    @property
    def raw(self) -> DataFrame:
        """The data lines as raw reports (all string columns) with their ``file_name``."""
        valid_df = self._usable(
            "file_path", "file_name", f"greatest({', '.join(_POSITIONS)}) AS width"
        )
        lines_df = self.source.fields(
            broadcast(valid_df) if self.n_usable <= _MAX_BROADCAST_LAYOUTS else valid_df
        )
        return lines_df.selectExpr(
            "file_name", *map(_raw_column_expr, _HEADERS.values())
        )

    @property
    def reports(self) -> DataFrame:
        """The data lines as typed reports with their ``file_name``."""
        return parse_reports(self.raw, ("file_name", *REPORT_FIELDS))

    @property
    def texts(self) -> DataFrame:
        """Each line's ``file_name``, ``ts``, ``mmsi`` and non-empty ``fields``, keyed by lowercase column name."""
        entries = f"transform(names, (name, i) -> struct(lower(name) AS name, {_unquote('get(fields, i)')} AS value))"
        lines_df = self.source.fields(self._usable(*_NAMED_LAYOUT)).selectExpr(
            "file_name",
            *map(_raw_column_expr, ("timestamp_text", "mmsi")),
            f"map_from_entries(filter({entries}, field -> field.name != '' AND field.value IS NOT NULL)) AS fields",
        )
        return parse_reports(lines_df, ("file_name", "ts", "mmsi", "fields"))

    def refusal_summary(self) -> str:
        messages = [
            row.message
            for row in self.refusals.orderBy("message").take(_REFUSALS_SHOWN)
        ]
        n_rejected = self.n_files - self.n_usable
        truncation_note = (
            [f"and {n_rejected - len(messages)} more"]
            if n_rejected > len(messages)
            else []
        )
        return "\n".join(
            [
                f"Refused {n_rejected} of {self.n_files} files:",
                *messages,
                *truncation_note,
            ]
        )

    def require_usable(self) -> None:
        if not self.n_usable:
            globs = ", ".join(
                f"{path}/{self.source.pattern}" for path in self.source.paths
            )
            raise UnusableInput(
                f"No usable CSV file matches {globs}. {self.refusal_summary()}"
            )

    def _usable(self, *columns: str) -> DataFrame:
        return self.layouts.filter("status = 'ok'").selectExpr(*columns, *_POSITIONS)


def load_files(source: CsvFiles) -> CsvBatch:
    """Validate every file's header and log the rejected files."""
    layouts_df = source.layouts()
    batch = CsvBatch(
        source,
        layouts_df,
        *layouts_df.selectExpr("count(*)", "count_if(status = 'ok')").first(),
    )
    if batch.n_usable < batch.n_files:
        log.warning("%s", batch.refusal_summary())
    return batch


def load_folder(
    spark: SparkSession, directory: str, pattern: str = FILE_PATTERN
) -> CsvBatch:
    """Load the matching files in a directory. Raise ``UnusableInput`` if none is valid."""
    batch = load_files(CsvFiles(spark, [directory], pattern))
    batch.require_usable()
    return batch


def _unquote(field: str) -> str:
    """Return a SQL expression that unquotes a CSV field, yielding null if it is empty or missing."""
    is_quoted = f"""startswith({field}, '"') AND endswith(substring({field}, 2), '"')"""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN {is_quoted} THEN {unquoted} ELSE {field} END"""


def _raw_column_expr(column: str) -> str:
    return f"{_unquote(f'get(fields, {column}_at - 1)')} AS {column}"


def _first_line(url: str) -> str | None:
    """Read a file's first line. Return None if Arrow does not support or cannot access the file system."""
    try:
        file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", url))
        with io.TextIOWrapper(
            file_system.open_input_stream(path), "utf-8-sig", errors="replace"
        ) as stream:
            return stream.readline().removesuffix("\n")
    except (OSError, pa.ArrowException):
        return None


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "header",
            pa.array(map(_first_line, batch["file_path"].to_pylist()), pa.string()),
        )
