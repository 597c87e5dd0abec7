"""Tests for the CSV reader and the end-to-end jobs, including their output files. All malformed lines are synthetic."""

import csv
import gzip
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from seatrack import cli
from seatrack.jobs import saved_runs
from seatrack.jobs.ingest import archive_folder, ingest_folder
from seatrack.plans import search
from seatrack.plans.search_sql import CLOSEST_ENCOUNTER_PER_RUN_SQL, RUN_OUTCOMES_SQL
from seatrack.sources import csv_files
from seatrack.sources.csv_files import CsvFiles, load_folder
from seatrack.sources.tables import UnusableInput
from tests.compare import assert_matches_sql, assert_same_rows, records
from tests.made_up import NOON, create_arrow_table, at, offset_position

HEADER = "Timestamp,MMSI,Latitude,Longitude"


def deliver(folder: Path, files: dict[str, list[str]], line_end: str = "\n") -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes("".join(line + line_end for line in lines).encode())
    return str(folder)


def read_latest_part_files(output_dir: Path, table: str) -> list[list[str]]:
    """Return the lines of each part file of a table from the latest run, ordered by file name."""
    folder = output_dir / (output_dir / "latest_tables.txt").read_text().strip() / table
    return [part.read_text().splitlines() for part in sorted(folder.glob("part-*"))]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, caplog):
    folder = deliver(
        tmp_path / "in [new]",
        {
            "aisdk-2021-12-05 a+b%.csv": [
                "\ufeff# Timestamp,MMSI,Latitude,Longitude,Name",
                '05/12/2021 12:00:00,1,55.5,14.5," ALBA, THE\\"',
                "",
                "05/12/2021 12:00:00,2",
                "x,3,,," + "," * 300_000,
                '# junk,4,,,""',
            ],
            "aisdk-2021-12-06.csv": [
                "sog,longitude,extra,LATITUDE,mmsi,#timestamp",
                "3.5,14.5,?,55.5,5,2021-12-05 12:00:00",
                HEADER,
            ],
            "aisdk-2021-12-07.csv": [
                "Timestamp,MMSI,Lat,Lon",
                "05/12/2021 12:00:00,6,55.5,14.5",
            ],
            "aisdk-2021-12-08.csv": [
                f"{HEADER},mmsi",
                "05/12/2021 12:00:00,7,55.5,14.5,7",
            ],
            "aisdk-2021-12-09.csv.tmp": [HEADER, "05/12/2021 12:00:00,8,55.5,14.5"],
        },
        line_end="\r\n",
    )
    ingested_df = ingest_folder(spark, folder, str(tmp_path / "out"))
    reports_df = ingested_df.select("file_name", "ts", "mmsi", "lat", "sog", "name")
    expected = [
        ("aisdk-2021-12-05 a+b%.csv", NOON, 1, 55.5, None, " ALBA, THE\\"),
        ("aisdk-2021-12-05 a+b%.csv", NOON, 2, None, None, None),
        ("aisdk-2021-12-05 a+b%.csv", None, 3, None, None, None),
        ("aisdk-2021-12-05 a+b%.csv", None, 4, None, None, None),
        ("aisdk-2021-12-06.csv", NOON, 5, 55.5, 3.5, None),
        ("aisdk-2021-12-06.csv", None, None, None, None, None),
    ]
    assert_same_rows(
        records(reports_df), [dict(zip(reports_df.columns, row)) for row in expected]
    )
    assert (
        "12-07.csv: missing_columns; missing [Latitude,Longitude], found [Timestamp,MMSI,Lat,Lon]"
        in caplog.text
    )
    statuses = pq.read_table(tmp_path / "out/files")["status"].to_pylist()
    assert sorted(statuses) == ["missing_columns", "name_collision", "ok", "ok"]


def test_headers_match_between_full_scan_and_direct_read(spark, tmp_path):
    folder = deliver(
        tmp_path / "in box",
        {"a+b %.csv": ["\ufeffÅ,b\r", "1"], "blank.csv": ["", "1"], "empty.csv": []},
    )
    (tmp_path / "in box/packed.csv.gz").write_bytes(gzip.compress(b"c,d\n1,2"))
    for small_delivery_bytes in (0, 2**30):
        headers_df = (
            CsvFiles(spark, [folder], "*", small_delivery_bytes)
            .headers()
            .select("file_name", "header")
        )
        assert dict(headers_df.collect()) == {
            "a+b %.csv": "Å,b",
            "blank.csv": "",
            "packed.csv.gz": "c,d",
        }


def test_headers_fall_back_to_full_scan_when_direct_read_fails(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_first_line", lambda url: None)
    headers_df = CsvFiles(
        spark, [deliver(tmp_path, {"a.csv": ["x,y", "1"]})], "*", small_delivery_bytes=0
    ).headers()
    assert headers_df.select("file_name", "header").collect() == [("a.csv", "x,y")]


def test_all_columns_are_preserved_under_their_header_names(spark, tmp_path):
    extra_columns = [f"Extra {i}" for i in range(26)]
    folder = deliver(
        tmp_path / "in",
        {
            "wide.csv": [
                ",".join([HEADER, *extra_columns]),
                ",".join(["05/12/2021 12:00:00,1,55,14", *extra_columns, "surplus"]),
            ],
            "turned.csv": [
                "DESTINATION,,longitude,latitude,mmsi,timestamp",
                '"A, ""B"" ",x,,56,2' + ',""' * 300_000,
            ],
            "refused.csv": ["a,a", "1"],
            "empty.csv": [],
        },
    )
    fields_by_file = {
        row.file_name: row.fields
        for row in CsvFiles(spark, [folder], "*").named_fields().collect()
    }
    assert fields_by_file["wide.csv"][3:] == [
        ("Longitude", "14"),
        *((name.replace(" ", "_"), name) for name in extra_columns),
    ]
    assert fields_by_file["turned.csv"][:4] == [
        ("DESTINATION", 'A, "B" '),
        ("", "x"),
        ("longitude", None),
        ("latitude", "56"),
    ]
    assert fields_by_file["refused.csv"] == [("a", "1"), ("a", None)]

    archive_df = archive_folder(spark, folder, str(tmp_path / "out"), "*")
    fields_df = archive_df.selectExpr(
        "mmsi",
        "size(fields)",
        "fields.destination",
        "fields.extra_25",
        "fields.latitude",
    )
    assert sorted(fields_df.collect()) == [
        (1, 30, None, "Extra 25", "55"),
        (2, 3, 'A, "B" ', None, "56"),
    ]
    statuses = {
        row["file_name"]: row["status"]
        for row in pq.read_table(tmp_path / "out/files").to_pylist()
    }
    assert statuses["empty.csv"] == statuses["refused.csv"] == "missing_columns"


def test_multi_split_read_drops_only_the_header(spark, tmp_path):
    folder = deliver(
        tmp_path,
        {"aisdk-2021-12-05.csv": [HEADER, *(f",{mmsi}" for mmsi in range(3_000))]},
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    try:
        assert sorted(
            row.mmsi for row in load_folder(spark, folder).reports.collect()
        ) == list(range(3_000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "files", [{}, {"aisdk-2021-12-05.csv": ["a;b;c"]}], ids=["none", "refused"]
)
def test_load_fails_without_a_valid_csv_file(spark, tmp_path, files):
    folder = deliver(tmp_path / "in", files)
    with pytest.raises(UnusableInput, match="No usable CSV file"):
        load_folder(spark, folder)
    assert (
        cli.main(["closest", "--input", folder, "--output", str(tmp_path / "out")]) == 1
    )


def test_closest_command_writes_outputs_and_overwrites_them_on_rerun(spark, tmp_path):
    def make_track(north_m: float, offset_s: int, direction: int) -> list[tuple]:
        return [
            (at(second + offset_s), *offset_position(north_m, 5 * second * direction))
            for second in range(-660, 661, 60)
        ]

    folder = deliver(
        tmp_path / "in",
        {
            "one.csv": [
                f"{HEADER},Name,SOG",
                *(
                    f'{ts},11,{lat},{lon}," A & B, ""II"" ",9.7'
                    for ts, lat, lon in make_track(0, 0, 1)
                ),
            ],
            "two.csv": [
                "longitude,latitude,mmsi,timestamp",
                *(f"{lon},{lat},22,{ts}" for ts, lat, lon in make_track(20, 7, -1)),
            ],
            "bad.csv": ["MMSI"],
        },
    )
    output_dir = tmp_path / "out"
    deliver(output_dir, {"notes.txt": ["someone else's file"]})
    command = [
        "closest",
        "--input",
        folder,
        "--output",
        str(output_dir),
        "--pattern",
        "*.csv",
    ]

    assert cli.main(command) == 0
    assert [
        line.split(": ", 1)[1]
        for line in (output_dir / "report.txt").read_text().splitlines()[2:]
    ] == [
        "11",
        'A & B, "II"',
        "22",
        "MMSI 22",
        "2021-12-05 12:00:00",
        "2021-12-05 12:00:07",
        "7 s",
        "55.225090",
        "14.245000",
        "20.00 m",
        "9.7 kn",
        "not reported",
    ]
    tracks = [
        row
        for part in read_latest_part_files(output_dir, "trajectories")
        for row in csv.DictReader(part)
    ]
    assert [(row["mmsi"], row["ts"]) for row in tracks] == [
        *(("11", str(at(second))) for second in range(-600, 601, 60)),
        *(("22", str(at(second + 7))) for second in range(-600, 541, 60)),
    ]
    assert tracks[0]["name"] == ' A & B, "II" '
    assert (output_dir / "stage_counts.csv").read_text().splitlines()[
        -1
    ] == "4,after cleaning,46"
    (rejection,) = sum(read_latest_part_files(output_dir, "refused_files"), [])
    assert rejection.startswith("bad.csv: missing_columns")
    captions = set(ElementTree.parse(output_dir / "encounter.svg").getroot().itertext())
    assert {'A & B, "II" (11) start', "MMSI 22 (22) end", "-10 min"} <= captions

    assert cli.main([*command, "--pattern", "bad.csv"]) == 1
    assert (output_dir / "report.txt").read_text().startswith("No usable CSV file")
    assert "No encounter" in (output_dir / "encounter.svg").read_text()
    assert (
        sum(read_latest_part_files(output_dir, "refused_files"), []),
        read_latest_part_files(output_dir, "trajectories"),
    ) == ([rejection], [])

    assert cli.main([*command, "--max-distance-m", "10", "--cell-deg", "0.002"]) == 2
    assert "0.5 to 10.0 m" in (output_dir / "report.txt").read_text()
    assert list(map(len, read_latest_part_files(output_dir, "trajectories"))) == [1]
    assert "No encounter" in (output_dir / "encounter.svg").read_text()

    assert cli.main([*command, "--start-ts", "2021-12-06", "--no-exclude-rescue"]) == 2
    reason = (output_dir / "report.txt").read_text()
    assert all(
        part in reason
        for part in (
            "after time filter",
            folder,
            "2021-12-06 00:00:00",
            "55.225",
            "50.0",
        )
    )
    assert (output_dir / "notes.txt").exists()


def test_archive_missing_a_required_column_is_rejected(spark, tmp_path):
    pq.write_table(
        create_arrow_table("ais_reports", []).drop_columns("mmsi"),
        tmp_path / "ais_reports.parquet",
    )
    with pytest.raises(
        UnusableInput, match=r"\['mmsi'\] are missing; found .*latitude"
    ):
        search.closest_encounter_report(spark, str(tmp_path))


def test_every_run_without_a_result_gets_a_diagnostic(spark, awkward, tmp_path):
    diagnosis_df = search.no_result_diagnosis(spark, awkward, str(tmp_path / "out"))
    assert_matches_sql(diagnosis_df.drop("reason"), awkward, RUN_OUTCOMES_SQL)
    rows = diagnosis_df.collect()
    assert {row.outcome for row in rows} == {
        "found",
        "no_pair",
        "empty_period",
        "empty_area",
        "empty_after_cleaning",
    }
    for row in rows:
        output_text = "".join(
            part.read_text() for part in tmp_path.glob(f"out/run_id={row.run_id}/*.txt")
        )
        assert (
            (row.reason, output_text) == (None, "")
            if row.outcome == "found"
            else row.reason in output_text
        )


def test_sample_based_pruning_preserves_run_results(spark, awkward, monkeypatch):
    sizes = iter([2**40, 0])
    monkeypatch.setattr(saved_runs, "largest_source_bytes", lambda _: next(sizes))
    assert_matches_sql(
        search.closest_encounter_per_run(spark, awkward),
        awkward,
        CLOSEST_ENCOUNTER_PER_RUN_SQL,
    )


def test_queries_can_be_listed_and_run_by_name(spark, awkward, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "stage_counts" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "stage_counts",
                "--tables",
                awkward,
                "--output",
                str(tmp_path / "counts"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "counts").num_rows == 4
