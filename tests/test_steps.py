"""Tests for the individual pipeline steps that have no reference SQL."""

import pytest

from seatrack.plans import steps
from seatrack.plans.preparation_sql import STAGE_COUNTS_SQL
from seatrack.plans.search_sql import CLOSEST_ENCOUNTER_REPORT_SQL
from seatrack.plans.steps_sql import PAIR_DISTANCE_BAND_SQL
from tests.compare import query
from tests.made_up import at, numbered, report, write_tables


def test_each_join_stage_prunes_candidates_without_dropping_matches(spark, awkward):
    def to_pair_set(rows: list) -> set[frozenset]:
        pairs = {frozenset((row["record_id_a"], row["record_id_b"])) for row in rows}
        assert len(pairs) == len(rows)
        return pairs

    candidates, prefiltered = (
        step(spark, awkward).collect()
        for step in (steps.cell_self_join, steps.pair_box_prefilter)
    )
    assert (
        to_pair_set(candidates)
        > to_pair_set(prefiltered)
        > to_pair_set(query(awkward, PAIR_DISTANCE_BAND_SQL))
    )


def test_neighbour_expand_covers_every_fix_with_bounded_fanout_and_no_duplicates(
    spark, awkward
):
    expanded_rows = (
        steps.neighbour_expand(spark, awkward)
        .select("record_id", "slot", "band", "sector")
        .collect()
    )
    (cleaning_stage,) = query(awkward, f"FROM ({STAGE_COUNTS_SQL}) WHERE stage_no = 4")
    assert len({row.record_id for row in expanded_rows}) == cleaning_stage["n_rows"]
    assert len(set(expanded_rows)) == len(expanded_rows) < 5 * cleaning_stage["n_rows"]


@pytest.mark.parametrize("n_others", [0, 1_500], ids=["sparse", "dense"])
def test_join_cells_are_independent_of_traffic_density(spark, tmp_path, n_others):
    # Band 2761 spans 55.22 to 55.24 N, its sector 5537 ends at 14.278 E, and slot 6827940 begins at noon.
    reports = [
        report(1, at(0), (55.23, 14.26)),
        report(2, at(130), (55.23, 14.275)),
        report(3, at(300), (55.23, 14.3)),
    ]
    data_dir = write_tables(
        tmp_path, ais_reports=numbered(reports + [report(9, at(9_000))] * n_others)
    )
    expanded_df = steps.neighbour_expand(spark, data_dir)
    cells_df = expanded_df.filter("mmsi < 9").selectExpr(
        "mmsi", "slot - 6827940", "band", "sector"
    )
    assert sorted(cells_df.collect()) == [
        (1, 0, 2761, 5537),
        (2, 0, 2761, 5537),
        (2, 0, 2761, 5538),
        (2, 1, 2761, 5537),
        (2, 1, 2761, 5538),
        (3, 1, 2761, 5538),
    ]
    assert sorted(
        steps.cell_self_join(spark, data_dir).select("mmsi_a", "mmsi_b").collect()
    ) == [(1, 2), (2, 3)]


def test_text_report_shows_the_closest_encounter(spark, awkward):
    (actual,) = steps.encounter_report(spark, awkward).collect()
    (expected,) = query(awkward, CLOSEST_ENCOUNTER_REPORT_SQL)
    for value in (
        expected["name_a"],
        expected["mmsi_b"],
        expected["ts_b"],
        f"{expected['distance_m']:.2f} m",
    ):
        assert f": {value}\n" in actual.report


def test_diagnosis_reports_the_first_empty_stage(spark, awkward, empty):
    (found_row,), (empty_input_row,) = (
        steps.empty_stage_diagnosis(spark, data_dir).collect()
        for data_dir in (awkward, empty)
    )
    counts = [
        stage["n_rows"]
        for stage in query(awkward, f"FROM ({STAGE_COUNTS_SQL}) ORDER BY stage_no")
    ]
    assert list(found_row) == [*counts, "found", None]
    assert (
        empty_input_row[:5] == (0, 0, 0, 0, "empty_input")
        and "'raw input'" in empty_input_row.reason
    )
