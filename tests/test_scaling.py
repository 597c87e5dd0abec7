"""Tests for properties of physical plans and intermediate tables that affect scalability on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from seatrack.cli import QUERIES
from seatrack.operators import timeline
from seatrack.operators.companions import find_companions
from seatrack.operators.graph import connected_components
from seatrack.operators.grid import Grid
from seatrack.plans import encounters_sql, records_sql, search_sql, traffic_sql
from seatrack.settings import DEFAULT_SETTINGS
from seatrack.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from seatrack.streaming.search import _find_closest_new_pairs
from tests.compare import assert_matches_sql, assert_same_rows, records


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_leftover_scratch_tables(spark, action) -> list:
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    action()
    return [
        pq.read_table(folder)
        for folder in checkpoint_dir.glob("seatrack-scratch-*")
        if folder not in existing_paths
    ]


@pytest.fixture
def large_input(monkeypatch):
    monkeypatch.setattr(timeline, "largest_source_bytes", lambda _: 2**50)


@pytest.mark.parametrize(
    "name",
    [
        "clean_positions",
        "vessel_tracks",
        "minute_resampled_tracks",
        "stationary_periods",
        "zone_visits",
    ],
)
def test_archive_is_scanned_and_parsed_once(spark, awkward, name):
    plan = get_executed_plan(QUERIES[name](spark, awkward))
    assert len(re.findall(r"FileScan parquet \[[^\]]*timestamp_text", plan)) == 1
    assert plan.count("try_cast(latitude") == 1


@pytest.mark.parametrize(
    "name",
    [
        "proximity_pairs",
        "episode_trajectories",
        "zone_visits",
        "reporting_gaps",
        "notice_witnesses",
    ],
)
def test_range_joins_are_equi_joins_without_python_udfs(spark, awkward, name):
    plan = get_executed_plan(QUERIES[name](spark, awkward))
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("voyage_segments", traffic_sql.VOYAGE_SEGMENTS_SQL),
        ("episode_trajectories", encounters_sql.EPISODE_TRAJECTORIES_SQL),
        ("vessel_name_history", records_sql.VESSEL_NAME_HISTORY_SQL),
        ("harbour_flows", traffic_sql.HARBOUR_FLOWS_SQL),
        ("closest_encounter_per_run", search_sql.CLOSEST_ENCOUNTER_PER_RUN_SQL),
    ],
    ids=["voyages", "trajectories", "names", "flows", "runs"],
)
def test_large_input_code_path_preserves_results(
    spark, awkward, large_input, name, sql
):
    assert_matches_sql(QUERIES[name](spark, awkward), awkward, sql)


def test_cleaning_small_input_sorts_once(spark, awkward):
    assert (
        get_executed_plan(QUERIES["clean_positions"](spark, awkward)).count(" Sort ")
        == 1
    )


def test_cleaning_large_input_sorts_fixes_once_and_otherwise_only_slices(
    spark, awkward, large_input
):
    plan = re.sub(
        r"#\d+L?| ASC NULLS FIRST",
        "",
        get_executed_plan(QUERIES["clean_positions"](spark, awkward)),
    )
    sort_keys = re.findall(r" Sort \[(.*?)\]", plan)
    assert [keys for keys in sort_keys if keys != "mmsi, _slice"] == [
        "mmsi, _slice, ts, record_id"
    ]
    assert "SortAggregate" not in plan


def test_main_job_on_large_input_materializes_fixes_twice(
    spark, sample_data, large_input
):
    data_dir = str(sample_data / "sf0.01")
    tables = collect_leftover_scratch_tables(
        spark, lambda: QUERIES["closest_encounter_report"](spark, data_dir)
    )
    assert sum(table.num_rows > 5_000 for table in tables) == 2


def test_saved_runs_do_not_materialize_reports_filtered_out_by_every_run(
    spark, awkward
):
    tables = collect_leftover_scratch_tables(
        spark, lambda: QUERIES["no_result_diagnosis"](spark, awkward)
    )
    materialized_ids = {
        row.get("record_id") for table in tables for row in table.to_pylist()
    } - {None}
    reports = pq.read_table(f"{awkward}/ais_reports.parquet").to_pylist()
    moored_ids = {
        row["record_id"] for row in reports if row["navigational_status"] == "Moored"
    }
    assert materialized_ids and moored_ids and not materialized_ids & moored_ids


def test_connected_components_keeps_only_the_final_scratch_table(spark):
    edges_df = (
        spark.range(300).selectExpr("xxhash64(id)", "xxhash64(id + 1)").repartition(8)
    )
    assert (
        len(
            collect_leftover_scratch_tables(
                spark, lambda: connected_components(edges_df)
            )
        )
        == 1
    )


def test_scan_prunes_unused_columns(spark, awkward):
    plan = re.sub(
        r"#\d+L?", "", get_executed_plan(QUERIES["heavy_transmitters"](spark, awkward))
    )
    assert set(re.findall(r"FileScan parquet \[([^\]]*)", plan)) == {"received_at,mmsi"}


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_table_dir(materialize(spark.range(3)))
    with scratch_scope():
        scoped_dir = get_table_dir(materialize(spark.range(3)))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert (
        unscoped_dir.parent
        == scoped_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_saved_runs_do_not_duplicate_fixes_across_cleaning_configs(spark, awkward):
    tables = collect_leftover_scratch_tables(
        spark, lambda: QUERIES["closest_encounter_per_run"](spark, awkward)
    )
    id_columns = [
        table["record_id"].drop_null()
        for table in tables
        if "record_id" in table.column_names
    ]
    assert id_columns and all(
        len(column) == len(column.unique()) for column in id_columns
    )


def test_scoring_large_input_detects_turns_without_copying_tracks(
    spark, awkward, large_input
):
    tables = collect_leftover_scratch_tables(
        spark, lambda: QUERIES["abnormal_movement_scores"](spark, awkward)
    )
    assert sum("ts" in table.column_names for table in tables) == 2


def test_intermediate_time_series_are_stored_compactly(spark):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id", "timestamp_seconds(id DIV 9) AS ts", "hash(id) % 99 / 10 AS sog"
    )
    (file,) = materialize(df).inputFiles()
    assert Path(urlparse(file).path).stat().st_size < 4 * 100_000


def count_run_sorts(df) -> int:
    """Count sorts over rows that hold both endpoints of a run. Merging partial runs across slices requires two."""
    return len(re.findall(r" Sort \[[^\]]*(?:first|_run)#", get_executed_plan(df)))


def test_voyages_sort_endpoints_only_for_partial_runs(spark, awkward):
    assert count_run_sorts(QUERIES["voyage_segments"](spark, awkward)) == 2


def capture_materialized_rows(monkeypatch, module: str, action) -> list:
    captured_dfs = []
    monkeypatch.setattr(
        f"{module}.materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    action()
    return captured_dfs


def test_routes_sort_endpoints_only_for_partial_runs(spark, awkward, monkeypatch):
    (points_df,) = capture_materialized_rows(
        monkeypatch,
        "seatrack.models.routes",
        lambda: QUERIES["route_clusters"](spark, awkward),
    )
    assert count_run_sorts(points_df) == 2


def test_archive_shuffles_each_delivery_once(spark, awkward, monkeypatch):
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_write_plan(df):
        if "report_date" in df.columns and not df.isEmpty():
            plans.append(
                df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .split("== Initial Plan ==")[0]
            )
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_write_plan))
    QUERIES["deduplicated_report_archive"](spark, awkward)
    assert {plan.count("Exchange ") for plan in plans} == {1}


def test_pre_aggregating_hot_keys_preserves_archived_reports(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("seatrack.stores.report_archive._FLOOD_SAMPLED_ROWS", 1)
    monkeypatch.setattr("seatrack.stores.report_archive._FLOOD_SAMPLE_SHARE", 1.0)
    archive_df = QUERIES["deduplicated_report_archive"](spark, awkward)
    assert_matches_sql(archive_df, awkward, records_sql.DEDUPLICATED_REPORT_ARCHIVE_SQL)


def test_pair_store_on_large_input_cleans_reports_without_copying_them(
    spark, awkward, large_input, monkeypatch
):
    monkeypatch.setattr(
        timeline, "stored", lambda _: pytest.fail("The reports were copied")
    )
    pairs_df = QUERIES["incremental_pair_store"](spark, awkward)
    assert_matches_sql(pairs_df, awkward, records_sql.INCREMENTAL_PAIR_STORE_SQL)


def test_lane_network_on_large_input_materializes_fixes_without_waypoint_columns(
    spark, awkward, large_input
):
    tables = collect_leftover_scratch_tables(
        spark, lambda: QUERIES["traffic_lane_network"](spark, awkward)
    )
    fix_columns = {
        column
        for table in tables
        if "voyage_no" in table.column_names
        for column in table.column_names
    }
    assert fix_columns and not fix_columns & {"waypoint", "record_id", "fix_no"}


def test_berthing_areas_sort_endpoints_only_for_partial_runs(
    spark, awkward, monkeypatch
):
    query_fn = QUERIES["berthing_area_discovery"]
    (periods_df,) = capture_materialized_rows(
        monkeypatch, "seatrack.plans.traffic", lambda: query_fn(spark, awkward)
    )
    assert count_run_sorts(periods_df) == 2


def test_stationary_periods_on_large_input_sort_endpoints_only_for_partial_runs(
    spark, awkward, large_input
):
    periods_df = QUERIES["stationary_periods"](spark, awkward)
    assert count_run_sorts(periods_df) == 2
    assert_matches_sql(periods_df, awkward, traffic_sql.STATIONARY_PERIODS_SQL)


def test_ship_type_model_on_large_input_materializes_positions_only_for_jump_detection(
    spark, awkward, large_input
):
    tables = collect_leftover_scratch_tables(
        spark, lambda: QUERIES["ship_type_model"](spark, awkward)
    )
    assert sum("lon" in table.column_names for table in tables) == 1


def test_companion_search_considers_only_vessels_sharing_a_bucket(spark):
    tracks_df = spark.range(300).selectExpr(
        "id DIV 6 AS mmsi",
        "timestamp_seconds(id % 6 * 600) AS ts",
        "greatest(id DIV 6, 1D) AS lat",
        "14D AS lon",
    )
    tables = collect_leftover_scratch_tables(spark, lambda: find_companions(tracks_df))
    assert [table.num_rows for table in tables if "earlier" in table.column_names] == [
        0
    ]
    assert [
        table.num_rows for table in tables if "similarity" in table.column_names
    ] == [1]


def test_streaming_search_uses_full_distance_range_only_on_days_without_a_close_pair(
    spark, monkeypatch
):
    fixes_df = spark.range(4).selectExpr(
        "id AS record_id",
        "id AS mmsi",
        "timestamp_seconds(id DIV 2 * 86400 + 3600) AS ts",
        "55 + id % 2 * IF(id < 2, 1e-4, 3e-3) AS lat",
        "14D AS lon",
        "true AS is_new",
    )
    searched_dfs, original_pairs = [], Grid.pairs
    monkeypatch.setattr(
        Grid,
        "pairs",
        lambda grid, df, **kwargs: searched_dfs.append(df)
        or original_pairs(grid, df, **kwargs),
    )
    closest_pairs = (
        _find_closest_new_pairs(fixes_df, DEFAULT_SETTINGS)
        .select("mmsi_a", "mmsi_b")
        .collect()
    )
    assert sorted(map(tuple, closest_pairs)) == [(0, 1), (2, 3)]
    assert [df.count() for df in searched_dfs] == [4, 2]


SLICED_OPERATIONS = {
    "neighbours": lambda tl, df: tl.with_previous(df, ["value"]),
    "running sums": lambda tl, df: tl.with_running_sum(df, total="value"),
    "runs": lambda tl, df: tl.runs(df, "earlier.value < later.value"),
}


@pytest.mark.parametrize("work", SLICED_OPERATIONS)
def test_rows_per_sort_task_stay_bounded_as_input_grows(
    spark, large_input, monkeypatch, work
):
    def make_table(n_rows: int):
        columns = (
            "id DIV 10 AS key",
            "timestamp_seconds(id * 900) AS ts",
            "hash(id) AS value",
        )
        return materialize(spark.range(0, n_rows, 1, 1).selectExpr(*columns))

    def get_max_rows_per_task(df) -> int:
        result_df = SLICED_OPERATIONS[work](timeline.Timeline(["key"], ["ts"]), df)
        return max(
            pq.read_metadata(urlparse(file).path).num_rows
            for file in materialize(result_df).inputFiles()
        )

    small_df = make_table(20_000)
    large_df = make_table(80_000)
    small_bytes = Path(urlparse(*small_df.inputFiles()).path).stat().st_size
    monkeypatch.setattr(
        timeline,
        "_SOURCE_BYTES_PER_TASK",
        small_bytes / (1.9 * spark.sparkContext.defaultParallelism),
    )
    assert get_max_rows_per_task(large_df) < 1.5 * get_max_rows_per_task(small_df)


@pytest.mark.parametrize("work", SLICED_OPERATIONS)
def test_input_of_unknown_size_uses_session_shuffle_partitions(spark, work):
    values_df = spark.sparkContext.parallelize([(1, 5), (1, 7)], 1).toDF(
        "key INT, value INT"
    )
    df = values_df.selectExpr("*", "timestamp_seconds(value) AS ts")
    assert "REPARTITION_BY_NUM" not in get_executed_plan(
        SLICED_OPERATIONS[work](timeline.Timeline(["key"], ["ts"]), df)
    )


def lower_task_size_limit(spark, monkeypatch) -> None:
    """Lower the bytes-per-task limit so that any table over 16 KB needs more than one task per core."""
    monkeypatch.setattr(
        timeline,
        "_SOURCE_BYTES_PER_TASK",
        2**14 / spark.sparkContext.defaultParallelism,
    )


def count_size_based_shuffles(df) -> int:
    """Count the slice shuffles whose partition count is derived from the input size."""
    return len(
        re.findall(
            r"hashpartitioning\(mmsi#\w+, _slice#\w+, \d+\), REPARTITION_BY_NUM",
            get_executed_plan(df),
        )
    )


def test_routes_on_large_input_use_size_based_partitioning_with_same_results(
    spark, awkward, large_input, monkeypatch
):
    expected = records(QUERIES["route_clusters"](spark, awkward))
    lower_task_size_limit(spark, monkeypatch)

    def check_route_clusters() -> None:
        assert_same_rows(records(QUERIES["route_clusters"](spark, awkward)), expected)

    _, voyages_df = capture_materialized_rows(
        monkeypatch, "seatrack.sources.scratch", check_route_clusters
    )
    assert expected and count_size_based_shuffles(voyages_df) == 3


def test_berthing_areas_on_large_input_use_size_based_partitioning(
    spark, awkward, large_input, monkeypatch
):
    lower_task_size_limit(spark, monkeypatch)

    def check_berthing_areas() -> None:
        areas_df = QUERIES["berthing_area_discovery"](spark, awkward)
        assert_matches_sql(areas_df, awkward, traffic_sql.BERTHING_AREA_DISCOVERY_SQL)

    (periods_df,) = capture_materialized_rows(
        monkeypatch, "seatrack.plans.traffic", check_berthing_areas
    )
    assert count_size_based_shuffles(periods_df) == 3


def test_stationary_periods_on_large_input_use_size_based_partitioning_without_extra_shuffles(
    spark, awkward, large_input, monkeypatch
):
    n_shuffles = get_executed_plan(QUERIES["stationary_periods"](spark, awkward)).count(
        "Exchange "
    )
    lower_task_size_limit(spark, monkeypatch)
    periods_df = QUERIES["stationary_periods"](spark, awkward)
    assert count_size_based_shuffles(periods_df) == 3
    assert get_executed_plan(periods_df).count("Exchange ") == n_shuffles
    assert_matches_sql(periods_df, awkward, traffic_sql.STATIONARY_PERIODS_SQL)
