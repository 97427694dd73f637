"""Check that all jobs handle empty input tables and produce scalable query plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from roadtick.plans.catalog import get_jobs, load_sql_definitions
from tests.compare import assert_matches_sql

JOBS = get_jobs()
# On empty input, these jobs still return one row per question, rule or start marker.
FIXED_ROW_COUNTS = {
    "traffic_report": 3,
    "end_to_end_run": 3,
    "raw_store_quality": 9,
    "publish_trajectories": 1,
}
FIXED_ROW_COUNTS |= {"topic_republish": 2}
UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
# Jobs that fall back to shuffle joins, mostly salted, when the smaller side is too large to broadcast.
JOBS_WITH_JOINS = """
    link_avg_speed raw_store_quality driven_distance turn_counts busiest_links stream_slow_vehicles congestion_episodes
    driving_events link_flow_density link_travel_times network_snapshots next_link_prediction od_matrix queue_lengths
    replay_batches route_choice signal_performance time_space_grid topic_republish
""".split()


def capture_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def plans(capsys, monkeypatch):
    """Capture the query plan of every DataFrame written during a test."""
    plans = []
    for method in ("parquet", "save"):

        def capture_plan_and_write(
            writer, *args, original_write=getattr(DataFrameWriter, method), **options
        ):
            plans.append(capture_query_plan(writer._df, capsys))
            original_write(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, method, capture_plan_and_write)
    return plans


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input_and_avoids_cross_joins_and_row_udfs(
    spark, empty_dir, name, capsys, plans
):
    result_df = JOBS[name](spark, empty_dir)
    plans.append(capture_query_plan(result_df, capsys))
    assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)
    assert not re.search(UNSCALABLE_OPERATORS, "".join(plans))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("least_busy_links", "link:string,time:bigint,vcount:bigint"),
        (
            "longest_routes",
            "seq:bigint,name:string,time:timestamp,link:string,position:double",
        ),
    ],
)
def test_report_query_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, name, columns, capsys
):
    result_df = JOBS[name](spark, sample_dir)
    result_df.collect()
    plan = capture_query_plan(result_df, capsys)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time.*LessThanOrEqual\(time", plan
    )
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {columns}
    assert (
        "ReusedExchange" in plan
    ), "the best score and the rows that have it should share one scan"


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_job_is_correct_and_scalable_without_broadcast(
    spark, awkward_dir, no_broadcast, name, capsys, plans
):
    result_df = JOBS[name](spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, load_sql_definitions()[name])
    assert not re.search(
        UNSCALABLE_OPERATORS, "".join([*plans, capture_query_plan(result_df, capsys)])
    )
