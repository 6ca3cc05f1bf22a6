"""Physical plans: analytics stay in the JVM, extraction never shuffles by key,
filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest
from pyspark.util import PythonEvalType

from drawstats.operators.history import ending_streaks
from drawstats.operators.recovery import lists_by_heading
from drawstats.plans import analysis as A
from drawstats.plans import messages as M
from drawstats.plans import pages as P
from drawstats.plans import upkeep as U
from drawstats.session import run_folder
from drawstats.sources.tables import read_messages, read_pages, read_raw_history
from drawstats.streaming import jobs as J


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [A.ending_frequency_2, A.most_frequent_3, A.latest_100, A.dashboard_summary,
                                 A.parity_share, A.slot_ending_frequency_2, U.conflicting_versions,
                                 U.missing_draw_days], ids=lambda j: j.__name__)
def test_analytics_run_without_python(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [P.extract_draws, P.page_draw_counts, P.extract_tier, P.first_draw_per_page],
                         ids=lambda j: j.__name__)
def test_extraction_parses_once_and_never_shuffles_by_key(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def pages_by_heading(spark, data_dir):
    return lists_by_heading(read_pages(spark, data_dir))


@pytest.mark.parametrize("job", [P.extract_elements, pages_by_heading, P.page_fetch_summary, P.first_draw_per_page], ids=lambda j: j.__name__)
def test_pages_are_parsed_in_parts(spark, sf_dir, job):
    assert f", {PythonEvalType.SQL_SCALAR_ARROW_ITER_UDF}\n" in plan_of(job(spark, sf_dir))


def test_frequency_reads_two_columns(spark, sf_dir):
    plan = plan_of(A.ending_frequency_2(spark, sf_dir))
    assert "ReadSchema: struct<ngay:string,dacbiet:string>" in plan


def test_daily_filters_reach_the_scan(spark, sf_dir):
    plan = plan_of(P.daily_new_draw_batch(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(request_count), IsNotNull(http_status), EqualTo(request_count,1)" in plan


def test_rankings_are_top_n_not_full_sorts(spark, sf_dir):
    plan = plan_of(A.most_frequent_2(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
    by_series = plan_of(A.latest_by_series(spark, sf_dir))
    assert "WindowGroupLimit" in by_series


@pytest.mark.parametrize("job", [A.overdue_endings, A.recent_ending_frequency,
                                 U.series_gap_report, U.repeat_gap_distribution],
                         ids=lambda j: j.__name__)
def test_windows_are_partitioned_by_series(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    windows = [line for line in plan.splitlines() if line.strip(" +-:").startswith("Window [")]
    assert windows
    assert all("windowspecdefinition(series" in line for line in windows)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [M.ingested_draws, M.message_rejects, M.arrival_lag], ids=lambda j: j.__name__)
def test_messages_are_parsed_once(spark, sf_dir, job):
    assert plan_of(job(spark, sf_dir)).count("from_json(") == 1


def test_running_streams_parse_messages_once(spark, sf_dir):
    work = run_folder(spark, "test_plans")
    draws = J.stream_draws(read_messages(spark, sf_dir, streaming=True))
    query = J.start_running(J.running_frequency(draws), f"{work}/result", f"{work}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert plan.split("Physical Plan")[-1].count("from_json(") == 1


def test_reads_add_no_exchange(spark, sf_dir):
    for table in (read_pages(spark, sf_dir), read_messages(spark, sf_dir), read_raw_history(spark, sf_dir)):
        assert "Exchange" not in plan_of(table)


def test_streaks_shuffle_day_masks_only(spark, sf_dir):
    plan = plan_of(ending_streaks(A.draws(spark, sf_dir)))
    assert "Generate" not in plan and plan.count("FileScan") == 1


def test_a_day_is_looked_up_in_the_scan(spark, sf_dir):
    assert "PushedFilters: [In(ngay" in plan_of(A.draws_on_day(spark, sf_dir, "2024-03-05"))
