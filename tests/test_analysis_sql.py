"""Each analysis job equals its SQL statement over the stored tables."""

from __future__ import annotations

import pytest

from drawstats.plans import analysis as A
from tests.conftest import rows_of, sql_rows

CASES = [
    (A.load_wire_history, A.LOAD_WIRE_HISTORY_SQL),
    (A.history_rejects, A.HISTORY_REJECTS_SQL),
    (A.draw_endings, A.DRAW_ENDINGS_SQL),
    (A.draw_count, A.DRAW_COUNT_SQL),
    (A.draws_on_day, A.DRAWS_ON_DAY_SQL),
    (A.ending_frequency_2, A.ENDING_FREQUENCY_2_SQL),
    (A.ending_frequency_3, A.ENDING_FREQUENCY_3_SQL),
    (A.ending_frequency_2_dense, A.ENDING_FREQUENCY_2_DENSE_SQL),
    (A.ending_frequency_3_dense, A.ENDING_FREQUENCY_3_DENSE_SQL),
    (A.ending_frequency_by_series, A.ENDING_FREQUENCY_BY_SERIES_SQL),
    (A.ending_frequency_by_year, A.ENDING_FREQUENCY_BY_YEAR_SQL),
    (A.slot_ending_frequency_2, A.SLOT_ENDING_FREQUENCY_SQL),
    (A.tier_null_counts, A.SLOT_NULL_COUNTS_SQL),
    (A.most_frequent_2, A.MOST_FREQUENT_2_SQL),
    (A.most_frequent_3, A.MOST_FREQUENT_3_SQL),
    (A.least_frequent_2, A.LEAST_FREQUENT_2_SQL),
    (A.least_frequent_3, A.LEAST_FREQUENT_3_SQL),
    (A.most_frequent_2_numeric_ties, A.MOST_FREQUENT_2_NUMERIC_TIES_SQL),
    (A.least_frequent_3_numeric_ties, A.LEAST_FREQUENT_3_NUMERIC_TIES_SQL),
    (A.least_frequent_2_dense, A.LEAST_FREQUENT_2_DENSE_SQL),
    (A.rank_endings_by_series, A.RANK_ENDINGS_BY_SERIES_SQL),
    (A.latest_100, A.LATEST_100_SQL),
    (A.latest_by_series, A.LATEST_BY_SERIES_SQL),
    (A.recent_endings_2, A.RECENT_ENDINGS_2_SQL),
    (A.recent_endings_3, A.RECENT_ENDINGS_3_SQL),
    (A.parity_counts, A.PARITY_COUNTS_SQL),
    (A.parity_share, A.PARITY_SHARE_SQL),
    (A.parity_by_series, A.PARITY_BY_SERIES_SQL),
    (A.distinct_draws, A.DISTINCT_DRAWS_SQL),
    (A.dashboard_summary, A.DASHBOARD_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, sf_dir, duck, job, sql):
    got = job(spark, sf_dir)
    want = sql_rows(duck, sql)
    assert rows_of(got) == want
