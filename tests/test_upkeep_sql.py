"""History upkeep and backfill jobs equal their SQL statements over the stored tables."""

from __future__ import annotations

import pytest

from drawstats.plans import upkeep as U
from tests.conftest import rows_of, sql_rows

CASES = [
    (U.conflicting_versions, U.CONFLICTING_VERSIONS_SQL),
    (U.resend_counts, U.RESEND_COUNTS_SQL),
    (U.missing_draw_days, U.MISSING_DRAW_DAYS_SQL),
    (U.series_overview, U.SERIES_OVERVIEW_SQL),
    (U.backfill_windows, U.BACKFILL_WINDOWS_SQL),
    (U.backfill_coverage, U.BACKFILL_COVERAGE_SQL),
    (U.last_draw_day, U.LAST_DRAW_DAY_SQL),
    (U.repeated_fetches, U.REPEATED_FETCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, sf_dir, duck, job, sql):
    assert rows_of(job(spark, sf_dir)) == sql_rows(duck, sql)
