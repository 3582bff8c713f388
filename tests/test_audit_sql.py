"""The audits and wind traces against the same results stated in DuckDB SQL."""

import pytest

from skymesh.plans import audit_jobs, audit_sql, model_jobs
from support import assert_same_rows, data_dir, duckdb_frame

CASES = [
    (audit_jobs.history_gaps, audit_sql.HISTORY_GAPS_SQL),
    (audit_jobs.national_aqi_daily, audit_sql.NATIONAL_AQI_DAILY_SQL),
    (audit_jobs.forecast_skill, audit_sql.FORECAST_SKILL_SQL),
    (audit_jobs.run_reconciliation, audit_sql.RUN_RECONCILIATION_SQL),
    (audit_jobs.fact_versions, audit_sql.FACT_VERSIONS_SQL),
    (audit_jobs.quota_usage, audit_sql.QUOTA_USAGE_SQL),
    (model_jobs.air_origin, audit_sql.AIR_ORIGIN_SQL),
]


def test_forecast_skill_with_pairs(spark):
    """Only the larger tables have forecasts of hours that were observed later."""
    root = data_dir("sf0.1")
    expected = duckdb_frame(audit_sql.FORECAST_SKILL_SQL, root)
    assert expected[1]
    assert_same_rows(audit_jobs.forecast_skill(spark, root), expected)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, tables):
    root = data_dir(tables)
    assert_same_rows(job(spark, root), duckdb_frame(sql, root))
