"""The registry's temporary views answer Spark SQL like the DataFrame jobs."""

from __future__ import annotations

from consentry.plans import analytics, retrieval
from consentry.sources.catalog import register_views
from consentry.sources.registry import Registry


def test_views_answer_sql_like_the_jobs(spark, small):
    reg = Registry(spark, small)
    names = register_views(reg)
    assert "citizen_access_history" in names and "access_requests" in names
    by_sql = spark.sql("SELECT request_status, count(*) AS request_count "
                       "FROM access_requests GROUP BY request_status")
    by_job = retrieval.request_stats_by_status(reg).select("request_status", "request_count")
    assert sorted(by_sql.collect()) == sorted(by_job.collect())
    view = spark.table("citizen_access_history")
    assert sorted(view.collect()) == sorted(analytics.citizen_access_history_view(reg).collect())
    plan = spark.sql("SELECT count(*) FROM access_requests "
                     "WHERE request_date >= TIMESTAMP_NTZ '2025-12-01 00:00:00'")
    assert "PushedFilters: [IsNotNull(request_date), GreaterThanOrEqual(request_date" in \
        plan._jdf.queryExecution().executedPlan().toString()
