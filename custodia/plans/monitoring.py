"""Monitoring jobs over the AI usage log and the query history, as of a fixed instant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import usage as us
from custodia.plans import scenario as sc
from custodia.sources.tables import read_table

WEEK = dt.timedelta(days=7)


def _usage(spark, folder, window: dt.timedelta = WEEK, as_of: dt.datetime = sc.AS_OF) -> DataFrame:
    return us.since(read_table(spark, folder, "ai_usage"), "usage_time", as_of, window)


def _model_queries(spark, folder, window: dt.timedelta, as_of: dt.datetime = sc.AS_OF) -> DataFrame:
    q = us.since(read_table(spark, folder, "query_log"), "start_time", as_of, window)
    return q.where(us.is_model_query(F.col("query_text"), sc.MODEL_QUERY_PATTERN))


def recent_ai_calls(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    users = read_table(spark, folder, "ai_users")
    out = us.latest_calls(read_table(spark, folder, "ai_usage"), users, sc.AS_OF, n)
    return out.select("rank", "usage_time", "user_name", "function_name", "model_name", "tokens",
                      F.col("token_credits").alias("credits"), "query_id")


def recent_ai_calls_with_roles(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    out = us.latest_calls(read_table(spark, folder, "ai_usage"), None, sc.AS_OF, n)
    return out.select("rank", "usage_time", "function_name", "model_name", "role_names",
                      F.col("token_credits").alias("credits"), "query_id")


def _preview(n: int = 100):
    return F.substring(F.col("query_text"), 1, n).alias("query_preview")


def recent_model_queries(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    q = _model_queries(spark, folder, dt.timedelta(hours=2))
    top = us.top_n(q, [F.col("start_time").desc(), F.col("query_id").asc()], n)
    return top.select("rank", "user_name", "role_name", _preview(), "start_time",
                      (F.col("total_elapsed_time") / 1000.0).alias("duration_sec"), "credits_used_cloud_services")


def off_hours_calls(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Model queries before 07:00 or from 21:00."""
    q = _model_queries(spark, folder, WEEK)
    q = q.where((F.hour("start_time") < 7) | (F.hour("start_time") > 20))
    top = us.top_n(q, [F.col("start_time").desc(), F.col("query_id").asc()], n)
    return top.select("rank", "user_name", "role_name", _preview(), "start_time")


def hourly_spikes(spark: SparkSession, folder: str, threshold: int = 5) -> DataFrame:
    return us.hourly_counts(_model_queries(spark, folder, dt.timedelta(days=1)), threshold)


def cost_by_function_model(spark: SparkSession, folder: str) -> DataFrame:
    out = us.cost_by(_usage(spark, folder), ["function_name", "model_name"])
    return out.orderBy(F.col("credits").desc_nulls_last(), F.col("function_name").asc_nulls_last(),
                       F.col("model_name").asc_nulls_last())


def cost_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return us.cost_by_user(_usage(spark, folder), read_table(spark, folder, "ai_users"))


def cost_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return us.cost_by_model(_usage(spark, folder))


def daily_metering(spark: SparkSession, folder: str, days: int = 30, pattern: str = "%AI%") -> DataFrame:
    """Daily credits per AI service, from the usage log standing in for billing rows."""
    start = sc.AS_OF_DATE - dt.timedelta(days=days)
    usage = read_table(spark, folder, "ai_usage").where(F.col("usage_time") >= us.ntz(
        dt.datetime.combine(start, dt.time())))
    out = us.daily_service_credits(usage).where(F.col("service_type").ilike(pattern))
    return out.orderBy(F.col("usage_date").desc(), "service_type")


def budget_breaches(spark: SparkSession, folder: str) -> DataFrame:
    usage = read_table(spark, folder, "ai_usage")
    return us.budget_breaches(usage, sc.DEFAULT_DAILY_CREDITS, sc.DAILY_CREDIT_OVERRIDES)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the reports above return; the tests compare each job with its query.
RECENT_AI_CALLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY u.usage_time DESC, u.query_id, u.function_name, u.model_name) AS INT) AS rank,
       u.usage_time, n.name AS user_name, u.function_name, u.model_name, u.tokens, u.token_credits AS credits,
       u.query_id
FROM ai_usage u LEFT JOIN ai_users n USING (user_id)
WHERE u.usage_time >= TIMESTAMP '2026-12-25 00:00:00'
QUALIFY rank <= 20
"""

RECENT_MODEL_QUERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, query_id) AS INT) AS rank, user_name, role_name,
       substr(query_text, 1, 100) AS query_preview, start_time, total_elapsed_time / 1000.0 AS duration_sec,
       credits_used_cloud_services
FROM query_log
WHERE query_text ILIKE '%CORTEX%COMPLETE%' AND start_time >= TIMESTAMP '2026-12-31 22:00:00'
QUALIFY rank <= 20
"""

OFF_HOURS_CALLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, query_id) AS INT) AS rank, user_name, role_name,
       substr(query_text, 1, 100) AS query_preview, start_time
FROM query_log
WHERE query_text ILIKE '%CORTEX%COMPLETE%' AND start_time >= TIMESTAMP '2026-12-25 00:00:00'
  AND (hour(start_time) < 7 OR hour(start_time) > 20)
QUALIFY rank <= 10
"""

HOURLY_SPIKES_SQL = """
SELECT user_name, date_trunc('hour', start_time) AS hour, count(*) AS calls
FROM query_log
WHERE query_text ILIKE '%CORTEX%COMPLETE%' AND start_time >= TIMESTAMP '2026-12-31 00:00:00'
GROUP BY ALL HAVING count(*) > 5
"""

COST_BY_FUNCTION_MODEL_SQL = """
SELECT function_name, model_name, count(*) AS calls, sum(tokens) AS tokens,
       CAST(sum(token_credits) AS DECIMAL(38,6)) AS credits
FROM ai_usage WHERE usage_time >= TIMESTAMP '2026-12-25 00:00:00'
GROUP BY ALL
"""

COST_BY_USER_SQL = """
SELECT n.name AS user_name, count(*) AS calls, sum(u.tokens) AS tokens,
       CAST(sum(u.token_credits) AS DECIMAL(38,6)) AS credits
FROM ai_usage u LEFT JOIN ai_users n USING (user_id)
WHERE u.usage_time >= TIMESTAMP '2026-12-25 00:00:00'
GROUP BY ALL
"""

COST_BY_MODEL_SQL = """
SELECT model_name, count(*) AS calls, avg(tokens) AS avg_tokens, avg(CAST(token_credits AS DOUBLE)) AS avg_credits,
       CAST(sum(token_credits) AS DECIMAL(38,6)) AS total_credits
FROM ai_usage WHERE usage_time >= TIMESTAMP '2026-12-25 00:00:00'
GROUP BY ALL
"""

DAILY_METERING_SQL = """
SELECT 'AI_' || function_name AS service_type, CAST(usage_time AS DATE) AS usage_date,
       CAST(sum(token_credits) AS DECIMAL(38,6)) AS credits_used,
       CAST(sum(CASE WHEN model_name IS NOT NULL THEN coalesce(token_credits, 0) ELSE 0 END) AS DECIMAL(38,6))
         AS credits_used_compute
FROM ai_usage WHERE CAST(usage_time AS DATE) >= DATE '2026-12-02'
GROUP BY ALL
"""

BUDGET_BREACHES_SQL = """
WITH c AS (
  SELECT user_id, client, CAST(usage_time AS DATE) AS day, usage_time, query_id,
         CASE WHEN user_id = 1 AND client = 'NOTEBOOK' THEN 0 ELSE 5 END::DECIMAL(18,6) AS daily_limit,
         sum(coalesce(token_credits, 0)) OVER (PARTITION BY user_id, client, CAST(usage_time AS DATE)
             ORDER BY usage_time, query_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_credits,
         sum(coalesce(token_credits, 0)) OVER (PARTITION BY user_id, client, CAST(usage_time AS DATE))
             AS day_credits,
         row_number() OVER (PARTITION BY user_id, client, CAST(usage_time AS DATE) ORDER BY usage_time, query_id)
             AS k
  FROM ai_usage)
SELECT user_id, client, day, arg_min(usage_time, k) AS usage_time, arg_min(query_id, k) AS query_id,
       CAST(arg_min(running_credits, k) AS DECIMAL(38,6)) AS running_credits,
       CAST(any_value(day_credits) AS DECIMAL(38,6)) AS day_credits, any_value(daily_limit) AS daily_limit
FROM c
WHERE (daily_limit = 0) OR running_credits > daily_limit
GROUP BY user_id, client, day
"""
