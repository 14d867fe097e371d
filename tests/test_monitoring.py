"""Usage and query-history reports against their reference SQL, and the budget running sum."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custodia.operators import usage as us
from custodia.plans import monitoring as mon
from conftest import assert_same_rows

CASES = [
    (mon.recent_ai_calls, mon.RECENT_AI_CALLS_SQL, ["ai_usage", "ai_users"], True),
    (mon.recent_model_queries, mon.RECENT_MODEL_QUERIES_SQL, ["query_log"], True),
    (mon.off_hours_calls, mon.OFF_HOURS_CALLS_SQL, ["query_log"], True),
    (mon.hourly_spikes, mon.HOURLY_SPIKES_SQL, ["query_log"], False),
    (mon.cost_by_function_model, mon.COST_BY_FUNCTION_MODEL_SQL, ["ai_usage"], False),
    (mon.cost_by_user, mon.COST_BY_USER_SQL, ["ai_usage", "ai_users"], False),
    (mon.cost_by_model, mon.COST_BY_MODEL_SQL, ["ai_usage"], False),
    (mon.daily_metering, mon.DAILY_METERING_SQL, ["ai_usage"], False),
    (mon.budget_breaches, mon.BUDGET_BREACHES_SQL, ["ai_usage"], False),
]


@pytest.mark.parametrize("job,sql,tables,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql, tables, ordered):
    assert_same_rows(job(spark, small), small, sql, tables, ordered)


def test_first_crossing_inside_a_busy_minute_and_across_minutes(spark):
    t = dt.datetime(2026, 12, 1, 10, 0, 0)
    rows = [
        # group 1: crosses 5 on the third call, two calls in the same minute
        (1, "A", t, "q1", Decimal("2")), (1, "A", t + dt.timedelta(seconds=5), "q2", Decimal("2")),
        (1, "A", t + dt.timedelta(seconds=5), "q3", Decimal("2")), (1, "A", t + dt.timedelta(minutes=3), "q4", None),
        # group 2 (null client): null credits add nothing, never crosses
        (2, None, t, "q5", None), (2, None, t, "q6", Decimal("1")),
        # group 3: a negative credit pulls the sum back below the limit
        (3, "A", t, "q7", Decimal("6")), (3, "A", t + dt.timedelta(minutes=1), "q8", Decimal("-4")),
        # user 1 in the notebook: limit 0, first call breaches
        (1, "NOTEBOOK", t + dt.timedelta(hours=1), "q9", Decimal("0")),
        (1, "NOTEBOOK", t + dt.timedelta(hours=2), "q10", Decimal("1")),
    ]
    usage = spark.createDataFrame(rows, "user_id bigint, client string, usage_time timestamp_ntz, query_id string, "
                                        "token_credits decimal(18,6)")
    got = {(r.user_id, r.client): r for r in us.budget_breaches(usage, "5", ((1, "NOTEBOOK", "0"),)).collect()}
    assert set(got) == {(1, "A"), (3, "A"), (1, "NOTEBOOK")}
    assert got[(1, "A")].query_id == "q3" and got[(1, "A")].running_credits == Decimal("6")
    assert got[(1, "A")].day_credits == Decimal("6")
    assert got[(3, "A")].query_id == "q7" and got[(3, "A")].day_credits == Decimal("2")
    assert got[(1, "NOTEBOOK")].query_id == "q9" and got[(1, "NOTEBOOK")].daily_limit == Decimal("0")


def test_model_query_pattern_spans_lines_and_case(spark):
    # made-up query texts for the test
    df = spark.createDataFrame([("select ai.Cortex.\ncomplete('m', 'x')",), ("select 1 -- cortex complete",),
                                ("select complete then cortex",)], "query_text string")
    got = [r[0] for r in df.select(us.is_model_query(F.col("query_text"), "%CORTEX%COMPLETE%")).collect()]
    assert got == [True, True, False]


@pytest.mark.parametrize("job,sql,tables,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql, tables, ordered):
    assert_same_rows(job(spark, odd), odd, sql, tables, ordered)
