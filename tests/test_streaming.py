"""Streaming alerts on a made-up usage log: late calls, times ahead of arrival, restarts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from custodia.streaming import alerts

SCHEMA = "usage_time timestamp_ntz, user_id bigint, token_credits decimal(18,6), ingested_at timestamp_ntz"
START = dt.datetime(2026, 5, 1)
HOUR = dt.timedelta(hours=1)


def _calls():
    r = random.Random(3)
    rows = []
    for _ in range(1500):
        at = START + dt.timedelta(minutes=r.randrange(3 * 1440))
        delay = r.choice([0.8, 1, 1.5, 1.9, 2.5, 6, 40, -30]) * HOUR  # a negative delay: the call's time lies ahead of its arrival
        rows.append((at, r.randrange(3), None, at + delay))
    return sorted(rows, key=lambda row: row[3])


def _expected(rows):
    counts = Counter((user, at.replace(minute=0)) for at, user, _, arrived in rows if arrived <= at.replace(minute=0) + 3 * HOUR)
    last = max(row[3] for row in rows)
    return {k: n for k, n in counts.items() if n > 5 and k[1] + 3 * HOUR < last}


def _alerts(spark, folder):
    found = [((r.user_id, r.window_start), r.calls) for r in alerts.read_alerts(spark, alerts.HOURLY_CALL_SPIKES, folder).collect()]
    assert len(found) == len(dict(found))
    return dict(found)


def test_alerts_count_what_arrived_in_time_across_restarts(spark, tmp_path):
    rows = _calls()
    source, folder = str(tmp_path / "source"), str(tmp_path / "alerts")
    assert _alerts(spark, folder) == {}
    for k in range(4):
        part = rows[k * len(rows) // 4:(k + 1) * len(rows) // 4]
        spark.createDataFrame(part, SCHEMA).write.parquet(f"{source}/part={k}")
        stream = alerts.usage_stream(spark, f"{source}/*", spark.createDataFrame([], SCHEMA).schema)
        alerts.run_alerts(stream, alerts.HOURLY_CALL_SPIKES, folder)
    assert len(_expected(rows)) > 20
    assert _alerts(spark, folder) == _expected(rows)


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    rows, folder = _calls(), str(tmp_path / "alerts")
    advance = alerts._advance(alerts.HOURLY_CALL_SPIKES, folder, alerts.LATENESS)
    for _ in range(2):
        advance(spark.createDataFrame(rows, SCHEMA), 0)
    advance(spark.createDataFrame([], SCHEMA), 1)
    assert _alerts(spark, folder) == _expected(rows)
