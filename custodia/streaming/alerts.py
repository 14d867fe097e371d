"""Structured Streaming alerts over the AI usage log.

The log arrives in the order of ``ingested_at``, while windows are those of the
call's own time. Some calls carry times that lie ahead of their arrival, so the
newest call time says nothing about what is still to come. The stream's clock is
therefore the newest arrival: a window closes once the clock has passed its end
by the allowed lateness, and calls that arrived by then count.

Every micro-batch adds its sums to those of the windows still open, as ordinary
DataFrame work, and stores them under the alerts' folder. Its last step adds one
row to the folder's log, so a batch counts whole or not at all: one that was
stopped is invisible and is done again, and one that the stream repeats after a
restart is skipped. Folders of former batches stay as they are.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators.usage import ntz
from custodia.sources.landing import read_or_none

LATENESS = "2 hours"


@dataclass(frozen=True)
class WindowAlert:
    """Alert when ``measure``, a sum or count over a user's window, exceeds ``threshold``."""

    name: str
    length: str
    measure: str
    data_type: str
    threshold: str


HOURLY_CALL_SPIKES = WindowAlert("calls", "1 hour", "count(*)", "bigint", "5")
DAILY_SPEND = WindowAlert("credits", "1 day", "sum(token_credits)", "decimal(38,6)", "5")


def usage_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """The usage log as a stream of Parquet files; a batch takes all new files unless ``files_per_batch`` is given.

    Files of one batch may arrive in any order, those of different batches must follow each other in ``ingested_at``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def window_sums(usage: DataFrame, alert: WindowAlert, lateness: str = LATENESS, since=None) -> DataFrame:
    """``user_id``, ``window_start``, ``window_end`` and ``value`` of the calls that arrived in time.

    Calls of windows that were closed when the clock stood at ``since`` are left out.
    """
    calls = usage.withColumn("w", F.window("usage_time", alert.length))
    last_arrival = F.col("w.end") + F.expr(f"INTERVAL {lateness}")
    calls = calls.where(F.col("ingested_at") <= last_arrival)
    if since is not None:
        calls = calls.where(last_arrival >= ntz(since))
    return calls.groupBy("user_id", "w").agg(F.expr(alert.measure).cast(alert.data_type).alias("value")).select(
        "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value")


def _advance(alert: WindowAlert, folder: str, lateness: str):
    """What a micro-batch does: add to the open windows, close those that are due, and log the batch."""

    def advance(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        log = read_or_none(spark, f"{folder}/log")
        last = log.orderBy(F.desc("batch")).first() if log is not None else None
        if last is not None and last["batch"] >= number:
            return
        newest = batch.agg(F.max("ingested_at")).first()[0]
        before = last["clock"] if last is not None else None
        clock = max((t for t in (newest, before) if t is not None), default=None)
        sums = window_sums(batch, alert, lateness, since=before)
        if last is not None:
            still_open = spark.read.schema(sums.schema).parquet(f"{folder}/windows/{last['attempt']}/closed=false")
            sums = sums.unionByName(still_open).groupBy("user_id", "window_start", "window_end").agg(
                F.sum("value").cast(alert.data_type).alias("value"))
        due = F.coalesce(F.col("window_end") + F.expr(f"INTERVAL {lateness}") < (ntz(clock) if clock else F.lit(None)), F.lit(False))
        kept = sums.withColumn("closed", due).where(~F.col("closed") | (F.col("value") > F.lit(alert.threshold).cast(alert.data_type)))
        attempt = uuid.uuid4().hex
        for closed in (False, True):
            kept.where(F.col("closed") == closed).drop("closed").write.parquet(f"{folder}/windows/{attempt}/closed={str(closed).lower()}")
        spark.createDataFrame([(number, attempt, clock)], "batch long, attempt string, clock timestamp_ntz").coalesce(1).write.mode("append").parquet(f"{folder}/log")

    return advance


def run_alerts(usage: DataFrame, alert: WindowAlert, folder: str, lateness: str = LATENESS, until_caught_up: bool = True):
    """Run the alert on a usage stream; alerts, open windows and progress are kept in ``folder``.

    With ``until_caught_up`` the query takes everything available and stops (a
    scheduled run); otherwise it keeps running and is returned. A later run with
    the same folder goes on where the last one stopped.
    """
    writer = usage.writeStream.foreachBatch(_advance(alert, folder, lateness)).option("checkpointLocation", f"{folder}/checkpoint")
    if not until_caught_up:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, alert: WindowAlert, folder: str) -> DataFrame:
    """All alerts so far: one row per user and window."""
    log = read_or_none(spark, f"{folder}/log")
    schema = f"user_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, value {alert.data_type}"
    if log is None:
        found = spark.createDataFrame([], schema)
    else:
        done = [f"{folder}/windows/{r['attempt']}/closed=true" for r in log.select("attempt").toLocalIterator()]
        found = spark.read.schema(schema).parquet(*done)
    return found.withColumnRenamed("value", alert.name)
