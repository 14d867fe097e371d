"""Monitoring of AI usage and model queries: latest calls, costs, spikes, budgets.

Design for a usage log that is the largest table of the estate and skewed
(one service account makes a large share of all calls):

* time windows are plain range filters on the scanned column, so Parquet
  row groups outside the window are skipped;
* "latest N" reports sort with a limit, which Spark plans as a per-partition
  top-N merged on one task that sees at most N rows per partition; names are
  joined to those N rows only;
* cost reports aggregate by id first (partial aggregation on every
  partition, so a hot user costs one partial row per partition) and join the
  small aggregate to the user table afterwards;
* the budget running sum is split by minute so a hot (user, day) never lands
  on one task: see ``first_crossings``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date) -> Column:
    """A zone-free timestamp literal (the logs carry local wall-clock times)."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("date")


def since(df: DataFrame, column: str, as_of: dt.datetime, delta: dt.timedelta) -> DataFrame:
    """Rows whose ``column`` is at or after ``as_of - delta`` (inclusive)."""
    return df.where(F.col(column) >= ntz(as_of - delta))


def is_model_query(text: Column, pattern: str) -> Column:
    """Case-insensitive SQL LIKE; Spark's ``%`` also spans line breaks."""
    return text.ilike(pattern)


def top_n(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``; ties take distinct ranks."""
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def with_user_names(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Adds ``user_name`` by ``user_id``; unknown ids keep their row with a null name."""
    names = users.select("user_id", F.col("name").alias("user_name"))
    return calls.join(names, "user_id", "left")


def call_order() -> list:
    """Latest first, then query id, function and model ascending with nulls last."""
    return [F.col("usage_time").desc(), F.col("query_id").asc_nulls_last(),
            F.col("function_name").asc_nulls_last(), F.col("model_name").asc_nulls_last()]


def latest_calls(usage: DataFrame, users: DataFrame | None, as_of: dt.datetime, n: int = 20) -> DataFrame:
    recent = since(usage, "usage_time", as_of, dt.timedelta(days=7))
    head = top_n(recent, call_order(), n)
    if users is None:
        return head
    return with_user_names(head, users).orderBy("rank")


def cost_by(usage: DataFrame, keys: list, order_value: str = "credits") -> DataFrame:
    """Calls, token sum and credit sum per key; sums ignore nulls and stay null when all are null."""
    return usage.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("tokens").alias("tokens"),
        F.sum("token_credits").cast("decimal(38,6)").alias(order_value))


def cost_by_user(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Per login name: ids are aggregated first, then named, then merged by name."""
    per_id = cost_by(usage, ["user_id"])
    named = with_user_names(per_id, users)
    out = named.groupBy("user_name").agg(
        F.sum("calls").alias("calls"), F.sum("tokens").alias("tokens"),
        F.sum("credits").cast("decimal(38,6)").alias("credits"))
    return out.orderBy(F.col("credits").desc_nulls_last(), F.col("user_name").asc_nulls_last())


def cost_by_model(usage: DataFrame) -> DataFrame:
    out = usage.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("tokens").cast("double").alias("avg_tokens"),
        F.avg("token_credits").cast("double").alias("avg_credits"),
        F.sum("token_credits").cast("decimal(38,6)").alias("total_credits"))
    return out.orderBy(F.col("total_credits").desc_nulls_last(), F.col("model_name").asc_nulls_last())


def daily_service_credits(usage: DataFrame) -> DataFrame:
    """Daily billing rows per AI service: all credits and the credits of calls that named a model."""
    credits = F.coalesce(F.col("token_credits"), F.lit(0))
    out = usage.groupBy(F.concat(F.lit("AI_"), F.col("function_name")).alias("service_type"),
                        F.to_date("usage_time").alias("usage_date")).agg(
        F.sum("token_credits").alias("credits_used"),
        F.sum(F.when(F.col("model_name").isNotNull(), credits).otherwise(F.lit(0))).alias("credits_used_compute"))
    return out.select("service_type", "usage_date", F.col("credits_used").cast("decimal(38,6)"),
                      F.col("credits_used_compute").cast("decimal(38,6)"))


def hourly_counts(queries: DataFrame, threshold: int) -> DataFrame:
    """(user_name, clock hour) groups with more than ``threshold`` queries."""
    g = queries.groupBy("user_name", F.date_trunc("hour", "start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"))
    return g.where(F.col("calls") > threshold).orderBy(F.col("calls").desc(), "user_name", "hour")


def daily_limits(usage: DataFrame, default: str, overrides) -> Column:
    """The credit limit of each call's (user_id, client); overrides are (user_id, client, limit)."""
    limit = F.lit(default).cast("decimal(18,6)")
    for user_id, client, value in overrides:
        limit = F.when((F.col("user_id") == user_id) & (F.col("client") == client),
                       F.lit(value).cast("decimal(18,6)")).otherwise(limit)
    return limit


def first_crossings(calls: DataFrame, group: list, order: list, amount: str, limit: str) -> DataFrame:
    """For each group: the first call, in ``order``, whose running sum of ``amount`` exceeds ``limit``.

    Group keys may be null; a null key is a group of its own.

    A limit of 0 picks the first call of the group. ``order``'s first column
    is a timestamp. The running sum is computed in three shuffles whose task
    size does not depend on how many calls one group holds:

    1. calls are split into chunks of one minute; a window inside each chunk
       gives the running sum within the chunk and its maximum;
    2. chunks (at most 1,440 per group and day) get the total of all earlier
       chunks of their group by a window over chunk rows, which are small;
    3. the first chunk whose offset plus in-chunk maximum exceeds the limit
       holds the crossing; its calls are joined back and the first one
       crossing is kept.

    Returns ``group`` columns, the crossing call's ``order`` columns,
    ``running`` and ``group_total``.
    """
    ts = order[0]
    chunk = F.date_trunc("minute", F.col(ts)).alias("chunk")
    zero = F.lit(0).cast(calls.schema[amount].dataType)
    c = calls.select(*group, *order, F.coalesce(F.col(amount), zero).alias("amt"), F.col(limit).alias("lim"), chunk)
    in_chunk = Window.partitionBy(*group, "chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    c = c.select("*", F.sum("amt").over(in_chunk).alias("run_in_chunk"),
                 F.row_number().over(Window.partitionBy(*group, "chunk").orderBy(*order)).alias("seq"))
    chunks = c.groupBy(*group, "chunk").agg(
        F.sum("amt").alias("chunk_sum"), F.max("run_in_chunk").alias("chunk_max"), F.first("lim").alias("lim"))
    by_group = Window.partitionBy(*group).orderBy("chunk")
    before = by_group.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    chunks = chunks.select(
        *group, "chunk", "chunk_max", "lim",
        F.coalesce(F.sum("chunk_sum").over(before), zero).alias("offset"),
        F.sum("chunk_sum").over(whole).alias("group_total"),
        F.row_number().over(by_group).alias("chunk_no"))
    crossing = chunks.where(((F.col("lim") == 0) & (F.col("chunk_no") == 1))
                            | ((F.col("lim") != 0) & (F.col("offset") + F.col("chunk_max") > F.col("lim"))))
    first_chunk = crossing.groupBy(*group).agg(F.min_by(F.struct("chunk", "offset", "group_total"), F.col("chunk"))
                                               .alias("x")).select(*group, "x.*")
    keys = [*group, "chunk"]
    on = [F.col(f"c.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    hits = c.alias("c").join(first_chunk.alias("f"), on).select("c.*", "f.offset", "f.group_total")
    hits = hits.withColumn("running", F.col("offset") + F.col("run_in_chunk"))
    hits = hits.where((F.col("lim") == 0) | (F.col("running") > F.col("lim")))
    best = hits.groupBy(*group).agg(F.min_by(F.struct(*order, "running", "group_total"),
                                             F.struct(*order, "seq")).alias("b"))
    return best.select(*group, "b.*")


def budget_breaches(usage: DataFrame, default: str, overrides) -> DataFrame:
    calls = usage.select("user_id", "client", F.to_date("usage_time").alias("day"), "usage_time", "query_id",
                         "token_credits", daily_limits(usage, default, overrides).alias("daily_limit"))
    x = first_crossings(calls, ["user_id", "client", "day"], ["usage_time", "query_id"], "token_credits",
                        "daily_limit")
    return x.select(
        "user_id", "client", "day", "usage_time", "query_id",
        F.col("running").cast("decimal(38,6)").alias("running_credits"),
        F.col("group_total").cast("decimal(38,6)").alias("day_credits"),
        daily_limits(x, default, overrides).alias("daily_limit"))
