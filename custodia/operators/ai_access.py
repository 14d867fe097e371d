"""Who may call which model and AI function: audits of the usage log against entitlements.

Every audit first aggregates the usage log to one row per (role, model) or
(role, function) — a partial aggregation, so a hot role costs one row per
partition — and only then joins the small entitlement tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def calling_role(role_names: str = "role_names") -> F.Column:
    """The primary role of a call: the first of its roles, upper-cased."""
    return F.upper(F.try_element_at(F.col(role_names), F.lit(1)))


def residency(usage: DataFrame, spark: SparkSession, model_regions: dict, groups: dict, setting: str, home: str) -> DataFrame:
    """Per model: its region, calls, and whether the residency setting lets it serve.

    ``setting`` is ``DISABLED`` (the ``home`` region only), ``ANY_REGION`` or the name of a group of regions.
    """
    allowed_regions = {**groups, "DISABLED": (home,), "ANY_REGION": model_regions.values()}[setting]
    regions = spark.createDataFrame(list(model_regions.items()), "model_name string, region string")
    calls = usage.where(F.col("model_name").isNotNull()).groupBy("model_name").agg(F.count(F.lit(1)).alias("calls"))
    j = calls.join(F.broadcast(regions), "model_name", "left")
    inside = F.col("region").isin(*sorted(set(allowed_regions)))
    reason = (F.when(F.col("region").isNull(), F.lit("UNKNOWN_MODEL"))
              .when(inside, F.lit("REGION_GROUP")).otherwise(F.lit("OUT_OF_REGION")))
    return j.select("model_name", "region", "calls", (reason == "REGION_GROUP").alias("allowed"),
                    reason.alias("reason"))


def _with_model_grants(calls: DataFrame, privileges: DataFrame) -> DataFrame:
    """``calls`` per role and model, with ``specific`` and ``every`` set where the role holds that grant."""
    grants = privileges.where((F.col("privilege") == "USAGE") & (F.col("granted_on") == "MODEL")).select(
        "role", F.col("object_name").alias("model_name")).distinct()
    specific = grants.where(F.col("model_name") != "*").withColumn("specific", F.lit(True))
    every = grants.where(F.col("model_name") == "*").select("role").withColumn("every", F.lit(True))
    return calls.join(specific, ["role", "model_name"], "left").join(every, "role", "left")


def refusals_by_setting(usage: DataFrame, privileges: DataFrame, residencies: dict, allowlists: dict) -> DataFrame:
    """Per setting and role: logged calls that the residency or the model allow-list would refuse.

    Both dictionaries map a setting to the model names it admits, or to ``None``
    for every model. The log is scanned once; all settings are answered from its
    sums per role and model.
    """
    calls = usage.where(F.col("model_name").isNotNull()).groupBy(calling_role().alias("role"), "model_name").agg(
        F.count(F.lit(1)).alias("calls"), F.coalesce(F.sum("token_credits"), F.lit(0)).cast("decimal(38,6)").alias("credits"))
    granted = F.coalesce("specific", "every", F.lit(False))

    def admits(models) -> F.Column:
        return F.lit(True) if models is None else F.col("model_name").isin(*models)

    settings = F.array(*(F.struct(F.lit(r).alias("residency"), F.lit(a).alias("allowlist"), (~admits(served)).alias("outside"),
                                  (admits(served) & ~granted & ~admits(listed)).alias("denied"))
                         for r, served in residencies.items() for a, listed in allowlists.items()))
    rows = _with_model_grants(calls, privileges).select("role", "calls", "credits", F.inline(settings))
    refused = lambda test, value: F.sum(F.when(test, F.col(value)).otherwise(0))
    return rows.groupBy("residency", "allowlist", "role").agg(
        F.sum("calls").alias("calls"), refused(F.col("outside"), "calls").alias("refused_by_region"),
        refused(F.col("denied"), "calls").alias("refused_by_model"),
        refused(F.col("outside") | F.col("denied"), "credits").cast("decimal(38,6)").alias("refused_credits"))


def model_access(usage: DataFrame, privileges: DataFrame, allowlist) -> DataFrame:
    """Per (role, model): calls and the first rule that allows them (grant on the model, on all, allow-list).

    ``allowlist`` holds model names, or is ``ALL`` or ``None`` for every model or no model.
    """
    calls = usage.where(F.col("model_name").isNotNull()).groupBy(
        calling_role().alias("role"), "model_name").agg(F.count(F.lit(1)).alias("calls"))
    j = _with_model_grants(calls, privileges)
    listed = F.lit(allowlist == "ALL") if allowlist in ("ALL", "None", None) else F.col("model_name").isin(*allowlist)
    reason = (F.when(F.col("specific"), F.lit("MODEL_GRANT")).when(F.col("every"), F.lit("ALL_MODELS_GRANT"))
              .when(listed, F.lit("ALLOWLIST")).otherwise(F.lit("DENIED")))
    return j.select("role", "model_name", "calls", (reason != "DENIED").alias("allowed"), reason.alias("reason"))


def feature_coverage(spark: SparkSession, feature_roles: dict) -> DataFrame:
    """One row per feature role: ``every`` function but the named ones, or only those."""
    rows = [(role, every, list(functions)) for role, (every, functions) in feature_roles.items()]
    return spark.createDataFrame(rows, "feature_role string, every boolean, functions array<string>")


def feature_access(usage: DataFrame, privileges: DataFrame, closure: DataFrame, coverage: DataFrame,
                   ai_privilege: str) -> DataFrame:
    """Per (role, function): calls, and whether the role had the AI privilege and a covering feature role."""
    calls = usage.groupBy(calling_role().alias("role"), "function_name").agg(F.count(F.lit(1)).alias("calls"))
    has_priv = privileges.where((F.col("privilege") == ai_privilege) & (F.col("granted_on") == "ACCOUNT")).select(
        "role").distinct().withColumn("priv", F.lit(True))
    rights = closure.join(F.broadcast(coverage), F.col("inherited_role") == F.col("feature_role")).select("role", "every", "functions")
    covered = calls.join(rights, "role").where(F.col("every") != F.array_contains("functions", F.col("function_name"))).select(
        "role", "function_name").distinct().withColumn("covered", F.lit(True))
    j = calls.join(has_priv, "role", "left").join(covered, ["role", "function_name"], "left")
    reason = (F.when(F.col("priv").isNull(), F.lit("NO_AI_PRIVILEGE"))
              .when(F.col("covered").isNull(), F.lit("NO_FEATURE_ROLE")).otherwise(F.lit("OK")))
    return j.select("role", "function_name", "calls", (reason == "OK").alias("allowed"), reason.alias("reason"))
