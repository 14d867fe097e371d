"""AI governance jobs: model residency and access audits, governed prompts and batch inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia import storage
from custodia.operators import ai_access as ax
from custodia.operators import inference as inf
from custodia.operators.usage import ntz
from custodia.plans import scenario as sc
from custodia.plans.entitlements import Entitlements
from custodia.plans.governed import governed_personnel
from custodia.plans.landing import default_target
from custodia.sources.landing import read_or_none
from custodia.sources.tables import read_table

PROMPT_ROLES = sc.CORE_ROLES
# Model and function the governed inference calls, and credits per 1,000 tokens.
INFERENCE_MODEL = "atlas-pro"
INFERENCE_FUNCTION = "COMPLETE"
CREDITS_PER_1K_TOKENS = "0.002"


def residency_audit(spark: SparkSession, folder: str) -> DataFrame:
    usage = read_table(spark, folder, "ai_usage")
    return ax.residency(usage, spark, sc.MODEL_REGIONS, sc.REGION_GROUPS, sc.RESIDENCY_SETTING, sc.HOME_REGION)


def model_access_audit(spark: SparkSession, folder: str) -> DataFrame:
    usage = read_table(spark, folder, "ai_usage")
    return ax.model_access(usage, Entitlements(spark, folder).ai_privileges, sc.MODEL_ALLOWLIST)


def feature_access_audit(spark: SparkSession, folder: str) -> DataFrame:
    ent = Entitlements(spark, folder)
    usage = read_table(spark, folder, "ai_usage")
    return ax.feature_access(usage, ent.ai_privileges, ent.closure, ax.feature_coverage(spark, sc.FEATURE_ROLES),
                             sc.AI_PRIVILEGE)


def _text(c: str) -> F.Column:
    return F.col(c).cast("string")


def build_prompts(spark: SparkSession, folder: str, roles=PROMPT_ROLES) -> DataFrame:
    """One prompt per governed employee row, and one count prompt per role."""
    rows = governed_personnel(spark, folder, roles=roles)
    rows = storage.cut_lineage(rows, "build_prompts")
    prompt = F.concat(F.lit("Rédige une fiche pour "), _text("prenom"), F.lit(" "), _text("nom"), F.lit(" ("),
                      _text("poste"), F.lit(", "), _text("departement"), F.lit("), IBAN "), _text("iban"),
                      F.lit(", permis "), _text("permis_conduire"), F.lit("."))
    per_row = rows.select("role", "employe_id", prompt.alias("prompt"))
    counts = rows.groupBy("role").agg(F.count(F.lit(1)).alias("n"))
    all_roles = spark.createDataFrame([(r,) for r in roles], "role string")
    per_role = all_roles.join(counts, "role", "left").select(
        "role", F.lit(None).cast("bigint").alias("employe_id"),
        F.concat(F.lit("Nombre d'employés visibles : "), F.coalesce(F.col("n"), F.lit(0)).cast("string"))
        .alias("prompt"))
    return per_row.unionByName(per_role)


def batch_infer(spark: SparkSession, folder: str, model: inf.TextModel | None = None) -> DataFrame:
    """Every governed prompt through the text model, with output, error and token columns."""
    model = model or inf.first_words_model()
    return inf.batch_infer(build_prompts(spark, folder), model)


def governed_prompt_inference(spark: SparkSession, folder: str, model: inf.TextModel | None = None,
                              model_name: str = INFERENCE_MODEL, log_target: str | None = None) -> DataFrame:
    """Governed prompts, gated per role by model and feature grants, run and logged.

    A role may call when its model access is a grant or the allow-list and
    it holds the AI privilege with a feature role covering the function.
    Calls are appended to an inference log shaped like the usage log, so
    the cost reports read them like any other call. A call that a former run
    has logged is not logged again.
    """
    model = model or inf.first_words_model()
    ent = Entitlements(spark, folder)
    prompts = build_prompts(spark, folder)
    probe = prompts.select("role").distinct().select(
        F.array("role").alias("role_names"), F.lit(model_name).alias("model_name"),
        F.lit(INFERENCE_FUNCTION).alias("function_name"))
    m = ax.model_access(probe, ent.ai_privileges, sc.MODEL_ALLOWLIST).select("role", F.col("reason").alias("m_reason"))
    f = ax.feature_access(probe, ent.ai_privileges, ent.closure, ax.feature_coverage(spark, sc.FEATURE_ROLES),
                          sc.AI_PRIVILEGE).select("role", F.col("reason").alias("f_reason"))
    gated = prompts.join(m, "role", "left").join(f, "role", "left")
    allowed = (F.col("m_reason") != "DENIED") & (F.col("f_reason") == "OK")
    reason = F.when(F.col("m_reason") == "DENIED", F.lit("denied: no grant on model " + model_name)).otherwise(
        F.concat(F.lit("denied: "), F.col("f_reason")))
    gated = gated.select("role", "employe_id", "prompt", allowed.alias("allowed"), reason.alias("reason"))
    results = inf.batch_infer(gated, model, allowed=F.col("allowed"), denied_reason=F.col("reason"))
    results = storage.cut_lineage(results.select(
        "role", "employe_id", "prompt", "allowed", "output", "error", "prompt_tokens", "completion_tokens",
        "total_tokens", F.lit(model_name).alias("model_name")), "governed_prompt_inference")
    usage_schema = read_table(spark, folder, "ai_usage").schema
    log = results.where(F.col("allowed")).select(
        ntz(sc.AS_OF).alias("usage_time"), F.lit(None).cast("bigint").alias("user_id"),
        F.lit(INFERENCE_FUNCTION).alias("function_name"), "model_name", F.col("total_tokens").alias("tokens"),
        (F.col("total_tokens") * F.lit(CREDITS_PER_1K_TOKENS).cast("decimal(18,6)") / 1000)
        .cast(usage_schema["token_credits"].dataType).alias("token_credits"),
        F.sha2(F.concat_ws("|", "role", F.coalesce(F.col("employe_id").cast("string"), F.lit("count")),
                           "prompt"), 256).substr(1, 24).alias("query_id"),
        F.array("role").alias("role_names"), F.lit("BATCH").alias("client"), ntz(sc.AS_OF).alias("ingested_at"))
    target = log_target or default_target(spark, folder, "inference_log")
    known = read_or_none(spark, target)
    if known is not None:
        log = log.join(known.select("query_id"), "query_id", "left_anti").select(*known.columns)
    log.write.mode("append").parquet(target)
    return results


def ai_settings_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """How many logged calls each residency and model allow-list would refuse, per role."""
    in_regions = lambda regions: [m for m, region in sc.MODEL_REGIONS.items() if region in regions]
    residencies = {"DISABLED": in_regions((sc.HOME_REGION,)), "EU": in_regions(sc.REGION_GROUPS["EU"]), "ANY_REGION": None}
    allowlists = {"ALL": None, "LIST": sc.MODEL_ALLOWLIST, "NONE": ()}
    return ax.refusals_by_setting(read_table(spark, folder, "ai_usage"), Entitlements(spark, folder).ai_privileges, residencies, allowlists)
