"""Classification, tagging and protection-coverage jobs over the business tables."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia import storage
from custodia.operators import access, classify as cl, coverage as cov, tags as tg
from custodia.operators.policies import ADMIN, check_projection, ProjectionError
from custodia.plans import scenario as sc
from custodia.plans.entitlements import Entitlements
from custodia.sources.json_payloads import flatten_json_objects
from custodia.sources.tables import BUSINESS_TABLES, read_table, read_tables

# Masks carried by the sensitivity tag, one per type family, and the direct
# column bindings that beat them.
TAG_BINDINGS = (
    ("SENSIBILITE", "string", "MASK_PII_STRING"),
    ("SENSIBILITE", "date", "MASK_PII_DATE"),
    ("SENSIBILITE", "number", "MASK_PII_NUMBER"),
)
DIRECT_BINDINGS = (("transcripts", "transcription", "MASK_TRANSCRIPTION"),)


class Estate:
    """The business tables of one folder with their classification and tags.

    The classification and the merged tags are small results of full scans;
    each is stored once and read back, so consumers do not rescan the tables.
    """

    def __init__(self, spark: SparkSession, folder: str, profile: cl.Profile = cl.FRENCH_PROFILE,
                 tag_updates=sc.MANUAL_TAG_UPDATES):
        self.tag_updates = tag_updates
        self.spark = spark
        self.folder = folder
        self.profile = profile

    @cached_property
    def tables(self) -> dict:
        return read_tables(self.spark, self.folder, BUSINESS_TABLES)

    def classify_all(self) -> DataFrame:
        """Each table classified whole and on its own; one aggregate scan per table."""
        stats = cl.tables_rule_stats(self.spark, self.tables, self.profile.rules)
        return cl.pick_winners(cl.score(stats, self.profile), keep_undetected=False,
                               keys=("table_name", "column_name"))

    @cached_property
    def classification(self) -> DataFrame:
        return storage.cut_lineage(self.classify_all(), "classification")

    @cached_property
    def current_tags(self) -> DataFrame:
        c = self.classification
        return tg.auto_tags(c).unionByName(tg.map_tags(c, tg.tag_map_frame(self.spark)))

    @cached_property
    def checked_updates(self):
        updates = tg.manual_updates_frame(self.spark, self.tag_updates)
        return tg.check_updates(updates, tg.allowed_frame(self.spark))

    @cached_property
    def tags(self) -> DataFrame:
        accepted, _ = self.checked_updates
        return storage.cut_lineage(tg.merge_tags(self.current_tags, accepted), "column_tags")

    @cached_property
    def families(self) -> DataFrame:
        return cov.column_families(self.spark, self.tables)

    @cached_property
    def resolved(self) -> DataFrame:
        tb, db = cov.bindings_frame(self.spark, TAG_BINDINGS, DIRECT_BINDINGS)
        return cov.resolve_policies(self.tags, self.families, tb, db)

    @cached_property
    def inventory(self) -> DataFrame:
        return cov.policy_inventory(self.spark, self.resolved, sc.ROW_ACCESS_POLICIES, sc.PROJECTION_CONSTRAINTS)


def _personnel(spark, folder):
    return read_table(spark, folder, "personnel")


def classify_columns_builtin(spark: SparkSession, folder: str) -> DataFrame:
    return cl.classify_columns(_personnel(spark, folder), cl.BASIC_PROFILE, keep_undetected=True)


def classify_sampled(spark: SparkSession, folder: str, n: int = 5000) -> DataFrame:
    sample = cl.sample_rows(_personnel(spark, folder), n, ["employe_id"])
    return cl.classify_columns(sample, cl.BASIC_PROFILE, keep_undetected=True)


def classify_custom_rules(spark: SparkSession, folder: str) -> DataFrame:
    return cl.custom_rule_coverage(_personnel(spark, folder))


def rule_matches(spark: SparkSession, folder: str) -> DataFrame:
    nir, iban, phone = cl.FRENCH_RULES
    return cl.rule_matches(_personnel(spark, folder), "employe_id",
                           [(nir, "nir"), (iban, "iban"), (phone, "telephone_pro")])


def classify_with_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cl.classify_columns(_personnel(spark, folder), cl.FRENCH_PROFILE, keep_undetected=False)


def compare_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose category changes between the built-in rules and the French profile.

    Both rule sets are evaluated in the same aggregate pass over the table.
    """
    df = _personnel(spark, folder)
    stats = cl.rule_stats(df, tuple(dict.fromkeys(cl.BASIC_PROFILE.rules + cl.FRENCH_PROFILE.rules)))
    stats = storage.cut_lineage(stats, "compare_profiles")
    basic = {r.category for r in cl.BASIC_PROFILE.rules}
    french = {r.category for r in cl.FRENCH_PROFILE.rules}

    def winners(cats, profile):
        s = stats.where(F.col("category").isNull() | F.col("category").isin(*cats))
        return cl.pick_winners(cl.score(s, profile), keep_undetected=True)

    b = winners(basic, cl.BASIC_PROFILE).select("column_name", F.col("semantic_category").alias("before_category"))
    a = winners(french, cl.FRENCH_PROFILE).select("column_name", F.col("semantic_category").alias("after_category"))
    j = b.join(a, "column_name").where(F.col("before_category").isNotNull() | F.col("after_category").isNotNull())
    change = (F.when(F.col("before_category").isNull(), "ADDED").when(F.col("after_category").isNull(), "REMOVED")
              .when(F.col("before_category") == F.col("after_category"), "SAME").otherwise("CHANGED"))
    return j.select("column_name", "before_category", "after_category", change.alias("change"))


def classify_tables(spark: SparkSession, folder: str) -> DataFrame:
    return Estate(spark, folder).classify_all()


def auto_tags(spark: SparkSession, folder: str) -> DataFrame:
    return tg.auto_tags(Estate(spark, folder).classification)


def map_tags(spark: SparkSession, folder: str) -> DataFrame:
    return tg.map_tags(Estate(spark, folder).classification, tg.tag_map_frame(spark))


def merge_tags(spark: SparkSession, folder: str) -> DataFrame:
    return Estate(spark, folder).tags


def rejected_tag_updates(spark: SparkSession, folder: str, tag_updates=sc.MANUAL_TAG_UPDATES) -> DataFrame:
    """Refused manual tags with the reason and the value that the column keeps instead, if any."""
    est = Estate(spark, folder, tag_updates=tag_updates)
    kept = est.tags.select("table_name", "column_name", "tag", F.col("value").alias("kept_value"))
    return est.checked_updates[1].join(kept, ["table_name", "column_name", "tag"], "left")


def tag_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return tg.tag_inventory(Estate(spark, folder).tags)


def tag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return tg.tag_coverage(Estate(spark, folder).tags)


def classify_and_tag_estate(spark: SparkSession, folder: str) -> DataFrame:
    """Classify, derive, merge and store the column tags of the estate, with rejected updates."""
    est = Estate(spark, folder)
    run = storage.new_run_dir(spark, "classify_and_tag_estate")
    accepted, rejected = est.checked_updates
    storage.write_table(rejected, f"{run}/rejected_tag_updates")
    merged = tg.merge_tags(est.current_tags, accepted)
    return storage.write_table(merged, f"{run}/column_tags")


def policy_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return Estate(spark, folder).resolved


def policy_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return Estate(spark, folder).inventory


def policy_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return cov.policy_coverage(Estate(spark, folder).inventory)


def masking_gaps(spark: SparkSession, folder: str) -> DataFrame:
    est = Estate(spark, folder)
    return cov.masking_gaps(est.classification, est.tags, est.resolved)


def clear_text_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per role and sensitive employee column: can the role read it, and in clear?

    Reading needs SELECT (or OWNERSHIP) on the employee table with database and
    schema usage, and no projection constraint refusing the column; it is in
    clear only when the admin role is active, since the masks leave the admin
    alone.
    """
    est = Estate(spark, folder)
    ent = Entitlements(spark, folder)
    db, schema, obj = sc.QUALIFIED_PERSONNEL
    requests = spark.createDataFrame(
        [(f"{r}", r, "SELECT", db, schema, obj) for r in sc.ALL_ROLES],
        "query_id string, role_name string, privilege string, database_name string, schema_name string, "
        "object_name string")
    asking = ent.closure.where(F.col("role").isin(*sc.ALL_ROLES))
    decisions = access.access_decisions(requests, ent.direct, asking).select(
        F.col("role_name").alias("role"), F.col("allowed").alias("table_ok"))
    contexts = ent.contexts(sc.ALL_ROLES)
    constraints = sc.PROJECTION_CONSTRAINTS["personnel"]
    personnel_cols = est.tables["personnel"].columns
    rows = []
    for ctx in contexts:
        for c in personnel_cols:
            try:
                check_projection([c], personnel_cols, constraints, ctx)
                ok = True
            except ProjectionError:
                ok = False
            rows.append((ctx.role, c, ok, ctx.has(ADMIN)))
    proj = spark.createDataFrame(rows, "role string, column_name string, projection_ok boolean, admin boolean")
    sensitive = est.tags.where((F.col("table_name") == "personnel") & (F.col("tag") == "SENSIBILITE")).select(
        "column_name").distinct()
    j = proj.join(sensitive, "column_name").join(decisions, "role", "left")
    can = F.coalesce(F.col("table_ok"), F.lit(False)) & F.col("projection_ok")
    return j.select("role", "column_name", can.alias("can_read"), (can & F.col("admin")).alias("in_clear"))


def classification_backlog(spark: SparkSession, folder: str, runs: DataFrame | None = None,
                           as_of: dt.datetime = sc.AS_OF) -> DataFrame:
    """Tables of monitored databases that are due for classification.

    ``runs`` holds (database_name, schema_name, object_name, classified_at);
    none are recorded by default.
    """
    cat = read_table(spark, folder, "catalog_columns")
    objs = access.catalog_objects(cat)
    prof = spark.createDataFrame(
        [(d, p["min_age_days"], p["validity_days"], p["classify_views"]) for d, p in sc.MONITORED_DATABASES.items()],
        "database_name string, min_age_days int, validity_days int, classify_views boolean")
    if runs is None:
        runs = spark.createDataFrame([], "database_name string, schema_name string, object_name string, "
                                         "classified_at timestamp_ntz")
    key = ["database_name", "schema_name", "object_name"]
    last = runs.groupBy(*key).agg(F.max("classified_at").alias("last_run"))
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    j = objs.join(F.broadcast(prof), "database_name").where(
        (F.col("kind") == "TABLE") | ((F.col("kind") == "VIEW") & F.col("classify_views")))
    j = j.join(last, key, "left")
    due = (F.col("created") <= F.timestamp_add("DAY", -F.col("min_age_days"), as_of_col)) & (
        F.col("last_run").isNull() | (F.col("last_run") < F.timestamp_add("DAY", -F.col("validity_days"), as_of_col)))
    return j.where(due).select(*key, "created")


def classify_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the fields inside the access-log payloads, path by path, with the French profile."""
    logs = read_table(spark, folder, "access_logs")
    leaves = flatten_json_objects(logs.select(F.col("log_id").alias("id"), F.col("payload").alias("json")))
    values = leaves.select(F.col("path").alias("column_name"), F.col("last_key").alias("name"), "value")
    stats = cl.long_rule_stats(values, cl.FRENCH_PROFILE.rules, key="column_name", name_col="name")
    stats = storage.cut_lineage(stats, "payload_fields")
    winners = cl.pick_winners(cl.score(stats, cl.FRENCH_PROFILE), keep_undetected=False)
    counts = stats.select("column_name", "non_null").distinct()
    return winners.join(counts, "column_name").select(
        F.col("column_name").alias("path"), "semantic_category", "privacy_category", "confidence", "coverage",
        F.col("non_null").alias("values"))


RULE_MATCHES_SQL = r"""
SELECT employe_id, 'FR_NIR' AS rule, nir AS value, regexp_full_match(nir, '[12][0-9]{14}') AS matches FROM personnel
UNION ALL SELECT employe_id, 'FR_IBAN', iban, regexp_full_match(iban, 'FR[0-9]{25}') FROM personnel
UNION ALL SELECT employe_id, 'FR_PHONE', telephone_pro, regexp_full_match(telephone_pro, '\+33 [1-9]( [0-9]{2}){4}') FROM personnel
"""
CLASSIFY_CUSTOM_RULES_SQL = r"""
WITH candidates AS (
    SELECT 'nir' AS column_name, 'FR_NIR' AS rule, avg(regexp_full_match(nir, '[12][0-9]{14}')::int) AS coverage FROM personnel
    UNION ALL SELECT 'iban', 'FR_IBAN', avg(regexp_full_match(iban, 'FR[0-9]{25}')::int) FROM personnel
    UNION ALL SELECT 'telephone_pro', 'FR_PHONE', avg(regexp_full_match(telephone_pro, '\+33 [1-9]( [0-9]{2}){4}')::int) FROM personnel
    UNION ALL SELECT 'telephone_perso', 'FR_PHONE', avg(regexp_full_match(telephone_perso, '\+33 [1-9]( [0-9]{2}){4}')::int) FROM personnel)
SELECT column_name, rule, coverage, coalesce(coverage >= 0.8, false) AS detected,
       CASE WHEN coverage >= 0.95 THEN 'HIGH' WHEN coverage >= 0.8 THEN 'MEDIUM' END AS confidence FROM candidates
"""
CLASSIFICATION_BACKLOG_SQL = """
SELECT table_catalog AS database_name, table_schema AS schema_name, table_name AS object_name, min(created) AS created
FROM catalog_columns WHERE deleted IS NULL AND table_type = 'BASE TABLE' AND table_catalog IN ('NORDIA_RH', 'NORDIA_CRM', 'NORDIA_FINANCE')
GROUP BY ALL HAVING min(created) <= TIMESTAMP '2027-01-01'
"""
