"""Governed reads of the business tables, one answer per role."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia import storage
from custodia.functions import pii
from custodia.operators import policies as pol
from custodia.operators.coverage import bindings_frame, column_families, resolve_policies
from custodia.operators.tags import TAG_COLUMNS
from custodia.plans import scenario as sc
from custodia.plans.classification import DIRECT_BINDINGS, TAG_BINDINGS, Estate
from custodia.plans.entitlements import Entitlements
from custodia.plans.landing import payslips
from custodia.sources.tables import read_table


def personnel_masks(personnel: DataFrame) -> dict:
    """Mask of every tag-masked employee column, chosen by type and category."""
    out = {}
    for column, category in sc.PERSONNEL_MASKED.items():
        out[column] = pol.mask_pii_date if category is None else pol.mask_pii_string(category)
    return out


def masked_personnel(spark: SparkSession, folder: str) -> DataFrame:
    """The whole employee table as each core role reads it through its masks."""
    ent = Entitlements(spark, folder)
    personnel = read_table(spark, folder, "personnel")
    return pol.governed_read(personnel, ent.contexts(sc.CORE_ROLES), personnel.columns,
                             personnel_masks(personnel))


def governed_personnel(spark: SparkSession, folder: str, roles=sc.READ_ROLES,
                       columns=sc.EXTRACT_COLUMNS) -> DataFrame:
    """Row filter by department, tag-driven masks and projection constraints, per role.

    Raises ``ProjectionError`` when a role asks for a column barred to it.
    """
    ent = Entitlements(spark, folder)
    personnel = read_table(spark, folder, "personnel")
    return pol.governed_read(
        personnel, ent.contexts(roles), list(columns), personnel_masks(personnel),
        row_filter=sc.DEPARTMENT_POLICY, constraints=sc.PROJECTION_CONSTRAINTS["personnel"])


def governed_personnel_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write one governed extract of the employee table per role and return what was written."""
    df = governed_personnel(spark, folder)
    run = storage.new_run_dir(spark, "governed_personnel_extract")
    stored = storage.write_table(df, run, partition_by=["role"])
    return stored.select(*df.columns)


def personnel_rows_by_role(spark: SparkSession, folder: str) -> DataFrame:
    ent = Entitlements(spark, folder)
    personnel = read_table(spark, folder, "personnel")
    return pol.governed_read(personnel, ent.contexts(sc.ALL_ROLES), ["employe_id", "departement"], {},
                             row_filter=sc.DEPARTMENT_POLICY)


def sector_entitlements(spark: SparkSession) -> DataFrame:
    """The sectors of the company table that each primary role may see, one row each."""
    return spark.createDataFrame([(r, s) for r, sectors in sc.SECTORS_BY_ROLE.items() for s in sectors], "role string, value string")


def governed_companies_by_sector(spark: SparkSession, folder: str, entitlements: DataFrame | None = None) -> DataFrame:
    """Companies visible per role through a table of sector entitlements of its primary role."""
    policy = pol.EntitlementFilter("secteur_activite", entitlements or sector_entitlements(spark))
    ent = Entitlements(spark, folder)
    companies = read_table(spark, folder, "entreprises")
    rows = pol.governed_read(companies, ent.contexts(sc.ALL_ROLES),
                             ["entreprise_id", "raison_sociale", "secteur_activite"], {},
                             row_filter=policy)
    # Per-role totals come from a partial aggregation (one row per role) that
    # is broadcast back to the rows; a window by role would put every row of
    # a role into one task.
    totals = rows.groupBy("role").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_distinct("secteur_activite").alias("sectors"))
    return rows.join(F.broadcast(totals), "role").select(
        "role", "entreprise_id", "raison_sociale", "secteur_activite", "companies", "sectors")


def visibility_by_role(spark: SparkSession, folder: str) -> DataFrame:
    ent = Entitlements(spark, folder)
    ctx = ent.contexts(sc.ALL_ROLES)
    personnel = read_table(spark, folder, "personnel")
    companies = read_table(spark, folder, "entreprises")
    return pol.visibility_by_role(personnel, sc.DEPARTMENT_POLICY, ctx, "personnel").union(
        pol.visibility_by_role(companies, sc.SECTOR_POLICY, ctx, "entreprises"))


def projection_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per role and requested column (``*`` included): would the output be refused?

    The requests are the columns of the tables' schemas, so the job reads only
    metadata of the tables and the role graph.
    """
    ent = Entitlements(spark, folder)
    rows = []
    for table in ("personnel", "access_logs"):
        cols = read_table(spark, folder, table).columns
        constraints = sc.PROJECTION_CONSTRAINTS.get(table, ())
        for ctx in ent.contexts(sc.READ_ROLES):
            for c in list(cols) + ["*"]:
                try:
                    pol.check_projection([c], cols, constraints, ctx)
                    ok = True
                except pol.ProjectionError:
                    ok = False
                rows.append((ctx.role, table, c, ok))
    return spark.createDataFrame(rows, "role string, table_name string, column_name string, allowed boolean")


def _policy_mask(policy: str, category: str | None, data_type: str) -> pol.MaskFn:
    """What a masking policy does to a column of that semantic category and type."""
    return {
        "MASK_PII_STRING": lambda: pol.mask_pii_string(category),
        "MASK_PII_DATE": lambda: pol.mask_pii_date,
        "MASK_PII_NUMBER": lambda: pol.mask_pii_number(data_type),
        "MASK_TRANSCRIPTION": lambda: pol.mask_free_text(pii.redact, clear_roles=(pol.ADMIN, pol.ENGINEER), redacted_first=(pol.ANALYST,)),
    }[policy]()


def governed_estate_extract(spark: SparkSession, folder: str, tag_updates=sc.MANUAL_TAG_UPDATES,
                            entitlements: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """Write each role's copy of every business table, and report what its masked columns still reveal.

    Masks follow from the column tags, so a column that gets a tag is masked
    without a change here. A role's copy leaves out the columns that a projection
    constraint refuses it; tagged columns without a mask for their type are left
    out of all copies. Roles with the same columns are written in one scan, to
    ``<run>/<table>/<roles>/role=<role>``.
    """
    est = Estate(spark, folder, tag_updates=tag_updates)
    contexts = Entitlements(spark, folder).contexts(sc.CORE_ROLES)
    run = run or storage.new_run_dir(spark, "governed_estate_extract")
    sectors = storage.write_table(entitlements or sector_entitlements(spark), f"{run}/sector_entitlements")
    row_filters = {"personnel": sc.DEPARTMENT_POLICY, "entreprises": pol.EntitlementFilter("secteur_activite", sectors)}
    category = est.current_tags.where("tag = 'SEMANTIC_CATEGORY'").select("table_name", "column_name", F.col("value").alias("category"))
    # One row per governed column of the estate.
    resolved = est.resolved.join(category, ["table_name", "column_name"], "left").select("table_name", "column_name", "policy", "category").collect()
    report, reported = None, []
    for table, df in est.tables.items():
        types = dict(df.dtypes)
        own = [r for r in resolved if r["table_name"] == table]
        masks = {r["column_name"]: _policy_mask(r["policy"], r["category"], types[r["column_name"]]) for r in own if r["policy"]}
        unmasked = {r["column_name"] for r in own if not r["policy"]}
        groups: dict[tuple, list] = {}
        for ctx in contexts:
            refused = pol.refused_columns(df.columns, sc.PROJECTION_CONSTRAINTS.get(table, ()), ctx)
            groups.setdefault(tuple(c for c in df.columns if c not in unmasked and c not in refused), []).append(ctx)
        for columns, roles in groups.items():
            shown = {c: m for c, m in masks.items() if c in columns}
            copy = pol.governed_read(df, roles, list(columns), shown, row_filters.get(table))
            copy.write.partitionBy("role").parquet(f"{run}/{table}/{'-'.join(ctx.role for ctx in roles)}")
            if shown:
                reported += [(ctx.role, table, r["column_name"], r["policy"]) for ctx in roles for r in own if r["column_name"] in shown]
                part = pol.exposure_by_role(df, roles, shown, row_filters.get(table)).withColumn("table_name", F.lit(table))
                report = part if report is None else report.unionByName(part)
    every = spark.createDataFrame(reported, "role string, table_name string, column_name string, policy string")
    if report is None:
        return every.select("*", *(F.lit(0).cast("bigint").alias(c) for c in ("visible_rows", "filled", "distinct_values", "unchanged")))
    return every.join(report, ["role", "table_name", "column_name"], "left").fillna(0).select(
        "role", "table_name", "column_name", "policy", "visible_rows", "filled", "distinct_values", "unchanged")


SALARY_TAGS = (("payslips", "salaire_brut", "SENSIBILITE", "INTERNE"), ("payslips", "salaire_net", "SENSIBILITE", "INTERNE"))


def governed_payroll_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll per department and month, from the employees that each role sees and the salaries as it reads them.

    The tags of the salary columns are recorded with the run, and their masks
    follow from them. A payslip that came in several files counts once.
    """
    run = storage.new_run_dir(spark, "governed_payroll_report")
    tags = storage.write_table(spark.createDataFrame([(*t, "MANUAL") for t in SALARY_TAGS], ", ".join(f"{c} string" for c in TAG_COLUMNS)), f"{run}/column_tags")
    wide = "decimal(20,2)"  # a rounded salary may have one digit more
    slips = payslips(spark, folder).withColumns({c: F.col(c).cast(wide) for _, c, _, _ in SALARY_TAGS})
    resolved = resolve_policies(tags, column_families(spark, {"payslips": slips}), *bindings_frame(spark, TAG_BINDINGS, DIRECT_BINDINGS))
    masks = {r["column_name"]: _policy_mask(r["policy"], None, wide) for r in resolved.collect()}
    # Two columns of the employee table look small by their file size; they are merged, never broadcast.
    staff = read_table(spark, folder, "personnel").select("employe_id", "departement").hint("merge")
    paid = slips.join(staff, "employe_id")
    rows = pol.governed_read(paid, Entitlements(spark, folder).contexts(sc.CORE_ROLES), ["departement", "mois", "employe_id", *masks], masks, sc.DEPARTMENT_POLICY)
    return rows.groupBy("role", "departement", "mois").agg(
        F.count_distinct("employe_id").alias("employees"), F.sum("salaire_brut").cast(wide).alias("gross_pay"), F.sum("salaire_net").cast(wide).alias("net_pay"))


TRAITS = ("date_naissance", "genre", "nationalite", "ville", "departement", "poste")


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How many people each set of harmless-looking columns still singles out, as each role reads them.

    Rows that differ in their id alone are one person. People are counted per
    combination of all traits first; the sets are then summed from those counts.
    """
    personnel = read_table(spark, folder, "personnel")
    people = personnel.dropDuplicates([c for c in personnel.columns if c != "employe_id"])
    masks = {c: m for c, m in personnel_masks(personnel).items() if c in TRAITS}
    contexts = Entitlements(spark, folder).contexts(sc.CORE_ROLES)
    seen = pol.governed_read(people, contexts, list(TRAITS), masks, sc.DEPARTMENT_POLICY).groupBy("role", *TRAITS).agg(F.count(F.lit(1)).alias("n"))
    subsets = [[t for i, t in enumerate(TRAITS) if number >> i & 1] for number in range(1, 1 << len(TRAITS))]
    columns = [F.col(c) for c in ("role", *TRAITS)]
    groups = seen.groupingSets([[F.col("role"), *map(F.col, s)] for s in subsets], *columns).agg(F.sum("n").alias("alike"), F.grouping_id().alias("left_out"))
    risk = groups.groupBy("role", "left_out").agg(
        F.sum("alike").alias("people"), F.count(F.lit(1)).alias("groups"), F.count_if(F.col("alike") == 1).alias("singled_out"), F.min("alike").alias("smallest_group"))
    # Spark numbers a grouping set by the columns it leaves out, the first one in the highest bit.
    number = lambda s: sum(1 << i for i, t in enumerate(reversed(TRAITS)) if t not in s)
    every = spark.createDataFrame([(ctx.role, number(s), ", ".join(s)) for ctx in contexts for s in subsets], "role string, left_out long, traits string")
    return every.join(risk, ["role", "left_out"], "left").fillna(0).select("role", "traits", "people", "groups", "singled_out", "smallest_group")
