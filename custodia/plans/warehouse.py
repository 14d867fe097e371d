"""Everyday warehouse jobs: shared business functions, work views and setup checks.

All of them are narrow projections, filters or one-pass aggregates over the
tables; each filter sits directly on the Parquet scan so it is pushed down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions import shared
from custodia.plans import scenario as sc
from custodia.sources.tables import BUSINESS_TABLES, read_table

# VAT rates tried, in this order, when working out the rate of an invoice.
VAT_RATES = ("20", "10", "5.5", "2.1")


def email_prefix_mask(spark: SparkSession, folder: str) -> DataFrame:
    p = read_table(spark, folder, "personnel")
    return p.select("employe_id", "email_pro", shared.mask_email_prefix(F.col("email_pro")).alias("masked_email"))


def personnel_tenure(spark: SparkSession, folder: str, as_of: dt.date = sc.AS_OF_DATE) -> DataFrame:
    p = read_table(spark, folder, "personnel")
    return p.select("employe_id", "date_embauche", "actif",
                    shared.tenure_years(F.col("date_embauche"), F.lit(as_of)).cast("int").alias("tenure_years"))


def invoice_vat_check(spark: SparkSession, folder: str) -> DataFrame:
    """VAT at 20 %, the first standard rate that explains the stated VAT, and whether the total adds up."""
    f = read_table(spark, folder, "factures")
    net, tva, ttc = F.col("montant_ht"), F.col("tva"), F.col("montant_ttc")
    rate = F.lit(None).cast("string")
    for r in reversed(VAT_RATES):
        rate = F.when(shared.vat_amount(net, F.lit(r)) == tva, F.lit(r)).otherwise(rate)
    return f.select(
        "facture_id", "numero_facture", "montant_ht", "tva",
        shared.vat_amount(net, F.lit("20")).alias("vat_at_20"),
        F.when(net.isNotNull() & tva.isNotNull(), rate).alias("rate_found"),
        ((net + tva) == ttc).alias("total_ok"))


# Whole value: '1' or '2' then 14 digits, no trimming.
NIR_RULE = r"\A[12][0-9]{14}\z"


def nir_validity(spark: SparkSession, folder: str) -> DataFrame:
    p = read_table(spark, folder, "personnel")
    nir = F.col("nir")
    return p.select("employe_id", "nir", shared.is_valid_nir(nir).alias("nir_valid"),
                    nir.rlike(NIR_RULE).alias("rule_match"))


def contact_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts of active companies; a plain equi-join Spark may broadcast when the company side is small."""
    contacts = read_table(spark, folder, "personnes")
    companies = read_table(spark, folder, "entreprises").where(F.col("actif")).select(
        "entreprise_id", "raison_sociale", "ville")
    return contacts.join(companies, "entreprise_id").select(
        "contact_id", "prenom", "nom", "email", "telephone_portable", "fonction", "raison_sociale", "ville")


def active_staff(spark: SparkSession, folder: str) -> DataFrame:
    p = read_table(spark, folder, "personnel")
    return p.where(F.col("actif")).select("employe_id", "prenom", "nom", "email_pro", "poste", "departement",
                                          "date_embauche", "type_contrat")


def overdue_invoices(spark: SparkSession, folder: str, as_of: dt.date = sc.AS_OF_DATE) -> DataFrame:
    f = read_table(spark, folder, "factures")
    as_of_col = F.lit(as_of)
    return f.where((F.col("statut") == "EN_RETARD") & (F.col("date_echeance") < as_of_col)).select(
        "facture_id", "numero_facture", "entreprise_id", "date_emission", "date_echeance", "montant_ttc",
        F.date_diff(as_of_col, F.col("date_echeance")).alias("days_overdue"))


def staged_file_listing(spark: SparkSession, folder: str, prefix: str = "stage/") -> DataFrame:
    """Files of the landing area; only path, size and time are read, never the contents."""
    files = read_table(spark, folder, "staged_files").select("path", "length", "modified_at")
    files = files.where(F.startswith(F.col("path"), F.lit(prefix)))
    rel = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    named = files.select("path", rel.alias("relative_path"), F.substring_index(rel, "/", -1).alias("name"),
                         "length", "modified_at")
    folder_part = F.when(F.col("relative_path").contains("/"), F.expr(
        "substring(relative_path, 1, length(relative_path) - length(name) - 1)")).otherwise(F.lit(""))
    extension = F.when(F.col("name").contains("."), F.lower(F.substring_index(F.col("name"), ".", -1))).otherwise(
        F.lit(""))
    return named.select("path", "relative_path", folder_part.alias("folder"), extension.alias("extension"),
                        "length", "modified_at")


def table_row_counts(spark: SparkSession, folder: str, tables=BUSINESS_TABLES) -> DataFrame:
    """Row count of every table; the per-table counts are one Spark job over all scans."""
    parts = [read_table(spark, folder, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def object_census(spark: SparkSession, folder: str, database_prefix: str = "NORDIA_") -> DataFrame:
    """Databases, schemas per database and base tables per database, among live catalogue rows."""
    live = read_table(spark, folder, "catalog_columns").where(F.col("deleted").isNull()).select(
        "table_catalog", "table_schema", "table_name", "table_type")
    per_db = live.groupBy("table_catalog").agg(
        F.count_distinct(F.when(F.col("table_schema") != "INFORMATION_SCHEMA", F.col("table_schema")))
        .alias("schemas"),
        F.count_distinct(F.when(F.col("table_type") == "BASE TABLE",
                                F.struct("table_schema", "table_name"))).alias("base_tables"))
    dbs = per_db.agg(F.count_if(F.startswith(F.col("table_catalog"), F.lit(database_prefix))).alias("n")).select(
        F.lit("databases").alias("object_kind"), F.lit(None).cast("string").alias("database_name"),
        F.col("n").cast("bigint").alias("object_count"))
    rest = per_db.select(F.col("table_catalog").alias("database_name"), F.inline(F.array(
        F.struct(F.lit("schemas").alias("object_kind"), F.col("schemas").alias("object_count")),
        F.struct(F.lit("base_tables").alias("object_kind"), F.col("base_tables").alias("object_count")))))
    return dbs.unionByName(rest.select("object_kind", "database_name", F.col("object_count").cast("bigint")))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; the tests compare each job with its query.
EMAIL_PREFIX_MASK_SQL = r"""
SELECT employe_id, email_pro, regexp_replace(email_pro, '^(.{2}).+@', '\1****@') AS masked_email FROM personnel
"""

PERSONNEL_TENURE_SQL = """
SELECT employe_id, date_embauche, actif, CAST(2027 - year(date_embauche) AS INT) AS tenure_years FROM personnel
"""

INVOICE_VAT_CHECK_SQL = """
WITH v AS (
  SELECT *, CAST(round(montant_ht * 20 / 100, 2) AS DECIMAL(12,2)) AS v20,
         CAST(round(montant_ht * 10 / 100, 2) AS DECIMAL(12,2)) AS v10,
         CAST(round(montant_ht * 5.5 / 100, 2) AS DECIMAL(12,2)) AS v55,
         CAST(round(montant_ht * 2.1 / 100, 2) AS DECIMAL(12,2)) AS v21
  FROM factures)
SELECT facture_id, numero_facture, montant_ht, tva, v20 AS vat_at_20,
       CASE WHEN v20 = tva THEN '20' WHEN v10 = tva THEN '10' WHEN v55 = tva THEN '5.5'
            WHEN v21 = tva THEN '2.1' END AS rate_found,
       montant_ht + tva = montant_ttc AS total_ok
FROM v
"""

NIR_VALIDITY_SQL = """
SELECT employe_id, nir, length(regexp_replace(nir, '[^0-9]', '', 'g')) = 15 AS nir_valid,
       regexp_full_match(nir, '[12][0-9]{14}') AS rule_match
FROM personnel
"""

CONTACT_DIRECTORY_SQL = """
SELECT p.contact_id, p.prenom, p.nom, p.email, p.telephone_portable, p.fonction, e.raison_sociale, e.ville
FROM personnes p JOIN entreprises e ON p.entreprise_id = e.entreprise_id
WHERE e.actif
"""

ACTIVE_STAFF_SQL = """
SELECT employe_id, prenom, nom, email_pro, poste, departement, date_embauche, type_contrat
FROM personnel WHERE actif
"""

OVERDUE_INVOICES_SQL = """
SELECT facture_id, numero_facture, entreprise_id, date_emission, date_echeance, montant_ttc,
       CAST(DATE '2027-01-01' - date_echeance AS INT) AS days_overdue
FROM factures WHERE statut = 'EN_RETARD' AND date_echeance < DATE '2027-01-01'
"""

TABLE_ROW_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'access_logs' AS table_name, count(*) AS row_count FROM access_logs
  UNION ALL SELECT 'entreprises', count(*) FROM entreprises
  UNION ALL SELECT 'factures', count(*) FROM factures
  UNION ALL SELECT 'personnel', count(*) FROM personnel
  UNION ALL SELECT 'personnes', count(*) FROM personnes
  UNION ALL SELECT 'transcripts', count(*) FROM transcripts)
ORDER BY table_name
"""

OBJECT_CENSUS_SQL = """
WITH live AS (SELECT * FROM catalog_columns WHERE deleted IS NULL)
SELECT 'databases' AS object_kind, CAST(NULL AS VARCHAR) AS database_name,
       count(DISTINCT table_catalog) FILTER (WHERE table_catalog LIKE 'NORDIA\\_%' ESCAPE '\\') AS object_count
FROM live
UNION ALL
SELECT 'schemas', table_catalog, count(DISTINCT table_schema) FILTER (WHERE table_schema <> 'INFORMATION_SCHEMA')
FROM live GROUP BY table_catalog
UNION ALL
SELECT 'base_tables', table_catalog,
       count(DISTINCT (table_schema, table_name)) FILTER (WHERE table_type = 'BASE TABLE')
FROM live GROUP BY table_catalog
"""
