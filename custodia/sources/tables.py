"""Reading the governed tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Readers stay
lazy, so the filters and column choices of each job reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six business tables that classification, tagging and coverage reports
# look at, in lower case as jobs name them.
BUSINESS_TABLES = ("personnel", "entreprises", "personnes", "factures", "access_logs", "transcripts")

# Fully qualified names of the business tables in the warehouse catalogue.
QUALIFIED_NAMES = {
    "personnel": "NORDIA_RH.EMPLOYES.PERSONNEL",
    "entreprises": "NORDIA_CRM.CLIENTS.ENTREPRISES",
    "personnes": "NORDIA_CRM.CONTACTS.PERSONNES",
    "factures": "NORDIA_FINANCE.COMPTABILITE.FACTURES",
    "access_logs": "NORDIA_LAKE.RAW.ACCESS_LOGS",
    "transcripts": "NORDIA_AI.PUBLIC.TRANSCRIPTIONS_SUPPORT",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}
