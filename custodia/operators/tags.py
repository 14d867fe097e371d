"""Column tags: record, derive, merge and report governance tags.

Tags are rows ``(table_name, column_name, tag, value, apply_method)`` in an
ordinary table rather than catalogue metadata, so every audit is a join or a
grouped aggregate and tags can be kept append-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.sources.tables import QUALIFIED_NAMES

TAG_COLUMNS = ["table_name", "column_name", "tag", "value", "apply_method"]
SYSTEM_TAGS = ("SEMANTIC_CATEGORY", "PRIVACY_CATEGORY")

# Tag map: semantic category -> (SENSIBILITE, RGPD); None means no RGPD tag.
TAG_MAP = {
    "NAME": ("TRES_SENSIBLE", "IDENTIFIANT_DIRECT"),
    "NATIONAL_IDENTIFIER": ("TRES_SENSIBLE", "IDENTIFIANT_DIRECT"),
    "PASSPORT": ("TRES_SENSIBLE", "IDENTIFIANT_DIRECT"),
    "BANK_ACCOUNT": ("TRES_SENSIBLE", "IDENTIFIANT_DIRECT"),
    "PAYMENT_CARD": ("TRES_SENSIBLE", "IDENTIFIANT_DIRECT"),
    "FR_NIR": ("TRES_SENSIBLE", "IDENTIFIANT_DIRECT"),
    "FR_IBAN": ("TRES_SENSIBLE", "IDENTIFIANT_DIRECT"),
    "EMAIL": ("SENSIBLE", "IDENTIFIANT_DIRECT"),
    "PHONE_NUMBER": ("SENSIBLE", "QUASI_IDENTIFIANT"),
    "DRIVERS_LICENSE": ("SENSIBLE", "QUASI_IDENTIFIANT"),
    "TAX_IDENTIFIER": ("SENSIBLE", "QUASI_IDENTIFIANT"),
    "DATE_OF_BIRTH": ("SENSIBLE", "QUASI_IDENTIFIANT"),
    "FR_PHONE": ("SENSIBLE", "QUASI_IDENTIFIANT"),
    "SALARY": ("INTERNE", "DONNEE_SENSIBLE"),
    "GENDER": ("INTERNE", None),
}

# Allowed values of the checked tags; other tags are not checked.
ALLOWED_VALUES = {
    "SENSIBILITE": ("TRES_SENSIBLE", "SENSIBLE", "INTERNE", "PUBLIC"),
    "RGPD": ("IDENTIFIANT_DIRECT", "QUASI_IDENTIFIANT", "DONNEE_SENSIBLE", "NON_PERSONNEL"),
}


def tag_map_frame(spark: SparkSession, tag_map=None) -> DataFrame:
    tag_map = TAG_MAP if tag_map is None else tag_map
    rows = []
    for cat, (sens, rgpd) in tag_map.items():
        rows.append((cat, "SENSIBILITE", sens))
        if rgpd is not None:
            rows.append((cat, "RGPD", rgpd))
    return spark.createDataFrame(rows, "semantic_category string, tag string, value string")


def allowed_frame(spark: SparkSession, allowed=None) -> DataFrame:
    allowed = ALLOWED_VALUES if allowed is None else allowed
    rows = [(t, v) for t, vals in allowed.items() for v in vals]
    return spark.createDataFrame(rows, "tag string, value string")


def auto_tags(classification: DataFrame) -> DataFrame:
    """Semantic and privacy category of each detected column as two tag rows."""
    detected = classification.where(F.col("semantic_category").isNotNull())
    return detected.select(
        "table_name", "column_name",
        F.inline(F.array(
            F.struct(F.lit("SEMANTIC_CATEGORY").alias("tag"), F.col("semantic_category").alias("value")),
            F.struct(F.lit("PRIVACY_CATEGORY").alias("tag"), F.col("privacy_category").alias("value")))),
    ).select("table_name", "column_name", "tag", "value", F.lit("CLASSIFIED").alias("apply_method"))


def map_tags(classification: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Sensitivity and GDPR tags derived from the category through the tag map.

    The map is a fixed table of a few dozen rows, so it is broadcast.
    """
    return classification.join(F.broadcast(tag_map), "semantic_category").select(
        "table_name", "column_name", "tag", "value", F.lit("MAPPED").alias("apply_method"))


def manual_updates_frame(spark: SparkSession, updates) -> DataFrame:
    """Hand-set tags, numbered in the order they were made."""
    rows = [(t, c, tag, v, i + 1) for i, (t, c, tag, v) in enumerate(updates)]
    return spark.createDataFrame(rows, "table_name string, column_name string, tag string, value string, seq bigint")


def check_updates(updates: DataFrame, allowed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split updates into accepted ones and rejected ones with a reason."""
    checked_tags = allowed.select("tag").distinct().withColumn("checked", F.lit(True))
    ok_values = allowed.select("tag", "value").distinct().withColumn("ok", F.lit(True))
    u = updates.join(F.broadcast(checked_tags), "tag", "left").join(F.broadcast(ok_values), ["tag", "value"], "left")
    valid = F.col("checked").isNull() | F.col("ok").isNotNull()
    cols = ["table_name", "column_name", "tag", "value", "seq"]
    accepted = u.where(valid).select(*cols)
    rejected = u.where(~valid).select(*cols, F.lit("value not allowed").alias("reason"))
    return accepted, rejected


def merge_tags(current: DataFrame, accepted_updates: DataFrame) -> DataFrame:
    """Manual updates over current tags: manual beats any other row, then the later update wins."""
    cur = current.select(*TAG_COLUMNS, F.lit(0).cast("bigint").alias("seq"), F.lit(0).alias("manual"))
    man = accepted_updates.select("table_name", "column_name", "tag", "value",
                                  F.lit("MANUAL").alias("apply_method"), "seq", F.lit(1).alias("manual"))
    both = cur.unionByName(man)
    merged = both.groupBy("table_name", "column_name", "tag").agg(
        F.max_by(F.struct("value", "apply_method"), F.struct("manual", "seq")).alias("w"))
    return merged.select("table_name", "column_name", "tag", "w.value", "w.apply_method")


def qualified_name(table_col: str = "table_name", names=None) -> F.Column:
    names = QUALIFIED_NAMES if names is None else names
    m = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return m[F.col(table_col)]


def tag_inventory(tags: DataFrame, tag_names=("SENSIBILITE", "RGPD")) -> DataFrame:
    return tags.where(F.col("tag").isin(*tag_names)).select(
        "tag", "value", qualified_name().alias("object_name"), F.upper("column_name").alias("column_name"),
        "apply_method").orderBy("tag", "value", "object_name", "column_name")


def tag_coverage(tags: DataFrame) -> DataFrame:
    """Per non-system tag: tagged columns, distinct values and their sorted list."""
    t = tags.where(~F.col("tag").isin(*SYSTEM_TAGS))
    return t.groupBy("tag").agg(
        F.count_distinct("table_name", "column_name").alias("columns"),
        F.count_distinct("value").alias("distinct_values"),
        F.array_join(F.array_sort(F.collect_set("value")), ", ").alias("value_list"),
    )
