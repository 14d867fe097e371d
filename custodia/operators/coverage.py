"""Policy bindings and protection-coverage reports.

A masking policy reaches a column in two ways: through a tag (the tag carries
one mask per data-type family, and every column with the tag gets the mask of
its family, whatever the tag's value) or through a direct binding on the
column. A direct binding beats a tag binding. A tagged column whose family
has no mask is reported as an error rather than left in clear silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators.classify import type_family
from custodia.operators.tags import qualified_name


def column_families(spark: SparkSession, tables: dict) -> DataFrame:
    """(table_name, column_name, type_family) from the tables' schemas (metadata only)."""
    rows = [(t, f.name, type_family(f.dataType)) for t, df in tables.items() for f in df.schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, type_family string")


def bindings_frame(spark: SparkSession, tag_bindings, direct_bindings) -> tuple[DataFrame, DataFrame]:
    tb = spark.createDataFrame(list(tag_bindings), "tag string, type_family string, policy string")
    db = spark.createDataFrame(list(direct_bindings), "table_name string, column_name string, policy string")
    return tb, db


def resolve_policies(tags: DataFrame, families: DataFrame, tag_bindings: DataFrame,
                     direct_bindings: DataFrame) -> DataFrame:
    """One row per column with a binding: which policy protects it and how.

    A direct binding beats those of tags. Different masks of equal standing on
    one column are an error, and none of them is chosen.
    """
    bound_tags = tag_bindings.select("tag").distinct()
    tagged = tags.join(F.broadcast(bound_tags), "tag").select("table_name", "column_name", "tag").distinct()
    via_tag = (
        tagged.join(families, ["table_name", "column_name"])
        .join(F.broadcast(tag_bindings), ["tag", "type_family"], "left")
        .select("table_name", "column_name", "type_family", "policy", F.lit("TAG").alias("source"), "tag",
                F.when(F.col("policy").isNull(), F.lit("no mask for type")).alias("error"), F.lit(1).alias("prio"))
    )
    direct = direct_bindings.join(families, ["table_name", "column_name"]).select(
        "table_name", "column_name", "type_family", "policy", F.lit("DIRECT").alias("source"),
        F.lit(None).cast("string").alias("tag"), F.lit(None).cast("string").alias("error"), F.lit(2).alias("prio"))
    both = via_tag.unionByName(direct)
    best = both.groupBy("table_name", "column_name").agg(
        F.max_by(F.struct("type_family", "policy", "source", "tag", "error"),
                 F.struct("prio", F.coalesce(F.col("policy"), F.lit("")))).alias("b"),
        *(F.size(F.collect_set(F.when(F.col("source") == s, F.col("policy")))).alias(s) for s in ("TAG", "DIRECT")))
    conflict = F.when(F.col("b.source") == "DIRECT", F.col("DIRECT") > 1).otherwise(F.col("TAG") > 1)
    return best.select("table_name", "column_name", "b.type_family", F.when(~conflict, F.col("b.policy")).alias("policy"), "b.source",
                       "b.tag", F.when(conflict, F.lit("conflicting masks")).otherwise(F.col("b.error")).alias("error"))


def policy_inventory(spark: SparkSession, resolved: DataFrame, row_policies, projection_constraints) -> DataFrame:
    """Every policy attached across tables, sorted by kind, policy, table and column."""
    masking = resolved.where(F.col("policy").isNotNull()).select(
        F.lit("MASKING").alias("kind"), "policy", qualified_name().alias("object_name"),
        F.upper("column_name").alias("column_name"), "tag")
    other = [("ROW_ACCESS", name, table, column) for name, table, column in row_policies]
    for table, constraints in projection_constraints.items():
        for pc in constraints:
            for c in pc.columns:
                other.append(("PROJECTION", pc.name, table, c))
    rest = spark.createDataFrame(other, "kind string, policy string, table_name string, column_name string").select(
        "kind", "policy", qualified_name().alias("object_name"), F.upper("column_name").alias("column_name"),
        F.lit(None).cast("string").alias("tag"))
    return masking.unionByName(rest).orderBy("kind", "policy", "object_name", "column_name")


def policy_coverage(inventory: DataFrame) -> DataFrame:
    """Per policy kind: distinct policies, protected tables and protected columns."""
    return inventory.groupBy("kind").agg(
        F.count_distinct("policy").alias("policies"),
        F.count_distinct("object_name").alias("tables"),
        F.count_distinct("object_name", "column_name").alias("n_columns"),
    ).select("kind", "policies", "tables",
             F.when(F.col("kind") == "ROW_ACCESS", F.lit("-")).otherwise(F.col("n_columns").cast("string"))
             .alias("columns"))


def masking_gaps(classification: DataFrame, tags: DataFrame, resolved: DataFrame,
                 sensitivity_tag: str = "SENSIBILITE") -> DataFrame:
    """Columns holding detected or tagged personal data that no masking policy protects."""
    key = ["table_name", "column_name"]
    detected = classification.select(*key, "semantic_category")
    tagged = tags.where(F.col("tag") == sensitivity_tag).select(*key).distinct().withColumn("tagged", F.lit(True))
    candidates = detected.join(tagged, key, "full_outer")
    protected = resolved.where(F.col("policy").isNotNull()).select(*key).withColumn("protected", F.lit(True))
    gaps = candidates.join(protected, key, "left").where(F.col("protected").isNull())
    return gaps.select(*key, "semantic_category",
                       F.when(F.col("tagged").isNull(), F.lit("NOT_TAGGED")).otherwise(F.lit("NO_MASK_FOR_TYPE"))
                       .alias("reason"))
