"""When each role could read each table or view, from the grant and catalogue history.

Everything that access depends on is a span of time, from ``valid_from`` up to,
but not including, ``valid_to`` (null: no end): a held grant, an inherited
role, an object's life. Access is where these spans meet, so the history is
answered in one pass of joins rather than once per instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.operators.access import GRANT_KEY, PUBLIC_ROLE, normalise_grant_events
from custodia.storage import cut_lineage

OBJECT = ["database_name", "schema_name", "object_name"]


def _no_end(table: DataFrame, column: str) -> Column:
    """A time after all others, of the type of ``column``, to compare open ends with."""
    return F.lit("9999-12-31 23:59:59.999999").cast(table.schema[column].dataType)


def merge_spans(spans: DataFrame, key: list[str], known: str | None = None) -> DataFrame:
    """The longest unbroken spans of each key: those that touch or overlap become one.

    ``known`` names a column that is true for spans merged before; ``changed``
    then tells which of the merged spans are none of these.
    """
    by_start = Window.partitionBy(*key).orderBy("valid_from")
    no_end = _no_end(spans, "valid_to")
    before = F.max("_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    same = F.expr(f"count_if({known}) = 1 and min(if({known}, valid_from, null)) = min(valid_from) and max(if({known}, _end, null)) = max(_end)") if known else None
    return (spans.select(*key, *([known] if known else []), "valid_from", F.coalesce("valid_to", no_end).alias("_end"))
            .withColumn("_starts", F.when(F.col("valid_from") <= before, 0).otherwise(1))
            .withColumn("_span", F.sum("_starts").over(by_start))
            .groupBy(*key, "_span").agg(F.min("valid_from").alias("_from"), F.max("_end").alias("_to"), *([(~same).alias("changed")] if known else []))
            .select(*key, F.col("_from").alias("valid_from"), F.nullif("_to", no_end).alias("valid_to"), *(["changed"] if known else [])))


def meet(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Rows of both sides with equal keys, for the time that their spans share."""
    right = right.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    both = left.join(right, on).withColumns({
        "valid_from": F.greatest("valid_from", "_from"), "valid_to": F.least("valid_to", "_to")})
    return both.where("valid_to is null or valid_from < valid_to").drop("_from", "_to")


def grant_spans(grant_events: DataFrame) -> DataFrame:
    """Each time that a grant was held; ``granted_at`` is the start of the span.

    At any instant the event with the largest id so far decides, so an event
    that arrives with a smaller id than an earlier one changes nothing.
    """
    by_time = Window.partitionBy(*GRANT_KEY).orderBy("event_time")
    latest = normalise_grant_events(grant_events).groupBy(*GRANT_KEY, "event_time").agg(
        F.max("event_id").alias("event_id"), F.max_by("action", "event_id").alias("action"))
    earlier = F.max("event_id").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    deciding = latest.withColumn("_earlier", earlier).where("_earlier is null or event_id > _earlier")
    return deciding.withColumn("valid_to", F.lead("event_time").over(by_time)).where("action = 'GRANT'").select(
        *GRANT_KEY, F.col("event_time").alias("granted_at"), F.col("event_time").alias("valid_from"), "valid_to")


def object_spans(catalog_columns: DataFrame) -> DataFrame:
    """The life of each table and view, split where its earliest live column changes.

    ``created`` is that column's creation time, which bulk and future grants look at.
    """
    kind = F.when(F.col("table_type") == "BASE TABLE", "TABLE").when(F.col("table_type") == "VIEW", "VIEW")
    end = F.coalesce("deleted", _no_end(catalog_columns, "deleted"))
    columns = catalog_columns.groupBy(
        F.col("table_catalog").alias("database_name"), F.col("table_schema").alias("schema_name"),
        F.col("table_name").alias("object_name"), kind.alias("granted_on"), "created").agg(F.max(end).alias("_end"))
    older = Window.partitionBy(*OBJECT, "granted_on").orderBy("created").rowsBetween(Window.unboundedPreceding, -1)
    return columns.where("granted_on is not null").withColumn("valid_from", F.greatest("created", F.max("_end").over(older))).where(
        "valid_from < _end").select(*OBJECT, "granted_on", "created", "valid_from", F.col("_end").alias("valid_to"))


def closure_spans(grant_events: DataFrame, held: DataFrame) -> DataFrame:
    """When each role inherited which role, itself and PUBLIC included, from the time it is first named.

    Each round follows the spans that the last one changed by one more role grant.
    A role is granted few others and inherits many, so this meets far fewer spans
    than following them by all that is inherited. Spans only grow, so cycles end the search.
    """
    events = normalise_grant_events(grant_events)
    named = events.select(F.col("grantee_role").alias("role"), "event_time").union(
        events.where("granted_on = 'ROLE'").select("object_name", "event_time")).where("role is not null")
    roles = named.groupBy("role").agg(F.min("event_time").alias("valid_from")).withColumn(
        "valid_to", F.lit(None).cast(grant_events.schema["event_time"].dataType))
    pair, span = ["role", "via_role"], ["valid_from", "valid_to"]
    granted = held.where("granted_on = 'ROLE' and object_name is not null").select("grantee_role", "object_name", *span)
    always = roles.select("role", F.explode(F.array("role", F.lit(PUBLIC_ROLE))).alias("via_role"), *span)
    # PUBLIC needs no further step: a role has it from the start.
    onward = cut_lineage(granted.toDF("via_role", "next_role", *span), "role_spans")
    known = changed = cut_lineage(merge_spans(always.union(granted), pair), "role_spans")
    while not changed.isEmpty():
        further = meet(changed.where("role <> via_role"), onward, ["via_role"]).select("role", F.col("next_role").alias("via_role"), *span)
        both = known.withColumn("known", F.lit(True)).union(further.withColumn("known", F.lit(False)))
        grown = cut_lineage(merge_spans(both, pair, "known"), "role_spans")
        known, changed = grown.drop("changed"), grown.where("changed").drop("changed")
    return known


def read_access_periods(grant_events: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """One row per role, table or view and unbroken span in which the role could read it.

    Reading takes USAGE on the database and the schema, and SELECT or OWNERSHIP
    on the object by its own, a bulk or a future grant. Each may come through
    another inherited role.
    """
    held = cut_lineage(grant_spans(grant_events), "grant_spans")
    closure = closure_spans(grant_events, held)
    objects = object_spans(catalog_columns)
    span = ["valid_from", "valid_to"]
    held = held.withColumnRenamed("grantee_role", "via_role")

    def of_roles(direct: DataFrame, key: list[str]) -> DataFrame:
        return merge_spans(meet(merge_spans(direct, ["via_role", *key]), closure, ["via_role"]), ["role", *key])

    readable = held.where("privilege in ('SELECT', 'OWNERSHIP') and granted_on in ('TABLE', 'VIEW')")
    own = meet(readable.where("scope = 'OBJECT'").select("via_role", *OBJECT, *span), merge_spans(objects, OBJECT), OBJECT)
    bulk = readable.where("scope in ('ALL', 'FUTURE')").drop("object_name")
    covered = F.when(F.col("scope") == "ALL", F.col("created") <= F.col("granted_at")).otherwise(F.col("created") > F.col("granted_at"))
    in_schema = meet(bulk.where("schema_name is not null"), objects, ["database_name", "schema_name", "granted_on"])
    in_database = meet(bulk.where("schema_name is null").drop("schema_name"), objects, ["database_name", "granted_on"])
    direct = own.select("via_role", *OBJECT, *span)
    for found in (in_schema, in_database):
        direct = direct.union(found.where(covered).select("via_role", *OBJECT, *span))

    usage = held.where("privilege = 'USAGE' and scope = 'OBJECT'")
    databases = usage.where("granted_on = 'DATABASE'").select("via_role", F.col("object_name").alias("database_name"), *span)
    schemas = usage.where("granted_on = 'SCHEMA'").select("via_role", "database_name", F.col("object_name").alias("schema_name"), *span)
    open_schemas = meet(of_roles(schemas, OBJECT[:2]), of_roles(databases, OBJECT[:1]), ["role", "database_name"])
    return meet(of_roles(direct, OBJECT), open_schemas, ["role", *OBJECT[:2]]).select("role", *OBJECT, *span)
