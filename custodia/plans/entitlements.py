"""Entitlement jobs over the grant history and the catalogue listing."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia import storage
from custodia.operators import access, access_history
from custodia.operators.policies import RoleContext, contexts_for
from custodia.plans import scenario as sc
from custodia.sources.tables import read_table


class Entitlements:
    """The entitlement store of one data folder, each step built once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def grant_events(self) -> DataFrame:
        return read_table(self.spark, self.folder, "grant_events")

    @cached_property
    def catalog_columns(self) -> DataFrame:
        return read_table(self.spark, self.folder, "catalog_columns")

    @cached_property
    def grants(self) -> DataFrame:
        return access.current_grants(self.grant_events)

    @cached_property
    def closure(self) -> DataFrame:
        """Shared by all jobs of a session, as nearly all of them need it.

        Its pairs take little room in files and much in memory: joins merge them and never broadcast them.
        """
        stored = storage.stored_once(self.grant_events, "role_closure", lambda: access.closure_from_events(self.grant_events, self.grants))
        return stored.hint("merge")

    @cached_property
    def objects(self) -> DataFrame:
        return access.catalog_objects(self.catalog_columns)

    @cached_property
    def expanded(self) -> DataFrame:
        return access.expand_grants(self.grants, self.objects)

    @cached_property
    def expanded_future(self) -> DataFrame:
        return access.expand_future_grants(self.grants, self.objects)

    @cached_property
    def direct(self) -> DataFrame:
        return access.direct_privileges(self.grants, self.expanded, self.expanded_future)

    @cached_property
    def privileges(self) -> DataFrame:
        return access.effective_privileges(self.direct, self.closure)

    @cached_property
    def ai_privileges(self) -> DataFrame:
        """Privileges on models and the account, which no bulk grant gives, so the catalogue is not read."""
        grants = self.grants.where(F.col("granted_on").isin("MODEL", "ACCOUNT") & (F.col("scope") == "OBJECT"))
        return access.effective_privileges(grants.drop("scope", "granted_at"), self.closure)

    def contexts(self, roles) -> list[RoleContext]:
        return contexts_for([r.upper() for r in roles], access.role_contexts(self.closure, roles))


def current_grants(spark: SparkSession, folder: str) -> DataFrame:
    return Entitlements(spark, folder).grants


def role_closure(spark: SparkSession, folder: str) -> DataFrame:
    return Entitlements(spark, folder).closure


def active_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions stand in as the distinct (user, role) pairs of the query log."""
    ent = Entitlements(spark, folder)
    sessions = read_table(spark, folder, "query_log").select(
        "user_name", F.upper("role_name").alias("primary_role"))
    return access.active_roles(sessions, ent.closure)


def expand_grants(spark: SparkSession, folder: str) -> DataFrame:
    return Entitlements(spark, folder).expanded


def expand_future_grants(spark: SparkSession, folder: str) -> DataFrame:
    return Entitlements(spark, folder).expanded_future


def effective_privileges(spark: SparkSession, folder: str) -> DataFrame:
    return Entitlements(spark, folder).privileges


def role_holders(spark: SparkSession, folder: str, role: str = "DATA_ANALYST") -> DataFrame:
    return access.role_holders(Entitlements(spark, folder).closure, role)


def access_decisions(spark: SparkSession, folder: str) -> DataFrame:
    ent = Entitlements(spark, folder)
    requests = access.query_requests(read_table(spark, folder, "query_log"))
    return access.access_decisions(requests, ent.direct, ent.closure)


def public_grants(spark: SparkSession, folder: str) -> DataFrame:
    return access.public_grants(Entitlements(spark, folder).grants)


def overprivileged_roles(spark: SparkSession, folder: str) -> DataFrame:
    return access.overprivileged_roles(Entitlements(spark, folder).grants, 10)


def entitlement_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store the whole entitlement store, step by step.

    Each step is written once and the next step reads the stored table, so a
    lost executor only repeats the step it was in.
    """
    ent = Entitlements(spark, folder)
    run = storage.new_run_dir(spark, "entitlement_refresh")
    grants = storage.write_table(ent.grants, f"{run}/current_grants")
    objects = access.catalog_objects(ent.catalog_columns)
    expanded = storage.write_table(access.expand_grants(grants, objects), f"{run}/expanded_grants")
    future = storage.write_table(access.expand_future_grants(grants, objects), f"{run}/expanded_future_grants")
    closure = storage.write_table(
        access.role_closure(access.known_roles(ent.grant_events), access.role_edges(grants)),
        f"{run}/role_closure")
    direct = access.direct_privileges(grants, expanded, future)
    return storage.write_table(access.effective_privileges(direct, closure), f"{run}/effective_privileges")


def unused_privileges(spark: SparkSession, folder: str) -> DataFrame:
    """Privileges on tables and views that no logged query needed: candidates for revocation."""
    ent = Entitlements(spark, folder)
    return access.unused_privileges(ent.direct, access.query_requests(read_table(spark, folder, "query_log")), ent.closure)


def secondary_role_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """What each user gains by secondary roles: roles, clear reads and employee rows.

    Employees are counted once per set of roles that may see them; the policy's
    settings bound the number of such sets.
    """
    sessions = read_table(spark, folder, "query_log").select("user_name", F.col("role_name").alias("primary_role"))
    users = access.secondary_roles(sessions, Entitlements(spark, folder).closure)
    policy = sc.DEPARTMENT_POLICY
    none = F.array().cast("array<string>")
    shown_to = F.concat(F.array(F.lit(policy.bypass_role)), *(
        F.when(F.col(policy.column).isin(*values), F.array(F.lit(role))).otherwise(none) for role, values in policy.values.items()))
    rows = F.lit(0).cast("bigint")
    for group in read_table(spark, folder, "personnel").groupBy(shown_to.alias("roles")).count().collect():
        roles = F.array(*map(F.lit, group["roles"]))
        gained = F.arrays_overlap("all_roles", roles) & ~F.arrays_overlap("active_roles", roles)
        rows += F.when(gained, F.lit(group["count"])).otherwise(0)
    more = F.array_sort(F.array_except("all_roles", "active_roles"))
    return users.select("user_name", "primary_role", more.alias("gained_roles"),
                        F.array_contains(more, policy.bypass_role).alias("lifts_masks"), rows.alias("gained_rows"))


def read_access_periods(spark: SparkSession, folder: str) -> DataFrame:
    """From when until when each role could read each table or view, dropped ones included."""
    return access_history.read_access_periods(read_table(spark, folder, "grant_events"), read_table(spark, folder, "catalog_columns"))


# Reference SQL: the tables that the reports below share, then one query each.
ENTITLEMENT_TABLES_SQL = """
WITH RECURSIVE events AS (
    SELECT event_id, event_time, upper(action) AS action, upper(grantee_role) AS grantee_role, privilege, granted_on, scope,
           database_name, schema_name, CASE WHEN granted_on = 'ROLE' THEN upper(object_name) ELSE object_name END AS object_name
    FROM grant_events),
grants AS (
    SELECT grantee_role, privilege, granted_on, scope, database_name, schema_name, object_name, arg_max(event_time, event_id) AS granted_at
    FROM events GROUP BY ALL HAVING arg_max(action, event_id) = 'GRANT'),
roles AS (
    SELECT grantee_role AS role FROM events UNION SELECT object_name FROM events WHERE granted_on = 'ROLE' AND object_name IS NOT NULL),
edges AS (
    SELECT grantee_role AS role, object_name AS inherits FROM grants WHERE granted_on = 'ROLE'
    UNION SELECT role, 'PUBLIC' FROM roles WHERE role <> 'PUBLIC'),
paths AS (
    SELECT role, role AS inherited_role, 0 AS depth FROM roles
    UNION SELECT p.role, e.inherits, p.depth + 1 FROM paths p JOIN edges e ON p.inherited_role = e.role
    WHERE p.depth < (SELECT count(*) FROM roles) AND e.inherits IS NOT NULL),
closure AS (SELECT role, inherited_role, min(depth) AS depth FROM paths GROUP BY ALL),
objects AS (
    SELECT table_catalog AS database_name, table_schema AS schema_name, table_name AS object_name,
           CASE table_type WHEN 'BASE TABLE' THEN 'TABLE' ELSE 'VIEW' END AS kind, min(created) AS created
    FROM catalog_columns WHERE deleted IS NULL AND table_type IN ('BASE TABLE', 'VIEW') GROUP BY ALL),
covered AS (
    SELECT g.scope, g.grantee_role, g.privilege, g.granted_on, g.database_name, o.schema_name, o.object_name, min(g.granted_at) AS granted_at
    FROM grants g JOIN objects o ON o.database_name = g.database_name AND o.kind = g.granted_on AND coalesce(g.schema_name, o.schema_name) = o.schema_name
    WHERE (g.scope = 'ALL' AND o.created <= g.granted_at) OR (g.scope = 'FUTURE' AND o.created > g.granted_at) GROUP BY ALL),
direct AS (
    SELECT grantee_role, privilege, granted_on, database_name, schema_name, object_name FROM grants WHERE scope = 'OBJECT' AND granted_on <> 'ROLE'
    UNION SELECT grantee_role, privilege, granted_on, database_name, schema_name, object_name FROM covered),
effective AS (
    SELECT DISTINCT c.role, d.privilege, d.granted_on, d.database_name, d.schema_name, d.object_name, c.inherited_role AS via_role
    FROM closure c JOIN direct d ON d.grantee_role = c.inherited_role)
"""
CURRENT_GRANTS_SQL = ENTITLEMENT_TABLES_SQL + "SELECT * FROM grants"
ROLE_CLOSURE_SQL = ENTITLEMENT_TABLES_SQL + "SELECT * FROM closure"
ROLE_HOLDERS_SQL = ENTITLEMENT_TABLES_SQL + "SELECT role AS holder_role, depth FROM closure WHERE inherited_role = 'DATA_ANALYST' AND role <> 'DATA_ANALYST'"
EXPAND_GRANTS_SQL = ENTITLEMENT_TABLES_SQL + "SELECT * EXCLUDE (scope) FROM covered WHERE scope = 'ALL'"
EXPAND_FUTURE_GRANTS_SQL = ENTITLEMENT_TABLES_SQL + "SELECT * EXCLUDE (scope) FROM covered WHERE scope = 'FUTURE'"
EFFECTIVE_PRIVILEGES_SQL = ENTITLEMENT_TABLES_SQL + "SELECT * FROM effective"
PUBLIC_GRANTS_SQL = ENTITLEMENT_TABLES_SQL + "SELECT * FROM grants WHERE grantee_role = 'PUBLIC'"
OVERPRIVILEGED_ROLES_SQL = ENTITLEMENT_TABLES_SQL + """
SELECT row_number() OVER (ORDER BY count(*) DESC, grantee_role) AS rank, grantee_role, count(*) AS grants, count(DISTINCT granted_on) AS kinds
FROM grants WHERE granted_on <> 'ROLE' GROUP BY grantee_role ORDER BY rank LIMIT 10
"""
ACTIVE_ROLES_SQL = ENTITLEMENT_TABLES_SQL + """
SELECT s.user_name, s.primary_role, list_sort(list(DISTINCT coalesce(c.inherited_role, s.primary_role))) AS active_roles
FROM (SELECT DISTINCT user_name, upper(role_name) AS primary_role FROM query_log) s LEFT JOIN closure c ON c.role = s.primary_role GROUP BY ALL
"""
ACCESS_DECISIONS_SQL = ENTITLEMENT_TABLES_SQL + """
, requests AS (
    SELECT query_id, upper(role_name) AS role_name, CASE query_type WHEN 'COPY' THEN 'INSERT' ELSE query_type END AS privilege,
           database_name, schema_name, object_name
    FROM query_log WHERE query_type IN ('SELECT', 'INSERT', 'COPY', 'DELETE') AND database_name || schema_name || object_name IS NOT NULL),
decided AS (
    SELECT query_id, role_name, privilege, CASE
        WHEN (role_name, database_name) NOT IN (SELECT (role, object_name) FROM effective
            WHERE privilege = 'USAGE' AND granted_on = 'DATABASE' AND object_name IS NOT NULL) THEN 'NO_DATABASE_USAGE'
        WHEN (role_name, database_name, schema_name) NOT IN (SELECT (role, database_name, object_name) FROM effective
            WHERE privilege = 'USAGE' AND granted_on = 'SCHEMA' AND database_name || object_name IS NOT NULL) THEN 'NO_SCHEMA_USAGE'
        WHEN NOT EXISTS (FROM effective e WHERE e.role = r.role_name AND e.granted_on IN ('TABLE', 'VIEW') AND e.privilege IN (r.privilege, 'OWNERSHIP')
            AND e.database_name = r.database_name AND e.schema_name = r.schema_name AND e.object_name = r.object_name) THEN 'NO_OBJECT_PRIVILEGE'
        ELSE 'OK' END AS reason FROM requests r)
SELECT query_id, role_name, privilege, reason = 'OK' AS allowed, reason FROM decided
"""
