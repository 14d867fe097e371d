"""Entitlement analytics over a grant and revoke history.

A warehouse enforces roles and grants at query time. Here the same rules are
evaluated as batch jobs over tables of any size, so that a security team can
answer "who can read what, and through which role" for a whole estate:

* ``current_grants``        net effect of GRANT / REVOKE events
* ``role_closure``          transitive role inheritance with the least depth
* ``expand_grants``         bulk grants (ALL tables of a schema) -> one row per object
* ``expand_future_grants``  future grants -> one row per object created later
* ``effective_privileges``  every privilege of a role, with the role it comes from
* ``access_decisions``      allow or deny each logged query, and why

Role names are compared upper-cased; other names are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.operators.reach import reach

GRANT_KEY = ["grantee_role", "privilege", "granted_on", "scope", "database_name", "schema_name", "object_name"]
PRIVILEGE_COLUMNS = ["role", "privilege", "granted_on", "database_name", "schema_name", "object_name", "via_role"]
PUBLIC_ROLE = "PUBLIC"


def normalise_grant_events(grant_events: DataFrame) -> DataFrame:
    """Upper-case role names, including the role named by a role grant."""
    return grant_events.select(
        "event_id",
        "event_time",
        F.upper("action").alias("action"),
        F.upper("grantee_role").alias("grantee_role"),
        "privilege",
        "granted_on",
        "scope",
        "database_name",
        "schema_name",
        F.when(F.col("granted_on") == "ROLE", F.upper("object_name"))
        .otherwise(F.col("object_name"))
        .alias("object_name"),
    )


def current_grants(grant_events: DataFrame) -> DataFrame:
    """Grants held at the end of the history.

    Per grant key (nulls compare equal) the event with the largest event_id
    decides; revoking what is not held therefore changes nothing, and a
    repeated grant counts once. ``granted_at`` is the time of that deciding
    GRANT. The aggregation is partial per partition before one shuffle on
    the grant key.
    """
    ev = normalise_grant_events(grant_events)
    last = ev.groupBy(*GRANT_KEY).agg(
        F.max_by(F.struct("action", "event_time"), "event_id").alias("last")
    )
    return last.where(F.col("last.action") == "GRANT").select(
        *GRANT_KEY, F.col("last.event_time").alias("granted_at")
    )


def role_edges(grants: DataFrame) -> DataFrame:
    """(role, inherits) for every held role grant: the grantee inherits the granted role."""
    return (
        grants.where(F.col("granted_on") == "ROLE")
        .select(F.col("grantee_role").alias("role"), F.col("object_name").alias("inherits"))
        .where(F.col("inherits").isNotNull())
        .distinct()
    )


def known_roles(grant_events: DataFrame) -> DataFrame:
    """Every role name seen in the history, as grantee or as a granted role."""
    ev = normalise_grant_events(grant_events)
    grantees = ev.select(F.col("grantee_role").alias("role"))
    granted = ev.where(F.col("granted_on") == "ROLE").select(F.col("object_name").alias("role"))
    return grantees.union(granted).where(F.col("role").isNotNull()).distinct()


def role_closure(roles: DataFrame, edges: DataFrame, public_role: str | None = PUBLIC_ROLE) -> DataFrame:
    """Transitive closure of role inheritance with the least number of steps.

    Each pair appears once, cycles or not. Every role has itself at depth 0,
    and every role other than ``public_role`` inherits that one at depth 1.
    """
    steps = edges.select(F.col("role").alias("node"), F.col("inherits").alias("next"))
    nodes = roles.select(F.col("role").alias("node"))
    if public_role is not None:
        steps = steps.union(nodes.where(F.col("node") != public_role).select("node", F.lit(public_role)))
    return reach(steps, nodes).select(F.col("node").alias("role"), F.col("reached").alias("inherited_role"), "depth")


def closure_from_events(grant_events: DataFrame, grants: DataFrame | None = None) -> DataFrame:
    grants = current_grants(grant_events) if grants is None else grants
    return role_closure(known_roles(grant_events), role_edges(grants))


def role_holders(closure: DataFrame, role: str) -> DataFrame:
    """Every role that inherits ``role``, directly or through others."""
    return closure.where(
        (F.col("inherited_role") == role.upper()) & (F.col("role") != role.upper())
    ).select(F.col("role").alias("holder_role"), "depth")


def active_roles(sessions: DataFrame, closure: DataFrame) -> DataFrame:
    """The roles a role test sees in each session, secondary roles off.

    ``sessions`` has ``user_name`` and ``primary_role``. A role unknown to the
    closure has only itself.
    """
    s = sessions.select("user_name", F.upper("primary_role").alias("primary_role")).distinct()
    joined = s.join(
        closure.select(F.col("role").alias("primary_role"), "inherited_role"), "primary_role", "left"
    )
    return joined.groupBy("user_name", "primary_role").agg(
        F.array_sort(
            F.collect_set(F.coalesce(F.col("inherited_role"), F.col("primary_role")))
        ).alias("active_roles")
    )


def catalog_objects(catalog_columns: DataFrame) -> DataFrame:
    """Live objects of the estate with their kind and creation time.

    An object is a distinct (database, schema, name) among live column rows;
    its creation time is the earliest ``created`` of its columns.
    """
    return (
        catalog_columns.where(F.col("deleted").isNull())
        .groupBy("table_catalog", "table_schema", "table_name", "table_type")
        .agg(F.min("created").alias("created"))
        .select(
            F.col("table_catalog").alias("database_name"),
            F.col("table_schema").alias("schema_name"),
            F.col("table_name").alias("object_name"),
            F.when(F.col("table_type") == "BASE TABLE", F.lit("TABLE"))
            .when(F.col("table_type") == "VIEW", F.lit("VIEW"))
            .alias("kind"),
            "created",
        )
        .where(F.col("kind").isNotNull())
    )


def _expand(grants: DataFrame, objects: DataFrame, scope: str, covered) -> DataFrame:
    bulk = grants.where(
        (F.col("scope") == scope) & F.col("granted_on").isin("TABLE", "VIEW")
    ).select("grantee_role", "privilege", "granted_on", "database_name",
             F.col("schema_name").alias("grant_schema"), "granted_at")
    objs = objects.select(
        F.col("database_name"), F.col("kind").alias("granted_on"),
        F.col("schema_name"), "object_name", "created",
    )
    # Two equi-joins instead of one join with an OR: schema-wide grants join on
    # (database, kind, schema), database-wide grants on (database, kind).
    in_schema = bulk.where(F.col("grant_schema").isNotNull()).join(
        objs, (bulk.database_name == objs.database_name) & (bulk.granted_on == objs.granted_on)
        & (F.col("grant_schema") == objs.schema_name)
    )
    in_database = bulk.where(F.col("grant_schema").isNull()).join(
        objs, (bulk.database_name == objs.database_name) & (bulk.granted_on == objs.granted_on)
    )
    cols = [bulk.grantee_role, bulk.privilege, bulk.granted_on, bulk.database_name,
            objs.schema_name, objs.object_name, bulk.granted_at, objs.created]
    both = in_schema.select(*cols).union(in_database.select(*cols))
    return (
        both.where(covered(F.col("created"), F.col("granted_at")))
        .groupBy("grantee_role", "privilege", "granted_on", "database_name", "schema_name", "object_name")
        .agg(F.min("granted_at").alias("granted_at"))
    )


def expand_grants(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Held ``ALL`` grants on tables or views -> one row per object existing at grant time."""
    return _expand(grants, objects, "ALL", lambda created, at: created <= at)


def expand_future_grants(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Held ``FUTURE`` grants -> one row per object of that exact kind created later."""
    return _expand(grants, objects, "FUTURE", lambda created, at: created > at)


def direct_privileges(grants: DataFrame, expanded: DataFrame, expanded_future: DataFrame) -> DataFrame:
    cols = ["grantee_role", "privilege", "granted_on", "database_name", "schema_name", "object_name"]
    own = grants.where((F.col("scope") == "OBJECT") & (F.col("granted_on") != "ROLE")).select(*cols)
    return own.union(expanded.select(*cols)).union(expanded_future.select(*cols)).distinct()


def effective_privileges(direct: DataFrame, closure: DataFrame) -> DataFrame:
    """Every privilege a role holds directly or through a role it inherits.

    ``closure`` holds each pair once, as ``role_closure`` makes it, so distinct
    direct privileges are enough for distinct rows. Its pairs take little room
    in files and much in memory: they are merged, never broadcast.
    """
    c = closure.select("role", F.col("inherited_role").alias("via_role")).hint("merge")
    d = direct.withColumnRenamed("grantee_role", "via_role").select(*PRIVILEGE_COLUMNS[1:]).distinct()
    return d.join(c, "via_role").select(*PRIVILEGE_COLUMNS)


def public_grants(grants: DataFrame) -> DataFrame:
    return grants.where(F.col("grantee_role") == PUBLIC_ROLE)


def overprivileged_roles(grants: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` roles with the most held non-role grants, and how many object kinds they span."""
    per_role = (
        grants.where(F.col("granted_on") != "ROLE")
        .groupBy("grantee_role")
        .agg(F.count(F.lit(1)).alias("grants"), F.count_distinct("granted_on").alias("kinds"))
    )
    top = per_role.orderBy(F.desc("grants"), F.asc("grantee_role")).limit(k)
    w = Window.orderBy(F.desc("grants"), F.asc("grantee_role"))
    return top.select(F.row_number().over(w).alias("rank"), "grantee_role", "grants", "kinds")


QUERY_PRIVILEGE = {"SELECT": "SELECT", "INSERT": "INSERT", "COPY": "INSERT", "DELETE": "DELETE"}


def query_requests(query_log: DataFrame) -> DataFrame:
    """The privilege each logged query needed on its main object."""
    mapping = F.create_map(*[F.lit(x) for kv in QUERY_PRIVILEGE.items() for x in kv])
    return query_log.where(
        F.col("database_name").isNotNull() & F.col("schema_name").isNotNull()
        & F.col("object_name").isNotNull() & F.col("query_type").isin(*QUERY_PRIVILEGE)
    ).select(
        "query_id",
        F.upper("role_name").alias("role_name"),
        mapping[F.col("query_type")].alias("privilege"),
        "database_name", "schema_name", "object_name",
    )


def access_decisions(requests: DataFrame, direct: DataFrame, closure: DataFrame) -> DataFrame:
    """Allow or deny each request; the reason names the first missing privilege.

    A request needs USAGE on its database, USAGE on its schema, and the
    privilege (or OWNERSHIP) on the table or view. Each distinct request is
    decided once, by looking up what the asking role and the roles it inherits
    hold directly, so that a grant to PUBLIC is never repeated for every role.
    """
    names = ["database_name", "schema_name", "object_name"]
    asked = requests.select("role_name", "privilege", *names).distinct()
    inherited = closure.select(F.col("role").alias("role_name"), F.col("inherited_role").alias("grantee_role"))
    given = F.when(F.col("privilege") == "OWNERSHIP", F.array(*map(F.lit, sorted(set(QUERY_PRIVILEGE.values()))))).otherwise(F.array("privilege"))
    usage = direct.where(F.col("privilege") == "USAGE")
    rights = {
        "has_db": usage.where(F.col("granted_on") == "DATABASE").select("grantee_role", F.col("object_name").alias("database_name")),
        "has_schema": usage.where(F.col("granted_on") == "SCHEMA").select("grantee_role", "database_name", F.col("object_name").alias("schema_name")),
        "has_priv": direct.where(F.col("granted_on").isin("TABLE", "VIEW")).select("grantee_role", *names, F.explode(given).alias("privilege")),
    }
    decided = asked
    for found, right in rights.items():
        key = ["role_name", *right.columns[1:]]
        held = asked.select(*key).distinct().join(inherited, "role_name").join(right, right.columns, "left_semi")
        decided = decided.join(held.select(*key, F.lit(True).alias(found)).distinct(), key, "left")
    reason = (
        F.when(F.col("has_db").isNull(), "NO_DATABASE_USAGE")
        .when(F.col("has_schema").isNull(), "NO_SCHEMA_USAGE")
        .when(F.col("has_priv").isNull(), "NO_OBJECT_PRIVILEGE")
        .otherwise("OK")
    )
    return requests.join(decided.withColumn("reason", reason), asked.columns).select(
        "query_id", "role_name", "privilege", (F.col("reason") == "OK").alias("allowed"), "reason")


def role_contexts(closure: DataFrame, roles) -> dict[str, frozenset]:
    """Active role set of each named primary role, secondary roles off.

    The result is bounded by the number of named roles times the roles each
    inherits, so it is brought to the driver and used to fold role tests into
    constants in the plans of the governed reads.
    """
    names = [r.upper() for r in roles]
    rows = closure.where(F.col("role").isin(*names)).select("role", "inherited_role").collect()
    ctx = {r: {r} for r in names}
    for row in rows:
        ctx[row["role"]].add(row["inherited_role"])
    return {r: frozenset(v) for r, v in ctx.items()}


def unused_privileges(direct: DataFrame, requests: DataFrame, closure: DataFrame, privileges=("SELECT", "INSERT", "DELETE")) -> DataFrame:
    """Table and view privileges that no request needed, with the number of other roles that inherit the holder.

    A request may use the privilege of every role that its own role inherits. It
    is first matched with the holders of what it asked for, which are few, and
    these with the closure, so requests are not spread over all inherited roles.
    """
    key = ["role", "privilege", "database_name", "schema_name", "object_name"]
    held = direct.withColumnRenamed("grantee_role", "role").where(F.col("granted_on").isin("TABLE", "VIEW") & F.col("privilege").isin(*privileges))
    asked = requests.select(F.col("role_name").alias("asking"), *key[1:]).distinct()
    inherited = closure.select(F.col("role").alias("asking"), F.col("inherited_role").alias("role")).hint("merge")
    used = held.select(*key).join(asked, key[1:]).join(inherited, ["asking", "role"], "left_semi").select(*key).distinct()
    heirs = closure.where("role <> inherited_role").groupBy(F.col("inherited_role").alias("role")).agg(F.count(F.lit(1)).alias("inheriting_roles"))
    return held.distinct().join(used, key, "left_anti").join(heirs, "role", "left").select(
        "role", "privilege", "granted_on", "database_name", "schema_name", "object_name", F.coalesce("inheriting_roles", F.lit(0)).alias("inheriting_roles"))


def secondary_roles(sessions: DataFrame, closure: DataFrame) -> DataFrame:
    """Each session's ``active_roles`` with secondary roles off, and ``all_roles`` with them on.

    With secondary roles on, all roles that a user has act together.
    """
    off = active_roles(sessions, closure)
    on = off.groupBy("user_name").agg(F.array_distinct(F.flatten(F.collect_set("active_roles"))).alias("all_roles"))
    return off.join(on, "user_name")
