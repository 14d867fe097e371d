"""Grant history, role closure and governed reads on made-up events, against brute force."""

from __future__ import annotations

import datetime as dt
from collections import deque

from pyspark.sql import functions as F

from custodia.operators import access
from custodia.operators import policies as pol

T = dt.datetime(2026, 1, 1)

# Made-up grant history for the test: a cycle B -> C -> B, a revoked edge, a
# repeated grant, a revoke of something never held and a lower-case grantee.
EVENTS = [
    (1, "GRANT", "USAGE", "ROLE", "OBJECT", None, None, "B", "A"),
    (2, "GRANT", "USAGE", "ROLE", "OBJECT", None, None, "C", "B"),
    (3, "GRANT", "USAGE", "ROLE", "OBJECT", None, None, "B", "C"),
    (4, "GRANT", "USAGE", "ROLE", "OBJECT", None, None, "D", "C"),
    (5, "REVOKE", "USAGE", "ROLE", "OBJECT", None, None, "D", "C"),
    (6, "GRANT", "SELECT", "TABLE", "OBJECT", "DB", "S", "T1", "c"),
    (7, "GRANT", "SELECT", "TABLE", "OBJECT", "DB", "S", "T1", "C"),
    (8, "REVOKE", "INSERT", "TABLE", "OBJECT", "DB", "S", "T1", "A"),
    (9, "GRANT", "USAGE", "DATABASE", "OBJECT", None, None, "DB", "PUBLIC"),
    (10, "GRANT", "USAGE", "ROLE", "OBJECT", None, None, "e", "D"),
]


def _events(spark):
    rows = [(i, T + dt.timedelta(minutes=i), a, p, on, sc, db, s, o, g, "ADMIN")
            for i, a, p, on, sc, db, s, o, g in EVENTS]
    return spark.createDataFrame(rows, "event_id bigint, event_time timestamp_ntz, action string, privilege string, "
                                       "granted_on string, scope string, database_name string, schema_name string, "
                                       "object_name string, grantee_role string, granted_by string")


def brute_closure(edges, roles, public="PUBLIC"):
    adj = {}
    for r, i in edges:
        adj.setdefault(r, set()).add(i)
    for r in roles:
        if r != public:
            adj.setdefault(r, set()).add(public)
    out = {}
    for r in roles:
        seen, q = {r: 0}, deque([r])
        while q:
            x = q.popleft()
            for y in adj.get(x, ()):
                if y not in seen:
                    seen[y] = seen[x] + 1
                    q.append(y)
        for y, d in seen.items():
            out[(r, y)] = d
    return out


def test_current_grants_and_closure(spark):
    ev = _events(spark)
    grants = access.current_grants(ev)
    held = {(r.grantee_role, r.privilege, r.object_name) for r in grants.collect()}
    assert ("D", "USAGE", "C") not in held
    assert ("C", "SELECT", "T1") in held
    assert not any(g == "A" and p == "INSERT" for g, p, _ in held)
    edges = [(r.role, r.inherits) for r in access.role_edges(grants).collect()]
    roles = [r.role for r in access.known_roles(ev).collect()]
    got = {(r.role, r.inherited_role): r.depth for r in access.closure_from_events(ev, grants).collect()}
    assert got == brute_closure(edges, roles)
    assert got[("A", "C")] == 2 and got[("D", "E")] == 1


def test_governed_read_masks_and_filters(spark):
    df = spark.createDataFrame([(1, "Finance", "a@x.fr"), (2, "Marketing", None), (3, None, "b@y.fr")],
                               "id bigint, dept string, email string")
    policy = pol.ValueFilter("dept", {"R1": ("Finance",)}, by_active_set=True)
    ctx = [pol.RoleContext("SECURITY_ADMIN", frozenset({"SECURITY_ADMIN"})), pol.RoleContext("R1", frozenset({"R1"})),
           pol.RoleContext("R2", frozenset({"R2"}))]
    masks = {"email": pol.mask_pii_string("EMAIL")}
    out = pol.governed_read(df, ctx, ["id", "email"], masks, row_filter=policy)
    rows = {(r.role, r.id): r.email for r in out.collect()}
    assert {k for k in rows if k[0] == "R1"} == {("R1", 1)}
    assert not any(k[0] == "R2" for k in rows)
    assert rows[("SECURITY_ADMIN", 1)] == "a@x.fr" and ("SECURITY_ADMIN", 3) in rows
    assert rows[("R1", 1)] != "a@x.fr"
    assert out.schema["email"].dataType == df.schema["email"].dataType
