"""Periods of read access on a made-up history, against asking every instant one by one."""

from __future__ import annotations

import datetime as dt
import random

from custodia.operators import access_history
from custodia.operators.access_history import read_access_periods

ROLES = ["A", "b", "B", "C", "D", "PUBLIC"]
EVENTS = ("event_id bigint, event_time timestamp_ntz, action string, privilege string, granted_on string, scope string, "
          "database_name string, schema_name string, object_name string, grantee_role string")
COLUMNS = "table_catalog string, table_schema string, table_name string, table_type string, created timestamp_ntz, deleted timestamp_ntz"


def at(minute):
    return None if minute is None else dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)


def made_up_history(seed):
    """Random grants and revokes, some with ids out of order, and columns that come and go one by one."""
    r = random.Random(seed)
    events = []
    for i in r.sample(range(1000), 90):
        kind = r.choice(["ROLE", "ROLE", "DATABASE", "SCHEMA", "TABLE", "TABLE", "VIEW"])
        scope = r.choice(["OBJECT", "ALL", "FUTURE"]) if kind in ("TABLE", "VIEW") else "OBJECT"
        name = {"ROLE": r.choice(ROLES), "DATABASE": "DB", "SCHEMA": r.choice("ST")}.get(kind, r.choice("xy"))
        events.append((i, r.randrange(60), r.choice(["GRANT", "GRANT", "REVOKE"]),
                       r.choice(["SELECT", "OWNERSHIP", "INSERT"]) if kind in ("TABLE", "VIEW") else "USAGE", kind, scope,
                       None if kind in ("ROLE", "DATABASE") else "DB",
                       None if kind in ("ROLE", "DATABASE", "SCHEMA") or (scope != "OBJECT" and r.random() < 0.5) else r.choice("ST"),
                       name if scope == "OBJECT" else None, r.choice(ROLES)))
    columns = []
    for _ in range(14):
        created = r.randrange(50)
        columns.append(("DB", r.choice("ST"), r.choice("xy"), r.choice(["BASE TABLE", "BASE TABLE", "VIEW"]), created,
                        r.choice([None, created + r.randrange(30)])))
    return events, columns


def readable_at(t, events, columns):
    """All (role, database, schema, object) that can be read at one instant, by the rules as a person would apply them."""
    last, roles = {}, set()
    for i, time, action, privilege, kind, scope, db, schema, name, grantee in sorted(events, key=lambda e: e[0]):
        if time <= t:
            name = name.upper() if kind == "ROLE" else name
            roles |= {grantee.upper()} | ({name} if kind == "ROLE" else set())
            last[grantee.upper(), privilege, kind, scope, db, schema, name] = (action, time)
    held = [(*key, time) for key, (action, time) in last.items() if action == "GRANT"]
    live = {}
    for db, schema, name, kind, created, deleted in columns:
        if created <= t and (deleted is None or deleted > t):
            key = db, schema, name, "TABLE" if kind == "BASE TABLE" else "VIEW"
            live[key] = min(created, live.get(key, created))
    found = set()
    for role in roles:
        active, todo = {role, "PUBLIC"}, [role, "PUBLIC"]
        while todo:
            via = todo.pop()
            new = {g[6] for g in held if g[0] == via and g[2] == "ROLE"} - active
            active |= new
            todo += new
        mine = [g[1:] for g in held if g[0] in active]
        for (db, schema, name, kind), created in live.items():
            usable = any(g[:2] == ("USAGE", "DATABASE") and g[5] == db for g in mine) and any(
                g[:2] == ("USAGE", "SCHEMA") and (g[3], g[5]) == (db, schema) for g in mine)
            if usable and any(p in ("SELECT", "OWNERSHIP") and on in ("TABLE", "VIEW") and (
                    (d, s, o) == (db, schema, name) if scope == "OBJECT" else
                    d == db and on == kind and s in (None, schema) and (created <= time if scope == "ALL" else created > time))
                    for p, on, scope, d, s, o, time in mine):
                found.add((role, db, schema, name))
    return found


def test_periods_equal_asking_every_instant(spark):
    count = 0
    for seed in (1, 2):
        events, columns = made_up_history(seed)
        expected, open_since = set(), {}
        for t in range(100):
            now = readable_at(t, events, columns)
            for key in set(open_since) - now:
                expected.add((*key, at(open_since.pop(key)), at(t)))
            for key in now - set(open_since):
                open_since[key] = t
        expected |= {(*key, at(t), None) for key, t in open_since.items()}
        rows = read_access_periods(
            spark.createDataFrame([(e[0], at(e[1]), *e[2:]) for e in events], EVENTS),
            spark.createDataFrame([(*c[:4], at(c[4]), at(c[5])) for c in columns], COLUMNS)).collect()
        assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))
        count += len(rows)
    assert count > 10


def test_empty_history_gives_no_periods(spark):
    assert read_access_periods(spark.createDataFrame([], EVENTS), spark.createDataFrame([], COLUMNS)).isEmpty()


def test_inherited_roles_are_followed_by_role_grants_only(spark, monkeypatch):
    """In a made-up ring all roles inherit each other; no round may meet the spans with all those pairs."""
    ring = [f"R{i}" for i in range(6)]
    events = spark.createDataFrame([(i, at(i), "GRANT", "USAGE", "ROLE", "OBJECT", None, None, ring[i - 1], r) for i, r in enumerate(ring)], EVENTS)
    met, meet = [], access_history.meet
    monkeypatch.setattr(access_history, "meet", lambda left, right, on: met.append(right.count()) or meet(left, right, on))
    spans = access_history.closure_spans(events, access_history.grant_spans(events)).collect()
    assert {(s["role"], s["via_role"]) for s in spans} == {(a, b) for a in ring for b in [*ring, "PUBLIC"]}
    assert max(met) == len(ring)
