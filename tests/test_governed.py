"""Governed reads and access decisions on given tables, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from custodia.plans import ai_governance, classification, entitlements, governed, text

ADMIN, ANALYST, ENGINEER = "SECURITY_ADMIN", "DATA_ANALYST", "DATA_ENGINEER"
DEPARTMENTS = {ANALYST: ("Commercial", "Marketing", "Communication"), ENGINEER: ("Informatique", "Recherche & Développement", "Production")}
SECTORS = {ANALYST: ("Banque & Finance", "Assurance", "Conseil"), ENGINEER: ("Technologie", "Télécommunications", "Industrie")}
SECTORS["GLOBAL_VIEWER"] = (*SECTORS[ANALYST], *SECTORS[ENGINEER], "Santé", "Luxe", "Distribution")
READERS = (ADMIN, ANALYST, ENGINEER, "GLOBAL_VIEWER")
MASKS = {"email_pro": lambda v: "****@" + v.rsplit("@", 1)[1] if "@" in v else v, "iban": lambda v: v[:4] + "****" + v[-4:]}
MASKS |= dict.fromkeys(("telephone_pro", "telephone_perso"), lambda v: v[:6] + " ** ** " + v[-5:])
MASKS |= dict.fromkeys(("nir", "numero_passeport", "permis_conduire"), lambda v: hashlib.sha256(v.encode()).hexdigest())
MASKS |= {"date_naissance": lambda v: dt.date(v.year, 1, 1)}


@pytest.fixture(scope="module", params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def active(spark, folder):
    out = defaultdict(set)
    for r in entitlements.role_closure(spark, folder).collect():
        out[r.role].add(r.inherited_role)
    return out


def read(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def masked(row, roles):
    if ADMIN in roles:
        return row
    if ANALYST in roles:
        return row | {c: None if row[c] is None else mask(row[c]) for c, mask in MASKS.items()}
    return row | {c: None if c == "date_naissance" else "***MASQUÉ***" for c in MASKS}


def visible(row, roles):
    return ADMIN in roles or any(r in roles and row["departement"] in own for r, own in DEPARTMENTS.items())


def test_every_mask_of_every_role(spark, folder, active):
    got = Counter(tuple(r) for r in governed.masked_personnel(spark, folder).collect())
    rows = read(folder, "personnel")
    assert got == Counter((role, *masked(row, active[role]).values()) for role in (ADMIN, ANALYST, ENGINEER) for row in rows)


def test_governed_extract_has_the_rows_and_values_of_each_role(spark, folder, active):
    df = governed.governed_personnel_extract(spark, folder)
    got, rows = Counter(tuple(r) for r in df.collect()), read(folder, "personnel")
    assert got and got == Counter((role, *(masked(row, active[role])[c] for c in df.columns[1:]))
                                  for role in (ADMIN, ANALYST, ENGINEER, "GLOBAL_VIEWER") for row in rows if visible(row, active[role]))


def test_access_decisions(spark, folder):
    held = {tuple(r) for r in entitlements.effective_privileges(spark, folder).drop("via_role").collect()}
    needed = {"SELECT": "SELECT", "INSERT": "INSERT", "COPY": "INSERT", "DELETE": "DELETE"}
    expected = Counter()
    for q in read(folder, "query_log"):
        db, schema, name, role, privilege = q["database_name"], q["schema_name"], q["object_name"], q["role_name"].upper(), needed.get(q["query_type"])
        if None in (db, schema, name, privilege):
            continue
        may = lambda p: any((role, p, kind, db, schema, name) in held for kind in ("TABLE", "VIEW"))
        reason = ("NO_DATABASE_USAGE" if not any(h[:3] == (role, "USAGE", "DATABASE") and h[5] == db for h in held) else
                  "NO_SCHEMA_USAGE" if not any(h[:4] == (role, "USAGE", "SCHEMA", db) and h[5] == schema for h in held) else
                  "OK" if may(privilege) or may("OWNERSHIP") else "NO_OBJECT_PRIVILEGE")
        expected[q["query_id"], role, privilege, reason == "OK", reason] += 1
    assert Counter(tuple(r) for r in entitlements.access_decisions(spark, folder).collect()) == expected


@pytest.mark.parametrize("query", [classification.clear_text_exposure, entitlements.access_decisions])
def test_inherited_roles_are_never_broadcast(spark, folder, capsys, query):
    query(spark, folder).explain()
    joins = re.findall(r"(\w+) \[role_name#\d+\], \[role_name#\d+\]", capsys.readouterr().out)
    assert joins and set(joins) == {"SortMergeJoin"}


def test_people_singled_out(spark, folder, active):
    people = {tuple(v for c, v in row.items() if c != "employe_id"): row for row in read(folder, "personnel")}.values()
    got = {(r.role, r.traits): tuple(r)[2:] for r in governed.reidentification_risk(spark, folder).collect()}
    assert len(got) == 3 * 63
    for (role, traits), found in got.items():
        alike = Counter(tuple(masked(row, active[role])[t] for t in traits.split(", ")) for row in people if visible(row, active[role]))
        assert found == (sum(alike.values()), len(alike), sum(n == 1 for n in alike.values()), min(alike.values(), default=0)), (role, traits)


def test_payroll_never_broadcasts_the_employees(spark, folder, capsys):
    governed.governed_payroll_report(spark, folder).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [employe_id" in plan and "Broadcast" not in plan


def test_rows_that_each_role_sees(spark, folder, active):
    people, companies = read(folder, "personnel"), read(folder, "entreprises")
    expected_people, expected_companies, expected_summary = Counter(), Counter(), set()
    for role in (*READERS, "SYSADMIN"):
        staff = [row for row in people if visible(row, active[role])]
        clients = [row for row in companies if ADMIN in active[role] or row["secteur_activite"] in SECTORS.get(role, ())]
        expected_people.update((role, row["employe_id"], row["departement"]) for row in staff)
        sectors = {row["secteur_activite"] for row in clients} - {None}
        expected_companies.update((role, row["entreprise_id"], row["raison_sociale"], row["secteur_activite"], len(clients), len(sectors)) for row in clients)
        departments = {row["departement"] for row in staff} - {None}
        expected_summary |= {("personnel", role, len(staff), len(departments), ", ".join(sorted(departments))),
                             ("entreprises", role, len(clients), len(sectors), ", ".join(sorted(sectors)))}
    assert Counter(map(tuple, governed.personnel_rows_by_role(spark, folder).collect())) == expected_people
    assert Counter(map(tuple, governed.governed_companies_by_sector(spark, folder).collect())) == expected_companies
    assert set(map(tuple, governed.visibility_by_role(spark, folder).collect())) == expected_summary


def test_barred_columns_are_refused_also_through_a_star(spark, folder, active):
    barred = {"personnel": (("nir", "numero_passeport"), {ADMIN}), "access_logs": (("payload",), {ADMIN, ENGINEER})}
    expected = {(role, table, c, bool(active[role] & allowed) or c not in (*columns, "*"))
                for role in READERS for table, (columns, allowed) in barred.items()
                for c in (*pq.read_schema(f"{folder}/{table}.parquet").names, "*")}
    assert set(map(tuple, governed.projection_check(spark, folder).collect())) == expected


def test_prompts_hold_only_what_the_role_reads(spark, folder, active):
    expected = Counter()
    for role in (ADMIN, ANALYST, ENGINEER):
        rows = [masked(row, active[role]) for row in read(folder, "personnel") if visible(row, active[role])]
        for r in rows:
            parts = [r[c] for c in ("prenom", "nom", "poste", "departement", "iban", "permis_conduire")]
            prompt = None if None in parts else "Rédige une fiche pour {} {} ({}, {}), IBAN {}, permis {}.".format(*parts)
            expected[role, r["employe_id"], prompt] += 1
        expected[role, None, f"Nombre d'employés visibles : {len(rows)}"] += 1
    assert Counter(map(tuple, ai_governance.build_prompts(spark, folder).collect())) == expected


def test_transcripts_are_clear_only_for_admin_and_engineer(spark, folder, active):
    redacted = Counter(map(tuple, text.redact_text(spark, folder).collect()))
    clear = Counter((r["ticket_id"], r["transcription"]) for r in read(folder, "transcripts"))
    expected = Counter()
    for role in READERS:
        shown = clear if active[role] & {ADMIN, ENGINEER} else redacted
        expected.update({(role, *row): n for row, n in shown.items()})
    assert Counter(map(tuple, text.transcripts_masked_by_role(spark, folder).collect())) == expected
