"""Governance reports on small tables that are all made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custodia.operators import policies as pol
from custodia.plans import ai_governance, entitlements, governed, text

T = dt.datetime(2026, 5, 1)


def folder_of(spark, path, **tables):
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns or df.columns) for r in df.collect())


def test_subject_report_finds_every_spelling(spark, tmp_path):
    folder = folder_of(
        spark, tmp_path,
        personnes=("contact_id long, email string, telephone_portable string, telephone_fixe string", [
            (1, "Ann@Ex.fr ", "+33 6 12 34 56 78", "06 12 34 56 78"), (2, None, "0612345678", " "), (3, "bob@ex.fr", None, None), (4, "", "(0)", None)]),
        transcripts=("ticket_id long, transcription string", [(7, "06 12 34 56 78, ann@ex.fr et ANN@ex.fr, bob@ex.frx"), (8, None)]),
        call_turns=("turn_id long, text string", [(9, "le 06 12 34 56 78 ou le +33 6 12 34 56 78."), (10, "")]),
        access_logs=("log_id long, payload string, user_email string", [(5, '{"mail":"bob@ex.fr"}', "BOB@EX.FR"), (6, None, None)]))
    assert rows_of(text.subject_data_report(spark, folder), "contact_id", "table_name", "column_name", "record_id", "category", "matches") == [
        (1, "call_turns", "text", 9, "PHONE_NUMBER", 2), (1, "transcripts", "transcription", 7, "EMAIL", 2), (1, "transcripts", "transcription", 7, "PHONE_NUMBER", 1),
        (2, "call_turns", "text", 9, "PHONE_NUMBER", 2), (2, "transcripts", "transcription", 7, "PHONE_NUMBER", 1),
        (3, "access_logs", "payload", 5, "EMAIL", 1), (3, "access_logs", "user_email", 5, "EMAIL", 1)]


def test_agents_repeat_only_what_was_said_before(spark, tmp_path):
    turns = [
        (1, "Zoé", 1, "AGENT", T, "Votre mail est a@b.fr ?"), (1, "Zoé", 2, "CLIENT", T, "Oui, A@b.fr, et le 06 12 34 56 78. a@b.fr !"),
        (1, "Zoé", 3, "AGENT", T, "a@B.fr, a@b.fr et 06 12 34 56 78, 42 ans"), (2, "Zoé", 4, "AGENT", T, "a@b.fr"),
        (3, None, 1, "CLIENT", T, None), (3, None, 2, "AGENT", T + dt.timedelta(days=40), "")]
    folder = folder_of(spark, tmp_path, call_turns=("call_id long, agent string, turn_number int, speaker string, spoken_at timestamp_ntz, text string", turns))
    got = {(r.agent, r.month.month): tuple(r)[2:] for r in text.spans_by_agent(spark, folder).collect()}
    assert got == {("Zoé", 5): (2, 3, 6, 3), (None, 5): (1, 0, 0, 0), (None, 6): (1, 0, 0, 0)}


GRANTS = ("event_id long, event_time timestamp_ntz, action string, privilege string, granted_on string, scope string, database_name string, "
          "schema_name string, object_name string, grantee_role string, granted_by string")
CATALOG = "table_catalog string, table_schema string, table_name string, table_type string, created timestamp_ntz, deleted timestamp_ntz"
QUERIES = "query_id string, user_name string, role_name string, database_name string, schema_name string, object_name string, query_type string"


def grants(*held):
    return GRANTS, [(i, T, "GRANT", *grant, "ADMIN") for i, grant in enumerate(held)]


def test_privileges_used_through_inherited_roles_are_not_listed(spark, tmp_path):
    table = lambda privilege, name, role: (privilege, "TABLE", "OBJECT", "D", "S", name, role)
    folder = folder_of(
        spark, tmp_path,
        grant_events=grants(("USAGE", "ROLE", "OBJECT", None, None, "BASE", "TOP"), table("SELECT", "T1", "BASE"), table("SELECT", "T1", "PUBLIC"),
                            table("SELECT", "T2", "BASE"), table("INSERT", "T1", "TOP"), table("SELECT", "T1", "OTHER"), table("SELECT", "T2", "BASE"),
                            table("OWNERSHIP", "T1", "BASE")),
        catalog_columns=(CATALOG, [("D", "S", "T1", "BASE TABLE", T, None)]),
        query_log=(QUERIES, [("q1", "u", "top", "D", "S", "T1", "SELECT"), ("q2", "u", "top", "D", "S", "T1", "SELECT"), ("q3", "u", "gone", "D", "S", "T1", "INSERT")]))
    assert rows_of(entitlements.unused_privileges(spark, folder), "role", "privilege", "object_name", "inheriting_roles") == [
        ("BASE", "SELECT", "T2", 1), ("OTHER", "SELECT", "T1", 0), ("TOP", "INSERT", "T1", 0)]


def test_secondary_roles_add_up(spark, tmp_path):
    role = lambda granted, to: ("USAGE", "ROLE", "OBJECT", None, None, granted, to)
    staff = ["Marketing"] * 3 + ["Informatique"] * 2 + [None, "marketing"]
    log = [("ann", "data_analyst"), ("ann", "ENG"), ("ann", "DATA_ANALYST"), ("bob", "BOSS"), ("bob", "DATA_ANALYST"), ("cid", "LONELY")]
    folder = folder_of(
        spark, tmp_path,
        grant_events=grants(role("DATA_ENGINEER", "ENG"), role("SECURITY_ADMIN", "BOSS"), role("NONE", "DATA_ANALYST")),
        personnel=("employe_id long, departement string", list(enumerate(staff))),
        query_log=(QUERIES, [(str(i), user, name, None, None, None, "SHOW") for i, (user, name) in enumerate(log)]))
    got = {(r.user_name, r.primary_role): tuple(r)[2:] for r in entitlements.secondary_role_exposure(spark, folder).collect()}
    assert got == {
        ("ann", "DATA_ANALYST"): (["DATA_ENGINEER", "ENG"], False, 2), ("ann", "ENG"): (["DATA_ANALYST", "NONE"], False, 3),
        ("bob", "BOSS"): (["DATA_ANALYST", "NONE"], False, 0), ("bob", "DATA_ANALYST"): (["BOSS", "SECURITY_ADMIN"], True, 4), ("cid", "LONELY"): ([], False, 0)}


def test_each_setting_refuses_what_it_says(spark, tmp_path):
    calls = [(["Team", "X"], m, c) for m, c in (("atlas-mini", 1), ("atlas-pro", 2), ("boreal-8b", None), ("unlisted", 4), ("delta-embed-1024", 8), ("atlas-pro", 2))]
    folder = folder_of(
        spark, tmp_path, ai_usage=("role_names array<string>, model_name string, token_credits decimal(18,6)",
                                   [(r, m, c if c is None else Decimal(c)) for r, m, c in calls] + [([], "atlas-pro", Decimal(16)), (["TEAM"], None, Decimal(32))]),
        grant_events=grants(("USAGE", "MODEL", "OBJECT", None, None, "atlas-pro", "TEAM")), catalog_columns=(CATALOG, []))
    df = ai_governance.ai_settings_what_if(spark, folder)
    got = {(r.residency, r.allowlist, r.role): tuple(int(x) for x in tuple(r)[3:]) for r in df.collect()}
    assert len(got) == 18
    assert got["ANY_REGION", "ALL", "TEAM"] == (6, 0, 0, 0) and got["ANY_REGION", "LIST", "TEAM"] == (6, 0, 2, 4)
    assert got["EU", "NONE", "TEAM"] == (6, 2, 2, 13) and got["DISABLED", "LIST", "TEAM"] == (6, 3, 0, 12)
    assert got["EU", "LIST", None] == (1, 0, 1, 16) and got["DISABLED", "ALL", None] == (1, 0, 0, 0)


def pdf(*lines):
    shown = "".join("(" + line.replace("\\", r"\\").replace("(", r"\(").replace(")", r"\)") + ") Tj T*\n" for line in lines)
    return bytearray(b"%PDF-1.4\nstream\nBT\n" + shown.encode("cp1252") + b"ET\nendstream")


DOCUMENTS = "document_id long, path string, modified_at timestamp_ntz, content binary"


CONTEXTS = [pol.RoleContext(r, frozenset({r})) for r in (pol.ADMIN, "A", "B")]


def test_entitlements_come_from_a_table_and_count_once(spark):
    companies = spark.createDataFrame([(1, "x"), (2, "y"), (3, None), (4, "X")], "id long, sector string")
    listed = spark.createDataFrame([("A", "x"), ("A", "x"), ("A", None), ("C", "y")], "role string, value string")
    got = pol.governed_read(companies, CONTEXTS, ["id"], {}, pol.EntitlementFilter("sector", listed))
    assert rows_of(got) == [("A", 1), *((pol.ADMIN, i) for i in (1, 2, 3, 4))]


def test_roles_that_see_nothing_are_listed(spark):
    policy = pol.ValueFilter("sector", {"A": ("x",)})
    for rows, seen in (([], 0), ([("x",), ("x",), (None,)], 2)):
        got = {r.role: (r.visible_rows, r.value_list) for r in pol.visibility_by_role(spark.createDataFrame(rows, "sector string"), policy, CONTEXTS, "t").collect()}
        assert got["B"] == (0, "") and got["A"] == (seen, "x" if seen else "") and len(got) == 3


@pytest.fixture(scope="module")
def copies(spark, tiny, tmp_path_factory):
    """The estate's governed copies with one column more tagged than by default."""
    run = str(tmp_path_factory.mktemp("estate"))
    tags = [*governed.sc.MANUAL_TAG_UPDATES, ("personnel", "ville", "SENSIBILITE", "SENSIBLE")]
    return run, {(r.role, r.table_name, r.column_name): r for r in governed.governed_estate_extract(spark, tiny, tag_updates=tags, run=run).collect()}


def test_a_newly_tagged_column_is_masked(spark, tiny, copies):
    run, report = copies
    cities = {r[0] for r in spark.read.parquet(f"{tiny}/personnel.parquet").select("ville").collect()} - {None}
    row = report["DATA_ANALYST", "personnel", "ville"]
    assert row.policy == "MASK_PII_STRING" and row.unchanged == 0 and 0 < row.distinct_values <= len(cities)
    analyst = spark.read.option("basePath", f"{run}/personnel/DATA_ANALYST-DATA_ENGINEER").parquet(f"{run}/personnel/DATA_ANALYST-DATA_ENGINEER")
    assert "nir" not in analyst.columns and not cities & {r[0] for r in analyst.select("ville").collect()}
    assert analyst.where("role = 'DATA_ANALYST'").count() == row.visible_rows


def test_the_admin_reads_all_and_the_report_fits_the_copies(spark, tiny, copies):
    run, report = copies
    for (role, table, column), row in report.items():
        assert role != pol.ADMIN or (row.unchanged == row.filled and row.visible_rows == spark.read.parquet(f"{tiny}/{table}.parquet").count())
        assert row.unchanged <= row.filled <= row.visible_rows and row.distinct_values <= row.filled
    stored = spark.read.parquet(f"{run}/factures/SECURITY_ADMIN-DATA_ANALYST-DATA_ENGINEER").groupBy("role").agg(
        F.count("montant_ht").alias("filled"), F.count_distinct("montant_ht").alias("values")).collect()
    assert {(r.role, r.filled, r["values"]) for r in stored} == {
        (role, report[role, "factures", "montant_ht"].filled, report[role, "factures", "montant_ht"].distinct_values) for role in governed.sc.CORE_ROLES}
    assert set(itertools.chain(*(r.asDict() for r in report.values()))) == {
        "role", "table_name", "column_name", "policy", "visible_rows", "filled", "distinct_values", "unchanged"}
