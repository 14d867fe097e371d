"""Column classification against a brute-force count of the same rules in Python."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows
from custodia.operators import classify as cl
from custodia.plans import classification as plan


def brute_classify(table, profile):
    """Per column: coverage of every applicable rule, then the winner by the documented order."""
    schema = {f.name: f.type for f in table.schema}
    data = table.to_pydict()
    out = {}
    for col, values in data.items():
        t = str(schema[col])
        fam = ("string" if t in ("string", "large_string") else "number" if t.startswith(("int", "decimal", "double"))
               else "date" if t.startswith("date") else "other")
        non_null = [v for v in values if v is not None]
        best = None
        for r in profile.rules:
            if fam not in r.families or (r.name_pattern and not re.search(r.name_pattern, col, re.I)):
                continue
            if r.value_pattern is not None and fam != "string":
                continue
            if not non_null:
                continue
            if r.value_pattern is None:
                cov = 1.0
            else:
                rx = re.compile(r.value_pattern)
                hits = [v for v in non_null if rx.fullmatch(v)]
                if r.luhn:
                    hits = [v for v in hits if _luhn(v)]
                cov = len(hits) / len(non_null)
            if cov < profile.min_coverage:
                continue
            key = (not r.custom, -cov, r.category)
            if best is None or key < best[0]:
                best = (key, r.category, cov)
        out[col] = (best[1], round(best[2], 9)) if best else (None, None)
    return out


def _luhn(s):
    digits = [int(c) for c in s][::-1]
    total = sum(d if i % 2 == 0 else (d * 2 - 9 if d * 2 > 9 else d * 2) for i, d in enumerate(digits))
    return total % 10 == 0


@pytest.mark.parametrize("job,profile", [(plan.classify_columns_builtin, cl.BASIC_PROFILE),
                                         (plan.classify_with_profile, cl.FRENCH_PROFILE)])
def test_personnel_classification_matches_brute_force(spark, small, job, profile):
    expected = brute_classify(pq.read_table(f"{small}/personnel.parquet"), profile)
    got = {r.column_name: (r.semantic_category, None if r.coverage is None else round(r.coverage, 9))
           for r in job(spark, small).collect()}
    for col, (cat, cov) in got.items():
        assert (cat, cov) == expected[col], col
    detected = {c for c, (cat, _) in expected.items() if cat is not None}
    assert detected <= set(got)


@pytest.mark.parametrize("job,sql", [(plan.rule_matches, plan.RULE_MATCHES_SQL), (plan.classify_custom_rules, plan.CLASSIFY_CUSTOM_RULES_SQL),
                                     (plan.classification_backlog, plan.CLASSIFICATION_BACKLOG_SQL)])
def test_matches_reference_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), small, sql, ["personnel", "catalog_columns"])


def test_profiles_compared(spark, small):
    before, after = (brute_classify(pq.read_table(f"{small}/personnel.parquet"), p) for p in (cl.BASIC_PROFILE, cl.FRENCH_PROFILE))
    expected = set()
    for c in before:
        b, a = before[c][0], after[c][0]
        if b or a:
            expected.add((c, b, a, "ADDED" if not b else "REMOVED" if not a else "SAME" if a == b else "CHANGED"))
    assert set(map(tuple, plan.compare_profiles(spark, small).collect())) == expected


def test_every_business_table_is_classified(spark, small):
    got = {(r.table_name, r.column_name): r.semantic_category for r in plan.classify_tables(spark, small).collect()}
    expected = {}
    for table in ("personnel", "entreprises", "personnes", "factures", "access_logs", "transcripts"):
        found = brute_classify(pq.read_table(f"{small}/{table}.parquet"), cl.FRENCH_PROFILE)
        expected |= {(table, c): category for c, (category, _) in found.items() if category}
    assert got == expected


def test_samples_are_classified_like_their_rows(spark, small):
    people = spark.read.parquet(f"{small}/personnel.parquet")
    first, again = (cl.sample_rows(people, 200, ["employe_id"]) for _ in range(2))
    assert first.distinct().count() == 200 and first.exceptAll(again).isEmpty()
    whole = set(plan.classify_columns_builtin(spark, small).collect())
    assert set(plan.classify_sampled(spark, small, n=people.count()).collect()) == whole


def test_tables_come_back_when_their_classification_has_expired(spark, small):
    due = plan.classification_backlog(spark, small)
    first, second = due.orderBy("database_name", "schema_name", "object_name").limit(2).collect()
    runs = spark.createDataFrame([(*first[:3], dt.datetime(2026, 12, 20)), (*second[:3], dt.datetime(2026, 11, 20))],
                                 "database_name string, schema_name string, object_name string, classified_at timestamp_ntz")
    assert set(due.collect()) - set(plan.classification_backlog(spark, small, runs).collect()) == {first}


def test_refused_tags_name_the_value_that_stays(spark, tiny):
    updates = [("factures", "montant_ht", "SENSIBILITE", "INTERNE"), ("factures", "montant_ht", "SENSIBILITE", "SECRET"),
               ("personnel", "poste", "SENSIBILITE", "SECRET")]
    refused = {(r.table_name, r.column_name, r.value, r.seq, r.reason, r.kept_value) for r in plan.rejected_tag_updates(spark, tiny, updates).collect()}
    assert refused == {("factures", "montant_ht", "SECRET", 2, "value not allowed", "INTERNE"), ("personnel", "poste", "SECRET", 3, "value not allowed", None)}
