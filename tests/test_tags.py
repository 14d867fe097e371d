"""Tags, the masks that follow from them, and the reports on both, over made-up columns."""

from __future__ import annotations

import pytest

from custodia.operators import coverage, policies, tags

# Made-up result of a classification.
FOUND = [("personnel", "nir", "FR_NIR", "IDENTIFIER"), ("personnel", "genre", "GENDER", "QUASI_IDENTIFIER"),
         ("personnes", "email", "EMAIL", "IDENTIFIER"), ("personnes", "badge", "UNKNOWN", "IDENTIFIER"), ("personnel", "poste", None, None)]
UPDATES = [("personnel", "nir", "SENSIBILITE", "SENSIBLE"), ("personnel", "nir", "SENSIBILITE", "INTERNE"),
           ("personnes", "email", "SENSIBILITE", "SECRET"), ("factures", "payee", "SENSIBILITE", "PUBLIC"), ("factures", "payee", "OWNER", "anyone")]


@pytest.fixture(scope="module")
def found(spark):
    return spark.createDataFrame(FOUND, "table_name string, column_name string, semantic_category string, privacy_category string")


@pytest.fixture(scope="module")
def merged(spark, found):
    accepted, _ = tags.check_updates(tags.manual_updates_frame(spark, UPDATES), tags.allowed_frame(spark))
    return tags.merge_tags(tags.auto_tags(found).union(tags.map_tags(found, tags.tag_map_frame(spark))), accepted).cache()


@pytest.fixture(scope="module")
def resolved(spark, merged):
    families = spark.createDataFrame([("personnel", "nir", "string"), ("personnel", "genre", "string"), ("personnes", "email", "string"),
                                      ("factures", "payee", "boolean"), ("transcripts", "texte", "string")],
                                     "table_name string, column_name string, type_family string")
    bindings = coverage.bindings_frame(spark, [("SENSIBILITE", "string", "HIDE")], [("transcripts", "texte", "REDACT"), ("personnes", "email", "SHORTEN")])
    return coverage.resolve_policies(merged, families, *bindings).cache()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_later_manual_tags_win_and_wrong_values_are_refused(spark, merged):
    refused = tags.check_updates(tags.manual_updates_frame(spark, UPDATES), tags.allowed_frame(spark))[1]
    assert rows(refused) == [("personnes", "email", "SENSIBILITE", "SECRET", 3, "value not allowed")]
    assert rows(merged) == sorted([
        ("personnel", "nir", "SEMANTIC_CATEGORY", "FR_NIR", "CLASSIFIED"), ("personnel", "nir", "PRIVACY_CATEGORY", "IDENTIFIER", "CLASSIFIED"),
        ("personnel", "nir", "SENSIBILITE", "INTERNE", "MANUAL"), ("personnel", "nir", "RGPD", "IDENTIFIANT_DIRECT", "MAPPED"),
        ("personnel", "genre", "SEMANTIC_CATEGORY", "GENDER", "CLASSIFIED"),
        ("personnel", "genre", "PRIVACY_CATEGORY", "QUASI_IDENTIFIER", "CLASSIFIED"), ("personnel", "genre", "SENSIBILITE", "INTERNE", "MAPPED"),
        ("personnes", "email", "SEMANTIC_CATEGORY", "EMAIL", "CLASSIFIED"), ("personnes", "email", "PRIVACY_CATEGORY", "IDENTIFIER", "CLASSIFIED"),
        ("personnes", "email", "SENSIBILITE", "SENSIBLE", "MAPPED"), ("personnes", "email", "RGPD", "IDENTIFIANT_DIRECT", "MAPPED"),
        ("personnes", "badge", "SEMANTIC_CATEGORY", "UNKNOWN", "CLASSIFIED"), ("personnes", "badge", "PRIVACY_CATEGORY", "IDENTIFIER", "CLASSIFIED"),
        ("factures", "payee", "SENSIBILITE", "PUBLIC", "MANUAL"), ("factures", "payee", "OWNER", "anyone", "MANUAL")], key=str)


def test_tag_reports(merged):
    assert [tuple(r) for r in tags.tag_inventory(merged).collect()] == [
        ("RGPD", "IDENTIFIANT_DIRECT", "NORDIA_CRM.CONTACTS.PERSONNES", "EMAIL", "MAPPED"),
        ("RGPD", "IDENTIFIANT_DIRECT", "NORDIA_RH.EMPLOYES.PERSONNEL", "NIR", "MAPPED"),
        ("SENSIBILITE", "INTERNE", "NORDIA_RH.EMPLOYES.PERSONNEL", "GENRE", "MAPPED"),
        ("SENSIBILITE", "INTERNE", "NORDIA_RH.EMPLOYES.PERSONNEL", "NIR", "MANUAL"),
        ("SENSIBILITE", "PUBLIC", "NORDIA_FINANCE.COMPTABILITE.FACTURES", "PAYEE", "MANUAL"),
        ("SENSIBILITE", "SENSIBLE", "NORDIA_CRM.CONTACTS.PERSONNES", "EMAIL", "MAPPED")]
    assert rows(tags.tag_coverage(merged)) == [
        ("OWNER", 1, 1, "anyone"), ("RGPD", 2, 1, "IDENTIFIANT_DIRECT"), ("SENSIBILITE", 4, 3, "INTERNE, PUBLIC, SENSIBLE")]


def test_masks_follow_tags_unless_bound_directly(resolved):
    assert rows(resolved) == [
        ("factures", "payee", "boolean", None, "TAG", "SENSIBILITE", "no mask for type"),
        ("personnel", "genre", "string", "HIDE", "TAG", "SENSIBILITE", None), ("personnel", "nir", "string", "HIDE", "TAG", "SENSIBILITE", None),
        ("personnes", "email", "string", "SHORTEN", "DIRECT", None, None), ("transcripts", "texte", "string", "REDACT", "DIRECT", None, None)]


def test_policy_reports(spark, found, merged, resolved):
    strict = policies.ProjectionConstraint("STRICT", ("nir", "iban"), ("ADMIN",))
    listed = coverage.policy_inventory(spark, resolved, [("BY_DEPARTMENT", "personnel", "departement")], {"personnel": (strict,)})
    people, text = "NORDIA_RH.EMPLOYES.PERSONNEL", "NORDIA_AI.PUBLIC.TRANSCRIPTIONS_SUPPORT"
    assert [tuple(r) for r in listed.collect()] == [
        ("MASKING", "HIDE", people, "GENRE", "SENSIBILITE"), ("MASKING", "HIDE", people, "NIR", "SENSIBILITE"),
        ("MASKING", "REDACT", text, "TEXTE", None), ("MASKING", "SHORTEN", "NORDIA_CRM.CONTACTS.PERSONNES", "EMAIL", None),
        ("PROJECTION", "STRICT", people, "IBAN", None), ("PROJECTION", "STRICT", people, "NIR", None),
        ("ROW_ACCESS", "BY_DEPARTMENT", people, "DEPARTEMENT", None)]
    assert rows(coverage.policy_coverage(listed)) == [("MASKING", 3, 3, "4"), ("PROJECTION", 1, 1, "2"), ("ROW_ACCESS", 1, 1, "-")]
    gaps = coverage.masking_gaps(found.where("semantic_category is not null"), merged, resolved)
    assert rows(gaps) == [("factures", "payee", None, "NO_MASK_FOR_TYPE"), ("personnes", "badge", "UNKNOWN", "NOT_TAGGED")]
