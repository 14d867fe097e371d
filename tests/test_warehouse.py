"""Everyday warehouse jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from custodia.plans import warehouse as wh
from conftest import assert_same_rows

CASES = [
    (wh.email_prefix_mask, wh.EMAIL_PREFIX_MASK_SQL, ["personnel"], False),
    (wh.personnel_tenure, wh.PERSONNEL_TENURE_SQL, ["personnel"], False),
    (wh.invoice_vat_check, wh.INVOICE_VAT_CHECK_SQL, ["factures"], False),
    (wh.nir_validity, wh.NIR_VALIDITY_SQL, ["personnel"], False),
    (wh.contact_directory, wh.CONTACT_DIRECTORY_SQL, ["personnes", "entreprises"], False),
    (wh.active_staff, wh.ACTIVE_STAFF_SQL, ["personnel"], False),
    (wh.overdue_invoices, wh.OVERDUE_INVOICES_SQL, ["factures"], False),
    (wh.table_row_counts, wh.TABLE_ROW_COUNTS_SQL,
     ["personnel", "entreprises", "personnes", "factures", "access_logs", "transcripts"], True),
    (wh.object_census, wh.OBJECT_CENSUS_SQL, ["catalog_columns"], False),
]


@pytest.mark.parametrize("job,sql,tables,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, job, sql, tables, ordered):
    assert_same_rows(job(spark, small), small, sql, tables, ordered)


@pytest.mark.parametrize("job,sql,tables,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, job, sql, tables, ordered):
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.path.isdir(os.path.join(root, "odd")):
        pytest.skip("no odd tables")
    odd = os.path.join(root, "odd")
    if not all(os.path.exists(os.path.join(odd, f"{t}.parquet")) for t in tables):
        pytest.skip("odd tables incomplete")
    assert_same_rows(job(spark, odd), odd, sql, tables, ordered)


def test_staged_file_listing(spark, small):
    rows = {r.path: r for r in wh.staged_file_listing(spark, small).collect()}
    assert rows
    for path, r in rows.items():
        assert r.relative_path == path[len("stage/"):]
        name = r.relative_path.rsplit("/", 1)[-1]
        assert r.folder == (r.relative_path[: -len(name) - 1] if "/" in r.relative_path else "")
        assert r.extension == (name.rsplit(".", 1)[-1].lower() if "." in name else "")
