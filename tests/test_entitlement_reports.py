"""Entitlement reports over the whole grant history against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from custodia.plans import entitlements as ent

REPORTS = [
    (ent.current_grants, ent.CURRENT_GRANTS_SQL), (ent.role_closure, ent.ROLE_CLOSURE_SQL), (ent.role_holders, ent.ROLE_HOLDERS_SQL),
    (ent.expand_grants, ent.EXPAND_GRANTS_SQL), (ent.expand_future_grants, ent.EXPAND_FUTURE_GRANTS_SQL),
    (ent.effective_privileges, ent.EFFECTIVE_PRIVILEGES_SQL), (ent.entitlement_refresh, ent.EFFECTIVE_PRIVILEGES_SQL),
    (ent.public_grants, ent.PUBLIC_GRANTS_SQL), (ent.overprivileged_roles, ent.OVERPRIVILEGED_ROLES_SQL),
    (ent.active_roles, ent.ACTIVE_ROLES_SQL), (ent.access_decisions, ent.ACCESS_DECISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
def test_matches_reference_sql(spark, small, job, sql):
    report = job(spark, small)
    assert not report.isEmpty()
    assert_same_rows(report, small, sql, ["grant_events", "catalog_columns", "query_log"])
