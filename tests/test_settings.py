"""Residency settings, allow-lists and conflicting masks on made-up rows."""

import pytest

from custodia.operators import ai_access, coverage

REGIONS = {"near": "home", "close": "next", "far": "away"}


@pytest.mark.parametrize("setting, allowed", [("DISABLED", {"near"}), ("ANY_REGION", {"near", "close", "far"}), ("GROUP", {"near", "close"})])
def test_residency_settings(spark, setting, allowed):
    usage = spark.createDataFrame([(m,) for m in [*REGIONS, "unlisted", None]], "model_name string")
    got = ai_access.residency(usage, spark, REGIONS, {"GROUP": ("home", "next")}, setting, "home").collect()
    assert {r.model_name for r in got if r.allowed} == allowed and len(got) == 4


@pytest.mark.parametrize("allowlist, allowed", [("ALL", {"a", "b", "c"}), ("None", {"a"}), (None, {"a"}), ((), {"a"}), (("b",), {"a", "b"})])
def test_allow_lists(spark, allowlist, allowed):
    usage = spark.createDataFrame([(["r"], m) for m in "abc"], "role_names array<string>, model_name string")
    grants = spark.createDataFrame([("R", "USAGE", "MODEL", "a")], "role string, privilege string, granted_on string, object_name string")
    assert {r.model_name for r in ai_access.model_access(usage, grants, allowlist).collect() if r.allowed} == allowed


def test_conflicting_masks_are_an_error_unless_a_direct_one_decides(spark):
    tags = spark.createDataFrame([("t", c, tag) for c in "xy" for tag in ("A", "B")] + [("t", "z", "A")], "table_name string, column_name string, tag string")
    families = spark.createDataFrame([("t", c, "string") for c in "xyz"], "table_name string, column_name string, type_family string")
    bindings = coverage.bindings_frame(spark, [("A", "string", "HIDE"), ("B", "string", "SHORTEN")], [("t", "y", "BLANK")])
    got = {r.column_name: (r.policy, r.error) for r in coverage.resolve_policies(tags, families, *bindings).collect()}
    assert got == {"x": (None, "conflicting masks"), "y": ("BLANK", None), "z": ("HIDE", None)}
