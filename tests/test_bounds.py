"""Long and unlisted input is handled whole. All rows are made up for these tests."""

import re

from pyspark.sql import functions as F

from custodia.functions.pii import redact
from custodia.operators import ai_access
from custodia.plans import scenario


def test_full_role_covers_functions_nobody_listed(spark):
    usage = spark.createDataFrame([("R", "NEW_FUNCTION"), ("S", "EMBED_TEXT"), ("S", "OTHER")], "role string, function_name string").select(
        F.array("role").alias("role_names"), "function_name")
    closure = spark.createDataFrame([("R", "AI_FULL_USER"), ("S", "AI_FUNCTIONS_USER")], "role string, inherited_role string")
    rights = spark.createDataFrame([(r, "USE", "ACCOUNT") for r in "RS"], "role string, privilege string, granted_on string")
    got = ai_access.feature_access(usage, rights, closure, ai_access.feature_coverage(spark, scenario.FEATURE_ROLES), "USE")
    assert {(r.role, r.function_name, r.allowed) for r in got.collect()} == {("R", "NEW_FUNCTION", True), ("S", "EMBED_TEXT", False), ("S", "OTHER", True)}


def test_names_after_several_blanks_are_redacted(spark):
    texts = ["Bonjour, je m'appelle  Jeanne Morel, merci.", "Bonjour, je m'appelle \nJeanne Morel."]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(redact(F.col("t")).alias("t")).collect()
    assert not any(re.search("Jeanne|Morel", r.t) for r in got)
