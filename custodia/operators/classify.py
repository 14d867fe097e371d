"""Column classification: which columns hold personal data, and of what kind.

Rules are data (frozen dataclasses) that produce Column expressions. A table
is classified in one pass: a single aggregate counts, for every column and
every rule that applies to it, the non-null values and the values that match
the whole rule pattern. Spark computes these counts per partition and merges
them in one tiny exchange; only counts reach the driver, never a value. The
counts become one long row per (column, rule), and the winning rule of each
column is picked with ``min_by`` over an ordering key.

Decisions:

* coverage = matching values / non-null values; an all-null column gets no category
* a rule fires at coverage >= ``min_coverage`` (0.8); confidence is HIGH from
  ``high_coverage`` (0.95), MEDIUM below
* rules that need a column-name hint (name, gender, birth date, salary, bank
  account) count as coverage 1 when the hint and the column type fit
* among rules that fire: custom rules first, then higher coverage, then
  category name
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING, NUMBER, DATE, TIMESTAMP, BOOLEAN, OTHER = "string", "number", "date", "timestamp", "boolean", "other"


def type_family(dt: T.DataType) -> str:
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return STRING
    if isinstance(dt, T.NumericType):
        return NUMBER
    if isinstance(dt, T.DateType):
        return DATE
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return TIMESTAMP
    if isinstance(dt, T.BooleanType):
        return BOOLEAN
    return OTHER


@dataclass(frozen=True)
class Rule:
    """One classifier.

    ``value_pattern`` must match the whole value (case-sensitive, no trimming).
    ``name_pattern`` must be found in the column name, case-insensitively.
    A rule without a value pattern is a name rule and needs ``families``.
    """

    category: str
    privacy: str
    value_pattern: str | None = None
    name_pattern: str | None = None
    families: tuple = (STRING,)
    luhn: bool = False
    custom: bool = False

    def applies_to(self, column: str, family: str) -> bool:
        if family not in self.families:
            return False
        if self.name_pattern is not None and not re.search(self.name_pattern, column, re.IGNORECASE):
            return False
        return True

    def sql_match(self, column: str) -> str:
        """``matches`` as SQL text over ``column``."""
        pattern = sql_literal(r"\A(?:" + self.value_pattern + r")\z")
        m = f"coalesce({column} RLIKE {pattern}, false)"
        if self.luhn:
            m = f"({m} AND coalesce(luhn_check({column}), false))"
        return m

    def matches(self, c) -> F.Column:
        """Whole-value match; ``\\A`` and ``\\z`` do not let ``$`` accept a trailing newline."""
        m = c.rlike(r"\A(?:" + self.value_pattern + r")\z")
        if self.luhn:
            m = m & F.coalesce(F.call_function("luhn_check", c), F.lit(False))
        return m


# Built-in classifiers. Value rules: the whole value must match.
BUILTIN_RULES = (
    Rule("EMAIL", "IDENTIFIER", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
    Rule("PHONE_NUMBER", "IDENTIFIER", r"(\+1 )?\(?[0-9]{3}\)?[ -]?[0-9]{3}-[0-9]{4}"),
    Rule("NATIONAL_IDENTIFIER", "IDENTIFIER", r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    Rule("PASSPORT", "IDENTIFIER", r"[0-9]{2}[A-Z]{2}[0-9]{5}"),
    Rule("TAX_IDENTIFIER", "IDENTIFIER", r"FR[0-9]{11}"),
    Rule("DRIVERS_LICENSE", "IDENTIFIER", r"[0-9]{12,13}"),
    Rule("PAYMENT_CARD", "IDENTIFIER", r"[0-9]{16}", luhn=True),
    Rule("NAME", "IDENTIFIER", name_pattern="NAME", families=(STRING,)),
    Rule("GENDER", "QUASI_IDENTIFIER", name_pattern="GENDER|SEX", families=(STRING,)),
    Rule("DATE_OF_BIRTH", "QUASI_IDENTIFIER", name_pattern="BIRTH|DOB", families=(DATE,)),
    Rule("SALARY", "SENSITIVE", name_pattern="SALARY", families=(NUMBER,)),
    Rule("BANK_ACCOUNT", "IDENTIFIER", name_pattern="BANK|ACCOUNT", families=(STRING,)),
)

# French custom classifiers: the column name selects candidates, the value
# pattern must match the whole value.
FRENCH_RULES = (
    Rule("FR_NIR", "IDENTIFIER", r"[12][0-9]{14}", name_pattern="NIR|SECU|SSN", custom=True),
    Rule("FR_IBAN", "IDENTIFIER", r"FR[0-9]{25}", name_pattern="IBAN", custom=True),
    Rule("FR_PHONE", "IDENTIFIER", r"\+33 [1-9]( [0-9]{2}){4}", name_pattern="TEL", custom=True),
)


@dataclass(frozen=True)
class Profile:
    """A bundle of rules with its limits."""

    name: str
    rules: tuple
    min_coverage: float = 0.8
    high_coverage: float = 0.95


BASIC_PROFILE = Profile("basic", BUILTIN_RULES)
# The French profile keeps the built-in categories limited to country FR
# (the US-style national identifier is left out) and adds the French rules.
FRENCH_PROFILE = Profile(
    "french", tuple(r for r in BUILTIN_RULES if r.category != "NATIONAL_IDENTIFIER") + FRENCH_RULES)


def _cols_of(df: DataFrame, columns=None):
    fams = {f.name: type_family(f.dataType) for f in df.schema.fields}
    names = list(columns) if columns is not None else [f.name for f in df.schema.fields]
    return [(c, fams[c]) for c in names]


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tables_rule_stats(spark, tables: dict, rules, columns: dict | None = None) -> DataFrame:
    """Per (table, column, applicable rule): matching and non-null counts.

    Each table is scanned once by a single global aggregate holding, for every
    column, its non-null count and one ``count_if`` per rule that applies to
    it: values are tested only by their own rules and never leave the
    executors; partial counts per partition are merged in one tiny exchange.
    The one-row aggregates of all tables are unioned into one Spark job, so
    the scans run side by side. The results are counts bounded by columns x
    rules; they are put in long form on the driver. Columns with no applicable
    rule still get one row with a null category, so that every column appears
    in the result. Expressions are written as SQL text so that building the
    plan costs a handful of calls into the JVM, not one per column and rule.
    """
    parts, layouts = [], {}
    for name, df in tables.items():
        aggs, layout = [], []
        for c, fam in _cols_of(df, (columns or {}).get(name)):
            quoted = f"`{c}`"
            nn = len(aggs)
            aggs.append(f"count({quoted})")
            applicable = [r for r in rules if r.applies_to(c, fam) and (r.value_pattern is None or fam == STRING)]
            if not applicable:
                layout.append((c, None, nn, None))
            for r in applicable:
                m = None
                if r.value_pattern is not None:
                    m = len(aggs)
                    aggs.append(f"count_if({r.sql_match(quoted)})")
                layout.append((c, r, nn, m))
        layouts[name] = layout
        counts = "array(" + ", ".join(f"CAST({a} AS BIGINT)" for a in aggs) + ")"
        parts.append(df.agg(F.expr(counts).alias("counts")).selectExpr(
            f"{sql_literal(name)} AS table_name", "counts"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rows = []
    for rec in union.collect():
        counts = rec["counts"]
        for c, r, nn, m in layouts[rec["table_name"]]:
            if r is None:
                rows.append((rec["table_name"], c, None, None, False, False, None, counts[nn]))
            else:
                matched = counts[m] if m is not None else counts[nn]
                rows.append((rec["table_name"], c, r.category, r.privacy, r.custom, r.value_pattern is None,
                             matched, counts[nn]))
    return spark.createDataFrame(rows, "table_name string, " + STATS_DDL)


def rule_stats(df: DataFrame, rules, columns=None) -> DataFrame:
    """Rule statistics of one table (see ``tables_rule_stats``), without the table name."""
    return tables_rule_stats(df.sparkSession, {"t": df}, rules, {"t": columns}).drop("table_name")


STATS_DDL = ("column_name string, category string, privacy string, custom boolean, name_rule boolean, "
             "matched bigint, non_null bigint")


def long_rule_stats(values: DataFrame, rules, key: str = "column_name", name_col: str = "name",
                    family: str = STRING) -> DataFrame:
    """Rule statistics over long data: one row per (key, value) instead of wide columns.

    Name patterns are tested on ``name_col``; every value is of ``family``.
    The counts are a grouped aggregate with one partial aggregation per
    partition, so a key holding most of the rows is still merged from
    partial counts.
    """
    aggs = [F.count("value").alias("non_null"), F.first(name_col).alias(name_col)]
    for j, r in enumerate(rules):
        if r.value_pattern is not None and family == STRING:
            aggs.append(F.count_if(r.matches(F.col("value"))).alias(f"m_{j}"))
    g = values.groupBy(key).agg(*aggs)
    entries = []
    for j, r in enumerate(rules):
        if family not in r.families or (r.value_pattern is not None and family != STRING):
            continue
        applies = F.lit(True) if r.name_pattern is None else F.col(name_col).rlike(f"(?i){r.name_pattern}")
        matched = F.col(f"m_{j}") if r.value_pattern is not None else F.col("non_null")
        entries.append(F.when(applies, F.struct(
            F.col(key).alias("column_name"), F.lit(r.category).alias("category"),
            F.lit(r.privacy).alias("privacy"), F.lit(r.custom).alias("custom"),
            F.lit(r.value_pattern is None).alias("name_rule"),
            matched.cast("bigint").alias("matched"), F.col("non_null").cast("bigint").alias("non_null"))))
    return g.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select("e.*")


def score(stats: DataFrame, profile: Profile) -> DataFrame:
    """Coverage, firing and confidence of every (column, rule) row."""
    cov = F.when(F.col("category").isNull() | (F.col("non_null") == 0), F.lit(None).cast("double")).otherwise(
        F.col("matched") / F.col("non_null"))
    fires = F.coalesce(cov >= F.lit(profile.min_coverage), F.lit(False))
    conf = F.when(~fires, F.lit(None).cast("string")).when(cov >= F.lit(profile.high_coverage), "HIGH").otherwise("MEDIUM")
    return stats.select("*", cov.alias("coverage"), fires.alias("fires"), conf.alias("confidence"))


def pick_winners(scored: DataFrame, keep_undetected: bool, keys=("column_name",)) -> DataFrame:
    """One row per column: the winning rule among those that fire.

    Custom before built-in, then higher coverage, then category name: the
    ordering key is a struct compared field by field, so ``max_by`` picks the
    winner inside a partial aggregation.
    """
    key = F.struct(
        (~F.col("fires")).alias("a"), (~F.col("custom")).alias("b"),
        (-F.coalesce(F.col("coverage"), F.lit(-1.0))).alias("c"),
        F.coalesce(F.col("category"), F.lit("")).alias("d"))
    winners = scored.groupBy(*keys).agg(
        F.min_by(F.struct("category", "privacy", "confidence", "coverage", "fires"), key).alias("w"))
    out = winners.select(
        *keys,
        F.when(F.col("w.fires"), F.col("w.category")).alias("semantic_category"),
        F.when(F.col("w.fires"), F.col("w.privacy")).alias("privacy_category"),
        F.when(F.col("w.fires"), F.col("w.confidence")).alias("confidence"),
        F.when(F.col("w.fires"), F.col("w.coverage")).alias("coverage"),
    )
    if not keep_undetected:
        out = out.where(F.col("semantic_category").isNotNull())
    return out


def classify_columns(df: DataFrame, profile: Profile = BASIC_PROFILE, keep_undetected: bool = True,
                     columns=None) -> DataFrame:
    """Classify every column of ``df``: category, privacy category, confidence, coverage."""
    return pick_winners(score(rule_stats(df, profile.rules, columns), profile), keep_undetected)


def custom_rule_coverage(df: DataFrame, rules=FRENCH_RULES, profile: Profile = FRENCH_PROFILE) -> DataFrame:
    """Coverage of each custom rule on every column whose name makes it a candidate."""
    scored = score(rule_stats(df, rules), profile).where(F.col("category").isNotNull())
    return scored.select("column_name", F.col("category").alias("rule"), "coverage",
                         F.col("fires").alias("detected"), "confidence")


def rule_matches(df: DataFrame, key: str, pairs) -> DataFrame:
    """Value by value: does the rule match the whole value? One row per (row, rule)."""
    entries = [F.struct(F.lit(rule.category).alias("rule"), F.col(column).alias("value"),
                        rule.matches(F.col(column)).alias("matches")) for rule, column in pairs]
    return df.select(key, F.inline(F.array(*entries)))


def sample_rows(df: DataFrame, n: int, key_columns, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of ``n`` rows without replacement.

    Rows are ordered by a seeded hash of their key and the first ``n`` kept:
    Spark plans this as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, so the sample never gathers the table.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), *[F.col(k) for k in key_columns]), *key_columns).limit(n)
