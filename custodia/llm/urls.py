"""URL filter with host rules and pattern rules found by their rarest token.

Each pattern rule is filed under one literal word of its own, the one that
fewest rules share. A URL's words fetch the few rules filed under them and only
those run their regular expressions.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HostRule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PatternRule:
    """Blocks URLs that match ``pattern``; ``literals`` are words that every match holds, in lower case."""

    pattern: str
    literals: tuple[str, ...]


HOST_RULES = (
    HostRule("org", "/", "allow"),
    HostRule("example.org", "/es/", "block"),
    HostRule("example.org", "/en/1", "block"),
    HostRule("com", "/fr/", "allow"),
    HostRule("com", "/de/", "block"),
)

# Kinds of pages that add nothing to a training corpus.
PATTERN_RULES = (
    PatternRule(r"^[^/]*://[^/?#]*\bcheap-pills\b", ("cheap", "pills")),
    PatternRule(r"^[^/]*://[^/?#]*\bonline-casino\b", ("online", "casino")),
    PatternRule(r"^[^/]*://[^/?#]*\bfree-money\b", ("free", "money")),
    PatternRule(r"^[^/]*://[^/?#]*\badult\b", ("adult",)),
    PatternRule(r"^[^/]*://[^/?#]*\bporn\b", ("porn",)),
    PatternRule(r"/wp-login\.php\b", ("wp", "login", "php")),
    PatternRule(r"/cart/checkout\b", ("cart", "checkout")),
    PatternRule(r"[?&]sessionid=", ("sessionid",)),
)


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_index(rules: tuple[PatternRule, ...]) -> dict[str, list[str]]:
    """Patterns by the literal that fewest rules hold (the first of equals)."""
    held = Counter(x for r in rules for x in set(r.literals))
    index: dict[str, list[str]] = {}
    for r in rules:
        re.compile(r.pattern)
        index.setdefault(min(r.literals, key=lambda x: held[x]), []).append(r.pattern)
    return index


def matches_pattern(url: Column, rules: tuple[PatternRule, ...] = PATTERN_RULES) -> Column:
    """Whether any rule filed under a word of the URL matches it."""
    index = rule_index(rules)
    if not index:
        return F.lit(False)
    filed = F.create_map(*(x for word, patterns in index.items() for x in (F.lit(word), F.array(*map(F.lit, patterns)))))
    words = F.array_distinct(F.split(F.lower(url), "[^a-z0-9]+"))
    fetched = F.flatten(F.transform(F.filter(words, lambda w: F.map_contains_key(filed, w)), lambda w: F.element_at(filed, w)))
    return F.coalesce(F.exists(fetched, lambda p: F.regexp_like(F.lower(url), p)), F.lit(False))


def judge_urls(pages: DataFrame, host_rules: tuple[HostRule, ...] = HOST_RULES,
               pattern_rules: tuple[PatternRule, ...] = PATTERN_RULES) -> DataFrame:
    """One row per page: host, path, the longest host rule that fits, and the verdict.

    Without a fitting host rule the pattern rules decide: block on a match,
    allow otherwise. A null URL or one without ``://`` has an empty host and
    path, fits no host rule and is allowed unless a pattern matches.
    """
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.when(matches_pattern(F.col("url"), pattern_rules), "block").otherwise("allow")
    for r in sorted(host_rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return rows.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
