"""Personal-data spans in free text, found and redacted with built-in expressions.

The detector is one Java regular expression evaluated by Spark's
``regexp_extract_all``; everything else is array arithmetic inside the JVM,
so no text crosses to Python.

Semantics:

* rules are tried in order; at each position the leftmost start wins, then
  the earlier rule, then (greedy quantifiers) the longest match;
* a span may not touch a letter or digit on either side;
* spans never overlap; ``start``/``end`` are 0-based code-point offsets,
  ``end`` exclusive.

How it works: the regular expression is ``(?:rule 1)|…|(?:rule n)|(filler)``
where the filler swallows one run of letters and digits (with the parts joined
to it by ``. _ % + -``), or one other character, plus the blank after it. No span can start inside a run of
letters and digits (it would touch a letter or digit on its left) nor on a
blank (no rule starts with one), so the filler never hides a span. Matching
the whole text therefore cuts it into consecutive tokens; a token whose
filler group is empty is a span. Offsets are running sums of token lengths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A span may not have a letter or a digit just before or just after it.
_BEFORE = r"(?<![\p{L}\p{Nd}])"
_AFTER = r"(?![\p{L}\p{Nd}])"

# French month names used in written dates.
FRENCH_MONTHS = ("janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août", "septembre", "octobre",
                 "novembre", "décembre")

# Street kinds that introduce an address after its number.
STREET_KINDS = ("rue", "avenue", "boulevard", "impasse", "allée", "chemin", "place", "quai", "route", "cours")

# The phrase after which a caller gives their name.
NAME_PHRASE = "je m'appelle "

EMAIL = "EMAIL"

# Detection rules in priority order: (category, pattern). Patterns are Java
# regular expressions, case-sensitive unless they say otherwise.
RULES = (
    (EMAIL, r"[\p{L}0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    ("IBAN", r"FR[0-9]{2}(?: ?[0-9]{4}){5} ?[0-9]{3}"),
    ("PAYMENT_CARD", r"[0-9]{4}(?: [0-9]{4}){3}|[0-9]{16}"),
    ("NATIONAL_ID", r"[12](?: [0-9]{2}){3} [0-9]{3} [0-9]{3} [0-9]{2}|[12][0-9]{14}|[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    ("PHONE_NUMBER", r"\+[0-9]{2} [0-9]{1,2}(?: [0-9]{2,4}){2,4}|0[1-9](?:[ \u00A0][0-9]{2}){4}"),
    ("IP_ADDRESS", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    ("DRIVERS_LICENSE", r"[0-9]{13}"),
    ("PASSPORT", r"[0-9]{2}[A-Z]{2}[0-9]{5}"),
    ("DATE_OF_BIRTH", r"[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{1,2} (?:" + "|".join(FRENCH_MONTHS) + r") [0-9]{4}"),
    ("AGE", r"[0-9]{1,3} ans"),
    ("SALARY", r"[0-9]+ euros"),
    ("ADDRESS", r"[0-9]{1,4} (?:" + "|".join(STREET_KINDS) + r")[^,.]*"),
    ("NAME", r"(?<=" + NAME_PHRASE + r")[^.,]+"),
    ("GENDER", r"(?i:femme|homme)"),
)

CATEGORIES = tuple(c for c, _ in RULES)

# Where no e-mail address starts at the beginning of a run of the characters that
# may stand before an '@', none starts later in it either. Such a run is taken at
# once, up to where another rule applies; trying each of its parts would take time
# with the square of its length.
_OTHER_RULES = "|".join(f"{_BEFORE}(?:{p}){_AFTER}" for c, p in RULES if c != EMAIL)
_RUN = (_BEFORE + r"(?:[\p{L}0-9]++|[._%+-])(?:(?!" + _OTHER_RULES + r")(?:[._%+-]|" + _BEFORE + r"[\p{L}0-9]++))*+"
        r"(?:(?<=[\p{L}\p{Nd}])[\p{L}\p{Nd}]++)?+\s?")

# The name rule's match is captured as group 1 (its category depends on the
# text before it), the filler as group 2; rule patterns capture nothing.
# It takes one blank at a time, so a name after several blanks is still seen.
_FILLER = _RUN + r"|[\p{L}\p{Nd}]+\s?|(?s:.)\s?"
DETECTOR = "|".join(
    (f"({_BEFORE}(?:{p}){_AFTER})" if c == "NAME" else f"(?:{_BEFORE}(?:{p}){_AFTER})") for c, p in RULES
) + f"|({_FILLER})"

_SPAN_TYPE = "array<struct<start:int,end:int,category:string,text:string>>"


def _category(span: Column, is_name: Column) -> Column:
    """Category of a span: the name rule when it matched, else the first rule matching all of the span.

    If an earlier rule matched the whole span it would have won at that start,
    so the first full match is the rule that produced the span.
    """
    out = F.lit(None).cast("string")
    for category, pattern in reversed(RULES):
        if category != "NAME":
            out = F.when(span.rlike(r"\A(?:" + pattern + r")\z"), F.lit(category)).otherwise(out)
    return F.when(is_name, F.lit("NAME")).otherwise(out)


def tokens(text: Column) -> Column:
    """The text cut into consecutive tokens: ``array<struct<tok, category>>``, category null for filler.

    Three scans of the same pattern return the whole tokens, the name group
    and the filler group; they line up token by token.
    """
    whole = F.regexp_extract_all(text, F.lit(DETECTOR), 0)
    name = F.regexp_extract_all(text, F.lit(DETECTOR), 1)
    filler = F.regexp_extract_all(text, F.lit(DETECTOR), 2)
    zipped = F.arrays_zip(whole.alias("tok"), name.alias("name"), filler.alias("fill"))
    return F.transform(zipped, lambda t: F.struct(
        t["tok"].alias("tok"),
        F.when(t["fill"] == "", _category(t["tok"], t["name"] != "")).alias("category")))


def categories(text: Column) -> Column:
    """Category of every span of ``text``, in order (``array<string>``; empty for null or '')."""
    found = F.filter(F.transform(tokens(text), lambda t: t["category"]), lambda c: c.isNotNull())
    return F.coalesce(found, F.array().cast("array<string>"))


def found(text: Column, only=None) -> Column:
    """``array<struct<category, text>>`` of the spans of ``text`` (of ``only``, or all), in order; empty for null text."""
    spans = F.filter(tokens(text), lambda t: t["category"].isNotNull() if only is None else F.coalesce(t["category"].isin(*only), F.lit(False)))
    pairs = F.transform(spans, lambda t: F.struct(t["category"].alias("category"), t["tok"].alias("text")))
    return F.coalesce(pairs, F.array().cast("array<struct<category:string,text:string>>"))


def without_blanks(value: Column) -> Column:
    """Lower case without any white space, no-break spaces included."""
    return F.regexp_replace(F.lower(value), F.lit(r"[\s\x{85}\p{Z}]+"), F.lit(""))


def identifier_key(category: Column, value: Column) -> Column:
    """What two ways to write the same e-mail address or phone number have in common; null for blank values."""
    key = without_blanks(value)
    phone = F.regexp_replace(F.replace(key, F.lit("(0)"), F.lit("")), F.lit(r"\A\+33"), F.lit("0"))
    key = F.when(category == "PHONE_NUMBER", phone).otherwise(key)
    return F.when(key != "", key)


def pii_spans(text: Column) -> Column:
    """``array<struct<start, end, category, text>>`` of the spans of ``text``; null or '' gives an empty array.

    Offsets are running sums of token lengths, folded over the tokens.
    """
    zero = F.struct(F.lit(0).alias("pos"), F.array().cast(_SPAN_TYPE).alias("spans"))

    def step(acc, t):
        n = F.length(t["tok"])
        span = F.struct(acc["pos"].alias("start"), (acc["pos"] + n).alias("end"), t["category"].alias("category"),
                        t["tok"].alias("text"))
        spans = F.when(t["category"].isNotNull(), F.array_append(acc["spans"], span)).otherwise(acc["spans"])
        return F.struct((acc["pos"] + n).alias("pos"), spans.alias("spans"))

    spans = F.aggregate(tokens(text), zero, step)["spans"]
    return F.when(text.isNull() | (text == ""), F.array().cast(_SPAN_TYPE)).otherwise(spans)


def label(category: Column) -> Column:
    return F.concat(F.lit("["), category, F.lit("]"))


def redact_tokens(text: Column, toks: Column, only=None) -> Column:
    """Tokens of ``text`` joined back with spans (of ``only``, or all) swapped for their labels.

    Every other character is kept as written. Null text stays null.
    """
    def piece(t):
        hide = t["category"].isNotNull() if only is None else t["category"].isin(*only)
        return F.when(F.coalesce(hide, F.lit(False)), label(t["category"])).otherwise(t["tok"])

    joined = F.array_join(F.transform(toks, piece), "")
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(joined, F.lit("")))


def redact(text: Column, only=None) -> Column:
    """Every detected span of ``text`` replaced by its ``[CATEGORY]`` label (only ``only`` when given)."""
    return redact_tokens(text, tokens(text), only)


def count_spans(toks: Column) -> Column:
    """Number of spans among ``tokens``; 0 for null text."""
    return F.coalesce(F.size(F.filter(toks, lambda t: t["category"].isNotNull())), F.lit(0)).cast("bigint")


def strip_labels(redacted: Column) -> Column:
    """Redacted text with the ``[CATEGORY]`` labels removed."""
    return F.regexp_replace(redacted, F.lit(r"\[(?:" + "|".join(CATEGORIES) + r")\]"), F.lit(""))
