"""Masks: Column -> Column expressions that hide part or all of a value.

All masks are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM. A mask keeps the column's type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token that replaces a value a role may not see at all.
MASK_TOKEN = "***MASQUÉ***"


def token(c: Column | None = None) -> Column:
    """The constant token; the value is never read, so null also becomes the token."""
    return F.lit(MASK_TOKEN)


def mask_email_domain(c: Column) -> Column:
    """``****@`` followed by what comes after the last ``@``; no ``@``: unchanged."""
    return F.when(c.contains("@"), F.concat(F.lit("****@"), F.substring_index(c, "@", -1))).otherwise(c)


def mask_phone_middle(c: Column) -> Column:
    """First six characters, ``' ** ** '``, last five characters."""
    return F.concat(F.left(c, F.lit(6)), F.lit(" ** ** "), F.right(c, F.lit(5)))


def mask_iban_middle(c: Column) -> Column:
    """First four characters, ``****``, last four characters."""
    return F.concat(F.left(c, F.lit(4)), F.lit("****"), F.right(c, F.lit(4)))


def mask_keep_last(c: Column, n: int = 4, prefix: str = "****") -> Column:
    """``prefix`` followed by the last ``n`` characters; null stays null."""
    return F.concat(F.lit(prefix), F.right(c, F.lit(n)))


def mask_hash(c: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 value (not anonymous for short identifiers)."""
    return F.sha2(c, 256)


def mask_date_year(c: Column) -> Column:
    """1 January of the value's year."""
    return F.trunc(c, "year")


def mask_number_thousand(c: Column, data_type: str | None = None) -> Column:
    """Round to the nearest thousand, halves away from zero, back in the column's type."""
    rounded = F.round(c, -3)
    return rounded.try_cast(data_type) if data_type else rounded


# Masks an analyst reads per semantic category of a string column; any other
# category, or none, reads a hash.
ANALYST_STRING_MASKS = {
    "EMAIL": mask_email_domain,
    "FR_PHONE": mask_phone_middle,
    "FR_IBAN": mask_iban_middle,
}


def analyst_string_mask(c: Column, category: str | None) -> Column:
    return ANALYST_STRING_MASKS.get(category, mask_hash)(c)
