"""Shared business functions of the warehouse, as Column expressions.

* ``mask_email_prefix``  keep two characters of an e-mail's local part
* ``tenure_years``       difference of calendar years
* ``vat_amount``         VAT in cents, halves away from zero
* ``is_valid_nir``       a French social-security number has 15 digits

Each is also available to SQL through ``register_sql_functions``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def mask_email_prefix(email: Column) -> Column:
    """Replace the first ``..(.+)@`` (greedy: up to the last ``@``) by its first two characters and ``****@``."""
    return F.regexp_replace(email, F.lit("^(.{2}).+@"), F.lit("$1****@"))


def tenure_years(hired: Column, as_of: Column) -> Column:
    """Calendar years between hiring and ``as_of``: hired 2020-12-31 gives 1 on 2021-01-01."""
    return F.year(as_of) - F.year(hired)


def vat_amount(net: Column, rate: Column) -> Column:
    """``net * rate / 100`` rounded to cents (halves away from zero), as decimal(12,2)."""
    exact = net.cast("decimal(20,4)") * rate.cast("decimal(10,4)") / F.lit(100)
    return F.round(exact, 2).try_cast("decimal(12,2)")


def is_valid_nir(nir: Column) -> Column:
    """True when exactly 15 digits remain once every other character is removed; no checksum."""
    return F.length(F.regexp_replace(nir, F.lit("[^0-9]"), F.lit(""))) == 15


SQL_DEFINITIONS = {
    "mask_email_prefix": "CREATE OR REPLACE TEMPORARY FUNCTION mask_email_prefix(email STRING) "
    "RETURNS STRING RETURN regexp_replace(email, '^(.{2}).+@', '$1****@')",
    "tenure_years": "CREATE OR REPLACE TEMPORARY FUNCTION tenure_years(hired DATE, as_of DATE) "
    "RETURNS INT RETURN year(as_of) - year(hired)",
    "vat_amount": "CREATE OR REPLACE TEMPORARY FUNCTION vat_amount(net DECIMAL(20,4), rate DECIMAL(10,4)) "
    "RETURNS DECIMAL(12,2) RETURN try_cast(round(net * rate / 100, 2) AS DECIMAL(12,2))",
    "is_valid_nir": "CREATE OR REPLACE TEMPORARY FUNCTION is_valid_nir(nir STRING) "
    "RETURNS BOOLEAN RETURN length(regexp_replace(nir, '[^0-9]', '')) = 15",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Make the shared functions callable from ``spark.sql`` in this session."""
    for ddl in SQL_DEFINITIONS.values():
        spark.sql(ddl)
