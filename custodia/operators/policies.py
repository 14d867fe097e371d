"""Role-aware reads: row filters, masks and projection constraints.

A governed read gives every role its own answer to one query. The role's
context (its active role set) is known before the plan is built, so each role
test folds into a constant and only one branch of every mask is evaluated.

Several roles are answered in one scan: every source row is repeated once per
role with ``explode`` over a literal array of role indexes (a generator in the
same code-generated stage, no join and no shuffle), then each output column is
a ``CASE`` over the role index. The union of the roles' row filters is applied
before the repeat, so it reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions import masks

ADMIN = "SECURITY_ADMIN"
ANALYST = "DATA_ANALYST"
ENGINEER = "DATA_ENGINEER"


class ProjectionError(PermissionError):
    """A projection constraint refuses a requested column for the role."""


@dataclass(frozen=True)
class RoleContext:
    """A primary role with the set of roles active for it (secondary roles off)."""

    role: str
    active: frozenset

    def has(self, role: str) -> bool:
        return role in self.active


def contexts_for(roles: Sequence[str], active_sets: Mapping[str, frozenset]) -> list[RoleContext]:
    return [RoleContext(r, frozenset(active_sets.get(r, frozenset({r})))) for r in roles]


# ---------------------------------------------------------------- row filters


@dataclass(frozen=True)
class ValueFilter:
    """Row-access policy on one column: a role sees rows whose value is listed for it.

    ``by_active_set`` chooses the role test: True lets every active role add
    its values (a role test on the active set); False only counts the primary
    role (an entitlement lookup for the current role). The bypass role sees
    every row, null values included, when it is active.
    """

    column: str
    values: Mapping[str, Sequence[str]]
    by_active_set: bool = True
    bypass_role: str = ADMIN

    def visible_values(self, ctx: RoleContext) -> list[str] | None:
        """None means every row; otherwise the exact values the role may see."""
        if ctx.has(self.bypass_role):
            return None
        granted = ctx.active if self.by_active_set else {ctx.role}
        out: list[str] = []
        for role in sorted(granted):
            for v in self.values.get(role, ()):
                if v not in out:
                    out.append(v)
        return out

    def predicate(self, ctx: RoleContext) -> Column:
        vals = self.visible_values(ctx)
        if vals is None:
            return F.lit(True)
        if not vals:
            return F.lit(False)
        return F.coalesce(F.col(self.column).isin(*vals), F.lit(False))


@dataclass(frozen=True)
class EntitlementFilter:
    """Row-access policy read from a table of (``role``, ``value``): a primary role sees the rows whose value it lists.

    Repeated entries change nothing, and the table may be of any size: rows are
    kept by a semi-join. The bypass role sees every row when it is active.
    """

    column: str
    entitlements: DataFrame
    bypass_role: str = ADMIN

    def keep(self, rows: DataFrame, contexts: Sequence[RoleContext], index: str) -> DataFrame:
        """The visible ones of ``rows``, which are repeated per role and numbered by ``index``."""
        everything = [i for i, ctx in enumerate(contexts) if ctx.has(self.bypass_role)]
        numbers = F.create_map(*[F.lit(x) for i, ctx in enumerate(contexts) for x in (ctx.role, i)])
        listed = self.entitlements.select(numbers[F.col("role")].alias("entitled"), F.col("value").alias("entitled_value"))
        asked = rows.where(~F.col(index).isin(*everything))
        kept = asked.join(listed, (asked[index] == listed["entitled"]) & (asked[self.column] == listed["entitled_value"]), "left_semi")
        return rows.where(F.col(index).isin(*everything)).unionByName(kept)


def filter_rows(df: DataFrame, policy: ValueFilter, ctx: RoleContext) -> DataFrame:
    return df.where(policy.predicate(ctx))


# ---------------------------------------------------------------- masks

MaskFn = Callable[[Column, RoleContext], Column]


def mask_pii_string(category: str | None) -> MaskFn:
    """String mask bound through a sensitivity tag; the column's category picks the analyst mask."""

    def build(c: Column, ctx: RoleContext) -> Column:
        if ctx.has(ADMIN):
            return c
        if ctx.has(ANALYST):
            return masks.analyst_string_mask(c, category)
        return masks.token()

    return build


def mask_pii_date(c: Column, ctx: RoleContext) -> Column:
    if ctx.has(ADMIN):
        return c
    if ctx.has(ANALYST):
        return masks.mask_date_year(c)
    return F.lit(None).cast("date")


def mask_pii_number(data_type: str) -> MaskFn:
    def build(c: Column, ctx: RoleContext) -> Column:
        if ctx.has(ADMIN):
            return c
        if ctx.has(ANALYST):
            return masks.mask_number_thousand(c, data_type)
        return F.lit(None).cast(data_type)

    return build


def mask_keep_last_four(c: Column, ctx: RoleContext) -> Column:
    return c if ctx.has(ADMIN) else masks.mask_keep_last(c, 4)


def mask_contact(c: Column, ctx: RoleContext) -> Column:
    return c if ctx.has(ADMIN) else masks.token()


def mask_free_text(redact: Callable[[Column], Column], clear_roles: Sequence[str] = (ADMIN,),
                   redacted_first: Sequence[str] = ()) -> MaskFn:
    """Redaction used as a mask.

    Tests run in order: a role in ``clear_roles`` before any role of
    ``redacted_first`` reads clear text. ``redacted_first`` lets an analyst
    test come before the engineer test, as the transcript policy does.
    """

    def build(c: Column, ctx: RoleContext) -> Column:
        if ctx.has(ADMIN):
            return c
        if any(ctx.has(r) for r in redacted_first):
            if not any(ctx.has(r) for r in clear_roles if r != ADMIN):
                return redact(c)
        if any(ctx.has(r) for r in clear_roles):
            return c
        return redact(c)

    return build


# ---------------------------------------------------------------- projection


@dataclass(frozen=True)
class ProjectionConstraint:
    """Columns a role may only output when one of ``allowed_roles`` is active."""

    name: str
    columns: tuple
    allowed_roles: tuple

    def allows(self, ctx: RoleContext) -> bool:
        return any(ctx.has(r) for r in self.allowed_roles)


def refused_columns(columns: Sequence[str], constraints: Sequence[ProjectionConstraint],
                    ctx: RoleContext) -> list[str]:
    barred = {c for pc in constraints if not pc.allows(ctx) for c in pc.columns}
    return [c for c in columns if c in barred]


def check_projection(requested: Sequence[str], table_columns: Sequence[str],
                     constraints: Sequence[ProjectionConstraint], ctx: RoleContext) -> list[str]:
    """The columns to output, or ``ProjectionError`` when one is refused (``*`` included)."""
    cols = list(table_columns) if list(requested) == ["*"] else list(requested)
    refused = refused_columns(cols, constraints, ctx)
    if refused:
        raise ProjectionError(f"role {ctx.role} may not output column(s) {', '.join(refused)}")
    return cols


def restrict_projection(df: DataFrame, constraints: Sequence[ProjectionConstraint],
                        ctx: RoleContext, alias: str = "governed") -> DataFrame:
    """Drop barred columns and re-alias the DataFrame, so any later use of them fails analysis."""
    barred = refused_columns(df.columns, constraints, ctx)
    return df.drop(*barred).alias(alias)


# ---------------------------------------------------------------- governed reads


def governed_read(df: DataFrame, contexts: Sequence[RoleContext],
                  columns: Sequence[str], masks_by_column: Mapping[str, MaskFn],
                  row_filter: ValueFilter | EntitlementFilter | None = None,
                  constraints: Sequence[ProjectionConstraint] = (),
                  role_column: str = "role") -> DataFrame:
    """One scan that answers a governed ``SELECT columns`` for several roles.

    Raises ``ProjectionError`` up front when a requested column is refused for
    one of the roles. The result has ``role_column`` first, then ``columns``
    with their names, order and types kept.
    """
    for ctx in contexts:
        check_projection(columns, df.columns, constraints, ctx)
    if not contexts:
        raise ValueError("no roles")

    src = df
    if isinstance(row_filter, ValueFilter):
        per_role = [row_filter.visible_values(c) for c in contexts]
        if all(v is not None for v in per_role):
            union_vals = sorted({v for vals in per_role for v in vals})
            src = src.where(F.col(row_filter.column).isin(*union_vals)) if union_vals else src.where(F.lit(False))

    idx = "__role_idx"
    rep = src.select(F.explode(F.array(*[F.lit(i) for i in range(len(contexts))])).alias(idx), *[F.col(c) for c in src.columns])

    def by_role(build: Callable[[RoleContext], Column]) -> Column:
        expr = None
        for i, ctx in enumerate(contexts):
            branch = build(ctx)
            expr = F.when(F.col(idx) == i, branch) if expr is None else expr.when(F.col(idx) == i, branch)
        return expr

    if isinstance(row_filter, EntitlementFilter):
        rep = row_filter.keep(rep, contexts, idx)
    elif row_filter is not None:
        rep = rep.where(F.coalesce(by_role(row_filter.predicate), F.lit(False)))
    out = [by_role(lambda ctx: F.lit(ctx.role)).alias(role_column)]
    dtypes = dict(src.dtypes)
    for c in columns:
        fn = masks_by_column.get(c)
        if fn is None:
            out.append(F.col(c))
        else:
            out.append(by_role(lambda ctx, fn=fn, c=c: fn(F.col(c), ctx)).cast(dtypes[c]).alias(c))
    return rep.select(*out)


def exposure_by_role(df: DataFrame, contexts: Sequence[RoleContext], masks_by_column: Mapping[str, MaskFn],
                     row_filter: ValueFilter | EntitlementFilter | None = None) -> DataFrame:
    """What each masked column still reveals to each role.

    Per ``role`` and ``column_name``: ``visible_rows``, ``filled`` (non-null
    masked values), ``distinct_values`` among them and ``unchanged`` (non-null
    originals that the role reads as they are). Values are counted by a digest,
    first within each task. Roles that see no row are missing.
    """
    columns = list(masks_by_column)
    tested = [row_filter.column] if row_filter is not None and row_filter.column not in columns else []
    source = df.select(*tested, *columns, *(F.col(c).alias(f"original {c}") for c in columns))
    rows = governed_read(source, contexts, [*columns, *(f"original {c}" for c in columns)], masks_by_column, row_filter)
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.unhex(F.md5(F.col(c).cast("string"))).alias("value"),
                               F.coalesce(F.col(c) == F.col(f"original {c}"), F.lit(False)).cast("bigint").alias("same")) for c in columns))
    values = rows.select("role", F.inline(cells)).groupBy("role", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("same").alias("same"))
    return values.groupBy("role", "column_name").agg(
        F.sum("n").alias("visible_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("filled"),
        F.count("value").alias("distinct_values"), F.sum("same").alias("unchanged"))


def visibility_by_role(df: DataFrame, policy: ValueFilter, contexts: Sequence[RoleContext],
                       table_name: str) -> DataFrame:
    """Per role: rows visible, distinct non-null visible values and their sorted list.

    Counts rows per value once (partial aggregation, one small shuffle), then
    evaluates every role on the per-value counts, so the table is scanned once
    whatever the number of roles. Roles that see nothing keep a row with 0.
    """
    v = policy.column
    counts = df.groupBy(v).agg(F.count(F.lit(1)).alias("n"))
    idx = "__role_idx"
    rep = counts.select(F.explode(F.array(*[F.lit(i) for i in range(len(contexts))])).alias(idx), v, "n")
    vis = None
    role = None
    for i, ctx in enumerate(contexts):
        p = policy.predicate(ctx)
        p = p if isinstance(p, Column) else F.lit(p)
        vis = F.when(F.col(idx) == i, p) if vis is None else vis.when(F.col(idx) == i, p)
        role = F.when(F.col(idx) == i, F.lit(ctx.role)) if role is None else role.when(F.col(idx) == i, F.lit(ctx.role))
    visible = F.coalesce(vis.otherwise(F.lit(False)), F.lit(False))
    rep = rep.select(role.alias("role"), visible.alias("visible"), v, "n")
    every = df.sparkSession.createDataFrame([(c.role,) for c in contexts], "role string")
    return every.join(rep, "role", "left").groupBy("role").agg(
        F.coalesce(F.sum(F.when(F.col("visible"), F.col("n"))), F.lit(0)).cast("bigint").alias("visible_rows"),
        F.count_distinct(F.when(F.col("visible"), F.col(v))).alias("distinct_values"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("visible"), F.col(v)))), ", ").alias("value_list"),
    ).select(F.lit(table_name).alias("table_name"), "role", "visible_rows", "distinct_values", "value_list")
