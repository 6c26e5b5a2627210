"""Access policies held as data: which rows a session may read and how each column looks to its role.

A policy is bound to a table and applied to all sessions in one plan, so an
extract reads the table once however many users and roles there are.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .governance import PRIVILEGED_ROLES, department_grants

Treatment = Callable[[Column], Column]


def clear(value: Column) -> Column:
    return value


def hidden(value: Column) -> Column:
    """NULL of the column's type."""
    return F.when(F.lit(False), value)


def whole_thousands(value: Column) -> Column:
    return F.round(value, -3)


def last_four(value: Column) -> Column:
    return F.concat(F.lit("XXX-XX-"), F.right(value, F.lit(4)))


def first_two(value: Column) -> Column:
    return F.concat(F.left(value, F.lit(2)), F.lit("***@***.com"))


@dataclass(frozen=True)
class ColumnMask:
    """How each role sees a column; roles that are not listed, NULL ones too, get ``otherwise``."""

    by_role: Mapping[str, Treatment]
    otherwise: Treatment = hidden

    def apply(self, value: Column, role: Column) -> Column:
        seen = self.otherwise(value)
        for name, treatment in self.by_role.items():
            seen = F.when(role == name, treatment(value)).otherwise(seen)
        return seen


@dataclass(frozen=True)
class TablePolicy:
    """Row access by a column that users hold grants for, and a mask for each sensitive column."""

    row_column: str
    masks: Mapping[str, ColumnMask]
    all_rows_roles: tuple[str, ...] = tuple(PRIVILEGED_ROLES)


WORKFORCE_POLICY = TablePolicy("department_id", {
    "base_salary": ColumnMask({"DBA_ROLE": clear, "HR_ROLE": whole_thousands}),
    "ssn": ColumnMask({"DBA_ROLE": clear, "HR_ROLE": clear}, otherwise=last_four),
    "personal_email": ColumnMask({"DBA_ROLE": clear, "HR_ROLE": clear, "TA_ROLE": clear}, otherwise=first_two),
})


def session_scopes(rows: DataFrame, access: DataFrame, policy: TablePolicy) -> DataFrame:
    """``user_name``, ``role_name`` and each value of the policy's row column that the session may read.

    Sessions with a role that sees all rows get every value in ``rows``, NULL
    included. Others get what their user was granted under any role.
    """
    c = F.col
    sessions = access.select("user_name", "role_name").distinct()
    sees_all = F.coalesce(c("role_name").isin(*policy.all_rows_roles), F.lit(False))
    grants = department_grants(access).select(c("user_name").alias("_user"), c("department_id").alias("_scope"))
    granted = sessions.where(~sees_all).join(grants, c("user_name").eqNullSafe(c("_user"))).where(c("_scope").isNotNull())
    # One array of the column's distinct values: as long as there are departments, not employees.
    values = rows.select(F.struct(c(policy.row_column).alias("_scope")).alias("v")).agg(F.collect_set("v").alias("_values"))
    everything = sessions.where(sees_all).withColumn("_values", values.scalar()).select("user_name", "role_name", F.inline("_values"))
    return granted.select("user_name", "role_name", "_scope").unionByName(everything)


def apply_policy(rows: DataFrame, access: DataFrame, policy: TablePolicy, slots: int = 32) -> DataFrame:
    """Every row once per session that may read it, its masked columns as the session's role sees them.

    A department can hold a third of all rows, so rows are spread over
    ``slots`` parts of their department and each scope is repeated for every
    part; the scopes stay few (sessions times departments times ``slots``).
    """
    c = F.col
    spread = rows.withColumn("_slot", F.pmod(F.xxhash64(*[c(f"`{name}`") for name in rows.columns]), F.lit(slots)))
    scopes = session_scopes(rows, access, policy).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    seen = spread.join(scopes, (c("_slot") == c("_part")) & c(policy.row_column).eqNullSafe(c("_scope")))
    types = {f.name: f.dataType for f in rows.schema.fields}
    columns = [
        policy.masks[name].apply(c(name), c("role_name")).cast(types[name]).alias(name) if name in policy.masks else c(f"`{name}`")
        for name in rows.columns
    ]
    return seen.select("user_name", "role_name", *columns)
